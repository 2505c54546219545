"""The corpus pipeline: from raw documents to the token ids of a training mix.

Documents in no known language go, then exact copies and near copies; what is left
is mixed by source and encoded. Each stage is written as Parquet and read again
before the next one, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.bpe import encode
from wattline.llm.exact_dedup import drop_exact_duplicates
from wattline.llm.langid import fit, identify
from wattline.llm.mixing import mixed
from wattline.llm.near_dedup import drop_near_duplicates
from wattline.llm.queries import tokenizer_file
from wattline.llm.shared import staged
from wattline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose text is in one of the languages that the table is labelled with."""
    found = identify(docs, fit(docs), docs.columns)
    return found.where("accepted").select("own.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    ids = encode(docs, tokenizer_file(), keep=("doc_id", "source"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_by_source),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, one after the other."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
