"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import whitening
from wattline.llm.bpe import decode, encode
from wattline.llm.collocations import collocations
from wattline.llm.exact_dedup import exact_duplicates
from wattline.llm.fingerprints import fingerprints, likeness, winnowed, with_next
from wattline.llm.html_text import extract_text
from wattline.llm.langid import fit, identify
from wattline.llm.mixing import mix_sources
from wattline.llm.near_dedup import near_duplicates
from wattline.llm.passages import remove_repeats
from wattline.llm.secrets import find_secrets, identifiers
from wattline.llm.shared import shared_path, staged
from wattline.llm.token_files import read_token_files, write_token_files
from wattline.llm.warc import read_archives, write_archives
from wattline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models that three quarters of the ids teach."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = identify(docs, models, ["doc_id"]).select("own.doc_id", "lang_pred", "score", "entropy", "accepted")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ids = encode(read_table(spark, folder, "documents"), tokenizer_file())
    return decode(ids, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share four fifths of their four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, as equal but for the case of A-Z."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back; repeated payloads are revisits."""
    path = shared_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    read = read_archives(spark, path, payloads=False).where("gap is null")
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    taken = mix_sources(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = extract_text(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.select("own.page_id", "own.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell an edited document from the next one.

    The edit puts the start of the next document in place of the last quarter.
    """
    rows = with_next(fingerprints(read_table(spark, folder, "documents")), ["text", "prints"])
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.withColumn("edited", edited).withColumn("edited_prints", winnowed(F.col("edited")))
    as_text = lambda name: F.array_join(F.transform(name, lambda x: F.hex(x["hash"])), " ")
    return rows.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("prints").alias("fingerprint"), as_text("edited_prints").alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the token files, and their checksum."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the first eight components, scaled to unit variance.

    ``deviation`` is null where it doesn't fit a long; ``deviation_digits`` has all digits.
    """
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    rows = staged(whitening.whiten(vectors, model, ["vec_id"]), "whitened")
    explained = model.explained if model else []
    error = whitening.identity_error(rows, len(explained))
    return rows.select("own.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("deviation_digits"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has secrets: counts by plain form, a digest of those, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, identifiers(docs), ["doc_id"])
    plain = F.filter("spans", lambda span: span["kind"] != "novel")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "own.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations(read_table(spark, folder, "documents"))
