"""What the corpus operators share: row numbers, staged tables and word counts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.store import checkpoint_dir

# Words are runs of anything but the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_CHARS = 4 << 20
# Bits of a row number for the place in the file; the upper ones tell the files apart.
FILE_ROWS = 36
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage at a table that outlives any executor.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come straight from Parquet files, else a stored copy of it.

    Rows of stored tables have a place that every scan finds again, whatever the number
    of executors and however they share the files.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return staged(docs, "rows")
    return docs


def _placed(docs: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of stored ``docs`` and ``row``: the file's place in the list of files and the row's in the file.

    The list of files has one short row for each, and Spark broadcasts it while it is small.
    """
    place = docs.metadataColumn("_metadata")
    files = pa.array(sorted({re.sub(":/+", ":/", path) for path in docs.inputFiles()}), pa.string())
    firsts = pa.array(np.arange(len(files), dtype=np.int64) << FILE_ROWS)
    table = docs.sparkSession.createDataFrame(pa.table({"file": files, "first": firsts}))
    rows = docs.select(*columns, place["row_index"].alias("index"), F.regexp_replace(place["file_path"], ":/+", ":/").alias("file"))
    first = F.coalesce("first", F.raise_error(F.concat(F.lit("unknown file "), "file")).cast("long"))
    return rows.join(table, "file", "left").withColumn("row", first + F.col("index")).drop("file", "first", "index")


def numbered(docs: DataFrame, **columns: str) -> DataFrame:
    """The named columns of ``docs`` under new names, with a number for each row.

    Row numbers tell repeated rows and null ids apart. They follow from the file that a
    row is stored in and its place there, so a later scan gives the same ones. Where
    ``docs`` isn't a stored table or a selection of its rows, a copy is stored first.
    """
    return _placed(stored(docs), [F.col(f"`{old}`").alias(new) for new, old in columns.items()])


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of the stored ``docs`` whose numbers stand in ``rows``, once for each time they do."""
    whole = _placed(docs, [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)])
    return whole.join(rows.select("row"), "row").select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns))
    )


def text_batches(batches: Iterator[pa.RecordBatch], column: int, chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose texts have up to ``chars`` characters, or one row."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.utf8_length(batch.column(column)).to_pylist()):
            if size and size + (length or 0) > chars:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
