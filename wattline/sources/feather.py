"""Distributed ingest of a folder tree of Feather (Arrow IPC) files.

Files are listed by Spark's ``binaryFile`` source (recursively, by glob), so
each file becomes one row whose bytes are decoded on an executor by
``mapInArrow`` with ``pyarrow.feather``; the driver sees only the plan.
Each file is decoded whole by one task, so the tree should be ingested once
into Parquet rather than re-read by every job; ``binaryFile`` limits a file
to 2 GB.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wattline.sources.tables import SCHEMAS


MARKS = (b"ARROW1\n", b"FEA1\n")


def _decoder(schema: T.StructType):
    names = [f.name for f in schema.fields]
    target = to_arrow_schema(schema)

    def decode(batches):
        import pyarrow as pa
        import pyarrow.feather as feather

        for batch in batches:
            for content in batch.column("content").to_pylist():
                # A writer of text files leaves a line end behind the closing mark.
                table = feather.read_table(io.BytesIO(content.removesuffix(b"\n") if content.endswith(MARKS) else content))
                for n in names:
                    if n not in table.column_names:
                        table = table.append_column(n, pa.nulls(table.num_rows))
                table = table.select(names).cast(target, safe=False)
                yield from table.to_batches()

    return decode


def read_feather_tree(
    spark: SparkSession, root: str, schema: T.StructType | None = None, glob: str = "*.feather"
) -> DataFrame:
    """All Feather files under ``root`` as one table with ``schema`` (readings by default).

    Columns absent from a file are null; the declared schema then casts each
    column to its type. Files written with Feather V1 or V2 both decode.
    """
    schema = schema or SCHEMAS["meter_readings"]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select("content")
    )
    arrow_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return files.mapInArrow(_decoder(schema), arrow_schema)
