"""Import of the CSV exports of the metadata and survey tables as typed tables."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.values import nan_to_null
from wattline.sources.csvfiles import FILE, files_under, read_csv, read_header
from wattline.sources.store import write_table
from wattline.sources.tables import ANSWER_TABLES, SCHEMAS, read_table, table_path

TABLES = [
    "study_groups", "site_points", "meter_channels", "channel_links", "recorder_installs",
    "survey_questions", "respondents", *sorted(ANSWER_TABLES.values()),
]
# The wide answer tables have a column for each question, all of one type.
CELLS = {"answer_numbers": T.DoubleType(), "answer_texts": T.StringType(), "answer_blobs": T.StringType()}
CELL = re.compile(r"col_\d+")


def export_schema(name: str, header: tuple[str, ...]) -> T.StructType:
    """The declared schema of a table; for a wide answer table with the answer columns in ``header``."""
    if name not in CELLS:
        return SCHEMAS[name]
    cells = [T.StructField(column, CELLS[name]) for column in header if CELL.fullmatch(column)]
    return T.StructType([T.StructField("answer_id", T.LongType()), *cells])


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported table, ``<folder>/<name>.csv``, a file or a folder of files.

    Text may hold quotes, commas and line breaks, and keeps its outer spaces. An empty
    cell is null, as is NaN. A declared column that is missing is an error.
    """
    files = files_under(spark, f"{folder}/{name}.csv")
    if not files:
        raise FileNotFoundError(f"no export of {name} in {folder}")
    schema = export_schema(name, read_header(spark, files[0]))
    rows = read_csv(spark, files, schema, multiLine=True).drop(FILE)
    clean = {T.StringType: lambda column: F.nullif(column, F.lit("")), T.DoubleType: nan_to_null}
    return rows.select(*(clean.get(type(f.dataType), lambda column: column)(F.col(f.name)).alias(f.name) for f in schema))


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: data_type, n_rows, n_filled, n_distinct and max_length.

    All columns are counted in one pass over their cells. Zeros of both signs are one value.
    """
    fields = [(i, name, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema)]
    columns = table.sparkSession.createDataFrame(fields, "at int, table_name string, column_name string, data_type string")
    text = lambda f: F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
    cells = F.array(*(F.struct(F.lit(i).alias("at"), text(f).cast("string").alias("value")) for i, f in enumerate(table.schema)))
    values = table.select(F.inline(cells)).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = values.groupBy("at").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"), F.max(F.length("value")).alias("longest"),
    )
    none = F.lit(0).cast("long")
    return columns.join(counted, "at", "left").select(
        "table_name", "column_name", "data_type", *(F.coalesce(c, none).alias(c) for c in ("n_rows", "n_filled", "n_distinct")),
        F.when(F.col("data_type") == "string", F.col("longest")).alias("max_length"),
    )


def import_tables(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Save the exports in ``folder`` as typed tables in ``store``, and report on what was saved.

    The tables have the names and types that all jobs of this library read.
    """
    for name in TABLES:
        write_table(read_export(spark, folder, name), table_path(store, name))
    return reduce(DataFrame.unionAll, (column_report(read_table(spark, store, name), name) for name in TABLES))
