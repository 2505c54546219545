"""Declared schemas of the study tables and a reader for a folder of them.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading through
a declared schema keeps types stable and lets Spark prune columns and push
filters into the scan; the wide answer tables have a data-dependent number of
``col_<n>`` columns and are read with their own schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", _D, True), T.StructField("y", _D, True)])

SCHEMAS = {
    "meter_readings": _schema(
        ("recorder_id", _S), ("profile_id", _L), ("ts", _TS), ("value", _D),
        ("valid_flag", _S), ("unit", _S), ("study_year", _I), ("source_file", _S),
        ("loaded_at", _TS),
    ),
    "meter_channels": _schema(
        ("profile_id", _L), ("recorder_id", _S), ("channel_no", _I),
        ("recorder_type", _S), ("unit_code", _I), ("active", _S), ("aux", _S),
    ),
    "study_groups": _schema(
        ("group_id", _L), ("context_id", _L), ("sector", _S), ("survey", _S),
        ("study_year", _I), ("location", _S), ("loc_name", _S),
    ),
    "site_points": _schema(
        ("group_id", _L), ("group_name", _S), ("loc_name", _S), ("study_year", _I),
        ("lat", _D), ("lon", _D),
    ),
    "municipal_bounds": _schema(
        ("province", _S), ("municipality", _S), ("district", _S),
        ("rings", T.ArrayType(T.ArrayType(POINT))),
    ),
    "channel_links": _schema(
        ("group_id", _L), ("profile_id", _L), ("answer_id", _L), ("consumer_id", _L),
    ),
    "recorder_installs": _schema(("group_id", _L), ("recorder_id", _S)),
    "survey_questions": _schema(
        ("question_id", _L), ("questionnaire_id", _I), ("question", _S),
        ("datatype_code", _I), ("column_no", _I), ("column_alias", _S),
    ),
    "respondents": _schema(("answer_id", _L), ("questionnaire_id", _I)),
}

READING_COLUMNS = [f.name for f in SCHEMAS["meter_readings"].fields]

# Wide answer tables by datatype code: 1 long text, 2 short text, 3 number.
ANSWER_TABLES = {1: "answer_blobs", 2: "answer_texts", 3: "answer_numbers"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one study table from ``folder``; declared tables use their schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, f).meter_readings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def answers(self) -> dict:
        """The three wide answer tables keyed by datatype code."""
        return {code: read_table(self.spark, self.folder, t) for code, t in ANSWER_TABLES.items()}
