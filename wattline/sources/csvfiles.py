"""CSV files read through a declared schema that is matched to their headers by name.

Deliveries of one table may order their columns differently. Spark's reader takes the
columns of all files by position, so the first line of each file is read beforehand and
files with equal headers are read together. There are as many readers as different
headers, whatever the number of files, and each prunes columns and splits files as usual.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.time import round_to_second
from wattline.functions.values import nan_to_null, valid_from_flag
from wattline.sources.store import file_system, list_dirs

# Quotes are doubled within quoted text, white space belongs to the values, and a value
# that doesn't fit its type stops the job.
CSV_READ = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "mode": "FAILFAST"}
HEADS_AT_ONCE = 16
FILE = "_file"

RAW_HEADER = T.StructType([
    T.StructField("RecorderID", T.StringType()), T.StructField("ProfileID", T.LongType()),
    T.StructField("Datefield", T.TimestampNTZType()), T.StructField("Unitsread", T.DoubleType()),
    T.StructField("Valid", T.StringType()),
])


def files_under(spark: SparkSession, folder: str) -> list[str]:
    """All data files in ``folder`` and below, without hidden ones and markers."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith((".", "_")):
            found.append(file.toString())
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file, compressed or not; none for an empty file."""
    fs, file = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(file)
    stream = fs.open(file)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def _declared(header: tuple[str, ...], schema: T.StructType, files: list[str]) -> T.StructType:
    """``schema`` in the order of ``header``; columns that it doesn't name are strings."""
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
    kinds = {field.name: field.dataType for field in schema}
    return T.StructType([T.StructField(name if name in kinds else f"_other{i}", kinds.get(name, T.StringType())) for i, name in enumerate(header)])


def read_csv(spark: SparkSession, files: Iterable[str], schema: T.StructType, **options) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header, and each row's file as ``_file``.

    Columns are matched by name. A column that a file lacks is an error; other columns
    are ignored, and files without a first line have no rows.
    """
    with ThreadPoolExecutor(HEADS_AT_ONCE) as pool:
        files = list(files)
        heads = list(pool.map(lambda file: read_header(spark, file), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for head, file in zip(heads, files):
        if head:
            by_header.setdefault(head, []).append(file)
    parts = []
    for header, alike in sorted(by_header.items()):
        # Characters that would make a path a pattern are escaped.
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", file) for file in alike]
        rows = spark.read.schema(_declared(header, schema, alike)).options(**CSV_READ | options).csv(paths)
        parts.append(rows.select(*(F.col(f"`{name}`") for name in schema.names), F.col("_metadata.file_path").alias(FILE)))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField(FILE, T.StringType())]))
    return reduce(DataFrame.unionAll, parts)


def read_raw_tree(
    spark: SparkSession, root: str, units: Iterable[str] | None = None, years: Iterable[int] | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The raw readings in ``<root>/<unit>/<study year>/`` as one typed table.

    Unit and study year are those of the folders. Only the folders of the ``units`` and
    ``years`` asked for are read, by default all; a unit that the study doesn't have is an
    error. Times are rounded to the second, halves to even; NaN is null; ``valid`` is 1 for
    the flag ``Y``, whatever spaces and tabs surround it, else 0. Repeated rows stay.
    """
    units = list(config.units if units is None else dict.fromkeys(units))
    if unknown := [unit for unit in units if unit not in config.units]:
        raise ValueError(f"unknown unit {', '.join(map(str, unknown))}; the study has {', '.join(config.units)}")
    wanted = None if years is None else {int(year) for year in years}
    files = []
    for unit in units:
        for year in list_dirs(spark, f"{root}/{unit}"):
            if year.isdigit() and (wanted is None or int(year) in wanted):
                files += files_under(spark, f"{root}/{unit}/{year}")
    fs, path = file_system(spark, root)
    start = len(re.sub(":/+", ":/", fs.makeQualified(path).toUri().toString()).rstrip("/")) + 2
    folders = F.split(F.substring(F.regexp_replace(FILE, ":/+", ":/"), start, 1 << 20), "/")
    return read_csv(spark, files, RAW_HEADER).select(
        F.col("RecorderID").alias("recorder_id"), F.col("ProfileID").alias("profile_id"),
        round_to_second("Datefield").alias("ts"), nan_to_null("Unitsread").alias("value"),
        valid_from_flag("Valid").alias("valid"), folders[0].alias("unit"), folders[1].cast("int").alias("study_year"),
    )
