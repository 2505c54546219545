"""Jobs that build and maintain stored tables.

Every job writes into a *store* folder (argument, or ``default_store``) that
all executors share, and returns what it wrote, read back. Partitioned tables
are written with dynamic partition overwrite, so a rerun replaces exactly the
partitions it rewrites. Where a result must be checked before it is
published, it is first written to a staging folder of the run and moved into
place afterwards, so the work runs once and a failed check publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.operators import codebook as cb
from wattline.operators import loadshapes as ls
from wattline.operators import power as pw
from wattline.operators import readings as rd
from wattline.operators.features import narrow_integral
from wattline.plans import demand as dm
from wattline.plans import surveys as sv
from wattline.plans.metering import raw_readings
from wattline.sources.store import (
    CSV_WRITE,
    checkpointed,
    default_store,
    list_dirs,
    path_exists,
    remove_path,
    rename_path,
    run_folder,
    write_marker,
    write_partitioned,
    write_table,
)
from wattline.sources.tables import Tables

REDUCED_COLUMNS = ["recorder_id", "profile_id", "unit", "study_year", "interval", "bucket_start", "value", "valid"]
REDUCED_SCHEMA = T.StructType([
    T.StructField("recorder_id", T.StringType()), T.StructField("profile_id", T.LongType()),
    T.StructField("bucket_start", T.TimestampNTZType()), T.StructField("value", T.DoubleType()),
    T.StructField("valid", T.IntegerType()), T.StructField("interval", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("study_year", T.IntegerType()),
])


def _store(spark: SparkSession, folder: str, store: str | None) -> str:
    return (store or default_store(spark, folder)).rstrip("/")


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


# Raw readings ingest -------------------------------------------------------

def raw_readings_ingest(
    spark: SparkSession, folder: str, store: str | None = None, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validate raw readings, quarantine bad rows, write the clean table by unit and study year.

    Both tables are partitioned by the input folder first, so one delivery never
    replaces rows of another, and a rerun replaces its own. Returns the clean rows
    of this input, read back.
    """
    base = _store(spark, folder, store)
    delivery = default_store(spark, folder).rsplit("/", 1)[1]
    checked = rd.validate_readings(Tables(spark, folder).meter_readings, config).withColumn("delivery", F.lit(delivery))
    bad = checked.where(F.col("reject_reason").isNotNull())
    write_partitioned(bad, f"{base}/readings_quarantine", ["delivery", "reject_reason"])
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "delivery")
    clean = rd.clean_readings(good).withColumn("delivery", F.lit(delivery))
    path = f"{base}/readings_clean"
    write_partitioned(clean, path, ["delivery", "unit", "study_year"])
    return spark.read.schema(clean.schema).parquet(path).where(F.col("delivery") == delivery).select(*rd.CLEAN_COLUMNS)


# Reduced readings ------------------------------------------------------------

def interval_label(width_minutes: int) -> str:
    return f"{int(width_minutes)}min"


def reduced(raw: DataFrame, width_minutes: int) -> DataFrame:
    return rd.resample_readings(raw, width_minutes).withColumn(
        "interval", F.lit(interval_label(width_minutes))
    ).select(*REDUCED_COLUMNS)


def read_reduced(spark: SparkSession, path: str, width_minutes: int, fmt: str = "parquet") -> DataFrame:
    """Reduced readings of one interval from the store, partition-pruned."""
    if fmt == "csv":
        data_fields = [f for f in REDUCED_SCHEMA.fields if f.name not in ("interval", "unit", "study_year")]
        df = spark.read.option("header", True).schema(T.StructType(data_fields)).csv(path)
    else:
        df = spark.read.schema(REDUCED_SCHEMA).parquet(path)
    df = df.withColumn("study_year", F.col("study_year").cast("int"))
    return df.where(F.col("interval") == interval_label(width_minutes)).select(*REDUCED_COLUMNS)


def reduced_readings_build(
    spark: SparkSession, folder: str, width_minutes: int = 30, years=None,
    store: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Reduce raw readings of all units to ``width_minutes`` buckets and store them.

    Written partitioned by interval, unit and study year; a rerun overwrites
    only the partitions it writes. Units or years without raw rows simply have
    no partition.
    """
    path = f"{_store(spark, folder, store)}/reduced_{fmt}"
    write_partitioned(reduced(raw_readings(spark, folder, None, years), width_minutes), path,
                      ["interval", "unit", "study_year"], fmt)
    out = read_reduced(spark, path, width_minutes, fmt)
    if years is not None:
        out = out.where(F.col("study_year").between(int(years[0]), int(years[1])))
    return out


def _marker_root(path: str, width_minutes: int) -> str:
    return f"{path}/_complete/interval={interval_label(width_minutes)}"


def reduced_readings_backfill(
    spark: SparkSession, folder: str, units: Sequence[str] | None = None, years=None,
    width_minutes: int = 30, store: str | None = None, config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reduced readings for the requested units and years, building only what the store lacks.

    A partition is complete when its marker exists; markers are written after
    the partition's data has been committed, and only where there is data, so
    readings that arrive later are still built. Missing or partial partitions are
    rebuilt whole in one job (dynamic overwrite replaces a partial one), so a
    stopped run resumes cleanly and a second run changes nothing.
    """
    path = f"{_store(spark, folder, store)}/reduced_parquet"
    units = list(units or config.units)
    lo, hi = (config.first_year, config.last_year) if years is None else (int(years[0]), int(years[1]))
    wanted = [(u, y) for u in units for y in range(lo, hi + 1)]
    markers = _marker_root(path, width_minutes)
    done = set()
    for u_dir in list_dirs(spark, markers):
        for y_dir in list_dirs(spark, f"{markers}/{u_dir}"):
            done.add((u_dir.split("=", 1)[1], int(y_dir.split("=", 1)[1])))
    missing = [p for p in wanted if p not in done]
    if missing:
        pairs = spark.createDataFrame(missing, "unit string, study_year int")
        raw = raw_readings(spark, folder).where(
            F.col("unit").isin(*sorted({u for u, _ in missing}))
            & F.col("study_year").isin(*sorted({y for _, y in missing}))
        ).join(F.broadcast(pairs), ["unit", "study_year"], "left_semi")
        write_partitioned(reduced(raw, width_minutes), path, ["interval", "unit", "study_year"])
        label = interval_label(width_minutes)
        for u, y in missing:
            if path_exists(spark, f"{path}/interval={label}/unit={u}/study_year={y}"):
                write_marker(spark, f"{markers}/unit={u}/study_year={y}/_DONE")
    if not path_exists(spark, path):
        return spark.createDataFrame([], REDUCED_SCHEMA).select(*REDUCED_COLUMNS)
    out = read_reduced(spark, path, width_minutes)
    return out.where(F.col("unit").isin(*units) & F.col("study_year").between(lo, hi))


# Latest delivery per reading ----------------------------------------------------

def merge_latest(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Upsert raw readings into the latest-delivery table at ``target``.

    The table is partitioned by the reading's day. Only the days present in
    the batch are read, merged with the batch, written to a staging folder and
    then swapped in by dynamic partition overwrite; a first batch is written as it is. Keeping the greatest load
    time per channel and second is a pure function of the row set, so batches
    merge in any split and order to the same table.
    """
    incoming = rd.cleaned_rows(batch)
    exists = path_exists(spark, target)
    if exists:
        # One value for each day, as literals, so that other days' files aren't read.
        days = [row.day for row in incoming.select(F.to_date("ts").alias("day")).distinct().collect()]
        current = spark.read.parquet(target).where(F.col("day").isin(days)).select(*rd.CLEAN_COLUMNS)
        incoming = current.unionByName(incoming)
    rows = rd.keep_latest(incoming).withColumn("day", F.to_date("ts"))
    if exists:
        staging = run_folder(spark, target.rsplit("/", 1)[0], "latest")
        write_partitioned(rows, staging, ["day"])
        write_partitioned(spark.read.parquet(staging), target, ["day"], gathered=True)
        remove_path(spark, staging)
    else:
        write_partitioned(rows, target, ["day"])
    return spark.read.parquet(target)


def readings_redelivery_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Maintain the readings table keeping, per channel and second, the latest delivery."""
    target = f"{_store(spark, folder, store)}/readings_latest"
    merged = merge_latest(spark, Tables(spark, folder).meter_readings, target)
    return merged.select(*rd.CLEAN_COLUMNS)


# Load tables kept up to date -------------------------------------------------------

def _save_load_tables(spark: SparkSession, clean: DataFrame, base: str, unit: str, months: Sequence[dt.date] | None = None) -> None:
    """Make the hourly, daily and monthly load tables from cleaned readings, month by month.

    With ``months``, ``clean`` has all readings of these, and their parts of the tables are
    replaced. A row without a channel stands in each, so that a part that corrections have
    emptied is replaced, too.
    """
    marks = spark.createDataFrame([(month,) for month in months or []], "month date")

    def save(df: DataFrame, name: str, day: str) -> DataFrame:
        df = df.withColumn("month", F.trunc(day, "month")).unionByName(marks, allowMissingColumns=True)
        write_partitioned(df, f"{base}/{name}", ["month"])
        saved = spark.read.schema(df.schema).parquet(f"{base}/{name}").where("profile_id is not null")
        return saved if months is None else saved.where(F.col("month").isin(list(months)))

    hourly = save(rd.latest_hourly(clean).where(F.col("unit") == unit), "hourly", "day")
    daily = save(ls.daily_hourly_profiles(hourly, unit), "daily", "day")
    save(ls.monthly_load_profiles(daily), "monthly", "month_end")


def load_tables_refresh(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2010, 1, 1), unit: str = "A", store: str | None = None,
) -> DataFrame:
    """Bring the saved hourly, daily and monthly load tables up to date with what was loaded after ``since``.

    Where no tables are saved yet, they are first made from what was loaded until then. New
    deliveries name the months to make again, from all their readings, of which the latest
    of each channel and second counts. Every part of a table is made from the readings
    alone, so a run that was stopped can simply be repeated.

    Returns the monthly table. ``updated`` marks the rows whose channel and month have new
    readings.
    """
    base = f"{_store(spark, folder, store)}/load_tables/{unit}"
    raw = Tables(spark, folder).meter_readings
    clean = rd.cleaned_rows(raw)
    is_new = F.col("loaded_at") > F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    month = F.trunc(F.to_date("ts"), "month")
    complete = f"{base}/_COMPLETE"
    if not path_exists(spark, complete):
        _save_load_tables(spark, clean.where(~is_new), base, unit)
        write_marker(spark, complete)
    # One value for each month, as literals. A correction may have another unit than what it replaces.
    months = sorted(row.month for row in clean.where(is_new).select(month.alias("month")).distinct().collect())
    if months:
        touched = rd.cleaned_rows(raw.where(rd.near_months("ts", months))).where(month.isin(months))
        _save_load_tables(spark, touched, base, unit, months)
    keys = ["profile_id", "study_year", "month_end"]
    new = clean.where(is_new & (F.col("unit") == unit)).select("profile_id", "study_year", F.last_day(F.to_date("ts")).alias("month_end")).distinct()
    monthly = spark.read.parquet(f"{base}/monthly").where("profile_id is not null").select(*keys, *ls.HOURS)
    return monthly.join(new.withColumn("updated", F.lit(True)), keys, "left").fillna(False, ["updated"])


# Demand tables ------------------------------------------------------------------

DEMAND_TABLES = ("power", "period", "annual", "daytype", "seasonal")


def _publish(spark: SparkSession, df: DataFrame, base: str, name: str, years: list | None = None) -> tuple[DataFrame, list]:
    """Write a demand table by study year as Parquet and CSV.

    Returns the rows of ``years`` read back, and these years. Without them they are
    taken from what this run wrote, as the first table of a build settles them.
    """
    path, staging = f"{base}/{name}", None
    if years is None:
        staging = run_folder(spark, base, name)
        df.write.parquet(staging)
        df = spark.read.parquet(staging)
        years = [row.study_year for row in df.select("study_year").distinct().collect()]
    write_partitioned(df, path, ["study_year"])
    stored = spark.read.schema(df.schema).parquet(path).where(F.col("study_year").isin(years))
    write_partitioned(stored, f"{base}/csv/{name}", ["study_year"], "csv")
    if staging:
        remove_path(spark, staging)
    return stored, years


def demand_tables_build(
    spark: SparkSession, folder: str, years=None, interval: str = "M", store: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build and store power, period, annual, day-type and seasonal demand tables per study year.

    Each table is written, then read back to feed the next, so every stage
    starts from committed files rather than a long lineage. Returns the annual
    table of the built years.
    """
    base = f"{_store(spark, folder, store)}/demand/{interval}"
    power, built = _publish(spark, dm.channel_power(spark, folder, years, config), base, "power")
    periods, _ = _publish(spark, pw.period_power(power, interval, config), base, "period", built)
    out, _ = _publish(spark, pw.annual_demand(periods, interval, config), base, "annual", built)
    daytype, _ = _publish(spark, pw.daytype_demand(power, config), base, "daytype", built)
    _publish(spark, pw.seasonal_demand(daytype, config), base, "seasonal", built)
    return out.select(
        "recorder_id", "profile_id_i", "study_year", "interval", "kw_mean", "kw_std", "kva_mean",
        "kva_std", "valid_hours", "interval_hours_sum", "valid_obs_ratio",
    )


def read_demand_table(
    spark: SparkSession, store: str, name: str, year: int, interval: str = "M", fmt: str = "parquet"
) -> DataFrame:
    """One stored demand table for one study year (partition-pruned)."""
    if name not in DEMAND_TABLES:
        raise ValueError(f"unknown demand table {name!r}")
    base = f"{store.rstrip('/')}/demand/{interval}"
    df = spark.read.parquet(f"{base}/{name}")
    if fmt == "csv":
        df = spark.read.option("header", True).schema(df.schema).csv(f"{base}/csv/{name}")
    return df.where(F.col("study_year") == year)


# Load matrix ----------------------------------------------------------------------

def load_matrix_path(base: str, years, interval, aggregate: str, unit: str, drop_zero: bool) -> str:
    span = "all" if years is None else f"{int(years[0])}_{int(years[1])}"
    name = f"{span}_{interval or 'daily'}_{aggregate}_{unit}{'_nozero' if drop_zero else ''}"
    return f"{base}/load_matrix/{name}"


def load_matrix_build(
    spark: SparkSession, folder: str, years=None, interval: str | None = "M", aggregate: str = "mean",
    unit: str = "A", drop_zero: bool = False, store: str | None = None, overwrite: bool = False,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build, range-check and save the load matrix; reuse a saved one unless ``overwrite``.

    The matrix is written once to a staging folder, checked there (unless the
    aggregate is ``sum``) and only then moved to its keyed path; a failed
    check raises and publishes nothing.
    """
    base = _store(spark, folder, store)
    path = load_matrix_path(base, years, interval, aggregate, unit, drop_zero)
    if path_exists(spark, path) and not overwrite:
        return spark.read.parquet(path)
    daily = ls.daily_hourly_profiles(rd.resample_readings(raw_readings(spark, folder, unit, years), 60), unit)
    matrix = ls.load_matrix(daily, interval, aggregate, drop_zero)
    if interval is not None:
        matrix = matrix.select("profile_id", "study_year", "period_end", *ls.HOURS)
    staging = run_folder(spark, base, "load-matrix")
    matrix.write.parquet(staging)
    staged = spark.read.parquet(staging)
    try:
        if aggregate != "sum":
            ls.check_range(staged, config.range_low, config.range_high)
    except ValueError:
        remove_path(spark, staging)
        raise
    if path_exists(spark, path):
        remove_path(spark, path)
    rename_path(spark, staging, path)
    return spark.read.parquet(path)


def load_matrix_build_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The saved monthly matrix of summed current; sums have no range to keep to."""
    return load_matrix_build(spark, folder, aggregate="sum")


# Survey features -------------------------------------------------------------------

def survey_features_build(
    spark: SparkSession, folder: str, presets: Sequence[str] = ("appliance", "binned_base"),
    years=(1994, 2014), store: str | None = None, overwrite: bool = False,
) -> DataFrame:
    """Features of several presets over a year range, one row per channel, saved as CSV.

    Feature columns of whole numbers without a gap are stored as such. A saved table
    for the same presets and years is read back instead of being rebuilt, unless
    ``overwrite``.
    """
    base = _store(spark, folder, store)
    path = f"{base}/features/{'+'.join(presets)}_{int(years[0])}_{int(years[1])}"
    types = f"{path}_types"
    if overwrite or not path_exists(spark, types):
        table = narrow_integral(checkpointed(sv.survey_features(spark, folder, presets, years)))
        table.write.mode("overwrite").options(**CSV_WRITE).csv(path)
        # CSV has no types, so an empty table beside it keeps them.
        table.limit(0).write.mode("overwrite").parquet(types)
    schema = spark.read.parquet(types).schema
    return spark.read.option("header", True).schema(schema).csv(path).orderBy("study_year", "profile_id")


def survey_codebook(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Codebook of the number questions; saves their answers per questionnaire in the types it finds.

    The answers of a questionnaire are the table ``number_answers/<questionnaire_id>``.
    """
    base, t = _store(spark, folder, store), Tables(spark, folder)
    book = checkpointed(cb.number_codebook(t.respondents, t.answer_numbers, t.survey_questions))
    by_form: dict = {}
    for row in book.select("questionnaire_id", "column_no", "storage_type").collect():
        by_form.setdefault(row["questionnaire_id"], []).append(row)
    for form, rows in by_form.items():
        write_table(cb.typed_answers(t.respondents, t.answer_numbers, rows, form), f"{base}/number_answers/{form}")
    return book.drop("column_no")
