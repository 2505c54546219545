"""Cleaning and resampling of raw five-minute meter readings.

Raw rows are deduplicated on all their columns, then cleaned: timestamps are
rounded to the second (halves to even), NaN values become null and the text
flag becomes a 0/1 validity. Deduplication and bucketing share one shuffle:
rows are hash-partitioned by channel, study year and day, which clusters every
exact repeat and every bucket in the same task, so the distinct, the bucket
aggregate and any later per-channel-day aggregate run without another
exchange. Partitioning by day, not by channel, keeps a logger that holds a
large share of all rows spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_to_width,
    round_to_second,
    to_micros,
)
from wattline.functions.values import masked, nan_to_null, valid_from_flag
from wattline.sources.tables import READING_COLUMNS

# More of them in one task take gigabytes of its memory, or spill.
ROWS_A_TASK = 500_000
BUCKET_KEYS = ["recorder_id", "profile_id", "unit", "study_year", "bucket_start"]
CHANNEL_YEAR = ["profile_id", "study_year"]
CHANNEL_DAY = [*CHANNEL_YEAR, "day"]
CLEAN_COLUMNS = [
    "recorder_id", "profile_id", "ts", "value", "valid", "unit", "study_year",
    "source_file", "loaded_at",
]


def with_clean_columns(raw: DataFrame) -> DataFrame:
    """Add ``ts_clean``, ``value_clean`` and ``valid`` beside the raw columns."""
    return (
        raw.withColumn("ts_clean", round_to_second("ts"))
        .withColumn("value_clean", nan_to_null("value"))
        .withColumn("valid", valid_from_flag("valid_flag"))
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` into as many parts as their number asks for.

    Readings compress so well that parts which are small on disk hold millions of rows.
    So the parts go by rows, which Parquet files tell without being read.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_A_TASK + 1)
    return df.repartition(parts, *keys)


def distinct_rows(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Drop rows equal in every column, clustering the shuffle on ``cluster_by``.

    Extra columns must be functions of the raw ones, so equality on all columns
    is equality on the raw row. The hash partitioning on ``cluster_by`` also
    satisfies any later aggregate grouped by a superset of those columns.
    """
    return spread(df, cluster_by).distinct()


def clean_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, cleaned; ``ts`` rounded, ``value`` NaN-free, ``valid`` 0/1."""
    df = distinct_rows(raw.withColumn("day", F.to_date(round_to_second("ts"))), CHANNEL_DAY)
    return with_clean_columns(df).select(
        "recorder_id", "profile_id", F.col("ts_clean").alias("ts"),
        F.col("value_clean").alias("value"), "valid", "unit", "study_year",
        "source_file", "loaded_at",
    )


def resample_readings(raw: DataFrame, width_minutes: int = 60, cluster_by: Sequence[str] = ("profile_id",)) -> DataFrame:
    """Mean per recorder, channel, unit, study year and bucket of ``width_minutes``.

    Invalid readings are averaged in; the bucket is valid only if every row in
    it is (rows with a null value count for validity). Buckets without a
    non-null value are dropped. A null recorder id is a group of its own.
    Output keeps a ``day`` column (date of the bucket) for later daily work.

    The one shuffle is by ``cluster_by``, study year and day, so later work by these needs
    no other. They are columns of ``raw``; those beyond the readings' own have to follow
    from a row's recorder, channel, unit and study year, and are kept.
    """
    extra = [name for name in cluster_by if name not in BUCKET_KEYS]
    # What follows from the raw columns is added after the shuffle, which it would only widen.
    df = distinct_rows(raw.withColumn("day", F.to_date(round_to_second("ts"))), [*cluster_by, "study_year", "day"])
    return bucket_means(with_clean_columns(df).withColumn("bucket_start", floor_to_width("ts_clean", width_minutes)), extra)


def bucket_means(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Mean ``value_clean`` and lowest ``valid`` of each bucket that has a value."""
    return (
        df.groupBy(*BUCKET_KEYS, "day", *extra)
        .agg(
            F.avg("value_clean").alias("value"),
            F.min("valid").alias("valid"),
            F.count("value_clean").alias("_n_values"),
        )
        .where(F.col("_n_values") > 0)
        .drop("_n_values")
    )


def hourly_readings(raw: DataFrame) -> DataFrame:
    """Hourly readings: ``resample_readings`` with one-hour buckets."""
    return resample_readings(raw, 60)


def one_reading_per_slot(raw: DataFrame, unit: str | None = "A", year: int | None = None) -> DataFrame:
    """One reading per channel and rounded timestamp: valid first, then lowest value.

    A null value is kept only when the rows that count have no other. Three plain
    aggregates make the choice, so it is a hash aggregate with map-side combining;
    exact repeats cannot change it, so no distinct pass is needed. ``unit`` and
    ``year`` filter the scan; ``None`` keeps all.
    """
    if unit is not None:
        raw = raw.where(F.col("unit") == unit)
    if year is not None:
        raw = raw.where(F.col("study_year") == year)
    best = with_clean_columns(raw).groupBy("profile_id", F.col("ts_clean").alias("ts")).agg(
        F.max("valid").alias("valid"),
        F.min(F.when(F.col("valid") == 1, F.col("value_clean"))).alias("of_valid"),
        F.min("value_clean").alias("of_all"),
    )
    value = F.when(F.col("valid") == 1, F.col("of_valid")).otherwise(F.col("of_all"))
    return best.select("profile_id", "ts", value.alias("value"), "valid")


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Cleaned readings (rounded ``ts``, NaN-free ``value``, 0/1 ``valid``) with a key, not deduplicated."""
    return (
        with_clean_columns(raw)
        .where(F.col("profile_id").isNotNull() & F.col("ts").isNotNull())
        .select(
            "recorder_id", "profile_id", F.col("ts_clean").alias("ts"),
            F.col("value_clean").alias("value"), "valid", "unit", "study_year",
            "source_file", "loaded_at",
        )
    )


def keep_latest(clean: DataFrame) -> DataFrame:
    """Per channel and second keep the cleaned rows with the greatest ``loaded_at``, once each.

    Rows tied on ``loaded_at`` are all kept. The rule is a pure function of the
    set of rows, so merging batches in any split or order gives the same
    table. Rows are clustered by channel and day once; the latest time per
    key, the filter and the final distinct all run in that layout.
    """
    df = spread(clean.withColumn("day", F.to_date("ts")), ["profile_id", "day"])
    latest = F.max("loaded_at").over(Window.partitionBy("profile_id", "day", "ts"))
    kept = df.withColumn("_latest", latest).where(F.col("loaded_at") == F.col("_latest"))
    return kept.select(*CLEAN_COLUMNS, "day").distinct().drop("day")


def latest_delivery(raw: DataFrame) -> DataFrame:
    """Raw readings cleaned, keeping per channel and second only the latest delivery."""
    return keep_latest(cleaned_rows(raw))


def near_months(ts: str, months: Sequence[dt.date]) -> Column:
    """Whether raw timestamps lie in one of ``months`` (given by their first days), or a second before.

    Plain comparisons, which Parquet files can be skipped by.
    """
    at = lambda day, back=0: F.lit(str(dt.datetime.combine(day, dt.time()) - dt.timedelta(seconds=back))).cast("timestamp_ntz")
    following = lambda day: (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return reduce(or_, ((F.col(ts) >= at(day, 1)) & (F.col(ts) < at(following(day))) for day in months))


def latest_hourly(clean: DataFrame) -> DataFrame:
    """Hourly readings made from the latest delivery of each channel and second of ``clean`` rows."""
    df = keep_latest(clean).withColumn("bucket_start", floor_to_width("ts", 60)).withColumn("day", F.to_date("bucket_start"))
    return bucket_means(df.withColumnRenamed("value", "value_clean"))


def correction_impact(raw: DataFrame) -> DataFrame:
    """Per channel and month with a changed value, how far re-deliveries moved the mean.

    A slot is a channel's second. It is told by the mean of the valid values of its first
    delivery and of its last one, and has changed when these differ, a missing one included.
    """
    keys = ["profile_id", "unit", "study_year"]
    clean = distinct_rows(cleaned_rows(raw).withColumn("day", F.to_date("ts")), CHANNEL_DAY)
    deliveries = clean.groupBy(*keys, "day", "ts", "loaded_at").agg(F.avg(masked("value", "valid")).alias("value"))
    slots = deliveries.groupBy(*keys, "day", "ts").agg(
        F.min_by("value", "loaded_at").alias("before"), F.max_by("value", "loaded_at").alias("after")
    )
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    months = slots.groupBy(*keys, F.last_day("day").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_slots"), F.count_if(changed).alias("n_changed"),
        F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
    )
    return months.where("n_changed > 0")


def channel_outages(raw: DataFrame, threshold_minutes: float = 30.0) -> DataFrame:
    """Gaps longer than the threshold between a channel's consecutive readings.

    Readings that far apart never share a slot of time as wide as the threshold, so the
    first and last one of each slot are enough to find every gap. These are aggregated
    where the readings are, and a channel's year has only so many slots to put in order.
    """
    second = MICROS_PER_MINUTE // 60
    width = max(1, int(threshold_minutes * 60)) * second
    times = raw.where(F.col("ts").isNotNull()).select(*CHANNEL_YEAR, round_to_second("ts").alias("ts"))
    slots = times.groupBy(*CHANNEL_YEAR, F.floor(to_micros("ts") / F.lit(width)).alias("slot")).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy(*CHANNEL_YEAR).orderBy("slot"))
    minutes = (to_micros("gap_end") - to_micros("gap_start")) / F.lit(float(MICROS_PER_MINUTE))
    gaps = slots.withColumn("gap_start", before).select(*CHANNEL_YEAR, "gap_start", "gap_end", minutes.alias("gap_minutes"))
    return gaps.where(F.col("gap_minutes") > F.lit(float(threshold_minutes)))


def readings_quality_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, invalid flags, missing and negative values, time range.

    One aggregate over all columns gives each distinct row with its multiplicity;
    a second, much smaller aggregate per file derives every measure from that.
    """
    distinct = raw.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    lag_days = F.floor(
        (to_micros("loaded_at") - to_micros("ts")) / F.lit(float(MICROS_PER_DAY))
    ).cast("long")
    return distinct.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(valid_from_flag("valid_flag") == 0, n).otherwise(0)).cast("long").alias("n_invalid"),
        F.sum(F.when(nan_to_null("value").isNull(), n).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.when(F.col("value") < 0, n).otherwise(0)).cast("long").alias("n_negative"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.max(lag_days).alias("max_lag_days"),
    )


def late_arrival_report(raw: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per unit and study year: rows, rows loaded more than ``lag_days`` after their month ended."""
    month_end = F.to_timestamp_ntz(F.date_add(F.last_day(F.to_date("ts")), 1))
    lag_us = to_micros("loaded_at") - to_micros(month_end)
    late = lag_us > F.lit(lag_days * MICROS_PER_DAY)
    whole_days = F.floor(lag_us / F.lit(float(MICROS_PER_DAY))).cast("long")
    return raw.groupBy("unit", "study_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.coalesce(F.greatest(F.max(whole_days), F.lit(0).cast("long")), F.lit(0).cast("long")).alias(
            "max_lag_days"
        ),
    )


def channel_catalog_check(raw: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels with readings but no catalogue row, and catalogued channels with no readings."""
    counts = raw.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    cat = channels.where(F.col("profile_id").isNotNull()).select("profile_id").distinct().withColumn(
        "_cat", F.lit(True)
    )
    both = counts.join(cat, "profile_id", "full")
    return both.where(F.col("n_readings").isNull() | F.col("_cat").isNull()).select(
        "profile_id",
        F.when(F.col("_cat").isNull(), "no_catalog").otherwise("no_readings").alias("issue"),
        F.coalesce("n_readings", F.lit(0).cast("long")).alias("n_readings"),
    )


def unit_mismatch_check(raw: DataFrame, channels: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings whose unit differs from their catalogued channel's unit code.

    Readings are counted per channel and unit before the join, so only one row
    per channel and unit meets the catalogue.
    """
    counts = raw.groupBy("profile_id", "unit").agg(F.count(F.lit(1)).alias("n_rows"))
    code_map = F.create_map(*[x for k, v in sorted(config.unit_codes.items()) for x in (F.lit(k), F.lit(v))])
    cat = channels.select("profile_id", "unit_code").distinct()
    joined = counts.join(cat, "profile_id")
    expected = F.try_element_at(code_map, F.col("unit_code"))
    return joined.where(~F.col("unit").eqNullSafe(expected)).select(
        "profile_id", "unit", "unit_code", "n_rows"
    )


def validate_readings(raw: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``reject_reason``: null for a good row, else why it is quarantined."""
    return raw.withColumn(
        "reject_reason",
        F.when(F.col("profile_id").isNull(), "null profile_id")
        .when(F.col("ts").isNull(), "null ts")
        .when(~F.coalesce(F.col("unit").isin(*config.units), F.lit(False)), "unknown unit")
        .when(
            F.col("study_year").isNull()
            | (F.col("study_year") < config.first_year)
            | (F.col("study_year") > config.last_year),
            "study year out of range",
        ),
    )


def masked_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly rows with invalid values masked to null (rows kept)."""
    return hourly.withColumn("value", masked("value", "valid"))
