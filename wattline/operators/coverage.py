"""Data coverage of hourly readings: per hour, per channel and in summary.

Denominators (all channels, or all hours, seen in the input) are computed
once as scalar subqueries (``DataFrame.scalar``), so no table is joined to a
one-row total and nothing but the plan reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.values import masked


def _valid_value(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("_value", masked("value", "valid"))


def coverage_by_time(hourly: DataFrame) -> DataFrame:
    """Per hour: channels with a valid value / channels with any hourly row."""
    df = _valid_value(hourly)
    total = df.select(F.count_distinct("profile_id")).scalar()
    return df.groupBy("bucket_start").agg(
        (F.count_distinct(F.when(F.col("_value").isNotNull(), F.col("profile_id"))) / total).alias(
            "coverage"
        )
    )


def coverage_by_profile(hourly: DataFrame) -> DataFrame:
    """Per channel: hours with a valid value / distinct hours seen on any channel."""
    df = _valid_value(hourly)
    total = df.select(F.count_distinct("bucket_start")).scalar()
    return df.groupBy("profile_id").agg(
        (F.count_distinct(F.when(F.col("_value").isNotNull(), F.col("bucket_start"))) / total).alias(
            "coverage"
        )
    )


def coverage_summary(hourly: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Percentages of channels and of hours whose coverage is strictly above ``threshold``."""
    t = F.lit(float(threshold))
    by_profile = coverage_by_profile(hourly).agg(
        (F.lit(100.0) * F.avg((F.col("coverage") > t).cast("double"))).alias("pct_profiles")
    )
    by_time = coverage_by_time(hourly).agg(
        (F.lit(100.0) * F.avg((F.col("coverage") > t).cast("double"))).alias("pct_hours")
    )
    return by_profile.select("pct_profiles", by_time.select("pct_hours").scalar().alias("pct_hours"))


def profile_matrix(slots: DataFrame, profile_ids: list) -> DataFrame:
    """Timestamp by channel matrices of masked values and of validity.

    ``slots`` holds one reading per channel and timestamp
    (``readings.one_reading_per_slot``). The channel list is explicit and
    bounded by the caller; columns are ``value_<id>`` and ``valid_<id>``,
    filled by one conditional aggregation grouped by timestamp.
    """
    ids = [int(p) for p in profile_ids]
    df = slots.where(F.col("profile_id").isin(ids)).withColumn("_value", masked("value", "valid"))
    aggs = []
    for p in ids:
        hit = F.col("profile_id") == p
        aggs.append(F.max(F.when(hit, F.col("_value"))).alias(f"value_{p}"))
        aggs.append(F.max(F.when(hit, F.col("valid"))).alias(f"valid_{p}"))
    return df.groupBy("ts").agg(*aggs)
