"""Aligned power channels and the demand tables built on them.

Two meter generations are handled in one plan. Up to
``config.last_shared_voltage_year`` a logger's current channels share its
voltage channels, so every current reading is paired with each voltage
reading of the same recorder at the same hour. Later meters give each
circuit a block of channel ids ``v`` (V), ``v+1`` (A), ``v+2`` (kVA) and
``v+3`` (kW). What belongs together, a recorder or a block, is a group: its units are
gathered per hour in one aggregation. Readings that were shuffled by group and day
before they became hourly need no other exchange for that.

Demand statistics follow the study's conventions, which differ by table:
period tables include invalid hours and divide by calendar hours, day-type
tables divide by rows present, and seasonal tables average monthly statistics
without weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.time import day_type, period_end, period_hours, season
from wattline.operators.periods import fill_period_gaps

POWER_COLUMNS = [
    "recorder_id", "study_year", "ts", "profile_id_i", "value_i", "valid_i",
    "profile_id_v", "value_v", "valid_v", "value_kw", "valid_kw", "value_kva",
    "valid_kva", "kw_calculated", "valid_calculated",
]


# What the channels of an aligned group have in common: the recorder of older meters, the
# first channel id of a later meter's block.
GROUP = ["shared_recorder", "block"]
POWER_UNITS = ("A", "V", "kVA", "kW")


def with_groups(readings: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings of the power units with the columns of GROUP; one of the two is always null."""
    old = F.col("study_year") <= config.last_shared_voltage_year
    offsets = {"V": 0, "A": config.current_offset, "kVA": config.kva_offset, "kW": config.kw_offset}
    offset = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))[F.col("unit")]
    units = F.when(old, F.col("unit").isin("A", "V") & F.col("recorder_id").isNotNull()).otherwise(F.col("unit").isin(*POWER_UNITS))
    return readings.where(units).withColumn("shared_recorder", F.when(old, F.col("recorder_id"))).withColumn(
        "block", F.when(~old, F.col("profile_id") - offset)
    )


def channel_power(
    hourly: DataFrame, channels: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Current, voltage and power channels aligned per hour, with calculated kW.

    ``kw_calculated = value_v * value_i * 0.001`` is not masked;
    ``valid_calculated = valid_i * valid_v``. Measured kW and kVA are null for
    the older meters. There is a row for each pairing, also where a channel has several
    rows in an hour.
    """
    if not set(GROUP) <= set(hourly.columns):
        hourly = with_groups(hourly, config)
    old = F.col("study_year") <= config.last_shared_voltage_year
    volts = channels.where(F.col("unit_code") == config.voltage_unit_code).select(F.col("profile_id").alias("volt_id")).distinct()
    # Older voltage channels count if they are catalogued as such.
    asked = old & (F.col("unit") == "V")
    known = hourly.join(volts, asked & (F.col("profile_id") == F.col("volt_id")), "left").where(~asked | F.col("volt_id").isNotNull())
    one = F.struct("recorder_id", "profile_id", "value", "valid")
    of = lambda unit: F.collect_list(F.when(F.col("unit") == unit, one)).alias(unit)
    hours = known.groupBy("study_year", "day", *GROUP, F.col("bucket_start").alias("ts")).agg(*map(of, POWER_UNITS))
    none = F.array(F.lit(None).cast(hours.schema["kW"].dataType.elementType))
    pairs = hours.select("study_year", "ts", *POWER_UNITS)
    for unit, suffix in (("A", "i"), ("V", "v"), ("kVA", "kva"), ("kW", "kw")):
        rows = F.col(unit) if unit in ("A", "V") else F.when(old, none).otherwise(F.col(unit))
        names = [f"{field}_{suffix}" for field in ("recorder_id", "profile_id", "value", "valid")]
        pairs = pairs.select(*(name for name in pairs.columns if name != unit), F.inline(rows).alias(*names))
    return pairs.select(
        F.when(old, F.col("recorder_id_i")).otherwise(F.col("recorder_id_kw")).alias("recorder_id"),
        *(name for name in POWER_COLUMNS if name in pairs.columns),
    ).withColumn(
        "kw_calculated", F.col("value_v") * F.col("value_i") * F.lit(0.001)
    ).withColumn("valid_calculated", (F.col("valid_i") * F.col("valid_v")).cast("int"))


def measured_kw(config: StudyConfig):
    """Measured kW on later meters, calculated kW on older ones (by year, not per row)."""
    return F.when(
        F.col("study_year") <= config.last_shared_voltage_year, F.col("kw_calculated")
    ).otherwise(F.col("value_kw"))


def period_power(power: DataFrame, interval: str = "M", config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per recorder, current channel and period: means, sums and valid share of calendar hours.

    Invalid hours are included. Empty periods between a pair's first and last
    one get rows with zero sums and null means; measured kW stays null on the
    older meters.
    """
    keys = ["recorder_id", "profile_id_i", "study_year"]
    agg = (
        power.withColumn("period_end", period_end(F.to_date("ts"), interval))
        .groupBy(*keys, "period_end")
        .agg(
            F.avg("value_i").alias("mean_i"),
            F.avg("value_v").alias("mean_v"),
            F.avg("value_kva").alias("mean_kva"),
            F.sum("value_kw").alias("sum_kw"),
            F.sum("kw_calculated").alias("sum_kw_calculated"),
            F.sum("valid_calculated").cast("long").alias("valid_hours"),
        )
    )
    filled = fill_period_gaps(agg, keys, "period_end", interval, {})
    old = F.col("study_year") <= config.last_shared_voltage_year
    hours = period_hours(F.col("period_end"), interval)
    return filled.select(
        *keys, "period_end", "mean_i", "mean_v", "mean_kva",
        F.when(old, F.lit(None).cast("double")).otherwise(F.coalesce("sum_kw", F.lit(0.0))).alias("sum_kw"),
        F.coalesce("sum_kw_calculated", F.lit(0.0)).alias("sum_kw_calculated"),
        F.coalesce("valid_hours", F.lit(0).cast("long")).alias("valid_hours"),
        hours.alias("interval_hours"),
    ).withColumn("valid_obs_ratio", F.col("valid_hours") / F.col("interval_hours"))


def annual_demand(
    periods: DataFrame, interval: str = "M", config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per recorder, current channel and year: mean and sample std of period kW and kVA."""
    kw = F.when(
        F.col("study_year") <= config.last_shared_voltage_year, F.col("sum_kw_calculated")
    ).otherwise(F.col("sum_kw"))
    return (
        periods.groupBy("recorder_id", "profile_id_i", "study_year")
        .agg(
            F.avg(kw).alias("kw_mean"),
            F.stddev_samp(kw).alias("kw_std"),
            F.avg("mean_kva").alias("kva_mean"),
            F.stddev_samp("mean_kva").alias("kva_std"),
            F.sum("valid_hours").cast("long").alias("valid_hours"),
            F.sum("interval_hours").cast("long").alias("interval_hours_sum"),
        )
        .withColumn("valid_obs_ratio", F.try_divide(F.col("valid_hours"), F.col("interval_hours_sum")))
        .withColumn("interval", F.lit(interval))
        .select(
            "recorder_id", "profile_id_i", "study_year", "interval", "kw_mean", "kw_std",
            "kva_mean", "kva_std", "valid_hours", "interval_hours_sum", "valid_obs_ratio",
        )
    )


def daytype_demand(power: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per current channel, month, day type and hour: kW and kVA mean and std, hour counts."""
    day = F.to_date("ts")
    kw = measured_kw(config)
    return (
        power.select(
            "profile_id_i", "study_year",
            F.month(day).alias("month"), day_type(day).alias("daytype"),
            F.hour("ts").alias("hour"),
            kw.alias("_kw"), "value_kva", "valid_calculated",
        )
        .groupBy("profile_id_i", "study_year", "month", "daytype", "hour")
        .agg(
            F.avg("_kw").alias("kw_mean"),
            F.stddev_samp("_kw").alias("kw_std"),
            F.avg("value_kva").alias("kva_mean"),
            F.stddev_samp("value_kva").alias("kva_std"),
            F.coalesce(F.sum("valid_calculated"), F.lit(0)).cast("long").alias("valid_hours"),
            F.count(F.lit(1)).alias("total_hours"),
        )
        .withColumn("valid_obs_ratio", F.try_divide(F.col("valid_hours"), F.col("total_hours")))
    )


def seasonal_demand(daytype: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unweighted means of monthly day-type statistics per season; counts are summed."""
    return (
        daytype.withColumn("season", season("month", config.high_season_months))
        .groupBy("profile_id_i", "study_year", "season", "daytype", "hour")
        .agg(
            F.avg("kw_mean").alias("kw_mean"),
            F.avg("kw_std").alias("kw_std"),
            F.sum("valid_hours").cast("long").alias("valid_hours"),
            F.avg("valid_obs_ratio").alias("valid_obs_ratio"),
            F.sum("total_hours").cast("long").alias("total_hours"),
        )
    )


def monthly_peak_hour(power: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per current channel and month, the earliest hour of highest valid kW and its value.

    A ``min`` over ``(-kW, ts)`` picks the peak and breaks ties by time in a
    single hash aggregate with map-side combining.
    """
    kw = measured_kw(config)
    best = (
        power.where((F.col("valid_calculated") == 1) & kw.isNotNull())
        .groupBy(
            "profile_id_i", "study_year", F.last_day(F.to_date("ts")).alias("month_end")
        )
        .agg(F.min(F.struct((-kw).alias("neg_kw"), F.col("ts").alias("ts"))).alias("_b"))
    )
    return best.select(
        "profile_id_i", "study_year", "month_end",
        F.col("_b.ts").alias("peak_ts"), (-F.col("_b.neg_kw")).alias("peak_kw"),
    )


def top_channels_by_energy(
    power: DataFrame, k: int = 10, config: StudyConfig = DEFAULT_CONFIG, salt_buckets: int = 64
) -> DataFrame:
    """The ``k`` current channels with the largest summed hourly kW per study year.

    Ranking runs in two steps so no task ever holds all channels of a year:
    first within ``salt_buckets`` hash slices of the channels of each year,
    keeping each slice's top ``k``; then over those at most
    ``k * salt_buckets`` candidates per year. Every channel is ranked in the
    first step, so the result is exact.
    """
    energy = power.groupBy("profile_id_i", "study_year").agg(F.sum(measured_kw(config)).alias("energy_kwh"))
    order = [F.col("energy_kwh").desc_nulls_last(), F.col("profile_id_i").asc()]
    salted = energy.withColumn("_slice", F.pmod(F.xxhash64("profile_id_i"), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("study_year", "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("study_year").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.select("study_year", F.col("rank").cast("int"), "profile_id_i", "energy_kwh")


def period_totals(
    hourly: DataFrame, interval: str = "M", config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per channel, unit, study year and period: sum (kW, kVA) or mean of valid values.

    Empty periods between the channel's first and last ones are filled: value
    0 for summed units, null for averaged ones, counts 0.
    """
    value = F.when(F.col("valid") == 1, F.col("value"))
    summed = F.col("unit").isin(*config.summed_units)
    keys = ["profile_id", "unit", "study_year"]
    agg = (
        hourly.withColumn("period_end", period_end("day", interval))
        .groupBy(*keys, "period_end")
        .agg(
            F.sum(value).alias("_sum"),
            F.avg(value).alias("_avg"),
            F.count(F.when(F.col("valid") == 1, F.lit(1))).alias("valid_hours"),
            F.count(F.lit(1)).alias("total_hours"),
        )
        .select(
            *keys, "period_end",
            F.when(summed, F.coalesce("_sum", F.lit(0.0))).otherwise(F.col("_avg")).alias("value"),
            "valid_hours", "total_hours",
        )
    )
    zero = F.lit(0).cast("long")
    return fill_period_gaps(
        agg, keys, "period_end", interval,
        {"value": F.when(summed, F.lit(0.0)), "valid_hours": zero, "total_hours": zero},
    ).select(*keys, "period_end", "value", "valid_hours", "total_hours")


def annual_weighted_mean(totals: DataFrame, index: DataFrame) -> DataFrame:
    """Valid-hour weighted mean of period values and valid share, with survey answer ids.

    Channels with several answers give a row per answer; channels with none,
    or missing from the index, get answer 0.
    """
    annual = totals.groupBy("profile_id", "unit", "study_year").agg(
        F.try_divide(F.sum(F.col("value") * F.col("valid_hours")), F.sum("valid_hours")).alias(
            "value_mean"
        ),
        F.try_divide(F.sum("valid_hours"), F.sum("total_hours")).alias("valid_share"),
    )
    answers = index.select("profile_id", "answer_id").distinct()
    return annual.join(answers, "profile_id", "left").select(
        "profile_id", "unit", "study_year",
        F.coalesce("answer_id", F.lit(0).cast("long")).alias("answer_id"),
        "value_mean", "valid_share",
    )
