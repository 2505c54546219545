"""Hourly series of single channels: stretches of zero load, and series without gaps.

Both work on a channel's hours of one study year, at most some thousands of
rows, so a window over them stays small however many channels there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.time import MICROS_PER_HOUR, day_type, floor_to_hour, from_micros, round_to_second, to_micros
from wattline.functions.values import nan_to_null
from wattline.operators.readings import resample_readings

CHANNEL_YEAR = ["profile_id", "study_year"]


def dead_circuit_runs(raw: DataFrame, least_hours: int = 24) -> DataFrame:
    """Stretches of ``least_hours`` or more in which a channel reads exactly zero.

    An hour counts as dead when all its non-null readings are 0. Hours without
    readings neither end a stretch nor add to ``n_hours``. ``open_end`` tells that
    the channel has no later hour in the study year.
    """
    value = nan_to_null("value")
    hours = (
        raw.groupBy(*CHANNEL_YEAR, floor_to_hour(round_to_second("ts")).alias("hour"))
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .where(F.col("low").isNotNull())
        .withColumn("dead", (F.col("low") == 0) & (F.col("high") == 0))
    )
    in_order = Window.partitionBy(*CHANNEL_YEAR).orderBy("hour")
    # Dead hours of one stretch have the same number of live hours before them.
    runs = hours.withColumn("live_before", F.count_if(~F.col("dead")).over(in_order)).withColumn(
        "is_last", F.lead("hour").over(in_order).isNull()
    )
    return (
        runs.where("dead").groupBy(*CHANNEL_YEAR, "live_before")
        .agg(
            F.min("hour").alias("run_start"), F.max("hour").alias("run_end"),
            F.count(F.lit(1)).alias("n_hours"), F.bool_or("is_last").alias("open_end"),
        )
        .where(F.col("n_hours") >= least_hours)
        .drop("live_before")
    )


def valid_hours(raw: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each hour a channel has, with the mean ``own`` of its valid values within the study's range."""
    in_range = F.col("value").between(config.range_low, config.range_high)
    hourly = resample_readings(raw.withColumn("value", F.when(in_range, F.col("value"))), 60)
    return hourly.repartition(*CHANNEL_YEAR).groupBy(*CHANNEL_YEAR, "bucket_start").agg(
        F.avg(F.when(F.col("valid") == 1, F.col("value"))).alias("own")
    )


def clock_shifts(hours: DataFrame) -> DataFrame:
    """By how many hours each channel's daily curve must move to fit the others of its study year.

    ``hours`` are valid hours. A curve is the mean load at each hour of day in units of
    their mean; channels that lack an hour of day, or use nothing, have none. It is compared
    with the mean of all other curves, which is the sum of all without its own, so curves
    never meet in pairs. Of equal fits the shift nearest 0 counts, then the positive one.
    """
    means = hours.groupBy(*CHANNEL_YEAR, F.hour("bucket_start").alias("hour")).agg(F.avg("own").alias("mean")).where("mean is not null")
    at = lambda h: F.max(F.when(F.col("hour") == h, F.col("mean")))
    vectors = means.groupBy(*CHANNEL_YEAR).agg(F.array(*map(at, range(24))).alias("means"), F.count(F.lit(1)).alias("n"), F.avg("mean").alias("level"))
    curves = vectors.where((F.col("n") == 24) & (F.col("level") != 0)).select(
        *CHANNEL_YEAR, F.transform("means", lambda x: x / F.col("level")).alias("curve")
    )
    sums = curves.groupBy("study_year").agg(F.count(F.lit(1)).alias("n_curves"), *(F.sum(F.get("curve", F.lit(h))).alias(f"s{h}") for h in range(24)))
    total = sums.select("study_year", "n_curves", F.array(*(f"s{h}" for h in range(24))).alias("total"))
    joined = curves.join(total, "study_year").withColumn("n_others", F.col("n_curves") - 1)
    others = F.zip_with("total", "curve", lambda t, c: F.try_divide(t - c, F.col("n_others")))
    flat = lambda name: F.array_max(name) - F.array_min(name) < 1e-12
    centred = lambda name: F.transform(name, lambda x: x - F.aggregate(name, F.lit(0.0), lambda a, b: a + b) / 24)
    sides = joined.withColumn("others", others).withColumn("known", (F.col("n_others") > 0) & ~flat("curve") & ~flat("others"))
    sides = sides.select(*CHANNEL_YEAR, "n_others", "known", centred("curve").alias("c"), centred("others").alias("o"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
    sides = sides.withColumn("norm", F.sqrt(dot("c", "c") * dot("o", "o")))

    def fit(shift: int):
        turned = F.concat(F.slice("c", shift % 24 + 1, 24), F.slice("c", 1, shift % 24)) if shift % 24 else F.col("c")
        value = F.try_divide(dot("o", turned), F.col("norm"))
        # Fits that differ by rounding only are ties, which the order of shifts settles.
        order = F.lit(2 * abs(shift) + (shift < 0))
        return F.struct((-F.round(value, 12)).alias("below"), order.alias("order"), F.lit(shift).alias("shift"), value.alias("fit"))

    shifts = F.array(*map(fit, range(-11, 13)))
    best = F.when(F.col("known"), F.array_min(shifts))
    return sides.withColumn("best", best).select(
        *CHANNEL_YEAR, "n_others", F.col("best.shift").alias("shift_hours"), F.col("best.fit").alias("best_fit"),
        F.when(F.col("known"), F.try_divide(dot("o", "c"), F.col("norm"))).alias("fit_unshifted"),
    )


def hourly_load_filled(raw: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """A value for every hour from a channel's first to its last one in a study year.

    Readings outside the study's range count as missing. ``source`` names where a
    value comes from: ``measured``; ``day_type``, the channel's mean at that hour on
    such days of the month; ``hour``, its mean at that hour in the study year; or
    ``none``. Means are taken over measured hours only.
    """
    known = valid_hours(raw, config)
    # Each hour also stands for the missing ones up to the next.
    start = to_micros("bucket_start")
    following = F.lead(start).over(Window.partitionBy(*CHANNEL_YEAR).orderBy("bucket_start"))
    last = F.coalesce(following - MICROS_PER_HOUR, start)
    every = known.withColumn("last", last).select(
        *CHANNEL_YEAR, "own", start.alias("start"),
        F.explode(F.sequence(start, F.col("last"), F.lit(MICROS_PER_HOUR).cast("long"))).alias("at"),
    )
    hours = every.select(
        *CHANNEL_YEAR, from_micros("at").alias("ts"), F.when(F.col("at") == F.col("start"), F.col("own")).alias("own")
    )
    hours = hours.withColumns({"hour": F.hour("ts"), "month": F.last_day(F.to_date("ts")), "kind": day_type("ts")})
    like_day = F.avg("own").over(Window.partitionBy(*CHANNEL_YEAR, "hour", "month", "kind"))
    like_hour = F.avg("own").over(Window.partitionBy(*CHANNEL_YEAR, "hour"))
    found = hours.withColumns({"of_days": like_day, "of_hours": like_hour})
    source = (
        F.when(F.col("own").isNotNull(), "measured").when(F.col("of_days").isNotNull(), "day_type")
        .when(F.col("of_hours").isNotNull(), "hour").otherwise("none")
    )
    return found.select(*CHANNEL_YEAR, "ts", F.coalesce("own", "of_days", "of_hours").alias("value"), source.alias("source"))
