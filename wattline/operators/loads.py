"""Household loads: hourly kW per channel, peaks of groups, and a linear load model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.operators.power import measured_kw

# Share of the largest eigenvalue below which columns count as dependent.
DEPENDENT = 1e-10


def within_range(raw: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw readings with values outside the study's range taken as missing."""
    inside = F.col("value").between(config.range_low, config.range_high)
    return raw.withColumn("value", F.when(inside, F.col("value")))


def kw_hours(power: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid hours with a load: profile_id, study_year, ts and the mean ``kw`` of the hour's rows."""
    kw = measured_kw(config)
    valid = power.where((F.col("valid_calculated") == 1) & kw.isNotNull())
    return valid.groupBy(F.col("profile_id_i").alias("profile_id"), "study_year", "ts").agg(F.avg(kw).alias("kw"))


def load_summary(hours: DataFrame) -> DataFrame:
    """Per channel and study year: n_hours, mean_kw, peak_kw and load_factor, their quotient."""
    summed = hours.groupBy("profile_id", "study_year").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("kw").alias("mean_kw"), F.max("kw").alias("peak_kw")
    )
    factor = F.when(F.col("peak_kw") != 0, F.try_divide(F.col("mean_kw"), F.col("peak_kw")))
    return summed.withColumn("load_factor", factor)


def group_peak_demand(hours: DataFrame, index: DataFrame, fullness: float = 0.5) -> DataFrame:
    """Per study group, the hour of the highest mean load per channel, and the diversity behind it.

    ``hours`` are kW hours; ``index`` links channels to groups. An hour counts if it has at
    least ``fullness`` times the channels of the group's fullest hour, so a few channels that
    are left on air never make the peak. Of equal hours the earliest is taken. Loads are
    summed up per hour before a group is gathered, so a group holds its hours only.
    """
    members = index.select("group_id", "profile_id", "study_year").distinct()
    joined = hours.join(members, ["profile_id", "study_year"])
    by_hour = joined.groupBy("group_id", "study_year", "ts").agg(F.avg("kw").alias("demand"), F.count(F.lit(1)).alias("n"))
    fullest = F.max("n").over(Window.partitionBy("group_id", "study_year"))
    counted = by_hour.withColumn("fullest", fullest).where(F.col("n") >= F.col("fullest") * fullness)
    peaks = counted.groupBy("group_id", "study_year").agg(F.min(F.struct((-F.col("demand")).alias("below"), "ts", "n")).alias("peak"))
    own = joined.groupBy("group_id", "study_year", "profile_id").agg(F.max("kw").alias("kw"))
    own = own.groupBy("group_id", "study_year").agg(F.avg("kw").alias("own_peak_kw"))
    admd = 0.0 - F.col("peak.below")
    return peaks.join(own, ["group_id", "study_year"]).select(
        "group_id", "study_year", F.col("peak.ts").alias("peak_ts"), admd.alias("admd_kw"), F.col("peak.n").alias("n_channels"),
        "own_peak_kw", F.when(admd != 0, F.try_divide(F.col("own_peak_kw"), admd)).alias("diversity"),
    )


def least_squares(rows: DataFrame, target: str, terms: Sequence[str], fitted: str = "fitted") -> DataFrame:
    """``rows`` with the fitted value of ``target`` on a constant and ``terms``, all non-null numbers.

    One aggregation gives the means and covariances, and only these reach the driver.
    Terms are measured in their own standard deviations, so units don't matter. Terms that
    depend on others, or rows fewer than terms, leave the coefficients open but not the
    fitted values: the shortest solution is taken.
    """
    names = [target, *terms]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = rows.agg(
        *(F.avg(name).alias(f"mean{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs),
    ).first()
    if found["mean0"] is None:
        return rows.withColumn(fitted, F.lit(None).cast("double"))
    covariance = np.zeros((len(names), len(names)))
    for i, j in pairs:
        covariance[i, j] = covariance[j, i] = found[f"c{i}_{j}"]
    means = np.array([found[f"mean{i}"] for i in range(len(names))])
    spread = np.sqrt(np.diag(covariance))
    # A column that is constant but for rounding has no spread.
    spread = np.where(spread > 1e-12 * np.abs(means), spread, 0.0)[1:]
    scale = np.where(spread > 0, spread, 1.0)
    related = covariance[1:, 1:] / np.outer(scale, scale) * np.outer(spread > 0, spread > 0)
    weights = np.linalg.pinv(related, rcond=DEPENDENT, hermitian=True) @ (covariance[0, 1:] / scale * (spread > 0))
    value = F.lit(float(means[0]))
    for name, mean, unit, weight in zip(terms, means[1:], scale, weights):
        value = value + (F.col(name) - float(mean)) / float(unit) * float(weight)
    return rows.withColumn(fitted, value)
