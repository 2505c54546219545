"""Demand jobs: aligned power, period, annual, day-type and seasonal demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.operators import power as pw
from wattline.operators import readings as rd
from wattline.plans.metering import HOURLY_CTE_SQL, hourly, raw_readings
from wattline.plans.sites import HOUSEHOLD_INDEX_CTE_SQL, household_index, household_index_geo
from wattline.sources.tables import Tables


def channel_power(spark: SparkSession, folder: str, years=None, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly current, voltage and power aligned per meter, for both meter generations."""
    return aligned(spark, folder, raw_readings(spark, folder, None, years), config)


def aligned(spark: SparkSession, folder: str, raw: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Channel power of ``raw`` readings, from one scan and one shuffle of them."""
    hours = rd.resample_readings(pw.with_groups(raw, config), 60, cluster_by=pw.GROUP)
    return pw.channel_power(hours, Tables(spark, folder).meter_channels, config).select(*pw.POWER_COLUMNS)


def period_power(spark: SparkSession, folder: str, interval: str = "M") -> DataFrame:
    """Per recorder, current channel and period: means, sums and valid share of calendar hours."""
    return pw.period_power(channel_power(spark, folder), interval)


def annual_demand(spark: SparkSession, folder: str, interval: str = "M") -> DataFrame:
    """Per recorder, current channel and year: mean and spread of period kW and kVA."""
    return pw.annual_demand(period_power(spark, folder, interval), interval)


def daytype_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per current channel, month, day type and hour: kW and kVA statistics."""
    return pw.daytype_demand(channel_power(spark, folder))


def seasonal_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per current channel, season, day type and hour: unweighted monthly statistics."""
    return pw.seasonal_demand(daytype_demand(spark, folder))


def monthly_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of highest valid kW per current channel and month."""
    return pw.monthly_peak_hour(channel_power(spark, folder))


def top_channels_by_energy(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` current channels with the most summed hourly kW in each study year."""
    return pw.top_channels_by_energy(channel_power(spark, folder), k)


def period_totals(spark: SparkSession, folder: str, unit: str | None = None, interval: str = "M") -> DataFrame:
    """Per channel and period: total (kW, kVA) or mean of valid hourly values; all units by default."""
    return pw.period_totals(hourly(spark, folder, unit), interval)


def annual_weighted_mean(
    spark: SparkSession, folder: str, unit: str | None = None, interval: str = "M"
) -> DataFrame:
    """Valid-hour weighted annual mean per channel with the household's answer id."""
    totals = period_totals(spark, folder, unit, interval)
    return pw.annual_weighted_mean(totals, household_index(spark, folder))


def demand_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Mean annual kW demand of current channels per province and study year."""
    annual = annual_demand(spark, folder, "M")
    geo = household_index_geo(spark, folder).select(
        F.col("profile_id").alias("profile_id_i"), "study_year", "province"
    ).distinct()
    per_channel = annual.join(geo, ["profile_id_i", "study_year"], "left").select(
        "profile_id_i", "study_year", "province", "kw_mean", "valid_obs_ratio"
    )
    return per_channel.groupBy("province", "study_year").agg(
        F.count_distinct("profile_id_i").alias("n_channels"),
        F.avg("kw_mean").alias("kw_mean"),
        F.avg("valid_obs_ratio").alias("valid_obs_ratio"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; tests compare the jobs with it.

POWER_CTE_SQL = HOURLY_CTE_SQL + """,
h AS (SELECT recorder_id, profile_id, unit, study_year, bucket_start AS ts, value, valid FROM hourly),
shared AS (
  SELECT a.recorder_id, a.study_year, a.ts, a.profile_id AS profile_id_i, a.value AS value_i,
         a.valid AS valid_i, v.profile_id AS profile_id_v, v.value AS value_v, v.valid AS valid_v,
         CAST(NULL AS DOUBLE) AS value_kw, CAST(NULL AS INTEGER) AS valid_kw,
         CAST(NULL AS DOUBLE) AS value_kva, CAST(NULL AS INTEGER) AS valid_kva
  FROM h a JOIN h v ON a.recorder_id = v.recorder_id AND a.study_year = v.study_year AND a.ts = v.ts
  WHERE a.unit = 'A' AND v.unit = 'V' AND a.study_year <= 2009
    AND v.profile_id IN (SELECT profile_id FROM meter_channels WHERE unit_code = 1)
),
blocks AS (
  SELECT w.recorder_id, v.study_year, v.ts, i.profile_id, i.value, i.valid, v.profile_id, v.value,
         v.valid, w.value, w.valid, k.value, k.valid
  FROM h v
  JOIN h i ON i.unit = 'A' AND i.profile_id = v.profile_id + 1 AND i.study_year = v.study_year AND i.ts = v.ts
  JOIN h k ON k.unit = 'kVA' AND k.profile_id = v.profile_id + 2 AND k.study_year = v.study_year AND k.ts = v.ts
  JOIN h w ON w.unit = 'kW' AND w.profile_id = v.profile_id + 3 AND w.study_year = v.study_year AND w.ts = v.ts
  WHERE v.unit = 'V' AND v.study_year > 2009
),
power AS (
  SELECT *, value_v * value_i * 0.001 AS kw_calculated, valid_i * valid_v AS valid_calculated,
         CASE WHEN study_year <= 2009 THEN value_v * value_i * 0.001 ELSE value_kw END AS kw
  FROM (SELECT * FROM shared UNION ALL SELECT * FROM blocks)
)"""

CHANNEL_POWER_SQL = "WITH " + POWER_CTE_SQL + "\nSELECT * EXCLUDE (kw) FROM power"

DAYTYPE_CTE_SQL = POWER_CTE_SQL + """,
daytype AS (
  SELECT profile_id_i, study_year, CAST(month(ts) AS INTEGER) AS month,
         CASE WHEN isodow(ts) <= 5 THEN 'Weekday' WHEN isodow(ts) = 6 THEN 'Saturday' ELSE 'Sunday' END AS daytype,
         CAST(hour(ts) AS INTEGER) AS hour,
         avg(kw) AS kw_mean, stddev_samp(kw) AS kw_std, avg(value_kva) AS kva_mean,
         stddev_samp(value_kva) AS kva_std, CAST(sum(valid_calculated) AS BIGINT) AS valid_hours,
         count(*) AS total_hours, sum(valid_calculated) / count(*) AS valid_obs_ratio
  FROM power GROUP BY ALL
)"""

DAYTYPE_DEMAND_SQL = "WITH " + DAYTYPE_CTE_SQL + "\nSELECT * FROM daytype"

SEASONAL_DEMAND_SQL = "WITH " + DAYTYPE_CTE_SQL + """
SELECT profile_id_i, study_year, CASE WHEN month BETWEEN 5 AND 8 THEN 'high' ELSE 'low' END AS season,
       daytype, hour, avg(kw_mean) AS kw_mean, avg(kw_std) AS kw_std,
       CAST(sum(valid_hours) AS BIGINT) AS valid_hours, avg(valid_obs_ratio) AS valid_obs_ratio,
       CAST(sum(total_hours) AS BIGINT) AS total_hours
FROM daytype GROUP BY ALL"""

MONTHLY_PEAK_HOUR_SQL = "WITH " + POWER_CTE_SQL + """
SELECT profile_id_i, study_year, month_end, ts AS peak_ts, kw AS peak_kw FROM (
  SELECT profile_id_i, study_year, last_day(CAST(ts AS DATE)) AS month_end, ts, kw,
         row_number() OVER (PARTITION BY profile_id_i, study_year, last_day(CAST(ts AS DATE))
                            ORDER BY kw DESC, ts) AS rn
  FROM power WHERE valid_calculated = 1 AND kw IS NOT NULL
) WHERE rn = 1"""

TOP_CHANNELS_BY_ENERGY_SQL = "WITH " + POWER_CTE_SQL + """
SELECT study_year, CAST(rank AS INTEGER) AS rank, profile_id_i, energy_kwh FROM (
  SELECT study_year, profile_id_i, energy_kwh,
         row_number() OVER (PARTITION BY study_year ORDER BY energy_kwh DESC NULLS LAST, profile_id_i) AS rank
  FROM (SELECT study_year, profile_id_i, sum(kw) AS energy_kwh FROM power GROUP BY ALL)
) WHERE rank <= 10"""

PERIOD_TOTALS_SQL = "WITH " + HOURLY_CTE_SQL + """,
p AS (
  SELECT profile_id, unit, study_year, last_day(CAST(bucket_start AS DATE)) AS period_end,
         CASE WHEN unit IN ('kW', 'kVA') THEN coalesce(sum(CASE WHEN valid = 1 THEN value END), 0)
              ELSE avg(CASE WHEN valid = 1 THEN value END) END AS value,
         count(*) FILTER (WHERE valid = 1) AS valid_hours, count(*) AS total_hours
  FROM hourly GROUP BY profile_id, unit, study_year, last_day(CAST(bucket_start AS DATE))
),
spans AS (SELECT profile_id, unit, study_year, min(period_end) AS f, max(period_end) AS l FROM p GROUP BY ALL),
grid AS (
  SELECT profile_id, unit, study_year,
         last_day(CAST(unnest(range(date_trunc('month', f), l + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE)) AS period_end
  FROM spans
)
SELECT g.profile_id, g.unit, g.study_year, g.period_end,
       coalesce(p.value, CASE WHEN g.unit IN ('kW', 'kVA') THEN 0.0 END) AS value,
       CAST(coalesce(p.valid_hours, 0) AS BIGINT) AS valid_hours,
       CAST(coalesce(p.total_hours, 0) AS BIGINT) AS total_hours
FROM grid g LEFT JOIN p USING (profile_id, unit, study_year, period_end)"""

ANNUAL_WEIGHTED_MEAN_SQL = "WITH " + HOUSEHOLD_INDEX_CTE_SQL + ", totals AS (" + PERIOD_TOTALS_SQL + """),
annual AS (
  SELECT profile_id, unit, study_year,
         CASE WHEN sum(valid_hours) = 0 THEN NULL ELSE sum(value * valid_hours) / sum(valid_hours) END AS value_mean,
         CASE WHEN sum(total_hours) = 0 THEN NULL ELSE sum(valid_hours) / sum(total_hours) END AS valid_share
  FROM totals GROUP BY profile_id, unit, study_year
),
answers AS (SELECT DISTINCT profile_id, answer_id FROM idx)
SELECT a.profile_id, a.unit, a.study_year, coalesce(s.answer_id, 0) AS answer_id, a.value_mean, a.valid_share
FROM annual a LEFT JOIN answers s USING (profile_id)"""
