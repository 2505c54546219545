"""Jobs over the meter readings of a folder of study tables.

Each job takes ``(spark, folder)`` plus its parameters and returns a
DataFrame. Unit and year filters are applied to the raw scan, where Spark
pushes them into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.operators import coverage as cov
from wattline.operators import loadshapes as ls
from wattline.operators import readings as rd
from wattline.operators import series as se
from wattline.operators import sketches as sk
from wattline.sources.tables import Tables

HOURLY_COLUMNS = ["recorder_id", "profile_id", "unit", "study_year", "bucket_start", "value", "valid"]


def raw_readings(spark: SparkSession, folder: str, unit: str | None = None, years=None) -> DataFrame:
    """Raw readings, optionally of one unit and a study-year range (pushed into the scan)."""
    raw = Tables(spark, folder).meter_readings
    if unit is not None:
        raw = raw.where(F.col("unit") == unit)
    if years is not None:
        raw = raw.where(F.col("study_year").between(int(years[0]), int(years[1])))
    return raw


def hourly(spark: SparkSession, folder: str, unit: str | None = None, years=None) -> DataFrame:
    """Hourly readings with the helper ``day`` column kept for later daily work."""
    return rd.resample_readings(raw_readings(spark, folder, unit, years), 60)


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean per recorder, channel, unit and study year, with bucket validity."""
    return hourly(spark, folder).select(*HOURLY_COLUMNS)


def daily_hourly_profiles(spark: SparkSession, folder: str, unit: str = "A") -> DataFrame:
    """Each channel's masked 24-hour vector per day."""
    return ls.daily_hourly_profiles(hourly(spark, folder, unit), unit)


def monthly_load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily current curve per channel and month, complete months only."""
    return ls.monthly_load_profiles(daily_hourly_profiles(spark, folder, "A"))


def load_matrix_daily(spark: SparkSession, folder: str, years=None, drop_zero: bool = False) -> DataFrame:
    """Complete daily current vectors over a year range, optionally without all-zero days."""
    daily = ls.daily_hourly_profiles(hourly(spark, folder, "A", years), "A")
    return ls.load_matrix(daily, None, drop_zero=drop_zero)


def profile_resample_custom(
    spark: SparkSession, folder: str, interval: str = "W", aggregate: str = "median"
) -> DataFrame:
    """Daily current vectors aggregated per channel and period with a chosen aggregate."""
    return ls.resample_daily_profiles(daily_hourly_profiles(spark, folder, "A"), interval, aggregate)


def load_range_report(spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per hour column of the monthly load matrix: extremes and whether they lie in range."""
    return ls.hour_range_report(monthly_load_profiles(spark, folder), config.range_low, config.range_high)


def period_gap_fill(spark: SparkSession, folder: str, unit: str = "kW") -> DataFrame:
    """Every month from each channel's first to last hourly row, with hour counts."""
    return ls.month_hour_counts(hourly(spark, folder, unit))


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per kW channel and day from valid hourly means."""
    return ls.daily_energy(hourly(spark, folder, "kW"))


def one_reading_per_slot(spark: SparkSession, folder: str, unit: str = "A", year: int | None = None) -> DataFrame:
    """One reading per channel and second: valid first, then lowest value."""
    return rd.one_reading_per_slot(raw_readings(spark, folder), unit, year)


def dead_circuit_runs(spark: SparkSession, folder: str, unit: str = "A", least_hours: int = 24) -> DataFrame:
    """Stretches of a day or more in which a channel reads exactly zero."""
    return se.dead_circuit_runs(raw_readings(spark, folder, unit), least_hours)


def hourly_load_filled(spark: SparkSession, folder: str, unit: str = "A") -> DataFrame:
    """Hourly series without gaps, filled from the channel's typical days."""
    return se.hourly_load_filled(raw_readings(spark, folder, unit))


def channel_outages(spark: SparkSession, folder: str, threshold_minutes: float = 30.0) -> DataFrame:
    """Gaps between consecutive readings of a channel longer than the threshold."""
    return rd.channel_outages(raw_readings(spark, folder), threshold_minutes)


def readings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row, repeat, invalid, missing and negative counts and time range per delivered file."""
    return rd.readings_quality_report(raw_readings(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str, lag_days: int = 14) -> DataFrame:
    """Readings loaded more than ``lag_days`` after their month ended, per unit and year."""
    return rd.late_arrival_report(raw_readings(spark, folder), lag_days)


def channel_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Channels reporting without a catalogue row, and catalogued channels never reporting."""
    t = Tables(spark, folder)
    return rd.channel_catalog_check(t.meter_readings, t.meter_channels)


def unit_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose unit disagrees with their channel's catalogued unit code."""
    t = Tables(spark, folder)
    return rd.unit_mismatch_check(t.meter_readings, t.meter_channels)


def coverage_by_time(spark: SparkSession, folder: str, unit: str = "A", year: int | None = None) -> DataFrame:
    """Share of the unit's channels with a valid value, per hour."""
    yrs = None if year is None else (year, year)
    return cov.coverage_by_time(hourly(spark, folder, unit, yrs))


def coverage_by_profile(spark: SparkSession, folder: str, unit: str = "A", year: int | None = None) -> DataFrame:
    """Share of observed hours in which each channel has a valid value."""
    yrs = None if year is None else (year, year)
    return cov.coverage_by_profile(hourly(spark, folder, unit, yrs))


def coverage_summary(
    spark: SparkSession, folder: str, unit: str = "A", year: int | None = None, threshold: float = 0.95
) -> DataFrame:
    """Percent of channels and of hours with coverage above the threshold."""
    yrs = None if year is None else (year, year)
    return cov.coverage_summary(hourly(spark, folder, unit, yrs), threshold)


def profile_matrix(
    spark: SparkSession, folder: str, profile_ids: list | None = None, unit: str = "A",
    year: int | None = None, most: int = 100,
) -> DataFrame:
    """Timestamp by channel matrices of masked values and validity.

    Each channel gives two columns. Without ``profile_ids`` they are the first ``most``
    channels of the unit in the channel catalogue, so the matrix doesn't widen with it.
    """
    t = Tables(spark, folder)
    if profile_ids is None:
        code = {v: k for k, v in DEFAULT_CONFIG.unit_codes.items()}[unit]
        rows = t.meter_channels.where(F.col("unit_code") == code).select("profile_id").distinct().orderBy("profile_id")
        profile_ids = [row[0] for row in rows.limit(most).collect()]
    slots = rd.one_reading_per_slot(t.meter_readings, unit, year)
    return cov.profile_matrix(slots, profile_ids)


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far re-delivered readings moved each channel's monthly mean."""
    return rd.correction_impact(raw_readings(spark, folder))


def clock_shift_check(spark: SparkSession, folder: str, unit: str = "A") -> DataFrame:
    """The shift in hours at which each channel's daily curve fits the others of its year best."""
    return se.clock_shifts(se.valid_hours(raw_readings(spark, folder, unit)))


def hourly_current_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of valid hourly current per day type and hour."""
    return sk.hourly_quantiles(hourly(spark, folder, "A"))


def distinct_channels_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting channels per unit and day."""
    return sk.distinct_channels_per_day(raw_readings(spark, folder))


def daily_profile_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Typical daily current load shapes and each channel-day's shape."""
    return sk.daily_profile_clusters(daily_hourly_profiles(spark, folder, "A"), k)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; tests compare the jobs with it. NaN is detected
# through its text form because DuckDB folds ``isnan`` away when Parquet
# statistics record no NaN.

CLEAN_READINGS_SQL = """
raw AS (SELECT DISTINCT * FROM meter_readings),
clean AS (
  SELECT recorder_id, profile_id, unit, study_year, source_file, loaded_at,
         make_timestamp((epoch_us(ts) // 1000000
            + CASE WHEN epoch_us(ts) % 1000000 > 500000
                     OR (epoch_us(ts) % 1000000 = 500000 AND (epoch_us(ts) // 1000000) % 2 = 1)
                   THEN 1 ELSE 0 END) * 1000000) AS ts,
         CASE WHEN lower(CAST(value AS VARCHAR)) = 'nan' THEN NULL ELSE value END AS value,
         CASE WHEN trim(valid_flag, ' ' || chr(9)) = 'Y' THEN 1 ELSE 0 END AS valid
  FROM raw
)"""

HOURLY_CTE_SQL = CLEAN_READINGS_SQL + """,
hourly AS (
  SELECT recorder_id, profile_id, unit, study_year, date_trunc('hour', ts) AS bucket_start,
         avg(value) AS value, min(valid) AS valid
  FROM clean GROUP BY ALL HAVING count(value) > 0
)"""

HOURLY_READINGS_SQL = "WITH " + HOURLY_CTE_SQL + """
SELECT recorder_id, profile_id, unit, study_year, bucket_start, value, valid FROM hourly"""

_HOUR_COLUMNS_SQL = ",\n".join(
    f"  avg(CASE WHEN hour(bucket_start) = {h} AND valid = 1 THEN value END) AS h{h:02d}" for h in range(24)
)
DAILY_CTE_SQL = HOURLY_CTE_SQL + """,
daily AS (
  SELECT profile_id, study_year, CAST(bucket_start AS DATE) AS day,
""" + _HOUR_COLUMNS_SQL + """
  FROM hourly WHERE unit = 'A' GROUP BY ALL
)"""

DAILY_HOURLY_PROFILES_SQL = "WITH " + DAILY_CTE_SQL + "\nSELECT * FROM daily"

_ALL_HOURS_SQL = " AND ".join(f"h{h:02d} IS NOT NULL" for h in range(24))
MONTHLY_LOAD_PROFILES_SQL = "WITH " + DAILY_CTE_SQL + """
SELECT * FROM (
  SELECT profile_id, study_year, last_day(day) AS month_end,
""" + ",\n".join(f"  avg(h{h:02d}) AS h{h:02d}" for h in range(24)) + """
  FROM daily GROUP BY ALL
) WHERE """ + _ALL_HOURS_SQL

LOAD_MATRIX_DAILY_SQL = "WITH " + DAILY_CTE_SQL + "\nSELECT * FROM daily WHERE " + _ALL_HOURS_SQL

LOAD_RANGE_REPORT_SQL = "WITH " + DAILY_CTE_SQL + """,
monthly AS (""" + MONTHLY_LOAD_PROFILES_SQL.split("WITH " + DAILY_CTE_SQL, 1)[1] + """),
cells AS (
  SELECT h.hour, CASE h.hour """ + " ".join(f"WHEN {h} THEN m.h{h:02d}" for h in range(24)) + """ END AS v
  FROM (SELECT unnest(range(24)) AS hour) h LEFT JOIN monthly m ON TRUE
)
SELECT CAST(hour AS INTEGER) AS hour, min(v) AS min_value, max(v) AS max_value,
       coalesce(min(v) >= 0, TRUE) AND coalesce(max(v) <= 1000, TRUE) AS in_range
FROM cells GROUP BY hour"""

DAILY_ENERGY_SQL = "WITH " + HOURLY_CTE_SQL + """
SELECT profile_id, study_year, CAST(bucket_start AS DATE) AS day,
       sum(value) AS energy_kwh, count(*) AS n_hours
FROM hourly WHERE unit = 'kW' AND valid = 1 GROUP BY ALL"""

PERIOD_GAP_FILL_SQL = "WITH " + HOURLY_CTE_SQL + """,
months AS (
  SELECT profile_id, study_year, last_day(CAST(bucket_start AS DATE)) AS month_end,
         count(*) AS n_hours, sum(valid) AS n_valid_hours
  FROM hourly WHERE unit = 'kW' GROUP BY ALL
),
spans AS (
  SELECT profile_id, study_year, min(month_end) AS first_m, max(month_end) AS last_m
  FROM months GROUP BY ALL
),
grid AS (
  SELECT profile_id, study_year,
         last_day(CAST(unnest(range(date_trunc('month', first_m), last_m + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM spans
)
SELECT g.profile_id, g.study_year, g.month_end,
       CAST(coalesce(m.n_hours, 0) AS BIGINT) AS n_hours,
       CAST(coalesce(m.n_valid_hours, 0) AS BIGINT) AS n_valid_hours
FROM grid g LEFT JOIN months m USING (profile_id, study_year, month_end)"""

ONE_READING_PER_SLOT_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT profile_id, ts, value, valid FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id, ts
                               ORDER BY valid DESC, value IS NULL, value) AS rn
  FROM clean WHERE unit = 'A'
) WHERE rn = 1"""

CHANNEL_OUTAGES_SQL = "WITH " + CLEAN_READINGS_SQL + """,
slots AS (SELECT DISTINCT profile_id, study_year, ts FROM clean WHERE ts IS NOT NULL),
pairs AS (
  SELECT profile_id, study_year, lag(ts) OVER (PARTITION BY profile_id, study_year ORDER BY ts) AS gap_start,
         ts AS gap_end
  FROM slots
)
SELECT profile_id, study_year, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 30 * 60000000"""

READINGS_QUALITY_REPORT_SQL = """
SELECT source_file, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_readings d WHERE d.source_file = m.source_file)) AS n_distinct,
       count(*) FILTER (WHERE trim(valid_flag, ' ' || chr(9)) IS DISTINCT FROM 'Y') AS n_invalid,
       count(*) FILTER (WHERE value IS NULL OR lower(CAST(value AS VARCHAR)) = 'nan') AS n_missing,
       count(*) FILTER (WHERE value < 0) AS n_negative,
       min(ts) AS min_ts, max(ts) AS max_ts,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000.0) AS BIGINT)) AS max_lag_days
FROM meter_readings m GROUP BY source_file"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT unit, study_year,
         epoch_us(loaded_at) - epoch_us(CAST(last_day(CAST(ts AS DATE)) + INTERVAL 1 DAY AS TIMESTAMP)) AS lag_us
  FROM meter_readings
)
SELECT unit, study_year, count(*) AS n_rows,
       count(*) FILTER (WHERE lag_us > 14 * 86400000000) AS n_late,
       CAST(greatest(coalesce(max(floor(lag_us / 86400000000.0)), 0), 0) AS BIGINT) AS max_lag_days
FROM r GROUP BY ALL"""

CHANNEL_CATALOG_CHECK_SQL = """
WITH r AS (SELECT profile_id, count(*) AS n FROM meter_readings WHERE profile_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT profile_id FROM meter_channels WHERE profile_id IS NOT NULL)
SELECT r.profile_id, 'no_catalog' AS issue, r.n AS n_readings FROM r ANTI JOIN c USING (profile_id)
UNION ALL
SELECT c.profile_id, 'no_readings', CAST(0 AS BIGINT) FROM c ANTI JOIN r USING (profile_id)"""

UNIT_MISMATCH_CHECK_SQL = """
SELECT r.profile_id, r.unit, c.unit_code, count(*) AS n_rows
FROM meter_readings r JOIN meter_channels c USING (profile_id)
WHERE r.unit IS DISTINCT FROM CASE c.unit_code WHEN 1 THEN 'V' WHEN 2 THEN 'A' WHEN 3 THEN 'Hz'
                                               WHEN 4 THEN 'kVA' WHEN 5 THEN 'kW' END
GROUP BY ALL"""

COVERAGE_CTE_SQL = HOURLY_CTE_SQL + """,
cov_hours AS (SELECT profile_id, bucket_start, CASE WHEN valid = 1 THEN value END AS v FROM hourly WHERE unit = 'A'),
by_time AS (
  SELECT bucket_start,
         count(DISTINCT profile_id) FILTER (WHERE v IS NOT NULL)
           / (SELECT count(DISTINCT profile_id) FROM cov_hours) AS coverage
  FROM cov_hours GROUP BY bucket_start
),
by_profile AS (
  SELECT profile_id,
         count(DISTINCT bucket_start) FILTER (WHERE v IS NOT NULL)
           / (SELECT count(DISTINCT bucket_start) FROM cov_hours) AS coverage
  FROM cov_hours GROUP BY profile_id
)"""

COVERAGE_BY_TIME_SQL = "WITH " + COVERAGE_CTE_SQL + "\nSELECT bucket_start, CAST(coverage AS DOUBLE) AS coverage FROM by_time"
COVERAGE_BY_PROFILE_SQL = "WITH " + COVERAGE_CTE_SQL + "\nSELECT profile_id, CAST(coverage AS DOUBLE) AS coverage FROM by_profile"
COVERAGE_SUMMARY_SQL = "WITH " + COVERAGE_CTE_SQL + """
SELECT (SELECT 100.0 * avg(CASE WHEN coverage > 0.95 THEN 1.0 ELSE 0.0 END) FROM by_profile) AS pct_profiles,
       (SELECT 100.0 * avg(CASE WHEN coverage > 0.95 THEN 1.0 ELSE 0.0 END) FROM by_time) AS pct_hours"""

DEAD_CIRCUIT_RUNS_SQL = "WITH " + CLEAN_READINGS_SQL + """,
hours AS (
  SELECT profile_id, study_year, date_trunc('hour', ts) AS slot, min(value) = 0 AND max(value) = 0 AS dead
  FROM clean WHERE unit = 'A' GROUP BY profile_id, study_year, date_trunc('hour', ts) HAVING count(value) > 0
),
numbered AS (
  SELECT *, max(slot) OVER (PARTITION BY profile_id, study_year) AS last_slot,
         row_number() OVER (PARTITION BY profile_id, study_year ORDER BY slot)
         - row_number() OVER (PARTITION BY profile_id, study_year, dead ORDER BY slot) AS run
  FROM hours
)
SELECT profile_id, study_year, min(slot) AS run_start, max(slot) AS run_end, count(*) AS n_hours,
       max(slot) = max(last_slot) AS open_end
FROM numbered WHERE dead GROUP BY profile_id, study_year, run HAVING count(*) >= 24"""

HOURLY_LOAD_FILLED_SQL = "WITH " + CLEAN_READINGS_SQL + """,
h AS (
  SELECT recorder_id, profile_id, study_year, date_trunc('hour', ts) AS slot,
         avg(CASE WHEN value BETWEEN 0 AND 1000 THEN value END) AS value, min(valid) AS valid
  FROM clean WHERE unit = 'A' GROUP BY recorder_id, profile_id, study_year, date_trunc('hour', ts)
  HAVING count(CASE WHEN value BETWEEN 0 AND 1000 THEN value END) > 0
),
m AS (
  SELECT profile_id, study_year, slot, avg(CASE WHEN valid = 1 THEN value END) AS value,
         date_trunc('month', slot) AS month, greatest(isodow(slot), 5) AS kind, hour(slot) AS hh
  FROM h GROUP BY profile_id, study_year, slot
),
grid AS (
  SELECT profile_id, study_year, unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS ts
  FROM m GROUP BY profile_id, study_year
),
days AS (SELECT profile_id, study_year, month, kind, hh, avg(value) AS value FROM m GROUP BY ALL),
hours AS (SELECT profile_id, study_year, hh, avg(value) AS value FROM m GROUP BY ALL)
SELECT g.profile_id, g.study_year, g.ts, coalesce(m.value, d.value, o.value) AS value,
       CASE WHEN m.value IS NOT NULL THEN 'measured' WHEN d.value IS NOT NULL THEN 'day_type'
            WHEN o.value IS NOT NULL THEN 'hour' ELSE 'none' END AS source
FROM grid g
LEFT JOIN m ON m.profile_id = g.profile_id AND m.study_year = g.study_year AND m.slot = g.ts
LEFT JOIN days d ON d.profile_id = g.profile_id AND d.study_year = g.study_year AND d.hh = hour(g.ts)
  AND d.month = date_trunc('month', g.ts) AND d.kind = greatest(isodow(g.ts), 5)
LEFT JOIN hours o ON o.profile_id = g.profile_id AND o.study_year = g.study_year AND o.hh = hour(g.ts)"""
