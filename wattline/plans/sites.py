"""Household index, site and region jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import households as hh
from wattline.operators import outages
from wattline.operators.readings import channel_outages
from wattline.plans.metering import CHANNEL_OUTAGES_SQL, HOURLY_CTE_SQL, hourly, raw_readings
from wattline.sources.store import default_store, write_table
from wattline.sources.tables import Tables


def household_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every meter channel with its study group, site, year and survey answer id."""
    t = Tables(spark, folder)
    return hh.household_index(t.meter_channels, t.channel_links, t.study_groups)


def linked_households(spark: SparkSession, folder: str) -> DataFrame:
    """Meter channels gathered into households through the survey answers they share."""
    return hh.linked_households(Tables(spark, folder).channel_links)


def site_regions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of the distinct site points (not saved)."""
    t = Tables(spark, folder)
    return hh.site_regions(t.site_points, t.municipal_bounds)


def site_regions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Regions of every site point, saved as the site region table and read back."""
    path = f"{store or default_store(spark, folder)}/site_regions"
    write_table(site_regions_table(spark, folder), path)
    return spark.read.parquet(path)


def household_index_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Household index with site coordinates and regions."""
    t = Tables(spark, folder)
    return hh.household_index_geo(household_index(spark, folder), t.site_points, site_regions_table(spark, folder))


def recorder_locations(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Groups, site names and recorder prefixes installed in a study year from 2010.

    Without ``year`` the latest study year of the groups is used.
    """
    t = Tables(spark, folder)
    if year is None:
        year = t.study_groups.agg(F.max("study_year")).first()[0]
    return hh.recorder_locations(t.recorder_installs, t.study_groups, int(year))


def site_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per province and site: first year, counts of years, channels and answers, map weight."""
    return hh.site_summary(household_index_geo(spark, folder))


def province_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Mean coordinates of each province's surveyed sites."""
    return hh.province_centre(site_summary(spark, folder))


def participants_by_year(spark: SparkSession, folder: str, id_column: str = "answer_id") -> DataFrame:
    """Distinct participants per survey and study year, with the overall year span."""
    return hh.participants_by_year(household_index(spark, folder), id_column)


def site_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and year: indexed channels, reporting channels and valid share of their hours."""
    return hh.site_year_coverage(household_index(spark, folder), hourly(spark, folder))


def outage_scope(spark: SparkSession, folder: str, threshold_minutes: float = 30.0) -> DataFrame:
    """Each channel outage with how much of its logger and of its study group was silent, too."""
    raw = raw_readings(spark, folder)
    return outages.outage_scope(channel_outages(raw, threshold_minutes), raw, household_index(spark, folder))


def domestic_respondents(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Respondents linked to a meter with a domestic questionnaire."""
    t = Tables(spark, folder)
    return hh.domestic_respondents(t.respondents, household_index(spark, folder), year)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; tests compare the jobs with it.

HOUSEHOLD_INDEX_CTE_SQL = """
idx AS (
  SELECT DISTINCT c.profile_id, c.recorder_id, c.unit_code, g.group_id,
         coalesce(a.answer_id, 0) AS answer_id, g.survey, g.study_year, g.location, g.loc_name
  FROM meter_channels c
  JOIN (SELECT DISTINCT profile_id, group_id FROM channel_links WHERE group_id <> 0 AND profile_id <> 0) l
    USING (profile_id)
  JOIN study_groups g ON g.group_id = l.group_id
  LEFT JOIN (SELECT DISTINCT profile_id, answer_id FROM channel_links WHERE group_id = 0) a
    ON a.profile_id = c.profile_id
  WHERE g.study_year IS NOT NULL AND g.survey IS DISTINCT FROM 'Namibia'
)"""

HOUSEHOLD_INDEX_SQL = "WITH " + HOUSEHOLD_INDEX_CTE_SQL + "\nSELECT * FROM idx"

RECORDER_LOCATIONS_SQL = """
SELECT DISTINCT i.group_id, g.loc_name, substr(i.recorder_id, 1, 3) AS recorder_prefix
FROM recorder_installs i JOIN study_groups g USING (group_id)
WHERE g.study_year = (SELECT max(study_year) FROM study_groups)"""

PARTICIPANTS_BY_YEAR_SQL = "WITH " + HOUSEHOLD_INDEX_CTE_SQL + """
SELECT survey, study_year, count(DISTINCT answer_id) FILTER (WHERE answer_id <> 0) AS n_ids,
       (SELECT min(study_year) FROM idx) AS first_year, (SELECT max(study_year) FROM idx) AS last_year
FROM idx GROUP BY ALL"""

DOMESTIC_RESPONDENTS_SQL = "WITH " + HOUSEHOLD_INDEX_CTE_SQL + """
SELECT answer_id, questionnaire_id FROM respondents
WHERE answer_id <> 0 AND questionnaire_id < 10
  AND answer_id IN (SELECT answer_id FROM idx WHERE answer_id <> 0)"""

SITE_YEAR_COVERAGE_SQL = "WITH " + HOUSEHOLD_INDEX_CTE_SQL + ", " + HOURLY_CTE_SQL + """,
per_channel AS (SELECT profile_id, study_year, count(*) AS n, sum(valid) AS v FROM hourly GROUP BY ALL),
chans AS (SELECT DISTINCT loc_name, study_year, profile_id FROM idx)
SELECT c.loc_name, c.study_year, count(DISTINCT c.profile_id) AS n_channels,
       count(DISTINCT c.profile_id) FILTER (WHERE p.n IS NOT NULL) AS n_reporting,
       sum(p.v) / sum(p.n) AS valid_share
FROM chans c LEFT JOIN per_channel p USING (profile_id, study_year)
GROUP BY ALL"""

OUTAGE_SCOPE_SQL = CHANNEL_OUTAGES_SQL.split("SELECT profile_id, study_year, gap_start, gap_end,")[0] + """, gaps AS (
  SELECT profile_id, study_year, gap_start, gap_end FROM pairs
  WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 30 * 60000000
),""" + HOUSEHOLD_INDEX_CTE_SQL + """,
runs AS (SELECT profile_id, study_year, min(ts) AS first_ts, max(ts) AS last_ts FROM slots GROUP BY ALL),
loggers AS (SELECT DISTINCT profile_id, study_year, recorder_id FROM clean WHERE ts IS NOT NULL),
both_ways AS (
  SELECT a.profile_id, a.study_year, b.profile_id AS other, 1 AS on_logger
  FROM loggers a JOIN loggers b USING (recorder_id, study_year)
  UNION
  SELECT a.profile_id, a.study_year, b.profile_id, 0 FROM idx a JOIN idx b USING (group_id, study_year)
),
companions AS (
  SELECT profile_id, study_year, other, max(on_logger) AS on_logger FROM both_ways WHERE profile_id <> other GROUP BY ALL
),
met AS (
  SELECT g.*, c.on_logger, EXISTS (
    SELECT 1 FROM gaps o WHERE o.profile_id = c.other AND o.study_year = g.study_year
      AND o.gap_start < g.gap_end AND o.gap_end > g.gap_start) AS silent
  FROM gaps g JOIN companions c USING (profile_id, study_year)
  JOIN runs r ON r.profile_id = c.other AND r.study_year = g.study_year AND r.first_ts < g.gap_end AND r.last_ts > g.gap_start
),
counted AS (
  SELECT g.profile_id, g.study_year, g.gap_start, g.gap_end,
         count(*) FILTER (WHERE on_logger = 1) AS logger_running, count(*) FILTER (WHERE on_logger = 1 AND silent) AS logger_silent,
         count(*) FILTER (WHERE on_logger = 0) AS group_running, count(*) FILTER (WHERE on_logger = 0 AND silent) AS group_silent
  FROM gaps g LEFT JOIN met m USING (profile_id, study_year, gap_start, gap_end) GROUP BY ALL
)
SELECT *, CASE WHEN group_running > 0 AND 2 * group_silent >= group_running THEN 'group'
               WHEN logger_running > 0 AND 2 * logger_silent >= logger_running THEN 'logger' ELSE 'channel' END AS scope
FROM counted"""
