"""Survey jobs: catalogue, answers, term resolution and household feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.operators import answers as an
from wattline.operators import features as fe
from wattline.operators import households as hh
from wattline.operators import wording as wo
from wattline.operators.loadshapes import HOURS
from wattline.operators.presets import PRESETS
from wattline.plans.metering import monthly_load_profiles
from wattline.plans.sites import household_index, household_index_geo
from wattline.sources.tables import Tables


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return an.question_catalog(Tables(spark, folder).survey_questions)


def question_catalog(spark: SparkSession, folder: str, datatype: str | None = None) -> DataFrame:
    """The question catalogue with datatype names and cleaned aliases."""
    return an.question_catalog(Tables(spark, folder).survey_questions, datatype).select(*an.CATALOG_COLUMNS)


def question_search(spark: SparkSession, folder: str, term: str | None = "water") -> DataFrame:
    """Catalogue questions matching a search term; an unmatched term raises."""
    return an.question_search(catalog(spark, folder), term).select(*an.CATALOG_COLUMNS)


def answers_long(spark: SparkSession, folder: str) -> DataFrame:
    """All survey answers as one long table tagged with questionnaire and question."""
    t = Tables(spark, folder)
    return an.answers_long(t.respondents, t.answers(), t.survey_questions)


def answer_search(spark: SparkSession, folder: str, term: str = "number") -> DataFrame:
    """Answers to all questions matching a term, a row per respondent."""
    return an.answer_search(answers_long(spark, folder), catalog(spark, folder), term)


def domestic_by_year(spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(answer_id, study_year)`` of domestic respondents linked to a meter in that year."""
    t = Tables(spark, folder)
    rows = fe.survey_rows(household_index(spark, folder), t.respondents, (config.first_year, config.last_year), config)
    return rows.select("answer_id", "study_year").distinct()


# Terms resolved by the term-resolution job: the study's household and appliance terms.
RESOLUTION_TERMS = [
    "income", "earn per month", "watersource", "roof", "wall", "main switch", "floor area",
    "males", "part time", "unemployed", "pension", "fridge freezer", "geyserNumber", "tv",
]


def term_resolution(
    spark: SparkSession, folder: str, terms: Sequence[str] = tuple(RESOLUTION_TERMS), years=None
) -> DataFrame:
    """Per study year and term, the answered questions it resolves to and their column names."""
    by_year = domestic_by_year(spark, folder)
    if years is not None:
        by_year = by_year.where(F.col("study_year").between(int(years[0]), int(years[1])))
    return an.term_resolution(answers_long(spark, folder), catalog(spark, folder), by_year, list(terms))


def survey_extract(
    spark: SparkSession, folder: str,
    terms: Sequence[str] = ("income", "earn per month", "floor area", "males", "dwelling type"),
    year: int | None = None, geo: str | None = "Province",
) -> DataFrame:
    """Several terms' answers side by side, fanned out to each linked channel."""
    t = Tables(spark, folder)
    return fe.survey_extract(
        household_index(spark, folder), t.respondents, answers_long(spark, folder),
        catalog(spark, folder), list(terms), year, household_index_geo(spark, folder), geo,
    )


def question_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """For each domestic question, the most similarly worded one on every other questionnaire."""
    return wo.question_crosswalk(Tables(spark, folder).survey_questions)


def features(spark: SparkSession, folder: str, spec: fe.FeatureSpec, years=None) -> DataFrame:
    """Feature rows of a spec: one per household index row (channel, answer and year)."""
    t = Tables(spark, folder)
    geo = household_index_geo(spark, folder) if spec.geo else None
    return fe.spec_features(
        spec, household_index(spark, folder), t.respondents, answers_long(spark, folder),
        catalog(spark, folder), geo, years,
    )


def preset_features(spark: SparkSession, folder: str, preset: str) -> DataFrame:
    """One row per metered channel: the preset's features for its lowest answer id, then year."""
    spec = PRESETS[preset]()
    return fe.one_row_per_profile(features(spark, folder, spec))


def preset_appliances(spark: SparkSession, folder: str) -> DataFrame:
    """Appliance counts per metered channel, net of broken ones from 2000."""
    return preset_features(spark, folder, "appliance")


def preset_broken_appliances(spark: SparkSession, folder: str) -> DataFrame:
    """Broken appliance counts per metered channel, from 2000."""
    return preset_features(spark, folder, "app_broken")


def preset_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Appliance usage frequency labels per metered channel, from 2000."""
    return preset_features(spark, folder, "behaviour")


def preset_binned_household(spark: SparkSession, folder: str) -> DataFrame:
    """Income and floor-area bands, water, roof, wall and breaker size, with district."""
    return preset_features(spark, folder, "binned_base")


def preset_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Income, dwelling, years electrified and head counts, with municipality."""
    return preset_features(spark, folder, "dist_base")


def survey_features_year(spark: SparkSession, folder: str, preset: str = "binned_base", year: int | None = None) -> DataFrame:
    """Features of one spec for one study year (the latest year of the groups by default)."""
    if year is None:
        year = Tables(spark, folder).study_groups.agg(F.max("study_year")).first()[0]
    return features(spark, folder, PRESETS[preset](), (int(year), int(year)))


def survey_features(
    spark: SparkSession, folder: str, presets: Sequence[str] = ("appliance", "binned_base"), years=None
) -> DataFrame:
    """Several specs merged on the household keys, one row per channel, ordered by year and channel."""
    tables = {p: features(spark, folder, PRESETS[p](), years) for p in presets}
    merged = fe.merge_feature_sets(tables)
    return fe.one_row_per_profile(merged).orderBy("study_year", "profile_id")


def feature_set_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of the appliance, usage and household feature sets on the seven keys."""
    tables = {p: features(spark, folder, PRESETS[p]()) for p in ("appliance", "behaviour", "binned_base")}
    return fe.merge_feature_sets(tables)


def income_deflated(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly household income of linked domestic respondents in December 2016 prices."""
    t = Tables(spark, folder)
    return fe.income_by_respondent(
        household_index(spark, folder), t.respondents, answers_long(spark, folder), catalog(spark, folder)
    )


def question_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per question, respondents of its questionnaire and those who answered."""
    t = Tables(spark, folder)
    return an.response_rates(t.respondents, t.answers(), t.survey_questions)


def text_answer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised short-text answers per question, with counts."""
    return an.text_answer_values(answers_long(spark, folder))


def load_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly current profile of households per deflated income band and month."""
    monthly = monthly_load_profiles(spark, folder)
    bands = preset_binned_household(spark, folder).select(
        "profile_id", F.col("monthly_income").alias("income_band")
    )
    joined = monthly.join(bands, "profile_id", "left")
    return joined.groupBy("income_band", F.month("month_end").alias("month")).agg(
        *[F.avg(h).alias(h) for h in HOURS],
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("profile_id").alias("n_channels"),
    )


def domestic_respondents(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Respondents linked to a meter with a domestic questionnaire."""
    t = Tables(spark, folder)
    return hh.domestic_respondents(t.respondents, household_index(spark, folder), year)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; tests compare the jobs with it.

QUESTION_CATALOG_SQL = """
SELECT question_id, questionnaire_id, question,
       CASE datatype_code WHEN 1 THEN 'blob' WHEN 2 THEN 'char' WHEN 3 THEN 'num' END AS datatype,
       column_no, trim(column_alias) AS column_alias
FROM survey_questions"""

QUESTION_SEARCH_SQL = "SELECT * FROM (" + QUESTION_CATALOG_SQL + """) q
WHERE regexp_matches(translate(question, '() /', ''), 'water', 'i')"""

ANSWERS_LONG_CTE_SQL = """
cells AS (
  SELECT answer_id, 3 AS datatype_code, CAST(replace(col, 'col_', '') AS INTEGER) AS column_no,
         CASE WHEN lower(CAST(v AS VARCHAR)) = 'nan' THEN NULL ELSE v END AS value_num,
         CAST(NULL AS VARCHAR) AS value_text
  FROM (UNPIVOT answer_numbers ON COLUMNS('^col_') INTO NAME col VALUE v)
  UNION ALL
  SELECT answer_id, 2, CAST(replace(col, 'col_', '') AS INTEGER), NULL, v
  FROM (UNPIVOT answer_texts ON COLUMNS('^col_') INTO NAME col VALUE v)
  UNION ALL
  SELECT answer_id, 1, CAST(replace(col, 'col_', '') AS INTEGER), NULL, v
  FROM (UNPIVOT answer_blobs ON COLUMNS('^col_') INTO NAME col VALUE v)
),
answers AS (
  SELECT c.answer_id, r.questionnaire_id, c.datatype_code, c.column_no, q.question_id, q.question,
         c.value_num, c.value_text
  FROM cells c
  LEFT JOIN respondents r USING (answer_id)
  LEFT JOIN survey_questions q
    ON q.questionnaire_id = r.questionnaire_id AND q.datatype_code = c.datatype_code
   AND q.column_no = c.column_no
  WHERE c.value_num IS NOT NULL OR c.value_text IS NOT NULL
)"""

ANSWERS_LONG_SQL = "WITH " + ANSWERS_LONG_CTE_SQL + "\nSELECT * FROM answers"

TEXT_ANSWER_VALUES_SQL = "WITH " + ANSWERS_LONG_CTE_SQL + """,
norm AS (
  SELECT question_id, value_text,
         lower(regexp_replace(trim(regexp_replace(value_text, '\\s+', ' ', 'g')), '\\s+', ' ', 'g')) AS value
  FROM answers WHERE datatype_code = 2
)
SELECT question_id, value, count(*) AS n_answers, count(DISTINCT value_text) AS n_forms
FROM norm WHERE value IS NOT NULL AND value <> '' GROUP BY ALL"""

QUESTION_RESPONSE_RATES_SQL = "WITH " + ANSWERS_LONG_CTE_SQL + """,
filled AS (
  SELECT answer_id, questionnaire_id, datatype_code, column_no FROM answers
  WHERE value_num IS NOT NULL OR trim(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g')) <> ''
),
per_key AS (
  SELECT questionnaire_id, datatype_code, column_no, count(*) AS n_answered FROM filled
  WHERE questionnaire_id IS NOT NULL GROUP BY ALL
),
per_form AS (SELECT questionnaire_id, count(*) AS n_respondents FROM respondents GROUP BY ALL)
SELECT q.question_id, q.questionnaire_id,
       coalesce(f.n_respondents, 0) AS n_respondents, coalesce(k.n_answered, 0) AS n_answered,
       CASE WHEN coalesce(f.n_respondents, 0) = 0 THEN NULL
            ELSE coalesce(k.n_answered, 0) / f.n_respondents END AS response_rate
FROM survey_questions q
LEFT JOIN per_form f USING (questionnaire_id)
LEFT JOIN per_key k USING (questionnaire_id, datatype_code, column_no)"""
