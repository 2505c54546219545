"""Household load jobs: load beside survey features, unusual loads, and peaks of groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.values import bin_values, normalise_text
from wattline.operators import answers as an
from wattline.operators import loads as lo
from wattline.operators.presets import APPLIANCES, FLOOR_AREA_BINS, FLOOR_AREA_LABELS
from wattline.plans import surveys as sv
from wattline.plans.demand import aligned
from wattline.plans.metering import raw_readings
from wattline.plans.sites import household_index
from wattline.sources.store import checkpointed, default_store, write_table
from wattline.sources.tables import Tables

LOAD_TERMS = ("income_real", "floor_area", "n_appliances")


def kw_hours(spark: SparkSession, folder: str, years=None, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid hourly kW per current channel; readings outside the study's range are missing."""
    raw = lo.within_range(raw_readings(spark, folder, None, years), config)
    return lo.kw_hours(aligned(spark, folder, raw, config), config)


def household_load_dataset(spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per metered household channel, its load and its survey features side by side."""
    counts = [F.coalesce(F.col(f"`{name}`"), F.lit(0.0)) for name, _, _ in APPLIANCES]
    households = sv.preset_appliances(spark, folder).select(
        "profile_id", "study_year", "answer_id", sum(counts[1:], counts[0]).alias("n_appliances")
    )
    loads = lo.load_summary(kw_hours(spark, folder, config=config))
    income = sv.income_deflated(spark, folder).select("answer_id", "study_year", "income_real")
    by_year = sv.domestic_by_year(spark, folder)
    answers, terms = sv.answers_long(spark, folder), ["floor area", "dwelling type"]
    resolution = an.term_resolution(answers, sv.catalog(spark, folder), by_year, terms)
    given = an.term_values(answers, resolution, by_year, terms, single_only=True, text_names=["dwelling type"]).select(
        "answer_id", "study_year", F.col("floor area").alias("floor_area"),
        F.nullif(normalise_text("dwelling type"), F.lit("")).alias("dwelling"),
    )
    return (
        households.join(loads, ["profile_id", "study_year"]).join(income, ["answer_id", "study_year"], "left")
        .join(given, ["answer_id", "study_year"], "left").select(
            "profile_id", "study_year", "answer_id", "n_hours", "mean_kw", "peak_kw", "load_factor",
            "income_real", "floor_area", "n_appliances", "dwelling",
        )
    )


def household_load_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's mean load beside what its income, floor area and appliances suggest."""
    known = household_load_dataset(spark, folder).dropna(subset=list(LOAD_TERMS))
    rows = checkpointed(known.select("profile_id", "study_year", "mean_kw", *LOAD_TERMS))
    fitted = lo.least_squares(rows, "mean_kw", LOAD_TERMS, "expected_kw")
    return fitted.select(
        "profile_id", "study_year", "mean_kw", "expected_kw", (F.col("mean_kw") - F.col("expected_kw")).alias("residual_kw")
    )


def group_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per study group, its after-diversity maximum demand and when it fell."""
    return lo.group_peak_demand(kw_hours(spark, folder), household_index(spark, folder))


def _floor_band(area):
    return bin_values(area, FLOOR_AREA_BINS, FLOOR_AREA_LABELS)


def unmetered_load_estimates(spark: SparkSession, folder: str, least: int = 5, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The load of surveyed households without a metered one, from metered households like them.

    The first level counts at which ``least`` metered households agree: in questionnaire,
    dwelling and floor-area band, in the last two, in dwelling, or any at all. A missing
    answer agrees with none.
    """
    t = Tables(spark, folder)
    forms = t.respondents.select("answer_id", "questionnaire_id")
    dataset = checkpointed(household_load_dataset(spark, folder))
    metered = dataset.join(forms, "answer_id").withColumn("band", _floor_band("floor_area"))
    # A term stands for a question where it matches just one of the questionnaire's.
    matched = an.term_matches(sv.catalog(spark, folder), ["dwelling type", "floor area"])
    single = matched.groupBy("questionnaire_id", "term").agg(F.count(F.lit(1)).alias("n"), F.min("question_id").alias("question_id")).where("n = 1")
    given = sv.answers_long(spark, folder).drop("questionnaire_id").join(single.select("question_id", "term"), "question_id")
    given = given.groupBy("answer_id").agg(
        F.nullif(normalise_text(F.max(F.when((F.col("term") == "dwelling type") & (F.col("datatype_code") == 2), F.col("value_text")))), F.lit("")).alias("dwelling"),
        _floor_band(F.max(F.when(F.col("term") == "floor area", F.col("value_num")))).alias("band"),
    )
    asked = forms.where(F.col("questionnaire_id") < config.domestic_questionnaire_below).join(dataset, "answer_id", "left_anti")
    found = asked.join(given, "answer_id", "left")
    levels = [["questionnaire_id", "dwelling", "band"], ["dwelling", "band"], ["dwelling"], ["everyone"]]
    found, metered = (rows.withColumn("everyone", F.lit(1)) for rows in (found, metered))
    for level, keys in enumerate(levels, 1):
        alike = metered.groupBy(*keys).agg(F.count_distinct("answer_id").alias("n_households"), F.avg("mean_kw").alias("mean_kw"), F.avg("peak_kw").alias("peak_kw"))
        alike = alike.where(F.col("n_households") >= least).select(*keys, F.struct(F.lit(level).alias("level"), "n_households", "mean_kw", "peak_kw").alias(f"level{level}"))
        found = found.join(alike, keys, "left")
    return found.withColumn("best", F.coalesce(*(f"level{i}" for i in range(1, len(levels) + 1)))).select(
        "answer_id", "best.level", F.coalesce("best.n_households", F.lit(0).cast("long")).alias("n_households"), "best.mean_kw", "best.peak_kw"
    )


RELEASE_LEVELS = [
    ["study_year", "district", "monthly_income", "floor_area"], ["study_year", "district", "monthly_income"],
    ["study_year", "monthly_income"], ["monthly_income"],
]


def household_release(spark: SparkSession, folder: str, least: int = 5, store: str | None = None) -> DataFrame:
    """An anonymous load table in which each published combination fits ``least`` households.

    Rows that are too rare at one level go on to the next, coarser one; what is still rare at
    the last is withheld. Saves ``household_release`` and, in ``household_release_counts``, the
    numbers of released and withheld rows.
    """
    base = store or default_store(spark, folder)
    bands = sv.preset_binned_household(spark, folder).select("profile_id", "district", "monthly_income", "floor_area")
    loads = household_load_dataset(spark, folder).select("profile_id", "study_year", "answer_id", "mean_kw", "peak_kw", "load_factor")
    left = checkpointed(loads.join(bands, "profile_id", "left"))
    every, parts = left.count(), []
    measures = ["mean_kw", "peak_kw", "load_factor"]
    for level, keys in enumerate(RELEASE_LEVELS, 1):
        # Null is a value of its own, so combinations are compared as a whole.
        marked = left.withColumn("combination", F.struct(*keys))
        common = marked.groupBy("combination").agg(F.count_distinct("answer_id").alias("n")).where(F.col("n") >= least).select(F.col("combination").alias("common"))
        marked = checkpointed(marked.join(common, F.col("combination").eqNullSafe(F.col("common")), "left"))
        attributes = [(F.col(name) if name in keys else F.lit(None).cast(left.schema[name].dataType)).alias(name) for name in RELEASE_LEVELS[0]]
        parts.append(marked.where("common is not null").select(F.lit(level).alias("level"), *attributes, *measures))
        left = marked.where("common is null").select(*left.columns)
    released = reduce(DataFrame.unionAll, parts)
    write_table(released, f"{base}/household_release")
    saved = spark.read.parquet(f"{base}/household_release")
    counts = saved.agg(F.count(F.lit(1)).alias("n_released")).withColumn("n_withheld", F.lit(every) - F.col("n_released"))
    write_table(counts, f"{base}/household_release_counts")
    return saved
