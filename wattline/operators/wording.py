"""Questions of different questionnaires paired by their wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig

PIECE = 3


def wording_key(text: str | Column) -> Column:
    """``text`` in lower case with its letters and decimal digits only."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]", "")


def pieces(key: str | Column) -> Column:
    """The different runs of PIECE neighbouring characters; a shorter key is its own only piece."""
    key = F.col(key) if isinstance(key, str) else key
    last = F.greatest(F.length(key) - PIECE + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(key, at, F.lit(PIECE)))
    return F.when(key == "", F.array().cast("array<string>")).otherwise(F.array_distinct(runs))


def question_crosswalk(questions: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most similar question on every other domestic questionnaire, for each domestic question.

    Similarity is the share of common pieces among all pieces of both questions. An
    inverted list per piece and datatype brings together the questions that share it, so
    questions without a common piece are never compared. Of equally similar ones
    the lowest id is taken; a question without any gets a null match and similarity 0.
    """
    domestic = questions.where(F.col("questionnaire_id") < config.domestic_questionnaire_below)
    cut = domestic.select("question_id", "questionnaire_id", "datatype_code", pieces(wording_key("question")).alias("pieces"))
    listed = cut.select("question_id", "questionnaire_id", "datatype_code", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    other = listed.select(
        "piece", "datatype_code", F.col("question_id").alias("match_id"), F.col("questionnaire_id").alias("other_id"), F.col("n").alias("other_n")
    )
    shared = listed.join(other, ["piece", "datatype_code"]).where("questionnaire_id <> other_id").groupBy(
        "question_id", "other_id", "match_id", "n", "other_n"
    ).agg(F.count(F.lit(1)).alias("common"))
    likeness = F.col("common") / (F.col("n") + F.col("other_n") - F.col("common"))
    best = shared.groupBy("question_id", "other_id").agg(F.min(F.struct((-likeness).alias("below"), "match_id")).alias("best"))
    # A study has a handful of questionnaires.
    forms = sorted(row[0] for row in domestic.select("questionnaire_id").distinct().collect())
    every = cut.select("question_id", "questionnaire_id", F.explode(F.array(*map(F.lit, forms)).cast("array<int>")).alias("other_id"))
    return every.where("questionnaire_id <> other_id").join(best, ["question_id", "other_id"], "left").select(
        "question_id", "questionnaire_id", F.col("other_id").alias("other_questionnaire_id"),
        F.col("best.match_id").alias("match_question_id"), F.coalesce(0.0 - F.col("best.below"), F.lit(0.0)).alias("similarity"),
    )
