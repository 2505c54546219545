"""A codebook of the number questions: ranges, most frequent answers and storage types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.answers import unpivot_answers

NUMBER = 3
# Whole numbers up to here fit a bigint.
LARGEST = float(1 << 62)


def number_codebook(respondents: DataFrame, numbers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per number question: counts, range, most frequent answer and narrowest storage type.

    Answers are first counted by value, so a common answer reaches the ranking as one row.
    Null and NaN are missing, as are respondents of the questionnaire without a row in
    ``numbers``. ``storage_type`` is ``bigint`` when everyone answered with a whole number.
    """
    given = unpivot_answers(numbers, NUMBER, numeric=True).join(respondents.select("answer_id", "questionnaire_id"), "answer_id")
    values = given.groupBy("questionnaire_id", "column_no", F.col("value_num").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    whole = (F.col("value") == F.rint("value")) & (F.abs("value") < LARGEST)
    found = values.groupBy("questionnaire_id", "column_no").agg(
        F.sum("n").alias("n_answers"), F.count(F.lit(1)).alias("n_distinct"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min(F.struct((-F.col("n")).alias("rarity"), "value"))["value"].alias("top_value"),
        F.sum(F.when(F.col("value") == 0, F.col("n")).otherwise(0)).alias("n_zero"), F.bool_and(whole).alias("all_whole"),
    )
    asked = respondents.groupBy("questionnaire_id").agg(F.count(F.lit(1)).alias("asked"))
    none = F.lit(0).cast("long")
    book = questions.where(F.col("datatype_code") == NUMBER).select("question_id", "questionnaire_id", "column_no")
    book = book.join(asked, "questionnaire_id", "left").join(found, ["questionnaire_id", "column_no"], "left")
    answered = F.coalesce("n_answers", none)
    missing = F.coalesce("asked", none) - answered
    return book.select(
        "question_id", "questionnaire_id", "column_no", answered.alias("n_answers"), missing.alias("n_missing"),
        F.coalesce("n_distinct", none).alias("n_distinct"), "min_value", "max_value", "top_value",
        F.coalesce("n_zero", none).alias("n_zero"), "all_whole",
        F.when(F.col("all_whole") & (missing == 0), "bigint").otherwise("double").alias("storage_type"),
    )


def typed_answers(respondents: DataFrame, numbers: DataFrame, codebook: list, questionnaire: int) -> DataFrame:
    """The number answers of one questionnaire, each column in its storage type.

    ``codebook`` has the questionnaire's rows of ``number_codebook``. Every respondent has a
    row; columns that ``numbers`` lacks are null.
    """
    types = {f"col_{row['column_no']}": row["storage_type"] for row in codebook}
    rows = respondents.where(F.col("questionnaire_id") == questionnaire).select("answer_id").join(numbers, "answer_id", "left")
    value = lambda name: F.nanvl(F.col(name), F.lit(None).cast("double")) if name in numbers.columns else F.lit(None)
    return rows.select("answer_id", *(value(name).cast(kind).alias(name) for name, kind in sorted(types.items())))
