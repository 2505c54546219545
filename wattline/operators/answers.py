"""Survey questions and answers: catalogue, search, the long answer table, term resolution.

Answers arrive as three wide tables (long text, short text, number) whose
numbered columns mean different questions in different questionnaires. They
are unpivoted once into a long table keyed by ``(answer_id, datatype_code,
column_no)`` and tagged with the respondent's questionnaire and question. The
catalogue is small and fixed per study, so search terms are matched against
it and the matches meet the answers through equi-joins on the catalogue key;
only resolved column names ever reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.values import nan_to_null, normalise_text, strip_space

CATALOG_COLUMNS = ["question_id", "questionnaire_id", "question", "datatype", "column_no", "column_alias"]
ANSWER_KEYS = ["questionnaire_id", "datatype_code", "column_no"]
_WIDE_COLUMN = re.compile(r"^col_(\d+)$")


def question_catalog(
    questions: DataFrame, datatype: str | None = None, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Catalogue with datatype names and aliases stripped of surrounding white space."""
    names = F.create_map(*[x for k, v in sorted(config.datatypes.items()) for x in (F.lit(k), F.lit(v))])
    out = questions.select(
        "question_id", "questionnaire_id", "question",
        F.try_element_at(names, F.col("datatype_code")).alias("datatype"),
        "column_no",
        strip_space("column_alias").alias("column_alias"),
        "datatype_code",
    )
    if datatype is not None:
        out = out.where(F.col("datatype") == datatype)
    return out


def search_pattern(term: str) -> str:
    """Case-insensitive regular expression of a search term: spaces become ``+``."""
    return "(?iu)" + term.replace(" ", "+")


def normalised_question(question="question") -> Column:
    """Question text without ``(``, ``)``, ``/`` and spaces, as search terms see it."""
    q = F.col(question) if isinstance(question, str) else question
    return F.translate(q, "() /", "")


def question_search(catalog: DataFrame, term: str | None = None, require_match: bool = True) -> DataFrame:
    """Catalogue rows whose normalised question matches ``term``; ``None`` returns all.

    With ``require_match`` an unmatched term raises ``LookupError``; the check
    reads at most one row of the (small) catalogue.
    """
    if term is None:
        return catalog
    hits = catalog.where(normalised_question().rlike(search_pattern(term)))
    if require_match and hits.isEmpty():
        raise LookupError(f"no question matches {term!r}")
    return hits


def term_matches(catalog: DataFrame, terms: Iterable[str]) -> DataFrame:
    """One row per search term and catalogue question it matches (``term`` column added).

    Terms are exploded from a literal array beside each catalogue row, so the
    match is a filter over ``questions x terms`` without a join.
    """
    terms = list(dict.fromkeys(terms))
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.lit(search_pattern(t)).alias("pattern")) for t in terms])
    return (
        catalog.select("*", F.explode(pairs).alias("_t"))
        .where(F.expr("translate(question, '() /', '') rlike _t.pattern"))
        .select("*", F.col("_t.term").alias("term"))
        .drop("_t")
    )


def _wide_columns(df: DataFrame) -> list:
    return sorted(
        (int(m.group(1)), c) for c in df.columns if (m := _WIDE_COLUMN.match(c))
    )


def unpivot_answers(wide: DataFrame, datatype_code: int, numeric: bool) -> DataFrame:
    """Long ``(answer_id, datatype_code, column_no, value)`` rows of one wide table, nulls dropped."""
    cols = _wide_columns(wide)
    if not cols:
        schema = "answer_id bigint, datatype_code int, column_no int, value_num double, value_text string"
        return wide.sparkSession.createDataFrame([], schema)
    cell = F.array(*[F.struct(F.lit(n).alias("column_no"), F.col(c).alias("v")) for n, c in cols])
    long = wide.select("answer_id", F.inline(cell))
    value = nan_to_null("v") if numeric else F.col("v").cast("string")
    long = long.select("answer_id", "column_no", value.alias("v")).where(F.col("v").isNotNull())
    return long.select(
        "answer_id",
        F.lit(datatype_code).cast("int").alias("datatype_code"),
        F.col("column_no").cast("int").alias("column_no"),
        (F.col("v").cast("double") if numeric else F.lit(None).cast("double")).alias("value_num"),
        (F.lit(None).cast("string") if numeric else F.col("v")).alias("value_text"),
    )


def answers_long(
    respondents: DataFrame, wide: Mapping[int, DataFrame], questions: DataFrame,
    numeric_code: int = 3,
) -> DataFrame:
    """All non-null answers, tagged with questionnaire and question (null when unknown)."""
    parts = [unpivot_answers(df, code, code == numeric_code) for code, df in sorted(wide.items())]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    tagged = long.join(respondents.select("answer_id", "questionnaire_id"), "answer_id", "left")
    q = questions.select(*ANSWER_KEYS, "question_id", "question")
    return tagged.join(q, ANSWER_KEYS, "left").select(
        "answer_id", "questionnaire_id", "datatype_code", "column_no", "question_id",
        "question", "value_num", "value_text",
    )


def answer_search(answers: DataFrame, catalog: DataFrame, term: str) -> DataFrame:
    """Answers to every question matching ``term``: a row per respondent, a column per question.

    Columns are the lower-cased question texts (their list, from the small
    catalogue, is the only thing collected). Number questions give double
    columns, text questions string columns; one conditional aggregation grouped
    by respondent fills them.
    """
    hits = question_search(catalog, term).select(
        *ANSWER_KEYS, F.lower("question").alias("label"), "datatype"
    )
    labels = sorted({(r["label"], r["datatype"] == "num") for r in hits.select("label", "datatype").distinct().collect()})
    names = {}
    for label, numeric in labels:
        names[label] = names.get(label, True) and numeric
    matched = answers.join(hits.drop("datatype"), ANSWER_KEYS)
    aggs = []
    for label, numeric in sorted(names.items()):
        hit = F.col("label") == label
        value = F.col("value_num") if numeric else F.coalesce("value_text", F.col("value_num").cast("string"))
        aggs.append(F.max(F.when(hit, value)).alias(label))
    return matched.groupBy("answer_id").agg(*aggs)


def term_resolution(
    answers: DataFrame, catalog: DataFrame, respondents_by_year: DataFrame, terms: Iterable[str],
) -> DataFrame:
    """Per study year and term, the answered questions it resolves to and their column names.

    ``respondents_by_year`` holds ``(answer_id, study_year)`` of the
    respondents considered in each year. A question counts when at least one
    of them answered it. A term with one such question wording in a year is
    named after the term; with several, each keeps its lower-cased question
    text; a term with none gets one row with a null question.
    """
    terms = list(dict.fromkeys(terms))
    matches = term_matches(catalog, terms).select(*ANSWER_KEYS, "question_id", "question", "term")
    answered = (
        answers.select("answer_id", *ANSWER_KEYS)
        .join(respondents_by_year.select("answer_id", "study_year").distinct(), "answer_id")
        .select("study_year", *ANSWER_KEYS)
        .distinct()
    )
    found = answered.join(matches, ANSWER_KEYS).select(
        "study_year", "term", "question_id", "question"
    ).distinct()
    # Questions are told apart by their lower-cased wording: the same wording
    # in two questionnaires of a year is one question asked on two forms, and
    # each respondent answers it on one of them.
    texts = F.size(F.collect_set(F.lower("question")).over(Window.partitionBy("study_year", "term")))
    found = found.withColumn("n_questions", texts.cast("long")).select(
        "study_year", "term", "question_id",
        F.when(F.col("n_questions") == 1, F.col("term")).otherwise(F.lower("question")).alias("column_name"),
        "n_questions",
    )
    years = respondents_by_year.select("study_year").distinct()
    every = years.select("study_year", F.explode(F.array(*[F.lit(t) for t in terms])).alias("term"))
    missing = every.join(found.select("study_year", "term").distinct(), ["study_year", "term"], "left_anti")
    return found.unionByName(
        missing.select(
            "study_year", "term", F.lit(None).cast("long").alias("question_id"),
            F.col("term").alias("column_name"), F.lit(0).cast("long").alias("n_questions"),
        )
    )


def term_values(
    answers: DataFrame, resolution: DataFrame, respondents_by_year: DataFrame,
    names: Iterable[str], single_only: bool = False, text_names: Iterable[str] = (),
) -> DataFrame:
    """One row per ``(answer_id, study_year)``, one column per resolved name.

    ``names`` are the column names to produce (the caller collects them from
    the resolution, a catalogue-sized table). With ``single_only`` only terms
    resolving to exactly one question give values. Columns of ``text_names`` hold
    text, with number answers written out; in the others, doubles, text answers are null.
    """
    text_names = set(text_names)
    text = F.coalesce("value_text", F.col("value_num").cast("string"))
    res = resolution.where(F.col("question_id").isNotNull())
    if single_only:
        res = res.where(F.col("n_questions") == 1)
    res = res.select("study_year", "question_id", "column_name").distinct()
    keyed = (
        answers.select("answer_id", "question_id", "value_num", "value_text")
        .join(respondents_by_year.select("answer_id", "study_year").distinct(), "answer_id")
        .join(res, ["study_year", "question_id"])
    )
    aggs = [F.max(F.when(F.col("column_name") == n, text if n in text_names else F.col("value_num"))).alias(n) for n in names]
    return keyed.groupBy("answer_id", "study_year").agg(*aggs)


def response_rates(respondents: DataFrame, wide: Mapping[int, DataFrame], questions: DataFrame) -> DataFrame:
    """Per question: respondents of its questionnaire and those who gave a non-empty answer."""
    parts = []
    for code, df in sorted(wide.items()):
        cols = _wide_columns(df)
        if not cols:
            continue
        numeric = dict(df.dtypes)[cols[0][1]] in ("double", "float")
        cells = []
        for n, c in cols:
            v = F.col(c)
            filled = nan_to_null(v).isNotNull() if numeric else (strip_space(v.cast("string")) != "")
            cells.append(F.struct(F.lit(n).alias("column_no"), F.coalesce(filled, F.lit(False)).alias("ok")))
        long = df.select("answer_id", F.inline(F.array(*cells))).where("ok")
        parts.append(long.select("answer_id", F.lit(code).alias("datatype_code"), "column_no"))
    answered = parts[0]
    for p in parts[1:]:
        answered = answered.unionByName(p)
    per_key = (
        answered.join(respondents.select("answer_id", "questionnaire_id"), "answer_id")
        .groupBy(*ANSWER_KEYS).agg(F.count(F.lit(1)).alias("n_answered"))
    )
    per_form = respondents.groupBy("questionnaire_id").agg(F.count(F.lit(1)).alias("n_respondents"))
    q = questions.select("question_id", *ANSWER_KEYS)
    out = q.join(per_form, "questionnaire_id", "left").join(per_key, ANSWER_KEYS, "left")
    return out.select(
        "question_id", "questionnaire_id",
        F.coalesce("n_respondents", F.lit(0).cast("long")).alias("n_respondents"),
        F.coalesce("n_answered", F.lit(0).cast("long")).alias("n_answered"),
    ).withColumn("response_rate", F.try_divide(F.col("n_answered"), F.col("n_respondents")))


def text_answer_values(answers: DataFrame, datatype_code: int = 2) -> DataFrame:
    """Distinct normalised short-text answers per question, with counts and raw spellings."""
    df = answers.where(F.col("datatype_code") == datatype_code).withColumn(
        "value", normalise_text("value_text")
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return df.groupBy("question_id", "value").agg(
        F.count(F.lit(1)).alias("n_answers"), F.count_distinct("value_text").alias("n_forms")
    )
