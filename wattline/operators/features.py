"""Household feature tables from declarative specs.

A spec names features and, per questionnaire era, the search terms whose
answers feed them, Spark SQL expressions deriving each feature from the term
columns, and optional bins, recodes and a geographic level. All years of a
spec run in one plan: the eras become ``CASE`` branches on the study year, so
a feature table over 21 years is one set of joins and aggregates, not 21.

Term columns are named as term resolution names them: after the term when it
resolves to one answered question that year, else after each lower-cased
question text. Expressions refer to them in backticks, e.g.
``coalesce(`head unemployed`, 0) + coalesce(`spouse unemployed`, 0)``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.values import bin_values, deflate, recode
from wattline.operators.answers import term_resolution, term_values

KEYS = ["profile_id", "answer_id", "unit_code", "survey", "questionnaire_id", "study_year", "loc_name"]
GEO_LEVELS = {"district": "district", "municipality": "municipality", "province": "province"}
_BACKTICKED = re.compile(r"`([^`]+)`")


@dataclass(frozen=True)
class SpecEra:
    """One questionnaire era of a spec: years, terms and how features are derived."""

    years: tuple
    terms: Sequence[str]
    transform: Mapping[str, str]
    bins: Mapping[str, Sequence[float]] = field(default_factory=dict)
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cut: Mapping[str, Mapping[str, bool]] = field(default_factory=dict)
    replace: Mapping[str, Mapping] = field(default_factory=dict)
    geo: str | None = None
    deflated: Sequence[str] = ("monthly_income",)

    def covers(self, year: Column) -> Column:
        return year.between(int(self.years[0]), int(self.years[1]))


@dataclass(frozen=True)
class FeatureSpec:
    """Named features with one ``SpecEra`` per questionnaire era.

    With ``single_only`` a term that resolves to several questions in a year
    gives null rather than per-question columns.
    """

    name: str
    features: Sequence[str]
    eras: Sequence[SpecEra]
    single_only: bool = False

    @property
    def years(self) -> tuple:
        return min(int(e.years[0]) for e in self.eras), max(int(e.years[1]) for e in self.eras)

    @property
    def terms(self) -> list:
        return list(dict.fromkeys(t for e in self.eras for t in e.terms))

    @property
    def geo(self) -> str | None:
        levels = {e.geo.lower() for e in self.eras if e.geo}
        if len(levels) > 1:
            raise ValueError(f"spec {self.name} mixes geographic levels {sorted(levels)}")
        return levels.pop() if levels else None


def _flag(v) -> bool:
    return v if isinstance(v, bool) else str(v).strip().lower() == "true"


def era_from_json(doc: Mapping) -> SpecEra:
    """An era from a JSON spec document whose scalars may all be strings.

    Keys: ``year_range``, ``searchlist``, ``transform`` (feature -> Spark SQL),
    ``bins``, ``labels``, ``cut`` (feature -> ``right``, ``include_lowest``),
    ``replace`` (feature -> code -> label) and ``geo``.
    """
    return SpecEra(
        years=tuple(int(y) for y in doc["year_range"]),
        terms=list(doc.get("searchlist", [])),
        transform=dict(doc.get("transform", {})),
        bins={k: [float(x) for x in v] for k, v in doc.get("bins", {}).items()},
        labels={k: list(v) for k, v in doc.get("labels", {}).items()},
        cut={k: {kk: _flag(vv) for kk, vv in v.items()} for k, v in doc.get("cut", {}).items()},
        replace={k: dict(v) for k, v in doc.get("replace", {}).items()},
        geo=(doc.get("geo") or None),
    )


def spec_from_json(name: str, documents: Iterable[str | Mapping], single_only: bool = False) -> FeatureSpec:
    """A spec from one JSON document (text or parsed) per era; features are the union, in order."""
    docs = [json.loads(d) if isinstance(d, str) else d for d in documents]
    features = list(dict.fromkeys(f for d in docs for f in d.get("features", [])))
    return FeatureSpec(name, features, [era_from_json(d) for d in docs], single_only)


def survey_rows(index: DataFrame, respondents: DataFrame, years: tuple, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Household index rows in ``years`` whose answer is a domestic respondent, with questionnaire."""
    resp = respondents.where(
        (F.col("answer_id") != 0) & (F.col("questionnaire_id") < config.domestic_questionnaire_below)
    ).select("answer_id", "questionnaire_id")
    return (
        index.where(F.col("study_year").between(int(years[0]), int(years[1])) & (F.col("answer_id") != 0))
        .join(resp, "answer_id")
    )


def resolved_names(resolution: DataFrame, terms: Sequence[str], single_only: bool) -> list:
    """Term column names to build. Only catalogue-sized name lists reach the driver."""
    if single_only:
        return list(terms)
    multi = [r[0] for r in resolution.where(F.col("n_questions") > 1).select("column_name").distinct().collect()]
    return list(dict.fromkeys(list(terms) + sorted(multi)))


def _feature_expr(spec: FeatureSpec, feature: str, year: Column, config: StudyConfig) -> Column:
    """``CASE`` over the eras of the spec; each branch derives, deflates, bins and recodes."""
    out = None
    text = any(feature in e.bins or feature in e.replace for e in spec.eras)
    for era in spec.eras:
        expr_text = era.transform.get(feature)
        value = F.expr(expr_text).cast("double") if expr_text else F.lit(None).cast("double")
        if feature in era.deflated and expr_text:
            value = deflate(value, year, config.price_index)
        if feature in era.bins:
            cut = era.cut.get(feature, {})
            value = bin_values(
                value, era.bins[feature], era.labels[feature],
                right=cut.get("right", True), include_lowest=cut.get("include_lowest", False),
            )
        elif feature in era.replace:
            value = recode(value, era.replace[feature])
        elif text:
            value = value.cast("string")
        out = F.when(era.covers(year), value) if out is None else out.when(era.covers(year), value)
    return out.alias(feature)


def check_price_index(spec: FeatureSpec, config: StudyConfig) -> None:
    for era in spec.eras:
        if any(f in era.transform for f in era.deflated):
            missing = [y for y in range(int(era.years[0]), int(era.years[1]) + 1) if y not in config.price_index]
            if missing:
                raise ValueError(f"no price index for years {missing}; pass one in the config")


def spec_features(
    spec: FeatureSpec,
    index: DataFrame,
    respondents: DataFrame,
    answers: DataFrame,
    catalog: DataFrame,
    index_geo: DataFrame | None = None,
    years: tuple | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Feature rows of ``spec``: one per household index row (channel, answer and year).

    The seven household keys come first, then the geographic level if the
    spec names one, then the declared features in order.
    """
    check_price_index(spec, config)
    lo, hi = spec.years
    if years is not None:
        lo, hi = max(lo, int(years[0])), min(hi, int(years[1]))
    rows = survey_rows(index, respondents, (lo, hi), config)
    by_year = rows.select("answer_id", "study_year").distinct()
    resolution = term_resolution(answers, catalog, by_year, spec.terms)
    names = resolved_names(resolution, spec.terms, spec.single_only)
    values = term_values(answers, resolution, by_year, names, single_only=spec.single_only)
    df = rows.join(values, ["answer_id", "study_year"], "left")
    referenced = {n for e in spec.eras for t in e.transform.values() for n in _BACKTICKED.findall(t)}
    for n in sorted(referenced - set(df.columns)):
        df = df.withColumn(n, F.lit(None).cast("double"))
    year = F.col("study_year")
    geo_cols = []
    level = spec.geo
    if level:
        if level not in GEO_LEVELS:
            raise ValueError(f"unknown geographic level {level!r}")
        if index_geo is None:
            raise ValueError(f"spec {spec.name} needs the geographic index")
        g = index_geo.select("profile_id", "answer_id", "group_id", "study_year", GEO_LEVELS[level]).distinct()
        df = df.join(g, ["profile_id", "answer_id", "group_id", "study_year"], "left")
        geo_cols = [GEO_LEVELS[level]]
    feats = [_feature_expr(spec, f, year, config) for f in spec.features]
    return df.select(*KEYS, *geo_cols, *feats)


def one_row_per_profile(features: DataFrame) -> DataFrame:
    """Keep each channel's row with the lowest answer id, then the lowest year.

    A ``min`` over a struct led by the ordering keys, in one hash aggregate
    with map-side combining; no window holds a channel's rows in order.
    """
    rest = [c for c in features.columns if c not in ("profile_id", "answer_id", "study_year")]
    best = features.groupBy("profile_id").agg(
        F.min(F.struct("answer_id", "study_year", *rest)).alias("_b")
    )
    return best.select("profile_id", *[F.col(f"_b.{c}").alias(c) for c in features.columns if c != "profile_id"])


def narrow_integral(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast double columns to bigint when every value is whole and none is missing.

    One aggregate of boolean flags decides; only those flags reach the driver.
    """
    cols = [c for c, t in df.dtypes if t == "double" and (columns is None or c in columns)]
    if not cols:
        return df
    flags = df.agg(
        *[F.coalesce(F.bool_and(F.col(c).isNotNull() & (F.col(c) % 1 == 0)), F.lit(False)).alias(c) for c in cols]
    ).first()
    for c in cols:
        if flags[c]:
            df = df.withColumn(c, F.col(c).cast("long"))
    return df


def merge_feature_sets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join of several specs' feature tables on the seven keys, null keys matching.

    A feature name present in two tables is prefixed with its spec name.
    """
    items = list(tables.items())
    seen: dict = {}
    for name, t in items:
        for c in t.columns:
            if c not in KEYS:
                seen[c] = seen.get(c, 0) + 1
    merged = None
    for name, t in items:
        t = t.select(*KEYS, *[F.col(c).alias(f"{name}_{c}" if seen[c] > 1 else c) for c in t.columns if c not in KEYS])
        if merged is None:
            merged = t
            continue
        r = t.select(*[F.col(c).alias(f"_r_{c}") if c in KEYS else F.col(c) for c in t.columns])
        cond = None
        for k in KEYS:
            e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
            cond = e if cond is None else cond & e
        j = merged.join(r, cond, "full")
        merged = j.select(
            *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in KEYS],
            *[c for c in j.columns if c not in KEYS and not c.startswith("_r_")],
        )
    return merged


def survey_extract(
    index: DataFrame,
    respondents: DataFrame,
    answers: DataFrame,
    catalog: DataFrame,
    terms: Sequence[str],
    year: int | None = None,
    index_geo: DataFrame | None = None,
    geo: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Several terms' answers side by side, fanned out to every linked channel.

    Columns follow term resolution per year; a term with no answered question
    is a null column under the term's name. A column is text if any question behind it
    asks for text, else a double.
    """
    years = (year, year) if year is not None else (config.first_year, config.last_year)
    rows = survey_rows(index, respondents, years, config)
    by_year = rows.select("answer_id", "study_year").distinct()
    resolution = term_resolution(answers, catalog, by_year, terms)
    names = resolved_names(resolution, terms, single_only=False)
    asked = resolution.join(catalog.where("datatype <> 'num'").select("question_id"), "question_id", "left_semi")
    text = [row[0] for row in asked.select("column_name").distinct().collect()]
    values = term_values(answers, resolution, by_year, names, text_names=text)
    df = rows.join(values, ["answer_id", "study_year"], "left")
    cols = [*KEYS, *names]
    if geo:
        level = GEO_LEVELS[geo.lower()]
        g = index_geo.select("profile_id", "answer_id", "group_id", "study_year", level).distinct()
        df = df.join(g, ["profile_id", "answer_id", "group_id", "study_year"], "left")
        cols = [*KEYS, level, *names]
    return df.select(*cols)


def income_by_respondent(
    index: DataFrame,
    respondents: DataFrame,
    answers: DataFrame,
    catalog: DataFrame,
    terms_by_era: Sequence[tuple] = ((1994, 1999, "income"), (2000, 2014, "earn per month")),
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Monthly income per domestic respondent and year, raw and in constant prices.

    If a term matches several answered questions, the respondent's non-null
    answer with the lowest column number is taken.
    """
    lo = min(e[0] for e in terms_by_era)
    hi = max(e[1] for e in terms_by_era)
    rows = survey_rows(index, respondents, (lo, hi), config).select("answer_id", "study_year").distinct()
    resolution = term_resolution(answers, catalog, rows, [e[2] for e in terms_by_era])
    era_term = None
    for a, b, t in terms_by_era:
        cond = F.col("study_year").between(a, b) & (F.col("term") == t)
        era_term = cond if era_term is None else era_term | cond
    res = resolution.where(era_term & F.col("question_id").isNotNull()).select("study_year", "question_id").distinct()
    picked = (
        answers.where(F.col("value_num").isNotNull())
        .select("answer_id", "question_id", "column_no", "value_num")
        .join(rows, "answer_id")
        .join(res, ["study_year", "question_id"])
        .groupBy("answer_id", "study_year")
        .agg(F.min(F.struct("column_no", "value_num")).alias("_b"))
        .select("answer_id", "study_year", F.col("_b.value_num").alias("income"))
    )
    out = rows.join(picked, ["answer_id", "study_year"], "left")
    return out.select(
        "answer_id", "study_year", "income",
        deflate(F.col("income"), F.col("study_year"), config.price_index).alias("income_real"),
    )
