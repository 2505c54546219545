"""Households: the channel-to-survey index, sites, regions and participation.

The household index links a meter channel to its study group (a site in one
year) and to its survey answer through the two-role link table: rows with a
non-zero group and channel tie a channel to a group, rows with group 0 tie a
channel to an answer. Answer id 0 means "no survey answer".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.config import DEFAULT_CONFIG, StudyConfig
from wattline.functions.geometry import ring_bounds, strictly_inside
from wattline.sources.store import checkpointed

INDEX_COLUMNS = [
    "profile_id", "recorder_id", "unit_code", "group_id", "answer_id", "survey",
    "study_year", "location", "loc_name",
]
REGION_COLUMNS = ["province", "municipality", "district"]


def household_index(
    channels: DataFrame, links: DataFrame, groups: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Channels with their group, site, year and answer id (0 when none); distinct rows.

    Rows with no study year, or of the excluded survey (exact match), are
    dropped; a null survey is kept.
    """
    group_links = links.where((F.col("group_id") != 0) & (F.col("profile_id") != 0)).select(
        "profile_id", "group_id"
    ).distinct()
    answer_links = links.where(F.col("group_id") == 0).select("profile_id", "answer_id").distinct()
    g = groups.where(
        F.col("study_year").isNotNull() & ~F.col("survey").eqNullSafe(config.excluded_survey)
    ).select("group_id", "survey", "study_year", "location", "loc_name")
    idx = (
        channels.select("profile_id", "recorder_id", "unit_code")
        .join(group_links, "profile_id")
        .join(g, "group_id")
        .join(answer_links, "profile_id", "left")
        .withColumn("answer_id", F.coalesce("answer_id", F.lit(0).cast("long")))
    )
    return idx.select(*INDEX_COLUMNS).distinct()


def site_regions(points: DataFrame, bounds: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Province, municipality and district of the polygon strictly containing each point.

    Points are the distinct ``(loc_name, lat, lon)`` with both coordinates.
    The spatial join is an equi-join on grid cells: each polygon is exploded
    over the cells its bounding box touches and each point falls in one cell,
    so neither side is broadcast and the join scales with both. The exact
    even-odd test with an on-edge exclusion then runs on candidate pairs only.
    A point in no polygon keeps one row with null regions; ``GT`` is written
    ``GP``.
    """
    cell = float(cell_degrees)
    pts = (
        points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("loc_name", "lat", "lon")
        .distinct()
    )
    cells = pts.select(
        "loc_name", "lat", "lon",
        F.floor(F.col("lon") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy"),
    )
    polys = bounds.select(*REGION_COLUMNS, "rings", *ring_bounds("rings")).select(
        *REGION_COLUMNS, "rings", "min_x", "max_x", "min_y", "max_y",
        F.explode(F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))).alias("cx"),
    ).select(
        "*", F.explode(F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell))).alias("cy")
    )
    candidates = cells.join(polys, ["cx", "cy"]).where(
        F.col("lon").between(F.col("min_x"), F.col("max_x"))
        & F.col("lat").between(F.col("min_y"), F.col("max_y"))
    )
    hits = candidates.where(strictly_inside("rings", "lon", "lat")).select(
        "loc_name", "lat", "lon", *REGION_COLUMNS
    )
    out = pts.join(hits, ["loc_name", "lat", "lon"], "left")
    province = F.when(F.col("province") == "GT", F.lit("GP")).otherwise(F.col("province"))
    return out.select(
        "loc_name", "lat", "lon", province.alias("province"), "municipality", "district"
    ).distinct()


def household_index_geo(index: DataFrame, sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Index rows with their group's coordinates and the regions of that site point.

    Coordinates come from the site table by group id. Regions are matched on the
    group's stored site name and the coordinates, so a group whose name is written
    differently from the site's has none.
    """
    points = sites.select("group_id", "lat", "lon")
    found = regions.select("loc_name", "lat", "lon", *REGION_COLUMNS)
    out = index.join(points, "group_id", "left").join(found, ["loc_name", "lat", "lon"], "left")
    return out.select(
        "profile_id", "recorder_id", "unit_code", "group_id", "answer_id", "survey",
        "study_year", "loc_name", "lat", "lon", *REGION_COLUMNS,
    )


def recorder_locations(installs: DataFrame, groups: DataFrame, year: int) -> DataFrame:
    """Distinct groups, site names and recorder prefixes installed in ``year``, by site name."""
    if year < 2010:
        raise ValueError("recorder locations are kept for study years from 2010 only")
    g = groups.where(F.col("study_year") == year).select("group_id", "loc_name")
    return (
        installs.join(g, "group_id")
        .select("group_id", "loc_name", F.substring("recorder_id", 1, 3).alias("recorder_prefix"))
        .distinct()
        .orderBy("loc_name")
    )


def site_summary(index_geo: DataFrame) -> DataFrame:
    """Per province and site point: first year, distinct years, channels, answers, map weight."""
    keys = ["province", "loc_name", "lat", "lon"]
    df = index_geo.dropna(subset=keys)
    return df.groupBy(*keys).agg(
        F.min("study_year").alias("first_year"),
        F.count_distinct("study_year").alias("n_years"),
        F.count_distinct("profile_id").alias("n_channels"),
        F.count_distinct(F.when(F.col("answer_id") != 0, F.col("answer_id"))).alias("n_answers"),
    ).withColumn("weight", F.rint(F.lit(6.0) * F.pow(F.col("n_years"), F.lit(0.6))))


def province_centre(summary: DataFrame) -> DataFrame:
    """Mean coordinates of each province's site rows."""
    return summary.groupBy("province").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def participants_by_year(index: DataFrame, id_column: str = "answer_id") -> DataFrame:
    """Distinct non-zero ids per survey and year, with the index's overall year span."""
    if id_column not in ("answer_id", "profile_id", "group_id"):
        raise ValueError("id column must be answer_id, profile_id or group_id")
    span = index.agg(F.min("study_year").alias("first_year"), F.max("study_year").alias("last_year"))
    first, last = span.select("first_year").scalar(), span.select("last_year").scalar()
    return index.groupBy("survey", "study_year").agg(
        F.count_distinct(F.when(F.col(id_column) != 0, F.col(id_column))).alias("n_ids"),
    ).select("survey", "study_year", "n_ids", first.alias("first_year"), last.alias("last_year"))


def site_year_coverage(index: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per site name and year: indexed channels, reporting channels, share of valid hours.

    Hourly rows are reduced to one row per channel and year before they meet
    the index, so the join handles channel counts, not readings.
    """
    per_channel = hourly.groupBy("profile_id", "study_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("valid").cast("long").alias("_v")
    )
    chans = index.select("loc_name", "study_year", "profile_id").distinct()
    joined = chans.join(per_channel, ["profile_id", "study_year"], "left")
    return joined.groupBy("loc_name", "study_year").agg(
        F.count_distinct("profile_id").alias("n_channels"),
        F.count_distinct(F.when(F.col("_n").isNotNull(), F.col("profile_id"))).alias("n_reporting"),
        F.try_divide(F.sum("_v"), F.sum("_n")).alias("valid_share"),
    )


def domestic_respondents(
    respondents: DataFrame, index: DataFrame, year: int | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Respondents linked to a meter channel (in ``year`` if given) with a domestic questionnaire."""
    linked = index.where(F.col("answer_id") != 0)
    if year is not None:
        linked = linked.where(F.col("study_year") == year)
    return (
        respondents.where(
            (F.col("answer_id") != 0)
            & (F.col("questionnaire_id") < config.domestic_questionnaire_below)
        )
        .join(linked.select("answer_id"), "answer_id", "left_semi")
        .select("answer_id", "questionnaire_id")
    )


def connected(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (a, b), two different numbers each, is connected to.

    Every node's neighbours are tied to the lowest of them, first the higher ones, then the
    lower ones, until only stars around the lowest nodes are left. Long chains shorten by a
    share in each round. Links are saved after each, so no round repeats the ones before.
    """
    links = checkpointed(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
        higher = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        lowest = higher.groupBy("node").agg(F.min("low").alias("lowest"))
        lower = higher.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        now = checkpointed(lower.union(lowest.select("node", F.col("lowest").alias("low"))).distinct())
        if now.exceptAll(links).isEmpty() and links.exceptAll(now).isEmpty():
            return now.select("node", F.col("low").alias("lowest"))
        links = now


def linked_households(links: DataFrame) -> DataFrame:
    """Channels and answers that are linked, directly or through each other, as households.

    Returns each linked channel with its household, named after its lowest channel, and the
    household's numbers of channels and answers. The channels of an answer are tied to its
    lowest one, so an answer with many channels doesn't give all their pairs.
    """
    pairs = links.where((F.col("group_id") == 0) & (F.col("profile_id") != 0) & (F.col("answer_id") != 0)).select("profile_id", "answer_id").distinct()
    first = pairs.groupBy("answer_id").agg(F.min("profile_id").alias("first"))
    tied = pairs.join(first, "answer_id").where("profile_id <> first").select(F.col("profile_id").alias("a"), F.col("first").alias("b"))
    found = connected(tied).select(F.col("node").alias("profile_id"), "lowest")
    named = pairs.join(found, "profile_id", "left").withColumn("household_id", F.coalesce("lowest", "profile_id"))
    sizes = named.groupBy("household_id").agg(F.count_distinct("profile_id").alias("n_channels"), F.count_distinct("answer_id").alias("n_answers"))
    return named.select("profile_id", "household_id").distinct().join(sizes, "household_id").select(
        "profile_id", "household_id", "n_channels", "n_answers"
    )
