"""How far an outage of a channel reached: its meter's logger, its study group, or neither.

A channel is compared with its companions: the other channels of its logger, and those of
the households in its study group. Both are as many as one logger or one neighbourhood
has, however many readings there are. Each companion brings its first and last reading of
the year and the list of its own gaps, so readings are never joined with readings. These
two short tables are stored before they are compared, as each is needed several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import round_to_second
from wattline.sources.store import checkpointed

CHANNEL_YEAR = ["profile_id", "study_year"]
GAP = [*CHANNEL_YEAR, "gap_start", "gap_end"]


def _companions(members: DataFrame, shared: str) -> DataFrame:
    """Each channel with every ``other`` one that has the same ``shared`` value in a study year."""
    others = members.select("study_year", shared, F.col("profile_id").alias("other"))
    return members.join(others, ["study_year", shared]).where("profile_id <> other").select(*CHANNEL_YEAR, "other")


def outage_scope(gaps: DataFrame, raw: DataFrame, index: DataFrame) -> DataFrame:
    """For each gap, how many companions were running, how many of them were silent, and its scope.

    ``gaps`` are channel outages, ``raw`` the readings they come from and ``index`` the
    household index. A companion is running if its readings of the year start before the
    gap ends and end after it starts, and silent if a gap of its own does. The scope is
    ``group`` if half or more of the running companions from the study group were silent,
    else ``logger`` by the same rule, else ``channel``. Channels of the same logger count
    as companions of the logger only.
    """
    seen = raw.where("ts is not null").select(*CHANNEL_YEAR, "recorder_id", round_to_second("ts").alias("ts"))
    spans = checkpointed(seen.groupBy(*CHANNEL_YEAR, "recorder_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    gaps = checkpointed(gaps.select(*GAP))
    silences = gaps.groupBy(*CHANNEL_YEAR).agg(F.collect_list(F.struct("gap_start", "gap_end")).alias("gaps"))
    runs = spans.groupBy(*CHANNEL_YEAR).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    others = runs.join(silences, CHANNEL_YEAR, "left").withColumnsRenamed({"profile_id": "other", "gaps": "other_gaps"})

    by_logger = _companions(spans.select(*CHANNEL_YEAR, "recorder_id"), "recorder_id").withColumn("on_logger", F.lit(True))
    by_group = _companions(index.select(*CHANNEL_YEAR, "group_id").distinct(), "group_id").withColumn("on_logger", F.lit(False))
    companions = by_logger.unionByName(by_group).groupBy(*CHANNEL_YEAR, "other").agg(F.max("on_logger").alias("on_logger"))

    met = (
        companions.join(silences, CHANNEL_YEAR).join(others, ["other", "study_year"])
        .select(*CHANNEL_YEAR, "on_logger", "first", "last", "other_gaps", F.inline("gaps"))
        .where("first < gap_end and last > gap_start")
    )
    silent = F.coalesce(
        F.exists("other_gaps", lambda gap: (gap["gap_start"] < F.col("gap_end")) & (gap["gap_end"] > F.col("gap_start"))), F.lit(False)
    )
    counts = met.withColumn("silent", silent).groupBy(*GAP).agg(
        F.count_if("on_logger").alias("logger_running"), F.count_if(F.col("on_logger") & F.col("silent")).alias("logger_silent"),
        F.count_if(~F.col("on_logger")).alias("group_running"), F.count_if(~F.col("on_logger") & F.col("silent")).alias("group_silent"),
    )
    most = lambda where: F.expr(f"{where}_running > 0 and 2 * {where}_silent >= {where}_running")
    return (
        gaps.join(counts, GAP, "left")
        .fillna(0, ["logger_running", "logger_silent", "group_running", "group_silent"])
        .withColumn("scope", F.when(most("group"), "group").when(most("logger"), "logger").otherwise("channel"))
    )
