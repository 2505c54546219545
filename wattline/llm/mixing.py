"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.shared import WORD, keep_rows, numbered, staged, stored

SLICES = 64
# Orders of the size classes, and random starts in each, that are tried for each source;
# the ones whose words come nearest the target count. The first order is by size.
ORDERS, STARTS = 8, 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Sources take ``weights`` in turn by code point, null last, and share the sum
    of all sizes by weight. No target exceeds ``limit`` times its source; what a
    source leaves is shared among the others by weight. Sources are filled in the
    order of limit per weight, which gives the end state of that sharing at once.
    The windows hold one row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn(
        "most", F.lit(float(limit)) * F.col("source_size")
    )
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    every = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    met = weighted.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The level at the first source that isn't full holds for all behind it.
    final = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source", "level"))).over(
        Window.partitionBy()
    )["level"]
    return met.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("final") * F.col("weight"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    limit: float = 3.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: row, doc_id, size, source_size, target, copies, taken.

    ``size`` is the number of words, 0 for null. Every document of a source is
    expected target / source_size times. These expectations are summed up within
    the source, from a random start, and the document is taken once for each whole
    number that the sum passes. Documents stand in order of size class, so that the
    words taken come near the target and not only the number of documents. Of several
    orders and starts the source keeps those that bring it nearest its target, which
    matters where few documents hold most of the words.
    Documents without words are never taken; null is a source of its own.

    The order is built from counts: sources are cut by size class and id hash into
    slices, the slices' counts are summed, and rows are only ranked within their
    slice. So a source that holds most of the table spreads over many tasks.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        numbered(docs, doc_id=id_col, text=text_col, source=source_col).select(
            "row", "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")
        ),
        "mix-sizes",
    )
    # Eight classes for each doubling of the size.
    klass = F.floor(8 * F.log2(F.greatest(F.col("size"), F.lit(1)).cast("double"))).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "row"), F.lit(SLICES)).cast("int")
    cut = rows.withColumn("klass", klass).withColumn("slice", part)
    slices = cut.groupBy("source", "klass", "slice").agg(
        F.sum("size").alias("words"), F.sum((F.col("size") > 0).cast("long")).alias("n")
    )
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, limit)
    orders = [F.xxhash64("klass", F.lit(turn)) if turn else F.col("klass") for turn in range(ORDERS)]
    in_order = [Window.partitionBy("source").orderBy(order, "klass", "slice").rowsBetween(Window.unboundedPreceding, -1) for order in orders]
    before = F.array(*(F.coalesce(F.sum("n").over(window), F.lit(0)) for window in in_order))
    plan = slices.withColumn("before", before).alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("klass").alias("k"), F.col("slice").alias("p"), "before", "source_size", "target"
    )
    ranked = cut.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("source", "klass", "slice", F.col("size") > 0).orderBy("size", "doc_id", "row")
        ) - 1,
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = staged(ranked.join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("klass") == F.col("k")) & (F.col("slice") == F.col("p"))
    ).select(
        "row", "doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
        F.transform("before", lambda before: before + F.col("place")).alias("places"),
    ), "mix-places")

    def copies(order: Column, start: Column) -> Column:
        place = F.get("places", order)
        passed = F.floor((place + 1) * F.col("rate") + start) - F.floor(place * F.col("rate") + start)
        return F.when(F.col("size") > 0, F.least(passed, F.ceil(F.lit(float(limit))))).otherwise(0).cast("long")

    ways = [
        (F.lit(order), _fraction(F.xxhash64(F.lit(seed), F.lit(order), F.lit(i), F.coalesce("source", F.lit("")))))
        for order in range(ORDERS) for i in range(STARTS)
    ]
    tried = joined.groupBy("source", "target").agg(*(F.sum(copies(*way) * F.col("size")).alias(f"w{i}") for i, way in enumerate(ways)))
    off = F.array(*(
        F.struct(F.abs(F.col(f"w{i}") - F.col("target")).alias("off"), order.alias("order"), start.alias("start"))
        for i, (order, start) in enumerate(ways)
    ))
    best = tried.select(F.col("source").alias("of"), F.array_min(off).alias("way"))
    taken = joined.join(best, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies(F.col("way.order"), F.col("way.start")))
    return taken.select(
        "row", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _fraction(hashed: Column) -> Column:
    """A number from 0 to below 1 from a 64-bit hash."""
    return F.pmod(hashed, F.lit(1 << 30)).cast("double") / float(1 << 30)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    docs = stored(docs)
    taken = mix_sources(docs, **options).where("copies > 0")
    return keep_rows(docs, taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")))
