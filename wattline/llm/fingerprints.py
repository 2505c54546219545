"""Document fingerprints by winnowing, in Spark SQL functions only.

A word of fewer than eight characters is one gram. In longer words, and in text without
spaces, a gram of eight characters starts at each one, so that it doesn't matter where
a passage stands. Every run of three grams has a hash, and of every eight neighbouring
hashes the smallest is kept, the rightmost of equal ones. So two texts that share ten
whole words, or 17 characters without a space, share a fingerprint, and the kept
positions tell where.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.shared import numbered

RUN = 3
# Each doubling of the window is one pass over the hashes: 2 ** 3 = 8.
DOUBLINGS = 3
GRAMS = r"(?=(\S{8}|(?<!\S)\S{1,7}(?!\S)))\S"
# The lower bits of a number hold the position, the upper ones the hash.
POSITIONS = 1 << 28
# Bytes of text that one task puts in order, about.
RANGE_BYTES = 16 << 20


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often it is used there."""
    return F.transform(F.array(value), body)[0]


def _neighbours(values: Column, by: int, join) -> Column:
    """``join`` of each value and the one ``by`` places after it, null past the end."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, F.lit(by + 1), F.greatest(F.size(v) - by, F.lit(0))), join))


def _joint(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _lower(a: Column, b: Column) -> Column:
    return F.least(a, b)


def winnowed(text: Column) -> Column:
    """The kept hashes of ``text`` in order: an array of (hash, position), positions in grams.

    Windows at the end of a text are shorter. Texts of fewer than three grams have
    one hash of them all; null texts and texts without words have none.
    """
    grams = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(GRAMS)), lambda gram: F.xxhash64(gram))
    runs = _let(grams, lambda g: F.zip_with(
        _neighbours(g, 1, _joint),
        F.slice(g, F.lit(RUN), F.greatest(F.size(g) - (RUN - 1), F.lit(0))), _joint,
    ))
    runs = _let(runs, lambda r: F.slice(r, F.lit(1), F.greatest(F.size(r) - (RUN - 1), F.least(F.size(r), F.lit(1)))))
    # Of equal hashes the one further right gives the smaller number.
    found = F.transform(runs, lambda run, at: F.shiftleft(F.shiftrightunsigned(run, 29), 28) + (F.lit(POSITIONS - 1) - at))
    for step in range(DOUBLINGS):
        found = _neighbours(found, 1 << step, _lower)
    return F.transform(F.array_distinct(found), lambda x: F.struct(
        F.shiftright(x, 28).alias("hash"), (F.lit(POSITIONS - 1) - x.bitwiseAND(F.lit(POSITIONS - 1))).alias("position")
    ))


def likeness(a: Column, b: Column) -> Column:
    """The share of common hashes among those of two fingerprints; 1 if neither has any."""
    hashes = [F.transform(side, lambda x: x["hash"]) for side in (a, b)]
    union = F.size(F.array_union(*hashes))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(*hashes)) / F.greatest(union, F.lit(1)))


def _ranges(rows: DataFrame) -> list[list[int]]:
    """The ids at which ranges of about RANGE_BYTES of text start, in lists of about as many as there are lists."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= RANGE_BYTES:
        return []
    spread = rows.where("doc_id is not null").select("doc_id").repartitionByRange(-(-size // RANGE_BYTES), "doc_id")
    starts = sorted(r[0] for r in spread.groupBy(F.spark_partition_id()).agg(F.min("doc_id")).select("min(doc_id)").collect())[1:]
    step = max(math.isqrt(len(starts)), 1)
    return [starts[at : at + step] for at in range(0, len(starts), step)]


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (doc_id, row, text, ...) with ``columns`` of the next row by doc_id as next_<name>.

    After the last row comes the first; null ids come first, and rows that repeat an
    id stand in the order of their numbers. The table is cut into ranges of ids whose
    number follows its size, and the first row of each range is also sent to the end of
    the one before it. Rows of one id share a range.
    """
    ranges = _ranges(rows)
    # The list in which an id's range starts is found first, then the place in that list.
    heads = F.array(*(F.lit(part[0]) for part in ranges)).cast("array<long>")
    lists = F.array(F.array(), *(F.array(*map(F.lit, part)) for part in ranges)).cast("array<array<long>>")
    not_after = lambda starts: F.size(F.filter(starts, lambda start: start <= F.col("doc_id")))
    before = F.array(F.lit(0), *(F.lit(at * len(ranges[0])) for at in range(len(ranges))))
    found = _let(not_after(heads), lambda at: before[at] + not_after(lists[at]))
    bucket = F.when(F.col("doc_id").isNull() | F.lit(not ranges), 0).otherwise(found)
    placed = rows.withColumn("bucket", bucket)
    firsts = sorted((r.bucket, r.first.row) for r in placed.groupBy("bucket").agg(F.min(F.struct("doc_id", "row")).alias("first")).collect())
    # One row for each range, so this is small whatever the table's size.
    sent = [(row, firsts[i - 1][0]) for i, (_, row) in enumerate(firsts)]
    targets = F.broadcast(rows.sparkSession.createDataFrame(sent, "row long, target int"))
    places = F.array(F.struct(F.col("bucket").alias("range"), F.lit(False).alias("copy")), F.struct(F.col("target").alias("range"), F.lit(True).alias("copy")))
    dealt = placed.join(targets, "row", "left").withColumn("place", F.explode(places)).where("place.range is not null")
    order = Window.partitionBy("place.range").orderBy("place.copy", F.col("doc_id").asc_nulls_first(), "row")
    following = dealt.select("*", *(F.lead(name).over(order).alias(f"next_{name}") for name in columns))
    return following.where("not place.copy").drop("place", "bucket", "target")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's doc_id, row number, text (null: empty) and kept hashes, ``prints``."""
    rows = numbered(docs, doc_id=id_col, text=text_col).withColumn("text", F.coalesce("text", F.lit("")))
    return rows.withColumn("prints", winnowed(F.col("text")))
