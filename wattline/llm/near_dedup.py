"""Near-duplicate detection with bottom-k sketches of word shingles.

One hash function orders all shingles. A document's sketch holds its smallest
hashes, and the smallest hashes of a union are a random sample of it, so two
sketches estimate the similarity of their documents. Inverted lists of the
retained values bring together the documents that may be similar; every link is
then confirmed on the full sets.

Documents with equal sets are one class from the start. In a list, members are
first compared with one pivot, over a few rounds with other pivots. What remains
apart in a list is compared pair by pair, so a large group of near copies costs
about as many comparisons as it has members, and still no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.shared import keep_rows, numbered, staged, stored, text_batches
from wattline.llm.shingles import shingle_sets, spread

SKETCH = 128
# Values of a sketch that stand for it in the lists; similar documents share over half.
LISTED = 64
RARE = 30
# Pivots of each list in each round; only members still apart from one are compared.
PIVOTS = (1, 4, 16)
# Members of a list that travel together, about, and how many are compared at once.
BLOCK = 512
TILE = 128
# Standard errors that an estimate may lie below the threshold.
ERRORS = 4.0


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def _sketches(rows: DataFrame, words: int) -> DataFrame:
    """(text, row, doc_id) as row, doc_id, n, set_key and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            sets = shingle_sets(batch.column(0), words)
            # Two sums over differently mixed hashes tell sets apart.
            keys = [int(spread(s.view(np.uint64)).sum()).to_bytes(8, "little") + int((spread(s.view(np.uint64) ^ np.uint64(1 << 63))).sum()).to_bytes(8, "little") for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), _arrays([s[:SKETCH] for s in sets])],
                names=["row", "doc_id", "n", "set_key", "sketch"],
            )

    return rows.select("text", "row", "doc_id").mapInArrow(
        run, "row long, doc_id long, n long, set_key binary, sketch array<long>"
    )


def _sets(rows: DataFrame, words: int) -> DataFrame:
    """(text, row) as row and the full set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            yield pa.RecordBatch.from_arrays([batch.column(1), _arrays(shingle_sets(batch.column(0), words))], names=["row", "shingles"])

    return rows.select("text", "row").mapInArrow(run, "row long, shingles array<long>")


def _lists(classes: DataFrame) -> DataFrame:
    """The inverted lists: value, row, for values that several sketches retain.

    A document is listed under the rarest values of its sketch, so a passage that
    thousands of documents share brings none of them together unless it makes up
    most of their text. A document most of whose values nobody shares has no list.
    """
    values = classes.select("row", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = values.join(shared, "value").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("own"))
    size = F.least("n", F.lit(LISTED)).cast("int")
    alone = size - F.size("own")
    room = F.greatest(F.ceil(size * F.lit(RARE / LISTED)).cast("int") - alone, F.lit(0))
    rare = F.transform(F.slice("own", F.lit(1), room), lambda x: x["value"])
    kept = classes.select("row", "n").join(own, "row")
    return kept.select("row", F.explode(rare).alias("value"))


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    # In whole hundredths, so that a similarity of just the threshold counts.
    enough = both * F.lit(10_000) >= union * F.lit(round(threshold * 10_000))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _held(block: pa.StructArray, name: str, values: np.ndarray, below: int | None = None) -> np.ndarray:
    """For each row of ``block`` which of ``values`` its column ``name`` holds, as 0 and 1."""
    lists = block.field(name)
    flat = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
    found = values[at] == flat
    if below is not None:
        found &= flat < below
    out = np.zeros((len(lists), len(values)), dtype=np.float32)
    out[rows[found], at[found]] = 1
    return out


def _possible(value: int, a: pa.StructArray, b: pa.StructArray, threshold: float) -> np.ndarray:
    """Which rows of two blocks of a list may be similar, by the sketch of their union.

    Below the lower of two sketches' ends all values of the union are retained. The
    share of common ones estimates the similarity, with an error that shrinks to
    nothing as the sketches become the whole sets. Pairs that share an earlier list
    are left to that list.
    """
    n_a, n_b = a.field("n").to_numpy()[:, None], b.field("n").to_numpy()[None, :]
    keep = a.field("label").to_numpy()[:, None] != b.field("label").to_numpy()[None, :]
    keep &= np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b)
    own = np.unique(a.field("own").flatten().to_numpy())
    keep &= _held(a, "own", own, value) @ _held(b, "own", own, value).T == 0
    if not keep.any():
        return keep
    values = np.unique(a.field("sketch").flatten().to_numpy())
    both = _held(a, "sketch", values) @ _held(b, "sketch", values).T
    sketches = [[np.asarray(x) for x in block.field("sketch").to_numpy(zero_copy_only=False)] for block in (a, b)]
    ends = [np.array([x[-1] if n > len(x) else np.iinfo(np.int64).max for x, n in zip(side, sizes.ravel())]) for side, sizes in zip(sketches, (n_a, n_b))]
    below_a = np.array([np.searchsorted(x, ends[1], "right") for x in sketches[0]]).clip(max=n_a)
    below_b = np.array([np.searchsorted(x, ends[0], "right") for x in sketches[1]]).T
    union = below_a + below_b - both
    left_out = np.clip(1 - union * (1 + threshold) / (n_a + n_b), 0, 1)
    error = np.sqrt(threshold * (1 - threshold) / union * left_out)
    return keep & (both >= (threshold - ERRORS * error) * union - 1e-6)


def _tiles(block: pa.StructArray) -> list[pa.StructArray]:
    return [block.slice(at, TILE) for at in range(0, len(block), TILE)]


def _pairs_apart(lists: DataFrame, labels: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) with different labels in a list that may be similar.

    All that don't have the list's most common label are compared with the whole
    list, block by block, so a long list spreads over many tasks. Only these few are
    sent to every block; the list itself is sent once.
    """
    now = lists.join(labels, "row")
    parts = now.groupBy("value", "label").count()
    open_lists = parts.groupBy("value").agg(
        F.max(F.struct("count", "label"))["label"].alias("most"), F.sum("count").alias("all"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1").select("value", "most", "all")
    own = lists.groupBy("row").agg(F.collect_list("value").alias("own"))
    members = staged(now.join(open_lists, "value").join(classes, "row").join(own, "row"), "open-lists")
    blocks = F.ceil(F.col("all") / BLOCK)
    block = F.pmod(F.xxhash64("row"), blocks)
    member = F.struct("row", "label", "n", "sketch", "own")
    whole = members.groupBy("value", block.alias("block")).agg(F.collect_list(member).alias("b"))
    rest = members.where("label <> most").groupBy("value", blocks.alias("blocks"), block.alias("part")).agg(F.collect_list(member).alias("a"))
    rest = rest.select("value", "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for value, all_a, all_b in zip(*batch.columns):
                for a, b in product(_tiles(all_a.values), _tiles(all_b.values)):
                    at = np.nonzero(_possible(value.as_py(), a, b, threshold))
                    for side, tile, rows in zip(found, (a, b), at):
                        side.append(tile.field("row").to_numpy()[rows])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in found], names=["a", "b"])

    pairs = rest.join(whole, ["value", "block"]).select("value", "a", "b")
    return pairs.mapInArrow(compare, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (row, label) after joining the labels that ``links`` (a, b) connect.

    In each round every label hooks onto the neighbour, or itself, that comes first
    in an order drawn anew for the round, and the links between what is left go on.
    That leaves a part of the labels each time, whatever the graph looks like.
    """
    edges = staged(links.where("a <> b").distinct(), "links")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(turn)), F.col(name).alias("to"))
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy("a").agg(F.min(order("b")).alias("best")).select(
            F.col("a").alias("label"), F.least("best", order("a"))["to"].alias("to")
        )
        hooks = staged(hooks, "hooks")
        labels = staged(labels.join(hooks, "label", "left").select("row", F.coalesce("to", "label").alias("label")), "labels")
        moved = edges.join(hooks.toDF("a", "to_a"), "a").join(hooks.toDF("b", "to_b"), "b")
        edges = staged(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links")
    return labels


def near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with its group: row, doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``words``-word shingles, with A-Z in
    lower case, have a Jaccard similarity of ``threshold`` or more; a group is all
    that links reach. ``component_id`` is its smallest id and ``kept`` marks one row
    of each group, that of the smallest id. A text of fewer words is one shingle.
    Null texts and texts without words are groups of their own. Null ids rank last.
    """
    rows = numbered(docs, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = staged(_sketches(rows, words), "sketches")
    first = sketches.where("n > 0").groupBy("set_key").agg(F.min("row").alias("class"))
    classes = sketches.join(first.select(F.col("class").alias("row")), "row").select("row", "n", "sketch")
    lists = staged(_lists(classes), "lists")
    listed = lists.select("row").distinct()
    sets = staged(_sets(rows.join(listed, "row"), words), "shingles")
    labels = staged(listed.withColumn("label", F.col("row")), "labels")
    for turn, count in enumerate(PIVOTS):
        now = lists.join(labels, "row")
        orders = [F.xxhash64("row", F.lit(100 * turn + i)) if turn else F.col("row") for i in range(count)]
        pivots = now.groupBy("value").agg(
            F.array_distinct(F.array(*(F.min(F.struct(order.alias("order"), "row", "label")) for order in orders))).alias("pivots"),
            F.min("label").alias("low"), F.max("label").alias("high"),
        ).where("low <> high")
        pivots = pivots.select("value", F.explode("pivots").alias("pivot"))
        pairs = now.join(pivots, "value").where(F.col("label") != F.col("pivot.label"))
        pairs = pairs.select(F.col("row").alias("a"), F.col("pivot.row").alias("b")).distinct()
        labels = _joined(labels, _linked(pairs, sets, threshold))
    pairs = _pairs_apart(lists, labels, classes, threshold)
    labels = _joined(labels, _linked(pairs, sets, threshold))
    grouped = (
        sketches.select("row", "doc_id", "n", "set_key").join(first, "set_key", "left")
        .join(labels.select(F.col("row").alias("class"), "label"), "class", "left")
        .select("row", "doc_id", "n", F.coalesce("label", "class", "row").alias("label"))
    )
    kept = grouped.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return grouped.join(kept, "label").select(
        "row", "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the labels of rows that ``links`` connect."""
    of_a, of_b = labels.toDF("a", "label_a"), labels.toDF("b", "label_b")
    return components(labels, links.join(of_a, "a").join(of_b, "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stand for their groups, with all columns; see near_duplicates."""
    docs = stored(docs)
    return keep_rows(docs, near_duplicates(docs, **options).where("kept"))
