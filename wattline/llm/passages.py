"""Removal of passages that already stand earlier in the corpus.

A byte goes if a string of 100 bytes covers it that also starts earlier. Every such
string is assigned to an anchor, the smallest hash among the 20-byte runs within
it. Equal strings have equal anchors, so they meet in the shard of their anchor
wherever they stand, and neighbouring strings with one anchor travel as a segment.

Segments that are equal as a whole are settled by their digests. For anchors with
different segments, the shard sorts all suffixes of the segments, takes the common
prefix of neighbours, and so finds each string's first place. A shard holds whole
anchors and is kept to a few hundred kilobytes.

A short line that many texts share, with other text around it, gives one anchor more
different segments than that. Their strings are dealt out one by one, by a digest of
all their bytes, so no task has to hold what stands around such a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.shared import numbered, partitions, staged, text_batches
from wattline.llm.shingles import BASE, powers, spread

LENGTH = 100
RUN = 20
SHARD_BYTES = 1 << 19
# Characters whose strings are hashed at once, which takes about a hundred bytes for each.
HASHED_CHARS = 1 << 20
# Different segments of an anchor that are compared in one shard; each has 180 bytes at most.
CROWD = 2000
PLACE = (1 << 28) - 1


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    count = max(len(data) - size + 1, 0)
    return spread((sums[size : size + count] - sums[:count]) * down[:count])


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of all texts in ``data``: anchor hash, text, start in the text, length."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none
    hashes = _run_hashes(data, RUN)
    low = (hashes & ~np.uint64(PLACE)) | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        low = np.minimum(low[:-step], low[step:])
    low = np.minimum(low[: -(LENGTH - RUN - 63)], low[LENGTH - RUN - 63 :])
    anchor = (low & np.uint64(PLACE)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(inside & new)
    # A segment ends with its last string, which the next one or the text's end follows.
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + LENGTH
    return hashes[anchor[starts]], text[starts], starts - offsets[text[starts]], ends - starts


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``data`` sorted by the ``depth`` bytes or more that follow.

    Ranks by eight bytes are refined by the rank of what follows, twice as far each
    time; places whose rank is already their own take no further part.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    keys = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    rank = np.zeros(len(data) + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0)) + 1
    reach = 8
    while reach < depth:
        alone = new & np.append(new[1:], True)
        open_at = np.flatnonzero(~alone)
        if not len(open_at):
            break
        places = order[open_at]
        following = rank[np.minimum(places + reach, len(data))]
        again = np.lexsort((following, rank[places]))
        order[open_at] = places = places[again]
        following, group = following[again], rank[places]
        fresh = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        new[open_at] |= fresh
        rank[places] = np.maximum.accumulate(np.where(fresh, open_at, 0)) + 1
        reach *= 2
    return order


def _first_places(data: np.ndarray, valid: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with equal strings of LENGTH bytes: sorted places, and the group of each.

    ``valid`` marks where such a string starts; within a group the oldest comes first.
    """
    order = suffix_order(data, LENGTH)
    order = order[valid[order]]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for start in range(0, len(same), 1 << 15):  # common prefixes of neighbours, up to LENGTH
        part = order[start : start + (1 << 15) + 1]
        same[start : start + (1 << 15)] = (strings[part[1:]] == strings[part[:-1]]).all(axis=1)
    group = np.cumsum(np.append(True, ~same)) - 1 if len(order) else np.zeros(0, dtype=np.int64)
    return order[again := np.lexsort((age[order], group))], group[again]


def _repeated(texts: list[bytes]) -> list[np.ndarray]:
    """For segments in order of age, the places where a string starts that isn't its first."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    valid = np.arange(len(data)) + LENGTH <= np.repeat(offsets + sizes, sizes)
    places, group = _first_places(data, valid, np.arange(len(data)))
    gone = np.zeros(len(data), dtype=bool)
    gone[places[1:][group[1:] == group[:-1]]] = True
    return [gone[o : o + n] for o, n in zip(offsets.tolist(), sizes.tolist())]


SEGMENT = "anchor long, digest long, doc long, row long, start long, size long, cut boolean"
CUT = "row long, start long, size long, anchor long"
STRING = "digest long, other long, doc long, row long, start long"
# In place of an anchor: what is settled, and what is compared string by string. Anchors are odd.
SETTLED, CROWDED = 0, 2


def _as_batch(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, doc, row) as segments; repeats within a batch are cut at once."""
    for batch in text_batches(batches, 0, HASHED_CHARS):
        texts = [(text or "").encode() for text in batch.column(0).to_pylist()]
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        anchor, text, start, size = _segments(data, offsets)
        if not len(anchor):
            continue
        up, down = powers(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
        at = start + offsets[text]
        digest = spread((sums[at + size] - sums[at]) * down[at] + size.astype(np.uint64) * np.uint64(BASE))
        doc = batch.column(1).fill_null(np.iinfo(np.int64).min).to_numpy()[text]
        row = batch.column(2).to_numpy()[text]
        order = np.lexsort((start, row, doc, digest, anchor))
        columns = [c[order] for c in (anchor.view(np.int64), digest.view(np.int64), doc, row, start, size)]
        cut = np.append(False, (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1]))
        yield _as_batch([*columns, cut], SEGMENT)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments, sorted by anchor, digest and age, as cuts (SETTLED) and those to compare by their bytes.

    A segment that an older one equals is cut. The first of each digest are compared if
    their anchor has several. They are held back until the anchor ends, or until it turns
    out to be crowded, so a task holds CROWD of them and a batch at most.
    """
    held = np.zeros((4, 0), dtype=np.int64)  # anchor, row, start, size
    last, crowded = None, None
    for batch in batches:
        anchor, digest, _, row, start, size, cut = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        settled, left = cut.copy(), np.flatnonzero(~cut)
        if len(left):
            a, d = anchor[left], digest[left]
            settled[left] = np.append((a[0], d[0]) == last, (a[1:] == a[:-1]) & (d[1:] == d[:-1]))
            last = (a[-1], d[-1])
        if settled.any():
            yield _as_batch([row[settled], start[settled], size[settled], np.full(settled.sum(), SETTLED)], CUT)
        firsts = np.concatenate([held, np.stack([anchor, row, start, size])[:, ~settled]], axis=1)
        # The last anchor may go on in the next batch.
        now = firsts[0] == last[0] if last else np.zeros(firsts.shape[1], dtype=bool)
        held = firsts[:, now]
        yield from _to_compare(firsts[:, ~now], crowded)
        if held.shape[1] > CROWD or (last and crowded == last[0]):
            crowded = last[0]
            yield from _to_compare(held, crowded)
            held = held[:, :0]
    yield from _to_compare(held, crowded)


def _to_compare(firsts: np.ndarray, crowded: int | None) -> Iterator[pa.RecordBatch]:
    """(anchor, row, start, size) of whole anchors, or of a ``crowded`` one, as what is compared."""
    anchor, row, start, size = firsts
    _, group, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    many = (counts[group] > CROWD) | (anchor == crowded if crowded is not None else False)
    found = many | (counts[group] > 1)
    if found.any():
        yield _as_batch([row[found], start[found], size[found], np.where(many, CROWDED, anchor | 1)[found]], CUT)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of ``batches``, sorted by anchor, in lists that hold whole anchors."""
    shard, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > SHARD_BYTES and row[0] != shard[-1][0]:
                yield shard
                shard, size = [], 0
            shard.append(row)
            size += len(row[4])
    if shard:
        yield shard


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc, row, start, segment) by anchor and age as the cuts that sorting suffixes finds."""
    for rows in _shards(batches):
        found: tuple[list, list, list] = ([], [], [])
        for (_, _, row, start, _), gone in zip(rows, _repeated([r[4] for r in rows])):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                for column, value in zip(found, (row, start + a, b - a + LENGTH - 1)):
                    column.append(value)
        yield _as_batch([np.array(c, dtype=np.int64) for c in (*found, [SETTLED] * len(found[0]))], CUT)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc, row, start, segment) as every string of LENGTH bytes, by two digests."""
    for whole in batches:
        for batch in (whole.slice(at, CROWD) for at in range(0, whole.num_rows, CROWD)):
            segments = batch.column(4).to_pylist()
            data = np.frombuffer(b"".join(segments), dtype=np.uint8)
            sizes = np.array([len(segment) for segment in segments])
            offsets = np.cumsum(sizes) - sizes
            counts = sizes - LENGTH + 1
            owner = np.repeat(np.arange(len(sizes)), counts)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = offsets[owner] + within
            digests = [_run_hashes(values, LENGTH)[at].view(np.int64) for values in (data, spread(data + np.uint64(BASE)))]
            start = batch.column(3).to_numpy()[owner] + within
            doc, row = (batch.column(i).take(pa.array(owner)) for i in (1, 2))
            yield _as_batch([*digests, doc, row, start], STRING)


def _later_strings(segments: DataFrame) -> DataFrame:
    """The cuts for all strings of ``segments`` that an older one equals.

    Each 64 places of a text are gathered as the bits of a number, so that strings
    which start side by side make one cut.
    """
    strings = segments.mapInArrow(_strings, STRING)
    place = F.struct(F.col("doc").isNotNull().alias("known"), "doc", "row", "start")
    firsts = strings.groupBy("digest", "other").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    later = strings.join(firsts, ["digest", "other"]).where("row <> first.row or start <> first.start")
    bits = later.groupBy("row", F.expr("start div 64").alias("part")).agg(F.expr("bit_or(shiftleft(1L, cast(start % 64 as int)))").alias("bits"))
    edges = lambda other: F.expr(f"filter(sequence(0L, 63L), i -> getbit(bits & ~{other}, i) = 1)")
    runs = bits.select("row", "part", F.explode(F.arrays_zip(
        edges("shiftleft(bits, 1)").alias("from"), edges("shiftrightunsigned(bits, 1)").alias("to")
    )).alias("run"))
    size = F.col("run.to") - F.col("run.from") + LENGTH
    return runs.select("row", (F.col("part") * 64 + F.col("run.from")).alias("start"), size.alias("size"), F.lit(SETTLED).cast("long").alias("anchor"))


def _bytes_left(text: bytes, cuts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What remains of ``text``, and the number of removed runs."""
    left, at, runs = [], 0, 0
    last = -1
    for start, size in sorted(cuts):
        if start > last:
            left.append(text[at:start])
            runs += 1
        last = max(last, start + size)
        at = last
    left.append(text[max(at, 0) :])
    return b"".join(left), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's text without what already stands earlier: row, doc_id, n_bytes, n_spans, kept.

    Earlier means a smaller id, or further up in the same text; null ids come first,
    and rows that repeat an id stand in the order of their numbers. Texts are UTF-8
    bytes, so ``kept`` is binary: a cut may fall within a character. Null is empty.
    """
    rows = numbered(docs, doc=id_col, text=text_col).select("text", F.col("doc").cast("long").alias("doc"), "row")
    count = partitions(docs.sparkSession)
    segments = rows.mapInArrow(_find_segments, SEGMENT)
    # Segments that are cut already need no company, so they are dealt out evenly.
    by_anchor = F.when(F.col("cut"), F.xxhash64("row", "start")).otherwise(F.col("anchor"))
    dealt = segments.repartition(count, by_anchor).sortWithinPartitions("anchor", "digest", "doc", "row", "start")
    settled = staged(dealt.mapInArrow(_settle, CUT), "segments")
    asked = settled.where(F.col("anchor") != SETTLED).groupBy("row").agg(F.collect_list(F.struct("start", "size", "anchor")).alias("asked"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            found: list[tuple] = []
            for text, doc, row, parts in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                found += [(p["anchor"], doc, row, p["start"], data[p["start"] : p["start"] + p["size"]]) for p in parts]
            if found:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["anchor", "doc", "row", "start", "segment"])

    parts = staged(rows.join(asked, "row").select("text", "doc", "row", "asked").mapInArrow(
        cut_out, "anchor long, doc long, row long, start long, segment binary"
    ), "open-segments")
    shards = parts.where(F.col("anchor") != CROWDED).repartition(count, "anchor").sortWithinPartitions(
        "anchor", F.col("doc").asc_nulls_first(), "row", "start"
    )
    compared = shards.mapInArrow(_compare, CUT).union(_later_strings(parts.where(F.col("anchor") == CROWDED)))
    cuts = settled.where(F.col("anchor") == SETTLED).union(compared).groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("cuts"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            out = []
            for text, doc, row, parts in zip(*(column.to_pylist() for column in batch.columns)):
                data = (text or "").encode()
                kept, runs = _bytes_left(data, [(p["start"], p["size"]) for p in parts or ()])
                out.append((row, doc, len(data), runs, kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["row", "doc_id", "n_bytes", "n_spans", "kept"])

    return rows.join(cuts, "row", "left").select("text", "doc", "row", "cuts").mapInArrow(
        left, "row long, doc_id long, n_bytes long, n_spans long, kept binary"
    )
