"""Phrases whose words stand together more often than their parts do.

The words of each piece of text are parsed into chunks. A chunk starts at a word
whose hash is a multiple of EVERY, so equal passages give equal chunks wherever they
stand, and it carries the first words of the next one along. A dictionary holds each
different chunk once, with the number of times it was parsed. Phrases are counted
within the dictionary, weighted by that number; a phrase belongs to the chunk in whose
own part it starts, so what two chunks share is counted once.

A phrase can only be frequent if all pairs of words in it are. A first pass over the
dictionary marks the frequent pairs in a filter of fixed size, the second one counts
the phrases that pass it. The filter saves work and never drops a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.shared import staged, text_batches
from wattline.llm.shingles import STEPS, hashed, spread

LONGEST = 4
# A chunk starts at one word in so many, on average.
EVERY = 24
PARSED_CHARS = 1 << 20
# Characters of chunks whose phrases are counted together before they leave a task.
COUNTED_CHARS = 6 << 20
# The filter has 2 ** FILTER bits; pairs are counted in parts of about PART_WORDS.
FILTER, PART_WORDS = 27, 1 << 22
SLICES = 64

# What a byte is: part of a word, a blank between words, or the end of a piece.
WORD, BLANK, BREAK = range(3)
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of ``data`` from ``starts`` to ``ends`` as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) as chunks: lang, own words, words of the next chunk, and both as text."""
    for batch in text_batches(batches, 0, PARSED_CHARS):
        texts = [(text or "").encode() for text in batch.column(0).to_pylist()]
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff((kinds == WORD).view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
        new = np.append(True, piece[1:] != piece[:-1])
        firsts = np.flatnonzero(new | (hashed(data, starts, ends) % np.uint64(EVERY) == 0))
        nexts = np.append(firsts[1:], len(starts))
        # Where the piece ends that a chunk stands in, as a number of words.
        ends_of_pieces = np.append(np.flatnonzero(new)[1:], len(starts))
        piece_end = ends_of_pieces[np.cumsum(new)[firsts] - 1]
        more = np.minimum(piece_end - nexts, LONGEST - 1)
        # Each word with one blank behind it.
        kept = (kinds == WORD) | np.append(False, kinds[:-1] == WORD)
        plain = np.where(kinds == WORD, data, np.uint8(0x20))[kept]
        place = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        text = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), starts[firsts], "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).take(pa.array(text)), pa.array((nexts - firsts).astype(np.int32)), pa.array(more.astype(np.int32)),
             _cut(plain, place[firsts], place[nexts + more] - 1)],
            names=["lang", "own", "more", "chunk"],
        )


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The different chunks of each language: lang, own, more, chunk, and the ``times`` each was parsed."""
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang")
    chunks = docs.select(F.col(f"`{text_col}`").alias("text"), lang).mapInArrow(_parse, "lang string, own int, more int, chunk string")
    return chunks.groupBy("lang", "own", "more", "chunk").agg(F.count(F.lit(1)).alias("times"))


class _Phrases:
    """The words of a batch of the dictionary (chunk, own, more, times, key), and the phrases in them.

    ``key`` is a hash of the language. ``hashes[m]`` has the hash of the phrase of m
    words from each word on, ``fits[m]`` whether it starts in the chunk's own part and
    ends in the chunk.
    """

    def __init__(self, batch: pa.RecordBatch):
        chunks = batch.column(0)
        offsets = np.frombuffer(chunks.buffers()[1], dtype=np.int32)[chunks.offset : chunks.offset + len(chunks) + 1]
        self.data = np.frombuffer(chunks.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        own, more, times, key = (batch.column(i).to_numpy() for i in range(1, 5))
        # A word starts with its chunk or after a blank.
        blank = self.data == 0x20
        first = np.append(False, blank[:-1])
        first[offsets[:-1] - offsets[0]] = True
        self.starts = np.flatnonzero(first)
        following = np.append(self.starts[1:], len(self.data) + 1)
        self.ends = following - np.append(blank[self.starts[1:] - 1], True)
        words = own + more
        self.chunk = np.repeat(np.arange(len(words)), words)
        place = np.arange(len(self.chunk)) - np.repeat(np.cumsum(words) - words, words)
        self.times = times[self.chunk]
        single, left = hashed(self.data, self.starts, self.ends), words[self.chunk] - place
        self.hashes, self.fits = {}, {}
        total = spread(key.view(np.uint64))[self.chunk]
        for m in range(1, LONGEST + 1):
            total = total[: len(single) - m + 1] + single[m - 1 :] * np.uint64(STEPS[m - 1])
            self.hashes[m] = spread(total + np.uint64(m))
            self.fits[m] = ((place < own[self.chunk]) & (left >= m))[: len(total)]


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place for each different key, in order of the keys, and the sum of its weights."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return order[firsts], np.add.reduceat(weights[order], firsts) if len(keys) else weights


def _frequent_pairs(chunks: DataFrame, words: int, least: int) -> np.ndarray:
    """A filter with the bits of all pairs of words that occur ``least`` times, and of some others.

    The upper bits of a pair's hash are its part, which one task counts. Hashes are cut
    to 32 bits for that, and counts end at ``least``.
    """
    bits = min(max((words // PART_WORDS).bit_length(), 3), 20)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0, COUNTED_CHARS):
            phrases = _Phrases(batch)
            fits = phrases.fits[2]
            pairs = phrases.hashes[2][fits]
            at, times = _summed(pairs, phrases.times[:-1][fits])
            pairs = np.repeat(pairs[at], np.minimum(times, least))
            parts = (pairs >> np.uint64(64 - bits)).astype(np.int32)
            cells = (pairs << np.uint64(bits) >> np.uint64(32)).astype("<u4")
            edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else np.zeros(0, dtype=int)
            found = [cells[a:b].tobytes() for a, b in zip(edges, np.append(edges[1:], len(cells)))]
            yield pa.RecordBatch.from_arrays([pa.array(parts[edges]), pa.array(found, pa.binary())], names=["part", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[bytes]] = {}
        for part, cells in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
            by_part.setdefault(part, []).append(cells)
        for part in sorted(by_part):
            cells = np.sort(np.frombuffer(b"".join(by_part.pop(part)), dtype="<u4"))
            frequent = cells[: len(cells) - least + 1][cells[least - 1 :] == cells[: len(cells) - least + 1]] if len(cells) >= least else cells[:0]
            marks = np.zeros(1 << (FILTER - bits), dtype=bool)
            marks[frequent >> np.uint32(32 - FILTER + bits)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())], names=["part", "marks"])

    dealt = chunks.mapInArrow(deal, "part int, cells binary")
    marks = np.zeros((1 << bits, 1 << (FILTER - bits - 3)), dtype=np.uint8)
    for part, found in dealt.repartition(1 << bits, "part").mapInArrow(count, "part int, marks binary").toLocalIterator():
        marks[part] = np.frombuffer(found, dtype=np.uint8)
    return marks.ravel()


def phrase_counts(dictionary: DataFrame, least: int = 30) -> DataFrame:
    """How often each phrase of up to LONGEST words occurs, if ``least`` times or more.

    ``dictionary`` is a stored chunk dictionary. Returns lang, words (their number),
    phrase (joined by spaces) and a count, ``f``.
    """
    chunks = dictionary.select("chunk", "own", "more", "times", F.xxhash64("lang").alias("key"), "lang")
    words = dictionary.agg(F.sum("own")).first()[0] or 0
    pairs = dictionary.sparkSession.sparkContext.broadcast(_frequent_pairs(chunks.drop("lang"), words, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = pairs.value
        for batch in text_batches(batches, 0, COUNTED_CHARS):
            phrases = _Phrases(batch)
            at = phrases.hashes[2] >> np.uint64(64 - FILTER)
            frequent = (marks[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1
            passed = phrases.fits[1]
            for m in range(1, LONGEST + 1):
                if m > 1:
                    passed = passed[: len(phrases.fits[m])] & frequent[m - 2 :]
                found = np.flatnonzero(passed & phrases.fits[m])
                first, times = _summed(phrases.hashes[m][found], phrases.times[found])
                first = found[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(5).take(pa.array(phrases.chunk[first])), pa.array(np.full(len(first), m, dtype=np.int32)),
                     _cut(phrases.data, phrases.starts[first], phrases.ends[first + m - 1]), pa.array(times.astype(np.int64))],
                    names=["lang", "words", "phrase", "f"],
                )

    counted = chunks.mapInArrow(count, "lang string, words int, phrase string, f long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(first: int | Column, size: int | Column) -> Column:
    """``size`` words of the column ``phrase`` from the one numbered ``first``, 1 being the first."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, share: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z only) and end a piece at each of ``.,;:!?`` and line
    breaks; words are what spaces and tabs separate, and phrases have 2 to 4 words of one
    piece. ``a`` is how often a phrase occurs, overlaps included, and ``n`` how many words
    the language has. Each cut of a phrase in two gives ``l`` and ``r``, the counts of
    both parts, and a score of 2,000,000 a / (l + r), rounded down. The lowest one counts,
    of equal ones that with the shortest first part.

    Phrases under ``least`` occurrences are left out, and those that a longer one holds
    which occurs at least ``share`` percent as often. The order is by score, then ``a``,
    both falling, then phrase. Null texts are empty, null languages are ``und``.
    """
    dictionary = staged(chunk_dictionary(docs, text_col, lang_col), "chunks")
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    counts = staged(phrase_counts(dictionary, least), "phrases")
    phrases = counts.where("words > 1")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "f", "k", _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Both parts occur at least as often as the phrase, so the score fits a long; the product may not.
    score = F.expr("(cast(f as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = cut.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "f")).alias("cut"))
    inner = F.transform(
        F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.struct(first.alias("first"), size.alias("size"))
        ))), lambda part: part["size"] > 1), lambda part: _part(part["first"], part["size"]),
    )
    longer = phrases.where("words > 2").select("lang", "f", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    held = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("cut.f").cast("decimal(20, 0)") * share
    left = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False)))
    order = [F.desc("cut.score"), F.desc("cut.f"), F.col("phrase")]
    # The first of each slice, and then of these, so that no task ranks all of a language.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return left.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("cut.f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
