"""Token ids in compressed files: context mixing and an entropy coder in independent blocks.

For each id there are three predictions: the id that last followed the same two ids
(order 2), the one that last followed the same one (order 1), and how often each id
occurs in the file (order 0). They are blended by shares that follow how often each
was right lately, and the blend drives the coder. Every block of ids starts with fresh
predictions and shares and has a checksum, so with the file's table of frequencies
it can be read alone. The blocks of a file are coded side by side in numpy.

A file has a header (magic, partition, number in the partition, documents, blocks, ids,
size of the table), the ids' documents and sizes, the sizes and checksums of the blocks,
the table, and the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.bpe import KNOWN_CHARS, KNOWN_UNITS, byte_letters
from wattline.llm.shared import numbered, partitions, text_batches

MAGIC = b"TOKENS03"
BLOCK = 2048
SIDE_BY_SIDE = 4096  # blocks that are coded together
FILE_IDS = 8 << 20
ENCODED_CHARS = 8 << 20  # characters that are cut into units at once
SLOTS = 11  # bits of a prediction table's index
SHARE_BITS, OFTEN_BITS = 10, 18
SHARES, FREQUENCIES = 1 << SHARE_BITS, 1 << OFTEN_BITS  # what all shares and all frequencies come to
LEARN = 5  # a share moves by a 32nd of the way
# Sixteenths that orders 2 and 1 start with: neither was right last time, order 1, order 2, both.
STARTS = (1, 1, 6, 6), (1, 4, 1, 4)
RANGE_BITS = SHARE_BITS + OFTEN_BITS
VOCABULARY = 1 << 16
STEPS = 64  # ids of each block that the coder prepares at once
LEAST = 1 << 31  # coder states are below 1 << 63, and at least this between two ids


class _Blend:
    """For each block, the ids that last followed the two contexts, and the share of each guess.

    Row 0 is of order 2 and row 1 of order 1. The shares depend on which of both guesses
    were right last time. An id that both guess has the shares of both.
    """

    def __init__(self, blocks: int):
        self.seen = np.zeros(2 * blocks << SLOTS, dtype=np.int32)  # an id, and above it whether it was right last time
        self.first = (np.arange(2 * blocks) << SLOTS).reshape(2, blocks)
        self.context = np.zeros((2, blocks), dtype=np.int64)
        self.states = (np.arange(2 * blocks) * 4).reshape(2, blocks)
        self.shares = np.concatenate([np.tile(np.array(start) * SHARES // 16, blocks) for start in STARTS])

    def look(self) -> tuple[np.ndarray, np.ndarray]:
        """Both guesses, and the share of each."""
        self.at = (self.context & (1 << SLOTS) - 1) + self.first
        seen = self.seen.take(self.at)
        self.guess, self.sure = seen & VOCABULARY - 1, seen >= VOCABULARY
        self.state = self.states + (self.sure[0] * np.int8(2) + self.sure[1])
        self.share = self.shares.take(self.state)
        return self.guess, self.share

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """A guess that was right last time survives being wrong once."""
        self.seen[self.at] = np.where(hit | self.sure, self.guess, ids) + hit * np.int32(VOCABULARY)
        # Where both are right order 2 learns it, so the shares never come to more than all.
        gain = np.stack([hit[0], hit[1] > hit[0]]) * SHARES
        gain -= self.share
        gain >>= LEARN
        gain += self.share
        self.shares[self.state] = gain
        last = np.multiply(ids, 0x9E3779B1, dtype=np.int64) >> 7
        np.bitwise_xor(last, self.context[1] * 5, out=self.context[0])
        self.context[1] = last


def _coded(ids: np.ndarray, often: np.ndarray) -> list[bytes]:
    """The bytes of blocks; ``ids`` has a row for each step and a column for each block.

    An id's part of the coder's range is its frequency in each share of order 0 and the
    whole share of a guess that is right. The coder goes from the last id to the first,
    so a reader gets them from the first on.
    """
    steps, count = ids.shape
    blend, below = _Blend(count), np.cumsum(often) - often
    shares, hits = np.empty((steps, 2, count), dtype=np.int16), np.empty((steps, 2, count), dtype=bool)
    for step, now in enumerate(ids):
        guess, shares[step] = blend.look()
        hits[step] = hit = guess == now
        blend.learn(now, hit)
    words = np.empty((count, steps + 2), dtype="<u4")
    flat, at = words.reshape(-1), np.arange(1, count + 1) * (steps + 2) - 1
    state = np.full(count, LEAST)
    for end in range(steps, 0, -STEPS):
        part = slice(max(end - STEPS, 0), end)
        share, hit, each = shares[part].astype(np.int64), hits[part], often.take(ids[part])
        guesses, of_guess = share.sum(axis=1), (share * hit).sum(axis=1) << OFTEN_BITS
        widths = of_guess + (SHARES - guesses) * each
        guess_starts = share[:, 0] * ~hit[:, 0] << OFTEN_BITS
        starts = (guesses << OFTEN_BITS) + below.take(ids[part])
        for i in range(len(each) - 1, -1, -1):
            width = widths[i]
            full = state >> 63 - RANGE_BITS >= width
            flat[at] = state  # its lower half; the next word takes the place unless it is full
            at -= full
            state >>= full * 32
            above = state // width
            place = state - above * width
            rest = place - of_guess[i]
            share = rest // each[i]
            rest += starts[i] + share * (FREQUENCIES - each[i])
            state = (above << RANGE_BITS) + np.where(place < of_guess[i], guess_starts[i] + place, rest)
    flat[at], flat[at - 1] = state & 0xFFFFFFFF, state >> 32
    return [row[i:].tobytes() for row, i in zip(words, (at - 1 - np.arange(count) * (steps + 2)).tolist())]


def _decoded(blocks: list[bytes], steps: int, often: np.ndarray) -> np.ndarray:
    """The ids that ``_coded`` got."""
    sizes = np.array([len(block) // 4 for block in blocks])
    words = np.frombuffer(b"".join(blocks) + bytes(8), dtype="<u4")
    at = np.cumsum(sizes) - sizes
    state = words[at].astype(np.int64) << 32 | words[at + 1]
    at += 2
    blend, below = _Blend(len(blocks)), np.cumsum(often) - often
    symbols = np.repeat(np.arange(len(often), dtype=np.int32), often)
    ids = np.empty((steps, len(blocks)), dtype=np.int32)
    for step in range(steps):
        guess, both = blend.look()
        a, guesses = both[0], both[0] + both[1]
        place = state & FREQUENCIES - 1
        share = (state >> OFTEN_BITS) & SHARES - 1
        guessed = share < guesses
        now = np.where(guessed, np.where(share < a, guess[0], guess[1]), symbols.take(place))
        hit = guess == now
        each, mass = often.take(now), both * hit
        of_guess = mass[0] + mass[1] << OFTEN_BITS
        rest = of_guess + (share - guesses) * each - below.take(now)
        place += np.where(guessed, share - a * ~hit[0] << OFTEN_BITS, rest)
        state >>= RANGE_BITS
        state *= of_guess + (SHARES - guesses) * each
        state += place
        short = state < LEAST
        state = np.where(short, state << 32 | words.take(at, mode="clip"), state)
        at += short
        blend.learn(now, hit)
        ids[step] = now
    return ids


def frequencies(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, of FREQUENCIES in all; never 0 for an id that does."""
    counts = np.bincount(ids, minlength=VOCABULARY)
    often = np.where(counts > 0, counts * (FREQUENCIES - np.count_nonzero(counts)) // max(len(ids), 1) + 1, 0)
    often[counts.argmax()] += FREQUENCIES - often.sum()
    return often


def _block_size(ids: int, blocks: int) -> int:
    """The number of ids in each block; the last one is filled up."""
    return -(-ids // max(blocks, 1))


def pack(ids: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """``ids``, each below VOCABULARY, as blocks: the checksum of each one's ids, and its bytes."""
    count = -(-len(ids) // BLOCK)
    size = _block_size(len(ids), count)
    filled = np.concatenate([ids, np.repeat(ids[-1:], count * size - len(ids))]).reshape(count, size)
    blocks: list[bytes] = []
    for i in range(0, count, SIDE_BY_SIDE):
        blocks += _coded(np.ascontiguousarray(filled[i : i + SIDE_BY_SIDE].T, dtype=np.int32), often)
    return np.array([zlib.crc32(row.astype("<u4")) for row in filled], dtype="<u4"), blocks


def unpack(blocks: list[bytes], n_ids: int, sums: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The ids of ``blocks``; a block whose checksum differs raises ValueError."""
    size = _block_size(n_ids, len(blocks))
    ids = np.empty((len(blocks), size), dtype="<u4")
    for i in range(0, len(blocks), SIDE_BY_SIDE):
        ids[i : i + SIDE_BY_SIDE] = _decoded(blocks[i : i + SIDE_BY_SIDE], size, often).T
    for i, (row, expected) in enumerate(zip(ids, sums.tolist())):
        if zlib.crc32(row) != expected:
            raise ValueError(f"checksum of block {i} differs")
    return ids.reshape(-1)[:n_ids]


def file_bytes(partition: int, number: int, docs: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    often = frequencies(ids)
    sums, blocks = pack(ids, often)
    table = zlib.compress(often.astype("<u4").tobytes())
    known = np.array([doc is not None for doc in docs], dtype="u1")
    head = np.array([partition, number, len(docs), len(blocks), len(ids), len(table)], dtype="<i8")
    arrays = [
        head, known, np.array([doc or 0 for doc in docs], dtype="<i8"), np.array(sizes, dtype="<i8"),
        np.array([len(block) for block in blocks], dtype="<i8"), sums,
    ]
    return b"".join([MAGIC, *(a.tobytes() for a in arrays), table, *blocks])


def read_file(data: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray]:
    """The partition, number, documents, sizes and ids of a file's bytes."""
    if not data.startswith(MAGIC):
        raise ValueError("not a token file")
    at = len(MAGIC)

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found

    partition, number, n_docs, n_blocks, n_ids, n_table = take(6, "<i8").tolist()
    known, docs, sizes = take(n_docs, "u1"), take(n_docs, "<i8"), take(n_docs, "<i8")
    lengths, sums = take(n_blocks, "<i8"), take(n_blocks, "<u4")
    often = np.frombuffer(zlib.decompress(take(n_table, "u1")), dtype="<u4").astype(np.int64)
    ends = at + np.cumsum(lengths)
    blocks = [data[end - size : end] for end, size in zip(ends.tolist(), lengths.tolist())]
    ids = unpack(blocks, n_ids, sums, often)
    return partition, number, [doc if k else None for doc, k in zip(docs.tolist(), known.tolist())], sizes, ids


def _byte_kinds() -> tuple[bytes, bytes]:
    """For each byte its kind (white space 1, letters 2, digits 3, other marks 4, unclear 0),
    and whether it starts a character that is surely no white space."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[33:127], kinds[48:58] = 4, 3
    kinds[65:91] = kinds[97:123] = 2
    kinds[ord("'")] = 0  # may start an ending such as 's
    kinds[[*range(9, 14), 32]] = 1
    solid = kinds > 1
    solid[[ord("'"), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
    return kinds.tobytes(), solid.tobytes()


KINDS, SOLID = _byte_kinds()
# First bytes of two-byte characters that are all letters, but for the signs of multiplication and division.
LETTER_STARTS = bytes(byte in (*range(0xC3, 0xCA), 0xD0, 0xD1) for byte in range(256))
SIGNS = 0xC397, 0xC3B7
LETTERS = r"^ ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}\x{400}-\x{47f}]+$"


def cut_texts(texts: pa.StringArray, whole: tuple[str, ...] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """``texts`` in units where a byte-level vocabulary always cuts too, and where each text's units start, and the end.

    Texts that have a string of ``whole`` are one unit.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    looked_up = lambda table: np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)
    bounds = bounds - bounds[0]
    kinds = looked_up(KINDS).copy()
    pairs = np.flatnonzero(looked_up(LETTER_STARTS)[:-1])
    pairs = pairs[~np.isin(data[pairs].astype(np.int64) << 8 | data[pairs + 1], SIGNS)]
    kinds[pairs] = kinds[pairs + 1] = 2
    white, solid = kinds == 1, np.append(looked_up(SOLID)[1:] > 0, False)
    solid[bounds[1:][bounds[1:] > 0] - 1] = False  # what follows is another text
    cuts = np.zeros(size + 1, dtype=bool)
    # One white character before a word stands alone, or with the word if it is a space.
    cuts[:-1] = white & solid
    cuts[1:] |= white & solid & (data != 32)
    cuts[1:-1] |= (kinds[1:] != kinds[:-1]) & (kinds[:-1] > 1) & (kinds[1:] > 0)
    for name in whole:
        for i in np.flatnonzero(pc.match_substring(texts, name).to_numpy(zero_copy_only=False)).tolist():
            cuts[bounds[i] : bounds[i + 1]] = False
    cuts[bounds] = True
    starts = np.flatnonzero(cuts)
    units = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    return units.dictionary_encode(), np.searchsorted(starts, bounds)


def _strings(units: pa.StringArray) -> list[str]:
    return units.to_numpy(zero_copy_only=False).tolist()


class LibraryEncoder:
    """Encodes with the tokenizers library, each distinct unit of the texts once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.library = Tokenizer.from_file(path)
        self.special = tuple(token.content for token in self.library.get_added_tokens_decoder().values())
        # The same vocabulary for words that need no more cutting, one in each line.
        self.words = Tokenizer(self.library.model)
        self.words.pre_tokenizer = CharDelimiterSplit("\n")
        self.letters = {byte: letter for letter, byte in byte_letters().items() if byte != ord("\n")}
        vocabulary = self.words.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def forget(self) -> None:
        """Start with no known units: ``flat`` holds the ids of one after the other."""
        self.units: dict[str, int] = {}
        self.chars = 0
        self.flat, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, units: pa.StringArray) -> None:
        """Encode units that weren't met before."""
        plain, ascii_only = pc.match_substring_regex(units, LETTERS), pc.string_is_ascii(units)
        kinds = pc.and_(plain, ascii_only), pc.and_(plain, pc.invert(ascii_only)), pc.invert(plain)
        simple, accented, others = (_strings(units.filter(kind)) for kind in kinds)
        ids, sizes = [self.flat], []
        for names in (simple, accented):
            for start in range(0, len(names), 1000):
                lines = "\n".join(names[start : start + 1000])
                if names is simple:
                    lines = lines.replace(" ", self.letters[32])
                else:
                    lines = lines.encode().decode("latin-1").translate(self.letters)
                found = np.array(self.words.encode_batch_fast([lines], add_special_tokens=False)[0].ids, dtype=np.int32)
                # A word ends with the token that its last byte is in.
                ends = np.searchsorted(np.cumsum(self.widths[found]), np.cumsum(list(map(len, lines.split("\n"))))) + 1
                ids.append(found)
                sizes.append(np.diff(ends, prepend=0))
        for start in range(0, len(others), 1000):
            rows = [found.ids for found in self.library.encode_batch_fast(others[start : start + 1000], add_special_tokens=False)]
            ids += [np.array(row, dtype=np.int32) for row in rows]
            sizes.append(np.array([len(row) for row in rows]))
        self.units.update(zip(simple + accented + others, range(len(self.units), len(self.units) + len(units))))
        self.chars += pc.sum(pc.utf8_length(units)).as_py()
        self.flat = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start, and the end; null is empty."""
        if len(self.units) > KNOWN_UNITS or self.chars > KNOWN_CHARS:
            self.forget()
        cut, bounds = cut_texts(texts, self.special)
        names = _strings(cut.dictionary)
        units = np.fromiter((self.units.get(name, -1) for name in names), dtype=np.int64, count=len(names))
        if (units < 0).any():
            new = np.flatnonzero(units < 0)
            self._learn(cut.dictionary.take(pa.array(new)))
            units[new] = [self.units[names[i]] for i in new.tolist()]
        codes = cut.indices.to_numpy()
        starts, sizes = self.ends[units].take(codes), (self.ends[units + 1] - self.ends[units]).take(codes)
        total = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts - total[:-1], sizes)
        places += np.arange(total[-1])
        return self.flat.take(places), total[bounds]


@lru_cache(maxsize=1)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending order of id.

    Null ids come first, rows that repeat an id in the order of their numbers; null
    text is empty. Ids of the vocabulary have to be below 65,536. ``path`` must be new.
    """
    rows = numbered(docs, doc_id=id_col, text=text_col).select("text", F.col("doc_id").cast("long").alias("doc_id"), "row")
    count = partitions(docs.sparkSession)
    ordered = rows.repartitionByRange(count, F.col("doc_id").asc_nulls_first(), "row").sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "row"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, encoder = TaskContext.get().partitionId(), _encoder(tokenizer_file)
        number, names, sizes, parts = 0, [], [], []

        def flushed() -> pa.RecordBatch:
            data = file_bytes(partition, number, names, sizes, np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

        for batch in batches:
            for part in text_batches([batch], 0, ENCODED_CHARS):
                ids, starts = encoder.encode(part.column(0))
                parts.append(np.insert(ids, starts[1:], end_id))
                sizes += (np.diff(starts) + 1).tolist()
                names += part.column(1).to_pylist()
                if sum(map(len, parts)) >= FILE_IDS:
                    yield flushed()
                    number, names, sizes, parts = number + 1, [], [], []
        if names:
            yield flushed()

    # The text writer puts the bytes as they are; readers don't look at the line end behind them.
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each document of the files under ``path``: doc_id, start, n_tokens, ids_crc32, ids.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the CRC-32
    of its decoded ids as little-endian 32-bit numbers. Without ``with_ids`` the ids are
    decoded and checked all the same, but ``ids`` is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                partition, number, docs, sizes, ids = read_file(content.as_py())
                ends = np.concatenate([[0], np.cumsum(sizes)])
                as_bytes = memoryview(ids.astype("<u4").tobytes())
                for at in range(0, len(docs), 1000):
                    own = ends[at : at + 1001]
                    n = len(own) - 1
                    sums = [zlib.crc32(as_bytes[4 * a : 4 * b]) for a, b in zip(own[:-1].tolist(), own[1:].tolist())]
                    lists = pa.nulls(n, pa.list_(pa.int32()))
                    if with_ids:
                        lists = pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), pa.array(ids[own[0] : own[-1]], pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([partition] * n), pa.array([number] * n), pa.array(docs[at : at + n], pa.int64()), pa.array(own[:-1]),
                         pa.array(np.diff(own)), pa.array(sums, pa.int64()), lists],
                        names=["partition", "number", "doc_id", "place", "n_tokens", "ids_crc32", "ids"],
                    )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(c.as_py()[len(MAGIC) : len(MAGIC) + 40], dtype="<i8") for c in batch.column(0)]
            columns = np.array(heads, dtype=np.int64).reshape(-1, 5)[:, [0, 1, 4]].T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["partition", "number", "n"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("content")
    # One row for each file.
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "partition long, number long, n long").select(
        "partition", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    found = files.mapInArrow(run, "partition long, number long, doc_id long, place long, n_tokens long, ids_crc32 long, ids array<int>")
    return found.join(F.broadcast(starts), ["partition", "number"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
