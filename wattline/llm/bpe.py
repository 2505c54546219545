"""Byte-level BPE encoding and decoding by guessing and checking.

A word's tokens are first guessed by taking the longest token that fits, again
and again. The guess equals the result of merging in order exactly when every
pair of neighbours is compatible, that is when no merge would ever have crossed
the border between them. All pairs of a batch are checked together in numpy, and
only words with an incompatible pair go through merge after merge.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.shared import text_batches

# How the vocabulary's text is cut before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A coarser cut at places where the one above always cuts too, and faster to find.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# Units, and their characters in all, that a task remembers.
KNOWN_UNITS, KNOWN_CHARS = 1_000_000, 12_000_000
# Characters that are cut into units at once; each unit is a Python string until it is encoded.
ENCODED_CHARS = 1 << 20
LONG_PIECE = 64
DECODED_ROWS = 500
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, to the byte.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The tokens and merges of a vocabulary file, with encoding and decoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max(*vocab.values(), *self.special.values(), 0) + 1)
        for token, number in vocab.items():
            self.tokens[number] = token.encode() if token in self.special else as_bytes(token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = {
            (a, b): (rank, new) for rank, (a, b, new) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))
        }
        self.width, self.made = len(self.tokens), made
        keys = left * self.width + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.rank = np.full(self.width, -1, dtype=np.int64)
        self.rank[made[::-1]] = np.arange(len(made))[::-1]
        self.left, self.right = np.zeros((2, self.width), dtype=np.int64)
        self.left[made[::-1]], self.right[made[::-1]] = left[::-1], right[::-1]
        self.bytes_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # Tokens that merging would never build aren't guessed.
        built = self.rank >= 0
        built[built] = self._apart(self.left[built], self.right[built], self.rank[built])
        usable = [*self.bytes_ids, *np.flatnonzero(built).tolist()]
        self.numbers = {self.tokens[i]: i for i in usable}
        self.reach: dict[bytes, int] = {}
        for token in self.numbers:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 3), len(token))
        self.pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        """Start with no known units: ``flat`` holds the ids of one after the other."""
        self.units: dict[str, int] = {}
        self.chars = 0
        self.flat, self.ends = array("i"), array("q", [0])

    def _remember(self, unit: str, ids: Iterable[int]) -> None:
        self.units[unit] = len(self.ends) - 1
        self.chars += len(unit)
        self.flat.extend(ids)
        self.ends.append(len(self.flat))

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.width + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def _apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge of a rank below ``until`` crosses the border of a and b.

        Both tokens are taken apart in the reverse order of their merges. At each
        state the neighbours at the border could have merged until one of them
        became part of a longer token; of equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        apart = np.ones(len(a), dtype=bool)
        before_a = np.full(len(a), NEVER) if until is None else until.copy()
        before_b = before_a - 1
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            crossing = self._pair_rank(x, y)
            met = (crossing < before_a[live]) & (crossing <= before_b[live])
            apart[live[met]] = False
            live = live[~met & ((self.rank[x] >= 0) | (self.rank[y] >= 0))]
            x, y = a[live], b[live]
            first = self.rank[x] > self.rank[y]
            of_a, of_b = live[first], live[~first]
            before_a[of_a], a[of_a] = self.rank[a[of_a]], self.right[a[of_a]]
            before_b[of_b], b[of_b] = self.rank[b[of_b]], self.left[b[of_b]]
        return apart

    def _guess(self, piece: bytes) -> list[int]:
        numbers, ids, at, size = self.numbers, [], 0, len(piece)
        while at < size:
            # Longer tokens are only tried if one starts with the next four bytes.
            end = min(size, at + self.reach.get(piece[at : at + 4], 3))
            while (number := numbers.get(piece[at:end])) is None:
                end -= 1
            ids.append(number)
            at = end
        return ids

    def _merged(self, piece: bytes) -> list[int]:
        """The tokens of ``piece`` by merging the pair of the lowest rank, leftmost first."""
        ids = [self.bytes_ids[byte] for byte in piece]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(*self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, new, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (found := self.ranks.get(pair := (ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (*found, k, pair))
        return [number for number in ids if number >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The tokens of each piece."""
        guesses = [self._guess(piece) for piece in pieces]
        ids = np.fromiter(chain.from_iterable(guesses), dtype=np.int64)
        owner = np.repeat(np.arange(len(guesses)), [len(g) for g in guesses])
        inside = owner[1:] == owner[:-1]
        pairs, at = np.unique(ids[:-1][inside] * self.width + ids[1:][inside], return_inverse=True)
        apart = self._apart(pairs // self.width, pairs % self.width)
        wrong = np.unique(owner[:-1][inside][~apart[at]]).tolist()
        short = [i for i in wrong if len(pieces[i]) <= LONG_PIECE]
        for i, found in zip(short, self._merged_together([pieces[i] for i in short])):
            guesses[i] = found
        for i in wrong:
            if len(pieces[i]) > LONG_PIECE:
                guesses[i] = self._merged(pieces[i])
        return guesses

    def _merged_together(self, pieces: list[bytes]) -> list[list[int]]:
        """As ``_merged`` for many short pieces, with one merge in each of them at a time."""
        done: list[list[int]] = [[]] * len(pieces)
        if not pieces:
            return done
        sizes = np.array([len(piece) for piece in pieces])
        ids = np.array(self.bytes_ids, dtype=np.int64)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        which = np.arange(len(pieces))
        starts = np.cumsum(sizes) - sizes
        ranks = np.append(self._pair_rank(ids[:-1], ids[1:]), NEVER)
        ranks[starts[1:] - 1] = NEVER
        while len(which):
            place = np.arange(len(ids)) - np.repeat(starts, sizes)
            best = np.minimum.reduceat(ranks * LONG_PIECE + place, starts)
            live = best < NEVER * LONG_PIECE
            if not live.all():
                for i, start, size in zip(which[~live].tolist(), starts[~live].tolist(), sizes[~live].tolist()):
                    done[i] = ids[start : start + size].tolist()
                stay = np.repeat(live, sizes)
                ids, ranks, which, sizes, best = ids[stay], ranks[stay], which[live], sizes[live], best[live]
                starts = np.cumsum(sizes) - sizes
                if not len(which):
                    break
            at = starts + best % LONG_PIECE
            ids[at] = self.made[best // LONG_PIECE]
            stay = np.ones(len(ids), dtype=bool)
            stay[at + 1] = False
            last = best % LONG_PIECE == sizes - 2
            ids, ranks, sizes = ids[stay], ranks[stay], sizes - 1
            at, starts = at - np.arange(len(at)), np.cumsum(sizes) - sizes
            inner, later = at[~last], at[at > starts]
            ranks[inner] = self._pair_rank(ids[inner], ids[inner + 1])
            ranks[at[last]] = NEVER
            ranks[later - 1] = self._pair_rank(ids[later - 1], ids[later])
        return done

    def _learn(self, units: set[str]) -> None:
        """Encode units that weren't met before."""
        names = sorted(units)
        cut = [PIECES.findall(unit) for unit in names]
        pieces = sorted(set(chain.from_iterable(cut)))
        found = dict(zip(pieces, self.encode_pieces([piece.encode() for piece in pieces])))
        for name, parts in zip(names, cut):
            self._remember(name, chain.from_iterable(map(found.__getitem__, parts)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start, and the end.

        Strings of special tokens in a text become those tokens.
        """
        if len(self.units) > KNOWN_UNITS or self.chars > KNOWN_CHARS:
            self.forget()
        rows = [self._cut(text) for text in texts]
        known = self.units
        if new := set(chain.from_iterable(rows)).difference(known):
            self._learn(new)
        units = np.fromiter(map(known.__getitem__, chain.from_iterable(rows)), dtype=np.int64)
        ends = np.frombuffer(self.ends, dtype=np.int64)
        starts, sizes = ends[units], ends[units + 1] - ends[units]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.flat or array("i", [0]), dtype=np.int32)[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.cumsum([0, *map(len, rows)])]

    def _cut(self, text: str) -> list[str]:
        if not self.special or not any(token in text for token in self.special):
            return UNITS.findall(text)
        units: list[str] = []
        for part in self.pattern.split(text):
            if part in self.special:
                if part not in self.units:
                    self._remember(part, [self.special[part]])
                units.append(part)
            else:
                units += UNITS.findall(part)
        return units

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary in ``path``, read once in each process."""
    return BytePairs(path)


def encode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Each row's ``keep`` columns and the token ids of its whole text; null gives no ids.

    ``tokenizer_file`` is a byte-level BPE file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_file)
        for batch in text_batches(batches, 0, ENCODED_CHARS):
            flat, starts = vocab.encode([text or "" for text in batch.column(0).to_pylist()])
            ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], names=[*keep, ids_col])
        # Python workers outlive a task, so other work would find its memory taken.
        vocab.forget()

    other = "_".join(["text", *keep])  # a name that none of them has
    whole = docs.select(F.col(f"`{text_col}`").alias(other), *(F.col(f"`{name}`") for name in keep))
    schema = T.StructType([*(docs.schema[name] for name in keep), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return whole.mapInArrow(run, schema)


def decode(rows: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of their token ids in ``text_col``; null ids give an empty text."""
    names = rows.columns
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_file)
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(start, DECODED_ROWS)
                texts = [vocab.decode(ids.as_py() or []) for ids in batch.column(at)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, text_col])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(text_col, T.StringType())]))
