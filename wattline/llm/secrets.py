"""Secrets in texts, by their forms and by how little of them is known already.

Three plain forms are always reported: assignments to names such as ``password``,
access key ids, and long hexadecimal strings. Other strings that stand shortly after a
sensitive word are measured: zstandard, primed with the corpus's own identifiers,
compresses the surrounding text with and without the string. Names, paths and words
add few bytes, as most of their parts are in the dictionary or nearby. A string that
adds about as many bytes as it has characters is random, and is reported as ``novel``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.shared import text_batches

# Names that secrets are assigned to, in any case; the value is the second group.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
LEAST_ASSIGNED = 6
# Runs that are long enough; a shorter run has no longer one within it.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that hint at a secret in the characters that follow, and what one may look like.
SENSITIVE = re.compile(r"key|secret|token|passw|passphrase|pwd|credential|auth|bearer|private|signature|session", re.IGNORECASE | re.ASCII)
REACH = 64
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{16,}")
# Characters of text on each side that count as known.
SURROUNDING = 256
# Added bytes for each character from which a string is novel.
NOVEL = 0.9
LEVEL = 19


class Novelty:
    """How many bytes strings add to a text that is compressed with a dictionary of ``identifiers``."""

    def __init__(self, identifiers: list[str]):
        # The end of a dictionary is cheapest to refer to, so the most frequent come last.
        words = " ".join(reversed(identifiers)).encode()
        known = {"dict_data": zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if len(words) >= 8 else {}
        if known:
            known["dict_data"].precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **known)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode("utf-8", "replace")))

    def added(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that ``text[start:end]`` adds to what surrounds it, for each of its characters."""
        string = text[start:end]
        # The same string nearby doesn't make it known.
        before = text[max(start - SURROUNDING, 0) : start].replace(string, "")
        after = text[end : end + SURROUNDING].replace(string, "")
        return (self._size(after + before + string) - self._size(after + before)) / len(string)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans of the three plain forms as (start, place in KINDS, end), in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int, float]]:
    """Incompressible strings after a sensitive word that touch no ``known`` span, with what they add."""
    found, at, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start() and SENSITIVE.search(text, max(m.start() - REACH, 0), m.start()):
            added = novelty.added(text, m.start(), m.end())
            if added >= NOVEL:
                found.append((m.start(), 3, m.end(), added))
    return found


def identifiers(docs: DataFrame, most: int = 4096, text_col: str = "text") -> list[str]:
    """The ``most`` frequent names of eight letters and underscores or more, over all texts."""
    names = F.regexp_extract_all(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit("[A-Za-z_]{8,64}"), F.lit(0))
    counted = docs.select(F.explode(names).alias("name")).groupBy("name").count()
    return [row["name"] for row in counted.orderBy(F.desc("count"), "name").limit(most).collect()]


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("novelty", T.DoubleType()),
]))


def find_secrets(docs: DataFrame, names: list[str], keep: list[str], text_col: str = "text") -> DataFrame:
    """The secrets in each whole text: ``own``, a struct of the ``keep`` columns, and ``spans``.

    A span has its kind (assign, access, hex or novel), start and end in characters, the
    end excluded, and for novel ones the bytes added for each character. Spans are in
    order of start, then kind. Null and empty texts have none. ``names`` are what the
    compressor knows, as from ``identifiers``; the list may be empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in text_batches(batches, 1):
            rows = []
            for text in batch.column(1).to_pylist():
                plain = plain_spans(text) if text else []
                spans = [*((*span, None) for span in plain), *(novel_spans(text, plain, novelty) if text else [])]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "novelty": n} for a, k, b, n in sorted(spans, key=lambda s: s[:3])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kinds)], names=["own", "spans"])

    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))
    own = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("own")
    rows = docs.select(own, F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["own"], T.StructField("spans", SPANS)]))
