"""Exact deduplication over a cuckoo-filter index of text digests.

Each task keeps an index of the digests it has met. The filter answers most
look-ups from one small fingerprint per digest; a hit is verified against the
full digest and length stored in the same slot, so a filter collision never
merges different texts. Digests can be deleted again, and a table that gets too
full is rebuilt from the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.shared import keep_rows, lower_ascii, numbered, partitions, stored

SLOTS = 4
KICKS = 200


class CuckooIndex:
    """A cuckoo filter over digests that stores each key and its value by slot.

    ``put`` inserts or replaces, ``get`` looks up, ``delete`` removes; keys are
    bytes of at least 12 bytes whose bits are evenly spread, such as digests.
    """

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = np.zeros((buckets, SLOTS), dtype=np.uint16).tolist()
        self.keys: list = [[None] * SLOTS for _ in range(buckets)]
        self.size = 0

    def __len__(self) -> int:
        return self.size

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[8:10], "little") or 1
        first = int.from_bytes(key[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _find(self, key: bytes) -> tuple[int, int] | None:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            marks = self.marks[bucket]
            if mark in marks:
                for slot in range(SLOTS):
                    if marks[slot] == mark and self.keys[bucket][slot][0] == key:
                        return bucket, slot
        return None

    def get(self, key: bytes):
        at = self._find(key)
        return None if at is None else self.keys[at[0]][at[1]][1]

    def put(self, key: bytes, value) -> None:
        at = self._find(key)
        if at is not None:
            self.keys[at[0]][at[1]] = (key, value)
            return
        mark, first, second = self._places(key)
        item, bucket = (key, value), first
        for kick in range(KICKS):
            for b in (bucket, second) if kick == 0 else (bucket,):
                if 0 in self.marks[b]:
                    slot = self.marks[b].index(0)
                    self.marks[b][slot], self.keys[b][slot] = mark, item
                    self.size += 1
                    return
            slot = kick % SLOTS
            mark, self.marks[bucket][slot] = self.marks[bucket][slot], mark
            item, self.keys[bucket][slot] = self.keys[bucket][slot], item
            bucket = self._other(bucket, mark)
        self._grow(item)

    def _grow(self, item: tuple) -> None:
        """Twice the buckets, filled from the stored keys and the one left over."""
        items = [*self.items(), item]
        self._clear(2 * (self.mask + 1))
        for key, value in items:
            self.put(key, value)

    def delete(self, key: bytes) -> bool:
        at = self._find(key)
        if at is None:
            return False
        self.marks[at[0]][at[1]], self.keys[at[0]][at[1]] = 0, None
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple]:
        return (item for bucket in self.keys for item in bucket if item is not None)


ENTRY = "digest binary, keep_id long, keep_row long, group_size long"


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per digest of this task: the last row and the number of rows."""
    index = CuckooIndex()
    for batch in batches:
        for key, doc, row, size in zip(*(column.to_pylist() for column in batch.columns)):
            known = index.get(key)
            if known is None:
                index.put(key, (doc, row, size))
                continue
            best = max((known[:2], (doc, row)), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
            index.put(key, (*best, known[2] + size))
    rows = [(key, *value) for key, value in index.items()]
    for start in range(0, len(rows), 50_000):
        part = list(zip(*rows[start : start + 50_000]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[0], pa.binary()), *(pa.array(x, pa.int64()) for x in part[1:])],
            names=["digest", "keep_id", "keep_row", "group_size"],
        )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest id stays; of rows that repeat that
    id too, one stays. Null ids rank below all others.

    Returns row, doc_id, keep_id, group_size, kept, text_sha256. The tasks first
    index their own rows, so a text that fills a third of the table reaches the
    shuffle as one entry per task.
    """
    rows = numbered(docs, doc_id=id_col, text=text_col).select(
        "row", F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(lower_ascii(F.coalesce("text", F.lit(""))).cast("binary"), 256)).alias("digest"),
    )
    spark = docs.sparkSession
    local = rows.select("digest", "doc_id", "row", F.lit(1).cast("long").alias("n")).mapInArrow(_indexed, ENTRY)
    groups = local.repartition(partitions(spark), "digest").mapInArrow(_indexed, ENTRY)
    return rows.join(groups, "digest").select(
        "row", "doc_id", "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see exact_duplicates."""
    docs = stored(docs)
    return keep_rows(docs, exact_duplicates(docs, id_col, text_col).where("kept"))
