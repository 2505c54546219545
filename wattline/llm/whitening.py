"""Whitening of embeddings with an exact scatter matrix from bit slices.

Every entry of a vector becomes a whole number. A task shifts each dimension to start
at zero, and packs the bits of equal weight of a dimension, over all rows, into words.
The product of two dimensions summed over the rows is then the number of common bits of
each pair of slices, times their weights, so no rounding enters however many rows there
are. The scatter is centred as whole numbers before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.shared import staged

# An entry c becomes floor(SCALE * c) + SHIFT; vectors with an entry whose product passes
# LARGEST are left out, as those with entries that aren't finite.
SCALE, SHIFT, LARGEST = 1024, 100_000, 1 << 46
ROWS = 1 << 15
# Eigenvalues below this share of the largest one are rounding errors.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` finds: ``n`` rows, their ``sums`` by dimension, and the components.

    ``components`` has a unit eigenvector in each row, by falling ``eigenvalues``;
    ``trace`` is the variance of all dimensions together.
    """

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance."""
        return (self.eigenvalues / self.trace).tolist() if self.trace else []


def _whole(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By length: the places of the vectors of finite entries, and these as whole numbers."""
    sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan)
        scaled = np.floor(flat.to_numpy(zero_copy_only=False).reshape(len(at), size) * SCALE)
        fine = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for NaN, too
        if fine.any():
            yield size, at[fine], scaled[fine].astype(np.int64) + SHIFT


def _products(x: np.ndarray) -> np.ndarray:
    """The sum over the rows of ``x`` of each product of two dimensions, as Python integers.

    ``x`` has no negative numbers. Only the half on and above the diagonal is filled.
    """
    rows, dims = x.shape
    planes = int(x.max()).bit_length()
    words = -(-rows // 64)
    slices = np.zeros((dims, planes, words * 8), dtype=np.uint8)
    for bit in range(planes):
        packed = np.packbits((x >> bit).T & 1, axis=1)
        slices[:, bit, : packed.shape[1]] = packed
    slices = slices.view(np.uint64)
    weights = np.array([1 << bit for bit in range(planes)], dtype=object)
    exact = 2 * planes + rows.bit_length() >= 63
    out = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        for bit in range(planes):
            common = np.bitwise_count(slices[i, bit] & slices[i:]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (common.astype(object) @ weights if exact else common @ weights.astype(np.int64)).astype(object) * (1 << bit)
    return out


SUMS = "size int, i int, j int, total decimal(38, 0)"


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The products of all pairs of dimensions i <= j; with i = -1 their sums, and with j = -1, too, the rows."""
    totals: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for whole in batches:
        for batch in (whole.slice(at, ROWS) for at in range(0, whole.num_rows, ROWS)):
            for size, at, x in _whole(batch.column(0)):
                low = x.min(axis=0)
                above, base = (x - low).sum(axis=0).astype(object), low.astype(object)
                products = _products(x - low) + np.outer(above, base) + np.outer(base, above) + len(x) * np.outer(base, base)
                n, sums, scatter = totals.get(size, (0, 0, 0))
                totals[size] = (n + len(x), sums + above + len(x) * base, scatter + products)
    for size, (n, sums, scatter) in totals.items():
        i, j = np.triu_indices(size)
        rows = [(-1, -1, n), *((-1, j, total) for j, total in enumerate(sums)), *zip(i.tolist(), j.tolist(), scatter[i, j])]
        columns = [pa.array([size] * len(rows), pa.int32()), *(pa.array([r[c] for r in rows], pa.int32()) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([Decimal(int(r[2])) for r in rows], pa.decimal128(38, 0))], names=["size", "i", "j", "total"])


def fit(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """The first ``components`` principal components of all vectors, or None without a vector.

    Vectors that are null, empty, or hold an entry that is null or not finite are passed
    over. Of vectors of different lengths the most common length counts, of equal
    ones the longest. Components without variance are left out. Only the summed products
    of the dimensions come to the driver, so their size follows the vectors' length.
    """
    summed = vectors.select(F.col(f"`{vector_col}`").cast("array<double>")).mapInArrow(_scatter, SUMS)
    totals = staged(summed.groupBy("size", "i", "j").agg(F.sum("total").alias("total")), "scatter")
    most = totals.where("i = -1 and j = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], int(most["total"])
    sums, scatter = [0] * size, np.zeros((size, size), dtype=object)
    for i, j, total in totals.where((F.col("size") == size) & (F.col("j") >= 0)).select("i", "j", "total").collect():
        if i < 0:
            sums[j] = int(total)
        else:
            scatter[i, j] = scatter[j, i] = int(total)
    centred = n * scatter - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    # Whole numbers until here; the division rounds each entry once.
    covariance = np.array([[value / n**2 for value in row] for row in centred.tolist()], dtype=np.float64)
    values, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > FLAT * max(values[-1], 0.0)]
    return Whitening(n, tuple(sums), directions.T[order], values[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening | None, keep: list[str], vector_col: str = "embedding") -> DataFrame:
    """Each vector that counted in ``fit``: ``own``, a struct of the ``keep`` columns, deviation and whitened.

    ``whitened`` has a value for each component, with mean 0 and variance 1 over all
    vectors. ``deviation`` is the sum over the dimensions of (n x - S) ** 2, where x is the
    entry as a whole number and S the dimension's sum: the exact squared distance from the
    mean, times n ** 2; null where it has over 38 digits.
    """
    own = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("own")
    rows = vectors.select(own, F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    schema = T.StructType([
        rows.schema["own"], T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType())),
    ])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, largest = model.n, 10**38
    # The mean as a whole number and what is left, so that no digits are lost.
    middle = np.array([total // n for total in model.sums], dtype=np.int64)
    rest = np.array([total % n for total in model.sums], dtype=object)
    scaled = model.components / np.sqrt(model.eigenvalues)[:, None]
    below = (rest / n).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, x in _whole(batch.column(1)):
                if size != len(middle):
                    continue
                x = x - middle
                small = int(np.abs(x).max()).bit_length() * 2 + size.bit_length() < 63
                squares = (x**2).sum(axis=1) if small else (x.astype(object) ** 2).sum(axis=1)
                wide = x.astype(object) if int(np.abs(x).max()) * n * size >= 1 << 62 else x
                crossed = (wide * (rest if wide is not x else rest.astype(np.int64))).sum(axis=1)
                exact = squares.astype(object) * n**2 - 2 * n * crossed.astype(object) + (rest**2).sum()
                values = (x - below) @ scaled.T
                ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * values.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array([Decimal(v) if v < largest else None for v in exact.tolist()], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                    names=["own", "deviation", "whitened"],
                )

    return rows.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    value = lambda i: F.get("whitened", F.lit(i))
    pairs = [F.abs(F.covar_pop(value(i), value(j)) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max((error for error in whitened.agg(*pairs).first() if error is not None), default=0.0) if pairs else 0.0
