"""Value column expressions: flags, missing values, money, bins and codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex pieces for white space, Unicode-aware so they match what a
# Python ``str.strip`` would remove.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_from_flag(flag) -> Column:
    """1 when the flag stripped of spaces and tabs is exactly ``Y``, else 0 (null too)."""
    stripped = F.regexp_replace(_col(flag), r"^[ \t]+|[ \t]+$", "")
    return F.when(stripped == "Y", F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(value) -> Column:
    """NaN becomes null; Spark's ``avg`` and ``count`` would not skip NaN."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))


def strip_space(text) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def normalise_text(text) -> Column:
    """Strip, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_space(text), _INNER_SPACE, " "))


def masked(value, valid) -> Column:
    """The value where the row is valid, else null; the row is kept."""
    return F.when(_col(valid) == 1, _col(value))


def round_half_even(x, digits: int = 2) -> Column:
    """Round as NumPy does (``rint(x * 10^d) / 10^d``)."""
    k = 10.0 ** digits
    return F.rint(_col(x) * F.lit(k)) / F.lit(k)


def price_index_lookup(year, index: Mapping[int, float]) -> Column:
    """Price index of a study year; null for a year with no index."""
    pairs = []
    for y in sorted(index):
        pairs += [F.lit(int(y)), F.lit(float(index[y]))]
    return F.try_element_at(F.create_map(*pairs), _col(year).cast("int"))


def deflate(amount, year, index: Mapping[int, float]) -> Column:
    """Money in constant prices: amount / index of the year, rounded to cents."""
    return round_half_even(_col(amount) / price_index_lookup(year, index), 2)


def bin_values(
    x,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
    include_lowest: bool = False,
) -> Column:
    """Number to a labelled bin; out-of-range values are null.

    ``right=True`` gives ``(a, b]`` bins, ``right=False`` gives ``[a, b)``.
    ``include_lowest`` also closes the first edge of right-closed bins.
    """
    edges = [float(e) for e in edges]
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label fewer than edges")
    c = _col(x)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if right:
            cond = (c > lo) & (c <= hi)
            if include_lowest and i == 0:
                cond = (c >= lo) & (c <= hi)
        else:
            cond = (c >= lo) & (c < hi)
            if include_lowest and i == 0:
                cond = cond | (c == lo)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def recode(x, mapping: Mapping) -> Column:
    """Integer codes to labels. Unmapped values stay, as decimal text; an unmapped 0 is null."""
    pairs = []
    for k in sorted(mapping, key=float):
        pairs += [F.lit(float(k)), F.lit(str(mapping[k]))]
    c = _col(x).cast("double")
    looked_up = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(looked_up, F.when(c != 0, c.cast("string")))
