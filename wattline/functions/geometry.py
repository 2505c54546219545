"""Planar point-in-polygon expressions over ring arrays.

A polygon is ``rings: array<array<struct<x, y>>>`` of closed rings (first
point repeated last). The even-odd rule over *all* rings gives holes and
separate islands for free. Everything is a higher-order SQL expression, so it
runs inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edges of one ring ``r`` as structs of their two end points.
_EDGES = (
    "zip_with(slice({r}, 1, size({r}) - 1), slice({r}, 2, size({r}) - 1), "
    "(a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y))"
)

# Tolerance of the on-edge test, in squared coordinate units.
EDGE_EPSILON = 1e-12


def _all_edges(rings: str) -> str:
    return f"flatten(transform({rings}, r -> {_EDGES.format(r='r')}))"


def ray_crossings(rings: str, px: str, py: str) -> Column:
    """Edges crossed by a ray from the point towards +x, over all rings."""
    crossing = (
        f"IF(((e.y1 > {py}) != (e.y2 > {py})) AND "
        f"({px} < try_divide((e.x2 - e.x1) * ({py} - e.y1), (e.y2 - e.y1)) + e.x1), 1, 0)"
    )
    return F.expr(f"aggregate({_all_edges(rings)}, 0, (acc, e) -> acc + {crossing})")


def on_boundary(rings: str, px: str, py: str) -> Column:
    """True when the point lies on an edge of any ring (within ``EDGE_EPSILON``)."""
    on_edge = (
        f"abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1)) <= {EDGE_EPSILON} "
        f"AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
        f"AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)"
    )
    return F.expr(f"exists({_all_edges(rings)}, e -> {on_edge})")


def strictly_inside(rings: str, px: str, py: str) -> Column:
    """Even-odd inside and on no edge."""
    return ((ray_crossings(rings, px, py) % 2) == 1) & ~on_boundary(rings, px, py)


def ring_bounds(rings: str) -> list:
    """Bounding box columns ``min_x, max_x, min_y, max_y`` of all rings."""
    pts = f"flatten({rings})"
    return [
        F.expr(f"array_min(transform({pts}, p -> p.x))").alias("min_x"),
        F.expr(f"array_max(transform({pts}, p -> p.x))").alias("max_x"),
        F.expr(f"array_min(transform({pts}, p -> p.y))").alias("min_y"),
        F.expr(f"array_max(transform({pts}, p -> p.y))").alias("max_y"),
    ]
