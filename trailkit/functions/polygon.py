"""Points in drawn polygons, as column expressions over ``array<struct<x,y>>`` rings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """The edges (``x1``, ``y1``, ``x2``, ``y2``) of a ring, the closing one included.

    NULL if the ring is NULL or empty, or holds a NULL or NaN anywhere.
    """
    known = F.forall(ring, lambda v: v.isNotNull() & v["x"].isNotNull() & v["y"].isNotNull() & ~F.isnan(v["x"]) & ~F.isnan(v["y"]))

    def edge(v: Column, i: Column) -> Column:
        to = F.get(ring, (i + 1) % F.size(ring))
        return F.struct(v["x"].alias("x1"), v["y"].alias("y1"), to["x"].alias("x2"), to["y"].alias("y2"))

    return F.when((F.size(ring) > 0) & known, F.transform(ring, edge))


def in_ring(x: Column, y: Column, edges: Column) -> Column:
    """Whether a point lies in the ring with these ``edges`` or on one of them.

    Where a ring crosses itself, the even-odd rule decides. False for a NULL or NaN point and for NULL edges.
    """
    def side(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])

    def on(e: Column) -> Column:
        return ((side(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    def passed(e: Column) -> Column:  # the edge crosses the line from the point to the right
        return ((e["y1"] > y) != (e["y2"] > y)) & ((side(e) > 0) == (e["y2"] > e["y1"]))

    inside = F.exists(edges, on) | (F.size(F.filter(edges, passed)) % 2 == 1)
    return F.coalesce(inside & ~F.isnan(x) & ~F.isnan(y), F.lit(False))
