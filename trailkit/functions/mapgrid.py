"""Map coordinates (UTM) of positions in degrees, and lines thinned in that plane."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailkit.schemas import POINT2

#: The GRS80 ellipsoid of the European grids, and the scale on a zone's central meridian.
SEMI_MAJOR, FLATTENING, SCALE = 6378137.0, 1 / 298.257222101, 0.9996
THIRD = FLATTENING / (2 - FLATTENING)
RECTIFYING = SEMI_MAJOR / (1 + THIRD) * (1 + THIRD**2 / 4 + THIRD**4 / 64)
#: Krueger's series from the conformal sphere to the plane, to the fourth power: exact to a micrometre.
SERIES = (
    THIRD / 2 - 2 * THIRD**2 / 3 + 5 * THIRD**3 / 16 + 41 * THIRD**4 / 180,
    13 * THIRD**2 / 48 - 3 * THIRD**3 / 5 + 557 * THIRD**4 / 1440,
    61 * THIRD**3 / 240 - 103 * THIRD**4 / 140,
    49561 * THIRD**4 / 161280,
)


def to_utm(lon: np.ndarray, lat: np.ndarray, zone: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Easting and northing in metres of northern positions, also some way outside the zone."""
    east, sin = np.radians(lon - (6 * zone - 183)), np.sin(np.radians(lat))
    e = np.sqrt(FLATTENING * (2 - FLATTENING))
    t = np.sinh(np.arctanh(sin) - e * np.arctanh(e * sin))
    north, side = np.arctan2(t, np.cos(east)), np.arcsinh(np.sin(east) / np.hypot(t, np.cos(east)))
    y = north + sum(a * np.sin(2 * j * north) * np.cosh(2 * j * side) for j, a in enumerate(SERIES, 1))
    x = side + sum(a * np.cos(2 * j * north) * np.sinh(2 * j * side) for j, a in enumerate(SERIES, 1))
    return 500_000 + SCALE * RECTIFYING * x, SCALE * RECTIFYING * y


def in_grid(lon, lat):
    """Whether a position lies where the grid of zone 32 is used (columns or arrays)."""
    return (lon > 0) & (lon < 18) & (lat > 0) & (lat < 84)


@F.pandas_udf(POINT2)
def utm(lon: pd.Series, lat: pd.Series) -> pd.DataFrame:
    """Easting ``x`` and northing ``y`` in zone 32."""
    x, y = to_utm(lon.to_numpy(), lat.to_numpy())
    return pd.DataFrame({"x": x, "y": y})


def segment_distance(px, py, ax, ay, bx, by) -> np.ndarray:
    """Distance of points from the segments a-b."""
    dx, dy = bx - ax, by - ay
    square = dx * dx + dy * dy
    along = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(square > 0, square, 1), 0, 1)
    return np.hypot(px - ax - along * dx, py - ay - along * dy)


def thinned(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, limit: float) -> np.ndarray:
    """Which vertices the Douglas-Peucker rule keeps, for many lines of ``sizes`` vertices at once.

    Every pass splits all segments that still have a vertex over ``limit`` away at the farthest one,
    the earliest among equals.
    """
    keep = np.zeros(len(x), bool)
    end = np.cumsum(sizes)
    first, last = (end - sizes)[sizes > 0], end[sizes > 0] - 1
    keep[first] = keep[last] = True
    while True:
        open_ = last - first > 1
        first, last = first[open_], last[open_]
        if not len(first):
            return keep
        inner = last - first - 1
        start = np.cumsum(inner) - inner
        owner = np.repeat(np.arange(len(inner)), inner)
        at = np.arange(len(owner)) - start[owner] + first[owner] + 1
        a, b = first[owner], last[owner]
        away = segment_distance(x[at], y[at], x[a], y[a], x[b], y[b])
        most = np.maximum.reduceat(away, start)
        farthest = np.flatnonzero(away == most[owner])
        _, one = np.unique(owner[farthest], return_index=True)
        middle = at[farthest[one]]
        split = most > limit
        keep[middle[split]] = True
        first, last = np.r_[first[split], middle[split]], np.r_[middle[split], last[split]]


def map_line(line: Column, limit_m: float) -> Column:
    """A line in degrees as ``n`` vertices within the grid, and those left after thinning (``x``, ``y``)."""

    @F.pandas_udf("n long, x array<double>, y array<double>")
    def thin(lons: pd.Series, lats: pd.Series) -> pd.DataFrame:
        own = [(np.asarray(a, float), np.asarray(b, float)) if a is not None else (np.empty(0), np.empty(0)) for a, b in zip(lons, lats)]
        own = [(a[ok], b[ok]) for a, b in own for ok in [in_grid(a, b)]]
        sizes = np.array([len(a) for a, _ in own], np.int64)
        x, y = to_utm(*(np.concatenate([np.empty(0), *side]) for side in ([a for a, _ in own], [b for _, b in own])))
        keep = thinned(x, y, sizes, limit_m)
        cuts = np.cumsum(np.add.reduceat(np.r_[keep, False], np.minimum(np.cumsum(sizes) - sizes, len(keep))) * (sizes > 0))[:-1] if len(sizes) else []
        return pd.DataFrame({"n": sizes, "x": np.split(x[keep], cuts) if len(sizes) else [], "y": np.split(y[keep], cuts) if len(sizes) else []})

    return thin(line["x"], line["y"])
