"""Geodesic distance on the WGS84 ellipsoid.

The kernel is Vincenty's inverse formula (Survey Review, 1975), vectorised in NumPy and
run inside Spark tasks through Arrow-batched pandas UDFs. It iterates each pair to a
tolerance of 1e-12 rad. It fails for nearly antipodal pairs, whose shortest line is searched
by the point where it is a quarter of the globe away from its start.
Coincident points give 0. Any NULL or NaN coordinate gives NULL, never NaN.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
_TOL = 1e-12
_MAX_ITER = 200
# Central angle (rad) from which a pair counts as nearly antipodal.
_FAR = 3.1
# Most vertices of lines measured at once; longer lines are measured in pieces.
BLOCK = 1 << 16


def vincenty_m(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Ellipsoidal distance in metres between arrays of points given in degrees."""
    lon1 = np.asarray(lon1, dtype=np.float64)
    lat1 = np.asarray(lat1, dtype=np.float64)
    lon2 = np.asarray(lon2, dtype=np.float64)
    lat2 = np.asarray(lat2, dtype=np.float64)
    out = np.full(lon1.shape, np.nan)
    ok = np.isfinite(lon1) & np.isfinite(lat1) & np.isfinite(lon2) & np.isfinite(lat2)
    if not ok.any():
        return out
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    L = np.radians(lon2[ok] - lon1[ok])
    L = (L + np.pi) % (2 * np.pi) - np.pi
    U1 = np.arctan((1 - f) * np.tan(np.radians(lat1[ok])))
    U2 = np.arctan((1 - f) * np.tan(np.radians(lat2[ok])))
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    active = np.ones(L.shape, dtype=bool)
    sin_sigma = np.zeros_like(L)
    cos_sigma = np.ones_like(L)
    sigma = np.zeros_like(L)
    cos2_alpha = np.ones_like(L)
    cos_2sm = np.zeros_like(L)
    for _ in range(_MAX_ITER):
        idx = np.nonzero(active)[0]
        if idx.size == 0:
            break
        lm = lam[idx]
        sl, cl = np.sin(lm), np.cos(lm)
        ss = np.hypot(cosU2[idx] * sl, cosU1[idx] * sinU2[idx] - sinU1[idx] * cosU2[idx] * cl)
        cs = sinU1[idx] * sinU2[idx] + cosU1[idx] * cosU2[idx] * cl
        sg = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss == 0, 0.0, cosU1[idx] * cosU2[idx] * sl / np.where(ss == 0, 1, ss))
            c2a = 1 - sa * sa
            c2m = np.where(c2a == 0, 0.0, cs - 2 * sinU1[idx] * sinU2[idx] / np.where(c2a == 0, 1, c2a))
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        new = L[idx] + (1 - C) * f * sa * (sg + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        sin_sigma[idx], cos_sigma[idx], sigma[idx] = ss, cs, sg
        cos2_alpha[idx], cos_2sm[idx] = c2a, c2m
        done = np.abs(new - lm) <= _TOL
        lam[idx] = new
        active[idx[done]] = False
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    dsig = B * sin_sigma * (
        cos_2sm + B / 4 * (cos_sigma * (-1 + 2 * cos_2sm ** 2)
                           - B / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2))
    )
    dist = b * A * (sigma - dsig)
    dist[(sin_sigma == 0) & (cos_sigma > 0)] = 0.0
    far = active | (sigma > _FAR)
    if far.any():
        dist[far] = _antipodal_m(lon1[ok][far], lat1[ok][far], lon2[ok][far], lat2[ok][far])
    out[ok] = dist
    return out


def _antipodal_m(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Distance of nearly antipodal points: the shortest way through any point halfway.

    Every line between them crosses the circle 90 degrees from the first point, and both
    halves of the way are short enough for Vincenty's formula. The best crossing is looked for
    all around the circle, then ever closer to the best one so far.
    """
    x, y = np.radians(lon1)[:, None], np.radians(lat1)[:, None]

    def way(angle):
        north, east = np.cos(angle), np.sin(angle)
        lat = np.degrees(np.arcsin(np.clip(north * np.cos(y), -1, 1)))
        lon = np.degrees(x + np.arctan2(east, -north * np.sin(y)))
        first, last = ([np.broadcast_to(c[:, None], lat.shape) for c in p] for p in ((lon1, lat1), (lon2, lat2)))
        return vincenty_m(*first, lon, lat) + vincenty_m(lon, lat, *last)

    step = np.pi / 36
    angle = np.arange(72)[None, :] * step + np.zeros_like(x)
    while True:
        ways = way(angle)
        best = ways.argmin(axis=1)[:, None]
        if step < 1e-7:
            return np.take_along_axis(ways, best, axis=1)[:, 0]
        angle = np.take_along_axis(angle, best, axis=1) + np.linspace(-step, step, 9)
        step /= 4


def _nan_to_null(values: np.ndarray) -> pd.Series:
    s = pd.Series(values, dtype="float64")
    return s.where(np.isfinite(values), None)


@F.pandas_udf(DoubleType())
def _geodesic_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    d = vincenty_m(lon1.to_numpy(dtype=np.float64, na_value=np.nan),
                   lat1.to_numpy(dtype=np.float64, na_value=np.nan),
                   lon2.to_numpy(dtype=np.float64, na_value=np.nan),
                   lat2.to_numpy(dtype=np.float64, na_value=np.nan))
    return _nan_to_null(d)


def geodesic_m(lon1, lat1, lon2, lat2) -> Column:
    """WGS84 geodesic metres between two points; NULL if any coordinate is NULL or NaN."""
    return _geodesic_udf(*[F.col(c) if isinstance(c, str) else c for c in (lon1, lat1, lon2, lat2)])


def _flatten(arrays: pd.Series):
    """Concatenate a Series of arrays; return values, per-row lengths."""
    lens = np.fromiter((0 if a is None else len(a) for a in arrays), dtype=np.int64, count=len(arrays))
    parts = [np.asarray(a, dtype=np.float64) for a in arrays if a is not None and len(a)]
    vals = np.concatenate(parts) if parts else np.zeros(0)
    return vals, lens


def _pieces(lens: np.ndarray):
    """Rows cut into pieces of at most ``BLOCK`` steps, in lists of about as many: (row, first vertex, end)."""
    batch, size = [], 0
    for row in np.flatnonzero(lens > 1):
        for start in range(0, lens[row] - 1, BLOCK):
            end = min(start + BLOCK + 1, lens[row])  # the next piece starts with this one's last vertex
            batch.append((row, start, end))
            size += end - start
            if size >= BLOCK:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def polyline_lengths(xs: pd.Series, ys: pd.Series, zs: pd.Series | None = None) -> pd.Series:
    """Per row, the sum of geodesic segment lengths of a vertex list.

    With ``zs``, each segment counts ``sqrt(d^2 + dz^2)``. Empty or NULL lists give NULL,
    one vertex gives 0. However long the lines are, few vertices are worked on at once.
    """
    axes = [s.to_numpy() for s in (xs, ys, zs) if s is not None]
    lens = np.fromiter((0 if a is None else len(a) for a in axes[0]), dtype=np.int64, count=len(xs))
    out = np.where(lens > 0, 0.0, np.nan)
    for pieces in _pieces(lens):
        x, y, *z = (np.concatenate([np.asarray(axis[row][start:end], dtype=np.float64) for row, start, end in pieces]) for axis in axes)
        owner = np.repeat(np.arange(len(pieces)), [end - start for _, start, end in pieces])
        # Segment i joins vertex i and i+1; it counts only if both are in one piece.
        first = np.flatnonzero(owner[:-1] == owner[1:])
        seg = vincenty_m(x[first], y[first], x[first + 1], y[first + 1])
        if z:
            seg = np.sqrt(seg * seg + (z[0][first + 1] - z[0][first]) ** 2)
        sums = np.bincount(owner[first], weights=seg, minlength=len(pieces))
        np.add.at(out, [row for row, _, _ in pieces], sums)
    return _nan_to_null(out)


@F.pandas_udf(DoubleType())
def _line_length_udf(xs: pd.Series, ys: pd.Series) -> pd.Series:
    return polyline_lengths(xs, ys)


@F.pandas_udf(DoubleType())
def _line_length_z_udf(xs: pd.Series, ys: pd.Series, zs: pd.Series) -> pd.Series:
    return polyline_lengths(xs, ys, zs)


def line_length_m(geom: Column | str, include_z: bool = False) -> Column:
    """Spheroid length in metres of an ``array<struct<x,y,z,m>>`` line.

    Ground length by default; ``include_z=True`` adds the Z difference of each segment
    (Z is the point index here) as a height: ``sum(sqrt(d^2 + dz^2))``.
    """
    g = F.col(geom) if isinstance(geom, str) else geom
    xs = F.transform(g, lambda v: v["x"])
    ys = F.transform(g, lambda v: v["y"])
    if include_z:
        zs = F.transform(g, lambda v: v["z"])
        return _line_length_z_udf(xs, ys, zs)
    return _line_length_udf(xs, ys)


def shares_in_box(x1, y1, x2, y2, box) -> np.ndarray:
    """The part of each straight segment inside a rectangle (min x, min y, max x, max y), from 0 to 1.

    Edges are inside. A segment of no length has 1 inside and 0 outside.
    """
    enter, leave = np.zeros(len(x1)), np.ones(len(x1))
    for start, step, low, high in ((x1, x2 - x1, box[0], box[2]), (y1, y2 - y1, box[1], box[3])):
        still = step == 0
        with np.errstate(divide="ignore", invalid="ignore"):
            at = np.sort([(low - start) / step, (high - start) / step], axis=0)
        inside = (start >= low) & (start <= high)
        enter = np.where(still, np.where(inside, enter, 2.0), np.fmax(enter, at[0]))
        leave = np.where(still, leave, np.fmin(leave, at[1]))
    return np.maximum(leave - enter, 0.0)


def travel_in_box(geom: Column | str, box: tuple[float, float, float, float]) -> Column:
    """How far and how long a line travelled inside a rectangle of degrees: ``length_m``, ``duration_s``.

    Segments are straight in longitude and latitude and travelled evenly; times are the vertices' ``m``.
    """
    @F.pandas_udf("length_m double, duration_s double")
    def travelled(xs: pd.Series, ys: pd.Series, ms: pd.Series) -> pd.DataFrame:
        (x, lens), (y, _), (m, _) = _flatten(xs), _flatten(ys), _flatten(ms)
        owner = np.repeat(np.arange(len(lens)), lens)
        first = np.flatnonzero(owner[:-1] == owner[1:])
        share = shares_in_box(x[first], y[first], x[first + 1], y[first + 1], box)
        first, share = first[share > 0], share[share > 0]
        metres = vincenty_m(x[first], y[first], x[first + 1], y[first + 1]) * share
        seconds = (m[first + 1] - m[first]) * share
        return pd.DataFrame({name: np.bincount(owner[first], weights=v, minlength=len(lens))
                             for name, v in (("length_m", metres), ("duration_s", seconds))})

    g = F.col(geom) if isinstance(geom, str) else geom
    return travelled(F.transform(g, lambda v: v["x"]), F.transform(g, lambda v: v["y"]), F.transform(g, lambda v: v["m"]))
