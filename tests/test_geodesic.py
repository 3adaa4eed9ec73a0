"""WGS84 distances and line lengths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trailkit.functions import geodesic
from trailkit.functions.geodesic import geodesic_m, polyline_lengths, vincenty_m

KNOWN = [
    ((0, 0), (1, 0), 111319.4908),
    ((0, 0), (0, 1), 110574.3886),
    ((0, 0), (0, 90), 10001965.7293),
    ((179.5, 0), (-179.5, 0), 111319.4908),
    ((10, 57), (10.001, 57), 60.7722),
    ((10, 57), (10.00493, 57), 299.6069),
    ((10, 57), (10.00494, 57), 300.2146),
]


@pytest.mark.parametrize("a,b,metres", KNOWN)
def test_known_distances(a, b, metres):
    assert abs(vincenty_m([a[0]], [a[1]], [b[0]], [b[1]])[0] - metres) < 1e-3


def test_symmetry_and_zero():
    rng = np.random.default_rng(0)
    lon1, lat1 = rng.uniform(-180, 180, 500), rng.uniform(-89, 89, 500)
    lon2, lat2 = rng.uniform(-180, 180, 500), rng.uniform(-89, 89, 500)
    d1, d2 = vincenty_m(lon1, lat1, lon2, lat2), vincenty_m(lon2, lat2, lon1, lat1)
    assert np.all(np.isfinite(d1)) and np.allclose(d1, d2, rtol=1e-9, atol=1e-6)
    assert np.all(vincenty_m(lon1, lat1, lon1, lat1) == 0)
    assert np.all(d1 <= 20004000)


def test_nearly_antipodal_pair_is_finite():
    d = vincenty_m([0.0], [0.0], [179.7], [0.5])[0]
    assert np.isfinite(d) and 19.9e6 < d < 20.1e6


def test_udf_nulls_never_nan(spark):
    df = spark.createDataFrame([(10.0, 57.0, 10.001, 57.0), (None, 57.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r.m for r in df.select(geodesic_m("a", "b", "c", "d").alias("m")).collect()]
    assert abs(got[0] - 60.7722) < 1e-3 and got[1] is None and got[2] is None


def test_polyline_lengths_with_z():
    xs = pd.Series([np.array([10.0, 10.001]), np.array([10.0]), None])
    ys = pd.Series([np.array([57.0, 57.0]), np.array([57.0]), None])
    zs = pd.Series([np.array([1.0, 101.0]), np.array([1.0]), None])
    flat = polyline_lengths(xs, ys)
    with_z = polyline_lengths(xs, ys, zs)
    assert abs(flat[0] - 60.772) < 1e-3 and abs(with_z[0] - 117.018) < 1e-3
    assert flat[1] == 0 and with_z[1] == 0
    assert pd.isna(flat[2]) and pd.isna(with_z[2])


def test_long_lines_are_measured_in_pieces(monkeypatch):
    """The memory for a line's length must not grow with the line."""
    rng = np.random.default_rng(2)
    xs, ys = (pd.Series([at + rng.normal(0, 1e-3, n) for n in (300_000, 3, 1, 70_000)]) for at in (10, 56))
    want = [vincenty_m(x[:-1], y[:-1], x[1:], y[1:]).sum() for x, y in zip(xs, ys)]
    sizes = []
    monkeypatch.setattr(geodesic, "vincenty_m", lambda *points: sizes.append(len(points[0])) or vincenty_m(*points))
    assert polyline_lengths(xs, ys).tolist() == pytest.approx(want, rel=1e-12)
    assert max(sizes) < 150_000


@pytest.mark.parametrize("start, end, metres", [
    ((0, 0), (180, 0), 20003931.459), ((0, 0), (179.5, 0.5), 19936288.579), ((0, 0), (179.7, 0.5), 19944127.421),
    ((10, 90), (50, -90), 20003931.459), ((-30, 40), (150, -40), 20003931.459)])
def test_nearly_antipodal_points(start, end, metres):
    """Published geodesic solutions; exact antipodes are joined over a pole."""
    there, back = (float(vincenty_m(*[[float(c)] for c in (*p, *q)])[0]) for p, q in ((start, end), (end, start)))
    assert there == pytest.approx(metres, abs=2e-3) and back == pytest.approx(metres, abs=2e-3)
