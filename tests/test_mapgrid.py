"""Map coordinates by the laws that define them, and thinned lines against the plain rule."""

import math

import numpy as np

from trailkit.functions import mapgrid
from trailkit.plans import gnss


def plain_thinned(points, limit):
    if len(points) < 3:
        return points
    ends = (*points[0], *points[-1])
    away = [float(mapgrid.segment_distance(*p, *ends)) for p in points[1:-1]]
    at = away.index(max(away)) + 1
    if away[at - 1] <= limit:
        return [points[0], points[-1]]
    return plain_thinned(points[: at + 1], limit)[:-1] + plain_thinned(points[at:], limit)


def test_grid_is_conformal_and_true_on_the_central_meridian():
    lat = np.linspace(0.001, 83.9, 60)
    e2 = mapgrid.FLATTENING * (2 - mapgrid.FLATTENING)
    x, y = mapgrid.to_utm(np.full(60, 9.0), lat)
    assert np.abs(x - 500_000).max() < 1e-6
    for top, north in zip(lat[::12], y[::12]):
        mid = (np.arange(200_000) + 0.5) * math.radians(top) / 200_000
        arc = np.sum(mapgrid.SEMI_MAJOR * (1 - e2) / (1 - e2 * np.sin(mid) ** 2) ** 1.5) * math.radians(top) / 200_000
        assert abs(north - 0.9996 * arc) < 1e-4
    rng = np.random.default_rng(2)
    lon, lat, step = rng.uniform(3, 15, 500), rng.uniform(1, 70, 500), 1e-5
    bend = 1 - e2 * np.sin(np.radians(lat)) ** 2
    size_n = np.radians(2 * step) * mapgrid.SEMI_MAJOR * (1 - e2) / bend**1.5
    size_e = np.radians(2 * step) * mapgrid.SEMI_MAJOR / np.sqrt(bend) * np.cos(np.radians(lat))
    east = np.subtract(mapgrid.to_utm(lon + step, lat), mapgrid.to_utm(lon - step, lat)) / size_e
    north = np.subtract(mapgrid.to_utm(lon, lat + step), mapgrid.to_utm(lon, lat - step)) / size_n
    assert np.abs(east[0] - north[1]).max() < 1e-6 and np.abs(east[1] + north[0]).max() < 1e-6


def test_many_lines_at_once_equal_the_plain_rule():
    rng = np.random.default_rng(5)
    lines = [np.cumsum(rng.normal(0, 6, (n, 2)), axis=0).round(int(n % 2) * 3) for n in rng.integers(0, 90, 60)]
    lines += [np.zeros((5, 2)), np.array([[0.0, 0], [5, 20], [10, 20], [0, 0]])]
    x, y = np.concatenate(lines).T
    keep = mapgrid.thinned(x, y, np.array([len(a) for a in lines]), 10)
    at = 0
    for line in lines:
        own = [tuple(p) for p in line]
        assert [p for p, k in zip(own, keep[at:]) if k] == plain_thinned(own, 10)
        at += len(line)


def test_trip_lines(spark, odd):
    trips = {(r.device_id, r.group_id): [(v.x, v.y) for v in r.geom or []] for r in gnss.build_trips(spark, odd).collect()}
    expected = {}
    for key, line in trips.items():
        line = [p for p in line if 0 < p[0] < 18 and 0 < p[1] < 84]
        if line:
            points = list(zip(*(c.tolist() for c in mapgrid.to_utm(*np.array(line).T))))
            expected[key] = (len(line), plain_thinned(points, 10))
    found = gnss.trip_map_lines(spark, odd)
    assert found.columns == ["device_id", "group_id", "n_vertices", "line"]
    rows = {(r.device_id, r.group_id): (r.n_vertices, [(p.x, p.y) for p in r.line]) for r in found.collect()}
    assert rows.keys() == expected.keys() and len(rows) > 10
    for key, (n, line) in expected.items():
        assert rows[key][0] == n and np.allclose(rows[key][1], line, rtol=0, atol=1e-6)
