"""Glitches, stops and cell speeds against a plain reading of the same fixes."""

import math
from collections import defaultdict

import numpy as np
import pytest

from trailkit.functions.geodesic import vincenty_m
from trailkit.operators import positions
from trailkit.operators.sequence import ROWS_PER_GROUP_CONF
from trailkit.plans import gnss


def fixes_by_device(spark, folder):
    devices = defaultdict(list)
    for r in positions.timed_fixes(gnss.read_fixes(spark, folder)).orderBy("device_id", "datetime").collect():
        devices[r.device_id].append(r)
    return devices


def metres(a, b):
    return float(vincenty_m([a.lon], [a.lat], [b.lon], [b.lat])[0])


def on_globe(r):
    return r.lon is not None and r.lat is not None and -180 <= r.lon <= 180 and -90 <= r.lat <= 90


def plain_trusted(devices):
    trusted = {}
    for device, own in devices.items():
        rest = [r for r in own if on_globe(r) and (r.lon, r.lat) != (0, 0)]

        def jumps(a, b):
            d = metres(a, b)
            return d > 300 and d * 3.6 > 250 * (b.datetime - a.datetime).total_seconds()

        trusted[device] = [r for i, r in enumerate(rest)
                           if not (0 < i < len(rest) - 1 and jumps(rest[i - 1], r) and jumps(r, rest[i + 1]))]
    return trusted


def plain_stops(devices):
    for device, own in devices.items():
        rows = [r for r in own if on_globe(r)]
        i = 0
        while i < len(rows):
            j = i + 1
            while j < len(rows) and metres(rows[i], rows[j]) <= 50:
                j += 1
            seconds = (rows[j - 1].datetime - rows[i].datetime).total_seconds()
            if seconds > 300:
                yield device, rows[i].datetime, rows[j - 1].datetime, seconds, rows[i].lon, rows[i].lat, j - i
                i = j
            else:
                i += 1


@pytest.fixture(params=["1000000", "400"])
def group_rows(spark, request):
    """Devices whole, and busy ones split into parts."""
    spark.conf.set(ROWS_PER_GROUP_CONF, request.param)
    yield request.param
    spark.conf.unset(ROWS_PER_GROUP_CONF)


def test_against_plain_scans(spark, odd, group_rows):
    devices = fixes_by_device(spark, odd)
    trusted = plain_trusted(devices)
    found = gnss.drop_position_glitches(spark, odd)
    assert found.columns == gnss.read_fixes(spark, odd).columns
    keys = [(r.device_id, r.datetime) for r in found.collect()]
    assert sorted(keys) == sorted((d, r.datetime) for d, own in trusted.items() for r in own)
    stops = list(plain_stops(devices))
    assert len(stops) > 5
    assert sorted(map(tuple, gnss.trip_stop_points(spark, odd).collect())) == sorted(stops)

    cells = defaultdict(list)
    for device, own in trusted.items():
        for a, b in zip(own, own[1:]):
            seconds = (b.datetime - a.datetime).total_seconds()
            if seconds <= 300 and not any(s[0] == device and s[1] <= a.datetime and b.datetime <= s[2] for s in stops):
                cells[math.floor(a.lon / 0.01), math.floor(a.lat / 0.01), a.datetime.hour].append((device, metres(a, b), seconds))
    rows = gnss.cell_speed_map(spark, odd).collect()
    assert {tuple(r)[:3]: (r.n_steps, r.n_devices) for r in rows} == {k: (len(v), len({d for d, _, _ in v})) for k, v in cells.items()}
    for r in rows:
        own = cells[tuple(r)[:3]]
        assert math.isclose(r.mean_speed_kmh, sum(m for _, m, _ in own) / sum(s for _, _, s in own) * 3.6, rel_tol=1e-9)


def test_stops_in_parts_equal_stops_at_once():
    """Invented walks with long and short rests, cut anywhere."""
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 150))
        t = np.cumsum(rng.integers(1, 120, n)) * 1_000_000
        moves = rng.choice([0.0, 1e-5, 3e-4, 2e-3], n, p=[0.6, 0.2, 0.15, 0.05]) * rng.choice([-1, 1], n)
        lon, lat = 10 + np.cumsum(moves), np.full(n, 56.0)
        want, _ = positions.scan_stops(t, lon, lat, [], True, 50, 300_000_000)
        cuts = [0, *sorted(rng.integers(0, n + 1, 4).tolist()), n]
        got, left = [], []
        for a, b in zip(cuts, cuts[1:]):
            stops, left = positions.scan_stops(t[a:b], lon[a:b], lat[a:b], left, False, 50, 300_000_000)
            got += stops
        if len(left) == 5:
            got.append((int(left[0]), int(left[3]), left[1], left[2], int(left[4])))
        assert got == want


def test_search_for_stops_compares_few_fixes(monkeypatch):
    """An invented device that reports every second and rests for long: the work must not grow with its rate."""
    n, compared = 5000, []
    lon = 10 + np.where(np.arange(n) % 2500 < 1500, 0.0, np.arange(n) * 2e-4)
    near = positions.within
    monkeypatch.setattr(positions, "within", lambda *a: compared.append(np.broadcast(*a[:4]).size) or near(*a))
    stops, _ = positions.scan_stops(np.arange(n) * 1_000_000, lon, np.full(n, 56.0), [], True, 50, 300_000_000)
    assert [stop[4] for stop in stops] == [1500, 1500]
    assert sum(compared) < 10 * n


def test_nearness_equals_the_exact_distance():
    rng = np.random.default_rng(1)
    lon, lat = rng.uniform(-180, 180, 5000), rng.uniform(-90, 90, 5000)
    lon2, lat2 = lon + rng.normal(0, 6e-4, 5000), np.clip(lat + rng.normal(0, 4e-4, 5000), -90, 90)
    exact = vincenty_m(lon, lat, lon2, lat2) <= 50
    assert 500 < exact.sum() < 4500
    assert (positions.within(lon, lat, lon2, lat2, 50) == exact).all()
