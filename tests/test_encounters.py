"""Loggers matched to camera tracks and crossing paths, against a plain comparison of every pair."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.test_tracks import plain_passes
from trailkit.functions.mapgrid import to_utm
from trailkit.operators import encounters
from trailkit.plans import camera


def seconds(t):
    return (t - EPOCH).total_seconds()


EPOCH = datetime(2025, 3, 1)


def plain_tracks(spark, folder):
    """Times and positions of each pass, by camera, track and start."""
    rows = [r for r in camera._located(spark, folder, "peak_detections").collect() if r.easting is not None and r.northing is not None]
    found = {}
    for own in plain_passes(rows):
        first = {}
        for r in own:
            first.setdefault(r.frame_ts, r)
        found[own[0].camera_id, own[0].track_id, own[0].frame_ts] = np.array([(seconds(t), r.easting, r.northing) for t, r in sorted(first.items())]).T
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logger_matches(spark, folder, request):
    folder = request.getfixturevalue({"sf0.001": "sf0001", "odd": "odd"}[folder])
    devices = defaultdict(dict)
    for r in sorted(spark.read.parquet(f"{folder}/probe_fixes.parquet").collect(), key=lambda r: r.fix_id):
        if r.device_id is not None and r.datetime is not None and r.lon is not None and r.lat is not None and 0 < r.lon < 18 and 0 < r.lat < 84:
            devices[r.device_id].setdefault(r.datetime, (r.lon, r.lat))
    devices = {d: (np.array([seconds(t) for t in sorted(own)]), *to_utm(*np.array([own[t] for t in sorted(own)]).T)) for d, own in devices.items()}
    expected = {}
    for key, (t, x, y) in plain_tracks(spark, folder).items():
        for device, (at, px, py) in devices.items():
            a, b = np.searchsorted(at, t[0], "left"), np.searchsorted(at, t[-1], "right")
            if b - a >= 2:
                mean = np.hypot(np.interp(at[a:b], t, x) - px[a:b], np.interp(at[a:b], t, y) - py[a:b]).mean()
                if mean <= 5:
                    expected[key] = min(expected.get(key, (9.0,)), (mean, device, b - a))
    rows = camera.track_logger_matches(spark, folder)
    assert rows.columns == ["camera_id", "track_id", "pass_start", "device_id", "n_fixes", "mean_dist_m"]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows.collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: (device, n) for k, (_, device, n) in expected.items()}
    assert len(found) > 3 and all(abs(found[k][2] - v[0]) < 1e-6 for k, v in expected.items())


def plain_pet(p, q):
    """Least time between two tracks at a crossing of their paths, signed; inf if they have none within reach."""
    (t, x, y), (s, v, w) = p, q
    ux, uy, vx, vy = np.diff(x)[:, None], np.diff(y)[:, None], np.diff(v)[None], np.diff(w)[None]
    ox, oy = v[None, :-1] - x[:-1, None], w[None, :-1] - y[:-1, None]
    with np.errstate(all="ignore"):
        turn = ux * vy - uy * vx
        a, b = (ox * vy - oy * vx) / turn, (ox * uy - oy * ux) / turn
        hit = (turn != 0) & (a >= 0) & (a <= 1) & (b >= 0) & (b <= 1)
        lead = (s[None, :-1] + b * np.diff(s)[None]) - (t[:-1, None] + a * np.diff(t)[:, None])
    return min(lead[hit], key=abs, default=np.inf)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_conflicts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    tracks = sorted(plain_tracks(spark, folder).items())
    expected = {}
    for i, (k, p) in enumerate(tracks):
        for m, q in tracks[i + 1 :]:
            if k[0] != m[0] or p[0][0] > q[0][-1] + 5 or q[0][0] > p[0][-1] + 5:
                continue
            (ax, ay), (bx, by) = ((r[1][-1] - r[1][0], r[2][-1] - r[2][0]) for r in (p, q))
            if not (ax or ay) or not (bx or by) or np.degrees(np.arctan2(abs(ax * by - ay * bx), abs(ax * bx + ay * by))) < 30:
                continue
            lead = plain_pet(p, q)
            if abs(lead) <= 5:
                expected[(k[0], *k[1:], *m[1:]) if lead >= 0 else (k[0], *m[1:], *k[1:])] = abs(lead)
    rows = camera.track_conflicts(spark, folder)
    assert rows.columns == ["camera_id", "first_track_id", "first_start", "second_track_id", "second_start", "pet_s"]
    found = {tuple(r)[:5]: r.pet_s for r in rows.collect()}
    assert found.keys() == expected.keys() and len(found) > 3
    assert all(abs(found[k] - v) < 1e-5 for k, v in expected.items())


def test_time_between_two_pieces(spark):
    """Invented pieces: (t0, t1, x0, y0, x1, y1) in seconds and metres, and the expected lead."""
    cases = [
        ((0, 2, 0, 0, 2, 0), (3, 5, 1, -1, 1, 1), 3.0),  # crossing
        ((0, 2, 0, 0, 2, 0), (3, 5, 2, 0, 2, 2), 1.0),  # meeting at an end
        ((0, 9, 1, 0, 1, 0), (3, 5, 0, 0, 2, 0), 0.0),  # one stands while the other passes
        ((6, 9, 1, 0, 1, 0), (3, 5, 0, 0, 2, 0), -2.0),
        ((0, 1, 1, 1, 1, 1), (4, 5, 1, 1, 1, 1), 3.0),  # both stand
        ((0, 4, 0, 0, 4, 0), (0, 4, 4, 0, 0, 0), 0.0),  # head on
        ((0, 4, 0, 0, 4, 0), (1, 5, 0, 0, 4, 0), 1.0),  # one behind the other
        ((0, 4, 0, 0, 4, 0), (0, 4, 0, 1, 4, 1), None), ((0, 4, 0, 0, 4, 0), (0, 4, 5, 0, 9, 0), None), ((0, 1, 0, 0, 1, 0), (0, 1, 5, -1, 5, 1), None),
    ]
    piece = "struct<t0: long, t1: long, x0: double, y0: double, x1: double, y1: double>"
    rows = [tuple((p[0] * encounters.SECOND, p[1] * encounters.SECOND, *map(float, p[2:])) for p in case[:2]) for case in cases]
    found = [r[0] for r in spark.createDataFrame(rows, f"a {piece}, b {piece}").coalesce(1).select(encounters.lead("a", "b")).collect()]
    assert found == [case[2] for case in cases]
