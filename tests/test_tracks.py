"""Passes, speeds and zone visits against a plain reading of the same rows."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trailkit.functions.homography import fit_homography
from trailkit.functions.polygon import in_ring, ring_edges
from trailkit.operators import tracks
from trailkit.plans import camera


def plain_inside(x, y, ring):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            odd = not odd
    return odd


def plain_passes(rows):
    """Lists of detections: one for each pass of a track, new after over 300 s of silence."""
    tracks_ = defaultdict(list)
    for r in rows:
        if r.track_id is not None:
            tracks_[r.camera_id, r.track_id].append(r)
    for own in tracks_.values():
        own.sort(key=lambda r: (r.frame_ts, r.detection_id))
        start = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or (own[i].frame_ts - own[i - 1].frame_ts).total_seconds() > 300:
                yield own[start:i]
                start = i


def test_points_in_rings(spark):
    square = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    bow = [(0, 0), (4, 4), (4, 0), (0, 4)]  # crosses itself
    star = [(2, 5), (3.2, 0), (0, 3), (4, 3), (0.8, 0)]  # its middle is even
    line, dot = [(1, 1), (3, 1)], [(2, 2)]
    rings = [square, bow, star, line, dot]
    points = [(i / 2, j / 2) for i in range(-1, 11) for j in range(-1, 11)]
    table = spark.createDataFrame([(i, [dict(x=float(x), y=float(y)) for x, y in r]) for i, r in enumerate(rings)],
                                  "id int, ring array<struct<x:double,y:double>>")
    spots = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    rows = table.crossJoin(spots).select("id", "x", "y", in_ring(F.col("x"), F.col("y"), ring_edges(F.col("ring"))).alias("inside")).collect()
    assert all(r.inside == plain_inside(r.x, r.y, rings[r.id]) for r in rows)
    odd = spark.sql("select array(named_struct('x', 1D, 'y', cast(null as double))) as ring union all select null union all select array()")
    assert odd.where(ring_edges(F.col("ring")).isNotNull()).count() == 0


@pytest.mark.parametrize("folder, split", [("sf0.01", None), ("odd", "5")])
def test_zone_visits_and_turns(spark, folder, split):
    """Also with tracks split among tasks."""
    odd = os.path.join(data_dir(), folder)
    located = camera._located(spark, odd).checkpoint()
    extents = {r.camera_id: r for r in camera.read_extents(camera._cameras(spark, odd))[0].collect()}
    zones = defaultdict(list)
    for s in camera._shapes(spark, odd).collect():
        if not s.ring or any(v is None or v.x is None or v.y is None for v in s.ring):
            continue
        ring = [(v.x, v.y) for v in s.ring]
        if s.space == "ortho":
            e = extents.get(s.camera_id)
            if e is None:
                continue
            ring = [(e.xmin + (x + 0.5) * ((e.xmax - e.xmin) / e.ortho_width), e.ymax - (y + 0.5) * ((e.ymax - e.ymin) / e.ortho_height)) for x, y in ring]
        zones[s.camera_id].append((s.shape_id, s.space, ring))
    expected, turns = set(), Counter()
    for own in plain_passes(located.collect()):
        classes = Counter(r.object_class for r in own)
        kind = min(classes, key=lambda c: (-classes[c], c))
        visits = []
        for shape, space, ring in zones[own[0].camera_id]:
            spots = [(r.frame_ts, *((r.px, r.py) if space == "frame" else (r.easting, r.northing))) for r in own]
            times = [t for t, x, y in spots if x is not None and y is not None and plain_inside(x, y, ring)]
            if times:
                visits.append((shape, times[0], times[-1]))
                expected.add((shape, own[0].camera_id, own[0].track_id, own[0].frame_ts, kind, times[0], times[-1], len(times)))
        if visits:
            first, last = min(visits, key=lambda v: (v[1], v[0])), min(visits, key=lambda v: (-v[2].timestamp(), v[0]))
            hour = own[0].frame_ts.replace(minute=0, second=0, microsecond=0)
            turns[own[0].camera_id, hour, first[0], last[0], kind] += 1
    if split:
        spark.conf.set("trailkit.sequence.rowsPerGroup", split)
    try:
        visits = camera.zone_visits(spark, odd).checkpoint()
    finally:
        spark.conf.unset("trailkit.sequence.rowsPerGroup")
    assert len(expected) > 10
    found = [tuple(r) for r in visits.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {tuple(r)[:5]: r.n_passes for r in tracks.turning_counts(visits).collect()} == turns


def test_speed_profile(spark, odd):
    located = [r for r in camera._located(spark, odd).collect() if r.easting is not None]
    speeds = defaultdict(list)
    for own in plain_passes(located):
        a, b = own[0], own[-1]
        seconds = (b.frame_ts - a.frame_ts).total_seconds()
        if seconds:
            speeds[a.camera_id, a.frame_ts.replace(minute=0, second=0, microsecond=0)].append(
                np.hypot(b.easting - a.easting, b.northing - a.northing) / seconds * 3.6)
    rows = camera.camera_speed_profile(spark, odd).collect()
    assert {(r.camera_id, r.hour) for r in rows} == set(speeds) and len(rows) == len(speeds) > 5
    for r in rows:
        own = speeds[r.camera_id, r.hour]
        assert r.n_passes == len(own)
        assert np.allclose([r.median_kmh, r.p85_kmh], np.quantile(own, [0.5, 0.85]), rtol=1e-9)


def test_left_out_points(spark, odd):
    pairs = defaultdict(list)
    for r in camera._pairs(spark, odd).collect():
        pairs[r.camera_id].append(r)
    expected = {}
    for name, own in pairs.items():
        world, pix = np.array([(r.easting, r.northing) for r in own]), np.array([(r.px, r.py) for r in own])
        if len(own) < 5 or fit_homography(world, pix)["status"] != "ok":
            continue
        for i, r in enumerate(own):
            fit = fit_homography(np.delete(world, i, 0), np.delete(pix, i, 0))
            spot = np.reshape(fit["h"], (3, 3)) @ [*world[i], 1] if fit["status"] == "ok" else None
            expected[name, r.point_id] = None if spot is None else spot[:2] / spot[2]
    rows = camera.control_point_crossval(spark, odd).collect()
    assert {(r.camera_id, r.point_id) for r in rows} == set(expected) and len(rows) == len(expected) > 10
    marks = {(r.camera_id, r.point_id): (r.px, r.py) for own in pairs.values() for r in own}
    for r in rows:
        want = expected[r.camera_id, r.point_id]
        if want is None:
            assert r.pred_px is None and r.pred_py is None and r.err_px is None
        else:
            assert np.allclose([r.pred_px, r.pred_py], want, atol=1e-3)
            assert np.isclose(r.err_px, np.hypot(*(want - marks[r.camera_id, r.point_id])), atol=1e-3)
