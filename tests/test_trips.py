"""Trip lines: vertices, lengths, validity, key checks, bounding boxes."""

import numpy as np
from pyspark.sql import functions as F

from trailkit.functions.geodesic import vincenty_m
from trailkit.operators.segmentation import segment_trips
from trailkit.operators.trips import (
    build_trips, dedupe_fixes, device_lines, invalid_trips, key_violations, trip_endpoints,
    trip_lengths_with_z, trip_vertices, travel_in_area, trips_in_bbox, longest_trips,
)
from trailkit.plans import gnss
from tests.util import fixes


def _trips(spark, rows):
    return build_trips(segment_trips(fixes(spark, rows)))


def test_line_edge_cases(spark):
    rows = [
        ("one", 1, 0, 10.0, 57.0),                                   # one fix: no trip
        ("same_time", 2, 0, 10.0, 57.0), ("same_time", 3, 0, 10.1, 57.0),  # two at one time: no trip
        ("parked", 4, 0, 10.0, 57.0), ("parked", 5, 10, 10.0, 57.0),       # length 0, invalid
        ("half", 6, 0, 10.0, 57.0), ("half", 7, 10, None, None),           # one vertex, invalid
        ("none", 8, 0, None, None), ("none", 9, 10, None, None),           # no vertices: NULL line
        ("cross", 10, 0, 10.0, 57.0), ("cross", 11, 10, 10.001, 57.001),
        ("cross", 12, 20, 10.0, 57.001), ("cross", 13, 30, 10.001, 57.0),  # self-crossing, valid
        ("step", 1, 0, 10.0, 57.0), ("step", 101, 10, 10.001, 57.0),
    ]
    t = {r.device_id: r for r in _trips(spark, rows).collect()}
    assert set(t) == {"parked", "half", "none", "cross", "step"}
    assert t["parked"].length == 0 and len(t["parked"].geom) == 2
    assert t["half"].length == 0 and len(t["half"].geom) == 1
    assert t["none"].length is None and t["none"].geom is None
    assert abs(t["step"].length - 60.772) < 1e-3
    bad = {r.device_id for r in invalid_trips(_trips(spark, rows)).collect()}
    assert bad == {"parked", "half"}
    z = {r.device_id: r for r in trip_lengths_with_z(_trips(spark, rows)).collect()}
    assert abs(z["step"].length_z - 117.018) < 1e-3 and z["none"].length_z is None
    assert all(r.length_z >= r.length for r in z.values() if r.length is not None)


def test_vertices_in_time_order_with_epoch_m(spark):
    rows = [("d", 3, 20, 10.2, 57.0), ("d", 1, 0, 10.0, 57.0), ("d", 2, 10, 10.1, 57.0)]
    v = trip_vertices(_trips(spark, rows)).orderBy("seq").collect()
    assert [r.seq for r in v] == [1, 2, 3]
    assert [r.z for r in v] == [1.0, 2.0, 3.0]
    assert v[0].m == 1577836800.0 and v[2].m == 1577836820.0


def test_dedupe_keeps_lowest_index(spark):
    rows = [("d", 5, 0, 10.0, 57.0), ("d", 3, 0, 11.0, 57.0), ("d", None, 0, 12.0, 57.0), ("d", None, None, 1.0, 1.0)]
    got = sorted((r.indx, r.lon) for r in dedupe_fixes(fixes(spark, rows)).collect() if r.datetime is not None)
    assert got == [(3, 11.0)]


def test_device_lines_and_key_violations(spark):
    long_id = "x" * 256  # invented over-long id
    rows = [("a", 1, 0, 10.0, 57.0), ("a", 2, 5000, 10.1, 57.0), (long_id, 3, 0, 1.0, 1.0), (long_id, 4, 9, 1.0, 1.0),
            (None, 5, 0, 1.0, 1.0), (None, 6, 1, 1.0, 1.0)]
    lines = {r.device_id: r for r in device_lines(fixes(spark, rows)).collect()}
    assert set(lines) == {"a", long_id}
    assert lines["a"].group_id == 0 and lines["a"].trip_id == "12345678-123d-4321-a123-123456789abc"
    assert len(lines["a"].geom) == 2
    from trailkit.operators.trips import device_line_rows
    v = {(r.device_id, r.problem, r.n_rows) for r in
         key_violations(device_line_rows(fixes(spark, rows), keep_null_device=True)).collect()}
    assert v == {(None, "null_key", 1), (long_id, "too_long", 1)}
    dup = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "device_id string, group_id bigint")
    assert [(r.device_id, r.problem, r.n_rows) for r in key_violations(dup).collect()] == [("a", "duplicate_key", 2)]


def test_bbox_search_touching_counts(spark):
    rows = [("in", 1, 0, 10.5, 56.3), ("in", 2, 10, 10.6, 56.4),     # touches the corner
            ("out", 3, 0, 10.51, 56.0), ("out", 4, 10, 10.6, 56.1),
            ("span", 5, 0, 9.0, 55.0), ("span", 6, 10, 11.0, 57.0)]   # box contains the rectangle
    got = {r.device_id for r in trips_in_bbox(_trips(spark, rows), 10.0, 56.0, 10.5, 56.3).collect()}
    assert got == {"in", "span"}


def test_endpoints_and_ranking(spark):
    rows = [("a", 1, 0, 10.0, 57.0), ("a", 2, 10, 10.001, 57.0), ("a", 3, 20, 10.0, 57.0),
            ("b", 4, 0, 10.0, 57.0), ("b", 5, 10, 10.01, 57.0)]
    ends = {r.device_id: r for r in trip_endpoints(_trips(spark, rows)).collect()}
    assert ends["a"].direct_m == 0 and ends["a"].end_lon == 10.0
    top = longest_trips(_trips(spark, rows)).collect()
    assert [(r.rank, r.device_id) for r in top] == [(1, "b"), (2, "a")]


def test_line_column_records_its_reference_system(spark):
    trips = _trips(spark, [("d", 1, 0, 10.0, 57.0), ("d", 2, 10, 10.1, 57.0)])
    assert trips.schema["geom"].metadata == {"srid": 4326}


def test_travel_in_area(spark, odd):
    """Against cutting every segment into short pieces, and against whole lengths."""
    stored = gnss._trips_by_place(spark, odd).checkpoint()
    world = {(r.device_id, r.group_id): r for r in travel_in_area(stored, (-180, -90, 180, 90)).collect()}
    whole = [r for r in stored.collect() if r.geom and r.geom[0].m < r.geom[-1].m]
    assert len(world) == len(whole) > 20
    for r in whole:
        found = world[r.device_id, r.group_id]
        assert np.isclose(found.length_m, r.length) and np.isclose(found.duration_s, r.geom[-1].m - r.geom[0].m)
    xs, ys = [v.x for r in whole for v in r.geom], [v.y for r in whole for v in r.geom]
    box = (np.quantile(xs, 0.3), np.quantile(ys, 0.3), np.quantile(xs, 0.7), np.quantile(ys, 0.7))
    rows = {(r.device_id, r.group_id): r for r in travel_in_area(stored, box).collect()}
    cut = np.linspace(0, 1, 2001)[:-1] + 1 / 4000  # the middles of 2000 pieces
    for r in whole:
        x, y, m = (np.array([v[i] for v in r.geom]) for i in (0, 1, 3))
        px, py = (c[:-1, None] + np.diff(c)[:, None] * cut for c in (x, y))
        share = ((px >= box[0]) & (px <= box[2]) & (py >= box[1]) & (py <= box[3])).mean(axis=1)
        found = rows.get((r.device_id, r.group_id))
        seconds, metres = (share * np.diff(m)).sum(), (share * vincenty_m(x[:-1], y[:-1], x[1:], y[1:])).sum()
        assert np.isclose(found.duration_s if found else 0, seconds, atol=np.diff(m).max() / 900, rtol=1e-3)
        assert np.isclose(found.length_m if found else 0, metres, atol=max(1, r.length / 900), rtol=1e-3)


def test_box_search_reads_stored_boxes(spark, sf0001):
    found = gnss.trips_in_bbox(spark, sf0001)
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(min_x)" in plan and "gnss_fixes" not in plan and "Exchange" not in plan
