"""Trip segmentation on hand-worked cases: strict gap, two orders, ties, NULL times."""

from pyspark.sql import functions as F

from trailkit.operators.segmentation import flag_trip_starts, segment_trips, trip_keys
from trailkit.operators.trips import build_trips, trip_summary
from tests.util import fixes

# (device, indx, seconds after 2020-01-01, expected group) — invented fixes.
CASES = [
    ("A", 1, 0, 1), ("A", 2, 300, 1), ("A", 3, 600.000001, 2), ("A", 4, 610, 2),
    ("B", 5, 1000, 1), ("B", 6, 0, 0), ("B", 7, 10, 0), ("B", 8, 1010, 2),
    ("C", 9, 0, 1), ("C", 10, 400, 2), ("C", 11, 400, 2), ("C", 12, 410, 2),
    ("D", 13, 0, 1), ("D", 14, 400, 3), ("D", 15, 0, 1), ("D", 16, 400, 3),
    ("E", 17, 0, 1), ("E", 18, None, 3), ("E", 19, 10, 2),
    (None, 20, 0, None), ("F", 21, 1000, 2), ("F", 22, 0, 0), ("F", None, 500, None),
]


def _input(spark):
    return fixes(spark, [(d, i, s, 10.0, 57.0) for d, i, s, _ in CASES])


def test_groups_match_hand_worked_cases(spark):
    got = {r.indx: r.group_id for r in segment_trips(_input(spark)).collect()}
    want = {i: g for d, i, s, g in CASES if d is not None and i is not None}
    assert got == want


def test_ids_equal_within_trip_and_differ_across(spark):
    seg = segment_trips(_input(spark))
    per_key = seg.groupBy("device_id", "group_id").agg(F.count_distinct("ident").alias("n"))
    assert per_key.where("n != 1").count() == 0
    assert seg.select("ident").distinct().count() == seg.select("device_id", "group_id").distinct().count()
    keys = trip_keys(seg)
    assert keys.join(seg, (keys.device_id == seg.device_id) & (keys.group_id == seg.group_id)
                     & (keys.trip_id != seg.ident)).count() == 0


def test_salted_runs_never_share_ids(spark):
    a = segment_trips(_input(spark), salt="run-1").select("ident")
    b = segment_trips(_input(spark), salt="run-2").select("ident")
    assert a.intersect(b).count() == 0


def test_chained_trips(spark):
    trips = build_trips(segment_trips(_input(spark)))
    got = sorted((r.device_id, r.group_id, r.min_point_id, r.max_point_id) for r in trips.collect())
    assert got == [("A", 1, 1, 2), ("A", 2, 3, 4), ("B", 0, 6, 7), ("C", 2, 10, 12)]
    summary = trip_summary(segment_trips(_input(spark)))
    assert [r.device_id for r in summary.collect()] == ["A", "A", "B", "C"]
    assert [r.n_points for r in summary.collect()] == [2, 2, 2, 2]


def test_distance_rule(spark):
    # 10.00494 deg east at 57 N is 300.21 m (splits); 10.00493 is 299.61 m (does not).
    df = fixes(spark, [("X", 1, 0, 10.0, 57.0), ("X", 2, 10, 10.00493, 57.0), ("X", 3, 20, 10.00493 + 0.00494, 57.0)])
    got = [r.group_id for r in segment_trips(df, max_jump_m=300).orderBy("indx").collect()]
    assert got == [1, 1, 2]
    flags = [r.flag for r in flag_trip_starts(df, max_jump_m=300).orderBy("indx").collect()]
    assert flags == [1, 0, 1]


def test_result_ignores_partitioning_and_time_zone(spark):
    df = _input(spark)
    base = sorted(tuple(r) for r in segment_trips(df).select("indx", "group_id").collect())
    old_p = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, tz in (("1", "UTC"), ("3", "Europe/Copenhagen"), ("16", "America/New_York")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = sorted(tuple(r) for r in segment_trips(df.repartition(5)).select("indx", "group_id").collect())
            assert got == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_p)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_labels_stored_apart_join_back(spark):
    from trailkit.operators.segmentation import attach_groups, attach_trip_ids

    pts = _input(spark)
    seg = segment_trips(pts)
    labels = seg.select("device_id", "indx", "datetime", "group_id")
    keys = trip_keys(seg)
    back = attach_trip_ids(attach_groups(pts, labels), keys)
    cols = ["device_id", "indx", "group_id", "ident"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in seg.select(*cols).collect())


def test_point_tables_under_other_column_names(spark):
    from trailkit.sources.fixes import for_devices, read_points

    # Invented table using other names for the standard point columns.
    raw = _input(spark).withColumnsRenamed({"indx": "point_no", "device_id": "unit", "datetime": "ts"})
    pts = read_points(raw, {"indx": "point_no", "device_id": "unit", "datetime": "ts"})
    got = {r.indx: r.group_id for r in segment_trips(for_devices(pts, ["A", "B"])).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1, 6: 0, 7: 0, 8: 2}
