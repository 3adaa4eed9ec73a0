"""Input that arrives late or is malformed; all rows are made up for the tests."""

import tempfile

from pyspark.sql import functions as F

from tests.util import at, fixes
from trailkit import schemas
from trailkit.operators import camera, segmentation
from trailkit.plans import gnss
from trailkit.sources import calib
from trailkit.streaming import jobs


def test_fixes_that_arrive_hours_late_are_stored_once(spark):
    base = tempfile.mkdtemp(prefix="late-")
    hours = [(10, 11), (5, 12), (5, 10, 40), (11, 12)]
    for run, batch in enumerate(hours):
        rows = fixes(spark, [("d", h, 0, 1.0, 2.0) for h in batch] * 2)
        rows = rows.withColumn("recv_time", (F.lit(at(0)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("indx").cast("int"))))
        rows.select(*schemas.FIX_COLUMNS).repartition(3).write.mode("append").parquet(f"{base}/in")
        for start, out in ((jobs.ingest_fixes, "ingested"), (jobs.dedupe_fixes, "distinct")):
            start(jobs.fixes_stream(spark, f"{base}/in", 2), f"{base}/{out}", f"{base}/ckpt-{out}").awaitTermination()
    assert sorted(r.indx for r in jobs.read_stored_fixes(spark, f"{base}/ingested/fixes").collect()) == [5, 10, 11, 12, 40]
    assert sorted(r.indx for r in spark.read.parquet(f"{base}/distinct").collect()) == [5, 10, 11, 12, 40]


def test_extents_must_be_one_object_of_finite_numbers(spark):
    good = '{"xmin": 0, "ymin": 1, "xmax": 2, "ymax": 3}'
    texts = [good, f" {good}\r\n", good + '{"a":1}', good + " junk }", f"{good},{good}", good.replace("2", '"NaN"'),
             good.replace("2", '"Infinity"'), good[:-1], good.replace("2", "null"), None, "", "{}"]
    cameras = spark.createDataFrame([(i, 10, 10, t) for i, t in enumerate(texts)], "camera_id long, ortho_width int, ortho_height int, extent_json string")
    extents, rejected = calib.read_extents(cameras)
    assert sorted(r.camera_id for r in extents.collect()) == [0, 1]
    assert rejected.count() == len(texts) - 2


def test_a_known_coordinate_survives_an_unknown_one(spark):
    extents = spark.createDataFrame([(1, 0.0, 0.0, 100.0, 50.0, 100, 50)], "camera_id long, xmin double, ymin double, xmax double, ymax double, ortho_width int, ortho_height int")
    ring = [(0.0, None), None, (None, 0.0), (0.0, 0.0)]
    shapes = spark.createDataFrame([(7, 1, "ortho", ring)], "shape_id long, camera_id long, space string, ring array<struct<x: double, y: double>>")
    found = camera.ortho_to_world(shapes, extents).first().ring
    assert [v and tuple(v) for v in found] == [(0.5, None), None, (None, 49.5), (0.5, 49.5)]


def test_stored_labels_do_not_multiply_repeated_fixes(spark, odd):
    found = gnss.attach_trip_labels(spark, odd).drop("ident")
    expected = gnss.segment_trips(spark, odd).drop("ident").where("device_id is not null and indx is not null")
    assert found.count() == expected.count()
    assert found.exceptAll(expected.select(*found.columns)).isEmpty()


def test_runs_into_one_table_append(spark, sf0001):
    table = "labels_of_two_runs"
    once = gnss.segment_trips(spark, sf0001, table).count()
    both = gnss.segment_trips(spark, sf0001, table)
    assert both.count() == 2 * once
    assert both.select("ident").distinct().count() == 2 * segmentation.trip_keys(both).count()
    spark.sql(f"DROP TABLE {table}")
