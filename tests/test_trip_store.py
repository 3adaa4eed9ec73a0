"""Merging batches equals building all trips at once, and one late fix writes little."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.util import fixes
from trailkit.operators.segmentation import segment_trips
from trailkit.operators.trips import build_trips
from trailkit.plans import gnss, trip_store
from trailkit.sources.tables import job_dir


def rows(df):
    return sorted((tuple(r) for r in df.drop("trip_id").collect()), key=repr)


@pytest.mark.parametrize("by", ["recv_time", "indx"])
def test_batches_equal_one_run(spark, odd, by, monkeypatch):
    """Batches by arrival, and at random, so that indices and times arrive in any order."""
    monkeypatch.setattr(trip_store, "ROWS_PER_FOLDER", 1_000_000 if by == "indx" else 150)
    table = gnss.read_fixes(spark, odd)
    part = F.ntile(3).over(trip_store.Window.orderBy("recv_time")) if by == "recv_time" else F.pmod(F.xxhash64(*table.columns), F.lit(3)) + 1
    parts = table.withColumn("part", part).checkpoint()
    root = job_dir(spark, "t_store")
    for n in (1, 2, 3, 2):  # the last one is a rerun
        trip_store.merge_fixes(spark, root, parts.where(F.col("part") == n).drop("part"), str(n))
    found = trip_store.read_trips(spark, root)
    assert rows(found) == rows(build_trips(segment_trips(table)))
    assert found.select("trip_id").distinct().count() == found.count()


def test_late_fix_writes_its_day_only(spark):
    """A year of invented fixes, two trips a day; one more fix splits a trip half a year back."""
    history = [("A", 10 * (100 * d + i), 86400 * d + 200 * i + 5000 * (i > 9), 10 + i / 1000, 57.0) for d in range(360) for i in range(20)]
    late = [("A", 10**9, 86400 * 180 + 1000.5, 10.5, 57.0)]
    root = job_dir(spark, "t_late")
    trip_store.merge_fixes(spark, root, fixes(spark, history), "history")
    assert trip_store.read_trips(spark, root).count() == 720
    trip_store.merge_fixes(spark, root, fixes(spark, late), "late")
    for name, most in (("fixes", 21), ("parts", 3), ("days", 1)):
        assert spark.read.parquet(f"{root}/{name}/batch=late").count() <= most
    assert rows(trip_store.read_trips(spark, root)) == rows(build_trips(segment_trips(fixes(spark, history + late))))
    # a batch that stopped before it was listed is not seen
    stopped = spark.read.parquet(f"{root}/fixes/batch=late").withColumn("lon", F.lit(0.0))
    stopped.write.partitionBy("bucket", "day").parquet(f"{root}/fixes/batch=stopped")
    assert trip_store._current(spark, root, "fixes").where("lon = 0").count() == 0
    assert dt.date(2020, 6, 29) in {r.day for r in spark.read.parquet(f"{root}/days/batch=late").collect()}
