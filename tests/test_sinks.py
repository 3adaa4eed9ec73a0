"""Sinks: append, checked replace, resumable backfill, day folders, box clustering."""

import pytest
from pyspark.sql import functions as F

from trailkit.operators.segmentation import segment_trips
from trailkit.operators.trips import bbox_overlaps
from trailkit.plans import gnss
from trailkit.sources import sinks
from trailkit.sources.tables import job_database, job_dir
from tests.util import fixes

ROWS = [("A", 1, 0, 10.0, 57.0), ("A", 2, 10, 10.001, 57.0), ("A", 3, 1000, 10.0, 57.0),
        ("B", 4, 0, 10.0, 57.0), ("B", None, 5, 10.0, 57.0), (None, 6, 0, 1.0, 1.0)]


def test_append_creates_then_appends(spark):
    db = job_database(spark, "t_append")
    df = fixes(spark, ROWS)
    sinks.append_table(df, f"{db}.t")
    assert sinks.append_table(df, f"{db}.t").count() == 2 * len(ROWS)


def test_replace_checked_refuses_bad_keys(spark):
    db = job_database(spark, "t_replace")
    good = spark.createDataFrame([("a", 1), ("b", 1)], "device_id string, group_id bigint")
    sinks.replace_checked(good, f"{db}.trips", ["device_id", "group_id"])
    bad = spark.createDataFrame([("a", 1), ("a", 1)], "device_id string, group_id bigint")
    with pytest.raises(sinks.KeyCheckError):
        sinks.replace_checked(bad, f"{db}.trips", ["device_id", "group_id"])
    assert sorted(tuple(r) for r in spark.table(f"{db}.trips").collect()) == [("a", 1), ("b", 1)]


def test_replace_keeps_a_complete_table_when_stopped(spark):
    """A second replace, and one after a run that stopped between its two renames."""
    db = job_database(spark, "t_swap")
    rows = [spark.createDataFrame([(n, 1)], "device_id string, group_id bigint") for n in "abc"]
    for df in rows[:2]:
        sinks.replace_checked(df, f"{db}.trips", ["device_id", "group_id"])
    assert spark.table(f"{db}.trips").first().device_id == "b"
    spark.sql(f"ALTER TABLE {db}.trips RENAME TO {db}.trips{sinks.REPLACED_MARK}{2**62}")
    with pytest.raises(sinks.KeyCheckError):
        sinks.replace_checked(rows[2].unionAll(rows[2]), f"{db}.trips", ["device_id", "group_id"])
    assert spark.table(f"{db}.trips").first().device_id == "b"
    assert sinks.replace_checked(rows[2], f"{db}.trips", ["device_id", "group_id"]).first().device_id == "c"


def test_deliveries_are_labelled_alone(spark, odd):
    """Each delivery's rows equal a run over it alone; ids differ between deliveries."""
    table = f"{job_database(spark, 't_deliveries')}.segmented"
    rows = gnss.read_fixes(spark, odd).where("device_id is not null and indx is not null")
    parts = [rows.where("hour(recv_time) < 12"), rows.where("hour(recv_time) >= 12")]
    stored = gnss.append_fix_batches(spark, parts, table)
    alone = parts[0].transform(segment_trips).unionAll(parts[1].transform(segment_trips))
    assert stored.columns == [*rows.columns, "group_id", "ident"]
    assert stored.drop("ident").exceptAll(alone.drop("ident")).count() == 0 and stored.count() == rows.count()
    keys = stored.select(F.hour("recv_time") < 12, "device_id", "group_id", "ident").distinct()
    assert keys.count() == keys.select("ident").distinct().count()


def test_backfill_resumes_from_any_stop(spark):
    db = job_database(spark, "t_backfill")
    name = f"{db}.fixes"
    fixes(spark, ROWS).write.format("parquet").saveAsTable(name)
    done = sorted(tuple(r) for r in sinks.backfill_trip_columns(spark, name).select("indx", "group_id").collect())
    assert done == [(1, 1), (2, 1), (3, 2), (4, 1)]
    # Stopped after the old table was renamed aside, before the new one was renamed in.
    name2 = f"{db}.fixes2"
    fixes(spark, ROWS).write.format("parquet").saveAsTable(name2 + sinks.OLD_SUFFIX)
    resumed = sinks.backfill_trip_columns(spark, name2)
    assert sorted(tuple(r) for r in resumed.select("indx", "group_id").collect()) == done
    assert not spark.catalog.tableExists(name2 + sinks.OLD_SUFFIX)
    # A finished table is left as it is.
    assert sinks.backfill_trip_columns(spark, name2).count() == 4


def test_backfill_keeps_source_when_counts_differ(spark, monkeypatch):
    db = job_database(spark, "t_backfill_fail")
    name = f"{db}.fixes"
    fixes(spark, ROWS).write.format("parquet").saveAsTable(name)
    monkeypatch.setattr(sinks, "segment_trips", lambda df, gap: df.limit(1).withColumns(
        {"group_id": F.lit(1), "ident": F.lit("x")}))
    with pytest.raises(sinks.CountCheckError):
        sinks.backfill_trip_columns(spark, name)
    assert spark.table(name).count() == len(ROWS) and "group_id" not in spark.table(name).columns


def test_days_rerun_replaces_only_covered_days(spark):
    path = job_dir(spark, "t_days")
    day1 = fixes(spark, [("A", 1, 0, 10.0, 57.0), ("A", 2, 10, 10.0, 57.0)])
    day2 = fixes(spark, [("A", 3, 86400 + 5, 10.0, 57.0)])
    sinks.store_by_day(day1.unionByName(day2), path)
    again = sinks.store_by_day(day2, path)
    assert again.count() == 3
    assert {r.day.isoformat() for r in again.select("day").distinct().collect()} == {"2020-01-01", "2020-01-02"}


def test_bbox_table_prunes_by_statistics(spark, sf0001):
    stored = gnss.cluster_trips_by_bbox(spark, sf0001)
    assert stored.where(F.col("min_x").isNull()).count() == stored.where(F.col("max_y").isNull()).count()
    path = job_dir(spark, "t_bbox")
    from trailkit.operators.segmentation import segment_trips
    from trailkit.operators.trips import build_trips
    from trailkit.sources.fixes import read_fixes
    sinks.cluster_by_bbox(build_trips(segment_trips(read_fixes(spark, sf0001))), path)
    q = spark.read.parquet(path).where(bbox_overlaps(10.0, 56.0, 10.5, 56.3)).select("device_id")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "min_x" in plan
    assert "geom" not in plan.split("ReadSchema")[1].split("\n")[0]
