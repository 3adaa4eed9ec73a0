"""Properties on generated clean series: trips equal sessions equal Spark's session windows."""

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.operators.segmentation import segment_trips
from trailkit.operators.sessions import session_window_trips

BASE = dt.datetime(2025, 3, 3)
# Gaps in microseconds, with the 300 s boundary and its neighbours well represented.
GAPS = st.one_of(st.integers(1, 600_000_000), st.sampled_from([299_999_999, 300_000_000, 300_000_001]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(GAPS, min_size=1, max_size=25), min_size=1, max_size=4))
def test_clean_series_agree(spark, series):
    rows, indx = [], 0
    for d, gaps in enumerate(series):
        t = BASE
        for g in gaps:
            t = t + dt.timedelta(microseconds=g)
            indx += 1
            rows.append((indx, f"dev{d}", t, 10.0, 57.0, None, 1.0, 1.0, 1.0, 5, "3D", t))
    fixes = spark.createDataFrame(rows, schemas.FIXES)
    trips = (segment_trips(fixes).groupBy("device_id", "group_id")
             .agg(F.min("datetime").alias("s"), F.max("datetime").alias("e"), F.count(F.lit(1)).alias("n"))
             .select("device_id", "s", "e", "n"))
    sessions = session_window_trips(fixes)
    native = (fixes.withColumn("_t", F.col("datetime").cast("timestamp"))
              .groupBy("device_id", F.session_window("_t", "300 seconds"))
              .agg(F.min("datetime").alias("s"), F.max("datetime").alias("e"), F.count(F.lit(1)).alias("n"))
              .select("device_id", "s", "e", "n"))
    a = sorted(tuple(r) for r in trips.collect())
    b = sorted(tuple(r) for r in sessions.collect())
    c = sorted(tuple(r) for r in native.collect())
    assert a == b == c
