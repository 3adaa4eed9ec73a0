"""Splitting every device into many ranges gives the same results as not splitting."""

import pytest

from trailkit.operators.sequence import ROWS_PER_GROUP_CONF
from trailkit.plans import gnss

JOBS = ["segment_trips_by_distance", "point_time_gaps", "session_window_trips", "trip_count_by_gap_limit"]


@pytest.mark.parametrize("job", JOBS)
def test_split_equals_unsplit(spark, odd, job):
    fn = getattr(gnss, job)
    whole = fn(spark, odd)
    spark.conf.set(ROWS_PER_GROUP_CONF, "150")
    try:
        split = fn(spark, odd)
        assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    finally:
        spark.conf.unset(ROWS_PER_GROUP_CONF)
