"""Physical plan shape: no single-task windows, checked broadcasts, pruned scans."""

from datetime import datetime, timedelta

import pytest

from trailkit import schemas
from trailkit.operators import segmentation
from trailkit.operators.sequence import ROWS_PER_GROUP_CONF
from trailkit.plans import camera, gnss, incremental


@pytest.fixture
def split_devices(spark):
    """Groups so small that the busiest devices are split."""
    spark.conf.set(ROWS_PER_GROUP_CONF, "200")
    yield
    spark.conf.unset(ROWS_PER_GROUP_CONF)


def _plan(df):
    df.collect()  # finalise the adaptive plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_segmentation_never_uses_a_single_partition(spark, sf0001):
    plan = _plan(gnss.segment_trips_by_distance(spark, sf0001))
    assert "SinglePartition" not in plan


def test_ordered_passes_split_devices_without_range_shuffles(spark, sf0001, split_devices):
    """Row windows are partitioned by device and chunk; no extra range shuffle is needed."""
    import re

    plan = _plan(gnss.segment_trips_by_distance(spark, sf0001))
    assert "rangepartitioning" not in plan
    row_windows = re.findall(r"Window \[(?:row_number|sum\(flag)[^\n]*", plan)
    assert row_windows
    for line in row_windows:
        spec = line.split("windowspecdefinition(")[1]
        assert spec.startswith("device_id#") and ", _chunk#" in spec


def test_devices_of_ordinary_size_need_no_joins(spark, sf0001):
    plan = _plan(gnss.segment_trips_by_distance(spark, sf0001))
    assert "Join" not in plan and "rangepartitioning" not in plan


def test_trips_plan_has_no_single_partition(spark, sf0001):
    assert "SinglePartition" not in _plan(gnss.trip_speeds(spark, sf0001))


def test_georeference_broadcasts_the_small_model_table(spark, sf0001):
    plan = _plan(camera.georeference_detections(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_point_extract_prunes_columns_and_pushes_filter(spark, sf0001):
    df = gnss.device_points(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(device_id" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "recv_time" not in read_schema and "hdop" not in read_schema


def test_sessions_shuffle_the_fixes_once(spark, sf0001, split_devices):
    """The running sum reuses the lag scan's (device, chunk) partitioning: no exchange between."""
    import re

    plan = _plan(gnss.session_window_trips(spark, sf0001)).split("\n")
    sum_at = next(i for i, line in enumerate(plan) if "Window [sum(_start" in line)
    lag_at = next(i for i, line in enumerate(plan) if i > sum_at and "Window [row_number()" in line)
    chunk = re.compile(r"windowspecdefinition\(device_id#\d+, (_chunk#\d+)")
    assert chunk.search(plan[sum_at]).group(1) == chunk.search(plan[lag_at]).group(1)
    assert not any("Exchange" in line for line in plan[sum_at:lag_at])


def _fixes(spark, devices, each, start=0):
    """Made-up fixes: ``each`` per device, with a pause of ten minutes after every tenth."""
    at = [datetime(2025, 3, 3) + timedelta(seconds=i + i // 10 * 600) for i in range(start, start + each)]
    rows = [(start + i, d, t, 8.0, 50.0, None, 0.0, 0.0, 1.0, 5, "3D", t) for d in devices for i, t in enumerate(at)]
    return spark.createDataFrame(rows, schemas.FIXES)


@pytest.mark.parametrize("most", [200_000, 0])
def test_later_batches_do_not_sort_stored_fixes_to_find_touched_devices(spark, tmp_path, monkeypatch, most):
    """However many devices a batch touches, the stored fixes stream past them."""
    plans, build = [], incremental.DERIVED["segmented"]
    monkeypatch.setattr(incremental, "BROADCAST_MAX_ROWS", most)
    monkeypatch.setitem(incremental.DERIVED, "segmented", lambda fixes: plans.append(_plan(fixes)) or build(fixes))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch, devices in enumerate((["a", "b", "c"], ["b", "c"])):
            incremental.apply_batch(spark, str(tmp_path), _fixes(spark, devices, 30, 30 * batch), str(batch),
                                    {"segmented": incremental.SEGMENTED_SCHEMA}, buckets=2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 2 and all("HashJoin" in p and "SortMergeJoin" not in p for p in plans)
    stored = incremental.read_derived(spark, str(tmp_path), "segmented", incremental.SEGMENTED_SCHEMA)
    assert sorted((r.device_id, r.indx, r.group_id) for r in stored.collect()) == [
        (d, i, i // 10 + 1) for d, n in (("a", 30), ("b", 60), ("c", 60)) for i in range(n)]


def test_stored_labels_are_numbered_in_smaller_parts(spark, split_devices):
    """A device below the limit of one scan is split where its fixes are also sorted for storing."""
    fixes = _fixes(spark, ["a"], 150)
    assert "_chunk" not in _plan(segmentation.segment_trips(fixes))
    labelled = incremental.build_segmented(fixes)
    assert "_chunk" in _plan(labelled)
    assert sorted((r.indx, r.group_id) for r in labelled.collect()) == [(i, i // 10 + 1) for i in range(150)]
