"""Trip reports and estimates against brute-force pandas over the same trips and fixes."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.geodesic import vincenty_m
from trailkit.operators import trips as T
from trailkit.operators.segmentation import segment_trips
from trailkit.plans import camera, gnss
from trailkit.sources.fixes import read_fixes


@pytest.fixture(scope="module")
def trips_pdf(spark, odd):
    trips = T.build_trips(segment_trips(read_fixes(spark, odd)))
    pdf = trips.toPandas()
    pdf["dur"] = (pdf.end_date - pdf.start_date).dt.total_seconds()
    return trips, pdf


def test_speeds_daily_and_stats(trips_pdf):
    trips, pdf = trips_pdf
    sp = T.trip_speeds(trips).toPandas().merge(pdf, on=["device_id", "group_id"])
    want = np.where(pdf.set_index(["device_id", "group_id"]).loc[list(zip(sp.device_id, sp.group_id))].dur.values == 0,
                    np.nan, sp.length / sp.duration_s * 3.6)
    got = sp.mean_speed_kmh.astype(float).values
    assert np.allclose(np.nan_to_num(got, nan=-1), np.nan_to_num(want, nan=-1))
    daily = T.device_daily_distance(trips).toPandas()
    pdf["day"] = pdf.start_date.dt.date
    exp = pdf.groupby(["device_id", "day"]).agg(n=("group_id", "size"), d=("dur", "sum"),
                                                 l=("length", lambda s: s.sum(min_count=1))).reset_index()
    m = daily.merge(exp, on=["device_id", "day"])
    assert len(m) == len(exp) == len(daily)
    assert (m.n_trips == m.n).all() and np.allclose(m.total_duration_s, m.d)
    assert np.allclose(m.total_length_m.astype(float).fillna(-1), m.l.fillna(-1))
    stats = T.device_trip_stats(trips).toPandas().set_index("device_id")
    invalid = set(map(tuple, T.invalid_trips(trips).toPandas().values))
    for dev, g in pdf.groupby("device_id"):
        s = stats.loc[dev]
        assert s.n_trips == len(g)
        assert s.n_invalid == sum((dev, gid) in invalid for gid in g.group_id)
        assert s.first_start == g.start_date.min() and s.last_end == g.end_date.max()


def test_longest_and_endpoints(trips_pdf):
    trips, pdf = trips_pdf
    top = T.longest_trips(trips).toPandas()
    exp = pdf[pdf.length.notna()].sort_values(["length", "device_id", "group_id"],
                                              ascending=[False, True, True]).head(100)
    assert list(top["rank"]) == list(range(1, len(exp) + 1))
    assert list(zip(top.device_id, top.group_id)) == list(zip(exp.device_id, exp.group_id))
    ends = T.trip_endpoints(trips).toPandas().merge(pdf, on=["device_id", "group_id"])
    assert (ends.direct_m <= ends.length + 1e-6).all()
    d = vincenty_m(ends.start_lon, ends.start_lat, ends.end_lon, ends.end_lat)
    assert np.allclose(d, ends.direct_m)


def test_lengths_equal_brute_force_sum(trips_pdf):
    _, pdf = trips_pdf
    for _, r in pdf[pdf.geom.notna()].head(200).iterrows():
        xs = np.array([v["x"] for v in r.geom])
        ys = np.array([v["y"] for v in r.geom])
        ms = np.array([v["m"] for v in r.geom])
        assert (np.diff(ms) > 0).all()
        want = vincenty_m(xs[:-1], ys[:-1], xs[1:], ys[1:]).sum() if len(xs) > 1 else 0.0
        assert math.isclose(r.length, want, rel_tol=1e-12, abs_tol=1e-9)


def test_estimates_within_stated_error(spark, sf001):
    fx = read_fixes(spark, sf001).toPandas()
    hourly = gnss.approx_hourly_devices(spark, sf001).toPandas()
    exact = fx[fx.datetime.notna() & fx.device_id.notna()].assign(hour=lambda d: d.datetime.dt.floor("h")) \
        .groupby("hour").device_id.nunique()
    m = hourly.set_index("hour").join(exact.rename("n"))
    tol = np.where(m.n < 100, 2, 0.05 * m.n)
    assert (abs(m.n_devices_est - m.n) <= tol).all()

    top = gnss.approx_top_devices(spark, sf001).toPandas().set_index("device_id")
    counts = fx[fx.device_id.notna()].device_id.value_counts()
    n = counts.sum()
    assert set(counts[counts > 0.05 * n].index) <= set(top.index)
    assert not set(top.index) & set(counts[counts < 0.01 * n].index)
    assert (abs(top.est_rows - counts.loc[top.index]) <= 0.001 * n).all()

    gaps = gnss.point_time_gaps(spark, sf001).toPandas().gap_s.dropna().astype(float)
    gaps = np.sort(gaps[gaps > 0].values)
    q = gnss.approx_gap_quantiles(spark, sf001).toPandas()
    for p, v in zip(q.prob, q.gap_s):
        lo = gaps[max(0, math.ceil((p - 0.01) * len(gaps)) - 1)]
        hi = gaps[min(len(gaps) - 1, math.ceil((p + 0.01) * len(gaps)) - 1)]
        assert lo <= v <= hi

    det = spark.read.parquet(f"{sf001}/detections.parquet").toPandas()
    det = det[det.frame_ts.notna() & det.track_id.notna()].assign(day=lambda d: d.frame_ts.dt.date)
    exact_t = det.groupby(["camera_id", "day"]).track_id.nunique().rename("n")
    est = camera.approx_camera_distinct_tracks(spark, sf001).toPandas().set_index(["camera_id", "day"]).join(exact_t)
    tol = np.where(est.n < 100, 2, 0.05 * est.n)
    assert len(est) == len(exact_t) and (abs(est.n_tracks_est - est.n) <= tol).all()


def test_trip_stops_brute_force(trips_pdf):
    trips, pdf = trips_pdf
    got = T.trip_stops(trips).toPandas()
    rows = []
    for dev, g in pdf.sort_values(["start_date", "group_id"]).groupby("device_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            a, b = g.iloc[i - 1], g.iloc[i]
            rows.append((dev, a.group_id, b.group_id, (b.start_date - a.end_date).total_seconds()))
    want = sorted(rows)
    have = sorted(zip(got.device_id, got.from_group_id, got.to_group_id, got.stop_s))
    assert len(have) == len(want)
    assert all(h[:3] == w[:3] and abs(h[3] - w[3]) < 1e-6 for h, w in zip(have, want))


def test_daily_coverage_brute_force(spark, odd):
    got = gnss.device_daily_coverage(spark, odd).toPandas().set_index(["device_id", "day"])
    fx = read_fixes(spark, odd).toPandas()
    fx = fx[fx.device_id.notna() & fx.datetime.notna()].assign(day=lambda d: d.datetime.dt.date)
    exp = fx.groupby(["device_id", "day"]).agg(n=("indx", "size"), h=("datetime", lambda s: s.dt.hour.nunique()))
    nopos = (fx.lon.isna() | fx.lat.isna()).groupby([fx.device_id, fx.day]).mean()
    m = got.join(exp).join(nopos.rename("np"))
    assert len(m) == len(exp) and (m.n_rows == m.n).all() and (m.n_hours == m.h).all()
    assert np.allclose(m.share_no_position, m.np)


def test_heavy_hitters_with_many_rare_keys(spark):
    from trailkit.operators.approx import heavy_hitters

    ids = spark.range(200_000).selectExpr("CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 16 = 1 THEN 'b' ELSE 'k' || id END AS k")
    found = {r.k: r.est_rows for r in heavy_hitters(ids, "k").collect()}
    assert set(found) == {"a", "b"}
    assert abs(found["a"] - 20_000) <= 200 and abs(found["b"] - ids.where("k = 'b'").count()) <= 200
