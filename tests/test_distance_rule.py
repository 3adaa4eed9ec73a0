"""Segmentation with the distance rule equals a direct pandas implementation on dirty data."""

import numpy as np
import pandas as pd

from trailkit.functions.geodesic import vincenty_m
from trailkit.plans import gnss
from trailkit.sources.fixes import read_fixes


def _brute_force(pdf: pd.DataFrame, gap_s=300, jump_m=300) -> dict:
    out = {}
    pdf = pdf[pdf.device_id.notna()].copy()
    pdf["_ni"] = pdf.indx.isna()
    pdf["_nt"] = pdf.datetime.isna()
    pdf["_nx"] = pdf.lon.isna()
    pdf["_ny"] = pdf.lat.isna()
    pdf = pdf.sort_values(["device_id", "_ni", "indx", "_nt", "datetime", "_nx", "lon", "_ny", "lat"], kind="mergesort")
    for dev, g in pdf.groupby("device_id", sort=False):
        t = g.datetime.to_numpy()
        prev_t = np.r_[np.datetime64("NaT"), t[:-1]]
        gap = (t - prev_t) / np.timedelta64(1, "us") / 1e6
        d = vincenty_m(np.r_[np.nan, g.lon.to_numpy()[:-1]], np.r_[np.nan, g.lat.to_numpy()[:-1]],
                       g.lon.to_numpy(), g.lat.to_numpy())
        first = np.zeros(len(g), bool)
        first[0] = True
        flag = first | pd.isna(t) | pd.isna(prev_t) | (np.nan_to_num(gap, nan=0) > gap_s) | (np.nan_to_num(d, nan=0) > jump_m)
        times = pd.Series(t)
        for i, row in enumerate(g.itertuples()):
            if pd.isna(row.indx):
                continue
            if pd.isna(t[i]):
                gid = int(flag.sum())
            else:
                gid = int(flag[(times <= t[i]).to_numpy()].sum())
            out.setdefault((dev, int(row.indx), None if pd.isna(t[i]) else pd.Timestamp(t[i])), []).append(gid)
    return out


def test_distance_segmentation_matches_brute_force(spark, odd):
    got = gnss.segment_trips_by_distance(spark, odd).toPandas()
    want = _brute_force(read_fixes(spark, odd).toPandas())
    have = {}
    for r in got.itertuples():
        key = (r.device_id, int(r.indx), None if pd.isna(r.datetime) else pd.Timestamp(r.datetime))
        have.setdefault(key, []).append(int(r.group_id))
    assert {k: sorted(v) for k, v in have.items()} == {k: sorted(v) for k, v in want.items()}
