"""The skew-safe ordered scans equal a brute-force pandas computation."""

import random

import pandas as pd
import pytest
from pyspark.sql import types as T

from trailkit.operators.sequence import CHUNK, ROWS_PER_GROUP_CONF, with_previous, with_running_sum

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("o", T.LongType()),
                       T.StructField("v", T.LongType())])


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        # One hot key holds most rows; order values repeat and are sometimes NULL.
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        o = None if rnd.random() < 0.05 else rnd.randrange(400)
        rows.append((k, o, i))
    return rows


# Group sizes: no key split; the hot key split into a few ranges; every key split finely.
GROUPS = ["1000000", "700", "37"]


@pytest.fixture(params=GROUPS)
def group_rows(spark, request):
    spark.conf.set(ROWS_PER_GROUP_CONF, request.param)
    yield request.param
    spark.conf.unset(ROWS_PER_GROUP_CONF)


@pytest.mark.parametrize("parts", ["1", "7"])
def test_running_sum_matches_brute_force(spark, parts, group_rows):
    rows = _rows(1)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {r.v: r.s for r in with_running_sum(spark.createDataFrame(rows, SCHEMA), ["k"], ["o"], "v", "s").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"])
    for v, (k, o) in zip(pdf.v, zip(pdf.k, pdf.o)):
        same = pdf[pdf.k.isna()] if k is None else pdf[pdf.k == k]
        if pd.isna(o):
            want = same.v.sum()
        else:
            want = same[same.o.notna() & (same.o <= o)].v.sum()
        assert got[v] == want


@pytest.mark.parametrize("parts", ["1", "7"])
def test_previous_matches_brute_force(spark, parts, group_rows):
    rows = _rows(2)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        out = with_previous(spark.createDataFrame(rows, SCHEMA), ["k"], ["o", "v"], ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {r.v: (r.prev_v, r.has_prev) for r in out}
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"])
    pdf["kk"] = pdf.k.fillna("\u0000null")
    pdf["o_null"] = pdf.o.isna()
    pdf = pdf.sort_values(["kk", "o_null", "o", "v"])
    prev = pdf.groupby("kk").v.shift(1)
    for v, p in zip(pdf.v, prev):
        want = (None if pd.isna(p) else int(p), not pd.isna(p))
        assert got[v] == want


def test_second_scan_reuses_chunks(spark, group_rows):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    once = with_previous(df, ["k"], ["o", "v"], ["v"], keep_chunk=True)
    twice = with_previous(once.withColumnRenamed("prev_v", "p1").drop("has_prev"), ["k"], ["o", "v"], ["v"])
    plain = with_previous(df, ["k"], ["o", "v"], ["v"])
    got = {r.v: r.prev_v for r in twice.collect()}
    assert got == {r.v: r.prev_v for r in plain.collect()}


def test_chunks_hold_equal_counts(spark):
    """Neither one far-off value nor values without an order make a chunk of most rows."""
    far, missing = [("k", -10**9, 0)], [("k", None, i) for i in range(5000)]
    crowded = [("k", i if i % 10 else 10**6 + i**2, i) for i in range(20000)]
    spark.conf.set(ROWS_PER_GROUP_CONF, "500")
    try:
        df = spark.createDataFrame(far + missing + crowded, SCHEMA)
        sizes = with_previous(df, ["k"], ["o", "v"], ["v"], keep_chunk=True).groupBy(CHUNK).count().collect()
    finally:
        spark.conf.unset(ROWS_PER_GROUP_CONF)
    assert sum(r["count"] for r in sizes) == 25001
    assert max(r["count"] for r in sizes) <= 1000
