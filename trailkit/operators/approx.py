"""Approximate aggregates with bounded memory and stated error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial sketches, so hot
groups are reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Items that the frequent-items sketch tracks; its error is about 3.5 / 16384 of the rows.
TRACKED_ITEMS = 10_000
PROBS = (0.5, 0.9, 0.99)


def approx_distinct_per(df: DataFrame, keys: Sequence, col: str, out: str,
                        rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, col: str, out: str, probs: Sequence[float] = PROBS,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability with the estimated quantile of ``col``."""
    q = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", out)).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("prob"),
        F.col(out).cast("double"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.02) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their estimated row counts.

    A frequent-items sketch of fixed size counts the keys, so memory does not grow with their
    number. Counts are off by less than 0.1% of all rows; the default of 2% reports every key
    above 5% and none under 1%. NULL keys count as rows but are not reported.
    """
    most = int(1 / min_share) + 1
    found = df.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k({key}, {most}, {TRACKED_ITEMS})").alias("_top"))
    return (found.select("_n", F.explode("_top").alias("_t"))
            .where(F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.col("_n") * F.lit(min_share)))
            .select(F.col("_t.item").alias(key), F.col("_t.count").alias("est_rows")))
