"""Skew-safe ordered scans: previous-row values and running sums within a key.

A plain ``Window.partitionBy(device_id)`` sends every row of one device to one task; a
logger holding a third of the table would then be sorted and scanned by a single core.
These helpers split only the keys that need it:

1. One aggregation finds *hot* keys, those with more than ``rowsPerGroup`` rows (session
   conf ``trailkit.sequence.rowsPerGroup``, default one million). Without any, the scan is
   a plain window.
2. For hot keys, quantiles of the leading order column estimate each row's rank, and the
   rank divided into equal shares gives its ``chunk``. However the values are spread, a
   chunk holds at most about twice ``rowsPerGroup`` rows (for keys of over 4096 times that
   number, up to 1/4096 of the key more), plus ties: equal order values share a chunk.
   Rows without a leading value come last and are split by the next order column.
3. The window runs per (key, chunk). A small carry table (one row per hot key and chunk)
   supplies what each chunk needs from the chunks before it: the last row for lags, the
   preceding total for running sums.

The hot keys and the carry table are broadcast only while their known size is small;
beyond that they are joined by shuffle. Keys are compared NULL-safely, so a NULL key is
one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

CHUNK = "_chunk"
ROWS_PER_GROUP_CONF = "trailkit.sequence.rowsPerGroup"
DEFAULT_ROWS_PER_GROUP = 1_000_000
# Most quantiles kept for a hot key, and the largest tables (bytes) sent to every task.
MOST_QUANTILES = 4096
BROADCAST_MAX_BYTES = 64 << 20
CARRY_ROW_BYTES = 200


@dataclass(frozen=True)
class HotKeys:
    """Keys to split: ``table`` has their chunk count ``_nch`` and quantiles ``_q_<lead>``.

    Without a hot key there is no table.
    """

    table: DataFrame | None = None
    leads: tuple[str, ...] = ()
    quantiles: int = 0
    small: bool = True  # the table can be broadcast
    small_carry: bool = True  # a table with a row for each chunk can be broadcast


def _sort_keys(order: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in order]


def _struct_key(order: Sequence[str]) -> list[Column]:
    """Fields whose struct ordering equals ascending NULLS LAST on ``order``."""
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def _numeric(df: DataFrame, col: str) -> Column:
    """The leading order column as a double that orders like the column itself."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, TimestampNTZType):
        iv = F.col(col) - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return iv.cast("interval second").cast("decimal(18,6)").cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _null_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], extra: Sequence[str] = (),
                    broadcast: bool = False) -> DataFrame:
    """Left-join ``small`` on ``keys`` (NULL-safe) and ``extra`` columns."""
    renamed = small.select(*[F.col(k).alias(f"_s_{k}") for k in (*keys, *extra)],
                           *[c for c in small.columns if c not in (*keys, *extra)])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    for k in extra:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    return big.join(F.broadcast(renamed) if broadcast else renamed, cond, "left").drop(*[f"_s_{k}" for k in (*keys, *extra)])


def _leads(df: DataFrame, order: Sequence[str]) -> list[str]:
    """The order columns that ranges are made of: the first, and the second if it is a number or time."""
    kinds = (NumericType, TimestampNTZType, TimestampType)
    return [order[0], *[c for c in order[1:2] if isinstance(df.schema[c].dataType, kinds)]]


def rows_per_group(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get(ROWS_PER_GROUP_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_GROUP


def hot_key_stats(df: DataFrame, keys: Sequence[str], leads: str | Sequence[str],
                  target: int | None = None) -> HotKeys:
    """Find the keys with more than ``target`` rows (default ``rowsPerGroup``).

    Runs at once. One result can serve several scans of the same rows, each led by one of
    the order columns ``leads``.
    """
    target = target or rows_per_group(df)
    leads = (leads,) if isinstance(leads, str) else tuple(leads)
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(target))
           .select(*keys, F.ceil(F.col("_n") / F.lit(target)).cast("int").alias("_nch")).checkpoint())
    n_hot, most, chunks = hot.agg(F.count(F.lit(1)), F.max("_nch"), F.sum("_nch")).first()
    if not n_hot:
        return HotKeys()
    quantiles = min(1 << int(most).bit_length(), MOST_QUANTILES)
    small = n_hot * quantiles * 8 * len(leads) <= BROADCAST_MAX_BYTES
    ranks = [i / quantiles for i in range(quantiles + 1)]
    found = _only_hot(df, HotKeys(hot, small=small), keys).groupBy(*keys).agg(*[
        F.percentile_approx(_numeric(df, lead), ranks, 4 * MOST_QUANTILES).alias(f"_q_{lead}") for lead in leads])
    table = _null_safe_join(hot, found, keys).checkpoint()
    # rows without a leading value can take as many chunks again
    return HotKeys(table, leads, quantiles, small, 2 * chunks * CARRY_ROW_BYTES <= BROADCAST_MAX_BYTES)


def _tag(df: DataFrame, stats: HotKeys, keys: Sequence[str], order: Sequence[str], spread: bool = False) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, else the row's share of its key's order.

    With ``spread``, rows without a leading value are dealt out evenly, in no order.
    """
    leads = [c for c in order[:2] if c in stats.leads]
    tagged = _null_safe_join(df, stats.table.select(*keys, "_nch", *[f"_q_{c}" for c in leads]), keys, broadcast=stats.small)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(stats.quantiles.bit_length() - 1))])
    for lead in leads:
        v, q, at = _numeric(df, lead), F.col(f"_q_{lead}"), F.col(f"_at_{lead}")
        # binary search for the last quantile at or below the value, then its place up to the next
        last = F.aggregate(steps, F.lit(0), lambda i, step: i + F.when(F.get(q, i + step) <= v, step).otherwise(0))
        tagged = tagged.withColumn(f"_at_{lead}", F.when(q.isNotNull() & v.isNotNull(), last))
        low, high = F.get(q, at), F.get(q, at + 1)
        part = F.when(high > low, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (v - low) / (high - low)))).otherwise(0.0)
        share = F.floor((at + part) / F.lit(stats.quantiles) * F.col("_nch")).cast("int")
        tagged = tagged.withColumn(f"_at_{lead}", F.when(at.isNotNull(), F.least(share, F.col("_nch") - 1)))
    if spread:
        rest = F.pmod(F.xxhash64(*df.columns), F.col("_nch")).cast("int")
    else:
        rest = F.coalesce(F.col(f"_at_{leads[1]}"), F.col("_nch")) if len(leads) > 1 else F.lit(0)
    chunk = F.coalesce(F.col(f"_at_{leads[0]}"), F.col("_nch") + rest, F.lit(0))
    return tagged.withColumn(CHUNK, chunk).drop("_nch", *[f"_{x}_{c}" for x in ("q", "at") for c in leads])


def _only_hot(df: DataFrame, stats: HotKeys, keys: Sequence[str]) -> DataFrame:
    """Rows of hot keys. A semi-join on the keys, which the optimizer moves below earlier
    windows partitioned by the same keys, so only hot keys' rows are recomputed."""
    hot = stats.table.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_h_{k}"))
    return df.join(F.broadcast(hot) if stats.small else hot, cond, "left_semi")


def with_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], stats: HotKeys) -> DataFrame:
    """Add ``_chunk``: parts of a key's order that hold about ``rowsPerGroup`` rows each; 0 for ordinary keys."""
    return df.withColumn(CHUNK, F.lit(0)) if stats.table is None else _tag(df, stats, keys, order)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    prefix: str = "prev_",
    has_prev: str = "has_prev",
    keep_chunk: bool = False,
    stats: HotKeys | None = None,
    next_prefix: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the same key.

    Rows are ordered by ``order`` ascending with NULLS LAST; include enough columns to make
    the order total where it matters. ``has_prev`` is False on each key's first row.
    ``keep_chunk`` keeps the ``_chunk`` column, so that a following running sum over the
    same keys and leading order column reuses this partitioning instead of shuffling again.
    ``stats`` is what :func:`hot_key_stats` found for ``order[0]``, to share it between scans
    of the same rows. ``next_prefix`` also adds the values on the next row, NULL on the last.
    """
    if stats is None:
        stats = hot_key_stats(df, keys, _leads(df, order))
    ahead = cols if next_prefix else ()
    if stats.table is None:
        w = Window.partitionBy(*keys).orderBy(*_sort_keys(order))
        out = df.withColumn("_rn", F.row_number().over(w)).withColumns(
            {prefix + c: F.lag(c).over(w) for c in cols} | {f"{next_prefix}{c}": F.lead(c).over(w) for c in ahead})
        out = out.withColumn(has_prev, F.col("_rn") > 1).drop("_rn", CHUNK)
        return out.withColumn(CHUNK, F.lit(0)) if keep_chunk else out
    if CHUNK in df.columns:
        # Chunks from a previous scan over the same keys and leading order column.
        tagged, hot_rows = df, _only_hot(df, stats, keys)
    else:
        tagged = _tag(df, stats, keys, order)
        hot_rows = _tag(_only_hot(df, stats, keys), stats, keys, order)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*_sort_keys(order))
    local = tagged.withColumn("_rn", F.row_number().over(w)).withColumns(
        {prefix + c: F.lag(c).over(w) for c in cols} | {f"{next_prefix}{c}": F.lead(c).over(w) for c in ahead}
        | ({"_more": F.lead(F.lit(True)).over(w)} if ahead else {}))

    row = F.struct(*_struct_key(order), *[F.col(c).alias(f"_c_{c}") for c in cols])
    ends = hot_rows.groupBy(*keys, CHUNK).agg(F.max(row).alias("_last"), F.min(row).alias("_first"))
    chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = ends.select(*keys, CHUNK, F.lag("_last").over(chunks).alias("_prev_last"), F.lead("_first").over(chunks).alias("_next_first"))

    joined = _null_safe_join(local, carry, keys, [CHUNK], stats.small_carry)
    first = F.col("_rn") == 1
    out = joined.withColumns({
        prefix + c: F.when(first, F.col("_prev_last")[f"_c_{c}"]).otherwise(F.col(prefix + c)) for c in cols
    } | {
        f"{next_prefix}{c}": F.when(F.col("_more"), F.col(f"{next_prefix}{c}")).otherwise(F.col("_next_first")[f"_c_{c}"]) for c in ahead
    }).withColumn(has_prev, ~first | F.col("_prev_last").isNotNull())
    out = out.drop("_rn", "_prev_last", "_next_first", "_more")
    return out if keep_chunk else out.drop(CHUNK)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    keep_chunk: str | None = None,
    stats: HotKeys | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key at or before this row.

    The frame is RANGE: rows equal in every ``order`` column are peers and share the sum
    (NULLS LAST, NULL equal to NULL). Group numbers built this way may skip values.
    ``keep_chunk`` keeps the chunk under that name (see :func:`with_running_sums`).
    """
    return with_running_sums(df, keys, order, {out: value}, keep_chunk, stats)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    keep_chunk: str | None = None,
    stats: HotKeys | None = None,
) -> DataFrame:
    """Several RANGE running sums in one pass: ``sums`` maps output column to value column.

    With ``keep_chunk``, the chunk column is kept under that name. The result is then
    hash-partitioned and sorted by (keys, chunk, order), and the chunk is a function of
    the leading order value, so a later grouping by (keys, chunk, leading order column)
    needs no further shuffle or sort.
    """
    if stats is None:
        stats = hot_key_stats(df, keys, _leads(df, order))

    def window(by: Sequence[str]):
        return (Window.partitionBy(*by).orderBy(*_sort_keys(order))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    if stats.table is None:
        summed = df.withColumns({o: F.sum(v).over(window(keys)) for o, v in sums.items()}).drop(CHUNK)
        return summed.withColumn(keep_chunk, F.lit(0)) if keep_chunk else summed
    # Rows without a value in the only order column are peers: each gets the key's total.
    peers = len(order) == 1
    if CHUNK in df.columns:
        # Chunks from a previous scan over the same keys and leading order column.
        tagged, hot_rows = df, _only_hot(df, stats, keys)
    else:
        # A kept chunk must follow from the order value alone, so those rows stay together.
        spread = peers and not keep_chunk
        tagged = _tag(df, stats, keys, order, spread)
        hot_rows = _tag(_only_hot(df, stats, keys), stats, keys, order, spread)
    w = window([*keys, CHUNK])
    local = tagged.withColumns({o: F.sum(v).over(w) for o, v in sums.items()})
    totals = hot_rows.groupBy(*keys, CHUNK).agg(
        F.max(F.col(order[0]).isNull()).alias("_last"), *[F.sum(v).alias(f"_tot_{o}") for o, v in sums.items()])
    everything = Window.partitionBy(*keys)
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, *[
        F.when(F.lit(peers) & F.col("_last"), F.sum(f"_tot_{o}").over(everything) - F.coalesce(f"_tot_{o}", F.lit(0)))
        .otherwise(F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0))).alias(f"_off_{o}") for o in sums
    ])
    joined = _null_safe_join(local, carry, keys, [CHUNK], stats.small_carry)
    out = joined.withColumns({
        o: F.col(o) + F.coalesce(F.col(f"_off_{o}"), F.lit(0)) for o in sums
    }).drop(*[f"_off_{o}" for o in sums])
    return out.withColumnRenamed(CHUNK, keep_chunk) if keep_chunk else out.drop(CHUNK)
