"""Split a corpus into shards of bounded size by extendible hashing.

A row's hash is read as a string of bits, and a directory maps prefixes to shards. All rows start
in one bucket; a bucket over the byte limit splits on its next bit, and only that one, until every
shard fits. The directory comes from summed sizes by prefix, some levels at a time, so rows are
not moved while it grows, and it stays a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import stored

#: Bits that one pass over the sizes looks ahead.
STEP = 12


def prefix(bits: Column, depth) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), 64, "0"), 1, depth)


def split(sizes: DataFrame, limit: int) -> DataFrame:
    """The directory for rows with ``bits`` (a string of 0 and 1) and ``size``.

    Returns ``shard`` (a prefix, empty if one shard holds all), ``depth`` and ``shard_bytes``. A row over
    the limit gets a shard of its own.
    """
    open_ = sizes.select("bits", "size", F.lit("").alias("parent"))
    total = open_.agg(F.sum("size").alias("shard_bytes"), F.count("*").alias("rows"))
    found = total.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1)).select(F.lit("").alias("shard"), "shard_bytes")
    done, depth = not found.isEmpty() or sizes.isEmpty(), 0
    while not done:
        # sums for all prefixes of the next levels; a shard is one that fits while its parent does not
        fine = open_.groupBy("parent", F.substring("bits", 1, depth + STEP).alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        levels = F.explode(F.sequence(F.lit(depth + 1), F.lit(depth + STEP)))
        sums = stored(fine.withColumn("depth", levels).groupBy(F.expr("substring(at, 1, depth)").alias("shard"), "depth")
                      .agg(F.sum("size").alias("shard_bytes"), F.sum("rows").alias("rows"))
                      .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("rows") == 1)), "prefix-sizes")
        over = sums.where("not fits").select(F.col("shard").alias("above"), (F.col("depth") + 1).alias("depth"))
        over = over.unionAll(open_.select(F.col("parent").alias("above"), F.lit(depth + 1).alias("depth")).distinct())
        fits = (sums.where("fits").withColumn("above", F.expr("substring(shard, 1, depth - 1)"))
                .join(over, ["above", "depth"], "left_semi").select("shard", "shard_bytes"))
        found = found.unionAll(fits)
        depth += STEP
        large = sums.where((F.col("depth") == depth) & ~F.col("fits")).select(F.col("shard").alias("parent"))
        done = large.isEmpty()
        open_ = sizes.withColumn("parent", F.substring("bits", 1, depth)).join(large, "parent").select("bits", "size", "parent")
    return found.withColumn("depth", F.length("shard"))


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """Give each row of ``docs`` (``doc_id``, ``text``) a shard of at most ``limit`` bytes of text.

    Rows are placed by the hash of ``doc_id``, so a document keeps its shard until that splits. Rows
    that share an id, NULL included, are told apart by their text and then by their order, so no
    key is too frequent to split. NULL texts have no bytes. Returns ``doc_id``, ``n_bytes``, ``shard``,
    ``depth`` and ``shard_bytes``; a text over the limit gets a shard of its own.
    """
    row = F.monotonically_increasing_id()
    hashes = F.concat(*(prefix(h, 64) for h in (F.xxhash64("doc_id"), F.xxhash64("text", "doc_id"), F.xxhash64(row))))
    sizes = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"), hashes.alias("bits")), "text-sizes")
    directory = stored(split(sizes, limit), "shard-directory")
    depths = F.array_sort(F.collect_set("depth"))
    tries = directory.agg(depths.alias("depths"))  # one row with at most 192 numbers
    return (sizes.join(F.broadcast(tries)).withColumn("depth", F.explode("depths"))
            .withColumn("shard", F.expr("substring(bits, 1, depth)")).join(directory, ["shard", "depth"])
            .select("doc_id", F.col("size").alias("n_bytes"), "shard", "depth", "shard_bytes"))
