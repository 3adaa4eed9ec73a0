"""Delete runs of lines that an earlier document, or an earlier place, already has.

Each line becomes an id, and the corpus a set of id sequences. Prefix doubling ranks the runs of
2, 4, 8, ... lines that start at each line: a run's rank is made of the ranks of its two halves.
Two runs of any length are equal if their first and last 2^k lines have equal ranks, so the
suffixes that share a prefix (the intervals of a longest-common-prefix table) are those that
agree in such a pair. Ranks are hashes, as only their equality matters here; all doublings then
need one shuffle by document instead of two global sorts each.

A maximal repeated run of at least ``min_words`` words is the union of the shortest runs of that
size within it, counted from each of its lines forwards and backwards. So it is enough to look
for those, and every run longer than that is deleted in full, to its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import packed, stored, unpacked

DOC = ["doc_id", "key"]


def lines(docs: DataFrame) -> DataFrame:
    """One row for each line that holds a word: its number, id and number of words."""
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    return (docs.select("doc_id", F.xxhash64("text").alias("key"), F.posexplode(split).alias("line", "text"))
            .select(*DOC, "line", F.xxhash64("text").alias("rank0"),
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
            .where("words > 0"))


def pair_of_ranks(size: Column, most: int, at) -> Column:
    """A hash of ``size`` lines from the ranks of their first and last 2^k.

    ``at(k, size)`` gives the two ranks of a run of ``size`` lines.
    """
    cases = (F.when(size == n, F.xxhash64(F.lit(n), *at(n.bit_length() - 1, n))) for n in range(1, most + 1))
    return F.coalesce(*cases)


def shortest_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line forwards and backwards.

    ``run`` identifies the run's content; ``line`` to ``last`` is where it stands.
    """
    order = Window.partitionBy(*DOC).orderBy("line")
    # rows equal in doc_id and text bring each line several times, side by side in this order
    single = lines(docs).withColumn("before", F.lag("line").over(order)).where("before is null or before <> line").drop("before")
    rows = single.withColumn("end", F.sum("words").over(order)).withColumn("begin", F.col("end") - F.col("words"))
    levels = min_words.bit_length()
    for k in range(1, levels):
        rows = rows.withColumn(f"rank{k}", F.xxhash64(f"rank{k - 1}", F.lead(f"rank{k - 1}", 1 << k - 1).over(order)))

    def by(place: str) -> Window:
        return Window.partitionBy(*DOC).orderBy(place)

    ahead = by("begin").rangeBetween(0, min_words - 1)
    behind = by("end").rangeBetween(-(min_words - 1), 0)
    everything = Window.partitionBy(*DOC)
    rows = rows.withColumns({
        "whole": F.max("end").over(everything) - F.col("begin") >= min_words,
        "ahead": F.count("*").over(ahead), "last": F.last("line").over(ahead),
        "behind": F.count("*").over(behind), "first": F.first("line").over(behind)})
    forwards = pair_of_ranks(F.col("ahead"), min_words, lambda k, n: (f"rank{k}", F.lead(f"rank{k}", n - (1 << k)).over(order)))
    backwards = pair_of_ranks(F.col("behind"), min_words, lambda k, n: (F.lag(f"rank{k}", n - 1).over(order), F.lag(f"rank{k}", (1 << k) - 1).over(order)))
    runs = F.array(F.when(F.col("whole"), F.struct(forwards.alias("run"), F.col("line"), F.col("last"))),
                   F.when(F.col("end") >= min_words, F.struct(backwards.alias("run"), F.col("first").alias("line"), F.col("line").alias("last"))))
    return rows.select(*DOC, F.array_distinct(runs).alias("runs")).select(*DOC, F.explode("runs").alias("at")).where("at is not null").select(*DOC, "at.*")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """For each document, the sorted numbers of its lines that lie in a later copy of a run.

    Where a copy overlaps the run's first one, as when a line is repeated many times, the lines of
    the first stay.
    """
    runs = stored(shortest_runs(docs, min_words), "line-runs")
    place = F.struct(F.col("doc_id").isNotNull().alias("named"), *DOC, "line", "last")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("other")).where("first <> other")
    later = runs.join(firsts, "run").where(place > F.col("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    begin = F.when(same, F.greatest("line", F.col("first.last") + 1)).otherwise(F.col("line"))
    return (later.select(*DOC, F.explode(F.sequence(begin, "last")).alias("line")).groupBy(*DOC)
            .agg(F.sort_array(F.collect_set("line")).alias("gone")))


def without(items: Column, gone: Column) -> Column:
    """``items`` without those at the sorted places ``gone``, in one pass over both."""
    ends = F.concat(gone, F.array(F.size(items)))
    between = F.transform(ends, lambda end, k: F.slice(items, F.coalesce(F.get(gone, k - 1), F.lit(-1)) + 2,
                                                       end - F.coalesce(F.get(gone, k - 1), F.lit(-1)) - 1))
    return F.flatten(between)


def drop_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Delete from each text the later copies of line runs of at least ``min_words`` words.

    The copy in the smallest ``doc_id`` stays, and within a document the first, which stays whole where
    later ones overlap it. Blank lines do not
    interrupt a run and go with it. Rows equal in ``doc_id`` and text count as one document. Adds
    ``n_removed_lines``, in place of any column of that name; a text of which nothing is left becomes
    empty, and NULL stays NULL.
    """
    found = repeated_lines(docs, min_words).toDF("found_id", "found_key", "gone")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    left = F.array_join(without(F.split("text", "\n"), F.col("gone")), "\n")
    cleaned = (packed(docs).join(found.hint("shuffle_hash"), same, "left")
               .withColumns({"text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(left),
                             "n_removed_lines": F.coalesce(F.size("gone"), F.lit(0)).cast("long")}))
    return unpacked(cleaned, docs.columns, ("n_removed_lines",))
