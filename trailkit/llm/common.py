"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.sources.tables import job_dir

#: Word separators: the ASCII blanks. Everything else belongs to a word.
BLANKS = " \t\n\x0b\f\r"
WORD_SPLIT = r"[\x20\x09-\x0D]+"
#: Holds the columns of a table that a step does not use.
OTHERS = "other_columns"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor never causes the steps before to be
    repeated, and values that depend on the order of rows stay as they were written.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all others, whose names then clash with none that a step adds."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias(OTHERS))


def unpacked(df: DataFrame, columns: list[str], added: tuple[str, ...] = ()) -> DataFrame:
    """The table of :func:`packed` with its former ``columns``, then those in ``added``, which replace equal names."""
    own = {"doc_id", "text"} & set(df.columns)
    back = [F.col(c) if c in own else F.col(OTHERS)[f"c{i}"].alias(c)
            for i, c in enumerate(columns) if c not in added and (c in own or c not in ("doc_id", "text"))]
    return df.select(*back, *added)


def words(text: Column) -> Column:
    """The words of a text; NULL and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_SPLIT)
    return F.filter(parts, lambda w: w != "")


def in_block_pairs(df: DataFrame, keys: list[str], member: Column, limit: int) -> DataFrame:
    """Split groups of over ``limit`` rows so that any two rows still meet in some part.

    Rows of a large group are dealt into blocks by ``member``; part (i, j) holds blocks i
    and j. Adds columns ``part_a`` and ``part_b``; groups of up to ``limit`` rows stay whole.
    """
    large = (df.groupBy(*keys).count().where(F.col("count") > limit)
             .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("blocks")))
    large = stored(large, "large-groups")
    if large.isEmpty():
        return df.withColumns({"part_a": F.lit(0), "part_b": F.lit(0)})
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (df.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own).withColumn("other", other)
            .withColumns({"part_a": F.least("own", "other"), "part_b": F.greatest("own", "other")})
            .drop("blocks", "own", "other"))
