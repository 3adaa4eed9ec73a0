"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and works on all rows that the stage before kept. The
stages in between return the columns of ``documents``; the last returns where each piece goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailkit.llm import decontamination, line_dedup, packing, quality_rules, simhash
from trailkit.llm.common import packed, stored, unpacked
from trailkit.llm.jobs import tokenizer_path
from trailkit.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality_rules.judge(packed(docs), read_table(spark, source_dir, "labels"))
    return unpacked(judged.where("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete later copies of line runs, and the documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(packed(docs))
    emptied = r"n_removed_lines > 0 and not text rlike '[^\\x20\\x09-\\x0D]'"
    return unpacked(found.where(f"not coalesce({emptied}, false)"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_path(), 1024), 1024)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
