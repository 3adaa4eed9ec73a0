"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    ranked_search,
    sample_pages,
    sharding,
    simhash,
    suffix_dedup,
)
from trailkit.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where does each piece of each document go, if sequences hold 1024 tokens?"""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack(packing.cut_pieces(docs, tokenizer_path(), 1024, end_id=2), 1024)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents say almost the same? (4-word shingles, at most 4 differing bits)"""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle=4, distance=4)


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats strings of 400 bytes, and what is left without them?"""
    found = suffix_dedup.remove_repeats(read_table(spark, source_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain which benchmark items? (five-word shingles, 80 percent)"""
    return decontamination.find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without line runs (20 words or more) that came before?"""
    found = line_dedup.drop_repeated_lines(read_table(spark, source_dir, "documents"), min_words=20)
    return found.select("doc_id", "n_removed_lines", "text")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the base rules and the rules learned from ``labels``?"""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = quality_rules.judge(docs, read_table(spark, source_dir, "labels"), keep_text=False)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which shard of at most 16 MB of text does each document belong to?"""
    return sharding.assign_shards(read_table(spark, source_dir, "documents"), limit=16 << 20)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is the article of each web page? The model learns from 400 sample pages first."""
    model = html_extraction.train(sample_pages.labelled_pages(400))
    pages = read_table(spark, source_dir, "pages")
    return (pages.select("page_id", "url", html_extraction.main_text(F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def matching_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which 20 documents match each benchmark item best?"""
    return ranked_search.search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=20)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which language is each document in? A third of the documents, by a hash of their ids, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans"))
