"""The stages of the corpus pipeline on invented documents with planted copies, junk and benchmark items."""

import random

import pytest

import corpus_pipeline
from tests.llm.rows import prose

#: Names that the steps use for columns of their own.
CLASHING = ["words", "kept", "n_words", "gone", "found_id", "n_removed_lines", "kept_id", "key", "bad", "rule", "other_columns", "first", "updated"]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A folder with the tables, and the ids of each kind of document."""
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("tables")
    clean = [prose(rng, rng.randint(60, 200)) for _ in range(300)]
    item = prose(rng, 40)
    # made-up junk: prose in capitals with marks
    junk = [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(60)]
    edited = [text.replace(text.split(" ")[30], "edited", 1) for text in clean[:5]]
    test_passages = [prose(rng, 80) + " " + item + " " + prose(rng, 80) for _ in range(5)]
    kinds = {"clean": clean, "junk": junk, "copy": clean[5:10], "near": edited, "test": test_passages, "short": ["", None, "a b"]}
    rows, ids = [], {}
    for kind, texts in kinds.items():
        ids[kind] = list(range(len(rows), len(rows) + len(texts)))
        rows += [(len(rows) + i, text, *[f"{name} {len(rows) + i}" for name in CLASHING]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in CLASHING)]))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(kind != "junk")) for kind in ("clean", "junk") for i in ids[kind]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), ids


def test_each_stage_drops_what_it_should_and_keeps_other_columns(spark, planted):
    folder, ids = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
        left.append({r.doc_id for r in rows})
    judged, lines, near, tested = left
    assert len(judged & set(ids["junk"])) <= 3 and not judged & set(ids["short"])
    assert len(judged & set(ids["clean"])) >= 290
    assert not lines & set(ids["copy"]) and lines >= judged & set(ids["clean"])
    assert len(near & set(ids["clean"] + ids["near"])) >= len(judged & set(ids["clean"])) - 5
    assert not tested & set(ids["test"]) and tested >= near & set(ids["clean"])


def test_the_whole_pipeline_packs_all_that_is_left(spark, planted):
    folder, ids = planted
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in pieces}
    assert len(packed & set(ids["clean"])) >= 285 and not packed & set(ids["test"] + ids["copy"] + ids["short"])


def test_stages_take_an_empty_table(spark, planted):
    folder, _ = planted
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
