from collections import Counter

import pytest

from tests.llm.rows import SCHEMA, corpus, documents
from trailkit.llm import suffix_dedup


def plain_spans(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        out.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [64, 200, 400])
@pytest.mark.parametrize("limit", [20_000, 7])
def test_removed_bytes_match_brute_force(spark, monkeypatch, length, limit):
    monkeypatch.setattr(suffix_dedup, "BUCKET_LIMIT", limit)
    texts = corpus(length)
    texts += [texts[0] + "x" + texts[1] + texts[0], texts[3][5:]]
    rows = suffix_dedup.remove_repeats(documents(spark, texts), length).collect()
    found = {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rows}
    assert found == dict(enumerate(plain_spans(texts, length)))


@pytest.mark.parametrize("length", [64, 400])
def test_periodic_texts_that_stand_alone(spark, length):
    """Each text repeats only within itself, in fewer starts than a run may have."""
    texts = ["x" * (length + 300), "y" * (length + 1), "z" * length, "a line\n" * (length // 7 + 20), "begin " + "-=" * (length // 2 + 9) + " end"]
    rows = suffix_dedup.remove_repeats(documents(spark, texts), length).collect()
    found = {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rows}
    assert found == dict(enumerate(plain_spans(texts, length)))
    assert [len(found[i][2]) for i in range(3)] == [0, 0, length]


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 1000)
    texts = corpus(8)
    rows = suffix_dedup.remove_repeats(documents(spark, texts), 100).collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.spans] for r in rows} == {
        i: spans for i, (_, spans, _) in enumerate(plain_spans(texts, 100))}


def test_repeated_rows_and_empty_table(spark):
    text = "no letter of this text stands alone " * 3
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in suffix_dedup.remove_repeats(docs, 50).collect()) == [0, 0, 0, 0]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
