from collections import defaultdict

import pytest

from tests.llm.rows import SCHEMA, corpus, documents
from trailkit.llm import sharding


@pytest.mark.parametrize("limit", [3_000, 10**9])
def test_shards_fit_and_only_large_buckets_split(spark, limit):
    texts = corpus(7)
    rows = sharding.assign_shards(documents(spark, texts), limit).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
        shards[r.shard].append(r.n_bytes)
    assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
    assert {r.shard: r.shard_bytes for r in rows} == {k: sum(v) for k, v in shards.items()}
    for a in shards:  # no shard lies in another, and every split was needed
        assert not any(b != a and b.startswith(a) for b in shards)
        if a:
            inside = [n for b, v in shards.items() if b.startswith(a[:-1]) for n in v]
            assert sum(inside) > limit and len(inside) > 1


def test_one_frequent_key_is_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "STEP", 40)
    docs = spark.createDataFrame([(None, "same text")] * 60 + [(1, None)] * 3, "doc_id long, text string")
    rows = sharding.assign_shards(docs, 40).collect()
    assert len(rows) == 63 and max(r.shard_bytes for r in rows) <= 40
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), 40).count() == 0
