import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.rows import SCHEMA, corpus, documents
from trailkit.llm import simhash


def plain_fingerprint(text, n):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return [root(i) for i in range(len(prints))]


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_groups_match_brute_force(spark, distance):
    texts = corpus()
    prints = [plain_fingerprint(t, 4) for t in texts]
    expected = {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, distance)))}
    rows = simhash.near_duplicates(documents(spark, texts), 4, distance).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == expected
    assert len(rows) == len(texts)


def test_chains_and_dense_groups(spark, monkeypatch):
    """A dense ball of fingerprints, a long chain and unrelated ones, with cells split into blocks."""
    rng = np.random.default_rng(5)
    ball = [int(rng.integers(1 << 62)) ^ 0 for _ in range(1)]
    ball += [ball[0] ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (300, 2))]
    chain = [int(rng.integers(1 << 62))]
    for step in range(40):
        chain.append(chain[-1] ^ (0b1111 << (step * 4 % 60)))
    prints = sorted({*ball, *chain, *map(int, rng.integers(0, 1 << 62, 300))})
    monkeypatch.setattr(simhash, "CELL_LIMIT", 100)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = {r.node: r.component for r in simhash.components(simhash.near_links(table, 4)).collect()}
    groups = plain_groups(prints, 4)
    least = {}
    for p, g in zip(prints, groups):
        least.setdefault(g, p)
    assert [found.get(p, p) for p in prints] == [least[g] for g in groups]


def test_one_document_of_each_group_stays(spark):
    texts = corpus()
    docs = documents(spark, texts)
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    groups = plain_groups([plain_fingerprint(t, 4) for t in texts], 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_odd_keys(spark):
    rows = [(None, "one text here"), (None, "one text here"), (3, "one text here"), (3, "another and different text"), (3, "another and different text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {3}
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == ["another and different text", "one text here"]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
