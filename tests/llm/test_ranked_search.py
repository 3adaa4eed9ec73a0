import math
import random
import re
from collections import Counter

from tests.llm.rows import SCHEMA, corpus, documents, prose
from trailkit.llm import ranked_search


def plain_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, queries, k):
    counts = {d: Counter(plain_terms(t)) for d, t in docs}
    length = {d: sum(c.values()) for d, c in counts.items()}
    n_docs, total = sum(n > 0 for n in length.values()), sum(length.values())
    found = []
    for name, text in queries:
        scores = Counter()
        for term in plain_terms(text):
            df = sum(term in c for c in counts.values())
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for d, c in counts.items():
                if c[term]:
                    m = 75 + 25 * length[d] * n_docs // total
                    scores[d] += w * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        found += [(name, i + 1, d, -s) for i, (s, d) in enumerate(best)]
    return sorted(found)


def test_ranks_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    common = [prose(rng, 1) for _ in range(30)]
    texts = corpus(7) + [" ".join(rng.choice(common) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    items = [" ".join(rng.choice(common) for _ in range(n)) for n in (1, 2, 5, 20, 40)]
    items += [rng.choice(texts[:60])[:300].upper() for _ in range(10)] + [None, "", "?!", "nowhere-to_be found", "x" * 2500]
    table = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    docs = documents(spark, texts)
    expected = plain_search(list(enumerate(texts)), list(enumerate(items)), 7)
    monkeypatch.setitem(ranked_search.__dict__, "QUERY_BYTES", 16 << 20)
    assert sorted(map(tuple, ranked_search.search(docs, table, 7).collect())) == expected
    monkeypatch.setitem(ranked_search.__dict__, "QUERY_BYTES", 900)  # several blocks of queries
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # several blocks of documents in a task
    try:
        assert sorted(map(tuple, ranked_search.search(docs, table, 7).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables_and_repeated_rows(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert ranked_search.search(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert ranked_search.search(documents(spark, ["some words"]), items.limit(0)).count() == 0
    rows = spark.createDataFrame([(4, "some words"), (4, "some words"), (None, "some other"), (9, None)], "doc_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.search(rows, items).orderBy("rank").collect()] == [(1, 4), (2, 4), (3, None)]
