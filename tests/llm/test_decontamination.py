import random
import re

from tests.llm.rows import SCHEMA, corpus, documents, prose
from trailkit.llm import decontamination


def plain_shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}, len(words)


def plain_pairs(docs, items):
    found = {}
    for i, item in enumerate(items):
        size = min(5, plain_shingles(item, 1)[1])
        want = plain_shingles(item, size)[0] if size else set()
        for d, text in enumerate(docs):
            shared = len(want & plain_shingles(text, size)[0]) if size else 0
            if want and shared >= 0.8 * len(want):
                found[d, i] = shared
    return found


def test_items_found_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (1, 2, 4, 5, 6, 9, 20, 40, 60, 300)] + [None, "", "two  WORDS"]
    texts = corpus(3)
    for item in items[:10]:
        words = item.split(" ")
        texts.append(prose(rng, 800) + "\n" + item.upper().replace(" ", "\n", 3) + " " + prose(rng, 500))
        texts.append(" ".join(words[: len(words) * 9 // 10]))
        texts.append(" ".join(words[: len(words) * 7 // 10]) + " " + prose(rng, 50))
    expected = plain_pairs(texts, items)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for most in (32 << 20, 500):  # all items at once, and in blocks
        monkeypatch.setattr(decontamination, "ITEM_BYTES", most)
        rows = decontamination.find_items(documents(spark, texts), table).collect()
        assert {(r.doc_id, r.item_id): r.shared for r in rows} == expected
        assert len(rows) == len(expected) > 12
    clean = decontamination.drop_contaminated(documents(spark, texts), table)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a few words of text")], "item_id long, text string")
    assert decontamination.find_items(none, items).count() == 0
    assert decontamination.find_items(documents(spark, ["a few words of text"]), items.limit(0)).count() == 0
    assert decontamination.drop_contaminated(documents(spark, ["a b", None]), items).count() == 2
