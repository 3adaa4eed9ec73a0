import random

import pytest

from tests.llm.rows import SCHEMA, corpus, documents, prose
from trailkit.llm import line_dedup


def plain_dedup(texts, min_words):
    """All runs of lines with enough words that stand at an earlier place too, by comparison.

    A run's first copy stays whole: of a later copy that overlaps it, only the lines beyond it go.
    """
    seen, out = {}, []
    for doc, text in enumerate(texts):
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        filled = [i for i, x in enumerate(lines) if x.strip(" \t\r\v\f")]
        gone = set()
        for a in range(len(filled)):
            for b in range(a, min(a + 40, len(filled))):
                run = tuple(lines[i] for i in filled[a : b + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        where, end = seen[run]
                        gone.update(i for i in range(filled[a], filled[b] + 1) if where != doc or i > end)
                    seen.setdefault(run, (doc, filled[b]))
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("min_words", [1, 6, 20])
def test_kept_lines_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    pool = [prose(rng, rng.randint(1, 9)) for _ in range(30)] + ["", "  "]
    texts = ["\n".join(rng.choice(pool) if rng.random() < 0.5 else prose(rng, rng.randint(1, 8)) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    texts += [texts[3], texts[4] + "\n" + texts[5], None, "", "\n\n", "\n".join([pool[0]] * 9), "ab " * 50]
    texts = [t if t is None else t.replace("\xa0", " ") for t in texts]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts), min_words).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(plain_dedup(texts, min_words)))


def test_the_first_copy_stays_whole_where_repeats_overlap(spark):
    line = "ten plain words that fill one line of this text"
    found = line_dedup.drop_repeated_lines(documents(spark, ["\n".join([line] * 5), line + "\n" + line]), 20).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == {0: (line + "\n" + line, 3), 1: ("", 2)}


def test_exact_copies_lose_all_lines_but_the_first(spark):
    texts = corpus(6)
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert {i: r.text for i, r in rows.items()} == dict(enumerate(plain_dedup(texts, 20)))
    assert len(rows) == len(texts)


def test_odd_keys(spark):
    text = "\n".join(["some words that fill one line"] * 2 + ["and other words that fill another"])
    rows = [(2, text), (2, text), (None, text), (None, None), (7, text + "\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.text is None, r.text or "") for r in line_dedup.drop_repeated_lines(docs, 10).collect())[-1] == (True, "")
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    """Rows that are stored twice match other documents, and keep their lines, as one copy would."""
    rng = random.Random(5)
    shared = "\n".join(prose(rng, 7) for _ in range(6))
    texts = [prose(rng, 9) + "\n" + shared, shared + "\n" + prose(rng, 8), prose(rng, 5) + "\n" + shared + "\n\n" + shared]
    times = [2, 1, 3]
    rows = [(i, text) for i, text in enumerate(texts) for _ in range(times[i])]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(i, text) for i, text in enumerate(plain_dedup(texts, 20)) for _ in range(times[i])]
