import random
import re
from collections import Counter

from tests.llm.rows import SCHEMA, corpus, documents, prose
from trailkit.llm import quality_rules


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = corpus(4) + ["a b c d e", "a a a a a a", "# | <b>&amp;</b>\na\na\n \n \nb", "x y z " * 40 + "\n" + prose(rng, 30)]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(4, 40)]
    rows = quality_rules.statistics(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules_hold_on_documents_they_never_saw(spark):
    """Made-up junk of three kinds among prose: most of it is caught, and hardly any prose."""
    rng = random.Random(9)
    texts, quality = [], []
    for i in range(900):
        text = prose(rng, rng.randint(20, 80))
        kind = i % 9
        text = {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", " | "), 2: text.replace(" ", "### ")}.get(kind, text)
        texts.append(text)
        quality.append(int(kind > 2))
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 2], "doc_id long, quality int")
    rows = quality_rules.judge(documents(spark, texts), labels).collect()
    unseen = [r for r in rows if r.doc_id % 2 == 0]
    bad = [r.kept for r in unseen if not quality[r.doc_id]]
    good = [r.kept for r in unseen if quality[r.doc_id]]
    assert sum(bad) <= 0.05 * len(bad) and sum(good) >= 0.97 * len(good)


def test_without_labels_only_the_base_rules_judge(spark):
    docs = documents(spark, corpus(2))
    none = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    rows = quality_rules.judge(docs, none).collect()
    assert all(r.kept != r.base_failed for r in rows)
    assert {r.base_failed for r in rows} == {True, False}
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA), none).count() == 0
