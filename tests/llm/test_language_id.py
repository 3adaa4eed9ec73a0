import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from trailkit.llm import language_id

#: Syllables of invented languages; the last is written in another script.
SYLLABLES = {"aa": "th er in wh ea st".split(), "bb": "é qu eux la en oi".split(), "cc": "sch ä ung ich ge".split(), "dd": "ша ни ко ра ме".split()}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))).capitalize() for _ in range(n))


def model(spark, rng):
    rows = [(i, prose(rng, lang, rng.randint(5, 80)), lang, "x") for i in range(60) for lang in SYLLABLES]
    rows += [(900, None, "aa", "x"), (901, "", "bb", "x"), (902, prose(rng, "aa", 5), None, "x")]
    return language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))


def test_languages_and_mixed_texts(spark):
    rng = random.Random(8)
    known = model(spark, rng)
    assert known.languages == sorted(SYLLABLES)
    plain = [(prose(rng, lang, rng.randint(6, 50)), lang) for _ in range(30) for lang in SYLLABLES]
    odd = [(None, "und"), ("", "und"), ("12 34 ?!", "und"), (prose(rng, "cc", 60_000), "cc"), ("日本語", None)]
    table = spark.createDataFrame(plain + odd, "text string, truth string")
    rows = table.select("text", "truth", language_id.identify(table.text, known).alias("found")).collect()
    assert all(r.found.lang == r.truth for r in rows if r.truth and r.truth == "und")
    assert np.mean([r.found.lang == r.truth for r in rows if r.truth]) > 0.98
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert all(r.found.spans == [] for r in rows if r.truth == "und")
    parts = [(lang, prose(rng, lang, 40)) for lang in ("aa", "cc", "dd", "bb")]
    mixed = ". ".join(t for _, t in parts)
    spans = spark.createDataFrame([(mixed,)], "text string").select(language_id.identify(F.col("text"), known).alias("f")).first().f.spans
    assert [s.lang for s in spans] == ["aa", "cc", "dd", "bb"]
    for span, (_, text) in zip(spans, parts):
        assert abs(span.start - mixed.index(text)) < 15 and abs(span.end - mixed.index(text) - len(text)) < 15


def test_labels_match_search_over_all_labellings():
    rng = np.random.default_rng(2)
    size = [1, 5, 3, 6, 2]
    score = -rng.integers(0, 9, (sum(size), 3)).astype(np.float32)
    text = np.repeat([0, 2, 3, 5, 9], size)
    found = language_id.label_words(score, text, 4)
    for t in set(text.tolist()):
        own, labels = score[text == t], found[text == t].tolist()

        def worth(path):
            return sum(own[i, s] for i, s in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))

        assert worth(labels) == max(map(worth, itertools.product(range(3), repeat=len(own))))


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "text string, lang string")
    found = spark.createDataFrame([("some words",)], "text string").select(language_id.identify(F.col("text"), language_id.learn(none)).alias("f")).first().f
    assert (found.lang, found.score, found.spans) == ("und", 0.0, [])
