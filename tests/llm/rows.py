"""Small invented documents for tests: made-up words, copies, near copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, sequence_id string"


def documents(spark, texts):
    """Number the texts; two columns more whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "made-up", "x") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeghiklmnorstu") for _ in range(rng.randint(1, 9))) for _ in range(n))


def corpus(seed=1, n=60):
    """Texts with exact copies, edited copies, shared passages, and the odd rows of real tables."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(n)]
    passage = prose(rng, 90)
    for i in range(0, n, 6):
        texts.append(texts[i])
        words = texts[i + 1].split(" ")
        words[len(words) // 2] = "edited"
        texts.append(" ".join(words))
        texts.append(prose(rng, 30) + " " + passage + "\n" + prose(rng, 20))
    return texts + [None, None, "", " \t\n", "  two  blanks ", "ab " * 700, "a", "Ünïcödé — 　 x" * 60, "x" * 2500, prose(rng, 9000)]
