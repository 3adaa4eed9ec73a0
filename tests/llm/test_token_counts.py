import random

from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, corpus, documents
from trailkit.llm import token_counts
from trailkit.llm.jobs import tokenizer_path
from trailkit.llm.tokens import token_ids


def plain_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_follow_edits(spark):
    tokenizer, rng = Tokenizer.from_file(tokenizer_path()), random.Random(2)
    texts = corpus(5)
    edits, edited = [], []
    for text in texts:
        changes, now = [], text
        for _ in range(rng.randint(0, 4)):
            n = len(now or "")
            start = rng.randint(0, n)
            end = min(n, start + rng.choice([0, 0, 1, 3, 40, 3000]))
            new = rng.choice(["", " ", "  ", "word", " two words ", "\n", "'s", "long made-up text " * 90])
            changes.append((start, end, new))
            now = (now or "")[:start] + new + (now or "")[end:]
        edits.append(changes)
        edited.append(now)
    docs = documents(spark, texts)
    counted = token_counts.with_counts(docs, tokenizer_path())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: plain_count(tokenizer, t) for i, t in enumerate(texts)}
    table = spark.createDataFrame(list(enumerate(edits)), "doc_id long, edits array<struct<start: long, end: long, text: string>>")
    rows = token_counts.apply_edits(counted.join(table, "doc_id"), tokenizer_path()).collect()
    assert {r.doc_id: (r.text, r.n_tokens) for r in rows} == {i: (t, plain_count(tokenizer, t)) for i, t in enumerate(edited)}
    longest = max(rows, key=lambda r: len(r.text or ""))
    assert longest.n_encoded < 12_000


def tree_of(text, count):
    return token_counts.Tree.of([(len(part), count(part)) for part in token_counts.segments(text)])


def test_a_growing_text_is_never_encoded_whole():
    """Made-up text, appended to an empty one and then inserted at any place."""
    rng = random.Random(4)
    count = lambda part: len(token_ids(tokenizer_path(), part))
    text, tree = "", tree_of("", count)
    for k in range(300):
        at = len(text) if k < 200 else rng.randint(0, len(text))
        text, encoded = tree.edit(text, at, at, " some made-up words" * 30, count)
        assert encoded <= 5 * token_counts.SEGMENT
    assert tree.tokens[1] == count(text) and tree.chars[1] == len(text) > 150_000


def test_a_small_edit_encodes_little():
    text = "some plain words " * 9000
    count = lambda part: len(token_ids(tokenizer_path(), part))
    tree = tree_of(text, count)
    text, encoded = tree.edit(text, 70_000, 70_003, "new", count)
    assert tree.tokens[1] == count(text) and tree.chars[1] == len(text)
    assert encoded <= 3 * token_counts.SEGMENT


def test_odd_edits_and_empty_table(spark):
    kind = "doc_id long, text string, edits array<struct<start: long, end: long, text: string>>"
    rows = [(1, None, None), (2, "a b", [None, (None, 1, "x"), (99, 5, "!"), (-4, 1, None)]), (2, None, [(0, 0, "new")])]
    out = token_counts.apply_edits(token_counts.with_counts(spark.createDataFrame(rows, kind), tokenizer_path()), tokenizer_path())
    assert sorted((r.text or "") for r in out.collect()) == ["", " b!", "new"]
    assert token_counts.with_counts(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0


def test_strings_of_added_tokens():
    """Made-up texts that hold the vocabulary's end mark, whole, broken and repeated."""
    tokenizer, mark = Tokenizer.from_file(tokenizer_path()), "<|endoftext|>"
    for text in [mark, f"one  {mark}  two{mark}{mark}\n", f"<|{mark}|>", "<|endoftext |>", f"it{mark}'s " * 300]:
        assert token_ids(tokenizer_path(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    count = lambda part: len(token_ids(tokenizer_path(), part))
    text = "some plain words " * 200 + "<|endof|>" + " and more words" * 200
    tree = tree_of(text, count)
    at = text.index("|>")
    text, _ = tree.edit(text, at, at, "text", count)
    assert mark in text and tree.tokens[1] == plain_count(tokenizer, text)
