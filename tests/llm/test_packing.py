import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, corpus, documents
from trailkit.llm import packing
from trailkit.llm.jobs import tokenizer_path

CAPACITY = 128


@pytest.fixture(scope="module")
def packed(spark):
    texts = corpus()
    rows = packing.pack(packing.cut_pieces(documents(spark, texts), tokenizer_path(), CAPACITY), CAPACITY).collect()
    return texts, rows


def test_pieces_hold_the_tokens_of_each_text(packed):
    texts, rows = packed
    tokenizer = Tokenizer.from_file(tokenizer_path())
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert set(by_doc) == set(range(len(texts)))
    for doc, pieces in by_doc.items():
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == CAPACITY or k == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)


def test_sequences_are_gapless_and_few(packed):
    _, rows = packed
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= CAPACITY
    assert len(filled) <= 1.05 * -(-sum(r.length for r in rows) // CAPACITY) + 1


@pytest.mark.parametrize("shape", ["uniform", "over half", "one length", "none"])
def test_patterns_hold_every_piece_once(shape):
    rng = np.random.default_rng(3)
    lengths = {"uniform": rng.integers(1, 129, 20_000), "over half": rng.integers(65, 90, 500),
               "one length": np.full(999, 30), "none": np.empty(0, np.int64)}[shape]
    counts = np.bincount(lengths, minlength=129)
    held = np.zeros(129, np.int64)
    used = 0
    for pattern, times in packing.choose_patterns(counts):
        assert sum(pattern) <= 128
        np.add.at(held, list(pattern), times)
        used += times
    assert (held == counts).all()
    least = {"uniform": -(-lengths.sum() // 128), "over half": 500, "one length": 250, "none": 0}[shape]
    assert least <= used <= 1.01 * least + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.cut_pieces(docs, tokenizer_path())).count() == 0


def test_repeated_rows_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "same words")], "doc_id long, text string")
    rows = packing.pack(packing.cut_pieces(docs, tokenizer_path())).collect()
    assert len(rows) == 3 and len({r.sequence_id for r in rows}) == 1
    assert os.path.exists(tokenizer_path())
