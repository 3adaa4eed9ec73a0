"""Language identification of texts that may mix languages.

A model holds, for each language, how often each run of three letters occurs in its texts, and which
scripts it is written in. To label a text, the script of each word leaves only the languages that use
it; each of these scores the word by its letter runs, and a Viterbi search labels all words so that
scores are high and changes of language few. Words labelled alike form spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points at which a script begins, in ascending order; each goes on to the next entry.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao",
    0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1380: "other",
    0x1780: "Khmer", 0x1800: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x2C60: "Latin", 0x2C80: "other",
    0x3040: "Kana", 0x3100: "other", 0x3130: "Hangul", 0x3190: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul",
    0xD7B0: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB1D: "Hebrew", 0xFB50: "Arabic", 0xFE00: "other", 0xFE70: "Arabic",
    0xFF00: "Latin", 0xFF66: "Kana", 0xFFA0: "Hangul", 0xFFE0: "other", 0x20000: "Han", 0x323B0: "other",
}
SCRIPT_STARTS = np.array(list(SCRIPTS))
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_AT = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])
#: Letter runs are hashed into this many cells for each language.
CELLS = 1 << 16
#: Languages that a model can hold; of more labels, the most frequent ones are learned.
MOST_LANGUAGES = 256
UNKNOWN = "und"
#: Bytes that the arrays over some texts may take, unless one text alone takes more.
WORK_BYTES = 100 << 20


def portions(texts: list[str], languages: int) -> Iterator[list[int]]:
    """Deal texts into portions that take about ``WORK_BYTES``, long texts together; gives their places."""
    most, held, waiting = WORK_BYTES // (48 + 8 * languages), 0, []
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        if waiting and held + len(texts[i]) > most:
            yield waiting
            held, waiting = 0, []
        waiting.append(i)
        held += len(texts[i])
    if waiting:
        yield waiting


class Letters:
    """The texts of a batch as one array of lower-case code points, 0 for all that is no letter."""

    def __init__(self, texts: list[str]):
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        raw = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        seen = np.zeros(0x110000, bool)
        seen[raw] = True
        fold = np.zeros(0x110000, np.uint32)
        for code in np.flatnonzero(seen).tolist():
            sign = chr(code)
            if sign.isalpha():
                lower = sign.lower()
                fold[code] = ord(lower) if len(lower) == 1 else code
        self.code = fold[raw]
        self.start_of_text = np.cumsum(size + 1) - size - 1
        letter = self.code > 0
        self.at = np.flatnonzero(letter)  # the places of letters
        before = np.r_[np.uint32(0), self.code[:-1]][self.at]
        after = np.r_[self.code[1:], np.uint32(0)][self.at]
        mixed = (before * np.uint32(0x9E3779B1) ^ self.code[self.at] * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        self.cell = (mixed >> np.uint32(16)).astype(np.uint16)
        self.text = np.searchsorted(self.start_of_text, self.at, "right") - 1  # the text of each letter
        #: Where words, the runs of letters, begin in ``at``; their texts, scripts and numbers of letters.
        self.word = np.flatnonzero(before == 0)
        self.word_text = self.text[self.word]
        self.word_script = SCRIPT_AT[np.searchsorted(SCRIPT_STARTS, self.code[self.at[self.word]], "right") - 1]
        self.word_size = np.diff(np.r_[self.word, len(self.at)])


@dataclass(frozen=True)
class Model:
    languages: list[str]
    #: Log probability of each cell in each language, by cell.
    score: np.ndarray
    #: Whether a language uses a script.
    uses: np.ndarray


def learn(docs: DataFrame, smoothing: float = 0.1, least_share: float = 0.01) -> Model:
    """Learn a model from all rows of ``docs`` that have both ``text`` and ``lang``.

    Tasks count the letter runs and scripts of each language, so only sums are moved: at most ``CELLS``
    rows for each of ``MOST_LANGUAGES`` languages. A language uses the scripts that at least
    ``least_share`` of its letters belong to.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    names = [r.lang for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()]
    names.sort()
    width = CELLS + len(SCRIPT_NAMES)
    place = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        rows = ((b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        for texts, langs, part in ((t, x, part) for t, x in rows for part in portions(t, 0)):
            found = Letters([texts[i] for i in part])
            owner = np.array([place.get(langs[i], -1) for i in part], np.int64)
            for lang in np.unique(owner[owner >= 0]).tolist():
                own = total.setdefault(lang, np.zeros(width, np.int64))
                own[:CELLS] += np.bincount(found.cell[owner[found.text] == lang], minlength=CELLS)
                word = owner[found.word_text] == lang
                own[CELLS:] += np.bincount(found.word_script[word], found.word_size[word], len(SCRIPT_NAMES)).astype(np.int64)
        for lang, own in total.items():
            cell = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), lang)), pa.array(cell), pa.array(own[cell])], names=["lang", "cell", "n"])

    sums = labelled.mapInArrow(count, "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((width, len(names)))
    counts[sums.cell.to_numpy(np.int64), sums.lang.to_numpy(np.int64)] = sums.n
    runs, scripts = counts[:CELLS] + smoothing, counts[CELLS:]
    return Model(names, np.log(runs / runs.sum(axis=0)).astype(np.float32), scripts >= np.maximum(1, least_share * scripts.sum(axis=0)))


def word_scores(found: Letters, model: Model, most: float = 12.0) -> np.ndarray:
    """How much worse than the best each language fits each word: 0 for the best, at most ``most``.

    Languages that do not use the word's script get ``most``, unless none uses it.
    """
    score = np.add.reduceat(model.score[found.cell], found.word, axis=0) if len(found.word) else np.empty((0, len(model.languages)))
    fits = model.uses[found.word_script]
    fits |= ~fits.any(axis=1, keepdims=True)
    score = np.where(fits, score, -np.inf)
    return np.maximum(score - score.max(axis=1, keepdims=True), -most)


def label_words(score: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word so that each text's summed scores, less ``penalty`` a change, are highest.

    All texts advance together by one word, the longest first, so that those left are always the first ones.
    """
    start = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.empty(0, np.int64)
    size = np.diff(np.r_[start, len(text)])
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    left = len(size) - np.searchsorted(size[::-1], np.arange(1, (size[0] if len(size) else 0) + 1))  # texts with a word t
    best = np.zeros(len(text), np.int16)  # the best language up to each word
    stay = np.zeros(score.shape, bool)  # whether a language best follows itself
    held = np.zeros((len(start), score.shape[1]), np.float32)
    for t, n in enumerate(left.tolist()):
        held = held[:n]
        at = start[:n] + t
        if t:
            change = held.max(axis=1, keepdims=True) - penalty
            stay[at] = held >= change
            held = np.maximum(held, change)
        held = held + score[at]
        held -= held.max(axis=1, keepdims=True)
        best[at] = held.argmax(axis=1)
    label = best.copy()
    for t in range(len(left) - 1, 0, -1):
        at = start[: left[t]] + t
        own = label[at]
        label[at - 1] = np.where(stay[at, own], own, best[at - 1])
    return label


def identify(text: Column, model: Model, penalty: float = 20.0) -> Column:
    """The language of a text: a struct of ``lang``, ``score`` and ``spans``.

    ``spans`` lists (``start``, ``end``, ``lang``) for each run of words in one language, in characters, end
    excluded. ``lang`` is the language with the most letters; ``score`` is its share of them times the chance
    that it is right there rather than the next best language. A text without letters, an empty or a NULL one
    has the language ``und``, score 0 and no spans, and so has every text if the model knows no language.
    Whole texts are read, however long.
    """
    def label(texts: list[str]) -> Iterator[tuple[str, float, list]]:
        found = Letters(texts)
        score = word_scores(found, model)
        labels = label_words(score, found.word_text, penalty)
        end_of_word = found.at[found.word + found.word_size - 1] + 1 if len(found.word) else found.word
        # one weight for each text and language
        key = found.word_text * len(model.languages) + labels
        weight = np.bincount(key, found.word_size, len(texts) * len(model.languages)).reshape(len(texts), -1)
        top = weight.argmax(axis=1)
        own = labels == top[found.word_text]
        sums = np.zeros(weight.shape)
        np.add.at(sums, found.word_text[own], score[own])
        margin = sums[np.arange(len(texts)), top]
        sums[np.arange(len(texts)), top] = -np.inf
        margin = margin - sums.max(axis=1) if weight.shape[1] > 1 else np.full(len(texts), np.inf)
        letters = weight.sum(axis=1)
        sure = weight.max(axis=1) / np.maximum(letters, 1) / (1 + np.exp(-np.clip(margin, -50, 50)))
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else key  # the first word of each span
        last = np.r_[first[1:], len(key)] - 1 if len(key) else key
        owner = found.word_text[first]
        start = found.at[found.word[first]] - found.start_of_text[owner]
        end = end_of_word[last] - found.start_of_text[owner]
        edge = np.searchsorted(owner, np.arange(len(texts) + 1))
        names = [model.languages[i] for i in labels[first].tolist()]
        spans = [dict(zip(("start", "end", "lang"), s)) for s in zip(start.tolist(), end.tolist(), names)]
        for i in range(len(texts)):
            known = letters[i] > 0
            yield model.languages[top[i]] if known else UNKNOWN, float(sure[i]) if known else 0.0, spans[edge[i] : edge[i + 1]]

    @F.pandas_udf("lang string, score double, spans array<struct<start:long,end:long,lang:string>>")
    def labelled(texts):
        import pandas as pd

        texts = [one or "" for one in texts]
        rows = [None] * len(texts)
        for part in portions(texts, len(model.languages)):
            for i, row in zip(part, label([texts[i] for i in part])):
                rows[i] = row
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    if not model.languages:
        nothing = F.array().cast("array<struct<start:long,end:long,lang:string>>")
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), nothing.alias("spans"))
    return labelled(text)
