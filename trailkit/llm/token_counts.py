"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments where a single space stands between two visible characters: a
pre-token always starts there, so segments can be encoded one by one. A binary tree over the
segments keeps, in each node, the characters and tokens below it. An edit re-encodes the
segments it touches, and their neighbours where a cut is no longer safe, and then updates the
sums above them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.tokens import encode

#: Characters in a segment, about; a segment ends at the next safe cut.
SEGMENT = 512
TREE = "struct<chars: array<int>, tokens: array<int>>"


def safe(text: str, at: int) -> bool:
    """Whether a pre-token starts at ``at`` whatever stands further away."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def segments(text: str) -> list[str]:
    """Cut a text into segments; blank runs and long words are not cut."""
    found, start = [], 0
    while True:
        at = text.find(" ", start + SEGMENT)
        while at > 0 and not safe(text, at):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        found.append(text[start:at])
        start = at
    return [*found, text[start:]]


class Tree:
    """Sums over 2^k leaves, stored as one list: node n has the children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> Tree:
        """A tree over the characters and tokens of each leaf."""
        size = 1 << (len(leaves) - 1).bit_length()
        spare = [(0, 0)] * (size - len(leaves))
        chars, tokens = ([0] * size + list(column) for column in zip(*leaves, *spare))
        tree = cls(chars, tokens)
        for node in range(size - 1, 0, -1):
            tree.add_up(node)
        return tree

    def add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def splice(self, first: int, last: int, new: list[tuple[int, int]]) -> None:
        """Put ``new`` leaves in the place of some; the others keep their counts, and empty ones go."""
        have = list(zip(self.chars[self.leaves :], self.tokens[self.leaves :]))
        leaves = [leaf for leaf in have[:first] if leaf[0]] + new + [leaf for leaf in have[last + 1 :] if leaf[0]]
        tree = Tree.of(leaves)
        self.chars, self.tokens, self.leaves = tree.chars, tree.tokens, tree.leaves

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the text and how much was encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, left = self.find(max(start - 1, 0))
        last, right = self.find(end)
        right += self.chars[self.leaves + last]
        grown = len(new) - (end - start)
        text = text[:start] + new + text[end:]
        while left > 0 and not safe(text, left):
            first -= 1
            left -= self.chars[self.leaves + first]
        while right + grown < len(text) and not safe(text, right + grown):
            last += 1
            right += self.chars[self.leaves + last]
        region = text[left : right + grown]
        parts = segments(region)
        if len(parts) > last - first + 1:
            self.splice(first, last, [(len(part), count(part)) for part in parts])
            return text, len(region)
        for k in range(first, last + 1):
            part = parts[k - first] if k - first < len(parts) else ""
            self.chars[self.leaves + k], self.tokens[self.leaves + k] = len(part), count(part) if part else 0
        low, high = (self.leaves + first) // 2, (self.leaves + last) // 2
        while low:
            for node in range(low, high + 1):
                self.add_up(node)
            low, high = low // 2, high // 2
        return text, len(region)


def count_tokens(text: Column, tokenizer: str) -> Column:
    """The segment tree of a text; ``tokens[1]`` is its token count. NULL counts as empty."""

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [Tree.of([(len(part), len(encode(tokenizer, part))) for part in segments(text or "")]) for text in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return build(text)


def with_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``tree`` and ``n_tokens`` to ``docs``, replacing columns of these names."""
    return docs.withColumn("tree", count_tokens(F.col("text"), tokenizer)).withColumn("n_tokens", total("tree"))


def total(tree: str) -> Column:
    return F.get(F.col(tree)["tokens"], 1).cast("long")


def apply_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply the column ``edits`` to each row of ``with_counts`` and bring the counts up to date.

    ``edits`` is an array of (``start``, ``end``, ``text``): replace these characters, in this order,
    each edit on the result of the one before. Positions beyond the text count as its end, NULL
    edits as none and NULL replacements as empty. ``text``, ``tree`` and ``n_tokens`` are updated, and
    ``n_encoded`` tells how many characters were encoded for it.
    """

    @F.pandas_udf(f"text string, tree {TREE}, encoded long")
    def update(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        out = []
        for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            tree, encoded = Tree(list(map(int, chars)), list(map(int, tokens))), 0
            for change in changes if changes is not None else ():
                if change is not None and change["start"] is not None and change["end"] is not None:
                    text, n = tree.edit(text or "", int(change["start"]), int(change["end"]), change["text"] or "",
                                        lambda part: len(encode(tokenizer, part)))
                    encoded += n
            out.append((text, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
        return pd.DataFrame(out, columns=["text", "tree", "encoded"])

    return (counted.withColumn("edits", update("text", "tree", "edits"))
            .withColumns({"text": F.col("edits.text"), "tree": F.col("edits.tree"), "n_encoded": F.col("edits.encoded")})
            .withColumn("n_tokens", total("tree")).drop("edits"))
