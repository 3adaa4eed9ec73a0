"""Extract the main text of web pages with a conditional random field over their blocks.

A page is a sequence of leaf blocks: paragraphs, headings, list items and other stretches of text
without a block inside. Each block is described by its ancestors' tags and names and by its
text. A linear-chain conditional random field, trained on labelled pages, scores every labelling
of the sequence as article or not; Viterbi decoding picks the best one.
"""

from __future__ import annotations

import re
from html import unescape
from math import log2

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that stay within a line of text. All others start and end blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements without content, and those that end when another of their kind begins. A head left
#: open ends where the content begins, so its tag opens nothing.
VOID = set("area base col embed head hr input link meta param source track".split())
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
#: A closed head is skipped as a whole if all tags in it belong there; otherwise its elements are, one by one.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<head\b(?:[^<]++|<(?:[!?]|/(?!head\b)|(?:base|link|meta|noframes|noscript|object|script|style|template|title)\b))*+</head\s*>"
    r"|<title\b.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<(script|style|template|noscript|noframes|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

Model = tuple[dict[str, float], list[float]]


def blocks(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The leaf blocks of a page: features of the ancestors, text, and the share of it in links.

    Scripts, styles and comments are no text. Character references are decoded and white space
    becomes single spaces. Unclosed and misnested elements end with the element around them.
    """
    found, stack, held = [], [("page", ())], []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                found.append((tuple(stack), text, min(1.0, linked / len(text))))
            held.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            held.append(piece)
            if in_link:
                linked += len(piece)

    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        name = m[3]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not m[2]
            elif name == "br":
                held.append(" ")
            continue
        flush()
        in_link = False
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        if name in VOID:
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if name in SIBLINGS:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if stack[k][0] in SIBLINGS[name]:
                    break
        names = tuple(w for x in NAMES.findall(m[4]) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(x)).lower())) if m[4] else ()
        stack.append((name, names))
    add(html[at:])
    flush()
    return found


def ancestor_features(stack: tuple) -> tuple[str, ...]:
    tags = {f"in {tag}" for tag, _ in stack}
    names = {f"named {name}" for _, names in stack for name in names}
    return (*sorted(tags | names), f"leaf {stack[-1][0]}")


def text_features(text: str, links: float) -> tuple[str, ...]:
    return (f"length {int(log2(len(text) + 1))}", f"links {round(2 * links)}", "stop" if text[-1] in ".!?…\"”" else "no stop")


def scores(weight: dict[str, float], page: list, own: dict, known: dict | None = None) -> list[float]:
    """For each block, how much its features speak for the article.

    ``own`` keeps the scores of ancestors, which pages of one site share. ``known`` has their features, if at hand.
    """
    get, out = weight.get, []
    for stack, text, links in page:
        if stack not in own:
            own[stack] = sum(get(f, 0.0) for f in (known[stack] if known else ancestor_features(stack))) + get("bias", 0.0)
        out.append(own[stack] + sum(get(f, 0.0) for f in text_features(text, links)))
    return out


def decode(model: Model, page: list, own: dict | None = None) -> list[bool]:
    """The most probable labelling (Viterbi). ``model[1]`` scores moves: 00, 01, 10, 11."""
    stay_out, enter, leave, stay_in = model[1]
    out = into = 0.0
    back = []
    for score in scores(model[0], page, {} if own is None else own):
        from_in = (into + leave > out + stay_out, into + stay_in > out + enter)
        out, into = max(out + stay_out, into + leave), max(out + enter, into + stay_in) + score
        back.append(from_in)
    label, labels = into > out, []
    for from_out, from_into in reversed(back):
        labels.append(label)
        label = from_into if label else from_out
    return labels[::-1]


def train(pages: list[tuple[list, list[bool]]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Fit the field to labelled pages by following the gradient of their log-likelihood.

    ``pages`` holds the blocks of each page and whether each is article text. The model's size
    is that of the distinct features; a few hundred pages are enough.
    """
    weight: dict[str, float] = {}
    moves = np.zeros((2, 2))
    squares: dict[str, float] = {}
    known = {stack: ancestor_features(stack) for page, _ in pages for stack, _, _ in page}
    for _ in range(epochs):
        for page, labels in pages:
            if not page:
                continue
            local = np.stack([np.zeros(len(page)), scores(weight, page, {}, known)], axis=1)
            ahead, behind = np.zeros_like(local), np.zeros_like(local)
            before = np.zeros(2)
            for k in range(len(page)):
                start = before[:, None] + moves if k else moves[:1]
                ahead[k] = before = np.logaddexp.reduce(start, axis=0) + local[k]
            for k in range(len(page) - 2, -1, -1):
                behind[k] = np.logaddexp.reduce(moves + local[k + 1] + behind[k + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            chance = np.exp(ahead + behind - total)[:, 1]
            truth = np.array(labels, float)
            for (stack, text, links), miss in zip(page, truth - chance):
                if abs(miss) > 1e-3:
                    for f in (*known[stack], *text_features(text, links), "bias"):
                        squares[f] = squares.get(f, 1e-2) + miss * miss
                        weight[f] = weight.get(f, 0.0) * (1 - decay) + rate * miss / squares[f] ** 0.5
            step = np.zeros((2, 2))
            step[0, int(truth[0])] += 1
            step[0] -= [1 - chance[0], chance[0]]
            for k in range(1, len(page)):
                step[int(truth[k - 1]), int(truth[k])] += 1
                step -= np.exp(ahead[k - 1][:, None] + moves + local[k] + behind[k] - total)
            moves += 0.02 * step
    return weight, moves.ravel().tolist()


def main_text(html: Column, model: Model) -> Column:
    """The article of a page: its blocks in page order, joined by blank lines; empty if none.

    NULL and empty pages have no article. Nothing is capped, whatever the length of the page.
    """

    @F.pandas_udf("string")
    def extract(pages):
        import pandas as pd

        out, own = [], {}
        for html in pages:
            page = blocks(html or "")
            out.append("\n\n".join(text for (_, text, _), main in zip(page, decode(model, page, own)) if main))
        return pd.Series(out, dtype=object)

    return extract(html)
