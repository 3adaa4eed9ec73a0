"""Labelled web pages to train the extraction model on, composed from common page layouts.

The prose is made up. Every block is labelled by the part of the layout it belongs to, so the
number of pages is a parameter and the labels are exact.
"""

from __future__ import annotations

import random

from trailkit.llm.html_extraction import blocks

#: Stands before the text of article blocks and is removed again after parsing.
MARK = "\ue000"
#: Usual names of page parts.
ARTICLE = ["article", "main", 'div class="content"', 'div class="post-content"', 'div class="entry"', 'div id="article-body"', 'div class="story"', 'section class="text"', "div"]
MENU = ["nav", 'div class="menu"', 'div id="navigation"', 'ul class="nav-links"', 'div class="breadcrumb"', 'div role="navigation"']
NOTICE = ['div class="cookie-notice"', 'div id="consent-banner"', 'div class="alert"', 'div class="notice"', 'div role="dialog"', 'div class="popup"', 'div class="paywall subscribe"']
ADVERT = ['div class="ad"', 'div class="advert"', 'div id="ads"', 'div class="sponsored promo"', 'aside class="advertisement"', 'div class="banner"']
SIDE = ["aside", 'div class="sidebar"', 'div class="related"', 'div id="widget"', 'div class="share-buttons social"', 'section class="recommended more"', 'div class="newsletter"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'div id="disqus-thread"', 'ol class="comment-list"', 'div class="replies discussion"', 'section class="reader-comments"']
FOOT = ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright legal"']
HEAD = ["header", 'div class="header"', 'div id="masthead"', 'div class="site-header top"']


def sample_page(rng: random.Random) -> str:
    def prose(least: int, most: int) -> str:
        words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])

    def wrap(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def links(n: int) -> str:
        return wrap("ul", "".join(f'<li><a href="/{k}">{prose(1, 3)}</a></li>' for k in range(n)))

    def other(kinds: list[str], chance: float, longest: int = 14) -> str:
        if rng.random() > chance:
            return ""
        inner = rng.choice([lambda: prose(2, longest), lambda: wrap("p", prose(2, longest)), lambda: links(rng.randint(2, 6)), lambda: wrap("h3", prose(1, 4)) + wrap("p", prose(3, 2 * longest))])
        return wrap(rng.choice(kinds), inner())

    def article() -> str:
        parts = [wrap("h1", MARK + prose(2, 12))] if rng.random() < 0.85 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.72:
                text = MARK + rng.choice(["", "", "<b>", "<em>"]) + prose(1, 90)
                parts.append(rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p>{text}<br>{prose(2, 20)}</p>"]))
            elif kind < 0.8:
                parts.append(wrap(rng.choice(["h2", "h3"]), MARK + prose(1, 7)))
            elif kind < 0.88:
                parts.append(wrap(rng.choice(["ul", "ol"]), "".join(wrap("li", MARK + prose(2, 15)) for _ in range(rng.randint(1, 5)))))
            elif kind < 0.93:
                parts.append(wrap("blockquote", MARK + prose(5, 40)))
            else:
                parts.append(wrap("table", "<tr>" + "".join(wrap("td", MARK + prose(1, 4)) for _ in range(3)) + "</tr>"))
            parts.append(other(ADVERT + SIDE, 0.06))
        return wrap(rng.choice(ARTICLE), "".join(parts))

    comments = wrap(rng.choice(COMMENTS), "".join(wrap(rng.choice(["p", "li", "article", 'div class="comment"']), prose(2, 60)) for _ in range(rng.randint(1, 6)))) if rng.random() < 0.4 else ""
    form = wrap("form", f"<label>{prose(1, 3)}</label><input><button>{prose(1, 2)}</button>") if rng.random() < 0.3 else ""
    after = [comments, form, other(SIDE, 0.4), other(ADVERT, 0.3)]
    rng.shuffle(after)
    return ("<html><head><title>x</title></head><body>" + other(HEAD, 0.5) + other(MENU, 0.8) + other(NOTICE, 0.4, 30) + other(SIDE, 0.2) + other(ADVERT, 0.4)
            + article() + "".join(after) + other(FOOT, 0.85, 25) + "</body></html>")


def labelled_pages(n: int = 400, seed: int = 0) -> list[tuple[list, list[bool]]]:
    """The blocks of ``n`` sample pages and whether each belongs to the article."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        page = blocks(sample_page(rng))
        out.append(([(s, t.replace(MARK, "").strip() or "x", x) for s, t, x in page], [MARK in t for _, t, _ in page]))
    return out
