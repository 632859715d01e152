"""The main text of web pages: boosted trees over DOM elements, decoded as a tree.

Each element gets the odds that it belongs to the article, from the density of
text and links in its subtree, the words in its attributes, its depth and its
siblings.  An element can only be kept with everything around it, so the best
consistent choice for the whole tree is taken instead of each element's own.

Nobody labels elements by hand.  The trees learn from pages that mark their
article and its surroundings, by elements such as ``article`` and ``nav`` or by
attribute words.  Sites of one corpus look alike, so each such page is also
recomposed: its own lines are dealt anew to an article and to menus, notices,
adverts, forms and comments around and inside it.  Some pages are shown without
their marks, so that the shape of the text is learned too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.boosting import Trees, fit_trees
from sparkprep.llm.common import bounded_sample
from sparkprep.llm.html_tree import BLOCK, Page, blocks, parse

#: Pages that the trees are fitted on, at most about.
FIT_PAGES = 1_000
#: Elements and attribute words that say what stands around an article.
AROUND_TAGS = frozenset("nav header footer aside form menu dialog search head".split())
AROUND_WORDS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert adverts advertisement banner promo "
    "sponsor sponsored comment comments reply replies disqus discussion cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe signup login form search share social related recommended breadcrumb breadcrumbs pagination "
    "widget contentinfo complementary copyright legal toolbar tags hidden".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article articlebody post story entry main content body text".split())
#: Class names such as ``has-sidebar`` or ``comments-open`` tell the state of a page, not what an element is.
_STATE = re.compile(r"\b(?:has|no|is|with|without)[-_][a-z_-]+|\b[a-z_-]+[-_](?:open|closed|enabled|disabled|on|off)\b")
_WORDS = re.compile(r"[a-z]+")


def _kinds(page: Page) -> np.ndarray:
    """What each element says of itself: 1 article, -1 around it, 0 nothing."""
    out = np.zeros(len(page.tags), np.int64)
    for i, (tag, marks) in enumerate(zip(page.tags, page.marks, strict=True)):
        if tag in ("html", "body"):
            continue
        words = set(_WORDS.findall(_STATE.sub(" ", marks))) if marks else set()
        if tag in AROUND_TAGS or words & AROUND_WORDS and (tag not in ARTICLE_TAGS or "hidden" in words):
            out[i] = -1
        elif tag in ARTICLE_TAGS or words & ARTICLE_WORDS:
            out[i] = 1
    # a header inside an article holds its title
    for i, tag in enumerate(page.tags):
        if tag == "header" and not page.marks[i] and any(page.tags[j] in ARTICLE_TAGS for j in _around(page, i)):
            out[i] = 0
    return out


def _around(page: Page, i: int) -> Iterator[int]:
    while (i := page.parents[i]) >= 0:
        yield i


def features(page: Page, marked: bool = True) -> np.ndarray:
    """One row per element; without ``marked`` as if no element said what it is."""
    n = len(page.tags)
    parent = np.array(page.parents)
    own = np.zeros((n, 5))  # characters, characters in links, marks ending clauses, words, elements
    own[:, 4] = 1
    link = np.zeros(n, bool)
    depth, nearest, kinds = np.zeros(n), np.zeros(n), _kinds(page) if marked else np.zeros(n, np.int64)
    for i in range(1, n):
        link[i] = page.tags[i] == "a" or link[parent[i]]
        depth[i] = depth[parent[i]] + 1
        nearest[i] = kinds[i] or nearest[parent[i]]
    before = np.zeros(n)
    total = 0
    seen = 0
    for element, text, _ in page.texts:
        while seen <= element:
            before[seen] = total
            seen += 1
        size = len(text.strip())
        total += size
        own[element, :4] += (size, size * link[element], text.count(".") + text.count(","), text.count(" ") + 1)
    before[seen:] = total
    whole = own.copy()
    for i in range(n - 1, 0, -1):
        whole[parent[i]] += whole[i]
    children = np.bincount(parent[1:], minlength=n)
    place, alike = np.zeros(n), np.zeros(n)
    counts: dict[tuple[int, str], int] = {}
    so_far = np.zeros(n)
    for i in range(1, n):
        place[i] = so_far[parent[i]] / children[parent[i]]
        so_far[parent[i]] += 1
        counts[parent[i], page.tags[i]] = counts.get((parent[i], page.tags[i]), 0) + 1
    for i in range(1, n):
        alike[i] = counts[parent[i], page.tags[i]]
    size = np.maximum(whole[:, 0], 1)
    up = np.maximum(parent, 0)
    return np.column_stack((
        np.log1p(whole[:, 0]), np.log1p(own[:, 0]), whole[:, 0] / whole[:, 4], whole[:, 1] / size, whole[:, 2] / size,
        size / np.maximum(whole[:, 3], 1), np.log1p(whole[:, 4]), whole[:, 0] / max(total, 1), before / max(total, 1),
        depth, children, place, alike, whole[up, 1] / size[up], whole[up, 0] / whole[up, 4],
        [tag in BLOCK for tag in page.tags], [tag == "p" for tag in page.tags], [tag in ("li", "a") for tag in page.tags],
        kinds, nearest))


def weak_labels(page: Page) -> np.ndarray | None:
    """Whether each element belongs to the marked article or holds it; None if the page marks none."""
    kinds = _kinds(page)
    if not (kinds > 0).any():
        return None
    inside = np.zeros(len(kinds))
    for i in range(1, len(kinds)):
        inside[i] = kinds[i] > 0 or kinds[i] == 0 and inside[page.parents[i]] > 0
    label = inside.copy()
    for i in range(len(kinds) - 1, 0, -1):
        label[page.parents[i]] = max(label[page.parents[i]], label[i])
    return label


def recompose(lines: list[str], dice: random.Random) -> str:
    """A page of another make: some of ``lines`` as an article, others around and inside it."""
    def line() -> str:
        return escape(dice.choice(lines))

    def open_tag(tags: frozenset[str], words: frozenset[str]) -> tuple[str, str]:
        if dice.random() < 0.4:
            tag = dice.choice(sorted(tags - {"head"}))
            return f"<{tag}>", f"</{tag}>"
        name = dice.choice(("class", "id"))
        tag = dice.choice(("div", "section", "ul"))
        return f'<{tag} {name}="{dice.choice(sorted(words))}">', f"</{tag}>"

    def around() -> str:
        start, end = open_tag(AROUND_TAGS, AROUND_WORDS)
        inner = dice.choice((
            lambda: "".join(f"<li><a href='#'>{' '.join(line().split()[:3])}</a></li>" for _ in range(dice.randint(2, 8))),
            lambda: "".join(f"<p>{line()}</p>" for _ in range(dice.randint(1, 5))),
            lambda: f"<label>{' '.join(line().split()[:2])}</label><input>", line,
            lambda: "".join(f"<div><b>{line()[:12]}</b><p>{line()}</p></div>" for _ in range(dice.randint(1, 4)))))()
        return start + inner + end

    def sides(most: int) -> str:
        return "".join(around() for _ in range(dice.randint(0, most)))

    start, end = open_tag(ARTICLE_TAGS, ARTICLE_WORDS)
    heading = f"<h{dice.randint(1, 3)}>{line()[:60]}</h1>" if dice.random() < 0.7 else ""
    body = [dice.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>"))
            .format(line()) + (around() if dice.random() < 0.1 else "") for _ in range(dice.randint(1, 12))]
    return f"<html><body>{sides(3)}{start}{heading}{''.join(body)}{sides(1)}{end}{sides(3)}</body></html>"


def decode(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which each kept one has a kept parent."""
    odds = np.clip(odds, -20, 20)
    yes, no = -np.log1p(np.exp(-odds)), -np.log1p(np.exp(odds))
    for i in range(len(odds) - 1, 0, -1):
        yes[page.parents[i]] += max(yes[i], no[i])
        no[page.parents[i]] += no[i]
    keep = [True] * len(odds)
    for i in range(1, len(odds)):
        keep[i] = bool(keep[page.parents[i]] and yes[i] > no[i])
    return keep


def fit_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", rows: int = FIT_PAGES) -> Trees:
    """Trees fitted on about ``rows`` of the pages and on what is recomposed from them.

    An empty table teaches nothing: all elements are then kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column("html"):
                page, dice = parse(html.as_py()), random.Random(html.as_py())
                lines = blocks(page, [True] * len(page.tags)).split("\n")
                for view in (page, *(parse(recompose(lines, dice)) for _ in range(3))):
                    label = weak_labels(view)
                    if label is not None:
                        rows = np.column_stack((label, features(view, dice.random() < 0.8)))
                        found.append(rows.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["rows"])

    sample = bounded_sample(pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).dropna(), "id", rows)
    parts = [bytes(r.rows) for r in sample.mapInArrow(run, "rows binary").collect()]
    table = np.frombuffer(b"".join(sorted(parts)), np.float32).reshape(-1, features(Page()).shape[1] + 1)
    return fit_trees(table[:, 1:], table[:, 0], rounds=60, depth=4)


def extract_main_text(pages: DataFrame, trees: Trees, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The article of each page as ``text``, one line per block, and its length ``n_chars``.

    One row per input row.  Null html, or a page without an article, gives an
    empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 200):
                pages = [parse(x.as_py()) for x in batch.column("html").slice(at, 200)]
                rows = [features(p) for p in pages]
                odds = np.split(trees.log_odds(np.concatenate(rows).astype(np.float32)), np.cumsum([len(r) for r in rows])[:-1])
                texts += [blocks(p, decode(p, o)) for p, o in zip(pages, odds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return (rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
