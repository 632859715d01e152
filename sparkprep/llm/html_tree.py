"""A tolerant reader that turns HTML into a flat list of elements and their texts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Attributes up to the end of a tag; a quote opens a value only behind an equals sign.
_INSIDE = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
#: Raw text runs to its end tag or the end of the page; other skipped elements need an end tag before the next of their kind.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|textarea|title|iframe)\b{_INSIDE}>.*?(?:</\1\s*>|$)"
    rf"|<(?!svg\b{_INSIDE}(?<=/)>)(noscript|template|svg|select|button|object)\b{_INSIDE}>[^<]*(?:<(?!/?\2\b)[^<]*)*</\2\s*>"
    rf"|<(/?)([a-z][^\s/>]*)({_INSIDE})>|<[!?/][^>]*>|<[a-z/!?][^>]*$", re.I | re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|itemprop|aria-label|hidden)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a line of their own.
BLOCK = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
#: What an opening tag closes if it is still open, up to the element that holds both.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Page:
    """Elements in page order; ``texts`` has (element, text, whether a new block starts before it)."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    marks: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)


def parse(html: str | None) -> Page:
    """Read a page; never fails.

    Scripts, styles, titles, form controls and comments are skipped with their
    content, unclosed elements end with the one around them, a block ends an open
    paragraph, and character references are decoded.
    """
    page, stack, fresh, at = Page(), [0], True, 0
    html = html or ""

    def text(part: str) -> None:
        nonlocal fresh
        if part:
            page.texts.append((stack[-1], unescape(part), fresh))
            fresh = False

    def close(names: set[str], until: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in names:
                del stack[depth:]
                return
            if tag in until:
                return

    for found in _TOKEN.finditer(html):
        text(html[at:found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
        if tag in BLOCK:
            fresh = True
        if found[3]:
            close({tag}, set())
        elif tag not in VOID and not (tag == "svg" and found[5].endswith("/")):
            if tag in BLOCK:
                close({"p"}, {"td", "th", "table", "button"})
            close(*_CLOSES.get(tag, (set(), set())))
            marks = " ".join(a[2].strip("\"'") for a in _ATTRIBUTE.finditer(found[5]))
            page.tags.append(tag)
            page.parents.append(stack[-1])
            page.marks.append(marks.lower())
            stack.append(len(page.tags) - 1)
    text(html[at:])
    return page


def blocks(page: Page, keep: list[bool]) -> str:
    """The text of the kept elements: white space joined, one line per block, no empty lines."""
    lines: list[list[str]] = []
    fresh = True
    for element, text, new in page.texts:
        fresh = fresh or new
        if keep[element]:
            if fresh:
                lines.append([])
            lines[-1].append(text)
            fresh = False
    return "\n".join(x for x in (" ".join("".join(line).split()) for line in lines) if x)
