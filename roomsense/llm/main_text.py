"""Extracting a web page's main text by composite text density.

A page is parsed into a tree of its block elements.  Every element's density is
its text outside links, in characters per block tag.  The thinnest element on the
way from the body to the one whose children's densities have the largest sum sets
a threshold, and all parts of the page that reach it are kept.  If the way leads
through an ``article`` or ``main`` element, only such elements are kept, whole.
Menus, adverts, forms and the like are recognised by tag, role or class and left
out before, unless they wrap the page's article or most of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import with_outputs

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul""".split())
ARTICLES = frozenset(["article", "main"])
# Blocks of running text: short ones beside the main text belong to it.
RUNNING = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noframes xmp svg math select object".split())
LEFT_OUT = frozenset("nav footer aside form button menu dialog input label".split())
# Parts of class names and ids, and roles, of what surrounds an article.
LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment
comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup
promo promotion related sidebar share sharing social sponsor sponsored subscribe toolbar widget""".split())
LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# An open element (left) is closed by the start of one of those on the right.
CLOSED_BY = {"p": BLOCKS - {"body", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}, "li": {"li"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "parent", "parts", "left_out", "block", "in_article")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.parts: list[Element | str] = []
        # The innermost block that the element lies in or is.
        self.block: Element = self if tag in BLOCKS else parent.block
        self.in_article: bool = tag in ARTICLES or parent is not None and parent.in_article


def _is_left_out(tag: str, attributes: str, inside: Element) -> bool:
    if tag in LEFT_OUT:
        return True
    if tag == "header":  # an article's own header holds its title
        return not inside.in_article
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "role":
            if value in LEFT_OUT_ROLES:
                return True
        elif not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", value)):
            return True
    return bool(_HIDDEN.search(attributes))


def parse(html: str) -> Element:
    """The page's element tree; unclosed and misplaced tags are mended as browsers do."""
    root = here = Element("body", None)
    at, n_open = 0, Counter()

    def leave(element: Element) -> Element:
        """Close ``element`` and all that is open in it."""
        inner = here
        while inner is not element.parent:
            n_open[inner.tag] -= 1
            inner = inner.parent
        return inner

    while match := _MARKUP.search(html, at):
        if match.start() > at:
            here.parts.append(html[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match[1] or match[4]:
            if not n_open[tag]:
                continue
            opened = here
            while opened is not root and opened.tag != tag and not (tag not in BLOCKS and opened.tag in BLOCKS):
                opened = opened.parent
            if opened is not root and opened.tag == tag:
                here = leave(opened)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        closes = here.block
        while closes is not root and tag not in CLOSED_BY.get(closes.tag, ()):
            closes = closes.parent.block if closes.tag in ("p", "dd", "dt") else root
        if closes is not root:
            here = leave(closes)
        element = Element(tag, here, _is_left_out(tag, match[3] or match[6] or "", here))
        here.parts.append(element)
        if tag not in VOID:
            here = element
            n_open[tag] += 1
    here.parts.append(html[at:])
    return root


def _inner(element: Element) -> list[Element]:
    return [x for x in element.parts if isinstance(x, Element) and not x.left_out]


def _length(element: Element) -> int:
    """The characters that stand in the element itself."""
    return sum(len(x.strip()) for x in element.parts if isinstance(x, str))


def _with_parents(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _keep_wrappers(root: Element) -> None:
    """Take back what was left out but wraps the largest article or, on pages without one, most of the text."""
    order = [root]
    for element in order:
        order += [x for x in element.parts if isinstance(x, Element)]
    if not any(x.left_out for x in order):
        return
    plain: dict[Element, int] = {}
    for element in reversed(order):
        plain[element] = 0 if element.tag == "a" else _length(element) + sum(
            plain[x] for x in element.parts if isinstance(x, Element))
    article = max((x for x in order if x.tag in ARTICLES), key=plain.get, default=None)
    wrappers = _with_parents(article) if article and plain[article] else [
        x for x in order if 2 * plain[x] > plain[root]]
    for element in wrappers:
        element.left_out = False


def _main_elements(root: Element) -> list[Element]:
    """The elements that hold the main text; thin parts inside them are marked as left out."""
    order = [root]
    for element in order:
        order += _inner(element)
    chars, linked, tags, sums, density, densest = {}, {}, {}, {}, {}, {}
    for element in reversed(order):
        inner = _inner(element)
        n = _length(element) + sum(chars[x] for x in inner)
        chars[element], tags[element] = n, (element.tag in BLOCKS) + sum(tags[x] for x in inner)
        linked[element] = n if element.tag == "a" else sum(linked[x] for x in inner)
        density[element] = (n - linked[element]) / max(1, tags[element])
        # Inline elements pass their blocks' densities on.
        sums[element] = sum(density[x] if x.tag in BLOCKS else sums[x] for x in inner)
        # The block with the largest sum in this element, itself included.
        blocks = [densest[x] for x in inner if densest[x]]
        densest[element] = max([element, *blocks] if element.tag in BLOCKS else blocks, key=sums.get, default=None)
    best = densest[root]
    if not sums[best]:
        return [root]
    path = _with_parents(best)
    least = min(density[x] for x in path)
    if not ARTICLES.isdisjoint(x.tag for x in path):
        found, stack = [], [root]
        while stack:
            element = stack.pop()
            if element.tag in ARTICLES and density[element] >= least:
                found.append(element)
            else:
                stack += reversed(_inner(element))
        return found

    whole = {densest[x] for x in order if x.tag in BLOCKS and density[x] >= least and chars[x] > linked[x]}
    holding = set()
    for element in whole:
        # What holds one of them is looked at once, however deep the page is.
        while element and element not in holding:
            holding.add(element)
            element = element.parent
    stack = [root]
    while stack:
        element = stack.pop()
        if element in whole:
            continue
        inner = _inner(element)
        stack += [x for x in inner if x in holding]
        others = [x for x in inner if x not in holding]
        loose = [x for x in others if x.tag not in BLOCKS]
        mostly_links = 2 * sum(linked[x] for x in loose) > _length(element) + sum(chars[x] for x in loose)
        for x in others:
            x.left_out = mostly_links if x.tag not in BLOCKS else x.tag not in RUNNING or 2 * linked[x] > chars[x]
        if mostly_links:
            element.parts = [x for x in element.parts if isinstance(x, Element)]
    return [root]


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block; empty for an empty page."""
    blocks, text = [], []

    def end_block() -> None:
        if line := " ".join(unescape("".join(text)).split()):
            blocks.append(line)
        text.clear()

    root = parse(html or "")
    _keep_wrappers(root)
    stack: list = _main_elements(root)[::-1]
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append(" ")
        elif not part.left_out:
            if part.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)
    return of(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``, and its length ``n_chars``."""
    done = pages.withColumn("_text", main_text_column(F.coalesce("html", F.lit(""))))
    return with_outputs(done, {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}).drop("_text")
