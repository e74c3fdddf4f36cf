"""Main text of web pages by consensus of each host's pages.

Pages of one host share templates.  Each page scores its containers by the
readable text below them and votes for the tightest one that holds most of it;
votes are counted per host over generalised tag-class paths (digits in class
names do not matter).  A container counts with the article around it, so that
headline and lead stay.  Every page is then read again and its text taken from
the container its host elected, or from its own best one where that holds
little of the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import join_by_size, stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|iframe|title|annotation)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^'\">]|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
# Read one after the other from the start of a tag, so that no value is taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")

# Elements that hold other blocks, and elements that are one block of text.
CONTAINERS = frozenset("html body div section article main aside nav header footer form table tbody thead tfoot tr ul ol dl menu blockquote figure details dialog fieldset button center select noscript template svg object".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre address caption figcaption summary legend hr option".split())
# Elements and class words that mark what surrounds an article.
SURROUNDINGS = frozenset("nav footer aside menu dialog button select noscript template svg object".split())
SURROUNDING_WORDS = frozenset(
    "nav navbar navigation menu footer sidebar notice notices cookie cookies consent banner ad ads advert adverts advertisement sponsor sponsored "
    "promo comment comments reply replies respond disqus share sharing social related newsletter subscribe subscription breadcrumb breadcrumbs "
    "pagination pager popup modal overlay login signup search widget toolbar complementary contentinfo alert".split()
)
# Words beside them in the name of such an element.  Inside an article, any other word makes an id the anchor of a section.
PLACE_WORDS = frozenset("area bar block box container content form group header inner item items left link links list main outer panel post posts right section slot thread top bottom unit wrap wrapper".split())
ANCHORLESS = SURROUNDING_WORDS | PLACE_WORDS
WRAPPERS = frozenset("form fieldset".split())  # surroundings, unless they are around the article
PARTS = frozenset("ul ol dl table thead tbody tfoot tr blockquote figure details center".split())  # parts of an article, never all of it
NEARLY_ALL = 0.95  # share of a page's text from which any element is more than its surroundings
MOST = 0.7  # share of a page's readable text that its container must hold


def _attributes(tag: str, raw: str, in_article: bool) -> tuple[str, bool, bool]:
    """The element's generalised label, whether it belongs to the surroundings, and
    whether its names say so, which may also be said of what is around an article."""
    marked = tag in WRAPPERS
    drop = tag in SURROUNDINGS or (tag == "header" and not in_article)
    if not raw or raw.isspace():
        return tag, drop, marked
    label, words = tag, []
    for name, a, b, c in ATTRIBUTE.findall(raw):
        name, value = name.lower(), (a or b or c).lower()
        if name == "class":
            label = ".".join([tag, *re.sub(r"\d+", "#", value).split()])
        if name in ("class", "id", "role"):
            named = re.findall(r"[a-z]+", value)
            if name != "id" or not in_article or ANCHORLESS.issuperset(named):
                words += named
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            drop = True
    if tag not in ("html", "body", "main"):
        marked = marked or not SURROUNDING_WORDS.isdisjoint(words) or (not in_article and "header" in words)
    return label, drop, marked


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """``(container path, text)`` of each readable block, in page order.

    References are decoded, white space inside a block is one space, and
    blocks of the surroundings (menus, adverts, forms, comments, ...) are left
    out.  An element named like the surroundings stays if it is around the
    article.  Unclosed and stray tags are tolerated."""
    blocks: list[tuple[str, str, tuple[int, ...]]] = []
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]  # tag, path, dropped, in an article, marked elements around
    around: list[bool] = []  # for each marked element, whether it is or holds an article or headline
    apart: list[bool] = []  # for each marked element, whether it is outside any article
    held: list[str] = []
    skip_leaf = False

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                blocks.append((stack[-1][1], text, stack[-1][4]))
            held.clear()

    at = 0
    page = page or ""
    for m in MARKUP.finditer(page):
        if m.start() > at and not skip_leaf and not stack[-1][2]:
            held.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in CONTAINERS:
            flush()
            skip_leaf = False
            if m[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            else:
                _, path, dropped, in_article, marks = stack[-1]
                label, drop, marked = _attributes(tag, m[4], in_article)
                article = tag in ("article", "main")
                if article and not marked:
                    for mark in marks:
                        around[mark] = True
                if marked:
                    marks = (*marks, len(around))
                    around.append(article)
                    apart.append("/article" not in path)
                stack.append((tag, f"{path}/{label}", dropped or drop, in_article or article, marks))
        elif tag in LEAVES:
            flush()
            skip_leaf = not m[2] and bool(m[4]) and any(_attributes(tag, m[4], True)[1:])
            if tag == "h1" and not m[2]:
                for mark in stack[-1][4]:
                    around[mark] = True
        elif tag == "br":
            held.append(" ")
    if at < len(page) and not skip_leaf and not stack[-1][2]:
        held.append(page[at:])
    flush()
    held_by = [0] * len(around)
    for _, text, marks in blocks:
        for mark in marks:
            held_by[mark] += len(text)
    total = sum(len(text) for _, text, _ in blocks)
    # Beside an article of its own, even a long thread of comments is not the page's text.
    own = any("/article" in path for path, _, marks in blocks if not marks)
    surrounds = [(own and out) or n < (MOST if article else NEARLY_ALL) * total for n, article, out in zip(held_by, around, apart)]
    return [(path, text) for path, text, marks in blocks if not any(surrounds[mark] for mark in marks)]


def _whole(path: str) -> str:
    """The outermost article around a container, or else its main part, or else the
    container itself, without the lists, tables and quotes it ends in."""
    steps = path.split("/")
    for tag in ("article", "main"):
        for i, step in enumerate(steps):
            if step.partition(".")[0] == tag:
                return "/".join(steps[: i + 1])
    while len(steps) > 2 and steps[-1].partition(".")[0] in PARTS:
        steps.pop()
    return "/".join(steps)


def best_container(blocks: list[tuple[str, str]]) -> tuple[str, int]:
    """The deepest path that holds most of the text, with the article around it, and the characters below it."""
    below: dict[str, int] = defaultdict(int)
    for path, text in blocks:
        while path:
            below[path] += len(text)
            path = path.rpartition("/")[0]
    total = sum(len(text) for _, text in blocks)
    held = [(path.count("/"), n, path) for path, n in below.items() if n >= MOST * total]
    if not held:
        return "", total
    path = _whole(max(held)[2])
    return path, below[path]


def text_below(blocks: list[tuple[str, str]], path: str | None) -> str:
    """Blocks in the elected container if it holds most of the page's text, or else in the page's own best one."""
    inside = [text for own, text in blocks if path and (own == path or own.startswith(path + "/"))]
    if 2 * sum(map(len, inside)) <= sum(len(text) for _, text in blocks):
        path = best_container(blocks)[0]
        inside = [text for own, text in blocks if own == path or own.startswith(path + "/")]
    return "\n".join(inside)


def host_of(url: Column) -> Column:
    """The address's host in lower case; empty when there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for host, page in zip(batch["host"], batch["html"]):
            path, score = best_container(page_blocks(page))
            if path:
                votes[host, path][0] += 1
                votes[host, path][1] += score
        yield pd.DataFrame([(*key, *counts) for key, counts in votes.items()], columns=["host", "path", "pages", "score"])


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path most pages of each host voted for
    (ties: more text, then the later path in code point order)."""
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(_votes, "host string, path string, pages long, score long")
    counted = votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("score").alias("score"))
    return counted.groupBy("host").agg(F.max(F.struct("pages", "score", "path")).alias("best")).select("host", F.col("best.path").alias("path"))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text_below(page_blocks(page), path) for page, path in zip(batch["html"], batch["path"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Pages without html or without readable text give an empty text; repeated
    rows stay repeated; a missing address makes a host of its own; further
    columns are ignored."""
    keyed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Only the short paths travel; the pages stay where they were read.
    return join_by_size(keyed, stored(host_paths(pages)), "host", "left").select("page_id", "url", "html", "path").mapInPandas(_texts, "page_id long, url string, text string, n_chars long")
