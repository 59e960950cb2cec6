"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score 1 and tags score below 0, by weights learned from pages whose own
markup says where the article is.  One linear scan finds the contiguous region with the highest score; its text is the
main text.  Elements that never belong to an article, such as menus, adverts and reader comments, are cut out first.  Some
are told by their tag; a class or id is only a hint, which doesn't count for elements that hold the article themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages looked at for weights, the first by a hash of their text.
SAMPLE_PAGES = 500

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b(?>[^>]*)>.*?(?:</\1\s*>|\Z)"""
                   r"""|<[/!?a-z](?:[^"'>]|"[^"]*"|'[^']*')*+>|<[/!?a-z][^>]*(?:>|\Z)|[^<]+|<""", re.S | re.I)
TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose text stands apart from the text around them.
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form"
                   " h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th"
                   " thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that are never part of an article.
ASIDES = frozenset("aside button dialog footer form head iframe menu nav object select".split())
#: Words in a class, id or role that mark such elements.
COMMENT_HINTS = frozenset(("comment", "comments", "disqus"))
ASIDE_HINTS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer login masthead menu modal nav navbar navigation newsletter notice notices"
                        " pagination popup promo promotion related respond search share sharing sidebar social sponsor"
                        " sponsored subscribe toolbar widget".split())


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yields ("text", its words, "") or ("open" or "close", tag name, tag); comments and scripts are left out."""
    for found in TOKEN.finditer(page):
        part = found[0]
        if part[0] != "<" or part == "<":
            yield "text", part, ""
        elif (tag := TAG.match(part)) and not found[1]:
            yield "close" if tag[1] else "open", tag[2].lower(), part


def hints(name: str, tag: str) -> frozenset[str]:
    """Words of the class, id or role that mark an element as an aside; headings and whole pages have none."""
    if "=" not in tag or name in ("html", "body") or re.fullmatch("h[1-6]", name):
        return frozenset()
    words = {word for value in HINT.findall(tag) for word in re.split(r"[\W_]+", "".join(value).lower())}
    return words & (COMMENT_HINTS if name in ARTICLE else ASIDE_HINTS | COMMENT_HINTS)


def element_end(found: list[tuple[str, str, str]], start: int) -> int:
    """The token after an element.  One that is never closed ends where an article begins or ends, or with the page."""
    name, depth, article = found[start][1], 1, len(found)
    for i in range(start + 1, len(found)):
        kind, other, _ = found[i]
        if kind == "text":
            continue
        if other in ARTICLE:
            article = min(article, i)
        if other == name:
            depth += 1 if kind == "open" else -1
            if not depth:
                return i + 1
    return article


def holds_article(element: list[tuple[str, str, str]], words: int, comments: bool) -> bool:
    """Whether an element with hints holds the article itself: its main heading, an article element or most of the words.

    Comments can be longer than the article and come as article elements, so only a main heading counts for them.
    """
    inner = [(name, tag) for kind, name, tag in element[1:] if kind == "open"]
    if any(name == "h1" for name, _ in inner):
        return True
    if comments:
        return False
    own = sum(len(text.split()) for kind, text, _ in element if kind == "text")
    return 2 * own > words or any(name in ARTICLE and not hints(name, tag) for name, tag in inner)


def marked(page: str) -> list[tuple[str, str, bool, bool]]:
    """Tokens of a page as (kind, text or tag name, inside an article element, inside an aside)."""
    found = list(tokens(page))
    words = sum(len(text.split()) for kind, text, _ in found if kind == "text")
    out, inside, i = [], 0, 0
    while i < len(found):
        kind, name, tag = found[i]
        if kind == "open" and name not in VOID:
            certain = name in ASIDES or name == "header" and not inside
            hinted = frozenset() if certain else hints(name, tag)
            if certain or hinted:
                end = element_end(found, i)
                if certain or not holds_article(found[i:end], words, bool(hinted & COMMENT_HINTS)):
                    out += [(k, n, inside > 0, True) for k, n, _ in found[i:end]]
                    i = end
                    continue
        out.append((kind, name, inside > 0, False))
        if name in ARTICLE and kind != "text":
            inside = max(0, inside + (1 if kind == "open" else -1))
        i += 1
    return out


def tag_weights(pages: list[str]) -> dict[str, float]:
    """Scores of tags: the log odds of standing inside an article element, never above 0."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for kind, name, within, aside in marked(page):
            if kind != "text":
                (inside if within and not aside and name not in ARTICLE else outside)[name] += 1
    return {name: min(0.0, log((inside[name] + 1) / (outside[name] + 1))) for name in inside | outside}


def fit_weights(pages: DataFrame, *, html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Learns tag weights from at most ``sample_pages`` different pages that mark their article in their own markup.

    Tasks send hashes to choose from, and only the chosen pages themselves.
    """
    labelled = (pages.select(F.col(html_column).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
                .withColumn("hash", F.xxhash64("html")))
    chosen = [r["hash"] for r in labelled.select("hash").distinct().orderBy("hash").limit(sample_pages).collect()]
    rows = labelled.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    return tag_weights([r["html"] for r in rows])


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region, a line for each block."""
    sequence = marked(page or "")
    best, begin, end, score, start = 0.0, 0, 0, 0.0, 0
    for i, (kind, name, within, aside) in enumerate(sequence):
        if kind == "text":
            score += 0 if aside else len(name.split())
        elif not (within and aside):
            score += weights.get(name, -1.0)
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, begin, end = score, start, i + 1
    blocks, block = [], []
    for kind, name, _, aside in sequence[begin:end]:
        if kind == "text" and not aside:
            block.append(name)
        elif kind != "text" and name in BLOCKS:
            blocks.append(block)
            block = []
        elif name == "br":
            block.append(" ")
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.

    A null page is empty.  Unclosed tags, comments and quotes end with the page.  Repeated rows are extracted one by
    one, and other columns of ``pages`` are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
