"""Main text of web pages by deducing each host's template.

Tokens of a page are its elements (by their path) and the texts in them. Tokens with the
same occurrence vector over a host's pages, that is the same count on every page, form an
equivalence class. A text in the class of its own enclosing element never varies where that
element occurs, so both nest in the host's template; texts that vary are slots. The main
text is what the slots hold, less those in elements that are marked as menus, notices and
the like. Words in class, id and role are weak marks: they don't count against an element
that holds most of the page's varying text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.operators.stored import stored

#: Pages of a host that must agree before a text counts as template.
LEAST_PAGES = 5
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)
PART = re.compile(r"[a-z]+")
#: Elements whose content is never parsed as markup.
RAW = frozenset("script style title textarea noscript template svg iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that hold no article text, by name and, less surely, by words in class, id or role.
ASIDE = frozenset("nav header footer aside form button select dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements adsbygoogle sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside complementary contentinfo notice notices cookie cookies consent gdpr alert popup modal "
    "newsletter subscribe signup login search form share sharing social related recommended comment comments disqus respond replies".split())
COMMENT_WORDS = frozenset("comment comments disqus respond replies reply".split())


def _marks(attributes: str) -> str:
    """The words in class, id and role, without numbers, which may change from page to page."""
    return " ".join(w for m in MARKS.finditer(attributes) for w in PART.findall((m[1] or m[2] or m[3] or "").lower()))


def _is_aside(name: str, attributes: str) -> bool:
    return name in ASIDE or bool(attributes) and name not in ("html", "body") and bool(HIDDEN.search(attributes))


class Mark(NamedTuple):
    """An element with a word of ASIDE_WORDS; ``whole`` if that is a full name ("sidebar"), not a part ("has-sidebar")."""

    number: int
    whole: bool


class Block(NamedTuple):
    """A text, the marked elements around it, and how many of them lie outside its article."""

    path: int
    text: str
    around: tuple[Mark, ...]
    outside: int
    article: bool


def _weak_mark(name: str, attributes: str) -> bool | None:
    """Whether a full name marks the element; None if no word does."""
    if not attributes or name in ("html", "body"):
        return None
    words = COMMENT_WORDS if name in ("article", "main") else ASIDE_WORDS
    if words.isdisjoint(_marks(attributes).split()):
        return None
    return any(x in words for m in MARKS.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").lower().split())


def parse(html: str) -> tuple[list[Block], Counter]:
    """Text blocks outside menus, forms, hidden elements and the like, and how often each path occurs."""
    blocks, seen, parts = [], Counter(), []
    #: Open elements, each with the state to return to after it.
    stack: list[tuple[str, tuple[int, tuple[Mark, ...], int, bool]]] = []
    path, around, outside, article = 0, (), 0, False
    inline, at, skip, depth, marked = Counter(), 0, "", 0, 0

    def close_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(path, text, around, outside, article))
            parts.clear()

    size = len(html)
    while at < size:
        tag = TAG.search(html, at)
        if not skip and (tag is None or tag.start() > at):
            parts.append(html[at:tag.start() if tag else size])
        if tag is None:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing and not tag[3].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        weak = None if closing else _weak_mark(name, tag[3])
        if skip:
            if name == skip:
                depth += -1 if closing else 1
            elif name in ("article", "main") and not closing and weak is None and not _is_aside(name, tag[3]):
                depth = 0  # an element left open before the article
            if depth > 0 or closing:
                skip = skip if depth > 0 else ""
                continue
            skip = ""
        # Inline elements only matter if marked; those of the same name inside are then counted too.
        if name in INLINE and not inline[name] and (closing or weak is None and not _is_aside(name, tag[3])):
            continue
        if name in VOID:
            parts.append(" ")
            if name == "hr":
                close_block()
            continue
        close_block()
        if closing or name in ("p", "li", "tr", "td", "dt", "dd", "option") and stack and stack[-1][0] == name:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if open_at is not None:
                path, around, outside, article = stack[open_at][1]
                inline.subtract(x for x, _ in stack[open_at:] if x in INLINE)
                del stack[open_at:]
            if closing:
                continue
        if _is_aside(name, tag[3]):
            skip, depth = name, 1
            continue
        stack.append((name, (path, around, outside, article)))
        inline[name] += name in INLINE
        if weak is not None:
            marked += 1
            around = (*around, Mark(marked, weak))
        elif name in ("article", "main"):
            outside, article = len(around), True
        path = xxhash.xxh64_intdigest(f"{path} {name} {_marks(tag[3]) if tag[3] else ''}") >> 1
        seen[path] += 1
    close_block()
    return blocks, seen


def _main_blocks(blocks: list[Block]) -> list[Block]:
    """Varying blocks less those in marked elements, unless such an element holds most of the text.

    An element marked by a full name also goes if an article has text outside it, and text of
    an article inside it doesn't count as its own.
    """
    if not any(b.around for b in blocks):
        return blocks
    held, articles, total, in_articles = Counter(), Counter(), 0, 0
    for b in blocks:
        total += len(b.text)
        in_articles += len(b.text) * b.article
        for i, mark in enumerate(b.around):
            if not mark.whole or i >= b.outside:
                held[mark] += len(b.text)
                articles[mark] += len(b.text) * b.article
    stays = {m for m, n in held.items() if 2 * n > total and (not m.whole or articles[m] == in_articles)}
    return [b for b in blocks if stays.issuperset(b.around[b.outside:])]


def text_token(path: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text, path) >> 1


def main_text(html: str, template: frozenset[int] | set[int]) -> str:
    """The blocks of a page that vary on its host, inside its articles and beside them."""
    blocks, _ = parse(html)
    return "\n".join(b.text for b in _main_blocks([b for b in blocks if text_token(b.path, b.text) not in template]))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page, its elements (token = path) and texts with their counts, mixed with the page's number."""
    for batch in batches:
        hosts, paths, tokens, marks = [], [], [], []
        for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            blocks, seen = parse(html)
            texts = Counter((b.path, text_token(b.path, b.text)) for b in blocks)
            for path, token, n in [*((p, p, n) for p, n in seen.items()), *((p, t, n) for (p, t), n in texts.items())]:
                hosts.append(host)
                paths.append(path)
                tokens.append(token)
                marks.append(xxhash.xxh32_intdigest(f"{page} {n}"))
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(tokens, pa.int64()), pa.array(marks, pa.int64())],
                                         names=["host", "path", "token", "mark"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html, set(template or ())) for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], names=["page", "main_text"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``page`` (a struct of the other input columns) and ``main_text``.

    Text blocks keep the page's order, one to a line, with character references decoded and
    white space collapsed. A null or empty page has an empty text. Pages without a host, and
    hosts with fewer than LEAST_PAGES pages or with one page repeated, have no template; the marks of elements
    alone then decide. Repeated rows each give a row; an empty table gives an empty result.
    """
    host = F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("page"), host.alias("host"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    tokens = rows.where("host != ''").select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(
        _tokens, "host string, path long, token long, mark long")
    # Equal marks and page counts: equal occurrence vectors. A path's own token stands for its element.
    vectors = stored(tokens.groupBy("host", "path", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("mark").alias("vector"), F.min("mark").alias("low"), F.max("mark").alias("high"))
        .where(F.col("pages") >= LEAST_PAGES).where("low != high"), "occurrence-vectors")
    element = vectors.where("path = token").drop("token")
    template = stored(vectors.where("path != token").join(element, ["host", "path", "pages", "vector", "low", "high"])
                      .groupBy("host").agg(F.collect_set("token").alias("template")), "templates")
    schema = StructType(rows.select("page").schema.fields + StructType.fromDDL("main_text string").fields)
    return rows.join(template, "host", "left").select("page", "html", "template").mapInArrow(_texts, schema)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every crawled page."""
    found = extract_main_text(spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
