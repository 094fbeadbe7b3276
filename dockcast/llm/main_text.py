"""The main text of web pages, by minimum-cut labelling of their text blocks.

A page is read into blocks: text between two block-level tags. A linear
classifier weighs each block from its markup (article or menu, names of classes
and ids) and its wording (length, sentences, share of links). These costs are
the terminal capacities of a flow network; blocks that follow each other are
tied by smoothness edges, the tighter the closer they are in the document tree.
The minimum cut separates the article from the rest of the page, so a short
paragraph stays with the text around it and a long advert with its box.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .mincut import labelled
from .tables import read_table, with_workers

# Weights of the classifier: positive for the article, negative for the rest.
ARTICLE, CONTENT_NAME, HEADER, BOILERPLATE, FORM = 6.0, 3.0, -5.0, -9.0, -5.0
PER_WORD, MOST_FOR_WORDS, SENTENCE, LINKS, BIAS = 0.04, 2.0, 0.5, -4.0, -0.8
# Smoothness between neighbouring blocks, and its decrease with each step between them in the tree.
SMOOTHNESS, PER_STEP = 1.2, 0.5

# Elements whose text is not shown, or is no running text.
UNSEEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video", "select",
          "textarea", "button", "datalist", "head", "title"}
# Elements whose content is text up to their end tag, whatever it holds.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An open element of these kinds ends where the next one of its row begins.
ROWS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu",
                     "menubar", "toolbar", "form"}
# Words in the names of classes and ids that tell what a box is for.
BOILERPLATE_NAMES = set("""
    ad ads adbox advert adverts advertisement advertising adsense adslot banner breadcrumb breadcrumbs comment comments commentlist
    consent cookie cookies copyright disclaimer discussion disqus footer gdpr legal login masthead menu modal nav navbar navigation
    newsletter notice notification pager pagination paywall popup promo promotion recommended related replies reply respond
    search share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toc toolbar topbar widget
    """.split())
CONTENT_NAMES = set("article articlebody body content entry main maintext post story text".split())
LAYOUT_PREFIXES = {"has", "no", "with", "without", "is", "hide", "show"}

_TAG = re.compile(r"""<(?:/?\Z|!--(?:>|->|.*?(?:-->|\Z))|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(>|\Z))""",
                  re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)]*(?:\s|$)")


class Box(NamedTuple):
    """An open element: what its markup says of the text in it, and its place in the document tree."""

    tag: str
    evidence: float
    in_article: bool
    seen: bool
    depth: int
    number: int


class Block(NamedTuple):
    """A stretch of text without block-level tags."""

    text: str
    linked: int
    box: Box


def box_role(tag: str, attributes: str, around: Box) -> tuple[float, bool, bool]:
    """Evidence, whether inside the article, and whether shown, for an element in the box ``around``."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    seen = (around.seen and tag not in UNSEEN and "hidden" not in found and found.get("aria-hidden") != "true"
            and "display:none" not in found.get("style", "").replace(" ", "").lower())
    if around.evidence <= BOILERPLATE:
        return around.evidence, around.in_article, seen
    role = found.get("role", "").lower()
    names: set[str] = set()
    if tag not in ("html", "body", "main", "article"):
        for name in f"{found.get('class', '')} {found.get('id', '')}".split():
            parts = [part.lower() for part in _NAME.findall(name)]
            if parts and parts[0] not in LAYOUT_PREFIXES:
                names.update(parts)
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or names & BOILERPLATE_NAMES:
        return BOILERPLATE, around.in_article, seen
    if tag in ("article", "main") or role in ("main", "article"):
        return ARTICLE, True, seen
    if tag == "form":
        return FORM, around.in_article, seen
    if (tag == "header" or "header" in names) and not around.in_article:
        return HEADER, False, seen
    if names & CONTENT_NAMES:
        return max(around.evidence, CONTENT_NAME), around.in_article, seen
    return around.evidence, around.in_article, seen


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; white space in a block is one space.

    Tags may be unclosed or cut off at the end of the page, and character
    references without their semicolon are read as browsers read them.
    """
    found: list[Block] = []
    boxes = [Box("", 0.0, False, True, 0, 0)]
    open_tags: dict[str, int] = {}
    pieces: list[str] = []
    linked = links = numbers = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, linked, boxes[-1]))
        pieces.clear()
        linked = 0

    def leave(tag: str) -> None:
        while (left := boxes.pop().tag) != tag:
            open_tags[left] -= 1
        open_tags[tag] -= 1

    def take(text: str) -> None:
        nonlocal linked
        if text and boxes[-1].seen:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    while at < len(html):
        tag_found = _TAG.search(html, at)
        if not tag_found:
            take(html[at:])
            break
        take(html[at:tag_found.start()])
        at = tag_found.end()
        if not tag_found[2] or not tag_found[4]:
            continue
        closing, tag, attributes = tag_found[1], tag_found[2].lower(), tag_found[3]
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if closing:
            if open_tags.get(tag):
                leave(tag)
            continue
        if tag in VOID:
            continue
        if open_tags.get("p") and boxes[-1].tag == "p":
            leave("p")
        while boxes[-1].tag in ROWS.get(tag, ()):
            leave(boxes[-1].tag)
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        numbers += 1
        evidence, in_article, seen = box_role(tag, attributes, boxes[-1])
        boxes.append(Box(tag, evidence, in_article, seen, len(boxes), numbers))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    end_block()
    return found


def weight(block: Block) -> float:
    """The classifier's log-odds that a block belongs to the article."""
    words = min(PER_WORD * (block.text.count(" ") + 1), MOST_FOR_WORDS)
    heading = block.box.tag in ("h1", "h2", "h3")
    sentence = SENTENCE if heading or _SENTENCE_END.search(block.text) else 0.0
    return BIAS + block.box.evidence + words + sentence + LINKS * min(block.linked / len(block.text), 1.0)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one to a line."""
    parts = blocks(html or "")
    edges = []
    for i, (a, b) in enumerate(zip(parts, parts[1:])):
        steps = abs(a.box.depth - b.box.depth) + (a.box.evidence != b.box.evidence)
        edges.append((i, i + 1, SMOOTHNESS * PER_STEP ** steps))
    kept = labelled([weight(part) for part in parts], edges)
    return "\n".join(part.text for part, keep in zip(parts, kept) if keep)


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, in place of that column.

    Null and empty pages have an empty text, repeated rows equal ones. Pages
    are read whole, each on its own, so rows need no shuffle. Another column
    named ``text`` is replaced.
    """
    with_workers(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html, "text")]
    schema = pages.select(*others).schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    return pages.select(*others, html).mapInArrow(extract, schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extracted(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
