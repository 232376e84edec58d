"""Main text of web pages by two passes of rules over blocks of text.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can: blocks in elements that say by name or class that they are no content, and
blocks made mostly of links, are boilerplate; longer blocks with a running text's
share of stop words are content.  The second pass gives each block left open (a
headline, a one-word paragraph, a table of figures) the label of the nearest
decided block, or counts it as content if none was decided.  Where a page marks its
article, only blocks within it take part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_CHARS = 70
STOP_WORD_SHARE = 0.3
LINK_SHARE = 0.2
ROWS_AT_ONCE = 256

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his if in is it its not of on or she so that the their
    them there they this to was we were what which who will with would you
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich
    im ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wir wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour que
    qui sa se ses son sont sur un une vous
    al como con del donde el ella ellos era esta este fue ha hay la las lo los más me muy no nos para pero por porque
    se ser si sin sobre su sus también un una y ya
""".split())

# Elements and names (classes, ids, roles) that hold no part of an article.
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button select fieldset".split())
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer login menu modal nav navbar navigation newsletter notice popup promo
    related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong
    sub sup time tt u var wbr
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
WORD = re.compile(r"\w+")


@dataclass
class Block:
    """A block of text: its length in links, the article it lies in (0: none) and whether its element rules it out."""

    text: str
    linked: int
    article: int
    ruled_out: bool


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("body", "html") or not attributes:
        return False
    named = {name for found in NAMES.findall(attributes) for name in NAME.findall("".join(found).lower())}
    return not named.isdisjoint(BOILERPLATE_NAMES) or HIDDEN.search(attributes) is not None


class _Page:
    """The blocks of a page, gathered while its tags are read."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        # Open elements: tag, whether it rules its text out, the article around its text.
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]
        self.articles = self.links = self.breaks = 0
        self.parts: list[str] = []
        self.linked: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            self._text(html[at:token.start()])
            at = token.end()
            if token["tag"]:
                (self._end if token["end"] else self._start)(token["tag"].lower(), token["attributes"])
        self._text(html[at:])
        self._close_block()

    def _text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.links:
                self.linked.append(text)
            if not text.isspace():
                self.breaks = 0

    def _close_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            _, ruled_out, article = self.open[-1]
            self.blocks.append(Block(text, len(" ".join(unescape("".join(self.linked)).split())), article, ruled_out))
        self.parts, self.linked, self.breaks = [], [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.breaks += 1
            self.parts.append(" ")
            if self.breaks > 1:
                self._close_block()
            return
        if tag not in INLINE_TAGS:
            self._close_block()
            self.links = 0
            self._pop(("p", tag) if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else ("p",), within=True)
        if tag in VOID_TAGS:
            return
        self.links += tag == "a"
        _, ruled_out, article = self.open[-1]
        bad = _is_boilerplate(tag, attributes, article > 0)
        if bad and not ruled_out and tag in INLINE_TAGS:
            self._close_block()
        if tag in ARTICLE_TAGS:
            self.articles += 1
            article = self.articles
        self.open.append((tag, ruled_out or bad, article))

    def _end(self, tag: str, _: str) -> None:
        if tag not in INLINE_TAGS:
            self._close_block()
            self.links = 0
        elif tag == "a":
            self.links = max(0, self.links - 1)
        self._pop((tag,), within=tag in INLINE_TAGS or tag == "p")

    def _pop(self, tags: tuple[str, ...], within: bool) -> None:
        """Close the innermost open element of ``tags``; ``within`` looks no further than the nearest other block element."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place][0]
            if tag in tags:
                if self.open[place][1] and not self.open[place - 1][1]:
                    self._close_block()
                del self.open[place:]
                return
            if within and tag not in INLINE_TAGS:
                return


def first_pass(block: Block, stop_words: frozenset[str]) -> bool | None:
    """Whether the block is content, or None if that is left open."""
    if block.ruled_out or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = WORD.findall(block.text.lower())
    if sum(map(stop_words.__contains__, words)) >= STOP_WORD_SHARE * len(words):
        return True
    return None if block.article else False


def second_pass(labels: list[bool | None]) -> list[bool | None]:
    """Each open label taken from the nearest decided one; of two equally near ones that differ, content wins."""
    nearest: list[tuple[int, bool] | None] = [None] * len(labels)
    for places in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in places:
            if labels[i] is not None:
                last = (i, labels[i])
            if last and (nearest[i] is None or (abs(last[0] - i), not last[1]) < (abs(nearest[i][0] - i), not nearest[i][1])):
                nearest[i] = last
    return [found and found[1] for found in nearest]


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The content blocks of a page in their order, an empty line between them."""
    blocks = [b for b in _Page(html).blocks if not b.ruled_out or not b.article]
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    labels: list[bool | None] = [first_pass(b, stop_words) for b in blocks]
    for article in {b.article for b in blocks}:
        own = [i for i, b in enumerate(blocks) if b.article == article]
        for i, label in zip(own, second_pass([labels[i] for i in own]), strict=True):
            labels[i] = label
    return "\n\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label is not False)


def _extract(stop_words: frozenset[str]):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                texts = [main_text(html.as_py() or "", stop_words) for html in rows["html"]]
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return extract


def extract_main_text(pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``).

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, or one without content, has an empty text.
    Repeated rows each get a row.  Other columns are ignored.
    """
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(_extract(stop_words), "page_id long, url string, text string"))
