"""Main text of web pages by two passes over their text blocks.

A page is split into blocks at its block-level tags, and those inside menus,
footers, adverts and the like go.  The first pass decides the clear cases among
the others: long blocks rich in stop words are main text, lists of links are
boilerplate.  The second pass gives every block left open the label of its
nearest decided neighbours, so a one-word paragraph between two long ones
stays and the short title of a list of links goes with the list.

An element marked as article is one more sign: blocks in it need more evidence
to count as boilerplate, and text outside it stays only if the element holds
nothing that reads like main text.

The time taken grows in proportion to the page, also where tags never close.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from linkflow.llm.corpus import read_corpus

#: Frequent function words of the languages the rules cover.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its
not of on or she that the their they this to was were which will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne
nous on ou par pas pour que qui sa se ses son sur un une vous
aber als am auch auf aus bei das dem den der des die ein eine einer er es für hat
ich im ist mit nicht noch sich sie sind so und von war wie wir zu zum zur
al como con del el ella era es esta este ha la las lo los más me mi muy no nos o
para pero por que se si sin su sus también un una y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend
li main menu nav ol option p pre section select summary table tbody td tfoot th
thead tr ul
""".split())
#: Elements whose nesting decides the role of the text inside them.
CONTAINERS = frozenset("""
article aside body button details dialog div dl fieldset figure footer form head
header main menu nav ol section select span table td ul
""".split())
#: Elements whose content is not text of the page.
OPAQUE = frozenset("""
applet audio canvas embed iframe math noscript object script style svg template
textarea title video
""".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset("""
ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment
commentlist comments complementary consent contentinfo cookie cookies copyright
disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
popup promo promoted promotion recommended related replies search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
COMMENT_NAMES = frozenset("comment commentlist comments disqus replies".split())
#: Words in class, id or role that mark the main text of a page without an article element.
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:\"[^\"<]*\"|'[^'<]*'|[^'\"<>])*+>|[^>]*(?:>|\Z))",
    re.S,
)
#: A character reference far beyond the last character.
HUGE_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=>/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

MAIN, CONTENT, OPEN, BOILERPLATE, COMMENTS = "main", "content", "open", "boilerplate", "comments"

#: Characters from which a block is long, and share of stop words from which it reads like prose.
LONG_BLOCK, PROSE = 80, 0.2


@dataclass
class Block:
    """A run of text between two block-level tags."""

    role: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _role(tag: str, attributes: str, parent: str) -> str:
    """What an element says about its text, given the role around it."""
    names: set[str] = set()
    if tag not in ("html", "body") and "=" in attributes:
        for found in NAMED.findall(attributes):
            names.update(re.split(r"[^a-z]+", "".join(found).lower()))
    if parent == COMMENTS or names & COMMENT_NAMES:
        return COMMENTS
    if names & BOILERPLATE_NAMES or HIDDEN.search(attributes):
        return BOILERPLATE
    if tag in ("article", "main"):
        return MAIN
    if tag in BOILERPLATE_TAGS or (parent not in (MAIN, CONTENT) and (tag == "header" or names == {"header"})):
        return BOILERPLATE
    return CONTENT if parent == OPEN and names & CONTENT_NAMES else parent


def split_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, with the role of each."""
    stack: list[tuple[str, str]] = [("", OPEN)]
    unclosed: Counter[str] = Counter()
    endless: set[str] = set()
    blocks = [Block(OPEN)]
    position, in_link, breaks = 0, 0, 0

    def add(raw: str) -> None:
        nonlocal breaks
        if raw:
            if not raw.isspace():
                breaks = 0
            blocks[-1].parts.append(raw)
            if in_link:
                blocks[-1].linked += len(raw.strip())

    while found := TOKEN.search(page, position):
        add(page[position:found.start()])
        position = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in OPAQUE:
            if not closing and not attributes.endswith("/>") and tag not in endless:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, position)
                if end:
                    position = end.end()
                elif tag in ("script", "style", "textarea"):
                    position = len(page)
                else:
                    endless.add(tag)
            continue
        if tag == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            breaks += 1
            blocks[-1].parts.append(" ")
        if tag in CONTAINERS:
            if not closing:
                stack.append((tag, _role(tag, attributes, stack[-1][1])))
                unclosed[tag] += 1
            elif unclosed[tag]:
                last = ""
                while last != tag:
                    last = stack.pop()[0]
                    unclosed[last] -= 1
        if tag in BLOCK_TAGS or breaks > 1 or stack[-1][1] != blocks[-1].role:
            breaks = 0
            own = stack[-1][1]
            if not closing and tag in BLOCK_TAGS and tag not in CONTAINERS and "=" in attributes:
                own = _role(tag, attributes, own)
            blocks.append(Block(own))
    add(page[position:])

    for block in blocks:
        raw = HUGE_REFERENCE.sub("\ufffd", "".join(block.parts))
        block.text = " ".join(html_lib.unescape(raw).split())
    return [block for block in blocks if block.text]


def classify(block: Block) -> bool | None:
    """True for main text, False for boilerplate, None if its own text decides neither."""
    marked, long = block.role != OPEN, len(block.text) >= LONG_BLOCK
    words = block.text.lower().split()
    stop_density = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    link_density = block.linked / len(block.text)
    if link_density > 0.3 and not marked:
        return False
    if not long:
        return None
    if stop_density >= PROSE:
        return True
    if link_density > 0.5:
        return False
    return None if marked or stop_density >= PROSE / 2 else False


def inherit(labels: list[bool | None]) -> list[bool]:
    """Give open labels that of the nearest decided one; of two as near, main text wins.

    Without any decided label, all are main text.
    """
    if all(label is None for label in labels):
        return [True] * len(labels)

    def nearest(labels: list[bool | None]) -> list[tuple[float, bool]]:
        out, distance, label = [], float("inf"), False
        for own in labels:
            distance, label = (0, own) if own is not None else (distance + 1, label)
            out.append((distance, label))
        return out

    before, after = nearest(labels), nearest(labels[::-1])[::-1]
    return [a[1] if a[0] < b[0] else b[1] if b[0] < a[0] else a[1] or b[1] for a, b in zip(before, after)]


def main_text(page: str | None) -> str:
    """The main text of one page, one line per block; empty if it has none."""
    regions: dict[str, list[tuple[Block, bool | None]]] = {MAIN: [], CONTENT: [], OPEN: []}
    for block in split_blocks(page or ""):
        if block.role in regions:
            regions[block.role].append((block, classify(block)))
    filled = [region for region in regions.values() if region]
    if not filled:
        return ""
    chosen = next((region for region in filled if any(label for _, label in region)), filled[0])
    labels = [label for _, label in chosen]
    if chosen is not regions[OPEN] and not any(labels):
        # Only the mark speaks for this text, so it covers all but the lists of links.
        labels = [label is None for label in labels]
    return "\n".join(block.text for (block, _), kept in zip(chosen, inherit(labels)) if kept)


@pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    """Column form of :func:`main_text`."""
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the markup column of ``pages`` by ``text`` and ``n_chars``.

    A null or empty page, or one without main text, gives an empty text;
    markup that never closes its tags is read as far as it goes; repeated rows
    are kept; an empty table gives no rows.  A column of ``pages`` that is
    already called ``text`` or ``n_chars`` is replaced.
    """
    extracted = pages.withColumn("text", main_text_of(F.col(html_col).cast("string")))
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop(html_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)
