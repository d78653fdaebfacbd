"""Extract the main text of web pages by classifying their blocks in two passes.

The first pass judges each block alone: by the share of its text in links, the
share of stop words and its length. Blocks that this leaves open take the label
of the nearest decided neighbours in the second pass. Where no block has enough
stop words, the page is in a language without a list here, and length and
punctuation decide instead. Menus, forms, notices and
the like are told by their elements and class names before that, and where a
page marks its article, what lies outside is not main text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he in is it not of on or she that the their they this to was
    were which with you
    aber als auch auf aus bei das dem den der des die ein eine einer er es für hat ich ist mit nicht sich sie sind
    und von war wie wird zu
    au aux avec ce ces dans de des du elle en est et il ils la le les mais ne nous ou par pas pour que qui sa se son
    sur un une vous
    al como con del el ella en es esta la las lo los más no o para pero por que se sin su un una y
    """.split()
)
BLOCKS = frozenset(
    """
    address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
#: Elements that never hold main text.
NEVER = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Words in a class or id that tell a part of a page beside its article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: A class that only says what lies next to the element, such as "with-sidebar".
LAYOUT = re.compile(r"(?:with|without|has|have|no)[_-]", re.I)
#: Elements that a form holds only if it wraps the whole page.
PAGE_PARTS = frozenset("article main h1".split())
#: The end of a sentence, in any script.
SENTENCE_END = re.compile(r"[.!?…](?:\W|$)|[。！？।؟۔]")
#: Blocks that end where the next of their kind begins, if not before.
UNCLOSED = frozenset("dd dt li option p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SHORT, LONG = 70, 200
MANY_LINKS, FEW_STOPS, MANY_STOPS = 0.5, 0.1, 0.25

GOOD, BAD, OPEN = 1, 0, None


def _named_beside(attrs: list) -> bool:
    """Whether a class or the id of an element tells that it lies beside the article."""
    names = [name for k, v in attrs if k in ("class", "id") and v for name in v.split()]
    return any(BESIDE.search(name) and not LAYOUT.match(name) for name in names)


class _Blocks(HTMLParser):
    """Cuts a page into blocks (text, characters in links, inside an article)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []  # elements: name, beside the article, article
        self.hidden = self.article = self.link = 0
        self.block = self.around = ""  # the block begun last, and the one that the open link began in
        self.within: list[str] = []  # blocks begun since, inside the link
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append((text, self.linked, self.article > 0))
        self.text, self.linked = [], 0

    def begin_block(self, tag: str) -> None:
        self.flush()
        if self.link and not self.within and tag == self.around and tag in UNCLOSED:
            self.link = 0
        if tag not in VOID:
            self.within.append(tag)
            self.block = tag

    def end_block(self, tag: str) -> None:
        """A link that was never closed ends with the block it began in."""
        self.flush()
        if tag in self.within:
            while self.within.pop() != tag:
                pass
        else:
            self.link = 0
        self.block = ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.begin_block(tag)
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.link = int(any(k == "href" for k, _ in attrs))  # without one it only marks a place
            self.around, self.within = self.block, []
        if tag in VOID or tag in ("p", "a", "b", "i", "li"):
            # Often left open; a class still hides what such an element holds if it is closed.
            if tag in VOID or not _named_beside(attrs):
                return
        if tag in PAGE_PARTS:
            self.show_forms()
        beside = tag in NEVER or (tag == "header" and not self.article) or (
            tag not in ("html", "body", "article", "main") and _named_beside(attrs)
        ) or any(k == "hidden" or (k == "role" and v in ("navigation", "banner", "complementary", "contentinfo")) for k, v in attrs)
        article = tag in ("article", "main")
        self.open.append((tag, beside, article))
        self.hidden += beside
        self.article += article

    def show_forms(self) -> None:
        """Forms around this place wrap the page; what they hold from here on is not hidden by them."""
        for i, (tag, beside, article) in enumerate(self.open):
            if tag == "form" and beside:
                self.open[i] = (tag, False, article)
                self.hidden -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block(tag)
        if tag == "a":
            self.link = 0
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            for _, beside, article in self.open[at:]:
                self.hidden -= beside
                self.article -= article
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.link:
                self.linked += len(data.strip())


def _judge(text: str, linked: int, in_article: bool) -> int | None:
    """First pass: a block by itself."""
    if linked > MANY_LINKS * len(text):
        return BAD
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()*#$%&|-") in STOP_WORDS for w in words) / len(words)
    if len(text) >= SHORT and stops >= (FEW_STOPS if len(text) >= LONG else MANY_STOPS):
        return GOOD
    # Few stop words speak against a long block, unless the page says it is part of the article.
    return BAD if len(text) >= SHORT and stops < FEW_STOPS and not in_article else OPEN


def _judge_by_length(text: str, linked: int, in_article: bool) -> int | None:
    """First pass where stop words tell nothing."""
    if linked > MANY_LINKS * len(text):
        return BAD
    return GOOD if len(text) >= SHORT and SENTENCE_END.search(text) else OPEN


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, one line each, in page order; empty if there are none.

    Character references are decoded and white space within a block becomes one
    space. Broken and cut-off markup is read as far as it goes.
    """
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.flush()
    blocks = [b for b in page.blocks if b[2]] or page.blocks
    first = [_judge(*b) for b in blocks]
    if GOOD not in first:
        first = [_judge_by_length(*b) for b in blocks]
    before, label = [], OPEN
    for x in first:
        label = x if x is not OPEN else label
        before.append(label)
    after, label = [], OPEN
    for x in reversed(first):
        label = x if x is not OPEN else label
        after.append(label)
    kept = []
    for block, own, left, right in zip(blocks, first, before, reversed(after)):
        near = [x for x in (left, right) if x is not OPEN]
        if own == GOOD or own is OPEN and (GOOD in near or not near and block[2]):
            kept.append(block[0])
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """All rows and columns, with the main text of each whole page in ``out_col``; empty for a null page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in pages], dtype=object)

    return pages.withColumn(out_col, extract(F.col(html_col)))
