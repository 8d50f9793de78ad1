"""Main text of web pages, from parser events and text density.

The standard library's parser streams tags and text. Text gathers into blocks
(a paragraph, a heading, a list item), each with the number of tags met since
the block before. The ratio of text to tags, smoothed over neighbouring blocks
with a Gaussian, is high in an article and low among links and buttons; two
clusters of these values give the threshold between them. The smallest region that holds
all of the dense text is the article, and all its blocks are kept, short ones
too. What a page itself marks as something else (menus, footers, adverts,
forms, comments) is left out everywhere. As names like "related-work" or
"no-sidebar" can also stand on an article, a mark in a longer name or an anchor
only counts where the text is thin, and none counts on what holds most of the
dense text, unless the page has an article element elsewhere. A form counts as such
a mark, as some pages stand in one as a whole; its controls and labels never stay.
Articles inside a list are taken for reader comments where other text can be the article.

Defined results: null and empty pages, and pages without text, give an empty
text; markup that is never closed ends with the page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that start and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
# Elements that can be the region of an article.
REGION = set("article blockquote body center div main section table td".split())
# Elements whose text never belongs to an article.
OTHER = set("""aside button datalist dialog footer head iframe label legend nav noscript object script select style svg
template textarea title""".split())
# Words in class, id and role that mark something beside the article.
MARKS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter
notice overlay pager pagination popup promo promotion recommended related replies respond search share sharing sidebar signup
social sponsor sponsored subscribe toolbar topbar widget""".split())
# Marks that are no usual topic of a section, so they count as ids too.
PLACES = set("""breadcrumb breadcrumbs comments disqus footer masthead nav navbar respond sidebar toolbar
topbar""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
IN_HEAD = set("base link meta noscript script style template title".split())
WORD = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects (pieces of text with their marks, tags, region) of every block that may belong to an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[int, str]], int, int]] = []
        self.regions: list[tuple[int, str]] = [(-1, "page")]  # parent and tag, "comment" for an article in a list
        self.titled: list[tuple[int, int, str]] = []  # regions with a heading of their own, its mark and tag
        self.marks: list[tuple[int, bool]] = [(-1, False)]  # the mark around it, and whether it is certain
        self.named: set[int] = set()  # marks in which an article or main element starts, forms aside
        self.forms: set[int] = set()  # marks that are forms
        self.around: set[int] = set()  # forms around an article or main element
        self.open: list[tuple[str, bool, int, int]] = [("page", False, 0, 0)]  # tag, left out, region, mark
        self.depth: dict[str, int] = {}
        self.text: list[tuple[int, str]] = []
        self.tags = 0

    def end_block(self) -> None:
        if any(text.strip() for _, text in self.text):
            self.blocks.append((self.text, self.tags, self.open[-1][2]))
            self.tags = 0
        self.text = []

    def in_article(self) -> bool:
        return bool(self.depth.get("article") or self.depth.get("main"))

    def left_out(self, tag: str, attrs: list) -> bool:
        if tag in OTHER or tag == "header" and not self.in_article():
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        values = dict(attrs)
        return "hidden" in values or "display:none" in (values.get("style") or "").replace(" ", "")

    def marked(self, tag: str, attrs: list) -> bool | None:
        """Whether a mark in class, id or role is certain; None without one. A form is a certain mark."""
        if tag == "form":
            return True
        if not attrs or tag in ("html", "body", "main") or tag in HEADINGS:
            return None
        values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        marks = MARKS - {"header"} if tag == "article" or self.in_article() else MARKS
        if marks.isdisjoint(WORD.findall(" ".join(values.values()))):
            return None
        names = f"{values.get('class', '')} {values.get('role', '')}".split()
        return not marks.isdisjoint(names) or values.get("id") in marks & PLACES

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_element("head")  # its end tag can be omitted
        if tag == "br":
            self.text.append((self.open[-1][3], " "))
        if tag in BLOCK:
            self.end_block()
            if self.depth.get("p"):  # a paragraph can't hold a block
                self.close_element("p", BLOCK - {"p"})
            if tag == "li":
                self.close_element("li", {"ul", "ol"})
        if tag in VOID:
            return
        _, out, region, mark = self.open[-1]
        if tag in ("h1", "h2") and not out:
            self.titled.append((region, mark, tag))
        if tag in REGION and not out:
            self.regions.append((region, "comment" if tag == "article" and self.depth.get("li") else tag))
            region = len(self.regions) - 1
        out = out or self.left_out(tag, attrs)
        if not out and (certain := self.marked(tag, attrs)) is not None:
            self.marks.append((mark, certain))
            mark = len(self.marks) - 1
            if tag == "form":
                self.forms.add(mark)
        if not out and tag in ("article", "main"):
            outer = mark
            while outer in self.forms:
                self.around.add(outer)
                outer = self.marks[outer][0]
            self.named.add(outer)
        self.open.append((tag, out, region, mark))
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def close_element(self, tag: str, until: set[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and what is open inside it, unless one of ``until`` stands between."""
        if not self.depth.get(tag):
            return
        k = len(self.open) - 1
        while self.open[k][0] != tag:
            if self.open[k][0] in until:
                return
            k -= 1
        for name, *_ in self.open[k:]:
            self.depth[name] -= 1
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCK:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append((self.open[-1][3], data))

    def kept_blocks(self) -> tuple[list[tuple[str, int, int]], dict[int, str]]:
        """(text, tags, region) of the blocks without what marks remove, and the highest heading of regions."""
        removed = removed_marks(self.blocks, self.marks, self.named, self.around) if len(self.marks) > 1 else set()
        kept, tags = [], 0
        for pieces, more, region in self.blocks:
            tags += more
            text = " ".join("".join(t for mark, t in pieces if mark not in removed).split())
            if text:
                kept.append((text, tags, region))
                tags = 0
        titled: dict[int, str] = {}
        for region, mark, tag in self.titled:
            if mark not in removed:
                titled[region] = min(tag, titled.get(region, tag))
        return kept, titled


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """A Gaussian average over neighbouring blocks; the ends count as repeated."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def threshold(values: np.ndarray) -> float:
    """The middle between the means of a low and a high cluster."""
    at = float(values.mean())
    for _ in range(50):
        low, high = values[values < at], values[values >= at]
        if not len(low) or not len(high):
            break
        after = (float(low.mean()) + float(high.mean())) / 2
        if after == at:
            break
        at = after
    return at


def dense_blocks(ratio: np.ndarray) -> np.ndarray:
    """Which blocks are dense by themselves; in logarithms, so that one very long paragraph doesn't hide the others."""
    ratio = np.log(ratio)
    return ratio >= threshold(ratio)


def removed_marks(blocks: list, marks: list[tuple[int, bool]], named: set[int], around: set[int]) -> set[int]:
    """The marks whose text is something beside the article, and all marks inside them."""
    if not blocks:
        return set()
    length = np.array([sum(len(t.strip()) for _, t in pieces) for pieces, _, _ in blocks], float)
    ratio = length / np.array([max(tags, 1) for _, tags, _ in blocks])
    dense = dense_blocks(ratio)
    total, thick = np.zeros(len(marks)), np.zeros(len(marks))
    for (pieces, _, _), full in zip(blocks, dense):
        for mark, text in pieces:
            total[mark] += len(text.strip())
            thick[mark] += len(text.strip()) * full
    for k in range(len(marks) - 1, 0, -1):  # outer marks come first
        total[marks[k][0]] += total[k]
        thick[marks[k][0]] += thick[k]
    removed: set[int] = set()
    for k, (outer, certain) in enumerate(marks[1:], 1):
        most = k in around or thick[k] > thick[0] / 2 and 0 not in named
        if outer in removed or not most and (certain or thick[k] < total[k] / 2):
            removed.add(k)
    return removed


def article_region(blocks: list, regions: list, titled: dict[int, str]) -> int:
    """The article or main element with a title and most of the dense text, or else the smallest region with all of it."""
    length = np.array([len(text) for text, _, _ in blocks], float)
    ratio = length / np.array([max(tags, 1) for _, tags, _ in blocks])
    thick = dense_blocks(ratio)
    ratio = smoothed(ratio)
    dense = np.where(ratio >= threshold(ratio), length, 0)
    mass, total, full = np.zeros(len(regions)), np.zeros(len(regions)), np.zeros(len(regions), int)
    at = [region for _, _, region in blocks]
    np.add.at(mass, at, dense + length * 1e-6)
    np.add.at(total, at, length)
    np.add.at(full, at, thick)
    own = mass.copy()  # without comments
    headed = np.zeros(len(regions), bool)  # has the page's title
    headed[[k for k, tag in titled.items() if tag == "h1"]] = True
    for k in range(len(regions) - 1, 0, -1):  # parents come first
        outer, name = regions[k]
        mass[outer] += mass[k]
        own[outer] += 0 if name == "comment" else own[k]
        total[outer] += total[k]
        full[outer] += full[k]
        headed[outer] |= headed[k] and name != "comment"
    for tag in ("article", "main", "comment"):
        named = [k for k, (_, name) in enumerate(regions) if name == tag and own[k] >= (1 if tag == "main" else 1e-9)]
        if named:
            return max(named, key=lambda k: (headed[k], own[k], -k))
    inner: list[list[int]] = [[] for _ in regions]
    for k, (parent, _) in enumerate(regions[1:], 1):
        inner[parent].append(k)
    at = 0
    while True:
        best = max(inner[at], key=lambda k: mass[k], default=0)
        if not best or full[best] < full[0]:
            break
        at = best
    # A title often stands just outside the text that it belongs to.
    outer = regions[at][0]
    return outer if outer in titled and total[outer] < 1.2 * total[at] else at


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, titled = parser.kept_blocks()
    if not blocks:
        return ""
    chosen = {article_region(blocks, parser.regions, titled)}
    for k, (parent, _) in enumerate(parser.regions):
        if parent in chosen and parser.regions[k][1] != "comment":
            chosen.add(k)
    return "\n".join(text for text, _, region in blocks if region in chosen)


def extract_text(pages: DataFrame, name: str = "text", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``."""
    return pages.withColumn(name, F.udf(main_text, T.StringType(), useArrow=False)(html))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
