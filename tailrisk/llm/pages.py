"""The main text of web pages.

A page is read as blocks of text with the elements they stand in. Scripts,
forms, menus, adverts, notices, comments and the like go by their element or
class name. Then each page is compared with the one whose URL path is nearest
on the same host: their lines are aligned by a longest common subsequence, and
what both share is taken for the site's frame and goes. What is the page's own
stays, also a title or lead that stands outside the marked article.

An explicitly marked article is never cut by that comparison, as articles may
share passages. A page alone on its host, or only next to copies of itself, has
nothing to compare with: a marked article is its text, or else all that is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import digest, put_back, set_aside, stored, table, text_of, with_fields, with_next, without

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
DROPPED = set("""aside audio button canvas datalist dialog footer form head iframe math menu nav noscript
object script select style svg template textarea video""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words of class and id names that mark what is not the article.
FRAME = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|"
                   r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|"
                   r"share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


# Elements that a start tag ends when their own end tag is missing, and those
# in which an outer one of them stays open.
ENDS_ITEM = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "caption", "html", "legend", "option", "tbody", "td", "tfoot", "th", "thead", "title", "tr"} | {"hr"}
CLOSED_IN = {"button", "caption", "object", "table", "td", "template", "th"}
TABLE_PARTS = {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}


class _Blocks(HTMLParser):
    """Collects (text, in an article) for each block outside dropped elements.

    Keeps the open elements, and ends those without an end tag where HTML does:
    at the next item, block or row, or with the element around them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int, int]] = []  # name, 1 if dropped, 1 if an article
        self.dropped = self.articles = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.articles > 0))
        self.text = []

    def end_element(self, names: set[str], inside: set[str]) -> None:
        """Ends the innermost open element of these names, with all in it,
        unless one of ``inside`` is open within it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in names:
                for _, dropped, article in self.open[at:]:
                    self.dropped -= dropped
                    self.articles -= article
                del self.open[at:]
                return
            if self.open[at][0] in inside:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in DROPPED or tag == "hr":
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.end_element({"p"}, CLOSED_IN)
        if tag in ENDS_ITEM:
            self.end_element(*ENDS_ITEM[tag])
        if tag in VOID:
            self.text.append(" " if tag == "br" and not self.dropped else "")
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        dropped = tag in DROPPED or (tag == "header" and not self.articles) or (
            tag not in ("html", "body", "article", "main") and bool(FRAME.search(names)))
        article = tag in ("article", "main") and not self.dropped
        self.open.append((tag, int(dropped), int(article)))
        self.dropped += dropped
        self.articles += article

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # the only ones that a slash closes
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        if tag in TABLE_PARTS:
            self.end_element({tag}, {"table"})
        elif tag in BLOCKS or tag in DROPPED:
            self.end_element({tag}, CLOSED_IN | ({"ul", "ol", "menu"} if tag == "li" else set()))
        else:
            self.end_element({tag}, BLOCKS | DROPPED)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)


def all_blocks(html: str) -> list[tuple[str, bool]]:
    """The page's text blocks, each with whether it is in a marked article."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def blocks(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page seen alone, and whether they are a marked article."""
    found = all_blocks(html)
    marked = [text for text, article in found if article]
    return (marked, True) if marked else ([text for text, _ in found], False)


def shared_lines(one: list[int], other: list[int]) -> np.ndarray:
    """Which lines of ``one`` are in its longest common subsequence with ``other``."""
    shared = np.zeros(len(one), dtype=bool)
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        shared[start] = True
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end] == other[-1 - end]:
        end += 1
        shared[len(one) - end] = True
    middle = np.arange(start, len(one) - end)
    a, b = np.array(one, dtype=np.int64)[middle], np.array(other[start:len(other) - end], dtype=np.int64)
    in_both = np.isin(a, b)
    shared[middle[in_both]] = _aligned(a[in_both], b[np.isin(b, a)])
    return shared


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The longest common subsequence of ``a`` with each beginning of ``b``."""
    row = np.zeros(len(b) + 1, dtype=np.int64)
    for line in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == line, row[:-1] + 1, 0)))
    return row


def _aligned(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``a`` are in a longest common subsequence with ``b``. Halves
    ``a`` and finds where ``b`` divides (Hirschberg), so it holds single rows."""
    if len(a) < 2 or not len(b):
        return np.isin(a, b)
    half = len(a) // 2
    cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
    return np.concatenate((_aligned(a[:half], b[:cut]), _aligned(a[half:], b[cut:])))


def _names(lines: list[str]) -> list[int]:
    return [int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "little", signed=True) for line in lines]


def own_blocks(html: str, other: list[int]) -> list[str]:
    """The page's text blocks without those that it shares with the ``other``
    page, but with all of a marked article."""
    found = all_blocks(html)
    shared = shared_lines(_names([text for text, _ in found]), other)
    return [text for (text, article), common in zip(found, shared) if article or not common]


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Adds ``text``, the main text with one line for each block, and
    ``n_chars``, its code points. A null or empty page has an empty text.

    Every page with text is compared with the nearer of its two neighbours by
    URL that differ from it; pages of the same URL are neighbours too.
    """
    given = without(pages, "text", "n_chars")
    pages = set_aside(given, html, url)
    where = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z]+:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z]+:)?(?://)?([^/?#]*)([^?#]*)", 2)
    key = digest(F.coalesce(url, F.lit("")), text_of(html))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [_names([text for text, _ in all_blocks(page or "")]) for page in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(lines, pa.list_(pa.int64()))],
                ["host", "path", "a", "b", "lines"]).filter(pa.array([bool(names) for names in lines], pa.bool_()))

    order = ["host", "path", "a", "b"]
    outlines = stored(pages.select(where.alias("host"), path.alias("path"), key.alias("_page"), F.col(html).alias("html"))
                      .select("host", "path", "_page.a", "_page.b", "html")
                      .mapInArrow(outline, "host string, path string, a long, b long, lines array<long>"), "outlines")
    # Neighbours are found without their lines, which then move once. A copy
    # of the page is none, as it does not tell frame from text.
    places = outlines.select(*order, F.xxhash64("lines").alias("content")).distinct()
    pairs = with_next(places, order).where("next.host = host and next.content <> content")
    common = lambda one, other: F.length(F.regexp_extract(F.concat(one, F.lit("\n"), other), r"^(.*/).*\n\1", 1))
    near = common(F.col("path"), F.col("next.path")).alias("near")
    one, other = F.struct("a", "b"), F.struct("next.a", "next.b")
    sides = pairs.select(F.explode(F.array(
        F.struct(one.alias("_page"), near, F.lit(1).alias("side"), other.alias("neighbour")),
        F.struct(other.alias("_page"), near, F.lit(0).alias("side"), one.alias("neighbour")))).alias("x")).select("x.*")
    nearest = sides.groupBy("_page").agg(F.max_by("neighbour", F.struct("near", "side")).alias("neighbour"))
    lines = outlines.groupBy(one.alias("neighbour")).agg(F.first("lines").alias("_other"))
    compared = nearest.join(lines, "neighbour").select("_page", "_other")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(blocks(page or "")[0] if other is None else own_blocks(page or "", other))
                     for page, other in zip(batch.column(batch.schema.get_field_index(html)).to_pylist(),
                                            batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*batch.schema.names[:-1], "text", "n_chars"])

    return put_back(pages.withColumn("_page", key).join(compared, "_page", "left").select(*pages.columns, "_other")
                    .mapInArrow(extract, with_fields(pages, "text string, n_chars long")), given)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its URL and main text."""
    return extract_text(table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
