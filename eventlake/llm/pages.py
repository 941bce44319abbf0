"""Main text of web pages, by differencing each page against a neighbour and checking the outcome by its markup.

Every page is paired with the page of the same host whose URL path is nearest, and both pages' lines are aligned by
their longest common subsequence. Shared lines are the site's, the others are the page's own.

Markup then corrects this. Lines inside menus, forms, adverts and the like are never main text. An article stays
whole, as neighbours may quote the same lines, and lines outside it go. Only of several articles, those that the
neighbour has too and that are shorter than one of the page's own go, such as teasers. Class names never make an
article a menu or the like. But articles in an element named outright as aside, such as readers' comments, only count
if the page has no other article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import dense_positions
from ..session import new_work_path
from ..sources.tables import read_table
from .batches import slices

ARTICLE = {"article", "main"}
#: Elements that never hold main text.
ASIDE = set("""nav footer aside script style template noscript button select option textarea iframe svg
    canvas dialog menu head title object audio video""".split())
#: Parts of class names, ids and roles that mark such elements.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
    consent notice notices alert popup modal overlay sidebar complementary comment comments disqus replies related
    share sharing social newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs
    pagination footer contentinfo masthead toolbar widget dialog form""".split())
BLOCKS = set("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements that a page's head may hold. Any other ends it, as its end tag may be left out.
HEAD = set("base link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of their kind begins.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
NAME_PARTS = re.compile(r"[^a-z0-9]+")
#: Names that tell what an element holds or lacks, not what it is.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S+")
#: Why an element is aside: by a name or as a form, which an article inside overrules, or as an element of ``ASIDE``.
NAMED, ELEMENT = 1, 2
#: Depth of text that is in ``<main>`` but in no ``<article>``.
NO_ARTICLE = -1
#: Places of lines that are in no numbered article: in ``<main>``, or outside of what the page marks as main text.
MAIN, OUTSIDE = 0, -1


class PageLines(HTMLParser):
    """Collects a page's blocks of text in order, each with its article's depth and number.

    The depth says how many elements named outright as aside hold the article; it is None outside of articles.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # element, depth of its article, why it is aside, depth of an article that begins here, number of its article
        self.open: list[tuple[str, int | None, int, int, int]] = []
        self.blocks: list[tuple[int | None, int, str]] = []
        self.text: list[str] = []
        self.articles = 0

    def state(self) -> tuple[int | None, int, int, int]:
        return self.open[-1][1:] if self.open else (None, 0, 0, MAIN)

    def end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            article, _, _, number = self.state()
            self.blocks.append((article, number, line))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
        if self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.open.pop()
        if tag in VOID:
            return
        if tag in SIBLINGS and self.open and self.open[-1][0] == tag:
            self.open.pop()
        article, aside, depth, number = self.state()
        if tag in ARTICLE:
            aside = aside if aside == ELEMENT else 0
            if tag == "article":
                article = depth
                self.articles += 1
                number = self.articles
            elif article is None:
                article = NO_ARTICLE
        elif tag in ASIDE or (tag == "header" and article is None):
            aside = ELEMENT
        elif tag == "form":
            aside = aside or NAMED
        elif tag not in ("html", "body"):
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            names = LAYOUT_NAMES.sub("", names)
            if not ASIDE_NAMES.isdisjoint(NAME_PARTS.split(names)):
                aside = aside or NAMED
                depth += not ASIDE_NAMES.isdisjoint(names.split())
        self.open.append((tag, article, aside, depth, number))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag not in BLOCKS and tag not in ASIDE and self.open[i][0] in BLOCKS:
                break  # a stray end of an inline element closes no block

    def handle_data(self, data: str) -> None:
        if not self.state()[1]:
            self.text.append(data)


def placed_lines(html: str) -> tuple[list[str], list[int]]:
    """A page's lines but for those in menus and the like, and the place of each: its article's number or ``MAIN``
    where the page marks its main text, else ``OUTSIDE``."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_block()
    least = min((depth for depth, _, _ in page.blocks if depth not in (None, NO_ARTICLE)), default=0)
    return [line for _, _, line in page.blocks], [
        OUTSIDE if depth is None or depth > least else number for depth, number, _ in page.blocks]


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """What markup alone says: lines of the page's article, and the undecided lines if it has no article."""
    lines, places = placed_lines(html)
    main = [line for line, place in zip(lines, places) if place != OUTSIDE]
    return main, [] if main else lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of two lists of lines.

    Equal beginnings and ends belong to one, so only what lies between is searched.
    """
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = min(len(a), len(b)) - start
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y or i == rest), rest)
    found = {*range(start), *range(len(a) - end, len(a))}
    places = defaultdict(list)
    for j, line in enumerate(b[start:len(b) - end]):
        places[line].append(j)
    ends: list[int] = []  # smallest last position in b of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(a[start:len(a) - end], start):
        for j in reversed(places.get(line, ())):
            n = bisect_left(ends, j)
            chain = (i, chains[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[n], chains[n] = j, chain
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def shared_lines(lines: list, path: str, neighbours: list[tuple[str, list]]) -> set[int]:
    """Positions of the lines that the neighbour with the nearest path has too; copies of the page say nothing."""
    different = [n for n in neighbours if n[1] != lines]
    if not different:
        return set()
    return common_lines(lines, max(different, key=lambda n: len(commonprefix([path, n[0]])))[1])


def main_lines(places: list[int], sizes: list[int], shared: set[int]) -> list[bool]:
    """Which lines are main text, by their places, numbers of characters and the neighbour's ``shared`` lines."""
    if all(place == OUTSIDE for place in places):
        return [i not in shared for i in range(len(places))]
    length, own = defaultdict(int), set()
    for i, place in enumerate(places):
        length[place] += sizes[i]
        if i not in shared:
            own.add(place)
    longest = max((length[place] for place in own if place > MAIN), default=0)
    gone = {place for place in length if place > MAIN and place not in own and length[place] < longest} | {OUTSIDE}
    return [place not in gone for place in places]


def difference_pages(pages: DataFrame, key: str) -> DataFrame:
    """``row, kept`` of parsed pages: which of a page's lines are its main text.

    The neighbours are the pages before and after in the order of paths within the host. Lines are compared by
    their 64-bit hashes, so no text moves.
    """
    url = r"^(?:[a-zA-Z][\w+.-]*:)?(?://([^/?#]*))?([^?#]*)"
    parts = [F.regexp_extract(F.coalesce("url", F.lit("")), url, i) for i in (1, 2)]
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = pages.select(key, "row", F.lower(parts[0]).alias("host"), parts[1].alias("path"), "places",
                         F.transform("lines", F.length).alias("sizes"),
                         F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"))
    placed = dense_positions(marks, ["host", "path", key, "row"], partitions=partitions)
    own = placed.select("pos", F.lit(True).alias("own"), "row", "host", "path", "places", "sizes", "lines")
    near = placed.select(F.explode(F.array(F.col("pos") - 1, F.col("pos") + 1)).alias("pos"), F.lit(False).alias("own"),
                         "host", "path", "lines")
    met = (own.unionByName(near, allowMissingColumns=True).groupBy("pos")
           .agg(F.collect_list(F.struct("own", "row", "host", "path", "places", "sizes", "lines")).alias("pages")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for met in batch.column(0).to_pylist():
                page = next((p for p in met if p["own"]), None)
                if page:  # else this is the place before the first page or after the last
                    others = [(p["path"], p["lines"]) for p in met if not p["own"] and p["host"] == page["host"]]
                    rows.append(page["row"])
                    kept.append(main_lines(page["places"], page["sizes"],
                                           shared_lines(page["lines"], page["path"], others)))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(kept, pa.list_(pa.bool_()))],
                                             ["row", "kept"])

    return met.select("pages").mapInArrow(run, "row long, kept array<boolean>")


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``key, url, text``: the main text of every page, one line for each block.

    Null and empty pages, and pages without any main text, get an empty text. Pages without a URL share an
    empty host. The parsed pages are written to the shared folder; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "html"):
            parsed = [placed_lines(t) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([lines for lines, _ in parsed], pa.list_(pa.string())),
                 pa.array([places for _, places in parsed], pa.list_(pa.int32()))], ["key", "url", "lines", "places"])

    spark = pages.sparkSession
    source = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = source.schema["key"].dataType.simpleString()
    path = new_work_path(spark, "page-lines")
    (source.mapInArrow(run, f"key {kind}, url string, lines array<string>, places array<int>")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/parsed"))
    parsed = spark.read.parquet(f"{path}/parsed")
    difference_pages(parsed, "key").where(F.exists("kept", lambda k: ~k)).write.parquet(f"{path}/kept")
    # Only pages that lose lines are looked up, so that few texts or none have to move.
    found = parsed.join(spark.read.parquet(f"{path}/kept"), "row", "left")
    main = F.when(F.col("kept").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, i: F.get("kept", i)))
    return found.select(F.col("key").alias(key), "url", F.array_join(main, "\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
