"""Main text of web pages, by deducing each site's template from its pages.

Pages are sorted by host and dealt into runs of bounded size. Within a run,
markup and text tokens that occur equally often on the same pages form an
equivalence class. Classes that keep their order and lie in one gap of the
site's outer class make up the template; what stands in its slots is content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices

#: Pages and characters from which one template is deduced.
RUN_PAGES, RUN_CHARS = 256, 16_000_000
#: Pages on which a class must occur to count as template.
LEAST_PAGES = 3
#: Share of a run's different pages on which it must occur, so that a repeated story stays content.
LEAST_SHARE = 0.3

#: Elements that flow within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's own text.
ASIDE = set("head nav header footer aside form script style noscript template iframe object svg "
            "button select textarea menu dialog".split())
#: Words in a class, id or role that mark a part as not belonging to the article.
ASIDE_WORDS = set("ad ads advert advertisement advertisements sponsored promo banner cookie cookies consent "
                  "notice notices menu nav navbar navigation breadcrumb breadcrumbs sidebar comment comments "
                  "header footer share sharing social newsletter subscribe popup modal related".split())
#: First words of names that tell what a part contains or lacks, not what it is, such as ``has-sidebar``.
LAYOUT_WORDS = set("has have with without no show hide".split())
#: Elements that an opening tag of the same kind closes.
CLOSED_BY_SAME = set("p li dt dd tr td th option".split())

_WORDS = re.compile(r"[a-z]+")
_UNFINISHED = re.compile(r"<(?:!|/?[A-Za-z])")


class PageParser(HTMLParser):
    """Reads a page into (path, text, inside the article, aside) blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, bool]] = []  # tag, path, article, aside
        self.blocks: list[tuple[str, str, bool, bool]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        _, path, article, aside = self.stack[-1] if self.stack else ("", "", False, False)
        if text:
            self.blocks.append((path, text, article, aside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            if not self.is_aside(tag, attrs) or tag in VOID:
                return
        self.flush()
        if tag in VOID:
            return
        if tag in CLOSED_BY_SAME:
            self.close_to(tag, until=("ul", "ol", "dl", "table", "article", "section", "div"))
        _, path, article, aside = self.stack[-1] if self.stack else ("", "", False, False)
        named = ".".join([tag] + sorted(v for k, v in attrs if k in ("class", "id") and v))
        path = f"{path}/{named}" if len(self.stack) < 64 else path
        self.blocks.append((path, "", article, aside))
        self.stack.append((tag, path, article or tag in ("article", "main"), aside or self.is_aside(tag, attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and not any(s[0] == tag for s in self.stack):
            return
        self.flush()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def close_to(self, tag: str, until: tuple[str, ...] = ()) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in until:
                return

    @staticmethod
    def is_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag in ASIDE or tag not in ("html", "body", "article", "main") and any(
            words[:1] and words[0] not in LAYOUT_WORDS and not ASIDE_WORDS.isdisjoint(words)
            for k, v in attrs if k in ("class", "id", "role") and v
            for words in map(_WORDS.findall, v.lower().split()))


def parse_page(html: str | None) -> list[tuple[str, str, bool, bool]]:
    """Blocks of a page: markup tokens have an empty text. A null page has none."""
    parser = PageParser()
    parser.feed(html or "")
    if _UNFINISHED.match(parser.rawdata):
        parser.rawdata = ""  # a page cut off within a tag or comment
    parser.close()
    parser.flush()
    return parser.blocks


def template_tokens(pages: list[list[tuple[str, str, bool, bool]]]) -> set[tuple[str, str]]:
    """The (path, text) tokens that belong to the pages' common template.

    Tokens are grouped by their occurrence vector. A class is valid if it is on
    enough pages and its tokens come in the same order on each. It nests in the
    template if it always lies in the same gap between tokens of the outer class.
    Pages with equal texts count as one.
    """
    pages = list({tuple(text for _, text, _, aside in blocks if text and not aside): blocks
                  for blocks in pages}.values())
    least = max(LEAST_PAGES, LEAST_SHARE * len(pages))
    counts: dict[tuple[str, str], dict[int, int]] = defaultdict(dict)
    first: list[dict[tuple[str, str], int]] = []
    for n, blocks in enumerate(pages):
        places: dict[tuple[str, str], int] = {}
        for at, (path, text, article, _) in enumerate(blocks):
            if article:
                continue  # an article's text is content even if a site repeats it
            token = (path, text)
            counts[token][n] = counts[token].get(n, 0) + 1
            places.setdefault(token, at)
        first.append(places)
    classes: dict[tuple, list[tuple[str, str]]] = defaultdict(list)
    for token, vector in counts.items():
        if len(vector) >= least:
            classes[tuple(vector.items())].append(token)
    if not classes:
        return set()

    outer_vector = max(classes, key=lambda v: (len(v), len(classes[v])))
    outer = classes[outer_vector]
    template: set[tuple[str, str]] = set()
    for vector, tokens in classes.items():
        orders, gaps = set(), set()
        for n, _ in vector:
            places = first[n]
            orders.add(tuple(sorted(range(len(tokens)), key=lambda i: places[tokens[i]])))
            start = min(places[t] for t in tokens)
            gaps.add(sum(places.get(t, start) < start for t in outer))
        if len(orders) == 1 and (vector == outer_vector or len(gaps) == 1):
            template.update(tokens)
    return template


def page_text(blocks: list[tuple[str, str, bool, bool]], template: set[tuple[str, str]]) -> str:
    """Content of a page: its article if it has one, else all slots of the template."""
    has_article = any(article and text and not aside for _, text, article, aside in blocks)
    return "\n\n".join(text for path, text, article, aside in blocks if text and not aside
                       and (article if has_article else (path, text) not in template))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per input row: id, url, ``text`` and ``n_chars``. Text blocks
    are joined by an empty line. A null or empty page gives an empty text. Pages
    without a url share the empty host. A site with fewer than three pages has no
    template, so its pages lose only the parts that their markup names. Other
    columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, rows, chars, template = None, [], 0, set()

        def done() -> pa.RecordBatch:
            nonlocal template
            blocks = [b for _, _, b in rows]
            if len(rows) >= LEAST_PAGES or not template:
                template = template_tokens(blocks)
            texts = [page_text(b, template) for b in blocks]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], id_arrow), pa.array([r[1] for r in rows], pa.string()),
                 pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

        id_arrow = pa.int64()
        for part in slices(batches, 64):
            id_arrow = part.column(0).type
            for page_id, url, html, page_host in zip(*(c.to_pylist() for c in part.columns[:4])):
                if rows and (page_host != host or len(rows) == RUN_PAGES or chars > RUN_CHARS):
                    yield done()
                    rows, chars = [], 0
                if page_host != host:
                    host, template = page_host, set()
                rows.append((page_id, url, parse_page(html)))
                chars += len(html or "")
        if rows:
            yield done()

    id_type = pages.schema[id_col].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host.alias("host")).withColumn("deal", F.xxhash64("id", "url"))
    by_site = rows.repartitionByRange("host", "deal").sortWithinPartitions("host", "deal")
    return by_site.mapInArrow(extract, f"id {id_type}, url string, text string, n_chars long").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every stored web page."""
    return extract_text(read_corpus(spark, data_dir, "pages"))
