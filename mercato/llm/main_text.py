"""Main text of web pages, with text that repeats across a host's pages removed.

A page becomes a stream of text blocks.  Elements that never hold main text
(menus, headers, footers, forms, scripts and the like, by tag or by class) are
left out.  Long runs of words that occur on distinct pages of a host are
boilerplate, and blocks covered by them go.  Blocks within an ``article`` or
``main`` element belong to the page's own text by its markup, and stay even where
other pages repeat them.

The suffix order of some pages' words lists their distinct runs, each with its least
and greatest page; these are then combined over the whole host.  A null or empty
page has no text.  Repeated rows count as one page, and null urls as one host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import RangeHash, bounded_batches, mixed, read_table, small_side, stored, text_bytes
from mercato.llm.fragments import covered
from mercato.llm.repeated_passages import word_codes

#: Words that a run shares with another page at least, to be boilerplate.
RUN = 8

#: Elements whose content is read as plain characters, up to their end tag.
RAW = "script|style|textarea|title|noscript|iframe|template|xmp"
SKIPPED = frozenset("head nav header footer aside form button select svg canvas object dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
SKIPPED_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"header|footer|cookies?|consent|notice|notification|alert|popup|modal|newsletter|subscribe|signup|login|search|"
    r"comments?|respond|replies|disqus|share|sharing|social|related|recommended|widget|complementary|contentinfo)"
    r"([\s_-]|$)", re.I)
#: Within an article, only whole class names and roles count; its own header belongs to the text.
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar side-bar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer cookie cookies consent notice notification alert popup modal newsletter "
    "subscribe signup login search comment comments respond replies disqus share sharing social related recommended widget "
    "complementary contentinfo ad-container ad-slot cookie-banner comment-form comment-list comments-area nav-links "
    "newsletter-signup post-navigation related-articles related-posts share-buttons share-links social-links "
    "social-share".split())
#: Elements whose end tag may be left out, and the start tags that end them.
CELLS = frozenset("td th tr thead tbody tfoot".split())
FOLLOWERS = {
    "p": frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul li dt dd".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": CELLS, "th": CELLS, "tr": CELLS - {"td", "th"}, **dict.fromkeys(("thead", "tbody", "tfoot"), CELLS - {"td", "th", "tr"})}
#: Elements that do not keep a follower from ending the element around them.
LOOSE = frozenset(["p", "div", "address"])
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|"
                    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
OWN_TEXT = re.compile(r"<(?:article|main)\b", re.I)
#: Elements that an article within does not make the page's own text.
ASIDE = SKIPPED - {"form", "header"}
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: White space of HTML and Unicode, as text shows it.
SPACE = re.compile(r"\s+")


def is_boilerplate(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element never holds main text, by its tag or its names."""
    if tag in SKIPPED and not (tag == "header" and inside):
        return True
    names = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(attributes)]
    if inside:
        return any(kind != "id" and not BOILERPLATE.isdisjoint(name.lower().split()) for kind, name in names)
    return any(SKIPPED_NAMES.search(name) for _, name in names)


def is_followed(skipped: str, inner: list[str], tag: str) -> bool:
    """Whether the start of ``tag`` ends a ``skipped`` element in which ``inner`` are open."""
    if skipped == "head":
        return tag not in ("base", "link", "meta")
    if tag not in FOLLOWERS.get(skipped, ()):
        return False
    return "table" not in inner if skipped in CELLS else LOOSE.issuperset(inner)


def blocks(page: str) -> list[tuple[str, bool]]:
    """Text blocks of a page outside skipped elements, in order, and whether
    each lies within an ``article`` or ``main`` element.

    If all of these lie in skipped elements, the first of them ends the element
    around it, as its names then tell of the whole page (``has-sidebar``).
    """
    found = blocks_outside(page, False)
    return found if any(inside for _, inside in found) or not OWN_TEXT.search(page) else blocks_outside(page, True)


def blocks_outside(page: str, opening: bool) -> list[tuple[str, bool]]:
    found: list[tuple[str, bool]] = []
    pieces: list[str] = []
    inside, at = 0, 0
    skip, inner = "", []  # the skipped element, and those open within it
    around = Counter()  # open elements that need an end tag

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            found.append((text, inside > 0))
        pieces.clear()

    for m in MARKUP.finditer(page):
        if not skip:
            pieces.append(page[at: m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if skip and not ends and not (opening and tag in ("article", "main") and skip not in ASIDE):
            if not is_followed(skip, inner, tag):
                if tag not in VOID and tag not in INLINE:
                    inner.append(tag)
                continue
            skip = ""
        elif skip and not ends:
            skip, opening = "", False
        elif skip:
            if tag in inner:
                del inner[len(inner) - 1 - inner[::-1].index(tag):]
                continue
            if tag == skip:
                skip = ""
                continue
            if not around[tag]:
                continue
            skip = ""  # the end of an element around it
        if tag in INLINE:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        close()
        if tag in ("article", "main"):
            inside = max(0, inside + (-1 if ends else 1))
        elif not ends and tag not in VOID and tag not in ("body", "html") and is_boilerplate(tag, m[4] or "", inside > 0):
            skip, inner = tag, []
            continue
        if tag not in VOID and tag not in FOLLOWERS:
            around[tag] = max(0, around[tag] + (-1 if ends else 1))
    if not skip:
        pieces.append(page[at:])
    close()
    return found


def distinct_runs(codes: np.ndarray, pages: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``run`` words within pages, and the least and greatest page of each."""
    none = np.zeros(0, np.int64)
    if len(codes) < run:
        return none, none, none
    _, symbols = np.unique(codes, return_inverse=True)
    order = word_suffix_order(symbols, run)
    hashes = RangeHash(codes).windows(run)
    order = order[order <= len(codes) - run]
    order = order[pages[order] == pages[order + run - 1]]
    if not len(order):
        return none, none, none
    first = np.flatnonzero(np.r_[True, hashes[order[1:]] != hashes[order[:-1]]])
    of = pages[order]
    return hashes[order[first]].view(np.int64), np.minimum.reduceat(of, first), np.maximum.reduceat(of, first)


def word_suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffix array of a sequence of words, ordered by ``depth`` words at least."""
    n, rank, reach = len(symbols), symbols.astype(np.int64) + 1, 1
    while reach < depth:
        following = np.zeros(n, np.int64)
        following[: n - reach] = rank[reach:]
        _, rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)
        rank = rank + 1
        reach *= 2
    return np.argsort(rank, kind="stable")


def host_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words of some pages, different for each host; the offsets
    of the blocks among the words, and of the pages among the blocks."""
    lists = batch.column("blocks")
    codes, words = word_codes(*text_bytes(lists.flatten()))
    ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
    hosts = np.array([hash_of(h) for h in batch.column("_host").to_pylist()], np.uint64)
    return mixed(codes ^ np.repeat(hosts, np.diff(words[ends]))), words, ends


def main_texts(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``; blocks are
    parted by an empty line."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(x.as_py() or "") for x in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("page_id", "url", "_host", "_page", "_row")},
                "blocks": pa.array([[b for b, _ in page] for page in found], pa.list_(pa.string())),
                "own": pa.array([[o for _, o in page] for page in found], pa.list_(pa.bool_())),
                "open": pa.array([not all(o for _, o in page) for page in found], pa.bool_())})

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, words, ends = host_words(batch)
            # rows that repeat a page are parted, as no run goes on from one row to the next
            rows = np.repeat(np.arange(batch.num_rows), np.diff(words[ends]))
            ids, rank = np.unique(batch.column("_page").to_numpy(), return_inverse=True)
            order = np.argsort(rank, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            hashes, least, most = distinct_runs(codes, place[rows], run)
            yield pa.RecordBatch.from_pydict({"run": hashes, "least": ids[rank[order[least]]], "most": ids[rank[order[most]]]})

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, words, ends = host_words(batch)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(words[ends]))
            undecided = np.r_[0, np.cumsum(np.repeat(~batch.column("own").flatten().to_numpy(zero_copy_only=False), np.diff(words)))]
            hashes = RangeHash(codes).windows(run)
            at = np.arange(len(hashes))
            at = at[(rows[at] == rows[at + run - 1]) & (undecided[at + run] > undecided[at])]
            yield pa.RecordBatch.from_pydict({
                "_row": batch.column("_row").to_numpy()[rows[at]], "at": (at - words[ends][rows[at]]).astype(np.int32),
                "run": hashes[at].view(np.int64)})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words, ends = host_words(batch)
            texts = []
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                found, own = batch.column("blocks")[row].as_py(), batch.column("own")[row].as_py()
                if batch.column("shared")[row].is_valid:
                    at, inner = batch.column("shared")[row].values.to_numpy().astype(np.int64), words[a: b + 1] - words[a]
                    gone = np.r_[0, np.cumsum(covered(inner[-1], at, np.ones(len(at), np.int64), run))]
                    whole = gone[inner[1:]] - gone[inner[:-1]] >= np.diff(inner)
                    found = [text for text, stays, repeats in zip(found, own, whole) if stays or not repeats]
                texts.append("\n\n".join(found))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                              "text": pa.array(texts, pa.string())})

    bounded_batches(pages.sparkSession)
    host = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][^:/]*:)?//([^/?#]*)", 1), F.lit(""))
    named = pages.select("page_id", "url", "html", F.lower(host).alias("_host"), F.xxhash64("page_id").alias("_page"),
                         F.monotonically_increasing_id().alias("_row"))
    columns = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    keys = f"page_id {columns['page_id']}, url {columns['url']}"
    parsed = stored(named.mapInArrow(parse, f"{keys}, _host string, _page long, _row long, blocks array<string>, "
                                            "own array<boolean>, open boolean"), "main-text")
    decided = parsed.filter("not open").select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
    undecided = parsed.filter("open")
    hosts = stored(undecided.select("_host").distinct(), "main-text")
    if hosts.isEmpty():
        return decided
    runs = parsed.join(small_side(hosts), "_host", "left_semi").select("_host", "_page", "blocks").mapInArrow(
        list_runs, "run long, least long, most long")
    shared = runs.groupBy("run").agg(F.min("least").alias("least"), F.max("most").alias("most")).filter("least < most")
    places = undecided.select("_host", "_row", "blocks", "own").mapInArrow(list_places, "_row long, at int, run long")
    hits = places.join(shared.select("run"), "run").groupBy("_row").agg(F.collect_list("at").alias("shared"))
    return decided.unionByName(undecided.join(hits, "_row", "left").mapInArrow(clean, f"{keys}, text string"))


def hash_of(name: str) -> int:
    """A 64-bit number for a host, the same in every process."""
    data = np.frombuffer(name.encode() or b"\0", np.uint8).astype(np.uint64)
    return int(RangeHash(data).of(np.array([0]), np.array([len(data)]))[0])


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    return main_texts(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
