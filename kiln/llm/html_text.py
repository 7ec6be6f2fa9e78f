"""Main text of web pages by wrapper induction.

Pages of one host are made from templates. Their DOM trees, reduced to the elements that
hold blocks of text, are aligned by simple tree matching into one wrapper for each host:
a tree of all elements, with the text of each where all pages have the same, or a mark that
it varies. Elements constant over a real share of the host's distinct pages belong to the
template; all others are content, unless their role says otherwise, as for menus and
adverts, which vary too.

Wrappers merge like sums do: each task builds its own, and those of a host are then
merged, so a host with a third of all pages is no single task's work.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import new_output_path
from kiln.sources.tables import read_table

# Elements that group others. All other elements are blocks of text or parts of them.
GROUPS = frozenset("html body div section article main nav header footer aside form ul ol dl table figure fieldset details dialog menu".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
NO_TEXT = frozenset("head script style noscript template svg math iframe object select textarea button canvas audio video title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, ARIA roles and words of class names and ids that are never part of the main text.
CHROME_TAGS = frozenset("nav footer aside form menu dialog".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies respond"
    " share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)

# What opens with a comment or a quote that never ends goes on to the end of the page, as in browsers.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
# Names of classes that describe what an element is about or how it looks, such as category-social or has-sidebar.
_DESCRIBES = re.compile(r"(?<![\w-])(?:category|tag|topic|has|no|with|without)-[\w-]+")
# Elements nested deeper than this count as part of the one around them, unless they are chrome. Of siblings with the
# same name so many are told apart; those that follow are repetitions of the last one.
_MAX_DEPTH = 100
_MAX_ALIKE = 6
# Constant elements of fewer of a host's pages may be shared by versions of one article.
TEMPLATE_SHARE = 0.3
TEMPLATE_PAGES = 4
# Counts of pages may be too low by this share of them, so that rare elements can be forgotten.
_COUNT_ERROR = 0.01


class Element:
    """An element that groups others: its name, whether it is chrome, and its items in page order."""

    __slots__ = ("chrome", "items", "name", "tag", "titled")

    def __init__(self, tag: str, name: str, chrome: bool):
        self.tag, self.name, self.chrome, self.items, self.titled = tag, name, chrome, [], False

    def slots(self) -> list[list[Element]]:
        """The elements inside, each by itself, or with others that repeat it."""
        alike: dict[str, list[list[Element]]] = {}
        result = []
        for item in self.items:
            if isinstance(item, Element):
                known = alike.setdefault(item.name, [])
                if len(known) < _MAX_ALIKE:
                    known.append([])
                    result.append(known[-1])
                known[-1].append(item)
        return result

    def text_hash(self) -> int:
        """A hash of the element's own blocks; 0 if it has none."""
        own = "\n".join(x for x in self.items if isinstance(x, str))
        return xxhash.xxh3_64_intdigest(own.encode()) >> 1 if own else 0


def _element(tag: str, attributes: str, parents: list[Element]) -> Element:
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    words = set(_WORD.findall(_DESCRIBES.sub("", f"{found.get('class', '')} {found.get('id', '')}")))
    in_article = any(p.tag in ("article", "main") for p in parents)
    chrome = (
        (tag in CHROME_TAGS and not (tag == "footer" and "quote" in words))
        or (tag == "header" and not in_article)
        or found.get("role") in CHROME_ROLES
        or (tag not in ("html", "body") and bool(words & CHROME_WORDS))
        or _HIDDEN.search(attributes) is not None
    )
    return Element(tag, " ".join([tag, *sorted(_WORD.findall(found.get("class", "")))]), chrome)


def parse(page: str) -> Element:
    """The tree of grouping elements of a page, with blocks of text decoded and white space made single."""
    root = Element("", "", False)
    open_, pieces, at, deep = [root], [], 0, []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not (deep and deep[-1]):
            open_[-1].items.append(text)

    while at < len(page):
        tag = _TAG.search(page, at)
        pieces.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in INLINE:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        end_block()
        if name in ("h1", "article", "main") and not closes:
            for element in open_:
                element.titled = True
        if name in NO_TEXT and not closes:
            if not tag[3].endswith("/"):
                # Head ends at the body at the latest; the others hold nothing but their own end.
                end = re.compile(r"</head\s*>|(?=<body\b)" if name == "head" else rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif name in GROUPS:
            if deep or (not closes and len(open_) >= _MAX_DEPTH):
                # Whether each element that is too deep is chrome, or within such.
                if closes:
                    deep.pop()
                elif not tag[3].endswith("/"):
                    deep.append(bool(deep and deep[-1]) or _element(name, tag[3], open_).chrome)
            elif not closes:
                child = _element(name, tag[3], open_)
                open_[-1].items.append(child)
                if not tag[3].endswith("/"):
                    open_.append(child)
            elif any(x.tag == name for x in open_):
                while open_.pop().tag != name:
                    pass
    end_block()
    _open_forms(root)
    return root


def _open_forms(element: Element) -> None:
    """A form around an article or the page's title is no chrome: some sites put each page into one."""
    for item in element.items:
        if isinstance(item, Element):
            if item.tag == "form" and item.titled:
                item.chrome = False
            _open_forms(item)


# A wrapper is [name, chrome, pages, text hash or -1 if it varies, children, missed, forgotten]: in
# how many pages at most it was forgotten before it was noted again, and any child was since.
def wrapper_of(element: Element) -> list:
    """The wrapper of a single page."""
    children = []
    for slot in element.slots():
        child = wrapper_of(slot[0])
        for repetition in slot[1:]:
            child = merge_wrappers(child, wrapper_of(repetition))
        children.append(_on_one_page(child) if len(slot) > 1 else child)
    return [element.name, element.chrome, 1, element.text_hash(), children, 0, 0]


def _on_one_page(wrapper: list) -> list:
    """The wrapper of repetitions, each element counted once."""
    return [*wrapper[:2], 1, wrapper[3], [_on_one_page(c) for c in wrapper[4]], 0, 0]


def _align(first: list, second: list, name, children) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of trees: the size of the best match, and its pairs of roots."""
    names, other = {a[0] for a in first}, {name(b) for b in second}
    if names != other:  # what only one side has can't match
        left, right = [i for i, a in enumerate(first) if a[0] in other], [k for k, b in enumerate(second) if name(b) in names]
        if len(left) < len(first) or len(right) < len(second):
            size, pairs = _align([first[i] for i in left], [second[k] for k in right], name, children)
            return size, [(left[i], right[k]) for i, k in pairs]
    best = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    sizes = {}
    for i, a in enumerate(first):
        for k, b in enumerate(second):
            size = 1 + _align(a[4], children(b), name, children)[0] if a[0] == name(b) else 0
            sizes[i, k] = size
            best[i + 1][k + 1] = max(best[i][k + 1], best[i + 1][k], best[i][k] + size if size else 0)
    pairs, i, k = [], len(first), len(second)
    while i and k:
        if sizes[i - 1, k - 1] and best[i][k] == best[i - 1][k - 1] + sizes[i - 1, k - 1]:
            i, k = i - 1, k - 1
            pairs.append((i, k))
        elif best[i][k] == best[i - 1][k]:
            i -= 1
        else:
            k -= 1
    return best[-1][-1], pairs[::-1]


_OF_WRAPPER = (lambda w: w[0], lambda w: w[4])
_OF_PAGE = (lambda slot: slot[0].name, lambda slot: slot[0].slots())


def merge_wrappers(a: list, b: list) -> list:
    """One wrapper for the pages of both. Elements of which only one side knows stay.

    Rare ones are forgotten by lossy counting: only while all pages they can have been in are
    within the error of counts. So no order of pages loses an element that many of them have.
    """
    _, pairs = _align(a[4], b[4], *_OF_WRAPPER)
    children, i, k = [], 0, 0
    for x, y in [*pairs, (len(a[4]), len(b[4]))]:
        children += [[*c[:5], c[5] + b[6], c[6]] for c in a[4][i:x]] + [[*c[:5], c[5] + a[6], c[6]] for c in b[4][k:y]]
        if x < len(a[4]):
            children.append(merge_wrappers(a[4][x], b[4][y]))
        i, k = x + 1, y + 1
    pages = a[2] + b[2]
    rare = [c[2] + c[5] for c in children if c[2] + c[5] <= _COUNT_ERROR * pages]
    children = [c for c in children if c[2] + c[5] > _COUNT_ERROR * pages]
    return [a[0], a[1], pages, a[3] if a[3] == b[3] else -1, children, a[5] + b[5], max([a[6] + b[6], *rare])]


def _varies(wrapper: list) -> bool:
    """Whether an element that may be content differs between pages."""
    return not wrapper[1] and (wrapper[3] == -1 or any(map(_varies, wrapper[4])))


def main_text(page: str | None, wrapper: list | None) -> str:
    """The blocks of the page's main text, joined by spaces.

    That is what varies, is rare or is unknown to the wrapper, and no chrome; of that, the articles or
    the main element if the page has them. If nothing varies, as on a host with one page or
    copies of one page, constant text counts as content too.
    """
    if not page:
        return ""
    root = parse(page)
    varies = wrapper is not None and wrapper[2] > 1 and _varies(wrapper)
    least = max(TEMPLATE_PAGES, TEMPLATE_SHARE * wrapper[2]) if varies else 0
    blocks: list[tuple[str, str]] = []

    def walk(element: Element, known: list | None, within: str) -> None:
        if element.chrome:
            return
        constant = known is not None and known[2] >= least and known[3] not in (0, -1) and known[3] == element.text_hash()
        within = element.tag if element.tag in ("article", "main") and within != "article" else within
        matched = {}
        if known:
            slots = element.slots()
            for i, k in _align(known[4], slots, *_OF_PAGE)[1]:
                matched |= dict.fromkeys(map(id, slots[k]), known[4][i])
        for item in element.items:
            if isinstance(item, Element):
                walk(item, matched.get(id(item)), within)
            elif not constant or within:  # articles may quote or list the same
                blocks.append((within, item))

    walk(root, wrapper if varies else None, "")
    for part in ("article", "main"):
        if any(within == part for within, _ in blocks):
            return " ".join(text for within, text in blocks if within == part)
    return " ".join(text for _, text in blocks)


_WRAPPERS = "host STRING, wrapper STRING"


def _batch(wrappers: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())], ["host", "wrapper"]
    )


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            new = wrapper_of(parse(page))
            wrappers[host] = merge_wrappers(wrappers[host], new) if host in wrappers else new
        if len(wrappers) > 20_000:
            yield _batch(wrappers)
            wrappers = {}
    yield _batch(wrappers)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host; rows come sorted by host."""
    now: dict[str, list] = {}
    for batch in batches:
        for host, wrapper in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            wrapper = json.loads(wrapper)
            if host not in now and now:
                yield _batch(now)
                now = {}
            now[host] = merge_wrappers(now[host], wrapper) if host in now else wrapper
    yield _batch(now)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read: dict[str, list] = {}
    for batch in batches:
        found = []
        for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            if wrapper is not None and wrapper not in read:
                if len(read) > 1000:
                    read.clear()
                read[wrapper] = json.loads(wrapper)
            found.append(main_text(page, read.get(wrapper)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def _distinct_pages(pages: DataFrame) -> DataFrame:
    """Each ``html`` of a ``host`` once. Only pages whose hash occurs again are compared."""
    page = F.xxhash64("host", "html")
    # Written first, so that Spark knows how few they are and need not move the pages.
    path = new_output_path(pages.sparkSession, "repeated-pages")
    pages.groupBy(page.alias("again")).count().where("count > 1").select("again").write.parquet(path)
    again = pages.sparkSession.read.parquet(path)
    repeated = pages.join(again, page == F.col("again"), "left_semi").distinct()
    return pages.join(again, page == F.col("again"), "left_anti").union(repeated)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, the main ``text`` (empty if none) and ``n_chars``, its code points.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null pages are empty. Pages whose URL is
    null or has no host are read without a wrapper.
    """
    spark = pages.sparkSession
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[^/]*://([^/?#]+)", 1), F.lit("")))
    known = pages.select(host.alias("host"), "html").where("host IS NOT NULL AND html IS NOT NULL")
    wrappers = _distinct_pages(known).mapInArrow(_induce, _WRAPPERS).repartition("host").sortWithinPartitions("host").mapInArrow(_merge, _WRAPPERS)
    # From its files Spark knows the size of the wrappers, and sends them to all tasks only if they are small.
    path = new_output_path(spark, "page-wrappers")
    wrappers.write.parquet(path)
    wrappers = spark.read.schema(_WRAPPERS).parquet(path)
    joined = pages.select("page_id", "url", "html", host.alias("host")).join(wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(_extract, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
