"""Main text of web pages by wrappers inferred per host.

Pages of one host come from one template.  A wrapper is a union-free regular
expression over a page's tags and texts: a sequence of items that are fixed texts or text slots and
may be optional or repeated.  A place where most texts are the same on half of a host's pages holds fixed texts; where
texts differ there is a slot.  Each page is then such a sequence itself, and the different ones of a host are aligned
with each other, in groups whose results are aligned again: what only one has becomes optional, and runs of equal slots become
one repeated slot.  Matched against the wrapper of its host, a page's fixed texts are
furniture and its slots the article, unless their element is a menu, a notice or the like.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import save_and_reread

# A fixed text stands on this many different pages of a host at least, and on half of all.
FIXED_PAGES = 3
# A place of the template is fixed if such texts make up this share of all texts there.
FIXED_SHARE = 0.9
# Sequences that one task aligns at a time, on average.
ALIGNED = 16
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?][^>]*>""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img input ins del kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open paragraph, item or cell of the same kind.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                         "section table ul".split())
# Containers of furniture: by element, and by words in their class, id or role.  The names of a whole page or article tell what it has, not what it is.
WHOLE = frozenset("html body main article".split())
FURNITURE = frozenset("head nav header footer aside form button dialog menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumb\w*|sidebar|side|widget\w*|related|recommend\w*|share|sharing|social|comment\w*|replies|discussion|disqus|"
    r"header|footer|masthead|copyright|login|search|pagination|pager)(?:$|[\s_-])", re.I)


def _label(tag: str, attributes: str) -> str:
    """Element and its names; numbers of three or more digits, which differ from page to page, are left out."""
    names = " ".join(filter(None, (a or b or c for a, b, c in NAMED.findall(attributes)))) if "=" in attributes else ""
    return f"{tag}.{re.sub('[0-9]{3,}', '', names).strip().lower()}" if names else tag


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Blocks of text in page order, each with the labelled elements around it."""
    path: list[str] = []
    parts: list[str] = []
    at = 0

    def block() -> str:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    # No tag begins after the last '>'; a search for its end there would read the rest each time.
    for m in TOKEN.finditer(page, 0, page.rfind(">") + 1):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag or tag in INLINE:
            continue
        if parts and (text := block()):
            yield tuple(path), text
        names = [label.partition(".")[0] for label in path]
        if m[2] or m[5]:
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in VOID:
            closed = CLOSES.get(tag, {"p"} if tag in BLOCKS_END_P else ())
            while path and names[len(path) - 1] in closed:
                path.pop()
            if not (m[4] or m[7] or "").endswith("/") or tag in ("p", "div"):
                path.append(_label(tag, m[4] or m[7] or ""))
    parts.append(page[at:])
    if text := block():
        yield tuple(path), text


# Place of a text, the hash of a fixed text or None for a slot, optional, repeated.
Item = tuple[str, int | None, bool, bool]


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def page_items(blocks: Iterable[tuple[str, int]], fixed: set[tuple[str, int]]) -> list[Item]:
    """A page, as places and hashes of its texts, as a wrapper of its own: runs of equal slots are folded into a repeated one."""
    items: list[Item] = []
    for place, text in blocks:
        item = (place, text if (place, text) in fixed else None)
        # A run may have a period of up to three slots, as the name, price and note of each list entry.
        for period in (1, 2, 3):
            tail = [i[:2] for i in items[-period:]]
            if item[1] is None and len(items) >= 2 * period - 1 and tail[0] == item and (
                    period == 1 or [i[:2] for i in items[-2 * period + 1:-period]] == tail[1:]):
                if period > 1:
                    del items[-period + 1:]
                items[-period:] = [(*i[:3], True) for i in items[-period:]]
                break
        else:
            items.append((*item, False, False))
    return items


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The smallest union-free wrapper around both: what only one of them has becomes optional."""
    merged: list[Item] = []
    matcher = SequenceMatcher(None, [i[:2] for i in wrapper], [i[:2] for i in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [(*x[:2], x[2] or y[2], x[3] or y[3]) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            merged += [(*x[:2], True, x[3]) for x in wrapper[a:b] + page[c:d]]
    # An optional item next to its like is a repetition.
    folded: list[Item] = []
    for item in merged:
        if folded and folded[-1][:2] == item[:2]:
            folded[-1] = (*item[:2], folded[-1][2] and item[2], True)
        else:
            folded.append(item)
    return folded


def _is_furniture(label: str) -> bool:
    tag, _, names = label.partition(".")
    return tag in FURNITURE or tag not in WHOLE and bool(names and FURNITURE_NAMES.search(names))


def main_text(page: str | None, fixed: set[tuple[str, int]] = frozenset()) -> str:
    """Text of the article: blocks outside furniture that fill a slot of the wrapper, joined by spaces."""
    return " ".join(text for path, text in text_blocks(page or "")
                    if not any(map(_is_furniture, path)) and ("/".join(path), text_hash(text)) not in fixed)


def _page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of each text of each page."""
    kind = pa.list_(pa.struct([("place", pa.string()), ("text", pa.int64())]))
    for batch in batches:
        blocks = [[{"place": "/".join(path), "text": text_hash(text)} for path, text in text_blocks(page or "")] for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, kind)], ["host", "blocks"])


def host_wrappers(pages: DataFrame, host_col: str, html_col: str = "html") -> DataFrame:
    """``host, fixed, wrapper`` per host, from all its pages; ``wrapper`` is JSON, ``fixed`` the places and hashes of its fixed texts.

    Repeated pages count once.  Nothing of a host meets in one place but its distinct
    sequences, a few at a time, and its fixed texts, which are fewer than two pages hold.
    """
    read = pages.where(F.col(host_col).isNotNull()).select(F.col(host_col).alias("host"), F.coalesce(html_col, F.lit("")).alias("html"))
    blocks = save_and_reread(read.mapInArrow(_page_blocks, "host string, blocks array<struct<place: string, text: long>>").distinct())
    sizes = blocks.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counted = blocks.select("host", F.inline(F.array_distinct("blocks"))).groupBy("host", "place", "text").agg(F.count(F.lit(1)).alias("n")).join(sizes, "host")
    often = F.when((F.col("n") >= FIXED_PAGES) & (2 * F.col("n") >= F.col("pages")), F.col("n"))
    # Where other texts come as well, as in paragraphs, a frequent one is part of the article.
    places = counted.groupBy("host", "place").agg(F.sum("n").alias("all"), F.sum(often).alias("often"), F.collect_set(F.when(often.isNotNull(), F.col("text"))).alias("texts")) \
        .where(F.col("often") >= FIXED_SHARE * F.col("all")).select("host", "place", F.explode("texts").alias("text"))
    fixed = save_and_reread(sizes.select("host").join(
        places.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("fixed")), "host", "left"))

    @F.pandas_udf("string")
    def sequence(page: pd.Series, known: pd.Series) -> pd.Series:
        pairs = lambda rows: [(r["place"], r["text"]) for r in rows] if rows is not None else []
        return pd.Series([json.dumps(page_items(pairs(p), set(pairs(k)))) for p, k in zip(page, known)], dtype=object)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Item] = []
        for text in sorted(rows["wrapper"]):
            items = [tuple(i) for i in json.loads(text)]
            wrapper = align(wrapper, items) if wrapper else items
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(wrapper)]})
    wrappers = save_and_reread(blocks.join(fixed, "host").select("host", sequence("blocks", "fixed").alias("wrapper")).distinct())
    while True:
        counted = wrappers.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        if not counted.where("n > 1").limit(1).count():
            break
        group = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / ALIGNED))
        wrappers = save_and_reread(wrappers.join(counted, "host").withColumn("group", group).groupBy("host", "group")
                                   .applyInPandas(merge, "host string, wrapper string").distinct())
    return fixed.join(wrappers, "host")


def extract_main_text(pages: DataFrame, host: Column, keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` and ``text``, the article of every page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, markup and comments.  Null and empty pages, and pages that
    are all furniture, give an empty text; repeated rows are treated alike.  Pages without a host have no wrapper.
    """
    rows = pages.select(*keep, host.alias("_host"), F.col(html_col).alias("_html"))
    wrappers = save_and_reread(host_wrappers(rows, "_host", "_html").select("host", F.filter(
        F.from_json("wrapper", "array<array<string>>"), lambda i: F.get(i, 1).isNotNull()).alias("fixed")))

    @F.pandas_udf("string")
    def article(html_text: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, {(i[0], int(i[1])) for i in f} if f is not None else frozenset())
                          for h, f in zip(html_text, fixed)], dtype=object)
    return rows.join(wrappers, F.col("_host") == F.col("host"), "left").select(*keep, article("_html", "fixed").alias("text"))
