"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Each page becomes a tree of its
elements in which repeated siblings are one node, so the pages of a host share
few different trees. These are aligned with the host's most common tree by
simple tree matching, which gives every node the slot of the template that it
fills. A text that recurs in its slot on most pages of the host is template;
all other text is content. Pages that say the same count once, so a page that was
fetched a thousand times doesn't make its own text template.

Elements that never hold an article by their name (menus, scripts and the like)
are left out while reading. So are forms and elements whose class, id or role
says that they surround an article, unless they hold most of the page's text, as
a wrapper around the whole page does. An element without a closing tag ends where
HTML ends it.

Defined results for odd input: a null or empty page has no text; a page without
a usable url belongs to a host of its own name, the empty one; a slot seen on
fewer than ``LEAST_PAGES`` different pages counts as content, as nothing can be
compared; a host where every text is template keeps them all; repeated rows each
get their text; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import bisect
import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.store import stored, table

LEAST_PAGES = 5
#: A text is template if it stands on more than this share of the different pages that have its slot.
RECURRING = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset("aside button dialog footer header iframe menu nav noscript object select script style svg template textarea title".split())
#: Words in class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Elements inside a paragraph that don't end it, though they are no running text.
PHRASING = frozenset("button iframe noscript object script select style svg template textarea title".split())
#: Open elements that the start of an element ends.
CLOSES = {
    name: frozenset(ended.split())
    for names, ended in {
        "li": "li", "option": "option", "dt dd": "dt dd", "td th": "td th", "tr": "td th tr",
        "thead tbody tfoot": "td th tr thead tbody tfoot caption colgroup",
    }.items()
    for name in names.split()
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*+(?:>|\Z))|<[!?][^>]*+(?:>|\Z)""", re.S
)
_MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


#: A path of names in a tree beyond this many characters is replaced by its digest.
LONG_PATH = 200
#: Number of the mark of places whose text is never read.
UNREAD = -1


def _surrounds(name: str, attributes: str) -> frozenset[str] | None:
    """What an element says about itself if that marks it as surroundings of an article."""
    if name == "form":
        return frozenset()
    if "=" not in attributes or name in ("html", "body", "article", "main"):
        return None
    words = frozenset(re.split(r"[^a-z]+", " ".join(a or b or c for a, b, c in _MARKED.findall(attributes)).lower()))
    return None if MARKS.isdisjoint(words) else words


def _left_out(above: list[int], sizes: list[int]) -> list[bool]:
    """Per mark whether its text is left out: it, or one around it, holds at most half of the page's text."""
    held = list(sizes)
    for mark in range(len(above) - 1, 0, -1):
        held[above[mark]] += held[mark]
    out = [False]
    for mark in range(1, len(above)):
        out.append(out[above[mark]] or 2 * held[mark] <= held[0])
    return out


def read_page(source: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The folded tree of a page and its blocks of text, each with its node.

    The tree is written in preorder as ``parent:name`` items; siblings of one
    name are one node. Siblings with one name and the same marks are judged
    together.
    """
    source = source or ""
    nodes: dict[tuple[int, str], int] = {}
    parents = [-1]
    names = ["#page"]
    marks: dict[tuple[int, int, str, frozenset[str]], int] = {}
    above, sizes = [0], [0]
    places = {(0, 0)}
    stack = [("#page", 0, 0)]  # name, node of the innermost block, and mark of every open element
    opened: Counter[str] = Counter()
    blocks: list[tuple[int, list[tuple[int, str]]]] = []
    text: list[tuple[int, str]] = []

    def end_block() -> None:
        if text:
            if any(not piece.isspace() for _, piece in text):
                blocks.append((stack[-1][1], text.copy()))
            text.clear()

    def start(name: str, node: int, mark: int) -> None:
        stack.append((name, node, mark))
        opened[name] += 1

    def end(first: int, last: int | None = None) -> None:
        opened.subtract(name for name, _, _ in stack[first:last])
        del stack[first:last]

    at = 0
    while True:
        found = _TAG.search(source, at)
        mark = stack[-1][2]
        if mark != UNREAD and (piece := source[at : found.start() if found else len(source)]):
            text.append((mark, piece))
            sizes[mark] += len(piece.strip())
        if not found:
            break
        at = found.end()
        closing, name, rest = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in RAW and not closing:
            stop = re.compile(rf"</{re.escape(name)}(?=[\s/>])|\Z", re.I).search(source, at)
            at = stop.start()
        if name == "head":
            continue
        if name == "br":
            if mark != UNREAD:
                text.append((mark, " "))
            continue
        if name not in INLINE and mark != UNREAD:
            end_block()
        if closing:
            if opened[name]:
                first = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name)
                crosses = name in INLINE and any(n not in INLINE for n, _, _ in stack[first + 1 :])
                end(first, first + 1 if crosses else None)
            continue
        if name in VOID or (name == "svg" and rest.endswith("/>")):
            continue
        if name not in INLINE:
            if name not in PHRASING:
                open_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if stack[open_p][0] == "p":
                    end(open_p)
            while name in CLOSES:
                last = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if stack[last][0] not in CLOSES[name]:
                    break
                end(last)
        mark = stack[-1][2]
        if mark == UNREAD or name in SKIPPED and (name != "header" or not opened["article"] + opened["main"]):
            start(name, -1, UNREAD)
            continue
        parent = stack[-1][1]
        words = _surrounds(name, rest)
        if words is not None:
            key = (mark, parent, name, words)
            if key not in marks:
                marks[key] = len(above)
                above.append(mark)
                sizes.append(0)
            mark = marks[key]
        if name in INLINE:
            start(name, parent, mark)
            continue
        node = nodes.get((parent, name))
        if node is None:
            node = nodes[parent, name] = len(names)
            names.append(name)
            parents.append(parent)
        places.add((node, mark))
        start(name, node, mark)
    end_block()

    out = _left_out(above, sizes)
    number = {node: i for i, node in enumerate(sorted({node for node, mark in places if not out[mark]}))}
    tree = " ".join(f"{number.get(parents[node], -1)}:{names[node]}" for node in number)
    said = ((node, "".join(piece for mark, piece in pieces if not out[mark])) for node, pieces in blocks)
    plain = ((node, " ".join(html.unescape(words).split())) for node, words in said)
    return tree, [(number[node], words) for node, words in plain if words]


def align(tree: str, template: str) -> list[str]:
    """The slot of every node: its match in the template, or its own path.

    Simple tree matching: two nodes match only if their names and their parents
    do, and children are matched in order so that most nodes find a partner.
    Siblings have different names, so a node has one possible partner and the
    work grows with the size of the trees, however deep they are.
    """
    a, b = _children(tree), _children(template)
    partner = {0: 0}
    for i, (_, children) in enumerate(a):
        if i in partner:
            named = {b[j][0]: j for j in b[partner[i]][1]}
            partner.update((child, named[a[child][0]]) for child in children if a[child][0] in named)
    matched: dict[int, list[int]] = {}
    sizes: dict[int, int] = {}
    for i in sorted(partner, reverse=True):
        some = [child for child in a[i][1] if child in partner]
        matched[i] = _heaviest_in_order([(partner[child], sizes[child]) for child in some], some)
        sizes[i] = 1 + sum(sizes[child] for child in matched[i])
    slots = [""] * len(a)
    todo = [(0, True, "")]
    while todo:
        i, found, path = todo.pop()
        path = f"{path}/{a[i][0]}"
        if len(path) > LONG_PATH:
            path = hashlib.md5(path.encode()).hexdigest()
        slots[i] = f"#{partner[i]}" if found else path
        kept = set(matched[i]) if found else ()
        todo += [(child, child in kept, path) for child in a[i][1]]
    return slots


def _heaviest_in_order(places: list[tuple[int, int]], items: list[int]) -> list[int]:
    """The items whose places increase and whose weights add up to most; ``places`` has both per item."""
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []  # by increasing end and weight: weight, and the items last to first
    for (place, weight), item in zip(places, items):
        at = bisect.bisect_left(ends, place)
        total, before = chains[at - 1] if at else (0, None)
        worse = at
        while worse < len(ends) and chains[worse][0] <= total + weight:
            worse += 1
        ends[at:worse], chains[at:worse] = [place], [(total + weight, (item, before))]
    out, link = [], chains[-1][1] if chains else None
    while link:
        out.append(link[0])
        link = link[1]
    return out


def _children(tree: str) -> list[tuple[str, list[int]]]:
    out: list[tuple[str, list[int]]] = []
    for item in tree.split(" "):
        parent, _, name = item.partition(":")
        out.append((name, []))
        if int(parent) >= 0:
            out[int(parent)][1].append(len(out) - 1)
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by a blank line) and n_chars."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(source) for source in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "tree": [t for t, _ in found],
                "blocks": [[{"node": n, "text": t} for n, t in b] for _, b in found],
            })

    parsed = pages.selectExpr("page_id", "cast(url AS string) AS url", "cast(html AS string) AS html").mapInPandas(
        read, "page_id long, url string, tree string, blocks array<struct<node:int,text:string>>"
    )
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    parsed = stored(parsed.withColumn("host", host), "page-blocks")

    trees = parsed.groupBy("host", "tree").agg(F.count("*").alias("pages"))
    templates = trees.groupBy("host").agg(F.max(F.struct("pages", "tree")).alias("most")).select("host", F.col("most.tree").alias("template"))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["host", "tree"]].assign(slots=[align(t, m) for t, m in zip(batch["tree"], batch["template"])])

    aligned = trees.join(templates, "host").mapInPandas(slots, "host string, tree string, slots array<string>")
    aligned = stored(aligned.withColumn("slots", F.transform("slots", lambda s: F.xxhash64(s))), "page-slots")

    def says(block: Column) -> Column:
        return F.struct(F.col("slots")[block["node"]].alias("slot"), F.xxhash64(block["text"]).alias("said"))

    different = parsed.join(aligned, ["host", "tree"]).select(
        "host", F.array_sort(F.array_distinct(F.transform("blocks", says))).alias("says")
    ).distinct()
    used = F.transform(F.array_distinct("says.slot"), lambda s: F.struct(s.alias("slot"), F.lit(None).cast("long").alias("said")))
    counts = different.select("host", F.inline(F.concat("says", used))).groupBy("host", "slot", "said").agg(F.count("*").alias("pages"))
    counts = stored(counts, "page-texts")
    texts = counts.where("said IS NOT NULL")
    slot_pages = counts.where(F.col("said").isNull() & (F.col("pages") >= LEAST_PAGES)).select("host", "slot", F.col("pages").alias("of_pages"))
    recurring = (
        texts.where(F.col("pages") > RECURRING * LEAST_PAGES).join(slot_pages, ["host", "slot"])
        .where(F.col("pages") > RECURRING * F.col("of_pages"))
        .groupBy("host").agg(F.collect_list(F.struct("slot", "said")).alias("template"))
    )
    template = recurring.join(texts.groupBy("host").agg(F.count("*").alias("texts")), "host").where(F.size("template") < F.col("texts"))
    known = stored(
        aligned.join(template.drop("texts"), "host").select(F.col("host").alias("of_host"), F.col("tree").alias("of_tree"), "slots", "template"),
        "page-template",
    )
    blocks = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.array_contains("template", says(b)))
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n")
    return (
        parsed.join(known, (F.col("host") == F.col("of_host")) & (F.col("tree") == F.col("of_tree")), "left")
        .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return main_text(table(spark, data_dir, "pages"))
