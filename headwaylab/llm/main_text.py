"""Take the main text out of web pages with the help of their site's other pages.

Pages of one site share a layout.  Merging their element trees gives a style
tree whose branches are places of the layout.  A branch that shows the same
text in the same shape on page after page is furniture; one that is different
every time holds content.  That also finds boxes inside an article that the site
repeats.  What only one page says stays, wherever it stands.  Adverts and menus can change on every page, which no comparison shows,
so branches that the markup calls such (``nav``, ``class="ad"``) go beforehand.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: A quote opens a value only right after ``=``; elsewhere in a tag it is a character like others.
VALUE = r"""=\s*(?:"[^"]*"|'[^']*')"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:{VALUE}|[^>/]|/(?!>))*+/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:{VALUE}|[^>])*+)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
LABEL = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that end an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT = frozenset(["article", "main"])
FURNITURE = frozenset("nav footer aside form button dialog menu head".split())
#: Class names, ids and roles that furniture has.  Those in ``WRAPPERS`` at times also stand on boxes around the whole text.
WRAPPERS = r"banner|header|masthead|notice|alert|popup|modal|login|signup|subscribe|search|widget|toolbar|copyright|legal"
NAMES = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|cookies?|consent|newsletter|"
    r"share|sharing|social|related|recommended|comments?|respond|replies|disqus|pagination|pager")
#: Words that say where furniture stands or what holds it, as in ``site-footer``.
PLACES = r"site|main|page|post|entry|article|top|bottom|left|right|primary|secondary|global|mobile|links?|lists?|items?|posts?|box|bar|area|block|slot|unit|form|buttons?|icons?|text|\d+"
FURNITURE_NAME = re.compile(rf"(?!(?:main|page|post|entry|article)[_-]+header)(?:(?:{PLACES})[_-]+)*(?:(?P<sure>{NAMES})|{WRAPPERS})\d*(?:[_-]+(?:{PLACES}|{NAMES}|{WRAPPERS})\d*)*", re.I)

PAGE = "struct<page:bigint,blocks:array<struct<branch:bigint,text:string>>,branches:array<struct<page:bigint,branch:bigint,content:bigint,shape:bigint,part:double>>>"


def _hash(value: str) -> int:
    return xxh64_intdigest(value.encode("utf-8", "replace")) - (1 << 63)


def _furniture(name: str, label: str, in_content: bool) -> bool | None:
    """Whether only furniture is marked like this element; None if it bears no mark."""
    if name in FURNITURE and name != "form" or name == "header" and not in_content:
        return True
    if name == "article" and re.search("comment|reply", label, re.I):
        return True
    names = [] if name in ("html", "body", *CONTENT) else [m for x in label.split() if (m := FURNITURE_NAME.fullmatch(x))]
    if names or name == "form":
        return any(m["sure"] for m in names)
    return None


def _around(mark: int, marks: list[tuple[int, bool]]) -> Iterator[int]:
    """A mark and those around it."""
    while mark >= 0:
        yield mark
        mark = marks[mark][0]


def _valid_marks(found: list[tuple[int | None, int, str, str, str]], marks: list[tuple[int, bool]]) -> list[bool]:
    """Which marks count: not those around most of the text in ``article`` and ``main``.

    On a page without these, marks that wrappers can have don't count around most of the text.
    """
    if not marks:
        return []
    inside, total = [0] * len(marks), 0
    content = [(mark, text) for outer, mark, *_, text in found if outer is not None and mark == outer]
    plain = [(mark, text) for _, mark, *_, text in found if not any(marks[m][1] for m in _around(mark, marks))]
    for mark, text in content or plain:
        total += len(text)
        for m in _around(mark, marks):
            inside[m] += len(text)
    return [2 * n <= total or not content and sure for n, (_, sure) in zip(inside, marks)]


def page_blocks(page: str) -> list[tuple[str, str, str]]:
    """Text blocks of a page in order: branch of the layout, element, text.

    Blocks that the markup marks as furniture are left out, and so are those
    outside ``article`` and ``main`` if the page has text in one.  A mark does
    not count on an element around the page's main text.
    """
    stack: list[tuple[str, str, int | None, int]] = []  # element, branch, mark around the outermost content element, innermost mark
    found: list[tuple[int | None, int, str, str, str]] = []
    marks: list[tuple[int, bool]] = []  # the mark around it, whether only furniture has it
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            block = [e for e in stack if e[0] not in INLINE]
            name, branch, content, mark = block[-1] if block else ("", "", None, -1)
            found.append((content, mark, branch, name, text))

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            raw = token[0]
            if token[1] is None and (raw[0] != "<" or raw == "<"):
                parts.append(entities.unescape(raw))
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        if token[2]:
            if any(e[0] == name for e in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            ends = SIBLINGS.get(name)
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or ends and stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        _, above, content, mark = stack[-1] if stack else ("", "", None, -1)
        label = " ".join(filter(None, (x for m in LABEL.findall(token[4]) for x in m))) if token[4] else ""
        if name in CONTENT and content is None:
            content = mark
        sure = _furniture(name, label, content is not None)
        if sure is not None:
            marks.append((mark, sure))
            mark = len(marks) - 1
        layout = name not in INLINE and name not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "td", "th", "blockquote", "pre")
        branch = f"{above}/{name}.{re.sub('[0-9]+', '', label)}" if layout else above
        if token[4].endswith("/") and name in INLINE:
            continue
        stack.append((name, branch, content, mark))
    end_block()
    valid = _valid_marks(found, marks)
    found = [b for b in found if not any(valid[m] for m in _around(b[1], marks))]
    marked = any(content is not None for content, *_ in found)
    return [(branch, name, text) for content, _, branch, name, text in found if content is not None or not marked]


def _parse(pages: pa.Array) -> pa.Array:
    out = []
    for page in pages:
        blocks = page_blocks(page.as_py() or "")
        texts, shapes = defaultdict(list), defaultdict(list)
        for branch, name, text in blocks:
            texts[branch].append(text)
            shapes[branch].append(name)
        same = _hash("\n".join(t for *_, t in blocks))
        size = sum(len(t) for *_, t in blocks)
        out.append({
            "page": same,
            "blocks": [{"branch": _hash(b), "text": t} for b, _, t in blocks],
            "branches": [{"page": same, "branch": _hash(b), "content": _hash("\n".join(texts[b])), "shape": _hash(" ".join(shapes[b])), "part": sum(map(len, texts[b])) / size} for b in texts],
        })
    block = pa.struct([("branch", pa.int64()), ("text", pa.string())])
    branch = pa.struct([("page", pa.int64()), ("branch", pa.int64()), ("content", pa.int64()), ("shape", pa.int64()), ("part", pa.float64())])
    return pa.array(out, pa.struct([("page", pa.int64()), ("blocks", pa.list_(block)), ("branches", pa.list_(branch))]))


def _spread(branches: DataFrame, what: str) -> DataFrame:
    """Entropy of ``what`` over the pages that have a branch: 0 if always alike, 1 if never.

    ``repeated`` is the share of these pages whose ``what`` another one has too.
    """
    counts = branches.groupBy("host", "branch", what).agg(F.count("*").alias("n"))
    total = counts.groupBy("host", "branch").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("r"))
    entropy = (F.log("pages") - F.col("s") / F.col("pages")) / F.log("pages")
    return total.where("pages > 1").select("host", "branch", "pages", entropy.alias(what), (F.col("r") / F.col("pages")).alias("repeated"))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", min_pages: int = 4, least: float = 0.4) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length.

    Blocks are in page order with an empty line between them, white space inside
    a block is one space.  A branch of a site's layout is furniture if at least
    ``min_pages`` different pages have it and the mean entropy of its text and
    of its shape over them is under ``least``.  A page loses its text there only
    if another page has the same.  Where at most half of the pages repeat
    theirs, the branch may hold articles that some pages share: such text stays
    if it is more than half of the page.  Pages with equal blocks count
    once, so an article that a site shows at many addresses stays.  Null and
    empty pages have an empty text.  Pages without a url form a site of their
    own.  Input columns named ``text`` and ``n_chars`` are replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^\w*:?//([^/?#]+)", 1), F.lit("")))
    parsed = F.arrow_udf(_parse, PAGE)(F.col(html))
    seen = pages.select(host.alias("host"), parsed.alias("parsed"))
    # A plain explode would filter out empty pages first, and parse all pages twice for it.
    branches = seen.select("host", F.explode_outer("parsed.branches").alias("b")).select("host", "b.*").distinct()
    both = _spread(branches, "content").join(_spread(branches, "shape").drop("pages", "repeated"), ["host", "branch"])
    low = both.where((F.col("pages") >= min_pages) & (F.col("content") + F.col("shape") < 2 * least))
    low = low.select("host", "branch", (F.col("repeated") > 0.5).alias("common"))
    texts = branches.groupBy("host", "branch", "content").agg(F.count("*").alias("n")).where("n > 1").join(low, ["host", "branch"])
    texts = texts.select(*[F.col(c).alias(f"{c}_of") for c in ("host", "branch", "content")], "common")
    # Null-safe here and below, as a filter for one join alone would have the pages parsed once more.
    same = [F.col(c) == F.col(f"{c}_of") for c in ("host", "branch")]
    shared = branches.join(texts, [*same, F.col("content").eqNullSafe(F.col("content_of"))])
    lists = shared.groupBy("host", "page").agg(
        F.collect_list(F.when(F.col("common"), F.col("branch"))).alias("common"), F.collect_list(F.when(~F.col("common"), F.col("branch"))).alias("rare"),
        F.sum(F.when(~F.col("common"), F.col("part")).otherwise(0)).alias("part"))
    furniture = F.when(F.col("part") > 0.5, F.col("common")).otherwise(F.concat("common", "rare"))
    lists = lists.select(F.col("host").alias("host_of"), F.col("page").alias("page_of"), furniture.alias("furniture")).where(F.size("furniture") > 0)
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), parsed["page"].alias("page"), parsed["blocks"].alias("blocks"))
    joined = rows.join(lists, (F.col("host") == F.col("host_of")) & F.col("page").eqNullSafe(F.col("page_of")), "left")
    stays = lambda b: F.col("furniture").isNull() | ~F.array_contains("furniture", b["branch"])
    text = F.array_join(F.transform(F.filter("blocks", stays), lambda b: b["text"]), "\n\n")
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return joined.select(*kept, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "url", "text", "n_chars")
