"""Main text of web pages, found with the help of a style tree for each site.

Pages are cut into blocks of text, each with its path of element names and classes. All
pages of a host are merged into one style tree, with a node for each path, and each text
of a node gets an importance from the entropy of its spread over the pages that have the
node: 0 for a text that stands on all of them, 1 for one that stands on a single page.
Texts of low importance are removed. Inside an article that takes more: the text must stand at
the same place, counted from the start or the end of the article, on most pages, as slogans
and sign-up lines do; ingredients, table cells and list items may repeat. Forms go unless
they hold the page. Branches that say that they are a menu or an advert go in any case, for their texts may change from page
to page; but class names alone remove neither what holds the article nor a part of it. A
heading or a label stays with the text that it introduces.

Pages with the same title and the same longest text count as one page, so an article that a
site shows under many addresses isn't taken for a part of its layout.

Defined cases: a NULL or empty page, or one without text, gives an empty text; if nothing
of high importance is left of a page, the rest stays. Pages without a usable address, and
those of sites with few pages, have no tree: of these the article alone is kept if it is
longer than the undecided branches around it, and else both.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_root

LEAST_PAGES, IMPORTANCE = 8, 0.3
#: Share of the pages on which an article's text stands at the same place if it is layout.
MOST = 0.5
#: Low-importance texts are sent to every task up to this number, and joined by site beyond it.
FEW_TEXTS = 50_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|head|title|select|textarea|button)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
IN_FORM = re.compile(r"\nform(?:\s|$)")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside menu dialog header".split())
CONTENT = frozenset("article main".split())
#: Elements whose names often belong to one page or topic: the style tree leaves them out.
PLAIN = CONTENT | {"html", "body"}
LABELS = frozenset("h1 h2 h3 h4 h5 h6 caption dt legend summary td th".split())
#: Words in class, id or role names that mark a branch outside the article as no part of it.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer discussion footer form gdpr header menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted promotion related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe widget".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _branch(tag: str, attributes: str, above: tuple, holds_article: bool) -> tuple:
    """(tag, path, kind) of an element; kind is content, aside or empty for undecided."""
    _, path, kind = above
    names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes)).lower() \
        if "=" in attributes else ""
    if tag not in INLINE:
        shown = [] if tag in PLAIN else [n for n in names.split() if not re.search(r"\d{2}", n)]
        path = "\n".join((path, " ".join((tag, *shown))))
    if kind != "aside" and not holds_article:
        listed = (names and not kind and tag not in ("html", "body", "main")
                  and not ASIDE_NAMES.isdisjoint({*re.split(r"[^a-z]+", names)} - {tag}))
        if listed or tag in ASIDE and not (tag == "header" and kind):
            kind = "aside"
    if kind != "aside" and tag in CONTENT:
        kind = "content"
    return tag, path, kind


def blocks(page: str) -> list[tuple[str, str, str]]:
    """(path, kind, text) of each block of a page, in order."""
    found, hidden = _parse(page, frozenset())
    if hidden:
        # An article in a branch with a listed name is the page's own if it is longer than all
        # that stands outside of such branches; else it is a comment or a teaser.
        size, holders = max(hidden.values(), key=lambda h: h[0])
        if size > sum(len(text) for _, kind, text in found if kind != "aside"):
            found, _ = _parse(page, holders)
    in_form = [kind != "aside" and bool(IN_FORM.search(path)) for path, kind, _ in found]
    size = sum(len(text) * (1 if inside else -1)
               for inside, (_, kind, text) in zip(in_form, found) if kind != "aside")
    return found if size > 0 else [(path, "aside" if inside else kind, text)
                                   for inside, (path, kind, text) in zip(in_form, found)]


def _parse(page: str, holders: frozenset[int]) -> tuple[list[tuple[str, str, str]], dict]:
    """The blocks, and for each article in a removed branch its length and the places of the
    elements that hold it. `holders` are the places of elements known to hold the article."""
    found: list[tuple[str, str, str]] = []
    hidden: dict[int, tuple[int, frozenset[int]]] = {}
    stack, opened, parts, at = [("", "", "")], [-1], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((*stack[-1][1:], text))
            if hidden and (inside := next((o for o in opened if o in hidden), None)) is not None:
                hidden[inside] = hidden[inside][0] + len(text), hidden[inside][1]
        parts.clear()

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at: token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            continue
        else:
            end_block()
            if token[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:], opened[depth:]
            elif tag not in EMPTY:
                if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
                    stack.pop()
                    opened.pop()
                stack.append(_branch(tag, token[4], stack[-1], token.start() in holders))
                opened.append(token.start())
                if tag in CONTENT and stack[-1][2] == "aside":
                    hidden[token.start()] = 0, frozenset(opened)
    parts.append(page[at:])
    end_block()
    return found, hidden


def _number(*parts: str) -> int:
    """A 64-bit hash that is the same in all processes."""
    data = "\0".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _marks(found: list[tuple[str, str, str]]) -> list[tuple[int, ...]]:
    """The numbers by which the texts of a page are known on its site.

    Outside an article that is one for each text at its path; inside, one for its place from
    the start of the article and one for its place from the end.
    """
    length, at, marks = sum(1 for _, kind, _ in found if kind), 0, []
    for path, kind, text in found:
        marks.append((_number(path, text, f"+{at}"), _number(path, text, f"-{length - at}")) if kind
                     else (_number(path, text),))
        at += bool(kind)
    return marks


def _introduces(label: tuple[str, str, str], following: tuple[str, str, str]) -> bool:
    """Whether a block is a heading or label of the one after it."""
    path, kind, _ = label
    above, _, element = path.rpartition("\n")
    tag = element.split(" ")[0]
    if tag in ("td", "th"):
        # Outside an article, cells may be there for the layout alone.
        above = path[: path.rfind("\ntable")] if kind == "content" else path
    return tag in LABELS and following[0].startswith(f"{above}\n")


def main_text(page: str, unimportant: frozenset[int] | None) -> str:
    """The important blocks of a page; `unimportant` is None if its site has no style tree."""
    found = [b for b in blocks(page) if b[1] != "aside"]
    if unimportant is None:
        inside = [b for b in found if b[1]]
        kept = inside if 2 * sum(len(b[2]) for b in inside) > sum(len(b[2]) for b in found) \
            else found
    else:
        kept, following = [], None
        for block, marks in zip(reversed(found), reversed(_marks(found))):
            if (unimportant.isdisjoint(marks)
                    or kept and following is kept[-1] and _introduces(block, following)):
                kept.append(block)
            following = block
        kept = kept[::-1] or found
    return "\n\n".join(text for *_, text in kept)


def unimportant_texts(pages: DataFrame) -> DataFrame:
    """(site, texts): for each site with a style tree, its texts of low importance."""

    def describe(batches):
        for batch in batches:
            rows = []
            for site, page in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                found = [b for b in blocks(page) if b[1] != "aside"]
                title = TITLE.search(page)
                version = _number(title[1] if title else "",
                                  max((text for *_, text in found), key=len, default=""))
                # A row without a text counts the pages of a node, one without a node those of
                # the site.
                rows.append((site, version, None, None, 0))
                nodes = {path: _number(path) for path, *_ in found}
                rows += [(site, version, node, None, 0) for node in nodes.values()]
                rows += {(site, version, nodes[path], mark, int(kind != ""))
                         for (path, kind, _), marks in zip(found, _marks(found)) for mark in marks}
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)] if rows
                else [pa.array([], pa.int64())] * 5, ["site", "version", "node", "text", "inside"])

    counts = pages.where("site is not null").select("site", "html").mapInArrow(
        describe, "site long, version long, node long, text long, inside long").distinct().groupBy(
        "site", "node", "text", "inside").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    sites = counts.where("node is null").where(F.col("n") >= LEAST_PAGES).select("site")
    nodes = counts.where("node is not null and text is null").where(
        F.col("n") >= LEAST_PAGES).select("site", "node", F.col("n").alias("pages"))
    low = counts.where("text is not null").join(nodes, ["site", "node"]).where(
        (1 - F.log("n") / F.log("pages") < IMPORTANCE)
        & ((F.col("inside") == 0) | (F.col("n") > MOST * F.col("pages"))))
    return sites.join(low.groupBy("site").agg(F.collect_list("text").alias("texts")),
                      "site", "left").select("site", F.coalesce("texts", F.array().cast(
                          "array<long>")).alias("texts"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page."""
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    pages = pages.select("page_id", "url", "html",
                         F.when(F.col("host").isNotNull(), F.xxhash64("host")).alias("site"))
    sites = unimportant_texts(pages).checkpoint()
    if (sites.agg(F.sum(F.size("texts") + 1)).first()[0] or 0) <= FEW_TEXTS:
        sites = F.broadcast(sites)

    def texts(batches):
        for batch in batches:
            sites, found = {None: None}, []
            for i, (page, site) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3)))):
                if site not in sites:
                    low = batch.column(4)[i].as_py()
                    sites[site] = None if low is None else frozenset(low)
                found.append(main_text(page, sites[site]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()),
                 pa.array([len(t) for t in found], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.join(sites, "site", "left").select(
        "page_id", "url", "html", "site", "texts").mapInArrow(
        texts, "page_id long, url string, text string, n_chars long")
