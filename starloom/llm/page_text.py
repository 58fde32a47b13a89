"""Extract the main text of web pages with templates deduced from the pages of each host.

A token is an element with its place in the page: the names, ids and classes on the
way to it. How often it occurs on each page of a host is its occurrence vector, kept
as one hash that tasks can combine in any order. Tokens with equal vectors are made
by the same part of the template; classes that most pages share are valid, and their
tokens nest by their places. What the template leaves open are slots, and the slot
with the article is the one whose pages' text is read: an ``article`` or ``main``
element if the template has one with most of the text, else the innermost container with
practically all of it, main headings included. Texts are tokens too: blocks outside such
elements that nearly all pages of a host repeat belong to the template, whatever their
elements are called, and are left out. Elements whose name, id or class marks them
as menus, adverts, notices, forms, comments and the like are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import pieces
from starloom.session import materialize

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg(?![^>]*/>))(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>\"'<]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(id|class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_NAMED = frozenset(("article", "main"))
_CONTAINERS = frozenset("article main section div td body center".split())
_UNREAD = frozenset("head title nav footer aside form button select option menu dialog fieldset header".split())
#: Parts of names that only matter beside the article has, and those that a frame around the whole page can have as well.
_BESIDE = re.compile(r"ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|popup|comments?|reply|replies|respond|disqus")
_OFTEN_BESIDE = re.compile(
    r"promo\w*|banner|notices?|modal|newsletter|subscri\w*|sidebar|menus?|nav\w*|breadcrumbs?|share|sharing|social|related"
    r"|recommend\w*|footer|masthead|toolbar|widgets?|search|login"
)
#: What such names are combined with; with other words (has-sidebar, category-social) they say something else.
_LAYOUT = re.compile(
    r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|global|google|group|icons?|inner|items?|left|links?|list|main"
    r"|mobile|outer|overlay|page|posts?|primary|readers?|right|secondary|section|signup|site|slot|stories|text|thread|title|top|unit|users?|wrap|wrapper"
)
_TEXT = "#"
#: The end of a page that breaks off inside a tag.
_BROKEN_TAG = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
_MOST, _PRACTICALLY_ALL = 0.5, 0.95
#: A text belongs to the template of a host if this share of its pages, and at least so many, repeat it.
_REPEATED, _LEAST_PAGES = 0.8, 5
#: A host's pages meet its template in so many tasks, so that a host with a third of all pages doesn't fill one.
HOST_SHARES = 64
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@lru_cache(maxsize=1 << 14)
def _beside(names: str) -> int:
    """Whether ids and classes mark matter beside the article: 2 for yes, 1 for yes unless most of the page is inside, else 0."""
    found = 0
    for name in _CAPITAL.sub("-", names).lower().replace("side-bar", "sidebar").split():
        kinds = [2 if _BESIDE.fullmatch(p) else 1 if _OFTEN_BESIDE.fullmatch(p) else 0 if _LAYOUT.fullmatch(p) else -1 for p in re.split("[-_]", name)]
        if min(kinds) >= 0:
            found = max(found, *kinds, 0)
    return found


def _parsed(html: str) -> Iterator[tuple[tuple[str, ...], bool, tuple[int, ...], str]]:
    """The runs of :func:`text_runs`, with the places of open elements that are unread unless most of the page is inside."""
    path: list[str] = []
    unread: list[tuple[bool, tuple[int, ...]]] = [(False, ())]
    done = 0
    for m in _MARKUP.finditer(html):
        if m.start() > done:
            yield tuple(path), *unread[-1], unescape(html[done : m.start()])
        done = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            yield tuple(path), *unread[-1], " "
        if m[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i].partition(".")[0] == name:
                    del path[i:], unread[i + 1 :]
                    break
        elif name not in _VOID and not m[4].endswith("/"):
            if name in ("p", "li") and path and path[-1].partition(".")[0] == name:
                path.pop()
                unread.pop()
            marks = " ".join(sorted(" ".join(filter(None, n[1:])) for n in _NAMES.findall(m[4]))) if "=" in m[4] else ""
            inside = any(p.partition(".")[0] in _NAMED for p in path)
            skip, frames = unread[-1]
            if name in _UNREAD and not (name == "header" and inside):
                skip = True
            elif marks and name not in ("body", "html") and (inside or name not in _NAMED):
                beside = _beside(marks)
                skip = skip or beside == 2 or beside == 1 and name not in _CONTAINERS
                frames = (*frames, m.start()) if beside == 1 and name in _CONTAINERS else frames
            path.append(f"{name}.{marks}" if marks else name)
            unread.append((skip, frames))
    if rest := _BROKEN_TAG.sub("", html[done:]):
        yield tuple(path), *unread[-1], unescape(rest)


def text_runs(html: str) -> list[tuple[tuple[str, ...], bool, str]]:
    """The texts of a page in order: open elements, whether the text is unread matter, and the text.

    A block boundary is a text of one space. Elements left open close with their parents.
    """
    runs = list(_parsed(html))
    held: dict[int, int] = {}
    total = 0
    for _, skip, frames, text in runs:
        size = 0 if skip else len(text.strip())
        total += size
        for frame in frames:
            held[frame] = held.get(frame, 0) + size
    beside = {frame for frame, size in held.items() if size <= _MOST * total}
    return [(path, skip or not beside.isdisjoint(frames), text) for path, skip, frames, text in runs]


def _blocks(runs: Iterable[tuple[tuple[str, ...], bool, str]]) -> Iterator[tuple[int | None, tuple[str, ...], str]]:
    """The texts to read, block by block, each with the place of its first element and the hash that marks it as a token.

    Texts inside article or main elements are no tokens, since an article may be published on many pages.
    """
    for _, block in groupby(runs, key=lambda run: (run[2] == " ", run[1])):
        block = list(block)
        path, skip, _ = block[0]
        if skip:
            continue
        texts = "".join(text for _, _, text in block)
        plain = "" if any(p.partition(".")[0] in _NAMED for p in path) else " ".join(texts.split())
        mark = xxhash.xxh64_intdigest(plain) >> 1 if plain else None
        for path, _, text in block:
            yield mark, path, text


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the tokens of a task's pages: pages with the token, hash of its occurrences, characters to read below it, and those in main headings."""
    for piece in pieces(batches, "html"):
        totals: dict[tuple[str, str], list[int]] = {}
        for page, host, html in zip(*(piece.column(c).to_pylist() for c in ("page_id", "host", "html"))):
            times: dict[str, list[int]] = {"": [1, 0, 0]}
            before: tuple[str, ...] = ()
            runs = text_runs(html or "")
            for mark, _, text in _blocks(runs):
                if mark is not None:
                    times.setdefault(f"{_TEXT}{mark}", [1, 0, 0])[1] += len(text.strip())
            for path, skip, text in runs:
                size = 0 if skip else len(text.strip())
                heading = size if any(p.partition(".")[0] == "h1" for p in path) else 0
                for depth in range(1, len(path) + 1):
                    if path[depth - 1].partition(".")[0] in _CONTAINERS:
                        seen = times.setdefault("/".join(path[:depth]), [0, 0, 0])
                        seen[0] += path[:depth] != before[:depth]
                        seen[1] += size
                        seen[2] += heading
                times[""][1] += size
                times[""][2] += heading
                before = path
            for token, (n, size, heading) in times.items():
                total = totals.setdefault((host, token), [0, 0, 0, 0])
                total[0] += 1
                total[1] ^= xxhash.xxh64_intdigest(f"{page} {n}") >> 1
                total[2] += size
                total[3] += heading
        rows = [{"host": h, "token": t, "pages": n, "vector": v, "size": s, "headings": g} for (h, t), (n, v, s, g) in totals.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("host", pa.string()), ("token", pa.string()), ("pages", pa.int64()), ("vector", pa.int64()), ("size", pa.int64()), ("headings", pa.int64())]
        ))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each host: host, slot and repeated.

    ``pages`` has page_id, host and html. slot is the place of the element that holds the articles, null if
    the template has none. repeated lists the hashes of texts that belong to the template, null if there are none; as
    most pages have each of them, they are no more than a page holds. Where such texts make most of what the
    host's pages say, these are copies of each other and nothing belongs to the template alone.
    """
    tokens = materialize(pages.select("page_id", "host", "html").mapInArrow(
        _tokens, "host string, token string, pages bigint, vector bigint, size bigint, headings bigint"
    ).groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("size").alias("size"), F.sum("headings").alias("headings")
    ))
    hosts = tokens.where("token = ''").select(
        "host", F.col("pages").alias("all_pages"), F.col("size").alias("all_size"), F.col("headings").alias("all_headings")
    )
    common = tokens.where("token <> ''").join(hosts, "host").where(F.col("pages") >= _MOST * F.col("all_pages"))
    is_text = F.col("token").startswith(_TEXT)
    texts = common.where(is_text & (F.col("pages") >= F.greatest(F.lit(_LEAST_PAGES), _REPEATED * F.col("all_pages"))))
    repeated = texts.groupBy("host").agg(
        F.collect_list(F.substring("token", 2, 20).cast("bigint")).alias("repeated"), (F.sum("size") < _MOST * F.max("all_size")).alias("few")
    ).where("few").drop("few")
    common = common.where(~is_text)
    depth = F.size(F.split("token", "/"))
    named = F.element_at(F.split("token", "/"), -1).rlike(r"^(article|main)(\.|$)")
    whole = (F.col("size") >= _PRACTICALLY_ALL * F.col("all_size")) & (F.col("headings") >= _PRACTICALLY_ALL * F.col("all_headings"))
    fit = common.where(whole | named & (F.col("size") >= _MOST * F.col("all_size")))
    # the innermost element with practically all text, else the outermost named one
    rank = F.struct(named.alias("named"), whole.alias("whole"), F.when(whole, depth).otherwise(-depth).alias("depth"), "size", F.col("token").alias("slot"))
    classes = fit.groupBy("host", "vector").agg(F.max(rank).alias("best"))
    slots = classes.groupBy("host").agg(F.max("best").alias("best")).select("host", F.col("best.slot").alias("slot"))
    return slots.join(repeated, "host", "full")


def main_text(html: str | None, slot: str | None, repeated: Iterable[int] = ()) -> str:
    """The text to read in a slot, or else in article or main elements, if most of the page's is there; else that of the whole page.

    Texts whose hashes are ``repeated`` are left out.
    """
    template = set(repeated)
    runs = [(path, text) for mark, path, text in _blocks(text_runs(html or "")) if mark not in template]
    place = tuple((slot or "").split("/"))
    every = " ".join("".join(text for _, text in runs).split())
    for inside in (
        (text for path, text in runs if path[: len(place)] == place),
        (text for path, text in runs if any(p.partition(".")[0] in _NAMED for p in path)),
    ):
        found = " ".join("".join(inside).split())
        if found and len(found) >= _MOST * len(every):
            return found
    return every


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        texts = [main_text(h, s, r or ()) for h, s, r in zip(*(piece.column(c).to_pylist() for c in ("html", "slot", "repeated")))]
        yield pa.RecordBatch.from_arrays(
            [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, one row per input row.

    Reads page_id, url and html. White space inside the text is one space; a page without
    text to read, and a null one, has an empty text. Pages without a url, or with one that
    names no host, share a template. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int")
    read = pages.select("page_id", "url", host.alias("host"), "html", share.alias("share"))
    every_share = F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("share")
    return (
        read.join(deduce_templates(read).select("host", "slot", "repeated", every_share), ["host", "share"], "left")
        .select("page_id", "url", "html", "slot", "repeated")
        .mapInArrow(_extract, "page_id bigint, url string, text string")
    )
