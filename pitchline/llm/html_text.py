"""Main text of web pages, without the text that a host repeats around it.

Markup settles most blocks: what stands inside an article is kept, menus,
footers, adverts and the like are dropped. Text outside both is judged by the
host's suffix array: runs of words that also stand on other pages of the host
are boilerplate, what remains is unique to the page and kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.tables import stage_table

#: A tag that isn't closed before the next one is text, so that broken markup is read only once.
ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stand inside a line; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold the page's own text, and elements that never do.
CONTENT = frozenset("article main".split())
FURNITURE = frozenset("nav footer aside button dialog menu head".split())
PAGE_WIDE = CONTENT | {"html", "body"}
#: Parts of a page: a form that holds one of them stands around the page.
PAGE_PARTS = CONTENT | frozenset("nav header footer aside".split())
PART_NAMES = re.compile(r"\b(?:menu|nav|navbar|navigation|breadcrumbs?|sidebar|masthead|footer)\b", re.IGNORECASE)
#: Whole class names, ids and roles that mark what surrounds a text. Names such as has-sidebar describe a layout and don't count.
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|main|top)[_-]+)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo|promotions?|banner|cookies?|consent|notice|popup|modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|masthead|comments?|disqus|replies|related|share|social|newsletter|subscribe|login|search)"
    r"(?:[_-]+(?:area|banner|bar|body|box|form|links|list|menu|notice))?",
    re.IGNORECASE,
)
NAMING = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements whose id names a part of the layout. Ids of headings and sections are link targets made from their titles.
LAYOUT = frozenset("div ul ol table td".split())

OWN, OPEN, FURNITURE_ROLE = "own", "open", "furniture"
#: Inside an element that only its name marks as furniture: an article in it is still one.
NAMED_ROLE = "named"

PAGE_TYPE = "struct<blocks:array<struct<text:string,role:string>>,suffixes:array<long>>"


def names_furniture(element: str, attributes: str, role: str) -> bool:
    """Whether a class, role or layout id of an element that stands in ``role`` names furniture."""
    return any(
        any(map(FURNITURE_NAMES.fullmatch, value.strip("\"'").split()))
        for kind, value in NAMING.findall(attributes)
        if kind.lower() != "id" or element in LAYOUT and role != OWN
    )


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """``(text, role)`` blocks in page order.

    The role is ``own`` inside an article, ``furniture`` inside a menu, footer,
    advert, form or the like, else ``open``. An article is also ``own`` inside
    an element that only its class or id marks as furniture, unless its own
    names do so too, as those of comments do. A form that holds an article or
    the page's menu, header, footer or sidebar wraps the page and changes no role. Character
    references are decoded and white space becomes single spaces. Unclosed
    elements end with the element around them.
    """
    html = html or ""
    blocks: list[tuple[str, str, int]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, str, int]] = []
    open_names: Counter = Counter()
    role = OPEN
    form = forms = 0
    wrapping = {0}
    at = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, role, form))
        parts.clear()

    for match in MARKUP.finditer(html):
        if match.start() > at:
            parts.append(unescape(html[at : match.start()]))
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        named = names_furniture(name, match["attributes"], role)
        if name not in INLINE or named:
            end_block()
        if name in VOID:
            continue
        if match["close"]:
            closed = "" if open_names[name] else name
            while closed != name:
                closed, outer_role, outer_form = open_elements.pop()
                open_names[closed] -= 1
                if closed == name and (outer_role, outer_form) != (role, form):
                    end_block()
                    role, form = outer_role, outer_form
            continue
        if name not in INLINE and open_elements and open_elements[-1][0] == "p":
            _, role, form = open_elements.pop()
            open_names["p"] -= 1
        open_elements.append((name, role, form))
        open_names[name] += 1
        if name == "form" and not form:
            form = forms = forms + 1
        if name in PAGE_PARTS or named and PART_NAMES.search(match["attributes"]):
            wrapping.add(form)
        if name in FURNITURE or name == "header" and role != OWN:
            role = FURNITURE_ROLE
        elif name in CONTENT:
            if role != FURNITURE_ROLE and not (role == NAMED_ROLE and named):
                role = OWN
        elif named and name not in PAGE_WIDE and role != FURNITURE_ROLE:
            role = NAMED_ROLE
    parts.append(unescape(html[at:]))
    end_block()
    return [(text, role if role in (OWN, OPEN) and form in wrapping else FURNITURE_ROLE) for text, role, form in blocks]


def suffix_starts(blocks: list[tuple[str, str]], min_run: int) -> list[int]:
    """For each word outside the article that ``min_run - 1`` others follow, a hash of those words.

    These are the suffixes of the page's word stream, cut where their order no
    longer matters: two suffixes share a run of ``min_run`` words exactly if
    their first ``min_run`` words are equal.
    """
    words = [word for text, role in blocks if role != OWN for word in text.split()]
    return [
        xxhash.xxh64_intdigest(" ".join(words[at : at + min_run])) - (1 << 63) for at in range(len(words) - min_run + 1)
    ]


def unique_text(blocks: list[tuple[str, str]], repeated: set[int], min_run: int) -> str:
    """The page's own blocks, and what no repeated run covers of its open blocks, joined by empty lines."""
    kept, at = [], 0
    for text, role in blocks:
        if role == OWN:
            kept.append(text)
            continue
        words = text.split()
        if role == OPEN:
            left = [word for place, word in enumerate(words, at) if not any(place - back in repeated for back in range(min_run))]
            kept.append(" ".join(left))
        at += len(words)
    return "\n\n".join(filter(None, kept))


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_run: int = 6, min_pages: int = 3
) -> DataFrame:
    """``(id, url, text)``, one row per input row.

    Text inside an article or main element is kept whole. Elsewhere, runs of at
    least ``min_run`` words that stand on ``min_pages`` or more different pages
    of the host are removed, and so is what markup names as menu, header,
    footer, sidebar, notice, advert, form or comment. Blocks are joined by an
    empty line. A null or empty page has an empty text; pages without a URL
    count as one host; copies of a page count once. Other columns are ignored.

    The suffixes of a host are counted by Spark, combined before the shuffle,
    so that no task holds a host's pages. Only pages with text of unsettled
    role are joined with the outcome.
    """

    @F.pandas_udf(PAGE_TYPE)
    def parse(html: pd.Series) -> pd.DataFrame:
        blocks = [page_blocks(page) for page in html]
        return pd.DataFrame(
            {
                "blocks": [[{"text": text, "role": role} for text, role in page] for page in blocks],
                "suffixes": [suffix_starts(page, min_run) for page in blocks],
            }
        )

    @F.pandas_udf("string")
    def settle(blocks: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series(
            [
                unique_text([(b["text"], b["role"]) for b in page], set() if places is None else set(places), min_run)
                for page, places in zip(blocks, repeated)
            ],
            dtype=object,
        )

    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), "^[^:/?#]*://([^/?#]*)", 1))
    parsed = stage_table(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            F.xxhash64(host).alias("host"),
            F.xxhash64(html_col).alias("page"),
            parse(F.col(html_col)).alias("parsed"),
        ).select("row", "id", "url", "host", "page", "parsed.*"),
        "page-blocks",
    )
    suffixes = parsed.select("row", "host", "page", F.posexplode("suffixes").alias("place", "suffix"))
    repeated = (
        suffixes.select("host", "suffix", "page").distinct().groupBy("host", "suffix").count().where(F.col("count") >= min_pages)
    )
    unsettled = F.exists("blocks", lambda b: b["role"] == OPEN)
    open_pages = parsed.where(unsettled)
    covered = (
        suffixes.join(open_pages.select("row"), "row", "left_semi")
        .join(repeated, ["host", "suffix"], "left_semi")
        .groupBy("row")
        .agg(F.collect_list("place").alias("repeated"))
    )
    own = F.transform(F.filter("blocks", lambda b: b["role"] == OWN), lambda b: b["text"])
    settled = parsed.where(~unsettled).select("id", "url", F.array_join(own, "\n\n").alias("text"))
    rest = open_pages.join(covered, "row", "left").select("id", "url", settle("blocks", "repeated").alias("text"))
    return settled.unionByName(rest).select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
