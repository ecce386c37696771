"""Main text of web pages by deducing each site's template.

The template of a host is found from all its pages: tokens (tags with their classes, and texts)
that occur equally often on every page form an equivalence class; the classes that many pages
share and that nest properly make up the template.  What is left between template tokens are
the slots.  The main text is the content of the slots, without those inside menus, footers,
adverts, forms and the like; if slots inside an article are open, only these count.

Labels such as "comments" or "newsletter" mark elements that may be beside the text.  A mark counts where the
site's template holds it, and everywhere if several sites use it; so small sites and elements that
few pages have are treated like the rest.

Copies of an article also repeat its texts.  They have one title, while a site's own phrases
stand under many, so a text inside articles needs different titles to count as template.

Occurrence vectors are never built: a class is recognised by one hash, the exclusive or of
hashes of (page, count), so even a host with a third of all pages is only aggregated.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapflow.operators.persist import checkpointed

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|head)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
LABEL = re.compile(r"(?<![\w-])(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
ASIDE = frozenset("aside button dialog footer form menu nav object".split())

# Start tags that end an open element of the same kind, and the elements that this stops at.
SIBLINGS = {name: (kind, within) for kind, within in [
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("tr", "table")), (("tr",), ("table",)),
    (("thead", "tbody", "tfoot"), ("table",))] for name in kind}

# Words in a tag's class, id or role that may mark content beside the main text.
ASIDE_WORDS = re.compile(r"""(?<![a-z])(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|
    consent|contentinfo|cookies?|disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|
    notices?|pagination|popup|promo[a-z]*|recommended|related|replies|reply|respond|search|share|sidebar|
    social|sponsor[a-z]*|subscribe|toolbar|widget)(?![a-z])""", re.X)


class Block(NamedTuple):
    """A text and, if labels mark elements in or around it, its parts with the marks of each."""

    text: str
    parts: list[tuple[str, tuple[str, ...]]]


class Element(NamedTuple):
    """An open element, with what holds for all that is inside it."""

    name: str
    skipped: bool = False
    main: bool = False
    marks: tuple[str, ...] = ()


@dataclass
class Page:
    """The blocks of one page and the tokens that may belong to its site's template."""

    main: list[Block] = field(default_factory=list)
    other: list[Block] = field(default_factory=list)
    tokens: list[str] = field(default_factory=list)
    heading: str = ""


def hash_of(token: str) -> int:
    """A signed 64-bit hash, which stands for the token in all tables."""
    return int.from_bytes(hashlib.blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def mark_of(name: str, word: str) -> str:
    """The token of a marked element; there are a few thousand at most, whatever the pages hold."""
    return f"*{name if name in BLOCKS or name in ASIDE else 'inline'} {word[:6]}"


def title_bit(source: str, page: Page) -> int:
    """One of 64 bits for the page's title and first heading."""
    title = TITLE.search(source)
    bit = 1 << hash_of(f"{title[1] if title else ''}\n{page.heading}") % 64
    return bit - (1 << 64) if bit >> 63 else bit


def end_elements(stack: list[Element], names: tuple[str, ...], within: Container[str]) -> None:
    """End the innermost open element of these names, and all inside it, unless one of ``within`` is nearer."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name in within:
            return


def joined(parts: list[tuple[str, tuple[str, ...]]]) -> str:
    """The text of all parts, with one space for all white space."""
    return " ".join("".join(text for text, _ in parts).split())


def read_page(source: str) -> Page:
    """Split a page into the blocks of its articles and the blocks of other open slots.

    An element ends at its end tag, where its parent ends, or where HTML implies its end tag.
    """
    page, pieces, at = Page(), [], 0
    stack = [Element("")]

    def end_block() -> None:
        text = joined(pieces)
        if text:
            main = stack[-1].main
            (page.main if main else page.other).append(Block(text, pieces[:] if any(m for _, m in pieces) else []))
            page.tokens.append(("+" if main else "=") + text)
        pieces.clear()

    for match in TAG.finditer(source):
        if not stack[-1].skipped and match.start() > at:
            pieces.append((html.unescape(source[at:match.start()]), stack[-1].marks))
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        closes, block = bool(match["close"]), name in BLOCKS or name in ASIDE
        if name == "br":
            pieces.append((" ", stack[-1].marks))
        elif block:
            if closes and name in HEADINGS and not page.heading:
                page.heading = joined(pieces)
            end_block()
        if closes:
            if not stack[-1].skipped:
                page.tokens.append(f"</{name}>")
            end_elements(stack, (name,), () if block else BLOCKS | ASIDE)
            continue
        if block:
            end_elements(stack, ("p",), BLOCKS | ASIDE)
        if name in SIBLINGS:
            end_elements(stack, *SIBLINGS[name])
        _, skipped, main, marks = stack[-1]
        labels = [(kind.lower(), value.strip("\"'").lower()) for kind, value in LABEL.findall(match["attributes"])]
        label = " ".join(value for _, value in labels)
        # An id often names a heading's or section's subject.
        telling = " ".join(value for kind, value in labels if kind != "id" or not main and name not in HEADINGS)
        word = name not in ("body", "html") and ASIDE_WORDS.search(telling)
        if (name in MAIN or label == "main") and not main and not word:
            skipped, main, marks = False, True, ()
        if not skipped:
            page.tokens.append(f"<{name} {label}>")
            if word:
                marks += (mark_of(name, word[0]),)
                page.tokens.append(marks[-1])
        skipped = skipped or name in ASIDE or name == "header" and not main
        if name not in VOID:
            stack.append(Element(name, skipped, main, marks))
    if not stack[-1].skipped:
        pieces.append((html.unescape(source[at:]), stack[-1].marks))
    end_block()
    return page


def main_blocks(page: Page, template: Container[int] | None, common_marks: Container[int] = ()) -> list[str]:
    """The texts of the slots that the template leaves open, of those in articles if there are any.

    A marked element is left out if the template or ``common_marks`` hold its mark.  Without a template,
    all other marks count outside articles only.
    """
    fixed = template or ()

    def unmarked(blocks: list[Block], trusted: bool) -> list[tuple[str, str]]:
        """Whole texts, and what is left of them without marked parts."""
        left = [(b.text, joined([(t, marks) for t, marks in b.parts if not marks or not trusted and not any(
            hash_of(m) in fixed or hash_of(m) in common_marks for m in marks)]) if b.parts else b.text) for b in blocks]
        return [(whole, text) for whole, text in left if text]

    article = unmarked(page.main, False)
    blocks = [text for whole, text in article if hash_of("+" + whole) not in fixed]
    if all(text == page.heading for text in blocks):
        blocks = [text for _, text in article] or [
            text for whole, text in unmarked(page.other, template is None) if hash_of("=" + whole) not in fixed]
    return blocks


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every distinct token of every page: how often and where it occurs, and under which title.

    Only texts inside articles tell titles apart; for other tokens all bits are set.
    """
    for batch in batches:
        rows = []
        for host, page, source in zip(batch["host"], batch["page"], batch["html"]):
            parsed = read_page(source)
            tokens, title = parsed.tokens, title_bit(source, parsed)
            first = {t: i for i, t in reversed(list(enumerate(tokens)))}
            rows += [(host, page, hash_of(t), n, first[t] / len(tokens), title if t[0] == "+" else -1, t[0] == "*")
                     for t, n in Counter(tokens).items()]
        yield pd.DataFrame(rows, columns=["host", "page", "token", "n", "at", "titles", "mark"])


def nested_template(tokens: pd.DataFrame) -> list[int]:
    """The tokens of the classes that nest: each lies in one gap of every larger class.

    ``tokens`` has the columns token, vector (the class) and at (mean place on the page).
    """
    accepted: list[list[float]] = []
    template: list[int] = []
    classes = sorted((group.sort_values("at") for _, group in tokens.groupby("vector")),
                     key=lambda g: (-(g["at"].iloc[-1] - g["at"].iloc[0]), g["token"].iloc[0]))
    for group in classes:
        low, high = group["at"].iloc[0], group["at"].iloc[-1]
        gaps = ((sum(x <= low for x in outer), sum(x < high for x in outer)) for outer in accepted)
        if all(a == b or a == 0 and b == 0 or low == high for a, b in gaps):
            accepted.append(list(group["at"]))
            template += list(group["token"])
    return template


def site_tokens(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """The marks of every host, and its other tokens that at least ``min_pages`` of its pages hold.

    ``pages`` has the columns host, page (a hash) and html.  A text inside articles also needs about half as
    many titles as pages.  Columns: ``host, token, pages, at, vector, mark`` and ``inside`` (of articles).
    """
    tokens = pages.mapInPandas(
        _page_tokens, "host string, page long, token long, n long, at double, titles long, mark boolean")
    bits = F.bit_count(F.bit_or("titles"))
    seen = tokens.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.avg("at").alias("at"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.max("mark").alias("mark"), bits.alias("bits"), (F.max("titles") != -1).alias("inside"))
    repeated = (F.col("pages") >= min_pages) & (F.col("bits") >= 64 * (1 - F.exp(-F.col("pages") / 128)))
    return checkpointed(seen.where(F.col("mark") | repeated).drop("bits"))


def marks_of_many_sites(tokens: DataFrame, min_sites: int = 3) -> frozenset[int]:
    """The marks that several hosts use; see :func:`mark_of` for their bound."""
    sites = tokens.where("mark").groupBy("token").agg(F.count(F.lit(1)).alias("sites"))
    return frozenset(r["token"] for r in sites.where(F.col("sites") >= min_sites).collect())


def site_templates(tokens: DataFrame, pages: DataFrame, min_pages: int = 3, min_share: float = 0.2) -> DataFrame:
    """The template of every host: ``host``, ``template`` (an array of hashes of tokens).

    Only tokens that at least ``min_pages`` pages and ``min_share`` of the host's pages hold count, which bounds
    a template by the size of a page.  As articles can share a line by chance, a text inside articles has
    to stand on half of the host's pages.
    """
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))

    def nest(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [nested_template(group)]})

    share = F.col("pages") / F.col("all_pages")
    frequent = tokens.where(F.col("pages") >= min_pages).join(sizes, "host").where(
        share >= F.when(F.col("inside"), 0.5).otherwise(min_share))
    return frequent.select("host", "token", "vector", "at").groupBy("host").applyInPandas(
        nest, "host string, template array<long>")


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url",
                      id_col: str = "page_id", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``text_col``, in place of the HTML.

    Blocks are joined by a blank line in page order; character references are decoded and white
    space inside a block becomes one space.  A page gives its open slots: all blocks that the
    host's template doesn't hold.  Where some of them lie in an article, only those are
    taken.  An article that other pages copy stays whole, also if only its heading differs.  Null
    or empty HTML gives an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1))
    source = F.coalesce(F.col(html_col), F.lit(""))
    parsed = pages.select(host.alias("host"), F.xxhash64(id_col, url_col).alias("page"), source.alias("html"))
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    tokens = site_tokens(parsed)
    common_marks = marks_of_many_sites(tokens)

    @F.pandas_udf("string")
    def main_text(sources: pd.Series, templates: pd.Series) -> pd.Series:
        out = []
        for source, template in zip(sources, templates):
            blocks = main_blocks(read_page(source), None if template is None else set(template), common_marks)
            out.append("\n\n".join(blocks))
        return pd.Series(out, dtype=object)

    templates = site_templates(tokens, parsed).select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    return (pages.withColumn("_host", host).join(templates, "_host", "left")
            .select(*[F.col(f"`{c}`") for c in rest], main_text(source, F.col("_template")).alias(text_col)))
