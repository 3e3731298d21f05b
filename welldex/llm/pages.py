"""Main text of web pages by deducing each site's template.

Tokens of a site are the places of block elements in its pages and the texts in
them.  Tokens that stand on the same pages, equally often, form an equivalence
class.  A text in the class of the place around it stands wherever that place does,
so it belongs to the template, and so do places that hold mostly links.  What is
left of a page lies in the template's *slots*.  An ``article`` or ``main`` element is
a hint among these: it is the page's text if it holds at least half of what is left.
Names such as ``sidebar`` or ``comments`` are hints too, as a site with few pages has no template
and comments differ from page to page: what they name is left out unless it wraps the article itself.

Pages of a site with equal texts count as one, so copies of a page make no template.
The vector of a token's counts over all pages of a site is never built: a sum of
hashes of (page, count) tells vectors apart, and adds up in any order.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..session import written
from ..shipping import ship_by_value

#: Elements that never hold an article's text.
SKIPPED = frozenset("head script style noscript template svg math iframe object select button textarea dialog menu".split())
#: Elements that mostly stand around an article.
BESIDE = frozenset("nav footer aside form".split())
#: Elements that give a text its place; all other blocks only end a piece of text.
PLACES = BESIDE | frozenset("body main article section div header ul ol dl table figure blockquote details".split())
BLOCKS = PLACES | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary "
                            "html tbody thead tfoot center fieldset legend".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
COMMENTS = frozenset("comment comments commentlist discussion replies reply respond disqus".split())
#: Words in a class, id or role that mark parts of a page around its article.
AROUND = COMMENTS | frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc "
    "sidebar side aside widget related recommended trending complementary "
    "footer foot copyright contentinfo topbar masthead toolbar "
    "cookie cookies consent gdpr notice notices alert popup modal overlay "
    "share sharing social newsletter subscribe subscription signup login search form".split())
#: These mark the page's own head, but inside an article its title.
HEADS = frozenset(["header", "head"])
#: Words that say nothing beside one of the others: "post-comments" marks comments, "alert-levels" no alert.
PLAIN = frozenset("site page main post article entry content section box wrapper wrap container list area block bar item inner "
                  "outer left right top bottom col column row panel primary secondary global text link links body thread".split())
#: Where an article is, or its title.
CONTENT = frozenset(["article", "main", "h1"])


def marks_of(attrs: list[tuple[str, str | None]]) -> tuple[set[str], set[str]]:
    """The words of an element's class, id and role, and those that mark it: names made up of marking and plain words."""
    words, marking = set(), set()
    for name in " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split():
        if re.match("(has|with|no|without)[-_]", name):
            continue
        own = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        words |= own
        if own <= AROUND | HEADS | PLAIN:
            marking |= own & (AROUND | HEADS)
    return words, marking


class Marked:
    """An element that seems to stand around the article; ``above`` is the next one around it."""

    __slots__ = ("above", "comments", "contents", "own", "pieces", "out")

    def __init__(self, above: Marked | None, comments: bool):
        self.above, self.comments = above, comments
        self.own = self.contents = self.pieces = 0
        self.out = True


class PageParser(HTMLParser):
    """Splits a page into pieces (place, text, characters in links, whether in an article), in page order, and counts its places.

    A place is a number for the elements around a text, and ``around`` has the place outside each, so a page takes
    memory in proportion to its size however deep its elements lie.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple] = []  # element, and the state outside it
        self.depth: Counter[str] = Counter()
        self.place, self.article, self.mark, self.skipped = 0, False, None, 0
        self.links, self.linked = 0, 0
        self.text: list[str] = []
        self.found: list[tuple[int, str, int, bool, Marked | None]] = []
        self.marked: list[Marked] = []
        self.contents = 0  # articles and titles outside all marked elements
        self.around: dict[int, int] = {}
        self.places: Counter[int] = Counter()
        self.feed(html or "")
        self.close()
        self.end_piece()
        self.settle_marks()
        self.pieces = [piece[:4] for piece in self.found if piece[4] is None or not piece[4].out]

    def settle_marks(self) -> None:
        """Decide which marked elements are left out.

        One that holds the page's only article or title, or every text of the page, wraps the page, whatever its name.
        """
        for *_, mark in self.found:
            if mark:
                mark.pieces += 1
        for mark in reversed(self.marked):
            mark.contents += mark.own
            if mark.above:
                mark.above.contents += mark.contents
                mark.above.pieces += mark.pieces
        free = self.contents
        for mark in self.marked:
            if not (mark.above and mark.above.out) and not mark.comments and (
                    (mark.contents and not free) or mark.pieces == len(self.found)):
                mark.out = False
                free += mark.own

    def end_piece(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.place, text, self.linked, self.article, self.mark))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_piece()
        if tag == "body":  # ends a head that was left open
            self.open, self.place, self.article, self.mark, self.skipped = [], 0, False, None, 0
            self.depth.clear()
        if tag in VOID:
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in PLACES or tag in SKIPPED:
            self.open.append((tag, self.place, self.article, self.mark, self.skipped))
            self.depth[tag] += 1
            words, marking = marks_of(attrs)
            self.skipped += tag in SKIPPED
            if tag != "body" and (tag in BESIDE or marking & AROUND or not self.article and (tag == "header" or marking)):
                self.mark = Marked(self.mark, bool(marking & COMMENTS))
                self.marked.append(self.mark)
            elif tag in CONTENT:
                self.note_content()
            self.article |= tag in ("article", "main")
            outside, self.place = self.place, token(str(self.place), ".".join([tag, *sorted(words)]))
            self.around[self.place] = outside
            self.places[self.place] += 1
        elif tag in CONTENT:
            self.note_content()

    def note_content(self) -> None:
        if self.mark:
            self.mark.own += 1
        else:
            self.contents += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_piece()
        if tag == "a":
            self.links = max(0, self.links - 1)
        while self.depth[tag]:
            last, self.place, self.article, self.mark, self.skipped = self.open.pop()
            self.depth[last] -= 1
            if last == tag:
                break

    def handle_data(self, data):
        if not self.skipped:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def token(*parts: str) -> int:
    """A place, or a place and a text in it, as a number."""
    digest = blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


@F.pandas_udf(StructType([
    StructField("page", LongType()), StructField("texts", ArrayType(LongType())),
    StructField("places", ArrayType(StructType([
        StructField("token", LongType()), StructField("n", IntegerType()),
        StructField("chars", LongType()), StructField("linked", LongType())])))]))
def page_tokens(html: pd.Series) -> pd.DataFrame:
    """A number for all texts of a page, the tokens of its texts, and its places: how often each stands there, its characters and those in links."""
    def tokens(page: str | None) -> tuple:
        parsed = PageParser(page)
        found = {p: {"token": p, "n": n, "chars": 0, "linked": 0} for p, n in parsed.places.items()}
        for place, text, linked, _ in parsed.pieces:
            if at := found.get(place):
                at["chars"] += len(text)
                at["linked"] += linked
        texts = {token(str(place), text) for place, text, *_ in parsed.pieces}
        return token(*(text for _, text, *_ in parsed.pieces)), sorted(texts), list(found.values())
    return pd.DataFrame([tokens(page) for page in html], columns=["page", "texts", "places"])


def slots_of(page: str | None, template: dict[int, tuple[int, bool]]) -> str:
    """The text in a page's slots, its pieces joined by an empty line; ``template`` has the class of each token and whether it holds links."""
    left = []
    parsed = PageParser(page)
    known: dict[int, tuple] = {0: (None, False)}  # the nearest place of the template around each place
    for place, outside in parsed.around.items():  # outer places come first
        known[place] = template.get(place) or known[outside]
    for place, text, _, article in parsed.pieces:
        own, links = known[place]
        if own is None or template.get(token(str(place), text), (None, False))[0] != own:
            left.append((text, article, links))
    hinted = [text for text, hint, _ in left if hint]
    others = [text for text, hint, links in left if not hint and not links]
    if sum(map(len, hinted)) >= sum(map(len, others)):
        return "\n\n".join(hinted)
    return "\n\n".join(text for text, _, links in left if not links)


@F.pandas_udf(StringType())
def slot_text(html: pd.Series, template: pd.Series) -> pd.Series:
    known = lambda tokens: {} if tokens is None else {t["token"]: (t["class"], t["links"]) for t in tokens}
    return pd.Series([slots_of(page, known(tokens)) for page, tokens in zip(html, template)], dtype=object)


def site_templates(pages: DataFrame, least_share: float = 0.1) -> DataFrame:
    """One row per ``site`` with its ``template``: tokens, the class of each and whether it is a place of links.

    ``pages`` has ``site`` and ``html``.  A token is valid if it stands on ``least_share`` of the
    site's distinct pages, so a template has few tokens however many pages a site has.
    A place must stand at most once on a page, and a text on three distinct pages.
    """
    parsed = pages.select("site", page_tokens("html").alias("t")).select("site", "t.*")
    distinct = written(parsed.groupBy("site", "page").agg(F.min(F.struct("places", "texts")).alias("t")).select("site", "page", "t.*"), "pages")
    sizes = distinct.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    places = distinct.select("site", "page", F.explode("places").alias("t")).select("site", "page", "t.*", F.lit(1).alias("least"))
    nothing = F.lit(0).cast("long")
    texts = distinct.select("site", "page", F.explode("texts").alias("token"), F.lit(1).alias("n"), nothing.alias("chars"),
                            nothing.alias("linked"), F.lit(3).alias("least"))
    seen = places.union(texts).groupBy("site", "token").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"),
        F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.max("least").alias("least"),
        (2 * F.sum("linked") > F.sum("chars")).alias("links"))
    valid = (seen.where("most = 1 and pages >= least").join(sizes, "site")
             .where(F.col("pages") >= least_share * F.col("site_pages")))
    return valid.groupBy("site").agg(F.collect_list(
        F.struct("token", F.xxhash64("vector").alias("class"), "links")).alias("template"))


def extract_articles(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Return ``id_col``, ``url`` and ``text``, the main text of each page, one row per input row.

    Pages of one host form a site; those without a readable host form one too.  A
    null or empty page, or one without an article, has the text "".
    """
    site = F.regexp_extract(F.coalesce(F.lower(F.col(url)), F.lit("")), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    own = pages.select(F.col(id_col), F.col(url), F.col(html).alias("html"), site.alias("site"))
    # Read back from a table, whose size Spark knows, so that pages move only when it is too large to broadcast.
    templates = written(site_templates(own.select("site", "html")), "templates")
    return (own.join(templates, "site", "left")
            .select(id_col, url, slot_text("html", "template").alias("text")))


ship_by_value(__name__)
