"""Main text of web pages, from the containers that pages of one host agree on."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.columns import checkpoint, join_lookup

#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never main text.
LEFT_OUT = frozenset(
    "head script style noscript template nav header footer aside form button select textarea "
    "iframe object svg canvas dialog menu title".split()
)
#: Words in a class, id or role that mark page furniture, adverts, notices and comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|sidebar|"
    r"side|widget|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"recommended|comments?|respond|replies|disqus|pagination|pager|toolbar|search|login|complementary|contentinfo|"
    r"navigation)(?:$|[\s_-])",
    re.I,
)
#: Class words that tell how a page is laid out, such as ``has-sidebar``.
LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without|hide|show|is)[_-]\S+", re.I)
#: Text in elements with such words counts this much, and only for containers inside them.
FURNITURE_WEIGHT = 0.1
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that stand on lines of their own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold an article, and how much their kind speaks for them.
CONTAINERS = {"article": 1.6, "main": 1.4, "section": 1.0, "div": 1.0, "td": 0.9, "body": 0.7}
#: Characters that a linked one takes from a container's score, its own included. Links elsewhere hint at a menu.
LINK_COST = {"article": 1, "main": 1}
#: A start tag ends an open element of these kinds first.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
SPACE = re.compile(r"\s+")


class PageBlocks(HTMLParser):
    """Text blocks of a page, each with the containers that it stands in.

    ``blocks`` lists (text, characters in links, container numbers from the root down, whether
    it is in page furniture). Containers around a piece of furniture do not hold its blocks.
    Furniture words on an inline element leave out a block that has no other words; inside a
    sentence the element's text stays. Of an article's own header only the headings stay.
    ``paths`` gives every container's path of tags and classes, with digits generalised.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int | None, bool, bool]] = []
        self.marks: list[int] = []
        self.hidden = self.links = self.linked = self.asides = 0
        self.beside = self.spoken = False
        self.within: list[int] = []
        self.paths: list[str] = []
        self.blocks: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text and (self.spoken or not self.beside):
            inner = self.within[self.marks[-1] :] if self.marks else self.within
            self.blocks.append((text, min(self.linked, len(text)), tuple(inner), bool(self.marks)))
        self.parts, self.linked, self.beside, self.spoken = [], 0, False, False

    def headline(self, tag: str) -> bool:
        """Whether ``tag`` opens a heading that only the header of an article would hide."""
        if tag not in HEADINGS or self.hidden != 1:
            return False
        at = next(i for i, o in enumerate(self.open) if o[1])
        return self.open[at][0] == "header" and any(o[0] == "article" for o in self.open[:at])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            if any(o[0] == "p" for o in self.open[-3:]):
                self.handle_endtag("p")
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        for old in ENDS.get(tag, ()):
            if self.open and self.open[-1][0] == old:
                self.handle_endtag(old)
        marks = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
        out = int(tag in LEFT_OUT or "hidden" in marks) or -self.headline(tag)
        marked = tag not in ("html", "body", "article", "main") and tag not in HEADINGS
        marked = marked and bool(FURNITURE.search(LAYOUT.sub("", names)))
        aside = marked and tag not in BLOCKS
        marked = marked and not aside
        if marked:
            self.marks.append(len(self.within))
        number = None
        if tag in CONTAINERS:
            step = ".".join([tag, *sorted(re.sub(r"\d+", "0", marks.get("class", "")).split())])
            number = len(self.paths)
            self.paths.append((self.paths[self.within[-1]] + ">" if self.within else "") + step)
            self.within.append(number)
        self.hidden += out
        self.links += tag == "a"
        self.asides += aside
        self.open.append((tag, out, number, marked, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        for name, out, number, marked, aside in reversed(self.open[at:]):
            if marked:
                self.marks.pop()
            self.hidden -= out
            self.links -= name == "a"
            self.asides -= aside
            if number is not None:
                self.within.pop()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.asides:
                self.beside = True
            elif not self.spoken:
                self.spoken = any(map(str.isalnum, data))
            if self.links:
                self.linked += len(data)

    def scores(self) -> dict[int, float]:
        """Per container: its characters less those that links cost, zero at least, weighted by kind."""
        kinds = [path.rpartition(">")[2].partition(".")[0] for path in self.paths]
        found: dict[int, float] = {}
        for text, linked, within, furniture in self.blocks:
            for number in within:
                size = (len(text) - LINK_COST.get(kinds[number], 2) * linked) * (FURNITURE_WEIGHT if furniture else 1)
                found[number] = found.get(number, 0.0) + size
        return {n: max(size, 0.0) * CONTAINERS[kinds[n]] for n, size in found.items()}

    def best_path(self) -> str | None:
        """The path whose containers score highest together; None for a page without text.

        Of equals, the kind that speaks most for an article wins, then the deepest.
        """
        by_path: dict[str, float] = {}
        for number, score in self.scores().items():
            by_path[self.paths[number]] = by_path.get(self.paths[number], 0.0) + score

        def rank(path: str) -> tuple[float, float, int]:
            return round(by_path[path], 6), CONTAINERS[path.rpartition(">")[2].partition(".")[0]], path.count(">")

        return max(sorted(by_path), key=rank) if by_path else None

    def text(self, path: str | None) -> str:
        """The blocks inside containers of ``path``, or of the page's own best one if it has none."""
        if path not in self.paths:
            path = self.best_path()
        inside = {n for n, own in enumerate(self.paths) if own == path}
        return "\n\n".join(b[0] for b in self.blocks if (not b[3] if path is None else not inside.isdisjoint(b[2])))


@F.arrow_udf(StringType())
def page_vote(pages: pa.Array) -> pa.Array:
    return pa.array((PageBlocks(h).best_path() if (h := p.as_py()) else None for p in pages), pa.string())


@F.arrow_udf(StringType())
def page_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    rows = zip(pages, paths)
    return pa.array((PageBlocks(h).text(path.as_py()) if (h := p.as_py()) else "" for p, path in rows), pa.string())


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Add the column ``into``: each page's main text, its blocks joined by two line feeds.

    Every page votes for the path of tags and classes that holds most of its text outside
    links. The path with most votes of a host (the first in order of equals) is read from all
    its pages; a page without it gives its own best container. Pages without a url count as
    one host. Null or empty html gives an empty text; ``into`` is replaced if it exists.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), "://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("_host"), page_vote(F.col(html)).alias("_path"))
    votes = votes.groupBy("_host", "_path").count()
    # Pages without text come last instead of being filtered out, which would parse every page twice.
    ranked = F.min_by("_path", F.struct(F.isnull("_path"), -F.col("count"), F.col("_path"))).alias("_path")
    winners = checkpoint(votes.groupBy("_host").agg(ranked))
    rows = pages.select(F.struct("*").alias("_row"), host.alias("_host"), F.col(html).alias("_html"))
    found = join_lookup(rows, winners, ["_host"], "left").select("_row", page_text("_html", "_path").alias("_text"))
    kept = [F.col("_row").getField(c).alias(c) for c in pages.columns if c != into]
    return found.select(*kept, F.col("_text").alias(into))
