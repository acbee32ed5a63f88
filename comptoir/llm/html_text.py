"""The main text of web pages.

Markup decides first. Menus, footers, sidebars, adverts, forms, scripts and styles
go by their elements and roles. Where a page has text in an article or a main
element, the one with more text is its text.

Other boilerplate shows by being repeated next door: pages are paired with the
nearest URL on their host (the next or previous by path, whichever has more of its
path in common), the lines of both are aligned by longest common subsequence, and
shared lines are deleted. This decides on all lines of pages without an article or
main element, and, inside those elements, on lines whose class names or ids only hint
at boilerplate (a header, a notice, a share). Names that say so plainly (adverts,
comments) hide their lines at once, except around an article or main element, where
names describe the layout.

Pages of a host with the same lines are copies and count as one page. A neighbour
that has all lines of a page, or none but lines of it, is a copy but for details and
tells nothing about boilerplate: the other neighbour is taken. A page without any
other neighbour keeps its lines.

Lines are blocks: white space within one becomes one space, character references
are decoded, empty ones are left out. NULL and empty pages have no text. A page
without a URL is paired with none. Of an empty table nothing comes out.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.neighbours import with_neighbours
from comptoir.sources.storage import materialize

#: Elements that are no text, and elements around it that aren't the page's own.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button", "datalist"}
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
#: Words in class names and ids that say what is boilerplate, and words that hint at it.
PLAIN = re.compile(r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|isements|ising)?|sponsored|comments?|replies|respond)(?:$|[\s_-])", re.I)
HINTS = re.compile(
    r"(?:^|[\s_-])(?:promo\w*|sponsor\w*|banner|cookies?|consent|notices?|popup|modal|sidebar|nav|navbar|navigation|menu|breadcrumbs?|header|footer"
    r"|share|sharing|social|newsletter|subscribe|related|widget)(?:$|[\s_-])", re.I)
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *AROUND,
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose end tag may be left out: start tags that end them, and elements
#: that keep those from reaching further out.
CELLS = {"td", "th"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}), "td": ({*CELLS, "tr"}, {"table"}), "th": ({*CELLS, "tr"}, {"table"}),
    "p": (BLOCKS - {*CELLS, "caption", "tr"}, CELLS),
}
WHITE_SPACE = re.compile(r"\s+")


class Lines(HTMLParser):
    """Collects a page's lines: those in articles, in main, and elsewhere."""

    def __init__(self, shown: frozenset[int] = frozenset()):
        """`shown` has the numbers of start tags that class names and ids don't hide."""
        super().__init__(convert_charrefs=True)
        self.shown, self.tags = shown, 0
        #: Start tags marked by their names that turned out to be around an article.
        self.around: set[int] = set()
        #: Open elements: name, hidden, hinted at, number if marked by its name.
        self.open: list[tuple[str, bool, bool, int]] = []
        #: How deep each element's open ones are, and those of blocks.
        self.inside: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = [-1]
        self.hidden = self.hinted = 0
        self.text: list[str] = []
        self.found: dict[str, list[tuple[str, bool]]] = {"article": [], "main": [], "": []}

    def end_line(self) -> None:
        if self.text and (line := WHITE_SPACE.sub(" ", "".join(self.text)).strip()):
            place = next((x for x in ("article", "main") if self.inside[x]), "")
            self.found[place].append((line, self.hinted > 0))
        self.text = []

    def boilerplate(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in SILENT or tag in AROUND or tag == "header" and not self.inside["article"] and not self.inside["main"]:
            return True
        if tag in ("html", "body", "main") or not given:
            return False
        return (
            (given.get("role") or "").lower() in ROLES
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        )

    def marked(self, tag: str, given: dict[str, str | None]) -> tuple[bool, bool]:
        """Whether its names hide an element, and whether they hint at boilerplate."""
        outermost = tag == "article" and not self.inside["article"]
        if tag in ("html", "body", "main") or outermost or self.tags in self.shown or not given:
            return False, False
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        hints = bool(HINTS.search(names))
        in_text = self.inside["article"] or self.inside["main"]
        return bool(PLAIN.search(names)) or hints and not in_text, hints

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            for name, (starts, bounds) in IMPLIED.items():
                if tag in starts and self.inside[name] and all(self.inside[name][-1] > x for bound in bounds for x in self.inside[bound][-1:]):
                    self.close_down_to(self.inside[name][-1])
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.tags += 1
            given = dict(attrs)
            if tag in ("article", "main") and not self.inside["article"]:
                self.around.update(number for *_, number in self.open if number)
            away = self.boilerplate(tag, given)
            by_name, hinted = (False, False) if away else self.marked(tag, given)
            self.open.append((tag, away or by_name, hinted, self.tags if by_name or hinted else 0))
            self.inside[tag].append(len(self.open) - 1)
            if tag in BLOCKS:
                self.blocks.append(len(self.open) - 1)
            self.hidden += away or by_name
            self.hinted += hinted

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            name, away, hinted, _ = self.open.pop()
            self.inside[name].pop()
            if name in BLOCKS:
                self.blocks.pop()
            self.hidden -= away
            self.hinted -= hinted

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        # the end of an inline element doesn't reach out of a block inside it
        if self.inside[tag] and (tag in BLOCKS or self.inside[tag][-1] > self.blocks[-1]):
            self.close_down_to(self.inside[tag][-1])

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def read_lines(html: str, shown: frozenset[int] = frozenset()) -> Lines:
    page = Lines(shown)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def lines_of(html: str | None) -> tuple[list[tuple[str, bool]] | None, list[str]]:
    """The lines of the article or main element, if there is any, each with whether its
    names hint at boilerplate; and the lines that neighbours decide on."""
    page = read_lines(html or "")
    if page.around:
        page = read_lines(html, frozenset(page.around))
    size = lambda name: sum(len(line) for line, _ in page.found[name])
    own = page.found["main" if size("main") > size("article") else "article"]
    return own or None, [line for line, _ in page.found[""]] + [line for line, hinted in own if hinted]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in `own` of a longest common subsequence. Lines that only one side has
    are left out first. Each row of the usual table is one long integer whose zero bits
    are where the length grows."""
    both_have = set(own) & set(other)
    places = [i for i, line in enumerate(own) if line in both_have]
    own, other = [own[i] for i in places], [line for line in other if line in both_have]
    at: dict[str, int] = {}
    for j, line in enumerate(other):
        at[line] = at.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        both = rows[-1] & at.get(line, 0)
        rows.append((rows[-1] + both | rows[-1] - both) & full)
    length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    i, j, found = len(own), len(other), set()
    while i and j:
        if own[i - 1] == other[j - 1]:
            i, j = i - 1, j - 1
            found.add(places[i])
        elif length(i - 1, j) == length(i, j):
            i -= 1
        else:
            j -= 1
    return found


PARSED = "vouched array<string>, hinted array<int>, loose array<string>"


def parsed(html: pa.Array) -> pa.Array:
    pages = [lines_of(x) for x in html.to_pylist()]
    vouched = [None if x is None else [line for line, _ in x] for x, _ in pages]
    hinted = [[i for i, (_, hint) in enumerate(x or []) if hint] for x, _ in pages]
    return pa.StructArray.from_arrays([pa.array(vouched, pa.list_(pa.string())), pa.array(hinted, pa.list_(pa.int32())),
                                       pa.array([y for _, y in pages], pa.list_(pa.string()))], names=["vouched", "hinted", "loose"])


def shared_with_neighbour(path: pa.Array, lines: pa.Array, before_path: pa.Array, before: pa.Array, after_path: pa.Array, after: pa.Array) -> pa.Array:
    """Positions of the lines that the nearest page has too."""
    out = []
    for own, text, *others in zip(*(x.to_pylist() for x in (path, lines, before_path, before, after_path, after))):
        near = [(len(os.path.commonprefix([own, p])), x) for p, x in zip(others[::2], others[1::2]) if p is not None]
        shared: set[int] = set()
        for _, other in sorted(near, key=lambda x: -x[0]):
            found = shared_lines(text, other)
            if len(found) < min(len(text), len(other)):
                shared = found
                break
        out.append(sorted(shared))
    return pa.array(out, pa.list_(pa.int32()))


def remaining(vouched: pa.Array, hinted: pa.Array, loose: pa.Array, shared: pa.Array) -> pa.Array:
    """Texts without shared lines. Hinted lines come last among the loose ones."""
    out = []
    for own, hints, others, away in zip(*(x.to_pylist() for x in (vouched, hinted, loose, shared))):
        away = set(away)
        if own is None:
            out.append("\n".join(line for i, line in enumerate(others) if i not in away))
        else:
            first = len(others) - len(hints)
            gone = {place for i, place in enumerate(hints) if first + i in away}
            out.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    return pa.array(out, pa.string())


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text): the main text of each page, "" if it has none."""
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.arrow_udf(parsed, PARSED)(html).alias("lines"))
    named = materialize(named.select("key", "url", "lines.*"), pages.sparkSession, "page-lines")
    open_ones = F.col("vouched").isNull() | (F.size("hinted") > 0)
    sure = named.where(~open_ones).select("key", "url", F.array_join("vouched", "\n").alias("text"))
    host, path = F.regexp_extract("url", r"^\w*:?/*([^/?#]*)", 1), F.regexp_extract("url", r"^\w*:?/*[^/?#]*(.*)$", 1)
    loose = named.withColumns({"host": F.lower(host), "path": path, "lines": F.xxhash64("loose"), "open": open_ones})
    # copies count as one page, so that they aren't each other's neighbours
    distinct = loose.groupBy("host", "lines").agg(F.min("path").alias("path"), F.first("loose").alias("loose"), F.max("open").alias("open"))
    paired = with_neighbours(distinct, ["host", "path"], ["host", "path", "loose"])
    near = lambda side, field: F.when(F.col(f"{side}.host") == F.col("host"), F.col(f"{side}.{field}"))
    shared = F.arrow_udf(shared_with_neighbour, "array<int>")(F.coalesce("path", F.lit("")), "loose", near("before", "path"), near("before", "loose"), near("after", "path"), near("after", "loose"))
    found = paired.where("open").select(F.col("host").alias("of_host"), F.col("lines").alias("of_lines"), shared.alias("shared"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("lines") == F.col("of_lines"))
    text = F.arrow_udf(remaining, "string")("vouched", "hinted", "loose", "shared")
    rest = loose.where("open").join(found, same).select("key", "url", text.alias("text"))
    return sure.unionByName(rest).select(F.col("key").alias(key), F.col("url").alias(url), "text")
