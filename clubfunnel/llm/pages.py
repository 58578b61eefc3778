"""The visible text of HTML pages, laid out as a browser would.

Pages are read as a stream of tags with a stack of open elements. Tags that HTML lets authors leave
out are implied, hidden elements are skipped, and every visible character is kept: blocks start on
lines of their own, paragraphs are set apart, list items are marked and indented, and table
cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never shown. Of a drawing, only the elements in DRAWN show text.
UNSEEN = set("head script style template noscript title iframe object svg datalist select".split())
DRAWN = {"text", "foreignobject"}
# Parts of drawings and formulas that are not shown, and the element that they are parts of.
PARTS = dict.fromkeys("defs desc metadata symbol clippath mask marker pattern".split(), "svg") | dict.fromkeys(
    ("annotation", "annotation-xml", "mphantom"), "math")
# Tags that end a drawing or formula left open, unless an element in HOLDERS lies between.
OUTSIDE = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu "
    "meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
HOLDERS = set("foreignobject annotation-xml mi mo mn ms mtext".split())
# Blocks set apart by an empty line, and blocks that only start a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | set(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header "
    "html legend li main nav section summary".split())
# An element on the left ends when one on the right begins, unless one in SCOPES lies between.
ENDED_BY = {
    "p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "thead", "tfoot"}, "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "tr": {"tr", "tbody", "thead", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
    "caption": {"tr", "td", "th", "tbody", "thead"}, "head": {"body"},
}
ENDS = {begun: {e for e, by in ENDED_BY.items() if begun in by} for by in ENDED_BY.values() for begun in by}
SCOPES = {"table", "ul", "ol", "dl", "button"} | HOLDERS
GONE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
# Elements that an end tag does not reach beyond, unless it ends a table or a part of one.
CELLS, TABLE_PARTS = {"td", "th", "table"}, {"table", "tr", "tbody", "thead", "tfoot"}
# Elements that can stand in a head; any other one, and any text, begins the body.
HEADS = set("title meta link style script noscript template base".split())
BLANKS = re.compile(r"[ \t\n\r\f]+")
DEEPEST = 12  # list levels that are indented; deeper ones stay at this level
WIDEST, MARGIN = 60, 400  # longer lines do not widen a column; no cell is moved further to the right
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that browsers let a cell span


def number(attrs: list[tuple[str, str | None]], name: str, default: int) -> int:
    """The whole number at the start of an attribute's value."""
    found = re.match(r"\s*([-+]?[0-9]{1,9})", dict(attrs).get(name) or "")
    return int(found[1]) if found else default


class Lines:
    """Text gathered line by line."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = False      # an empty line is due before the next text
        self.blank = True     # the line so far ends with a blank or is empty
        self.mark = ""        # a list item's mark, due before its first text

    def add(self, text: str, indent: str, exact: bool = False) -> None:
        if not exact:
            text = BLANKS.sub(" ", text)
            if self.blank:
                text = text.lstrip(" ")
        if not text:
            return
        if not self.line:
            if self.gap and self.done:
                self.done.append("")
            self.gap = False
            self.line.append(indent + self.mark)
            self.mark = ""
        self.line.append(text)
        self.blank = text[-1] == " " and not exact

    def end(self, apart: bool = False) -> None:
        if self.line:
            self.done.append("".join(self.line).rstrip(" "))
            self.line = []
        self.gap |= apart
        self.blank = True

    def all(self) -> list[str]:
        self.end()
        return self.done


class Table:
    """Cells by row and column, each a list of lines."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = []  # first column, number of columns, lines
        self.tall: dict[int, tuple[int, int]] = {}  # first column of a cell: its last row, the column after it
        self.spans: list[tuple[int, int]] = []      # columns and rows of the cells still open

    def close_cell(self, lines: list[str]) -> None:
        row, at = self.rows[-1], len(self.rows) - 1
        column = sum(row[-1][:2]) if row else 0
        while self.tall.get(column, (-1, 0))[0] >= at:
            column = self.tall[column][1]
        width, height = self.spans.pop()
        if height > 1:
            self.tall[column] = at + height - 1, column + width
        row.append((column, width, lines))

    def lines(self) -> list[str]:
        """The rows as text. Cells start where their column does, or after a longer cell before them."""
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, span, cell in row:
                fitting = (len(line) for line in cell if len(line) <= WIDEST)
                wide = max(fitting, default=0) if span == 1 and column != row[-1][0] else 0
                widths[column] = max(widths.get(column, 0), wide)
        starts, start = {}, 0
        for column in sorted(widths):
            starts[column] = min(start, MARGIN)
            start += widths[column] + 2
        out = []
        for row in self.rows:
            parts: list[list[str]] = [[] for _ in range(max((len(cell) for _, _, cell in row), default=0))]
            ends = [0] * len(parts)
            for column, _, cell in row:
                for n, line in enumerate(cell):
                    if line:
                        gap = max(starts[column] - ends[n], 2 if ends[n] else 0)
                        parts[n] += " " * gap, line
                        ends[n] += gap + len(line)
            out += ["".join(part).rstrip(" ") for part in parts]
        return out


class Page(HTMLParser):
    """Reads a page; ``text`` returns what it shows."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []    # name, change of ``hidden``, change of ``veiled``
        self.places: dict[str, list[int]] = {}        # where in ``open`` the elements of a name are
        self.veiled = 0                               # 1 where the style says that nothing is visible
        self.hidden = 0                               # 0 where text is shown
        self.foreign = 0                              # open <svg> and <math> elements
        self.exact = 0                                # open <pre> elements
        self.lists: list[list] = []                   # name and number of items
        self.outputs = [Lines()]                      # the page's lines, then those of open cells
        self.tables: list[Table] = []

    def indent(self) -> str:
        return "  " * (min(len(self.lists), DEEPEST) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.foreign and tag in OUTSIDE:
            self._imply({"svg", "math"})
        ends = ENDS.get(tag)
        if ends:
            self._imply(ends)
        if tag not in HEADS:
            self._end_head()
        out = self.outputs[-1]
        if tag in VOID:
            if self.hidden:
                return
            if tag == "br":
                if not out.line and out.done:
                    out.gap = True
                out.end()
            elif tag == "hr":
                out.end(True)
            elif tag == "img":
                out.add(dict(attrs).get("alt") or "", self.indent())
            return
        style = attrs and dict(attrs).get("style") or ""
        hidden = (tag in UNSEEN) + (any(name == "hidden" for name, _ in attrs) or bool(style and GONE.search(style)))
        said = VISIBILITY.search(style) if style else None
        veil = (said[1].lower() != "visible") - self.veiled if said else 0
        if self.foreign:
            hidden += tag in PARTS and self._nearest({"svg", "math"}) == PARTS[tag]
        drawn = bool(self.foreign) and tag in DRAWN and self._nearest(DRAWN | {"svg"}) == "svg"
        hidden += veil - drawn
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, hidden, veil))
        self.hidden += hidden
        self.veiled += veil
        self.foreign += tag in ("svg", "math")
        if self.hidden:
            return
        if drawn:
            out.add(" ", self.indent())  # labels lie apart
        if tag in BLOCKS:
            out.end(tag in APART and not (self.lists and tag in ("ul", "ol")))
        if tag in ("ul", "ol"):
            self.lists.append([tag, number(attrs, "start", 1) - 1])
        elif tag == "li" and self.lists:
            self.lists[-1][1] = number(attrs, "value", self.lists[-1][1] + 1)
            out.mark = f"{self.lists[-1][1]}. " if self.lists[-1][0] == "ol" else "- "
        elif tag == "pre":
            self.exact += 1
        elif tag == "table":
            self.tables.append(Table())
        elif self.tables and tag == "tr":
            self.tables[-1].rows.append([])
        elif self.tables and tag in ("td", "th"):
            if not self.tables[-1].rows:
                self.tables[-1].rows.append([])
            self.tables[-1].spans.append((min(max(number(attrs, "colspan", 1), 1), MOST_COLUMNS),
                                          min(max(number(attrs, "rowspan", 1), 1), MOST_ROWS)))
            self.outputs.append(Lines())

    def _last(self, names: set[str]) -> int:
        """The place of the innermost open element of these names, -1 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def _nearest(self, names: set[str]) -> str | None:
        """The name of the innermost open element of these names."""
        at = self._last(names)
        return self.open[at][0] if at >= 0 else None

    def _end_head(self) -> None:
        """Close a head that is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _imply(self, ends: set[str]) -> None:
        """Close elements that the next tag ends, the innermost first."""
        while (at := self._last(ends)) > self._last(SCOPES):
            self._close(at)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            if tag == "br":
                self.handle_starttag("br", [])
            return
        at = self._last({tag})
        if at >= 0 and (tag in TABLE_PARTS or at >= self._last(CELLS)):
            self._close(at)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, hidden, veil = self.open.pop()
            self.places[tag].pop()
            shown, self.hidden = not self.hidden, self.hidden - hidden
            self.veiled -= veil
            self.foreign -= tag in ("svg", "math")
            if not shown:
                continue
            if hidden < 0:
                self.outputs[-1].add(" ", self.indent())
            if self.tables and tag in ("td", "th") and len(self.outputs) > 1:
                self.tables[-1].close_cell(self.outputs.pop().all())
            elif tag == "table":
                rows, out = self.tables.pop().lines(), self.outputs[-1]
                out.end(True)
                for row in rows:
                    out.add(row, self.indent(), exact=True)
                    out.end()
            elif tag in ("ul", "ol"):
                self.lists.pop()
            elif tag == "pre":
                self.exact -= 1
            if tag in BLOCKS:
                self.outputs[-1].end(tag in APART and not (self.lists and tag in ("ul", "ol")))

    def handle_data(self, data: str) -> None:
        if self.hidden and BLANKS.sub("", data):
            self._end_head()
        if self.hidden:
            return
        out = self.outputs[-1]
        if not self.exact:
            return out.add(data, self.indent())
        first, *rest = data.split("\n")
        out.add(first, self.indent(), exact=True)
        for line in rest:
            if not out.line:
                out.gap = bool(out.done)
            out.end()
            out.add(line, self.indent(), exact=True)

    def text(self) -> str:
        self.close()
        self._close(0)
        return "\n".join(self.outputs[0].all())


def visible_text(html: str) -> str:
    page = Page()
    page.feed(html)
    return page.text()


def add_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text of the whole page.

    Null gives null, a page without visible text an empty text. Malformed pages are read as far as
    their tags make sense; no text is lost for a missing end tag. A column named ``text`` is
    replaced.
    """
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array((visible_text(p.as_py()) if p.is_valid else None for p in pages), pa.string())

    return pages.withColumn("text", text(F.col(html_col)))
