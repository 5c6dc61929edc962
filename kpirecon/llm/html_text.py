"""Text of web pages as a reader sees it.

A tree is built from the tags, with end tags implied where authors leave them
out (``<p>`` after ``<p>``, ``<li>`` after ``<li>``, table rows and cells). As in
browsers, a cell without a row gets one, and what stands in a table outside its
cells and captions goes before the table. The tree is then rendered: hidden
elements say nothing, blocks stand on lines of their own with an empty line
around paragraphs and headings, list items have a mark, and the cells of a table
are aligned in columns. A table within a cell is part of that cell's text.

Time and output grow with the page's length, however deep its elements are nested
and whatever it leaves open.

Defined results: a null page is null, an empty one has empty text. Text outside
all tags is text. End tags that open nothing are ignored, as are declarations.
Repeated pages are rendered each; other columns are not touched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object",
          "defs", "desc", "metadata", "symbol"}
# What an open head can hold; anything else ends it.
HEAD_CONTENT = {"title", "meta", "link", "style", "script", "base", "noscript", "template"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "fieldset", "address",
                   "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary"}
# What a start tag ends if it is open, and the elements that hold it open.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "body": ({"head"}, set()),
}
_SECTIONS = {"thead", "tbody", "tfoot"}
# What a table is made of, and those of its elements that hold no text themselves.
_PARTS = _SECTIONS | {"caption", "colgroup", "col", "tr", "td", "th"}
_GRID = _SECTIONS | {"table", "colgroup", "tr"}
# Within these a tag that closes itself has no content.
_FOREIGN = {"svg", "math"}
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# Cells longer than this don't widen their column.
WIDEST = 40
_BLANK = " \t\n\r\f"
_SPACE = re.compile(f"[{_BLANK}]+")


class Node:
    """An element with its children: elements and texts."""

    __slots__ = ("tag", "gone", "visible", "children")

    def __init__(self, tag: str, gone: bool = False, visible: bool | None = None):
        self.tag = tag
        self.gone = gone  # neither it nor anything inside is shown
        self.visible = visible  # None: as the element around it
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.places = defaultdict(list)  # of the open elements of each tag, ascending

    def _push(self, node: Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def _cut(self, place: int) -> None:
        """End the element at ``place`` and all inside it."""
        for node in reversed(self.open[place:]):
            self.places[node.tag].pop()
        del self.open[place:]

    def _last(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the nearest of ``within``."""
        holder = self._last(within)
        inside = [own[at] for own in (self.places.get(t, ()) for t in tags) if (at := bisect_right(own, holder)) < len(own)]
        if inside:
            self._cut(min(inside))

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 if there is none or unseen content holds it off."""
        place = self._last(tags)
        return place if place > self._last(UNSEEN) else 0

    def _make_room(self, tag: str, table: int) -> None:
        """End what is open in a table and cannot hold its part ``tag``; imply the row of a cell."""
        keep = table + 1
        for holders in {"tr": [_SECTIONS], "td": [_SECTIONS, {"tr"}], "th": [_SECTIONS, {"tr"}]}.get(tag, []):
            keep += keep < len(self.open) and self.open[keep].tag in holders
        self._cut(keep)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            row = Node("tr")
            self.open[-1].children.append(row)
            self._push(row)

    def _place(self, child: Node | str, is_part: bool) -> None:
        """Add a child to the open element, or before the table if that has no place for it."""
        table = 0 if is_part or self.open[-1].tag not in _GRID else self._innermost({"table"})
        if table:
            # An open table is the last child of its parent.
            self.open[table - 1].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._cut(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_CONTENT:
            self._end_head()
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "div", "button"})
        if tag in _PARTS and (table := self._innermost({"table"})):
            self._make_room(tag, table)
        elif tag in _ENDS:
            self._end(*_ENDS[tag])
        if tag == "table" and self.open[outer := self._innermost({"table", "td", "th", "caption"})].tag == "table":
            self._cut(outer)
        known = dict(attrs)
        style = known.get("style") or ""
        shown = _VISIBILITY.findall(style)
        node = Node(tag, bool(tag in UNSEEN or "hidden" in known or _NO_DISPLAY.search(style)), shown[-1].lower() == "visible" if shown else None)
        self._place(node, tag in _PARTS)
        if tag not in VOID:
            self._push(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self._last(_FOREIGN):
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag):
        place = self._last({tag})
        # Only its own end tag ends a table, or that of unseen content around it.
        if place and (tag in UNSEEN or place >= self._last({"table"})):
            self._cut(place)

    # A tag or comment that never ends holds the rest of the page, as in browsers.
    # The parser would look for an end again from every later sign of a tag.

    def _or_rest(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i):
        return self._or_rest(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._or_rest(super().parse_endtag(i))

    def parse_comment(self, i, report=True):
        return self._or_rest(super().parse_comment(i, report))

    def parse_pi(self, i):
        return self._or_rest(super().parse_pi(i))

    def parse_marked_section(self, i, report=1):
        # A page has no marked sections; browsers skip what looks like one.
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        blank = not data.strip(_BLANK)
        if not blank:
            self._end_head()
        self._place(data, blank)


class _Page:
    """Lines of text with the empty lines asked for between them."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []  # of the line being written
        self.gap = False  # an empty line comes before the next text
        self.mark = ""  # a list item's, until its first text

    def say(self, text: str, exact: bool = False) -> None:
        if exact:
            first, *more = text.split("\n")
            self.parts.append(first)
            for x in more:
                self.break_line()
                self.parts.append(x)
            return
        text = _SPACE.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def _write(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)

    def break_line(self) -> None:
        """End the line even if it is empty."""
        line = "".join(self.parts).rstrip()
        self.parts = []
        if line:
            line, self.mark = self.mark + line, ""
        self._write(line)

    def end_line(self, space: bool = False) -> None:
        if any(x.strip() for x in self.parts):
            self.break_line()
        self.parts = []
        self.gap |= space

    def end_item(self) -> None:
        """Write the mark of an item that has no text of its own."""
        if self.mark:
            self._write(self.mark.rstrip())
            self.mark = ""

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


# Stands for the rows of a table whose text belongs to a cell around it.
_IN_CELL = ()


def render(root: Node) -> str:
    """Visible text below an element. Depth is bounded by memory, not by the call stack."""
    pages = [_Page()]  # the page, and a cell's text while inside a table

    def end_cell(rows: list[list[str]]) -> None:
        rows[-1].append(" ".join(pages.pop().text().split()))

    def end_table(rows: list[list[str]]) -> None:
        rows = [x for x in rows if any(x)]
        width = [0] * max(map(len, rows), default=0)
        for row in rows:
            for k, cell in enumerate(row):
                width[k] = max(width[k], len(cell) if len(cell) <= WIDEST else 0)
        for row in rows:
            pages[-1].say("  ".join(cell.ljust(w) for cell, w in zip(row, width)), True)
            pages[-1].end_line()

    # Steps are functions to call, or nodes with: a list item's mark, whether white space
    # counts, whether text is visible, and the rows of the table that the node is part of.
    todo: list = [(x, "", False, True, None) for x in reversed(root.children)]
    while todo:
        step = todo.pop()
        if callable(step):
            step()
            continue
        node, mark, exact, visible, rows = step
        page = pages[-1]
        if isinstance(node, str):
            if visible and not isinstance(rows, list):
                page.say(node, exact)
            continue
        if node.gone:
            continue
        visible = visible if node.visible is None else node.visible
        tag = node.tag
        if isinstance(rows, list):
            if tag == "tr":
                rows.append([])
            if tag in ("td", "th"):
                pages.append(_Page())
                todo.append(lambda rows=rows: end_cell(rows))
            if tag in _PARTS - {"caption"}:
                todo.extend((x, "", False, visible, _IN_CELL if tag in ("td", "th") else rows) for x in reversed(node.children))
            continue
        if tag == "br":
            page.break_line()
            continue
        if tag in BLOCKS or tag in _PARTS:
            space = tag in SPACED
            page.end_line(space)
            todo.append(lambda page=page, space=space: page.end_line(space))
        if tag == "table" and rows is None:
            own: list[list[str]] = []
            todo.append(lambda rows=own: end_table(rows))
            todo.extend((x, "", False, visible, own) for x in reversed(node.children))
            todo.extend((x, "", False, visible, None) for x in reversed(node.children) if isinstance(x, Node) and x.tag == "caption")
            continue
        if tag == "li":
            page.end_item()
            page.mark = f"{mark or '-'} " if visible else ""
            todo.append(page.end_item)
            todo.append(page.end_line)
        exact = exact or tag == "pre"
        number, steps = 0, []
        for x in node.children:
            is_item = isinstance(x, Node) and x.tag == "li"
            number += is_item
            steps.append((x, f"{number}." if is_item and tag == "ol" else "", exact, visible, rows))
        if tag == "pre" and steps and isinstance(steps[0][0], str):
            # A line break right after the tag is not part of the text.
            steps[0] = (steps[0][0].removeprefix("\n"), *steps[0][1:])
        todo.extend(reversed(steps))
    return pages[0].text()


def page_text(html: str | None) -> str | None:
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def visible_text(html: Column | str) -> Column:
    """The visible text of a column of pages."""
    return F.arrow_udf(lambda pages: pa.array([page_text(x) for x in pages.to_pylist()], pa.string()), "string")(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's visible text."""
    return read_table(spark, base_dir, "pages").select("page_id", visible_text("html").alias("text"))
