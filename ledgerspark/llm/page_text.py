"""Visible text of web pages, laid out as a browser would: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import slices, tidy

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist", "title"}
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "hr", "html", "legend", "li", "main", "nav", "section", "summary", "tr"}
# A start tag ends the open elements on the left, unless one on the right stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
# All that a head may hold; anything else ends it.
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
SCOPES = {"table", "td", "th", "caption", "html", "button", "object"}
# Start tags that can't stand in a drawing and end it, unless they are in one of its parts that hold HTML.
NOT_IN_SVG = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
HTML_IN_SVG = {"foreignobject", "desc", "title"}
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
WIDE_CELL = 60  # Longer cells don't widen their column.
PADDING = 20  # A table that alignment would make longer than this many times its text isn't aligned.
DEEPEST_LIST = 16  # Lists nested deeper are indented like this one.
DEEPEST_TABLE = 16  # Rows of tables nested deeper are plain lines.


def number(attributes: dict[str, str | None], name: str) -> int:
    text = attributes.get(name) or ""
    return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text) else 1


class Node:
    __slots__ = ("tag", "hidden", "start", "columns", "rows", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag = tag
        self.hidden = tag in HIDDEN or "hidden" in attributes or bool(INVISIBLE.search(attributes.get("style") or "")) or (tag == "input")
        self.start = number(attributes, "start")
        # The most that browsers allow.
        self.columns, self.rows = min(max(number(attributes, "colspan"), 1), 1000), min(max(number(attributes, "rowspan"), 1), 65534)
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree and supplies the end tags that authors may leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def end(self, tags: set[str], stop: set[str]) -> None:
        """End the innermost open element among ``tags``, and all inside it, if no ``stop`` element is further in."""
        place = self.innermost(tags)
        if place and place >= self.innermost(stop):
            while len(self.open) > place:
                self.places[self.open.pop().tag].pop()

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.end({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in NOT_IN_SVG:
            self.end({"svg"}, HTML_IN_SVG)
        if tag in BLOCKS:
            self.end({"p"}, SCOPES)
        if tag in IMPLIED_ENDS:
            self.end(*IMPLIED_ENDS[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.places["svg"]:  # Only there does a slash end an element.
            self.end({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, {"table"} if tag not in {"table", "body", "html"} else set())

    def handle_data(self, data: str) -> None:
        if SPACE.sub("", data):
            self.end_head()
        self.open[-1].children.append(data)


class Flow:
    """Lines of text as they grow; spaces and empty lines between them count once."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.depth, self.marker, self.has_blocks = False, 0, "", False

    def add(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def add_lines(self, text: str) -> None:
        """Add preformatted text."""
        first, *more = text.expandtabs().split("\n")
        self.line.append(first)
        for line in more:
            self.keep("".join(self.line).rstrip())
            self.line = [line]

    def new_line(self, empty: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line:
            self.keep(line)
        self.line, self.gap = [], self.gap or empty

    def keep(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        indent = " " * 4 * min(self.depth, DEEPEST_LIST)
        self.lines.append((indent[: -len(self.marker)] + self.marker if self.marker else indent) + line)
        self.gap, self.marker = False, ""

    def text(self) -> str:
        self.new_line()
        return "\n".join(self.lines)


class Table:
    """Cells by row, each with its first column, the column behind it, and its lines."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, list[str]]]] = [[]]
        self.taken: dict[int, tuple[int, int]] = {}  # by first column: the last row and the end of a cell that spans rows

    def add(self, cell: Node, content: Flow) -> None:
        lines = content.text().split("\n")
        joined = SPACE.sub(" ", " ".join(lines)).strip()
        if len(lines) == 1 or not content.has_blocks and len(joined) <= WIDE_CELL:
            lines = [joined]
        row, column = len(self.rows) - 1, self.rows[-1][-1][1] if self.rows[-1] else 0
        while column in self.taken and self.taken[column][0] >= row:
            column = self.taken[column][1]
        self.rows[-1].append((column, column + cell.columns, lines))
        if cell.rows > 1:
            self.taken[column] = row + cell.rows - 1, column + cell.columns

    def columns(self, rows: list[list[tuple[int, int, list[str]]]]) -> dict[int, int]:
        """Where the text of each column starts, so that none reaches into the next."""
        ending: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        for row in rows:
            for start, end, (text,) in row:
                ending.setdefault(start, [])
                ending[end].append((start, min(len(text), WIDE_CELL) + 2 if text else 0))
        at, place = {}, 0
        for column in sorted(ending):
            place = max([place, *(at[start] + width for start, width in ending[column])])
            at[column] = place
        padded = sum(at[row[-1][0]] for row in rows)
        return at if padded <= PADDING * sum(len(text) + 2 for row in rows for _, _, (text,) in row) else {}

    def write(self, flow: Flow) -> None:
        """Rows of single lines are aligned; in others, which lay out a page, each cell's lines follow the last one's."""
        filled = [row for row in self.rows if any(any(lines) for _, _, lines in row)]
        plain = [all(len(lines) == 1 for _, _, lines in row) for row in filled]
        at = self.columns([row for row, one in zip(filled, plain, strict=True) if one])
        for row, one in zip(filled, plain, strict=True):
            if one:
                line, length = [], 0
                for start, _, (text,) in row:
                    if text:
                        pad = max(at.get(start, 0) - length, 2 if length else 0)
                        line += " " * pad, text
                        length += pad + len(text)
                flow.keep("".join(line))
                continue
            for _, _, lines in row:
                flow.gap = True
                for line in lines:
                    if line:
                        flow.keep(line)
                    else:
                        flow.gap = True
            flow.gap = True


def render(root: Node) -> str:
    """The visible text below ``root``."""
    flows, lists, tables, preformatted = [Flow()], [], [], 0
    path: list[tuple[Node, Iterator[Node | str]]] = [(root, iter(root.children))]
    while path:
        node, rest = path[-1]
        child = next(rest, None)
        flow, table = flows[-1], tables[-1] if tables else None
        if child is None:
            path.pop()
            if node.tag in {"td", "th"} and table:
                table.add(node, flows.pop())
            elif node.tag == "table":
                tables.pop()
                if table:
                    flow.new_line()
                    table.write(flow)
            elif node.tag in {"ul", "ol"}:
                lists.pop()
            elif node.tag == "li":
                flow.new_line()
                flow.depth, flow.marker = flow.depth - 1, ""
            elif node.tag == "pre":
                preformatted -= 1
            if node.tag in BLOCKS:
                flows[-1].new_line(node.tag in SPACED and not (node.tag in {"ul", "ol"} and lists))
        elif isinstance(child, str):
            if preformatted:
                flow.add_lines(child)
            else:
                flow.add(child)
        elif child.tag == "br":
            flow.new_line()
        elif not child.hidden:
            if child.tag in BLOCKS:
                flow.has_blocks = True
                flow.new_line(child.tag in SPACED and not (child.tag in {"ul", "ol"} and lists))
            if child.tag in {"ul", "ol"}:
                lists.append([child.tag, child.start])
            elif child.tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                flow.depth += 1
                flow.marker = "  - " if kind[0] == "ul" else f"{kind[1]}. ".rjust(4)[-4 * min(flow.depth, DEEPEST_LIST) :]
                kind[1] += 1
            elif child.tag == "table":
                tables.append(Table() if len(tables) < DEEPEST_TABLE else None)
            elif child.tag == "pre":
                preformatted += 1
            elif child.tag == "tr" and table:
                table.rows.append([])
            elif child.tag in {"td", "th"}:
                if table:
                    flows.append(Flow())
                else:
                    flow.add(" ")
            path.append((child, iter(child.children)))
    return flows[0].text()


def visible_text(html: str | None) -> str | None:
    """What a reader of the page sees; null for null."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of the column ``html`` as the column ``text``, in place of one of that name."""
    pages = pages.drop(text) if text != html else pages
    schema = pages.withColumn(text, F.lit("")).schema
    schema[text].nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            yield pa.RecordBatch.from_pydict(columns | {text: pa.array(map(visible_text, columns[html].to_pylist()), pa.string())})

    return pages.mapInArrow(tidy(run), schema)


def page_texts(spark, root: str) -> DataFrame:
    """Visible text of each web page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).select("page_id", "url", "text")
