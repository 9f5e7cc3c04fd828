"""Visible text of web pages, laid out as a reader sees it.

The tags of a page are read into a tree of blocks, with the end tags that HTML
lets authors leave out.  The text of hidden elements is left out; everything
else is rendered: blocks on lines of their own, paragraphs apart from each
other, list items with their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title iframe object datalist defs desc metadata audio video canvas".split())
RAW = frozenset("script style textarea title noscript iframe".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | frozenset(
    "html body address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup li legend main menu nav"
    " option section summary caption thead tbody tfoot tr".split()
)
CELLS = frozenset(("td", "th"))
OF_TABLE = CELLS | frozenset("table caption thead tbody tfoot tr".split())

# Deeper elements become siblings, as in browsers.
MAX_DEPTH = 512
# Cells are padded to the width of their column up to this width.
MAX_WIDTH = 60

# Open elements that a start tag ends, and the elements that such an end can't reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
    "option": ({"option"}, {"select"}),
}

# A name, and a value after "="; only there does a quote begin one that may hold spaces and ">".
_PAIR = r"""{0}[^\s/>][^\s/>=]*+)(?:\s*+=\s*+{0}"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = re.compile(_PAIR.format("("))
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_PAIR.format('(?:')})*+)(?:>|\Z)|<[!?][^>]*>", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_MAY_HIDE = re.compile("hidden|style", re.I)
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
_NUMBER = re.compile(r"""(?:^|\s)(?:start|value|colspan)\s*=\s*["']?(\d{1,6})""", re.I)


class Node:
    """An element with its text and child elements in order."""

    __slots__ = ("tag", "attributes", "children", "apart")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children, self.apart = tag, attributes, [], tag in APART


def _is_unseen(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value)
    style = values.get("style", "")
    return "hidden" in values or bool(_UNSEEN.search(html.unescape(style[1:-1] if style[:1] in ("'", '"') else style)))


def build_tree(page: str) -> Node:
    """The elements of a page; unseen ones are empty, and missing end tags are added where HTML implies them.

    What looks like a tag after the last ``>`` of the page is text.
    """
    root = Node("html")
    stack = [root]
    at, last = 0, page.rfind(">") + 1
    while at < last and (tag := _TAG.search(page, at, last)):
        if tag.start() > at:
            stack[-1].children.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            if page.startswith("<!--", tag.start()) and not tag[0].endswith("-->"):
                at = len(page)
            continue
        name = tag[2].lower()
        if tag[1]:
            _close(stack, {name}, {"table"} - {name} if name in OF_TABLE else CELLS | {"table"})
            continue
        if stack[-1].tag == "head" and name not in IN_HEAD:
            stack.pop()
        if name in ENDS:
            _close(stack, *ENDS[name])
        if name in BLOCKS:
            _close(stack, {"p"}, CELLS | BLOCKS - {"p"})
        node = Node(name, tag[3])
        if name not in HIDDEN and not _is_unseen(tag[3]):
            stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            node.children.append(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/") and len(stack) < MAX_DEPTH:
            stack.append(node)
    stack[-1].children.append(page[at:].partition("<!--")[0])
    return root


def _close(stack: list[Node], tags: set[str], limits: set[str]) -> None:
    """End the innermost open element of ``tags``, and all within it, unless one of ``limits`` is in between."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in limits:
            return


class _Flow:
    """Lines of a block under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False  # a blank line is due before the next one

    def end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        self.add([line] if line else [], False)

    def add(self, lines: list[str], apart: bool) -> None:
        if not lines:
            return
        if self.lines and (apart or self.gap):
            self.lines.append("")
        self.lines += lines
        self.gap = apart


def render(node: Node) -> list[str]:
    """Lines of an element: blocks apart, list items with marks, tables in columns."""
    if node.tag == "table":
        return _table(node)
    flow = _Flow()
    if node.tag == "pre":
        return _preformatted(node)
    number = int(found[1]) if node.tag == "ol" and (found := _NUMBER.search(node.attributes)) else 1
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            flow.inline.append(html.unescape(child))
        elif child.tag == "br":
            flow.end_line()
        elif child.tag in BLOCKS or child.tag in CELLS:
            flow.end_line()
            lines = render(child)
            if child.tag == "li" and lines:
                mark = f"{number}. " if node.tag == "ol" else "- "
                lines = [(mark if i == 0 else " " * len(mark) if line else "") + line for i, line in enumerate(lines)]
                number += 1
            flow.add(lines, child.apart and node.tag not in ("li", "ul", "ol"))
        else:
            stack.append(iter(child.children))
    flow.end_line()
    node.apart |= flow.gap  # a gap within the last line's element is one after it too
    return flow.lines


def _preformatted(node: Node) -> list[str]:
    """Lines with their white space as written."""
    parts, stack = [], [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            parts.append(html.unescape(child))
        elif child.tag == "br":
            parts.append("\n")
        else:
            stack.append(iter(child.children))
    return [line.rstrip() for line in "".join(parts).strip("\n").split("\n")] if "".join(parts).strip() else []


def _table(node: Node) -> list[str]:
    """Rows of a table, with cells that start at the same place in each row."""
    out, rows = [], []
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            out += [text] if (text := _SPACE.sub(" ", html.unescape(child)).strip()) else []
        elif child.tag == "tr":
            rows.append(_cells(child))
        elif child.tag in ("thead", "tbody", "tfoot"):
            stack.append(iter(child.children))
        elif child.tag in CELLS:
            rows.append([render(child)])
        else:
            out += render(child)
    widths: list[int] = []
    for row in rows:
        for column, lines in enumerate(row):
            widths += [0] * (column + 1 - len(widths))
            widths[column] = max(widths[column], *map(len, lines), 0) if lines else widths[column]
    for row in rows:
        for line in range(max(map(len, row), default=0)):
            parts = [(cell[line] if line < len(cell) else "").ljust(min(width, MAX_WIDTH)) for cell, width in zip(row, widths)]
            out.append("  ".join(parts).rstrip())
    return out


def _cells(row: Node) -> list[list[str]]:
    """Lines of each cell of a row; a cell over several columns is followed by empty ones."""
    cells: list[list[str]] = []
    for child in row.children:
        if isinstance(child, str):
            cells += [[text]] if (text := _SPACE.sub(" ", html.unescape(child)).strip()) else []
            continue
        cells.append(render(child))
        span = _NUMBER.search(child.attributes) if "colspan" in child.attributes.lower() else None
        cells += [[] for _ in range(min(int(span[1]) if span else 1, 100) - 1)]
    return cells


def page_text(page: str | None) -> str:
    """Visible text of a page; empty for a null or empty page."""
    return "\n".join(render(build_tree(page))) if page else ""


def visible_text(page: Column) -> Column:
    """Column form of :func:`page_text`."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([page_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(run, StringType())(page)


def extract(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """Add the visible text of each whole page; a column called ``name`` is replaced, all rows stay."""
    return pages.withColumn(name, visible_text(F.col(page)))
