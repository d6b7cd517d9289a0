"""The visible text of web pages, laid out as a browser would show it.

Tags build a tree of blocks: a new paragraph, list item or table cell closes the
one that is open, as HTML implies.  Hidden parts (scripts, styles, comments,
elements with the ``hidden`` attribute or styled away) are left out.  Blocks
begin on lines of their own, paragraphs and headings with a blank line between
them, list items with a bullet or number and indented by depth, and table cells
lie in aligned columns.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.llm.words import plain

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object svg canvas audio video datalist title annotation annotation-xml".split())
#: Elements whose content runs to their end tag whatever it holds.
RAW = frozenset("script style title textarea".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset("html body div section article aside header footer nav main form fieldset address li dt dd figcaption hr details summary tr caption".split())
#: What a head can hold; anything else ends it and begins the body.
IN_HEAD = frozenset("title meta link style script base noscript template basefont bgsound noframes".split())
#: These begin on a line of their own, but leave an open paragraph open.
OPTIONS = frozenset("option optgroup".split())
#: A start tag closes these open elements, looking no further up than the second set.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
}
#: Levels of lists and tables within each other that are indented and aligned.
DEEP = 20
#: Columns are aligned up to this width; longer cells run on.
CELL = 40
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=>][^\s/=>]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_COMMENT = re.compile(r"/\*.*?\*/", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attributes", "children", "holds_cells")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.holds_cells = False  # rows or cells of the table it lies in

    def named(self) -> dict[str, str]:
        """Attributes by name; the first of a name counts."""
        found: dict[str, str] = {}
        for m in _ATTRIBUTE.finditer(self.attributes):
            found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
        return found

    def hidden(self) -> bool:
        """Whether the element is of a hidden kind, marked as hidden or styled away."""
        if self.tag in HIDDEN:
            return True
        if not _MAY_HIDE.search(self.attributes):
            return False
        named = self.named()
        style = {}
        for rule in _COMMENT.sub("", named.get("style", "")).lower().split(";"):
            name, _, value = rule.partition(":")
            style[name.strip()] = value.partition("!")[0].strip()
        shown = style.get("display", "none" if "hidden" in named else "")
        return shown == "none" or style.get("visibility") in ("hidden", "collapse")


class TagEnds:
    """Where tags end: at the first ``>`` outside of quotes.

    Places of quotes and brackets are listed once, and what follows a quoted value is
    worked out once, so a page full of tags that never end takes no longer than others.
    """

    def __init__(self, page: str):
        self.marks = {c: [m.start() for m in re.finditer(c, page)] for c in "\"'>"}
        self.known: dict[int, int] = {}

    def _next(self, mark: str, at: int) -> int | None:
        places = self.marks[mark]
        i = bisect_left(places, at)
        return places[i] if i < len(places) else None

    def find(self, at: int) -> int:
        """The end of the tag whose name ends at ``at``, or -1."""
        passed, end = [], None
        while end is None:
            if at in self.known:
                end = self.known[at]
                break
            passed.append(at)
            place, mark = min(((p, c) for c in self.marks if (p := self._next(c, at)) is not None), default=(-1, ">"))
            if mark == ">":
                end = place
            elif (close := self._next(mark, place + 1)) is None:
                end = -1
            else:
                at = close + 1
        self.known |= dict.fromkeys(passed, end)
        return end


def parse(page: str) -> Node:
    """The page's tree.  Unknown and stray end tags are passed over, and a tag that
    never ends is text."""
    root = Node("html")
    open_nodes, at = [root], 0
    count = Counter({"html": 1})  # of open elements, so that a search is made only for what is there

    def close(depth: int) -> None:
        count.subtract(n.tag for n in open_nodes[depth:])
        del open_nodes[depth:]

    def add_text(text: str) -> None:
        if open_nodes[-1].tag == "head" and text.strip(" \t\n\r\f"):
            close(len(open_nodes) - 1)
        open_nodes[-1].children.append(html.unescape(text))

    ends, seek = TagEnds(page), 0
    while (m := _TAG.search(page, max(at, seek))) is not None:
        end = ends.find(m.end()) if m[2] else m.end() - 1
        if end < 0:
            seek = m.end()
            continue
        if m.start() > at:
            add_text(page[at : m.start()])
        at = end + 1
        if not m[2]:
            continue
        tag, attributes = m[2].lower(), page[m.end() : end]
        if m[1]:
            if tag != "html" and count[tag]:
                close(next(i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag))
            continue
        if open_nodes[-1].tag == "head" and tag not in IN_HEAD:
            close(len(open_nodes) - 1)
        closes, within = IMPLIED_END.get(tag, ({"p"}, {"table", "td", "th"}) if tag in BLOCKS else ((), ()))
        for i in range(len(open_nodes) - 1, 0, -1) if any(count[t] > 0 for t in closes) else ():
            if open_nodes[i].tag in closes:
                close(i)
                break
            if open_nodes[i].tag in within:
                break
        if tag in ("td", "th") and open_nodes[-1].tag in ("table", "thead", "tbody", "tfoot"):
            open_nodes[-1].children.append(row := Node("tr"))
            open_nodes.append(row)
            count["tr"] += 1
        node = Node(tag, attributes)
        open_nodes[-1].children.append(node)
        if tag in ("tr", "td", "th"):
            for around in reversed(open_nodes):
                if around.tag == "table" or around.holds_cells:
                    break
                around.holds_cells = True
        if tag in RAW:
            end = re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.I).search(page, at)
            if tag == "textarea":
                node.children.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            open_nodes.append(node)
            count[tag] += 1
    if at < len(page):
        add_text(page[at:])
    return root


def width(text: str) -> int:
    """Columns a text takes: wide East Asian characters take two."""
    return len(text) if text.isascii() else sum(2 if unicodedata.east_asian_width(c) in "WF" else not unicodedata.combining(c) for c in text)


class Page:
    """Lines of text, written block by block."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []

    def end_line(self, blank: bool = False) -> None:
        text = "".join(self.line)
        text = text.strip("\n") if "\n" in text else _SPACE.sub(" ", text).strip()
        self.line = []
        if text:
            self.lines.append(text)
        if blank and self.lines and self.lines[-1]:
            self.lines.append("")

    def all(self) -> list[str]:
        """All lines, without blank ones at either end."""
        self.end_line()
        lines = "\n".join(self.lines).strip("\n")
        return lines.split("\n") if lines else []


def _table(table: Node, depth: int) -> list[str]:
    """What lies outside the cells, which browsers move before the table, then
    captions and the rows.

    Cells stand side by side in aligned columns.  A row in which one holds several lines,
    paragraphs or a list, gives each cell lines of its own.
    """
    rows: list[list[list[str]]] = []
    stray, captions = [], []
    parts: list = [(c, None) for c in reversed(table.children)]
    loose = None  # the row of cells that lie in none
    while parts:
        part, row = parts.pop()
        if isinstance(part, str):
            stray.append(part)
        elif part.hidden():
            continue
        elif part.tag in ("td", "th"):
            if row is None:
                if loose is None:
                    rows.append(loose := [])
                row = loose
            row.append(render(part.children, depth + 1))
        elif part.tag == "tr":
            rows.append(row := [])
            loose = None
            parts.extend((c, row) for c in reversed(part.children))
        elif part.holds_cells or part.tag in ("thead", "tbody", "tfoot"):
            parts.extend((c, row) for c in reversed(part.children))
        else:
            (captions if part.tag == "caption" else stray).append(part)
    plain_rows = [[" ".join(cell) for cell in r] for r in rows if all(len(cell) < 2 for cell in r)]
    widths: list[int] = []
    for r in plain_rows:
        widths += [0] * (len(r) - len(widths))
        for i, cell in enumerate(r):
            widths[i] = max(widths[i], width(cell)) if len(cell) <= CELL else widths[i]
    lines = [line for part in (stray, captions) if any(isinstance(c, Node) or c.strip() for c in part) for line in render(part, depth + 1) if line]
    side_by_side = iter(plain_rows)
    for r in rows:
        if any(len(cell) > 1 for cell in r):
            lines += [line for cell in r for line in cell]
        elif any(cells := next(side_by_side)):
            last = max(i for i, c in enumerate(cells) if c)  # nothing is padded after it
            lines.append("  ".join(c + " " * (w - width(c)) for c, w in zip(cells[: last + 1], widths)).rstrip())
    return lines


def render(children: list, depth: int = 0) -> list[str]:
    """The lines that some nodes show.

    The walk keeps its own stack, so pages may be nested to any depth.  Only lists and
    tables are worked out apart, and from ``DEEP`` levels on they are read like other
    blocks: an item or row begins a line, without further indentation or alignment.
    """
    page = Page()
    steps: list = [(c, False) for c in reversed(children)]
    while steps:
        node, preserved = steps.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            page.line.append(node if preserved else _SPACE.sub(" ", node))
        elif node.tag == "br":
            page.end_line()
        elif node.hidden():
            continue
        elif node.tag in ("ul", "ol", "table") and depth < DEEP:
            page.end_line(blank=True)
            page.lines += _list(node, depth) if node.tag != "table" else _table(node, depth)
            page.end_line(blank=True)
        else:
            if node.tag in BLOCKS or node.tag in OPTIONS or node.tag == "select":
                blank = node.tag in SPACED and depth < DEEP
                page.end_line(blank)
                steps.append((lambda blank=blank: page.end_line(blank), False))
            elif node.tag in ("td", "th"):
                steps.append(("  ", False))
            inner = _marked(node) if node.tag in ("ul", "ol") else node.children
            steps.extend((c, preserved or node.tag in ("pre", "textarea")) for c in reversed(inner))
    return page.all()


def _first_number(node: Node) -> int:
    start = re.match(r"\s*(\d{1,9})", node.named().get("start", ""), re.A)
    return int(start[1]) if start else 1


def _marked(node: Node) -> list:
    """A list's children, with each item's bullet or number as its first text."""
    number, out = _first_number(node), []
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li":
            item = Node("li", child.attributes)
            item.children = ["- " if node.tag == "ul" else f"{number}. ", *child.children]
            number += 1
            child = item
        out.append(child)
    return out


def _list(node: Node, depth: int) -> list[str]:
    number, lines = _first_number(node), []
    for child in node.children:
        item = isinstance(child, Node) and child.tag == "li"
        own = render(child.children, depth + 1) if item and not child.hidden() else [] if item else render([child], depth + 1)
        own = [line for line in own if line]
        if not own:
            continue
        mark = ("- " if node.tag == "ul" else f"{number}. ") if item else "  "
        number += item
        lines += [mark + own[0], *(" " * len(mark) + line for line in own[1:])]
    return lines


def visible_text(page: str) -> str:
    return "\n".join(render([parse(page)])) if page else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of ``html``, to every page.

    A NULL or empty page has an empty text, and so has one that shows nothing.
    Broken markup is read as browsers do: open elements end with the page, and
    a ``<`` that begins no tag is text.  An existing ``text`` column is replaced.
    """

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(p) for p in plain(batch).to_pylist()], pa.string())

    return pages.withColumn("text", F.arrow_udf(texts, "string")("html"))
