"""The visible text of a web page, laid out as a browser would place it.

Pages are read tag by tag into a stack of open elements. Tags that the page leaves out are implied: a new list item
closes the one before, a block closes an open paragraph. Elements that an attribute or a style sheet above them hides
are skipped with their content. Blocks start on their own lines, paragraphs and headings stand apart by a
blank line, list items get a bullet or number, and the cells of a table are aligned in columns, with room for cells that
span several columns or rows. A drop-down list shows its chosen option, closed details show their summary.

The places of the open elements are kept by tag, so no tag has to search the stack.
"""

from __future__ import annotations

import re
import textwrap
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from spendlens.llm.page_styles import StyleSheet
from spendlens.llm.texts import text_function

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that browsers do not show, or whose content only stands in for something else.
HIDDEN = set(
    "head script style template title noscript iframe object audio video canvas datalist "
    "annotation annotation-xml metadata defs desc symbol".split()
)
#: Elements that may stand in the head; anything else ends it.
HEAD_CONTENT = set("head title meta link base style script noscript template".split())
#: Blocks set apart by blank lines, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
PLAIN = set(
    "html body div article section nav header footer main aside address form fieldset figcaption details summary "
    "li dt dd tr td th caption thead tbody tfoot center".split()
)
#: Open elements that a new one closes, and the elements at which the search for them ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
#: Kinds of input that are buttons with their value as text.
BUTTONS = {"submit", "reset", "button"}
#: Longer lines of a cell are wrapped, unless nothing stands to their right.
WIDEST_COLUMN = 40
#: Places of a table that one cell may span; this keeps the text in proportion to the page.
MOST_PLACES = 100
_GAP = None  # asks for a blank line
_NUMBER = re.compile(r"-?[0-9]{1,9}")


class _Cell(NamedTuple):
    lines: list[str]
    across: int = 1
    down: int = 1
    column: int = 0


class _Box:
    """An open element; blocks collect finished lines and the line being written."""

    def __init__(self, tag: str, parent: _Box | None, hidden: bool, given: dict[str, str | None] | None = None):
        self.tag, self.hidden, self.given = tag, hidden, given or {}
        self.block = self if parent is None or tag in SPACED or tag in PLAIN or tag == "option" else parent.block
        self.lines: list[str | None] = []
        self.line: list[str] = []
        self.rows: list[list[_Cell]] = []
        self.options: list[tuple[_Box, str]] = []
        start = self.given.get("start") or ""
        self.items = int(start) - 1 if tag == "ol" and _NUMBER.fullmatch(start) else 0
        self.invisible = parent is not None and parent.invisible  # takes its place, but descendants may be shown
        self.shut = tag == "details" and "open" not in self.given
        self.preformatted = tag == "pre" or (parent is not None and parent.preformatted)

    def end_line(self) -> None:
        text = "".join(self.line)
        self.line.clear()
        if self.preformatted:
            self.lines += text.split("\n") if text else []
        elif text := " ".join(text.split()):
            self.lines.append(text)


def _wrapped(line: str) -> list[str]:
    """A long line in pieces of the widest column. Lines laid out by spaces or as a table stay whole, as do words."""
    if len(line) <= WIDEST_COLUMN or " | " in line or line != " ".join(line.split()):
        return [line]
    return textwrap.wrap(line, WIDEST_COLUMN, break_long_words=False, break_on_hyphens=False)


def _cell(box: _Box) -> _Cell:
    """The content of a closed cell and the places it spans; a row span of 0 reaches to the end of the table."""
    across, down = (int(text) if _NUMBER.fullmatch(text := box.given.get(name) or "") else 1 for name in ("colspan", "rowspan"))
    across = min(max(across, 1), MOST_PLACES)
    most = MOST_PLACES // across
    return _Cell([line for line in box.lines if line], across, min(down, most) if down > 0 else most if down == 0 else 1)


def _placed(rows: list[list[_Cell]]) -> list[list[_Cell]]:
    """Rows with the column of every cell, and empty cells where one from above reaches down."""
    taken: list[set[int]] = [set() for _ in rows]
    result = []
    for number, row in enumerate(rows):
        column, placed = 0, []
        for cell in row:
            while column in taken[number]:
                placed.append(_Cell([], column=column))
                column += 1
            placed.append(cell._replace(column=column))
            for below in taken[number + 1 : number + cell.down]:
                below.update(range(column, column + cell.across))
            column += cell.across
        result.append(placed)
    return result


def _table_lines(rows: list[list[_Cell]]) -> list[str]:
    rows = _placed(rows)
    columns = max((row[-1].column + row[-1].across for row in rows if row), default=0)
    widths = [0] * columns
    spanning = []
    for row in rows:
        for i, cell in enumerate(row):
            if cell.column + cell.across < columns:
                cell = row[i] = cell._replace(lines=[part for line in cell.lines for part in _wrapped(line)])
            longest = min(WIDEST_COLUMN, max(map(len, cell.lines), default=0))
            if cell.across == 1:
                widths[cell.column] = max(widths[cell.column], longest)
            else:
                spanning.append((cell, longest))
    room = lambda cell: sum(widths[cell.column : cell.column + cell.across]) + 3 * (cell.across - 1)
    for cell, longest in spanning:
        widths[cell.column + cell.across - 1] += max(0, longest - room(cell))
    lines = []
    for row in rows:
        done, rooms = [0] * len(row), [room(cell) for cell in row]
        while any(at < len(cell.lines) for at, cell in zip(done, row)):
            padded = []
            for i, cell in enumerate(row):
                padded.append((cell.lines[done[i]] if done[i] < len(cell.lines) else "").ljust(rooms[i]))
                done[i] += 1
                if len(padded[-1]) > rooms[i]:
                    break  # the cells to the right go on below a line that reaches into them
            lines.append(" | ".join(padded).rstrip())
    return lines


def _choice(select: _Box) -> list[str]:
    """The options that a closed drop-down list or an open list shows."""
    size = select.given.get("size") or ""
    if "multiple" in select.given or (size.isdecimal() and int(size) > 1):
        return [text for _, text in select.options]
    chosen = [text for option, text in select.options if "selected" in option.given][-1:]
    return chosen or [text for option, text in select.options if "disabled" not in option.given][:1]


class PageReader(HTMLParser):
    """Builds the boxes of one page and renders each as it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Box("html", None, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.styles = StyleSheet()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT and tag != "html":
            self._end_head()
        if tag in ("html", "body"):
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in SPACED or tag in PLAIN:
            self._close({"p"}, {"table", "td", "th", "li", "div", "blockquote"})
        top = self.open[-1]
        if tag == "br":
            if not top.hidden:
                if top.preformatted:
                    top.block.line.append("\n")
                elif "".join(top.block.line).strip():
                    top.block.end_line()
                else:
                    top.block.lines.append("")
            return
        if tag in VOID:
            if tag == "hr" and not top.hidden:
                top.block.end_line()
                top.block.lines.append(_GAP)
            elif tag == "img" and not top.hidden:
                top.block.line.append(" ")
            elif tag == "input" and not top.hidden and not top.invisible:
                given = dict(attrs)
                if (given.get("type") or "").lower() in BUTTONS:
                    top.block.line.append(f" {given.get('value') or ''} ")
            return
        given = dict(attrs)
        style = self.styles.shown_as(tag, given)
        unseen = tag in HIDDEN or "hidden" in given or style.get("display") == "none" or (tag == "dialog" and "open" not in given)
        unseen |= top.shut and tag != "summary"
        # A chosen option is shown even if it is hidden in the open list.
        box = _Box(tag, top, top.hidden or (unseen and tag != "option"), given)
        if style.get("visibility", "inherit") not in ("inherit", "unset"):
            box.invisible = style["visibility"] in ("hidden", "collapse")
        if box.block is box and not box.hidden and tag != "option":
            top.block.end_line()
        self.places[tag].append(len(self.open))
        self.open.append(box)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, {"table"} if tag != "table" else set())

    def _end_head(self) -> None:
        self._close({"head"}, {"title", "noscript", "template", "script", "style"})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        top = self.open[-1]
        if top.tag == "style":
            top.line.append(data)
        if not (top.hidden or top.invisible or top.shut or top.tag in ("select", "optgroup")):
            top.block.line.append(data)

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, if none of ``until`` stands between."""
        depth = self._innermost(*tags)
        if depth and depth >= self._innermost(*until):
            while len(self.open) > depth:
                self._finish(self._pop())

    def _innermost(self, *tags: str) -> int:
        """Place of the innermost open element of ``tags``, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _pop(self) -> _Box:
        box = self.open.pop()
        self.places[box.tag].pop()
        return box

    def _finish(self, box: _Box) -> None:
        if box.tag == "style":
            self.styles.read("".join(box.line))
        if box.tag == "select" and not box.hidden:
            shown = _choice(box)
            if len(shown) > 1:
                box.block.end_line()
                box.block.lines += shown
            else:
                box.block.line += shown
        if box.block is not box or box.hidden:
            return
        box.end_line()
        select = self._innermost("select")
        if box.tag == "option" and select:
            self.open[select].options.append((box, box.given.get("label") or " ".join(line for line in box.lines if line)))
            return
        parent = self.open[-1].block
        if box.tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            if self._innermost("table"):
                table = self.open[self._innermost("table")]
                if box.tag in ("td", "th"):
                    row = self.open[self._innermost("tr", "table")]
                    row.rows = row.rows or [[]]
                    row.rows[0 if row.tag == "tr" else -1].append(_cell(box))
                    return
                table.rows += box.rows if box.tag == "tr" else []
                table.lines += box.lines  # text outside cells
                return
        lines = box.lines
        if box.tag == "table":
            lines += _table_lines(box.rows)
        elif box.tag == "li":
            given = box.given.get("value") or ""
            parent.items = int(given) if _NUMBER.fullmatch(given) else parent.items + 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            body = [line for line in lines if line is not _GAP] or [""]
            lines = [mark + body[0], *(line and " " * len(mark) + line for line in body[1:])]
        elif box.tag == "dd":
            lines = [line and "  " + line for line in lines]
        # One gap is enough on either side, and the shorter list is moved, as elements may lie thousands deep.
        before = [_GAP] if box.tag in SPACED and not (lines and lines[0] is _GAP) else []
        after = [_GAP] if box.tag in SPACED and lines and lines[-1] is not _GAP else []
        if len(parent.lines) < len(lines):
            lines[:0] = parent.lines + before
            parent.lines = lines
            parent.lines += after
        else:
            parent.lines += [*before, *lines, *after]

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._finish(self._pop())
        page = self.open[0]
        page.end_line()
        result: list[str] = []
        for line in page.lines:
            if line is not _GAP:
                result.append(line)
            elif result and result[-1]:
                result.append("")
        return "\n".join(result).strip("\n")


def _render(page: bytes) -> str:
    reader = PageReader()
    reader.feed(page.decode("utf-8", "replace"))
    return reader.text()


def page_text(html: Column | str) -> Column:
    """All visible text of a page. Null and empty pages give an empty text; broken markup is read as far as it goes."""

    def build():
        return lambda pages: pa.array([_render(page) for page in pages], pa.string())

    return text_function(build, "string")(html)
