"""Extract all visible text from web pages as formatted plain text, without a shuffle."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.batches import derive_columns, columns_except
from tableferry.llm.frames import text_or_empty
from tableferry.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)

# Wider cells are written in full, but the rest of the column is not padded to match them.
MAX_COLUMN_WIDTH = 80

_COLUMN_GAP = 2
_MARGIN_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    "xmp",
}
_BLOCK_LAYOUT_TAGS = BLOCK_TAGS | {"caption", "option"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f](?:[ \t\n\f]+|(?<! ))")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the ``text`` a browser would display; see ``render``.

    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    gives an empty result. Null or empty ``html`` gives empty text. Pages are rendered in full at any
    length or depth. Other columns pass through, but an existing ``text`` column is overwritten.
    """

    def render_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[render(html) for html in html_batch.to_pylist()]]

    passthrough_cols = columns_except(pages_df, "html")
    return derive_columns(
        pages_df,
        text_or_empty("html"),
        render_batch,
        "text string",
        keep=passthrough_cols,
    )


def render(html: str) -> str:
    """Render the visible content of one page as plain text.

    Blocks start a new line, and blank lines surround paragraphs, headings, lists and tables. List
    items get ``*`` or their number and a hanging indent, table cells are padded into columns, and
    preformatted text keeps its whitespace. Content hidden by its tag, an attribute, an inline style
    or a simple CSS rule (see ``html_styles``) is omitted. Scripts are not run.
    """
    return "\n".join(_render_lines(build_tree(html), in_list=False)).strip("\n")


class _TextFlow:
    """Output buffer holding completed lines, the current line's inline text and a pending margin."""

    def __init__(self, in_list: bool):
        self.in_list = in_list
        self.next_number: int | None = None
        self.step = 1
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._inline.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._inline or self._inline[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._inline.append(text)

    def break_line(self) -> None:
        line, self._inline = "".join(self._inline), []
        self.extend([line.replace("\xa0", " ").rstrip(" ")])

    def end_block(self, has_margin: bool = False) -> None:
        if self._inline:
            self.break_line()
        self._margin |= has_margin

    def extend(self, lines: list[str], marker: str = "") -> None:
        """Append lines, prefixing the first with ``marker`` and indenting the rest to match."""
        if not lines:
            return
        if self._margin and self.lines and self.lines[-1]:
            self.lines.append("")
        self._margin = False
        self.lines.append((marker + lines[0]).rstrip(" "))
        self.lines.extend(line and " " * len(marker) + line for line in lines[1:])


def _render_lines(element: Element, in_list: bool) -> list[str]:
    flow = _TextFlow(in_list)
    _render_children(element, flow)
    flow.end_block()
    return flow.lines


def _render_children(element: Element, flow: _TextFlow) -> None:
    for child in element.children:
        if isinstance(child, str):
            flow.write(child, element.preformatted)
        elif child.tag == "br":
            flow.break_line()
        elif _is_block(child):
            _render_block(child, flow)
        else:
            _render_children(child, flow)


def _is_block(element: Element) -> bool:
    if (display := element.style.get("display")) and element.tag != "table":
        return not display.startswith(("inline", "contents"))
    return element.tag in _BLOCK_LAYOUT_TAGS


def _render_block(block: Element, flow: _TextFlow) -> None:
    has_margin = block.tag in _MARGIN_TAGS or (
        block.tag in LIST_TAGS and not flow.in_list
    )
    flow.end_block(has_margin)
    if block.tag in LIST_TAGS:
        _render_list(block, flow)
    elif block.tag == "li":
        flow.extend(_render_lines(block, in_list=True), _next_list_marker(block, flow))
    elif block.tag == "table":
        _render_table(block, flow)
    elif block.tag in _INDENTS:
        flow.extend(_render_lines(block, flow.in_list), _INDENTS[block.tag])
    else:
        _render_children(block, flow)
    flow.end_block(has_margin)


def _render_list(list_element: Element, flow: _TextFlow) -> None:
    outer_numbering = flow.next_number, flow.step
    flow.step = -1 if "reversed" in list_element.attributes else 1
    default_start = 1 if flow.step == 1 else len(_find_children(list_element, {"li"}))
    flow.next_number = (
        _get_int_attribute(list_element, "start", default_start)
        if list_element.tag == "ol"
        else None
    )
    _render_children(list_element, flow)
    flow.next_number, flow.step = outer_numbering


def _next_list_marker(item: Element, flow: _TextFlow) -> str:
    if flow.next_number is None:
        return "* "
    number = _get_int_attribute(item, "value", flow.next_number)
    flow.next_number = number + flow.step
    return f"{number}. "


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str


def _render_table(table: Element, flow: _TextFlow) -> None:
    """Render the caption and any other content outside the cells, followed by the rows."""
    _render_children(Element("", children=list(_iter_non_cell_content(table))), flow)
    flow.end_block()
    rows = list(_iter_grid_rows(table))
    cells_by_end_column: dict[int, list[_Cell]] = defaultdict(list)
    for row in rows:
        for cell in row:
            cells_by_end_column[cell.end_column].append(cell)
    column_offsets, offset = {0: 0}, 0
    for column, cells in sorted(cells_by_end_column.items()):
        for cell in cells:
            width = min(
                max(map(_display_width, cell.lines), default=0), MAX_COLUMN_WIDTH
            )
            offset = max(
                offset,
                column_offsets[cell.first_column]
                + width
                + (_COLUMN_GAP if width else 0),
            )
        column_offsets[column] = offset
    for row in rows:
        flow.extend(_render_row(row, column_offsets))


def _iter_non_cell_content(element: Element) -> Iterator[Element | str]:
    for child in element.children:
        if isinstance(child, str) or child.tag not in CELL_TAGS | ROW_GROUP_TAGS | {
            "tr"
        }:
            yield child
        elif child.tag not in CELL_TAGS:
            yield from _iter_non_cell_content(child)


def _iter_grid_rows(table: Element) -> Iterator[list[_Cell]]:
    """Yield each row's cells, skipping columns occupied by a ``rowspan`` from an earlier row."""
    section_order = {"thead": -1, "tfoot": 1}
    sections = sorted(
        _find_children(table, ROW_GROUP_TAGS | {"tr"}),
        key=lambda section: section_order.get(section.tag, 0),
    )
    rows = [
        row
        for section in sections
        for row in _find_children(section, {"tr"}) or [section]
    ]
    span_ends: dict[int, tuple[int, int]] = {}
    for row_number, row in enumerate(rows):
        cells, column = [], 0
        for cell in _find_children(row, CELL_TAGS):
            while column in span_ends and span_ends[column][0] > row_number:
                column = span_ends[column][1]
            end_column = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            span_ends[column] = (
                row_number + _get_int_attribute(cell, "rowspan", 1),
                end_column,
            )
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            cells.append(
                _Cell(column, end_column, _render_lines(cell, in_list=False), alignment)
            )
            column = end_column
        yield cells


def _render_row(row: list[_Cell], column_offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    line_parts: list[list[str]] = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        cell_width = (
            column_offsets[cell.end_column]
            - column_offsets[cell.first_column]
            - _COLUMN_GAP
        )
        for index, line in enumerate(cell.lines):
            padding = max(cell_width - _display_width(line), 0)
            left_padding = {"right": padding, "center": padding // 2}.get(
                cell.alignment, 0
            )
            min_gap = _COLUMN_GAP if line_widths[index] else 0
            padded = (
                " "
                * max(
                    column_offsets[cell.first_column]
                    + left_padding
                    - line_widths[index],
                    min_gap,
                )
                + line
            )
            line_parts[index].append(padded)
            line_widths[index] += _display_width(padded)
    return ["".join(line).rstrip(" ") for line in line_parts]


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    spacing_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in spacing_chars
    )


def _find_children(parent: Element, tags: set[str] | frozenset[str]) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
