"""Extract visible text from HTML, with browser-like layout of blocks, lists and tables."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from skyledger.llm.arrays import split_batches
from skyledger.llm.html_style import StyleSheet
from skyledger.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    build_tree,
)

# Elements whose content browsers do not render, and blocks that have a vertical margin.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

# Cap padding and indentation so that pathological markup cannot cause quadratic output size.
_MAX_PADDING = 80
_MAX_ALIGNED_COLUMNS = 64

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the visible ``text`` of each row's ``html``. Nulls yield empty text.

    Boilerplate such as menus and footers is not removed. Requires no shuffle.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = [render(html or "") for html in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "text": texts})

    df = pages.select(
        col("page_id").cast("long"), make_valid_utf8("html").alias("html")
    )
    return df.mapInArrow(extract, "page_id long, text string")


def render(html: str) -> str:
    """Render an HTML page as plain text.

    Paragraphs, headings, lists and tables are separated by a blank line, other blocks by a line
    break. List items get a dash or a number, and table columns are aligned and pipe-separated.
    Content hidden by attributes, inline styles or embedded style sheets is omitted.
    """
    root = build_tree(html.replace("\r\n", "\n"))
    writer = _TextWriter()
    # Each element's generator yields its children's generators, so deep trees need no recursion.
    stack = [_render_element(root, writer, _RenderContext(StyleSheet(root)))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return writer.text()


@dataclass(frozen=True, slots=True)
class _RenderContext:
    """Rendering state inherited from the parent element."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: Iterator[int] | None = None


class _TextWriter:
    """Text buffer that defers spaces, line breaks and list markers until more text is written."""

    def __init__(self) -> None:
        self.indent = 0
        self.marker = ""
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def text(self) -> str:
        return "".join(self._parts)

    def start_block(self, breaks: int) -> None:
        if not self.marker:
            self._breaks = max(self._breaks, breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks or not self._parts:
            margin = self.marker.rjust(min(self.indent, _MAX_PADDING))
            self._parts.append("\n" * self._breaks * bool(self._parts) + margin)
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""


def _resolve_display(
    element: Element, context: _RenderContext
) -> tuple[str, _RenderContext]:
    """Return the display type (``none``, ``inline`` or ``block``) and the context for children."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return "none", context
    display = "block" if tag in BLOCKS or tag in ("caption", "option") else "inline"
    if tag in _PREFORMATTED_TAGS:
        context = replace(context, preformatted=True)
    for name, value in context.sheet.style_of(element).items():
        if value == "inherit":
            continue
        if name == "visibility":
            context = replace(context, visible=value not in ("collapse", "hidden"))
        elif name == "white-space":
            context = replace(context, preformatted=value.startswith("pre"))
        elif value.startswith(("contents", "inline")):
            display = "inline"
        else:
            display = "none" if value == "none" else "block"
    return display, context


def _render_element(
    element: Element, writer: _TextWriter, context: _RenderContext
) -> Iterator[Iterator]:
    display, context = _resolve_display(element, context)
    if display == "none":
        return
    tag, children, indent = element.tag, element.children, 0
    needs_blank_line = tag in _BLANK_LINE_TAGS and not (
        tag in LISTS and context.in_list
    )
    breaks = 0 if display == "inline" else 1 + needs_blank_line
    writer.start_block(breaks)

    if tag == "br":
        writer.break_line()
    elif tag in LISTS:
        numbers = count(_parse_int_attribute(element, "start")) if tag == "ol" else None
        context = replace(context, in_list=True, numbers=numbers)
    elif tag == "li" and breaks:
        writer.marker = f"{next(context.numbers)}. " if context.numbers else "- "
        indent = len(writer.marker)
    elif tag in ("blockquote", "dd"):
        indent = 2
    elif tag == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]

    writer.indent += indent
    if tag == "table":
        rows = []
        yield _render_cells(element, writer, context, rows)
        writer.start_block(1)
        writer.verbatim("\n".join(_format_table(rows)))
    else:
        yield from _render_children(children, writer, context)
    writer.indent -= indent
    if tag == "li":
        writer.marker = ""
    writer.start_block(breaks)


def _render_children(
    children: list[Element | str], writer: _TextWriter, context: _RenderContext
) -> Iterator[Iterator]:
    for child in children:
        if isinstance(child, Element):
            yield _render_element(child, writer, context)
        elif context.visible:
            (writer.verbatim if context.preformatted else writer.flow)(child)


def _render_cells(
    parent: Element, writer: _TextWriter, context: _RenderContext, rows: list
) -> Iterator[Iterator]:
    """Render each cell into ``rows``. Write captions and other non-cell content above the table."""
    for child in parent.children:
        tag = getattr(child, "tag", "")
        if tag not in CELLS and tag not in ROW_GROUPS and tag != "tr":
            yield from _render_children(
                [child], writer, replace(context, preformatted=False)
            )
            continue
        display, child_context = _resolve_display(child, context)
        if display == "none":
            continue
        if tag in CELLS:
            cell_writer = _TextWriter()
            yield from _render_children(child.children, cell_writer, child_context)
            rows[-1].append(
                (
                    cell_writer.text(),
                    _parse_int_attribute(child, "colspan"),
                    _parse_int_attribute(child, "rowspan"),
                )
            )
        else:
            rows += [[]] if tag == "tr" else []
            yield _render_cells(child, writer, child_context, rows)


def _format_table(rows: list[list[tuple[str, int, int]]]) -> Iterator[str]:
    """Yield the aligned lines of a table whose cells are (text, colspan, rowspan) tuples."""
    grid, widths, occupied_until = [], {}, {}
    for row_index, row in enumerate(rows):
        cells = []
        for text, colspan, rowspan in row:
            while occupied_until.get(len(cells), 0) > row_index:
                cells.append([])
            column, lines = len(cells), text.split("\n")
            spanned = range(column, min(column + colspan, _MAX_ALIGNED_COLUMNS))
            occupied_until.update(dict.fromkeys(spanned, row_index + rowspan))
            widths[column] = min(
                max(widths.get(column, 0), *map(len, lines)), _MAX_PADDING
            )
            cells += [lines, *([] for _ in spanned[1:])]
        grid.append(cells)
    for cells in grid:
        for parts in zip_longest(*cells, fillvalue=""):
            if non_empty := [column for column, part in enumerate(parts) if part]:
                padded = [
                    parts[column].ljust(widths.get(column, 0))
                    for column in range(non_empty[-1])
                ]
                yield " | ".join([*padded, parts[non_empty[-1]]])


def _parse_int_attribute(element: Element, attribute: str) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else 1
