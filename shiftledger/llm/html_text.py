"""Extract visible text from HTML with browser-like layout: separated blocks, list markers and aligned table cells."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.llm.batches import map_texts
from shiftledger.llm.html_tree import BLOCKS, HEADINGS, ROW_GROUPS, Element, parse_html

# Tags that are hidden, have margins or preserve whitespace in a browser's default style sheet.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_MARGIN_TAGS = (
    HEADINGS
    | _LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")
_COLUMN_GAP = 2
_MAX_PADDED_WIDTH = 80
_MAX_PADDED_COLUMNS = 64


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `title` and all visible `text` from each page's full `html`, without a shuffle.

    Paragraphs and headings are separated by a blank line and other blocks by a line break. List items get a bullet
    or number, and table cells are padded to the column width. Boilerplate such as menus and footers is not removed.

    Null or empty HTML produces empty text and a null title. Malformed markup of any length or depth is repaired.
    Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are ignored.
    """

    def render_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        titles, texts = zip(*map(render_html, html_batch.to_pylist()))
        return {
            "title": pa.array(titles, pa.string()),
            "text": pa.array(texts, pa.string()),
        }

    return map_texts(
        pages_df,
        lambda: render_batch,
        "title STRING, text STRING",
        key="page_id",
        text="html",
    )


def render_html(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    body = parse_html(html)
    title, rules = None, {}
    for element in _iter_elements(body):
        if element.tag == "style" and element.attributes.get(
            "media", "all"
        ).lower() in ("all", "screen"):
            _read_style_sheet("".join(element.children), rules)
        elif element.tag == "title" and title is None:
            title = _WHITE_SPACE.sub(" ", "".join(element.children)).strip(" ")
    return title, "\n".join(_Layout(rules).lines_of(body, {}))


def _iter_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        yield (element := stack.pop())
        if element.tag not in ("svg", "template"):
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _read_style_sheet(css: str, rules: dict[str, dict[str, str]]) -> None:
    """Add declarations that affect text to `rules`, by selector. Nested rules, such as in `@media`, are skipped."""
    if not _DECLARATION.search(css.lower()):
        return
    parts = re.split(r"([{}])", _CSS_COMMENT.sub("", css))
    selector_stack = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif (
            selector_stack
            and (selectors := selector_stack.pop())
            and not selector_stack
        ):
            declarations = dict(_DECLARATION.findall(text.lower()))
            for selector in selectors.split(",") if declarations else ():
                rules.setdefault(selector.strip(), {}).update(declarations)


class _LineBuffer:
    """Buffer of output lines. Line breaks and spaces are deferred until more text is written, so they can collapse."""

    def __init__(self) -> None:
        self._parts = []
        self._breaks = 0
        self._space = False

    def at_least(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text.endswith(" ")

    def put(self, text: str) -> None:
        if stripped := text.rstrip("\n"):
            self._parts += ["\n" * self._breaks or " " * self._space, stripped]
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(stripped)

    def finish(self) -> list[str]:
        return "".join(self._parts[1:]).split("\n") if self._parts else []


class _Layout:
    def __init__(self, rules: dict[str, dict[str, str]]) -> None:
        self._rules = rules

    def lines_of(self, element: Element, style: dict[str, str]) -> list[str]:
        buffer = _LineBuffer()
        self._fill(buffer, element, style)
        return buffer.finish()

    def _style(
        self, element: Element, parent_style: dict[str, str]
    ) -> dict[str, str] | None:
        """Compute an element's style from defaults, style sheets and inline CSS. Return None if it is not displayed."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return None
        style = parent_style | {
            "display": (
                "block" if tag in BLOCKS or tag in ("caption", "option") else "inline"
            )
        }
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if self._rules:
            suffixes = [f".{name}" for name in attributes.get("class", "").split()] + [
                f"#{attributes.get('id', '')}"
            ]
            for selector in [
                tag,
                *(prefix + suffix for suffix in suffixes for prefix in ("", tag)),
            ]:
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(_DECLARATION.findall(attributes["style"].lower()))
        return None if style["display"] == "none" else style

    def _shown(
        self, parent: Element, style: dict[str, str]
    ) -> Iterator[tuple[Element | str, dict[str, str]]]:
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed and style.get("visibility") not in (
                    "hidden",
                    "collapse",
                ):
                    yield child, style
            elif (not is_collapsed or child.tag == "summary") and (
                child_style := self._style(child, style)
            ):
                yield child, child_style

    def _fill(
        self, buffer: _LineBuffer, parent: Element, parent_style: dict[str, str]
    ) -> None:
        item_number, step = _list_start(parent) if parent.tag == "ol" else (0, 0)
        for child, style in self._shown(parent, parent_style):
            if isinstance(child, str):
                if style.get("white-space", "").startswith("pre"):
                    strip_leading_newline = (
                        parent.tag in _PREFORMATTED_TAGS and child is parent.children[0]
                    )
                    buffer.put(
                        child.removeprefix("\n") if strip_leading_newline else child
                    )
                else:
                    buffer.flow(child)
                continue
            has_margin = child.tag in _MARGIN_TAGS and not (
                child.tag in _LIST_TAGS and parent.tag == "li"
            )
            n_breaks = (
                0
                if style["display"].startswith(("inline", "contents"))
                else 2 if has_margin else 1
            )
            buffer.at_least(n_breaks)
            if child.tag == "br":
                buffer.line_break()
            elif child.tag == "table":
                buffer.put("\n".join(self._table(child, style)))
            elif child.tag == "li" and n_breaks:
                item_number = _number(child, "value", item_number)
                buffer.put(
                    _indent(
                        self.lines_of(child, style),
                        f"{item_number}. " if step else "* ",
                    )
                )
                item_number += step
            elif child.tag in ("blockquote", "dd") and n_breaks:
                buffer.put(_indent(self.lines_of(child, style), "  "))
            else:
                self._fill(buffer, child, style)
            buffer.at_least(n_breaks)

    def _table(self, table: Element, style: dict[str, str]) -> list[str]:
        sections = sorted(
            self._shown(table, style),
            key=lambda section: {"thead": 0, "tfoot": 2}.get(section[0].tag, 1),
        )
        captions = [
            line
            for section in sections
            if section[0].tag == "caption"
            for line in self.lines_of(*section)
        ]
        grid, rowspan_ends = [], {}
        for row in (
            row
            for section in sections
            if section[0].tag in ROW_GROUPS
            for row in self._shown(*section)
        ):
            cells, column = [], 0
            for cell, cell_style in self._shown(*row):
                while rowspan_ends.get(column, 0) > len(grid):
                    column += 1
                colspan = min(max(_number(cell, "colspan", 1), 1), _MAX_PADDED_COLUMNS)
                cells.append((column, colspan, self.lines_of(cell, cell_style)))
                spanned_columns = range(
                    column, min(column + colspan, _MAX_PADDED_COLUMNS)
                )
                rowspan_ends |= dict.fromkeys(
                    spanned_columns, len(grid) + _number(cell, "rowspan", 1)
                )
                column += colspan
            grid.append(cells)
        return captions + list(_align_table_rows(grid))


def _align_table_rows(grid: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Yield aligned lines for rows of (column, colspan, lines) cells.

    A very wide cell overflows its column, to avoid padding all the other cells to its width.
    """
    spans_by_end = defaultdict(list)
    for column, colspan, lines in (cell for cells in grid for cell in cells if cell[2]):
        spans_by_end[column + colspan].append(
            (
                column,
                min(max(map(_display_width, lines)), _MAX_PADDED_WIDTH) + _COLUMN_GAP,
            )
        )
    offsets = [0]
    for end in range(1, min(max(spans_by_end, default=0), _MAX_PADDED_COLUMNS)):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(offsets[column] + width for column, width in spans_by_end[end]),
                ]
            )
        )

    for cells in grid:
        line_parts, widths = defaultdict(list), defaultdict(int)
        for column, _, lines in cells:
            for i, line in enumerate(lines):
                padding = max(
                    offsets[min(column, len(offsets) - 1)] - widths[i],
                    _COLUMN_GAP if widths[i] else 0,
                )
                line_parts[i] += [" " * padding, line]
                widths[i] += padding + _display_width(line)
        yield from ("".join(line_parts[i]).rstrip(" ") for i in sorted(line_parts))


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _indent(lines: list[str], marker: str) -> str:
    return "\n".join(
        (" " * len(marker) if i else marker) + line if line else ""
        for i, line in enumerate(lines)
    )


def _list_start(element: Element) -> tuple[int, int]:
    if "reversed" not in element.attributes:
        return _number(element, "start", 1), 1
    return (
        _number(
            element,
            "start",
            sum(getattr(child, "tag", None) == "li" for child in element.children),
        ),
        -1,
    )


def _number(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _INTEGER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
