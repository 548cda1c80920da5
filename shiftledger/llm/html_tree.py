"""Parse real-world HTML into an element tree, inserting the tags implied by the HTML standard."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape

# Elements nested beyond this depth become siblings, as in browsers. No text is lost.
MAX_DEPTH = 128

# Tag names grouped by their role in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
_CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
_TABLE_FRAME = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = _CELLS | ROW_GROUPS | {"caption", "tr"}
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_SCOPE_BOUNDARIES = _CELLS | {
    "applet",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_LIST_ITEM_SCOPE_BOUNDARIES = _SCOPE_BOUNDARIES | BLOCKS - {"address", "div", "p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_BOUNDARIES),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE_BOUNDARIES),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE_BOUNDARIES),
    "option": ({"option"}, _SCOPE_BOUNDARIES | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_BOUNDARIES | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE_BOUNDARIES | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE_BOUNDARIES | {"ruby"}),
    "button": ({"button"}, _SCOPE_BOUNDARIES),
    "a": ({"a"}, _SCOPE_BOUNDARIES | BLOCKS),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        self.tag = tag
        self.attributes = attributes or {}
        self.children = []


def parse_html(html: str) -> Element:
    """Parse a page in linear time and return its `body`. Accepts any input and leaves head content in place."""
    builder = _TreeBuilder()
    for handler, *args in _tokenize(
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    ):
        handler(builder, *args)
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple]:
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _TreeBuilder.add, _unescape(html[position : match.start()])
        position, (is_end_tag, tag, attribute_text) = match.end(), match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            yield _TreeBuilder.end, tag
            continue
        attribute_matches = (
            reversed(_ATTRIBUTE.findall(attribute_text)) if attribute_text else ()
        )
        attributes = {
            name.lower(): _unescape(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in attribute_matches
        }
        yield _TreeBuilder.start, Element(tag, attributes), attribute_text.endswith("/")
        if tag in _RAW_TEXT:
            start = position
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            yield _TreeBuilder.add, (
                _unescape if tag in ("textarea", "title") else str
            )(html[start:position])
    yield _TreeBuilder.add, _unescape(html[position:])


def _unescape(text: str) -> str:
    """Decode character references. Numeric references with too many digits become the replacement character."""
    if "&" not in text:
        return text
    return unescape(re.sub(r"&#0*([0-9]++)", lambda match: f"&#{match[1][:8]}", text))


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def add(self, child: Element | str) -> None:
        """Append to the current element. Misplaced table content is inserted before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_FRAME and (
            isinstance(child, str) or child.tag not in _TABLE_PARTS
        ):
            self.open[self._find({"table"}, ()) - 1].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PARTS and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE_BOUNDARIES)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.open.pop()
            elif tag == "table" and self.open[-1].tag in _TABLE_FRAME:
                self._close({"table"}, ())
        if len(self.open) >= MAX_DEPTH and tag not in _TABLE_PARTS:
            del self.open[MAX_DEPTH - 1 :]
        self.add(element)
        is_self_closing_foreign = self_closing and (
            tag in ("math", "svg") or self._find({"math", "svg"}, ())
        )
        if tag not in _VOID and not is_self_closing_foreign:
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self.open.pop()
        elif tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE_BOUNDARIES)):
            self.add(Element(tag))
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close({tag}, {"table"} if tag != "template" else ())
        elif tag in BLOCKS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE_BOUNDARIES | {"ol", "ul"} if tag == "li" else _SCOPE_BOUNDARIES,
            )
        elif (
            not self._close({tag}, _SCOPE_BOUNDARIES | BLOCKS)
            and tag in _FORMATTING
            and (depth := self._find({tag}, _SCOPE_BOUNDARIES))
        ):
            # Misnested tags: close the inline element but leave the block inside it open.
            del self.open[depth]

    def _enter_table(self, tag: str) -> bool:
        """Close elements and insert implied parents so table part `tag` can follow. Return False if no table is open."""
        table_depth = self._find({"table"}, {"template"})
        if table_depth:
            required_parents = (
                ["tbody", "tr"] if tag in _CELLS else ["tbody"] if tag == "tr" else []
            )
            for depth, parent in enumerate(required_parents, table_depth + 1):
                if depth == len(self.open) or self.open[depth].tag not in _TABLE_FRAME:
                    self.open[depth:] = [Element(parent)]
                    self.open[depth - 1].children.append(self.open[depth])
            del self.open[table_depth + 1 + len(required_parents) :]
        return bool(table_depth)

    def _find(self, tags: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none within `boundaries`."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundaries:
                break
        return 0

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        if depth := self._find(tags, boundaries):
            del self.open[depth:]
        return bool(depth)
