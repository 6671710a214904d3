"""Parse HTML into an element tree, inferring the optional tags that the standard allows omitting."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# The element categories below follow the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_NO_CONTENT_TAGS = frozenset({"colgroup", "head"})
_NEVER_CLOSED_TAGS = frozenset({"body", "html"})

# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPES = frozenset({"table", "template"})
_ITEM_SCOPES = _SCOPES | LISTS | {"dl"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that apply.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "li": ({"li"}, _ITEM_SCOPES),
    "tr": ({"tr"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, _SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (ROW_GROUPS, _TABLE_SCOPES)),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|))*+)(?:>|\Z)
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{1,8})[0-9]*|&#0+")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes and its child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def build_tree(html: str) -> Element:
    """Parse HTML into an element tree in linear time. Malformed input never raises."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        is_open = builder.start(
            Element(tag, _parse_attributes(attributes)), attributes.endswith("/")
        )
        if is_open and tag in _RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            builder.add_text(
                html[position:end]
                if tag == "xmp"
                else _decode_entities(html[position:end])
            )
            position = end
    builder.add_text(_decode_entities(html[position:]))
    return builder.root


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_CHAR_REF.sub(lambda match: f"&#{match[1] or 0}", text))


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {name.lower(): "".join(value) for name, *value in pairs}


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of their depths by tag."""

    def __init__(self) -> None:
        self.root = Element("")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, element: Element, self_closing: bool = False) -> bool:
        """Handle a start tag and return whether its element remains open."""
        tag = element.tag
        if tag in _NO_CONTENT_TAGS or (
            tag in _TABLE_PARTS and "table" not in self._depths
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
            if tag in HEADINGS and self._open[-1].tag in HEADINGS:
                self._close(HEADINGS, _SCOPES)
        elif tag in _TABLE_PARTS:
            self._return_to_frame(tag)
        self._open[-1].children.append(element)
        is_foreign = self_closing and (
            tag in ("math", "svg") or self._innermost({"math", "svg"})
        )
        if tag in _VOID_TAGS or is_foreign:
            return False
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag in _NEVER_CLOSED_TAGS:
            return
        if tag == self._open[-1].tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self.start(Element(tag))
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPES:
            self._close({tag}, _TABLE_SCOPES - {tag})
        elif tag in BLOCKS or tag in _SCOPES:
            scopes = _ITEM_SCOPES if tag == "li" else _SCOPES - {tag}
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, scopes)
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag))
        elif not self._close({tag}, _SCOPES | BLOCKS) and tag in _FORMATTING_TAGS:
            self._end_around_block(tag)

    def _end_around_block(self, tag: str) -> None:
        """Close a misnested formatting element while leaving the block inside it open."""
        depth = self._innermost({tag})
        if depth > self._innermost(_SCOPES):
            outer = self._open[depth]
            *preceding_siblings, block = outer.children
            outer.children = [Element(tag, outer.attributes, preceding_siblings), block]
            outer.tag, outer.attributes = "", {}
            self._forget(tag)

    def _return_to_frame(self, tag: str) -> None:
        """Pop the stack to a table part's required parent, creating the parent if it is missing."""
        parents = {"tr"} if tag in CELLS else ROW_GROUPS if tag == "tr" else {"table"}
        self._pop_to(self._innermost(_TABLE_STRUCTURE_TAGS | {"template"}) + 1)
        if self._open[-1].tag not in parents and "table" not in parents:
            self.start(Element("tr" if tag in CELLS else "tbody"))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if in_scope := depth > 0 and depth >= self._innermost(scopes):
            self._pop_to(depth)
        return in_scope

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if tag := self._open.pop().tag:
                self._forget(tag)

    def _forget(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
