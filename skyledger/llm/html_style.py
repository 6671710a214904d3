"""Resolve the subset of embedded and inline CSS that controls visibility and line breaks."""

import re
from collections import defaultdict
from collections.abc import Iterator

from skyledger.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_NAME = re.compile(r"[.#]?[\w-]++")
_COMBINATOR = re.compile(r"[\s>+~]+")

_HIDDEN_VALUES = frozenset({"collapse", "hidden", "none"})
_SCREEN_MEDIA = frozenset({"", "all", "screen"})


class StyleSheet:
    """CSS rules parsed from a page's ``style`` elements.

    Selectors are matched on an element's tag, classes and id. Combinators and media queries are
    not evaluated, so rules that use them can show an element but never hide it. This avoids
    dropping text that may be visible.
    """

    def __init__(self, root: Element) -> None:
        # Last simple selector -> compound selector -> property -> highest-precedence declaration.
        self._rules: dict[str, dict[frozenset[str], dict[str, tuple]]] = defaultdict(
            dict
        )
        for order, (selector, body, is_conditional) in enumerate(
            _iter_page_rules(root)
        ):
            *context_selectors, subject = _COMBINATOR.split(selector.strip())
            names = _NAME.findall(subject)
            if not names or "".join(names) != subject:
                continue
            names = [name if name[0] in ".#" else name.lower() for name in names]
            precedence = (
                selector.count("#"),
                selector.count("."),
                len(_NAME.findall(selector)),
                order,
            )
            for name, value, important in body:
                if (
                    not (context_selectors or is_conditional)
                    or value not in _HIDDEN_VALUES
                ):
                    declarations = self._rules[names[-1]].setdefault(
                        frozenset(names), {}
                    )
                    declarations[name] = max(
                        declarations.get(name, ()),
                        (bool(important), False, precedence, value),
                    )

    def style_of(self, element: Element) -> dict[str, str]:
        """Resolve an element's properties by ``!important``, then inline, then specificity."""
        inline = _parse_declarations(element.attributes.get("style", ""))
        candidates = [
            ((bool(important), True, (order,), value), name)
            for order, (name, value, important) in enumerate(inline)
        ]
        selectors = _get_simple_selectors(element) if self._rules else set()
        for key in self._rules.keys() & selectors:
            for required, declarations in self._rules[key].items():
                if required <= selectors:
                    candidates += [
                        (declaration, name)
                        for name, declaration in declarations.items()
                    ]
        return {name: value for (*_, value), name in sorted(candidates)}


def _get_simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _parse_declarations(css: str) -> list[tuple[str, str, str]]:
    """Parse (property, value, importance) tuples, keeping the last per property and importance."""
    matches = _DECLARATION.findall(css.lower()) if css else ()
    return list({(match[0], bool(match[2])): match for match in matches}.values())


def _iter_page_rules(
    root: Element,
) -> Iterator[tuple[str, list[tuple[str, str, str]], bool]]:
    """Yield (selector, declarations, is_conditional) for each selector, in document order."""
    for sheet in _iter_style_elements(root):
        is_screen_media = (
            sheet.attributes.get("media", "").strip().lower() in _SCREEN_MEDIA
        )
        preludes = []
        for text, brace in _UP_TO_BRACE.findall(
            _COMMENT.sub("", "".join(sheet.children))
        ):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                selectors, body = preludes.pop().split(","), _parse_declarations(text)
                is_conditional = bool(preludes) or not is_screen_media
                yield from (
                    (selector, body, is_conditional) for selector in selectors if body
                )


def _iter_style_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            yield element
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]
