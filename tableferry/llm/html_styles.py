"""Resolve an element's style from its inline declarations and the page's CSS visibility rules.

A rule is applied exactly if its selector is a tag, a class, an id, or a tag with a class or id. Any
other rule depends on the viewport, user interaction or DOM context, and is applied conservatively
to preserve text: it never hides an element, and it shows every element it might match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# CSS properties and the values that hide an element.
HIDING_STYLES = {"display": ("none",), "visibility": ("hidden", "collapse")}

# Specificity weights. Between declarations of equal importance, the higher weight wins.
_TAG = 1
_CLASS = 2
_ID = 4
_DOUBTFUL = 8
_INLINE = 16

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SIMPLE_SELECTOR = re.compile(r"(?:\*|([\w-]+))?([.#][\w-]+)?")


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort from lowest to highest cascade precedence."""

    important: bool
    weight: int
    order: int
    name: str
    value: str


class StyleSheet:
    """The visibility rules from a page's ``style`` elements. Falsy if there are none."""

    def __init__(self, sheets: Iterable[str] = ()):
        self._rules: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        rules = (rule for sheet in sheets for rule in _rules(sheet))
        for order, (selectors, body, is_nested) in enumerate(rules):
            effective_declarations = {
                decl.name: decl
                for decl in sorted(_parse_declarations(body))
                if decl.name in HIDING_STYLES
            }
            for declaration in effective_declarations.values():
                for selector in selectors.split(","):
                    self._add(
                        selector.strip(), declaration._replace(order=order), is_nested
                    )

    def __bool__(self) -> bool:
        return bool(self._rules)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property declared for an element."""
        declarations = (
            list(_parse_declarations(attributes["style"]))
            if "style" in attributes
            else []
        )
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for qualifier in ("", f"#{attributes.get('id', '')}", *class_selectors):
                for selector in (qualifier, tag + qualifier):
                    declarations.extend(self._rules.get(selector, {}).values())
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }

    def _add(self, selector: str, declaration: _Declaration, is_nested: bool) -> None:
        subject = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
        tag, qualifier = subject.groups("")
        hides_element = declaration.value in HIDING_STYLES[declaration.name]
        specificity = _TAG * bool(tag) + {".": _CLASS, "#": _ID}.get(qualifier[:1], 0)
        if is_nested or subject[0] != selector or not selector:
            if hides_element:
                return
            specificity = _DOUBTFUL
            # An escaped name such as ".md\:block" is only partly parsed; that prefix would not match.
            qualifier = "" if "\\" in selector else qualifier
        if declaration.name == "display" and not hides_element:
            # Keep the tag's default layout: without CSS margins, inline items would run together.
            declaration = declaration._replace(value="")
        by_property = self._rules[tag.lower() + qualifier]
        candidate = declaration._replace(weight=specificity)
        by_property[candidate.name] = max(
            candidate, by_property.get(candidate.name, candidate)
        )


def _rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, body, and whether it is nested in a block such as ``@media``."""
    selector_stack: list[str] = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", sheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            yield selectors, text, bool(selector_stack)


def _parse_declarations(body: str) -> Iterator[_Declaration]:
    for order, text in enumerate(body.lower().split(";")):
        name, _, value = text.partition(":")
        value, important, _ = value.partition("!")
        yield _Declaration(bool(important), _INLINE, order, name.strip(), value.strip())
