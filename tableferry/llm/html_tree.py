"""Parse HTML into a tree of the content a browser would display, inserting implied tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from tableferry.llm.html_styles import HIDING_STYLES, StyleSheet

# Deeper elements are flattened into their parent, which bounds recursion without losing text.
MAX_DEPTH = 100


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li main nav p pre search section summary table "
        "xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_PREFORMATTED_TAGS = _tag_set("pre textarea xmp")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")
_TABLE_SCOPE = _tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tag_set("button caption object")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _DEFAULT_SCOPE | LIST_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _tag_set("select")),
    "tr": (CELL_TAGS | _tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(
        _tag_set("dd dt"), (_tag_set("dd dt"), _DEFAULT_SCOPE | _tag_set("dl"))
    ),
    **dict.fromkeys(_tag_set("rp rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | _tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | _tag_set("caption"), (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Extra digits cannot change a character reference's meaning, but could exceed ``int``'s digit limit.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element with its attributes, resolved ``style`` and displayed children."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    visible: bool = True
    preformatted: bool = False


def build_tree(html: str) -> Element:
    """Parse HTML into an element tree in linear time, tolerating any malformed input."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder = _parse_html(html, StyleSheet())
    # CSS rules also apply to earlier elements, so pages with visibility rules need a second pass.
    stylesheet = StyleSheet(builder.sheets)
    return (_parse_html(html, stylesheet) if stylesheet else builder).root


def _parse_html(html: str, stylesheet: StyleSheet) -> _TreeBuilder:
    builder, position = _TreeBuilder(stylesheet), 0
    while markup := _MARKUP.search(html, position):
        builder.text(_unescape_entities(html[position : markup.start()]))
        position = markup.end()
        end_tag_slash, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if end_tag_slash:
            builder.end(tag)
        elif tag and builder.start(tag, attribute_text) and tag in _RAW_TEXT_TAGS:
            raw_text = html[
                position : _RAW_TEXT_ENDS[tag].search(html, position).start()
            ]
            builder.text(
                _unescape_entities(raw_text) if tag == "textarea" else raw_text
            )
            position += len(raw_text)
    builder.text(_unescape_entities(html[position:]))
    return builder


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of their depths by tag."""

    def __init__(self, stylesheet: StyleSheet):
        self.root = Element("")
        self.sheets: list[str] = []
        self._sheet = stylesheet
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.tag == "style" and "template" not in self._depths:
            always_applies = parent.attributes.get("media", "").lower() in (
                "",
                "all",
                "screen",
            )
            self.sheets.append(text if always_applies else f"@media {{{text}}}")
        elif text and parent.visible and not _is_collapsed(parent):
            starts_preformatted = (
                parent.tag in _PREFORMATTED_TAGS and not parent.children
            )
            parent.children.append(
                text.removeprefix("\n") if starts_preformatted else text
            )

    def start(self, tag: str, attribute_text: str) -> bool:
        """Handle a start tag and return whether its element is left open."""
        if tag in ("head", "colgroup") or (
            tag in _TABLE_PART_TAGS and "table" not in self._depths
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._pop_to(len(self._stack) - 1)
        if tag in _TABLE_PART_TAGS:
            self._pop_to(self._innermost(_TABLE_SCOPE | _TABLE_PART_TAGS) + 1)
            if tag in CELL_TAGS and self._stack[-1].tag != "tr":
                self._push(Element("tr"))
        self._push(_create_element(tag, attribute_text, self._sheet))
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and self._innermost({"math", "svg"})
        ):
            self._pop_to(len(self._stack) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _DEFAULT_SCOPE or tag in _NON_RENDERED_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _DEFAULT_SCOPE
                )
                and tag == "p"
            ):
                self._stack[-1].children.append(Element("p"))
        elif tag not in ("body", "html"):
            self._close({tag}, _DEFAULT_SCOPE, BLOCK_TAGS)

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _close(
        self, tags: set[str] | frozenset[str], *scope_boundaries: frozenset[str]
    ) -> bool:
        """Close the innermost element matching ``tags``, unless a scope boundary is open inside it."""
        depth = self._innermost(tags)
        if not depth or depth < max(map(self._innermost, scope_boundaries)):
            return False
        self._pop_to(depth)
        return True

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _push(self, element: Element) -> None:
        parent, style = self._stack[-1], element.style
        visibility = style.get("visibility", "visible" if parent.visible else "hidden")
        element.visible = visibility not in HIDING_STYLES["visibility"]
        default_whitespace = (
            "pre"
            if parent.preformatted or element.tag in _PREFORMATTED_TAGS
            else "normal"
        )
        element.preformatted = style.get("white-space", default_whitespace).startswith(
            "pre"
        )
        if _is_displayed(element) and (
            element.tag == "summary" or not _is_collapsed(parent)
        ):
            if len(self._stack) <= MAX_DEPTH:
                parent.children.append(element)
            else:
                element.children = parent.children
                if element.tag in BLOCK_TAGS | CELL_TAGS | {"br"}:
                    parent.children.append(Element("div"))
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)


def _create_element(tag: str, attribute_text: str, stylesheet: StyleSheet) -> Element:
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attribute_text):
        attributes.setdefault(name.lower(), "".join(values))
    # Ignore rules on html and body: they only hide the whole page until a script has loaded.
    rules = StyleSheet() if tag in ("body", "html") else stylesheet
    return Element(tag, attributes, rules.style_of(tag, attributes))


def _is_displayed(element: Element) -> bool:
    return not (
        element.tag in _NON_RENDERED_TAGS
        or "hidden" in element.attributes
        or element.style.get("display") in HIDING_STYLES["display"]
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _unescape_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
