"""A lenient HTML parser for pages that are too malformed for Spark's ``xpath`` functions.

Parsing dominates the cost of extraction. Tokenising a page with a single regex and caching parsed
tags is several times faster than ``html.parser``, whose handling of malformed markup also differs
between Python versions.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from xml.etree.ElementTree import Element, SubElement

_TEXT_NODE = "#text"

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, where HTML makes end tags optional.
_CELL_TAGS = ("td", "th")
_ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
_IMPLIED_END_TAGS = {
    "option": ("option",),
    "optgroup": ("optgroup", "option"),
    "tr": ("tr", *_CELL_TAGS),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(_ROW_GROUP_TAGS, (*_ROW_GROUP_TAGS, "tr", *_CELL_TAGS)),
}

# Matches a comment, a whole script or style element, a tag or a declaration, even if truncated.
_MARKUP = re.compile(
    r"""(<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (?i:script[\s/>].*?(?:</script\s*>|\Z) | style[\s/>].*?(?:</style\s*>|\Z))
        | /?[a-zA-Z](?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?
        | [!?/][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# A parsed token: the elements it closes, and the name and attributes of the element it opens.
_Tag = tuple[tuple[str, ...], str | None, dict[str, str]]

# Pages from one site repeat the same few tags. (An lru_cache cannot be serialized to executors.)
_TAG_CACHE: dict[str, _Tag] = {}
_MAX_CACHED_TAGS = 5000
_MAX_CACHED_TAG_LENGTH = 200


def parse_html(html: str) -> Element:
    """Parse possibly truncated HTML into an element tree, without inserting implied elements."""
    tokens = ["", *_MARKUP.split(html)]
    markup_tokens = tokens[::2]
    text_tokens = tokens[1::2]
    stack = [Element("#document")]
    # Index the stack positions of open elements by tag name to avoid scanning the stack.
    depths = defaultdict(list)
    for markup, text in zip(markup_tokens, text_tokens):
        tags_to_close, name, attributes = _TAG_CACHE.get(
            markup
        ) or _parse_and_cache_tag(markup)
        if name:
            if tags_to_close:
                _close_elements(stack, depths, tags_to_close)
            element = SubElement(stack[-1], name, attributes)
            if name not in _VOID_TAGS:
                depths[name].append(len(stack))
                stack.append(element)
        elif stack[-1].tag in tags_to_close:
            depths[stack.pop().tag].pop()
        elif tags_to_close:
            _close_elements(stack, depths, tags_to_close)
        if text:
            SubElement(stack[-1], _TEXT_NODE).text = (
                unescape(text) if "&" in text else text
            )
    return stack[0]


def find_by_attribute(
    root: Element, tag: str, attribute: str, substring: str
) -> list[Element]:
    """Return the ``tag`` elements in ``root`` whose attribute contains ``substring``."""
    return [
        element for element in root.iter(tag) if substring in element.get(attribute, "")
    ]


def find_children(root: Element, parents: Iterable[Element], tag: str) -> list[Element]:
    """Return the direct ``tag`` children of ``parents`` within ``root``, in document order."""
    parents = list(parents)
    if len(parents) == 1:
        return parents[0].findall(tag)
    children = set().union(*parents)
    return [element for element in root.iter(tag) if element in children]


def find_text_nodes(root: Element, parents: Iterable[Element]) -> list[str]:
    """Return the direct text nodes of ``parents`` within ``root``, split at tags and comments."""
    return [node.text for node in find_children(root, parents, _TEXT_NODE)]


def get_attribute_values(elements: Iterable[Element], attribute: str) -> list[str]:
    """Return each element's value for ``attribute``, skipping elements that lack it."""
    return [
        element.get(attribute) for element in elements if attribute in element.attrib
    ]


def _parse_and_cache_tag(markup: str) -> _Tag:
    tag = _parse_tag(markup)
    if len(_TAG_CACHE) >= _MAX_CACHED_TAGS:
        _TAG_CACHE.clear()
    if len(markup) <= _MAX_CACHED_TAG_LENGTH:
        _TAG_CACHE[markup] = tag
    return tag


def _parse_tag(markup: str) -> _Tag:
    tag_match = _TAG.fullmatch(markup)
    if not tag_match:
        return (), None, {}
    is_end_tag = tag_match[1]
    name = tag_match[2].lower()
    if is_end_tag:
        return (name,), None, {}
    attribute_matches = reversed(_ATTRIBUTE.findall(tag_match[3]))
    attributes = {
        key.lower(): unescape("".join(value)) for key, *value in attribute_matches
    }
    return _IMPLIED_END_TAGS.get(name, ()), name, attributes


def _close_elements(
    stack: list[Element], depths: dict[str, list[int]], names: Iterable[str]
) -> None:
    """Close the innermost open element of each name, unless it is outside the current table."""
    table_depth = depths["table"][-1] if depths["table"] else 0
    for name in names:
        if depths[name] and (depth := depths[name][-1]) >= table_depth:
            while len(stack) > depth:
                depths[stack.pop().tag].pop()
