"""A lenient HTML tokenizer that emits a well-nested stream of block tags and text.

Inline markup is flattened into the enclosing block's text, and scripts, styles and comments are
skipped. Omitted optional end tags are inserted, unmatched end tags are ignored, and malformed
input never raises.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags grouped by how they render their content.
_LINE_BREAK_TAGS = frozenset("br hr html head body".split())
_NON_TEXT_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset".split(),
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section".split(),
    "summary table tbody td tfoot th thead tr ul".split(),
)
# For optional end tags: start tag -> (tags it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?)",
    re.DOTALL,
)
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class StartTag(NamedTuple):
    tag: str
    attributes: str


class TextBlock(NamedTuple):
    """A block's decoded, whitespace-collapsed text and the number of characters inside links."""

    content: str
    link_chars: int


END_TAG = None


def tokenize_html(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield tokens in document order. Every ``StartTag`` gets an ``END_TAG``, at any depth."""
    open_tags: list[str] = []
    depths: dict[str, list[int]] = defaultdict(list)
    for token in _iter_tags_and_text(html):
        if isinstance(token, TextBlock):
            yield token
            continue
        is_end, tag, attributes = token
        depth = (_depth_after_end if is_end else _depth_for_start)(
            open_tags, depths, tag
        )
        while len(open_tags) > depth:
            depths[open_tags.pop()].pop()
            yield END_TAG
        if not is_end:
            depths[tag].append(len(open_tags))
            open_tags.append(tag)
            yield StartTag(tag, attributes)
    yield from [END_TAG] * len(open_tags)


def _iter_tags_and_text(html: str) -> Iterator[tuple[bool, str, str] | TextBlock]:
    parts = []
    link_chars = 0
    is_in_link = False
    is_in_button = False
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        start, end = markup.span()
        if start > pos and not is_in_button:
            parts.append(_decode_entities(html[pos:start]))
            link_chars += len(parts[-1].strip()) if is_in_link else 0
        slash, tag, attributes = markup.groups("")
        tag, pos = tag.lower(), end
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            if parts and (text := _build_text_block(parts, link_chars)).content:
                yield text
            parts, link_chars, is_in_button = [], 0, False
            if tag in _BLOCK_TAGS:
                yield bool(slash), tag, attributes
        elif tag == "a":
            is_in_link = not slash and "href" in attributes.lower()
        elif tag == "button":
            is_in_button = not slash
        elif (
            tag in _NON_TEXT_END_PATTERNS and not slash and not attributes.endswith("/")
        ):
            pos = _NON_TEXT_END_PATTERNS[tag].search(html, pos).end()
    if (
        text := _build_text_block([*parts, _decode_entities(html[pos:])], link_chars)
    ).content:
        yield text


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _build_text_block(parts: list[str], link_chars: int) -> TextBlock:
    content = "".join(parts).strip()
    if "  " in content or not content.isprintable():
        content = " ".join(content.split())
    return TextBlock(content, min(link_chars, len(content)))


def _depth_after_end(
    open_tags: list[str], depths: dict[str, list[int]], tag: str
) -> int:
    if open_tags and open_tags[-1] == tag:
        return len(open_tags) - 1
    depth = _innermost_depth(depths, _HEADING_TAGS if tag in _HEADING_TAGS else [tag])
    return depth if depth >= 0 else len(open_tags)


def _depth_for_start(
    open_tags: list[str], depths: dict[str, list[int]], tag: str
) -> int:
    if tag in _IMPLIED_END_TAGS:
        closed_tags, scope_tags = _IMPLIED_END_TAGS[tag]
        if (depth := _innermost_depth(depths, closed_tags)) > _innermost_depth(
            depths, scope_tags
        ):
            return depth
    return len(open_tags) - (open_tags[-1:] == ["p"])


def _innermost_depth(depths: dict[str, list[int]], tags: Iterable[str]) -> int:
    """Return the depth of the innermost open element matching ``tags``, or -1 if none is open."""
    return max((depths[tag][-1] for tag in tags if depths[tag]), default=-1)
