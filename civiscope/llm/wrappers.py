"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

A wrapper is a sequence of elements and text nodes, each of which may be optional or repeated, with
no alternation. It is built from one page and generalised by aligning further pages with it
(Crescenzi, Mecca and Merialdo, 2001). Text nodes that differ become slots, consecutive repeats of
an element sequence become a repeated group, and unmatched terms become optional.
"""

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field
from zlib import crc32

from civiscope.llm.common_runs import find_common_runs
from civiscope.llm.html_tokens import END_TAG, StartTag, TextBlock, tokenize_html
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT, PAGE = "#text", "#page"

# Boilerplate elements are identified by their tag or by a word in their class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Words in class names that describe the layout around the content, such as "has-sidebar".
_LAYOUT_WORDS = frozenset("has no with without".split())
_CONTENT_TAGS = ("article", "main")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_GROUP_LENGTH = 4
_MIN_ARTICLES_FOR_CONSTANT = 5


@dataclass(slots=True)
class Term:
    """A wrapper node (element, text or group) with statistics collected from ``pages`` pages.

    For a text node, ``checksum`` is the checksum shared by all occurrences, or None once the node
    becomes a slot. ``articles`` holds the checksums of a few distinct articles it appeared with.
    In a single-page wrapper, ``texts`` holds the node's indices into that page's text blocks.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    is_furniture: bool = False
    is_optional: bool = False
    is_repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = None
    articles: list[int] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def names(self) -> list[str]:
        """The labels of the form ``tag.name`` on this term or, for a group, on its members."""
        if self.is_group:
            return [name for child in self.children for name in child.names]
        return [self.label] if "." in self.label else []

    @property
    def is_constant(self) -> bool:
        """Whether this is template text that is identical across many distinct articles."""
        return (
            self.checksum is not None
            and len(self.articles) >= _MIN_ARTICLES_FOR_CONSTANT
        )

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += term.children

    def to_list(self) -> list[list]:
        """Serialize the tree in post-order, one row per term, to avoid deeply nested output."""
        rows = []
        for term in self.walk():
            flags = term.is_furniture, term.is_optional, term.is_repeated
            stats = (
                term.pages,
                term.chars,
                term.link_chars,
                term.checksum,
                term.articles,
            )
            rows.append([term.label, len(term.children), *flags, *stats])
        return rows[::-1]

    @classmethod
    def from_list(cls, rows: list[list]) -> "Term":
        terms = []
        for label, n_children, *values in rows:
            children_start = len(terms) - n_children
            terms[children_start:] = [cls(label, terms[children_start:], *values)]
        return terms[0]

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.label == TEXT:
            body = "#slot" if self.checksum is None else "#constant"
        elif self.label != PAGE and not self.is_group:
            body = f"<{self.label}>{body}</{self.tag}>"
        quantifier = ["", "?", "+", "*"][self.is_optional + 2 * self.is_repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_page_wrapper(html: str) -> tuple[Term, list[str]]:
    """Return a single page's wrapper, with repeats collapsed, and its text blocks."""
    stack = [Term(PAGE)]
    texts = []
    article_checksum = [0]
    boilerplate_depth = 0
    content_depth = 0
    for token in tokenize_html(html):
        if token is END_TAG:
            term = stack.pop()
            boilerplate_depth -= term.is_furniture
            content_depth -= term.tag in _CONTENT_TAGS
            if len(term.children) > 1:
                term.children = _collapse_repeats(term.children)
        elif isinstance(token, TextBlock):
            term, content = Term(TEXT), token.content
            term.chars, term.link_chars, term.articles = (
                len(content),
                token.link_chars,
                article_checksum,
            )
            term.checksum, term.texts = crc32(content.encode()), [len(texts)]
            article_checksum[0] += 0 if boilerplate_depth else term.checksum
            stack[-1].children.append(term)
            texts.append(content)
        else:
            term = _build_element_term(token, is_in_content=content_depth > 0)
            boilerplate_depth += term.is_furniture
            content_depth += token.tag in _CONTENT_TAGS
            stack[-1].children.append(term)
            stack.append(term)
    stack[0].children = _collapse_repeats(stack[0].children)
    return stack[0], texts


def prune_wrapper(wrapper: Term, allowed_names: Set[str]) -> Term:
    """Remove terms with a name outside ``allowed_names``, in place, and return the wrapper."""
    for term in wrapper.walk():
        term.children = [
            child for child in term.children if allowed_names >= set(child.names)
        ]
    return wrapper


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> None:
    """Extend ``wrapper`` in place to match everything ``other`` matches, consuming ``other``."""
    stack = [(wrapper, other)]
    while stack:
        stack += _merge_term(*stack.pop(), same_page)


def _merge_term(wrapper: Term, other: Term, same_page: bool) -> list[tuple[Term, Term]]:
    """Merge ``other`` into ``wrapper`` and return the child pairs that still need merging."""
    wrapper.is_optional |= other.is_optional
    wrapper.is_repeated |= other.is_repeated
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if same_page:
        wrapper.texts += other.texts
    else:
        wrapper.pages += other.pages
    if wrapper.checksum != other.checksum:
        wrapper.checksum, wrapper.articles = None, []
    elif wrapper.checksum is not None and not same_page:
        articles = sorted({*wrapper.articles, *other.articles})
        wrapper.articles = articles[:_MIN_ARTICLES_FOR_CONSTANT]
    if wrapper.label == TEXT:
        return []

    children, pairs = [], []
    for left, right in align_terms(wrapper.children, other.children):
        if left and right:
            pairs.append((left, right))
        else:
            (left or right).is_optional = True
        children.append(left or right)
    wrapper.children = children
    return pairs


def match_terms(
    page_terms: list[Term], wrapper_terms: list[Term]
) -> list[tuple[Term, Term]]:
    """Pair each page term with its matching wrapper term, or with itself if unmatched.

    Terms with page-specific names are excluded from alignment, as they were during induction.
    """
    if _labels(page_terms) == _labels(wrapper_terms):
        return list(zip(page_terms, wrapper_terms))
    known_names = {name for term in wrapper_terms for name in term.names}
    shared_terms = [term for term in page_terms if known_names.issuperset(term.names)]
    pairs = [
        (term, other or term)
        for term, other in align_terms(shared_terms, wrapper_terms)
        if term
    ]
    pairs += [
        (term, term) for term in page_terms if not known_names.issuperset(term.names)
    ]
    positions = {id(term): index for index, term in enumerate(page_terms)}

    def get_position(term: Term) -> int:
        return (
            positions[id(term)]
            if id(term) in positions
            else get_position(term.children[0])
        )

    return sorted(pairs, key=lambda pair: get_position(pair[0]))


def align_terms(
    left: list[Term], right: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two term sequences by label, pairing unmatched terms with None."""
    if _labels(left) == _labels(right):
        return zip(left, right)
    left, right = _wrap_matching_groups(left, right), _wrap_matching_groups(right, left)
    runs = [
        *find_common_runs(_labels(left), _labels(right)),
        (len(left), len(right), 0),
    ]
    pairs, left_end, right_end = [], 0, 0
    for left_start, right_start, length in runs:
        pairs += [(term, None) for term in left[left_end:left_start]]
        pairs += [(None, term) for term in right[right_end:right_start]]
        left_end, right_end = left_start + length, right_start + length
        pairs += zip(left[left_start:left_end], right[right_start:right_end])
    return pairs


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _build_element_term(start_tag: StartTag, is_in_content: bool) -> Term:
    """Build a term labelled by its tag and first name, omitting digits, which vary by page."""
    tag, attributes = start_tag
    if not attributes and tag != "header":
        return Term(tag, [], tag in _BOILERPLATE_TAGS)
    names, is_hidden = _parse_attribute_names(attributes)
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    for words in names:
        if _LAYOUT_WORDS.isdisjoint(words):
            boilerplate_markers |= _BOILERPLATE_WORDS.intersection(words)
    if "header" in boilerplate_markers and is_in_content:
        boilerplate_markers.remove("header")
    boilerplate_markers |= {"hidden"} if is_hidden else set()
    name = "-".join(sorted(boilerplate_markers - {tag}) or (names[0] if names else ()))
    return Term(
        f"{tag}.{name}" if name else tag, is_furniture=bool(boilerplate_markers)
    )


def _parse_attribute_names(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words in each class, id and role, and whether the element is hidden."""
    values = {
        name.lower(): "".join(rest)
        for name, *rest in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ], is_hidden


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive term sequences with identical labels into a single repeated term."""
    for period in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * period:
            break
        labels, collapsed, start = _labels(terms), [], 0
        while start < len(terms):
            pattern = labels[start : start + period]
            end = start + period
            while labels[end : end + period] == pattern:
                for first, repeat in zip(
                    terms[start : start + period], terms[end : end + period]
                ):
                    generalise(first, repeat, same_page=True)
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed.append(_repeated(terms[start : start + period]))
                start = end
        terms = collapsed
    return terms


def _repeated(terms: list[Term]) -> Term:
    if len(terms) == 1:
        terms[0].is_repeated = True
        return terms[0]
    return Term(
        f"({' '.join(_labels(terms))})", terms, is_repeated=True, pages=terms[0].pages
    )


def _wrap_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Wrap single occurrences of groups that are repeated only in ``other_terms``."""
    for group in other_terms:
        if group.is_group and group.label not in _labels(terms):
            labels = _labels(terms)
            pattern = _labels(group.children)
            for start in range(len(terms)):
                end = start + len(pattern)
                if labels[start:end] == pattern:
                    terms = [*terms[:start], _repeated(terms[start:end]), *terms[end:]]
                    break
    return terms
