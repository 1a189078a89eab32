"""Main-text extraction from HTML using per-host wrapper induction.

A first pass finds the element names that recur on each host. Each task then aligns its pages into
one partial wrapper per host. Wrappers can be generalised the same way as pages, so they are merged
in two stages and no task needs all of a host's pages, however large the host. Finally, each page
is aligned with its host's wrapper to separate template text from variable slots, and article
slots from link-heavy ones.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_list,
    explode,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from civiscope.llm.corpus import broadcast_if_small, text_or_empty, unique_column_name
from civiscope.llm.wrappers import (
    PAGE,
    TEXT,
    Term,
    match_terms,
    generalise,
    prune_wrapper,
    build_page_wrapper,
)
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_WRAPPER_SCHEMA = "host string, wrapper string"
_PROSE_TAGS = frozenset([TEXT, *"blockquote h1 h2 h3 h4 h5 h6 p pre".split()])
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_RECORD_TAGS = frozenset("article div li".split())

_HOSTS_IN_MEMORY = 256
_MERGES_PER_HOST = 64
_DOMINANT_CHILD_RATIO = 0.6
_LISTING_WEIGHT = 0.1
_MENU_LINK_DENSITY = 0.8


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` from the ``url`` and ``html`` of all pages.

    A wrapper captures all structure that a host's pages can share. It omits only elements whose
    name occurs on a single page: nothing else would align with them, so they add no information.
    """
    host_pages = pages.select(
        url_host().alias("host"), _valid_utf8_html().alias("html")
    ).where("host != ''")
    n_bytes = octet_length("host") + octet_length("names")
    partial_wrappers = (
        host_pages.join(
            broadcast_if_small(_find_recurring_names(host_pages), n_bytes),
            "host",
            "left",
        )
        .mapInArrow(_infer_page_wrappers, _WRAPPER_SCHEMA)
        .withColumn("merge", spark_partition_id() % _MERGES_PER_HOST)
    )
    return (
        partial_wrappers.repartition("host", "merge")
        .drop("merge")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_merge_serialized_wrappers, _WRAPPER_SCHEMA)
        .repartition("host")
        .sortWithinPartitions("host", "wrapper")
        .mapInArrow(_merge_serialized_wrappers, _WRAPPER_SCHEMA)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text``: the article's blocks in page order, one per line, with whitespace collapsed.

    ``wrappers`` are inferred from ``pages`` if not provided. A page with a null ``url`` or no host
    wrapper is processed on its own. Null or empty ``html`` and boilerplate-only pages produce empty
    text. Duplicate pages do not cause their article to be classified as template text.
    """
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).toDF(
        host_col, wrapper_col
    )
    n_bytes = octet_length(host_col) + octet_length(wrapper_col)
    return (
        pages.withColumn(host_col, url_host())
        .join(broadcast_if_small(wrappers, n_bytes), host_col, "left")
        .withColumn(
            "text",
            arrow_udf(_extract_text_batch, "string")(_valid_utf8_html(), wrapper_col),
        )
        .drop(host_col, wrapper_col)
    )


def url_host() -> Column:
    """Extract the lowercase host from ``url``, or an empty string if there is none."""
    host_pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(text_or_empty("url"), host_pattern, 1))


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _find_recurring_names(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with the space-separated ``names`` found on multiple distinct pages."""
    name = explode(arrow_udf(_extract_page_names, "array<string>")("html"))
    return (
        pages.select("host", xxhash64("html").alias("page"), name.alias("name"))
        .groupBy("host", "name")
        .agg((F.min("page") != F.max("page")).alias("recurs"))
        .where("recurs")
        .groupBy("host")
        .agg(array_join(collect_list("name"), " ").alias("names"))
    )


def read_wrapper(stored: str | None) -> Term:
    return Term.from_list(json.loads(stored)) if stored else Term(PAGE)


def extract_page_text(html: str, wrapper: Term) -> str:
    """Extract the slot text from the container holding most of the page's non-template prose."""
    page, texts = build_page_wrapper(html)
    _unmark_content_ancestors(page, page_chars=sum(map(len, texts)))
    weights = _compute_term_weights(page, wrapper)
    slots = _iter_content_terms(_find_content_container(page, weights), weights)
    return "\n".join(
        texts[index] for index in sorted(i for slot in slots for i in slot.texts)
    )


def _totals(terms: list[Term], value_fn: Callable[[Term], int]) -> dict[int, int]:
    """Sum ``value_fn`` over each term and its listed descendants. Parents must be listed first."""
    totals: dict[int, int] = {}
    for term in reversed(terms):
        totals[id(term)] = value_fn(term) + sum(
            totals.get(id(child), 0) for child in term.children
        )
    return totals


def _unmark_content_ancestors(page: Term, page_chars: int) -> None:
    """Clear the boilerplate flag on containers that hold the title and most of the text.

    Such a container encloses the article, even if it is a ``<form>``.
    """
    terms = list(page.walk())
    n_titles = _totals(terms, lambda term: term.tag in ("h1", "main"))
    n_chars = _totals(terms, lambda term: term.chars)
    for term in terms:
        if (
            term.tag in _CONTAINER_TAGS
            and n_titles[id(term)]
            and 2 * n_chars[id(term)] > page_chars
        ):
            term.is_furniture = False


def _slot_weight(text: Term, slot: Term, parent: Term, is_in_article: bool) -> float:
    """Weight a slot by its mean non-link characters per page. Template text and menus get 0.

    The title and plain paragraphs of an ``<article>`` are kept even if constant across the host.
    """
    is_link_heavy = all(
        term.link_chars > _MENU_LINK_DENSITY * term.chars for term in (slot, text)
    )
    if is_link_heavy and parent.tag not in _PROSE_TAGS:
        return 0
    is_template = slot.is_constant and slot.checksum == text.checksum
    if is_template and not (parent.label in ("h1", "p") and is_in_article):
        return 0
    return 1 + (slot.chars - slot.link_chars) / slot.pages


def _compute_term_weights(page: Term, wrapper: Term) -> dict[int, float]:
    """Weight each term of a page by its non-template prose, according to the host's wrapper.

    Repeated multi-field records, such as comments and teasers, are down-weighted.
    """
    weights: dict[int, float] = {}
    stack = [(page, wrapper, page, False)]
    internal_terms = []
    while stack:
        term, wrapper_term, parent, is_in_article = stack.pop()
        if term.is_furniture:
            weights[id(term)] = 0
        elif term.label == TEXT:
            weights[id(term)] = _slot_weight(term, wrapper_term, parent, is_in_article)
        else:
            pairs = match_terms(term.children, wrapper_term.children)
            term.children = [child for child, _ in pairs]
            context = (
                parent if term.is_group else term
            ), is_in_article or term.tag == "article"
            stack += [(*pair, *context) for pair in pairs]
            internal_terms.append((term, wrapper_term))
    for term, wrapper_term in reversed(internal_terms):
        field_weights = [
            weights[id(child)] for child in term.children if weights[id(child)]
        ]
        is_listing = (
            wrapper_term.is_repeated
            and term.tag in _RECORD_TAGS
            and len(field_weights) > 1
        )
        weights[id(term)] = sum(field_weights) * (_LISTING_WEIGHT if is_listing else 1)
    return weights


def _find_content_container(term: Term, weights: dict[int, float]) -> Term:
    """Find the content container by descending towards an ``<article>`` or a dominant child."""
    terms = list(_iter_content_terms(term, weights))
    n_content_tags = _totals(terms, lambda node: node.tag in ("article", "main"))
    n_titles = _totals(terms, lambda node: node.tag == "h1")
    while term.tag != "article":
        children = [child for child in term.children if weights[id(child)]]
        best = max(children, key=lambda child: weights[id(child)], default=None)
        if not best or best.tag not in _CONTAINER_TAGS:
            break
        if not n_content_tags[id(best)]:
            siblings = [child for child in children if child is not best]
            has_title = any(n_titles[id(sibling)] for sibling in siblings)
            has_prose = any(sibling.tag not in _CONTAINER_TAGS for sibling in siblings)
            is_dominant = weights[id(best)] >= _DOMINANT_CHILD_RATIO * weights[id(term)]
            if has_title or has_prose or not is_dominant:
                break
        term = best
    return term


def _iter_content_terms(term: Term, weights: dict[int, float]) -> Iterator[Term]:
    """Yield the term and its descendants, skipping zero-weight subtrees."""
    stack = [term]
    while stack:
        term = stack.pop()
        if weights[id(term)]:
            yield term
            stack += term.children


def _merge_wrappers_by_host(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host in a bounded buffer.

    Emits one wrapper per host provided the input is grouped by host or all hosts fit in the buffer.
    """
    by_host: dict[str, Term] = {}

    def flush() -> pa.RecordBatch:
        serialized = [
            json.dumps(term.to_list(), separators=(",", ":"))
            for term in by_host.values()
        ]
        batch = pa.record_batch({"host": list(by_host), "wrapper": serialized})
        by_host.clear()
        return batch

    for host, wrapper in wrappers:
        if host in by_host:
            generalise(by_host[host], wrapper)
            continue
        if len(by_host) == _HOSTS_IN_MEMORY:
            yield flush()
        by_host[host] = wrapper
    if by_host:
        yield flush()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[str | None]]:
    for batch in batches:
        yield from ([value.as_py() for value in row] for row in zip(*batch.columns))


def _extract_page_names(htmls: pa.Array) -> pa.Array:
    pages = (build_page_wrapper(html.as_py())[0] for html in htmls)
    names = [
        list({name for term in page.walk() for name in term.names}) for page in pages
    ]
    return pa.array(names, pa.list_(pa.string()))


def _infer_page_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_names = lru_cache(_HOSTS_IN_MEMORY)(
        lambda names: frozenset((names or "").split())
    )
    return _merge_wrappers_by_host(
        (host, prune_wrapper(build_page_wrapper(html)[0], parse_names(names)))
        for host, html, names in _iter_rows(batches)
    )


def _merge_serialized_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_wrappers_by_host(
        (host, read_wrapper(serialized)) for host, serialized in _iter_rows(batches)
    )


def _extract_text_batch(htmls: pa.Array, stored_wrappers: pa.Array) -> pa.Array:
    read_cached = lru_cache(_HOSTS_IN_MEMORY)(read_wrapper)
    pairs = zip(htmls, stored_wrappers)
    texts = (
        extract_page_text(html.as_py(), read_cached(serialized.as_py()))
        for html, serialized in pairs
    )
    return pa.array(texts, pa.string(), size=len(htmls))
