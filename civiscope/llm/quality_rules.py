"""Quality rules that measure repetition within a document.

A suffix array over a document's words makes identical passages adjacent. The innermost
longest-common-prefix (LCP) interval around a suffix gives the longest repeat that starts there, and
those that cannot be extended to the left are the maximal repeats. Unlike fixed n-gram counts, this
detects repeats of every length at once. Documents are evaluated during the scan, with no shuffle.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiscope.llm.corpus import unique_column_name
from civiscope.llm.texts import apply_text_udf, run_offsets
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
    "longest_repeat_chars",
)

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_COMPARISON_BATCH_WORDS = 2**20


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_repeat_words: int = 5,
    max_covered_fraction: float = 0.4,
    max_repeat_chars: int = 500,
) -> DataFrame:
    """Add quality measures and two pass/fail flags. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside any repeat of three or more words;
    - ``covered_chars``: word characters inside maximal repeats of at least ``min_repeat_words``
      words, including first occurrences;
    - ``longest_repeat_chars``: word characters in the longest such repeat;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` in repeats;
    - ``kept``: not ``base_failed``, at most ``max_covered_fraction`` of ``word_chars`` covered,
      and no repeat longer than ``max_repeat_chars``.

    Null or blank text gets 0 for every measure and is not kept. Rows are evaluated independently,
    so duplicate documents do not count as repeats. Columns with other names pass through.
    """
    temp_col = unique_column_name(documents, "measures")
    measures = apply_text_udf(
        partial(_compute_measures, min_repeat_words=min_repeat_words),
        ", ".join(f"{measure} long" for measure in MEASURES),
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    within_repeat_limits = (
        F.col("covered_chars") <= max_covered_fraction * word_chars
    ) & (F.col("longest_repeat_chars") <= max_repeat_chars)
    return (
        documents.withColumn(temp_col, measures)
        .withColumns({measure: F.col(temp_col)[measure] for measure in MEASURES})
        .drop(temp_col)
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
        )
    )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last token must be unique.

    Uses prefix doubling, sorting only the suffixes that are still tied in each pass.
    """
    suffix_array = np.arange(len(tokens))
    rank = np.empty(len(tokens), np.int64)
    tied = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = np.append(True, np.diff(keys[key_order]) != 0)
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * len(tokens)
            + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(tokens: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest-common-prefix length of each sorted suffix and its predecessor.

    For adjacent suffixes preceded by the same token, the LCP is one less than that of the pair one
    position earlier in the text. Only the remaining pairs are compared, in windows of doubling size.
    """
    curr, prev = suffix_array[1:], suffix_array[:-1]
    must_compare = (tokens[curr] == tokens[prev]) & (
        tokens[curr - 1] != tokens[prev - 1]
    )
    curr, prev = curr[must_compare], prev[must_compare]
    positions = np.arange(len(tokens))
    match_ends, n_matched = positions.copy(), 1
    while len(curr):
        window = n_matched + np.arange(
            max(1, min(n_matched, _COMPARISON_BATCH_WORDS // len(curr)))
        )
        curr_tokens, prev_tokens = (
            tokens.take(pos[:, None] + window, mode="clip") for pos in (curr, prev)
        )
        mismatches = curr_tokens != prev_tokens
        has_mismatch = mismatches.any(axis=1)
        match_ends[curr[has_mismatch]] += n_matched + mismatches[has_mismatch].argmax(
            axis=1
        )
        curr, prev, n_matched = (
            curr[~has_mismatch],
            prev[~has_mismatch],
            n_matched + len(window),
        )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def find_maximal_repeats(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of repeated spans not contained in a longer repeat."""
    suffix_array = build_suffix_array(tokens)
    lcp = build_lcp_array(tokens, suffix_array)
    interval_depth = np.empty_like(lcp)
    interval_depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    is_left_maximal = interval_depth >= np.append(0, interval_depth[:-1])
    starts = np.flatnonzero(is_left_maximal & (interval_depth > 0))
    return starts, starts + interval_depth[starts]


def _compute_measures(texts: list[bytes], min_repeat_words: int) -> pa.Array:
    tokens, lengths = _encode_words(texts)
    text_offsets = run_offsets(lengths)
    word_lengths = np.insert(_word_lengths(texts), np.cumsum(lengths - 1), 0)
    starts, ends = find_maximal_repeats(tokens)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        span_ends = np.zeros(len(tokens), np.int64)
        span_ends[starts] = np.where(ends - starts >= min_length, ends, 0)
        return np.maximum.accumulate(span_ends) > np.arange(len(tokens))

    char_offsets = run_offsets(word_lengths)
    repeat_chars = np.zeros(len(tokens), np.int64)
    is_long = ends - starts >= min_repeat_words
    repeat_chars[starts] = (char_offsets[ends] - char_offsets[starts]) * is_long
    columns = [
        lengths - 1,
        np.add.reduceat(word_lengths, text_offsets),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        np.add.reduceat(
            build_repeat_mask(SHORT_REPEAT_WORDS), text_offsets, dtype=np.int64
        ),
        np.add.reduceat(
            word_lengths * build_repeat_mask(min_repeat_words), text_offsets
        ),
        np.maximum.reduceat(repeat_chars, text_offsets),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(col, pa.int64()) for col in columns], MEASURES
    )


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each.

    A word's id is the position of its first occurrence in the same text, and each text ends with a
    unique sentinel. No two texts share a token, so one suffix array can cover a whole slice.
    """
    positions, tokens = count(), []
    for text in texts:
        word_ids = {}
        tokens.append(
            np.fromiter(map(word_ids.setdefault, [*text.split(), None], positions), int)
        )
    return np.concatenate(tokens), np.array(
        [len(text_tokens) for text_tokens in tokens]
    )


def _word_lengths(texts: list[bytes]) -> np.ndarray:
    """Return the length of each word in code points."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    lead_bytes = data[(data & 0xC0) != 0x80]
    is_space = (lead_bytes == 32) | ((lead_bytes >= 9) & (lead_bytes <= 13))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return word_boundaries[1::2] - word_boundaries[::2]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
