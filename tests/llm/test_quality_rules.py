"""Test repetition metrics against a brute-force comparison of all position pairs in a text."""

import random
import re
from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from civiscope.llm import jobs
from civiscope.llm.quality_rules import (
    MEASURES,
    apply_quality_rules,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    read,
    sort_rows,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    trigram_positions = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_positions[tuple(words[i : i + 3])].append(i)

    def lcp_length(a, b):
        length = 0
        while (
            max(a, b) + length < len(words) and words[a + length] == words[b + length]
        ):
            length += 1
        return length

    repeats = [
        range(a, a + max(lcp_length(a, b) for b in positions if b != a))
        for positions in trigram_positions.values()
        for a in positions
        if len(positions) > 1
    ]
    long_repeats = [repeat for repeat in repeats if len(repeat) >= 5]
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(set().union(*repeats)),
        sum(len(words[i]) for i in set().union(*long_repeats)),
        max((sum(len(words[i]) for i in repeat) for repeat in long_repeats), default=0),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_reference(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda i: tokens[i:])
    suffix_array = build_suffix_array(np.array(tokens))
    assert suffix_array.tolist() == expected
    assert build_lcp_array(np.array(tokens), suffix_array).tolist() == [0] + [
        len(commonprefix([tokens[a:], tokens[b:]])) for a, b in pairwise(expected)
    ]


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(
    spark, tiny_arrow_batches
):
    rng = random.Random(0)
    fragments = ["a ", "a ", "bé ", "#|\n", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(150)]
    rows = make_document_rows([*texts, "go " * 300, "x y z", "x y z"]) + EDGE_CASE_ROWS
    actual = (
        apply_quality_rules(make_dataframe(spark, rows))
        .select("doc_id", *MEASURES)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], *reference_metrics(row[1])) for row in rows
    )


def test_thresholds_are_inclusive(spark):
    def make_text(n_words, *repeat_lengths):
        """Build a text of four-character words with one duplicated passage per given length."""
        unique_words = (f"w{i:03}" for i in range(n_words))
        words = []
        for length in repeat_lengths:
            words += 2 * [next(unique_words) for _ in range(length)]
        return " ".join([*words, *unique_words][:n_words])

    expected = {
        make_text(49): (True, False),
        make_text(50): (False, True),
        make_text(100, 3, 3, 3, 4, 4, 4, 4): (False, True),
        make_text(100, 3, 3, 4, 4, 4, 4, 4): (True, False),
        make_text(100, 10, 10): (False, True),
        make_text(100, 10, 11): (False, False),
        make_text(1000, 125): (False, True),
        make_text(1000, 126): (False, False),
        None: (True, False),
    }
    actual = apply_quality_rules(
        make_dataframe(spark, make_document_rows(expected))
    ).collect()
    assert {row.text: (row.base_failed, row.kept) for row in actual} == expected


def test_job_keeps_high_quality_documents_meeting_min_length(spark, medium_dir):
    high_quality_ids = {
        row["doc_id"] for row in read(medium_dir, "labels") if row["quality"]
    }
    actual = jobs.repetition_rules(spark, medium_dir).collect()
    kept_flags = [
        row.kept
        for row in actual
        if row.doc_id in high_quality_ids and row.n_words >= 50
    ]
    assert len(actual) == len(read(medium_dir, "documents"))
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0
