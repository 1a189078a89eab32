"""Test suffix sorting against a naive sort and repeat removal against sliding-window counts."""

import os
import random
from collections import Counter
from hashlib import sha256, shake_128
from itertools import groupby, pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiscope.llm import jobs, suffix_dedup, suffix_runs
from civiscope.llm.anchors import Anchors
from civiscope.llm.suffix_dedup import remove_repeats
from civiscope.llm.suffix_runs import common_prefix, merge_runs, read_run, write_run
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    prose,
    read,
    sort_rows,
)


def reference_remove_repeats(
    texts: list[bytes], window: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        spans = [
            list(span)
            for is_repeat, span in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        remaining = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append(([(span[0], span[-1] + 1) for span in spans], remaining))
    return results


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_repeats(make_dataframe(spark, rows), window, **options).collect()
    expected = reference_remove_repeats(
        [(text or "").encode() for _, text, _ in rows], window
    )
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == sort_rows((row[0], *result) for row, result in zip(rows, expected))


short_strings = st.text("ab\0", max_size=6).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(short_strings, short_strings), min_size=1), max_size=9)
)
def test_runs_round_trip_and_merge_in_order_with_lcp_lengths(runs):
    runs = [
        sorted((*strings, [-run_index, 2**63 - 1, i]) for i, strings in enumerate(run))
        for run_index, run in enumerate(runs)
    ]
    merged = list(merge_runs([read_run(write_run(run)) for run in runs]))
    sort_keys = [suffix[0] for _, suffix in merged]
    assert sorted(suffix for _, suffix in merged) == sorted(sum(runs, []))
    assert sort_keys == sorted(sort_keys)
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sort_keys])
    ]


def test_common_prefix_is_compared_once_per_run_not_per_suffix():
    prefix, start_offsets = b"p" * 100, []
    runs = [
        write_run((prefix + bytes([i, run_index]), b"", (0, 0, 0)) for i in range(50))
        for run_index in range(8)
    ]

    def common_prefix_spy(a, b, known=0):
        start_offsets.append(known)
        return common_prefix(a, b, known)

    with patch.object(suffix_runs, "common_prefix", common_prefix_spy):
        assert len(list(merge_runs(list(map(read_run, runs))))) == 400
    assert sum(offset < len(prefix) for offset in start_offsets) == len(runs) - 1


@pytest.mark.parametrize("window", [1, 7, 18])
def test_random_binary_alphabet_texts_match_reference(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\0", k=rng.randrange(4 * window)))
        for _ in range(window**2)
    ]
    assert_matches_reference(
        spark, make_document_rows([*texts, "z"]), window, text_bytes_per_range=500
    )


def test_repeats_at_threshold_within_documents_and_in_edge_case_rows(
    spark, tiny_arrow_batches
):
    passage = shake_128().hexdigest(300)
    long_text = EDGE_CASE_ROWS[-1][1]
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"({passage[200:400]})",
        passage[200:400],
        f"{passage[400:]} and again {passage[400:]}",
        "a" * 200,
        "b" * 201,
        "é" + "xy" * 5000 + "è",
        long_text[50_000:70_000],
        *[prose("copied")] * 40,
    ]
    with patch.object(suffix_dedup, "_SUFFIXES_SORTED_AT_ONCE", 500):
        assert_matches_reference(
            spark,
            make_document_rows(texts) + EDGE_CASE_ROWS,
            200,
            text_bytes_per_range=20_000,
        )


def test_frequent_passages_with_hash_partitioned_ranges(spark):
    texts = [
        f"{prose(i, i % 9)} {prose('shared', 25 + i % 9)} {prose(-i, 3)}"
        for i in range(300)
    ]
    with patch.object(suffix_dedup, "_MAX_SPLITTERS", 4):
        assert_matches_reference(
            spark, make_document_rows(texts), 200, text_bytes_per_range=5_000
        )


@pytest.mark.parametrize("n_tasks", ["1", "7"])
def test_two_level_shuffle_matches_reference(spark, tiny_arrow_batches, n_tasks):
    texts = [f"{prose(i)} {prose(i % 40)} {prose(-i)}" for i in range(100, 400)]
    rows = (
        make_document_rows([*texts, *[prose("copied")] * 200, "ab" * 3000])
        + EDGE_CASE_ROWS
    )
    with (
        patch.multiple(suffix_dedup, _MAX_SPLITTERS=3, _SUFFIXES_SORTED_AT_ONCE=300),
        support.settings(spark, {"spark.sql.shuffle.partitions": n_tasks}),
    ):
        assert_matches_reference(spark, rows, 200, text_bytes_per_range=20_000)


def test_intermediate_merge_combines_runs_and_deduplicates_suffixes():
    plan = suffix_dedup._SortPlan(Anchors(200), splitters=[], ways=8)
    task_batches = [
        pa.record_batch(
            {"id": [n, -n], "digest": [0, 0], "text": [prose(n).encode(), duplicate]}
        )
        for n, duplicate in enumerate([prose("copied").encode()] * 100, 1)
    ]
    run_batches = [
        runs
        for batch in task_batches
        for runs in suffix_dedup._build_sorted_runs(plan, [batch])
    ]
    (merged,) = suffix_dedup._merge_intermediate_runs(plan, run_batches)

    def count_suffixes(*batches):
        runs = pa.concat_batches(batches)["run"].to_pylist()
        return Counter(suffix[:2] for run in runs for _, suffix in read_run(run))

    assert (len(run_batches), len(merged)) == (100, 8)
    assert max(count_suffixes(*run_batches).values()) == 100
    assert count_suffixes(merged) == dict.fromkeys(count_suffixes(*run_batches), 1)


def test_avoiding_anchors_in_frequent_passage_reduces_skew():
    passage = prose("shared", 30).encode()[:190]
    texts = [
        f"{prose(n, 20)}%s{prose(-n, 20)}".encode() % passage for n in range(1, 301)
    ]

    def max_group_size(anchors):
        return max(
            Counter(anchor[2][: anchors.core] for anchor in anchors.of(texts)).values()
        )

    default_anchors = Anchors(200)
    assert max_group_size(default_anchors) > 250
    assert (
        max_group_size(default_anchors.avoiding(default_anchors.core_hashes(passage)))
        < 100
    )


def test_job_output_matches_reference(spark, small_dir):
    documents = read(small_dir, "documents")
    texts = [row["text"].encode() for row in documents]
    expected = [
        (
            row["doc_id"],
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for row, text, (spans, remaining) in zip(
            documents, texts, reference_remove_repeats(texts, 200)
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(jobs.suffix_dedup(spark, small_dir).collect()) == sort_rows(
        expected
    )
