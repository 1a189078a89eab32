"""Test SimHash clustering against a brute-force comparison of all fingerprint pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from civiscope.llm import jobs
from civiscope.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from civiscope.storage.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    has_shuffle,
    make_document_rows,
    prose,
    read,
    sort_rows,
    generate_words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 4] for i in range(max(1, len(tokens) - 3))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_all_pairs(fingerprints, max_distance=4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    close_pairs = (
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, close_pairs)


def expected_rows(ids_and_texts) -> list[tuple]:
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in ids_and_texts]
    groups = cluster_by_all_pairs([fp for _, fp in rows])

    def min_doc_id(fp):
        ids = (
            other_id
            for other_id, other_fp in rows
            if other_fp in groups[fp] and other_id is not None
        )
        return min(ids, default=None)

    return [(doc_id, fp, min_doc_id(fp)) for doc_id, fp in rows]


def make_near_duplicates() -> list[tuple]:
    original = generate_words("original", 600)
    variants = [
        " ".join([*original[:i], "edit", *original[i + 1 :]]) for i in range(0, 600, 40)
    ]
    short_texts = ["A b", "a\tB", "É", "é", "a b c d e"]
    return (
        make_document_rows(
            [*variants, *[prose("copied")] * 20, *map(prose, range(20)), *short_texts]
        )
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 1000), (4, 8), (3, 50), (1, 50)]
)
def test_connected_components_match_all_pairs_reference(
    spark, max_distance, block_size
):
    rng, unsigned = random.Random(block_size), set()

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]:
        unsigned |= {
            base,
            flip_bits(base, max_distance),
            flip_bits(base, max_distance + 1),
        }
    unsigned |= {flip_bits(12345, rng.randrange(8)) for _ in range(300)}
    signed = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints, max_distance, block_size).collect()
    assert find_connected_components(signed, edges) == cluster_by_all_pairs(
        signed, max_distance
    )
    assert len(edges) < 3 * len(signed)


def test_splitting_large_blocks_preserves_all_close_pairs():
    rng = np.random.default_rng(0)
    originals = rng.integers(2**43, size=700, dtype=np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(43, size=(5, 700), dtype=np.uint64)
    )
    fingerprints = np.unique([originals, originals ^ flip_masks])
    nodes = np.arange(len(fingerprints))
    batches = list(find_close_pairs(fingerprints, nodes, np.zeros_like(nodes), 4))
    expected = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    )
    actual = {frozenset(pair) for a, b in batches for pair in zip(a, b)}
    assert actual == set(map(frozenset, expected))
    assert len(batches) < len(fingerprints) / 10


def test_groups_match_reference_on_near_duplicates_and_edge_cases(
    spark, each_join, tiny_arrow_batches
):
    rows = make_near_duplicates()
    actual = near_duplicate_groups(make_dataframe(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual
    ) == sort_rows(expected_rows(row[:2] for row in rows))


def test_dedup_keeps_exactly_one_row_per_group(spark, each_join):
    rows = make_near_duplicates()
    deduplicated = drop_near_duplicates(make_dataframe(spark, rows)).collect()
    expected = expected_rows(row[:2] for row in rows)
    groups = cluster_by_all_pairs([fp for _, fp, _ in expected])
    canonical_docs = {
        (min(groups[fp]), canonical_id) for _, fp, canonical_id in expected
    }
    actual = [
        (min(groups[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated
    ]
    assert sort_rows(actual) == sort_rows(canonical_docs)
    assert set(map(tuple, deduplicated)) < set(rows)


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark):
    rows = make_document_rows([prose(0), prose(1), prose(0)])
    deduplicated = drop_near_duplicates(materialize(make_dataframe(spark, rows)))
    assert not has_shuffle(deduplicated)
    assert sort_rows(deduplicated.collect()) == rows[:2]


def test_job_output_matches_reference(spark, small_dir):
    expected = expected_rows(
        (row["doc_id"], row["text"]) for row in read(small_dir, "documents")
    )
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
    assert sort_rows(jobs.simhash_groups(spark, small_dir).collect()) == sort_rows(
        (doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected
    )
