"""Test that packing preserves tokens exactly, and compare the genetic search with best fit."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiscope.llm import jobs
from civiscope.llm.genetic import Island
from civiscope.llm.packing import (
    EvolutionConfig,
    assign_sequences,
    pack_documents,
    run_epoch,
)
from civiscope.llm.tokens import Encoder, Vocabulary, default_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    read,
    sort_rows,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Vocabulary.load(default_tokenizer_file()))


def reference_chunks(
    tokenizer: Tokenizer, doc_id: int | None, text: str | None
) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = sorted(range(len(ids), 0, -2048))
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            crc32(np.array(ids[start:end], "<u4").tobytes()),
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate triplets of item sizes that each sum to 1,000, a known hard case for best fit."""
    rng, sizes = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    return np.array(sizes, np.int32)


edge_case_fragments = st.sampled_from(
    [" ", " ", "\n", "\xa0", "　", "\x1c", "'s", "é", "7", "<|endoftext|>"]
)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(edge_case_fragments | st.text(max_size=3), max_size=12).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_bmp_character_encoding_matches_reference_tokenizer(library, encoder):
    text = " ".join(f"a{chr(code_point)}'s" for code_point in range(0xD800))
    (actual,) = encoder.encode(pa.array([text]))
    assert actual.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("unit", ["a", " ", "\n"])
def test_encodes_long_text_without_word_boundaries(library, encoder, unit):
    (actual,) = encoder.encode(pa.array([unit * 1_000_000]))
    assert (
        actual.tolist()
        == library.encode(unit * 1_000_000, add_special_tokens=False).ids
    )


def test_falls_back_to_library_for_unsupported_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (actual,) = Encoder(Vocabulary.load(path)).encode(pa.array(["Two  Words"]))
    expected = Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False)
    assert actual.tolist() == expected.ids


def test_crossover_inherits_full_bins_and_assigns_every_item_once():
    island = Island(make_triplet_sizes(40), 1000, np.random.default_rng(0))
    (recipient,), donor = island.founders(1), np.arange(120, dtype=np.int32) // 3
    child = island.crossover(recipient, donor)
    bin_loads = np.bincount(child, island.sizes)
    assert child.min() == 0 and 0 < bin_loads.min() and bin_loads.max() <= 1000
    assert (
        (bin_loads == 1000).sum()
        >= 16
        > (np.bincount(recipient, island.sizes) == 1000).sum()
    )


def test_best_packing_migrates_to_next_island():
    sizes = make_triplet_sizes(20)
    optimal = np.arange(60, dtype=np.int32) // 3
    population = {"shard": [0, 0], "island": [2, 2], "sizes": [sizes] * 2}
    population["bins"] = [np.arange(60, dtype=np.int32), optimal]
    evolved = run_epoch(
        pa.table(population), 1000, EvolutionConfig(islands=3), epoch=1
    ).to_pylist()
    assert [row["bins"] for row in evolved if row["island"] == 0] == [optimal.tolist()]


def test_genetic_search_outperforms_best_fit_on_triplets(spark):
    sizes = make_triplet_sizes(80)
    island = Island(sizes, 1000, np.random.default_rng(0))
    n_best_fit_bins, _ = island.cost(*island.founders(1))
    chunks_df = spark.createDataFrame(
        pa.table({"length": sizes, "item": np.arange(len(sizes))})
    )
    assignments = assign_sequences(
        chunks_df, 1000, EvolutionConfig(generations=150)
    ).collect()
    assert sorted(row.item for row in assignments) == list(range(len(sizes)))
    assert count_sequences(assignments, 1000) - 80 <= (n_best_fit_bins - 80) / 2


def test_packs_boundary_lengths_and_edge_cases_across_shards(
    spark, library, tiny_arrow_batches
):
    lengths = [2046, 2047, 2048, 4095, 4096, *range(0, 2000, 37)]
    rows = make_document_rows(" a" * length for length in lengths) + EDGE_CASE_ROWS
    config = EvolutionConfig(shard_pieces=20, generations=5)
    packed = pack_documents(
        make_dataframe(spark, rows), with_ids=True, evolution=config
    ).collect()
    expected = [chunk for row in rows for chunk in reference_chunks(library, *row[:2])]
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    assert all(crc32(row.ids) == row.ids_crc32 for row in packed)
    assert count_sequences(packed, 2048) < len(packed)


def test_job_produces_near_optimal_packing(spark, library, medium_dir):
    documents = [(row["doc_id"], row["text"]) for row in read(medium_dir, "documents")]
    expected = [chunk for row in documents for chunk in reference_chunks(library, *row)]
    packed = jobs.sequence_packing(spark, medium_dir).collect()
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    assert count_sequences(packed, 2048) <= sum(row.length for row in packed) / 2048 + 2
