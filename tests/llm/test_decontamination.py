"""Test the prefix-filtered decontamination join against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from civiscope.llm import jobs, plain_sql
from civiscope.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    prose,
    sort_rows,
    generate_words,
)
from tests.support import assert_same_rows, query

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination_marks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram, marks = defaultdict(set), []
    for item_id, text in items:
        item_tokens = reference_tokenize(text)
        for offset in range(max(1, len(item_tokens) - 9) if item_tokens else 0):
            item_ids_by_ngram[item_tokens[offset : offset + 10]].add(item_id)
    for doc_id, text, _ in rows:
        doc_tokens = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(doc_tokens)):
            for end in range(start + 1, min(start + 10, len(doc_tokens)) + 1):
                if doc_tokens[start:end] in item_ids_by_ngram:
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids_by_ngram[doc_tokens[start:end]]
        marks.append(
            (doc_id, len(doc_tokens), len(hit_positions), sorted(matched_ids - {None}))
        )
    return marks


def assert_matches_reference(spark, rows, items, **options):
    marked_df = mark_contamination(
        make_dataframe(spark, rows),
        make_dataframe(spark, items, ITEM_SCHEMA),
        **options
    )
    actual = marked_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sort_rows(actual) == sort_rows(reference_contamination_marks(rows, items))


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    question = generate_words("question", 30)
    items = [
        (10, " ".join(question)),
        (9, "; ".join(question[15:])),
        (9, "Élan vital"),
        (2, "SOLITARY"),
        (3, "q r s t u v w"),
        (None, prose("repeated row", 12)),
        (4, EDGE_CASE_ROWS[-1][1][-400:]),
        (5, "?!"),
        (6, None),
    ]
    texts = [
        " ".join(question[:9]),
        " ".join(question[:10]),
        "before, " + "_".join(question[12:]),
        " ".join(question[:9] + ["broken"] + question[9:18]),
        "Élan VITAL, élan vital",
        "solitary Solitary solitaryé",
        "q r s t u v",
        "r s t u v w q r s t u v w",
    ]
    return make_document_rows(texts) + EDGE_CASE_ROWS, items


def test_handles_ngram_boundaries_short_items_and_edge_cases(spark, each_join):
    assert_matches_reference(spark, *make_contaminated_corpus())


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_matches_reference_without_rare_shingles(spark, shingle_words):
    rng = random.Random(0)

    def make_text(min_words, max_words):
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    items = [(item_id, make_text(7, 13)) for item_id in range(20)]
    rows = make_document_rows(make_text(0, 40) for _ in range(60))
    assert_matches_reference(spark, rows, items, shingle_words=shingle_words)


def test_only_contaminated_rows_are_dropped(spark, each_join):
    rows, items = make_contaminated_corpus()
    actual = drop_contaminated(
        make_dataframe(spark, rows), make_dataframe(spark, items, ITEM_SCHEMA)
    ).collect()
    expected = [
        row
        for row, marks in zip(rows, reference_contamination_marks(rows, items))
        if not marks[2]
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_reference(spark, EDGE_CASE_ROWS, [])


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(medium_dir, plain_sql.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, medium_dir), expected)
