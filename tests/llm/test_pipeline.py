"""Tests for each pipeline stage and for the column contract shared by all operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from civiscope.llm import jobs
from civiscope.llm.decontamination import mark_contamination
from civiscope.llm.html_extraction import extract_main_text
from civiscope.llm.line_dedup import remove_boilerplate
from civiscope.llm.quality_rules import MEASURES, apply_quality_rules
from civiscope.llm.secret_scan import find_secrets
from civiscope.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    prose,
    table,
    sort_rows,
    generate_words,
)

# Input column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = """row_key key id digest line line_no line_hash site owner kind start end words token
    position width length window item size piece fingerprint component leader score label measures
    host wrapper removed_lines findings spans kept n_words n_hit item_ids
    offset sequence_id""".split()


def write_corpus(folder, rows, quality_labels, benchmark_items) -> str:
    documents = table(rows)
    documents = documents.append_column("n_chars", pa.nulls(len(rows), pa.int64()))
    for name in [*CONFLICTING_COLUMNS, "dotted.name"]:
        documents = documents.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    tables = {
        "documents": documents,
        "labels": table(quality_labels, label_schema),
        "benchmark": table(
            benchmark_items, pa.schema({"item_id": pa.int64(), "text": pa.string()})
        ),
        "pages": table(
            [], pa.schema({"page_id": "int64", "url": "string", "html": "string"})
        ),
    }
    for name, rows in tables.items():
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(60)}
    # Synthetic spam.
    spam = {
        doc_id: "!! ".join(generate_words(doc_id, 90)).upper()
        for doc_id in range(100, 130)
    }
    duplicates = {200: clean[0], 201: f"Subscribe now\n{clean[1]}\nSubscribe now"}
    duplicates |= dict.fromkeys(range(210, 222), clean[2])
    contaminated = {300: f"{prose(300)} {prose('question', 10)} {prose(301)}"}
    texts = {doc_id: f"Subscribe now\n{text}" for doc_id, text in clean.items()}
    texts |= {2: clean[2]} | spam | duplicates | contaminated
    rows = [(doc_id, text, f"site-{doc_id % 12}") for doc_id, text in texts.items()]
    quality_labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *spam]]
    quality_labels += [(9001, 1), (9002, 1), (9003, 1)]
    data_dir = write_corpus(
        tmp_path, rows + EDGE_CASE_ROWS, quality_labels, [(1, prose("question", 20))]
    )

    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    before = pq.read_table(tmp_path / "documents.parquet")
    dropped_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = pq.read_table(tmp_path / "out" / name)
        assert after.column_names == before.column_names
        assert all(
            set(after[column].to_pylist()) == {column} for column in CONFLICTING_COLUMNS
        )
        dropped_ids = set(before["doc_id"].to_pylist()) - set(
            after["doc_id"].to_pylist()
        )
        dropped_by_stage.append(dropped_ids & texts.keys())
        before = after
    assert dropped_by_stage == [
        spam.keys(),
        set(),
        duplicates.keys(),
        contaminated.keys(),
    ]

    retained = before.to_pylist()
    assert {
        row["doc_id"]: row["text"] for row in retained if row["doc_id"] in texts
    } == clean
    assert all(
        row["n_chars"] == len(row["text"])
        for row in retained
        if row["text"] is not None
    )
    assert [row["doc_id"] for row in retained].count(9005) == 1
    assert sort_rows([row.doc_id] for row in packed if row.piece == 0) == sort_rows(
        [row["doc_id"]] for row in retained
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, *jobs.JOBS.values()])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [], [], [])).collect() == []


def against_itself(documents):
    return mark_contamination(documents, documents.withColumn("item_id", lit(1)))


def as_pages(documents):
    return extract_main_text(
        documents.withColumns({"url": col("source"), "html": col("text")})
    )


@pytest.mark.parametrize(
    ("operator", "results"),
    [
        (find_secrets, {"findings"}),
        (remove_boilerplate, {"removed_lines"}),
        (remove_repeats, {"spans", "kept"}),
        (apply_quality_rules, {*MEASURES, "kept"}),
        (against_itself, {"n_words", "n_hit", "item_ids"}),
        (as_pages, set()),
    ],
)
def test_only_result_columns_overwrite_input_columns(spark, operator, results):
    documents = make_dataframe(spark, EDGE_CASE_ROWS[:-1]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    actual = operator(documents).toArrow()
    assert len(set(actual.column_names)) == len(actual.column_names)
    for name in CONFLICTING_COLUMNS:
        assert (actual[name].to_pylist() == [name] * len(EDGE_CASE_ROWS[:-1])) == (
            name not in results
        )
