"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from civiscope.llm import jobs
from civiscope.llm.secret_scan import find_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    read,
    table,
    sort_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_digest(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_job_reports_spans_for_all_base_pattern_matches(spark, medium_dir, tmp_path):
    rng = random.Random(0)
    fragments = "token|PassWord|api_key|toKen|ſecret|=|=| : |'| |\n|😀|AKIA"
    fragments += "|Q7Q7Q7Q7|0a1b2c|0a1b2c3d4e5f"
    texts = ["".join(rng.choices(fragments.split("|"), k=60)) for _ in range(400)]
    texts += [f"AKIAKIA{'Q' * length} xAKIA{'7' * length}x" for length in range(10, 20)]
    texts += ["token: token : abcdefgh", "f" * 23, "f" * 24, "secret=abc123x " * 5000]
    texts += [row["text"] for row in read(medium_dir, "documents")]
    rows = (
        make_document_rows(texts) + EDGE_CASE_ROWS + [(None, "token=abcdef", None)] * 2
    )
    pq.write_table(table(rows), tmp_path / "documents.parquet")

    actual = jobs.secret_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (doc_id, *reference_digest(text)) for doc_id, text, _ in rows
    )
    assert all(sum(row[column] for row in actual) > 10 for column in (1, 2, 3))
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("live")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_ownership_separates_examples_from_live_credentials(spark, each_join):
    owners_by_secret = {
        "k3y0fOneOwner": ["a"] * 12,
        "k3y0fTwoOwners": ["a"] * 8 + ["b"],
        "k3yInTenPlaces": ["a"] * 9 + ["b"],
        "k3y0fThreeOwners": ["a", "b", None, None],
        "your_key_2024": ["a"],
        "letmein": ["a"],
    }
    occurrences = [
        (f"token={secret}", owner)
        for secret, owners in owners_by_secret.items()
        for owner in owners
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(occurrences)]
    actual = {
        (
            row.text[finding.value_start : finding.end],
            finding.n_owners,
            finding.n_repositories,
            finding.verdict,
        )
        for row in find_secrets(make_dataframe(spark, rows + rows[:20])).collect()
        for finding in row.findings
    }
    assert actual == {
        ("k3y0fOneOwner", 1, 12, "live"),
        ("k3y0fTwoOwners", 2, 9, "live"),
        ("k3yInTenPlaces", 2, 10, "example"),
        ("k3y0fThreeOwners", 3, 4, "example"),
        ("your_key_2024", 1, 1, "weak"),
        ("letmein", 1, 1, "weak"),
    }


def test_loose_patterns_add_spans_only_for_live_credentials(spark, tmp_path):
    live_secret = "Zx81" * 3 + "Qw72" * 3
    example_secret = "Lp55" * 3 + "Rt64" * 3
    texts = [
        f"é {live_secret}",
        "db://me:s3cr3tPw9@host",
        *[f"see {example_secret}"] * 3,
        "token=ab12cd34",
    ]
    pq.write_table(table(make_document_rows(texts)), tmp_path / "documents.parquet")
    actual = jobs.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.n_live, row.n_example) for row in actual] == [
        ("live:2:26", 1, 0),
        ("live:8:17", 1, 0),
        *[("", 0, 1)] * 3,
        ("assign:0:14,live:6:14", 1, 0),
    ]
