"""Test boilerplate removal against exact counts of distinct sites per line."""

from civiscope.llm import jobs, plain_sql
from civiscope.llm.line_dedup import (
    hash_lines,
    remove_boilerplate,
    strip_boilerplate,
    find_frequent_lines,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_dataframe, prose, sort_rows
from tests.support import assert_same_rows, query


def test_removes_lines_that_reach_min_sites(spark, each_join):
    cases = [
        ((1, "menu\nown\n\nnotice", "a"), "own\n\nnotice", [0]),
        ((2, "notice\n\n\t menu\r\nmenu\n", "b"), "notice\n\n", [2, 3]),
        ((3, "menu", "c"), "", [0]),
        ((4, "notice\n\nMenu\nnotice", "a"), "notice\n\nMenu\nnotice", []),
        ((5, "\n\n", "c"), "\n\n", []),
        ((None, "notice\nmenu", None), "notice", [1]),
        ((None, "notice\nmenu", None), "notice", [1]),
        ((1, "same id\nmenu", "a"), "same id", [1]),
        ((6, "x\nmenu\n" * 30_000, "a"), "x\n" * 30_000, list(range(1, 60_000, 2))),
        *((row, row[1], []) for row in EDGE_CASE_ROWS),
    ]
    actual = remove_boilerplate(
        make_dataframe(spark, [case[0] for case in cases]), min_sites=3
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], text, row[2], removed) for row, text, removed in cases
    )


def test_preserves_duplicate_bodies_and_empties_boilerplate_only_pages(
    spark, each_join
):
    notice = "All rights reserved."
    body = [prose(f"body {n}", 40) for n in range(8)]
    cases = [(f"{prose(n, 40)}\n{notice}", prose(n, 40)) for n in range(10)]
    cases += [(notice, ""), ("\n".join([*body, notice]), "\n".join(body))]
    cases += [("\n".join(body),) * 2] * 12
    for index in range(24):
        edited = [
            f"{line} {index}" if n == index % 8 else line for n, line in enumerate(body)
        ]
        cases.append(("\n".join(edited),) * 2)
    rows = [(index, text, f"site-{index}") for index, (text, _) in enumerate(cases)]
    expected = [(index, text, f"site-{index}") for index, (_, text) in enumerate(cases)]
    actual = strip_boilerplate(make_dataframe(spark, rows + EDGE_CASE_ROWS)).collect()
    assert sort_rows(actual) == sort_rows(expected + EDGE_CASE_ROWS)


def test_coarse_sketches_are_corrected_by_exact_counts(spark):
    site_counts = [5, *range(180, 221), 900]
    rows = [
        (
            site,
            "\n".join(f"on {count} sites" for count in site_counts if site < count),
            f"s{site}",
        )
        for site in range(900)
    ]
    lines_df = hash_lines(make_dataframe(spark, rows), "source")
    actual = find_frequent_lines(lines_df, min_sites=200, sketch_bits=7).collect()
    assert sorted(row.n_sites for row in actual if row.is_exact) == list(
        range(200, 221)
    )
    (approx_count,) = (row.n_sites for row in actual if not row.is_exact)
    assert 600 < approx_count < 1200


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(medium_dir, plain_sql.LINE_DEDUP)
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(jobs.line_dedup(spark, medium_dir), expected)
