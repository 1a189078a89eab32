"""Boilerplate removal: drop lines that appear on many distinct sites.

Distinct sites per line hash are estimated with HyperLogLog. Sketches are built in each task and
merged by the aggregation, so even a hot key costs only one small sketch per task. Only lines whose
estimate is too close to the threshold to be trusted are counted exactly. Uses only Spark SQL.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from civiscope.llm.copies import cluster_duplicates
from civiscope.llm.corpus import (
    join_on_row_key,
    broadcast_if_small,
    filter_by_keys,
    let,
    row_key,
    text_or_empty,
    unique_column_name,
)
from civiscope.operators.frames import with_columns_once
from civiscope.storage.workspace import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` distinct sites.

    Adds ``removed_lines``, the zero-based numbers of those lines. Text is split on line feeds, and
    lines are trimmed and compared by a 64-bit hash. Blank lines and null texts are preserved. Rows
    with a null site are cleaned but do not contribute to the site count. A higher ``sketch_bits``
    uses larger sketches and leaves fewer lines to be counted exactly.
    """
    line_numbers = col("removed_lines")
    boilerplate = _find_boilerplate_by_row(documents, min_sites, site, sketch_bits)
    return join_on_row_key(
        documents, boilerplate.toDF("row_key", "removed_lines")
    ).withColumns(
        {
            "text": _remove_lines(line_numbers),
            "removed_lines": coalesce(line_numbers, array().cast("array<int>")),
        }
    )


def strip_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Clean ``text`` like :func:`remove_boilerplate`, keeping the same rows and columns.

    A line must also appear in at least ``min_sites`` distinct clusters of exact or near duplicates.
    Every copy of a widely duplicated document therefore keeps its body, so that near-duplicate
    removal can choose one, while a page containing only boilerplate is left blank.
    """
    removed_col = unique_column_name(documents, "removed_lines")
    lines = materialize(hash_lines(documents, site))
    candidates = materialize(_filter_to_frequent_lines(lines, min_sites, sketch_bits))
    candidate_docs = filter_by_keys(
        documents, candidates.select("row_key").distinct(), "semi"
    )
    clustered = (
        candidates.withColumn("digest", col("row_key.digest"))
        .join(broadcast_if_small(cluster_duplicates(candidate_docs)), "digest")
        .withColumn("site", col("family"))
    )
    boilerplate = _group_line_numbers_by_row(
        _filter_to_frequent_lines(clustered, min_sites, sketch_bits)
    )
    joined = join_on_row_key(documents, boilerplate.toDF("row_key", removed_col))
    return joined.withColumn("text", _remove_lines(col(removed_col))).drop(removed_col)


def _find_boilerplate_by_row(
    documents: DataFrame, min_sites: int, site: str, sketch_bits: int
) -> DataFrame:
    """Return the row key and sorted boilerplate line numbers of each row that has boilerplate."""
    lines = materialize(hash_lines(documents, site))
    return _group_line_numbers_by_row(
        _filter_to_frequent_lines(lines, min_sites, sketch_bits)
    )


def _filter_to_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    boilerplate = find_frequent_lines(lines, min_sites, sketch_bits).select("line_hash")
    return lines.join(broadcast_if_small(boilerplate), "line_hash", "semi")


def _group_line_numbers_by_row(lines: DataFrame) -> DataFrame:
    return lines.groupBy("row_key").agg(sort_array(collect_set("line_no")))


def hash_lines(documents: DataFrame, site: str) -> DataFrame:
    """Return ``row_key``, ``site``, ``line_no`` and ``line_hash`` for every non-blank line."""
    rows = documents.select("doc_id", "text", col(site).cast("string").alias("site"))
    trimmed_line = btrim("line", lit(WHITESPACE))
    return (
        with_columns_once(rows, {"row_key": row_key()})
        .select(
            "row_key",
            "site",
            posexplode(split(text_or_empty(), "\n")).alias("line_no", "line"),
        )
        .where(col("line").rlike(r"\S"))
        .select("row_key", "site", "line_no", xxhash64(trimmed_line).alias("line_hash"))
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` on ``min_sites`` or more sites, with ``n_sites`` and ``is_exact``."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(_MARGIN_STANDARD_ERRORS * standard_error * min_sites)
    lines_with_site = lines.where(col("site").isNotNull())
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates = materialize(
        lines_with_site.groupBy("line_hash")
        .agg(hll_sketch_estimate(sketch).alias("n_sites"))
        .where(col("n_sites") >= min_sites - margin)
    )
    above_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        lines_with_site.join(
            broadcast_if_small(estimates.where(~above_margin)), "line_hash", "semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
        .where(col("n_sites") >= min_sites)
        .withColumn("is_exact", lit(True))
    )
    return (
        estimates.where(above_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    text = col("text").cast("string")
    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
