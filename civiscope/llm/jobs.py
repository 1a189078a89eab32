"""Batch jobs that run each operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from civiscope.llm import quality_classifier, toxicity
from civiscope.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    read_table,
    read_texts,
)
from civiscope.llm.decontamination import mark_contamination
from civiscope.llm.html_extraction import extract_main_text
from civiscope.llm.line_dedup import remove_boilerplate
from civiscope.llm.packing import pack_documents
from civiscope.llm.quality_rules import apply_quality_rules
from civiscope.llm.secret_scan import BASE_PATTERNS, EXAMPLE, LIVE, find_secrets
from civiscope.llm.simhash import near_duplicate_groups
from civiscope.llm.suffix_dedup import remove_repeats
from civiscope.llm.training import Sample, draw_sample, is_held_out


def training_sample(spark: SparkSession, data_dir: str, label_col: str) -> Sample:
    """Sample documents with a ``label_col`` value in ``labels``, excluding the holdout set."""
    labels = read_table(spark, data_dir, LABELS).where(~is_held_out())
    documents = read_table(spark, data_dir, DOCUMENTS)
    return draw_sample(
        documents, labels.select("doc_id", col(label_col).alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using attention over its passages."""
    model = quality_classifier.QualityModel.fit(
        training_sample(spark, data_dir, "quality")
    )
    return _add_predictions(
        read_texts(spark, data_dir), model.score(), quality_classifier.MIN_SCORE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using sparse logistic regression."""
    model = toxicity.ToxicityModel.fit(training_sample(spark, data_dir, "toxic"))
    return _add_predictions(
        read_texts(spark, data_dir), model.score(spark), toxicity.MIN_SCORE
    )


def _add_predictions(
    documents: DataFrame, score: Column, min_score: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret pattern matches and credentials that appear real and live.

    A base span covers the full match. A ``live`` span covers only the credential value, regardless
    of which pattern matched.
    """
    base_kinds = [kind.name for kind in BASE_PATTERNS]
    kinds = lit([*base_kinds, LIVE])

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        text = concat_ws(":", kind, start, end)
        return struct(
            start.alias("start"), array_position(kinds, kind), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(array_distinct(sort_array(spans)["text"]), ",")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    base = transform(
        filter_findings("kind", *base_kinds),
        lambda x: build_span(x.kind, x.start, x.end),
    )
    live = transform(
        filter_findings("verdict", LIVE),
        lambda x: build_span(x.verdict, x.value_start, x.end),
    )
    return find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(concat(base, live)).alias("spans"),
        *(
            size(array_distinct(filter_findings("verdict", verdict)["value_start"]))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, heuristically minimizing the sequence count."""
    return pack_documents(read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose SimHash fingerprints are within Hamming distance 4."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing duplicate substrings of 200 bytes or more."""
    n_bytes = octet_length(coalesce("text", lit(""))).cast("long")
    return remove_repeats(read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length and repetition quality rules."""
    return apply_quality_rules(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_chars",
        "longest_repeat_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a ten-word window of a benchmark item."""
    marked = mark_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, BENCHMARK)
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper inferred from pages on the same host."""
    pages = extract_main_text(read_texts(spark, data_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    return remove_boilerplate(read_texts(spark, data_dir)).select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


JOBS = {
    job.__name__: job
    for job in (
        main_texts,
        quality_scores,
        repetition_rules,
        toxicity_scores,
        secret_scan,
        line_dedup,
        simhash_groups,
        suffix_dedup,
        benchmark_contamination,
        sequence_packing,
    )
}
