"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is written as Parquet and read back by the next, so losing an executor recomputes at most
part of one stage. Every stage but the last preserves its input columns. See each stage's operator
for how it handles nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from civiscope.llm.corpus import BENCHMARK, read_table, read_texts
from civiscope.llm.decontamination import drop_contaminated
from civiscope.llm.jobs import training_sample
from civiscope.llm.line_dedup import strip_boilerplate
from civiscope.llm.packing import pack_documents
from civiscope.llm.quality_classifier import QualityModel, drop_low_quality
from civiscope.llm.simhash import drop_near_duplicates
from civiscope.storage.workspace import resolve_output_folder


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the labelled data in ``sf_dir``."""
    return drop_low_quality(
        docs, QualityModel.fit(training_sample(spark, sf_dir, "quality"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip cross-site boilerplate from each document and recompute ``n_chars`` if present."""
    stripped = strip_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new ``<output>/<stage name>`` folder."""
    folder = resolve_output_folder(spark, "corpus", output)
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
