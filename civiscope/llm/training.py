"""Size-limited samples of labelled documents for training the classifiers."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from civiscope.llm.corpus import text_or_empty
from civiscope.operators.frames import union_by_name
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

CLASSES = (0, 1)
FOLDS = 5


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels, in an order that does not depend on partitioning.

    The classes are sampled at different rates. Add ``log_odds_shift`` to the log odds of a model
    trained on the sample to recover the population log odds.
    """

    texts: pa.Array
    labels: np.ndarray
    log_odds_shift: float = 0.0


def is_held_out() -> Column:
    """Flag the 20% of document ids held out for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    bytes_per_class: int = 16 * 2**20,
) -> Sample:
    """Draw a stratified sample by id hash, limiting the rows and text bytes per class.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, and labels for null
    or unknown ids, are ignored. Duplicate ids resolve to their maximum label and maximum text.
    """
    label = col("label")
    id_hash = xxhash64("doc_id")
    valid_labels = materialize(
        labels.select("doc_id", label.cast("int"))
        .where(label.isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = union_by_name(
        valid_labels.where(label == class_id).orderBy(id_hash).limit(rows_per_class)
        for class_id in CLASSES
    )
    texts = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(id_hash.alias("lot"), "label")
        .agg(F.max("text").alias("text"))
    )

    sizes = texts.select("lot", label, octet_length("text")).collect()
    remaining_bytes = dict.fromkeys(CLASSES, bytes_per_class)
    selected_hashes = []
    for hash_value, class_id, size in sorted(sizes):
        if size <= remaining_bytes[class_id]:
            remaining_bytes[class_id] -= size
            selected_hashes.append(hash_value)
    hashes_df = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample_table = (
        texts.join(broadcast(hashes_df), "lot", "semi").toArrow().sort_by("lot")
    )

    targets = sample_table["label"].to_numpy()
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    rates = [
        ((targets == class_id).sum() + 1) / (class_counts.get(class_id, 0) + 1)
        for class_id in CLASSES
    ]
    return Sample(
        sample_table["text"].combine_chunks(), targets, math.log(rates[0] / rates[1])
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
