"""Exact and near-duplicate clustering in Spark SQL, without pairwise document comparisons.

Each document gets a bottom-k MinHash sketch of its word shingles. A hash is owned by the document
with the smallest digest that contains it. A document whose hashes are mostly owned by others is
treated as a duplicate of their most frequent owner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    mode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from civiscope.llm.corpus import (
    broadcast_if_small,
    let,
    materialize_and_release,
    row_key,
    text_or_empty,
)

_SHINGLE_WORDS = 4
_SKETCH_SIZE = 64
_MIN_MATCHING_HASHES = 40


def cluster_duplicates(documents: DataFrame) -> DataFrame:
    """Return the ``digest`` of each distinct row key and its duplicate cluster ID, ``family``.

    A few shared words are weak evidence, so a short text counts as a duplicate only if other
    documents own all of its shingles.
    """
    sketches = materialize_and_release(
        documents.select(
            row_key()["digest"].alias("digest"), _minhash_sketch().alias("sketch")
        )
    )
    shingles = sketches.distinct().select("digest", explode("sketch").alias("shingle"))
    owners = (
        shingles.groupBy("shingle")
        .agg(F.min("digest").alias("owner"), count("*").alias("n_documents"))
        .where(col("n_documents") > 1)
        .drop("n_documents")
    )
    owner = coalesce("owner", "digest")
    n_matching_hashes = count_if(owner != col("digest"))
    is_duplicate = n_matching_hashes >= least(count("*"), lit(_MIN_MATCHING_HASHES))
    cluster_id = when(is_duplicate, mode(owner, deterministic=True)).otherwise(
        col("digest")
    )
    return materialize_and_release(
        shingles.join(broadcast_if_small(owners), "shingle", "left")
        .groupBy("digest")
        .agg(cluster_id.alias("family"))
    )


def _minhash_sketch() -> Column:
    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - _SHINGLE_WORDS, lit(0)))
        return transform(
            starts,
            lambda pos: xxhash64(*(get(words, pos + n) for n in range(_SHINGLE_WORDS))),
        )

    words = array_remove(split(text_or_empty(), r"\s+"), "")
    return F.slice(
        sort_array(array_distinct(let(words, hash_shingles))), 1, _SKETCH_SIZE
    )
