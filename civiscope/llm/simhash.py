"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs in at most one bit. Each segment is indexed by its single-bit wildcard
variants, and an equi-join on those variants yields every near-duplicate pair as a candidate.

Identical fingerprints are deduplicated first, and those sharing a segment are shuffled in blocks of
bounded size. Verification returns a spanning forest to avoid emitting every pair in a group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from civiscope.llm.corpus import (
    broadcast_if_small,
    filter_by_keys,
    row_key,
    unique_column_name,
)
from civiscope.llm.texts import apply_text_udf, run_ids
from civiscope.operators.components import connected_components, label_components
from civiscope.operators.frames import join_aggregate
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
SEED = 42

_MAX_IN_JOIN_PAIRS = 64
_MAX_DIRECT_COMPARISONS = 32
_VERIFICATION_BATCH_SIZE = 2**18


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 32_768,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as BIGINT) and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect
    fingerprints within Hamming distance ``max_distance``. It is null only if all ids in the group
    are null. Texts without words, including nulls, have fingerprint 0 and are grouped normally.
    ``block_size`` bounds task memory and does not affect the result. Duplicate rows are preserved,
    and other columns are dropped.
    """
    groups_df = _assign_duplicate_groups(
        documents, shingle_words, max_distance, block_size
    )
    return groups_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one unmodified row per group, choosing the smallest id with nulls last.

    Ties on id are broken by a hash of the text, and ties on both id and text are broken
    arbitrarily. Null and empty texts belong to the same group.
    """
    groups_df = _assign_duplicate_groups(
        documents, shingle_words, max_distance, block_size
    )
    is_leader = col("row_key") == col("leader.row_key")
    duplicate_keys = materialize(
        groups_df.groupBy("row_key", is_leader.alias("leads"))
        .count()
        .where(~col("leads") | (col("count") > 1))
    )
    unique_df = filter_by_keys(documents, duplicate_keys, "anti")
    if duplicate_keys.where("leads").isEmpty():
        return unique_df
    key_col = unique_column_name(documents, "row_key")
    tied_df = filter_by_keys(
        documents, duplicate_keys.where("leads"), "semi"
    ).withColumn(key_col, row_key())
    return unique_df.union(tied_df.dropDuplicates([key_col]).drop(key_col))


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text``: the bits set in more than half of its shingle hashes."""
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``a``-``b`` that span the near-duplicate components of distinct fingerprints.

    A wildcard bit is encoded as 0. Variants at a segment's 0 bits therefore equal the segment
    itself and are indexed only once. Looking up the unmodified segment matches both identical
    segments and those with one additional bit set.
    """
    blocks = materialize(
        _build_candidate_blocks(fingerprints, max_distance // 2 + 1, block_size)
    )
    signature = col("signature")
    wildcard = col("wildcard")
    max_segment_bits = -(-FINGERPRINT_BITS // (max_distance // 2 + 1))
    one = lit(1).cast("long")
    wildcards = array(
        one - 1, *(shiftleft(one, bit) for bit in range(max_segment_bits))
    )
    variants = (
        blocks.withColumn("wildcard", explode(wildcards))
        .where(signature.bitwiseAND(wildcard) == wildcard)
        .select(
            "segment",
            signature.bitwiseXOR(wildcard).alias("signature"),
            when(wildcard == 0, col("block")).alias("equal_block"),
            col("members").alias("others"),
        )
    )

    def is_near_duplicate(a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    is_canonical_pair = coalesce(col("block") <= col("equal_block"), lit(True))
    exceeds_pair_limit = (
        size("members").cast("long") * size("others") > _MAX_IN_JOIN_PAIRS
    )
    has_match = exists(
        "members", lambda a: exists("others", lambda b: is_near_duplicate(a, b))
    )
    return (
        variants.join(blocks.hint("shuffle_hash"), ["segment", "signature"])
        .where(is_canonical_pair & (exceeds_pair_limit | has_match))
        .select(array_union("members", "others"))
        .mapInArrow(
            partial(_find_spanning_links, max_distance=max_distance), "a long, b long"
        )
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's id and fingerprint, with the id and row key of its group's ``leader``."""
    fingerprinted_df = materialize(
        documents.select(
            "doc_id",
            row_key().alias("row_key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, block_size
    )
    components = connected_components(materialize(edges)).toDF(
        "fingerprint", "component"
    )
    labelled_df = materialize(
        distinct_df.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    leaders = labelled_df.groupBy("component").agg(F.min("first").alias("leader"))
    fingerprint_leaders = join_aggregate(
        labelled_df.drop("first"), leaders, ["component"]
    )
    return join_aggregate(fingerprinted_df, fingerprint_leaders, ["fingerprint"])


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    majority_bits = np.empty((len(texts), FINGERPRINT_BITS), bool)
    for row_idx, text in enumerate(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row_idx] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _build_candidate_blocks(
    fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints by segment signature, salted into blocks of about ``block_size``."""

    def extract_signature(segment: int) -> Column:
        low = FINGERPRINT_BITS * segment // n_segments
        high = FINGERPRINT_BITS * (segment + 1) // n_segments
        return shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )

    keys = ["segment", "signature"]
    signatures = array(*map(extract_signature, range(n_segments)))
    segments_df = fingerprints.select(
        "fingerprint", posexplode(signatures).alias(*keys)
    )
    skewed_keys = (
        segments_df.groupBy(*keys)
        .agg(ceil(F.count("*") / block_size).alias("n_blocks"))
        .where(col("n_blocks") > 1)
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("n_blocks", lit(1))).cast("int")
    return (
        segments_df.join(broadcast_if_small(skewed_keys), keys, "left")
        .groupBy(*keys, salt.alias("block"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate lists and yield edges linking each fingerprint to its component root."""
    for batch in batches:
        candidates = batch.column(0)
        chunk_ids = candidates.offsets.to_numpy()[:-1] // _VERIFICATION_BATCH_SIZE
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = candidates.slice(start, length)
            values, nodes = np.unique(chunk.flatten().to_numpy(), return_inverse=True)
            group_ids = run_ids(chunk.value_lengths().to_numpy())
            roots = np.arange(len(values))
            for a, b in find_close_pairs(
                values.view(np.uint64), nodes, group_ids, max_distance
            ):
                if (roots[a] != roots[b]).any():
                    roots = label_components(roots[a], roots[b], len(roots))[roots]
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[roots[is_non_root]], "b": values[is_non_root]}
            )


def find_close_pairs(
    values: np.ndarray,
    nodes: np.ndarray,
    group_ids: np.ndarray,
    max_distance: int,
    unused_bits: tuple[int, ...] = tuple(range(FINGERPRINT_BITS)),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of ``nodes`` in the same group that are within Hamming distance ``max_distance``.

    ``nodes`` are indices into ``values``, and ``group_ids`` must be sorted. Matching values agree
    on at least one of any ``max_distance + 1`` disjoint bit sets. Large groups are recursively
    partitioned by each set, as long as doing so at least halves the number of comparisons.
    """

    def count_comparisons(ids: np.ndarray) -> int:
        return int(np.square(np.bincount(ids)).sum())

    def partition_by_bits(bits: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        masked = values[nodes] & np.uint64(sum(1 << bit for bit in bits))
        order = np.lexsort((masked, group_ids))
        is_group_start = (np.diff(masked[order]) != 0) | (np.diff(group_ids) != 0)
        return nodes[order], np.cumsum(np.append(False, is_group_start))

    if count_comparisons(group_ids) > _MAX_DIRECT_COMPARISONS * len(nodes):
        bit_sets = [unused_bits[k :: max_distance + 1] for k in range(max_distance + 1)]
        splits = [partition_by_bits(bits) for bits in bit_sets]
        if 2 * sum(
            count_comparisons(subgroup_ids) for _, subgroup_ids in splits
        ) < count_comparisons(group_ids):
            for bits, split in zip(bit_sets, splits):
                remaining_bits = tuple(bit for bit in unused_bits if bit not in bits)
                yield from find_close_pairs(
                    values, *split, max_distance, remaining_bits
                )
            return

    node_values = values[nodes]
    group_ends = np.searchsorted(group_ids, group_ids, side="right")
    active = np.arange(len(nodes))
    for step in count(1):
        active = active[active + step < group_ends[active]]
        if not len(active):
            return
        matches = active[
            np.bitwise_count(node_values[active] ^ node_values[active + step])
            <= max_distance
        ]
        yield nodes[matches], nodes[matches + step]
