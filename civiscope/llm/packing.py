"""Pack documents into as few training sequences as possible, without unnecessary splits.

Pieces are hash-partitioned into shards of bounded size. Each shard is packed by an island-model
grouping genetic algorithm, with the islands running as separate tasks. After every epoch a shuffle
migrates each island's best packing to the next island in the ring. The best packing across all
islands is selected at the end.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from civiscope.llm.corpus import get_shuffle_partitions, text_or_empty
from civiscope.llm.genetic import Island
from civiscope.llm.texts import run_offsets
from civiscope.llm.tokens import Encoder, Vocabulary, default_tokenizer_file
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

_PIECE_COLUMNS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "ids": pa.binary(),
}
_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_PACKING_SCHEMA = "shard long, island int, sizes array<int>, bins array<int>, n_bins long, evenness long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. The shard size bounds each island's memory use."""

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    separator_id: int = 0,
    with_ids: bool = False,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``separator_id`` is appended to each document's token ids, so an empty document is one token.
    Only documents over the capacity are split, and every piece but possibly the first is full.
    Null text is treated as empty, duplicate rows are each packed, and other columns are dropped.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32``, ``ids`` (32-bit little-endian, only if ``with_ids``),
    ``sequence_id`` and ``offset``. The tokenizer file is read on the driver and shipped with the
    tasks, so executors need no local copy.
    """
    vocabulary = Vocabulary.load(tokenizer_file or default_tokenizer_file())
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = documents.select(col("doc_id").cast("long"), text)
    tokenize = partial(
        _tokenize_and_split, vocabulary, capacity, separator_id, with_ids
    )
    pieces = texts.mapInArrow(tokenize, _PIECE_SCHEMA)
    return assign_sequences(
        pieces if with_ids else pieces.drop("ids"), capacity, evolution
    )


def assign_sequences(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``length`` 1 to ``capacity``."""
    items = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            col("length").cast("int").alias("size"),
            struct("*").alias("piece"),
        )
    )
    short_items = items.where(col("size") < capacity)
    n_shards = max(1, -(-short_items.count() // evolution.shard_pieces))
    shards = materialize(
        short_items.groupBy(pmod(xxhash64("item"), lit(n_shards)).alias("shard"))
        .agg(sort_array(collect_list(struct("size", "item"))).alias("members"))
        .select(
            "shard",
            col("members.size").alias("sizes"),
            col("members.item").alias("items"),
        )
    )
    assignments = (
        shards.join(_find_best_packings(shards, n_shards, capacity, evolution), "shard")
        .select("items", "sizes", "bins")
        .mapInArrow(_assign_offsets, "item long, sequence_id long, offset long")
    )
    return items.join(assignments, "item", "left").select(
        "piece.*",
        coalesce("sequence_id", "item").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    n_tasks = min(
        n_shards * evolution.islands, get_shuffle_partitions(shards.sparkSession)
    )

    def apply_epoch(packings: DataFrame, epoch: int) -> DataFrame:
        return (
            packings.repartition(n_tasks, "shard", "island")
            .groupBy("shard", "island")
            .applyInArrow(
                lambda rows: run_epoch(rows, capacity, evolution, epoch),
                _PACKING_SCHEMA,
            )
        )

    island_ids = explode(sequence(lit(0), lit(evolution.islands - 1)))
    initial_islands = shards.select("shard", island_ids.alias("island"), "sizes")
    packings = reduce(apply_epoch, range(evolution.epochs), initial_islands)
    best = F.min(struct("n_bins", "evenness", "bins"))
    return packings.groupBy("shard").agg(best["bins"].alias("bins"))


def run_epoch(
    population: pa.Table, capacity: int, evolution: EvolutionConfig, epoch: int
) -> pa.Table:
    """Return an island's evolved population and a copy of its best packing for the next island."""
    shard, island_id, sizes = (
        population[name][0] for name in ("shard", "island", "sizes")
    )
    shard = shard.as_py()
    island_id = island_id.as_py()
    sizes = sizes.values.to_numpy()
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([evolution.seed, shard, island_id, epoch]),
    )
    if epoch:
        # Sort so that a retried task produces the same packings regardless of input row order.
        packings = sorted(
            (bins.values.to_numpy() for bins in population["bins"]), key=bytes
        )
    else:
        packings = island.founders(evolution.population)
    packings = island.evolve(packings, evolution.population, evolution.generations)
    target_islands = [island_id] * len(packings) + [(island_id + 1) % evolution.islands]
    packings.append(packings[0])
    n_bins, evenness = zip(*map(island.cost, packings))
    return pa.table(
        {
            "shard": [shard] * len(target_islands),
            "island": pa.array(target_islands, pa.int32()),
            "sizes": [sizes] * len(target_islands),
            "bins": packings,
            "n_bins": n_bins,
            "evenness": evenness,
        }
    )


def _assign_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each item's offset in its bin. The sequence id is the id of the bin's first item."""
    for batch in batches:
        for row in zip(*batch.columns):
            items, sizes, bins = (value.values.to_numpy() for value in row)
            order = np.argsort(bins, stable=True)
            items = items[order]
            offsets = run_offsets(sizes[order])
            bin_starts = np.searchsorted(bins[order], bins[order])
            yield pa.record_batch(
                {
                    "item": items,
                    "sequence_id": items[bin_starts],
                    "offset": offsets - offsets[bin_starts],
                }
            )


def _tokenize_and_split(
    vocabulary: Vocabulary,
    capacity: int,
    separator_id: int,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    separator = separator_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            data = ids.astype("<u4", copy=False).tobytes() + separator
            start = 0
            for piece, end in enumerate(
                range(len(ids) % capacity + 1, len(ids) + 2, capacity)
            ):
                chunk = data[4 * start : 4 * end]
                rows.append(
                    (doc_id, piece, start, end - start, crc32(chunk), chunk * with_ids)
                )
                start = end
        yield pa.record_batch(list(zip(*rows)), pa.schema(_PIECE_COLUMNS))
