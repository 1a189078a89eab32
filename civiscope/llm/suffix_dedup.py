"""Exact substring deduplication using a distributed suffix sort.

Suffixes starting at anchors (about one in ninety) represent every window in the corpus exactly.
Each task sorts its suffixes, range-partitions them on sampled splitters and shuffles them as
front-coded runs. A loser tree then merges each range's runs into a section of the sparse suffix
array, along with the longest common prefix (LCP) lengths used to detect repeats.

Two measures limit skew. Identical suffixes are deduplicated map-side: the task records their spans
and shuffles only one copy. The most frequent cores are also avoided as anchors, so a passage shared
by many different documents does not send all their suffixes to the same range.

With millions of ranges, a task would have only one suffix per range, making front coding useless.
Large corpora therefore use a two-level shuffle: intermediate tasks merge the runs of a coarse
partition, deduplicate again, and split the result into that partition's ranges. To avoid extra
disk usage, each half of the key space is shuffled in a separate pass.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched
from math import isqrt
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from civiscope.llm.anchors import Anchors
from civiscope.llm.corpus import (
    join_on_row_key,
    materialize_and_release,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from civiscope.llm.suffix_runs import (
    Suffix,
    common_prefix,
    merge_runs,
    read_run,
    write_run,
)
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

# A row key (id, digest) followed by a byte range (start, end).
Span = tuple[int, int, int, int]

_SPAN_COLUMNS = ("id", "digest", "start", "end")
_RUN_SCHEMA = "range int, size int, run binary, settled binary"
_SLICE_BYTES = 2**16
_SUFFIXES_SORTED_AT_ONCE = 100_000
_SUFFIXES_SAMPLED_PER_RANGE = 64
_MAX_SPLITTERS = 4096
_MAX_EXCLUDED_CORES = 2**17
_MIN_SAMPLE_BYTES = 2**19
_MIN_SAMPLE_SHARE = 1 / 2000
_COMMON_CORE_THRESHOLD = 8


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, text_bytes_per_range: int = 8 * 2**20
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Adds ``spans``, the maximal removed byte ranges (``start`` inclusive, ``end`` exclusive), and
    ``kept``, the remaining UTF-8 bytes, which may be split mid-character. All occurrences are
    removed, including overlapping ones and those within one text, so duplicate rows are emptied.
    Matches never cross text boundaries, and texts shorter than ``min_bytes`` are left intact.
    ``text_bytes_per_range`` controls merge size and does not affect the result. A null text yields
    empty ``kept`` and ``spans`` values. Other columns pass through.
    """
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.where(length("text") >= min_bytes).select("key.*", "text")
    plan = _plan_sort(texts, min_bytes, text_bytes_per_range)
    pass_plans = (replace(plan, pass_no=pass_no) for pass_no in range(plan.n_passes))
    spans = reduce(
        _union_spans,
        (_find_repeated_spans(texts, pass_plan) for pass_plan in pass_plans),
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        join_on_row_key(documents, spans)
        .withColumn("spans", remove_spans_udf(text_or_empty().cast("binary"), "spans"))
        .withColumns({"kept": col("spans.kept"), "spans": col("spans.spans")})
    )


@dataclass(frozen=True)
class _SortPlan:
    """Suffix selection and partitioning plan, bounded in size regardless of the corpus.

    The splitters divide the key space into partitions. If more ranges are needed than the splitter
    limit allows, each partition is hashed by core into ``ways`` ranges. Suffixes with the same
    core always map to the same range. Partitions are assigned to passes in order, and ``pass_no``
    identifies the current pass.
    """

    anchors: Anchors
    splitters: list[bytes]
    ways: int
    pass_no: int = 0

    @property
    def n_passes(self) -> int:
        return 1 if self.ways == 1 else 2

    @property
    def n_parts(self) -> int:
        return len(self.splitters) + 1

    @property
    def n_ranges(self) -> int:
        return self.n_parts * self.ways

    def part_of(self, core: bytes) -> int:
        return bisect_right(self.splitters, core)

    def range_of(self, core: bytes) -> int:
        return self.part_of(core) * self.ways + crc32(core) % self.ways

    def anchors_of_pass(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, int, bytes, bytes]]:
        def is_in_current_pass(anchor: tuple[int, int, bytes, bytes]) -> bool:
            partition_id = self.part_of(anchor[2][:core_len])
            return partition_id * n_passes // n_parts == self.pass_no

        core_len = self.anchors.core
        n_passes = self.n_passes
        n_parts = self.n_parts
        all_anchors = self.anchors.of(texts)
        return all_anchors if n_passes == 1 else filter(is_in_current_pass, all_anchors)


def _plan_sort(texts: DataFrame, window: int, bytes_per_range: int) -> _SortPlan:
    """Choose frequent cores and splitters from a sample. They affect skew but not the result."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    min_parallelism = min(
        2 * get_shuffle_partitions(texts.sparkSession), total_bytes // _SLICE_BYTES
    )
    n_ranges = max(-(-total_bytes // bytes_per_range), min_parallelism)
    fanout = -(-n_ranges // _MAX_SPLITTERS)
    if fanout > 1:
        fanout = max(fanout, isqrt(n_ranges))
    n_parts = n_ranges // fanout

    fraction = min(1.0, max(_MIN_SAMPLE_SHARE, _MIN_SAMPLE_BYTES / total_bytes))
    sample_df = materialize(texts.sample(fraction, seed=0).hint("rebalance"))
    frequent_cores = (
        sample_df.mapInArrow(
            partial(_extract_core_hashes, Anchors(window)), "core long"
        )
        .groupBy("core")
        .count()
        .where(col("count") >= _COMMON_CORE_THRESHOLD)
        .orderBy(desc("count"), "core")
        .limit(_MAX_EXCLUDED_CORES)
    )
    anchors = Anchors(window).avoiding(frequent_cores.toArrow()["core"].to_numpy())
    target_count = _SUFFIXES_SAMPLED_PER_RANGE * n_parts
    expected_count = 2 * fraction * total_bytes / window
    sampled_cores = (
        sample_df.mapInArrow(partial(_extract_anchor_cores, anchors), "core binary")
        .sample(min(1.0, 2 * target_count / expected_count), seed=0)
        .orderBy(xxhash64("core"))
        .limit(target_count)
    )
    cores = sorted(set(sampled_cores.toArrow()["core"].to_pylist()))
    splitters = [cores[len(cores) * i // n_parts] for i in range(1, n_parts) if cores]
    return _SortPlan(anchors, splitters, fanout)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield batches of start locations and text slices that cover every window exactly once."""
    locations, slices, size = [], [], 0
    for batch in batches:
        keys = zip(batch["id"].to_pylist(), batch["digest"].to_pylist())
        for key, text in zip(keys, (value.as_py() for value in batch["text"])):
            for start in range(0, len(text) - window + 1, _SLICE_BYTES):
                locations.append((*key, start))
                slices.append(text[start : start + _SLICE_BYTES + window - 1])
                size += len(slices[-1])
                if size >= _SLICE_BYTES:
                    yield locations, slices
                    locations, slices, size = [], [], 0
    if slices:
        yield locations, slices


def _extract_core_hashes(
    anchors: Anchors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, slices in _iter_slices(batches, anchors.window):
        hashes = np.concatenate(
            [np.unique(anchors.core_hashes(text)) for text in slices]
        )
        yield pa.record_batch({"core": hashes.view(np.int64)})


def _extract_anchor_cores(
    anchors: Anchors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, slices in _iter_slices(batches, anchors.window):
        cores = {right_ctx[: anchors.core] for _, _, right_ctx, _ in anchors.of(slices)}
        yield pa.record_batch({"core": list(cores)})


def _find_repeated_spans(texts: DataFrame, plan: _SortPlan) -> DataFrame:
    """Compute each row's sorted ``spans`` for one pass, then release the pass's shuffle data."""
    anchors = Anchors(plan.anchors.window)
    return materialize_and_release(
        _shuffle_runs_by_range(texts, plan)
        .repartitionById(
            min(plan.n_ranges, get_shuffle_partitions(texts.sparkSession)), "range"
        )
        .groupBy("range")
        .applyInArrow(
            lambda runs: _find_spans_in_range(runs, anchors),
            ", ".join(f"{name} long" for name in _SPAN_COLUMNS),
        )
        .groupBy(struct("id", "digest").alias("row_key"))
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )


def _union_spans(spans: DataFrame, more: DataFrame) -> DataFrame:
    combined_spans = sort_array(flatten(collect_list("spans")))
    return spans.union(more).groupBy("row_key").agg(combined_spans.alias("spans"))


def _shuffle_runs_by_range(texts: DataFrame, plan: _SortPlan) -> DataFrame:
    """Build runs keyed by range. Both levels sort their input so task retries are deterministic."""
    runs = texts.sortWithinPartitions("id", "digest").mapInArrow(
        partial(_build_sorted_runs, plan), _RUN_SCHEMA
    )
    if plan.ways == 1:
        return runs
    n_tasks = min(plan.n_ranges, get_shuffle_partitions(texts.sparkSession))
    n_salts = -(-n_tasks * plan.n_passes // plan.n_parts)
    salted_id = col("range") * n_salts + pmod(F.hash("run"), lit(n_salts))
    return (
        runs.repartitionById(n_tasks, salted_id)
        .sortWithinPartitions("range", "run", "settled")
        .mapInArrow(partial(_merge_intermediate_runs, plan), _RUN_SCHEMA)
    )


class _SuffixBuffer:
    """Buffer a task's distinct suffixes and already resolved duplicate spans before a shuffle."""

    def __init__(self, anchors: Anchors, settled: Iterable[Span] = ()):
        self._core = anchors.core
        self._settled = list(settled)
        self._first_places: dict[tuple[bytes, bytes], Sequence[int]] = {}
        self._repeated: set[tuple[bytes, bytes]] = set()

    def __len__(self) -> int:
        return len(self._first_places) + len(self._settled)

    def add(self, right_ctx: bytes, left_ctx: bytes, location: Sequence[int]) -> None:
        first_location = self._first_places.setdefault((right_ctx, left_ctx), location)
        if first_location is location:
            return
        if (right_ctx, left_ctx) not in self._repeated:
            self._repeated.add((right_ctx, left_ctx))
            _add_span(self._settled, first_location, len(left_ctx), len(right_ctx))
        _add_span(self._settled, location, len(left_ctx), len(right_ctx))

    def as_runs(
        self, partitioner: Callable[[bytes], int], is_sorted: bool = False
    ) -> pa.RecordBatch:
        """Serialize one run per range, distributing the resolved spans evenly across the runs."""
        by_range = defaultdict(list)
        for (right_ctx, left_ctx), location in self._first_places.items():
            by_range[partitioner(right_ctx[: self._core])].append(
                (right_ctx, left_ctx, location)
            )
        runs = [
            run if is_sorted else sorted(run, key=itemgetter(0))
            for run in by_range.values()
        ]
        span_chunks = np.array_split(np.array(self._settled, "<i8"), len(runs))
        sizes = [len(run) + len(chunk) for run, chunk in zip(runs, span_chunks)]
        return pa.record_batch(
            {
                "range": pa.array(list(by_range), pa.int32()),
                "size": pa.array(sizes, pa.int32()),
                "run": [write_run(run) for run in runs],
                "settled": [chunk.tobytes() for chunk in span_chunks],
            }
        )


def _build_sorted_runs(
    plan: _SortPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _SuffixBuffer(plan.anchors)
    for locations, slices in _iter_slices(batches, plan.anchors.window):
        for slice_idx, offset, right_ctx, left_ctx in plan.anchors_of_pass(slices):
            row_id, digest, start = locations[slice_idx]
            buffer.add(right_ctx, left_ctx, (row_id, digest, start + offset))
        if len(buffer) >= _SUFFIXES_SORTED_AT_ONCE:
            yield buffer.as_runs(plan.part_of)
            buffer = _SuffixBuffer(plan.anchors)
    if buffer:
        yield buffer.as_runs(plan.part_of)


def _merge_intermediate_runs(
    plan: _SortPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_merge_batches(batches):
        buffer = _SuffixBuffer(
            plan.anchors, _deserialize_spans(row["settled"] for row in rows)
        )
        for _, suffix in merge_runs([read_run(row["run"]) for row in rows]):
            buffer.add(*suffix)
        yield buffer.as_runs(plan.range_of, is_sorted=True)


def _iter_merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield consecutive runs from the same partition in batches that fit in task memory."""
    buffer, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if buffer and (
                size >= _SUFFIXES_SORTED_AT_ONCE or row["range"] != buffer[0]["range"]
            ):
                yield buffer
                buffer, size = [], 0
            buffer.append(row)
            size += row["size"]
    if buffer:
        yield buffer


def _add_span(
    spans: list[Span], location: Sequence[int], left_len: int, right_len: int
) -> None:
    """Append the span around ``location``, or extend the last span if this one continues it."""
    row_id, digest, offset = location
    start, end = offset - left_len, offset + right_len
    if spans:
        last_id, last_digest, last_start, last_end = spans[-1]
        if (
            last_digest == digest
            and last_id == row_id
            and last_start <= start <= last_end
        ):
            spans[-1] = row_id, digest, last_start, max(end, last_end)
            return
    spans.append((row_id, digest, start, end))


def _deserialize_spans(chunks: Iterable[bytes]) -> list[Span]:
    return list(
        batched(np.frombuffer(b"".join(chunks), "<i8").tolist(), len(_SPAN_COLUMNS))
    )


def _find_spans_in_range(runs: pa.Table, anchors: Anchors) -> pa.Table:
    spans = _deserialize_spans(runs["settled"].to_pylist())
    group, core_len = [], anchors.core
    for entry in merge_runs([read_run(run.as_py()) for run in runs["run"]]):
        if entry[0] < core_len:
            if len(group) > 1:
                _add_repeats(spans, group, anchors.window)
            group = []
        group.append(entry)
    _add_repeats(spans, group, anchors.window)
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 4).T), names=_SPAN_COLUMNS
    )


def _add_repeats(
    spans: list[Span], group: list[tuple[int, Suffix]], window: int
) -> None:
    """Append the repeated spans found in a group of consecutive, sorted (LCP, suffix) entries.

    Two anchors belong to a repeat if their shared left and right contexts total at least
    ``window`` bytes. LCP intervals are merged bottom-up, with each interval's members sorted by
    left context, so a member's longest left match is always one of its two neighbours.
    """
    max_left = [0] * len(group)
    max_right = [0] * len(group)
    members_by_start = [[(suffix[1], idx)] for idx, (_, suffix) in enumerate(group)]
    other_end = list(range(len(group)))
    for boundary in sorted(range(1, len(group)), key=lambda idx: -group[idx][0]):
        right_lcp = group[boundary][0]
        first = other_end[boundary - 1]
        last = other_end[boundary]
        smaller, larger = sorted(
            (members_by_start[first], members_by_start[boundary]), key=len
        )
        for left_ctx, idx in smaller:
            insert_pos = bisect_left(larger, (left_ctx, idx))
            for neighbour_ctx, neighbour_idx in larger[
                max(0, insert_pos - 1) : insert_pos + 1
            ]:
                left_lcp = common_prefix(left_ctx, neighbour_ctx)
                if left_lcp + right_lcp >= window:
                    for match_idx in idx, neighbour_idx:
                        max_left[match_idx] = max(max_left[match_idx], left_lcp)
                        max_right[match_idx] = max(max_right[match_idx], right_lcp)
            larger.insert(insert_pos, (left_ctx, idx))
        members_by_start[first], other_end[first], other_end[last] = larger, last, first
    for (_, suffix), left_len, right_len in zip(group, max_left, max_right):
        if right_len:
            _add_span(spans, suffix[2], left_len, right_len)


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    spans_per_text, cleaned_texts = [], []
    for value, spans in zip(texts, sorted_spans.to_pylist()):
        text = value.as_py()
        merged_spans = []
        parts = []
        end = 0
        for span in spans or ():
            if not merged_spans or span["start"] > end:
                parts.append(text[end : span["start"]])
                merged_spans.append(span)
            end = merged_spans[-1]["end"] = max(end, span["end"])
        spans_per_text.append(merged_spans)
        cleaned_texts.append(b"".join([*parts, text[end:]]))
    columns = [
        pa.array(spans_per_text, sorted_spans.type),
        pa.array(cleaned_texts, texts.type),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
