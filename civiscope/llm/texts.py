"""Helpers for applying NumPy code to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 2**19
_ROW_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in slices of about 512 KiB, treating nulls as empty.

    Working memory therefore scales with the slice size or longest text, not the partition size.
    """
    buffer, size = [], 0
    for text in texts.cast(pa.large_binary()):
        buffer.append(text.as_py() or b"")
        size += len(buffer[-1]) + _ROW_BYTES
        if size >= _SLICE_BYTES:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def apply_text_udf(func: Callable[[list[bytes]], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(col("text").cast("string"))


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened word hashes and per-text word counts."""
    words = [text.split() for text in texts]
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    return hashes, np.fromiter(map(len, words), np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return (
        (first ^ (first >> np.uint64(29))) * _HASH_MULTIPLIER + second
    ) * _HASH_MULTIPLIER


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each run's start offset, given consecutive run lengths."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)
