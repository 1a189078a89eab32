"""Winnowing (minimizer sampling) to select a sparse set of suffixes covering all text windows.

A window's anchor is the position of its minimum-hash k-gram, with ties going to the leftmost. It
depends only on the window's bytes, so identical windows have anchors at the same offset, and
adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from civiscope.llm.texts import run_offsets
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CORE_BYTES = 24
_EXCLUSION_FILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class Anchors:
    """Anchor selector for sliding windows of ``window`` bytes, using k-grams of ``core`` bytes.

    A k-gram whose hash is flagged in ``avoided`` is selected only if the window has no unflagged one.
    """

    window: int
    avoided: np.ndarray | None = None

    @property
    def core(self) -> int:
        return min(_MAX_CORE_BYTES, (self.window + 1) // 2)

    def avoiding(self, hashes: np.ndarray) -> "Anchors":
        exclusion_filter = np.zeros(2**_EXCLUSION_FILTER_BITS, bool)
        exclusion_filter[_hash_to_slots(hashes)] = True
        return Anchors(self.window, exclusion_filter if len(hashes) else None)

    def core_hashes(self, text: bytes) -> np.ndarray:
        """Hash the k-gram at every byte offset, reading the text as overlapping machine words."""
        word_size = max(size for size in (1, 2, 4, 8) if size <= self.core)
        words = np.ndarray(
            max(0, len(text) - word_size + 1), f"<u{word_size}", text, strides=(1,)
        ).copy()
        hashes = np.zeros(max(0, len(text) - self.core + 1), np.uint64)
        for offset in (
            *range(0, self.core - word_size, word_size),
            self.core - word_size,
        ):
            hashes ^= hashes >> np.uint64(32)
            hashes += words[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def of(self, texts: list[bytes]) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Yield (text index, byte offset, right context, reversed left context) for each anchor.

        The contexts span only the windows that selected the anchor. Each text must be at least
        one window long, and their combined size must be under 16 MB.
        """
        data = b"".join(texts)
        lengths = np.array([len(text) for text in texts])
        minimizers = self._anchor_of_each_window(data)
        text_starts = run_offsets(lengths)
        last_window_starts = text_starts + lengths - self.window
        starts = np.union1d(
            text_starts, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        )
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        ends = (
            np.minimum(
                np.append(starts[1:], len(data)) - 1, last_window_starts[text_indices]
            )
            + self.window
        )
        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        spans = np.column_stack(
            [text_indices, anchors - text_starts[text_indices], starts, anchors, ends]
        )
        for text_index, offset, start, anchor, end in spans[
            starts <= last_window_starts[text_indices]
        ].tolist():
            yield text_index, offset, data[anchor:end], data[start:anchor][::-1]

    def _anchor_of_each_window(self, data: bytes) -> np.ndarray:
        """Compute the sliding-window minimum of packed (hash, position) keys by span doubling."""
        keys = self.core_hashes(data)
        if self.avoided is not None:
            is_avoided = self.avoided[_hash_to_slots(keys)]
            keys >>= np.uint64(1)
            keys[is_avoided] |= np.uint64(2**63)
        keys &= ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        span = 1
        kgrams_per_window = self.window - self.core + 1
        while span < kgrams_per_window:
            step = min(span, kgrams_per_window - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        return keys


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - _EXCLUSION_FILTER_BITS)).view(
        np.int64
    )
