"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np

from civiscope.llm.texts import (
    combine_hashes,
    hash_words,
    run_ids,
    positions_in_runs,
    run_offsets,
)
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte classes for the frequency features. The remaining control characters fall into class 0.
_BYTE_CLASSES = [
    *([ord(char)] for char in string.ascii_lowercase + string.punctuation + " \n\t"),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0xF0),
    range(0xF0, 0x100),
]
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
_VOCABULARY_BITS = 7


def extract_passage_features(
    texts: list[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; an empty text yields
    one empty passage. The features are the frequencies of byte classes, word lengths and hashed
    words, along with repetition rates and the passage length.
    """
    word_hashes, n_words = hash_words(texts)
    n_passages = np.maximum(1, -(-n_words // passage_words))
    text_ids = run_ids(n_passages)
    passage_no = positions_in_runs(n_passages)
    word_offsets = (
        run_offsets(n_words)[text_ids]
        + passage_no * n_words[text_ids] // n_passages[text_ids]
    )
    sizes = np.diff(word_offsets, append=len(word_hashes))
    passage_ids = run_ids(sizes)

    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    byte_offsets = run_offsets(np.array([len(text) + 1 for text in texts]))[text_ids]
    byte_offsets[passage_no > 0] = word_boundaries[2 * word_offsets[passage_no > 0]]
    byte_classes = np.frombuffer(joined.translate(_CLASS_OF_BYTE), np.uint8)[:-1]

    word_lengths = (
        np.minimum(word_boundaries[1::2] - word_boundaries[::2], _MAX_WORD_LENGTH) - 1
    )
    buckets = (word_hashes >> np.uint64(64 - _VOCABULARY_BITS)).astype(np.int64)
    prev_hashes = np.where(
        positions_in_runs(sizes) > 0, np.roll(word_hashes, 1), np.uint64(0)
    )
    repeat_counts = [
        np.bincount(passage_ids[word_hashes == prev_hashes], minlength=len(sizes)),
        _count_repeats(word_hashes, passage_ids, len(sizes)),
        _count_repeats(
            combine_hashes(prev_hashes, word_hashes), passage_ids, len(sizes)
        ),
    ]
    features = [
        _sqrt_frequencies(
            byte_classes,
            np.diff(byte_offsets, append=len(byte_classes)),
            len(_BYTE_CLASSES) + 1,
        ),
        _sqrt_frequencies(word_lengths, sizes, _MAX_WORD_LENGTH),
        _sqrt_frequencies(buckets, sizes, 2**_VOCABULARY_BITS) / 4,
        np.column_stack(repeat_counts) / np.maximum(sizes, 1)[:, None],
        sizes[:, None] / passage_words / 4,
    ]
    return np.hstack(features, dtype=np.float16), n_passages


def _sqrt_frequencies(
    values: np.ndarray, lengths: np.ndarray, n_values: int
) -> np.ndarray:
    """Return the square root of each value's relative frequency within each consecutive run."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_values, lengths) + values
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_values).reshape(
        -1, n_values
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _count_repeats(
    hashes: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count the duplicate hashes in each passage, excluding first occurrences."""
    keys = np.sort((passage_ids << 32) | (hashes >> np.uint64(32)).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages)
