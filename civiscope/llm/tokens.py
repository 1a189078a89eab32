"""Encode whole texts as token ids using a ``tokenizers`` definition file.

With byte-level BPE, no token crosses the boundary before a word's leading space. Batches are split
at these boundaries and each distinct word is encoded once by ``tiktoken``, using the file's
vocabulary. This produces the same ids as ``tokenizers`` many times faster. All other tokenizer
types fall back to ``tokenizers``.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern, and the bytes that map to themselves in byte-level
# vocabularies.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# Blocks with no letters or digits added in recent Unicode versions, so both libraries split them
# identically: all two-byte characters, punctuation and symbols, kana, common ideographs and
# Hangul.
_STABLE_UNICODE_RANGES = (
    r"\x00-\x{7FF}\x{1E00}-\x{2BFF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
# Longer words fall back to tokenizers, which avoids tiktoken's quadratic running time.
_LONG_WORD_THRESHOLD = 4096
_DECODE_BATCH_WORDS = 2**18
_ENCODE_BATCH_BYTES = 2**24


def default_tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, with merge ``ranks`` if it is a plain byte-level BPE."""

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if not _is_plain_byte_level(config):
            return cls(definition, None, added_tokens)
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        codepoint_to_byte = {
            256 + i: byte for i, byte in enumerate(non_printable_bytes)
        }
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        return cls(definition, ranks, added_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses only the standard split pattern and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    has_unsupported_options = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(" " in token["content"] for token in added_tokens)
    )
    if (
        has_unsupported_options
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return ids == sorted(ids)


class Encoder:
    """Encode texts without adding special tokens. Create one instance per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._library = None
        self._merger = None
        if vocabulary.ranks:
            self._merger = Encoding(
                "byte-level",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=vocabulary.ranks,
                special_tokens=vocabulary.added_tokens,
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text. ``texts`` must not contain nulls."""
        if not self._merger:
            yield from (self._by_library(text.as_py()) for text in texts)
            return
        texts = texts.cast(pa.large_string())
        for start, stop in _iter_row_ranges(_offsets(texts), _ENCODE_BATCH_BYTES):
            yield from self._word_by_word(texts[start:stop])

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._of_words(dict_encoded.dictionary)
        for start, stop in _iter_row_ranges(text_offsets, _DECODE_BATCH_WORDS):
            bounds = text_offsets[start : stop + 1]
            batch_tokens = ids.take(dict_encoded.indices[bounds[0] : bounds[-1]])
            token_offsets = batch_tokens.offsets.to_numpy()[bounds - bounds[0]]
            yield from np.split(batch_tokens.values.to_numpy(), token_offsets[1:-1])

    def _of_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.or_(
            pc.match_substring_regex(words, f"[^{_STABLE_UNICODE_RANGES}]"),
            pc.greater(pc.binary_length(words), _LONG_WORD_THRESHOLD),
        )
        for token in self._vocabulary.added_tokens:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        encode_fast = self._merger.encode_ordinary
        pairs = zip(
            words.to_numpy(zero_copy_only=False),
            needs_fallback.to_numpy(zero_copy_only=False),
        )
        ids = (
            self._by_library(word) if use_fallback else encode_fast(word)
            for word, use_fallback in pairs
        )
        return pa.array(ids, pa.list_(pa.uint32()), size=len(words))

    def _by_library(self, text: str) -> np.ndarray:
        if self._library is None:
            self._library = Tokenizer.from_str(self._vocabulary.definition)
            self._library.no_truncation()
            self._library.no_padding()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]


def _iter_row_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges, each spanning about ``batch_size`` in ``offsets`` units."""
    starts = np.unique((offsets[:-1] - offsets[0]) // batch_size, return_index=True)[
        1
    ].tolist()
    return zip(starts, [*starts[1:], len(offsets) - 1])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the index of each text's first word.

    Splits occur before each space adjacent to a visible character. Outside ASCII, only the
    leading bytes of two-byte letters are treated as visible.
    """
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    prev_bytes, next_bytes = data[:-2], data[2:]
    can_split = (prev_bytes.view(np.int8) > 32) | (next_bytes.view(np.int8) > 32)
    can_split |= (next_bytes > 0xC2) & (next_bytes < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(can_split) + 1] = can_split & (data[1:-1] == 32)
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets - offsets[0])
