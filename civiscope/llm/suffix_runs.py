"""Shuffle serialization and k-way merging of sorted suffix runs.

Runs are front-coded, so decoding also yields each suffix's longest common prefix (LCP) with its
predecessor. The merge resolves most comparisons from LCP lengths alone, and otherwise compares only
the bytes after the common prefix (Bingmann, Sanders and Schimek, 2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A suffix is a tuple of its right context (leading bytes), left context (preceding bytes, reversed)
# and location (the two row key fields and the byte offset in the text).
Suffix = tuple[bytes, bytes, Sequence[int]]

_FIELDS_PER_SUFFIX = 6
_EXHAUSTED = -1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end = min(len(a), len(b))
    difference = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (difference.bit_length() + 7) // 8


def write_run(suffixes: Iterable[Suffix]) -> bytes:
    """Serialize sorted suffixes as a compressed, front-coded run."""
    metadata, payloads, previous = [], [], b""
    for right_ctx, left_ctx, location in suffixes:
        lcp = common_prefix(previous, right_ctx)
        metadata += (lcp, len(right_ctx) - lcp, len(left_ctx), *location)
        payloads += (right_ctx[lcp:], left_ctx[::-1])
        previous = right_ctx
    columns = np.array(metadata, "<i8").reshape(-1, _FIELDS_PER_SUFFIX)
    byte_planes = columns.view(np.uint8).T.tobytes()
    return zstandard.compress(
        b"".join([len(columns).to_bytes(8), byte_planes, *payloads])
    )


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Deserialize a run into (LCP, suffix) pairs, with each LCP relative to the previous suffix."""
    data = zstandard.decompress(run)
    metadata_size = int.from_bytes(data[:8]) * _FIELDS_PER_SUFFIX * 8
    byte_planes = np.frombuffer(data, np.uint8, metadata_size, 8).reshape(
        _FIELDS_PER_SUFFIX * 8, -1
    )
    offset, right_ctx = 8 + metadata_size, b""
    for lcp, unshared_len, left_len, *location in (
        byte_planes.T.copy().view("<i8").tolist()
    ):
        left_start = offset + unshared_len
        right_ctx = right_ctx[:lcp] + data[offset:left_start]
        offset = left_start + left_len
        yield lcp, (right_ctx, data[offset - 1 : left_start - 1 : -1], location)


def merge_runs(
    runs: Sequence[Iterable[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs with a loser tree, yielding (LCP with previous suffix, suffix) pairs.

    ``lcps`` stores each loser's LCP with the suffix that beat it. Along the last winner's path,
    all LCPs are relative to that winner, so the candidate with the longer LCP sorts first.
    """
    sources = [chain(run, [(_EXHAUSTED, None)]) for run in runs]
    if not sources:
        return
    lcps, heads = map(list, zip(*map(next, sources)))

    def wins_tie(candidate: int, opponent: int) -> bool:
        """Break an LCP tie by comparing the remaining bytes, and update the loser's LCP."""
        candidate_key = heads[candidate][0]
        opponent_key = heads[opponent][0]
        lcp = common_prefix(candidate_key, opponent_key, lcps[candidate])
        wins = candidate_key[lcp : lcp + 1] <= opponent_key[lcp : lcp + 1]
        lcps[opponent if wins else candidate] = lcp
        return wins

    def replay(winner: int) -> int | None:
        """Replay the tournament from leaf to root, stopping to fill the first empty node, if any."""
        node = (len(sources) + winner) >> 1
        lcp = lcps[winner]
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            if lcps[opponent] > lcp or (
                lcps[opponent] == lcp != _EXHAUSTED and not wins_tie(winner, opponent)
            ):
                losers[node], winner, lcp = winner, opponent, lcps[opponent]
            node >>= 1
        return winner

    losers = [None] * len(sources)
    *_, winner = map(replay, range(len(sources)))
    while lcps[winner] != _EXHAUSTED:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(sources[winner])
        winner = replay(winner)
