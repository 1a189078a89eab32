"""Ratcliff-Obershelp sequence matching: find the longest common run, then recurse on both sides.

A suffix automaton finds a longest run in linear time. Comparing all pairs of equal labels would be
too slow on long sequences with few distinct labels.
"""

from collections.abc import Iterator

from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def find_common_runs(
    left_labels: list[str], right_labels: list[str]
) -> list[tuple[int, int, int]]:
    """Return sorted ``(left_start, right_start, length)`` runs. Ties go to the earliest run."""
    codes = {
        label: chr(code)
        for code, label in enumerate(set(left_labels) & set(right_labels), 2)
    }
    left = "".join([codes.get(label, "\0") for label in left_labels])
    right = "".join([codes.get(label, "\1") for label in right_labels])
    runs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        if left_start == left_end or right_start == right_end:
            continue
        lengths = list(
            _match_lengths(left[left_start:left_end], right[right_start:right_end])
        )
        if not (longest := max(lengths)):
            continue
        for left_pos, length in enumerate(lengths, left_start + 1 - longest):
            if length < longest or left_pos < left_start:
                continue
            right_pos = right.find(
                left[left_pos : left_pos + longest], right_start, right_end
            )
            if right_pos >= 0:
                runs.append((left_pos, right_pos, longest))
                gaps.append((left_start, left_pos, right_start, right_pos))
                left_start = left_pos + longest
                right_start = right_pos + longest
        gaps.append((left_start, left_end, right_start, right_end))
    return sorted(runs)


def _match_lengths(text: str, reference: str) -> Iterator[int]:
    """For each prefix of ``text``, yield the length of its longest suffix in ``reference``."""
    transitions, suffix_links, lengths = _build_suffix_automaton(reference)
    state = length = 0
    for char in text:
        while state and char not in transitions[state]:
            state = suffix_links[state]
            length = lengths[state]
        if char in transitions[state]:
            state = transitions[state][char]
            length = length + 1
        yield length


def _build_suffix_automaton(
    text: str,
) -> tuple[list[dict[str, int]], list[int], list[int]]:
    """Return the transitions, suffix link and longest substring length of each state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for char in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and char not in transitions[state]:
            transitions[state][char] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][char]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][char] == target:
                transitions[state][char] = clone
                state = suffix_links[state]
    return transitions, suffix_links, lengths
