"""A word-level suffix automaton for computing the matching statistics of a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises contiguous word sequences that occur at least twice in the given passages.

    Each passage is paired with its occurrence count. Construction is online and takes linear time
    (Blumer et al., 1985). Passages are separated by a None sentinel, which never appears in text.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]) -> None:
        transitions: list[dict] = [{}]
        links = [-1]
        lengths = [0]
        duplicate_ranges = []
        last = 0
        for words, count in passages:
            first_new_state = len(transitions)
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                lengths.append(lengths[state] + 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    links.append(0)
                elif lengths[target] == lengths[state] + 1:
                    links.append(target)
                else:
                    clone = last + 1
                    transitions.append(transitions[target].copy())
                    lengths.append(lengths[state] + 1)
                    links += (clone, links[target])
                    links[target] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]
            if count > 1:
                duplicate_ranges.append(range(first_new_state, len(transitions)))
        self._moves = transitions
        self._links = links
        self._lengths = lengths
        # A state's sequences have multiple end positions if and only if a suffix link points to it.
        self._repeated = set(links).union(*duplicate_ranges)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest recognised sequence ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        repeated = self._repeated
        match_lengths, state, length = [], 0, 0
        for word in words:
            while (target := transitions[state].get(word)) not in repeated:
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths


def find_maximal_spans(
    match_lengths: Sequence[int], min_length: int
) -> list[tuple[int, int]]:
    """Return the merged ``(start, end)`` spans of matches with at least ``min_length`` words."""
    spans: list[tuple[int, int]] = []
    for end, length in enumerate(match_lengths[min_length - 1 :], min_length):
        if length >= min_length:
            start = (
                spans.pop()[0]
                if spans and spans[-1][1] >= end - length
                else end - length
            )
            spans.append((start, end))
    return spans
