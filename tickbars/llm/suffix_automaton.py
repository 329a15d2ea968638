"""Suffix automaton (Blumer et al., 1985) for computing matching statistics against a shard of reference passages."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from tickbars.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

# Sentinel appended to each passage so that matches cannot cross passage boundaries.
_SEPARATOR = -(2**63)


class SuffixAutomaton:
    """Accepts every word-level substring of its passages and tracks the smallest document id containing it.

    Words are 64-bit integers. All substrings that lead to a state have the same end positions, so the smallest
    document id can be stored per state. Passages are inserted in ascending id order, so it is the document in which
    the state first appeared. The built automaton is stored as flat arrays, using about 50 bytes per word.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[int]]]):
        transitions, links, lengths, min_doc_ids = _build_automaton(
            sorted(passages, key=lambda passage: passage[0])
        )
        self.links = array("i", links)
        self.lengths = array("i", lengths)
        self.owners = array("q", min_doc_ids)
        offsets = lengths_to_offsets(list(map(len, transitions)))
        labels = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.lexsort((labels, offsets_to_parent_indices(offsets)))
        self.bounds = array("i", offsets.astype(np.int32).tobytes())
        self.labels = array("q", labels[order].tobytes())
        self.targets = array("i", targets[order].tobytes())

    def matching_statistics(
        self, words: Sequence[int], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        offsets = self.bounds
        labels = self.labels
        targets = self.targets
        min_doc_ids = self.owners
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while True:
                stop = offsets[state + 1]
                edge = bisect_left(labels, word, offsets[state], stop)
                if (
                    edge < stop
                    and labels[edge] == word
                    and min_doc_ids[targets[edge]] < before_doc_id
                ):
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = self.links[state]
                match_length = self.lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def repeated_spans(
        self, words: Sequence[int], before_doc_id: int, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of all maximal matches of at least ``min_words`` words."""
        match_lengths = np.array([*self.matching_statistics(words, before_doc_id), 0])
        end_positions = np.flatnonzero(
            (match_lengths[:-1] >= min_words)
            & (match_lengths[1:] <= match_lengths[:-1])
        )
        return end_positions + 1 - match_lengths[end_positions], end_positions + 1


def _build_automaton(passages: Iterable[tuple[int, Sequence[int]]]) -> tuple[list, ...]:
    """Build per-state lists of transitions, suffix links, longest substring lengths and smallest document ids."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    min_doc_ids = [0]
    last = 0
    for doc_id, words in passages:
        for word in [*words, _SEPARATOR]:
            suffix, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[suffix] + 1)
            min_doc_ids.append(doc_id)
            while (
                suffix >= 0
                and (target := transitions[suffix].setdefault(word, last)) == last
            ):
                suffix = links[suffix]
            if suffix < 0:
                continue
            if lengths[target] == lengths[suffix] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[suffix] + 1)
            min_doc_ids.append(min_doc_ids[target])
            links[last] = links[target] = clone
            while suffix >= 0 and transitions[suffix][word] == target:
                transitions[suffix][word] = clone
                suffix = links[suffix]
    return transitions, links, lengths, min_doc_ids
