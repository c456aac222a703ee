"""A generalised suffix automaton over words (Blumer et al. 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

ROOT = 0
UNKNOWN = -1
LANE_WORDS = 64


class SuffixAutomaton:
    """Recognises every substring of the input word sequences, using under two states per word.

    A state represents the substrings that share the same end positions. The longest has
    ``depth[state]`` words, and the rest are its suffixes down to ``depth[link[state]] + 1`` words,
    where ``link`` holds the suffix links.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for words in sequences:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

    def stream(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        state, length = ROOT, 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = depth[state]
            if state := transitions[state].get(word, ROOT):
                length += 1
            yield state, length

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new_state = self._add_state({}, ROOT, self.depth[last] + 1)
        state = last
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, depth: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.depth) - 1


class FlatAutomaton(NamedTuple):
    """A built automaton over word ids, as integer arrays that are cheap to serialize and store."""

    link: np.ndarray
    depth: np.ndarray
    move_keys: np.ndarray
    move_targets: np.ndarray

    @classmethod
    def of(cls, automaton: SuffixAutomaton) -> "FlatAutomaton":
        """Flatten an automaton whose words are non-negative integer ids."""
        transitions = automaton.moves
        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        words = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64
        )
        # Append a maximum-value sentinel key so that binary searches stay in bounds.
        keys = np.append(_transition_keys(sources, words), np.iinfo(np.int64).max)
        order = keys.argsort()
        link = narrow(np.array(automaton.link))
        depth = narrow(np.array(automaton.depth))
        return cls(link, depth, keys[order], narrow(np.append(targets, ROOT)[order]))

    def stream(
        self, words: np.ndarray, lane_words: int = LANE_WORDS
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized `SuffixAutomaton.stream`, returning arrays of states and match lengths.

        The words are split into lanes that advance in lockstep. A lane continues into the next one
        while its match starts within its own range, because the next lane cannot see that match.
        """
        pos = np.arange(0, len(words), lane_words)
        stop = np.minimum(pos + lane_words, len(words))
        words = np.append(words, UNKNOWN)
        states, lengths = np.zeros((2, len(words)), np.int64)
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            word = words[pos]
            keys = _transition_keys(state, word)
            indices = self.move_keys.searchsorted(keys)
            has_transition = self.move_keys[indices] == keys
            should_reset = ~has_transition & ((state == ROOT) | (word == UNKNOWN))
            fallback_state = np.where(should_reset, ROOT, self.link[state])
            state = np.where(has_transition, self.move_targets[indices], fallback_state)
            length = np.where(has_transition, length + 1, self.depth[fallback_state])

            np.maximum.at(lengths, pos[has_transition], length[has_transition])
            is_longest = has_transition & (length == lengths[pos])
            states[pos[is_longest]] = state[is_longest]
            pos = pos + (has_transition | should_reset)
            is_active = pos - length < stop
            pos, stop, state, length = (
                array[is_active] for array in (pos, stop, state, length)
            )
        return states[:-1], lengths[:-1]

    def suffix(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Follow suffix links from ``states`` to the states of their last ``lengths`` words."""
        states, active = states.copy(), np.arange(len(states))
        while len(active):
            active = active[self.depth[self.link[states[active]]] >= lengths[active]]
            states[active] = self.link[states[active]]
        return states


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast integers (all >= -1) to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def _transition_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | words
