"""A bidirectional FM-index over word IDs (Lam et al. 2009) that extends phrases level by level.

A phrase's occurrences form one interval of rows in the Burrows-Wheeler transform (BWT) of the text
and another of the same size in the BWT of the reversed text. The symbols in the first interval are
the words that precede the phrase, and those in the second are the words that follow it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Terminates each text segment and never appears in a phrase. Word IDs start at 1.
SEPARATOR_ID = 0


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of equal length, each with a row in ``words`` and an occurrence ``count``.

    ``forward`` and ``backward`` hold the start rows of their intervals in the two BWTs.
    """

    words: np.ndarray
    count: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def mirrored(self) -> "Phrases":
        """Return the same phrases as they appear in the reversed text."""
        return Phrases(self.words[:, ::-1], self.count, self.backward, self.forward)


class BidirectionalIndex:
    """An FM-index over ``text``, an array of word IDs that ends with ``SEPARATOR_ID``."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._forward = _BurrowsWheelerTransform(text)
        self._backward = _BurrowsWheelerTransform(np.append(text[-2::-1], SEPARATOR_ID))

    def extend_left(self, phrases: Phrases) -> Phrases:
        """Return every one-word left extension of ``phrases`` that occurs in the text."""
        return self._forward.prepend_words(phrases)

    def extend_right(self, phrases: Phrases) -> Phrases:
        """Return every one-word right extension of ``phrases`` that occurs in the text."""
        return self._backward.prepend_words(phrases.mirrored()).mirrored()

    def levels(self, max_words: int) -> Iterator[Phrases]:
        """Yield all phrases of 1 to ``max_words`` words by length, extending on alternate sides."""
        root_start = np.zeros(1, np.int64)
        phrases = Phrases(
            np.empty((1, 0), np.int32), root_start + self._size, root_start, root_start
        )
        for n_words in range(max_words):
            phrases = (self.extend_right if n_words % 2 else self.extend_left)(phrases)
            yield phrases


class _BurrowsWheelerTransform:
    """A BWT stored as its first column (the sorted symbols) and its last-to-first (LF) mapping."""

    def __init__(self, text: np.ndarray):
        last = text[_build_suffix_array(text) - 1].astype(np.int64)
        rows = np.arange(len(text))
        first, source_rows = np.divmod(np.sort(last * len(text) + rows), len(text))
        self.first = first.astype(np.int32)
        self.last_to_first = np.empty(len(text), np.uint32)
        self.last_to_first[source_rows] = rows

    def prepend_words(self, phrases: Phrases) -> Phrases:
        """Group each interval's rows by symbol and LF-map each group to its own interval.

        In the opposite BWT, the resulting intervals are contiguous and ordered by symbol.
        """
        size, count = len(self.first), phrases.count
        parent = np.repeat(np.arange(len(count)), count)
        offsets = np.arange(len(parent)) - (np.cumsum(count) - count)[parent]
        rows = (
            np.sort(
                parent * size + self.last_to_first[phrases.forward[parent] + offsets]
            )
            % size
        )
        words = self.first[rows]
        group_starts = np.flatnonzero((offsets == 0) | (words != np.roll(words, 1)))
        is_word = words[group_starts] != SEPARATOR_ID
        counts = np.diff(group_starts, append=len(rows))[is_word]
        group_starts = group_starts[is_word]
        parent = parent[group_starts]
        extended = np.column_stack([words[group_starts], phrases.words[parent]])
        return Phrases(
            extended,
            counts,
            rows[group_starts],
            phrases.backward[parent] + offsets[group_starts],
        )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    Each separator is treated as a unique symbol, so comparisons never cross a segment boundary.
    """
    size = len(text)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    key = np.where(text == SEPARATOR_ID, rows - size, text)
    step = 1
    while len(rows):
        sort_order = np.argsort(key)
        starts, key = starts[sort_order], key[sort_order]
        is_group_start = np.append(True, key[1:] != key[:-1])
        suffix_array[rows], rank[starts] = starts, np.maximum.accumulate(
            rows * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows, starts = rows[is_tied], starts[is_tied]
        key = rank[starts] * size + rank[starts + step]
        step = step * 2
    return suffix_array
