"""A suffix automaton index of benchmark items that maps each state to the windows ending there."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.suffix_automaton import (
    ROOT,
    UNKNOWN,
    FlatAutomaton,
    SuffixAutomaton,
    narrow,
)

# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_END_MARKER = b"|"
_NO_WINDOW = -1


class WordBatch:
    """A batch of texts tokenized into one flat array, with a non-word end marker after each text."""

    def __init__(self, texts: Iterable[bytes]):
        terminated = [
            b" ".join((text.translate(NORMALIZATION_TABLE), _END_MARKER)).lstrip()
            for text in texts
        ]
        word_lists = pc.ascii_split_whitespace(
            pa.array(terminated, pa.large_binary()).view(pa.large_utf8())
        )
        encoded = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
        self.distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self.bounds = word_lists.offsets.to_numpy()
        self.counts = np.diff(self.bounds) - 1

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``UNKNOWN`` if it is out of vocabulary."""
        return (
            pc.index_in(self.distinct, vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()[self._codes]
        )


@dataclass
class Matches:
    """Match results for one text: longest match length, matched word ranges and item IDs."""

    longest: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)


@dataclass(frozen=True)
class ItemIndex:
    """An index of item windows, stored as flat arrays about eight times the size of the items.

    Identical windows are deduplicated across items. Each window has a ``width`` and a range in
    ``owners`` listing its items. Each state has a linked list of the windows that can end there.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    automaton: FlatAutomaton
    width: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    first_window: np.ndarray
    next_window: np.ndarray

    @classmethod
    def of(
        cls, item_ids: list, texts: list[bytes], window_width: Callable[[int], int]
    ) -> "ItemIndex":
        """Build an index. ``window_width`` maps an item's word count to the width of its windows."""
        words = WordBatch(texts)
        vocabulary = words.distinct.filter(pc.not_equal(words.distinct, _END_MARKER))
        word_ids = words.ids(vocabulary)
        items = (
            word_ids[start : stop - 1].tolist()
            for start, stop in pairwise(words.bounds)
        )
        automaton = FlatAutomaton.of(SuffixAutomaton(items))

        states, lengths = automaton.stream(word_ids)
        owners = np.repeat(np.arange(len(texts)), words.counts + 1)
        widths = np.array([window_width(count) for count in words.counts.tolist()])[
            owners
        ]
        is_end = lengths >= widths
        states = automaton.suffix(states[is_end], widths[is_end])
        postings = np.unique(
            np.stack([states, widths[is_end], owners[is_end]], axis=1), axis=0
        )
        group_starts = np.flatnonzero(
            np.diff(postings[:, :2], axis=0, prepend=-1).any(axis=1)
        )
        window_arrays = (
            postings[group_starts, 1],
            postings[:, 2],
            np.append(group_starts, len(postings)),
        )
        chains = _build_window_chains(postings[group_starts, 0], automaton.link)
        item_id_array = pa.array(item_ids, pa.string())
        return cls(
            item_id_array, vocabulary, automaton, *map(narrow, window_arrays), *chains
        )

    def to_arrays(self) -> dict:
        """Convert the index to plain containers that can be unpickled without this library."""
        return vars(self) | {"automaton": tuple(self.automaton)}

    @classmethod
    def from_arrays(cls, arrays: dict) -> "ItemIndex":
        """Rebuild an index from the output of `to_arrays` without copying."""
        return cls(**arrays | {"automaton": FlatAutomaton(*arrays["automaton"])})

    def match(self, words: WordBatch, results: Sequence[Matches]) -> None:
        """Add this index's matches to ``results``, which has one entry per text in ``words``."""
        states, lengths = self.automaton.stream(words.ids(self.vocabulary))
        for matches, length in zip(
            results, np.maximum.reduceat(lengths, words.bounds[:-1]).tolist()
        ):
            matches.longest = max(matches.longest, length)

        coverage_deltas = np.zeros(len(states) + 1, np.int32)
        for ends, windows in self._occurrences(states, lengths):
            np.add.at(coverage_deltas, ends + 1 - self.width[windows], 1)
            coverage_deltas[ends + 1] -= 1
            text_indices, group_starts = np.unique(
                words.bounds.searchsorted(ends, "right") - 1, True
            )
            for text_idx, text_windows in zip(
                text_indices, np.split(windows, group_starts[1:])
            ):
                results[text_idx].item_ids.update(
                    self._owners_of(np.unique(text_windows))
                )

        spans = np.flatnonzero(
            np.diff(coverage_deltas.cumsum() > 0, prepend=False)
        ).reshape(-1, 2)
        text_indices = words.bounds.searchsorted(spans[:, 0], "right") - 1
        for text_idx, (start, stop) in zip(
            text_indices, (spans - words.bounds[text_indices, None]).tolist()
        ):
            results[text_idx].spans.append((start, stop))

    def _occurrences(self, states: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield batches of end positions and their windows. Positions are unique within a batch."""
        ends = np.arange(len(states))
        windows = self.first_window[states]
        while (has_window := windows != _NO_WINDOW).any():
            ends = ends[has_window]
            windows = windows[has_window]
            is_match = self.width[windows] <= lengths[ends]
            yield ends[is_match], windows[is_match]
            windows = self.next_window[windows]

    def _owners_of(self, windows: np.ndarray) -> list[str | None]:
        ranges = zip(self.owner_bounds[windows], self.owner_bounds[1:][windows])
        owners = np.concatenate([self.owners[start:stop] for start, stop in ranges])
        return self.item_ids.take(np.unique(owners)).to_pylist()


def _build_window_chains(
    states: np.ndarray, link: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's first window and each window's successor, given the windows' ``states``.

    A window that ends a suffix of a match also ends the match, so chains follow the suffix links.
    """
    output_states, group_starts = np.unique(states, return_index=True)
    direct_window = np.full(len(link), _NO_WINDOW)
    direct_window[output_states] = group_starts
    nearest_output = np.maximum(link, ROOT).astype(np.int64)
    nearest_output[output_states] = output_states
    while (nearest_output != nearest_output[nearest_output]).any():
        nearest_output = nearest_output[nearest_output]
    first_window = direct_window[nearest_output]
    is_last = np.diff(states, append=-1) != 0
    return narrow(first_window), narrow(
        np.where(is_last, first_window[link[states]], np.arange(len(states)) + 1)
    )
