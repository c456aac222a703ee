"""A double-array trie (Aoe 1989) with vectorized search from every position of a text."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ROOT, _NONE = 0, -1


class DoubleArrayTrie:
    """Maps byte strings to IDs. Node ``n`` has a transition on byte ``b`` to slot ``base[n] + b``
    if that slot's ``check`` value is ``n``.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        capacity = sum(map(len, ids)) + 256 * (len(ids) + 2)
        base, check, value = {}, {}, {}
        occupied = bytearray(capacity)
        occupied[_ROOT], search_start = 1, 0
        stack = [(_ROOT, 0, sorted(ids))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = ids[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Single-child nodes backfill gaps; other nodes resume searching near the last allocation.
            min_byte = min(children)
            slot = occupied.find(
                0, max(min_byte, search_start if len(children) > 1 else 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[node], search_start = slot - min_byte, max(search_start, slot - 256)
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))

        size = max(base.values(), default=0) + 256
        self.base = _to_dense_array(base, size, 0)
        self.check = _to_dense_array(check, size, _NONE)
        self.value = _to_dense_array(value, size, _NONE)

    def matches(
        self, data: np.ndarray, room: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, stop offsets and IDs of all keys in ``data``, by key length.

        ``room`` gives the maximum length of a match starting at each position.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), _ROOT, np.int32)
        length = 0
        while len(starts):
            slots = self.base.take(nodes) + data.take(starts + length)
            active = np.flatnonzero(
                (self.check.take(slots) == nodes) & (room.take(starts) > length)
            )
            starts = starts.take(active)
            nodes = slots.take(active)
            length = length + 1
            ids = self.value.take(nodes)
            matched = np.flatnonzero(ids != _NONE)
            yield starts.take(matched), starts.take(matched) + length, ids.take(matched)
            if len(starts) and starts[-1] + length == len(data):
                starts, nodes = starts[:-1], nodes[:-1]


def _to_dense_array(values: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(values)] = list(values.values())
    return array
