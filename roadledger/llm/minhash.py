"""Shingling, MinHash sketches and tensored LSH banding.

Standard banding needs independent minhashes for each hash table. Tensoring (Andoni and Indyk 2006,
Christiani 2019) computes two collections of ``m`` half keys and assigns a table to each left/right
pair, so ``m * m`` tables need only as many minhashes as ``m`` standard tables.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadledger.llm.batches import apply_arrow_kernel, to_bytes_list, to_utf8_bytes
from roadledger.operators.keys import skew_safe_join, summarize

_SKETCH_SCHEMA = "n_shingles long, set_digest binary, halves array<long>, parity binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048
_MAX_PARITY_BITS = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct runs
    of ``shingle_words`` words, or a single shingle if the text is shorter. Two texts are near
    duplicates if their Jaccard similarity is at least ``threshold``. For a pair exactly at the
    threshold, the false negative rate is below ``miss_rate``; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes_per_half: int = 3
    miss_rate: float = 1e-5

    def __post_init__(self):
        if min(self.shingle_words, self.hashes_per_half) < 1:
            raise ValueError("shingle_words and hashes_per_half must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def collection_size(self) -> int:
        """Number of half keys per collection. A pair is missed if either collection has no match."""
        mismatch_prob = 1 - self.threshold**self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def confirms(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of the texts' shingles meets the threshold."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        intersection = len(left_shingles & right_shingles)
        union = len(left_shingles) + len(right_shingles) - intersection
        return (
            intersection > 0 and intersection >= Fraction(str(self.threshold)) * union
        )

    def sketch(self, text: bytes) -> tuple:
        """Compute the sketch columns for one text (see `sketch_documents`)."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None, None
        batches = np.split(
            hashes, range(_SHINGLE_BATCH_SIZE, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.min(
            [(self._permutations * batch).min(axis=1) for batch in batches], axis=0
        )
        half_keys = _combine_hashes(minhashes.reshape(self.hashes_per_half, -1)).view(
            np.int64
        )
        return (
            len(hashes),
            xxh3_128_digest(hashes.tobytes()),
            half_keys,
            _parity_bitmap(hashes),
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the text's shingle set as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(_combine_hashes(self._shifted(word_hashes)))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Column vector of odd multipliers, each defining a permutation of the 64-bit integers."""
        seeds = range(2 * self.collection_size * self.hashes_per_half)
        return np.array(
            [[xxh3_64_intdigest(b"", seed) | 1] for seed in seeds], np.uint64
        )

    def _shifted(self, words):
        """Return shifted slices of ``words``, where slice ``i`` holds word ``i`` of every shingle."""
        width = min(self.shingle_words, len(words))
        return [
            words[offset : len(words) - width + 1 + offset] for offset in range(width)
        ]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        return set(zip(*self._shifted(text.lower().split())))


def sketch_documents(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and three digests of the shingle set for each row.

    ``set_digest`` identifies the set, ``halves`` holds the left half keys followed by the right,
    and ``parity`` is a bitmap in which each shingle flips one bit. All are null for an empty set.
    """

    def kernel(texts):
        return [config.sketch(text) for text in to_bytes_list(texts)]

    return apply_arrow_kernel(
        docs.select("doc_id", "text"), kernel, _SKETCH_SCHEMA, to_utf8_bytes()
    ).drop("text")


def build_lsh_keys(
    nodes: DataFrame, config: MinHashConfig, skew_threshold: int
) -> DataFrame:
    """Combine the ``halves`` of each ``node`` into its LSH keys for all hash tables.

    Each row represents one left half key paired with each of its ``rights``, and nodes that share
    a key land in the same ``bucket``. All keys for a left half are packed into one row, unless more
    than ``skew_threshold`` nodes share that half, in which case each key gets its own bucket.

    Half keys unique to one node cannot collide and are dropped. Half keys shared by the same set of
    nodes are interchangeable and are merged. Neither step loses any candidate pairs.

    ``rank`` numbers a node's buckets in order. ``earlier`` holds the node's half keys that precede
    the row's, so two nodes' ``earlier`` arrays are disjoint only in the first bucket they share.
    """
    half_keys = nodes.selectExpr("node", "posexplode(halves) AS (place, half)")
    key_stats = summarize(
        half_keys, ["half"], n="count(*)", holders="bit_xor(xxhash64(node))"
    )
    is_left = f"place < {config.collection_size}"
    left_fields = f"holders, n > {skew_threshold} AS is_crowded"
    keys_by_node = summarize(
        skew_safe_join(half_keys, key_stats.filter("n > 1"), ["half"], "inner"),
        ["node"],
        lefts=f"sort_array(collect_set(struct({left_fields})) FILTER (WHERE {is_left}))",
        rights=f"sort_array(collect_set(~holders) FILTER (WHERE NOT {is_left}))",
    )
    preceding_lefts = "slice(lefts.holders, 1, i)"
    packed_keys = (
        f"array(struct(one.holders AS bucket, rights, {preceding_lefts} AS earlier))"
    )
    split_keys = f"""transform(rights, (other, j) -> struct(xxhash64(one.holders, other) AS bucket,
        array(other) AS rights, {preceding_lefts} || slice(rights, 1, j) AS earlier))"""
    keys_expr = f"flatten(transform(lefts, (one, i) -> IF(one.is_crowded, {split_keys}, {packed_keys})))"
    ranked = keys_by_node.filter("size(rights) > 0").selectExpr(
        "node", f"posexplode(sort_array({keys_expr})) AS (rank, key)"
    )
    return ranked.select("node", "rank", "key.*")


def fold_parity(bitmap: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the same set's ``n_bytes`` bitmap, returned as 64-bit words.

    The Hamming distance between equal-sized bitmaps is a lower bound on the size of the symmetric
    difference between their shingle sets.
    """
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8)
    )


def _parity_bitmap(hashes: np.ndarray) -> bytes:
    n_bits = min(max(64, 2 << len(hashes).bit_length()), _MAX_PARITY_BITS)
    flip_counts = np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _combine_hashes(hash_arrays) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the array order."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = (combined + hashes) * _HASH_MULTIPLIER
        combined ^= combined >> 32
    return combined
