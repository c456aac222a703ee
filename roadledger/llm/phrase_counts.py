"""Exact counts of all short phrases (word n-grams) in a corpus, using one FM-index per shard."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.batches import to_bytes_list, iter_slices, to_utf8_bytes
from roadledger.llm.fm_index import SEPARATOR_ID, BidirectionalIndex, Phrases
from roadledger.operators.keys import summarize
from roadledger.session import PARTITIONS_SETTING

UNKNOWN_LANGUAGE = "und"
# Text size per shard. Building the index takes about 30 times as much memory.
SHARD_BYTES = 6 << 20

_WHITESPACE = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_PACKED_COUNTS_SCHEMA = (
    "bucket int, lang string, n_words int, count long, phrases binary"
)
# A text has more phrases than words, so the aggregation uses more partitions than usual.
_BUCKETS_PER_PARTITION = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int = 1, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` where ``count`` >= ``min_count``.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and
    into words at spaces and tabs. A phrase is up to ``max_words`` consecutive words in one segment,
    and its occurrences may overlap. The empty phrase holds the total word count of its language.

    Each shard emits all of its phrases, and ``min_count`` applies only to the totals. Phrases with
    the same count and bucket are shuffled as one row. A frequent phrase costs one entry per shard.

    Null and empty texts have no words, a null language becomes ``und``, and a long text forms its
    own shard. Duplicate rows are counted each time. Empty input gives empty output; other columns
    are ignored.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get(PARTITIONS_SETTING)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            for lang, texts in shard.items():
                yield from _count_shard(lang, b"\n".join(texts), max_words, n_buckets)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    packed_counts = docs.select(
        lang.alias("lang"), to_utf8_bytes().alias("text")
    ).mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
    partial_counts = packed_counts.repartitionById(n_buckets, "bucket").selectExpr(
        "bucket",
        "lang",
        "n_words",
        "count",
        r"explode(split(string(phrases), '\n')) AS phrase",
    )
    totals = summarize(
        partial_counts, ["bucket", "lang", "phrase", "n_words"], count="sum(count)"
    )
    return totals.filter(F.col("count") >= min_count).drop("bucket")


def encode_word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Return one-based word ids, with ``SEPARATOR_ID`` after each segment, and the vocabulary."""
    data = np.frombuffer(text.lower() + b"\n", np.uint8)
    in_word = ~np.isin(np.arange(256), list(_WHITESPACE + _PHRASE_DELIMITERS))[data]
    is_delimiter = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))[data]
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(stops - starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    segment_ends = np.flatnonzero(np.logical_or.reduceat(is_delimiter, starts))
    return (
        np.insert(words.indices.to_numpy() + 1, segment_ends + 1, SEPARATOR_ID),
        words.dictionary,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[dict[str, list[bytes]]]:
    """Yield shards of texts keyed by language, exceeding ``shard_bytes`` by at most one text."""
    shard, size = {}, 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        for lang, text in zip(rows["lang"].to_pylist(), to_bytes_list(rows["text"])):
            shard.setdefault(lang, []).append(text)
            size += len(text) + 1
            if size >= shard_bytes:
                yield shard
                shard, size = {}, 0
    yield shard


def _count_shard(
    lang: str, text: bytes, max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    ids, vocabulary = encode_word_ids(text)
    if not len(ids):
        return
    yield _to_record_batch(
        lang, 0, [0], [np.count_nonzero(ids != SEPARATOR_ID)], pa.array([b""])
    )
    word_hashes = np.fromiter(
        map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )
    for n_words, phrases in enumerate(BidirectionalIndex(ids).levels(max_words), 1):
        if len(phrases.count):
            yield _to_record_batch(
                lang,
                n_words,
                *_pack_phrases(phrases, vocabulary, word_hashes, n_buckets)
            )


def _pack_phrases(
    phrases: Phrases, vocabulary: pa.Array, word_hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return buckets, counts and the newline-delimited phrases for each (bucket, count) pair.

    Word ids are local to a shard, so buckets are derived from hashes of the words themselves.
    """
    columns = phrases.words.T - 1
    phrase_hashes = np.zeros(len(phrases.count), np.uint64)
    for column in columns:
        phrase_hashes = (phrase_hashes + word_hashes[column]) * _HASH_MULTIPLIER
    group_keys = (
        phrases.count * n_buckets
        + (phrase_hashes >> np.uint64(32)).astype(np.int64) % n_buckets
    )
    order = np.argsort(group_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    space, newline = (pa.scalar(sep, pa.large_binary()) for sep in (b" ", b"\n"))
    decoded = pc.binary_join_element_wise(
        *(vocabulary.take(ids[order]) for ids in columns), space
    )
    groups = pa.LargeListArray.from_arrays(np.append(group_starts, len(order)), decoded)
    counts, buckets = np.divmod(group_keys[order[group_starts]], n_buckets)
    return buckets, counts, pc.binary_join(groups, newline).cast(pa.binary())


def _to_record_batch(
    lang: str, n_words: int, buckets, counts, phrases: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "lang": pa.repeat(lang, len(phrases)),
            "n_words": pa.repeat(pa.scalar(n_words, pa.int32()), len(phrases)),
            "count": pa.array(counts, pa.int64()),
            "phrases": phrases,
        }
    )
