"""Passage-level deduplication using content-defined chunking.

Each text is split wherever a rolling gear hash is the minimum of a window of ``max_chunk``
positions. Chunk boundaries therefore depend only on nearby content, so a passage produces the same
chunks regardless of its offset or any text inserted before it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from roadledger.llm.batches import (
    to_bytes_list,
    iter_slices,
    utf8_char_start_mask,
    to_utf8_bytes,
)
from roadledger.llm.frames import (
    apply_document_results,
    broadcast_if_small,
    evaluate_once,
    text_version,
)
from roadledger.llm.inputs import read_table
from roadledger.operators.groups import get_max_group_rows
from roadledger.operators.keys import define, summarize
from roadledger.session import materialize

GEAR_WINDOW = 32
MAX_CHUNK = 64
MIN_REPEAT = 120

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_CHUNK_SCHEMA = (
    "doc_id long, version int, start int, stop int, digest long, seen boolean"
)
_POSITION_EXPR = "struct(doc_id IS NULL AS is_last, doc_id, version, start)"
# Expected number of sampled copies of a chunk whose frequency is at the per-task row limit.
_SAMPLE_SIZE_AT_LIMIT = 50


def dedup_passages(
    spark: SparkSession,
    data_dir: str,
    min_repeat: int = MIN_REPEAT,
    max_chunk: int = MAX_CHUNK,
) -> DataFrame:
    """Remove passages from each document that already appear earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_repeat, max_chunk)


def remove_repeated_passages(
    docs: DataFrame, min_repeat: int = MIN_REPEAT, max_chunk: int = MAX_CHUNK
) -> DataFrame:
    """Remove runs of duplicate chunks spanning at least ``min_repeat`` bytes from ``text``.

    Adds ``removed_spans`` (half-open byte ranges in the original text) and ``removed_bytes``.
    Chunks are ordered by ``doc_id`` (nulls last), then by position, and the first occurrence of
    each digest is always kept. Every repeat of ``min_repeat + 2 * max_chunk + GEAR_WINDOW`` bytes
    is detected, not counting any prefix that consists of one short phrase repeated.

    Null and empty texts are unchanged, and long texts are never truncated. Duplicate rows count as
    one document and all get its result. Different texts with the same id are ordered by hash.
    Empty input returns an empty result. Other columns are preserved unless an output column has
    the same name.
    """
    chunks = mark_common_chunks(chunk_documents(docs, max_chunk), docs, max_chunk)
    # Known duplicates need no ranking, so salt them by position to avoid skew.
    salt = F.when(F.col("seen"), F.hash("doc_id", "start", F.spark_partition_id()))
    digest_window = Window.partitionBy("digest", salt).orderBy(
        F.asc_nulls_last("doc_id"), "version", "start"
    )
    ranked = chunks.withColumn("rank", F.rank().over(digest_window))
    duplicates_by_doc = ranked.filter("seen OR rank > 1").groupBy("doc_id", "version")
    starts = F.collect_set("start")
    stops = F.collect_set("stop")
    spans = F.zip_with(
        F.sort_array(F.array_except(starts, stops)),
        F.sort_array(F.array_except(stops, starts)),
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    long_spans = F.filter(
        spans, lambda span: span["stop"] - span["start"] >= min_repeat
    )
    spans_df = duplicates_by_doc.agg(long_spans.alias("spans")).filter(
        "size(spans) > 0"
    )
    return apply_document_results(docs, spans_df, _build_deduplicated_columns)


def mark_common_chunks(
    chunks: DataFrame, docs: DataFrame, max_chunk: int = MAX_CHUNK
) -> DataFrame:
    """Mark nearly all copies of the most frequent ``chunks`` of ``docs`` as ``seen``.

    Frequent chunks are detected in a sample of the documents, and every copy after the first
    sampled one is marked. About 1/50 of ``spark.roadledger.groupRows`` copies precede that one,
    regardless of the total count. Sampling affects only how work is distributed, never which copy
    counts as the first.
    """
    fraction = min(1.0, _SAMPLE_SIZE_AT_LIMIT / get_max_group_rows(docs.sparkSession))
    sampled = chunk_documents(docs.sample(fraction, seed=0), max_chunk)
    digest_counts = summarize(
        sampled, ["digest"], witness=f"min({_POSITION_EXPR})", n="count(*)"
    )
    hot_digests = materialize(
        digest_counts.filter(f"n >= {_SAMPLE_SIZE_AT_LIMIT}").drop("n")
    )
    joined = chunks.join(broadcast_if_small(hot_digests), "digest", "left")
    return define(joined, seen=f"seen OR ({_POSITION_EXPR} > witness) IS TRUE").select(
        chunks.columns
    )


def chunk_documents(docs: DataFrame, max_chunk: int = MAX_CHUNK) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``version``, ``start``, ``stop`` and ``digest``.

    Offsets are in bytes. ``seen`` flags chunks that have an earlier copy in the same batch.
    """
    if max_chunk < 4:
        raise ValueError("max_chunk must leave room for a character of four bytes")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _chunk_batch(batch[row_slice], max_chunk)

    inputs = docs.select(F.col("doc_id").cast("long"), text_version(), to_utf8_bytes())
    # Sort so that a retried task gets the same batches and marks the same chunks as ``seen``.
    ordered = inputs.toDF("doc_id", "version", "text").sortWithinPartitions(
        "doc_id", "version"
    )
    return ordered.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``h = 2 * h + GEAR[byte]`` per byte by window doubling."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _chunk_batch(batch: pa.RecordBatch, max_chunk: int) -> pa.RecordBatch:
    texts = to_bytes_list(batch["text"])
    padding = max(GEAR_WINDOW, max_chunk)
    buffer = bytes(padding).join([b"", *texts, b""])
    sizes = np.array([len(text) for text in texts])
    doc_ends = np.cumsum(sizes + padding)
    doc_starts = doc_ends - sizes

    starts = _find_chunk_starts(
        np.frombuffer(buffer, np.uint8), doc_starts, doc_ends, max_chunk
    )
    doc_indices = np.searchsorted(doc_ends, starts, "right")
    stops = np.minimum(np.append(starts, len(buffer))[1:], doc_ends[doc_indices])
    chunks = (
        buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    )
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
    starts, stops = (
        (offsets - doc_starts[doc_indices]).astype(np.int32)
        for offsets in (starts, stops)
    )

    sort_keys = (
        batch["doc_id"].is_null(),
        batch["doc_id"].fill_null(0),
        batch["version"],
    )
    _, doc_ranks = np.unique(np.column_stack(sort_keys), axis=0, return_inverse=True)
    seen = _is_duplicate_chunk(digests, doc_ranks.ravel()[doc_indices] << 32 | starts)
    keys = {name: batch[name].take(doc_indices) for name in ("doc_id", "version")}
    return pa.record_batch(
        keys | {"start": starts, "stop": stops, "digest": digests, "seen": seen}
    )


def _find_chunk_starts(
    data: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray, width: int
) -> np.ndarray:
    """Return each text's start offset and the lowest-cost boundary of every window within a text.

    The cost is the hash of the preceding bytes, with a penalty for splitting a word and a larger
    one for splitting a character.
    """
    cost = np.zeros(len(data), np.int32)
    cost[1:] = (
        compute_gear_hashes(data[:-1]) >> 3
        | (data[:-1] > ord(" ")).astype(np.uint32) << 29
    )
    cost |= (~utf8_char_start_mask(data)).astype(np.int32) << 30
    for gap_start, gap_stop in zip([0, *doc_ends], [*doc_starts, len(data)]):
        cost[gap_start:gap_stop] = -1

    window_min = _sliding_window_reduce(np.minimum, cost, width)
    max_window_min = _sliding_window_reduce(
        np.maximum, np.pad(window_min, width - 1, constant_values=-1), width
    )
    boundaries = np.flatnonzero((max_window_min == cost) & (cost >= 0))
    boundaries = _prune_tied_boundaries(boundaries, cost[boundaries], width)
    is_start = np.zeros(len(data), bool)
    is_start[boundaries] = is_start[doc_starts[doc_starts < doc_ends]] = True
    return np.flatnonzero(is_start)


def _prune_tied_boundaries(
    boundaries: np.ndarray, costs: np.ndarray, width: int
) -> np.ndarray:
    """Keep as few tied boundaries as ``width`` allows, since periodic text ties at every period."""
    periods = np.diff(boundaries, prepend=0)
    indices = np.arange(len(boundaries))
    is_tied = (np.diff(costs, prepend=-1) == 0) & (periods < width)
    index_in_run = indices - np.maximum.accumulate(np.where(is_tied, 0, indices))
    is_inner = is_tied & np.roll(is_tied, -1)
    return boundaries[~is_inner | (index_in_run % np.maximum(width // periods, 1) == 0)]


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _is_duplicate_chunk(digests: np.ndarray, positions: np.ndarray) -> np.ndarray:
    unique_digests, group_ids = np.unique(digests, return_inverse=True)
    first_positions = np.full(len(unique_digests), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, group_ids, positions)
    return positions > first_positions[group_ids]


def _build_deduplicated_columns(finding: Column) -> dict[str, Column]:
    spans = F.coalesce(finding["spans"], F.array())

    def remove_spans(data: Column) -> Column:
        retained_segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.length(data)),
            lambda start, stop: F.substr(data, start + 1, stop - start).cast("string"),
        )
        return F.array_join(retained_segments, "")

    return {
        "text": F.when(finding.isNull(), F.col("text")).otherwise(
            evaluate_once(to_utf8_bytes(), remove_spans)
        ),
        "removed_spans": spans,
        "removed_bytes": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["stop"] - span["start"],
        ),
    }
