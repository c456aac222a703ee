"""Detect and remove benchmark contamination in training documents.

Each document is streamed once through a suffix automaton of all benchmark items, which gives the
length of the longest match ending at each word. A match counts if it is long enough or covers
enough of a short item. A large benchmark is partitioned and indexed in parallel on the executors,
and a single scan matches the documents against all of the partition indexes.
"""

import math
import pickle
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_bytes_list, to_utf8_bytes
from roadledger.llm.frames import restore_columns, stash_columns, make_temp_column_name
from roadledger.llm.inputs import read_table
from roadledger.llm.item_index import NORMALIZATION_TABLE, ItemIndex, Matches, WordBatch
from roadledger.operators.keys import summarize
from roadledger.session import materialize

_MATCH_SCHEMA = (
    "n_words long, n_hit long, longest_match long, "
    "hit_spans array<struct<start: int, stop: int>>, item_ids array<string>, "
    "cleaned_text string, still_leaks boolean"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and memory limits for contamination detection.

    A *window* is any ``min_words`` consecutive words of an item, or fewer if they make up
    ``item_coverage`` of it. Document words inside a matched window are *hits*. A document is
    dropped rather than cleaned if more than ``document_coverage`` of its words are hits.

    Each task builds an automaton for about ``automaton_bytes`` of items, using roughly 80 times
    that much memory. The finished index is roughly 8 times the size of its items. Each scan
    receives at most ``broadcast_bytes`` of indexes, or a single index if it exceeds that limit.
    Larger benchmarks take multiple scans and produce the same result.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5
    automaton_bytes: int = 4 << 20
    broadcast_bytes: int = 384 << 20

    def __post_init__(self):
        sizes = self.min_words, self.automaton_bytes, self.broadcast_bytes
        if min(sizes) < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError("limits must be positive, and item_coverage at most 1")

    def window(self, item_words: int) -> int:
        return min(
            self.min_words, max(1, math.ceil(round(self.item_coverage * item_words, 9)))
        )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), ContaminationConfig(min_words)
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Match each document's full text against the items (``item_id``, ``text``) in ``benchmark``.

    Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, even if too short to be a hit),
    ``hit_spans`` (half-open word ranges), ``item_ids`` (distinct items with a matching window,
    sorted as strings), ``cleaned_text`` (the text with hit spans removed, or null if there are
    none), and ``still_leaks`` (whether removing the spans creates a new match).

    Each row's result depends only on its text, and null text has zero words. Items without words
    never match; items with a null ID produce hits but are omitted from ``item_ids``. Empty ``docs``
    yields no rows, and an empty ``benchmark`` yields no hits. Other columns pass through unless
    their names collide with an added column.
    """
    index_batches = _broadcast_index_batches(
        _build_indexes(benchmark, config), config.broadcast_bytes
    )
    return (
        _scan(docs, index_batches[0])
        if len(index_batches) == 1
        else _scan_index_batches(docs, index_batches)
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove the spans detected by `find_contamination`, preserving the input columns.

    A document is dropped if it exceeds ``document_coverage`` or is still contaminated after
    cleaning. Documents without hits, including null and empty ones, are unchanged.
    """
    matches = find_contamination(stash_columns(docs), benchmark, config)
    is_repairable = F.col("n_hit") <= F.col("n_words") * config.document_coverage
    retained = matches.filter(is_repairable & ~F.col("still_leaks"))
    return restore_columns(
        retained.withColumn("text", F.coalesce("cleaned_text", "text"))
    )


def _build_indexes(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return one row per non-empty benchmark partition, containing its pickled ``index``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    item_size = F.coalesce(F.length("item_id"), F.lit(0)) + F.length("text")
    n_partitions = (
        items.agg(F.sum(item_size)).first()[0] or 0
    ) // config.automaton_bytes + 1

    def build_partition_index(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        if batches := [batch for batch in batches if len(batch)]:
            partition = pa.Table.from_batches(batches).to_pydict()
            index = ItemIndex.of(partition["item_id"], partition["text"], config.window)
            yield pa.record_batch({"index": [pickle.dumps(index.to_arrays())]})

    partitioned = items.repartition(n_partitions, F.xxhash64("item_id", "text"))
    return materialize(partitioned.mapInArrow(build_partition_index, "index binary"))


def _broadcast_index_batches(
    indexes: DataFrame, max_bytes: int
) -> list[list[Broadcast]]:
    """Collect and broadcast the indexes one at a time, grouped into batches of ``max_bytes``."""
    spark = indexes.sparkSession
    index_batches = [[]]
    remaining_bytes = max_bytes
    for file in sorted(indexes.inputFiles()):
        partition = indexes.filter(
            F.col("_metadata.file_name") == file.rpartition("/")[2]
        )
        for (pickled,) in partition.collect():
            if index_batches[-1] and len(pickled) > remaining_bytes:
                index_batches.append([])
                remaining_bytes = max_bytes
            index_batches[-1].append(
                spark.sparkContext.broadcast(pickle.loads(pickled))
            )
            remaining_bytes -= len(pickled)
    return index_batches


def _scan(docs: DataFrame, load: Sequence[Broadcast], *prior_cols: Column) -> DataFrame:
    """Add match columns for the index batch ``load``, merged with any struct of prior matches."""

    def kernel(texts: pa.Array, prior_matches: pa.Array | None = None) -> list[tuple]:
        results = [Matches() for _ in range(len(texts))]
        for matches, row in zip(
            results, [] if prior_matches is None else prior_matches.to_pylist()
        ):
            matches.longest, matches.item_ids = row["longest_match"], set(
                row["item_ids"]
            )
            matches.spans = [(span["start"], span["stop"]) for span in row["hit_spans"]]
        indexes = [ItemIndex.from_arrays(broadcast.value) for broadcast in load]
        return _build_match_rows(to_bytes_list(texts), indexes, results)

    return apply_arrow_kernel(docs, kernel, _MATCH_SCHEMA, to_utf8_bytes(), *prior_cols)


def _scan_index_batches(
    docs: DataFrame, index_batches: Sequence[Sequence[Broadcast]]
) -> DataFrame:
    """Scan with each index batch and merge the matches.

    Only match lengths, spans and item IDs are materialized between scans, keyed by text digest.
    """
    digest = F.unhex(F.sha2(F.coalesce(to_utf8_bytes(), F.lit(b"")), 256))

    def aggregate_matches(texts: DataFrame) -> DataFrame:
        columns = "digest", "longest_match", "hit_spans", "item_ids"
        batch_results = [
            materialize(_scan(texts, batch).select(*columns)) for batch in index_batches
        ]
        return summarize(
            reduce(DataFrame.union, batch_results),
            ["digest"],
            longest_match="max(longest_match)",
            hit_spans="flatten(collect_set(hit_spans))",
            item_ids="flatten(collect_set(item_ids))",
        )

    def join_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
        temp_name = make_temp_column_name(df)
        match_col = F.col(temp_name)
        joined = df.join(
            matches.select(F.struct("*").alias(temp_name)),
            digest == match_col["digest"],
        )
        return (
            _scan(joined, [], match_col)
            .withColumn("still_leaks", match_col["leaks"])
            .drop(temp_name)
        )

    # Spans are final only after the last batch, so rescan the cleaned texts against every batch.
    matches = materialize(
        aggregate_matches(docs.select(digest.alias("digest"), "text"))
    )
    contaminated = matches.filter("size(hit_spans) > 0").withColumn(
        "leaks", F.lit(False)
    )
    cleaned = (
        join_matches(docs.select("text"), contaminated)
        .select(digest, "cleaned_text")
        .toDF("digest", "text")
    )
    rescanned = aggregate_matches(cleaned).selectExpr(
        "digest", "size(hit_spans) > 0 AS leaks"
    )
    return join_matches(
        docs, matches.join(rescanned, "digest", "left").fillna({"leaks": False})
    )


def _build_match_rows(
    texts: list[bytes], indexes: list[ItemIndex], results: list[Matches]
) -> list[tuple]:
    """Build one ``_MATCH_SCHEMA`` row per text."""
    n_words = _update_matches(texts, indexes, results)
    cleaned_texts = {
        i: _remove_spans(texts[i], results[i].spans)
        for i in range(len(texts))
        if results[i].spans
    }
    rescan_results = {i: Matches() for i in cleaned_texts}
    if cleaned_texts:
        _update_matches(cleaned_texts.values(), indexes, list(rescan_results.values()))
    return [
        (
            n_words[i],
            sum(stop - start for start, stop in matches.spans),
            matches.longest,
            matches.spans,
            sorted(matches.item_ids - {None}),
            cleaned_texts[i].decode(errors="replace") if i in cleaned_texts else None,
            i in cleaned_texts and bool(rescan_results[i].spans),
        )
        for i, matches in enumerate(results)
    ]


def _update_matches(
    texts: Iterable[bytes], indexes: list[ItemIndex], results: list[Matches]
) -> list[int]:
    """Update ``results`` in place with each text's matches and return the word counts."""
    words = WordBatch(texts)
    for index in indexes:
        index.match(words, results)
    for matches in results:
        matches.spans = _merge_ranges(matches.spans)
    return words.counts.tolist()


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    word_offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(NORMALIZATION_TABLE))
    ]
    segment_starts = [0, *(word_offsets[stop - 1][1] for _, stop in spans)]
    segment_stops = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(segment_starts, segment_stops)
    )
