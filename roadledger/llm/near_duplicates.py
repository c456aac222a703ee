"""Near-duplicate clustering: tensored MinHash candidates, verified on full shingle sets.

Documents with identical shingle sets are first collapsed into one node. The remaining duplicates
are linked iteratively, so a bucket is never expanded into all of its pairs. In each pass, every
node generates a few candidates from other components, the candidate pairs are verified against the
texts, and the components are merged. Iteration stops once every node has generated all candidates
that its parity bitmap does not rule out. Buckets that still have many unlinked nodes after the
first pass are rebucketed by their rarest shingles, and comparisons are skipped between large
components that provably have no edge between them (see `camps`).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_bytes_list, to_utf8_bytes
from roadledger.llm.buckets import (
    compute_bucket_stats,
    find_unresolved_members,
    with_component,
)
from roadledger.llm.camps import merge_dissimilar_roots
from roadledger.llm.frames import broadcast_if_small, restore_columns, stash_columns
from roadledger.llm.inputs import read_table
from roadledger.llm.minhash import (
    MinHashConfig,
    fold_parity,
    sketch_documents,
    build_lsh_keys,
)
from roadledger.llm.rare_shingles import bucket_by_rare_shingles, explode_shingles
from roadledger.operators.components import connected_components
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.session import materialize, create_empty_df

BLOCK_ROWS = 256

_INITIAL_BUCKETS = 4
_QUOTA_GROWTH = 64
# Above this many blocks of outsiders, tiling a bucket costs more than ranking its shingles.
_OVERSIZED_BUCKET_BLOCKS = 4
# Candidates within this fraction of the maximum distance almost always pass verification.
_HIGH_CONFIDENCE_RATIO = 0.75
_LINKS_PER_TASK = 1_000_000
_CANDIDATE_PAIR_TYPE = pa.struct(
    {"high": pa.int64(), "low": pa.int64(), "has_more": pa.bool_()}
)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the lowest id per group as kept."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, MinHashConfig(shingle_words, threshold))


def group_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (lowest linked id) and ``kept`` per row.

    Texts are never truncated. Rows with a null text, no words or a null id are never linked; those
    with a null id are kept with a null component. Duplicate rows get the same result. Different
    texts with the same id each get a row and may cause their groups to merge. Empty input gives
    empty output, and other columns are ignored.

    Buckets are processed in tiles of about ``block_rows`` by ``block_rows`` members.
    """
    sketches = materialize(sketch_documents(docs, resemblance))
    is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = {
        name: f"first({name})" for name in ("n_shingles", "halves", "parity")
    }
    nodes = materialize(
        summarize(
            sketches.filter(is_linkable),
            ["set_digest"],
            node="bigint(min(doc_id))",
            **sketch_aggs,
        )
    )
    roots = _link_nodes(docs, nodes, resemblance, block_rows)

    components = with_component(nodes.select("set_digest", "node"), roots)
    assigned = skew_safe_join(
        sketches.filter(is_linkable), components, ["set_digest"], "inner"
    )
    singletons = sketches.filter(~is_linkable).selectExpr(
        "doc_id", "n_shingles", "doc_id AS component"
    )
    groups = assigned.select(*singletons.columns).union(singletons)
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, deduplicated and with all their columns."""
    groups = group_near_duplicates(docs, resemblance).filter("doc_id IS NOT NULL")
    doc_stats = summarize(groups, ["doc_id"], kept="any(kept)", n_rows="count(*)")
    affected = materialize(doc_stats.filter("NOT kept OR n_rows > 1"))
    rows = stash_columns(docs, "doc_id")
    unaffected = rows.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = broadcast_if_small(affected.filter("kept").select("doc_id"))
    duplicates = rows.join(duplicate_ids, "doc_id", "left_semi")
    return restore_columns(
        unaffected.union(duplicates.dropDuplicates(["doc_id", "text"]))
    )


def _link_nodes(
    docs: DataFrame, nodes: DataFrame, resemblance: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that has at least one edge."""
    # Up to this bucket size, tiling replicates each member less than splitting by key could.
    split_threshold = block_rows * resemblance.collection_size
    members = materialize(build_lsh_keys(nodes, resemblance, split_threshold))
    candidates = broadcast_if_small(materialize(members.select("node").distinct()))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), to_utf8_bytes().alias("text")
    )
    texts = materialize(texts.join(candidates, "node", "left_semi"))
    bitmaps = nodes.select("node", "n_shingles", "parity").join(
        candidates, "node", "left_semi"
    )
    # Duplicates share their lowest-ranked buckets, so those suffice for the first, partial pass.
    initial_members = define(
        members.filter(f"rank < {_INITIAL_BUCKETS}"), earlier="slice(earlier, 1, 0)"
    )

    def get_shingles(node_subset: DataFrame) -> DataFrame:
        return explode_shingles(
            texts.join(broadcast_if_small(node_subset), "node"), resemblance
        )

    roots = create_empty_df(docs.sparkSession, "node long, root long")
    quota = 1
    converged = False
    checked_pairs = create_empty_df(docs.sparkSession, "high long, low long")
    while not converged:
        is_first_pass = quota == 1
        if is_first_pass:
            active_members = with_component(initial_members, roots)
        else:
            merged_roots = merge_dissimilar_roots(
                members, roots, get_shingles, resemblance.threshold
            )
            active_members = with_component(members, merged_roots)
        unresolved = skew_safe_join(
            find_unresolved_members(active_members), bitmaps, ["node"], "inner"
        )
        tiles = _build_tiles(unresolved, block_rows, diagonal_only=is_first_pass)
        candidate_pairs = materialize(_propose(tiles, resemblance.threshold, quota))
        new_pairs = candidate_pairs.join(checked_pairs, ["high", "low"], "left_anti")
        roots = _merge_components(roots, _confirm(new_pairs, texts, resemblance))
        checked_pairs = checked_pairs.union(candidate_pairs.select("high", "low"))
        if is_first_pass:
            members, roots = _rebucket_oversized(
                members, roots, texts, resemblance, block_rows
            )
        converged = (
            not is_first_pass and candidate_pairs.filter("has_more").count() == 0
        )
        quota *= _QUOTA_GROWTH
    return roots


def _rebucket_oversized(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    resemblance: MinHashConfig,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replace buckets that have too many outsiders with rare-shingle buckets, preserving recall.

    If a new bucket is also large, its members are first verified against its smallest set, which
    links pages that consist mostly of a shared template. Returns the updated members and roots.
    """
    stats = compute_bucket_stats(with_component(members, roots))
    oversized = materialize(
        stats.filter(f"n_outsiders > {_OVERSIZED_BUCKET_BLOCKS * block_rows}").select(
            "bucket"
        )
    )
    if oversized.isEmpty():
        return members, roots
    oversized = broadcast_if_small(oversized)
    affected_nodes = (
        members.join(oversized, "bucket", "left_semi").select("node").distinct()
    )
    rare_buckets = materialize(
        bucket_by_rare_shingles(
            texts.join(affected_nodes, "node", "left_semi"), resemblance
        )
    )
    star_pairs = rare_buckets.filter(
        f"n_holders > {block_rows} AND node != smallest"
    ).selectExpr("greatest(node, smallest) AS high", "least(node, smallest) AS low")
    rebucketed = define(
        rare_buckets,
        rank="0",
        rights="array(0L)",
        earlier="CAST(array() AS array<long>)",
    )
    return (
        members.join(oversized, "bucket", "left_anti").unionByName(
            rebucketed.select(members.columns)
        ),
        _merge_components(roots, _confirm(star_pairs.distinct(), texts, resemblance)),
    )


def _build_tiles(members: DataFrame, block_rows: int, diagonal_only: bool) -> DataFrame:
    """Split buckets into tiles that pair outsiders (``seekers``) with members (``targets``).

    Processing only the diagonal takes linear time. Each bucket is split differently, so this is
    enough to link a large group of duplicates, whose members are then no longer outsiders.
    """
    seeker_count_col = "n_members" if diagonal_only else "n_outsiders"
    n_rows = f"ceil({seeker_count_col} / {block_rows})"
    n_columns = f"ceil(n_members / {block_rows})"
    assigned = define(
        members,
        own_row=f"pmod(xxhash64(bucket, node), {n_rows})",
        own_column=f"pmod(xxhash64(bucket, node), {n_columns})",
    )
    tile_key = "named_struct('tile_row', {}, 'tile_column', {})".format
    target_keys = (
        f"transform(sequence(0, {n_rows} - 1), i -> {tile_key('i', 'own_column')})"
    )
    seeker_keys = (
        f"transform(sequence(0, {n_columns} - 1), j -> {tile_key('own_row', 'j')})"
    )
    if diagonal_only:
        tile_keys = f"array({tile_key('own_row', 'own_column')})"
    else:
        tile_keys = f"concat({target_keys}, IF(is_outsider, {seeker_keys}, array()))"
    member = "struct(node, component, n_shingles, parity, rights, earlier)"
    exploded = assigned.selectExpr("*", f"posexplode({tile_keys}) AS (place, tile)")
    exploded = exploded.filter(f"place < {n_rows} OR tile.tile_column != own_column")
    tiles = summarize(
        exploded,
        ["bucket", "tile"],
        seekers=f"collect_list({member}) FILTER (WHERE is_outsider AND tile.tile_row = own_row)",
        targets=f"collect_list({member}) FILTER (WHERE tile.tile_column = own_column)",
    )
    return tiles.select("seekers", "targets")


def _propose(tiles: DataFrame, threshold: float, quota: int) -> DataFrame:
    """Return distinct candidate pairs (``high`` > ``low``); ``has_more`` flags quota truncation."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for seekers, targets in zip(batch["seekers"], batch["targets"]):
                pairs.update(
                    _find_nearest_candidates(
                        seekers.as_py(), targets.as_py(), threshold, quota
                    )
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(pairs), _CANDIDATE_PAIR_TYPE)
            )

    pairs = tiles.mapInArrow(generate_pairs, "high long, low long, has_more boolean")
    return summarize(pairs, ["high", "low"], has_more="any(has_more)")


def _find_nearest_candidates(
    seekers: list[dict], targets: list[dict], threshold: float, quota: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield each seeker's nearest targets in other components that could meet the threshold.

    A pair must share an LSH table key here, and is skipped if it shared an ``earlier`` bucket.
    High-confidence candidates are ordered by node id, so duplicates form stars rather than cliques.
    """
    # Similar sets differ by at most this fraction of their combined size; epsilon covers rounding.
    max_distance = (1 - threshold) / (1 + threshold) + 1e-9
    seekers_by_width = defaultdict(list)
    for seeker in seekers:
        seekers_by_width[len(seeker["parity"])].append(seeker)
    for group in seekers_by_width.values():
        seeker_sizes = [seeker["n_shingles"] for seeker in group]
        min_size, max_size = (
            min(seeker_sizes) * threshold - 1,
            max(seeker_sizes) / threshold + 1,
        )
        in_range = [
            target for target in targets if min_size <= target["n_shingles"] <= max_size
        ]
        if not in_range:
            continue
        width = min(len(member["parity"]) for member in (group[0], *in_range))
        bitmaps = np.array(
            [fold_parity(target["parity"], width) for target in in_range]
        )
        nodes, components, sizes = np.array(
            [
                (target["node"], target["component"], target["n_shingles"])
                for target in in_range
            ]
        ).T
        for seeker in group:
            hamming = np.bitwise_count(
                bitmaps ^ fold_parity(seeker["parity"], width)
            ).sum(axis=1)
            size, node = seeker["n_shingles"], seeker["node"]
            distance = np.maximum(hamming, abs(sizes - size)) / (sizes + size)
            eligible = np.flatnonzero(
                (distance <= max_distance) & (components != seeker["component"])
            )
            clamped_distance = np.maximum(
                distance[eligible], max_distance * _HIGH_CONFIDENCE_RATIO
            )
            ranked = eligible[np.lexsort((nodes[eligible], clamped_distance))].tolist()
            earlier, rights = set(seeker["earlier"]), set(seeker["rights"])
            candidates = (
                target["node"]
                for target in map(in_range.__getitem__, ranked)
                if earlier.isdisjoint(target["earlier"])
                and not rights.isdisjoint(target["rights"])
            )
            nearest = list(islice(candidates, quota + 1))
            for candidate in nearest[:quota]:
                yield max(node, candidate), min(node, candidate), len(nearest) > quota


def _confirm(
    pairs: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    def verify_batch(high_texts, low_texts):
        return [
            (resemblance.confirms(*pair),)
            for pair in zip(to_bytes_list(high_texts), to_bytes_list(low_texts))
        ]

    for side in ("low", "high"):
        pairs = skew_safe_join(pairs, texts.toDF(side, f"{side}_text"), [side], "inner")
    compared = apply_arrow_kernel(
        pairs, verify_batch, "alike boolean", F.col("high_text"), F.col("low_text")
    )
    return compared.filter("alike").select("high", "low")


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component roots after adding ``edges``.

    Each task first reduces a bounded partition of the edges to stars, which saves global passes.
    """
    edges = materialize(edges.union(roots.filter("node > root").toDF("high", "low")))
    partitioned = edges.repartition(max(1, math.ceil(edges.count() / _LINKS_PER_TASK)))
    return materialize(
        connected_components(
            partitioned.mapInArrow(_reduce_to_stars, "high long, low long")
        )
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["high"], batch["low"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes > nodes[root]
    yield pa.record_batch({"high": nodes[is_child], "low": nodes[root][is_child]})
