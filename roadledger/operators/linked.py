"""Group rows into connected components by shared keys, so each can be folded independently."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.operators.components import connected_components
from roadledger.operators.fold import register_pickle_by_value
from roadledger.operators.groups import OrderedGroups, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, hint_shuffle_join

_MAX_NODES_IN_MEMORY = 1_000_000


def group_by_connected_keys(
    df: DataFrame, key_expr: str, links_df: DataFrame
) -> OrderedGroups:
    """Group ``df`` by the connected component of ``key_expr``, ordering each group by ``seq``.

    ``links_df`` is an edge list with two string columns. Values are compared by hash, as a collision
    only makes a group larger. Each task first reduces its own edges to star graphs, so the
    connected components search needs few iterations, if any.
    """
    src_hash, dst_hash = (f"xxhash64({name})" for name in links_df.columns)
    edges_df = links_df.selectExpr(f"{src_hash} AS high", f"{dst_hash} AS low").hint(
        "rebalance"
    )
    register_pickle_by_value(_reduce_to_stars)
    roots_df = connected_components(
        edges_df.mapInArrow(_reduce_to_stars, edges_df.schema)
    )
    labelled_df = skew_safe_join(
        define(df, node=f"xxhash64({key_expr})"), hint_shuffle_join(roots_df), ["node"]
    )
    labelled_df = define(labelled_df, component="coalesce(root, node)").drop(
        "node", "root"
    )
    return ordered_groups(labelled_df, ["component"], ["seq"])


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges to node-to-root edges with union-find, flushing at the in-memory node limit."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush_edges() -> pa.RecordBatch:
        endpoints = {"high": list(parents), "low": list(map(find_root, parents))}
        parents.clear()
        return pa.record_batch(
            {name: pa.array(nodes, pa.int64()) for name, nodes in endpoints.items()}
        )

    for batch in batches:
        for edge in zip(*(column.to_numpy().tolist() for column in batch.columns)):
            low, high = sorted(map(find_root, edge))
            if low < high:
                parents[high] = low
        if len(parents) >= _MAX_NODES_IN_MEMORY:
            yield flush_edges()
    yield flush_edges()
