"""Build a trie of conversations to measure the savings from a shared prefix cache.

Nodes are found by grouping the fingerprints of all prefixes at once, so the work does not depend on
the depth of the trie. A node is identified by its owner, the member with the lowest conversation
id. Subtree metrics are attributed to individual members, so each can be computed as a sum over the
members of the subtree's root.
"""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.inputs import read_table
from roadledger.llm.sequence_hash import SequenceHash
from roadledger.llm.turns import PREFIX, TURN_KEY, list_prefixes, fingerprint_turns
from roadledger.operators.groups import (
    OrderedGroups,
    earlier,
    aggregate_following,
    ordered_groups,
)
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.session import materialize, create_empty_df

NODE_KEY = ["conv_id", "depth"]
FORKS_SCHEMA = "conv_id bigint, base_id bigint, n_head bigint"

_MAX_ATTEMPTS = 4
# The ids of conversations ending at a node are serialized in blocks of at most 2**_BLOCK_BITS.
_BLOCK_BITS = 9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrefixTrie:
    """The distinct prefixes of a set of conversations.

    Attributes:
        nodes: One row per prefix, with its lowest member ``conv_id``, ``depth``,
            ``parent_conv_id``, member count ``n_convs`` and ``n_children``. ``n_leaves`` counts
            the leaves of its subtree and ``saved_tokens`` the words in the subtree's turns that
            need not be repeated. ``source_id`` and ``source_place`` identify its last stored turn.
        ends: One row per conversation (``member``), with the ``conv_id`` and ``depth`` of its
            terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, hashing the sorted, comma-joined ids ending there.

        The ids are sorted ascending and serialized in parallel blocks. Each node's blocks are then
        hashed incrementally, so the full id list is never held in memory.
        """
        block_expr = f"shiftright(member, {_BLOCK_BITS}) AS block"
        ids_expr = "binary(array_join(CAST(sort_array(collect_list(member)) AS array<string>), ','))"
        blocks = summarize(
            self.ends, [*NODE_KEY, block_expr], ids=ids_expr
        ).repartition(*NODE_KEY)
        digests = blocks.sortWithinPartitions(*NODE_KEY, "block").mapInArrow(
            _digest_blocks, "conv_id long, depth long, ends_sha256 string"
        )
        nodes = self.nodes.join(digests, NODE_KEY, "left")
        nodes = nodes.fillna(hashlib.sha256().hexdigest(), "ends_sha256")
        return nodes.select(*nodes.drop(*TURN_KEY).columns, *TURN_KEY)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct conversation prefixes and the number of words saved by sharing them."""
    return build_trie(read_table(spark, data_dir, "conversations")).with_end_digests()


def build_trie(
    conversations: DataFrame,
    forks: DataFrame | None = None,
    hashing: SequenceHash = SequenceHash(),
) -> PrefixTrie:
    """Build a trie of the (``role``, ``text``) sequences per ``conv_id``, ordered by ``turn``.

    Each row of ``forks`` replaces the first ``n_head`` turns of ``conv_id`` with up to ``n_head``
    original turns of ``base_id``. The result is exact: hash collisions are detected by comparing
    the stored turns, and the trie is then rebuilt with wider fingerprints.

    A null role or text is treated as empty. Null turns sort first, ties are broken by role and
    text, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are ignored.
    Texts are compared without truncation. A null base has no turns, a null ``n_head`` is treated
    as 0, and if a conversation has several forks, the smallest is used. Empty input gives an empty
    trie; other columns are ignored.
    """
    forks = (
        create_empty_df(conversations.sparkSession, FORKS_SCHEMA)
        if forks is None
        else forks
    )
    for _ in range(_MAX_ATTEMPTS):
        turns = fingerprint_turns(conversations, hashing)
        paths = _group_prefixes(list_prefixes(turns, forks, hashing), hashing)
        if not _has_collision(paths, turns):
            ends = paths.rows.filter("is_end").select("owner", "depth", "conv_id")
            return PrefixTrie(_summarize_nodes(paths), ends.toDF(*NODE_KEY, "member"))
        _log.warning("fingerprints of %d lanes collided", hashing.n_lanes)
        hashing = replace(hashing, n_lanes=2 * hashing.n_lanes)
    raise RuntimeError(
        f"fingerprints modulo {hashing.prime} cannot tell the prefixes apart"
    )


def _group_prefixes(prefixes: DataFrame, hashing: SequenceHash) -> OrderedGroups:
    """Return each conversation's path, with the ``owner`` and ``is_leaf`` flag of every node.

    Only nodes with multiple members are joined back.
    """
    key = ["depth", *hashing.columns(PREFIX)]
    groups = summarize(
        prefixes, key, n="count(*)", owner="min(conv_id)", is_leaf="min(is_end)"
    )
    path_nodes = define(
        skew_safe_join(prefixes, materialize(groups.filter("n > 1")), key),
        is_shared="n IS NOT NULL",
        owner="coalesce(owner, conv_id)",
        is_leaf="coalesce(is_leaf, is_end)",
    )
    return ordered_groups(
        path_nodes.drop("n", *hashing.columns(PREFIX)), ["conv_id"], ["depth"]
    )


def _has_collision(paths: OrderedGroups, turns: DataFrame) -> bool:
    """Return whether any node's members differ in their parent node or last stored turn.

    If none do, all of their turns match, by induction on depth.
    """
    shared = paths.transform(lambda df: df.filter("is_shared AND depth > 0"))
    edges = shared.running(parent=earlier("max", "owner")).rows
    edges = edges.select("owner", "depth", "parent", *TURN_KEY).distinct()
    has_mismatch = "min(struct(parent, digest)) != max(struct(parent, digest))"
    nodes = summarize(
        skew_safe_join(edges, turns, TURN_KEY, "inner"),
        ["owner", "depth"],
        differs=has_mismatch,
    )
    return not nodes.filter("differs").isEmpty()


def _summarize_nodes(paths: OrderedGroups) -> DataFrame:
    """Aggregate the paths into one row of metrics per node.

    Children and leaves are attributed to their owner, and saved turns to each other member.
    Membership only shrinks along a path, so owner ids are non-decreasing.
    """
    saved_words = "IF(owner = conv_id, 0, n_words)"
    owns_leaf = "(owner = conv_id AND is_leaf)"
    path_nodes = paths.running(
        parent=earlier("max", "owner"),
        next_owned=aggregate_following("min", "IF(owner = conv_id, depth, NULL)"),
        owns_leaf_below=aggregate_following("max", owns_leaf),
        saved_below=aggregate_following("sum", saved_words),
    )
    return summarize(
        path_nodes.rows,
        ["owner", "depth"],
        parent_conv_id="min(parent)",
        n_convs="count(*)",
        n_children="count_if(next_owned = depth + 1)",
        n_leaves=f"count_if({owns_leaf} OR owns_leaf_below)",
        saved_tokens=f"sum({saved_words} + coalesce(saved_below, 0))",
        **{name: f"min_by({name}, conv_id)" for name in TURN_KEY},
    ).withColumnRenamed("owner", "conv_id")


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(blocks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(blocks)["ids"])
        for block in blocks:
            hasher.update(b"," + block["ids"])
        return hasher.hexdigest()

    rows = (row for batch in batches for row in batch.to_pylist())
    nodes = groupby(rows, lambda row: (row["conv_id"], row["depth"]))
    digests = ((*node, compute_digest(blocks)) for node, blocks in nodes)
    while chunk := list(islice(digests, 10_000)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), [*NODE_KEY, "ends_sha256"]
        )
