"""Conversations stored as turn references, with forks that inherit another conversation's prefix."""

from pyspark.sql import DataFrame

from roadledger.llm.frames import broadcast_if_small
from roadledger.llm.sequence_hash import SequenceHash
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.session import materialize

# Key of a stored turn: its conversation ID and its 1-based position in that conversation.
TURN_KEY = ["source_id", "source_place"]
PREFIX = "prefix"

_TURN_POSITION_KEY = ["conv_id", "is_numbered", "turn"]
_WORD = r"[^\x20\x09-\x0D]+"


def fingerprint_turns(conversations: DataFrame, hasher: SequenceHash) -> DataFrame:
    """Return each turn's key, SHA-256 ``digest``, ``n_words`` and cumulative prefix fingerprint.

    Turns are ordered by ``turn`` (nulls first), then by ``role`` and ``text``. Text is shuffled
    only where needed to break a tie. Running sums of very long conversations are computed in slices.
    """
    messages = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NOT NULL AS is_numbered",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    messages = define(
        messages, digest="unhex(sha2(octet_length(role) || ':' || role || text, 256))"
    )
    n_words = f"regexp_count(text, r'{_WORD}') AS n_words"
    turns = messages.selectExpr(
        *_TURN_POSITION_KEY, "digest", n_words, "monotonically_increasing_id() AS copy"
    )

    order_by = ["is_numbered", "turn"]
    ties = materialize(
        summarize(messages, _TURN_POSITION_KEY, n="count(*)").filter("n > 1").drop("n")
    )
    if not ties.isEmpty():
        tied_messages = messages.join(
            broadcast_if_small(ties), _TURN_POSITION_KEY, "left_semi"
        ).distinct()
        turns = skew_safe_join(turns, tied_messages, [*_TURN_POSITION_KEY, "digest"])
        order_by = [*order_by, "role", "text"]

    groups = ordered_groups(turns, ["conv_id"], [*order_by, "copy"]).running(
        ahead=earlier("count")
    )
    terms = hasher.stored_as("term", hasher.shifted(hasher.of_item("digest"), "ahead"))
    running_sums = {
        total: earlier("sum", term) for total, term in zip(hasher.columns("sum"), terms)
    }
    summed = (
        groups.transform(lambda df: define(df, **terms)).running(**running_sums).rows
    )
    prefix_exprs = [
        f"coalesce({total}, 0) + {term}" for total, term in zip(running_sums, terms)
    ]
    stored_turns = define(
        summed,
        source_id="conv_id",
        source_place="ahead + 1",
        **hasher.stored_as(PREFIX, prefix_exprs),
    )
    return materialize(
        stored_turns.select(*TURN_KEY, "digest", "n_words", *hasher.columns(PREFIX))
    )


def list_prefixes(
    stored_turns: DataFrame, forks: DataFrame, hasher: SequenceHash
) -> DataFrame:
    """Return one row per ``conv_id`` and ``depth`` (starting at 0) after applying ``forks``.

    Each row has the fingerprint of the first ``depth`` turns, the key and ``n_words`` of the last
    of them, and ``is_end``. The text of a forked conversation is never rebuilt: its fingerprints
    are composed from the stored fingerprints of the inherited prefix and of its own turns.
    """
    resolved_forks = materialize(_resolve_forks(stored_turns, forks, hasher))
    prefix_cols = hasher.columns(PREFIX)
    roots = resolved_forks.selectExpr(
        "conv_id", "length", "0L AS depth", "0 AS n_words"
    )

    inherited_turns = resolved_forks.filter("n_inherited > 0").selectExpr(
        "conv_id",
        "length",
        "base_id AS source_id",
        "explode(sequence(1, n_inherited)) AS depth",
    )
    inherited_turns = skew_safe_join(
        define(inherited_turns, source_place="depth"), stored_turns, TURN_KEY, "inner"
    )

    own_turns = skew_safe_join(
        define(stored_turns, conv_id="source_id"), resolved_forks, ["conv_id"], "inner"
    )
    prefix_exprs = hasher.with_new_head(
        prefix_cols, *map(hasher.columns, ("old", "new", "growth"))
    )
    own_turns = define(
        own_turns.filter("source_place > n_head"),
        depth="source_place - n_head + n_inherited",
        **dict(zip(prefix_cols, prefix_exprs)),
    )
    prefixes = define(
        union_all([roots, inherited_turns, own_turns]),
        **hasher.stored_as(PREFIX, prefix_cols),
    )
    columns = "conv_id", "depth", *TURN_KEY, "n_words", *prefix_cols
    return materialize(prefixes.selectExpr(*columns, "depth = length AS is_end"))


def _resolve_forks(
    stored_turns: DataFrame, forks: DataFrame, hasher: SequenceHash
) -> DataFrame:
    """Return each conversation's new ``length`` and its old and new prefix fingerprints."""
    turn_counts = summarize(
        stored_turns, ["source_id AS conv_id"], n_turns="max(source_place)"
    )
    min_fork_expr = "min(struct(bigint(base_id) AS base_id, bigint(n_head) AS n_head))"
    forks = summarize(
        forks.filter("conv_id IS NOT NULL"), ["conv_id"], fork=min_fork_expr
    )
    resolved = turn_counts.join(forks, "conv_id", "full").selectExpr(
        "conv_id", "n_turns", "fork.base_id", "greatest(fork.n_head, 0) AS n_head"
    )
    resolved = skew_safe_join(
        resolved, turn_counts.toDF("base_id", "n_offered"), ["base_id"]
    )
    resolved = define(resolved, n_inherited="least(n_head, coalesce(n_offered, 0))")
    for name, *join_keys in [
        ("old", "conv_id", "n_head"),
        ("new", "base_id", "n_inherited"),
    ]:
        hash_cols = hasher.columns(name)
        prefixes = stored_turns.select(*TURN_KEY, *hasher.columns(PREFIX)).toDF(
            *join_keys, *hash_cols
        )
        resolved = skew_safe_join(resolved, prefixes, join_keys).fillna(0, hash_cols)
    growth_exprs = hasher.stored_as("growth", hasher.unit_shift("n_inherited - n_head"))
    return define(
        resolved, length="n_inherited + greatest(n_turns - n_head, 0)", **growth_exprs
    )
