"""Detect unique constraint violations in an ordered change log where values can be reassigned.

A slot is a field that holds one value, such as one driver's licence number. A change claims values
for some slots atomically: if another slot currently holds any of them, the whole change is rejected.
"""

from pyspark.sql import DataFrame

from roadledger.operators.fold import fold
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import (
    define,
    flag_matches,
    skew_safe_join,
    hint_shuffle_join,
    summarize,
    union_all,
)
from roadledger.operators.linked import group_by_connected_keys
from roadledger.session import materialize


def find_conflicts(claims: DataFrame, initial_values: DataFrame) -> DataFrame:
    """Return the ``seq`` of each rejected change.

    ``claims`` has ``seq``, ``slot`` and ``value``. ``initial_values`` has the starting ``value`` of
    each ``slot`` and may contain duplicate values. Slots and values are strings.

    Most changes are resolved regardless of order: a value that no other slot holds or claims never
    conflicts, and one held by a slot that is never updated always does. Only the rest are folded in
    order, in groups connected by shared slots and values. The number of passes does not grow with
    the length of a reassignment chain.
    """
    holders, contested = _find_contested_values(claims, initial_values)
    change_window = "OVER (PARTITION BY seq)"
    claims = define(
        skew_safe_join(claims, hint_shuffle_join(contested), ["value"]),
        is_refused=f"bool_or(is_locked IS TRUE) {change_window}",
        is_open=f"bool_or(n_holders IS NOT NULL) {change_window}",
    )
    slot_groups = ordered_groups(claims, ["slot"], ["seq"], where="NOT is_refused")
    candidates = slot_groups.running(
        previous=earlier("max", "struct(seq, is_open)")
    ).rows
    candidates = skew_safe_join(
        candidates.filter("NOT is_refused"),
        hint_shuffle_join(holders.toDF("slot", "stored")),
        ["slot"],
    )
    # A change that cannot conflict matters only if it may release a contested value.
    candidates = candidates.filter(
        "is_open OR coalesce(previous.is_open, stored IS NOT NULL)"
    )
    claim_struct = (
        "struct(slot, stored, IF(n_holders IS NULL, NULL, value) AS value, n_holders)"
    )
    changes = materialize(
        summarize(
            candidates, ["seq"], slot="min(slot)", bids=f"collect_list({claim_struct})"
        )
    )

    linked_keys = (
        "explode(array_compact(bids.slot || bids.stored || bids.value)) AS other"
    )
    groups = group_by_connected_keys(
        changes, "slot", changes.selectExpr("slot", linked_keys)
    )
    conflicts = (
        fold(groups, _apply_claim, ["bids"], "clashes boolean")
        .filter("clashes")
        .select("seq")
    )
    return conflicts.union(
        slot_groups.rows.filter("is_refused").select("seq").distinct()
    )


def _find_contested_values(
    claims: DataFrame, initial_values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the initial holders of claimed values involving multiple slots, and a row per value."""
    claimed_values, claimed_slots = (
        hint_shuffle_join(claims.select(column).distinct())
        for column in ("value", "slot")
    )
    held_values = skew_safe_join(initial_values, claimed_values, ["value"], "left_semi")
    held_values = materialize(
        flag_matches(held_values, claimed_slots, ["slot"], "may_let_go")
    )
    value_stats = summarize(
        union_all([held_values, claims.select("slot", "value")]),
        ["value"],
        n_holders="count(may_let_go)",
        is_locked="bool_or(NOT may_let_go)",
        is_contested="min(slot) < max(slot)",
    )
    contested = materialize(value_stats.filter("is_contested").drop("is_contested"))
    holders = skew_safe_join(
        held_values, hint_shuffle_join(contested), ["value"], "left_semi"
    )
    return holders.select("slot", "value"), contested


def _apply_claim(state: list | None, bids: list[dict]) -> tuple[list, tuple[bool]]:
    """Apply a change or flag a conflict. ``state`` holds updated slots and holder count deltas."""
    slot_values, holder_deltas = state = state or [{}, {}]
    updates = [
        (slot_values.get(claim["slot"], claim["stored"]), claim["value"], claim)
        for claim in bids
    ]
    if any(
        new and claim["n_holders"] + holder_deltas.get(new, 0) > (old == new)
        for old, new, claim in updates
    ):
        return state, (True,)
    for old, new, claim in updates:
        slot_values[claim["slot"]] = new
        for value, delta in (old, -1), (new, 1):
            if value and (net_delta := holder_deltas.pop(value, 0) + delta):
                holder_deltas[value] = net_delta
    return state, (False,)
