"""Move cargo lots between shipments, subject to vehicle load limits.

A move frees capacity on one trip and uses it on another, so outcomes can depend on each other
across trips. Bounds on each trip's load remove some of these dependencies: a FULL trip stays
overloaded whichever lots leave it and rejects every change, while a ROOMY trip never reaches its
limit and rejects none. Only the remaining TIGHT trips create dependencies between lots, so each
connected component of lots is folded independently.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.formulas import weight_as_decimal
from roadledger.functions.text import first_matching_label
from roadledger.operators.fold import Step, fold
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.operators.linked import group_by_connected_keys
from roadledger.operators.sieve import prefilter_rows
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.rules.verdicts import IS_PENDING, reject_where
from roadledger.session import materialize
from roadledger.sources.chains import get_shipment_load_limits
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes
from roadledger.workflows.change_log import (
    IS_APPLIED,
    apply_change_log,
    assigned_value_expr,
    build_change_audit,
    merge_changes,
    reject_malformed,
)


def move_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    changes: str | None = None,
    n_commits: int = 1,
) -> DataFrame:
    """Move lots to other shipments and correct their weight or product, in arrival order.

    Each change gets a status: INVALID, NOT_FOUND, ORPHAN (the lot would have no vehicle),
    OVERWEIGHT (the vehicle would reach or exceed its load limit) or UPDATED. ``other_load`` is the
    weight of the trip's other lots at the time of the change. On an overloaded trip, even a
    product-only change is rejected.

    ``changes`` overrides the change table in ``data_dir``; changes to other entities are handled
    by ``update_by_key``. The result does not depend on ``n_commits``.
    """
    return apply_change_log(
        spark,
        data_dir,
        out_dir,
        plan_moves,
        policy,
        changes=changes,
        n_commits=n_commits,
    )


def plan_moves(data: Dataset, policy: Policy) -> Changes:
    """Return the updated ``lots`` table, the change outcomes and the quarantined rows."""
    capacities = materialize(_load_shipment_capacities(data), dense=True)
    prevalidated = materialize(_prevalidate_changes(data, capacities))
    pending = prevalidated.filter(IS_PENDING).select(
        "seq", "waybill_id", "weight", "new_weight", "home", "target"
    )
    load_checks = validate_moves(pending, capacities, policy).withColumnRenamed(
        "status", "verdict"
    )
    validated = define(
        prevalidated.join(load_checks, "seq", "left"),
        status="coalesce(status, verdict)",
    )
    validated = materialize(validated)
    audit = build_change_audit(validated, ["seq", "other_load", "status"])
    return audit.plus([merge_changes(data, "lots", validated)])


def validate_moves(
    changes: DataFrame, capacities: DataFrame, policy: Policy
) -> DataFrame:
    """Return ``seq``, ``other_load`` and ``status`` for well-formed ``changes`` to existing lots.

    Each change carries its lot's stored ``weight`` and trip (``home``), plus an optional
    ``new_weight`` and destination trip (``target``).
    """
    lot_bounds = summarize(
        changes,
        ["waybill_id"],
        lightest=weight_as_decimal("least(min(weight), min(new_weight), 0)"),
        heaviest=weight_as_decimal("greatest(max(weight), max(new_weight), 0)"),
        last_seq="max(seq)",
    )
    changes = materialize(skew_safe_join(changes, lot_bounds, ["waybill_id"], "inner"))
    lot_trips = materialize(_get_candidate_lot_trips(changes))
    trips = materialize(_classify_trips_by_load(lot_trips, capacities, policy))

    tight_lot_trips = skew_safe_join(
        lot_trips, trips.filter("regime = 'TIGHT'"), ["trip"], "left_semi"
    )
    for side in ("home", "target"):
        trip_structs = trips.selectExpr(f"trip AS {side}", f"struct(*) AS {side}_trip")
        changes = skew_safe_join(changes, trip_structs, [side])
    groups = group_by_connected_keys(
        changes, "waybill_id", tight_lot_trips.select("waybill_id", "trip")
    )
    input_exprs = [
        "waybill_id",
        "home_trip",
        "weight",
        "target_trip",
        "new_weight",
        "seq < last_seq",
    ]
    output_schema = "status string, old_trip string, old_weight bigint"
    return _with_other_load(
        fold(groups, _make_move_step(policy.check_first), input_exprs, output_schema),
        trips,
    )


def _load_shipment_capacities(data: Dataset) -> DataFrame:
    """Return the ``trip`` string key, ``max_load`` and cargo totals per shipment with a vehicle."""
    cargo = summarize(
        data["lots"], ["tracking_id"], total="sum(weight)", n_weighed="count(weight)"
    )
    shipments = get_shipment_load_limits(data).selectExpr(
        "tracking_id", "depart_ts || '/' || tax_code AS trip", "max_load"
    )
    return shipments.join(cargo, "tracking_id", "left").fillna(
        0, ["total", "n_weighed"]
    )


def _prevalidate_changes(data: Dataset, capacities: DataFrame) -> DataFrame:
    """Apply the validation checks that do not depend on earlier changes."""
    df = define(
        reject_malformed(data.changes("entity = 'lots'"), ["lots"]),
        waybill_id="row_key",
        new_weight=assigned_value_expr("weight"),
        target_id=assigned_value_expr("tracking_id"),
    )
    lots = data["lots"].selectExpr(
        "waybill_id", "weight", "tracking_id AS home_id", "1 AS found"
    )
    df = skew_safe_join(
        df, prefilter_rows(lots, df.select("waybill_id")).suspects, ["waybill_id"]
    )
    for side in ("home", "target"):
        trips = capacities.selectExpr(f"tracking_id AS {side}_id", f"trip AS {side}")
        df = skew_safe_join(df, trips, [f"{side}_id"])
    has_unmatched_target = "target_id IS NOT NULL AND target IS NULL"
    return reject_where(df, NOT_FOUND="found IS NULL", ORPHAN=has_unmatched_target)


def _get_candidate_lot_trips(changes: DataFrame) -> DataFrame:
    """Pair each changed lot with every trip it may be on, flagging where a load check may apply."""
    stack_expr = "stack(2, home, weight, target IS NULL, target, NULL, true)"
    lot_trips = changes.selectExpr(
        "*", f"{stack_expr} AS (trip, stored, is_weighed)"
    ).dropna(subset="trip")
    aggs = {
        name: f"max({name})"
        for name in ("lightest", "heaviest", "stored", "is_weighed")
    }
    return summarize(lot_trips, ["waybill_id", "trip"], **aggs)


def _classify_trips_by_load(
    lot_trips: DataFrame, capacities: DataFrame, policy: Policy
) -> DataFrame:
    """Return the stored load and ``regime`` (FULL, ROOMY or TIGHT) per trip in ``lot_trips``."""
    delta_bounds = summarize(
        lot_trips,
        ["trip"],
        least_gain=f"sum(lightest - {weight_as_decimal('stored')})",
        most_gain=f"sum(heaviest - {weight_as_decimal('stored')})",
        n_movable="count(stored)",
        is_weighed="max(is_weighed)",
    )
    load_aggs = {
        "max_load": "max(max_load)",
        "total": "sum(total)",
        "n_weighed": "sum(n_weighed)",
    }
    regime = first_matching_label(
        FULL=f"total + least_gain >= max_load AND ({policy.check_first} OR n_weighed > n_movable)",
        TIGHT="total + most_gain >= max_load AND is_weighed",
        otherwise="ROOMY",
    )
    trips = summarize(capacities, ["trip"], **load_aggs).join(delta_bounds, "trip")
    return trips.selectExpr("trip", *load_aggs, f"{regime} AS regime")


def _make_move_step(check_first: bool) -> Step:
    """Build the fold step that validates and applies one change.

    The state holds the load deltas of TIGHT trips, and the current trip and weight of each lot
    that has further changes.
    """

    def update_deltas(
        deltas: dict, trip: dict | None, weight: int | None, sign: int
    ) -> None:
        if trip and trip["regime"] == "TIGHT" and weight is not None:
            weight_delta, count_delta = deltas.pop(trip["trip"], (0, 0))
            if any(updated := [weight_delta + sign * weight, count_delta + sign]):
                deltas[trip["trip"]] = updated

    def would_overload(deltas: dict, trip: dict, weight: int) -> bool:
        if trip["regime"] != "TIGHT":
            return trip["regime"] == "FULL"
        weight_delta, count_delta = deltas.get(trip["trip"], (0, 0))
        should_check = check_first or trip["n_weighed"] + count_delta > 0
        return (
            should_check and trip["total"] + weight_delta + weight >= trip["max_load"]
        )

    def apply_move(
        state, waybill_id, home, stored_weight, target, new_weight, has_later_change
    ):
        deltas, placements = state = state or [{}, {}]
        old_trip, old_weight = placement = placements.pop(
            waybill_id, [home, stored_weight]
        )
        trip = target or old_trip
        weight = old_weight if new_weight is None else new_weight
        update_deltas(deltas, *placement, -1)
        if trip is None:
            status = "ORPHAN"
        elif weight is not None and would_overload(deltas, trip, weight):
            status = "OVERWEIGHT"
        else:
            status, placement = "UPDATED", [trip, weight]
        update_deltas(deltas, *placement, 1)
        if has_later_change:
            placements[waybill_id] = placement
        return state, (status, old_trip and old_trip["trip"], old_weight)

    return apply_move


def _with_other_load(validated: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the exact ``other_load`` at each validated change using per-trip running sums.

    Each change expands into three events: unload the lot, check the trip's load, reload the lot.
    """
    trip = "coalesce(target, old_trip)"
    weight = "coalesce(new_weight, old_weight)"
    stack_expr = f"""stack(3, -1, old_trip, old_weight, 0, {trip}, NULL,
        1, IF({IS_APPLIED}, {trip}, old_trip), IF({IS_APPLIED}, {weight}, old_weight))"""
    events = validated.selectExpr(
        "seq", "status", f"{stack_expr} AS (sign, trip, weight)"
    )
    running_sums = ordered_groups(
        events, ["trip"], ["seq", "sign"], where="trip IS NOT NULL"
    ).running(
        gain=earlier("sum", f"sign * {weight_as_decimal('weight')}"),
        n_gained=earlier("sum", "IF(weight IS NULL, 0, sign)"),
    )
    load_expr = "IF(n_weighed + nvl(n_gained, 0) > 0, try_cast(total + nvl(gain, 0) AS BIGINT), NULL)"
    load_checks = skew_safe_join(running_sums.rows.filter("sign = 0"), trips, ["trip"])
    return load_checks.selectExpr("seq", f"{load_expr} AS other_load", "status")
