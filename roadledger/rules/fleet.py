"""Validation rules for licences, workshops, shipments and vehicle loads."""

from functools import partial

from pyspark.sql import DataFrame

from roadledger.functions.formulas import is_licence_insufficient
from roadledger.operators.fold import fold
from roadledger.operators.groups import bounded_groups, earlier
from roadledger.operators.intervals import IS_NON_EMPTY_RANGE
from roadledger.operators.keys import define, skew_safe_join, union_all
from roadledger.policy import Policy
from roadledger.rules.verdicts import (
    MIN_SEQ,
    IS_PENDING_OR_STORED,
    IS_PENDING,
    PROCESSING_ORDER,
    group_in_arrival_order,
    reject_where,
    consumes_capacity,
    with_position,
)
from roadledger.sources.chains import get_shipment_load_limits
from roadledger.sources.entities import EntitySource
from roadledger.sources.schema import TRIP_KEY


def vehicle_types(data: EntitySource, policy: Policy) -> DataFrame:
    """Return a lookup of ``vehicle_type`` by plate."""
    return data["vehicles"].select("plate", "vehicle_type")


def licence_match(drivers: DataFrame, policy: Policy) -> DataFrame:
    """Reject drivers as WRONG_LICENCE if their licence does not cover their assigned vehicle."""
    return reject_where(drivers, WRONG_LICENCE=is_licence_insufficient(policy))


def workshop_occupancy(jobs: DataFrame, policy: Policy) -> DataFrame:
    """Reject jobs as WORKSHOP_FULL if accepted jobs leave no capacity on their start date.

    A date that reaches capacity stays full, so only the first ``max_open_jobs`` jobs per start date
    can consume capacity. Only those candidates are folded, so the number of distinct dates bounds
    each workshop's fold. The fold yields the sequence number at which each date reached capacity,
    and all jobs are then validated against it in parallel.
    """
    limit = policy.max_open_jobs
    day_keys = ["workshop_vat", "start_date"]

    def reserve_capacity(
        accepted: list | None, seq: int | None, first_day: int, last_day: int | None
    ):
        accepted = accepted or []
        open_seqs = [
            MIN_SEQ,
            *(job_seq for job_seq, start, end in accepted if start <= first_day <= end),
        ]
        is_full = len(open_seqs) > limit
        if seq is not None and (seq == MIN_SEQ or not is_full):
            accepted.append([seq, first_day, last_day])
        return accepted, (open_seqs[limit] if is_full else None,)

    # Stored jobs tie on processing order. Prefer the longest, which cover all the others' dates.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(day_keys)} ORDER BY turn, end_date DESC)"
    eligible_jobs = jobs.filter(
        f"{IS_PENDING_OR_STORED} AND {IS_NON_EMPTY_RANGE} AND {consumes_capacity(jobs)}"
    )
    eligible_jobs = eligible_jobs.selectExpr(
        *day_keys, "end_date", f"{PROCESSING_ORDER} AS turn"
    )
    candidates = (
        define(eligible_jobs, rank=rank_expr).filter(f"rank <= {limit}").drop("rank")
    )
    probe_rows = jobs.filter(IS_PENDING).select(day_keys).distinct()
    events = union_all([candidates, probe_rows])
    workshop_groups = bounded_groups(
        events, ["workshop_vat"], ["turn IS NULL", "turn", "start_date"]
    )
    input_exprs = ["turn", "unix_date(start_date)", "unix_date(end_date)"]
    occupancy = fold(workshop_groups, reserve_capacity, input_exprs, "filled_at bigint")
    full_days = occupancy.filter("turn IS NULL AND filled_at IS NOT NULL").select(
        *day_keys, "filled_at"
    )
    return reject_where(
        skew_safe_join(jobs, full_days, day_keys), WORKSHOP_FULL="filled_at < seq"
    ).drop("filled_at")


def shipments_per_trip(shipments: DataFrame, policy: Policy) -> DataFrame:
    """Add ``trip_position`` and mark excess shipments as WARNED (kept) or TRIP_FULL (rejected)."""
    ranked_shipments = with_position(shipments, TRIP_KEY, "trip_position")
    status = "TRIP_FULL" if policy.enforce_max_shipments else "WARNED"
    return reject_where(
        ranked_shipments, **{status: f"trip_position > {policy.max_shipments}"}
    )


def load_limits(data: EntitySource, policy: Policy) -> DataFrame:
    """Return the trip and ``max_load`` for each shipment that resolves to a vehicle."""
    return get_shipment_load_limits(data)


def vehicle_load(lots: DataFrame, policy: Policy) -> DataFrame:
    """Reject lots as OVERWEIGHT if they would bring the trip's load to ``max_load`` or above.

    Adds ``load_before``, the weight accepted so far. It is null for a trip's first lot, which is
    exempt unless ``policy.check_first`` is set. Rejected lots consume no capacity, so a later lot
    may still fit.

    A running sum is exact up to and including a trip's first rejection. Only subsequent lots are
    folded, starting from the load at that point.
    """
    check_first = policy.check_first
    adds_load_expr = consumes_capacity(lots)

    def accumulate_load(
        state: list | None,
        initial_load: int | None,
        adds_load: bool,
        weight: int,
        max_load: int,
    ):
        (load,) = state or [initial_load]
        new_load = (load or 0) + weight
        is_overweight = (check_first or load is not None) and new_load >= max_load
        return [new_load if adds_load and not is_overweight else load], (
            load,
            is_overweight,
        )

    trip_groups = group_in_arrival_order(lots, TRIP_KEY, where="weight IS NOT NULL")
    # Use DECIMAL to avoid overflow: the sum includes rejected lots, whose weights are unbounded.
    trip_groups = trip_groups.running(
        _load=earlier("sum", f"IF({adds_load_expr}, CAST(weight AS DECIMAL(19)), NULL)")
    )
    overweight_expr = (
        f"{'coalesce(_load, 0)' if check_first else '_load'} + weight >= max_load"
    )
    check_exprs = {
        "load_before": "try_cast(_load AS BIGINT)",
        "overweight": f"{IS_PENDING} AND {overweight_expr}",
    }
    rejection_expr = (
        f"IF(overweight AND {adds_load_expr}, struct(seq, load_before), NULL)"
    )
    trip_groups = trip_groups.transform(partial(define, **check_exprs)).running(
        _refusal=earlier("min", rejection_expr)
    )
    input_exprs = ["_refusal.load_before", adds_load_expr, "weight", "max_load"]
    output_schema = "load_before bigint, overweight boolean"
    checked_lots = fold(
        trip_groups,
        accumulate_load,
        input_exprs,
        output_schema,
        only="_refusal IS NOT NULL",
    )
    return reject_where(checked_lots, OVERWEIGHT="overweight").drop(
        "overweight", "_load", "_refusal"
    )
