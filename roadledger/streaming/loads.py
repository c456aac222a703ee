"""Stateful tracking of each trip's running load as lots are scanned.

Spark's state store holds one running total per trip. No event marks a trip as closed, so state
never expires. Each state key costs a Python call with its own pandas DataFrames, far more than
validating a trip's few lots. Each month's trips are therefore hashed into ``N_BUCKETS`` keys, and a
micro-batch reads and writes only the buckets that it touches.

Each state key is processed by one task. To handle skew, a hot trip (one with too many lots in a
batch for a single task) is offloaded: its state is frozen at its current load, and its lots are
validated in slices from then on. Weight added to hot trips is stored in the small table
``dominant_gains``.
"""

import json
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadledger.functions.times import from_micros, to_micros, format_month
from roadledger.operators.fold import register_pickle_by_value
from roadledger.operators.groups import get_max_group_rows
from roadledger.operators.keys import (
    define,
    flag_matches,
    skew_safe_join,
    summarize,
    union_all,
)
from roadledger.plans.surroundings import load_related_rows
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.rules.fleet import vehicle_load
from roadledger.rules.rulebook import NEW, VEHICLE_LOOKUPS, LookupStep
from roadledger.rules.verdicts import (
    IS_PENDING_OR_STORED,
    IS_STORED,
    IS_PENDING,
    accept_pending,
    reject_where,
)
from roadledger.session import materialize
from roadledger.sources.chains import get_shipment_load_limits
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes, Output
from roadledger.sources.schema import TRIP_KEY, get_key_columns
from roadledger.streaming.runner import DELIVERIES
from roadledger.streaming.stateful import StatefulJob
from roadledger.streaming.tables import DeltaTable

# A checkpoint can only be resumed with the bucket count it was created with.
N_BUCKETS = 2048

_HOT_TRIP_DELTAS = "dominant_gains"
_LOT_SCHEMA = (
    "seq bigint, waybill_id string, tracking_id string, weight bigint, max_load int"
)
_OUTPUT_SCHEMA = (
    f"trip string, lots array<struct<{_LOT_SCHEMA}, load_before bigint, status string>>"
)
_STATE_SCHEMA = "loads string, handed_over array<string>"
_TRIP_ID_EXPR = f"concat({to_micros('depart_ts')}, '/', tax_code)"
_TRIP_COLUMNS = {
    "depart_ts": from_micros("bigint(substring_index(trip, '/', 1))"),
    "tax_code": "substr(trip, instr(trip, '/') + 1)",
}


def _aggregate_trip_loads(loads: DataFrame) -> DataFrame:
    aggregations = {
        name: f"sum({name})" for name in ("n_accepted", "n_refused", "accepted_weight")
    }
    return summarize(loads, TRIP_KEY, **aggregations)


TRIP_LOADS = DeltaTable("trip_loads", _aggregate_trip_loads)


def build_vehicle_load_job(
    dataset: Dataset, policy: Policy = DEFAULT_POLICY
) -> StatefulJob:
    """Build a job that maintains ``TRIP_LOADS`` and appends each lot's status to ``verdicts``.

    Shipments, trips and vehicles are read from the ``dataset`` directory when a lot arrives. Lots
    with no weight (INVALID) or that cannot be joined to a vehicle (ORPHAN) go to ``skipped``.
    """
    return StatefulJob(
        "vehicle_load",
        ["lots"],
        get_key_columns("lots"),
        partial(_plan_batch_changes, policy=policy),
        prepare=lambda lots: _group_lots_by_trip(lots, dataset.reopened()),
        relayed=f"trip string, queue string, {_LOT_SCHEMA}, status string",
        advance=partial(_track_trip_loads, check_first=policy.check_first),
    )


def stream_vehicle_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Track each trip's load as lots are scanned, rejecting lots that would reach its limit."""
    dataset = Dataset(spark, data_dir)
    return TRIP_LOADS.read(
        build_vehicle_load_job(dataset, policy).backfill(dataset, out_dir, n_deliveries)
    )


def _group_lots_by_trip(lots: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per trip (with null ``seq``) and one per lot that bypasses the state store.

    ``queue`` is null for hot trips. Otherwise it holds the trip's lots as JSON, because each
    additional column costs a pandas conversion for every state key.
    """
    related_data = load_related_rows(
        dataset, lots, [LookupStep("shipments", NEW, ["tracking_id"]), *VEHICLE_LOOKUPS]
    )
    lots = skew_safe_join(
        lots.drop("product_type"),
        get_shipment_load_limits(related_data),
        ["tracking_id"],
    )
    lots = reject_where(lots, INVALID="weight IS NULL", ORPHAN="depart_ts IS NULL")
    lots = materialize(define(lots, trip=_TRIP_ID_EXPR).drop(*TRIP_KEY), dense=True)
    counts_df = summarize(lots.where(IS_PENDING), ["trip"], n_lots="count(*)")
    hot_trips_df = materialize(
        counts_df.where(f"n_lots > {get_max_group_rows(dataset.spark)}").drop("n_lots")
    )
    flagged_df = flag_matches(lots, hot_trips_df, ["trip"], "is_dominant")
    is_queued = f"{IS_PENDING} AND NOT is_dominant"
    lot_struct = "struct(seq, waybill_id, tracking_id, weight, max_load)"
    queue_expr = f"to_json(sort_array(collect_list({lot_struct})))"
    queues_df = summarize(flagged_df.where(is_queued), ["trip"], queue=queue_expr)
    return union_all(
        [
            queues_df,
            hot_trips_df,
            flagged_df.where(f"NOT ({is_queued})").drop("is_dominant"),
        ]
    )


def _track_trip_loads(relayed: DataFrame, check_first: bool) -> DataFrame:
    """Validate lots against each trip's running load and return a stream of all lots.

    Lots of an offloaded trip remain pending, and its frozen load is emitted as one STORED lot.
    """

    def update_bucket_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        loads_json, offloaded_trips = state.getOption or ("{}", [])
        loads = json.loads(loads_json)
        offloaded_trips = set(offloaded_trips)
        lots_by_trip = {}
        entries = (
            json.loads(entry_json) for pdf in pdf_iter for entry_json in pdf["entry"]
        )
        for _, (trip,), new_lots in sorted(entries):
            lots_by_trip.setdefault(trip, []).extend(new_lots or [])
            if new_lots is None:
                offloaded_trips.add(trip)
            for lot in [] if trip in offloaded_trips else new_lots:
                current_load = loads.get(trip)
                new_load = (current_load or 0) + lot["weight"]
                should_check = "max_load" in lot and (
                    check_first or current_load is not None
                )
                is_accepted = not should_check or new_load < lot["max_load"]
                lot.update(
                    load_before=current_load,
                    status="ACCEPTED" if is_accepted else "OVERWEIGHT",
                )
                if is_accepted:
                    loads[trip] = new_load
        state.update((json.dumps(loads), sorted(offloaded_trips)))
        for trip in offloaded_trips & lots_by_trip.keys() & loads.keys():
            lots_by_trip[trip].append({"weight": loads[trip], "status": "STORED"})
        results = [
            json.dumps({"trip": trip, "lots": trip_lots})
            for trip, trip_lots in lots_by_trip.items()
        ]
        yield pd.DataFrame({"judged": results})

    register_pickle_by_value(update_bucket_state)
    bucketed_df = relayed.where("seq IS NULL").selectExpr(
        f"{format_month(_TRIP_COLUMNS['depart_ts'])} AS month",
        f"pmod(xxhash64(trip), {N_BUCKETS}) AS bucket",
        "concat('[', batch, ',', to_json(array(trip)), ',', nvl(queue, 'null'), ']') AS entry",
    )
    validated_df = bucketed_df.groupBy("month", "bucket").applyInPandasWithState(
        update_bucket_state,
        "judged string",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    validated_df = validated_df.selectExpr(
        f"inline(array(from_json(judged, '{_OUTPUT_SCHEMA}')))"
    )
    validated_df = define(validated_df, **_TRIP_COLUMNS).selectExpr(
        "inline(lots)", *TRIP_KEY
    )
    passthrough_df = define(relayed.where("seq IS NOT NULL"), **_TRIP_COLUMNS)
    return union_all([validated_df, passthrough_df.drop("trip", "batch", "queue")])


def _plan_batch_changes(lots: DataFrame, output: Output, policy: Policy) -> Changes:
    results_df = lots.where("status IN ('ACCEPTED', 'OVERWEIGHT')")
    replacements = {}
    if not lots.where(IS_PENDING).isEmpty():
        hot_deltas = (
            [define(output.read(_HOT_TRIP_DELTAS), status="'STORED'")]
            if _HOT_TRIP_DELTAS in output.tables
            else []
        )
        validated_df = accept_pending(
            vehicle_load(
                union_all([lots.where(IS_PENDING_OR_STORED), *hot_deltas]), policy
            )
        )
        validated_df = materialize(validated_df.where(f"NOT {IS_STORED}"))
        accepted_df = union_all(
            [validated_df.where("status = 'ACCEPTED'"), *hot_deltas]
        )
        replacements[_HOT_TRIP_DELTAS] = summarize(
            accepted_df, TRIP_KEY, weight="sum(weight)"
        )
        results_df = results_df.unionByName(validated_df)
    increments_df = results_df.selectExpr(
        *TRIP_KEY,
        "bigint(status = 'ACCEPTED') AS n_accepted",
        "bigint(status != 'ACCEPTED') AS n_refused",
        "IF(status = 'ACCEPTED', weight, 0) AS accepted_weight",
    )
    appends = {
        "verdicts": results_df,
        "skipped": lots.where("status IN ('INVALID', 'ORPHAN')"),
    }
    return Changes(replace=replacements, append=appends).plus(
        [TRIP_LOADS.upsert(output, increments_df)]
    )
