"""Streaming jobs that maintain per-trip shipment counts and the trip history.

No event closes a trip, so its state is kept indefinitely, in tables partitioned by departure week.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import all_not_null
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes, Output
from roadledger.sources.schema import TRIP_KEY
from roadledger.streaming.runner import DELIVERIES, StreamJob, on_first_arrivals
from roadledger.streaming.tables import DeltaTable, TouchedParts, by_week

_WEEK_PARTITION = by_week("depart_ts")
_TRIP_SCHEMA = "depart_ts timestamp_ntz, tax_code string"
_PENDING_SHIPMENT_SCHEMA = f"tracking_id string, {_TRIP_SCHEMA}, consignee_vat string"


def _aggregate_shipment_counts(counts: DataFrame) -> DataFrame:
    return summarize(counts, TRIP_KEY, n_shipments="sum(n_shipments)")


SHIPMENT_COUNTS = DeltaTable("shipment_counts", _aggregate_shipment_counts)


def build_shipment_warnings_job(policy: Policy = DEFAULT_POLICY) -> StreamJob:
    """Build a job that updates ``SHIPMENT_COUNTS`` and appends excess shipments to ``warnings``.

    Each micro-batch reads the affected week partitions, but ranks and writes only its own trips.
    """

    def process_batch(shipments: DataFrame, output: Output) -> Changes:
        shipments = shipments.filter(all_not_null(TRIP_KEY)).select(
            "seq", "tracking_id", *TRIP_KEY
        )
        partitions = TouchedParts.of(output, shipments, _WEEK_PARTITION)
        shipments = define(shipments, n_shipments="1L")
        increments = _aggregate_shipment_counts(shipments)
        counts = partitions.read(SHIPMENT_COUNTS.name, increments.schema.toDDL())
        prior_counts = _aggregate_shipment_counts(
            counts.join(increments, list(TRIP_KEY), "left_semi")
        )
        # A trip's prior count has a null ``seq``, so it sorts before the new shipments.
        trip_groups = ordered_groups(
            union_all([prior_counts, shipments]), TRIP_KEY, ["seq"]
        )
        running_counts = trip_groups.running(ahead=earlier("sum", "n_shipments")).rows
        ranked = running_counts.filter("seq IS NOT NULL").selectExpr(
            "tracking_id", *TRIP_KEY, "coalesce(ahead, 0) + 1 AS trip_position"
        )
        return Changes(
            append={
                "warnings": ranked.filter(f"trip_position > {policy.max_shipments}")
            },
            parts={SHIPMENT_COUNTS.name: partitions.add(increments)},
        )

    return on_first_arrivals("shipment_warnings", "shipments", process_batch)


def stream_shipment_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit one warning for each shipment over the per-trip limit (default 3) as it arrives."""
    output = build_shipment_warnings_job(policy).backfill(
        Dataset(spark, data_dir), out_dir, n_deliveries
    )
    return output.read("warnings")


def build_trip_history_job() -> StreamJob:
    """Build a job that joins shipments to trips and appends the matches to ``trip_history``.

    Either side may arrive first: trips are stored in ``known_trips``, and unmatched shipments are
    buffered in ``waiting_shipments``.
    """

    def union_streams(trips: DataFrame, shipments: DataFrame) -> DataFrame:
        # Both streams share one aggregation, because a query in update mode may have only one.
        trips = trips.selectExpr("seq", *TRIP_KEY, "supplier_vat", "true AS is_trip")
        shipments = shipments.filter("tracking_id IS NOT NULL").drop("deliver_ts")
        dedup_key = "struct(tracking_id, IF(is_trip, struct(depart_ts, tax_code), NULL) AS trip)"
        return define(union_all([trips, shipments]), identity=dedup_key)

    def process_batch(records: DataFrame, output: Output) -> Changes:
        records = records.filter(all_not_null(TRIP_KEY))
        partitions = TouchedParts.of(output, records, _WEEK_PARTITION)
        known_trips = partitions.read(
            "known_trips", f"{_TRIP_SCHEMA}, supplier_vat string"
        )
        new_trips = records.filter("is_trip").select(known_trips.columns)
        pending = partitions.read("waiting_shipments", _PENDING_SHIPMENT_SCHEMA)
        pending = pending.union(
            records.filter("is_trip IS NULL").select(pending.columns)
        )
        joined = skew_safe_join(
            pending, define(known_trips.union(new_trips), matched="true"), TRIP_KEY
        )
        matched = joined.filter("matched").select(
            "tracking_id", *TRIP_KEY, "supplier_vat", "consignee_vat"
        )
        unmatched = joined.filter("matched IS NULL").select(pending.columns)
        return Changes(
            append={"trip_history": matched},
            parts={
                "known_trips": partitions.add(new_trips),
                "waiting_shipments": partitions.replace_with(unmatched),
            },
        )

    return StreamJob(
        "trip_history",
        ["trips", "shipments"],
        ["identity"],
        process_batch,
        union_streams,
    )


def stream_trip_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the trip history from the trip and shipment streams."""
    output = build_trip_history_job().backfill(
        Dataset(spark, data_dir), out_dir, n_deliveries
    )
    return output.read("trip_history")
