"""Compute driver availability and assign requests without double booking.

All intervals are inclusive at both ends and include the rest period after the trip.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.arrays import count_at_most
from roadledger.functions.formulas import estimated_hours, rest_end_micros
from roadledger.functions.text import first_matching_label
from roadledger.functions.times import DAY, HOUR, floor_div, from_micros, to_micros
from roadledger.operators.fold import fold, register_pickle_by_value
from roadledger.operators.groups import bounded_groups, earlier, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.quality.constraints import violates_field
from roadledger.rules.verdicts import IS_PENDING
from roadledger.session import materialize
from roadledger.sources.dataset import OUTCOMES, Dataset, publish
from roadledger.sources.entities import EntitySource
from roadledger.sources.output import Changes
from roadledger.sources.schema import TABLES
from roadledger.workflows.booking import booked_rows, busy_times, screen_bookings
from roadledger.workflows.stretches import (
    LANE_KEY,
    partition_into_lanes,
    replicate_to_lanes,
    with_max_delay,
)

# Each task compares one group of a depot's drivers (``crew``) with one batch of its requests. A
# driver's index within the group (``seat``) must fit in one byte.
DRIVER_GROUP_SIZE = 256
BATCH_SIZE = 10_000

# Depots with fewer driver groups than this use proportionally larger batches.
_FULL_LOAD_GROUPS = 16

# Initial number of driver groups to search, and the growth factor when they are not enough.
_CANDIDATE_GROUPS = 4

_DRIVER_GROUP_KEY = ["depot_id", "crew"]


def driver_availability(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    requests: str | None = None,
) -> DataFrame:
    """List the depot's drivers with no overlapping trip, for each transport request independently.

    The output size is O(requests * drivers), so large depots are salted into driver groups and
    request batches that are compared in separate tasks. Each pair costs one binary search in the
    driver's schedule: all intervals that start by the end of the request must end before it starts.
    """
    data = Dataset(spark, data_dir, requests)
    requests = data.requests("book").select(
        "seq", "depot_id", "booking.depart_ts", "booking.km"
    )
    requests = requests.filter(
        f"km >= 0 AND NOT {violates_field(TABLES['bookings']['km'])}"
    )
    requests = define(
        requests.filter("depart_ts IS NOT NULL"), start=to_micros("depart_ts")
    )
    requests = define(
        requests, until=rest_end_micros("start", estimated_hours(policy), policy)
    )
    drivers = data["drivers"].select("depot_id", "tax_code")

    group_counts = summarize(
        drivers, ["depot_id"], n_crews=f"ceil(count(*) / {DRIVER_GROUP_SIZE})"
    )
    batch_counts = summarize(
        requests, ["depot_id"], n_batches=f"ceil(count(*) / {BATCH_SIZE})"
    )
    salt_counts = group_counts.join(batch_counts, "depot_id")
    drivers = drivers.join(
        _build_sorted_schedules(compute_busy_intervals(data, policy)),
        "tax_code",
        "left",
    )
    drivers = skew_safe_join(drivers, salt_counts, ["depot_id"], "inner").selectExpr(
        "*",
        "pmod(hash(tax_code), n_crews) AS crew",
        "explode(sequence(0, n_batches - 1)) AS batch",
    )
    requests = skew_safe_join(requests, salt_counts, ["depot_id"], "inner").selectExpr(
        "*",
        "pmod(hash(seq), n_batches) AS batch",
        "explode(sequence(0, n_crews - 1)) AS crew",
    )
    join_keys = [*_DRIVER_GROUP_KEY, "batch"]
    has_overlap = f"(start <= get(reaches, {count_at_most('starts', 'until')} - 1))"
    available = (
        requests.repartition(*join_keys)
        .join(drivers, join_keys)
        .filter(f"{has_overlap} IS NOT TRUE")
    )
    return available.selectExpr(
        "seq", "tax_code", f"{from_micros('until')} AS needed_until"
    )


def compute_busy_intervals(data: EntitySource, policy: Policy) -> DataFrame:
    """Return the busy intervals (``tax_code``, ``start``, ``until``) of existing trips.

    Trips that depart within the same rest-period-sized bucket overlap, so they are merged. This
    limits each tax code to a few intervals per day, regardless of its number of trips.
    """
    period_expr = f"{floor_div('start', max(policy.rest_hours * HOUR, 1))} AS period"
    trips = busy_times(data["trips"], policy)
    intervals = summarize(
        trips, ["tax_code", period_expr], start="min(start)", until="max(until)"
    )
    return intervals.drop("period")


def _build_sorted_schedules(intervals: DataFrame) -> DataFrame:
    """Collect each driver's sorted interval ``starts`` and running maximum ends (``reaches``)."""
    intervals = define(
        intervals, reach="max(until) OVER (PARTITION BY tax_code ORDER BY start)"
    )
    schedule_expr = "sort_array(collect_list(struct(start, reach)))"
    schedules = summarize(intervals, ["tax_code"], diary=schedule_expr)
    return schedules.selectExpr(
        "tax_code", "diary.start AS starts", "diary.reach AS reaches"
    )


def dispatch_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    requests: str | None = None,
) -> DataFrame:
    """Assign transport requests to available drivers in arrival order, and book them.

    The status is INVALID, ASSIGNED, DEFERRED (by a day, as no driver was available) or UNASSIGNED.
    """
    output = publish(spark, data_dir, out_dir, plan_dispatch, policy, requests=requests)
    return output.read(OUTCOMES)


def plan_dispatch(data: Dataset, policy: Policy) -> Changes:
    """Compute ``outcomes`` and the rows to append to ``trips``, ``shipments`` and ``lots``."""
    requests = materialize(screen_bookings(data, policy))
    results = requests.join(
        assign_drivers(requests.filter(IS_PENDING), data, policy), "seq", "left"
    )
    status_expr = first_matching_label(
        ASSIGNED="delay = 0", DEFERRED="delay > 0", otherwise="UNASSIGNED"
    )
    outcomes = results.selectExpr(
        "seq",
        f"coalesce(status, {status_expr}) AS status",
        "tax_code",
        "depart_ts AS slot_ts",
    )
    bookings = results.filter("tax_code IS NOT NULL")
    return Changes(replace={OUTCOMES: outcomes}, append=booked_rows(data, bookings))


def assign_drivers(
    requests: DataFrame,
    data: EntitySource,
    policy: Policy,
    group_size: int = DRIVER_GROUP_SIZE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return ``seq``, ``tax_code``, ``depart_ts`` and ``delay`` in days for each assigned request.

    Each request gets its depot's most senior available driver: the one with the earliest first
    trip. An assignment constrains later ones only within the same time segment (``stretch``). All
    segments of all depots are processed in parallel, each in sequential batches, so the largest
    segment determines the number of iterations.

    The expensive step, checking requests against schedules, is parallelized across driver groups.
    The queue and schedules are materialized once; each batch reads its own partition and appends
    its assignments. Junior groups are searched only if the senior ones leave a request unassigned
    or deferred.
    """
    intervals = materialize(compute_busy_intervals(data, policy))
    ranked_drivers = materialize(
        _group_drivers_by_seniority(data["drivers"], intervals, group_size)
    )
    depot_stats = summarize(
        ranked_drivers, ["depot_id"], last_crew="max(crew)", n_drivers="count(*)"
    )
    schedules = ranked_drivers.join(intervals, "tax_code").drop("tax_code")

    requests = requests.select("seq", "depot_id", "start", "duration_h")
    requests = with_max_delay(requests, schedules, depot_stats, policy)
    queue = partition_into_lanes(requests, policy, batch_size)
    queue = ordered_groups(queue, ["depot_id", "stretch"], ["seq"]).running(
        ahead=earlier("count")
    )
    batch_size_expr = (
        f"greatest({batch_size}, {batch_size * _FULL_LOAD_GROUPS} DIV (last_crew + 1))"
    )
    position_exprs = (
        f"ahead DIV {batch_size_expr} AS batch",
        f"ahead % {batch_size_expr} AS ahead",
    )
    queue = skew_safe_join(queue.rows, depot_stats, ["depot_id"], "inner").selectExpr(
        *requests.columns, "lane", "last_crew", "n_drivers", *position_exprs
    )
    queue = materialize(queue, partition_by="batch")
    count_exprs = (
        f"coalesce(max({column}), 0) + 1" for column in ("batch", "last_crew")
    )
    n_batches, n_groups = queue.selectExpr(*count_exprs).first()

    assignments = []
    n_candidate_groups = _CANDIDATE_GROUPS
    for batch_id in range(n_batches):
        batch = queue.filter(f"batch = {batch_id}")
        if batch_id == 1:
            remaining_depots = batch.select("depot_id").distinct()
            schedules = materialize(
                skew_safe_join(schedules, remaining_depots, ["depot_id"], "left_semi")
            )
        lane_schedules = replicate_to_lanes(
            union_all([schedules, *assignments]).select(schedules.columns),
            batch,
            policy,
        )
        while True:
            matches = _assign_batch(
                batch, lane_schedules, n_candidate_groups, group_size, policy
            )
            assigned = materialize(
                matches.join(ranked_drivers, [*_DRIVER_GROUP_KEY, "seat"])
            )
            unresolved = batch.join(assigned.filter("delay = 0"), "seq", "left_anti")
            if (
                n_candidate_groups >= n_groups
                or unresolved.filter(f"last_crew >= {n_candidate_groups}").isEmpty()
            ):
                break
            n_candidate_groups *= _CANDIDATE_GROUPS
        # Size-tiered compaction in powers of two limits the table count and write amplification.
        assignments.append(assigned)
        if len(assignments) > (n_tables := (batch_id + 1).bit_count()):
            assignments[n_tables - 1 :] = [
                materialize(union_all(assignments[n_tables - 1 :]))
            ]
    departure_expr = f"{from_micros('start')} AS depart_ts"
    return union_all(assignments).selectExpr("seq", "tax_code", departure_expr, "delay")


def _group_drivers_by_seniority(
    drivers: DataFrame, intervals: DataFrame, group_size: int
) -> DataFrame:
    """Rank each depot's drivers by first trip (nulls last) and split them into groups."""
    first_trips = summarize(intervals, ["tax_code"], debut="min(start)")
    drivers = drivers.select("depot_id", "tax_code").join(
        first_trips, "tax_code", "left"
    )
    depot_groups = ordered_groups(
        drivers, ["depot_id"], ["debut IS NULL", "debut", "tax_code"]
    )
    return depot_groups.running(rank=earlier("count")).rows.selectExpr(
        "depot_id",
        "tax_code",
        f"rank DIV {group_size} AS crew",
        f"int(rank % {group_size}) AS seat",
    )


def _assign_batch(
    requests: DataFrame,
    diaries: DataFrame,
    n_groups: int,
    group_size: int,
    policy: Policy,
) -> DataFrame:
    """Assign a ``delay``, ``crew`` and ``seat`` where possible, using the first ``n_groups``."""
    candidates = requests.selectExpr("*", "explode(sequence(0, max_delay)) AS delay")
    candidates = define(candidates, start=f"start + delay * {DAY}").selectExpr(
        "seq",
        *LANE_KEY,
        "n_drivers",
        "ahead",
        "delay",
        "start",
        f"{rest_end_micros('start', 'duration_h', policy)} AS until",
        f"explode(sequence(0, least(last_crew, {n_groups - 1}))) AS crew",
    )
    candidates = define(
        candidates, n_seats=f"least(n_drivers - crew * {group_size}, {group_size})"
    )
    register_pickle_by_value(_with_available_drivers)
    schedules = diaries.filter(f"crew < {n_groups}")
    cogrouped = candidates.groupBy(*LANE_KEY, "crew").cogroup(
        schedules.groupBy(*LANE_KEY, "crew")
    )
    available = cogrouped.applyInArrow(
        _with_available_drivers, f"{candidates.schema.toDDL()}, seats binary"
    )

    # Earlier requests take at most one driver each, so only the first ``ahead + 1`` are needed.
    window = "OVER (PARTITION BY seq, delay ORDER BY crew)"
    available = define(available, passed=f"sum(length(seats)) {window} - length(seats)")
    available = available.filter("length(seats) > 0 AND passed <= ahead")
    lanes = bounded_groups(available, LANE_KEY, ["seq", "delay", "crew"])
    assigned = fold(
        lanes,
        _assign_first_free_driver,
        ["seq", "crew", "start", "until", "seats"],
        "seat int",
    )
    return assigned.filter("seat IS NOT NULL").drop("seats")


def _with_available_drivers(bids: pa.Table, diaries: pa.Table) -> pa.Table:
    """Add ``seats``: the one-byte indices of the group's drivers available for each time slot."""
    start = bids["start"].to_numpy()
    until = bids["until"].to_numpy()
    driver_indices = np.arange(bids["n_seats"].to_numpy().max(initial=0)).astype(
        np.uint8
    )
    intervals = diaries.sort_by("start")
    busy_drivers, busy_starts, busy_ends = (
        intervals[name].to_numpy() for name in ("seat", "start", "until")
    )
    is_available = np.ones((len(bids), len(driver_indices)), dtype=bool)
    for column, driver_idx in enumerate(driver_indices):
        mask = busy_drivers == driver_idx
        max_ends = np.maximum.accumulate(
            np.append(np.iinfo(np.int64).min, busy_ends[mask])
        )
        is_available[:, column] = (
            max_ends[np.searchsorted(busy_starts[mask], until, side="right")] < start
        )
    available_drivers = pa.array(
        [driver_indices[row].tobytes() for row in is_available], pa.binary()
    )
    return bids.append_column("seats", available_drivers)


def _assign_first_free_driver(
    state: tuple | None, seq: int, crew: int, start: int, until: int, seats: bytes
):
    """Assign the first driver in ``seats`` with no overlapping assignment in this batch."""
    last_assigned_seq, assignments = state or (None, {})
    if seq == last_assigned_seq:
        return state, (None,)
    day_buckets = [
        assignments.setdefault((crew, day), [])
        for day in range(start // DAY, until // DAY + 1)
    ]
    busy_drivers = {
        idx
        for bucket in day_buckets
        for idx, begin, end in bucket
        if begin <= until and start <= end
    }
    driver_idx = next((idx for idx in seats if idx not in busy_drivers), None)
    if driver_idx is None:
        return (last_assigned_seq, assignments), (None,)
    for bucket in day_buckets:
        bucket.append((driver_idx, start, until))
    return (seq, assignments), (driver_idx,)
