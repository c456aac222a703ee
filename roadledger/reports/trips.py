"""Reports on the timing of logged trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.formulas import (
    estimated_hours,
    estimated_stops,
    rest_end_micros,
)
from roadledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    from_micros,
    add_hours,
    to_micros,
)
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.intervals import (
    build_calendars,
    cells_covering,
    cells_containing,
    count_overlapping,
)
from roadledger.operators.keys import define, skew_safe_join
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.sources.dataset import Dataset
from roadledger.sources.schema import TRIP_KEY

_NON_NEGATIVE_HOURS = "greatest(duration_h, 0)"


def trip_estimate_gap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each logged trip's actual stops and duration with the booking estimate."""
    trips = Dataset(spark, data_dir)["trips"].filter("km IS NOT NULL")
    trips = define(
        trips, est_stops=estimated_stops(policy), est_hours=estimated_hours(policy)
    )
    return trips.selectExpr(
        *TRIP_KEY,
        "est_stops",
        "est_hours",
        f"{from_micros(rest_end_micros(to_micros('depart_ts'), 'est_hours', policy))} AS est_busy_until",
        "try_subtract(stops, est_stops) AS extra_stops",
        "try_subtract(duration_h, est_hours) AS extra_hours",
    )


def driver_double_bookings(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find pairs of a driver's trips where one departs during the other's DRIVING or REST period.

    The self-join is keyed on driver and calendar cell, so trips are compared only within the cells
    covering the earlier trip and its rest period.
    """
    data = Dataset(spark, data_dir)
    trips = define(
        data["trips"].filter("duration_h >= 0"), start=to_micros("depart_ts")
    )
    trips = define(
        trips,
        first_day=floor_div("start", DAY),
        last_day=floor_div(rest_end_micros("start", "duration_h", policy), DAY),
    )
    # Cap intervals at the latest departure day, since later cells cannot produce a match.
    max_depart_day = (
        data.raw("trips")
        .selectExpr(floor_div(to_micros("max(depart_ts)"), DAY))
        .scalar()
    )
    busy_cells = trips.withColumn(
        "last_day", F.least("last_day", max_depart_day)
    ).selectExpr(
        "tax_code",
        "depart_ts AS first_ts",
        "start",
        "duration_h",
        f"explode({cells_covering('first_day', 'last_day')}) AS cell",
    )
    departures = trips.selectExpr(
        "tax_code",
        "depart_ts AS second_ts",
        "start AS restart",
        f"explode({cells_containing('first_day')}) AS cell",
    )
    conflicts = busy_cells.join(departures, ["tax_code", "cell"]).filter(
        f"start < restart AND restart <= {rest_end_micros('start', 'duration_h', policy)}"
    )
    busy_minutes = f"try_multiply(try_add(duration_h, {policy.rest_hours}), 60)"
    return conflicts.selectExpr(
        "tax_code",
        "first_ts",
        "second_ts",
        f"IF(restart <= {add_hours('start', 'duration_h')}, 'DRIVING', 'REST') AS clash",
        f"{busy_minutes} + {floor_div('(start - restart)', MINUTE)} AS minutes_early",
    )


def trips_while_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose dates overlap the driver's leave or a repair of their vehicle."""
    data = Dataset(spark, data_dir)
    repairs = build_calendars(data["maintenance"], "plate", "repairs")
    repairs = skew_safe_join(
        data["drivers"].select("tax_code", "plate"), repairs, ["plate"], "inner"
    )
    downtime = build_calendars(data["leaves"], "tax_code", "leaves").join(
        repairs, "tax_code", "full"
    )
    arrival_ts = from_micros(add_hours(to_micros("depart_ts"), _NON_NEGATIVE_HOURS))
    trips = data["trips"].selectExpr(
        *TRIP_KEY,
        "CAST(depart_ts AS DATE) AS first_day",
        f"CAST({arrival_ts} AS DATE) AS last_day",
    )
    overlap_counts = skew_safe_join(trips, downtime, ["tax_code"], "inner").selectExpr(
        "tax_code",
        "depart_ts",
        f"{count_overlapping('leaves', 'first_day', 'last_day')} AS n_leaves",
        f"{count_overlapping('repairs', 'first_day', 'last_day')} AS n_repairs",
    )
    return overlap_counts.filter("n_leaves + n_repairs > 0")


def reschedule_trips(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Delay conflicting trips until the driver has rested, propagating delays to later trips.

    A trip's slack is its departure time minus the driver's cumulative prior driving and rest time.
    Its delay is the amount by which the maximum prior slack exceeds its own, so two running
    aggregates replace a sequential loop. Times outside the timestamp range are returned as null.
    """
    trips = Dataset(spark, data_dir)["trips"].select(*TRIP_KEY, "duration_h")
    busy_hours = f"CAST({_NON_NEGATIVE_HOURS} AS DECIMAL(20)) + {policy.rest_hours}"
    prior_busy_micros = (
        f"try_multiply(try_cast(coalesce(hours_before, 0) AS BIGINT), {HOUR})"
    )
    slack = f"try_subtract({to_micros('depart_ts')}, {prior_busy_micros})"
    driver_groups = ordered_groups(trips, ["tax_code"], ["depart_ts"])
    driver_groups = driver_groups.running(
        hours_before=earlier("sum", busy_hours)
    ).running(most=earlier("max", slack))
    trip_delays = define(
        driver_groups.rows, delay=f"try_subtract(greatest(most, {slack}), {slack})"
    )
    new_depart_micros = f"try_add({to_micros('depart_ts')}, delay)"
    return trip_delays.selectExpr(
        *TRIP_KEY,
        f"{from_micros(new_depart_micros)} AS new_depart_ts",
        f"delay DIV {MINUTE} AS delay_minutes",
    )
