"""Example-based tests for the reports with the least obvious logic."""

from datetime import date, timedelta

from roadledger import Policy
from roadledger.reports.fleet import fleet_load_factor
from roadledger.reports.people import leave_spells, unexplained_absences
from roadledger.reports.trips import (
    driver_double_bookings,
    reschedule_trips,
    trip_estimate_gap,
)
from tests.support import tables as make
from tests.support.compare import assert_same_rows
from tests.support.tables import DEFAULT_DEPART_TS

PERSON_KEY = {"tax_code": make.code(1)}


def october_date(day: int) -> date:
    """Return the given day of October 2022, a month that starts on a Saturday."""
    return date(2022, 10, day)


def leaves(*day_ranges: tuple[int, int]) -> list[dict]:
    return [
        PERSON_KEY | {"start_date": october_date(start), "end_date": october_date(end)}
        for start, end in day_ranges
    ]


def trips(*schedules: tuple[int, int]) -> list[dict]:
    """Build one driver's trips from (hours after ``DEFAULT_DEPART_TS``, duration) pairs."""
    return [
        make.trip(1, DEFAULT_DEPART_TS + timedelta(hours=offset), duration_h=hours)
        for offset, hours in schedules
    ]


def test_adjacent_and_nested_leaves_are_merged(spark, dataset):
    merged_df = leave_spells(
        spark, dataset(leaves=leaves((1, 9), (2, 3), (10, 10), (11, 5), (12, 12)))
    )
    assert_same_rows(
        merged_df.select("spell_start", "n_days", "n_leaves"),
        [(october_date(1), 10, 3), (october_date(12), 1, 1)],
    )


def test_weekend_can_bound_but_not_split_an_absence(spark, dataset):
    data_dir = dataset(
        employees=[make.clerk(1)],
        attendance=[
            PERSON_KEY | {"work_date": october_date(day)} for day in (1, 5, 8, 23)
        ],
        leaves=leaves((12, 13), (15, 16), (26, 27)),
    )
    expected = [
        (october_date(start), october_date(end), n_days)
        for start, end, n_days in [(3, 4, 2), (6, 11, 4), (14, 21, 6)]
    ]
    assert_same_rows(unexplained_absences(spark, data_dir).drop("tax_code"), expected)


def test_delay_propagates_until_absorbed_by_schedule_gap(spark, dataset):
    rescheduled_df = reschedule_trips(
        spark, dataset(trips=trips((0, 4), (1, -5), (15, 2), (40, 1)))
    )
    assert [row.delay_minutes for row in sorted(rescheduled_df.collect())] == [
        0,
        11 * 60,
        5 * 60,
        0,
    ]


def test_long_trip_conflicts_with_every_trip_until_rest_period_ends(spark, dataset):
    data_dir = dataset(trips=trips((0, 90_000), (50_000, 0), (90_008, 0), (90_017, 0)))
    conflicts_df = driver_double_bookings(spark, data_dir).select(
        "clash", "minutes_early"
    )
    assert_same_rows(conflicts_df, [("DRIVING", 40_008 * 60), ("REST", 0)])


def test_trip_estimate_uses_policy_and_floors_negative_distances(spark, dataset):
    data_dir = dataset(trips=[make.trip(1, km=1000), make.trip(2, km=-1)])
    gaps_df = trip_estimate_gap(
        spark, data_dir, Policy(km_per_stop=250, km_per_hour=80)
    )
    assert_same_rows(gaps_df.select("est_stops", "est_hours"), [(4, 12), (-1, -1)])


def test_median_load_factor_is_interpolated_for_even_trip_count(spark, dataset):
    trip_rows = trips(*((hours, 1) for hours in range(4)))
    data_dir = dataset(
        employees=[make.trucker(1)],
        vehicles=[make.vehicle(1)],
        trips=trip_rows,
        shipments=[
            make.shipment(str(n), 1, trip_rows[n]["depart_ts"]) for n in range(3)
        ],
        lots=[make.lot(0, "0", 50), make.lot(1, "1", 100)],
    )
    assert_same_rows(
        [row[3:] for row in fleet_load_factor(spark, data_dir).collect()],
        [(4, 2, 1, 0.25)],
    )
