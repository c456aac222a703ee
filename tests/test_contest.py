"""Tests that chains of conflicting records resolve with few rows materialized after the first pass."""

from roadledger import Dataset
from roadledger.plans.admission import Admission
from tests.support import tables as make
from tests.support.compare import assert_same_rows, collect_statuses
from tests.support.faults import own_calls


def test_later_passes_materialize_only_rows_in_conflict_chain(spark, dataset):
    employees = [*map(make.trucker, range(900))]
    for number in range(1, 50):
        conflict_column = "plate" if number % 2 else "licence_no"
        employees[number]["driver"][conflict_column] = employees[number - 1]["driver"][
            conflict_column
        ]
    data = Dataset(
        spark, dataset(employees=employees, vehicles=[*map(make.vehicle, range(900))])
    )
    with own_calls("roadledger.plans.contest.materialize") as materialized_dfs:
        outcomes_df = Admission.against(data, "drivers").judge_one_by_one(
            data["drivers"]
        )
    assert (
        collect_statuses(outcomes_df)
        == ["ACCEPTED", "DUPLICATE"] * 25 + ["ACCEPTED"] * 850
    )
    first_count, *later_counts = (df.count() for df in materialized_dfs)
    assert first_count == 900 and max(later_counts) <= 50


def test_chained_key_and_capacity_conflicts_revalidate_only_affected_trips(
    spark, dataset
):
    # A waybill rejected on one trip is accepted on the next, where it leaves too little
    # capacity for the following waybill.
    lots, expected = [make.lot(0, "0", 60)], [(None, "ACCEPTED")]
    for number in range(1, 4):
        lots += [
            make.lot(number, str(number - 1), 60),
            make.lot(number, str(number), 60),
        ]
        expected += [(60, "OVERWEIGHT"), (None, "ACCEPTED")]
    lots += [make.lot(100 + trip, str(trip), 50) for trip in range(200)]
    expected += [(60, "OVERWEIGHT")] * 4 + [(None, "ACCEPTED")] * 196
    data = Dataset(spark, dataset(**make.fleet(200), lots=lots))
    with own_calls("roadledger.plans.contest.materialize") as materialized_dfs:
        outcomes_df = Admission.against(data, "lots").judge_one_by_one(
            data.records("lots")
        )
    expected_rows = [(seq, *outcome) for seq, outcome in enumerate(expected, 1)]
    assert_same_rows(outcomes_df.select("seq", "load_before", "status"), expected_rows)
    first_count, *later_counts, merged_count = (df.count() for df in materialized_dfs)
    assert (
        first_count == merged_count == len(lots)
        and len(later_counts) > 6
        and max(later_counts) <= 6
    )
