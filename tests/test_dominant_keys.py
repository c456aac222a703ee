"""Tests for the cost of sequential rules when data is skewed on one trip, office or depot."""

import random
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from roadledger.functions.times import HOUR
from roadledger.operators.groups import GROUP_ROWS_SETTING
from roadledger.policy import DEFAULT_POLICY
from roadledger.rules import workforce
from roadledger.rules.fleet import vehicle_load
from roadledger.workflows.stretches import partition_into_lanes, with_max_delay
from tests.support.compare import assert_same_rows
from tests.support.faults import track_fold_input_rows

HOT_TRIP_KEY_EXPRS = ["TIMESTAMP_NTZ '2022-10-03' AS depart_ts", "'T' AS tax_code"]


def make_session_with_slices(spark, n_slices: int):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "20")
    session.conf.set("spark.sql.shuffle.partitions", str(n_slices))
    return session


def test_only_lots_after_first_rejection_are_processed_in_python(spark):
    rows = [
        (1, "A", 60, None),
        (2, "A", 30, None),
        (3, "B", 60, None),
        (4, "B", 2**63 - 1, None),
    ]
    rows += [(5, "B", 1, "INVALID"), (6, "B", 30, None)]
    lots_df = spark.createDataFrame(
        rows, "seq long, tax_code string, weight long, status string"
    )
    with track_fold_input_rows() as fold_inputs:
        validated_df = vehicle_load(
            lots_df.selectExpr("*", HOT_TRIP_KEY_EXPRS[0], "100 AS max_load"),
            DEFAULT_POLICY,
        )
    assert_same_rows(fold_inputs[-1].select("seq"), [(6,)])
    assert_same_rows(
        validated_df.filter("seq > 3").select("load_before", "status"),
        [(60, "OVERWEIGHT"), (None, "INVALID"), (60, None)],
    )


def test_skewed_office_is_folded_in_bounded_passes(spark):
    rng, approved, leaves, expected = random.Random(2), [], [], []
    for seq in range(6000):
        start_date = date(2022, 1, 1) + timedelta(rng.randrange(365))
        end_date = start_date + timedelta(rng.randrange(30))
        leaves.append((seq, "O1", f"P{seq}", start_date, end_date, None))
        expected.append(
            (
                seq,
                sum(start <= end_date and start_date <= end for start, end in approved),
            )
        )
        approved += [(start_date, end_date)] * (expected[-1][1] < 2)
    schema = (
        "seq long, office_id string, tax_code string, start_date date, end_date date"
    )
    with track_fold_input_rows() as fold_inputs, patch.object(
        workforce, "LEAVES_PER_PASS", 200
    ):
        validated_df = workforce.cover_by_overlap(
            spark.createDataFrame(leaves, f"{schema}, status string"), DEFAULT_POLICY
        )
    assert_same_rows(validated_df.select("seq", "n_away"), expected)
    assert len(fold_inputs) <= 4 and all(
        df.count() <= 200 + len(approved) for df in fold_inputs
    )


def test_max_delay_is_zero_exactly_when_overlapping_bookings_fit_driver_count(spark):
    rng = random.Random(4)
    requests = []
    busy_rows = []
    depots = []
    expected = []
    for depot in range(40):
        requested = [
            (8 * n + rng.randrange(8), rng.randrange(30)) for n in range(-6, 6, 2)
        ]
        busy_intervals = [
            (hour, hour + rng.randrange(40))
            for hour in rng.choices(range(-70, 70), k=8)
        ]
        bookings = busy_intervals + [
            (depart + delay, depart + delay + hours + 8)
            for depart, hours in requested
            for delay in (0, 24)
        ]
        depots.append((depot, n_drivers := rng.randrange(3, 10)))
        busy_rows += [
            (depot, start * HOUR, end * HOUR) for start, end in busy_intervals
        ]
        for depart, hours in requested:
            requests.append((depot, depart * HOUR, hours))
            n_overlaps = sum(
                start <= depart + hours + 8 and depart <= end for start, end in bookings
            )
            expected.append((depot, depart * HOUR, int(n_overlaps > n_drivers)))
    result_df = with_max_delay(
        spark.createDataFrame(requests, "depot_id long, start long, duration_h long"),
        spark.createDataFrame(busy_rows, "depot_id long, start long, until long"),
        spark.createDataFrame(depots, "depot_id long, n_drivers long"),
        DEFAULT_POLICY,
    )
    assert_same_rows(result_df.select("depot_id", "start", "max_delay"), expected)
    assert {max_delay for *_, max_delay in expected} == {0, 1}


def test_requests_that_can_overlap_at_boundary_are_grouped_together(spark):
    starts = [0, 33 * HOUR, 66 * HOUR + 1, 70 * HOUR, 120 * HOUR, 200 * HOUR]
    rows = list(zip([1] * 6, starts, [1, 1, 102, 1, 1, 1]))
    requests_df = spark.createDataFrame(
        rows, "depot_id long, start long, duration_h long"
    )
    requests_df = requests_df.selectExpr("*", "1 AS max_delay")
    partitioned_df = partition_into_lanes(
        requests_df, DEFAULT_POLICY, lane_size=9
    ).select("start", "stretch", "lane")
    assert_same_rows(partitioned_df, zip(starts, [0, 0, 2, 2, 2, 2], [0] * 6))
