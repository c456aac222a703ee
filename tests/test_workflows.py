"""Example-based tests for the workflows and the tables they publish."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest

from roadledger import Dataset, Policy
from roadledger.sources.schema import TABLES
from roadledger.workflows.directors import replay_director_changes
from roadledger.workflows.dispatch import dispatch_bookings
from roadledger.workflows.reassign import reassign_vehicles
from tests.support import row_by_row, rules
from tests.support import tables as make
from tests.support.compare import assert_same_rows, collect_statuses
from tests.support.tables import DEFAULT_DEPART_TS

COMPANIES = [make.firm("supplier", "S1"), make.firm("consignee", "C1")]


def assert_published(run, table: str, expected) -> None:
    columns = TABLES[table].columns
    assert_same_rows(
        run.output.read(table).select(columns),
        (map(row.get, columns) for row in expected),
    )


def get_appended_rows(run, table: str) -> list:
    """Return the rows a run appended to ``table``, asserting existing ``seq`` values are kept."""
    input_rows = make.read_records(run.folder, table)
    appended_rows = (
        run.output.read(table).filter(f"seq > {input_rows[-1].seq}").collect()
    )
    stored_df = Dataset(run.output.spark, run.output.folder.uri)[table].select("seq")
    assert_same_rows(
        stored_df,
        (
            [row.seq]
            for row in [
                *rules.read_deduplicated_tables(run.folder)[table].values(),
                *appended_rows,
            ]
        ),
    )
    return appended_rows


def test_director_can_be_reappointed_and_dismissed_after_rejected_dismissal(
    spark, dataset
):
    actions = [("dismiss", 1), ("appoint", 2), ("appoint", 1), ("appoint", 2)]
    actions += [("dismiss", 1), ("dismiss", 1), ("appoint", 1)]
    folder = dataset(
        employees=[make.clerk(1, "Direttore"), make.clerk(2)],
        contracts=[make.contract(1, 1), make.contract(2, 2)],
        requests=[
            make.request(kind, tax_code=make.code(number)) for kind, number in actions
        ],
    )
    expected = [
        "IS_DIRECTOR",
        *["APPOINTED"] * 3,
        "DISMISSED",
        "NOT_FOUND",
        "INELIGIBLE",
    ]
    assert collect_statuses(replay_director_changes(spark, folder)) == expected


def test_dispatch_defers_booking_by_at_most_one_day(spark, dataset):
    folder = dataset(
        employees=[make.trucker(1)], sites=COMPANIES, requests=[make.booking()] * 3
    )
    assert collect_statuses(dispatch_bookings(spark, folder)) == [
        "ASSIGNED",
        "DEFERRED",
        "UNASSIGNED",
    ]


def test_longer_rest_period_requires_longer_deferral(spark, dataset):
    folder = dataset(
        employees=[make.trucker(1)], sites=COMPANIES, requests=[make.booking()] * 2
    )
    slots_df = dispatch_bookings(
        spark, folder, policy=Policy(rest_hours=23, max_deferral_days=2)
    )
    assert_same_rows(
        slots_df.select("seq", "slot_ts"),
        [(1, DEFAULT_DEPART_TS), (2, DEFAULT_DEPART_TS + timedelta(2))],
    )


@pytest.mark.runs("apply_resubmissions")
def test_corrections_replace_stored_rows(run):
    _, tables = row_by_row.build_corrected_tables(run.folder)
    for table in {row.table_name for row in run.rows}:
        assert_published(run, table, tables[table].values())


@pytest.mark.runs("dismiss_employees")
def test_dismissals_delete_reported_number_of_rows(run):
    tables = rules.read_deduplicated_tables(run.folder)
    deleted_counts = Counter(
        employees=sum(row.status == "DISMISSED" for row in run.rows)
    )
    for row in run.rows:
        deleted_counts.update(
            {
                name[2:]: count
                for name, count in row.asDict().items()
                if name[:2] == "n_"
            }
        )
    assert {
        name: len(tables[name]) - run.output.read(name).count()
        for name in deleted_counts
    } == deleted_counts


@pytest.mark.runs("reassign_vehicles", on=["tangled", "sample"])
def test_vehicle_reassignment_produces_maximum_matching(run):
    assert_maximum_matching(run.folder, run.rows)


def test_vehicle_reassignment_prioritises_most_restricted_licences(spark, dataset):
    licences = ["C", "C", "B1", "c1", "B1", "B1"]
    spare_vehicle_types = [
        "furgone",
        "Bilico",
        "furgone",
        "autotreno",
    ]
    folder = dataset(
        employees=[make.trucker(*pair) for pair in enumerate(licences)],
        vehicles=[
            make.vehicle(*pair)
            for pair in enumerate(["autotreno"] * 6 + spare_vehicle_types)
        ],
    )
    assert_maximum_matching(folder, reassign_vehicles(spark, folder).collect())


def assert_maximum_matching(folder: str, offers: list) -> None:
    """Assert the offers form a valid maximum bipartite matching, using augmenting paths."""
    tables = rules.read_deduplicated_tables(folder)
    ranks = {
        name: index % 4
        for index, name in enumerate(
            [*rules.VEHICLE_LOAD_LIMITS, "b1", "c1", "c", "ce"]
        )
    }
    vehicle_ranks = {
        plate: ranks.get((row.vehicle_type or "").lower())
        for plate, row in tables.vehicles.items()
    }
    assigned_plates = {row.plate for row in tables.drivers.values()}
    spare_plates = [
        plate
        for plate, vehicle_rank in vehicle_ranks.items()
        if vehicle_rank is not None and plate not in assigned_plates
    ]
    eligible_plates, driver_by_plate = {}, {}
    for row in tables.drivers.values():
        licence_rank = ranks.get((row.licence_class or "").lower(), 4)
        if (vehicle_ranks.get(row.plate) or 0) > licence_rank:
            eligible_plates[row.tax_code, row.plate] = [
                plate for plate in spare_plates if vehicle_ranks[plate] <= licence_rank
            ]

    def try_augment(driver_key: tuple, visited: set) -> bool:
        for plate in (
            plate for plate in eligible_plates[driver_key] if plate not in visited
        ):
            visited.add(plate)
            if plate not in driver_by_plate or try_augment(
                driver_by_plate[plate], visited
            ):
                driver_by_plate[plate] = driver_key
                return True
        return False

    assert_same_rows([offer[:2] for offer in offers], eligible_plates)
    matched_offers = [offer for offer in offers if offer.new_plate]
    assert all(
        offer.new_plate in eligible_plates[offer[:2]] for offer in matched_offers
    )
    assert len({offer.new_plate for offer in matched_offers}) == len(matched_offers)
    assert len(matched_offers) == sum(
        try_augment(driver_key, set()) for driver_key in eligible_plates
    )
