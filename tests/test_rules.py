"""Boundary tests for every business rule and the policy settings that affect it."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from roadledger import Dataset, Policy
from roadledger.operators.fold import fold
from roadledger.plans.admission import Admission
from roadledger.plans.admit import validate_submitted
from roadledger.vocabulary import LICENCE_CLASSES, LOAD_LIMITS
from tests.support import tables as make
from tests.support.compare import collect_statuses

OK = "ACCEPTED"
DAY = date(2022, 8, 1)


@pytest.fixture
def judge(spark, dataset):
    """Return a function that validates ``table`` and returns the statuses of its new rows.

    The first ``n_stored`` rows are treated as already stored.
    """

    def validate(
        table: str, policy_overrides: dict | None = None, n_stored: int = 0, **tables
    ) -> list[str]:
        data = Dataset(spark, dataset(**tables))
        policy = Policy(**(policy_overrides or {}))
        if not n_stored:
            return collect_statuses(validate_submitted(data, table, policy))
        df = data[table] if table == "staff" else data.records(table)
        new_df = df.filter(f"seq > {n_stored}")
        stored_df = df.filter(f"seq <= {n_stored}")
        return collect_statuses(
            Admission.against(data, table, policy).judge(new_df, stored_df)
        )

    return validate


def days(start_offset: int, end_offset: int) -> dict:
    return {
        "start_date": DAY + timedelta(start_offset),
        "end_date": DAY + timedelta(end_offset),
    }


def repairs(*day_ranges: tuple[int, int]) -> dict:
    base_row = {"plate": make.plate(1), "workshop_vat": "W1", "job_cost": 5}
    return {
        "vehicles": [make.vehicle(1)],
        "sites": [make.firm("workshop", "W1")],
        "maintenance": [
            base_row | {"invoice_id": str(n)} | days(*day_range)
            for n, day_range in enumerate(day_ranges)
        ],
    }


def make_van_tables(*weights: int) -> dict:
    return {
        "employees": [make.trucker(1)],
        "vehicles": [make.vehicle(1)],
        "trips": [make.trip(1)],
        "shipments": [make.shipment("T0", 1), make.shipment("T1", 1)],
        "lots": [make.lot(n, f"T{n % 2}", weight) for n, weight in enumerate(weights)],
    }


def test_age_limits_use_365_day_years(judge):
    employees = [
        make.person(n, birth_date=DAY - timedelta(age_days))
        for n, age_days in enumerate([6569, 6570, 22264, 22265])
    ]
    assert judge("employees", {"as_of": DAY}, employees=employees) == [
        "AGE",
        OK,
        OK,
        "AGE",
    ]


@pytest.mark.parametrize(
    "n_stored, expected", [(39, [OK, "DEPOT_FULL"]), (41, ["DEPOT_FULL"] * 2)]
)
def test_depot_at_or_over_headcount_limit_rejects_new_employees(
    judge, n_stored, expected
):
    employees = [make.person(number) for number in range(n_stored + 2)]
    assert judge("employees", n_stored=n_stored, employees=employees) == expected


@pytest.mark.parametrize(
    "fold_case, rest", [(False, [OK, "OFFICE_FULL"]), (True, ["SECOND_DIRECTOR", OK])]
)
def test_enforces_one_director_per_depot_and_office_capacity(judge, fold_case, rest):
    staff = [
        make.clerk(*pair)
        for pair in enumerate(["Direttore", "Direttore", "direttore", "Legale"])
    ]
    statuses = judge(
        "staff",
        {"fold_case": fold_case},
        1,
        employees=staff,
        sites=[make.office("O1", 2)],
    )
    assert statuses == ["SECOND_DIRECTOR", *rest]


def test_licence_allows_vehicle_types_up_to_its_class(judge):
    pairs = [
        (licence, vehicle_type)
        for licence in LICENCE_CLASSES
        for vehicle_type in LOAD_LIMITS
    ]
    statuses = judge(
        "drivers",
        employees=[make.trucker(n, licence) for n, (licence, _) in enumerate(pairs)],
        vehicles=[
            make.vehicle(n, vehicle_type) for n, (_, vehicle_type) in enumerate(pairs)
        ],
    )
    assert statuses == [OK if n % 4 <= n // 4 else "WRONG_LICENCE" for n in range(16)]


@pytest.mark.parametrize("fold_case, lower_case", [(False, OK), (True, "UNDERPAID")])
def test_minimum_pay_depends_on_role(judge, fold_case, lower_case):
    statuses = judge(
        "payslips",
        {"fold_case": fold_case},
        employees=[make.clerk(1, "Manager"), make.clerk(2, "manager"), make.trucker(3)],
        contracts=[make.contract(number, number) for number in (1, 2, 3)],
        payslips=[
            make.payslip(*args)
            for args in [(1, 1299), (1, 1300), (2, 1), (3, 1199), (3, 1200)]
        ],
    )
    assert statuses == ["UNDERPAID", OK, lower_case, "UNDERPAID", OK]


@pytest.mark.parametrize(
    "by_overlap, expected",
    [
        (False, ["NO_COVER"] * 4 + [OK, "NOT_STAFF"]),
        (True, [OK, OK, "NO_COVER", OK, OK, OK]),
    ],
)
def test_leave_requires_staff_coverage(judge, by_overlap, expected):
    employees = [make.clerk(n, office="O1" if n < 4 else "O2") for n in range(7)] + [
        make.trucker(7)
    ]
    day_ranges = {0: (0, 2), 1: (5, 6), 2: (2, 5), 3: (3, 5), 4: (0, 9), 7: (0, 9)}
    leaves = [
        {"tax_code": make.code(n)} | days(*day_range)
        for n, day_range in day_ranges.items()
    ]
    assert (
        judge(
            "leaves",
            {"leave_by_overlap": by_overlap},
            employees=employees,
            leaves=leaves,
        )
        == expected
    )


def test_minimum_pay_is_configurable(judge):
    statuses = judge(
        "payslips",
        {"role_min_pay": {"Capo d'ufficio": 500}, "base_min_pay": 100},
        employees=[make.clerk(1, "Capo d'ufficio"), make.clerk(2, "Direttore")],
        contracts=[make.contract(number, number) for number in (1, 2, 3)],
        payslips=[
            make.payslip(*args) for args in [(1, 499), (2, 1), (3, 99), (3, 100)]
        ],
    )
    assert statuses == ["UNDERPAID", OK, "UNDERPAID", OK]


def test_leave_at_absence_limit_is_accepted_for_employee_already_on_leave(judge):
    requests = [
        (0, 0, 3),
        (1, 2, 4),
        (2, 2, 4),
        (3, 2, 4),
        (0, 2, 4),
        (3, 4, 6),
        (3, 5, 6),
    ]
    statuses = judge(
        "leaves",
        {"leave_by_overlap": True},
        n_stored=1,
        employees=[make.clerk(number) for number in range(4)],
        leaves=[
            {"tax_code": make.code(number)} | days(*day_range)
            for number, *day_range in requests
        ],
    )
    assert statuses == [OK, "NO_COVER", "NO_COVER", OK, "NO_COVER", OK]


@pytest.mark.parametrize("check_first, first", [(False, OK), (True, "ON_LEAVE")])
def test_rejects_attendance_during_leave(judge, check_first, first):
    person_key = {"tax_code": make.code(1)}
    statuses = judge(
        "attendance",
        {"check_first": check_first},
        employees=[make.clerk(1)],
        leaves=[person_key | days(0, 1), person_key | days(3, 2)],
        attendance=[
            person_key | {"work_date": DAY + timedelta(offset)} for offset in range(4)
        ],
    )
    assert statuses == [first, "ON_LEAVE", OK, OK]


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_enforces_workshop_capacity(judge, limit):
    statuses = judge("maintenance", {"max_open_jobs": limit}, **repairs(*[(0, 3)] * 4))
    assert statuses == [OK] * limit + ["WORKSHOP_FULL"] * (4 - limit)


def test_workshop_capacity_counts_stored_repairs_and_checks_only_start_date(judge):
    stored_ranges = [(2, 2), (2, 2), (2, 6), (2, 6), (2, 7)]
    statuses = judge(
        "maintenance",
        n_stored=5,
        **repairs(*stored_ranges, (6, 6), (0, 9), (7, 7), (7, 1)),
    )
    assert statuses == ["WORKSHOP_FULL", OK, OK, "WORKSHOP_FULL"]


@pytest.mark.parametrize("enforce, fourth", [(False, "WARNED"), (True, "TRIP_FULL")])
def test_fourth_shipment_on_trip_triggers_warning_or_rejection(judge, enforce, fourth):
    statuses = judge(
        "shipments",
        {"enforce_max_shipments": enforce},
        sites=[make.firm("consignee", "C1")],
        trips=[make.trip(1)],
        shipments=[make.shipment(f"T{number}", 1) for number in range(4)],
    )
    assert statuses == [OK, OK, OK, fourth]


def test_rejected_lot_adds_no_load_and_exact_capacity_is_rejected(judge):
    assert judge("lots", **make_van_tables(60, 50, 40, 30)) == [
        OK,
        "OVERWEIGHT",
        "OVERWEIGHT",
        OK,
    ]


@pytest.mark.parametrize(
    "check_first, expected", [(False, [OK, "OVERWEIGHT"]), (True, ["OVERWEIGHT", OK])]
)
def test_check_first_controls_weight_check_on_first_lot(judge, check_first, expected):
    assert (
        judge("lots", {"check_first": check_first}, **make_van_tables(500, 1))
        == expected
    )


def test_sequential_validation_skips_all_rejected_rows_of_a_key_in_one_pass(
    spark, dataset
):
    tables = make_van_tables(60)
    tables["lots"] += [make.lot(1, "T1", weight) for weight in [*[50] * 30, 30, 5]]
    data = Dataset(spark, dataset(**tables))
    with patch("roadledger.rules.fleet.fold", wraps=fold) as fold_spy:
        validated_df = Admission.against(data, "lots").judge_one_by_one(
            data.records("lots")
        )
    assert collect_statuses(validated_df) == [OK, *["OVERWEIGHT"] * 30, OK, "DUPLICATE"]
    assert fold_spy.call_count == 2


def test_stored_lots_count_towards_load_even_when_over_capacity(judge):
    assert judge("lots", n_stored=2, **make_van_tables(60, 50, 30, -11)) == [
        "OVERWEIGHT",
        OK,
    ]
