"""Configurable thresholds and flags for the business rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from roadledger.functions.text import is_in
from roadledger.vocabulary import BASE_MIN_PAY, ROLE_MIN_PAY


@dataclass(frozen=True)
class Policy:
    """Parameters for the rules and workflows. The defaults are the standard business rules.

    Attributes:
        as_of: Reference date for age calculations and start date of renewed contracts.
        min_age, max_age: Inclusive hiring age range, in 365-day years.
        max_headcount: Maximum number of employees per depot.
        role_min_pay, base_min_pay: Minimum pay per office role, and for non-office employees.
        leave_by_overlap: Validate leave by overlapping absences instead of office size.
        max_colleagues: Maximum office colleagues an employee may have and still take leave.
        max_away: Number of colleagues on leave at which further leave is rejected in overlap mode.
        max_open_jobs: Maximum number of vehicles in a workshop at once.
        max_shipments: Maximum shipments per trip before a warning is raised.
        enforce_max_shipments: Reject excess shipments instead of warning.
        check_first: Also check a trip's first lot and an employee's first attendance record,
            which are exempt by default.
        fold_case: Ignore case in roles, contract types, vehicle types and licence classes.
            Matching is case-sensitive by default, so ``manager`` has no minimum pay.
        renew_drivers: Let any employee renew a contract, not only office staff.
        bonus_year, bonus_months, bonus_factor: Pay periods that get a bonus, and its multiplier.
        break_hours: Unpaid hours deducted from each day of attendance.
        km_per_stop, km_per_hour: Rates used to estimate the stops and duration of a new trip.
        rest_hours: Rest period after each trip.
        max_deferral_days: Maximum days dispatch may defer a request when no driver is available.
    """

    as_of: date = date(2023, 1, 1)
    min_age: int = 18
    max_age: int = 60
    max_headcount: int = 40
    role_min_pay: Mapping[str, int] = field(default_factory=ROLE_MIN_PAY.copy)
    base_min_pay: int = BASE_MIN_PAY
    leave_by_overlap: bool = False
    max_colleagues: int = 2
    max_away: int = 2
    max_open_jobs: int = 3
    max_shipments: int = 3
    enforce_max_shipments: bool = False
    check_first: bool = False
    fold_case: bool = False
    renew_drivers: bool = False
    bonus_year: int = 2022
    bonus_months: tuple[int, ...] = (6, 12)
    bonus_factor: Decimal = Decimal("1.3")
    break_hours: int = 1
    km_per_stop: int = 300
    km_per_hour: int = 90
    rest_hours: int = 8
    max_deferral_days: int = 1

    def __post_init__(self):
        for name, value in vars(self).items():
            min_value = 1 if name.startswith("km_per_") else 0
            if isinstance(value, int) and value < min_value:
                raise ValueError(f"{name} must be at least {min_value}")

    def matches(self, column: str, *values: str) -> str:
        """Return a SQL predicate matching ``column`` to ``values``, honouring ``fold_case``."""
        return is_in(column, values, any_case=self.fold_case)


DEFAULT_POLICY = Policy()
