"""Business rules for each table, and the order in which they run relative to its constraints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadledger.policy import Policy
from roadledger.rules import fleet, workforce
from roadledger.sources.entities import EntitySource
from roadledger.sources.schema import TRIP_KEY

Rule = Callable[[DataFrame, Policy], DataFrame]
FactsLoader = Callable[[EntitySource, Policy], DataFrame]

NEW = "the new records"


class LookupStep(NamedTuple):
    """A lookup of the ``entity`` rows that match the loaded ``source`` rows by join keys ``on``."""

    entity: str
    source: str
    on: Sequence[str]


VEHICLE_LOOKUPS = (
    LookupStep("trips", "shipments", TRIP_KEY),
    LookupStep("drivers", "trips", ["tax_code"]),
    LookupStep("vehicles", "drivers", ["plate"]),
)


@dataclass(frozen=True)
class RuleSet:
    """The business rules for one table, in execution order.

    Attributes:
        facts: Loader per parent entity, returning its key and the columns the rules need. These
            are added by the foreign key check's join, avoiding an extra join on the large table.
        alone: Row-level rule that validates each record independently.
        before_keys: Cross-record rule that runs before the uniqueness checks.
        seats: Additional unique keys, indexed by rejection status.
        capacity: Rule that enforces capacity limits on records that pass the uniqueness checks.
        rivals: Grouping columns used by ``before_keys`` and ``capacity``.
        reads: Lookups for the stored rows the rules need, besides parents and matching keys.
    """

    facts: Mapping[str, FactsLoader] = field(default_factory=dict)
    alone: Rule | None = None
    before_keys: Rule | None = None
    seats: Mapping[str, Sequence[str]] = field(default_factory=dict)
    capacity: Rule | None = None
    rivals: Sequence[str] = ()
    reads: Sequence[LookupStep] = ()


NO_RULES = RuleSet()


def build_rule_sets(policy: Policy) -> dict[str, RuleSet]:
    """Return the rule set for each table that has business rules."""
    colleague_facts = {"employees": workforce.office_colleagues}
    office_lookups = [
        LookupStep("staff", NEW, ["tax_code"]),
        LookupStep("staff", "staff", ["office_id"]),
    ]
    roster_rules = RuleSet(
        facts=colleague_facts, alone=workforce.cover_by_roster, reads=office_lookups
    )
    overlap_rules = RuleSet(
        facts=colleague_facts,
        capacity=workforce.cover_by_overlap,
        rivals=["office_id"],
        reads=[
            *office_lookups,
            *(
                LookupStep(name, "staff", ["tax_code"])
                for name in ("employees", "leaves")
            ),
        ],
    )
    return {
        "employees": RuleSet(
            alone=workforce.hiring_age,
            capacity=workforce.headcount_cap,
            rivals=["depot_id"],
            reads=[LookupStep("employees", NEW, ["depot_id"])],
        ),
        "staff": RuleSet(
            facts={"offices": workforce.office_desks},
            seats={"SECOND_DIRECTOR": workforce.get_director_key(policy)},
            capacity=workforce.office_capacity,
            rivals=["office_id"],
            reads=[
                LookupStep("staff", NEW, ["depot_id"]),
                LookupStep("staff", NEW, ["office_id"]),
            ],
        ),
        "drivers": RuleSet(
            facts={"vehicles": fleet.vehicle_types}, alone=fleet.licence_match
        ),
        "payslips": RuleSet(
            facts={"contracts": workforce.contract_minimums},
            alone=workforce.salary_floor,
            reads=[LookupStep("staff", "contracts", ["tax_code"])],
        ),
        "leaves": overlap_rules if policy.leave_by_overlap else roster_rules,
        "attendance": RuleSet(
            facts={"staff": workforce.staff_leaves},
            alone=workforce.flag_days_off,
            before_keys=workforce.attendance_on_leave,
            rivals=["tax_code"],
            reads=[
                LookupStep("leaves", NEW, ["tax_code"]),
                LookupStep("attendance", NEW, ["tax_code"]),
            ],
        ),
        "maintenance": RuleSet(
            capacity=fleet.workshop_occupancy,
            rivals=["workshop_vat"],
            reads=[LookupStep("maintenance", NEW, ["workshop_vat"])],
        ),
        "shipments": RuleSet(
            capacity=fleet.shipments_per_trip,
            rivals=TRIP_KEY,
            reads=[LookupStep("shipments", NEW, TRIP_KEY)],
        ),
        "lots": RuleSet(
            facts={"shipments": fleet.load_limits},
            capacity=fleet.vehicle_load,
            rivals=TRIP_KEY,
            reads=[
                LookupStep("shipments", "shipments", TRIP_KEY),
                LookupStep("lots", "shipments", ["tracking_id"]),
                *VEHICLE_LOOKUPS,
            ],
        ),
    }
