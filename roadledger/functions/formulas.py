"""Business formulas shared by rules, workflows and reports."""

from roadledger.functions.text import any_of
from roadledger.functions.times import HOUR, floor_div, add_hours, micros_between
from roadledger.policy import Policy
from roadledger.vocabulary import LICENCE_CLASSES, VEHICLE_TYPES


def age(policy: Policy) -> str:
    """Return a person's age on ``policy.as_of``, in whole 365-day years."""
    days = f"datediff(DATE '{policy.as_of}', birth_date)"
    return f"CAST({floor_div(days, 365)} AS INT)"


def paid_hours(policy: Policy) -> str:
    """Return the whole hours clocked minus the break, or null if either timestamp is missing."""
    return f"({floor_div(micros_between('clock_in', 'clock_out'), HOUR)} - {policy.break_hours})"


def min_pay(is_staff: str, role: str, policy: Policy) -> str:
    """Return a person's minimum pay, or null for staff whose role has no minimum."""
    role_branches = " ".join(
        f"WHEN {policy.matches(role, name)} THEN {pay}"
        for name, pay in policy.role_min_pay.items()
    )
    return f"CASE WHEN NOT ({is_staff}) THEN {policy.base_min_pay} {role_branches} END"


def is_licence_insufficient(policy: Policy) -> str:
    """Return a predicate that is true if ``licence_class`` does not cover ``vehicle_type``.

    The heaviest vehicle type requires the highest class. Other types reject only known lower classes.
    """
    conditions_by_type = {
        vehicle_type: policy.matches("licence_class", *LICENCE_CLASSES[:rank])
        for rank, vehicle_type in enumerate(VEHICLE_TYPES[1:-1], 1)
    }
    conditions_by_type[VEHICLE_TYPES[-1]] = (
        f"NOT {policy.matches('licence_class', LICENCE_CLASSES[-1])}"
    )
    return any_of(
        f"{policy.matches('vehicle_type', vehicle_type)} AND {condition}"
        for vehicle_type, condition in conditions_by_type.items()
    )


def weight_as_decimal(weight: str) -> str:
    """Cast a weight (0 if null) to a decimal so that sums cannot overflow on extreme input values."""
    return f"CAST(coalesce({weight}, 0) AS DECIMAL(19))"


def estimated_stops(policy: Policy) -> str:
    """Estimate the number of stops on a trip of ``km`` kilometres."""
    return floor_div("km", policy.km_per_stop)


def estimated_hours(policy: Policy) -> str:
    """Estimate the duration, in whole hours, of a trip of ``km`` kilometres."""
    return floor_div("km", policy.km_per_hour)


def rest_end_micros(departure_micros: str, trip_hours: str, policy: Policy) -> str:
    """Return the end of the rest period after a trip, in microseconds."""
    return add_hours(f"{departure_micros} + {policy.rest_hours * HOUR}", trip_hours)
