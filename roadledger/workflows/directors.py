"""Workflows for appointing directors and dismissing employees."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.fold import fold
from roadledger.operators.groups import ordered_groups
from roadledger.operators.keys import (
    define,
    flag_matches,
    skew_safe_join,
    summarize,
    union_all,
)
from roadledger.plans.cascade import find_removals, without_removed
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.rules.verdicts import (
    IS_PENDING,
    accept_pending,
    reject_where,
    reject_duplicates,
)
from roadledger.session import materialize
from roadledger.sources.dataset import OUTCOMES, Dataset, publish
from roadledger.sources.output import Changes
from roadledger.vocabulary import DIRECTOR, MANAGER
from roadledger.workflows.people import (
    BY_CODE,
    LEADERLESS,
    directors,
    with_eligibility,
    with_staff_values,
)

# Cascading deletes for an employee. Attendance and trips match on tax code, regardless of job.
_EMPLOYEE_CASCADES = {
    "employees": [],
    "contracts": ["employees"],
    "payslips": ["contracts"],
    "leaves": ["employees"],
    "attendance": ["employees"],
    "trips": ["employees"],
    "shipments": ["trips"],
    "lots": ["shipments"],
}


def appoint_directors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    requests: str | None = None,
) -> DataFrame:
    """Appoint at most one new director per depot, and demote the current one to manager.

    All requests are validated against the same snapshot. The status is NO_DIRECTOR, AMBIGUOUS,
    ALREADY_DIRECTOR, INELIGIBLE, CONFLICT (with an earlier request) or APPOINTED.
    """
    output = publish(
        spark, data_dir, out_dir, plan_appointments, policy, requests=requests
    )
    return output.read(OUTCOMES)


def plan_appointments(data: Dataset, policy: Policy) -> Changes:
    """Compute ``outcomes``, and ``employees`` and ``staff`` after the promotions and demotions."""
    requests = data.requests("appoint").select("seq", *BY_CODE)
    requests = skew_safe_join(requests, directors(data, policy), ["depot_id"])
    requests = reject_where(
        skew_safe_join(requests, with_eligibility(data, policy), BY_CODE),
        **LEADERLESS,
        ALREADY_DIRECTOR="tax_code = director",
        INELIGIBLE="eligible IS NOT TRUE",
    )
    validated = reject_duplicates(materialize(requests), "CONFLICT", ["depot_id"])
    role_changes = validated.filter(IS_PENDING).selectExpr(
        f"stack(2, tax_code, '{DIRECTOR}', director, '{MANAGER}') AS (tax_code, job_role)"
    )
    outcomes = validated.selectExpr(
        "seq",
        "status",
        f"IF({IS_PENDING}, tax_code, NULL) AS new_director",
        f"IF({IS_PENDING}, director, NULL) AS old_director",
    )
    employee_tables = with_staff_values(data["employees"], role_changes)
    return Changes(
        replace={**employee_tables, OUTCOMES: accept_pending(outcomes, "APPOINTED")}
    )


def dismiss_employees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    requests: str | None = None,
) -> DataFrame:
    """Dismiss employees other than directors, and cascade the delete to their dependent rows.

    All requests are validated against the same snapshot. The status is NO_DIRECTOR, AMBIGUOUS,
    IS_DIRECTOR, NOT_FOUND, CONFLICT (with an earlier request) or DISMISSED. Outcomes include the
    number of rows deleted per table.
    """
    output = publish(
        spark, data_dir, out_dir, plan_dismissals, policy, requests=requests
    )
    return output.read(OUTCOMES)


def plan_dismissals(data: Dataset, policy: Policy) -> Changes:
    """Compute ``outcomes`` and the deletes from ``employees`` and its seven dependent tables."""
    requests = data.requests("dismiss").select("seq", *BY_CODE)
    requests = skew_safe_join(requests, directors(data, policy), ["depot_id"])
    requests = reject_where(
        flag_matches(requests, data["employees"], BY_CODE, "is_employed"),
        **LEADERLESS,
        IS_DIRECTOR="tax_code = director",
        NOT_FOUND="NOT is_employed",
    )
    requests = materialize(requests)
    removed = find_removals(
        data, {"employees": requests.filter(IS_PENDING)}, _EMPLOYEE_CASCADES
    )

    dependent_tables = [table for table in _EMPLOYEE_CASCADES if table != "employees"]
    deletions = union_all(
        removed[table].selectExpr("removed_by AS seq", f"'{table}' AS source")
        for table in dependent_tables
    )
    count_exprs = {
        f"n_{table}": f"count_if(source = '{table}')" for table in dependent_tables
    }
    validated = accept_pending(
        reject_duplicates(requests, "CONFLICT", ["tax_code"]), "DISMISSED"
    )
    deletions = summarize(deletions, ["seq"], **count_exprs)
    outcomes = validated.select("seq", "status").join(deletions, "seq", "left")
    audit = Changes(replace={OUTCOMES: outcomes.fillna(0, list(count_exprs))})
    return audit.plus(without_removed(data, removed))


def replay_director_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    requests: str | None = None,
) -> DataFrame:
    """Replay each depot's appointments and dismissals in order, so each sees earlier changes.

    Returns each request's status and the depot's resulting director, and publishes the final state
    of ``employees`` and ``staff``.
    """
    output = publish(
        spark, data_dir, out_dir, plan_director_replay, policy, requests=requests
    )
    return output.read(OUTCOMES)


def plan_director_replay(data: Dataset, policy: Policy) -> Changes:
    """Compute the output tables for ``replay_director_changes``.

    Swapping director and manager changes neither the director count nor eligibility, so both are
    precomputed with joins. The fold only has to track who is director.
    """
    requests = data.requests("appoint", "dismiss").select("seq", "kind", *BY_CODE)
    first_dismissal_expr = "min(IF(kind = 'dismiss', seq, NULL))"
    seq_bounds = summarize(
        requests, BY_CODE, first_notice=first_dismissal_expr, last_mention="max(seq)"
    )
    employees = with_eligibility(data, policy).join(seq_bounds, list(BY_CODE))
    requests = skew_safe_join(
        skew_safe_join(requests, directors(data, policy), ["depot_id"]),
        employees,
        BY_CODE,
    )
    depot_groups = ordered_groups(
        reject_where(requests, **LEADERLESS), ["depot_id"], ["seq"], where=IS_PENDING
    )
    input_exprs = ["director", "kind = 'appoint'", "tax_code", "eligible"]
    input_exprs += ["seq > first_notice", "seq < last_mention"]
    replayed = fold(
        depot_groups,
        _apply_director_request,
        input_exprs,
        "verdict string, before string, after string",
    )
    replayed = materialize(define(replayed, status="coalesce(status, verdict)"))

    role_changes = replayed.filter("status = 'APPOINTED'").selectExpr(
        "seq",
        f"stack(2, after, '{DIRECTOR}', before, '{MANAGER}') AS (tax_code, job_role)",
    )
    latest_roles = summarize(
        role_changes, ["tax_code"], job_role="max_by(job_role, seq)"
    )
    dismissed = replayed.filter("status = 'DISMISSED'").select("tax_code")
    remaining = data["employees"].join(dismissed, "tax_code", "left_anti")
    employee_tables = with_staff_values(
        remaining.select(data["employees"].columns), latest_roles
    )
    outcomes = replayed.selectExpr("seq", "status", "after AS director")
    return Changes(replace={**employee_tables, OUTCOMES: outcomes})


def _apply_director_request(
    state: list | None,
    first_director: str,
    appoints: bool,
    person: str | None,
    eligible: bool | None,
    had_notice: bool | None,
    is_named_again: bool | None,
):
    """Apply one request to the fold state. ``eligible`` is None if ``person`` is not in the depot.

    Anyone with an earlier dismissal request counts as dismissed, unless they were director at the
    time. The state holds only those few exceptions, and evicts each after their last request.
    """
    old_director, retained = state or (first_director, {})
    is_retained = retained.pop(person, False)
    new_director = old_director
    is_dismissed = had_notice and not is_retained
    if person == old_director:
        status = "ALREADY_DIRECTOR" if appoints else "IS_DIRECTOR"
        is_retained = is_retained or not appoints
    elif appoints and eligible and not is_dismissed:
        status, new_director = "APPOINTED", person
    elif appoints:
        status = "INELIGIBLE"
    elif eligible is None or is_dismissed:
        status = "NOT_FOUND"
    else:
        status, is_retained = "DISMISSED", False
    if is_retained and is_named_again:
        retained[person] = True
    return [new_director, retained], (status, old_director, new_director)
