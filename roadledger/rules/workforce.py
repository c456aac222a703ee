"""Business rules for hiring, offices, pay, leave and attendance."""

from pyspark.sql import DataFrame

from roadledger.functions.formulas import age, min_pay
from roadledger.operators.fold import fold
from roadledger.operators.groups import bounded_groups
from roadledger.operators.intervals import (
    IS_NON_EMPTY_RANGE,
    build_calendars,
    count_overlapping,
)
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.policy import Policy
from roadledger.rules.verdicts import (
    IS_PENDING_OR_STORED,
    IS_STORED,
    IS_PENDING,
    PROCESSING_ORDER,
    reject_where,
    consumes_capacity,
    with_position,
)
from roadledger.session import materialize
from roadledger.sources.entities import EntitySource
from roadledger.vocabulary import DIRECTOR

# Spark can apply a per-group limit of up to this many rows before the shuffle.
LEAVES_PER_PASS = 1000


def hiring_age(employees: DataFrame, policy: Policy) -> DataFrame:
    """Add ``age`` and reject employees outside the hiring age range as AGE."""
    with_age = define(employees, age=age(policy))
    return reject_where(
        with_age, AGE=f"age NOT BETWEEN {policy.min_age} AND {policy.max_age}"
    )


def headcount_cap(employees: DataFrame, policy: Policy) -> DataFrame:
    """Reject employees as DEPOT_FULL once their depot has reached its maximum headcount."""
    ranked = with_position(employees, ["depot_id"], "place")
    return reject_where(ranked, DEPOT_FULL=f"place > {policy.max_headcount}")


def get_director_key(policy: Policy) -> list[str]:
    """Return a key that evaluates to ``depot_id`` for directors and null for other roles."""
    return [f"IF({policy.matches('job_role', DIRECTOR)}, depot_id, NULL)"]


def office_desks(data: EntitySource, policy: Policy) -> DataFrame:
    """Return each office with its ``capacity``."""
    return data["offices"].select("office_id", "capacity")


def office_capacity(staff: DataFrame, policy: Policy) -> DataFrame:
    """Reject staff beyond their office's capacity as OFFICE_FULL. A null capacity is unlimited."""
    return reject_where(
        with_position(staff, ["office_id"], "desk"), OFFICE_FULL="desk > capacity"
    )


def contract_minimums(data: EntitySource, policy: Policy) -> DataFrame:
    """Return each contract with its employee's ``min_pay``."""
    staff = data["staff"].selectExpr("tax_code", "job_role", "true AS is_staff")
    contracts = skew_safe_join(
        data["contracts"].select("contract_id", "tax_code"), staff, ["tax_code"]
    )
    min_pay_expr = min_pay("is_staff IS NOT NULL", "job_role", policy)
    return contracts.selectExpr("contract_id", f"{min_pay_expr} AS min_pay")


def salary_floor(payslips: DataFrame, policy: Policy) -> DataFrame:
    """Reject payslips below the employee's minimum pay as UNDERPAID."""
    masked = define(payslips, min_pay=f"IF({IS_PENDING}, min_pay, NULL)")
    return reject_where(masked, UNDERPAID="amount < min_pay")


def office_colleagues(data: EntitySource, policy: Policy) -> DataFrame:
    """Return each employee with ``office_id`` and a ``colleagues`` count, null for non-staff."""
    staff = data["staff"].select("tax_code", "office_id")
    office_sizes = summarize(staff, ["office_id"], size="count(*)")
    with_counts = skew_safe_join(staff, office_sizes, ["office_id"])
    with_counts = with_counts.selectExpr(
        "tax_code", "office_id", "coalesce(size - 1, 0) AS colleagues"
    )
    return data["employees"].select("tax_code").join(with_counts, "tax_code", "left")


def cover_by_roster(leaves: DataFrame, policy: Policy) -> DataFrame:
    """Reject leave for non-staff as NOT_STAFF, and in offices over the size limit as NO_COVER.

    This is the default policy. It uses only the office size and ignores leave dates.
    """
    masked = define(leaves, colleagues=f"IF({IS_PENDING}, colleagues, NULL)")
    return reject_where(
        masked,
        NOT_STAFF="colleagues IS NULL",
        NO_COVER=f"colleagues > {policy.max_colleagues}",
    )


def cover_by_overlap(leaves: DataFrame, policy: Policy) -> DataFrame:
    """Add ``n_away`` (colleagues on overlapping leave) and reject as NO_COVER at ``max_away``.

    A fold determines which leaves are granted. At most ``max_away`` people are granted any one day,
    so the date range bounds each office's list. All leaves are then checked against it in parallel.
    """
    leaves = materialize(leaves)
    with_counts = _with_absence_count(
        leaves, _resolve_granted_leaves(leaves, policy.max_away), "seq"
    )
    with_counts = define(with_counts, n_away=f"IF({IS_PENDING}, n_away, NULL)")
    return reject_where(with_counts, NO_COVER=f"n_away >= {policy.max_away}")


def _with_absence_count(df: DataFrame, granted: DataFrame, turn: str) -> DataFrame:
    """Add ``n_away``: the number of colleagues ``granted`` an overlapping leave before ``turn``."""
    granted_expr = "collect_list(struct(turn, tax_code, start_date, end_date))"
    absent_expr = f"""filter(granted, other -> other.turn < {turn} AND other.tax_code != tax_code
        AND greatest(other.start_date, start_date) <= least(other.end_date, end_date)).tax_code"""
    df = skew_safe_join(
        df, summarize(granted, ["office_id"], granted=granted_expr), ["office_id"]
    )
    return define(
        df, n_away=f"nvl(array_size(array_distinct({absent_expr})), 0L)"
    ).drop("granted")


def _resolve_granted_leaves(leaves: DataFrame, max_away: int) -> DataFrame:
    """Return the leaves that count towards an office's absence limit, with their ``turn``.

    Each pass folds the next batch of requests per office. Later grants cannot reverse a rejection,
    so requests already ruled out are dropped in parallel and the loop converges quickly.
    """

    def evaluate_request(
        granted: list | None,
        is_settled: bool,
        tax_code: str,
        start_day: int,
        end_day: int,
    ):
        granted = granted or []
        absent = {
            other
            for other, start, end in granted
            if start <= end_day and start_day <= end
        } - {tax_code}
        is_granted = is_settled or len(absent) < max_away
        if is_granted:
            granted.append((tax_code, start_day, end_day))
        return granted, (is_granted,)

    columns = ["office_id", "tax_code", "start_date", "end_date", "turn"]
    requests = leaves.filter(
        f"{IS_PENDING_OR_STORED} AND {consumes_capacity(leaves)} AND {IS_NON_EMPTY_RANGE}"
    )
    requests = define(requests.filter("office_id IS NOT NULL"), turn=PROCESSING_ORDER)
    granted, requests = (
        requests.filter(condition).select(columns)
        for condition in (IS_STORED, IS_PENDING)
    )
    inputs = ["is_settled", "tax_code", "unix_date(start_date)", "unix_date(end_date)"]
    rank = "row_number() OVER (PARTITION BY office_id ORDER BY turn)"
    while not requests.isEmpty():
        batch = (
            define(requests, rank=rank)
            .filter(f"rank <= {LEAVES_PER_PASS}")
            .select(columns)
        )
        combined = union_all([define(granted, is_settled="true"), batch])
        office_groups = bounded_groups(combined, ["office_id"], ["turn"])
        evaluated = materialize(
            fold(office_groups, evaluate_request, inputs, "is_granted boolean")
        )
        granted = evaluated.filter("is_granted").select(columns)
        progress = summarize(evaluated, ["office_id"], reached="max(turn)")
        remaining = skew_safe_join(requests, progress, ["office_id"]).filter(
            "turn > reached"
        )
        eligible = _with_absence_count(remaining, granted, "turn").filter(
            f"n_away < {max_away}"
        )
        requests = materialize(eligible.select(columns))
    return granted


def staff_leaves(data: EntitySource, policy: Policy) -> DataFrame:
    """Return each staff member with their leave calendar as ``days_off``."""
    days_off = build_calendars(data["leaves"], "tax_code", "days_off")
    return data["staff"].select("tax_code").join(days_off, "tax_code", "left")


def flag_days_off(attendance: DataFrame, policy: Policy) -> DataFrame:
    """Replace ``days_off`` with ``on_leave``: whether ``work_date`` falls within a leave."""
    overlap_count = count_overlapping("days_off", "work_date", "work_date")
    return define(attendance, on_leave=f"{overlap_count} > 0").drop("days_off")


def attendance_on_leave(attendance: DataFrame, policy: Policy) -> DataFrame:
    """Reject attendance during leave as ON_LEAVE. By default a person's first record is exempt."""
    if policy.check_first:
        return reject_where(attendance, ON_LEAVE="on_leave")
    first_seqs = summarize(
        attendance.filter(IS_PENDING_OR_STORED),
        ["tax_code"],
        _first=f"min({PROCESSING_ORDER})",
    )
    is_pending_on_leave = f"({IS_PENDING} AND on_leave)"
    on_leave = skew_safe_join(
        attendance.filter(is_pending_on_leave), first_seqs, ["tax_code"]
    )
    on_leave = materialize(
        reject_where(on_leave, ON_LEAVE="seq > _first").drop("_first")
    )
    return attendance.filter(f"{is_pending_on_leave} IS NOT TRUE").unionByName(on_leave)
