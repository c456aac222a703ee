"""Audit stored rows against the business rules.

Unlike ingestion validation, audits never reject rows: every stored row counts toward the limits
for later rows, and rule checks are case-insensitive.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.formulas import age, is_licence_insufficient, min_pay
from roadledger.functions.text import all_not_null, is_in
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.intervals import (
    IS_NON_EMPTY_RANGE,
    cells_covering,
    cells_containing,
    split_active_periods,
)
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.reports.people import merge_leaves
from roadledger.sources.chains import join_driver_vehicles, get_shipment_load_limits
from roadledger.sources.dataset import Dataset
from roadledger.sources.schema import TRIP_KEY
from roadledger.vocabulary import DIRECTOR

_INTERVAL_COLUMNS = {
    "leaves": ("start_date", "end_date"),
    "maintenance": ("start_date", "end_date"),
    "attendance": ("clock_in", "clock_out"),
    "shipments": ("depart_ts", "deliver_ts"),
}


def audit_depot_limits(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Audit each depot against the hiring age limits, headcount cap and single-director rule."""
    is_director = is_in("staff.job_role", [DIRECTOR], any_case=True)
    depots = summarize(
        Dataset(spark, data_dir)["employees"],
        ["depot_id"],
        n_employees="count(*)",
        n_over_cap=f"greatest(count(*) - {policy.max_headcount}, 0)",
        n_directors=f"count_if({is_director})",
        n_too_young=f"count_if({age(policy)} < {policy.min_age})",
        n_too_old=f"count_if({age(policy)} > {policy.max_age})",
    )
    return define(
        depots, compliant="n_directors = 1 AND n_over_cap + n_too_young + n_too_old = 0"
    )


def audit_office_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free desks per office, listing staff assigned beyond capacity in ``surplus``."""
    data = Dataset(spark, data_dir)
    offices = data["offices"].select("office_id", "capacity")
    staff = (
        data["staff"]
        .filter("office_id IS NOT NULL")
        .select("seq", "tax_code", "office_id")
    )
    staff = (
        ordered_groups(staff, ["office_id"], ["seq"])
        .running(ahead=earlier("count"))
        .rows
    )
    occupancy = summarize(
        skew_safe_join(staff, offices, ["office_id"], "inner"),
        ["office_id"],
        headcount="count(*)",
        surplus="collect_list(IF(ahead >= capacity, struct(seq, tax_code), NULL))",
    )
    return offices.join(occupancy, "office_id", "left").selectExpr(
        "office_id",
        "capacity",
        "coalesce(headcount, 0) AS headcount",
        "try_subtract(capacity, coalesce(headcount, 0)) AS free_desks",
        "coalesce(sort_array(surplus).tax_code, array()) AS surplus",
    )


def audit_workshop_occupancy(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each repair job, count the earlier jobs open in its workshop on its start date.

    To avoid a self-join, each job is exploded into interval rows for the calendar cells covering
    its date range and probe rows for the cells containing its start date. A running count per
    workshop and cell then gives the number of open jobs at each probe row.
    """
    jobs = Dataset(spark, data_dir)["maintenance"].filter(
        all_not_null(["workshop_vat", "start_date"])
    )
    day_exprs = [
        "unix_date(start_date) AS first_day",
        "unix_date(end_date) AS last_day",
    ]
    jobs = jobs.selectExpr("seq", "invoice_id", "workshop_vat", *day_exprs)
    interval_rows = jobs.filter("first_day <= last_day").selectExpr(
        "seq",
        "workshop_vat",
        f"explode({cells_covering('first_day', 'last_day')}) AS cell",
    )
    probe_rows = jobs.selectExpr(
        "seq",
        "workshop_vat",
        "invoice_id",
        f"explode({cells_containing('first_day')}) AS cell",
    )
    events = define(
        union_all([interval_rows, probe_rows]), occupies="invoice_id IS NULL"
    )
    cell_groups = ordered_groups(events, ["workshop_vat", "cell"], ["seq", "occupies"])
    cell_counts = cell_groups.running(
        n_open=earlier("sum", "int(occupies)")
    ).rows.filter("NOT occupies")
    job_counts = summarize(
        cell_counts, ["invoice_id", "workshop_vat"], n_open="coalesce(sum(n_open), 0)"
    )
    return define(job_counts, too_full=f"n_open >= {policy.max_open_jobs}")


def audit_vehicle_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the running trip load at each lot and whether it reaches the vehicle's limit."""
    data = Dataset(spark, data_dir)
    lots = data["lots"].filter("weight IS NOT NULL").drop("product_type")
    lots = skew_safe_join(
        lots, get_shipment_load_limits(data), ["tracking_id"], "inner"
    ).drop("tracking_id")
    trip_groups = ordered_groups(lots, TRIP_KEY, ["seq"])
    lots_with_load = trip_groups.running(before=earlier("sum", "weight")).rows
    should_check = "true" if policy.check_first else "before IS NOT NULL"
    return define(
        lots_with_load, running_load="coalesce(before, 0) + weight"
    ).selectExpr(
        "waybill_id",
        *TRIP_KEY,
        "running_load",
        "max_load",
        f"({should_check} AND running_load >= max_load) IS TRUE AS overweight",
    )


def audit_salary_floor(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calculate the back pay owed to each employee with payslips below their role's minimum."""
    data = Dataset(spark, data_dir)
    min_pay_expr = min_pay(
        "staff IS NOT NULL", "staff.job_role", replace(policy, fold_case=True)
    )
    employees = data["employees"].selectExpr("tax_code", f"{min_pay_expr} AS min_pay")
    contracts = skew_safe_join(data["contracts"], employees, ["tax_code"], "inner")
    contracts = contracts.select("contract_id", "tax_code", "min_pay")
    return summarize(
        skew_safe_join(data["payslips"], contracts, ["contract_id"], "inner").filter(
            "amount < min_pay"
        ),
        ["tax_code", "min_pay"],
        n_payslips="count(*)",
        back_pay="sum(bigint(min_pay) - amount)",
        first_date="min(pay_date)",
        last_date="max(pay_date)",
    )


def audit_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers not licensed for their vehicle, with their trip count and total distance."""
    data = Dataset(spark, data_dir)
    violations = join_driver_vehicles(data).filter(
        is_licence_insufficient(Policy(fold_case=True))
    )
    trip_totals = summarize(
        data["trips"], ["tax_code"], n_trips="count(*)", total_km="sum(km)"
    )
    return violations.join(trip_totals, "tax_code", "left").selectExpr(
        "tax_code",
        "plate",
        "lower(vehicle_type) AS vehicle_type",
        "upper(licence_class) AS licence_class",
        "coalesce(n_trips, 0) AS n_trips",
        "coalesce(total_km, 0) AS total_km",
    )


def audit_attendance_on_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance records dated during an employee's leave, with the earliest matching leave.

    Stored leaves are unique per employee and start date, so the number of distinct dates bounds
    the size of each collected array.
    """
    data = Dataset(spark, data_dir)
    leaves = data["leaves"].filter(IS_NON_EMPTY_RANGE)
    leaves = summarize(
        leaves, ["tax_code"], leaves="collect_list(struct(start_date, end_date))"
    )
    attendance = skew_safe_join(
        data["attendance"].select("tax_code", "work_date"),
        leaves,
        ["tax_code"],
        "inner",
    )
    matching_leaves = (
        "filter(leaves, off -> work_date BETWEEN off.start_date AND off.end_date)"
    )
    violations = define(attendance, starts=f"{matching_leaves}.start_date").filter(
        "size(starts) > 0"
    )
    return violations.selectExpr(
        "tax_code",
        "work_date",
        "bigint(size(starts)) AS n_leaves",
        "array_min(starts) AS leave_start",
    )


def audit_leave_cover(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each office with leave, count days over the absence limit and days with all staff away."""
    data = Dataset(spark, data_dir)
    leave_periods = merge_leaves(data["leaves"]).join(data["staff"], "tax_code")
    leave_periods = leave_periods.selectExpr(
        "office_id", "spell_start AS start_date", "spell_end AS end_date"
    )
    headcounts = summarize(data["staff"], ["office_id"], headcount="count(*)")
    return summarize(
        split_active_periods(leave_periods, "office_id").join(headcounts, "office_id"),
        ["office_id", "headcount"],
        peak_away="max(n_open)",
        days_over_limit=f"sum(IF(n_open > {policy.max_away}, n_days, 0))",
        days_deserted="sum(IF(n_open = headcount, n_days, 0))",
    )


def audit_shipments_per_trip(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find trips that exceed the shipment limit, with the number of excess shipments."""
    data = Dataset(spark, data_dir)
    shipment_counts = summarize(data["shipments"], TRIP_KEY, n_shipments="count(*)")
    shipment_counts = define(
        shipment_counts, n_surplus=f"n_shipments - {policy.max_shipments}"
    ).filter("n_surplus > 0")
    return shipment_counts.join(data["trips"], list(TRIP_KEY), "left_semi")


def reversed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leave, maintenance, attendance and shipment records that end before they start.

    No constraint prevents these records from being stored.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        data[table].selectExpr(
            f"'{table}' AS table_name",
            "seq",
            f"CAST({start_col} AS TIMESTAMP_NTZ) AS start_ts",
            f"CAST({end_col} AS TIMESTAMP_NTZ) AS end_ts",
        )
        for table, (start_col, end_col) in _INTERVAL_COLUMNS.items()
    ).filter("end_ts < start_ts")
