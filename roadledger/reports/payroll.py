"""Reports on contracts and pay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.formulas import paid_hours
from roadledger.functions.text import all_not_null
from roadledger.functions.times import format_month
from roadledger.operators.asof import asof_join
from roadledger.operators.groups import earlier, aggregate_following, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.sources.chains import join_payslip_contracts
from roadledger.sources.dataset import Dataset

_HAS_TAX_CODE_AND_START = all_not_null(["tax_code", "start_ts"])


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's contract history. A contract is valid until the next one starts."""
    contracts = (
        Dataset(spark, data_dir)["contracts"]
        .filter(_HAS_TAX_CODE_AND_START)
        .drop("seq", "duration_years")
    )
    employee_groups = ordered_groups(
        contracts, ["tax_code"], ["start_ts", "contract_id"]
    )
    history = employee_groups.running(
        n_before=earlier("count"),
        previous=earlier("max", "struct(start_ts, contract_id, contract_type)"),
        valid_to=aggregate_following("min", "start_ts"),
    )
    return history.rows.selectExpr(
        "contract_id",
        "tax_code",
        "int(n_before + 1) AS contract_no",
        "contract_type",
        "previous.contract_type AS previous_type",
        "start_ts AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def payslips_on_wrong_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips whose contract was NOT_STARTED or already SUPERSEDED on the pay date."""
    data = Dataset(spark, data_dir)
    contracts = define(
        data["contracts"].filter(_HAS_TAX_CODE_AND_START),
        first_day="CAST(start_ts AS DATE)",
    )
    contract_lookup = contracts.select("contract_id", "tax_code", "first_day")
    payslips = data["payslips"].select("seq", "contract_id", "pay_date")
    payslips = skew_safe_join(payslips, contract_lookup, ["contract_id"], "inner")
    contract_starts = contracts.selectExpr(
        "tax_code", "first_day AS pay_date", "struct(start_ts, contract_id) AS in_force"
    )
    matched = asof_join(
        payslips, contract_starts, ["tax_code"], "pay_date", "in_force", inclusive=True
    )
    return matched.filter("NOT contract_id <=> in_force.contract_id").selectExpr(
        "contract_id",
        "pay_date",
        "tax_code",
        "in_force.contract_id AS in_force_id",
        "IF(first_day > pay_date, 'NOT_STARTED', 'SUPERSEDED') AS reason",
    )


def missing_payslips(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Find months in ``year`` with no payslip, starting from each employee's first contract."""
    data = Dataset(spark, data_dir)
    year_payslips = join_payslip_contracts(data).filter(
        f"pay_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
    )
    paid_bitmasks = summarize(
        year_payslips, ["tax_code"], paid_months="bit_or(shiftleft(1, month(pay_date)))"
    )
    hire_dates = summarize(
        data["contracts"], ["tax_code"], hired="CAST(min(start_ts) AS DATE)"
    )
    employees = (
        data["employees"]
        .join(hire_dates, "tax_code")
        .join(paid_bitmasks, "tax_code", "left")
    )
    employee_months = employees.selectExpr("*", "explode(sequence(1, 12)) AS month")
    expected_months = define(
        employee_months, pay_month=f"make_date({year}, month, 1)"
    ).filter("hired <= last_day(pay_month)")
    unpaid_months = expected_months.filter(
        "getbit(coalesce(paid_months, 0), month) = 0"
    )
    return unpaid_months.select("tax_code", "pay_month", "depot_id")


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll per depot, month and role, with subtotals labelled ``ALL``."""
    data = Dataset(spark, data_dir)
    monthly_pay = summarize(
        join_payslip_contracts(data).filter("amount IS NOT NULL"),
        ["tax_code", f"{format_month('pay_date')} AS pay_month"],
        gross="sum(amount)",
        net="sum(bigint(amount) - coalesce(deductions, 0))",
    )
    pay_group_expr = """CASE WHEN staff IS NOT NULL THEN coalesce(lower(staff.job_role), 'unknown')
                    WHEN driver IS NOT NULL THEN 'driver' ELSE 'other' END"""
    employees = data["employees"].selectExpr(
        "tax_code", "depot_id", f"{pay_group_expr} AS pay_group"
    )
    group_cols = ["depot_id", "pay_month", "pay_group"]
    grouped = monthly_pay.join(employees, "tax_code").groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    )
    return grouped.agg(
        F.count_distinct("tax_code").alias("n_people"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
    ).fillna("ALL", group_cols[1:])


def monthly_hours_and_pay(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each staff member's hours and pay for every month with attendance or a payslip."""
    data = Dataset(spark, data_dir)
    attendance = data["attendance"].selectExpr(
        "tax_code",
        "work_date AS day",
        "1 AS attended",
        f"{paid_hours(policy)} AS hours",
    )
    payslips = join_payslip_contracts(data).selectExpr(
        "tax_code", "pay_date AS day", "amount"
    )
    monthly_totals = summarize(
        union_all([attendance, payslips]),
        ["tax_code", "trunc(day, 'month') AS work_month"],
        n_days="count(attended)",
        hours="sum(hours)",
        gross="sum(amount)",
    )
    monthly_totals = monthly_totals.join(data["staff"], "tax_code", "left_semi")
    return define(monthly_totals, pay_per_hour="IF(hours > 0, gross / hours, NULL)")
