"""Reports on leave, absences and employee record linkage."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.times import nth_weekday, count_weekdays_before
from roadledger.operators.components import connected_components
from roadledger.operators.intervals import IS_NON_EMPTY_RANGE, with_max_prior_end
from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.sources.dataset import Dataset

_IDENTIFIER_COLUMNS = ("tax_code", "staff.badge", "driver.licence_no", "driver.plate")


def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each employee's overlapping or adjacent leaves so that no day is counted twice."""
    return merge_leaves(Dataset(spark, data_dir)["leaves"])


def merge_leaves(leaves: DataFrame) -> DataFrame:
    """Merge stored ``leaves``, unique per employee and start date, into continuous periods."""
    leaves = with_max_prior_end(
        leaves.filter(IS_NON_EMPTY_RANGE), ["tax_code"], "start_date", "end_date"
    )
    new_period_start = "IF(datediff(start_date, reach) <= 1, NULL, start_date)"
    leaves = define(
        leaves,
        spell_start=f"max({new_period_start}) OVER (PARTITION BY tax_code ORDER BY start_date)",
    )
    return summarize(
        leaves,
        ["tax_code", "spell_start"],
        spell_end="max(end_date)",
        n_days="datediff(max(end_date), spell_start) + 1",
        n_leaves="count(*)",
        total_pay="coalesce(sum(pay), 0)",
    )


def unexplained_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weekdays on which staff have neither attendance nor leave.

    Only dates between an employee's first and last attendance record are considered. Weekdays are
    indexed consecutively and each record covers a range of indices. Absences are the gaps between
    those ranges, which avoids generating a row per calendar day.
    """
    data = Dataset(spark, data_dir)
    attendance = data["attendance"].selectExpr(
        "tax_code",
        "work_date AS start_date",
        "work_date AS end_date",
        "true AS attended",
    )
    leaves = (
        data["leaves"]
        .filter(IS_NON_EMPTY_RANGE)
        .select("tax_code", "start_date", "end_date")
    )
    ranges = union_all([attendance, leaves]).selectExpr(
        "tax_code",
        "attended",
        f"{count_weekdays_before('start_date')} AS start",
        f"{count_weekdays_before('date_add(end_date, 1)')} AS stop",
    )
    # Stored rows are unique per employee and day, so the date range bounds each window partition.
    employee_window = "OVER (PARTITION BY tax_code)"
    ranges = define(
        ranges,
        span_start=f"min(IF(attended, start, NULL)) {employee_window}",
        span_stop=f"max(IF(attended, stop, NULL)) {employee_window}",
    )
    # Weekend-only ranges are empty and must not split an absence. Keep them only if they mark
    # the end of the employee's attendance span.
    ranges = ranges.filter(
        "span_stop IS NOT NULL AND (start < stop OR stop = span_stop)"
    )
    ranges = summarize(
        ranges, ["tax_code", "span_start", "span_stop", "start"], stop="max(stop)"
    )
    gaps = with_max_prior_end(ranges, ["tax_code"], "start", "stop").selectExpr(
        "tax_code",
        "greatest(reach, span_start) AS start",
        "least(start, span_stop) AS stop",
    )
    absences = gaps.filter("start < stop").join(data["staff"], "tax_code", "left_semi")
    return absences.selectExpr(
        "tax_code",
        f"{nth_weekday('start')} AS first_day",
        f"{nth_weekday('(stop - 1)')} AS last_day",
        "int(stop - start) AS n_days",
    )


def linked_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee records linked by a shared tax code, badge, licence number or plate.

    All raw records are included, and links are transitive to any depth. Each record is linked only
    to the first record with the same value, so the edge count is linear in the number of records.
    """
    records = Dataset(spark, data_dir).raw("employees")
    identifiers = records.selectExpr(
        "seq", f"posexplode(array({', '.join(_IDENTIFIER_COLUMNS)})) AS (field, value)"
    )
    identifiers = identifiers.filter("value IS NOT NULL")
    join_keys = ["field", "value"]
    shared_ids = summarize(
        identifiers, join_keys, low="min(seq)", holders="count(*)"
    ).filter("holders > 1")
    edges = (
        skew_safe_join(identifiers, shared_ids, join_keys, "inner")
        .filter("seq > low")
        .selectExpr("seq AS high", "low")
    )
    members = connected_components(edges).selectExpr("node AS seq", "root AS group_seq")
    members = members.join(records.select("seq", "tax_code"), "seq")
    groups = summarize(
        members,
        ["group_seq"],
        group_size="count(*)",
        n_people="count(DISTINCT tax_code)",
    )
    return skew_safe_join(members, groups, ["group_seq"]).select("seq", *groups.columns)
