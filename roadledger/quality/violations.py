"""Audit a whole dataset against every constraint and business rule."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import any_of, is_in
from roadledger.operators.keys import summarize, union_all
from roadledger.plans.admit import validate_submitted
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.quality.checks import orphans, repeated_keys, repeated_values
from roadledger.quality.constraints import build_file_checks
from roadledger.rules.rulebook import build_rule_sets
from roadledger.session import run_concurrently, materialize
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.output import Changes
from roadledger.sources.schema import DATA_TABLES, TABLES, get_storage_table

_ROW_RULES = (
    "required",
    "widths",
    "formats",
    "domains",
    "vehicle_class",
    "contract_terms",
    "date_floor",
)
_KEY_RULES = {
    "primary_keys": repeated_keys,
    "unique_keys": repeated_values,
    "foreign_keys": orphans,
}
_NON_RULE_STATUSES = ("ACCEPTED", "INVALID", "ORPHAN", "DUPLICATE")


def violation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count, per table, the records that fail each constraint and each business rule.

    Constraints are identified by their ``check_`` job name, and business rules by the status they
    assign on admission. Publishes ``summary``, which is returned, and ``failures``, which lists the
    table, ``seq`` and rule of every failing record.
    """
    return publish(spark, data_dir, out_dir, plan_violation_report, policy).read(
        "summary"
    )


def plan_violation_report(data: Dataset, policy: Policy) -> Changes:
    """Build the ``failures`` and ``summary`` tables for ``violation_report``."""

    def find_failures(check_group: str) -> DataFrame:
        if check_group == "rows":
            return materialize(_find_row_failures(data))
        if check_group in _KEY_RULES:
            key_failures = _KEY_RULES[check_group](data)
            key_failures = key_failures.selectExpr(
                "table_name", "seq", f"'check_{check_group}' AS rule_id"
            )
            return materialize(key_failures.distinct())
        rule_failures = validate_submitted(data, check_group, policy).filter(
            f"NOT {is_in('status', _NON_RULE_STATUSES)}"
        )
        select_exprs = (
            f"'{get_storage_table(check_group)}' AS table_name",
            "seq",
            "status AS rule_id",
        )
        return materialize(rule_failures.selectExpr(*select_exprs))

    check_groups = [*build_rule_sets(policy), *_KEY_RULES, "rows"]
    failures = union_all(
        run_concurrently(data.spark, find_failures, check_groups).values()
    )
    severity = "IF(rule_id = 'WARNED', 'warning', 'error') AS severity"
    summary = summarize(
        failures, ["table_name", "rule_id", severity], n_rows="count(*)"
    )
    return Changes(replace={"failures": failures, "summary": summary})


def _find_row_failures(data: Dataset) -> DataFrame:
    """Find all row-level constraint violations in a single scan of each table."""
    results = []
    for table in DATA_TABLES:
        predicates = [(check.rule, check.test) for check in build_file_checks(table)]
        predicates += TABLES[table].checks.items()
        failed_rules = ", ".join(
            f"IF({any_of(expr for name, expr in predicates if name == rule)}, 'check_{rule}', NULL)"
            for rule in _ROW_RULES
        )
        select_exprs = (
            f"'{table}' AS table_name",
            "seq",
            f"explode(array({failed_rules})) AS rule_id",
        )
        results.append(data.raw(table).selectExpr(*select_exprs))
    return union_all(results).filter("rule_id IS NOT NULL").distinct()
