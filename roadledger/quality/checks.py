"""Data quality checks across all tables, one per constraint type.

Unless noted otherwise, all submitted records are checked, including those with duplicate keys.
Row-level checks filter in the scan stage, so only failures are shuffled for deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import all_not_null, any_of, first_matching_label
from roadledger.operators.keys import find_duplicate_records, skew_safe_join, union_all
from roadledger.operators.sieve import (
    should_prefilter,
    find_missing_keys,
    prefilter_rows,
)
from roadledger.quality.constraints import build_file_checks
from roadledger.sources.dataset import Dataset
from roadledger.sources.entities import extract_employee_subtype
from roadledger.sources.schema import (
    DATA_TABLES,
    EMPLOYEE_SUBTYPES,
    IS_PERMANENT,
    IS_TEMPORARY,
    RECORD_TABLES,
    TABLES,
    HAS_INVALID_VEHICLE_CLASS,
    HAS_INVALID_TERMS,
    get_storage_table,
    get_key_columns,
)
from roadledger.vocabulary import LOAD_LIMITS


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing values in required columns. Whitespace does not count as missing."""
    return _find_column_failures(Dataset(spark, data_dir), "required").drop("evidence")


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that exceed their column width, with their length in code points or digits."""
    failures = _find_column_failures(Dataset(spark, data_dir), "widths")
    return failures.withColumnRenamed("evidence", "found_size")


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identifiers containing no match for their pattern, and malformed consignee addresses.

    Extra characters around a valid identifier are handled by ``check_widths``.
    """
    failures = _find_column_failures(Dataset(spark, data_dir), "formats")
    return failures.withColumnRenamed("evidence", "bad_value")


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown vehicle types, makes, roles and licence classes, ignoring case."""
    failures = _find_column_failures(Dataset(spark, data_dir), "domains")
    return failures.withColumnRenamed("evidence", "bad_value")


def check_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles whose load limit does not match their type, with the expected limit."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {limit}" for kind, limit in LOAD_LIMITS.items()
    )
    expected = f"CASE lower(vehicle_type) {when_clauses} END AS expected_load"
    invalid = Dataset(spark, data_dir).raw("vehicles").filter(HAS_INVALID_VEHICLE_CLASS)
    return invalid.selectExpr("seq", "plate", "vehicle_type", "max_load", expected)


def check_contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contracts with an unknown type or a duration inconsistent with their type."""
    reason = first_matching_label(
        UNEXPECTED_DURATION=IS_PERMANENT,
        MISSING_DURATION=IS_TEMPORARY,
        otherwise="UNKNOWN_TYPE",
    )
    invalid = Dataset(spark, data_dir).raw("contracts").filter(HAS_INVALID_TERMS)
    return invalid.selectExpr("seq", "contract_id", f"{reason} AS reason")


def check_date_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contracts and attendance records dated on or before the lower date bound."""
    data = Dataset(spark, data_dir)
    return union_all(
        data.raw(table, TABLES[table].checks["date_floor"]).selectExpr(
            f"'{table}' AS table_name", "seq", f"CAST({column} AS DATE) AS found_date"
        )
        for table, column in {
            "contracts": "start_ts",
            "attendance": "work_date",
        }.items()
    ).distinct()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with a duplicate primary key, and whether they differ from the first record."""
    return repeated_keys(Dataset(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows with a duplicate badge, licence number, assigned plate or e-mail address."""
    return repeated_values(Dataset(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that reference a missing parent row. Null foreign keys are ignored."""
    return orphans(Dataset(spark, data_dir))


def repeated_keys(data: Dataset) -> DataFrame:
    """Return ``table_name``, ``seq``, ``first_seq`` and ``differs`` per primary key duplicate."""
    results = []
    for table in DATA_TABLES:
        key = TABLES[table].key
        values = ", ".join(
            name for name in TABLES[table].columns[1:] if name not in key
        )
        df = data.repeats(table).suspects.selectExpr(
            "seq", *key, f"struct({values}) AS content"
        )
        duplicates = find_duplicate_records(
            df, key, first_content="min_by(content, seq)"
        )
        differs = "content != first_content AS differs"
        results.append(
            duplicates.selectExpr(
                f"'{table}' AS table_name", "seq", "first_seq", differs
            )
        )
    return union_all(results).distinct()


def repeated_values(data: Dataset) -> DataFrame:
    """Return each stored row and unique column whose value duplicates an earlier stored row's."""
    column_values = union_all(
        data[table]
        .filter(field.applies)
        .selectExpr(
            f"'{get_storage_table(table)}' AS table_name",
            "seq",
            f"'{field.name}' AS column_name",
            f"{field.name} AS shared_value",
        )
        for table in RECORD_TABLES
        for field in TABLES[table].fields
        if field.unique
    )
    duplicates = find_duplicate_records(column_values, ["column_name", "shared_value"])
    return duplicates.select(*column_values.columns, "first_seq")


def orphans(data: Dataset) -> DataFrame:
    """Return ``table_name``, ``seq`` and ``parent`` for each foreign key violation."""
    results = []
    for table in RECORD_TABLES:
        df = data.raw(get_storage_table(table))
        parents = TABLES[table].parents
        if table in EMPLOYEE_SUBTYPES:
            df = extract_employee_subtype(df, table)
            parents = set(parents) - {"employees"}
        for parent in parents:
            key = get_key_columns(parent)
            children = df.select("seq", *key).filter(all_not_null(key))
            unmatched = _find_orphans(children, data[parent].select(key))
            select_exprs = (
                f"'{get_storage_table(table)}' AS table_name",
                "seq",
                f"'{parent}' AS parent",
            )
            results.append(unmatched.selectExpr(*select_exprs))
    return union_all(results).distinct()


def _find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return ``children`` with no matching parent. For large inputs, compare only distinct keys."""
    key = parents.columns
    if not should_prefilter(children):
        return skew_safe_join(children, parents, key, "left_anti")
    missing = find_missing_keys(children, parents, key)
    return skew_safe_join(
        prefilter_rows(children, missing).suspects, missing, key, "left_semi"
    )


def _find_column_failures(data: Dataset, rule: str) -> DataFrame:
    """Return ``table_name``, ``seq``, ``column_name`` and ``evidence`` per ``rule`` violation."""
    results = []
    for table in DATA_TABLES:
        checks = [check for check in build_file_checks(table) if check.rule == rule]
        if not checks:
            continue
        stack_args = ", ".join(
            f"'{check.column}', {check.test}, {check.evidence}" for check in checks
        )
        unpivot_expr = (
            f"stack({len(checks)}, {stack_args}) AS (column_name, fails, evidence)"
        )
        invalid = data.raw(table).filter(any_of(check.test for check in checks))
        results.append(
            invalid.selectExpr(f"'{table}' AS table_name", "seq", unpivot_expr)
        )
    return union_all(results).filter("fails").drop("fails").distinct()
