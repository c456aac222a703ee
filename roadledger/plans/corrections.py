"""Update stored rows by key while enforcing constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.keys import (
    define,
    find_duplicate_records,
    skew_safe_join,
    summarize,
    union_all,
)
from roadledger.operators.sieve import prefilter_rows
from roadledger.plans.admission import Admission
from roadledger.quality.constraints import unique_keys
from roadledger.rules.verdicts import (
    IS_PENDING,
    accept_pending,
    reject_where,
    reject_duplicates,
)
from roadledger.session import run_concurrently, materialize
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.entities import EntitySource, replace_employee_subtype
from roadledger.sources.files import Location
from roadledger.sources.output import Changes
from roadledger.sources.schema import EMPLOYEE_SUBTYPES, TABLES, get_key_columns

# Tables in which a duplicate key is treated as a correction.
CORRECTABLE_TABLES = (
    "contracts",
    "payslips",
    "leaves",
    "attendance",
    "maintenance",
    "trips",
    "shipments",
)
# Tables whose updates need only constraint checks. Lots are also subject to the load limit rule.
UPDATABLE_TABLES = (
    *CORRECTABLE_TABLES,
    "employees",
    "staff",
    "drivers",
    "sites",
    "vehicles",
)


def apply_resubmissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply records with a duplicate key as updates to the stored row instead of dropping them.

    Publishes the corrected tables and ``corrections``, and returns the latter. It gives each
    resubmission's status: INVALID, ORPHAN, SUPERSEDED (by a later record) or UPDATED.
    """
    return publish(spark, data_dir, out_dir, plan_resubmissions).read("corrections")


def plan_resubmissions(data: Dataset) -> Changes:
    """Build the output tables for ``apply_resubmissions``."""

    def correct_table(table: str) -> tuple[DataFrame, DataFrame]:
        updates = find_duplicate_records(
            data.repeats(table).suspects, get_key_columns(table)
        )
        return update_rows(data, table, updates.drop("first_seq").distinct())

    results = run_concurrently(data.spark, correct_table, CORRECTABLE_TABLES)
    corrections = union_all(
        validated.selectExpr(f"'{table}' AS table_name", "seq", "status")
        for table, (_, validated) in results.items()
    )
    tables = {table: updated for table, (updated, _) in results.items()}
    return Changes(replace={**tables, "corrections": corrections})


def correct_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    changes: str,
) -> DataFrame:
    """Update columns by key in any table except ``lots``, rechecking the constraints.

    ``changes`` is the path to a Parquet table of ``seq``, the key and the columns to set. Returns
    each change's status: NOT_FOUND, INVALID, ORPHAN, SUPERSEDED, DUPLICATE or UPDATED.
    """
    data = Dataset(spark, data_dir)
    signature = Location(spark, changes).signature()
    output = data.open_output(out_dir)
    run_key = data.run_key("update", table, signature)
    plan = partial(plan_update, data, table, spark.read.parquet(changes))
    output.commit_once(plan, run_key, base=data.files)
    return output.read("corrections")


def plan_update(data: Dataset, table: str, changes: DataFrame) -> Changes:
    """Build the updated ``table`` and ``corrections`` (``seq``, key and ``status`` per change)."""
    key = get_key_columns(table)
    if unknown_columns := set(changes.columns) - set(_get_table_columns(table)):
        raise ValueError(f"{table} has no columns {sorted(unknown_columns)} to set")
    types = dict(data[table].dtypes)
    select_exprs = (
        f"nullif({name}, '') AS {name}" if types[name] == "string" else name
        for name in changes.columns
    )
    changes = changes.to(data[table].select(changes.columns).schema).selectExpr(
        *select_exprs
    )
    unchanged = data[table].drop(*(name for name in changes.columns if name not in key))
    updated, validated = update_rows(
        data, table, skew_safe_join(changes, unchanged, key)
    )
    tables = {table: updated, "corrections": validated.select("seq", *key, "status")}
    if table in EMPLOYEE_SUBTYPES:
        tables["employees"] = replace_employee_subtype(
            data["employees"], table, updated
        )
    return Changes(replace=tables)


def update_rows(
    data: EntitySource, table: str, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace each matching stored row with the latest valid update for its key.

    Returns the updated table, with ``seq`` preserved, and the updates with their status.
    Constraints and foreign keys are rechecked; business rules apply only to new records.
    An update is a DUPLICATE if it shares a unique value with another stored row or earlier update.
    """
    if table not in UPDATABLE_TABLES:
        raise ValueError(f"rows of {table} cannot be replaced as a whole")
    key = get_key_columns(table)
    columns = data[table].columns
    updates = materialize(updates)
    stored = prefilter_rows(data[table], updates.select(key))
    targets = stored.suspects.selectExpr(*key, "seq AS stored_seq")
    updates = reject_where(
        skew_safe_join(updates, targets, key), NOT_FOUND="stored_seq IS NULL"
    )
    updates = materialize(
        Admission.against(data, table, with_rules=False).screen(updates)
    )
    latest_seqs = summarize(updates.filter(IS_PENDING), key, last_seq="max(seq)")
    validated = reject_where(
        skew_safe_join(updates, latest_seqs, key), SUPERSEDED="seq < last_seq"
    )
    for (key_expr,) in unique_keys(table):
        existing = summarize(
            data[table], [f"{key_expr} AS held"], low="min(seq)", high="max(seq)"
        )
        joined = skew_safe_join(define(validated, held=key_expr), existing, ["held"])
        joined = reject_where(
            joined, DUPLICATE="low != stored_seq OR high != stored_seq"
        )
        validated = materialize(
            reject_duplicates(joined.select(validated.columns), "DUPLICATE", [key_expr])
        )
    replacements = define(validated.filter(IS_PENDING), seq="stored_seq").select(
        columns
    )
    unchanged = stored.apply(lambda df: df.join(replacements, key, "left_anti")).select(
        columns
    )
    return unchanged.union(replacements), accept_pending(validated, "UPDATED").select(
        *columns, "status"
    )


def _get_table_columns(table: str) -> list[str]:
    return [
        "seq",
        *get_key_columns(table),
        *(field.name for field in TABLES[table].fields),
    ]
