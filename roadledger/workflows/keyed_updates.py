"""Keyed updates to employees and sites, where unique values can be reassigned between rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import is_in
from roadledger.operators.claims import find_conflicts
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import (
    define,
    flag_matches,
    skew_safe_join,
    hint_shuffle_join,
    summarize,
    union_all,
)
from roadledger.rules.verdicts import IS_PENDING, accept_pending, reject_where
from roadledger.session import run_concurrently, materialize
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes
from roadledger.sources.schema import UPDATABLE_FIELDS, TABLES, Field, get_key_columns
from roadledger.workflows.change_log import (
    IS_APPLIED,
    apply_change_log,
    assigned_value_expr,
    build_change_audit,
    merge_changes,
    reject_malformed,
)

_ENTITIES = [entity for entity in UPDATABLE_FIELDS if entity != "lots"]
_ROW_KEY = ["entity", "row_key"]
_IS_UNIQUE_COLUMN = is_in(
    "name", [field.name for field in TABLES["new_values"].fields if field.unique]
)


def update_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changes: str | None = None,
    n_commits: int = 1,
) -> DataFrame:
    """Apply a log of keyed updates to employees, staff, drivers and sites, in arrival order.

    The status is INVALID, NOT_FOUND, ORPHAN (references an unknown office or vehicle), DUPLICATE
    (assigns a badge, licence number, plate or e-mail address that another row has at that point)
    or UPDATED, with ``n_changed`` counting the columns whose value changed. Only the columns being
    set are validated. Business rules are not checked, as they apply only to new records.

    ``changes`` overrides the change table in ``data_dir``. Changes to lots are handled by
    ``move_lots``. The result does not depend on ``n_commits``.
    """
    return apply_change_log(
        spark,
        data_dir,
        out_dir,
        plan_keyed_updates,
        changes=changes,
        n_commits=n_commits,
    )


def plan_keyed_updates(data: Dataset) -> Changes:
    """Compute the updated ``employees`` and ``sites``, plus the outcome and quarantine rows."""
    prevalidated, stored = _prevalidate_changes(data)
    requested_values = _select_unique_column_values(
        _explode_assignments(prevalidated.filter(IS_PENDING)), "seq"
    )
    existing_values = _select_unique_column_values(
        stored.selectExpr("row_key", "explode(stored) AS (name, value)")
    )
    flagged = flag_matches(
        prevalidated,
        hint_shuffle_join(find_conflicts(requested_values, existing_values)),
        ["seq"],
        "clashes",
    )
    validated = materialize(
        accept_pending(reject_where(flagged, DUPLICATE="clashes"), "UPDATED")
    )

    with_counts = validated.join(
        hint_shuffle_join(_count_changed_columns(validated.filter(IS_APPLIED))),
        "seq",
        "left",
    )
    audit = build_change_audit(
        with_counts, ["seq", "entity", "status", "int(nvl(n_changed, 0)) AS n_changed"]
    )
    merged = run_concurrently(
        data.spark,
        lambda table: merge_changes(data, table, validated),
        ["employees", "sites"],
    )
    return audit.plus(merged.values())


def _prevalidate_changes(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Run the order-independent checks, and return the changes and every row's stored values."""
    stored = materialize(
        union_all(
            data[entity].selectExpr(
                f"'{entity}' AS entity",
                f"{get_key_columns(entity)[0]} AS row_key",
                f"{_string_map_expr(UPDATABLE_FIELDS[entity])} AS stored",
            )
            for entity in _ENTITIES
        )
    )
    changes = reject_malformed(data.changes("NOT entity <=> 'lots'"), _ENTITIES)
    changes = reject_where(
        skew_safe_join(changes, hint_shuffle_join(stored), _ROW_KEY),
        NOT_FOUND="stored IS NULL",
    )
    for parent in ("offices", "vehicles"):
        (key,) = get_key_columns(parent)
        changes = flag_matches(
            define(changes, **{key: assigned_value_expr(key)}),
            data[parent],
            [key],
            "is_known",
        )
        changes = reject_where(
            changes, ORPHAN=f"{key} IS NOT NULL AND NOT is_known"
        ).drop(key, "is_known")
    return materialize(changes), stored


def _string_map_expr(fields: Iterable[Field], prefix: str = "") -> str:
    """Return SQL for a map of field names to their values, cast losslessly to strings."""
    entries = (f"'{field.name}', string({prefix}{field.name})" for field in fields)
    return f"map({', '.join(entries)})"


def _explode_assignments(changes: DataFrame) -> DataFrame:
    """Return one row per assigned column, with its ``name``, new ``value`` and ``stored`` value."""
    exploded = changes.selectExpr("*", "explode(array_distinct(set_columns)) AS name")
    value_expr = (
        f"{_string_map_expr(TABLES['new_values'].fields, 'new_values.')}[name] AS value"
    )
    return exploded.selectExpr(
        "seq", *_ROW_KEY, "name", value_expr, "stored[name] AS stored"
    )


def _select_unique_column_values(values: DataFrame, *extra_columns: str) -> DataFrame:
    """Select non-null values of unique columns. No two entities share a unique column name."""
    return values.filter(f"{_IS_UNIQUE_COLUMN} AND value IS NOT NULL").selectExpr(
        *extra_columns,
        "name || ' of ' || row_key AS slot",
        "name || ' = ' || value AS value",
    )


def _count_changed_columns(applied: DataFrame) -> DataFrame:
    column_groups = ordered_groups(
        _explode_assignments(applied), [*_ROW_KEY, "name"], ["seq"]
    )
    with_previous = column_groups.running(
        previous=earlier("max", "struct(seq, value)")
    ).rows
    is_changed = "NOT value <=> coalesce(previous.value, stored)"
    return summarize(with_previous, ["seq"], n_changed=f"count_if({is_changed})")
