"""Shared helpers for jobs that apply the ``changes`` table.

A change identifies a row by ``entity`` and ``row_key``, and atomically sets its ``set_columns`` to
the matching fields of ``new_values``. Changes apply in ``seq`` order, each seeing earlier updates.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.text import any_of, first_matching_label, is_in
from roadledger.operators.keys import define, hint_shuffle_join, summarize
from roadledger.quality.constraints import violates_field
from roadledger.rules.verdicts import reject_where
from roadledger.session import materialize
from roadledger.sources.dataset import CHANGE_OUTCOMES, Dataset
from roadledger.sources.deliveries import compute_seq_ranges
from roadledger.sources.output import Changes
from roadledger.sources.schema import (
    EMPLOYEE_SUBTYPES,
    UPDATABLE_FIELDS,
    SITE_KINDS,
    TABLES,
    get_storage_table,
    get_key_columns,
)

IS_APPLIED = "status = 'UPDATED'"


def apply_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    plan: Callable[..., Changes],
    *plan_args: object,
    changes: str | None,
    n_commits: int,
) -> DataFrame:
    """Split the log into ``n_commits`` batches and commit ``plan(data, *plan_args)`` for each.

    Each batch reads the tables committed by the previous one, and an interrupted run resumes after
    its last commit. Returns the outcomes of all batches.
    """
    data = Dataset(spark, data_dir, changes=changes)
    output = data.open_output(out_dir)
    base_files = data.files
    run_key = data.run_key(plan.__qualname__, n_commits, *plan_args)
    for batch_id, (_, last_seq) in enumerate(
        compute_seq_ranges(data.changes(), n_commits)
    ):
        output.commit_once(
            partial(plan, data.until(last_seq), *plan_args),
            run_key,
            batch_id,
            base_files,
        )
        data = Dataset(spark, output.folder.uri)
        base_files = None
    return output.read(CHANGE_OUTCOMES)


def assigned_value_expr(column: str) -> str:
    """Return SQL for the value a change assigns to ``column``; null if it does not set it."""
    return f"IF({_sets_column(column)}, new_values.{column}, NULL)"


def reject_malformed(changes: DataFrame, entities: Iterable[str]) -> DataFrame:
    """Mark malformed changes as INVALID, and add the ``kind`` of site that each change targets.

    A valid change targets one of ``entities``, sets at least one column, and assigns only valid
    values to updatable columns.
    """

    def is_valid_expr(entity: str) -> str:
        fields = UPDATABLE_FIELDS[entity]
        is_updatable = is_in("name", [field.name for field in fields])
        has_violation = any_of(
            f"{_sets_column(field.name)} AND {violates_field(field, f'new_values.{field.name}')}"
            for field in fields
        )
        has_valid_columns = (
            f"size(set_columns) > 0 AND forall(set_columns, name -> {is_updatable})"
        )
        return f"entity = '{entity}' AND {has_valid_columns} AND NOT {has_violation}"

    kind_conditions = {
        site.kind: f"entity = '{entity}'" for entity, site in SITE_KINDS.items()
    }
    changes = define(changes, kind=first_matching_label(**kind_conditions))
    return reject_where(
        changes, INVALID=f"{any_of(map(is_valid_expr, entities))} IS NOT TRUE"
    )


def merge_changes(data: Dataset, table: str, validated: DataFrame) -> Changes:
    """Merge accepted changes into ``table``, keeping the latest value per column, even if null."""
    entities = [name for name in UPDATABLE_FIELDS if get_storage_table(name) == table]
    key_columns = get_key_columns(table)
    parent_structs = {
        field.name: EMPLOYEE_SUBTYPES.get(name)
        for name in entities
        for field in UPDATABLE_FIELDS[name]
    }
    latest_exprs = {
        f"_last_{name}": f"max(IF({_sets_column(name)}, struct(seq, new_values.{name} AS value), NULL))"
        for name in parent_structs
    }
    applied = validated.filter(f"{IS_APPLIED} AND {is_in('entity', entities)}")
    latest = materialize(
        summarize(
            define(applied, **{key_columns[-1]: "row_key"}), key_columns, **latest_exprs
        )
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        columns = {name: F.col(name) for name in df.columns}
        for (name, struct), update in zip(
            parent_structs.items(), map(F.col, latest_exprs)
        ):
            old_value = F.col(f"{struct}.{name}" if struct else name)
            value = F.when(update.isNull(), old_value).otherwise(update["value"])
            columns[struct or name] = (
                columns[struct].withField(name, value) if struct else value
            )
        return (
            df.join(hint_shuffle_join(latest), key_columns, "left")
            .withColumns(columns)
            .select(df.columns)
        )

    return data.revise(table, apply_updates, latest)


def build_change_audit(validated: DataFrame, outcome_exprs: Sequence[str]) -> Changes:
    """Build an outcome row for every change, and a ``quarantine`` row for each rejected one."""
    rejected = validated.filter(f"NOT {IS_APPLIED}").select(
        *TABLES["changes"].columns, "status"
    )
    return Changes(
        append={
            CHANGE_OUTCOMES: validated.selectExpr(*outcome_exprs),
            "quarantine": rejected,
        }
    )


def _sets_column(column: str) -> str:
    return f"array_contains(set_columns, '{column}')"
