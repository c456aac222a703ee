"""Transformations on the ``status`` column, which is null while a record is pending.

A record keeps its first rejection status. Existing table rows have the status ``STORED``: they take
precedence over all new records in uniqueness and capacity checks, and cannot be rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadledger.functions.text import all_not_null, first_matching_label, quote
from roadledger.operators.groups import OrderedGroups, earlier, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize

IS_PENDING = "(status IS NULL)"
IS_STORED = "(status <=> 'STORED')"
IS_PENDING_OR_STORED = f"({IS_PENDING} OR {IS_STORED})"
# True for validated records that are written to their table.
IS_ACCEPTED_OR_WARNED = "(status IN ('ACCEPTED', 'WARNED'))"

MIN_SEQ = -(2**63)
PROCESSING_ORDER = f"IF({IS_STORED}, {MIN_SEQ}L, seq)"

# SQL expressions that form a unique key. Keys containing a null never conflict.
Key = Sequence[str]


def reject_where(df: DataFrame, **conditions: str) -> DataFrame:
    """Set each pending row's status to the name of the first of ``conditions`` that it matches."""
    label = first_matching_label(**conditions)
    return define(
        df, status=f"coalesce(status, {label})" if "status" in df.columns else label
    )


def accept_pending(df: DataFrame, status: str = "ACCEPTED") -> DataFrame:
    """Assign ``status`` to the rows that are still pending."""
    return define(df, status=f"coalesce(status, {quote(status)})")


def reject_duplicates(df: DataFrame, status: str, *keys: Key) -> DataFrame:
    """Reject rows that share any of ``keys`` with an earlier pending or stored row."""
    flagged = flag_key_conflicts(df, [(key, IS_PENDING_OR_STORED) for key in keys])
    return reject_where(flagged, **{status: "array_contains(_taken, true)"}).drop(
        "_taken"
    )


def flag_key_conflicts(
    df: DataFrame,
    constraints: Sequence[tuple[Key, str]],
    conflict_col: str | None = None,
) -> DataFrame:
    """Set the ``_taken`` array: per constraint, whether an earlier eligible row has the same key.

    Each constraint pairs a key with a SQL predicate for the rows eligible to own it. The first such
    row is found by aggregation and only conflicting keys are joined back, so no task processes all
    rows of a key. If given, ``conflict_col`` flags pending or stored rows with a conflicting key.
    """
    flagged = df
    conflict_exprs = []
    first_seq_cols = []
    for i, (key, is_eligible) in enumerate(constraints):
        key_exprs = {f"_key_{i}_{j}": sql for j, sql in enumerate(key)}
        first_seq_col = f"_first_{i}"
        candidates = define(df, **key_exprs).filter(
            f"{IS_PENDING_OR_STORED} AND {all_not_null(key_exprs)}"
        )
        aggs = {
            first_seq_col: f"min(IF({is_eligible}, {PROCESSING_ORDER}, NULL))",
            "_last": f"max({PROCESSING_ORDER})",
        }
        conflicts = summarize(candidates, list(key_exprs), **aggs).filter(
            f"{first_seq_col} < _last"
        )
        flagged = skew_safe_join(
            define(flagged, **key_exprs), conflicts.drop("_last"), list(key_exprs)
        )
        conflict_exprs.append(f"({IS_PENDING} AND seq > {first_seq_col}) IS TRUE")
        first_seq_cols.append(first_seq_col)
    flags = [f"array({', '.join(conflict_exprs)}) AS _taken"]
    if conflict_col:
        flags.append(
            f"{IS_PENDING_OR_STORED} AND coalesce({', '.join(first_seq_cols)}) IS NOT NULL AS {conflict_col}"
        )
    return flagged.selectExpr(*df.drop("_taken").columns, *flags)


def consumes_capacity(df: DataFrame) -> str:
    """Return a SQL predicate for whether a row that fits within a limit counts towards it.

    A row flagged with a key conflict is still checked, but leaves the capacity for later rows.
    """
    return "(NOT array_contains(_taken, true))" if "_taken" in df.columns else "true"


def group_in_arrival_order(
    df: DataFrame, keys: Sequence[str], where: str = "true"
) -> OrderedGroups:
    """Group rows by ``keys``, with stored rows first and then pending rows in arrival order."""
    return ordered_groups(
        df, keys, [IS_PENDING, "seq"], where=f"{IS_PENDING_OR_STORED} AND ({where})"
    )


def with_position(df: DataFrame, keys: Sequence[str], col_name: str) -> DataFrame:
    """Add ``col_name``: the row's 1-based position in its group, null unless pending or stored."""
    prior_count = earlier("count", f"IF({consumes_capacity(df)}, 1, NULL)")
    return define(
        group_in_arrival_order(df, keys).running(**{col_name: prior_count}).rows,
        **{col_name: f"{col_name} + 1"},
    )
