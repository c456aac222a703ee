"""Stateful fold over ordered groups, where each row's result depends on the preceding results.

Window functions cannot express a rule under which rejected rows consume no capacity. A fold streams
the sorted rows through a small Python step function in Arrow batches, retaining only its state.

Oversized groups are processed speculatively. The first slice runs alone, then the others run in
parallel, assuming that they start from its final state. Mispredicted slices are rerun until each
entry state matches the previous slice's exit state, so the result is exact. This usually converges
in a few passes, because a vehicle reaches capacity regardless of the predicted state. If the state
always depends on the full history, speculation cannot help: it stops after a fixed budget, and the
unresolved slices are processed sequentially in a single pass.
"""

import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.operators.groups import OrderedGroups
from roadledger.operators.keys import define, summarize
from roadledger.session import PARTITIONS_SETTING, materialize

# Takes the state (None at the start of a group) and a row's inputs. Returns the next state and the
# row's outputs. If groups may be sliced, the state must be JSON-serializable, and the step must
# not fail on a speculative state.
Step = Callable[..., tuple[object, tuple]]

MAX_PASSES = 8
_RUNS_PER_SLICE = 3

_INITIAL_STATE = "'null'"
_SLICE_KEY = ["_group", "_slice"]
_PRECEDING_SLICES_WINDOW = """OVER (
    PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)"""

_log = logging.getLogger(__name__)


def register_pickle_by_value(func: Callable) -> None:
    """Pickle the module of ``func`` by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])


def fold(
    groups: OrderedGroups,
    step: Step,
    inputs: Sequence[str],
    outputs: str,
    only: str | None = None,
) -> DataFrame:
    """Set the columns ``outputs`` (DDL) by calling ``step(state, *inputs)`` on each row in order.

    ``inputs`` are SQL expressions. Ungrouped rows and rows that fail the predicate ``only`` never
    leave the JVM. They keep their existing output values, or get nulls.
    """
    # With AND, one operand would be pushed down and prevent shuffle reuse between the two branches.
    is_included = f"least(_slice >= 0, ({only or 'true'}) IS TRUE)"
    passthrough_df = groups.transform(lambda df: df.where(f"NOT ({is_included})")).rows
    output_cols = StructType.fromDDL(outputs).names
    groups = groups.transform(lambda df: df.where(is_included).drop(*output_cols))

    df = define(groups.whole, _entry="CAST(NULL AS STRING)")
    if groups.sliced is not None:
        groups = replace(groups, sliced=materialize(groups.sliced)) if only else groups
        df = df.unionByName(
            _initialize_slices(groups, _resolve_slice_states(groups, step, inputs))
        )
    folded_df = _run_slices(
        groups, df, step, inputs, groups.rows.columns, outputs
    ).drop("_exit")
    return folded_df.unionByName(passthrough_df, allowMissingColumns=True)


def _resolve_slice_states(
    groups: OrderedGroups, step: Step, inputs: Sequence[str]
) -> DataFrame:
    """Compute each slice's ``_entry`` state and first ``_place``.

    Entry states are exact up to and including the first ``_stale`` slice of each group.
    """
    df = define(groups.sliced, _group=groups.group)
    slices_df = summarize(df, _SLICE_KEY, _place=f"min({groups.place})")
    slices_df = define(
        slices_df, _entry=_INITIAL_STATE, _known_exit="CAST(NULL AS STRING)"
    )
    slices_df = materialize(
        define(slices_df, _stale=f"count(1) {_PRECEDING_SLICES_WINDOW} = 0")
    )
    n_tasks = int(df.sparkSession.conf.get(PARTITIONS_SETTING))
    # A slice that left its state unchanged would probably do so with the correct state too.
    predicted_entry = f"coalesce(last(nullif(_known_exit, _entry), true) {_PRECEDING_SLICES_WINDOW}, {_INITIAL_STATE})"
    remaining_runs = _RUNS_PER_SLICE * slices_df.count()
    for _ in range(MAX_PASSES):
        n_stale = (stale_df := slices_df.where("_stale")).count()
        if not 0 < n_stale <= remaining_runs:
            break
        remaining_runs -= n_stale
        _log.info("folding %d slices whose starting state is not confirmed", n_stale)
        # Safe to broadcast: the slice count is at most twice the number of shuffle partitions.
        rerun_df = df.join(
            F.broadcast(stale_df.select(_SLICE_KEY)), _SLICE_KEY, "left_semi"
        )
        rerun_df = _attach_entry_states(groups, rerun_df, stale_df).repartitionById(
            n_tasks, "_slice"
        )
        exit_states_df = _run_slices(groups, rerun_df, step, inputs, _SLICE_KEY).where(
            "_exit IS NOT NULL"
        )
        slices_df = slices_df.join(exit_states_df, _SLICE_KEY, "left")
        slices_df = define(
            define(slices_df, _known_exit="coalesce(_exit, _known_exit)"),
            _guess=predicted_entry,
        )
        slices_df = define(
            slices_df, _stale="_guess != _entry OR _known_exit IS NULL", _entry="_guess"
        )
        slices_df = materialize(slices_df.drop("_exit", "_guess"))
    return slices_df


def _initialize_slices(groups: OrderedGroups, slices_df: DataFrame) -> DataFrame:
    """Attach exact entry states, merging each group's first stale slice with all later slices."""
    first_stale_df = F.broadcast(
        summarize(slices_df.where("_stale"), ["_group"], _tail="min(_slice)")
    )
    resolved_df = slices_df.join(first_stale_df, "_group", "left").where(
        "_slice = least(_slice, _tail)"
    )
    df = define(groups.sliced, _group=groups.group).join(
        first_stale_df, "_group", "left"
    )
    df = define(df, _slice="least(_slice, _tail)").drop("_group", "_tail")
    return _attach_entry_states(groups, df, resolved_df)


def _attach_entry_states(
    groups: OrderedGroups, df: DataFrame, slices_df: DataFrame
) -> DataFrame:
    """Join each slice's ``_entry`` state to its first row only, as states can be large."""
    entry_states_df = slices_df.select("_place", "_entry")
    return (
        define(df, _place=groups.place)
        .join(entry_states_df, "_place", "left")
        .drop("_place")
    )


def _run_slices(
    groups: OrderedGroups,
    df: DataFrame,
    step: Step,
    inputs: Sequence[str],
    passthrough_cols: list[str],
    outputs: str | None = None,
) -> DataFrame:
    """Fold each slice from its ``_entry`` state, returning ``passthrough_cols`` and any ``outputs``.

    A slice with an entry state also emits its ``_exit`` state on its last row.
    """
    added_schema = (StructType.fromDDL(outputs) if outputs else StructType()).add(
        "_exit", "string"
    )
    n_outputs = len(added_schema) - 1
    added_fields = list(to_arrow_schema(added_schema))
    helper_exprs = {
        "_first": f"lag(false, 1, true) OVER ({groups.window()})",
        "_last": f"lead(false, 1, true) OVER ({groups.window()})",
        "_entry": "_entry",
        **{f"_input_{index}": sql for index, sql in enumerate(inputs)},
    }

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, emit_exit_state = None, False
        for batch in filter(len, batches):
            results = []
            columns = (_to_python_values(batch.column(name)) for name in helper_exprs)
            for is_first, is_last, entry_json, *values in zip(*columns):
                if is_first:
                    emit_exit_state = entry_json is not None
                    state = json.loads(entry_json) if emit_exit_state else None
                state, result = step(state, *values)
                exit_json = (
                    json.dumps(state, sort_keys=True)
                    if is_last and emit_exit_state
                    else None
                )
                results.append((*result[:n_outputs], exit_json))
            output_batch = batch.select(passthrough_cols)
            for field, values in zip(added_fields, zip(*results)):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    register_pickle_by_value(step)
    register_pickle_by_value(fold_batches)
    sort_cols = map(F.expr, [*groups.keys, "_slice", *groups.order])
    sorted_df = (
        define(df, **helper_exprs)
        .sortWithinPartitions(*sort_cols)
        .select(*passthrough_cols, *helper_exprs)
    )
    return sorted_df.mapInArrow(
        fold_batches, StructType([*df.select(passthrough_cols).schema, *added_schema])
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to a list. Using pandas is much faster, but only for flat types."""
    if pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_pandas(integer_object_nulls=True).tolist()
