"""Helpers for injecting job failures and tracking the files and rows a job processes."""

import pkgutil
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from unittest.mock import patch

from roadledger.sources.files import Location


class Stopped(Exception):
    """A simulated crash."""


@contextmanager
def stop_at_commit(out_dir: str, number: int, after: bool = False):
    """Crash just before or just ``after`` the given commit, when its data is already written."""
    create_text = Location.create_text

    def create_or_crash(location: Location, text: str) -> None:
        should_crash = location.uri.endswith(f"{out_dir}/_commits/{number:08d}.json")
        if after or not should_crash:
            create_text(location, text)
        if should_crash:
            raise Stopped

    with patch.object(Location, "create_text", create_or_crash):
        yield


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@contextmanager
def own_calls(target: str, note=lambda result, *args: result):
    """Record ``note(result, *args)`` for each call to ``target`` triggered by the block.

    Calls from the shared runs' concurrent jobs, which use the same function, are ignored.
    """
    calls = []
    original_fn = pkgutil.resolve_name(target)
    is_tracking = ContextVar("is_own", default=False)

    def record_call(*args, **kwargs):
        result = original_fn(*args, **kwargs)
        if is_tracking.get():
            calls.append(note(result, *args))
        return result

    is_tracking.set(True)
    with patch(target, record_call):
        yield calls


def track_fold_input_rows():
    """Record the rows sent to Python by each pass of any fold."""
    return own_calls(
        "roadledger.operators.fold._run_slices", lambda result, groups, rows, *_: rows
    )


def count_scanned_rows(df) -> int:
    """Execute ``df`` and count the rows output by its file scans, before any filter."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_exchanged_rows(df, column: str, exchange_type: str = "Exchange") -> int:
    """Execute ``df`` and count rows passing through ``exchange_type`` nodes with ``column``."""
    df.collect()
    metric = "shuffleRecordsWritten" if exchange_type == "Exchange" else "numOutputRows"
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += (children.apply(i) for i in range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == exchange_type and column in list(node.schema().fieldNames()):
            total += node.metrics().apply(metric).value()
    return total


def track_exchanged_rows(column: str, exchange_type: str = "Exchange"):
    """Record `count_exchanged_rows` for each table written in the block."""
    return own_calls(
        "pyspark.sql.readwriter.DataFrameWriter.parquet",
        lambda result, writer, *_: count_exchanged_rows(
            writer._df, column, exchange_type
        ),
    )


def track_written_rows(column: str):
    """Record the row count of each table written in the block, or 0 if it lacks ``column``."""
    return own_calls(
        "pyspark.sql.readwriter.DataFrameWriter.parquet",
        lambda result, writer, *_: (
            writer._df.count() if column in writer._df.columns else 0
        ),
    )
