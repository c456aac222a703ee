"""DataFrame helpers shared by the operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.roadledger.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_ORIGINAL_ROW_COLUMN = "whole_row"


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "work".ljust(max(map(len, df.columns)) + 1, "_")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer would otherwise inline it into array lambdas, which run once per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small enough. Assumes fixed-width rows.

    Above ``spark.roadledger.broadcastRows`` rows, a join shuffles both sides instead.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if df.count() <= max_rows else df


def text_version() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return F.hash("text")


def apply_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and set the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null if there is none.
    ``results`` must have at most one row per ``doc_id`` and ``version`` (see `text_version`).
    """
    temp_name = make_temp_column_name(docs)
    result_col = F.col(temp_name)
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        text_version() == result_col["version"]
    )
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(build_columns(result_col)).drop(temp_name)


def stash_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``text`` and ``extra_cols``, saving the full row in a struct to avoid name collisions."""
    return docs.select(F.struct("*").alias(_ORIGINAL_ROW_COLUMN), "text", *extra_cols)


def original_text() -> Column:
    """Return the original ``text`` saved by `stash_columns`."""
    return F.col(_ORIGINAL_ROW_COLUMN)["text"]


def restore_columns(df: DataFrame) -> DataFrame:
    """Restore the columns saved by `stash_columns`, keeping the current ``text``."""
    updated_row = F.col(_ORIGINAL_ROW_COLUMN).withField("text", F.col("text"))
    return df.select(updated_row.alias(_ORIGINAL_ROW_COLUMN)).select(
        f"{_ORIGINAL_ROW_COLUMN}.*"
    )
