"""DataFrame helpers for key-based deduplication and skew-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.text import all_not_null


def define(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace ``columns``, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def summarize(rows: DataFrame, group_by: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by the ``group_by`` expressions and compute ``aggregates``, each given as SQL."""
    agg_cols = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*map(F.expr, group_by)).agg(*agg_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``seq`` for each key, skipping keys that contain a null.

    Partial aggregation removes duplicates before the shuffle. Rows with equal ``seq`` are identical,
    so each column can be aggregated independently and pruned from the scan when unused.
    """
    agg_exprs = {
        name: f"min_by({name}, seq)" for name in rows.columns if name not in key
    }
    return summarize(rows.filter(all_not_null(key)), key, **agg_exprs).selectExpr(
        *rows.columns
    )


def find_duplicate_records(
    rows: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return rows whose key also has a lower ``seq``, with ``first_seq`` and per-key ``aggregates``.

    Only duplicate keys are joined back.
    """
    keyed_df = rows.filter(all_not_null(key))
    key_stats_df = summarize(
        keyed_df, key, first_seq="min(seq)", last_seq="max(seq)", **aggregates
    )
    duplicate_keys_df = key_stats_df.filter("first_seq < last_seq").drop("last_seq")
    return skew_safe_join(keyed_df, duplicate_keys_df, key, "inner").filter(
        "seq > first_seq"
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, which is not the case for a table just aggregated on the join key. Also joining on a
    hash of the key forces a new shuffle on both sides. ``lookup_df`` is broadcast only if Spark
    finds it to be under the session's broadcast threshold.
    """
    join_keys = [F.col(name) for name in on]
    if any(
        rows.schema[name].dataType != lookup_df.schema[name].dataType for name in on
    ):
        # Cast to a common type, as equal values of different types can hash differently.
        widened_schema = (
            rows.select(join_keys).union(lookup_df.select(join_keys)).schema
        )
        join_keys = [F.col(field.name).cast(field.dataType) for field in widened_schema]
    key_hash = F.hash(*join_keys)
    left_df = rows.withColumn("_digest", key_hash)
    right_df = lookup_df.withColumn("_digest", key_hash)
    return left_df.join(right_df, ["_digest", *on], how).drop("_digest")


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither side is broadcast through the driver.

    Spark estimates table size from compressed files and ignores exploded rows. It can therefore
    underestimate a table that grows with the input, then collect and broadcast it.
    """
    return rows.hint("merge")


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking matches in ``lookup_df``, which must be unique by ``on``."""
    joined_df = skew_safe_join(
        rows, lookup_df.selectExpr(*on, f"true AS {flag_col}"), on
    )
    return define(joined_df, **{flag_col: f"{flag_col} IS NOT NULL"})


def overwrite_values(
    rows: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update ``rows`` with the non-null values of ``updates_df``, which must be unique by ``key``."""
    update_cols = [name for name in updates_df.columns if name not in key]
    new_values_df = updates_df.selectExpr(
        *key, *(f"{name} AS _new_{name}" for name in update_cols)
    )
    merge_exprs = {name: f"coalesce(_new_{name}, {name})" for name in update_cols}
    return define(
        rows.join(new_values_df, list(key), "left"), **merge_exprs
    ).selectExpr(*rows.columns)
