"""Pushdown predicates for key lookups, bounded in size regardless of the number of keys.

Small key sets use an IN list, so Bloom filters and dictionaries can skip row groups. Large key sets
use range predicates, which skip row groups and pages whose min/max bounds fall between the ranges.
This works well when identifiers are issued in series, as a batch then references a few recent ones.
"""

from pyspark.sql import DataFrame, Row

from roadledger.operators.keys import summarize

# Maximum number of values or ranges collected to the driver per column.
MAX_VALUES = 2000
MAX_RANGES = 64

# Long enough for any valid identifier, and for a timestamp with second precision.
_MAX_PREFIX_LENGTH = 19


def build_pushdown_filter(keys_df: DataFrame, key: str, column: str) -> str:
    """Build a SQL predicate on ``column`` matching a superset of the non-null ``key`` values."""
    sql_type = dict(keys_df.dtypes)[key]
    values_df = keys_df.selectExpr(f"{key} AS value").dropna()

    def to_literal(hex_value: str) -> str:
        return f"CAST(string(X'{hex_value}') AS {sql_type})"

    distinct_rows = (
        values_df.selectExpr(_to_sql_literal("value")).distinct().take(MAX_VALUES + 1)
    )
    if len(distinct_rows) <= MAX_VALUES:
        return f"{column} IN ({', '.join(to_literal(hex_value) for (hex_value,) in distinct_rows) or 'NULL'})"
    predicates = (
        f"{column} >= {to_literal(low)} AND {column} <= {to_literal(high)}"
        for low, high in _compute_prefix_ranges(values_df)
    )
    return f"({' OR '.join(predicates)})"


def _compute_prefix_ranges(values_df: DataFrame) -> list[Row]:
    """Return min/max values per prefix, using the longest prefix with at most MAX_RANGES groups.

    Unlike quantiles, prefixes give an outlier its own range and exclude the gap next to it. One
    pass of approximate distinct counts selects candidate lengths. The empty prefix always qualifies.
    """
    prefixes = [
        f"left(string(value), {length})" for length in range(_MAX_PREFIX_LENGTH, -1, -1)
    ]
    estimates = values_df.selectExpr(
        *(f"approx_count_distinct({prefix})" for prefix in prefixes)
    ).first()
    bounds = {
        "low": _to_sql_literal("min(value)"),
        "high": _to_sql_literal("max(value)"),
    }
    candidates = (
        summarize(values_df, [prefix], **bounds).select(*bounds).take(MAX_RANGES + 1)
        for prefix, estimate in zip(prefixes, estimates)
        if estimate <= MAX_RANGES
    )
    return next(ranges for ranges in candidates if len(ranges) <= MAX_RANGES)


def _to_sql_literal(value_expr: str) -> str:
    """Return SQL that hex-encodes a value so it can be embedded in a literal without escaping."""
    return f"hex(string({value_expr}))"
