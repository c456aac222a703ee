"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. To handle skew, oversized groups are detected by
sampling and range-partitioned into consecutive slices. Each slice gets its own window, and a small
table of per-slice totals carries the aggregates across slice boundaries.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.keys import define, summarize
from roadledger.session import PARTITIONS_SETTING, materialize

GROUP_ROWS_SETTING = "spark.roadledger.groupRows"
_DEFAULT_GROUP_ROWS = 100_000
_SAMPLE_SIZE_AT_LIMIT = 200

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "count": "coalesce({0} + {1}, {0})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowAggregate:
    """A ``sum``, ``count``, ``min`` or ``max`` of ``value`` over preceding or following rows."""

    function: str
    value: str
    direction: str


def earlier(function: str, value: str = "1") -> WindowAggregate:
    """Define an aggregate over the preceding rows of the group, excluding the current row."""
    return WindowAggregate(function, value, "ASC")


def aggregate_following(function: str, value: str = "1") -> WindowAggregate:
    """Define an aggregate over the following rows of the group, excluding the current row."""
    return WindowAggregate(function, value, "DESC")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups, as returned by ``ordered_groups``.

    Attributes:
        whole: The rows of groups that fit in a single task, plus any ungrouped rows.
        sliced: The rows of the oversized groups, or None if there are none.

    Both have a ``_slice`` column that numbers the slices of a group in order. For ungrouped rows it
    holds a negative salt that spreads them across partitions.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        df = self.whole if self.sliced is None else self.whole.unionByName(self.sliced)
        return df.drop("_slice")

    @property
    def group(self) -> str:
        """SQL for a null-safe struct key that identifies a row's group."""
        return f"struct({', '.join(self.keys)})"

    @property
    def place(self) -> str:
        """SQL for a struct sort key that uniquely identifies a row."""
        return f"struct({', '.join([*self.keys, *self.order])})"

    def window(self, direction: str = "ASC") -> str:
        """Return the SQL window specification, partitioned by group and slice."""
        order_by = ", ".join(f"{column} {direction}" for column in self.order)
        return f"PARTITION BY {', '.join(self.keys)}, _slice ORDER BY {order_by}"

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply ``func`` to filter rows or set columns, preserving the slice assignments."""
        sliced_df = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced_df)

    def running(self, **aggregates: WindowAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate. Ungrouped rows get null."""
        local_exprs = {
            name: f"IF(_slice < 0, NULL, {_to_window_sql(agg, self.window(agg.direction))})"
            for name, agg in aggregates.items()
        }
        unsliced_df = define(self.whole, **local_exprs)
        if self.sliced is None:
            return replace(self, whole=unsliced_df)
        # At most one row per oversized group and per slice; the task count bounds both.
        carryover_df = F.broadcast(self._carried(aggregates))
        sliced_df = define(self.sliced, _group=self.group, **local_exprs).join(
            carryover_df, ["_group", "_slice"]
        )
        merge_exprs = {
            name: _MERGE_TEMPLATES[agg.function].format(name, f"_carried_{name}")
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            whole=unsliced_df,
            sliced=define(sliced_df, **merge_exprs).select(unsliced_df.columns),
        )

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each slice's aggregates over the preceding or following slices of its group."""
        total_exprs = {
            name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
        }
        slice_totals_df = summarize(
            self.sliced, [f"{self.group} AS _group", "_slice"], **total_exprs
        )
        carryover_exprs = []
        for name, agg in aggregates.items():
            merge_agg = replace(
                agg, value=name, function=agg.function.replace("count", "sum")
            )
            window = f"PARTITION BY _group ORDER BY _slice {agg.direction}"
            carryover_exprs.append(
                f"{_to_window_sql(merge_agg, window)} AS _carried_{name}"
            )
        return slice_totals_df.selectExpr("_group", "_slice", *carryover_exprs)


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], where: str = "true"
) -> OrderedGroups:
    """Group the rows that satisfy ``where`` by ``keys`` and sort each group by ``order_by``.

    ``order_by`` must be unique within each group. Rows that fail ``where`` pass through ungrouped.
    ``df`` is materialized here, so prune unneeded columns first.
    """
    base_df = define(
        df, _slice=f"IF({where}, 0, -1 - (hash({', '.join(order_by)}) & 2147483647))"
    )
    base_df = materialize(base_df, dense=True)
    hash_expr = f"xxhash64({', '.join(keys)})"
    group_hashes, n_slices = _find_oversized_groups(
        base_df.filter("_slice = 0"), hash_expr
    )
    if not group_hashes:
        return OrderedGroups(keys, order_by, base_df, None)

    _log.info(
        "cutting %d oversized groups by %s into %d slices",
        len(group_hashes),
        keys,
        n_slices,
    )
    is_oversized = f"_slice = 0 AND {hash_expr} IN ({', '.join(f'{value}L' for value in group_hashes)})"
    partitioned_df = base_df.filter(is_oversized).repartitionByRange(
        n_slices, *map(F.expr, [*keys, *order_by])
    )
    # Range bounds come from a sample, so materialize to keep slice numbers stable across reads.
    sliced_df = materialize(define(partitioned_df, _slice="spark_partition_id()"))
    return OrderedGroups(
        keys, order_by, base_df.filter(f"NOT ({is_oversized})"), sliced_df
    )


def bounded_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Build ordered groups without skew detection. The caller must have bounded the group sizes."""
    return OrderedGroups(keys, order_by, define(df, _slice="0"), None)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def _find_oversized_groups(df: DataFrame, hash_expr: str) -> tuple[list[int], int]:
    """Return the key hashes of the groups to slice and the total number of slices they need.

    With ``n`` shuffle partitions these are the ``n`` largest groups above the row limit. Any other
    oversized group holds at most ``1 / n`` of the rows, an average task's share. Sizes are
    estimated from a sample, which affects only the partitioning and never the result.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    n_tasks = int(df.sparkSession.conf.get(PARTITIONS_SETTING))
    fraction = min(1.0, _SAMPLE_SIZE_AT_LIMIT / max_rows)
    sizes_df = summarize(
        df.sample(fraction, seed=0),
        [f"{hash_expr} AS tag"],
        size=f"count(*) / {fraction}D",
    )
    largest_groups = (
        sizes_df.filter(f"size > {max_rows}")
        .orderBy(F.desc("size"))
        .limit(n_tasks)
        .collect()
    )
    n_slices = min(
        n_tasks, math.ceil(sum(row.size for row in largest_groups) / max_rows)
    )
    return [row.tag for row in largest_groups], n_slices


def _to_window_sql(agg: WindowAggregate, window: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{agg.function}({agg.value}) OVER ({window} {frame})"
