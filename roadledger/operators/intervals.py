"""Operations on inclusive date ranges. A reversed range, or one with a null bound, is empty.

Windows and arrays are built after aggregating to one row per key and day, so their size is bounded
by the number of distinct dates, however many rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadledger.functions.text import all_not_null
from roadledger.operators.keys import define, summarize

IS_NON_EMPTY_RANGE = "start_date <= end_date"

# Base-2 exponents of the cell sizes. Cells are time buckets of 1, 32 or 1024 days.
_CELL_BITS = (0, 5, 10)


def split_active_periods(ranges_df: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline wherever the number of active ranges may change.

    Returns ``key``, ``first_day``, ``n_days`` and ``n_open`` for the periods with an active range.
    """
    boundaries_df = ranges_df.filter(
        f"{IS_NON_EMPTY_RANGE} AND {key} IS NOT NULL"
    ).selectExpr(
        key, "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (first_day, change)"
    )
    daily_df = summarize(boundaries_df, [key, "first_day"], change="sum(change)")
    window = f"OVER (PARTITION BY {key} ORDER BY first_day)"
    return daily_df.selectExpr(
        key,
        "first_day",
        f"datediff(lead(first_day) {window}, first_day) AS n_days",
        f"sum(change) {window} AS n_open",
    ).filter("n_open > 0")


def build_calendars(ranges_df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return one row per key, with an array ``output_col`` of daily range start and end counts."""
    boundaries_df = ranges_df.filter(
        f"{IS_NON_EMPTY_RANGE} AND {key} IS NOT NULL"
    ).selectExpr(
        key, "stack(2, start_date, 1, 0, end_date, 0, 1) AS (day, starts, ends)"
    )
    daily_df = summarize(
        boundaries_df, [key, "day"], starts="sum(starts)", ends="sum(ends)"
    )
    return summarize(
        daily_df, [key], **{output_col: "collect_list(struct(day, starts, ends))"}
    )


def count_overlapping(calendar: str, first_day: str, last_day: str) -> str:
    """Return SQL that counts the ranges in ``calendar`` overlapping a non-empty date range.

    This is the number that start on or before ``last_day``, minus those ending before ``first_day``.
    """
    started = f"IF(edge.day <= {last_day}, edge.starts, 0)"
    ended = f"IF(edge.day < {first_day}, edge.ends, 0)"
    return f"coalesce(aggregate({calendar}, 0L, (total, edge) -> total + {started} - {ended}), 0L)"


def with_max_prior_end(
    ranges_df: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add ``reach``: the latest ``end`` among the key's ranges that start earlier.

    A key may have at most one range per ``start``.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"PARTITION BY {', '.join(key)} ORDER BY {start} {frame}"
    return define(
        ranges_df.filter(all_not_null(key)), reach=f"max({end}) OVER ({window})"
    )


def cells_containing(day: str) -> str:
    """Return SQL for the array of cells, one of each size, that contain a day number."""
    cells = (_encode_cell_id(f"shiftright({day}, {bits})", bits) for bits in _CELL_BITS)
    return f"array({', '.join(cells)})"


def cells_covering(first_day: str, last_day: str) -> str:
    """Return SQL for a short array of disjoint cells exactly covering a non-null day number range.

    A day is in the range if and only if exactly one of ``cells_containing(day)`` is in this array.
    This turns a range join into an equi-join without exploding long ranges to one row per day.
    """

    def get_cell_bounds(bits: int) -> tuple[str, str]:
        """Return the half-open index range of the cells of this size fully inside the day range."""
        first_cell = f"shiftright({first_day} + {(1 << bits) - 1}, {bits})"
        return first_cell, f"shiftright({last_day} + 1, {bits})"

    def build_sequence(start: str, stop: str, bits: int) -> str:
        cells = f"sequence({_encode_cell_id(start, bits)}, {_encode_cell_id(f'{stop} - 1', bits)}, 16L)"
        return f"IF({start} < {stop}, {cells}, array())"

    sequences = [build_sequence(*get_cell_bounds(_CELL_BITS[-1]), _CELL_BITS[-1])]
    for bits, coarser_bits in zip(_CELL_BITS, _CELL_BITS[1:]):
        start, stop = get_cell_bounds(bits)
        gap_start, gap_stop = (
            f"shiftleft({bound}, {coarser_bits - bits})"
            for bound in get_cell_bounds(coarser_bits)
        )
        sequences.append(build_sequence(start, f"least({stop}, {gap_start})", bits))
        sequences.append(
            build_sequence(f"greatest({gap_start}, {gap_stop})", stop, bits)
        )
    return f"concat({', '.join(sequences)})"


def _encode_cell_id(index: str, bits: int) -> str:
    """Return SQL for a cell ID: the index in the high bits and the size exponent in the low four."""
    return f"(({index}) * 16L + {bits})"
