"""Split a table into consecutive batches to replay it in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame


def compute_seq_ranges(df: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Return the inclusive ``seq`` bounds of ``num_ranges`` deterministic, equal-width ranges."""
    if num_ranges < 1:
        raise ValueError("there must be at least one range")
    min_seq, max_seq = df.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).first()
    boundaries = (
        min_seq + (max_seq - min_seq + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    )
    return [(start, stop - 1) for start, stop in pairwise(boundaries)]


def split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches in ``seq`` order."""
    return [
        df.filter(f"seq BETWEEN {low} AND {high}")
        for low, high in compute_seq_ranges(df, num_batches)
    ]
