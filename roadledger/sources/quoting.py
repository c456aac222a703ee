"""Parallel splitting of CSV files into records, with support for multiline quoted fields.

Spark's multiline reader assigns each file to one task, and an unmatched quote can corrupt the valid
records after it. This module reads a file as lines across any number of input splits. Most lines
can be identified as complete records on their own. For the rest, a prefix scan over the quote state
determines whether they begin inside a quoted field.

A quote that is never properly closed marks only its own line as malformed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.groups import earlier, aggregate_following, ordered_groups
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.session import materialize

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_SPLIT_KEY = ["file", "first_byte"]


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV records as ``file``, ``text`` and ``is_whole``, skipping headers and blank lines.

    ``is_whole`` is true if the record's quoting is valid. Only lines that may belong to a multiline
    record are shuffled, so no lines are shuffled from a file without open quotes.
    """
    lines_df = materialize(_read_lines(spark, path))
    splits_df = materialize(_compute_line_offsets(lines_df))
    lines_df = define(
        skew_safe_join(lines_df, splits_df, _SPLIT_KEY, "inner"), line="place + shift"
    )
    lines_df = define(lines_df, is_header="line = header_line")
    is_ambiguous = "has_open_quote AND (opens OR closes OR continues)"
    records_df = lines_df.filter(f"NOT ({is_ambiguous})").select(
        "file", "text", "is_whole", "is_header"
    )
    if not splits_df.filter("has_open_quote").isEmpty():
        records_df = records_df.unionByName(
            materialize(_merge_multiline_records(lines_df.filter(is_ambiguous)))
        )
    records_df = define(
        records_df, text=r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records_df.filter("text != '' AND NOT is_header").drop("is_header")


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines and flag how each parses at the start of a record and inside a quoted field.

    At the start of a record, a line either ``is_whole`` or ``opens`` a multiline field. Inside a
    quoted field, it ``closes`` or ``continues`` the record. It may be malformed in either state.
    """

    def is_record_expr(prefix: str = "", suffix: str = "") -> str:
        return f"(concat('{prefix}', text, '{suffix}') RLIKE r'{_RECORD_PATTERN}')"

    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS place",
    )
    return define(
        define(lines_df, is_whole=is_record_expr(), closes=is_record_expr(prefix='"')),
        opens="NOT is_whole AND " + is_record_expr(suffix='"'),
        continues="NOT closes AND " + is_record_expr('"', '"'),
    )


def _compute_line_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from ``place`` to line number, plus file metadata."""
    splits_df = summarize(
        lines_df,
        _SPLIT_KEY,
        n_lines="count(*)",
        first_place="min(place)",
        first_filled="min(IF(text = '', NULL, place))",
        has_open_quote="max(opens)",
    )
    n_preceding_lines = (
        "sum(n_lines) OVER (PARTITION BY file ORDER BY first_byte) - n_lines"
    )
    return define(splits_df, shift=f"{n_preceding_lines} - first_place").selectExpr(
        *_SPLIT_KEY,
        "shift",
        "min(first_filled + shift) OVER (PARTITION BY file) AS header_line",
        "max(has_open_quote) OVER (PARTITION BY file) AS has_open_quote",
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge ambiguous lines into records. A record never spans a gap in line numbers.

    A line ``starts`` a record if it opens one that subsequent lines complete. A line that only
    starts or only closes resets the quote state to a known value, and one that could do either
    toggles it. The parity of toggles since the last reset determines if a line is inside a record.
    """
    groups = ordered_groups(lines_df, ["file"], ["line"]).running(
        following=aggregate_following("min", "line")
    )
    has_next_line = "following <=> line + 1"
    last_line_expr = f"IF(continues AND {has_next_line}, NULL, struct(line, closes))"
    groups = groups.running(stop=aggregate_following("min", last_line_expr))
    groups = groups.transform(
        partial(define, starts=f"opens AND {has_next_line} AND stop.closes")
    )
    groups = groups.running(n_flips=earlier("count", "IF(starts AND closes, 1, NULL)"))
    reset_expr = (
        "IF(starts = closes, NULL, struct(line, int(starts) - n_flips AS parity))"
    )
    scanned_df = groups.running(fixed=earlier("max", reset_expr)).rows
    scanned_df = define(
        scanned_df, is_inside="(nvl(fixed.parity, 0) + n_flips) % 2 = 1"
    )
    return summarize(
        scanned_df,
        ["file", "IF(IF(is_inside, NOT closes, starts), stop.line, line) AS last_line"],
        text=r"array_join(sort_array(collect_list(struct(line, text))).text, '\n')",
        is_whole="min(is_inside OR starts OR is_whole)",
        is_header="max(is_header)",
    ).drop("last_line")
