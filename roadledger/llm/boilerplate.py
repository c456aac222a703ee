"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

A line repeated on every page of a single site may be real content. A line that appears on many
sites is boilerplate, such as a banner, licence notice or menu.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.frames import (
    apply_document_results,
    broadcast_if_small,
    evaluate_once,
    text_version,
)
from roadledger.llm.inputs import read_table
from roadledger.operators.keys import summarize
from roadledger.session import materialize

MIN_SITES = 10
SKETCH_BITS = 12

# Two hashes form a 96-bit key, making collisions negligible even in a very large corpus.
_LINE_KEY = ["line_hash", "line_check"]
_DOCUMENT_COLUMNS = ["doc_id", "version", "site", "text_bytes"]
_WHITESPACE = " \t\r\f\v\N{NO-BREAK SPACE}"
_STANDARD_ERRORS = 6


def dedup_lines(
    spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines that occur in many distinct sources from every document."""
    stripped_df = remove_boilerplate(
        read_table(spark, data_dir, "documents"), min_sites
    )
    return stripped_df.select("doc_id", "text", "n_lines", "n_removed")


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    frame_share: float = 1.0,
) -> DataFrame:
    """Remove lines from ``text`` that occur in at least ``min_sites`` distinct ``site_col`` values.

    Adds ``n_lines`` (the count before removal) and ``n_removed``. Lines are split on line feeds and
    compared in full after trimming whitespace. Blank lines are always kept, and a text containing
    only boilerplate becomes empty.

    Every line of an article copied by many sites is a common line. Set ``frame_share`` below 1 to
    preserve such articles: a document then contributes to its lines' site counts only if common
    lines make up at most that fraction of its bytes. Boilerplate that surrounds other content is
    still removed, including from the copies.

    Null and empty texts have no lines and are unchanged. A null site is not counted, but its
    documents are still cleaned. Each row is cleaned based on its own text, even if its ID is null
    or not unique, and duplicate rows do not increase site counts. Empty input returns empty output.
    Other columns pass through unless they share a name with an added column.
    """
    if min_sites < 1 or not 0 < frame_share <= 1:
        raise ValueError("min_sites must be positive, and frame_share lie in (0, 1]")
    lines_df = materialize(_explode_and_hash_lines(docs_df, site_col))
    common_keys_df = find_common_lines(lines_df, min_sites, sketch_bits)
    if frame_share < 1:
        candidates_df = _filter_by_boilerplate_ratio(
            lines_df.join(common_keys_df, _LINE_KEY, "left_semi"), frame_share
        )
        common_keys_df = find_common_lines(
            materialize(candidates_df), min_sites, sketch_bits
        )
    boilerplate_df = lines_df.join(common_keys_df, _LINE_KEY, "left_semi")
    removals_df = summarize(
        boilerplate_df, ["doc_id", "version"], places="collect_set(place)"
    )
    return apply_document_results(docs_df, removals_df, _build_cleaned_columns)


def find_common_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``line_hash`` and ``line_check`` of lines found on at least ``min_sites`` sites.

    Each task shuffles one HyperLogLog sketch per distinct line, regardless of the line's frequency.
    The merged estimate is used unless it is within six standard errors of the threshold, in which
    case distinct ``site`` values are counted exactly.
    """
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))"
    estimates_df = summarize(lines_df, _LINE_KEY, estimate=estimate_expr)
    estimates_df = materialize(
        estimates_df.filter(F.col("estimate") >= min_sites - margin)
    )
    is_above_margin = F.col("estimate") > min_sites + margin

    borderline_df = broadcast_if_small(
        estimates_df.filter(~is_above_margin).select(*_LINE_KEY)
    )
    exact_counts_df = summarize(
        lines_df.join(borderline_df, _LINE_KEY, "left_semi"),
        _LINE_KEY,
        n="count(DISTINCT site)",
    )
    confirmed_df = exact_counts_df.filter(F.col("n") >= min_sites).select(*_LINE_KEY)
    return broadcast_if_small(
        materialize(
            confirmed_df.union(estimates_df.filter(is_above_margin).select(*_LINE_KEY))
        )
    )


def _explode_and_hash_lines(docs_df: DataFrame, site_col: str) -> DataFrame:
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed_df = docs_df.select(
        "doc_id", text_version(), site_hash, F.octet_length("text"), "text"
    )
    keyed_df = keyed_df.toDF(*_DOCUMENT_COLUMNS, "text")
    lines_df = keyed_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE))
    hash_cols = F.xxhash64(trimmed_line).alias("line_hash"), F.hash(trimmed_line).alias(
        "line_check"
    )
    line_bytes = F.octet_length(trimmed_line).alias("line_bytes")
    return lines_df.filter(trimmed_line != "").select(
        *_DOCUMENT_COLUMNS, "place", line_bytes, *hash_cols
    )


def _filter_by_boilerplate_ratio(
    common_lines_df: DataFrame, frame_share: float
) -> DataFrame:
    """Return ``site`` and line keys from documents whose common-line byte ratio is <= ``frame_share``."""
    line_struct = f"struct(place, line_bytes, {', '.join(_LINE_KEY)})"
    docs_df = summarize(
        common_lines_df, _DOCUMENT_COLUMNS, lines=f"collect_set({line_struct})"
    )
    common_bytes = F.expr(
        "aggregate(lines, 0L, (total, line) -> total + line.line_bytes)"
    )
    eligible_df = docs_df.filter(common_bytes <= F.col("text_bytes") * frame_share)
    return eligible_df.selectExpr("site", "inline(lines)").select("site", *_LINE_KEY)


def _build_cleaned_columns(finding: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), finding["places"]
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text, lines = F.col("text"), F.split("text", "\n")
    return {
        "text": F.when(finding.isNull(), text).otherwise(
            evaluate_once(lines, join_remaining_lines)
        ),
        "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
        "n_removed": F.coalesce(F.array_size(finding["places"]), F.lit(0)).cast("long"),
    }
