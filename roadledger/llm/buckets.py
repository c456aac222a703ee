"""Find the candidate buckets that still contain pairs to compare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.keys import define, skew_safe_join, summarize


def with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add ``component``: the ``root`` of each ``node`` in ``roots_df``, defaulting to the node itself."""
    return define(
        skew_safe_join(df, roots_df, ["node"]), component="coalesce(root, node)"
    ).drop("root")


def find_unresolved_members(members_df: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` that contains more than one ``component``.

    Adds ``n_members``, ``n_outsiders`` and ``is_outsider``. An outsider is a member outside the
    bucket's largest component. Only a pair that includes an outsider can merge two components, so
    members of a large duplicate cluster are never compared with each other once they are connected.
    """
    unresolved_df = skew_safe_join(
        members_df,
        compute_bucket_stats(members_df).filter("n_outsiders > 0"),
        ["bucket"],
        "inner",
    )
    return define(unresolved_df, is_outsider="component != largest").drop("largest")


def compute_bucket_stats(members_df: DataFrame) -> DataFrame:
    """Compute ``n_members``, the ``largest`` component and ``n_outsiders`` for each ``bucket``."""
    component_sizes_df = summarize(members_df, ["bucket", "component"], n="count(*)")
    return summarize(
        component_sizes_df,
        ["bucket"],
        n_members="sum(n)",
        n_outsiders="sum(n) - max(n)",
        largest="max(struct(n, component)).component",
    )


def rank_by_rarity(elements_df: DataFrame, set_key: Sequence[str]) -> DataFrame:
    """Keep the (set, ``element``) rows whose element occurs in multiple sets, and rank by frequency.

    Adds ``unseen``: the number of elements remaining, including this one, when the set is scanned
    from rarest to most frequent. It is an upper bound on the overlap of two sets whose first shared
    element is this one.
    """
    shared_elements_df = summarize(elements_df, ["element"], n_sets="count(*)").filter(
        "n_sets > 1"
    )
    frequency_window = Window.partitionBy(*set_key).orderBy(F.desc("n_sets"), "element")
    matched_df = skew_safe_join(elements_df, shared_elements_df, ["element"], "inner")
    return matched_df.withColumn("unseen", F.row_number().over(frequency_window)).drop(
        "n_sets"
    )
