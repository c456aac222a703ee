"""Proving that large groups of copies have no link between them, in built-in functions only.

Two variants of a page that fall just short of the threshold share many buckets, and comparing
their copies would cost the product of the groups' sizes. But a set cannot share more with a member
of the other group than with the union of all its members, and that *reach* takes linear time.
Groups that it shows to be apart form a *camp*, whose members need no comparing with each other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.frames import broadcast_if_small
from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.session import materialize

# Which groups of a bucket are worth a proof. The others are compared member by member.
_MIN_MEMBERS = 16
_GROUPS_PER_BUCKET = 16


def merge_dissimilar_roots(
    members: DataFrame,
    roots: DataFrame,
    elements_of: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """``roots`` (``node``, ``root``), but with one root for all the groups of a camp.

    Two nodes with the same new root are either linked already or under the Jaccard ``threshold``.
    ``members`` says which ``node`` is in which ``bucket``. ``elements_of`` spells out the sets of
    some rows of ``roots``: a row per ``element``, with the set's ``version`` and ``size`` added.
    """
    rivals = materialize(_rivals(members, roots))
    if rivals.isEmpty():
        return roots
    involved = broadcast_if_small(rivals.select("root").distinct())
    elements = materialize(elements_of(roots.join(involved, "root", "left_semi")))
    might_link = _filter_candidate_pairs(
        _compute_overlap_bounds(elements, rivals), threshold
    )
    apart = rivals.filter("root > rival").join(
        might_link, ["root", "rival"], "left_anti"
    )
    camps = broadcast_if_small(materialize(_assign_supergroups(materialize(apart))))
    return roots.join(camps, "root", "left").selectExpr(
        "node", "coalesce(camp, root) AS root"
    )


def _rivals(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The large groups that meet in a bucket, as ``root`` and ``rival``, both ways round."""
    large = summarize(roots, ["root"], n="count(*)").filter(f"n >= {_MIN_MEMBERS}")
    nodes = broadcast_if_small(materialize(roots.join(large, "root", "left_semi")))
    parts = summarize(members.join(nodes, "node"), ["bucket", "root"], n="count(*)")
    place = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("n"), "root")
    )
    ranked = parts.filter(f"n >= {_MIN_MEMBERS}").withColumn("place", place)
    largest = ranked.filter(f"place <= {_GROUPS_PER_BUCKET}")
    met = summarize(largest, ["bucket"], roots="collect_list(root)")
    pairs = met.withColumn("root", F.explode("roots")).withColumn(
        "rival", F.explode("roots")
    )
    return pairs.filter("root != rival").select("root", "rival").distinct()


def _compute_overlap_bounds(elements: DataFrame, rivals: DataFrame) -> DataFrame:
    """Per set and ``rival`` of its group, how many of its elements any of the rival's sets has."""
    unions = materialize(elements.select("root", "element").distinct())
    offered = skew_safe_join(unions, rivals, ["root"], "inner")
    shared = offered.join(
        unions.toDF("rival", "element"), ["rival", "element"], "left_semi"
    )
    found = elements.join(broadcast_if_small(materialize(shared)), ["root", "element"])
    return summarize(
        found, ["root", "rival", "node", "version", "size"], reach="count(*)"
    )


def _filter_candidate_pairs(reaches: DataFrame, threshold: float) -> DataFrame:
    """The rivals for which the reach of either side, and the mean of both, could suffice."""
    # Alike sets have this share of their summed sizes in common; the allowance absorbs rounding.
    share = f"double({threshold / (1 + threshold) - 1e-9})"
    sides = summarize(
        reaches,
        ["root", "rival"],
        surplus=f"max(reach - size * {share})",
        half_surplus=f"max(reach / 2 - size * {share})",
        least_need=f"min(size) * {share}",
    )
    opposite = sides.selectExpr("rival AS root", "root AS rival", "struct(*) AS theirs")
    return skew_safe_join(sides, opposite, ["root", "rival"], "inner").filter(
        "surplus >= theirs.least_need AND theirs.surplus >= least_need"
        " AND half_surplus + theirs.half_surplus >= 0"
    )


def _assign_supergroups(apart: DataFrame) -> DataFrame:
    """The ``camp`` that a group joins: the lowest group that it is apart from.

    It stays out unless it is also apart from every lower group that asks to join there.
    """
    asking = summarize(apart, ["root"], camp="min(rival)")
    fellows = skew_safe_join(apart, asking, ["root"], "inner").join(
        asking.toDF("rival", "camp"), ["rival", "camp"], "left_semi"
    )
    n_lower = F.row_number().over(Window.partitionBy("camp").orderBy("root")) - 1
    cleared = summarize(fellows, ["root"], n_cleared="count(*)")
    judged = skew_safe_join(asking.withColumn("n_lower", n_lower), cleared, ["root"])
    return judged.filter("coalesce(n_cleared, 0) = n_lower").select("root", "camp")
