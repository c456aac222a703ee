"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number
of edges never grows.
"""

from pyspark.sql import DataFrame

from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``high`` > ``low``) to ``root``, its component's minimum."""
    edges = materialize(edges)
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.selectExpr("low AS node", "low AS root")
    return edges.selectExpr("high AS node", "low AS root").union(roots).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(
        edges, ["high AS node"], lowest="min(low)"
    ).withColumnRenamed("node", "low")
    return skew_safe_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = summarize(edges, ["high"], lowest="min(low)")
    joined = skew_safe_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: each non-root node has one parent and no children."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, target)")
    violates_star = (
        "min(target) < max(target) OR count(target) BETWEEN 1 AND count(*) - 1"
    )
    return (
        summarize(endpoints, ["node"], tangled=violates_star)
        .filter("tangled")
        .isEmpty()
    )
