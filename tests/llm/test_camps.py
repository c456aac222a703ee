"""Tests for pruning comparisons between dissimilar groups."""

import random
from fractions import Fraction
from itertools import combinations

from roadledger.llm.camps import merge_dissimilar_roots
from tests.llm.support import create_df

GROUP_SIZE = 20


def compute_cluster_ids(
    spark, sets: list[set[int]], buckets: list[int]
) -> dict[int, int]:
    """Return each set's cluster ID, treating every ``GROUP_SIZE`` consecutive sets as connected."""
    rows = [
        (node, 0, len(node_set), element)
        for node, node_set in enumerate(sets)
        for element in node_set
    ]
    elements = create_df(spark, rows, "node long, version int, size int, element long")
    roots = create_df(
        spark,
        [(n, n - n % GROUP_SIZE) for n in range(len(sets))],
        "node long, root long",
    )
    members = create_df(spark, enumerate(buckets), "node long, bucket long")
    return dict(
        merge_dissimilar_roots(
            members, roots, lambda nodes: nodes.join(elements, "node"), 0.8
        ).collect()
    )


def test_group_is_not_merged_when_a_member_is_exactly_at_threshold(spark):
    sets = [
        {*range(80), *range(100 * g, 100 * g + 11)}
        for g in range(1, 5)
        for _ in range(GROUP_SIZE)
    ]
    sets[GROUP_SIZE].remove(200)
    sets[2 * GROUP_SIZE].remove(300)
    cluster_ids = compute_cluster_ids(spark, sets, [0] * len(sets))
    assert [cluster_ids[group * GROUP_SIZE] for group in range(4)] == [
        0,
        0,
        2 * GROUP_SIZE,
        0,
    ]


def test_merged_groups_have_no_similar_cross_group_pairs(spark):
    rng, sets, buckets = random.Random(1), [], []
    for group in range(60):
        base_set = set(range(60)) ^ set(rng.sample(range(120), rng.randint(4, 14)))
        sets += [
            base_set ^ set(rng.sample(range(1000), rng.randint(0, 2)))
            for _ in range(GROUP_SIZE)
        ]
        buckets += [group % 12] * GROUP_SIZE
    cluster_ids = compute_cluster_ids(spark, sets, buckets)
    assert 12 < len(set(cluster_ids.values())) < 60
    for left, right in combinations(range(len(sets)), 2):
        if (
            cluster_ids[left] == cluster_ids[right]
            and left // GROUP_SIZE != right // GROUP_SIZE
        ):
            assert len(sets[left] & sets[right]) < Fraction(4, 5) * len(
                sets[left] | sets[right]
            )
