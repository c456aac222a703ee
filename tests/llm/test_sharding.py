"""Tests for the Maglev consistent hashing lookup table and shard assignment."""

import hashlib
from collections import Counter

import pytest

from roadledger.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    get_executed_plan,
    get_sample_dir,
    with_conflicting_columns,
)


def reference_shard_assignment(weights: dict[int, int], size: int) -> dict[int, int]:
    """Map slots to shards by brute force, rescanning each shard's full permutation in every round."""
    permutations, shard_by_slot = {}, {}
    for shard in weights:
        digest = int.from_bytes(hashlib.sha256(b"%d" % shard).digest(), "big")
        offset, step = digest % size, digest // size % (size - 1) + 1
        permutations[shard] = [(offset + i * step) % size for i in range(size)]
        assert sorted(permutations[shard]) == list(range(size))
    while len(shard_by_slot) < size:
        for shard, weight in sorted(weights.items()):
            free_slots = [
                slot for slot in permutations[shard] if slot not in shard_by_slot
            ]
            shard_by_slot |= dict.fromkeys(free_slots[:weight], shard)
    return shard_by_slot


@pytest.mark.parametrize(
    "weights, size",
    [({0: 1}, 2), (dict.fromkeys(range(7), 1), 101), ({9: 3, 2: 1, 40: 2}, 211)],
)
def test_assignment_matches_brute_force(spark, weights, size):
    actual = assign_shards(
        spark.range(5000), weights, key="id", table_size=size
    ).collect()
    assert {(row.slot, row.shard) for row in actual} == set(
        reference_shard_assignment(weights, size).items()
    )


def test_slots_are_distributed_evenly_or_by_weight():
    slot_counts = Counter(build_lookup_table(256))
    assert (
        len(slot_counts) == 256
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert Counter(build_lookup_table({7: 1, 9: 3}, 401)) == {7: 101, 9: 300}


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(4, 100), (0, 101), (200, 101), ({1: 0}, 101), (2, 10**9 + 7)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assignment_uses_lookup_table_without_shuffle_or_python_udf(spark, tmp_path):
    sharded_df = shard_documents(spark, get_sample_dir(), n_shards=5)
    shard_by_slot = build_lookup_table(5)
    plan = get_executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(keyword in plan for keyword in ("hashpartitioning", "Python", "RDD"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(rows) == len({row.doc_id for row in rows}) == sharded_df.count()
    assert all(row.shard == shard_by_slot[row.slot] for row in rows)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, None),
        (2, ""),
        (3, "x" * 10**6),
        (4, "same"),
        (4, "same"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows), "slot", "shard", "pos")
    actual = assign_shards(docs_df, 16, key="text", table_size=1009).collect()
    assert len(actual) == 6 and len({(row.text, row.shard) for row in actual}) == 4
    assert all(
        row.shard in range(16) and preserves_conflicting_columns(row, "pos")
        for row in actual
    )
    assert assign_shards(create_df(spark, [])).collect() == []


def test_int_and_long_keys_get_same_shards(spark):
    dfs = [
        create_df(spark, [(n,) for n in range(20)], f"doc_id {key_type}")
        for key_type in ("int", "long")
    ]
    assert assign_shards(dfs[0]).collect() == assign_shards(dfs[1]).collect()
