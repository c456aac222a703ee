"""Tests for tensored MinHash and near-duplicate grouping."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from roadledger.llm import near_duplicates
from roadledger.llm.frames import BROADCAST_ROWS_SETTING
from roadledger.llm.minhash import MinHashConfig, fold_parity
from roadledger.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_equals_sql,
    replace_random_words,
    create_df,
    preserves_conflicting_columns,
    brute_force_components,
    generate_text,
    get_sample_dir,
    generate_near_duplicates,
    with_conflicting_columns,
)


def reference_shingles(text: str, shingle_size: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_sample_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    assert_equals_sql(
        near_duplicate_groups(spark, sample_dir), "near_duplicate_groups", sample_dir
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    texts = [
        replace_random_words(generate_text(n % 3, 120), n % 7, seed=n)
        for n in range(120)
    ]
    texts += [make_numbered_text(5 * step, 5 * step + 100) for step in range(12)]
    texts += [
        make_numbered_text(500, 522),
        make_numbered_text(500, 519),
        make_numbered_text(600, 621),
        make_numbered_text(600, 618),
    ]
    texts += ["Two WORDS", "two\t\vwords\n", "É", "é", "two words more"]
    shingle_sets = {
        doc_id: reference_shingles(text, 3) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(shingle_sets, Fraction(85, 100))
    assert (expected[133], expected[135]) == (132, 135)

    groups_df = group_near_duplicates(
        create_df(session, enumerate(texts)), MinHashConfig(3, 0.85), 2
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    ]


def test_skewed_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = generate_text(1, 200)
    texts = [replace_random_words(base_text, 1, seed) for seed in range(600)] + [
        base_text
    ] * 600
    actual = group_near_duplicates(
        create_df(spark, enumerate(texts)), MinHashConfig(3, 0.85)
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(pair_counts) < 600 * 25


@pytest.mark.parametrize("n_variants, n_copies", [(2, 100), (2, 200), (4, 100)])
def test_comparisons_scale_linearly_for_groups_just_below_threshold(
    spark, monkeypatch, n_variants, n_copies
):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = generate_near_duplicates(n_variants, n_copies, n_own=27)
    shingle_sets = {
        doc_id: reference_shingles(text, 3) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(shingle_sets, Fraction(85, 100))
    assert len(set(expected.values())) == n_variants
    assert set(brute_force_components(shingle_sets, Fraction(84, 100)).values()) == {0}
    actual = group_near_duplicates(
        create_df(spark, enumerate(texts)), MinHashConfig(3, 0.85)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert sum(pair_counts) < 3 * len(texts)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_propose = near_duplicates._propose

    def propose_spy(tiles_df, *args):
        comparison_counts.append(
            tiles_df.selectExpr("sum(size(seekers) * size(targets))").first()[0] or 0
        )
        return original_propose(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_propose", propose_spy)
    texts = [
        f"{make_numbered_text(0, 90)} {make_numbered_text(100 * n, 100 * n + 12)}"
        for n in range(1, 601)
    ]
    texts += [f"{text} more" for text in texts[:5]]
    actual = group_near_duplicates(
        create_df(spark, enumerate(texts)), MinHashConfig(3, 0.85), 8
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n % 600 for n in range(605)
    }
    assert sum(comparison_counts) < 605 * 100


def test_tensored_minhash_meets_miss_rate_and_finds_pairs_at_threshold():
    config = MinHashConfig(shingle_words=1, threshold=0.8)
    size = config.collection_size
    assert 2 * (1 - 0.8**config.hashes_per_half) ** size <= config.miss_rate
    for start in range(0, 50_000, 100):
        half_hashes = [
            config.sketch(make_numbered_text(start, start + n).encode())[2]
            for n in (40, 50)
        ]
        assert (half_hashes[0] == half_hashes[1]).reshape(2, size).any(axis=1).all()


@pytest.mark.parametrize("n_bytes", [8, 64])
def test_parity_bitmap_distance_is_lower_bound_on_symmetric_difference(n_bytes):
    config = MinHashConfig(shingle_words=2)
    text = generate_text(2, 255)
    for n_edits in range(40):
        edited_text = f"{replace_random_words(text, n_edits, n_edits)} {generate_text(3, n_edits)}"
        bitmap, edited_bitmap = (
            fold_parity(config.sketch(doc.encode())[3], n_bytes)
            for doc in (text, edited_text)
        )
        assert np.bitwise_count(bitmap ^ edited_bitmap).sum() <= len(
            reference_shingles(text, 2) ^ reference_shingles(edited_text, 2)
        )


def test_edge_case_rows(spark):
    text = generate_text(4, 80)
    long_text = generate_text(5, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, text),
        (6, text),
        (6, text),
    ]
    rows += [(7, text), (8, long_text), (9, replace_random_words(long_text, 100, 1))]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "kept", "node", "n_shingles"
    )
    groups = group_near_duplicates(docs_df).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in groups
    ) == Counter(
        [(doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, None, 6, 6, 8)]
        + [(7, 6, False), (9, 8, False)]
    )
    assert {row.doc_id for row in groups if row.n_shingles == 0} == {1, 2, 3, 4}

    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 2, 3, 4, None, 6, 8]
    )
    assert all(
        preserves_conflicting_columns(row, "kept", "node", "n_shingles")
        for row in deduplicated
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
