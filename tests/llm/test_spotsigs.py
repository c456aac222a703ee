"""Tests for SpotSigs signature extraction, similarity, and near-duplicate grouping."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadledger.llm import spotsigs
from roadledger.llm.spotsigs import (
    SpotSigs,
    compare_texts,
    fingerprint,
    group_by_signatures,
)
from roadledger.operators.sieve import PREFILTER_BYTES_SETTING
from roadledger.session import materialize
from tests.llm.support import (
    replace_random_words,
    create_df,
    preserves_conflicting_columns,
    brute_force_components,
    get_executed_plan,
    generate_text,
    generate_near_duplicates,
    with_conflicting_columns,
)
from tests.support.faults import count_exchanged_rows


def reference_spot_signatures(text: str | None, config: SpotSigs) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = config.anchors | config.skipped

    def build_chain(next_words: list[str]) -> tuple:
        return tuple(
            next_words[config.distance - 1 :: config.distance][: config.chain_length]
        )

    anchored = {
        (
            word,
            *build_chain(
                [next_word for next_word in words[i:] if next_word not in stopwords]
            ),
        )
        for i, word in enumerate(words)
        if word in config.anchors
    }
    unanchored = {(word, *build_chain(words[i + 1 :])) for i, word in enumerate(words)}
    stopword_free = {
        (words[i], *build_chain(words[i + 1 :]))
        for i in range(len(words) - config.bare_run + 1)
        if stopwords.isdisjoint(words[i : i + config.bare_run])
    }
    return {
        signature for signature in anchored if len(signature) > 1
    } | stopword_free or unanchored


@pytest.mark.parametrize(
    "method",
    [
        SpotSigs(),
        SpotSigs(frozenset({"the", "a", "is"}), frozenset({"of", "to"}), 2, 3, 0.5),
    ],
)
def test_signatures_and_similarity_match_brute_force(spark, method):
    pairs = [
        (generate_text(n, 90), replace_random_words(generate_text(n, 90), n, n))
        for n in range(25)
    ]
    pairs += [
        (None, ""),
        ("?!", "word"),
        ("the of", "The, OF"),
        ("x y z", "x y w"),
        ("x the", "x"),
    ]
    pairs_df = with_conflicting_columns(
        create_df(spark, pairs, "text string, other string"), "fingerprint", "own"
    )
    for texts, row in zip(
        pairs, compare_texts(pairs_df, ["other"], method).collect(), strict=True
    ):
        left, right = (reference_spot_signatures(text, method) for text in texts)
        jaccard = len(left & right) / len(left | right) if left | right else 1.0
        assert (row.n_signatures, row.near_other) == (len(left), jaccard)
        assert row.matches_other == (jaccard >= method.threshold)
        assert (row.fingerprint == row.other_fingerprint) == (left == right)
        assert preserves_conflicting_columns(row, "own")


def test_navigation_boilerplate_does_not_change_fingerprint(spark):
    body = f"{generate_text(1, 80)} last words"
    docs_df = create_df(
        spark, enumerate([body, f"Home | News | Login\n{body}\nImprint | Contact"])
    )
    fingerprints_df = docs_df.repartition(1).select(
        fingerprint(SpotSigs().signatures(F.col("text")))
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert fingerprints_df.distinct().count() == 1


def test_footer_has_negligible_effect_on_similarity(spark):
    body, unrelated_body = (
        " ".join(f"{stem}{n}" for n in range(300)) for stem in ("слово", "дело")
    )
    footer = "\nPowered by Pagemaker"
    pairs = [(body + footer, body), (body + footer, unrelated_body + footer)]
    compared_df = compare_texts(create_df(spark, pairs, "text string, b string"), ["b"])
    decoded_signatures = (
        spotsigs.decode_signatures(F.col(name))
        for name in ("fingerprint", "b_fingerprint")
    )
    same, unrelated = compared_df.select(
        "near_b", spotsigs.jaccard_similarity(*decoded_signatures)
    ).collect()
    assert same[0] == same[1] > 0.99 and unrelated[0] == unrelated[1] < 0.01


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_compatible_set_sizes_map_to_same_or_adjacent_partitions(spark, threshold):
    sizes_df = spark.range(1, 400).select(
        "id", SpotSigs(threshold=threshold).partition(F.col("id"))
    )
    partition_by_size = dict(sizes_df.collect())
    assert len(set(partition_by_size.values())) > 4
    for small in partition_by_size:
        assert all(
            partition_by_size[large] - partition_by_size[small] in (0, 1)
            for large in partition_by_size
            if threshold * large <= small <= large
        )


def test_groups_match_brute_force(spark):
    config = SpotSigs()
    texts = [
        replace_random_words(generate_text(n % 4, 100 + n % 5 * 12), n % 11, seed=n)
        for n in range(90)
    ]
    signature_sets = {
        doc_id: reference_spot_signatures(text, config)
        for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(signature_sets, Fraction(4, 5))
    actual = group_by_signatures(create_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.group_id for row in actual} == expected
    assert 4 < len(set(expected.values())) < 60


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_matches = spotsigs._matches

    def matches_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_matches(pairs_df, *args)

    monkeypatch.setattr(spotsigs, "_matches", matches_spy)
    template = " ".join(f"the same{n} words" for n in range(85))
    texts = [
        template + "".join(f" the own{n} page{page}" for n in range(15))
        for page in range(300)
    ]
    actual = group_by_signatures(
        create_df(spark, enumerate([*texts, f"{texts[0]} and more"]))
    ).collect()
    assert {row.doc_id: row.group_id for row in actual} == {
        n: n % 300 for n in range(301)
    }
    assert sum(pair_counts) < 300


def test_groups_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_matches = spotsigs._matches

    def matches_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_matches(pairs_df, *args)

    monkeypatch.setattr(spotsigs, "_matches", matches_spy)
    # Extra pages make the variant-specific words frequent, so that the variants share index keys.
    variant_words = " ".join(
        f"v{variant}w{i}" for variant in range(2) for i in range(54)
    )
    texts = generate_near_duplicates(2, 150, n_own=54) + [
        f"page{n} {variant_words}" for n in range(300)
    ]
    signature_sets = {
        doc_id: reference_spot_signatures(text, SpotSigs())
        for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(signature_sets, Fraction(4, 5))
    actual = group_by_signatures(create_df(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.group_id for row in actual} == expected
    assert len(set(expected.values())) == 3 and sum(pair_counts) < 10 * len(texts)


def test_edge_case_rows(spark):
    text = generate_text(2, 80)
    long_text = generate_text(3, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (4, text),
        (4, text),
        (5, text),
        (6, long_text),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (7, replace_random_words(long_text, 50, 1))]),
        "size",
        "signatures",
    )
    actual = group_by_signatures(docs_df).collect()
    assert Counter((row.doc_id, row.group_id) for row in actual) == Counter(
        [(1, 1), (2, 2), (None, None), (4, 4), (4, 4), (5, 4), (6, 6), (7, 6)]
    )


def test_empty_input(spark):
    assert group_by_signatures(create_df(spark, [])).collect() == []
    assert compare_texts(create_df(spark, []), []).collect() == []


def test_only_candidate_signature_sets_are_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(PREFILTER_BYTES_SETTING, "0")
    signatures_expr = "sequence(id DIV 2 * 10, id DIV 2 * 10 + 9) AS signatures"
    signatures_df = materialize(
        session.range(1000).selectExpr("id AS node", signatures_expr)
    )
    pairs_df = session.createDataFrame(
        [(0, 1), (1, 2), (5, 4)], "node long, other long"
    )
    matches_df = spotsigs._matches(pairs_df, signatures_df, SpotSigs())
    assert sorted(matches_df.collect()) == [(1, 0), (5, 4)]
    assert 0 < count_exchanged_rows(matches_df, "low_set") < 100
