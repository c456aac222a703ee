"""Tests comparing the FM-index, phrase counts and collocations to brute force on synthetic text."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import collocations
from roadledger.llm.collocations import (
    find_collocations,
    mine_collocations,
    select_top_collocations,
)
from roadledger.llm.fm_index import SEPARATOR_ID, BidirectionalIndex
from roadledger.llm.phrase_counts import count_phrases
from tests.llm.support import (
    assert_equals_sql,
    create_df,
    get_executed_plan,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, lang string, text string"
EDGE_CASE_ROWS = [
    (1, "en", None),
    (2, None, ""),
    (3, "xx", " .. ,\n"),
    (None, None, "New  York\tCITY. new york;new\x0byork\x0cÉTÉ été x \x00 🚚"),
    *[(4, "en", "New York city, New York state")] * 3,
    (5, "en", "la " * 30_000),
    (6, "", "one"),
    *(
        (10 + seed, "de" if seed % 2 else "en", generate_text(seed % 7, 150))
        for seed in range(20)
    ),
]


def reference_ngram_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, words[start:stop]) for stop in stops)
    return counts


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_index_enumerates_each_phrase_once_in_both_directions(symbols):
    text = [*symbols, SEPARATOR_ID]
    index = BidirectionalIndex(np.array(text, np.int32))
    previous_level = None

    def to_sorted_tuples(phrases) -> list[tuple]:
        words = map(tuple, phrases.words.tolist())
        return sorted(zip(words, phrases.count, phrases.forward, phrases.backward))

    for size, phrases in enumerate(index.levels(5), 1):
        ngrams = (tuple(text[start : start + size]) for start in range(len(text)))
        expected = Counter(ngram for ngram in ngrams if SEPARATOR_ID not in ngram)
        assert [entry[:2] for entry in to_sorted_tuples(phrases)] == sorted(
            expected.items()
        )
        if previous_level is not None:
            assert to_sorted_tuples(
                index.extend_left(previous_level)
            ) == to_sorted_tuples(index.extend_right(previous_level))
        previous_level = phrases


@pytest.mark.parametrize("shard_bytes", [1, 10**6])
def test_counts_are_exact_regardless_of_shard_size(spark, shard_bytes):
    docs = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS, SCHEMA), "phrase", "count", "bucket"
    )
    counts = count_phrases(docs, 3, min_count=2, shard_bytes=shard_bytes)
    assert get_executed_plan(counts).count("Exchange") == 1
    assert sorted(counts.collect()) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_ngram_counts(EDGE_CASE_ROWS, 3).items()
        if count >= 2
    )


def test_collocations_up_to_four_words_match_brute_force(spark):
    counts = reference_ngram_counts(EDGE_CASE_ROWS, 4)
    expected = []
    candidates = {
        key: count for key, count in counts.items() if len(key[1]) > 1 and count >= 2
    }
    padded_phrases = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, words), count in candidates.items()
    ]
    for ((lang, words), count), (_, phrase, _) in zip(
        candidates.items(), padded_phrases
    ):
        containing_counts = [
            n
            for other_lang, other, n in padded_phrases
            if other_lang == lang and phrase in other != phrase
        ]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split_index = min(
            (10**6 * count * count // (x * y), k)
            for k, (x, y) in enumerate(split_counts)
        )
        if 100 * max(containing_counts, default=0) < 60 * count:
            expected.append(
                (
                    lang,
                    phrase[1:-1],
                    count,
                    *split_counts[split_index],
                    counts[lang, ()],
                    score,
                )
            )
    result = find_collocations(create_df(spark, EDGE_CASE_ROWS, SCHEMA), 4, 2, 60).drop(
        "n_left", "n_right"
    )
    assert sorted(result.collect()) == sorted(expected)

    expected_ranking = sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    )
    top_rows = (
        select_top_collocations(result, 5)
        .filter("lang = 'en'")
        .orderBy("rank")
        .collect()
    )
    assert [row.phrase for row in top_rows] == [
        row[1] for row in expected_ranking if row[0] == "en"
    ][:5]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**15
    rows = [
        ("en", "", 0, 9 * count),
        ("en", "x", 1, count + 1),
        ("en", "y", 1, count),
        ("en", "x y", 2, count),
    ]
    counts = create_df(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert [row.score for row in find_collocations(counts).collect()] == [999_999]


def test_empty_input_returns_no_collocations(spark):
    assert (
        select_top_collocations(
            find_collocations(create_df(spark, [], SCHEMA)), 5
        ).collect()
        == []
    )


def test_mine_collocations_matches_reference_sql(spark):
    data_dir = get_sample_dir()
    assert_equals_sql(mine_collocations(spark, data_dir), "mine_collocations", data_dir)
