"""Tests for the suffix automaton and its use in detecting and removing benchmark contamination."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import decontamination
from roadledger.llm.decontamination import (
    ContaminationConfig,
    benchmark_leaks,
    find_contamination,
    remove_contamination,
)
from roadledger.llm.suffix_automaton import UNKNOWN, FlatAutomaton, SuffixAutomaton
from tests.llm.support import (
    assert_equals_sql,
    collect_by_id,
    create_df,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    text: str, items: list[tuple], limits: ContaminationConfig
) -> tuple:
    words, matched_positions, matched_ids = split_words(text), set(), set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        window_size = limits.window(len(item_words))
        ngrams = {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + window_size]) in ngrams:
                matched_positions |= set(range(i, i + window_size))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        [w for i, w in enumerate(words) if i not in matched_positions],
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    expected = [
        max(n for n in range(stop + 1) if text[stop - n : stop] in "|".join(items))
        for stop in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text)] == expected
    assert len(automaton.depth) <= 1 + 2 * sum(map(len, items))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=5),
    st.lists(st.integers(UNKNOWN, 3), max_size=20),
    st.integers(1, 9),
)
def test_flat_automaton_matches_sequential_scan_for_any_lane_size(
    items, words, lane_words
):
    automaton = SuffixAutomaton(items)
    words = sum(items, words) + words
    result = FlatAutomaton.of(automaton).stream(np.array(words, np.int32), lane_words)
    assert list(zip(*result)) == list(automaton.stream(words))


def test_benchmark_leaks_matches_reference_sql(spark):
    assert_equals_sql(
        benchmark_leaks(spark, get_sample_dir()), "benchmark_leaks", get_sample_dir()
    )


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationConfig(6),
        ContaminationConfig(7, 0.8),
        ContaminationConfig(6, automaton_bytes=150),
        ContaminationConfig(6, automaton_bytes=150, broadcast_bytes=1),
    ],
)
def test_find_contamination_matches_brute_force(spark, limits):
    rng = random.Random(1)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(n, make_random_text(n)) for n in range(3, 16)] + [
        (4, make_random_text(5)),
        (None, make_random_text(4)),
    ]
    items += [(100, items[0][1]), (101, None), (102, "?!")]
    texts = [
        make_random_text(n) + rng.choice(items[:15])[1] * (n % 2) + make_random_text(n)
        for n in range(60)
    ]
    result = collect_by_id(
        find_contamination(
            create_df(spark, enumerate(texts)),
            create_df(spark, items, ITEM_SCHEMA),
            limits,
        )
    )
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        remaining_words = split_words(
            text if row.cleaned_text is None else row.cleaned_text
        )
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            remaining_words,
        ) == reference_contamination(text, items, limits)
        assert row.still_leaks == (
            reference_contamination(row.cleaned_text, items, limits)[1] > 0
        )


def test_sharded_benchmark_uses_single_scan_and_never_materializes_text(
    spark, monkeypatch
):
    materialized_cols = set()
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        materialized_cols.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = create_df(
        spark, [(n, generate_text(n, 30)) for n in range(12)], ITEM_SCHEMA
    )
    docs = create_df(
        spark,
        [
            (n, f"{generate_text(n, n)} and {generate_text(n + 1, 20)}")
            for n in range(20)
        ],
    )
    expected = collect_by_id(find_contamination(docs, items))
    sharded = find_contamination(docs, items, ContaminationConfig(automaton_bytes=800))
    assert get_executed_plan(sharded).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(sharded)
    assert collect_by_id(sharded) == expected and materialized_cols == {"index"}
    assert (
        collect_by_id(
            find_contamination(
                docs, items, ContaminationConfig(automaton_bytes=800, broadcast_bytes=1)
            )
        )
        == expected
    )
    assert materialized_cols.isdisjoint({"text", "cleaned_text"})


@pytest.mark.parametrize(
    "limits",
    [ContaminationConfig(), ContaminationConfig(automaton_bytes=8, broadcast_bytes=1)],
)
def test_removes_contamination_and_handles_edge_case_rows(spark, limits):
    item = "one two three four"
    other_item = "Alpha beta, gamma delta"
    clean_text = generate_text(1, 40)
    long_text = generate_text(2, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (4, f"{clean_text} ({item})"),
        (4, f"{clean_text} ({item})"),
    ]
    rows += [(5, f"{item} five"), (6, f"{clean_text} one two {other_item} three four")]
    rows += [(7, f"{long_text} {other_item}")]
    docs = with_conflicting_columns(create_df(spark, rows), "n_hit", "cleaned_text")
    result = remove_contamination(
        docs,
        create_df(spark, [(1, item), (1, item), (2, other_item)], ITEM_SCHEMA),
        limits,
    )
    assert result.columns == docs.columns
    result = sorted(result.collect(), key=lambda row: row.doc_id or 3)
    assert [(row.doc_id, row.text) for row in result] == [
        *rows[:3],
        (4, f"{clean_text} ()"),
        (4, f"{clean_text} ()"),
        (7, f"{long_text} "),
    ]
    assert all(
        preserves_conflicting_columns(row, "n_hit", "cleaned_text") for row in result
    )


def test_handles_empty_inputs(spark):
    docs = create_df(spark, [(1, "some words")])
    assert (
        remove_contamination(docs, create_df(spark, [], ITEM_SCHEMA)).collect()
        == docs.collect()
    )
    assert (
        remove_contamination(
            docs, create_df(spark, [(1, "?"), (2, "")], ITEM_SCHEMA)
        ).collect()
        == docs.collect()
    )
    assert (
        remove_contamination(
            create_df(spark, []), create_df(spark, [(1, "some words")], ITEM_SCHEMA)
        ).collect()
        == []
    )
