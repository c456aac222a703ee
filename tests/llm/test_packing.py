"""Tests for best-fit packing: comparison with a sequential reference, and round trips. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm.best_fit import PackingPlan
from roadledger.llm.inputs import read_table, resolve_vocabulary_path
from roadledger.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_documents,
    pack_pieces,
)
from roadledger.llm.token_ids import ID_TYPE, VOCABULARY, TokenIdEncoder
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)

TOKENS = TokenIdEncoder()
REFERENCE_TOKENIZER = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY))
EDGE_CASE_STRINGS = [*" \n\x1c\xa0\u0301Σİ'~", "<|endoftext|>"]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_token_ids(text: str, encoder: TokenIdEncoder = TOKENS) -> list[int]:
    return np.frombuffer(
        encoder.encode(pa.array([b"x", text.encode()])[1:])[0], ID_TYPE
    ).tolist()


def reference_bin_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_bin_loads(placements) -> list[int]:
    """Return sorted bin loads for (bin, offset, length) placements, asserting no gaps or overlaps."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_plan_matches_sequential_best_fit(lengths, capacity):
    ranks = [lengths[:i].count(length) for i, length in enumerate(lengths)]
    plan = PackingPlan(Counter(lengths), capacity)
    bins, offsets = plan.place(np.array(lengths, int), np.array(ranks, int))
    assert get_bin_loads(zip(bins, offsets, lengths)) == reference_bin_loads(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_items():
    histogram = {length: 10**13 // length**2 + length % 7 for length in range(1, 4097)}
    plan = PackingPlan(histogram, 4096)
    min_bins = sum(length * count for length, count in histogram.items()) / 4096
    assert (
        len(plan.steps) < 2 * 4096 * 14 and min_bins <= plan.n_bins < min_bins * 1.0001
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_STRINGS)))
def test_cached_word_encoding_matches_full_text_encoding(parts):
    text = "".join(parts)
    assert TOKENS.splits_at_blanks
    assert encode_token_ids(text) == reference_token_ids(text)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("roadledger.llm.token_ids._WORDS_PER_GENERATION", 30)
    for text in (generate_text(seed % 3, 40) for seed in range(9)):
        assert encode_token_ids(text) == reference_token_ids(text)
    assert len(TOKENS._known) + len(TOKENS._older) <= 2 * (30 + 40)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    vocabulary = "byte_bpe_50k.json"
    text = "Two  words\n\nand more"
    expected = reference_token_ids(
        text, Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    )
    assert encode_token_ids(text, TokenIdEncoder(vocabulary)) == expected


def test_edge_case_documents_round_trip_through_sequences(slicing_spark):
    rows = [(1, None), (2, ""), (None, "no id"), (4, "a " * 31), (5, "a " * 32)]
    rows += [
        (6, generate_text(6, 3000)),
        *[(7, "twice")] * 2,
        *((n, generate_text(n, n)) for n in range(8, 30)),
    ]
    docs_df = with_conflicting_columns(
        create_df(slicing_spark, rows), "length", "pieces"
    )
    pieces_df = with_conflicting_columns(
        split_documents(docs_df, TOKENS, 32), "row", "rank", "offset"
    )
    packed_df = pack_pieces(pieces_df, 32)
    placements = packed_df.collect()
    assert all(preserves_conflicting_columns(row, "row", "rank") for row in placements)
    expected_loads = reference_bin_loads([row.length for row in placements], 32)
    assert (
        get_bin_loads((row.sequence_id, row.offset, row.length) for row in placements)
        == expected_loads
    )

    piece_counts = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        for offset, length, doc_id, piece_index in sequence.pieces:
            piece_counts[doc_id, piece_index, *ids[offset : offset + length]] += 1
    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    assert piece_counts == Counter(
        (doc_id, start // 32, *ids[start : start + 32])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 32)
    )


def test_placements_do_not_depend_on_partitioning(spark):
    pieces_df = spark.range(300).selectExpr("id", "id % 9 + 1 AS length")
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 20).collect()) for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and the capacity"):
        pack_pieces(create_df(spark, [(length,)], "length long"), 10)


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_documents(create_df(spark, []), TOKENS))
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample(spark):
    sample_dir, expected = get_sample_dir(), []
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = np.array([*reference_token_ids(doc.text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    rows = pack_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = get_bin_loads((row.sequence_id, row.offset, row.length) for row in rows)
    assert loads == reference_bin_loads([row.length for row in rows], 4096)
