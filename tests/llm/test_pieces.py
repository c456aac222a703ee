"""Tests for the double-array trie, unigram segmentation, and decoding."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roadledger.llm.double_array import DoubleArrayTrie
from roadledger.llm.inputs import read_table, resolve_vocabulary_path
from roadledger.llm.pieces import (
    VOCABULARY,
    decode_pieces,
    encode_pieces,
    load_model,
    tokenize_documents,
)
from tests.llm.support import (
    collect_by_id,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(VOCABULARY))


def encode(model, texts: list[str]) -> pa.ListArray:
    return model.encode(pa.array([text.encode() for text in texts], pa.binary()))


def serialize_unigram_model(processor, scores) -> bytes:
    """Serialize the processor's vocabulary as a unigram model with byte fallback and no normalization."""

    def encode_field(tag: bytes, payload: bytes) -> bytes:
        return tag + bytes([len(payload)]) + payload

    pieces = []
    type_checks = {
        2: processor.is_unknown,
        3: processor.is_control,
        6: processor.is_byte,
    }
    for piece_id, score in enumerate(scores):
        piece_type = next(
            (code for code, is_type in type_checks.items() if is_type(piece_id)), 1
        )
        piece_field = encode_field(b"\x0a", processor.id_to_piece(piece_id).encode())
        pieces.append(
            encode_field(
                b"\x0a",
                piece_field + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
        )
    return b"".join(
        [
            *pieces,
            encode_field(b"\x12", b"\x18\x01\x98\x02\x01"),
            encode_field(b"\x1a", b"\x20\x00"),
        ]
    )


@settings(database=None, deadline=None)
@given(
    st.sets(st.text("\0aé", min_size=1, max_size=4), max_size=30),
    st.text("\0aéz", max_size=20),
)
def test_trie_finds_all_occurrences(keys, text):
    key_ids = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie(key_ids).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), 5)
    )
    assert {match for columns in matches for match in zip(*columns)} == {
        (start, start + len(key), key_id)
        for key, key_id in key_ids.items()
        for start in range(len(data))
        if data.startswith(key, start) and len(key) <= 5
    }


def test_segmentation_scores_match_sentencepiece(model, library, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(library, model.scores))
    texts = [generate_text(seed, 12) for seed in range(300)]
    texts += ["", " ", "  two   blanks ", "a\n\tb", "含梦 🜁 ﬁ", "=" * 70, "<s> <0x41>"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    actual = encode(model, texts).to_pylist()
    assert [model.scores[ids].sum() for ids in actual] == pytest.approx(
        [model.scores[ids].sum() for ids in expected], abs=1e-3
    )
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.97
    )
    assert encode(load_model(str(path)), texts).to_pylist() == actual


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\na"), max_size=4))
def test_encoding_round_trips_and_is_independent_of_batching(model, texts):
    ids = encode(model, texts)
    assert model.decode(ids) == texts
    assert ids.to_pylist() == [encode(model, [text])[0].as_py() for text in texts]


def test_sentencepiece_decodes_tokenized_sample(spark, library):
    docs = collect_by_id(read_table(spark, get_sample_dir(), "documents"))
    actual = collect_by_id(tokenize_documents(spark, get_sample_dir()))
    assert actual.keys() == docs.keys()
    for doc_id, row in actual.items():
        assert row.round_trips and row.n_tokens == len(row.token_ids)
        assert library.decode(row.token_ids) == docs[doc_id].text


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (None, ""),
        (3, "a"),
        (3, "a"),
        (4, generate_text(1, 400_000)),
        (5, "=" * 30_000),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_df(spark, rows), "n_tokens", "ids"), model
    )
    actual = decode_pieces(encoded_df.drop("text"), model).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert [(row.token_ids, row.n_tokens) for row in actual[:2]] == [(None, 0), ([], 0)]
    assert all(
        row.round_trips and preserves_conflicting_columns(row, "ids") for row in actual
    )
    assert encode_pieces(create_df(spark, []), model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        ([library.bos_id(), word_id, library.eos_id()],),
        ([word_id, None, -1, 10**6],),
        ([lead_byte_id],),
    ]
    actual = decode_pieces(
        create_df(spark, rows, "token_ids array<int>"), model
    ).collect()
    assert [row.text for row in actual] == [
        "word",
        "word ⁇  ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_segmentation_maximizes_score(model, library):
    special_type_checks = (
        library.is_byte,
        library.is_control,
        library.is_unknown,
        library.is_unused,
    )
    scores = {
        library.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in enumerate(model.scores)
        if not any(is_type(piece_id) for is_type in special_type_checks)
    }

    def score_all_segmentations(text: str) -> list[float]:
        """Return the score of every segmentation of ``text`` into pieces and fallback bytes."""
        if not text:
            return [0.0]
        byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
        prefixes = [
            (n, scores[text[:n]]) for n in range(1, len(text) + 1) if text[:n] in scores
        ]
        prefixes.append((1, model.scores[byte_ids].sum()))
        return [
            score + suffix_score
            for n, score in prefixes
            for suffix_score in score_all_segmentations(text[n:])
        ]

    texts = [generate_text(seed, 4)[:8] for seed in range(30)] + [
        "a  b\n\0",
        "unlocked",
        "日本𝔸é",
        "1234.5",
    ]
    for text, ids in zip(texts, encode(model, texts).to_pylist()):
        assert model.scores[ids].sum() == pytest.approx(
            max(score_all_segmentations(f" {text}"))
        )
