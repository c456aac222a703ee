"""Content-defined chunking and the removal of repeated passages."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from roadledger.llm.substrings import (
    GEAR_WINDOW,
    MAX_CHUNK,
    MIN_REPEAT,
    chunk_documents,
    compute_gear_hashes,
    mark_common_chunks,
    remove_repeated_passages,
)
from roadledger.operators.groups import GROUP_ROWS_SETTING
from tests.llm.support import (
    collect_by_id,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

GUARANTEED_MATCH_LENGTH = MIN_REPEAT + 2 * MAX_CHUNK + GEAR_WINDOW


def compute_chunks(spark, texts: list[str]) -> list[list[bytes]]:
    chunks_by_doc = defaultdict(list)
    for row in (
        chunk_documents(create_df(spark, enumerate(texts))).orderBy("start").collect()
    ):
        chunks_by_doc[row.doc_id].append(
            texts[row.doc_id].encode()[row.start : row.stop]
        )
    return [chunks_by_doc[doc_id] for doc_id in range(len(texts))]


def reference_chunks(text: str) -> list[bytes]:
    """Compute the rolling hash byte by byte and split at each window's lowest-cost offset."""
    data = text.encode()
    rolling_hash = 0
    prev_byte = 0
    costs = []
    for byte in bytes(GEAR_WINDOW) + data:
        costs.append((byte & 0xC0 == 0x80, prev_byte > ord(" "), rolling_hash >> 3))
        rolling_hash = (2 * rolling_hash + xxh32_intdigest(bytes([byte]))) % 2**32
        prev_byte = byte
    windows = (
        range(start, start + MAX_CHUNK) for start in range(len(data) - MAX_CHUNK + 1)
    )
    boundaries = {
        min(window, key=lambda offset: costs[GEAR_WINDOW + offset])
        for window in windows
    }
    return [
        data[start:stop]
        for start, stop in pairwise(sorted({0, *boundaries, len(data)}))
    ]


def test_chunk_boundaries_match_brute_force(spark):
    texts = [generate_text(n, n * n) for n in range(20)] + [
        generate_text(20, 200).replace(" ", "é")
    ]
    assert compute_chunks(spark, texts) == [reference_chunks(text) for text in texts]


def test_gear_hash_matches_rolling_definition():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    gear_table = [
        int(compute_gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
    ]
    rolling_hash, expected = 0, []
    for byte in data:
        expected.append(rolling_hash := (2 * rolling_hash + gear_table[byte]) % 2**32)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_are_stable_after_insertion(spark):
    text = generate_text(2, 600)
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(400))
    texts = [text, f"{text[:900]} inserted {text[900:]}", cjk_text, "ab " * 500]
    original, edited, cjk, periodic = chunked = compute_chunks(spark, texts)
    assert ["".join(chunk.decode() for chunk in chunks) for chunks in chunked] == texts
    assert max(map(len, original + cjk + periodic)) <= MAX_CHUNK
    assert len(set(map(len, original))) > 10
    assert len(set(original) - set(edited)) <= 4
    assert len(periodic) < 40 and len(set(periodic)) < 10


def test_passage_removal_matches_sequential_reference(spark):
    passages = [generate_text(seed, 70) for seed in range(4)]
    texts = [
        f"{generate_text(100 + n, n)} {passages[n % 4]} {generate_text(200 + n, 30)} {passages[n % 3]}"
        for n in range(20)
    ]
    seen, expected = set(), []
    for chunks in compute_chunks(spark, texts):
        output, repeated = b"", b""
        for chunk in [*chunks, None]:
            if chunk in seen:
                repeated += chunk
            else:
                output = (
                    output + repeated * (len(repeated) < MIN_REPEAT) + (chunk or b"")
                )
                repeated = b""
                seen |= {chunk} - {None}
        expected.append(output.decode())
    for docs_df in (create_df(spark, enumerate(texts)).repartition(n) for n in (1, 5)):
        actual = collect_by_id(remove_repeated_passages(docs_df))
        assert [actual[doc_id].text for doc_id in range(20)] == expected


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = (
        generate_text(3, 80).encode()[:GUARANTEED_MATCH_LENGTH].decode(errors="ignore")
    )
    texts = [
        f"{generate_text(10 + n, 5 + n)} {passage} {generate_text(90 + n, 20)}"
        for n in range(60)
    ]
    clean_texts = [
        f"A short line that all of these share.\n{generate_text(500 + n, 200)}"
        for n in range(20)
    ]
    actual = collect_by_id(
        remove_repeated_passages(create_df(spark, enumerate(texts + clean_texts)))
    )
    assert {doc_id for doc_id, row in actual.items() if row.removed_bytes} == set(
        range(1, 60)
    )
    for doc_id, text in enumerate(texts + clean_texts):
        row = actual[doc_id]
        assert len(row.text.encode()) + row.removed_bytes == len(text.encode())
        assert all(
            left.stop < right.start for left, right in pairwise(row.removed_spans)
        )


def test_handles_edge_case_rows(spark):
    text = generate_text(4, 100)
    other_text = generate_text(5, 100)
    long_text = generate_text(6, 400_000)
    rows = [(None, text), (1, None), (2, ""), (3, text), (3, text), (3, other_text)]
    rows += [(4, long_text), (5, long_text)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "version", "spans", "removed_bytes"
    )
    actual = remove_repeated_passages(docs_df).collect()
    expected = [(None, ""), *rows[1:-1], (5, "")]
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all(
        preserves_conflicting_columns(row, "version", "spans")
        and row.removed_bytes >= 0
        for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_tables_without_text(spark, rows):
    actual = remove_repeated_passages(create_df(spark, rows)).collect()
    assert [tuple(row) for row in actual] == [(*row, [], 0) for row in rows]


def test_deduplicates_single_repeated_word(spark):
    actual = collect_by_id(
        remove_repeated_passages(
            create_df(spark, [(1, "buy " * 900), (2, "buy " * 60)])
        )
    )
    assert all(
        0 < row.removed_bytes and len(row.text) < 3 * MAX_CHUNK
        for row in actual.values()
    )


def test_frequent_chunks_have_few_first_occurrence_candidates(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    passage = generate_text(1, 60)
    docs_df = session.range(600, numPartitions=4).selectExpr(
        "nullif(id, 0) AS doc_id", f"'{passage}' AS text"
    )
    candidates_df = mark_common_chunks(chunk_documents(docs_df), docs_df).filter(
        "NOT seen"
    )
    assert (
        max(count for _, count in candidates_df.groupBy("digest").count().collect())
        <= 30
    )
    non_empty_df = (
        remove_repeated_passages(docs_df).filter("text != ''").select("doc_id", "text")
    )
    assert [tuple(row) for row in non_empty_df.collect()] == [(1, passage)]
