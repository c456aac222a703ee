"""Tests for removing boilerplate lines based on the number of sites that share them."""

from collections import Counter

import pytest

from roadledger.llm.boilerplate import dedup_lines, remove_boilerplate
from roadledger.llm.frames import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    assert_equals_sql,
    create_df,
    preserves_conflicting_columns,
    get_sample_dir,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_dedup_lines_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_equals_sql(dedup_lines(spark, data_dir), "dedup_lines", data_dir)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_threshold_is_exact_with_low_precision_sketches(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, str(broadcast_rows))
    site_counts = [3, 40, *range(190, 211), 600]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if (site + 7 * n) % 600 < n),
            f"s{site}",
        )
        for site in range(600)
    ]
    result = remove_boilerplate(
        create_df(session, rows, SOURCE_DOCUMENT_SCHEMA), 200, sketch_bits=7
    ).collect()
    remaining = Counter(line for row in result for line in row.text.splitlines())
    assert remaining == {f"on {n} sites": n for n in site_counts if n < 200}


def test_removes_boilerplate_but_preserves_duplicated_article_body(spark):
    article = "The first line of an article.\nIts second line."
    cases = [
        (1, "menu\nown", "a", "own"),
        (1, "menu\nown", "a", "own"),
        (None, "menu\nother words", "b", "other words"),
        (3, "menu", "c", ""),
        (4, article, "a", article),
        (5, f"menu\n{article}", "b", article),
        (6, f"{article}\nA remark.", "c", f"{article}\nA remark."),
        (7, None, None, None),
        (8, "", "a", ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], SOURCE_DOCUMENT_SCHEMA),
        "text_bytes",
    )
    result = remove_boilerplate(docs, 2, frame_share=0.5).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (case[0], case[3]) for case in cases
    )
    assert all(preserves_conflicting_columns(row, "text_bytes") for row in result)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, "a", None, 0, 0),
        (2, "", "b", "", 0, 0),
        (3, "menu\n\nown\n", "a", "\nown\n", 4, 1),
        (3, "menu\n\nown\n", "a", "\nown\n", 4, 1),
        (3, "other\nmenu", "a", "other", 2, 1),
        (4, " menu\r\n\nMENU", "b", "\nMENU", 3, 1),
        (None, "own\nmenu", None, "own", 2, 1),
        (6, "menu", "c", "", 1, 1),
        (7, "menu\nlong\n" * 100_000, "c", "long\n" * 100_000, 200_001, 100_000),
    ]
    docs = create_df(spark, [case[:3] for case in cases], SOURCE_DOCUMENT_SCHEMA)
    result = remove_boilerplate(
        with_conflicting_columns(docs, "site", "line", "n_lines"), 2
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in result
    ) == Counter((case[0], *case[3:]) for case in cases)
    assert all(preserves_conflicting_columns(row, "site", "line") for row in result)
    assert (
        remove_boilerplate(create_df(spark, [], SOURCE_DOCUMENT_SCHEMA)).collect() == []
    )
