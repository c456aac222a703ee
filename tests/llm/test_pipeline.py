"""Tests for the corpus pipeline stages, using sample documents with injected test cases."""

import duckdb
import pytest

import corpus_pipeline
from roadledger.llm.crosscheck import load_crosscheck_query
from roadledger.llm.inputs import read_table
from roadledger.llm.pieces import decode_pieces, load_model
from roadledger.session import materialize
from tests.llm.support import (
    collect_by_id,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)
from tests.support.faults import Stopped, get_file_mtimes, stop_at_commit

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Accept the cookies of this site to go on."


def run_pipeline_stages(spark, docs_df):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, get_sample_dir("sf0.01")))
        assert docs_df.dtypes == input_dtypes
    return corpus_pipeline.STAGES[-1][1](spark, docs_df, get_sample_dir("sf0.01"))


def test_pipeline_applies_all_stages_and_resumes_after_crash(spark, tmp_path, out_dir):
    sample_dir = get_sample_dir("sf0.01")
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    bodies = {-seed: generate_text(seed, 300) for seed in range(1, 16)}
    injected = {doc_id: f"{BANNER}\n{body}" for doc_id, body in bodies.items()}
    injected[-20] = generate_text(20, 300).upper().replace(" ", "!! ")
    injected[-21], injected[-22] = bodies[-1], f"{bodies[-2]} more"
    injected[-23] = f"{generate_text(23, 300)} {benchmark_text}"
    rows = [
        (doc_id, text, "en", f"site{doc_id}", len(text))
        for doc_id, text in injected.items()
    ]
    docs_df = read_table(spark, sample_dir, "documents").union(
        create_df(spark, rows, CORPUS_SCHEMA)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")

    with stop_at_commit(out_dir, 2, after=True), pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    committed_mtimes = get_file_mtimes(f"{out_dir}/line_dedup")
    actual = collect_by_id(
        decode_pieces(corpus_pipeline.run(spark, str(tmp_path), out_dir), load_model())
    )
    assert (
        committed_mtimes
        and get_file_mtimes(f"{out_dir}/line_dedup") == committed_mtimes
    )
    assert {doc_id for doc_id in actual if doc_id < 0} == injected.keys() - {
        -20,
        -1,
        -2,
    }
    assert all(actual[doc_id].text == bodies[doc_id] for doc_id in range(-15, -2))
    assert actual[-23].text.rstrip(" .") == generate_text(23, 300).rstrip(".")
    assert all(
        row.round_trips and row.n_chars == len(row.text) for row in actual.values()
    )


def test_keeps_one_copy_of_article_duplicated_across_sites(spark):
    article = f"{generate_text(100, 150)}\n{generate_text(101, 150)}"
    bodies = {
        doc_id: generate_text(doc_id, 300) for doc_id in range(12)
    } | dict.fromkeys(range(12, 30), article)
    rows = [
        (doc_id, f"{BANNER}\n{body}", "en", f"site{doc_id}", 0)
        for doc_id, body in bodies.items()
    ]
    actual = collect_by_id(
        decode_pieces(
            run_pipeline_stages(spark, create_df(spark, rows, CORPUS_SCHEMA)),
            load_model(),
        )
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        doc_id: bodies[doc_id] for doc_id in range(13)
    }


@pytest.mark.parametrize("n_words", [10, 100])
def test_boilerplate_removal_preserves_article_with_edited_copies(spark, n_words):
    lines = generate_text(100, n_words), generate_text(101, n_words)
    cases = [
        (f"{BANNER}\n{lines[n % 2]}\n{generate_text(n, 200)}", generate_text(n, 200))
        for n in range(20)
    ]
    cases += [
        (text, text) for text in ("\n".join(lines), "\n".join([*lines, "ok"]), BANNER)
    ]
    cases += [(f"{BANNER}\nA very short page.", "A very short page.")]
    rows = [
        (doc_id, text, "en", f"site{doc_id}", len(text))
        for doc_id, (text, _) in enumerate(cases)
    ]
    actual = collect_by_id(
        corpus_pipeline.strip_boilerplate(
            spark, create_df(spark, rows, CORPUS_SCHEMA), ""
        )
    )
    assert [actual[doc_id].text for doc_id in sorted(actual)] == [
        text for _, text in cases
    ]


def test_near_dedup_matches_exact_similarity_join(spark):
    sample_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            load_crosscheck_query("drop_near_duplicates")
        ).fetchall()
    docs_df = read_table(spark, sample_dir, "documents")
    actual = (
        corpus_pipeline.keep_one_of_each(spark, docs_df, sample_dir)
        .select("doc_id")
        .collect()
    )
    assert (
        sorted(map(tuple, actual)) == sorted(expected) and len(actual) < docs_df.count()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_null_and_empty_texts(spark, name, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, generate_text(3, 50), *"ab", 1)] * 2,
    ]
    actual = stage(
        spark, create_df(spark, rows, CORPUS_SCHEMA), get_sample_dir()
    ).collect()
    assert (
        sorted(row.doc_id for row in actual)
        == [1, 2, 3, 3][: 3 if name == "near_dedup" else 4]
    )


def test_edge_case_rows(spark):
    text = generate_text(1, 200)
    long_text = generate_text(2, 20_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, generate_text(3, 200), "en", "a", 1),
    ]
    rows += [(4, text, None, None, None)] * 2 + [
        (5, text, "en", "b", 1),
        (6, long_text, "en", "b", 1),
    ]
    conflicting_columns = "score", "predicted", "n_removed", "kept", "n_hit"
    actual = run_pipeline_stages(
        spark,
        with_conflicting_columns(
            create_df(spark, rows, CORPUS_SCHEMA), *conflicting_columns
        ),
    ).collect()
    assert sorted(str(row.doc_id) for row in actual) == ["4", "6", "None"]
    assert all(
        preserves_conflicting_columns(row, *conflicting_columns) for row in actual
    )


def test_empty_input(spark):
    assert (
        run_pipeline_stages(spark, create_df(spark, [], CORPUS_SCHEMA)).collect() == []
    )
