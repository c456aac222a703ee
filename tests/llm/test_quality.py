"""Tests for the quadratic discriminant analysis (QDA) document quality classifier."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadledger.llm.inputs import read_table
from roadledger.llm.quality import (
    classify_quality,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.support import (
    collect_by_id,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    get_sample_dir,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
GOOD_TEXTS = [generate_text(seed, 40 + 9 * seed) for seed in range(40)]
# Synthetic low-quality texts: all caps, runs of symbols, and a single repeated word.
BAD_TEXTS = [text.upper().replace(" ", "!! ") for text in GOOD_TEXTS[:5]]
BAD_TEXTS += [text.replace(" ", "### ") for text in GOOD_TEXTS[5:10]] + [
    "buy " * n for n in (50, 90, 200)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (doc_id, int(doc_id < len(GOOD_TEXTS)))
        for doc_id in range(len(GOOD_TEXTS + BAD_TEXTS))
    ]
    labels += [labels[0], (None, 0), (1, None), (2, 7), (999, 0)]
    return fit_quality_model(
        create_df(spark, enumerate(GOOD_TEXTS + BAD_TEXTS)),
        create_df(spark, labels, LABEL_SCHEMA),
        0.3,
        0.2,
    )


def test_log_odds_match_reference_formula(model):
    good_features, bad_features = (
        np.array([compute_text_statistics(t.encode()) for t in texts])
        for texts in (GOOD_TEXTS, BAD_TEXTS)
    )
    all_features = np.vstack([good_features, bad_features])
    pooled_cov = sum(
        len(features) * np.cov(features.T, bias=True)
        for features in (good_features, bad_features)
    ) / len(all_features)

    def compute_log_joint(features):
        blended_cov = 0.7 * np.cov(features.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(np.diag(pooled_cov) + 1e-4)
        centered = all_features - features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            np.log(len(features))
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )

    actual = model.good.log_joint(all_features) - model.bad.log_joint(all_features)
    assert actual == pytest.approx(
        compute_log_joint(good_features) - compute_log_joint(bad_features), rel=1e-6
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    labels_df = read_table(spark, sample_dir, "labels")
    scored = collect_by_id(classify_quality(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    for quality in (0, 1):
        rows = [
            scored[doc_id]
            for doc_id, row in collect_by_id(labels_df).items()
            if row.quality == quality
        ]
        assert np.mean([row.predicted == quality for row in rows if row.held_out]) > 0.9

    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = collect_by_id(classify_quality(spark, str(tmp_path)))
    assert all(
        rescored[doc_id].score == pytest.approx(row.score)
        for doc_id, row in scored.items()
    )


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, GOOD_TEXTS[0]),
        (5, BAD_TEXTS[0]),
        (5, BAD_TEXTS[0]),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (6, "BUY!! " * 10**6)]), "score", "x"
    )
    actual = score_quality(docs_df, model).collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 1, 0, 0, 0]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert all(
        0 <= row.score <= 1 and preserves_conflicting_columns(row, "x")
        for row in actual
    )
    assert score_quality(create_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0), ([(0, 0), (0, 1)], 0.5)],
)
def test_degenerate_labels(spark, labels, score):
    docs_df = create_df(spark, [(0, GOOD_TEXTS[0])])
    model = fit_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert score_quality(docs_df, model).first().score == pytest.approx(score)


def test_warns_on_missing_class(spark):
    with pytest.warns(UserWarning, match=r"quality \[0\]"):
        fit_quality_model(
            create_df(spark, [(0, GOOD_TEXTS[0])]),
            create_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA),
        )
