"""Document quality classification by regularized quadratic discriminant analysis (Friedman 1989).

Each class is modeled as a Gaussian over transformed document-level statistics. These features need
no dictionary, so one model covers every language with whitespace-separated words.
"""

import math
import string
import warnings
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_bytes_list, to_utf8_bytes
from roadledger.llm.frames import broadcast_if_small
from roadledger.llm.inputs import read_table

CUTOFF = 0.7
POOLING = 0.5
SHRINKAGE = 0.1

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PUNCTUATION),
    "spaces": " \t",
    "line_breaks": "\n",
}
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
STATISTICS = (
    *_CHARACTER_CLASSES,
    "repeated_words",
    "commonest_word",
    "repeated_lines",
    "compressed_size",
    "word_length",
    "length",
)
_MIN_VARIANCE = 1e-4


def classify_quality(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Score the quality of every document, with a quarter of the labels held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model, cutoff)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian parameters of one class: prior, mean and lower Cholesky factor of the covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = (whitened**2).sum(axis=0)
        return (
            math.log(self.prior)
            - np.log(self.cholesky.diagonal()).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class densities of good and bad documents; None for a class with no training examples."""

    good: ClassDensity | None
    bad: ClassDensity | None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return P(good) per row: 1 if there were no bad examples, else 0 if no good ones."""
        if self.good is None or self.bad is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_joint(features) - self.bad.log_joint(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    pooled diagonal by ``shrinkage``. Only one row of aggregates per class is collected.

    Null ids and other labels are ignored, and a null text is treated as empty. Duplicate documents
    count each time, duplicate labels once, and a document with both labels counts for both classes.
    Warns if a class has no examples (e.g. empty input), as all texts then get the same score.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(valid_labels), "doc_id"
    )
    moments = _compute_class_moments(examples)
    if missing := sorted({0, 1} - moments.keys()):
        warnings.warn(
            f"no document has the quality {missing}: all texts score alike",
            stacklevel=2,
        )
    total = sum(count for count, _, _ in moments.values())
    pooled = sum(
        count / total * covariance for count, _, covariance in moments.values()
    )

    densities = {}
    for label, (count, mean, covariance) in moments.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + shrinkage * np.diag(
            pooled.diagonal() + _MIN_VARIANCE
        )
        densities[label] = ClassDensity(count / total, mean, np.linalg.cholesky(shrunk))
    return QualityModel(good=densities.get(1), bad=densities.get(0))


def score_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``cutoff``, else 0).

    The score depends only on the full text, so duplicate rows and identical texts score the same.
    A null, empty or blank text scores 0. Empty input gives empty output; other columns pass through
    unless an added column has the same name.
    """

    def score_batch(texts):
        texts = to_bytes_list(texts)
        scores = model.scores(
            np.array([compute_text_statistics(text) for text in texts])
        )
        scores[[not text.strip() for text in texts]] = 0
        return [(score, int(score >= cutoff)) for score in scores.tolist()]

    return apply_arrow_kernel(
        docs, score_batch, "score double, predicted int", to_utf8_bytes()
    )


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Return the ``STATISTICS`` feature vector of a text.

    Ratios are square-root transformed and sizes log transformed to bring them closer to normal.
    """
    size = max(len(text), 1)
    words = text.lower().split()
    lines = text.split(b"\n")
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    duplicate_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    ratios = [
        *_CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / size,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        duplicate_line_bytes / size,
        min(len(zlib.compress(text, 1)) / size, 1),
    ]
    return np.append(np.sqrt(ratios), np.log([size / n_words, size]))


def _compute_class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the count, feature mean and feature covariance for each ``quality`` label."""

    def extract_features(texts):
        return [(compute_text_statistics(text),) for text in to_bytes_list(texts)]

    n_features = len(STATISTICS)
    means = ", ".join(f"avg(x[{i}])" for i in range(n_features))
    pairs = combinations_with_replacement(range(n_features), 2)
    products = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in pairs)
    by_class = apply_arrow_kernel(
        examples, extract_features, "x array<double>", to_utf8_bytes()
    ).groupBy("quality")
    aggregates = by_class.agg(
        F.count("*"), F.expr(f"array({means})"), F.expr(f"array({products})")
    )

    moments = {}
    for label, count, mean, upper_triangle in aggregates.collect():
        gram = np.zeros((n_features, n_features))
        gram[np.triu_indices(n_features)] = gram.T[np.triu_indices(n_features)] = (
            upper_triangle
        )
        moments[int(label)] = count, np.array(mean), gram / count - np.outer(mean, mean)
    return moments
