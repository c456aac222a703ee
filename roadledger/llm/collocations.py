"""Collocation mining: find phrases whose parts co-occur far more often than they occur apart."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.inputs import read_table
from roadledger.llm.phrase_counts import count_phrases
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.session import PARTITIONS_SETTING, materialize

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
_RANK_ORDER = "score DESC, a DESC, phrase"


def mine_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return the highest-scoring collocations for each language."""
    docs = read_table(spark, data_dir, "documents")
    collocations = find_collocations(docs, max_words, min_count, subsumed_percent)
    return select_top_collocations(collocations, per_language).select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def find_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, subsumed_percent: int = 50
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the counts ``l`` and ``r`` of its left and
    right parts, the language's total word count ``n``, and ``score``: a * a / (l * r) in exact
    millionths, rounded down. Each phrase uses its lowest-scoring split, with ties going to the
    earliest. ``n_left`` and ``n_right`` count its one-word extensions that are also candidates.

    A phrase is dropped if a longer candidate accounts for at least ``subsumed_percent`` of its
    occurrences. See `count_phrases` for how edge cases are counted. Empty input yields no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    # Subphrases of a frequent phrase are also frequent, so this table has every count scoring needs.
    counts = materialize(count_phrases(docs, max_words, min_count))
    splits = counts.filter("n_words > 1").selectExpr(
        *_PHRASE_KEY,
        "n_words",
        "count AS a",
        "explode(sequence(1, n_words - 1)) AS cut",
    )
    splits = define(
        splits,
        l_part="substring_index(phrase, ' ', cut)",
        r_part="substring_index(phrase, ' ', cut - n_words)",
    )
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    scored = _select_weakest_split(splits, counts).join(
        _summarize_extensions(splits), _PHRASE_KEY, "left"
    )
    filtered = scored.filter(
        f"(100 * most_extended >= {subsumed_percent} * a) IS NOT TRUE"
    )
    return skew_safe_join(
        filtered.fillna(0, ["n_left", "n_right"]), totals, ["lang"], "inner"
    ).select(*_PHRASE_KEY, "a", "l", "r", "n", "score", "n_left", "n_right")


def select_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top collocations by score, count and UTF-8 order, with a ``rank``.

    A first pass takes the top rows per hash bucket, so no single task ranks an entire language.
    """
    n_buckets = int(collocations.sparkSession.conf.get(PARTITIONS_SETTING))
    for partition_by in (f"lang, pmod(xxhash64(phrase), {n_buckets})", "lang"):
        rank_expr = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {_RANK_ORDER})"
        )
        collocations = define(collocations, rank=rank_expr).filter(
            f"rank <= {per_language}"
        )
    return define(collocations, rank="bigint(rank)")


def _select_weakest_split(splits: DataFrame, counts: DataFrame) -> DataFrame:
    for side in "lr":
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = skew_safe_join(splits, part_counts, ["lang", f"{side}_part"], "inner")
    to_decimal = "CAST({} AS DECIMAL(38))".format
    scored = define(
        splits,
        score=f"({to_decimal('a')} * a * {SCORE_SCALE}) DIV ({to_decimal('l')} * r)",
    )
    weakest = summarize(scored, _PHRASE_KEY, weakest="min(struct(score, cut, a, l, r))")
    return weakest.select(*_PHRASE_KEY, "weakest.*")


def _summarize_extensions(splits: DataFrame) -> DataFrame:
    """Count each phrase's one-word extensions among the candidates and take their highest frequency.

    That frequency is an upper bound for every longer candidate that contains the phrase.
    """
    subphrases = splits.filter("n_words > 2").selectExpr(
        "lang",
        "a",
        "stack(2, r_part, cut, 0, l_part, 0, n_words - cut) AS (phrase, before, after)",
    )
    return summarize(
        subphrases.filter("before + after = 1"),
        _PHRASE_KEY,
        n_left="sum(before)",
        n_right="sum(after)",
        most_extended="max(a)",
    )
