"""Bloom filter prefiltering, to avoid shuffling rows that a transformation cannot affect.

Duplicates, orphans and rows to delete are usually a small fraction of a table. Their keys go into a
Bloom filter, stored as a small table of 64-bit words, and a broadcast join with it splits the rows
at scan time. The transformation then runs unchanged on the candidate rows only. The filter size is
capped; exceeding its capacity only adds false positives and never changes the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.text import any_of
from roadledger.operators.keys import define, summarize, union_all
from roadledger.session import materialize
from roadledger.sources.files import Location

# Inputs whose files total at most this many bytes skip prefiltering, as a full shuffle is faster.
PREFILTER_BYTES_SETTING = "spark.roadledger.siftBytes"
_DEFAULT_PREFILTER_BYTES = 8 << 20

MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 6


@dataclass(frozen=True)
class Sifted:
    """Rows split into candidates that may match a key (``suspects``) and the rest (``others``)."""

    suspects: DataFrame
    others: DataFrame | None = None

    def apply(
        self, func: Callable[[DataFrame], DataFrame], **defaults: str
    ) -> DataFrame:
        """Apply ``func`` to the candidates, set the ``defaults`` columns on the rest, and union them."""
        result_df = func(self.suspects)
        return (
            result_df
            if self.others is None
            else result_df.unionByName(define(self.others, **defaults))
        )


class Sieve:
    """A Bloom filter built from the ``hash`` column of a DataFrame."""

    def __init__(self, hashes_df: DataFrame):
        self._n_words = min(hashes_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, bitmask = self._place("hash")
        self._words = materialize(
            summarize(hashes_df, [f"{word_index} AS word"], bits=f"bit_or({bitmask})")
        )

    @classmethod
    def of_keys(cls, *key_dfs: DataFrame) -> "Sieve":
        """Build a filter using each full row of ``key_dfs`` as a key. The inputs are read twice."""
        return cls(
            union_all(_select_key_hashes(key_df, key_df.columns) for key_df in key_dfs)
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, *keys: Sequence[str]) -> "Sieve":
        """Build a filter of the duplicate values of ``keys``. Only hashes are shuffled."""
        counts_df = summarize(
            union_all(_select_key_hashes(df, key) for key in keys),
            ["hash"],
            n="count(*)",
        )
        return cls(materialize(counts_df.filter("n > 1").drop("n")))

    def split(self, df: DataFrame, *keys: Sequence[str]) -> Sifted:
        """Split ``df`` by whether the filter may contain any of ``keys``, given as SQL expressions.

        At least one part of one key must be a plain column.
        """
        probed_df, conditions = df, []
        for index, key in enumerate(keys):
            word_index, bitmask = self._place(_hash_expr(key))
            words_df = F.broadcast(self._words.toDF(f"_word_{index}", f"_bits_{index}"))
            probed_df = probed_df.join(
                words_df, F.expr(f"{word_index} = _word_{index}"), "left"
            )
            conditions.append(f"(~nvl(_bits_{index}, 0L) & {bitmask}) = 0")
        # Spark would push a later semi or anti join below a plain filter and shuffle all rows.
        # It cannot push a join below the generator that produces its join keys.
        key_cols = [name for name in df.columns if any(name in key for key in keys)]
        generator_expr = f"inline(IF({any_of(conditions)}, array(struct({', '.join(key_cols)})), NULL))"
        candidates_df = probed_df.selectExpr(
            *df.drop(*key_cols).columns, generator_expr
        )
        unmatched_df = probed_df.filter(f"NOT {any_of(conditions)}")
        return Sifted(candidates_df.select(df.columns), unmatched_df.select(df.columns))

    def _place(self, key_hash: str) -> tuple[str, str]:
        """Return SQL for the word index of a hash and the mask of its three bits in that word."""
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return (
            f"pmod(shiftright({key_hash}, 18), {self._n_words}L)",
            f"({' | '.join(bits)})",
        )


def should_prefilter(df: DataFrame, threshold_factor: float = 1) -> bool:
    """Return whether the input files exceed the size threshold, scaled by ``threshold_factor``."""
    spark = df.sparkSession
    threshold = (
        int(spark.conf.get(PREFILTER_BYTES_SETTING, str(_DEFAULT_PREFILTER_BYTES)))
        * threshold_factor
    )
    file_sizes = (
        Location(spark, unquote(path)).signature()[1] for path in df.inputFiles()
    )
    return any(total > threshold for total in accumulate(file_sizes))


def prefilter_rows(df: DataFrame, *key_dfs: DataFrame) -> Sifted:
    """Find candidates that match a full row of any of ``key_dfs``. May include false positives."""
    # Types must match, as equal values of different types can hash differently.
    if all(
        set(key_df.dtypes) <= set(df.dtypes) for key_df in key_dfs
    ) and should_prefilter(df):
        return Sieve.of_keys(*key_dfs).split(
            df, *(key_df.columns for key_df in key_dfs)
        )
    return Sifted(df)


def find_duplicate_candidates(df: DataFrame, *keys: Sequence[str]) -> Sifted:
    """Find candidates that share any of ``keys`` with another row. May include false positives."""
    return (
        Sieve.of_repeats(df, *keys).split(df, *keys)
        if should_prefilter(df)
        else Sifted(df)
    )


def find_missing_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Materialize and return the distinct values of ``on`` that have no match in ``lookup_df``."""
    joined_df = (
        df.select(*on)
        .distinct()
        .join(define(lookup_df, _found="true"), list(on), "left")
    )
    return materialize(joined_df.filter("_found IS NULL").select(*on))


def _hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _select_key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"{_hash_expr(key)} AS hash")
