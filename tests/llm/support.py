"""Test corpus generators and assertion helpers. All text is synthetic."""

import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.crosscheck import load_crosscheck_query

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tu sa vor pe dri nu zé bö".split()
_STOPWORDS = "the of and to in is that a".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about 25% of the words are English stopwords."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOPWORDS) if rng.random() < 0.25 else word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.1))
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_df(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to the sentinel ``mine``, using ``names`` plus some edge-case names."""
    sentinel_cols = (
        F.lit("mine").alias(name) for name in (*names, "work___", "whole_row", "a.b c")
    )
    return df.select("*", *sentinel_cols)


def preserves_conflicting_columns(row, *names: str) -> bool:
    return all(
        row[name] == "mine" for name in (*names, "work___", "whole_row", "a.b c")
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_sample_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def assert_equals_sql(df: DataFrame, job: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_crosscheck_query(job))
        assert df.columns == expected.columns
        assert Counter(map(tuple, df.collect())) == Counter(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(sets: dict[int, set], threshold) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, comparing all pairs.

    Two non-empty sets are connected if their Jaccard similarity is at least ``threshold``.
    """
    components = {key: {key} for key in sets}
    for left_key, left_set in sets.items():
        for right_key, right_set in sets.items():
            if left_set and right_key not in components[left_key]:
                if len(left_set & right_set) >= threshold * len(left_set | right_set):
                    merged = components[left_key] | components[right_key]
                    components.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in components.items()}


def generate_near_duplicates(n_variants: int, n_copies: int, n_own: int) -> list[str]:
    """Generate ``n_copies`` of each page variant, replacing one word in every copy.

    Each variant has 300 shared words and ``n_own`` unique words.
    """
    shared_words = [f"w{i}" for i in range(300)]
    pages = [
        " ".join(shared_words + [f"v{variant}w{i}" for i in range(n_own)])
        for variant in range(n_variants)
    ]
    return [
        replace_random_words(pages[n % n_variants], 1, seed=n)
        for n in range(n_variants * n_copies)
    ]
