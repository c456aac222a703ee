"""Access to the input tables and vocabulary files used by the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.files import Location

VOCABULARY_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``conversations``, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_tables_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a signature string that is stable as long as the tables' files are unchanged."""
    return str(
        [Location(spark, f"{data_dir}/{name}.parquet").signature() for name in names]
    )


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving relative paths against ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ.get(VOCABULARY_FOLDER_VARIABLE, ""), name)
