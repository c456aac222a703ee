"""Turn raw documents into training token IDs: filter, clean, deduplicate, decontaminate, tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages but the last preserve the input schema. Every stage
processes texts of any length without truncation, returns empty output for empty input, and passes
extra columns through; only the last stage overwrites those that share a name with its own columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.boilerplate import remove_boilerplate
from roadledger.llm.decontamination import remove_contamination
from roadledger.llm.frames import original_text, restore_columns, stash_columns
from roadledger.llm.inputs import read_table, compute_tables_signature
from roadledger.llm.minhash import MinHashConfig
from roadledger.llm.near_duplicates import drop_near_duplicates
from roadledger.llm.pieces import encode_pieces, load_model
from roadledger.llm.quality import fit_quality_model, score_quality
from roadledger.sources.output import Changes, Output

# A document is treated as a copy if common lines make up more than half of it.
MAX_BOILERPLATE_RATIO = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop rows it rejects.

    Null and blank texts are rejected. Each row is scored independently, regardless of its ID.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return restore_columns(
        score_quality(stash_columns(docs), model).filter("predicted = 1")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, without dropping any rows.

    An article copied by many sources is not boilerplate, and is left for the next stage to
    deduplicate. Edited copies can make its lines look like boilerplate, so a text of any length is
    left unchanged if the fraction removed would reach the near-duplicate similarity threshold.
    Null and empty texts are unchanged, and a null source is not counted as a source.
    """
    stashed_df = stash_columns(docs, "doc_id", "source")
    stripped_df = remove_boilerplate(stashed_df, frame_share=MAX_BOILERPLATE_RATIO)
    original_length = F.length(original_text())
    stripped_length = F.length("text")
    is_copy = (
        original_length - stripped_length >= original_length * MinHashConfig().threshold
    )
    text = F.when(is_copy, original_text()).otherwise(F.col("text"))
    return _update_char_counts(restore_columns(stripped_df.withColumn("text", text)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Rows with no words or a null ID are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Each row is cleaned independently. Null and empty texts are unchanged.
    """
    return _update_char_counts(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, the token count and whether the IDs round-trip.

    No rows are dropped. Null and empty texts produce no tokens.
    """
    return encode_pieces(docs, load_model()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is committed as a Parquet table in ``out_dir`` (by default a new subdirectory of the
    shared directory), and its scratch tables are then cleared. An interrupted run resumes after the
    last committed stage.
    """
    output, docs = Output(spark, out_dir), read_table(spark, sf_dir, "documents")
    input_signature = compute_tables_signature(
        spark, sf_dir, "documents", "labels", "benchmark"
    )
    for step, (name, stage) in enumerate(STAGES):
        output.commit_once(
            lambda: Changes({name: stage(spark, docs, sf_dir)}), input_signature, step
        )
        docs = output.read(name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
