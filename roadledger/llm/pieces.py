"""Encode documents as SentencePiece token ids and decode them back to text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_utf8_bytes
from roadledger.llm.inputs import read_table, resolve_vocabulary_path
from roadledger.llm.unigram import UnigramModel

VOCABULARY = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trips boolean"


def tokenize_documents(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Encode each document as token ids and check that they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, load_model(vocabulary)).drop("text")


def load_model(vocabulary: str = VOCABULARY) -> UnigramModel:
    """Build the vocabulary trie once for reuse by all tasks. It takes a few megabytes."""
    return UnigramModel(resolve_vocabulary_path(vocabulary))


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to ``text``).

    Rows are encoded independently and without truncation, so duplicates get the same ids. An empty
    text gives an empty array and a null text gives null; both have 0 tokens. Empty input gives
    empty output; other columns pass through unless an added column has the same name.
    """

    def encode_batch(texts):
        ids = model.encode(texts)
        decoded = pa.array(model.decode(ids), pa.string()).cast(texts.type)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).fill_null(0),
            "round_trips": pc.equal(decoded, texts).fill_null(True),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return apply_arrow_kernel(docs, encode_batch, _ENCODED_SCHEMA, to_utf8_bytes())


def decode_pieces(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``. See `UnigramModel.decode` for how any id is handled."""

    def decode_batch(ids):
        return [(text,) for text in model.decode(ids)]

    return apply_arrow_kernel(df, decode_batch, "text string", F.col("token_ids"))
