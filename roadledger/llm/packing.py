"""Pack documents into fixed-length training sequences, splitting only those that are too long.

The whole corpus is packed in one best-fit decreasing run, so no capacity is wasted at partition
boundaries. Only the length histogram, at most one row per length, is collected to the driver.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.batches import apply_arrow_kernel, to_utf8_bytes
from roadledger.llm.best_fit import PackingPlan
from roadledger.llm.inputs import read_table
from roadledger.llm.token_ids import ID_TYPE, VOCABULARY, TokenIdEncoder
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import summarize

CAPACITY = 4096
END_OF_DOCUMENT = 1

_PIECES_SCHEMA = "pieces array<struct<piece int, start long, length long, ids binary>>"
_POSITION_COLUMNS = ["sequence_id", "offset"]


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = CAPACITY,
    vocabulary: str = VOCABULARY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Assign each document piece a position in a training sequence and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_documents(docs, TokenIdEncoder(vocabulary), capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def split_documents(
    docs: DataFrame,
    tokenizer: TokenIdEncoder,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and
    ``ids`` in the binary format of `TokenIdEncoder`. A null or empty text gives one piece
    containing only ``end_id``. Rows are split independently, including duplicates and rows with a
    null id. Empty input gives empty output; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    id_size = ID_TYPE.itemsize
    end_marker = end_id.to_bytes(id_size, "little")
    stride = capacity * id_size

    def split_ids(ids: bytes) -> list[tuple]:
        chunks = (ids[start : start + stride] for start in range(0, len(ids), stride))
        return [
            (i, i * capacity, len(chunk) // id_size, chunk)
            for i, chunk in enumerate(chunks)
        ]

    # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[tuple]:
        return [
            (split_ids(ids + end_marker),)
            for ids in broadcast_tokenizer.value.encode(texts)
        ]

    encoded = apply_arrow_kernel(
        docs.select("doc_id", "text"), encode_batch, _PIECES_SCHEMA, to_utf8_bytes()
    )
    return encoded.select("doc_id", F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces are assigned longest first to the sequence with the least remaining space that fits them.
    Sequences are numbered from 0 and filled from offset 0 without gaps. Ties in length are broken
    by row hash, which mixes the sources and is independent of partitioning. Frequent lengths are
    ranked in slices to handle skew.

    Duplicate rows each get a position. A null or out-of-range length raises ValueError. Empty input
    gives empty output; other columns pass through unless an added column has the same name.
    """
    rows = pieces.drop(*_POSITION_COLUMNS).select(F.struct("*").alias("row"))
    rows = rows.selectExpr(
        "row",
        "bigint(coalesce(row.length, 0)) AS length",
        "xxhash64(row) AS draw",
        "monotonically_increasing_id() AS copy",
    )
    groups = ordered_groups(rows, ["length"], ["draw", "copy"])
    # Collecting capacity + 1 rows is enough to detect an out-of-range length.
    histogram = summarize(groups.rows, ["length"], n="count(*)").take(capacity + 1)
    plan = PackingPlan(dict(histogram), capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(lengths.to_numpy(), ranks.to_numpy()), _POSITION_COLUMNS
        )

    ranked = groups.running(rank=earlier("count")).rows
    return ranked.withColumn("place", assign_positions("length", "rank")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``pieces``.

    The pieces define the attention mask boundaries. Group size is bounded by the capacity.
    """
    sorted_parts = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    )
    return summarize(packed, ["sequence_id"], parts=sorted_parts).selectExpr(
        "sequence_id",
        "aggregate(parts, binary(''), (ids, part) -> ids || part.ids) AS ids",
        "transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.piece)) AS pieces",
    )
