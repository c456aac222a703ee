"""Running a Python kernel over a column of texts in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadledger.llm.frames import make_temp_column_name

SLICE_BYTES = 2 << 20


def to_utf8_bytes(column: str = "text") -> Column:
    """A string column as bytes, which reach Python without being decoded."""
    return F.col(column).cast("string").cast("binary")


def apply_arrow_kernel(
    rows: DataFrame,
    kernel: Callable[..., pa.StructArray | Sequence[tuple]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Set the columns of ``schema`` to ``kernel(*inputs)``, which gives one struct or tuple a row.

    The kernel gets Arrow arrays, sliced by the size of the first input. No other column leaves
    the JVM and nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch.flatten()[0]):
                yield pa.array(kernel(*batch[part].flatten()), arrow_type)

    # Unmarked, the kernel would run again for every filter on its result.
    once = F.arrow_udf(run, fields).asNondeterministic()
    name = make_temp_column_name(rows)
    packed = rows.withColumn(name, once(F.struct(*inputs)))
    return packed.withColumns(
        {field: F.col(name)[field] for field in fields.names}
    ).drop(name)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Cut binaries or lists into runs that exceed ``SLICE_BYTES`` by their last value at most."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    _, firsts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(values)])
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """The values of a binary array, with null read as empty."""
    return texts.fill_null(b"").to_pylist()


def utf8_char_start_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 ``data`` are the first of their character."""
    return (data & 0xC0) != 0x80
