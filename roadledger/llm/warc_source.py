"""The ``warc`` data source: read and write web archives on any file system Arrow supports."""

import json
import math
import operator
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.warc_records import (
    HEADER_FIELDS,
    format_record,
    gzip_member,
    read_records,
)
from roadledger.sources.files import Location

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
HEADER_SCHEMA = (
    f"file string, {', '.join(f'{column} string' for column in HEADER_FIELDS)}, "
    "content_length long, headers map<string, string>"
)
SCHEMA = f"{HEADER_SCHEMA}, http_head string, payload binary"

_PARTITION_BYTES = 128 << 20
_ENTRY_BYTES = 256 << 10
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1024
_PART_FILE_PATTERN = re.compile(r"part-[0-9a-f]{32}\.warc(\.gz)?")
_MANIFEST_PREFIX = "_manifest-"
_OFFSETS_SUFFIX = ".offsets"
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a directory.

    Predicates on header columns are pushed down, so the reader skips non-matching records' blocks.
    ``headers`` holds all fields, keyed by lower-case name. The block of an HTTP record is split into
    ``http_head`` and ``payload``, as transferred; if ``payloads`` is false, no block is decoded. An
    empty directory returns no rows, and a corrupt file raises an error that includes its path.

    The ``partition_bytes`` option caps the input size per task, and ``min_partitions`` (default:
    the number of cores) sets the parallelism for smaller inputs. A file is splittable only if it has
    a ``<file>.offsets`` index of record offsets, which `write_warc` creates; others are read whole.
    """
    options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    reader = (
        _register_source(spark)
        .read.format("warc")
        .schema(SCHEMA if payloads else HEADER_SCHEMA)
    )
    records = reader.options(**options).load(Location(spark, path).uri).where(where)
    # Spark 4.1 shares one reader among all queries on a loaded source, including its pushed filters.
    # A non-deterministic filter blocks further pushdown, so later filters can't leak across queries.
    return records.where("spark_partition_id() >= 0")


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append ``records``, in the schema returned by `read_warc`, to the directory ``path``.

    Fields for missing or null columns are omitted. The ``file_bytes`` option sets the size at which
    a task rolls over to a new file, ``entry_bytes`` the spacing of split points in the offset
    index, and ``level`` the gzip compression level (0 writes uncompressed files).
    """
    location = Location(_register_source(records.sparkSession), path)
    records.write.format("warc").options(**options).mode("append").save(location.uri)


class WarcSource(ds.DataSource):
    """Data source that exposes web archives as a table with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


@dataclass(frozen=True)
class _FileSplit:
    """A byte range of a file. Unless ``is_whole``, readers round both ends up to indexed offsets."""

    path: str
    start: int
    stop: int
    is_whole: bool

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(ds.DataSourceReader):
    """Reader that applies pushed-down filters to each record's header before reading its block."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._uri = options["path"]
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = int(options.get("partition_bytes", _PARTITION_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self._filters = [
            filter_ for filter_ in filters if _build_header_predicate(filter_)
        ]
        return [filter_ for filter_ in filters if not _build_header_predicate(filter_)]

    def partitions(self) -> list[ds.InputPartition]:
        """Split the indexed files, then bin-pack all splits into partitions, largest first."""
        archives = _list_archives(self._uri)
        bytes_per_task = math.ceil(
            sum(file.size for file, _ in archives) / self._min_partitions
        )
        max_bytes = min(self._partition_bytes, max(bytes_per_task, _ENTRY_BYTES))
        splits = []
        for file, has_offsets in archives:
            n_splits = max(1, math.ceil(file.size / max_bytes)) if has_offsets else 1
            split_points = (file.size * i // n_splits for i in range(n_splits + 1))
            splits += [
                _FileSplit(file.path, *bounds, n_splits == 1)
                for bounds in pairwise(split_points)
            ]

        split_groups, group_bytes = [[]], 0
        for split in sorted(
            splits, key=lambda split: (-split.size, split.path, split.start)
        ):
            if split_groups[-1] and group_bytes + split.size > max_bytes:
                split_groups.append([])
                group_bytes = 0
            split_groups[-1].append(split)
            group_bytes += split.size
        return [ds.InputPartition(group) for group in split_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(self._records, partition.value))
        for batch in _batch_by_size(records, _BATCH_BYTES, _size_in_memory):
            yield pa.RecordBatch.from_pylist(list(batch), self._schema)

    def _records(self, split: _FileSplit) -> Iterator[dict]:
        predicates = [_build_header_predicate(filter_) for filter_ in self._filters]
        include_blocks = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        fs = _resolve_uri(self._uri)[0]

        def matches_filters(header: dict) -> bool:
            return all(predicate(header) for predicate in predicates)

        with fs.open_input_file(split.path) as file:
            try:
                start, stop = _record_range(fs, split, file.size())
                file.seek(start)
                for record in read_records(file, matches_filters, include_blocks, stop):
                    yield record | {"file": split.path}
            except (EOFError, OSError, ValueError, zlib.error) as error:
                raise OSError(
                    f"cannot read the archive {split.path}: {error}"
                ) from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that creates separate files per task attempt and lists committed ones in a manifest.

    Readers ignore the uncommitted files of failed attempts, so writes are atomic.
    """

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("level", 4))
        self._file_bytes = int(options.get("file_bytes", _PARTITION_BYTES))
        self._entry_bytes = int(options.get("entry_bytes", _ENTRY_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, directory = _resolve_uri(self._uri)
        fs.create_dir(directory)
        slices = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        file_names = []
        for file_records in _batch_by_size(records, self._file_bytes, len):
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            path = f"{directory}/{file_names[-1]}"
            offsets = []
            with fs.open_output_stream(path, None, 1 << 20) as file:
                for chunk in _batch_by_size(file_records, self._entry_bytes, len):
                    offsets.append(file.tell())
                    file.writelines(chunk)
            with fs.open_output_stream(path + _OFFSETS_SUFFIX) as file:
                file.write(json.dumps(offsets).encode())
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, directory = _resolve_uri(self._uri)
        manifest_name = f"{_MANIFEST_PREFIX}{uuid.uuid4().hex}.json"
        with fs.open_output_stream(f"{directory}/.{manifest_name}") as file:
            file.write(
                json.dumps(
                    [name for message in messages for name in message.names]
                ).encode()
            )
        fs.move(f"{directory}/.{manifest_name}", f"{directory}/{manifest_name}")

    def _encode(self, row: dict) -> bytes:
        fields = {field: row.get(column) for column, field in HEADER_FIELDS.items()}
        reserved_names = {"content-length", *map(str.lower, fields)}
        extra_headers = row.get("headers") or ()
        fields |= {
            name: value
            for name, value in extra_headers
            if name.lower() not in reserved_names
        }
        http_head = (
            "" if row.get("http_head") is None else f"{row['http_head']}\r\n\r\n"
        )
        record = format_record(
            fields, http_head.encode("latin-1") + (row.get("payload") or b"")
        )
        return gzip_member(record, self._level) if self._level else record


def _register_source(spark: SparkSession) -> SparkSession:
    spark.conf.set(PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcSource)
    return spark


def _resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        re.sub(r"^file:(//)?", "", re.sub(r"^s3[an]:", "s3:", uri))
    )


def _list_archives(uri: str) -> list[tuple[arrow_fs.FileInfo, bool]]:
    """Return the files to read and whether each has an offset index."""
    fs, path = _resolve_uri(uri)
    if (file_info := fs.get_file_info(path)).is_file:
        return [(file_info, fs.get_file_info(path + _OFFSETS_SUFFIX).is_file)]
    entries = fs.get_file_info(arrow_fs.FileSelector(path, recursive=True))
    files = [entry for entry in entries if entry.is_file]
    committed = set()
    for manifest in (
        file for file in files if file.base_name.startswith(_MANIFEST_PREFIX)
    ):
        with fs.open_input_stream(manifest.path) as stream:
            committed.update(json.loads(stream.read()))
    paths = {file.path for file in files}
    return [
        (file, file.path + _OFFSETS_SUFFIX in paths)
        for file in files
        if file.base_name.endswith((".warc", ".warc.gz"))
        and (
            file.base_name in committed
            or not _PART_FILE_PATTERN.fullmatch(file.base_name)
        )
    ]


def _record_range(
    fs: arrow_fs.FileSystem, split: _FileSplit, file_size: int
) -> tuple[int, ...]:
    """Return a split's record-aligned byte range. Adjacent splits resolve to the same boundary."""
    if split.is_whole:
        return split.start, split.stop
    with fs.open_input_stream(split.path + _OFFSETS_SUFFIX) as stream:
        offsets = sorted({0, *json.loads(stream.read()), file_size})
    if offsets[-1] > file_size:
        raise EOFError("the file ends before its last listed record")
    return tuple(
        offsets[bisect_left(offsets, bound)] for bound in (split.start, split.stop)
    )


def _build_header_predicate(filter_: ds.Filter) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a three-valued header predicate, or return None if Spark must apply it."""
    if isinstance(filter_, ds.Not):
        predicate = _build_header_predicate(filter_.child)
        return predicate and (
            lambda row: None if (result := predicate(row)) is None else not result
        )
    column, *nested = filter_.attribute
    if nested or column not in (*HEADER_FIELDS, "content_length"):
        return None
    if isinstance(filter_, (ds.IsNull, ds.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(filter_, ds.IsNull)
    if (compare := _COMPARISONS.get(type(filter_))) is None:
        return None
    return lambda row: (
        None if row[column] is None else compare(row[column], filter_.value)
    )


def _batch_by_size(
    items: Iterable, target_size: int, size_fn: Callable
) -> Iterator[Iterator]:
    """Lazily batch ``items``, ending each batch once its total size is at least ``target_size``."""
    items = iter(items)

    def iter_batch(first) -> Iterator:
        remaining = target_size
        for item in chain([first], items):
            yield item
            if (remaining := remaining - size_fn(item)) <= 0:
                return

    return map(iter_batch, items)


def _size_in_memory(record: dict) -> int:
    return _RECORD_OVERHEAD + len(record.get("payload", b""))
