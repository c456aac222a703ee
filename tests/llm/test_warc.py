"""The WARC data source and the page archive built on it. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from roadledger.llm.archive import archive_pages, list_pages, build_page_records
from roadledger.llm.frames import BROADCAST_ROWS_SETTING
from roadledger.llm.warc_records import format_record, gzip_member, read_records
from roadledger.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from tests.llm.support import (
    assert_equals_sql,
    create_df,
    get_executed_plan,
    get_sample_dir,
    with_conflicting_columns,
)
from tests.support.faults import get_file_mtimes

PAGE_SCHEMA = "page_id long, url string, html string"
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Note: folded\r\n\tline\r\nContent-Type: application/http; msgtype=response\r\n"
    b"Content-Length: 33\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "ftp://b.example/"}, b"\0\xff"
    ),
]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "sized.warc.gz": b"".join(gzip_member(record, 4) for record in RECORDS),
}


@pytest.fixture
def archives(tmp_path):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def parse_warc(
    content: bytes, predicate=lambda record: True, blocks=True
) -> list[dict]:
    return list(read_records(io.BytesIO(content), predicate, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_parse_identically_and_raise_on_truncation(layout):
    records = parse_warc(LAYOUTS[layout])
    assert [record["payload"] for record in records] == [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        b"\0\xff",
    ]
    assert records[1]["headers"]["note"] == "folded line"
    assert (
        parse_warc(LAYOUTS[layout], lambda record: record["record_type"] == "resource")
        == records[2:]
    )
    for blocks in (True, False):
        with pytest.raises(EOFError):
            parse_warc(LAYOUTS[layout][:-5], blocks=blocks)


def test_skipped_payloads_are_not_decompressed():
    assert gzip.decompress(LAYOUTS["sized.warc.gz"]) == LAYOUTS["plain.warc"]
    block = bytes(random.Random(1).choices(b"abcdefgh", k=2_000_000))
    member = gzip_member(format_record({"WARC-Type": "conversion"}, block), 4)
    # Corrupt the end of the payload so that the reader fails only if it decompresses it.
    content = member[:-400_000] + b"\xff" * 400_000 + LAYOUTS["sized.warc.gz"]
    assert (
        len(parse_warc(content, lambda record: record["record_type"] != "conversion"))
        == 3
    )
    assert len(parse_warc(content, blocks=False)) == 4


def test_filtered_out_gzip_members_are_not_read():
    class ByteCountingStream(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            data = super().read(size)
            self.n_read += len(data)
            return data

    record = format_record(
        {"WARC-Type": "conversion"}, random.Random(1).randbytes(8_000_000)
    )
    content = gzip_member(record, 1) + LAYOUTS["sized.warc.gz"]
    stream = ByteCountingStream(content)
    records = read_records(
        stream, lambda row: row["record_type"] != "conversion", True, len(content)
    )
    assert len(list(records)) == 3 and stream.n_read < len(content) / 10


@pytest.mark.parametrize("level", [0, 4])
def test_single_file_is_split_across_partitions(spark, tmp_path, level):
    rng = random.Random(1)
    rows = [
        (str(n), rng.randbytes(900_000 if n == 7 else rng.randrange(8000)))
        for n in range(400)
    ]
    records_df = create_df(spark, rows, "record_id string, payload binary").coalesce(1)
    write_warc(records_df, str(tmp_path), level=level, entry_bytes=20_000)
    (file,) = tmp_path.glob("*.warc.gz" if level else "*.warc")
    for path, options in [
        (tmp_path, {"min_partitions": 6}),
        (file, {"partition_bytes": 200_000}),
    ]:
        actual = read_warc(spark, str(path), **options)
        actual = actual.selectExpr(
            "record_id", "payload", "spark_partition_id() AS task"
        ).collect()
        assert sorted((row.record_id, bytes(row.payload)) for row in actual) == sorted(
            rows
        )
        assert len({row.task for row in actual}) >= 4


def test_reader_packs_files_into_partitions_and_pushes_down_header_filters(
    spark, archives
):
    (archives / f"part-{'0' * 32}.warc.gz").write_bytes(b"left by a failed attempt")
    schema = StructType.fromDDL(SCHEMA)
    for max_bytes, expected_sizes in [(1, [1, 1, 1, 1]), (10**6, [4])]:
        reader = WarcReader(
            {"path": str(archives), "partition_bytes": max_bytes}, schema
        )
        assert [
            len(partition.value) for partition in reader.partitions()
        ] == expected_sizes
    header_filter = ds.EqualTo(("record_type",), "resource")
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters([header_filter, payload_filter]) == [payload_filter]
    assert sum(map(len, reader.read(reader.partitions()[0]))) == 4


@pytest.mark.parametrize(
    "condition, n_records",
    [
        ("record_type IN ('response', 'resource') AND content_length > 2", 1),
        ("NOT startswith(target_uri, 'http') AND length(payload) > 0", 1),
        ("target_uri IS NULL", 1),
    ],
)
def test_header_filters_are_fully_pushed_down(spark, archives, condition, n_records):
    records_df = read_warc(spark, str(archives), condition)
    assert len(records_df.collect()) == n_records * len(LAYOUTS)
    assert not re.search(
        "Filter .*(record_type|target_uri|content_length)",
        get_executed_plan(records_df),
    )


def test_filters_do_not_leak_between_queries(spark, archives):
    records_df = read_warc(spark, str(archives), "content_length > 0")
    filtered_dfs = [
        records_df.filter(records_df.record_type == kind)
        for kind in ("response", "resource")
    ]
    assert (
        filtered_dfs[0].union(filtered_dfs[1]).select("record_type").distinct().count()
        == 2
    )
    assert records_df.count() == 2 * len(LAYOUTS)


def test_sample_matches_reference_sql(spark):
    assert_equals_sql(
        archive_pages(spark, get_sample_dir()), "archive_pages", get_sample_dir()
    )


def test_rerun_does_not_rewrite_archive(spark, out_dir):
    first_run_rows = Counter(archive_pages(spark, get_sample_dir(), out_dir).collect())
    first_run_files = get_file_mtimes(out_dir), sorted(Path(out_dir).rglob("*.warc.gz"))
    assert (
        Counter(archive_pages(spark, get_sample_dir(), out_dir).collect())
        == first_run_rows
    )
    assert all(first_run_files)
    assert (
        get_file_mtimes(out_dir),
        sorted(Path(out_dir).rglob("*.warc.gz")),
    ) == first_run_files


@pytest.mark.parametrize("min_bytes, level", [(0, 4), (1, 0)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, level):
    session = spark.newSession()
    archive_dir = str(tmp_path / "a folder")
    session.conf.set(BROADCAST_ROWS_SETTING, str(level))
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = "x" * 6_000_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nWARC-Type: b", warc_like_html),
        (4, "ü", long_html),
    ]
    rows += [
        (None, "u", warc_like_html),
        (9, "u", warc_like_html),
        (9, "u", warc_like_html),
    ]
    pages_df = with_conflicting_columns(
        create_df(session, rows, PAGE_SCHEMA), "sha1", "payload", "original"
    )
    write_warc(
        build_page_records(pages_df, min_bytes),
        archive_dir,
        level=level,
        file_bytes=500,
    )

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {1: None if min_bytes else 2, 3: 9}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected[page_id, len(payload), digest, record_type, original_id] += 1
    assert Counter(map(tuple, list_pages(session, archive_dir).collect())) == expected


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(
        build_page_records(create_df(spark, [], PAGE_SCHEMA)), str(tmp_path / "empty")
    )
    assert list_pages(spark, str(tmp_path / "empty")).collect() == []
