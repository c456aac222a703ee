"""Tests for parallel CSV record splitting. The malformed lines are synthetic test data."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from roadledger.operators.groups import GROUP_ROWS_SETTING
from roadledger.sources.exchange import import_table
from roadledger.sources.formats import read_table
from roadledger.sources.quoting import read_csv_records
from tests.support.compare import assert_same_rows
from tests.support.faults import own_calls

HEADER = "seq,waybill_id,tracking_id,weight,product_type"
FIELD_PATTERN = r'("([^"]|"")*"|[^",\n][^,\n]*|)'
is_record = re.compile(f"{FIELD_PATTERN}(,{FIELD_PATTERN})*").fullmatch


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session that splits files of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set(GROUP_ROWS_SETTING, "1000")
    return session


def split_records_sequentially(lines: list[str]):
    """Yield ``(text, is_valid)`` pairs, using the fewest lines that form each valid record.

    A line that does not start a valid record is yielded on its own as invalid.
    """
    start = 0
    while start < len(lines):
        text, stop = lines[start], start + 1
        while not is_record(text) and is_record(f'{text}"') and stop < len(lines):
            text, stop = f"{text}\n{lines[stop]}", stop + 1
        yield (text, True) if is_record(text) else (lines[start], False)
        start = stop if is_record(text) else start + 1


def test_parallel_split_matches_sequential_split_on_random_quoting(
    splitting_spark, tmp_path
):
    rng, expected = random.Random(1), []
    tokens = ['"', ",", "a", "\n", '","', '\n"']
    for file_index, size in enumerate([20_000, 0, 1, 30, 30, 30]):
        text = "".join(rng.choices(tokens, [3, 2, 3, 4, 1, 1], k=size))
        (tmp_path / f"{file_index}.csv").write_text(text)
        expected += [
            record
            for record in split_records_sequentially(text.split("\n"))
            if record[0]
        ][1:]
    assert_same_rows(
        read_csv_records(splitting_spark, str(tmp_path)).drop("file"), expected
    )


def test_multiline_file_with_unclosed_quote_is_read_in_parallel(
    splitting_spark, tmp_path
):
    texts = ["plain", 'two\n"lines",\n', "\n"] * 200 + ["long\n" * 1000]
    escaped = (text.replace('"', '""') for text in texts)
    lines = [f'{seq},W,T,5,"{text}"' for seq, text in enumerate(escaped)]
    lines.insert(300, '999,W,T,5,"stray')
    path = tmp_path / "lots.csv"
    path.write_text("\r\n".join([HEADER, *lines]), newline="")
    with own_calls("roadledger.sources.quoting._read_lines") as scans:
        parsed_df, malformed_df = import_table(
            splitting_spark, str(path), "lots", "csv"
        )
    assert_same_rows(parsed_df.select("seq", "product_type"), enumerate(texts))
    assert_same_rows(malformed_df.select("line"), [(lines[300],)])
    assert scans[0].selectExpr("spark_partition_id()").distinct().count() >= 8
    with pytest.raises(PySparkException, match="stray quote"):
        read_table(splitting_spark, str(path), "lots", "csv").collect()
