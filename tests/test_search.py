"""Tests for multi-key lookups using predicate pushdown and partition pruning."""

from datetime import timedelta

import pytest

from roadledger import Changes, Dataset, Output
from roadledger.sources.search import MAX_RANGES, MAX_VALUES, build_pushdown_filter
from tests.support import tables as make
from tests.support.compare import assert_same_rows
from tests.support.faults import count_scanned_rows


def load_dataset(data: Dataset, out_dir: str, **tables) -> Dataset:
    Output(data.spark, out_dir).commit(Changes(replace=tables), "load", base=data.files)
    return Dataset(data.spark, out_dir)


@pytest.mark.parametrize(
    "value",
    [
        "xxhash64(id)",
        "concat(chr(id % 250), 'è🚚', id)",
        "date_add(DATE '1969-01-01', int(id * 3))",
        "timestampadd(MILLISECOND, int(id * id * 100), TIMESTAMP_NTZ '2022-03-27 01:00')",
    ],
)
def test_pushdown_filter_matches_all_non_null_keys_within_range_limit(spark, value):
    keys_df = spark.range(MAX_VALUES + 500).selectExpr(
        f"IF(id = 7, NULL, {value}) AS key"
    )
    predicate = build_pushdown_filter(keys_df, "key", "key")
    assert 0 < predicate.count(">=") <= MAX_RANGES
    assert keys_df.filter(predicate).count() == MAX_VALUES + 499


def test_pushdown_filter_for_empty_keys_matches_no_rows(spark):
    assert (
        spark.range(9)
        .filter(build_pushdown_filter(spark.range(0), "id", "id"))
        .isEmpty()
    )


def test_large_batch_with_outlier_key_scans_small_fraction_of_table(
    spark, dataset, out_dir
):
    contracts_df = spark.range(200_000, numPartitions=20).selectExpr(
        "id AS seq", "format_string('CON%07d', id) AS contract_id"
    )
    data = load_dataset(Dataset(spark, dataset()), out_dir, contracts=contracts_df)
    keys_df = contracts_df.filter("seq = 5 OR seq >= 190000 AND seq % 2 = 0").select(
        "contract_id"
    )
    candidates_df = data.candidates("contracts", keys_df)
    assert candidates_df.join(keys_df, "contract_id").count() == 5001
    assert count_scanned_rows(candidates_df) <= 20_000


def test_lookup_reads_only_matching_month_partitions(spark, dataset, out_dir):
    trips = [
        make.trip(1, make.DEFAULT_DEPART_TS + timedelta(31 * n)) for n in range(12)
    ]
    raw_data = Dataset(spark, dataset(trips=trips))
    keys_df = raw_data["trips"].filter("seq IN (2, 9)").select("depart_ts", "tax_code")
    candidates_df = load_dataset(raw_data, out_dir, trips=raw_data["trips"]).candidates(
        "trips", keys_df
    )
    assert len(candidates_df.inputFiles()) == 2
    for df in (candidates_df, raw_data.candidates("trips", keys_df)):
        assert_same_rows(df.select("seq"), [(2,), (9,)])
