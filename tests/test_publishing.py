"""Tests for job output, including its behaviour on reruns, failures and restarts."""

from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from roadledger import Changes, Dataset, Output
from roadledger.plans.admit import admit_vehicles
from roadledger.reports.views import (
    VIEWS_BY_ROLE,
    publish_audience_extracts,
    register_views,
)
from roadledger.sources.exchange import export_table, import_lots_csv, import_table
from roadledger.sources.files import Location
from roadledger.sources.monthly import archive_records, read_archive
from roadledger.sources.schema import RECORD_TABLES
from tests.support import tables as make
from tests.support.compare import assert_same_rows
from tests.support.faults import Stopped, get_file_mtimes


def test_multi_table_commit_is_atomic(spark, out_dir):
    Output(spark, out_dir).commit(
        Changes(replace={"a": spark.range(1), "b": spark.range(2)}), "first"
    )
    failing_df = spark.range(9).filter("assert_true(id < 5) IS NULL")
    with pytest.raises(PySparkException):
        Output(spark, out_dir).commit(
            Changes(replace={"a": failing_df}, append={"b": spark.range(7)}), "next"
        )
    output = Output(spark, out_dir)
    assert [output.read(name).count() for name in "ab"] == [1, 2]
    assert output.has_finished("first") and not output.has_finished("next")


def test_second_concurrent_writer_fails_to_commit(spark, out_dir):
    first_writer = Output(spark, out_dir)
    second_writer = Output(spark, out_dir)
    first_writer.commit(Changes(replace={"a": spark.range(1)}), "one")
    with pytest.raises(FileExistsError):
        second_writer.commit(Changes(replace={"a": spark.range(2)}), "other")
    assert Output(spark, out_dir).read("a").count() == 1


def test_rerun_writes_nothing_until_input_changes(spark, dataset, out_dir):
    data_dir = dataset(vehicles=[make.vehicle(1)])
    admit_vehicles(spark, data_dir, out_dir)
    initial_mtimes = get_file_mtimes(out_dir)
    assert admit_vehicles(spark, data_dir, out_dir).count() == 1
    assert get_file_mtimes(out_dir) == initial_mtimes
    admit_vehicles(spark, dataset(vehicles=[make.vehicle(1), make.vehicle(2)]), out_dir)
    assert Output(spark, out_dir).read("vehicles").count() == 2


@pytest.mark.runs(*(f"admit_{table}" for table in RECORD_TABLES))
def test_every_record_is_written_to_target_table_or_quarantine(run):
    accepted_seqs = {
        row.seq for row in run.rows if row.status in ("ACCEPTED", "WARNED")
    }
    assert_same_rows(
        run.output.read(run.job.removeprefix("admit_")).select("seq"),
        zip(accepted_seqs),
    )
    rejected_rows = [
        (row.seq, row.status) for row in run.rows if row.seq not in accepted_seqs
    ]
    assert_same_rows(
        run.output.read("quarantine").select("seq", "status"), rejected_rows
    )
    assert accepted_seqs and rejected_rows


def test_extracts_are_published_per_role_and_overwritten_on_rerun(
    spark, dataset, out_dir
):
    for n_vehicles in (2, 1):
        publish_audience_extracts(
            spark, dataset(vehicles=[*map(make.vehicle, range(n_vehicles))]), out_dir
        )
        assert (
            spark.read.parquet(f"{out_dir}/manager/available_vehicles").count()
            == n_vehicles
        )
    for role, reports in VIEWS_BY_ROLE.items():
        assert {path.name for path in Path(out_dir, role).iterdir()} == set(reports)


def test_entities_and_reports_can_be_queried_in_sql(spark, dataset):
    session = spark.newSession()
    register_views(
        Dataset(
            session, dataset(employees=[make.clerk(1)], sites=[make.office("O1", 4)])
        )
    )
    spare_capacity_df = session.sql(
        "SELECT capacity - headcount FROM offices JOIN office_headcount USING (office_id)"
    )
    assert_same_rows(spare_capacity_df, [(3,)])


def test_incremental_load_writes_only_partitions_with_new_keys(spark, dataset, out_dir):
    shipment_months = [("A", 1), ("B", 2), ("A", 3), ("C", 2), ("D", None)]
    shipments = [
        make.shipment(tracking_id, 1, month and datetime(2022, month, 1))
        for tracking_id, month in shipment_months
    ]
    shipments_df = Dataset(spark, dataset(shipments=shipments)).raw("shipments")
    archive_records(shipments_df.filter("seq <= 2"), out_dir, "shipments")
    first_mtimes = get_file_mtimes(out_dir)
    with pytest.raises(PySparkException):
        archive_records(
            shipments_df.filter("assert_true(seq < 5) IS NULL"), out_dir, "shipments"
        )
    assert get_file_mtimes(out_dir) == first_mtimes

    archive_records(shipments_df.filter("seq > 2"), out_dir, "shipments")
    second_mtimes = get_file_mtimes(out_dir)
    changed_partitions = {
        path.parents[1].name for path, _ in second_mtimes.items() ^ first_mtimes.items()
    }
    assert changed_partitions == {"data_month=2022-02", "data_month=unknown"}
    archive_records(shipments_df, out_dir, "shipments")
    assert get_file_mtimes(out_dir) == second_mtimes
    archived_df = read_archive(spark, out_dir, "shipments").select("seq", "data_month")
    assert_same_rows(
        archived_df, [(1, "2022-01"), (2, "2022-02"), (4, "2022-02"), (5, "unknown")]
    )


def test_load_interrupted_between_moves_is_recovered_before_next_load(
    spark, dataset, out_dir
):
    shipment_months = [("A", 1), ("B", 2), ("B", 3)]
    shipments = [
        make.shipment(tracking_id, 1, datetime(2022, month, 1))
        for tracking_id, month in shipment_months
    ]
    shipments_df = Dataset(spark, dataset(shipments=shipments)).raw("shipments")
    original_move_to = Location.move_to

    def move_january_only(source: Location, target: Location) -> None:
        if not source.uri.endswith("data_month=2022-01"):
            raise Stopped
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_january_only), pytest.raises(Stopped):
        archive_records(shipments_df.filter("seq <= 2"), out_dir, "shipments")
    assert read_archive(spark, out_dir, "shipments").count() == 1
    archive_records(shipments_df.filter("seq > 2"), out_dir, "shipments")
    assert_same_rows(
        read_archive(spark, out_dir, "shipments").select("seq"), [(1,), (2,)]
    )


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    malformed_cases = [
        ['2,W,T,5,"open'],
        ['2,"open,T,5,x'],
        ['2,W,T,5,"one', '2,W,T,5,"two'],
        [],
    ]
    trailing_cases = [
        ["3,W,T,5,c"],
        ['"3","W","T","5","c"', '4,W,T,5,"a', "", '9,W,T,5,""b"""'],
    ]
    for file_index, (malformed, trailing) in enumerate(
        product(malformed_cases, trailing_cases)
    ):
        lines = [
            "seq,waybill_id,tracking_id,weight,product_type",
            "1,W,T,5,a",
            *malformed,
            *trailing,
        ]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(lines) + "\n")
    parsed_df, malformed_df = import_table(spark, str(tmp_path), "lots", "csv")
    expected = [(1, "a"), (3, "c")] * 8 + [(4, 'a\n\n9,W,T,5,"b"')] * 4
    assert_same_rows(parsed_df.select("seq", "product_type"), expected)
    assert_same_rows(malformed_df.select("line"), zip(sum(malformed_cases, []) * 2))


def test_edge_case_strings_round_trip_through_csv(spark, dataset):
    # Synthetic strings that exercise CSV edge cases.
    texts = [
        '"',
        '""',
        'a"",b',
        "\\",
        '\\"',
        "\r",
        "\n",
        "a\r\nb",
        "\n\n",
        " ",
        " a\t",
        "#",
        "null",
        "007",
    ]
    texts += [
        "﻿a",
        "\x00",
        "a\x00b",
        " ",
        "🚚é",
        "a\uffffb",
        'x,"\n' * 50_000,
        "",
        None,
    ]
    lots = [
        make.lot(number, text, -number, product_type=text)
        for number, text in enumerate(texts, 1)
    ]
    expected = [
        (n, make.waybill_id(n), text or None, -n, text or None)
        for n, text in enumerate(texts, 1)
    ]
    assert_same_rows(import_lots_csv(spark, dataset(lots=lots)), expected)


# Synthetic test data with deliberately malformed lines.
@pytest.mark.parametrize(
    "file_format, good, bad",
    [
        (
            "csv",
            "seq,waybill_id,tracking_id,weight,product_type\n1,W,01,5,",
            ["2,W,T,heavy,x", "3,W"],
        ),
        (
            "json",
            '{"seq":1,"waybill_id":"W","tracking_id":"01","weight":5}',
            ['{"seq":"two"}', '{"seq":3,'],
        ),
    ],
)
def test_malformed_lines_are_quarantined(spark, tmp_path, file_format, good, bad):
    path = tmp_path / f"lots.{file_format}"
    path.write_text("\n".join([good, *bad]) + "\n")
    parsed_df, malformed_df = import_table(spark, str(path), "lots", file_format)
    assert_same_rows(parsed_df, [(1, "W", "01", 5, None)])
    assert_same_rows(malformed_df.select("line"), zip(bad))


@pytest.mark.parametrize(
    "table, file_format", [("contracts", "csv"), ("requests", "json")]
)
def test_dataset_reads_csv_and_json_tables(
    spark, folders, tmp_path, table, file_format
):
    source_df = Dataset(spark, folders["tangled"]).raw(table)
    export_table(source_df, str(tmp_path / f"{table}.{file_format}"), file_format)
    assert_same_rows(Dataset(spark, str(tmp_path)).raw(table), source_df.collect())
