"""Tests for streaming restarts, late-arriving records and interleaved input streams."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger import Changes, Dataset, Output
from roadledger.streaming.admission import build_admission_job
from roadledger.streaming.loads import (
    TRIP_LOADS,
    stream_vehicle_load,
    build_vehicle_load_job,
)
from roadledger.streaming.totals import build_daily_deliveries_job
from roadledger.streaming.trips import (
    SHIPMENT_COUNTS,
    build_shipment_warnings_job,
    build_trip_history_job,
)
from tests.support import row_by_row
from tests.support import tables as make
from tests.support.compare import assert_same_rows, collect_statuses
from tests.support.faults import stop_at_commit
from tests.support.tables import DEFAULT_DEPART_TS


def append_to_landing(data: Dataset, landing_dir, table: str, predicate: str) -> None:
    data.raw(table).filter(predicate).write.mode("append").parquet(
        f"{landing_dir}/{table}"
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_records_are_processed_exactly_once_after_crash(
    spark, folders, out_dir, after_commit
):
    data_dir = folders["tangled"]
    with stop_at_commit(out_dir, 2, after_commit), pytest.raises(
        StreamingQueryException
    ):
        stream_vehicle_load(spark, data_dir, out_dir, n_deliveries=2)
    loads = stream_vehicle_load(spark, data_dir, out_dir, n_deliveries=2).collect()
    assert_same_rows(loads, row_by_row.stream_vehicle_load(data_dir))
    n_validated = sum(trip.n_accepted + trip.n_refused for trip in loads)
    assert Output(spark, out_dir).read("verdicts").count() == n_validated


def test_lost_checkpoint_fails_instead_of_skipping_records(spark, dataset, out_dir):
    job = build_daily_deliveries_job()
    Output(spark, out_dir).commit(Changes(), job.name, step=7)
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        job.backfill(
            Dataset(spark, dataset(shipments=[make.shipment("A", 1)])), out_dir, 1
        )


def test_unmatched_shipments_are_buffered_across_restarts(
    spark, dataset, tmp_path, out_dir
):
    shipments = [
        make.shipment(*pair)
        for pair in [("early", 1), ("lost", 9), ("late", 2), ("early", 2)]
    ]
    data = Dataset(
        spark, dataset(trips=[make.trip(2), make.trip(1)], shipments=shipments)
    )
    for trip_filter, shipment_filter, matched_ids, pending_ids in [
        ("seq = 1", "seq <= 2", [], ["early", "lost"]),
        ("true", "false", ["early"], ["lost"]),
        ("false", "true", ["early", "late"], ["lost"]),
    ]:
        append_to_landing(data, tmp_path, "trips", trip_filter)
        append_to_landing(data, tmp_path, "shipments", shipment_filter)
        build_trip_history_job().start(spark, str(tmp_path), out_dir).awaitTermination()
        output = Output(spark, out_dir)
        assert_same_rows(
            output.read("trip_history").select("tracking_id"), zip(matched_ids)
        )
        assert_same_rows(
            output.read("waiting_shipments").select("tracking_id"), zip(pending_ids)
        )


def test_late_record_rewrites_only_its_week_partition(
    spark, dataset, tmp_path, out_dir
):
    old_ts = DEFAULT_DEPART_TS - timedelta(400)
    shipments = [
        make.shipment(tracking_id, 1, ts)
        for tracking_id, ts in zip("ABC", [old_ts, old_ts, DEFAULT_DEPART_TS])
    ]
    data = Dataset(spark, dataset(shipments=shipments))
    append_to_landing(data, tmp_path, "shipments", "seq > 1")
    query = build_daily_deliveries_job().start(
        spark, str(tmp_path), out_dir, processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
        files_before = set(Output(spark, out_dir).read("daily_deliveries").inputFiles())
        append_to_landing(data, tmp_path, "shipments", "true")
        query.processAllAvailable()
    finally:
        query.stop()
    daily_df = Output(spark, out_dir).read("daily_deliveries")
    assert_same_rows(
        daily_df.select("deliver_date", "n_shipments"),
        [(old_ts.date(), 2), (DEFAULT_DEPART_TS.date(), 1)],
    )
    assert (
        len(files_before) == 2 and len(files_before & set(daily_df.inputFiles())) == 1
    )


def test_shipment_batch_writes_only_affected_trips(spark, dataset, tmp_path, out_dir):
    shipments = [
        make.shipment(f"T{n}", trip) for n, trip in enumerate([*range(30), 7, 7, 7, 8])
    ]
    data = Dataset(spark, dataset(shipments=shipments))
    for last_seq in (30, 31, 34):
        append_to_landing(data, tmp_path, "shipments", f"seq <= {last_seq}")
        build_shipment_warnings_job().start(
            spark, str(tmp_path), out_dir
        ).awaitTermination()
    output = Output(spark, out_dir)
    written_df = output.read_folders(
        "shipment_counts", output.folders_since("shipment_counts", 2)
    )
    assert_same_rows(
        written_df.drop("depart_ts"), [(make.code(7), 2), (make.code(8), 1)]
    )
    multi_shipment_df = SHIPMENT_COUNTS.read(output).filter("n_shipments > 1")
    assert_same_rows(
        multi_shipment_df.drop("depart_ts"), [(make.code(7), 4), (make.code(8), 2)]
    )
    assert_same_rows(
        output.read("warnings").select("tracking_id", "trip_position"), [("T32", 4)]
    )


def test_generic_admission_job_validates_streamed_records(spark, dataset, out_dir):
    data_dir = dataset(
        sites=[make.firm("consignee", "C1")],
        trips=[make.trip(1)],
        shipments=[make.shipment(tracking_id, 1) for tracking_id in "ABACDC"],
    )
    data = Dataset(spark, data_dir)
    validated_df = (
        build_admission_job(data, "shipments")
        .backfill(data, out_dir, 2)
        .read("verdicts")
    )
    assert collect_statuses(validated_df) == [
        "ACCEPTED",
        "ACCEPTED",
        "DUPLICATE",
        "ACCEPTED",
        "WARNED",
        "DUPLICATE",
    ]


def test_payslips_are_accepted_after_contract_is_added_mid_stream(
    spark, dataset, tmp_path, out_dir
):
    payslips = [
        make.payslip(n, 1500, date(2022, 6, day)) for day in (1, 2) for n in (1, 2)
    ]
    data = Dataset(spark, dataset(contracts=[make.contract(1, 1)], payslips=payslips))
    append_to_landing(data, tmp_path, "payslips", "seq <= 2")
    job = build_admission_job(data, "payslips")
    query = job.start(spark, str(tmp_path), out_dir, processingTime="0 seconds")
    try:
        query.processAllAvailable()
        contracts = [make.contract(1, 1), make.contract(2, 2)]
        dataset(
            contracts=contracts, employees=[make.clerk(1, "Legale")], payslips=payslips
        )
        append_to_landing(data, tmp_path, "payslips", "true")
        query.processAllAvailable()
    finally:
        query.stop()
    validated_df = Output(spark, out_dir).read("verdicts")
    assert collect_statuses(validated_df) == [
        "ACCEPTED",
        "ORPHAN",
        "UNDERPAID",
        "ACCEPTED",
    ]


def test_lot_batch_writes_only_affected_trips(spark, dataset, tmp_path, out_dir):
    lots = [
        make.lot(number, str(trip), 60)
        for number, trip in enumerate([*range(31), 7, 30])
    ]
    data = Dataset(spark, dataset(**make.fleet(30), lots=lots))
    append_to_landing(data, tmp_path, "lots", "seq <= 31")
    query_chain = build_vehicle_load_job(data).start(
        spark, str(tmp_path), out_dir, processingTime="0 seconds"
    )
    try:
        query_chain.processAllAvailable()
        dataset(**make.fleet(31), lots=lots)
        append_to_landing(data, tmp_path, "lots", "true")
        query_chain.processAllAvailable()
    finally:
        query_chain.stop()
    batches = [
        batch for batch in query_chain.queries[1].recentProgress if batch.numInputRows
    ]
    state_metrics = [batch.stateOperators[0] for batch in batches]
    assert [
        (metrics.numRowsUpdated, metrics.numRowsTotal) for metrics in state_metrics
    ] == [(30, 30), (2, 31)]

    output = Output(spark, out_dir)
    written_df = output.read_folders(
        "trip_loads", output.folders_since("trip_loads", 1)
    )
    expected = [(make.code(7), 0, 1, 0), (make.code(30), 1, 0, 60)]
    assert_same_rows(written_df.drop("depart_ts"), expected)
    assert_same_rows(output.read("skipped").select("seq", "status"), [(31, "ORPHAN")])


def test_skewed_trip_bypasses_stateful_operator_and_resumes_from_previous_load(
    slicing_spark, dataset, tmp_path, out_dir
):
    weights = [70, 50, *(number * 7 % 31 - 9 for number in range(200)), -20, 15, 15]
    lots = [make.lot(number, "0", weight) for number, weight in enumerate(weights)]
    data = Dataset(slicing_spark, data_dir := dataset(**make.fleet(1), lots=lots))
    for last_seq in (2, 202, 205):
        append_to_landing(data, tmp_path, "lots", f"seq <= {last_seq}")
        build_vehicle_load_job(data).start(
            slicing_spark, str(tmp_path), out_dir
        ).awaitTermination()
    loads_df = TRIP_LOADS.read(Output(slicing_spark, out_dir))
    assert_same_rows(loads_df, row_by_row.stream_vehicle_load(data_dir))
    state_input_df = slicing_spark.read.parquet(f"{out_dir}/relay/1").filter(
        "seq IS NULL"
    )
    assert_same_rows(state_input_df.select("queue"), [(None,)])
