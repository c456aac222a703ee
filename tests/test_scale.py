"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from roadledger import Changes, Dataset, Output
from roadledger.catalog import find_jobs
from roadledger.operators.keys import first_per_key, skew_safe_join
from roadledger.plans.surroundings import SCAN_BYTES_SETTING
from roadledger.reports.views import trip_history
from roadledger.streaming.admission import build_admission_job
from tests.support import tables as make
from tests.support.compare import collect_statuses
from tests.support.faults import own_calls, count_scanned_rows

REPORT_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "out_dir" not in job.__annotations__
}


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_join_splits_skewed_partition(large_spark, plan_of):
    skewed_df = large_spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", "IF(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = first_per_key(
        large_spark.range(60_000).selectExpr("id AS seq", "id DIV 2 AS k"), ["k"]
    )
    result_df = skew_safe_join(skewed_df, lookup_df, ["k"]).selectExpr(
        "count(*)", "max(n)", "max(seq)"
    )
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(result_df)


def test_small_batch_scans_small_fraction_of_parent_table(spark, dataset, tmp_path):
    session = spark.newSession()
    session.conf.set(SCAN_BYTES_SETTING, "0")
    payslips = [make.payslip(number, 1500) for number in range(3, 200_050, 5000)]
    base_data = Dataset(session, dataset(payslips=payslips))
    # Every file spans nearly the full ID range, so only its Bloom filter allows skipping it.
    contracts_df = session.range(200_000, numPartitions=20).selectExpr(
        "id AS seq",
        "format_string('CON%07d', id % 10000 * 20 + id DIV 10000) AS contract_id",
    )
    parent_output = Output(session, f"{tmp_path}/parents")
    parent_output.commit(
        Changes(replace={"contracts": contracts_df}), "load", base=base_data.files
    )

    job = build_admission_job(Dataset(session, parent_output.folder.uri), "payslips")
    with own_calls("roadledger.sources.dataset.Dataset.candidates") as scans:
        changes = job.process(base_data.raw("payslips"), Output(session))
    assert collect_statuses(changes.append["verdicts"]) == ["ACCEPTED"] * 40 + [
        "ORPHAN"
    ]
    assert count_scanned_rows(scans[0]) <= 20_000


def test_scans_prune_unused_columns(spark, folders, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(trip_history(spark, folders["sample"]))
    )
    assert {frozenset(re.findall(r"(\w+):", schema)) for schema in read_schemas} == {
        frozenset(["depart_ts", "tax_code"]),
        frozenset(["seq", "tracking_id", "depart_ts", "tax_code"]),
    }


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_avoids_cross_joins_python_udfs_and_global_windows(
    large_spark, folders, plan_of, name
):
    plan = plan_of(REPORT_JOBS[name](large_spark, folders["empty"]))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plan)
    assert "SinglePartition" not in plan or "Window" not in plan
