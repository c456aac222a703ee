"""Streaming validation and ingestion of records."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.admission import Admission
from roadledger.plans.admit import split_by_status
from roadledger.plans.surroundings import get_admission_lookups, load_related_rows
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes, Output
from roadledger.streaming.runner import DELIVERIES, StreamJob


def build_admission_job(
    dataset: Dataset, table: str, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Build a job appending records to ``table`` or ``quarantine``, and statuses to ``verdicts``.

    Each micro-batch is validated against previously accepted rows and the parent rows currently in
    the ``dataset`` directory, with reads pruned by the batch's keys. Redelivered records are
    deduplicated by ``seq``.
    """

    def process_batch(batch_df: DataFrame, output: Output) -> Changes:
        snapshot = dataset.reopened().with_tables_of(output, [table])
        related_data = load_related_rows(
            snapshot, batch_df, get_admission_lookups(table, policy)
        )
        stored_df = related_data[table] if table in output.tables else None
        validated_df = Admission.against(related_data, table, policy).judge(
            batch_df, stored_df
        )
        return Changes(append=split_by_status(validated_df, table))

    return StreamJob(f"admit_{table}", [table], ["seq"], process_batch)


def stream_admit_payslips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Validate payslips as they arrive, with the same statuses as ``admit_payslips``."""
    dataset = Dataset(spark, data_dir)
    output = build_admission_job(dataset, "payslips", policy).backfill(
        dataset, out_dir, n_deliveries
    )
    return output.read("verdicts").select("seq", "status")
