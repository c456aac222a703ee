"""Streaming jobs that maintain running totals and latest values per key."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.formulas import paid_hours
from roadledger.functions.text import all_not_null
from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.plans.surroundings import load_related_rows
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.rules.rulebook import NEW, LookupStep
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes, Output
from roadledger.streaming.runner import DELIVERIES, StreamJob, on_first_arrivals
from roadledger.streaming.tables import DeltaTable, by_week, upsert

_CONTRACT_COLUMNS = ("contract_id", "contract_type", "duration_years", "start_ts")


def _aggregate_hours(rows: DataFrame) -> DataFrame:
    aggregations = {
        "n_days": "sum(n_days)",
        "hours": "sum(hours)",
        "last_day": "max(last_day)",
    }
    return summarize(rows, ["tax_code"], **aggregations)


def _get_latest_contracts(rows: DataFrame) -> DataFrame:
    latest_expr = (
        f"max_by(struct({', '.join(_CONTRACT_COLUMNS)}), struct(start_ts, contract_id))"
    )
    return summarize(rows, ["tax_code"], latest=latest_expr).select(
        "tax_code", "latest.*"
    )


WORKED_HOURS = DeltaTable("worked_hours", _aggregate_hours)
CURRENT_CONTRACTS = DeltaTable("current_contracts", _get_latest_contracts)


def build_worked_hours_job(data: Dataset, policy: Policy = DEFAULT_POLICY) -> StreamJob:
    """Build the ``WORKED_HOURS`` job: total days, hours and last work date per staff member.

    Each record is matched against the staff in the ``data`` directory at the time it arrives.
    """

    def process_batch(attendance: DataFrame, output: Output) -> Changes:
        related = load_related_rows(
            data.reopened(), attendance, [LookupStep("staff", NEW, ["tax_code"])]
        )
        daily_hours = skew_safe_join(
            attendance, related["staff"], ["tax_code"], "left_semi"
        ).selectExpr(
            "tax_code",
            "1L AS n_days",
            f"{paid_hours(policy)} AS hours",
            "work_date AS last_day",
        )
        return WORKED_HOURS.upsert(output, daily_hours)

    return on_first_arrivals("worked_hours", "attendance", process_batch)


def stream_worked_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each staff member's total worked hours from the attendance stream."""
    data = Dataset(spark, data_dir)
    return WORKED_HOURS.read(
        build_worked_hours_job(data, policy).backfill(data, out_dir, n_deliveries)
    )


def build_current_contracts_job() -> StreamJob:
    """Build the ``CURRENT_CONTRACTS`` job: each employee's latest contract by start time."""

    def process_batch(contracts: DataFrame, output: Output) -> Changes:
        valid_contracts = contracts.filter(all_not_null(["tax_code", "start_ts"]))
        return CURRENT_CONTRACTS.upsert(
            output, valid_contracts.select("tax_code", *_CONTRACT_COLUMNS)
        )

    return on_first_arrivals("current_contracts", "contracts", process_batch)


def stream_current_contracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each employee's current contract, even when contracts arrive out of order."""
    output = build_current_contracts_job().backfill(
        Dataset(spark, data_dir), out_dir, n_deliveries
    )
    return CURRENT_CONTRACTS.read(output)


def build_daily_deliveries_job() -> StreamJob:
    """Build the ``daily_deliveries`` job: count, first and last delivery per consignee and day."""

    def aggregate_deliveries(rows: DataFrame) -> DataFrame:
        return summarize(
            rows,
            ["consignee_vat", "deliver_date"],
            n_shipments="sum(n_shipments)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
        )

    def process_batch(shipments: DataFrame, output: Output) -> Changes:
        deliveries = shipments.filter(
            all_not_null(["consignee_vat", "deliver_ts"])
        ).selectExpr(
            "consignee_vat",
            "CAST(deliver_ts AS DATE) AS deliver_date",
            "1L AS n_shipments",
            "deliver_ts AS first_ts",
            "deliver_ts AS last_ts",
        )
        return upsert(
            output,
            "daily_deliveries",
            deliveries,
            by_week("deliver_date"),
            aggregate_deliveries,
        )

    return on_first_arrivals("daily_deliveries", "shipments", process_batch)


def stream_daily_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain daily delivery counts per consignee; late records count on their delivery date."""
    output = build_daily_deliveries_job().backfill(
        Dataset(spark, data_dir), out_dir, n_deliveries
    )
    return output.read("daily_deliveries")
