"""Approximate reports using mergeable sketches, whose size is bounded regardless of key skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.text import all_not_null
from roadledger.functions.times import MINUTE, micros_between, format_month
from roadledger.operators.keys import summarize, union_all
from roadledger.sources.chains import join_shipment_trips
from roadledger.sources.dataset import Dataset

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The quantile rank error is at most 1 / 2000 of the row count.
_QUANTILE_ACCURACY = 2000
# This many counters keep the frequency error below 0.1% of the row count.
_FREQUENCY_COUNTERS = 4000
_HOT_KEY_THRESHOLD = 0.0075

_MONITORED_KEYS = {
    "lots": "tracking_id",
    "shipments": "consignee_vat",
    "trips": "supplier_vat",
    "maintenance": "workshop_vat",
}


def approx_consignee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's distinct consignee count, per month and overall (``ALL``)."""
    shipments = join_shipment_trips(Dataset(spark, data_dir))
    monthly_sketches = summarize(
        shipments.filter(all_not_null(["supplier_vat", "consignee_vat"])),
        ["supplier_vat", f"{format_month('depart_ts')} AS trip_month"],
        n_shipments="count(*)",
        reached=f"hll_sketch_agg(consignee_vat, {_HLL_BITS})",
    )
    group_cols = ["supplier_vat", "trip_month"]
    totals = monthly_sketches.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(
        F.sum("n_shipments").alias("n_shipments"),
        F.hll_sketch_estimate(F.hll_union_agg("reached")).alias("n_consignees"),
    )
    return totals.fillna("ALL", ["trip_month"])


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 minutes from departure to delivery for each consignee."""
    shipments = Dataset(spark, data_dir)["shipments"]
    delivery_minutes = f"{micros_between('depart_ts', 'deliver_ts')} DIV {MINUTE}"
    return summarize(
        shipments.filter("consignee_vat IS NOT NULL AND deliver_ts >= depart_ts"),
        ["consignee_vat"],
        n_shipments="count(*)",
        minutes=f"percentile_approx({delivery_minutes}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "consignee_vat",
        "n_shipments",
        "minutes[0] AS p50_minutes",
        "minutes[1] AS p90_minutes",
        "minutes[2] AS p99_minutes",
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys: tracking IDs and VAT numbers found in at least 1% of a table's raw rows.

    Scans each table once and shuffles only sketches. The 0.75% threshold leaves a margin well above
    the sketch error on both sides, so no key at 1% is missed and no key below 0.5% is reported.
    """
    data = Dataset(spark, data_dir)
    sketches = union_all(
        _approx_top_values(data, table, column)
        for table, column in _MONITORED_KEYS.items()
    )
    top_values = sketches.selectExpr(
        "table_name", "total", "inline(leaders) AS (key_value, n_rows)"
    )
    return top_values.filter(f"n_rows >= {_HOT_KEY_THRESHOLD} * total").drop("total")


def _approx_top_values(data: Dataset, table: str, column: str) -> DataFrame:
    """Return one row with the non-null count (``total``) and most frequent values (``leaders``).

    Partial sketches are merged in two stages so that no single task receives all of them.
    """
    partial_sketches = summarize(
        data.raw(table).filter(f"{column} IS NOT NULL"),
        ["spark_partition_id() DIV 512"],
        total="count(*)",
        sketch=f"approx_top_k_accumulate({column}, {_FREQUENCY_COUNTERS})",
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_FREQUENCY_COUNTERS})"
    top_k_expr = (
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(1 / _HOT_KEY_THRESHOLD)})"
    )
    return summarize(
        partial_sketches,
        [f"'{table}' AS table_name"],
        total="sum(total)",
        leaders=top_k_expr,
    )
