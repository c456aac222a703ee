"""Impute missing lot product types from each supplier's most frequently shipped product.

Uses a weighted majority vote per supplier: each labelled lot counts once, and the supplier's
declared product type adds a few votes. This prior dominates for suppliers with little history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.keys import define, skew_safe_join, summarize, union_all
from roadledger.session import materialize
from roadledger.sources.chains import join_shipment_trips
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.entities import EntitySource
from roadledger.sources.output import Changes

_DECLARED_PRODUCT_WEIGHT = 2.5


def predict_lot_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the product type of unlabelled lots and of the holdout set (waybills ending in 0).

    Publishes and returns ``predictions``. Also publishes ``product_model`` for ``predict_products``,
    and ``evaluation``, the holdout accuracy with and without the declared-product prior.
    """
    return publish(spark, data_dir, out_dir, plan_product_model).read("predictions")


def plan_product_model(data: Dataset) -> Changes:
    """Build the three output tables for ``predict_lot_product``."""
    lots = get_lots_with_supplier(data).selectExpr(
        "waybill_id", "supplier_vat", "lower(product_type) AS label"
    )
    lots = materialize(
        define(lots, held_out="label IS NOT NULL AND endswith(waybill_id, '0')")
    )
    training = lots.filter("label IS NOT NULL AND NOT held_out")
    votes = materialize(
        summarize(training, ["supplier_vat", "label"], votes="double(count(*))")
    )
    prior_votes = data["suppliers"].selectExpr(
        "supplier_vat",
        "lower(product_type) AS label",
        f"{_DECLARED_PRODUCT_WEIGHT}D AS votes",
    )
    prior_votes = skew_safe_join(
        prior_votes, votes.select("label").distinct(), ["label"], "left_semi"
    )
    model = materialize(_select_majority_label(union_all([votes, prior_votes])))

    scored = predict_products(lots.filter("label IS NULL OR held_out"), model)
    holdout = scored.filter("held_out").withColumnRenamed("predicted_type", "modelled")
    evaluation = predict_products(holdout, _select_majority_label(votes)).selectExpr(
        "count(*) AS n_held_out",
        "avg(int(label <=> modelled)) AS accuracy",
        "avg(int(label <=> predicted_type)) AS baseline_accuracy",
    )
    predictions = scored.select("waybill_id", "held_out", "predicted_type")
    return Changes(
        replace={
            "predictions": predictions,
            "product_model": model,
            "evaluation": evaluation,
        }
    )


def get_lots_with_supplier(data: EntitySource) -> DataFrame:
    """Join lots to their ``supplier_vat`` via shipment and trip, dropping unmatched lots."""
    shipments = join_shipment_trips(data).filter("supplier_vat IS NOT NULL")
    return skew_safe_join(
        data["lots"],
        shipments.select("tracking_id", "supplier_vat"),
        ["tracking_id"],
        "inner",
    )


def predict_products(lots: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` by joining to a saved ``product_model`` on ``supplier_vat``."""
    fallback = model.filter("supplier_vat IS NULL").select("predicted_type").scalar()
    scored = skew_safe_join(lots, model, ["supplier_vat"])
    return scored.withColumn("predicted_type", F.coalesce("predicted_type", fallback))


def _select_majority_label(votes: DataFrame) -> DataFrame:
    """Return the top-voted label per supplier, plus a null-supplier row with the global top label."""
    combined_votes = union_all([votes, votes.drop("supplier_vat")])
    vote_totals = summarize(
        combined_votes, ["supplier_vat", "label"], votes="sum(votes)"
    )
    return summarize(
        vote_totals, ["supplier_vat"], predicted_type="min(struct(-votes, label)).label"
    )
