"""Linear regression of trip duration on distance, fitted per vehicle type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.formulas import estimated_hours
from roadledger.functions.text import is_in
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.quality.constraints import violates_field
from roadledger.session import materialize
from roadledger.sources.chains import join_driver_vehicles
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.output import Changes
from roadledger.sources.schema import TABLES
from roadledger.vocabulary import VEHICLE_TYPES


def fit_trip_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fit hours to kilometres by least squares per vehicle type and compare with the policy formula.

    Publishes and returns ``duration_model`` for use with ``predict_hours``.
    """
    return publish(spark, data_dir, out_dir, plan_duration_model, policy).read(
        "duration_model"
    )


def plan_duration_model(data: Dataset, policy: Policy) -> Changes:
    """Build ``duration_model``: intercept, slope, and the RMSE of the fit and the policy formula."""
    drivers = join_driver_vehicles(data).selectExpr(
        "tax_code", "lower(vehicle_type) AS vehicle_type"
    )
    drivers = drivers.filter(is_in("vehicle_type", VEHICLE_TYPES))
    is_valid_trip = (
        f"km > 0 AND NOT {violates_field(TABLES['trips']['km'])} AND duration_h >= 0"
    )
    trips = skew_safe_join(
        data["trips"].filter(is_valid_trip), drivers, ["tax_code"], "inner"
    )
    trips = materialize(trips.select("vehicle_type", "km", "duration_h"))
    coefficients = summarize(
        trips,
        ["vehicle_type"],
        n_trips="count(*)",
        base_hours="regr_intercept(duration_h, km)",
        hours_per_km="IF(min(km) < max(km), regr_slope(duration_h, km), NULL)",
    ).filter("hours_per_km IS NOT NULL")
    model = summarize(
        predict_hours(trips, coefficients).filter("predicted_hours IS NOT NULL"),
        coefficients.columns,
        rmse="sqrt(avg(pow(duration_h - predicted_hours, 2)))",
        formula_rmse=f"sqrt(avg(pow(duration_h - {estimated_hours(policy)}, 2)))",
    )
    return Changes(replace={"duration_model": model})


def predict_hours(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's columns and ``predicted_hours`` to rows with ``vehicle_type`` and ``km``.

    The model has at most one row for each of the four vehicle types, so it is broadcast.
    """
    normalized = define(trips, vehicle_type="lower(vehicle_type)")
    joined = normalized.join(F.broadcast(model), "vehicle_type", "left")
    return define(joined, predicted_hours="base_hours + hours_per_km * km")
