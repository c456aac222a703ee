"""Reports on vehicles and workshops."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.groups import earlier, aggregate_following, ordered_groups
from roadledger.operators.intervals import split_active_periods
from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.sources.chains import join_driver_vehicles, aggregate_shipment_cargo
from roadledger.sources.dataset import Dataset
from roadledger.sources.schema import TRIP_KEY


def fleet_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicle load factors by depot, vehicle type and month.

    The exact median is computed from running counts over the distinct load factors, so no task
    has to hold all of a group's trips in memory.
    """
    data = Dataset(spark, data_dir)
    cargo = data["shipments"].join(
        aggregate_shipment_cargo(data["lots"]), "tracking_id"
    )
    trip_loads = summarize(cargo, TRIP_KEY, load="sum(weight)")
    vehicles = join_driver_vehicles(data).filter(
        "vehicle_type IS NOT NULL AND max_load > 0"
    )
    trips = data["trips"].select(*TRIP_KEY).join(trip_loads, list(TRIP_KEY), "left")
    trips = define(
        skew_safe_join(trips, vehicles, ["tax_code"], "inner"),
        vehicle_type="lower(vehicle_type)",
        trip_month="trunc(CAST(depart_ts AS DATE), 'month')",
        fill="coalesce(load, 0) / max_load",
    )
    group_cols = ["depot_id", "vehicle_type", "trip_month"]
    count_aggs = {
        "n_trips": "count(*)",
        "n_empty": "count_if(load IS NULL)",
        "n_full": "count_if(load >= max_load)",
    }
    histogram = ordered_groups(
        summarize(trips, [*group_cols, "fill"], **count_aggs), group_cols, ["fill"]
    )
    histogram = histogram.running(
        below=earlier("sum", "n_trips"), above=aggregate_following("sum", "n_trips")
    ).rows
    is_median = "abs(coalesce(below, 0) - coalesce(above, 0)) <= n_trips"
    total_aggs = {name: f"sum({name})" for name in count_aggs}
    return summarize(
        histogram,
        group_cols,
        **total_aggs,
        median_fill=f"avg(IF({is_median}, fill, NULL))",
    )


def vehicle_running_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's repair cost, distinct days of downtime and cost per kilometre."""
    data = Dataset(spark, data_dir)
    jobs = data["maintenance"]
    repair_costs = summarize(
        jobs, ["plate"], n_jobs="count(*)", repair_cost="sum(job_cost)"
    )
    downtime = summarize(
        split_active_periods(jobs, "plate"), ["plate"], down_days="sum(n_days)"
    )
    driver_km = summarize(data["trips"], ["tax_code"], km="sum(km)").join(
        data["drivers"], "tax_code"
    )
    vehicle_km = summarize(driver_km, ["plate"], total_km="sum(km)")
    vehicles = data["vehicles"].select("plate")
    for metrics in (repair_costs, downtime, vehicle_km):
        vehicles = vehicles.join(metrics, "plate", "left")
    return define(
        vehicles.fillna(0), cost_per_km="IF(total_km > 0, repair_cost / total_km, NULL)"
    )


def workshop_peak_load(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each workshop's peak open job count, first peak date and days over the limit."""
    return summarize(
        split_active_periods(Dataset(spark, data_dir)["maintenance"], "workshop_vat"),
        ["workshop_vat"],
        peak_jobs="max(n_open)",
        peak_date="min_by(first_day, struct(-n_open, first_day))",
        busy_days="sum(n_days)",
        days_over_limit=f"sum(IF(n_open > {policy.max_open_jobs}, n_days, 0))",
    )
