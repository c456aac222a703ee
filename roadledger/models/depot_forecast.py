"""Forecast daily trip counts per depot.

The last week's total across all depots is allocated to depots by their recent share of trips, then
to days by a weekday profile. Each depot's profile is smoothed towards the global profile, because
the weekday counts of a small depot are mostly noise.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.keys import define, skew_safe_join, summarize
from roadledger.session import materialize
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.entities import EntitySource
from roadledger.sources.output import Changes

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.8
# Prior strength of the global weekday profile, as an equivalent number of a depot's own trips.
_GROUP_PROFILE_TRIPS = 200


def forecast_depot_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 14
) -> DataFrame:
    """Backtest the per-depot trip forecast on the last ``days`` days, using only earlier data.

    Publishes and returns ``forecast``, which includes the actual counts. Also publishes
    ``evaluation``, with the MAE of the forecast and of a baseline that repeats the last known week.
    """
    return publish(spark, data_dir, out_dir, plan_backtest, days).read("forecast")


def plan_backtest(data: Dataset, days: int) -> Changes:
    """Build the ``forecast`` and ``evaluation`` tables for ``forecast_depot_trips``."""
    daily_counts = materialize(count_daily_trips(data))
    last_day = daily_counts.selectExpr("max(trip_date)").first()[0] or date.today()
    first_day = last_day - timedelta(days - 1)
    actuals = daily_counts.withColumnRenamed("n_trips", "actual")
    day_offset = f"datediff(trip_date, DATE '{first_day}')"
    last_week = daily_counts.filter(f"{day_offset} BETWEEN -7 AND -1").selectExpr(
        "depot_id", "weekday(trip_date) AS weekday", "n_trips AS baseline"
    )
    backtest = (
        define(
            forecast_trips(daily_counts, first_day, days), weekday="weekday(trip_date)"
        )
        .join(actuals, ["depot_id", "trip_date"], "left")
        .join(last_week, ["depot_id", "weekday"], "left")
        .fillna(0, ["actual", "baseline"])
    )
    backtest = materialize(backtest)
    evaluation = backtest.selectExpr(
        "avg(abs(forecast - actual)) AS mae",
        "avg(abs(baseline - actual)) AS baseline_mae",
    )
    forecast = backtest.select("depot_id", "trip_date", "actual", "forecast")
    return Changes(replace={"forecast": forecast, "evaluation": evaluation})


def count_daily_trips(data: EntitySource) -> DataFrame:
    """Return ``n_trips`` per ``depot_id`` and ``trip_date``, omitting days with no trips."""
    trips = skew_safe_join(
        data["trips"],
        data["drivers"].select("tax_code", "depot_id"),
        ["tax_code"],
        "inner",
    )
    return summarize(
        trips, ["depot_id", "CAST(depart_ts AS DATE) AS trip_date"], n_trips="count(*)"
    )


def forecast_trips(daily_counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return a ``forecast`` per depot and day from ``first_day`` on, using only earlier counts."""
    history = daily_counts.filter(f"trip_date < DATE '{first_day}'").selectExpr(
        "*",
        "weekday(trip_date) AS weekday",
        f"(datediff(DATE '{first_day}', trip_date) - 1) DIV 7 AS weeks_ago",
    )
    history = define(history, weighted=f"n_trips * pow({_WEEKLY_DECAY}, weeks_ago)")
    depot_totals = summarize(history, ["depot_id"], total="sum(weighted)")
    depot_weekday_totals = summarize(
        history, ["depot_id", "weekday"], own="sum(weighted)"
    )
    weekday_sums = ", ".join(
        f"sum(IF(weekday = {day}, weighted, 0))" for day in range(7)
    )
    global_totals = history.selectExpr(
        f"""struct(sum(weighted) AS total, array({weekday_sums}) AS by_weekday,
                   sum(IF(weeks_ago = 0, n_trips, 0)) AS last_week)"""
    ).scalar()

    horizon = f"sequence(DATE '{first_day}', date_add(DATE '{first_day}', {days - 1}))"
    grid = define(
        depot_totals.withColumn("whole", global_totals), trip_date=f"explode({horizon})"
    )
    grid = define(grid, weekday="weekday(trip_date)").join(
        depot_weekday_totals, ["depot_id", "weekday"], "left"
    )
    prior = f"{_GROUP_PROFILE_TRIPS} * whole.by_weekday[weekday] / whole.total"
    profile = f"(coalesce(own, 0) + {prior}) / (total + {_GROUP_PROFILE_TRIPS})"
    forecast = (
        f"IF(whole.last_week = 0, 0, whole.last_week * total / whole.total * {profile})"
    )
    return grid.selectExpr("depot_id", "trip_date", f"{forecast} AS forecast")
