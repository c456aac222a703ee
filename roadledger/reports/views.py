"""The five standard report views and their per-audience Parquet extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.keys import skew_safe_join, summarize, union_all
from roadledger.session import run_concurrently, materialize, scratch_space
from roadledger.sources.chains import join_shipment_trips, join_driver_vehicles
from roadledger.sources.dataset import Dataset
from roadledger.sources.entities import EntitySource
from roadledger.sources.schema import ENTITIES, TRIP_KEY


def office_roster_view(data: EntitySource) -> DataFrame:
    """Build the ``office_roster`` view."""
    offices = data["offices"].select("office_id", "capacity")
    assigned_staff = skew_safe_join(data["staff"], offices, ["office_id"], "inner")
    return assigned_staff.select("tax_code", "office_id", "capacity")


def driver_vehicles_view(data: EntitySource) -> DataFrame:
    """Build the ``driver_vehicles`` view."""
    return join_driver_vehicles(data).select("tax_code", "licence_no", "plate")


def available_vehicles_view(data: EntitySource) -> DataFrame:
    """The rows of ``available_vehicles``."""
    assigned_plates = data["drivers"].select("plate").distinct()
    unassigned_vehicles = data["vehicles"].join(assigned_plates, "plate", "left_anti")
    return unassigned_vehicles.select("plate", "vehicle_type", "make")


def office_headcount_view(data: EntitySource) -> DataFrame:
    """Build the ``office_headcount`` view."""
    headcounts = summarize(data["staff"], ["office_id"], headcount="count(*)")
    return headcounts.join(data["offices"], "office_id", "left_semi")


def trip_history_view(data: EntitySource) -> DataFrame:
    """Build the ``trip_history`` view."""
    return join_shipment_trips(data).select(*TRIP_KEY)


VIEWS = {
    "office_roster": office_roster_view,
    "driver_vehicles": driver_vehicles_view,
    "available_vehicles": available_vehicles_view,
    "office_headcount": office_headcount_view,
    "trip_history": trip_history_view,
}

# The reports that each audience may read.
VIEWS_BY_ROLE = {
    "director": tuple(VIEWS),
    "manager": tuple(VIEWS),
    "driver": ("driver_vehicles", "trip_history"),
    "clerk": ("office_roster", "office_headcount"),
}


def office_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staff assigned to a known office, with the office ID and capacity."""
    return office_roster_view(Dataset(spark, data_dir))


def driver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List drivers assigned to a known vehicle, with their licence number and vehicle plate."""
    return driver_vehicles_view(Dataset(spark, data_dir))


def available_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles with no assigned driver, regardless of trips and repairs."""
    return available_vehicles_view(Dataset(spark, data_dir))


def office_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff per office, omitting offices with no staff."""
    return office_headcount_view(Dataset(spark, data_dir))


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trip once per shipment, omitting trips with no shipments."""
    return trip_history_view(Dataset(spark, data_dir))


def register_views(data: EntitySource) -> None:
    """Register the sixteen entities and five reports as temporary views for ``spark.sql``."""
    for name in ENTITIES:
        data[name].createOrReplaceTempView(name)
    for name, build_view in VIEWS.items():
        build_view(data).createOrReplaceTempView(name)


def publish_audience_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each audience's reports to ``<audience>/<report>`` and return their row counts.

    Each extract is a plain Parquet folder. An audience's folder contains only its extracts, so
    access can be granted per folder. Each report is computed once, and all extracts are staged
    before each audience's folder is replaced as a whole. Previous extracts move to ``_superseded``.
    """
    data = Dataset(spark, data_dir)
    output_root = data.open_output(out_dir).folder
    run_id = uuid.uuid4().hex
    extracts = [
        (audience, name) for audience, names in VIEWS_BY_ROLE.items() for name in names
    ]
    with scratch_space(spark), (
        output_root / "_staging"
    ).temporary_folder() as staging_dir:
        reports = run_concurrently(
            spark, lambda name: materialize(VIEWS[name](data)), VIEWS
        )

        def stage_extract(extract: tuple[str, str]) -> None:
            reports[extract[1]].write.parquet((staging_dir / "/".join(extract)).uri)

        run_concurrently(spark, stage_extract, extracts)
        for audience in VIEWS_BY_ROLE:
            if (output_root / audience).exists():
                (output_root / audience).move_to(
                    output_root / f"_superseded/{run_id}/{audience}"
                )
            (staging_dir / audience).move_to(output_root / audience)
    return union_all(
        spark.read.schema(reports[name].schema)
        .parquet((output_root / f"{audience}/{name}").uri)
        .selectExpr(
            f"'{audience}' AS audience", f"'{name}' AS report", "count(*) AS n_rows"
        )
        for audience, name in extracts
    )
