"""Foreign key joins shared by multiple jobs."""

from pyspark.sql import DataFrame

from roadledger.operators.keys import skew_safe_join, summarize
from roadledger.sources.entities import EntitySource
from roadledger.sources.schema import TRIP_KEY


def join_driver_vehicles(data: EntitySource) -> DataFrame:
    """Inner join drivers to vehicles on ``plate``, adding ``vehicle_type`` and ``max_load``."""
    vehicles = data["vehicles"].select("plate", "vehicle_type", "max_load")
    return skew_safe_join(data["drivers"].drop("seq"), vehicles, ["plate"], "inner")


def join_shipment_trips(data: EntitySource) -> DataFrame:
    """Inner join shipments to trips, adding ``supplier_vat``."""
    trips = data["trips"].select(*TRIP_KEY, "supplier_vat")
    return skew_safe_join(data["shipments"], trips, TRIP_KEY, "inner")


def get_shipment_load_limits(data: EntitySource) -> DataFrame:
    """Return the trip key and ``max_load`` for each ``tracking_id`` that resolves to a vehicle."""
    limits = join_driver_vehicles(data).select("tax_code", "max_load")
    trips = skew_safe_join(
        data["trips"].select(*TRIP_KEY), limits, ["tax_code"], "inner"
    )
    return skew_safe_join(
        data["shipments"].select("tracking_id", *TRIP_KEY), trips, TRIP_KEY, "inner"
    )


def aggregate_shipment_cargo(lots: DataFrame) -> DataFrame:
    """Pre-aggregate the lot count and total ``weight`` per ``tracking_id`` ahead of any join."""
    return summarize(
        lots, ["tracking_id"], n_lots="count(*)", weight="coalesce(sum(weight), 0)"
    )


def join_payslip_contracts(data: EntitySource) -> DataFrame:
    """Inner join payslips to contracts, adding the employee's ``tax_code``."""
    contracts = data["contracts"].select("contract_id", "tax_code")
    return skew_safe_join(data["payslips"], contracts, ["contract_id"], "inner")
