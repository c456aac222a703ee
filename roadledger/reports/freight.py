"""Reports on freight, suppliers and consignees."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import all_not_null, first_matching_label
from roadledger.operators.keys import define, flag_matches, skew_safe_join, summarize
from roadledger.sources.chains import join_shipment_trips, aggregate_shipment_cargo
from roadledger.sources.dataset import Dataset
from roadledger.sources.schema import TRIP_KEY


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every lot to its shipment, trip, supplier, consignee, driver and vehicle.

    ``broken_at`` names the first unresolved reference. The smaller tables are joined first, so
    the lots table is joined only once.
    """
    data = Dataset(spark, data_dir)
    drivers = flag_matches(data["drivers"], data["vehicles"], ["plate"], "has_vehicle")
    drivers = drivers.selectExpr(
        "tax_code", "depot_id", "IF(has_vehicle, plate, NULL) AS plate"
    )
    trips = data["trips"].selectExpr(*TRIP_KEY, "supplier_vat", "true AS has_trip")
    trips = skew_safe_join(trips, drivers, ["tax_code"])
    trips = _with_company_columns(trips, data, "supplier", supplier_name="site_name")
    shipments = define(data["shipments"].drop("seq"), has_shipment="true")
    shipments = _with_company_columns(
        shipments, data, "consignee", consignee_name="site_name"
    )
    broken_at = first_matching_label(
        shipment="has_shipment IS NULL",
        trip="has_trip IS NULL",
        driver="depot_id IS NULL",
        vehicle="plate IS NULL",
    )
    return skew_safe_join(
        data["lots"], skew_safe_join(shipments, trips, TRIP_KEY), ["tracking_id"]
    ).selectExpr(
        "waybill_id",
        "weight",
        *TRIP_KEY,
        "depot_id",
        "plate",
        "supplier_name",
        "consignee_name",
        f"{broken_at} AS broken_at",
    )


def trip_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one loading manifest per trip, with its deliveries in order and their weights.

    Lots are pre-aggregated per shipment, so manifest size depends only on the shipment count.
    """
    data = Dataset(spark, data_dir)
    delivery = (
        "struct(tracking_id, consignee_vat, deliver_ts, n_lots, weight) AS delivery"
    )
    sortable_delivery = f"struct(deliver_ts IS NULL AS undated, deliver_ts, {delivery})"
    manifests = summarize(
        _with_cargo_totals(data["shipments"], data).filter(all_not_null(TRIP_KEY)),
        TRIP_KEY,
        n_lots="sum(n_lots)",
        total_weight="sum(weight)",
        deliveries=f"sort_array(collect_list({sortable_delivery})).delivery",
    )
    trips = data["trips"].select(*TRIP_KEY).join(manifests, list(TRIP_KEY), "left")
    trips = trips.fillna(0, ["n_lots", "total_weight"])
    return define(trips, deliveries="coalesce(deliveries, array())")


def freight_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freight carried from each supplier city to each consignee city."""
    data = Dataset(spark, data_dir)
    trips = data["trips"].select(*TRIP_KEY, "supplier_vat")
    trips = _with_company_columns(trips, data, "supplier", from_city="lower(city)")
    shipments = _with_cargo_totals(data["shipments"], data)
    shipments = _with_company_columns(
        shipments, data, "consignee", to_city="lower(city)"
    )
    cargo_aggs = {"n_lots": "sum(n_lots)", "total_weight": "sum(total_weight)"}
    destination_totals = summarize(
        shipments.withColumnRenamed("weight", "total_weight"),
        [*TRIP_KEY, "coalesce(to_city, 'unknown') AS to_city"],
        n_shipments="count(*)",
        **cargo_aggs,
    )
    return summarize(
        skew_safe_join(destination_totals, trips, TRIP_KEY, "inner"),
        ["coalesce(from_city, 'unknown') AS from_city", "to_city"],
        n_trips="count(*)",
        n_shipments="sum(n_shipments)",
        **cargo_aggs,
    )


def top_consignees(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Rank each supplier's top consignees by delivered weight, counting only positive weights."""
    data = Dataset(spark, data_dir)
    cargo = aggregate_shipment_cargo(data["lots"].filter("weight > 0"))
    tables = {
        "shipments": data["shipments"].join(cargo, "tracking_id"),
        "trips": data["trips"],
    }
    company_keys = ["supplier_vat", "consignee_vat"]
    pair_totals = summarize(
        join_shipment_trips(tables).filter(all_not_null(company_keys)),
        company_keys,
        total_weight="sum(weight)",
    )
    supplier_totals = summarize(
        pair_totals, ["supplier_vat"], supplied="sum(total_weight)"
    )
    window_spec = "PARTITION BY supplier_vat ORDER BY total_weight DESC, consignee_vat"
    # Spark also applies this limit within each task before the shuffle.
    top_pairs = define(pair_totals, place=f"row_number() OVER ({window_spec})").filter(
        f"place <= {top_n}"
    )
    return top_pairs.join(supplier_totals, "supplier_vat").selectExpr(
        "supplier_vat",
        "place",
        "consignee_vat",
        "total_weight",
        "total_weight / supplied AS weight_share",
    )


def _with_cargo_totals(shipments: DataFrame, data: Dataset) -> DataFrame:
    joined = shipments.join(
        aggregate_shipment_cargo(data["lots"]), "tracking_id", "left"
    )
    return joined.fillna(0, ["n_lots", "weight"])


def _with_company_columns(
    df: DataFrame, data: Dataset, company_type: str, **columns: str
) -> DataFrame:
    """Add ``columns`` from each row's supplier or consignee, with nulls for unmatched rows."""
    join_key = f"{company_type}_vat"
    return skew_safe_join(
        df,
        define(data[f"{company_type}s"], **columns).select(join_key, *columns),
        [join_key],
    )
