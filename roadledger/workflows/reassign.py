"""Assign spare vehicles to drivers whose licence does not cover their current vehicle."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.text import position_in
from roadledger.operators.groups import earlier, ordered_groups
from roadledger.operators.keys import define, summarize, union_all
from roadledger.plans.corrections import plan_update
from roadledger.reports.views import available_vehicles_view
from roadledger.sources.chains import join_driver_vehicles
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.output import Changes
from roadledger.vocabulary import LICENCE_CLASSES, VEHICLE_TYPES


def reassign_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a ``new_plate`` for as many under-licensed drivers as possible, across all depots.

    A higher licence class covers every lower one, so greedily assigning the lightest vehicles to
    the lowest classes gives a maximum matching. Drivers and vehicles are joined on row number;
    only the eight counts per licence class and vehicle type are collected.
    """
    return propose_reassignments(Dataset(spark, data_dir))


def apply_reassignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign the proposed vehicles to under-licensed drivers whose records are valid."""
    return publish(spark, data_dir, out_dir, plan_reassignments).read("corrections")


def plan_reassignments(data: Dataset) -> Changes:
    """Plan changes to ``employees``, ``drivers`` and ``corrections``.

    Each correction uses the employee's ``seq``.
    """
    proposals = propose_reassignments(data).filter("new_plate IS NOT NULL")
    proposals = proposals.join(data["drivers"].select("seq", "tax_code"), "tax_code")
    return plan_update(
        data, "drivers", proposals.selectExpr("seq", "tax_code", "new_plate AS plate")
    )


def propose_reassignments(data: Dataset) -> DataFrame:
    """Return ``tax_code``, ``old_plate`` and ``new_plate`` (null if no vehicle is available)."""
    type_rank = position_in("lower(vehicle_type)", VEHICLE_TYPES)
    class_rank = position_in("upper(licence_class)", LICENCE_CLASSES)
    under_licensed = join_driver_vehicles(data).filter(f"{type_rank} > {class_rank}")
    under_licensed = under_licensed.selectExpr(
        "false AS is_spare", f"{class_rank} AS rank", "plate", "tax_code"
    )
    spares = available_vehicles_view(data).selectExpr(
        "true AS is_spare", f"{type_rank} AS rank", "plate"
    )
    candidates = union_all([under_licensed, spares]).filter("rank IS NOT NULL")
    groups = ordered_groups(candidates, ["is_spare", "rank"], ["plate", "tax_code"])
    counts = summarize(groups.rows, ["is_spare", "rank"], n="count(*)").collect()
    counts = {(row.is_spare, row.rank): row.n for row in counts}

    # Index spare vehicles from lightest to heaviest. Each licence class gets the next index range.
    spare_offsets = []
    assigned_offsets = []
    n_spares = 0
    n_assigned = 0
    for rank in range(1, len(VEHICLE_TYPES) + 2):
        spare_offsets.append(n_spares)
        assigned_offsets.append(n_assigned)
        n_spares += counts.get((True, rank), 0)
        n_assigned = min(n_assigned + counts.get((False, rank), 0), n_spares)

    numbered = groups.running(number=earlier("count")).rows
    spare_offsets_sql, assigned_offsets_sql = (
        f"array({', '.join(map(str, offsets))})"
        for offsets in (spare_offsets, assigned_offsets)
    )
    indexed_spares = numbered.filter("is_spare").selectExpr(
        f"{spare_offsets_sql}[rank - 1] + number AS place", "plate AS new_plate"
    )
    under_licensed = define(
        numbered.filter("NOT is_spare"),
        place=f"{assigned_offsets_sql}[rank - 1] + number",
    )
    return under_licensed.join(indexed_spares, "place", "left").selectExpr(
        "tax_code",
        "plate AS old_plate",
        f"IF(place < {assigned_offsets_sql}[rank], new_plate, NULL) AS new_plate",
    )
