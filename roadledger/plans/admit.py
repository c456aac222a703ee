"""Admission jobs that validate and load submitted records, one job per table.

Each job validates records against the stored parent rows (see ``Admission``) and publishes three
tables: the accepted rows under the table's own name, ``quarantine`` with the rejected records and
their status, and ``verdicts`` with one row per record. The job returns ``verdicts``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.admission import Admission, ParentLookup, reject_orphans
from roadledger.policy import DEFAULT_POLICY, Policy
from roadledger.quality.constraints import violates_field
from roadledger.rules.verdicts import (
    IS_ACCEPTED_OR_WARNED,
    accept_pending,
    reject_where,
)
from roadledger.rules.workforce import cover_by_overlap
from roadledger.session import materialize
from roadledger.sources.dataset import Dataset, publish
from roadledger.sources.entities import select_sites_by_kind, replace_employee_subtype
from roadledger.sources.output import Changes
from roadledger.sources.schema import EMPLOYEE_SUBTYPES, SITE_KINDS, TABLES, TRIP_KEY

# Diagnostic columns added by the rules and included in the verdicts table.
_DIAGNOSTIC_COLUMNS = (
    "age",
    "min_pay",
    "colleagues",
    "n_away",
    "trip_position",
    "load_before",
)
_VERDICT_ID_COLUMNS = {
    "employees": ["depot_id"],
    "staff": ["tax_code"],
    "drivers": ["tax_code"],
}


def admit_employees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load employees, rejecting INVALID, AGE, DUPLICATE and DEPOT_FULL. Verdicts include age."""
    return _run_admission(spark, data_dir, out_dir, "employees", policy)


def admit_staff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load office staff, rejecting INVALID, ORPHAN, DUPLICATE, SECOND_DIRECTOR and OFFICE_FULL."""
    return _run_admission(spark, data_dir, out_dir, "staff", policy)


def admit_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load drivers, rejecting INVALID, ORPHAN, WRONG_LICENCE and DUPLICATE."""
    return _run_admission(spark, data_dir, out_dir, "drivers", policy)


def admit_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load contracts, rejecting INVALID, ORPHAN and DUPLICATE. There is no per-employee limit."""
    return _run_admission(spark, data_dir, out_dir, "contracts")


def admit_payslips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load payslips, rejecting INVALID, ORPHAN, UNDERPAID and DUPLICATE."""
    return _run_admission(spark, data_dir, out_dir, "payslips", policy)


def admit_leaves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load leaves, rejecting INVALID, ORPHAN, NOT_STAFF, NO_COVER by office size, and DUPLICATE."""
    return _run_admission(spark, data_dir, out_dir, "leaves", policy)


def admit_attendance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load attendance records, rejecting INVALID, ORPHAN, ON_LEAVE and DUPLICATE."""
    return _run_admission(spark, data_dir, out_dir, "attendance", policy)


def admit_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load vehicles, rejecting INVALID and DUPLICATE."""
    return _run_admission(spark, data_dir, out_dir, "vehicles")


def admit_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate offices, workshops, suppliers and consignees and load them into separate tables."""
    return _run_admission(spark, data_dir, out_dir, "sites")


def admit_maintenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load maintenance jobs, rejecting INVALID, ORPHAN, DUPLICATE and WORKSHOP_FULL."""
    return _run_admission(spark, data_dir, out_dir, "maintenance", policy)


def admit_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load logged trips, rejecting INVALID, ORPHAN and DUPLICATE. Overlapping trips are allowed."""
    return _run_admission(spark, data_dir, out_dir, "trips")


def admit_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load shipments, rejecting INVALID, ORPHAN and DUPLICATE.

    A trip's fourth and later shipments are kept as WARNED and also listed in ``warnings``.
    """
    return _run_admission(spark, data_dir, out_dir, "shipments", policy)


def admit_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load cargo lots, rejecting INVALID, ORPHAN, DUPLICATE and OVERWEIGHT.

    A lot is an orphan if its shipment, trip, driver or vehicle cannot be resolved.
    """
    return _run_admission(spark, data_dir, out_dir, "lots", policy)


def admit_leaves_by_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Accept stored leaves in arrival order, unless too many colleagues have overlapping leave.

    Rejects INVALID (missing end date), ORPHAN and NO_COVER. Non-office employees are exempt from
    the cover rule. Verdicts include ``n_away``.
    """
    return publish(spark, data_dir, out_dir, _plan_leaves_by_overlap, policy).read(
        "verdicts"
    )


def validate_submitted(data: Dataset, table: str, policy: Policy) -> DataFrame:
    """Return every submitted record of ``table`` with its validation status.

    Staff and driver records come from the stored employees, so that foreign key check is skipped.
    """
    admission = Admission.against(data, table, policy)
    if table not in EMPLOYEE_SUBTYPES:
        return admission.judge(data.records(table))
    records = data[table]
    if table == "drivers":
        records = reject_invalid_tax_codes(records)
    parents = {
        name: parent
        for name, parent in admission.parents.items()
        if name != "employees"
    }
    return replace(admission, parents=parents).judge(records)


def reject_invalid_tax_codes(records: DataFrame) -> DataFrame:
    """Mark staff or driver records with a malformed tax code as INVALID."""
    return reject_where(
        records, INVALID=violates_field(TABLES["employees"]["tax_code"])
    )


def split_by_status(validated: DataFrame, table: str) -> dict[str, DataFrame]:
    """Split validated records into the accepted tables, ``quarantine`` and ``verdicts``."""
    diagnostics = [name for name in _DIAGNOSTIC_COLUMNS if name in validated.columns]
    validated = materialize(
        validated.select(*get_record_columns(table), *diagnostics, "status"), dense=True
    )
    return {
        **build_accepted_tables(validated, table),
        "quarantine": validated.filter(f"NOT {IS_ACCEPTED_OR_WARNED}"),
        "verdicts": validated.select(
            "seq", *_VERDICT_ID_COLUMNS.get(table, []), *diagnostics, "status"
        ),
    }


def build_accepted_tables(validated: DataFrame, table: str) -> dict[str, DataFrame]:
    """Build the table of accepted records, plus any per-kind site tables or shipment warnings."""
    accepted = validated.filter(IS_ACCEPTED_OR_WARNED).select(get_record_columns(table))
    tables = {table: accepted}
    if table == "sites":
        tables.update(
            {entity: select_sites_by_kind(accepted, entity) for entity in SITE_KINDS}
        )
    if "trip_position" in validated.columns:
        warned = validated.filter("status = 'WARNED'")
        tables["warnings"] = warned.select(
            "seq", "tracking_id", *TRIP_KEY, "trip_position"
        )
    return tables


def get_record_columns(table: str) -> list[str]:
    """Return the record columns of ``table``, including employee identifiers for subtypes."""
    seq, *columns = TABLES[table].columns
    return (
        [seq, "depot_id", "tax_code", *columns]
        if table in EMPLOYEE_SUBTYPES
        else [seq, *columns]
    )


def _run_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    return publish(spark, data_dir, out_dir, _plan_admission, table, policy).read(
        "verdicts"
    )


def _plan_admission(data: Dataset, table: str, policy: Policy) -> Changes:
    tables = split_by_status(validate_submitted(data, table, policy), table)
    if table in EMPLOYEE_SUBTYPES:
        tables["employees"] = replace_employee_subtype(
            data["employees"], table, tables[table]
        )
    return Changes(replace=tables)


def _plan_leaves_by_overlap(data: Dataset, policy: Policy) -> Changes:
    offices = ParentLookup(
        data["employees"].select("tax_code", "staff.office_id"), ["tax_code"]
    )
    leaves = reject_orphans(
        reject_where(data["leaves"], INVALID="end_date IS NULL"), offices
    )
    validated = accept_pending(cover_by_overlap(leaves, policy))
    return Changes(replace=split_by_status(validated, "leaves"))
