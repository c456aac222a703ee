"""Convert between shared storage tables and flattened per-entity views."""

from typing import Protocol

from pyspark.sql import DataFrame

from roadledger.sources.schema import EMPLOYEE_SUBTYPES, SITE_KINDS, TABLES


class EntitySource(Protocol):
    """A lookup from entity name to its rows, one per key, such as a ``Dataset`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def extract_employee_subtype(employees: DataFrame, entity: str) -> DataFrame:
    """Select ``staff`` or ``drivers`` from ``employees``, flattening their struct into columns."""
    struct_col = EMPLOYEE_SUBTYPES[entity]
    subtype_df = employees.filter(f"{struct_col} IS NOT NULL")
    return subtype_df.selectExpr("seq", "depot_id", "tax_code", f"{struct_col}.*")


def select_sites_by_kind(sites: DataFrame, entity: str) -> DataFrame:
    """Select offices, workshops, suppliers or consignees from ``sites``, with their own columns."""
    site_kind = SITE_KINDS[entity]
    columns = [
        field.name for field in TABLES["sites"].fields if site_kind.kind in field.kinds
    ]
    return sites.filter(f"kind = '{site_kind.kind}'").selectExpr(
        "seq", f"site_id AS {site_kind.key}", *columns
    )


def replace_employee_subtype(
    employees: DataFrame, entity: str, subtype_df: DataFrame
) -> DataFrame:
    """Replace all ``staff`` or ``drivers`` records in ``employees`` with ``subtype_df``."""
    struct_col = EMPLOYEE_SUBTYPES[entity]
    fields = ", ".join(field.name for field in TABLES[entity].fields)
    nested_df = subtype_df.selectExpr("tax_code", f"struct({fields}) AS {struct_col}")
    return (
        employees.drop(struct_col)
        .join(nested_df, "tax_code", "left")
        .select(employees.columns)
    )
