"""Columns, keys and constraints of every table.

Sixteen entities are stored in eleven files: ``employees`` nests each person's staff and driver
records, and ``sites`` combines offices, workshops, suppliers and consignees. Jobs validate these
constraints; input files are never assumed to satisfy them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from roadledger import vocabulary as words
from roadledger.functions.text import EMAIL_PATTERN, any_of, is_in, mask_to_regex
from roadledger.functions.times import format_month


@dataclass(frozen=True)
class Field:
    """A column and the constraints on its values.

    Attributes:
        width: Maximum string length in code points, as a number or a per-row SQL expression.
        digits: Maximum number of digits, excluding the sign.
        pattern: A regular expression that must match somewhere in the string.
        values: The allowed values, compared case-insensitively.
        kinds: The site kinds that the column applies to; empty if it applies to every row.
    """

    name: str
    type: str = "string"
    required: bool = True
    unique: bool = False
    width: int | str | None = None
    digits: int | None = None
    pattern: str | None = None
    values: tuple[str, ...] = ()
    kinds: tuple[str, ...] = ()

    @property
    def applies(self) -> str:
        """A SQL predicate matching the rows that this column applies to."""
        return is_in("kind", self.kinds) if self.kinds else "true"


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is always ``seq``, the row's arrival order.

    Attributes:
        parents: The entities it references. Foreign key columns are named after the parent keys.
        checks: Row-level checks by name, as SQL predicates that are true for invalid rows.
        nested: The nested tables, keyed by struct column name.
        redelivers: Whether the same record may be delivered more than once.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parents: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    nested: Mapping[str, str] = field(default_factory=dict)
    redelivers: bool = False

    def __getitem__(self, column: str) -> Field:
        return {spec.name: spec for spec in self.fields}[column]

    def fields_except(self, *columns: str) -> tuple[Field, ...]:
        """Return all fields except those named in ``columns``."""
        return tuple(spec for spec in self.fields if spec.name not in columns)

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return ["seq", *(spec.name for spec in self.fields), *self.nested]

    @property
    def ddl(self) -> str:
        """The DDL schema string used to read the table's files."""
        structs = [
            f"{name} struct<{_to_ddl(TABLES[table])}>"
            for name, table in self.nested.items()
        ]
        return ", ".join(["seq bigint", _to_ddl(self), *structs])


@dataclass(frozen=True)
class SiteKind:
    """An entity stored in ``sites``: its ``kind`` discriminator and its alias for ``site_id``."""

    kind: str
    key: str


def _to_ddl(table: Table) -> str:
    return ", ".join(f"{spec.name} {spec.type}" for spec in table.fields)


def _identifier_field(name: str, mask: str, unique: bool = False) -> Field:
    """Build a string field whose pattern and length limit enforce a full match of ``mask``."""
    return Field(name, width=len(mask), pattern=mask_to_regex(mask), unique=unique)


def _violates_date_floor(column: str) -> str:
    return f"CAST({column} AS DATE) <= DATE '{words.DATE_FLOOR}'"


SITE_KINDS = {
    "offices": SiteKind("office", "office_id"),
    "workshops": SiteKind("workshop", "workshop_vat"),
    "suppliers": SiteKind("supplier", "supplier_vat"),
    "consignees": SiteKind("consignee", "consignee_vat"),
}

TRIP_KEY = ("depart_ts", "tax_code")

_COMPANY_KINDS = ("workshop", "supplier", "consignee")
_TAX_CODE = _identifier_field("tax_code", words.TAX_CODE_MASK)
_UNPATTERNED_TAX_CODE = replace(_TAX_CODE, pattern=None)
_PLATE = _identifier_field("plate", words.PLATE_MASK)
_CONTRACT_ID = _identifier_field("contract_id", words.CONTRACT_MASK)

IS_PERMANENT = is_in("contract_type", [words.PERMANENT], any_case=True)
IS_TEMPORARY = is_in("contract_type", words.TEMPORARY_TYPES, any_case=True)
HAS_INVALID_TERMS = f"NOT IF(duration_years IS NULL, {IS_PERMANENT}, {IS_TEMPORARY})"
HAS_INVALID_VEHICLE_CLASS = "NOT " + any_of(
    f"lower(vehicle_type) = '{vehicle_type}' AND max_load = {limit}"
    for vehicle_type, limit in words.LOAD_LIMITS.items()
)
_IS_UNKNOWN_KIND = (
    is_in("kind", [site.kind for site in SITE_KINDS.values()]) + " IS NOT TRUE"
)

TABLES = {
    "employees": Table(
        (
            Field("depot_id", "bigint"),
            _TAX_CODE,
            Field("first_name", width=20),
            Field("last_name", width=20),
            Field("birth_date", "date"),
        ),
        key=("tax_code",),
        nested={"staff": "staff", "driver": "drivers"},
    ),
    "sites": Table(
        (
            Field("kind", required=False),
            Field("site_id", width=11),
            Field(
                "site_name", width="IF(kind = 'workshop', 20, 30)", kinds=_COMPANY_KINDS
            ),
            Field("street", width=30, kinds=_COMPANY_KINDS),
            Field("city", width=20, kinds=_COMPANY_KINDS),
            Field("postcode", width=5, kinds=_COMPANY_KINDS),
            Field("product_type", width=30, kinds=("supplier",)),
            Field(
                "email",
                width=30,
                pattern=EMAIL_PATTERN,
                unique=True,
                kinds=("consignee",),
            ),
            Field("floor_no", "bigint", kinds=("office",)),
            Field("capacity", "bigint", kinds=("office",)),
        ),
        key=("kind", "site_id"),
        checks={"site_kind": _IS_UNKNOWN_KIND},
    ),
    "vehicles": Table(
        (
            _PLATE,
            Field("purchase_cost", "bigint"),
            Field("max_load", "int", digits=3),
            Field("vehicle_type", width=20, values=words.VEHICLE_TYPES),
            Field("make", width=10, values=words.MAKES),
        ),
        key=("plate",),
        checks={"vehicle_class": HAS_INVALID_VEHICLE_CLASS},
    ),
    "staff": Table(
        (
            Field("office_id", width=11),
            Field("badge", width=5, unique=True),
            Field("job_role", width=30, values=words.ROLES),
        ),
        key=("tax_code",),
        parents=("employees", "offices"),
    ),
    "drivers": Table(
        (
            Field("licence_class", width=3, values=words.LICENCE_CLASSES),
            _identifier_field("licence_no", words.LICENCE_MASK, unique=True),
            replace(_PLATE, unique=True),
        ),
        key=("tax_code",),
        parents=("employees", "vehicles"),
    ),
    "contracts": Table(
        (
            _CONTRACT_ID,
            _TAX_CODE,
            Field("duration_years", "decimal(10,2)", required=False),
            Field("contract_type", width=25),
            Field("start_ts", "timestamp_ntz"),
        ),
        key=("contract_id",),
        parents=("employees",),
        checks={
            "contract_terms": HAS_INVALID_TERMS,
            "date_floor": _violates_date_floor("start_ts"),
        },
    ),
    "payslips": Table(
        (
            Field("pay_date", "date"),
            _CONTRACT_ID,
            Field("amount", "int", digits=4),
            Field("deductions", "int", digits=3),
        ),
        key=("pay_date", "contract_id"),
        parents=("contracts",),
        redelivers=True,
    ),
    "leaves": Table(
        (
            Field("start_date", "date"),
            _UNPATTERNED_TAX_CODE,
            Field("end_date", "date"),
            Field("pay", "bigint", required=False),
            Field("leave_type", width=30, required=False),
        ),
        key=("start_date", "tax_code"),
        parents=("employees",),
        redelivers=True,
    ),
    "attendance": Table(
        (
            Field("work_date", "date"),
            _TAX_CODE,
            Field("clock_in", "timestamp_ntz", required=False),
            Field("clock_out", "timestamp_ntz", required=False),
        ),
        key=("work_date", "tax_code"),
        parents=("staff",),
        checks={"date_floor": _violates_date_floor("work_date")},
        redelivers=True,
    ),
    "maintenance": Table(
        (
            Field("invoice_id", width=6),
            _PLATE,
            Field("workshop_vat", width=11),
            Field("job_cost", "int", digits=4),
            Field("start_date", "date"),
            Field("end_date", "date"),
        ),
        key=("invoice_id",),
        parents=("vehicles", "workshops"),
        redelivers=True,
    ),
    "trips": Table(
        (
            Field("depart_ts", "timestamp_ntz"),
            _TAX_CODE,
            Field("supplier_vat", width=11),
            Field("km", "int", digits=4),
            Field("stops", "bigint"),
            Field("duration_h", "bigint"),
        ),
        key=TRIP_KEY,
        parents=("drivers", "suppliers"),
        redelivers=True,
    ),
    "shipments": Table(
        (
            Field("tracking_id", width=10),
            Field("depart_ts", "timestamp_ntz"),
            _UNPATTERNED_TAX_CODE,
            Field("deliver_ts", "timestamp_ntz"),
            Field("consignee_vat", width=11),
        ),
        key=("tracking_id",),
        parents=("trips", "consignees"),
        redelivers=True,
    ),
    "lots": Table(
        (
            _identifier_field("waybill_id", words.WAYBILL_MASK),
            Field("tracking_id", width=10),
            Field("weight", "bigint"),
            Field("product_type", width=30, required=False),
        ),
        key=("waybill_id",),
        parents=("shipments",),
        redelivers=True,
    ),
    "bookings": Table(
        (
            Field("depart_ts", "timestamp_ntz"),
            Field("km", "int", digits=4),
            Field("supplier_vat"),
            Field("consignee_vat"),
            Field("deliver_ts", "timestamp_ntz"),
            Field("weight", "bigint"),
            Field("product_type", width=30, required=False),
        ),
        key=("seq",),
        parents=("suppliers", "consignees"),
        checks={"distance": "km < 0"},
    ),
    "requests": Table(
        (
            Field("depot_id", "bigint"),
            Field("kind"),
            Field("tax_code", required=False),
            Field("first_name", required=False),
            Field("last_name", required=False),
            Field("contract_type", required=False),
            Field("duration_years", "decimal(10,2)", required=False),
            Field("entity", required=False),
            Field("row_key", required=False),
            Field("set_column", required=False),
            Field("set_value", required=False),
            Field("literals", "array<string>", required=False),
        ),
        key=("seq",),
        nested={"booking": "bookings"},
    ),
}

# The columns that an update by key may set, per entity.
UPDATABLE_FIELDS = {
    "employees": TABLES["employees"].fields_except("depot_id", "tax_code"),
    "staff": TABLES["staff"].fields,
    "drivers": TABLES["drivers"].fields,
    **{
        entity: tuple(
            spec for spec in TABLES["sites"].fields if site.kind in spec.kinds
        )
        for entity, site in SITE_KINDS.items()
    },
    "lots": TABLES["lots"].fields_except("waybill_id"),
}

TABLES["new_values"] = Table(
    tuple(
        {
            spec.name: spec for fields in UPDATABLE_FIELDS.values() for spec in fields
        }.values()
    ),
    key=("seq",),
)
TABLES["changes"] = Table(
    (Field("entity"), Field("row_key"), Field("set_columns", "array<string>")),
    key=("seq",),
    nested={"new_values": "new_values"},
)

# Maps each nested entity to its struct column in ``employees``.
EMPLOYEE_SUBTYPES = {
    entity: column for column, entity in TABLES["employees"].nested.items()
}

# Tables validated on load, in dependency order, and the subset stored in their own files.
RECORD_TABLES = tuple(name for name, table in TABLES.items() if table.key != ("seq",))
DATA_TABLES = tuple(name for name in RECORD_TABLES if name not in EMPLOYEE_SUBTYPES)

# The date column from which each month-partitioned table derives its partition.
DATE_COLUMNS = {
    "payslips": "pay_date",
    "attendance": "work_date",
    "trips": "depart_ts",
    "shipments": "depart_ts",
}

# The sixteen entities in dependency order, parents first.
ENTITIES = (*SITE_KINDS, *(name for name in RECORD_TABLES if name != "sites"))


def get_key_columns(entity: str) -> list[str]:
    """Return an entity's key column names, which child tables also use for their foreign keys."""
    return (
        [SITE_KINDS[entity].key] if entity in SITE_KINDS else list(TABLES[entity].key)
    )


def get_parent_entities(entity: str) -> tuple[str, ...]:
    """Return the entities that ``entity`` references by foreign key."""
    return () if entity in SITE_KINDS else TABLES[entity].parents


def get_identifier_columns(table: str) -> list[str]:
    """Return the string columns used for lookups: primary keys, foreign keys and unique columns."""
    keys = {
        name
        for entity in (table, *get_parent_entities(table))
        for name in get_key_columns(entity)
    }
    string_fields = (spec for spec in TABLES[table].fields if spec.type == "string")
    columns = [spec.name for spec in string_fields if spec.unique or spec.name in keys]
    for struct_column, nested_table in TABLES[table].nested.items():
        columns += (
            f"{struct_column}.{name}" for name in get_identifier_columns(nested_table)
        )
    return columns


def month_partition_expr(table: str) -> str:
    """Return the SQL expression for the month partition of a dated table."""
    return f"coalesce({format_month(DATE_COLUMNS[table])}, 'unknown')"


def get_storage_table(name: str) -> str:
    """Return the physical table that stores the records of a table or entity."""
    return (
        "employees"
        if name in EMPLOYEE_SUBTYPES
        else "sites" if name in SITE_KINDS else name
    )
