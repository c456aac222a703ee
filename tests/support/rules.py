"""Constraints and thresholds reimplemented in plain Python to verify the library independently."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import Record, read_records

PRIMARY_KEYS = {
    "employees": ["tax_code"],
    "staff": ["tax_code"],
    "drivers": ["tax_code"],
    "sites": ["kind", "site_id"],
    "vehicles": ["plate"],
    "contracts": ["contract_id"],
    "payslips": ["pay_date", "contract_id"],
    "leaves": ["start_date", "tax_code"],
    "attendance": ["work_date", "tax_code"],
    "maintenance": ["invoice_id"],
    "trips": ["depart_ts", "tax_code"],
    "shipments": ["tracking_id"],
    "lots": ["waybill_id"],
}
SITE_KINDS = {
    f"{kind}s": kind for kind in ("office", "workshop", "supplier", "consignee")
}
MIN_PAY = {
    "Segretario": 1200,
    "Manager": 1300,
    "Analista": 1950,
    "Legale": 2300,
    "Direttore": 3000,
}
VEHICLE_LOAD_LIMITS = {"furgone": 100, "motrice": 200, "bilico": 450, "autotreno": 700}
ROLE_PATTERN = "(?i)" + "|".join(MIN_PAY)
VEHICLE_MAKE_PATTERN = "(?i)mercedes|iveco|scania|daf"
TAX_CODE_PATTERN = r"[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]"

_PLATE_PATTERN = r"[A-Z]{2}\d{3}[A-Z]{2}"
_CONTRACT_ID_PATTERN = r"[A-Z]{3}\d{7}"
_SITE_FIELD_FORMATS = {
    "site_id": 11,
    "site_name": 30,
    "street": 30,
    "city": 20,
    "postcode": 5,
}

# Required column formats: a regex, a maximum character or digit count, or None for any value.
_REQUIRED_FIELD_FORMATS = {
    "employees": {
        "tax_code": TAX_CODE_PATTERN,
        "first_name": 20,
        "last_name": 20,
        "birth_date": None,
    },
    "staff": {"office_id": 11, "badge": 5, "job_role": ROLE_PATTERN},
    "drivers": {
        "licence_class": "(?i)b1|c1|c|ce",
        "licence_no": r"[A-Z]{2}\d{7}[A-Z]",
        "plate": _PLATE_PATTERN,
    },
    "office": {"site_id": 11, "floor_no": None, "capacity": None},
    "workshop": _SITE_FIELD_FORMATS | {"site_name": 20},
    "supplier": _SITE_FIELD_FORMATS | {"product_type": 30},
    "consignee": _SITE_FIELD_FORMATS | {"email": r"(?!.{31})\w.*@\w.*"},
    "vehicles": {
        "plate": _PLATE_PATTERN,
        "purchase_cost": None,
        "max_load": 3,
        "vehicle_type": 20,
        "make": VEHICLE_MAKE_PATTERN,
    },
    "contracts": {
        "contract_id": _CONTRACT_ID_PATTERN,
        "tax_code": TAX_CODE_PATTERN,
        "start_ts": None,
    },
    "payslips": {
        "pay_date": None,
        "contract_id": _CONTRACT_ID_PATTERN,
        "amount": 4,
        "deductions": 3,
    },
    "leaves": {"start_date": None, "tax_code": 16, "end_date": None},
    "attendance": {"work_date": None, "tax_code": TAX_CODE_PATTERN},
    "maintenance": {
        "invoice_id": 6,
        "plate": _PLATE_PATTERN,
        "workshop_vat": 11,
        "job_cost": 4,
    }
    | {"start_date": None, "end_date": None},
    "trips": {
        "depart_ts": None,
        "tax_code": TAX_CODE_PATTERN,
        "supplier_vat": 11,
        "km": 4,
    }
    | {"stops": None, "duration_h": None},
    "shipments": {"tracking_id": 10, "tax_code": 16, "consignee_vat": 11}
    | {"depart_ts": None, "deliver_ts": None},
    "lots": {"waybill_id": r"[A-Z]{4}\d{6}", "tracking_id": 10, "weight": None},
    "bookings": dict.fromkeys(
        ["depart_ts", "km", "supplier_vat", "consignee_vat", "deliver_ts", "weight"]
    ),
}
_ROW_CHECKS = {
    "vehicles": lambda row: VEHICLE_LOAD_LIMITS.get(row.vehicle_type.lower())
    == row.max_load,
    "contracts": lambda row: has_consistent_terms(row)
    and row.start_ts >= datetime(1990, 1, 2),
    "attendance": lambda row: row.work_date > date(1990, 1, 1),
    "leaves": lambda row: len(row.leave_type or "") <= 30,
    "lots": lambda row: len(row.product_type or "") <= 30,
    "bookings": lambda row: len(row.product_type or "") <= 30 and 0 <= row.km <= 9999,
}


def key(table: str, row: Record):
    """Return the row's primary key in ``table``, or None if any key column is null."""
    parts = tuple(row[name] for name in PRIMARY_KEYS[table])
    return None if None in parts else parts if len(parts) > 1 else parts[0]


def read_deduplicated_tables(folder: str) -> Record:
    """Read each table, keeping the first record for each non-null primary key."""
    tables = Record({name: {} for name in PRIMARY_KEYS})
    for name in PRIMARY_KEYS.keys() - {"staff", "drivers"}:
        for row in read_records(folder, name):
            if key(name, row) is not None:
                tables[name].setdefault(key(name, row), row)
    for name in ("staff", "drivers"):
        tables[name] = {
            row.tax_code: row for row in unnest(tables.employees.values(), name)
        }
    return tables


def unnest(employees, table: str) -> list[Record]:
    struct_col = "driver" if table == "drivers" else "staff"
    return [
        Record(row | row[struct_col])
        for row in employees
        if row[struct_col] is not None
    ]


def matches_format(value, fmt) -> bool:
    if value is None or fmt is None:
        return value is not None
    if isinstance(fmt, str):
        return bool(re.fullmatch(fmt, value))
    return len(value if isinstance(value, str) else str(abs(value))) <= fmt


def is_valid(table: str, row: Record) -> bool:
    formats = _REQUIRED_FIELD_FORMATS.get(row.kind if table == "sites" else table)
    has_valid_fields = formats and all(
        matches_format(row.get(name), fmt) for name, fmt in formats.items()
    )
    return bool(has_valid_fields and _ROW_CHECKS.get(table, bool)(row))


def parse_assignments(change: Record) -> dict | None:
    """Return the column values set by a keyed update, or None if the update is invalid."""
    formats = _REQUIRED_FIELD_FORMATS.get(
        SITE_KINDS.get(change.entity, change.entity), {}
    )
    formats = {
        name: formats[name]
        for name in formats.keys() - {"tax_code", "site_id", "waybill_id"}
    }
    values = {
        name: (change.new_values or {}).get(name) for name in change.set_columns or []
    }
    to_validate = dict(values)
    if change.entity == "lots" and len(values.get("product_type") or "") <= 30:
        to_validate.pop("product_type", None)
    is_known_entity = change.entity in (
        "employees",
        "staff",
        "drivers",
        "lots",
        *SITE_KINDS,
    )
    has_valid_fields = all(
        name in formats and matches_format(to_validate[name], formats[name])
        for name in to_validate
    )
    return values if is_known_entity and values and has_valid_fields else None


def has_consistent_terms(row: Record) -> bool:
    fixed_term_types = "determinato|part-time|apprendistato"
    allowed_types = "indeterminato" if row.duration_years is None else fixed_term_types
    return matches_format(row.contract_type, f"(?i){allowed_types}")


def parents(table: str, row: Record) -> list[tuple]:
    """Return the foreign key references of ``row`` as (parent table, key) pairs."""
    return {
        "staff": [("employees", row.tax_code), ("sites", ("office", row.office_id))],
        "drivers": [("employees", row.tax_code), ("vehicles", row.plate)],
        "contracts": [("employees", row.tax_code)],
        "payslips": [("contracts", row.contract_id)],
        "leaves": [("employees", row.tax_code)],
        "attendance": [("staff", row.tax_code)],
        "maintenance": [
            ("vehicles", row.plate),
            ("sites", ("workshop", row.workshop_vat)),
        ],
        "trips": [("drivers", row.tax_code), ("sites", ("supplier", row.supplier_vat))],
        "shipments": [
            ("trips", (row.depart_ts, row.tax_code)),
            ("sites", ("consignee", row.consignee_vat)),
        ],
        "lots": [("shipments", row.tracking_id)],
        "bookings": [
            ("sites", ("supplier", row.supplier_vat)),
            ("sites", ("consignee", row.consignee_vat)),
        ],
    }.get(table, [])


def screen(tables: Record, table: str, row: Record | None) -> str | None:
    """Return INVALID if the row fails validation, ORPHAN if a parent row is missing, or None."""
    if row is None or not is_valid(table, row):
        return "INVALID"
    return (
        None
        if all(parent_key in tables[name] for name, parent_key in parents(table, row))
        else "ORPHAN"
    )


def get_trip_and_load_limit(tables: Record, lot: Record) -> tuple | None:
    """Return a lot's trip key and vehicle load limit, or None if any foreign key lookup fails."""
    shipment = tables.shipments.get(lot.tracking_id)
    trip = shipment and tables.trips.get(key("trips", shipment))
    driver = trip and tables.drivers.get(trip.tax_code)
    vehicle = driver and tables.vehicles.get(driver.plate)
    return vehicle and (key("trips", trip), vehicle.max_load)


def reaches_load_limit(load: int | None, weight: int, limit: int | None) -> bool:
    return load is not None and limit is not None and load + weight >= limit


def is_underpaid(tables: Record, payslip: Record) -> bool:
    staff_member = tables.staff.get(tables.contracts[payslip.contract_id].tax_code)
    min_pay = MIN_PAY.get(staff_member.job_role) if staff_member else 1200
    return min_pay is not None and payslip.amount < min_pay


def get_busy_until(depart_ts: datetime, hours: int) -> datetime:
    return depart_ts + timedelta(hours=hours + 8)


def whole(number: Decimal) -> int:
    return int(number.to_integral_value(ROUND_HALF_UP))


def read_number(text: str | None, bits: int = 64) -> int | None:
    if not matches_format(text, r" *[+-]?[0-9]+(\.[0-9]+)? *"):
        return None
    number = whole(Decimal(text))
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def _parse_int(text: str) -> int | None:
    return read_number(text, 32)


def _parse_timestamp(text: str) -> datetime | None:
    match = re.fullmatch(r" *(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d) *", text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_date(text: str) -> date | None:
    timestamp = _parse_timestamp(f"{text.rstrip(' ')} 0:00")
    return timestamp and timestamp.date()


COLUMN_PARSERS = {
    "trips": {
        "depart_ts": _parse_timestamp,
        "tax_code": str,
        "supplier_vat": str,
        "km": _parse_int,
    }
    | {"stops": read_number, "duration_h": read_number},
    "payslips": {
        "pay_date": _parse_date,
        "contract_id": str,
        "amount": _parse_int,
        "deductions": _parse_int,
    },
    "vehicles": {"plate": str, "purchase_cost": read_number, "max_load": _parse_int}
    | {"vehicle_type": str, "make": str},
}


def parse_insert_row(request: Record) -> Record | None:
    """Parse an insert's literals into a row, or return None if the literal count is wrong."""
    parsers = COLUMN_PARSERS[request.entity]
    if len(request.literals or []) != len(parsers):
        return None
    column_literals = zip(parsers, request.literals)
    return Record(
        {name: parsers[name](text) if text else None for name, text in column_literals}
    )
