"""Row factories and Parquet I/O for small test datasets. All people, firms and codes are fictional."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadledger.sources.schema import DATA_TABLES, TABLES

INPUT_TABLES = (*DATA_TABLES, "requests", "changes")
DEFAULT_DEPART_TS = datetime(2022, 10, 3, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<string>": pa.list_(pa.string()),
}


class Record(dict):
    """A row whose columns can also be read as attributes."""

    __getattr__ = dict.get


def code(number: int) -> str:
    return f"TESTER80A01B{number:03d}C"


def plate(number: int) -> str:
    return f"ZZ{number:03d}ZZ"


def contract_id(number: int) -> str:
    return f"CON{number:07d}"


def waybill_id(number: int) -> str:
    return f"BILL{number:06d}"


def person(number: int, **columns) -> dict:
    names = {"first_name": "Ada", "last_name": f"Test{number}"}
    return (
        {
            "depot_id": 1,
            "tax_code": code(number),
            "birth_date": date(1980, 1, 1),
        }
        | names
        | columns
    )


def clerk(number: int, role: str = "Analista", office: str = "O1", **columns) -> dict:
    staff = {"office_id": office, "badge": f"B{number}", "job_role": role}
    return person(number, staff=staff, **columns)


def trucker(number: int, licence: str = "CE", **columns) -> dict:
    driver = {
        "licence_class": licence,
        "licence_no": f"LN{number:07d}X",
        "plate": plate(number),
    }
    return person(number, driver=driver, **columns)


def vehicle(number: int, vehicle_type: str = "furgone", max_load: int = 100) -> dict:
    vehicle_class = {"vehicle_type": vehicle_type, "max_load": max_load}
    return {
        "plate": plate(number),
        "purchase_cost": 30000,
        "make": "Iveco",
    } | vehicle_class


def office(site_id: str, capacity: int = 5) -> dict:
    return {"kind": "office", "site_id": site_id, "floor_no": 1, "capacity": capacity}


def firm(kind: str, site_id: str, **columns) -> dict:
    address = {"street": "Via Prova 1", "city": "Prova", "postcode": "00100"}
    business_details = {"product_type": "tiles", "email": f"{site_id}@firm.example"}
    return (
        {
            "kind": kind,
            "site_id": site_id,
            "site_name": f"Firm {site_id}",
        }
        | address
        | business_details
        | columns
    )


def contract(
    number: int, employee: int, contract_type: str = "Indeterminato", **columns
) -> dict:
    terms = {
        "contract_type": contract_type,
        "duration_years": None if contract_type.lower() == "indeterminato" else 2,
        "start_ts": datetime(2020, 1, 1),
    }
    return (
        {"contract_id": contract_id(number), "tax_code": code(employee)}
        | terms
        | columns
    )


def payslip(number: int, amount: int, pay_date: date = date(2022, 6, 27)) -> dict:
    return {
        "pay_date": pay_date,
        "contract_id": contract_id(number),
        "amount": amount,
        "deductions": 9,
    }


def trip(driver: int, depart_ts: datetime = DEFAULT_DEPART_TS, **columns) -> dict:
    defaults = {"supplier_vat": "S1", "km": 360, "stops": 1, "duration_h": 4}
    return {"depart_ts": depart_ts, "tax_code": code(driver)} | defaults | columns


def shipment(
    tracking_id: str, driver: int, depart_ts: datetime = DEFAULT_DEPART_TS, **columns
) -> dict:
    key_fields = {
        "tracking_id": tracking_id,
        "depart_ts": depart_ts,
        "tax_code": code(driver),
    }
    return key_fields | {"deliver_ts": depart_ts, "consignee_vat": "C1"} | columns


def lot(number: int, tracking_id: str, weight: int, **columns) -> dict:
    return {
        "waybill_id": waybill_id(number),
        "tracking_id": tracking_id,
        "weight": weight,
    } | columns


def fleet(n_trips: int) -> dict[str, list]:
    """Build tables with ``n_trips`` trips, each with its own van, driver and shipment."""
    factories = {"vehicles": vehicle, "employees": trucker, "trips": trip}
    factories["shipments"] = lambda number: shipment(str(number), number)
    return {
        table: [*map(factory, range(n_trips))] for table, factory in factories.items()
    }


def request(kind: str, **columns) -> dict:
    return {"depot_id": 1, "kind": kind} | columns


def booking(
    depart_ts: datetime = DEFAULT_DEPART_TS, depot_id: int = 1, **fields
) -> dict:
    defaults = {"km": 90, "supplier_vat": "S1", "consignee_vat": "C1", "weight": 10}
    timestamps = {"depart_ts": depart_ts, "deliver_ts": depart_ts}
    return request("book", depot_id=depot_id, booking=defaults | timestamps | fields)


def change(entity: str, row_key: str, **values) -> dict:
    return {
        "entity": entity,
        "row_key": row_key,
        "set_columns": [*values],
        "new_values": values,
    }


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to Parquet, defaulting ``seq`` to the 1-based row number."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        rows = [{"seq": seq} | row for seq, row in enumerate(tables.get(name, []), 1)]
        schema = pa.schema([("seq", pa.int64()), *_get_arrow_fields(name)])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_records(folder: str, table: str) -> list[Record]:
    """Read a table, deduplicate and sort it by ``seq``, and convert empty strings to None."""
    rows_by_seq = {
        row["seq"]: row
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }
    return [_empty_to_none(rows_by_seq[seq]) for seq in sorted(rows_by_seq)]


def _empty_to_none(value):
    if isinstance(value, dict):
        return Record({name: _empty_to_none(item) for name, item in value.items()})
    return None if value == "" else value


def _get_arrow_fields(table: str) -> list[tuple]:
    top_level_fields = [
        (field.name, _ARROW_TYPES[field.type]) for field in TABLES[table].fields
    ]
    nested = TABLES[table].nested.items()
    return top_level_fields + [
        (name, pa.struct(_get_arrow_fields(nested_table)))
        for name, nested_table in nested
    ]
