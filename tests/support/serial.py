"""In-memory reference model that processes one record or request at a time. Not optimized."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import rules
from tests.support.rules import PRIMARY_KEYS, key
from tests.support.tables import Record, read_records

_LOAD_ORDER = (
    "vehicles",
    "sites",
    *(name for name in PRIMARY_KEYS if name not in ("vehicles", "sites")),
)
_UNIQUE_COLUMNS = {
    "staff": ["badge"],
    "drivers": ["licence_no", "plate"],
    "consignee": ["email"],
}
_SITE_KINDS = ("office", "workshop", "supplier", "consignee")


def _get_unique_keys(table: str, row: Record) -> set:
    return {
        key(table, row),
        *((name, row[name]) for name in _UNIQUE_COLUMNS.get(row.kind or table, [])),
    }


def _period_contains(period: Record, day: date) -> bool:
    start, end = period.start_date, period.end_date
    return bool(start and end) and start <= day <= end


class SerialTables:
    """Dictionary-backed tables that are updated sequentially.

    ``new_id(column, request)`` generates the IDs for rows that a request creates.
    """

    def __init__(self, tables: Record | None = None, new_id=None):
        self.tables = tables or Record({name: {} for name in PRIMARY_KEYS})
        self.new_id = new_id
        self.raised: set = set()
        self.hours: dict[int, int | None] = {}

    def load(self, folder: str, with_rules: bool) -> Counter:
        """Insert all records, parent tables first, and count them by entity and status."""
        return Counter(
            (entity, status) for entity, _, status in self.insert(folder, with_rules)
        )

    def insert(self, folder: str, with_rules: bool = True) -> list[tuple]:
        """Append records to the existing tables and return ``(entity, seq, status)`` for each."""
        outcomes = []
        existing_employees = set(self.tables.employees)
        for table in _LOAD_ORDER:
            is_nested = table in ("staff", "drivers")
            rows = read_records(folder, "employees" if is_nested else table)
            seen_keys = {
                unique_key
                for row in self.rows(table)
                for unique_key in _get_unique_keys(table, row)
            }
            for row in rules.unnest(rows, table) if is_nested else rows:
                status = self._load_row(
                    table, row, seen_keys, existing_employees, with_rules
                )
                if table != "sites" or row.kind in _SITE_KINDS:
                    entity = f"{row.kind}s" if table == "sites" else table
                    outcomes.append((entity, row.seq, status))
        return outcomes

    def _load_row(
        self,
        table: str,
        row: Record,
        seen_keys: set,
        existing_employees: set,
        with_rules: bool,
    ) -> str:
        status = rules.screen(self.tables, table, row)
        if table in ("staff", "drivers") and not rules.matches_format(
            row.tax_code, rules.TAX_CODE_PATTERN
        ):
            status = "INVALID"
        if not status and table in ("staff", "drivers"):
            matches_parent_seq = self.tables.employees[row.tax_code].seq == row.seq
            status = (
                None
                if matches_parent_seq and row.tax_code not in existing_employees
                else "ORPHAN"
            )
        if (
            not status
            and table == "lots"
            and not rules.get_trip_and_load_limit(self.tables, row)
        ):
            status = "ORPHAN"
        status = status or (with_rules and self._objection(table, row))
        if status:
            return status
        unique_keys = _get_unique_keys(table, row)
        status = (
            "DUPLICATE"
            if unique_keys & seen_keys
            else with_rules and self._lack_of_room(table, row)
        )
        is_accepted = not status or status == "WARNED"
        if is_accepted:
            self.tables[table][key(table, row)] = row
        if is_accepted or not with_rules:
            seen_keys |= unique_keys
        return status or "ACCEPTED"

    def rows(self, table: str, **filters) -> list[Record]:
        rows = self.tables[table].values()
        return [
            row
            for row in rows
            if all(row[name] == value for name, value in filters.items())
        ]

    def _objection(self, table: str, row: Record) -> str | bool:
        if table == "employees":
            return (
                not 18 <= (date(2023, 1, 1) - row.birth_date).days // 365 <= 60
                and "AGE"
            )
        if table == "drivers":
            vehicle_type = self.tables.vehicles[row.plate].vehicle_type
            licence = row.licence_class
            is_disallowed = (vehicle_type, licence) in [
                ("motrice", "B1"),
                ("bilico", "B1"),
                ("bilico", "C1"),
            ]
            return (
                is_disallowed or vehicle_type == "autotreno" and licence != "CE"
            ) and "WRONG_LICENCE"
        if table == "payslips":
            return rules.is_underpaid(self.tables, row) and "UNDERPAID"
        if table == "leaves":
            employee = self.tables.staff.get(row.tax_code)
            if not employee:
                return "NOT_STAFF"
            return (
                len(self.rows("staff", office_id=employee.office_id)) > 3 and "NO_COVER"
            )
        if table == "attendance":
            leaves = self.rows("leaves", tax_code=row.tax_code)
            is_on_leave = any(
                _period_contains(leave, row.work_date) for leave in leaves
            )
            return (
                is_on_leave
                and bool(self.rows("attendance", tax_code=row.tax_code))
                and "ON_LEAVE"
            )
        return False

    def _lack_of_room(self, table: str, row: Record) -> str | bool:
        if table == "employees":
            return len(self.rows(table, depot_id=row.depot_id)) >= 40 and "DEPOT_FULL"
        if table == "staff":
            if row.job_role == "Direttore" and self.directors(row.depot_id):
                return "SECOND_DIRECTOR"
            capacity = self.tables.sites["office", row.office_id].capacity
            n_staff = len(self.rows(table, office_id=row.office_id))
            return capacity is not None and n_staff >= capacity and "OFFICE_FULL"
        if table == "maintenance":
            jobs = self.rows(table, workshop_vat=row.workshop_vat)
            n_open = sum(_period_contains(job, row.start_date) for job in jobs)
            return n_open >= 3 and "WORKSHOP_FULL"
        if table == "shipments":
            trip_shipments = self.rows(
                table, tax_code=row.tax_code, depart_ts=row.depart_ts
            )
            return len(trip_shipments) >= 3 and "WARNED"
        return table == "lots" and self._overloads(row, row.weight) and "OVERWEIGHT"

    def other_load(self, lot: Record) -> int | None:
        (depart_ts, tax_code), _ = rules.get_trip_and_load_limit(self.tables, lot)
        shipments = self.rows("shipments", tax_code=tax_code, depart_ts=depart_ts)
        tracking_ids = {shipment.tracking_id for shipment in shipments}
        trip_lots = [
            row
            for row in self.tables.lots.values()
            if row["tracking_id"] in tracking_ids
        ]
        weights = [
            row.weight for row in trip_lots if row is not lot and row.weight is not None
        ]
        return sum(weights) if weights else None

    def _overloads(self, lot: Record, weight: int) -> bool:
        return rules.reaches_load_limit(
            self.other_load(lot),
            weight,
            rules.get_trip_and_load_limit(self.tables, lot)[1],
        )

    def directors(self, depot_id: int) -> list[Record]:
        return self.rows("staff", depot_id=depot_id, job_role="Direttore")

    def serve(self, request: Record) -> str:
        """Apply one request and return its status."""
        is_dml = request.kind in ("insert", "update", "delete")
        supported_entities = {
            "insert": ("trips", "payslips", "vehicles"),
            "update": ("staff", "lots", "vehicles"),
            "delete": (
                "vehicles",
                "contracts",
                "shipments",
                *(f"{kind}s" for kind in _SITE_KINDS),
            ),
        }
        if is_dml and request.entity not in supported_entities[request.kind]:
            return "UNSUPPORTED"
        if (
            request.kind in ("appoint", "dismiss")
            and len(self.directors(request.depot_id)) != 1
        ):
            return "AMBIGUOUS" if self.directors(request.depot_id) else "NO_DIRECTOR"
        handler_name = (
            f"update_{request.entity}" if request.kind == "update" else request.kind
        )
        return getattr(self, f"_{handler_name}")(request)

    def _remove(self, table: str, row_key) -> None:
        del self.tables[table][row_key]
        for child_table in PRIMARY_KEYS:
            if table in dict(rules.parents(child_table, Record())):
                for child_key, row in list(self.tables[child_table].items()):
                    if (table, row_key) in rules.parents(child_table, row):
                        self._remove(child_table, child_key)

    def _named(self, request: Record) -> list[str]:
        filters = {
            column: request[column]
            for column in ("depot_id", "first_name", "last_name")
        }
        return [row.tax_code for row in self.rows("employees", **filters)]

    def _latest_contract(self, tax_codes: list[str]) -> Record | None:
        staff_tax_codes = self.tables.staff.keys() & tax_codes
        contracts = [
            row for row in self.rows("contracts") if row.tax_code in staff_tax_codes
        ]
        return max(
            contracts, key=lambda row: (row.start_ts, row.contract_id), default=None
        )

    def _appoint(self, request: Record) -> str:
        (director,) = self.directors(request.depot_id)
        if director.tax_code == request.tax_code:
            return "ALREADY_DIRECTOR"
        matching_staff = self.rows(
            "staff", depot_id=request.depot_id, tax_code=request.tax_code
        )
        permanent_contracts = self.rows(
            "contracts", tax_code=request.tax_code, contract_type="Indeterminato"
        )
        if (
            not matching_staff
            or not permanent_contracts
            or matching_staff[0].job_role in (None, "Segretario")
        ):
            return "INELIGIBLE"
        director["job_role"], matching_staff[0]["job_role"] = "Manager", "Direttore"
        return "APPOINTED"

    def _dismiss(self, request: Record) -> str:
        if self.directors(request.depot_id)[0].tax_code == request.tax_code:
            return "IS_DIRECTOR"
        if not self.rows(
            "employees", depot_id=request.depot_id, tax_code=request.tax_code
        ):
            return "NOT_FOUND"
        self._remove("employees", request.tax_code)
        return "DISMISSED"

    def _promote(self, request: Record) -> str:
        latest_contract = self._latest_contract(self._named(request))
        if not latest_contract:
            return "NOT_FOUND"
        employee = self.tables.staff[latest_contract.tax_code]
        has_eligible_contract = latest_contract.contract_type in (
            "Indeterminato",
            "Determinato",
        )
        if employee.job_role.lower() != "segretario" or not has_eligible_contract:
            return "INELIGIBLE"
        employee["job_role"] = "manager"
        return "PROMOTED"

    def _renew(self, request: Record) -> str:
        matching_staff = self.rows(
            "staff", depot_id=request.depot_id, tax_code=request.tax_code
        )
        latest_contract = matching_staff and self._latest_contract([request.tax_code])
        if not latest_contract:
            return "NOT_FOUND"
        if latest_contract.contract_type == "Indeterminato":
            return "ALREADY_PERMANENT"
        if not rules.has_consistent_terms(request):
            return "INVALID"
        start_ts = max(
            datetime(2023, 1, 1), latest_contract.start_ts + timedelta(seconds=1)
        )
        new_contract = Record(
            request, contract_id=self.new_id("contract_id", request), start_ts=start_ts
        )
        self.tables.contracts[new_contract.contract_id] = new_contract
        return "RENEWED"

    def _count_hours(self, request: Record) -> str:
        attendance = [
            row
            for tax_code in self._named(request)
            for row in self.rows("attendance", tax_code=tax_code)
        ]
        durations = [
            row.clock_out - row.clock_in
            for row in attendance
            if row.clock_in and row.clock_out
        ]
        self.hours[request.seq] = (
            sum(duration // timedelta(hours=1) - 1 for duration in durations)
            if durations
            else None
        )
        return "FOUND" if attendance else "NOT_FOUND"

    def _bonus(self, request: Record) -> str:
        tax_codes = self._named(request)
        status = "NO_PAYSLIP"
        for row_key, row in self.tables.payslips.items():
            is_bonus_month = f"{row.pay_date:%Y-%m}" in ("2022-06", "2022-12")
            if (
                is_bonus_month
                and self.tables.contracts[row.contract_id].tax_code in tax_codes
            ):
                if row_key in self.raised:
                    status = "ALREADY_RAISED" if status == "NO_PAYSLIP" else status
                    continue
                self.raised.add(row_key)
                amount = rules.whole(row.amount * Decimal("1.3"))
                if abs(amount) <= 9999:
                    row["amount"], status = amount, "RAISED"
                elif status != "RAISED":
                    status = "OVERFLOW"
        return status

    def _book(self, request: Record) -> str:
        if rules.screen(self.tables, "bookings", request.booking):
            return "INVALID"
        requested_ts = request.booking.depart_ts
        km = request.booking.km
        depot_drivers = {
            row.tax_code for row in self.rows("drivers", depot_id=request.depot_id)
        }
        trips = sorted(
            (
                row.depart_ts,
                row.tax_code,
                rules.get_busy_until(row.depart_ts, row.duration_h),
            )
            for row in self.tables.trips.values()
            if row.tax_code in depot_drivers and row.duration_h >= 0
        )
        candidates = [
            trip
            for days in (0, 1)
            for trip in trips
            if trip[2] < requested_ts + timedelta(days)
        ]
        prior_trips = [
            trip
            for trip in trips
            if candidates and trip[1] == candidates[0][1] and trip[0] <= requested_ts
        ]
        if not prior_trips:
            return "NO_CANDIDATE"
        _, tax_code, available_ts = (
            candidates[0] if candidates[0][0] == requested_ts else prior_trips[0]
        )
        slot = {"depart_ts": max(requested_ts, available_ts), "tax_code": tax_code}
        if key("trips", slot) in self.tables.trips:
            return "DUPLICATE"
        ids = {
            name: self.new_id(name, request) for name in ("tracking_id", "waybill_id")
        }
        for table in ("trips", "shipments", "lots"):
            row = Record(
                request.booking | slot | ids, stops=km // 300, duration_h=km // 90
            )
            self.tables[table][key(table, row)] = row
        return "BOOKED"

    def _insert(self, request: Record) -> str:
        table = request.entity
        row = rules.parse_insert_row(request)
        status = rules.screen(self.tables, table, row) or self._objection(table, row)
        if status or key(table, row) in self.tables[table]:
            return status or "DUPLICATE"
        self.tables[table][key(table, row)] = row
        return "APPLIED" if table == "vehicles" else "INSERTED"

    def _update_staff(self, request: Record) -> str:
        if request.row_key not in self.tables.staff:
            return "NOT_FOUND"
        is_valid_by_column = {
            "job_role": rules.matches_format(request.set_value, rules.ROLE_PATTERN),
            "office_id": ("office", request.set_value) in self.tables.sites,
        }
        if not is_valid_by_column.get(request.set_column):
            return "INVALID"
        self.tables.staff[request.row_key][request.set_column] = request.set_value
        return "UPDATED"

    def _update_vehicles(self, request: Record) -> str:
        value = {
            "purchase_cost": rules.read_number(request.set_value),
            "make": (
                request.set_value
                if rules.matches_format(request.set_value, rules.VEHICLE_MAKE_PATTERN)
                else None
            ),
        }.get(request.set_column)
        if value is None or request.row_key not in self.tables.vehicles:
            return "INVALID" if value is None else "NOT_FOUND"
        self.tables.vehicles[request.row_key][request.set_column] = value
        return "APPLIED"

    def _update_lots(self, request: Record) -> str:
        weight = rules.read_number(request.set_value)
        lot = self.tables.lots.get(request.row_key)
        if request.set_column != "weight" or weight is None:
            return "INVALID"
        if not lot or not rules.get_trip_and_load_limit(self.tables, lot):
            return "ORPHAN" if lot else "NOT_FOUND"
        if self._overloads(lot, weight):
            return "OVERWEIGHT"
        lot["weight"] = weight
        return "UPDATED"

    def _delete(self, request: Record) -> str:
        table, row_key = request.entity, request.row_key
        if table not in PRIMARY_KEYS:
            table, row_key = "sites", (table.removesuffix("s"), row_key)
        if row_key not in self.tables[table]:
            return "NOT_FOUND"
        if request.entity == "offices" and self.rows(
            "staff", office_id=request.row_key
        ):
            return "OCCUPIED"
        self._remove(table, row_key)
        return "APPLIED" if table == "vehicles" else "DELETED"
