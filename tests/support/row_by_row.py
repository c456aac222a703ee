"""Row-by-row reference models that compute expected results for jobs without reference SQL."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.support import rules
from tests.support.compare import run_reference_sql
from tests.support.rules import read_deduplicated_tables
from tests.support.serial import SerialTables
from tests.support.tables import Record, read_records

REFERENCE_MODELS = {}


def model(function):
    REFERENCE_MODELS[function.__name__] = function
    return function


def _read_requests(folder: str, *kinds: str, entity: str | None = None) -> list[Record]:
    rows = read_records(folder, "requests")
    return [row for row in rows if row.kind in kinds and entity in (None, row.entity)]


@model
def admit_lots(folder):
    tables = read_deduplicated_tables(folder)
    seen = set()
    loads = {}
    for lot in read_records(folder, "lots"):
        trip_and_limit = rules.get_trip_and_load_limit(tables, lot)
        if not rules.is_valid("lots", lot):
            yield lot.seq, None, "INVALID"
        elif not trip_and_limit or lot.waybill_id in seen:
            yield lot.seq, None, "DUPLICATE" if trip_and_limit else "ORPHAN"
        else:
            seen.add(lot.waybill_id)
            load = loads.get(trip_and_limit)
            is_overweight = rules.reaches_load_limit(
                load, lot.weight, trip_and_limit[1]
            )
            loads[trip_and_limit] = load if is_overweight else (load or 0) + lot.weight
            yield lot.seq, load, "OVERWEIGHT" if is_overweight else "ACCEPTED"


@model
def admit_maintenance(folder):
    tables = read_deduplicated_tables(folder)
    seen = set()
    accepted = defaultdict(list)
    for job in read_records(folder, "maintenance"):
        status = rules.screen(tables, "maintenance", job) or (
            job.invoice_id in seen and "DUPLICATE"
        )
        if not status:
            seen.add(job.invoice_id)
            workshop_jobs = accepted[job.workshop_vat]
            n_open = sum(
                other.start_date <= job.start_date <= other.end_date
                for other in workshop_jobs
            )
            status = "WORKSHOP_FULL" if n_open >= 3 else workshop_jobs.append(job)
        yield job.seq, status or "ACCEPTED"


@model
def admit_leaves_by_overlap(folder):
    tables = read_deduplicated_tables(folder)
    accepted = defaultdict(list)
    for leave in tables.leaves.values():
        if leave.end_date is None or leave.tax_code not in tables.employees:
            yield leave.seq, None, "INVALID" if leave.end_date is None else "ORPHAN"
            continue
        office_id = tables.staff.get(leave.tax_code, Record()).office_id
        staff_on_leave = {
            other.tax_code
            for other in accepted[office_id]
            if max(other.start_date, leave.start_date)
            <= min(other.end_date, leave.end_date)
        } - {leave.tax_code}
        if office_id and len(staff_on_leave) < 2:
            accepted[office_id].append(leave)
        yield leave.seq, len(staff_on_leave), (
            "ACCEPTED" if len(staff_on_leave) < 2 else "NO_COVER"
        )


@model
def load_dataset(folder):
    return [
        (*group, n)
        for group, n in SerialTables().load(folder, with_rules=False).items()
    ]


@model
def load_dataset_with_rules(folder):
    return [
        (*group, n) for group, n in SerialTables().load(folder, with_rules=True).items()
    ]


@model
def violation_report(folder):
    violations = set()
    checks = "required widths primary_keys unique_keys foreign_keys formats domains date_floor"
    for check in (f"check_{name}" for name in checks.split()):
        violations |= {
            (table, check, seq) for table, seq, *_ in run_reference_sql(check, folder)
        }
    for table, check in [
        ("vehicles", "check_vehicle_class"),
        ("contracts", "check_contract_terms"),
    ]:
        violations |= {
            (table, check, row[0]) for row in run_reference_sql(check, folder)
        }
    for table in rules.PRIMARY_KEYS:
        job = f"admit_{table}"
        for seq, *_, status in (
            REFERENCE_MODELS[job](folder)
            if job in REFERENCE_MODELS
            else run_reference_sql(job, folder)
        ):
            if status not in ("ACCEPTED", "INVALID", "ORPHAN", "DUPLICATE"):
                violations.add(
                    (
                        "employees" if table in ("staff", "drivers") else table,
                        status,
                        seq,
                    )
                )
    for (table, rule), n in Counter(violation[:2] for violation in violations).items():
        yield table, rule, "warning" if rule == "WARNED" else "error", n


@model
def coerce_trip_inserts(folder):
    for request in _read_requests(folder, "insert", entity="trips"):
        row = rules.parse_insert_row(request)
        if row is None:
            yield request.seq, *[None] * 6, [], "MALFORMED"
            continue
        unparsed_cols = [
            name
            for name, text in zip(row, request.literals)
            if text and row[name] is None
        ]
        yield request.seq, *row.values(), unparsed_cols, (
            "UNPARSED" if unparsed_cols else "OK"
        )


def _append_inserts(folder, table):
    serial = SerialTables(read_deduplicated_tables(folder))
    for request in _read_requests(folder, "insert", entity=table):
        status = serial.serve(request).replace("INSERTED", "APPENDED")
        row = Record() if status == "INVALID" else rules.parse_insert_row(request)
        yield request.seq, *map(row.get, rules.COLUMN_PARSERS[table]), status


@model
def append_payslip_inserts(folder):
    return _append_inserts(folder, "payslips")


@model
def append_trip_inserts(folder):
    return _append_inserts(folder, "trips")


@model
def update_lot_weights(folder):
    serial = SerialTables(read_deduplicated_tables(folder))
    for request in _read_requests(folder, "update", entity="lots"):
        status = serial.serve(request)
        is_load_checked = status in ("UPDATED", "OVERWEIGHT")
        other_load = (
            serial.other_load(serial.tables.lots[request.row_key])
            if is_load_checked
            else None
        )
        yield request.seq, rules.read_number(request.set_value), other_load, status


@model
def merge_vehicle_changes(folder):
    serial, last_seq_by_plate = SerialTables(), {}
    serial.tables["vehicles"] = read_deduplicated_tables(folder).vehicles
    for request in _read_requests(
        folder, "insert", "update", "delete", entity="vehicles"
    ):
        if serial.serve(request) == "APPLIED":
            plate = request.literals[0] if request.kind == "insert" else request.row_key
            last_seq_by_plate[plate] = request.seq
    for plate, row in serial.tables.vehicles.items():
        yield *map(row.get, rules.COLUMN_PARSERS["vehicles"]), last_seq_by_plate.get(
            plate
        )


@model
def replay_director_changes(folder):
    serial = SerialTables()
    base_tables = read_deduplicated_tables(folder)
    serial.tables.update(
        {name: base_tables[name] for name in ("employees", "staff", "contracts")}
    )
    for request in _read_requests(folder, "appoint", "dismiss"):
        status = serial.serve(request)
        directors = serial.directors(request.depot_id)
        yield request.seq, status, (
            directors[0].tax_code if len(directors) == 1 else None
        )


@model
def dispatch_bookings(folder):
    tables = read_deduplicated_tables(folder)
    schedules = defaultdict(list)
    for trip in tables.trips.values():
        if trip.duration_h is not None and trip.duration_h >= 0:
            busy_until = rules.get_busy_until(trip.depart_ts, trip.duration_h)
            schedules[trip.tax_code].append((trip.depart_ts, busy_until))
    drivers_by_depot = defaultdict(list)
    for tax_code in sorted(
        tables.drivers,
        key=lambda tax_code: (
            min(schedules[tax_code] or [[datetime.max]])[0],
            tax_code,
        ),
    ):
        drivers_by_depot[tables.drivers[tax_code].depot_id].append(tax_code)

    def assign_driver(request):
        for delay_days, status in enumerate(["ASSIGNED", "DEFERRED"]):
            depart_ts = request.booking.depart_ts + timedelta(delay_days)
            busy_until = rules.get_busy_until(depart_ts, request.booking.km // 90)
            for tax_code in drivers_by_depot[request.depot_id]:
                if all(
                    end < depart_ts or busy_until < start
                    for start, end in schedules[tax_code]
                ):
                    schedules[tax_code].append((depart_ts, busy_until))
                    return status, tax_code, depart_ts
        return "UNASSIGNED", None, None

    for request in _read_requests(folder, "book"):
        validation_error = rules.screen(tables, "bookings", request.booking)
        yield request.seq, *(
            ("INVALID", None, None) if validation_error else assign_driver(request)
        )


@model
def stream_admit_payslips(folder):
    return [
        (seq, status) for seq, _, status in run_reference_sql("admit_payslips", folder)
    ]


@model
def stream_vehicle_load(folder):
    tables = read_deduplicated_tables(folder)
    accepted = defaultdict(list)
    rejected_counts = Counter()
    for lot in tables.lots.values():
        if lot.weight is not None and (
            trip_and_limit := rules.get_trip_and_load_limit(tables, lot)
        ):
            trip, limit = trip_and_limit
            if trip in accepted and rules.reaches_load_limit(
                sum(accepted[trip]), lot.weight, limit
            ):
                rejected_counts[trip] += 1
            else:
                accepted[trip].append(lot.weight)
    return [
        (*trip, len(weights), rejected_counts[trip], sum(weights))
        for trip, weights in accepted.items()
    ]


def build_corrected_tables(folder):
    """Return the status of each resubmitted record and the tables with the valid ones applied."""
    tables = read_deduplicated_tables(folder)
    statuses = {}
    for (
        table
    ) in "contracts payslips leaves attendance maintenance trips shipments".split():
        applied_seqs = {}
        for row in read_records(folder, table):
            existing = tables[table].get(rules.key(table, row))
            if existing and existing.seq < row.seq:
                statuses[table, row.seq] = (
                    rules.screen(tables, table, row) or "SUPERSEDED"
                )
                if statuses[table, row.seq] == "SUPERSEDED":
                    existing.update(row, seq=existing.seq)
                    applied_seqs[existing.seq] = row.seq
        statuses.update({(table, seq): "UPDATED" for seq in applied_seqs.values()})
    return statuses, tables


@model
def apply_resubmissions(folder):
    return [
        (*record_id, status)
        for record_id, status in build_corrected_tables(folder)[0].items()
    ]


@model
def move_lots(folder, tables=None):
    tables = tables or read_deduplicated_tables(folder)
    lots_by_trip = defaultdict(dict)
    for lot in tables.lots.values():
        lots_by_trip[rules.get_trip_and_load_limit(tables, lot)][lot.waybill_id] = lot
    for change in (
        row for row in read_records(folder, "changes") if row.entity == "lots"
    ):
        values, lot = rules.parse_assignments(change), tables.lots.get(change.row_key)
        if not (
            trip_and_limit := values
            and lot
            and rules.get_trip_and_load_limit(tables, Record(lot | values))
        ):
            yield change.seq, None, (
                "INVALID" if not values else "ORPHAN" if lot else "NOT_FOUND"
            )
            continue
        other_weights = [
            row.weight
            for row in lots_by_trip[trip_and_limit].values()
            if row is not lot
        ]
        load = sum(filter(None, other_weights)) if set(other_weights) - {None} else None
        weight = values.get("weight", lot.weight)
        if weight is not None and rules.reaches_load_limit(
            load, weight, trip_and_limit[1]
        ):
            yield change.seq, load, "OVERWEIGHT"
        else:
            lots_by_trip[trip_and_limit][lot.waybill_id] = lots_by_trip[
                rules.get_trip_and_load_limit(tables, lot)
            ].pop(lot.waybill_id)
            lot.update(values)
            yield change.seq, load, "UPDATED"


@model
def update_by_key(folder, tables=None):
    tables = tables or read_deduplicated_tables(folder)

    def apply_change(change: Record) -> tuple[str, int]:
        if not (values := rules.parse_assignments(change)):
            return "INVALID", 0
        site_kind = rules.SITE_KINDS.get(change.entity)
        rows = tables["sites" if site_kind else change.entity]
        if not (
            row := rows.get(
                (site_kind, change.row_key) if site_kind else change.row_key
            )
        ):
            return "NOT_FOUND", 0
        if (
            "office_id" in values
            and ("office", values["office_id"]) not in tables.sites
        ):
            return "ORPHAN", 0
        if "plate" in values and values["plate"] not in tables.vehicles:
            return "ORPHAN", 0
        for name in values.keys() & {"badge", "licence_no", "plate", "email"}:
            matching_rows = (
                other for other in rows.values() if other[name] == values[name]
            )
            if any(
                other is not row and other.kind == site_kind for other in matching_rows
            ):
                return "DUPLICATE", 0
        n_changed = sum(row[name] != values[name] for name in values)
        row.update(values)
        return "UPDATED", n_changed

    changes = (row for row in read_records(folder, "changes") if row.entity != "lots")
    return [(change.seq, change.entity, *apply_change(change)) for change in changes]
