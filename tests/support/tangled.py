"""Generate a small random dataset with key skew, key collisions, duplicates and invalid values.

All data is synthetic, including the corrupted strings.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from roadledger import vocabulary as words
from tests.support import tables as make

_CONTRACT_TYPES = (words.PERMANENT, *words.TEMPORARY_TYPES)
_PRODUCTS = ("tiles", "Tiles", "oil", 'pipes, 12"', "a\\b\r\nc", " caffè ", None)
_NUMBER_FORMATS = (
    "{}",
    "{}",
    "{}",
    " {} ",
    "+00{}",
    "{}.5",
    "-{}.49",
    "{},5",
    "{}e1",
    "{}" + "0" * 20,
)
_NEW_ROLES = (*words.ROLES[:-1], "LEGALE", "Cuoco") * 4 + (words.DIRECTOR,)
_N_PEOPLE = 90
# Leave the first rows of each table uncorrupted so that the hot keys exercise every rule.
_N_VALID = 6


def write_fuzz_dataset(folder: Path, seed: int = 1) -> str:
    """Write the dataset generated from ``seed`` and return its folder."""
    generator = _FuzzDataGenerator(seed)
    tables = {}
    for name in make.INPUT_TABLES:
        generator.clean[name] = list(getattr(generator, name)())
        tables[name] = generator.deliver(name)
    return make.write_dataset(folder, **tables)


class _FuzzDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.clean: dict[str, list[dict]] = {}

    def deliver(self, table: str) -> list[dict]:
        """Add duplicate keys, corrupt some values, assign ``seq``, add redeliveries and shuffle."""
        rows = list(self.clean[table])
        for _ in range(len(rows) // 12):
            rows.insert(
                self.randrange(len(rows) // 2, len(rows)), self.hot(self.clean[table])
            )
        rows[_N_VALID:] = map(self.spoil, rows[_N_VALID:])
        rows = [row | {"seq": 7 * index - 50} for index, row in enumerate(rows)]
        if make.TABLES[table].redelivers:
            rows += [self.hot(rows) for _ in range(len(rows) // 10)]
        return self.sample(rows, len(rows))

    def spoil(self, row: dict) -> dict:
        corrupted = {
            name: self.spoil(value)
            for name, value in row.items()
            if isinstance(value, dict)
        }
        for name, value in row.items():
            if name not in ("depot_id", "kind") and self.random() < 0.02:
                corrupted[name] = self.garble(value) if isinstance(value, str) else None
        return row | corrupted

    def garble(self, text: str) -> str | None:
        return self.choice(
            [None, "", text.swapcase(), f" {text}", f"{text}\n", text + "é🚚" * 12]
        )

    def hot(self, options):
        """Sample with skew: pick the first option a third of the time, otherwise pick uniformly."""
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def day(self) -> date:
        return date(2022, 10, 15) + timedelta(self.randrange(45))

    def moment(self) -> datetime:
        """Return a timestamp near a European DST change, occasionally in the spring-forward gap."""
        if self.random() < 0.01:
            return datetime(2023, 3, 26, 2, 30)
        seconds = self.choice([0] * 9 + [59.000001])
        return datetime(2022, 10, 26) + timedelta(
            hours=2 * self.randrange(100), seconds=seconds
        )

    def span(self) -> dict:
        start = self.day()
        return {
            "start_date": start,
            "end_date": start + timedelta(self.choice([-2, 0, 1, 2, 5] * 9 + [3000])),
        }

    def name(self) -> dict:
        return {
            "first_name": self.choice(["Ada", "Bo", "Cy"]),
            "last_name": self.choice("KLMNPQRS"),
        }

    def number(self, low: int, high: int) -> str:
        return self.hot(_NUMBER_FORMATS).format(self.randint(low, high))

    def typed_day(self, day: date) -> str:
        return self.choice(
            [f"{day:%Y-%m-%d}", f" {day.year}-{day.month}-{day.day}"] * 8
            + ["2022-2-30"]
        )

    def workers(self, struct_name: str) -> list[int]:
        return [
            number
            for number, row in enumerate(self.clean["employees"])
            if struct_name in row
        ]

    def employees(self):
        yield make.trucker(0) | make.clerk(0, office="O0", depot_id=2, **self.name())
        for number, depot_id in enumerate([1, 2, 3, 4, 4], 1):
            yield make.clerk(
                number, words.DIRECTOR, "O0", depot_id=depot_id, **self.name()
            )
        for number in range(_N_VALID, _N_PEOPLE):
            depot_id = self.choice([1, 1, 1, 1, 1, 1, 1, 2, 2, 3, 5])
            age_days = self.choice([9000] * 20 + [6569, 6570, 22264, 22265, -40])
            birth_date = date(2023, 1, 1) - timedelta(age_days)
            row = make.person(
                number, depot_id=depot_id, birth_date=birth_date, **self.name()
            )
            if self.random() < 0.6:
                role = self.hot([*words.ROLES[:-1], "direttore"])
                badge_number = number - (self.random() < 0.1)
                office_id = f"O{self.hot(range(9))}"
                row["staff"] = make.clerk(badge_number, role, office_id)["staff"]
            if self.random() < 0.35:
                licence = self.choice([*words.LICENCE_CLASSES, "CE", "CE", "CE", "ce"])
                row["driver"] = make.trucker(number, licence)["driver"]
                row["driver"]["plate"] = make.plate(
                    self.choice([number] * 9 + [number // 4])
                )
            yield row

    def sites(self):
        yield from (
            make.office(f"O{n}", self.randrange(6) if n else 30)
            for n in range(14)
            if n != 8
        )
        for kind in ("workshop", "supplier", "consignee", "garage"):
            for number in range(9):
                city = self.choice(["Prova", "PROVA", "Forlì"])
                email = self.choice(
                    [f"é{number}@ß", f"m{number}@x.example"] * 5
                    + ["a@b", "a@@", ".a@b"]
                )
                yield make.firm(
                    kind, f"F{number}", city=city, email=email if number else "a@b"
                )

    def vehicles(self):
        for number in range(_N_PEOPLE - 4):
            yield make.vehicle(
                number,
                *self.hot(list(words.LOAD_LIMITS.items()) * 6 + [("bilico", 4500)]),
            )

    def contracts(self):
        start_times = [
            datetime(2020, 1, 1),
            datetime(2022, 6, 27, 9),
            datetime(2022, 3, 1),
        ] * 5
        start_times += [
            datetime(1990, 1, 1, 23, 59),
            datetime(1990, 1, 2),
            datetime(2023, 5, 1),
        ]
        for number in range(260):
            employee = self.hot(range(_N_PEOPLE + 2))
            yield make.contract(
                number,
                employee,
                self.hot(_CONTRACT_TYPES),
                start_ts=self.choice(start_times),
            )

    def payslips(self):
        for _ in range(400):
            pay_date = date(
                self.choice([2022] * 9 + [2021]),
                self.choice([2, 6, 6, 10, 12]),
                self.randint(25, 28),
            )
            amount = self.choice(
                [1005, 1199, 1200, 1300, 2300, 3000, 3000, 7691, 7692, -1005, -(2**31)]
            )
            yield make.payslip(self.hot(range(265)), amount, pay_date)

    def leaves(self):
        for _ in range(250):
            tax_code = make.code(
                self.choice([self.hot(self.workers("staff")), self.randrange(95)])
            )
            yield {
                "tax_code": tax_code,
                "pay": 40,
                "leave_type": "holiday",
            } | self.span()

    def attendance(self):
        for _ in range(500):
            clock_in = self.moment()
            yield {
                "work_date": self.choice([self.day()] * 99 + [date(1969, 12, 27)]),
                "tax_code": make.code(self.hot(range(_N_PEOPLE))),
                "clock_in": clock_in,
                "clock_out": clock_in
                + timedelta(minutes=self.choice([540, 539, 30, -10, 1500])),
            }

    def maintenance(self):
        for number in range(240):
            foreign_keys = {
                "plate": make.plate(self.hot(range(90))),
                "workshop_vat": f"F{self.hot(range(10))}",
            }
            yield {
                "invoice_id": f"I{number % 220}",
                "job_cost": self.randrange(10500),
            } | foreign_keys | self.span()

    def trips(self):
        yield make.trip(0, self.moment(), supplier_vat="F0")
        for _ in range(240):
            yield make.trip(
                self.hot([*self.workers("driver"), 1, 99]),
                self.moment(),
                supplier_vat=f"F{self.hot(range(10))}",
                km=self.choice([self.randrange(1200)] * 20 + [-91, 10000]),
                duration_h=self.choice([0, 2, 4, 6, 16] * 6 + [-3, 70]),
            )

    def shipments(self):
        yield make.shipment(
            "0" * 10, 0, self.clean["trips"][0]["depart_ts"], consignee_vat="F0"
        )
        for number in range(400):
            trip = self.hot(self.clean["trips"])
            deliver_ts = trip["depart_ts"] + timedelta(minutes=self.randint(-60, 2000))
            delivery = {
                "deliver_ts": deliver_ts,
                "consignee_vat": f"F{self.hot(range(10))}",
            }
            trip_key = {"depart_ts": trip["depart_ts"], "tax_code": trip["tax_code"]}
            yield {"tracking_id": f"{number % 380:010d}"} | trip_key | delivery

    def lots(self):
        for number in range(800):
            tracking_id = self.hot(self.clean["shipments"])["tracking_id"]
            weight = self.choice([1, 10, 20, 30, 40, 50, 60] * 3 + [0, -70, 900])
            yield make.lot(
                number % 740, tracking_id, weight, product_type=self.hot(_PRODUCTS)
            )

    def requests(self):
        factories = (
            [self.call] * 8
            + [self.book] * 5
            + [self.insert] * 3
            + [self.update] * 5
            + [self.delete] * 2
        )
        return (self.choice(factories)() for _ in range(1300))

    def call(self) -> dict:
        employee = self.choice(
            self.clean["employees"][1 : self.choice([12, None, None])]
        )
        terms = make.contract(0, 0, self.choice(_CONTRACT_TYPES))
        return make.request(
            self.choice(
                [
                    "appoint",
                    "appoint",
                    "dismiss",
                    "count_hours",
                    "promote",
                    "bonus",
                    "renew",
                    "renew",
                ]
            ),
            depot_id=self.choice([employee["depot_id"]] * 12 + [1, 9]),
            **{
                name: employee[name] for name in ("tax_code", "first_name", "last_name")
            },
            **{name: terms[name] for name in ("contract_type", "duration_years")},
        )

    def book(self) -> dict:
        return make.booking(
            self.hot(
                [datetime(2022, 10, 28, 8), self.moment(), self.moment() - timedelta(2)]
            ),
            self.hot([1, 2, 3, 4, 9]),
            km=self.choice([0, 89, 180, 1000] * 6 + [9999, 10000, -1]),
            supplier_vat=f"F{self.hot(range(10))}",
            consignee_vat=f"F{self.hot(range(10))}",
        )

    def insert(self) -> dict:
        trip = self.choice(self.clean["trips"])
        depart_ts = self.choice(
            [trip["depart_ts"], self.moment(), self.moment() - timedelta(3)]
        )
        depart_ts_str = f"{self.typed_day(depart_ts)} {self.choice([depart_ts.hour] * 19 + [24])}:{depart_ts:%M}"
        pay_date_str = self.typed_day(date(2022, self.choice([6, 7]), 27))
        entity, literals = self.choice(
            [
                (
                    "trips",
                    [
                        depart_ts_str,
                        trip["tax_code"],
                        trip["supplier_vat"],
                        self.number(0, 999),
                        "1",
                        "2",
                    ],
                ),
                (
                    "payslips",
                    [
                        pay_date_str,
                        make.contract_id(self.hot(range(265))),
                        self.number(900, 4000),
                        "7",
                    ],
                ),
                (
                    "vehicles",
                    [
                        self.listed_plate(),
                        self.number(1, 99999),
                        "100",
                        "Furgone",
                        "DAF",
                    ],
                ),
            ]
        )
        malformed_literals = [literals[1:], [*literals[:-1], ""], [None, *literals[1:]]]
        return make.request(
            "insert",
            entity=entity,
            literals=self.choice([literals] * 20 + malformed_literals),
        )

    def listed_plate(self) -> str:
        return make.plate(self.hot(range(78, 92)))

    def update(self) -> dict:
        tax_code = make.code(self.randrange(_N_VALID, _N_PEOPLE))
        waybill_id = make.waybill_id(self.hot(range(0, 760, 5)))
        entity, key, column, value = self.hot(
            [
                ("lots", waybill_id, "weight", self.number(0, 90)),
                ("staff", tax_code, "job_role", self.choice(_NEW_ROLES)),
                ("staff", tax_code, "office_id", f"O{self.randrange(15)}"),
                (
                    "vehicles",
                    self.listed_plate(),
                    "make",
                    self.choice([*words.MAKES, "Tin"]),
                ),
                (
                    "vehicles",
                    self.listed_plate(),
                    self.hot(["purchase_cost", "max_load"]),
                    self.number(1, 9),
                ),
            ]
        )
        return make.request(
            "update", entity=entity, row_key=key, set_column=column, set_value=value
        )

    def delete(self) -> dict:
        entity, key = self.choice(
            [
                (
                    "vehicles",
                    self.choice([self.listed_plate(), make.plate(self.randrange(90))]),
                ),
                ("offices", f"O{self.randrange(5, 15)}"),
                ("offices", f"O{self.randrange(9, 15)}"),
                (
                    self.choice(["workshops", "suppliers", "consignees"]),
                    f"F{self.randrange(1, 12)}",
                ),
                ("contracts", make.contract_id(self.randrange(265))),
                ("shipments", f"{self.randrange(390):010d}"),
            ]
        )
        return make.request("delete", entity=entity, row_key=key)

    def changes(self):
        for _ in range(700):
            entity, key, values = self.choice(
                [self.cargo_values, self.register_values]
            )()
            columns = self.choices(list(values), k=self.choice([1, 1, 1, 2, 2, 3]))
            malformed_columns = [
                [],
                [*columns, None],
                [*columns, "seq"],
                ["weight"],
                ["badge"],
            ]
            overrides = {"set_columns": self.choice([columns] * 60 + malformed_columns)}
            yield make.change(entity, key, **values) | overrides

    def cargo_values(self) -> tuple[str, str, dict]:
        values = {
            "tracking_id": f"{self.hot(range(0, 400, 9)):010d}",
            "weight": self.choice([1, 5, 20, 45, 70] * 3 + [0, -70, 900]),
            "product_type": self.choice(_PRODUCTS),
        }
        return "lots", make.waybill_id(self.hot(range(0, 760, 11))), values

    def register_values(self) -> tuple[str, str, dict]:
        other_entities = ["employees", "offices", "workshops", "suppliers", "trips"]
        entity = self.choice(["staff", "drivers", "consignees"] * 3 + other_entities)
        if struct_name := {"staff": "staff", "drivers": "driver"}.get(entity):
            target_employee = self.hot(self.workers(struct_name))
            source_employee = self.choice(self.workers(struct_name))
            source_employee = self.choice(
                [source_employee, source_employee, self.randrange(80, 95)]
            )
            values = make.clerk(
                source_employee, self.choice(_NEW_ROLES), f"O{self.randrange(15)}"
            )
            return (
                entity,
                make.code(target_employee),
                (values | make.trucker(source_employee))[struct_name],
            )
        if entity == "employees":
            return (
                entity,
                make.code(self.randrange(95)),
                self.name() | {"birth_date": self.day()},
            )
        values = {"site_name": "N" * self.choice([5, 20, 21, 31]), "city": "Forlì"}
        if entity == "consignees":
            values["email"] = self.choice(["é{}@ß", "m{}@x.example"]).format(
                self.randrange(9)
            )
        if entity == "offices":
            return (
                entity,
                f"O{self.randrange(15)}",
                {"capacity": self.randrange(3), "floor_no": 1},
            )
        return entity, f"F{self.hot(range(10))}", values
