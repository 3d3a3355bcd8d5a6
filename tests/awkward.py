"""Small edge-case input tables: hot keys, ties, nulls, extreme values and orphaned foreign keys.

All names, addresses and text are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallyframe.sources.schemas import SCHEMAS
from tests.helpers import write_table

NAMES = [
    "Ada",
    "ada",
    " Ada ",
    "Zoë",
    "Åsa",
    "李雷",
    "😀",
    "～",
    "",
    "O'Neil, Jr.",
    "n" * 101,
]
LABELS = [
    "North",
    "north",
    "North ",
    "",
    "all",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf",
    "Été",
]
MONEY = ["0", "0.01", "0.05", "1.25", "10", "19.99", "-3.50", "1000", "99999999.99"]
MINUTES = [
    "10",
    "10.05",
    " 14 ",
    "+9",
    "1e1",
    ".5",
    "20.",
    "30",
    "60",
    "61",
    "120",
    "15.25",
]
SCORES = ["1", "2", "2.5", "2.95", "3", "3.4", "3.45", "5", "25e-1"]
UNPARSEABLE_NUMBERS = [
    None,
    "",
    "n/a",
    "3,5",
    "NaN",
    "Infinity",
    "1d",
    "0x1p1",
    "1e999",
]
INVALID_NUMBERS = [*UNPARSEABLE_NUMBERS, "0", "121", "٣", "2\n"]
CATEGORIES = [
    "ready-made",
    "READY-MADE",
    "Ready-Made ",
    "3in1 crème",
    "baker's",
    "",
    "茶a",
    None,
]

FIRST_ID = 2**33


class EdgeCaseTables:
    """Row generators, one method per input table. Output is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def key(self, parent_count: int) -> int:
        """Return a skewed foreign key: one ID gets a third of the draws and a few are orphans."""
        return FIRST_ID + (
            0
            if self.random.random() < 1 / 3
            else self.random.randrange(parent_count + 2)
        )

    def day(self, lookback_days: int) -> date:
        return date(2024, 7, 10) - timedelta(days=self.random.randrange(lookback_days))

    def time(self, lookback_days: int) -> datetime:
        time_of_day = self.pick("00:00:00", "00:00:00", "02:30:00", "23:59:59.999999")
        return datetime.fromisoformat(f"{self.day(lookback_days)} {time_of_day}")

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def shop_customers(self):
        for n in range(40):
            email = self.pick(*[f"c{n}@x.invalid"] * 6, "c1@X.invalid", f"{n}" * 121)
            yield FIRST_ID + n, self.pick(*NAMES), email, self.pick(*LABELS), self.day(
                900
            )

    def products(self):
        for n in range(30):
            sku = self.pick(*[f"SKU-{n}"] * 6, "sku-1", f"{n}" * 21)
            stock = self.maybe(self.pick(-2, 0, 5, 20, 21, 25, 40, 2**31 - 1))
            labels = sku, self.pick(*NAMES), self.pick(*LABELS)
            inventory = (
                stock,
                self.maybe(self.pick(0, 5, 20)),
                self.maybe(self.time(200)),
            )
            yield FIRST_ID + n, *labels, self.pick(*MONEY), self.pick(
                *MONEY
            ), *inventory

    def shop_orders(self):
        for n in range(250):
            status = self.pick(
                *["completed"] * 8, "refunded", "pending", "Completed", ""
            )
            order_date = self.day(self.pick(110, 400, 1200))
            yield FIRST_ID + n, self.key(40), order_date, status, self.time(150)

    def order_items(self):
        for n in range(700):
            quantity = self.pick(*[1, 2, 3] * 20, *[0, -2] * 6, 32767)
            yield FIRST_ID + n, self.key(250), self.key(25), quantity, self.pick(*MONEY)
        yield FIRST_ID + 700, FIRST_ID + 1, -1, 1, "1"

    def departments(self):
        for n in range(25):
            name = self.pick(*LABELS, "d" * 61)
            yield FIRST_ID + n, name, self.maybe(self.key(200)), self.pick(
                0, 1, 8, 16, 32767
            )

    def employees(self):
        for n in range(200):
            pay_range = self.pick(
                ("0", "0"), ("100", "300"), ("100", "301"), ("100", "300")
            )
            salary = self.pick(
                "0", "180", "179.99", "200", "200", "220", "220.01", "99999999.99"
            )
            status = self.pick(*["active"] * 6, "on_leave", "separated", "Active")
            profile = (
                status,
                self.pick(*"FFFMMM", "Other", ""),
                self.pick(-1, 20, 25, 31, 47, 255),
            )
            job = (
                self.key(25),
                self.pick("L1", "L2", "l1", ""),
                *pay_range,
                self.day(2000),
                salary,
            )
            yield FIRST_ID + n, self.pick(*NAMES), *job, *profile

    def performance_reviews(self):
        for n in range(400):
            year = self.random.randrange(2018, 2025)
            employee_id = self.key(200)
            score = self.pick(*range(7), -32768)
            yield FIRST_ID + n, employee_id, year, score, self.pick(0, 0, 1)

    def separations(self):
        for n in range(150):
            separation_type = self.pick(*["voluntary"] * 3, "retirement", "Voluntary")
            reason = self.pick(None, "", "Pay", "Pay", "Pay", "pay ", "r" * 121)
            yield FIRST_ID + n, self.key(200), self.day(1200), separation_type, reason

    def support_tickets(self):
        for n in range(1200):
            ticket_id = self.maybe(f"T{self.key(900)}")
            labels = [self.maybe(self.pick(*LABELS)) for _ in range(3)]
            minutes = self.pick(*MINUTES * 6, *INVALID_NUMBERS)
            score = self.pick(*SCORES * 8, *INVALID_NUMBERS)
            metrics = (
                minutes,
                self.pick(0, 0, 1, 2, None),
                score,
                self.pick(10, 15, 30, None),
            )
            yield FIRST_ID + n, ticket_id, self.maybe(
                self.day(200)
            ), *labels, *metrics, self.time(200)

    def retail_export(self):
        missing = [None, math.nan, math.inf, -math.inf]
        for _ in range(500):
            category = self.pick(*CATEGORIES)
            price = self.pick(
                *[self.random.randrange(1, 3000) / 100] * 30, 0.0, -1.0, *missing
            )
            cost = self.pick(
                *[self.random.randrange(1, 900) / 100] * 12, 0.0, -1.0, *missing
            )
            row = (
                self.maybe(f"P{self.key(60)}"),
                category,
                self.maybe(self.pick(*LABELS)),
                0.0 if category == "" and self.random.random() < 0.8 else price,
                None if category == "baker's" else cost,
                self.pick(
                    0.0, 0.05, 0.1, 0.125, 0.2, 0.4, 0.41, 1.0, -0.001, None, math.nan
                ),
                self.pick(1.0, None, math.nan),
                self.maybe(self.random.randrange(-3, 88)),
                self.maybe(self.random.randrange(1, 53)),
            )
            yield from [row] * self.pick(1, 1, 1, 2, 5)
        yield (None,) * 9

    def booking_log(self):
        for n in range(300):
            site = self.maybe(self.key(6)), self.pick(None, None, 0, 0, 12)
            day = self.maybe(self.day(self.pick(20, 700)))
            state = self.pick(None, "unknown", "Flex", "flex"), self.pick(
                True, False, None
            )
            measures = self.maybe(self.pick(0, 1, 5, 2**31 - 1)), self.maybe(
                self.pick(*MONEY)
            )
            row = (
                FIRST_ID + n,
                self.key(150),
                self.time(20),
                *site,
                day,
                *state,
                *measures,
            )
            yield from [row] * self.pick(1, 1, 2)

    def cost_lines(self):
        for n in range(120):
            cost_type = self.pick(
                "labour", " Labour", "MATERIALS ", "materials", "fees", None
            )
            spend = self.maybe(self.day(200)), self.maybe(self.pick(*MONEY))
            allowances = self.pick(None, None, "30", "999999999999.99"), self.pick(
                None, "0.50"
            )
            yield FIRST_ID + n, self.maybe(self.key(30)), cost_type, *spend, *allowances

    def stock_log(self):
        for n in range(250):
            event_type = self.pick(*["count"] * 3, *["delivery"] * 5, "Count", None)
            units = self.maybe(self.pick(-4, 0, 7, 60, 2**31 - 1))
            yield FIRST_ID + n, self.key(30), self.time(
                self.pick(30, 150, 400)
            ), event_type, units

    def store_plans(self):
        for n in range(12):
            ramp = [
                self.maybe(self.pick(0, 35, 75, 130, -5))
                for _ in range(self.pick(0, 5, 48))
            ]
            yield FIRST_ID + n, *[
                self.maybe(self.pick(*MONEY)) for _ in range(3)
            ], self.maybe(ramp)

    def store_plan_lines(self):
        for n in range(90):
            labels = self.pick(*CATEGORIES, "Unknown"), self.pick(
                "Sea", "sea ", "road", None
            )
            units = self.maybe(self.pick(0, -1, 1, 3, 50))
            amounts = [self.maybe(self.pick(*MONEY[:count])) for count in (9, 7, 4)]
            yield FIRST_ID + n, self.maybe(self.key(12)), *labels, units, *amounts


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    tables = EdgeCaseTables(seed)
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, getattr(tables, table_name)())
