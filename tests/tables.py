"""Small input tables for tests. All names and values, including the malformed dates, are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.functions.numbers import MONEY
from tallyard.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}

INVALID_DATES = [
    "",
    "N/A",
    "0000-00-00",
    "2025-02-30",
    "03/14/2025",
    "2025-1-05",
    " 2025-01-05",
    "2025-01-05T",
]
_NAMES = [
    "Acme",
    "acme",
    "Acme ",
    "Café",
    "Café",
    'O\'Neil, "Jr"',
    "抹茶",
    "\U0001f347",
    "～",
    "",
]
_BILLING_DATES = ("2024-01-01", "2024-01-15", "2024-02-14")

# Small enough to compute every expected result by hand.
WORKED_EXAMPLE = {
    "purchases": [
        (1, "1_A", "Acme", 10, "Gin", 10, 6, 60, "2024-01-01", "2024-01-10"),
        (1, "1_B", "Acme", 20, "Rum", 20, 2, 40, "2024-01-01", "2024-01-12"),
        (2, "1_A", "Acme", 10, "Gin", 10, 4, 40, "2024-01-01", "2024-01-03"),
        (3, "1_B", "Bolt", 20, "Rum", 20, 3, 60, "2024-01-01", "2024-01-12"),
        (4, "2_D", "Bolt", 40, "Ale", 5, 1, 5, "2024-01-01", "not-a-date"),
    ],
    "vendor_invoice": [
        (
            1,
            "Acme",
            1,
            8,
            105,
            2,
            *_BILLING_DATES,
        ),  # dollar mismatch exactly 5.00, delay exactly 10
        (1, "Acme", 2, 4, 45.01, 1, *_BILLING_DATES),  # dollar mismatch 5.01
        (1, "Acme", 2, 4, 45.01, 1, *_BILLING_DATES),  # duplicate row
        (2, "Bolt", 3, 3, 60, 0, *_BILLING_DATES),  # delay 11, no freight
        (2, "Bolt", 4, 1, 5, 1.30, *_BILLING_DATES),  # delay unknown
        (3, "Zero", 5, 0, 0, 3, *_BILLING_DATES),  # no purchase lines, zero divisors
    ],
    "purchase_prices": [("Gin", 15), ("Gin", 18), ("Rum", 21)],
    "begin_inventory": [
        ("1_A", 1, "Gin", 10),
        ("1_B", 1, "Rum", 5),
        ("2_C", 2, "Rye", 3),
        ("2_D", 2, "Ale", 9),
    ],
    "end_inventory": [("1_A", 4), ("1_B", 7), ("2_C", 8)],
}


def make_arrow_table(table: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(SCHEMAS[table], row, strict=True))
        for row in rows
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in SCHEMAS[table].items()
        }
    )


def write_source(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every source table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_messy_tables(seed: int, n_orders: int = 150) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, near-duplicate names and hot keys holding a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed(values: Sequence) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_date(offset: int) -> str:
        return (
            rng.choice(INVALID_DATES)
            if rng.random() < 0.04
            else str(date(2025, 1, 1) + timedelta(offset))
        )

    def add_noise(rows: list[tuple], n_protected: int = 0) -> list[tuple]:
        rows = [
            (
                *row[:n_protected],
                *(None if rng.random() < 0.04 else x for x in row[n_protected:]),
            )
            for row in rows
        ]
        rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    products = [*_NAMES, "Long\n" + "x" * 3000, *(f"Product {n}" for n in range(40))]
    vendors = [*_NAMES, *(f"Vendor {n}" for n in range(12))]
    inventory_ids = [f"S{n % 20}-{n}" for n in range(120)]
    timing = {order: (order % 80, rng.randint(1, 13)) for order in range(n_orders)}
    lines, invoices = [], []
    for order, (start, delay) in timing.items():
        for _ in range(n_orders if order == 0 else rng.randint(0, 4)):
            price = rng.choice([0, 2.5, 5, 12.25, 40])
            quantity = rng.choice([-2, 0, 1, 2, 6, 12, 48])
            item = (
                sample_skewed(inventory_ids),
                sample_skewed(vendors),
                rng.randint(1, 30),
                sample_skewed(products),
            )
            lines.append(
                (
                    order,
                    *item,
                    price,
                    quantity,
                    price * quantity,
                    make_date(start),
                    make_date(start + delay),
                )
            )
    lines = add_noise(lines)
    for order, (start, delay) in timing.items():
        units, dollars = (
            sum(line[column] or 0 for line in lines if line[0] == order)
            for column in (6, 7)
        )
        for _ in range(n_orders // 2 if order == 0 else rng.choice([0, 1, 1, 1, 2])):
            billed = round(dollars + rng.choice([0, 0, 0, 5, -5, 5.01, -5.01, 90]), 2)
            freight = rng.choice(
                [0, -3, *[round(4 + billed / 90 + rng.random() * 3, 2)] * 12]
            )
            dates = (
                make_date(start),
                make_date(start + delay + rng.randint(-3, 14)),
                make_date(start + rng.randint(0, 60)),
            )
            invoices.append(
                (
                    order % 9,
                    sample_skewed(vendors),
                    order,
                    units,
                    billed,
                    freight,
                    *dates,
                )
            )

    def make_request_header(request_id: int) -> tuple:
        return request_id, datetime(2025, 3, 30, 2, 30) + timedelta(
            hours=request_id, microseconds=request_id
        )

    def sample_ints(*limits: int) -> list[int]:
        return [
            rng.choice([0, -1, *range(1, limit, max(1, limit // 9))])
            for limit in limits
        ]

    return {
        "purchases": lines,
        "vendor_invoice": add_noise(invoices),
        "purchase_prices": add_noise(
            [
                (sample_skewed(products), rng.choice([0, 3, 19.99, 45]))
                for _ in range(60)
            ]
        ),
        "begin_inventory": add_noise(
            [
                (
                    sample_skewed(inventory_ids),
                    rng.randint(1, 22),
                    sample_skewed(products),
                    *sample_ints(30),
                )
                for _ in range(200)
            ]
        ),
        "end_inventory": add_noise(
            [(sample_skewed(inventory_ids), *sample_ints(30)) for _ in range(200)]
        ),
        "freight_requests": add_noise(
            [(*make_request_header(n), *sample_ints(500, 9000)) for n in range(40)],
            n_protected=2,
        ),
        "risk_requests": add_noise(
            [
                (
                    *make_request_header(n),
                    *sample_ints(90, 900, 30, 25, 50, 6, 90, 900, 16),
                )
                for n in range(60)
            ],
            n_protected=2,
        ),
    }
