"""Small test datasets. All customers, products and malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight import schemas
from tillsight.functions.csv_text import HEADER

Rows = Sequence[Mapping]

HEADER_LINE = ",".join(HEADER)
TABLES = {
    **schemas.INPUTS,
    "deployed_scaler": schemas.SCALER,
    "deployed_centres": schemas.CENTRES,
    "deployed_labels": schemas.LABELS,
    "segment_advice": schemas.ADVICE,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# Cluster 5 has no label, 2 and 7 share a label, 9 duplicates the centre of 0, and 40 is too
# distant to be assigned any points.
MODEL = {
    "deployed_scaler": [
        ("recency", 90.5, 80),
        ("frequency", 4, 5),
        ("monetary", 400, 900),
    ],
    "deployed_centres": [
        (7, [-0.9, 2.4, 2.6]),
        (9, [1.6, -0.3, -0.15]),
        (0, [1.6, -0.3, -0.15]),
        (2, [-0.7, 0.5, 0.2]),
        (5, [-0.5, -0.4, -0.2]),
        (40, [-50.0, -50.0, -50.0]),
    ],
    "deployed_labels": [
        (0, "At-Risk"),
        (2, "Regular"),
        (7, "Regular"),
        (40, "Occasional"),
    ],
    "segment_advice": [
        ("At-Risk", "Write to them; don't wait."),
        ("High-Value", "Say thanks."),
    ],
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "MUG",
    "mug",
    "MUG ",
    "CAFÉ",
    "CAFE\u0301",
    '7" FRAME, OAK',
    "A\nB",
    "Ａ",
    "🎁",
]
EDGE_CASE_PRICES = ["2.5", "1.25", "0.0001", "0", "-1", "90"]
EDGE_CASE_CUSTOMERS = [
    None,
    "",
    "NA",
    "-5",
    " 5",
    "5 ",
    "5\n",
    "1e3",
    ".5",
    "٥",
    "00",
    "5.",
    "9" * 25,
]
EDGE_CASE_VISITORS = [None, "guest", "7", "7.0", "007", "101.7", "120", "404"]


def line(**overrides: object) -> dict:
    """Build an invoice line from valid defaults and `overrides`. Timestamps may be ISO strings."""
    row = {
        "invoice_no": "1",
        "stock_code": "S1",
        "description": "MUG",
        "quantity": 1,
        "invoice_ts": "2023-01-05 10:00",
        "unit_price": "2.50",
        "customer_id": "101",
        "country": "UK",
        "loaded_at": "2023-06-01 00:00",
    } | overrides
    parsers = {
        "invoice_ts": datetime.fromisoformat,
        "loaded_at": datetime.fromisoformat,
    }
    parsers["unit_price"] = Decimal
    return row | {
        key: parse(row[key])
        for key, parse in parsers.items()
        if isinstance(row[key], str)
    }


def make_delivery(
    file_id: int, payload: bytes, name: str = "", received_at: str = "2023-01-01"
) -> dict:
    """Build an `export_files` row."""
    return {
        "file_id": file_id,
        "file_name": name or f"{file_id}.csv",
        "received_at": datetime.fromisoformat(received_at),
        "payload": payload,
    }


def make_export_csv(records: Iterable[Sequence], **csv_options: object) -> str:
    """Serialize records as CSV text with the expected header."""
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows([list(HEADER), *records])
    return buffer.getvalue()


def make_arrow_table(name: str, rows: Sequence) -> pa.Table:
    """Build an Arrow table from mappings or tuples, using the schema in `TABLES[name]`."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Sequence) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.to_ddl(TABLES[name])
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write all tables as Parquet. Omitted tables use their `MODEL` rows, or are left empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        rows = tables.get(name, MODEL.get(name, []))
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def gift_shop_lines() -> list[dict]:
    """Return twelve valid purchases and five lines that each fail one cleaning rule."""
    rows = [
        ("1001", "S1", "MUG", 2, "2023-01-05 10:00", "2.50", "101.0", "UK"),
        ("1001", "S2", "LAMP", 1, "2023-01-05 10:00", "20.00", "101.0", "UK"),
        ("1002", "S1", "MUG", 4, "2023-01-31 23:59", "2.50", "102.0", "France"),
        ("1002", "S1", "MUG", 4, "2023-01-31 23:59", "2.50", "102.0", "France"),
        ("1002", "S3", "FRAME", 1, "2023-01-31 23:59", "8.00", "102.0", "France"),
        ("1003", "S2", "LAMP", 10, "2023-03-01 00:00", "20.00", "103.0", "UK"),
        ("1003", "S1B", "MUG", 6, "2023-03-01 00:00", "3.00", "103.0", "UK"),
        ("1004", "S4", "CAFÉ SIGN", 1, "2023-03-09 18:00", "5.00", "104.0", "Spain"),
        ("1005", "S3", "FRAME", 3, "2023-03-10 09:00", "8.00", "101.0", "UK"),
        ("1005", "S9", None, 1, "2023-03-10 09:00", "1.00", "101.0", "UK"),
        ("c1006", "S2", "LAMP", 1, "2023-03-02 12:00", "20.00", "105.0", None),
        (None, "S1", "MUG", 1, "2023-03-03 12:00", "2.50", "105.0", "UK"),
        ("C1007", "S2", "LAMP", 1, "2023-04-01 08:00", "20.00", "103.0", "UK"),
        ("1008", "S1", "MUG", 5, "2023-04-02 08:00", "2.50", None, "UK"),
        ("1009", "S1", "MUG", -2, "2023-03-05 08:00", "2.50", "106.0", "UK"),
        ("1009", "S2", "LAMP", 0, "2023-03-05 08:00", "20.00", "106.0", "UK"),
        ("1010", "S2", "LAMP", 1, "2023-03-06 08:00", "0.00", "106.0", "UK"),
    ]
    return [line(**dict(zip(schemas.SOURCE_COLUMNS, row, strict=True))) for row in rows]


def patterned_lines() -> list[dict]:
    """Simulate two years of purchases.

    Each customer has a preferred product range, a mean purchase interval and a churn date.
    """
    rng = random.Random(9)
    lines = []
    for customer_id in range(1000, 1800):
        preferred_range, mean_interval_days = rng.randrange(30), rng.choice(
            [25, 60, 250]
        )
        day = rng.uniform(0, 720)
        churn_day = min(day + rng.expovariate(1 / 500), 720)
        while day < churn_day:
            lines += [
                line(
                    invoice_no=f"P{len(lines)}",
                    description=f"RANGE {preferred_range} PIECE {item}",
                    quantity=rng.randint(1, 12),
                    invoice_ts=datetime(2022, 1, 1) + timedelta(days=day),
                    customer_id=str(customer_id),
                )
                for item in rng.sample(range(25), 3)
            ]
            day += rng.expovariate(1 / mean_interval_days)
    return lines


def edge_case_tables() -> dict[str, list]:
    """Generate deterministic edge-case data for all input tables."""
    rng = random.Random(5)
    return {
        "invoice_lines": _edge_case_lines(rng, 400),
        "export_files": _edge_case_exports(rng),
        "segment_requests": _edge_case_segment_requests(rng),
        "product_requests": _edge_case_product_requests(rng),
        "request_customers": [
            (n, rng.choice(EDGE_CASE_VISITORS)) for n in range(10, 130)
        ],
    }


def _edge_case_lines(rng: random.Random, n_invoices: int) -> list[dict]:
    products = [*EDGE_CASE_NAMES, *(f"GIFT {i}" for i in range(70))]
    lines = []
    for i in range(n_invoices):
        customer_id = 7 if rng.random() < 1 / 3 else rng.randrange(95, 160)
        month = rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12])
        invoice_ts = datetime(2023, month, rng.randint(1, 26), rng.randrange(24), 30)
        invoice_no = rng.choice(["", "", "", "", "", "", "", "C", "c", " C"]) + str(
            i % 380
        )
        country = rng.choice(["UK", "UK", "UK", "UK", "uk", "France", ""])
        for _ in range(rng.randint(1, 8)):
            product_index = int(len(products) * rng.random() ** 2)
            row = line(
                invoice_no=invoice_no,
                stock_code=f"S{product_index + (rng.random() < 0.03)}",
                description=products[product_index],
                quantity=rng.choices(
                    [1, 2, 3, 12, 0, -1, 700], [9, 9, 9, 5, 1, 1, 0.3]
                )[0],
                invoice_ts=invoice_ts + timedelta(hours=rng.choice([0, 0, 0, 30])),
                unit_price=rng.choices(EDGE_CASE_PRICES, [9, 9, 1, 1, 1, 1])[0],
                customer_id=rng.choice(["{}", "{}.0", "00{}", "{}.7"]).format(
                    customer_id
                ),
                country=country,
                loaded_at=invoice_ts
                + timedelta(days=rng.choice([2, 2, 2, 2, 45, 120])),
            )
            row |= {
                column: None for column in schemas.SOURCE_COLUMNS if rng.random() < 0.03
            }
            lines += [row] * rng.choices([1, 2, 3], [20, 1, 1])[0]
    return [
        *lines,
        *(line(customer_id=customer_id) for customer_id in EDGE_CASE_CUSTOMERS),
        line(customer_id="201", invoice_ts=None, country="Atlantis"),
        line(customer_id="202", invoice_no=None, description=None, country="Lemuria"),
        line(customer_id="203", invoice_no="", description="LONELY", stock_code=None),
        line(
            customer_id="204",
            invoice_ts="2023-03-26 01:30",
            loaded_at="2023-12-01 00:00",
        ),
        line(customer_id="205", description="LATECOMER", loaded_at="2024-01-15 00:00"),
    ]


def _edge_case_exports(rng: random.Random) -> list[dict]:
    records = [
        [row[name] for name in schemas.SOURCE_COLUMNS]
        for row in _edge_case_lines(rng, 120)
    ]
    for record in rng.sample(records, 40):
        record[rng.choice([3, 4, 5, 6])] = rng.choice(
            ["N/A", "two", "1,5", "2/30/2023 9:30"]
        )
    for record in rng.sample(records, 40):
        record[4] = "1/5/2023 9:30"
    records += [records[0][:3], [*records[0], ""], []]
    rng.shuffle(records)
    csv_parts = [make_export_csv(records[start::5]) for start in range(5)]
    return [
        make_delivery(30, csv_parts[0].encode(), "a.csv", "2023-01-10"),
        make_delivery(10, csv_parts[1].encode("utf-8-sig"), "a.csv", "2023-07-01"),
        make_delivery(
            11, csv_parts[2].encode("latin-1", "replace"), "b.csv", "2023-02-01"
        ),
        make_delivery(12, csv_parts[3].encode(), "c.csv", "2023-04-01"),
        make_delivery(13, csv_parts[4].rstrip().encode(), "c.csv", "2023-04-01"),
        make_delivery(14, csv_parts[0].encode(), "withdrawn.csv", "2023-03-31 23:59"),
        make_delivery(15, b"", "withdrawn.csv", "2023-04-01"),
        make_delivery(16, b"Bay,OnHand\n1,2\n"),
        make_delivery(17, HEADER_LINE.encode()),
        make_delivery(18, b"\r\n\n"),
    ]


def _edge_case_segment_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            datetime(
                2023, rng.choice([3, 10]), 26, rng.randrange(3), rng.randrange(60)
            ),
            rng.choice([None, -1, 0, 0, 30, 30, 90, 400, 20231105]),
            rng.choice([None, 0, 1, 1, 5, 5, 9, 30, 5_000_000_000]),
            rng.choice(
                [None, -0.01, math.nan, math.inf, 0.0, -0.0, 250.0, 800.0, 4000.0, 1e12]
            ),
        )
        for request_id in range(300)
    ]


def _edge_case_product_requests(rng: random.Random) -> list[tuple]:
    items = [
        *EDGE_CASE_NAMES,
        None,
        "  ",
        "  gift   3 ",
        "GIFT 3",
        "café",
        "GIFT 4",
        "UNICORN",
    ]
    requests = [
        (n, datetime(2023, 10, 1 + n % 28), rng.choice(items)) for n in range(120)
    ]
    return requests + rng.choices(requests, k=60)
