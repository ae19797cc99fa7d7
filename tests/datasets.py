"""Small test datasets. All names, addresses and malformed records are synthetic.

The messy dataset samples every column from a small set of values, so duplicate keys, ties, nulls,
near-identical labels and orders that span multiple groups are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waybill import schema
from waybill.schema import CANCELED, DOUBLE, EARLY, FIELDS, HEADERS, LATE, ON_TIME, TEXT

TABLE_SCHEMAS = {
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "branch_exports": schema.BRANCH_EXPORTS_SCHEMA,
    "bronze_lines": schema.BRONZE_LINES_SCHEMA,
    "silver_lines": schema.SILVER_LINES_SCHEMA,
    "line_changes": schema.LINE_CHANGES_SCHEMA,
    "erasure_requests": schema.ERASURE_REQUESTS_SCHEMA,
}

DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-06-30 2023-10-01 2023-12-31 2024-04-02 2024-06-01 2024-06-28 2024-06-29 2024-07-01 "
        "2024-09-30 2024-10-01 2024-10-02 2024-10-07 2024-12-31"
    ).split()
]
AMOUNTS = [0.0, 0.005, 0.285, 1.005, -1.005, 2.675, 10.0, 19.99, -20.0, 20.0, 1234.56]
COLUMN_CHOICES = {
    "market": ["North", "NORTH", "South", "Ñorth", "😀", "\uffee", ""],
    "order_region": ["Coast", "Coast ", "Café", "Cafe\u0301"],
    "shipping_mode": ["Ground", "Ground ", "Air"],
    "delivery_status": [LATE, LATE, ON_TIME, EARLY, CANCELED, "late delivery", ""],
    "order_status": ["OPEN", "FULFILLED", "FRAUD", "open"],
    "order_city": [f"Town {letter}" for letter in "ABCDEFGH"]
    + [" town a ", "TOWN B", " "],
    "order_country": ["Éland", "éland ", "Farland", ""],
    "customer_zipcode": ["00725", "00726", "12345", "12", "", " 00725", "99999"],
    "customer_email": [f"user{i}@example.invalid" for i in range(600)]
    + ["withheld"] * 99,
    "customer_street": [f"{i} Test Lane" for i in range(400)] + ["", " "] * 50,
    "product_name": ['Tray, 12" "wide"', "Kettle", "kettle", " back\\slash ", "#1", ""],
    "order_item_discount_rate": [0.0, 0.025, 0.05, 0.0501, 0.15, 0.3, 1.0, 1.5, -0.1],
    "product_price": [0.0, 9.99, 19.99],
    "latitude": [0.0, 90.0, -90.5],
    "longitude": [180.0, -12.5, 181.0],
    "order_item_quantity": [1, 1, 2, 7, 0, -2],
    "days_shipping_real": [0, 1, 2, 3, 9, -1],
    "days_shipping_scheduled": [0, 1, 2, 3, -1, 366],
    "late_delivery_risk": [0, 1, 1, 0, 2],
    "product_card_id": [9, 9, 9, 10, 10, 10, 11, 11, 12, 13, 14, 100, 2**53 + 1, 2**53],
}
BAD_DATES = [
    "",
    "soon",
    "2/30/2024 1:00",
    "6/1/2024",
    "6/1/24 1:00",
    "6/1/2024 24:00",
    " 6/1/2024 1:00",
]
EDGE_CASE_NUMBERS = [
    "NaN",
    "Inf",
    " 1",
    "1 ",
    "1d",
    "+7",
    "007",
    "5.",
    ".5",
    "1e2",
    "2147483648",
    "9" * 20,
    "-",
]


def format_export_date(day: date, hour: int = 9) -> str:
    return f"{day.month}/{day.day}/{day.year} {hour}:05"


def utc_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_dataset(dataset_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet dataset. Omitted tables are empty and omitted columns are null.

    Each table is a directory of two part files with no success marker, mimicking non-Spark writers.
    """
    for name, table_schema in TABLE_SCHEMAS.items():
        (dataset_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(
                tables.get(name, [])[part::2], to_arrow_schema(table_schema)
            )
            pq.write_table(table, dataset_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(dataset_dir)


def write_empty_dataset(dataset_dir: Path) -> str:
    return write_dataset(dataset_dir)


def write_messy_dataset(dataset_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    silver = {
        (line["order_id"], line["order_item_id"]): line
        for line in (_generate_line(rng) for _ in range(700))
    }
    erasure_customer_ids = [3, 3, 7, None, 999]
    return write_dataset(
        dataset_dir,
        silver_lines=list(silver.values()),
        bronze_lines=_generate_bronze_lines(rng),
        line_changes=_generate_changes(rng),
        export_lines=_generate_export_lines(rng),
        branch_exports=_generate_branch_exports(rng),
        erasure_requests=[
            {
                "request_id": request_id,
                "customer_id": customer_id,
                "requested_at": utc_timestamp(DAYS[0]),
            }
            for request_id, customer_id in enumerate(erasure_customer_ids)
        ],
    )


def _maybe_null(rng: random.Random, value, null_rate: float = 0.08):
    return None if rng.random() < null_rate else value


def _generate_line(rng: random.Random) -> dict:
    type_choices = {TEXT: ["a", "B", "b", ""], DOUBLE: AMOUNTS}
    line = {
        field.name: _maybe_null(
            rng,
            rng.choice(
                COLUMN_CHOICES.get(field.name)
                or type_choices.get(field.type, [1, 2, 3])
            ),
        )
        for field in FIELDS
    }
    order_id = rng.randint(1, 120)
    order_date = DAYS[order_id % len(DAYS)] if rng.random() < 0.9 else rng.choice(DAYS)
    customer_id = (
        max(order_id % 45 - 15, 1) if rng.random() < 0.9 else rng.randint(1, 40)
    )
    shipping_date = _maybe_null(rng, order_date + timedelta(days=rng.randint(-1, 5)))
    ingested_at = utc_timestamp(
        order_date,
        24 * rng.choice([-1, 1, 2, 14, 15, 30, 31]) + rng.choice([0, 2, 22.5]),
    )
    return line | {
        "order_id": order_id,
        "order_item_id": _maybe_null(rng, rng.randint(0, 6)),
        "customer_id": customer_id,
        "order_customer_id": _maybe_null(
            rng, customer_id if rng.random() < 0.9 else rng.randint(1, 9)
        ),
        "order_date": order_date,
        "order_date_raw": format_export_date(order_date, rng.randint(0, 23)),
        "shipping_date": shipping_date,
        "shipping_date_raw": shipping_date and format_export_date(shipping_date),
        "ingestion_timestamp": ingested_at,
        "source_file_name": f"load_{ingested_at.date()}.csv",
        "silver_timestamp": ingested_at + timedelta(hours=1),
    }


def _generate_raw_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate uncleaned order lines with nulls, malformed dates, exact duplicates and near duplicates."""
    lines = []
    for _ in range(count):
        line = _generate_line(rng)
        if lines and rng.random() < 0.3:
            changed_column = rng.choice(
                [
                    "sales",
                    "shipping_mode",
                    "market",
                    "customer_email",
                    "source_file_name",
                ]
            )
            line = rng.choice(lines) | {
                name: line[name] for name in (changed_column, "ingestion_timestamp")
            }
        line |= {
            name: _maybe_null(rng, line[name], 0.04)
            for name in ("order_id", "customer_id")
        }
        if rng.random() < 0.06:
            line |= {
                "order_date": None,
                "order_date_raw": _maybe_null(rng, rng.choice(BAD_DATES)),
            }
        if rng.random() < 0.06:
            line |= {"shipping_date_raw": rng.choice(BAD_DATES)}
        lines += [line] * rng.choice([1, 1, 1, 3])
    return lines


def _generate_bronze_lines(rng: random.Random) -> list[dict]:
    return [
        line | {field.slug: line[field.name] for field in FIELDS}
        for line in _generate_raw_lines(rng, 300)
    ]


def _generate_field_texts(rng: random.Random, line: dict) -> list:
    values = [line[field.name] for field in FIELDS]
    if rng.random() < 0.2:
        values[rng.randrange(40)] = rng.choice(EDGE_CASE_NUMBERS)
    return values


def _vary_field_count(rng: random.Random, values: list) -> list:
    return rng.choice(
        [values] * 18 + [values[: rng.randint(2, 52)], [*values, "more", ""]]
    )


def _generate_export_lines(rng: random.Random) -> list[dict]:
    rows = []
    for name in ("a.csv", "b 100%+ü.csv", "_c=d.csv"):
        records = [
            csv_line(_vary_field_count(rng, _generate_field_texts(rng, line)))
            for line in _generate_raw_lines(rng, 70)
        ]
        lines = [csv_line(HEADERS), *records, "", "   ", csv_line(HEADERS), "#", ",,"]
        rows += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]
    rows.append(
        {"file_name": "header_only.csv", "line_no": 1, "line_text": csv_line(HEADERS)}
    )
    rows.append(
        {"file_name": "no_header.csv", "line_no": 2, "line_text": rows[1]["line_text"]}
    )
    rng.shuffle(rows)
    return rows


def _generate_branch_exports(rng: random.Random) -> list[dict]:
    file_texts = ["", "\ufeff", " \r\n\n", csv_line(HEADERS), ",\n1,2\n"]
    for _ in range(12):
        header = rng.sample(HEADERS, rng.choice([4, 30, 53]))
        if rng.random() < 0.4:
            header.sort(key=HEADERS.index)
        header += rng.sample(
            ["Note, free", "ORDER ID", "Sales", "", "Note, free"], rng.randint(0, 4)
        )
        lines = ["", csv_line(header)]
        for line in _generate_raw_lines(rng, rng.randint(0, 6)):
            values_by_header = dict(zip(HEADERS, _generate_field_texts(rng, line)))
            values = [
                values_by_header.pop(name, rng.choice(["", "3"])) for name in header
            ]
            lines += [csv_line(_vary_field_count(rng, values))] + rng.choice(
                [[], [], ["  "]]
            )
        file_texts.append(
            rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
        )
    file_texts += file_texts[-2:]
    return [
        {
            "file_name": f"branch_{i}.csv",
            "received_at": utc_timestamp(rng.choice(DAYS[:2])),
            "file_text": text,
        }
        for i, text in enumerate(file_texts)
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(1000), 400):
        line = _generate_line(rng) | {"order_id": rng.randint(105, 125)}
        change_type = rng.choice(
            ["deletion", "placement", "placement", "placement", "other", "other"]
        )
        if change_type == "deletion":
            line = {name: line[name] for name in schema.LINE_KEY}
        elif change_type == "placement":
            line |= {
                "order_status": "OPEN",
                "delivery_status": None,
                "shipping_date": None,
            }
        changed_at = utc_timestamp(
            DAYS[5], 12 * rng.randint(0, 14) + rng.choice([0, 0, 0.25])
        )
        change = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.choice([0, 0, 0, 3, 6])),
            "is_deletion": change_type == "deletion",
        }
        changes += [line | change] * rng.choice([1, 1, 1, 2])
    return changes
