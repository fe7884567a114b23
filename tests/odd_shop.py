"""Generate a small shop dataset full of edge cases. All people, addresses and text are synthetic.

Values are sampled from short lists, so nulls, ties, orphaned foreign keys and boundary timestamps are common.
Only primary keys are guaranteed valid: they are unique, except for exact duplicate rows that simulate
at-least-once delivery.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from tillhouse.functions.shop import ORDER_STATUSES
from tillhouse.sources.registry import (
    CHANGE_FEEDS,
    CSV_RECORDS,
    EXTRACTS,
    SOURCE_TABLES,
)

_ROW_COUNTS = {
    "distribution_centers": 6,
    "products": 8,
    "shop_users": 14,
    "shop_orders": 60,
    "inventory_items": 90,
    "order_items": 200,
    "web_events": 500,
}

# Load and report window boundaries, plus the hours skipped and repeated by DST transitions in New York.
_BASE_TIMES = [
    datetime(2025, 1, 15),
    datetime(2025, 3, 9, 2),
    datetime(2025, 11, 2, 1),
    datetime(2025, 12, 1),
]
_BASE_TIMES += [datetime(2025, 12, 30), datetime(2026, 1, 1)]
_OUTLIER_TIMES = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 12, 20),
    datetime(2027, 12, 31),
]
_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, -30, 30, 60, 61)]
_OFFSETS += [
    timedelta(microseconds=-1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=-7),
    timedelta(days=-30),
]
_EXTRACT_TIMES = [
    datetime(2024, 3, 1),
    datetime(2025, 1, 15),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
]

_AMOUNTS = [0.0, -4.5, 0.01, 0.1, 0.2, 1.005, 19.99, 20.0, 1250.75]
_TEXTS = ["Ash", "ash", "Ash ", "", 'say "é", twice', "007"]
_CHOICES = {
    "status": [*ORDER_STATUSES, "Complete", "complete", ""],
    "event_type": ["product", "product", "cart", "cart", "purchase", "home", "Cart"],
    "traffic_source": ["Email", "Organic", "email "],
    "session_id": ["", "a", "a", "a", "A", *"bcdefghijk"],
    "uri": [
        "/home",
        "/purchase",
        "/purchase?x",
        "/product/1",
        "/product/2?q=?",
        "/product/02",
        "/product/-1",
        "?",
    ],
    "email": [
        "a@post.example",
        " A@post.example",
        "É@post.example",
        "é@post.example",
        "",
        " ",
    ],
    "ip_address": [
        "",
        *(f"192.0.2.{host}" for host in range(250)),
        *(f"2001:db8::{host}" for host in range(9000)),
    ],
    "latitude": [0.0, 10.5, -33.25],
    "longitude": [179.5, -179.75, 20.0],
    "user_id": [*range(-2, 14), *[3] * 8],
    "order_id": list(range(-2, 64)),
    "product_id": list(range(-2, 8)),
    "inventory_item_id": list(range(-2, 95)),
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        name: [_random_row(rng, name, key) for key in range(-2, count - 2)]
        for name, count in _ROW_COUNTS.items()
    }
    tables["web_events"] = _add_duplicates(rng, tables["web_events"])
    for name, extract_name in EXTRACTS.items():
        tables[extract_name] = _generate_extracts(rng, name, tables[name])
    for name, feed in CHANGE_FEEDS.items():
        keys = range(_ROW_COUNTS[name] - 25, _ROW_COUNTS[name] + 5)
        tables[feed] = _add_duplicates(
            rng,
            [
                _random_change_record(rng, name, rng.choice(keys), change_id)
                for change_id in range(120)
            ],
        )
    records = [
        record
        for name in list(SOURCE_TABLES)[1:]
        for record in _generate_csv_records(rng, name, tables[name][:12])
    ]
    tables[CSV_RECORDS] = [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]
    return tables


def _random_row(rng: Random, table_name: str, key: int) -> dict:
    table = SOURCE_TABLES[table_name]
    return {
        column: _random_value(rng, column, data_type)
        for column, data_type in table.types.items()
    } | {table.key: key}


def _random_value(rng: Random, column: str, data_type: str) -> object:
    if rng.random() < (0.5 if column in ("sold_at", "returned_at") else 0.12):
        return None
    if data_type == "timestamp_ntz":
        return rng.choice(_BASE_TIMES * 6 + _OUTLIER_TIMES) + rng.choice(_OFFSETS)
    return rng.choice(
        _CHOICES.get(column)
        or {"string": _TEXTS, "double": _AMOUNTS}.get(data_type, range(5))
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_extracts(rng: Random, table_name: str, rows: list[dict]) -> list[dict]:
    extract_rows = []
    for extracted_at in _EXTRACT_TIMES:
        rows = [
            rng.choice([row, _random_row(rng, table_name, row["id"])]) for row in rows
        ]
        extract_rows += [
            row | {"extracted_at": extracted_at} for row in rows if rng.random() < 0.75
        ]
    return extract_rows


def _random_change_record(
    rng: Random, table_name: str, key: int, change_id: int
) -> dict:
    batch_no = rng.choice([2, 5])
    is_recent = rng.random() < 0.5
    overrides = (
        {"updated_at": datetime(2028, 1, batch_no + rng.randrange(5))}
        if is_recent
        else {}
    )
    return (
        _random_row(rng, table_name, key)
        | overrides
        | {"change_id": change_id, "batch_no": batch_no}
    )


def _generate_csv_records(rng: Random, table_name: str, rows: list[dict]) -> list[dict]:
    """Generate records for two CSV files with different headers. Users and orders include intentionally corrupt records."""
    columns = SOURCE_TABLES[table_name].columns
    reordered_columns = [
        column for column in reversed(columns) if column != "updated_at"
    ]
    records = []
    for index, row in enumerate(rows):
        file_columns = reordered_columns if index % 2 else columns
        fields = [row[column] for column in file_columns]
        lines = [_format_csv_line(fields)]
        if table_name in ("shop_users", "shop_orders"):
            fields[rng.randrange(len(fields))] = rng.choice(
                ["", "two", "2025-02-30 00:00:00", "9" * 20]
            )
            lines.append(
                _format_csv_line(fields) + rng.choice(["", "", "", ",surplus", '"'])
            )
        header = ",".join(file_columns).replace(
            "num_of_item", "num_of_items" if index % 2 else "num_of_item"
        )
        file_metadata = {
            "table_name": table_name,
            "file_name": f"{table_name}-{index % 2}.csv",
            "header_line": header,
        }
        records += [file_metadata | {"record_line": line} for line in lines]
    return records


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
