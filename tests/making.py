"""Builders for small test inputs. All rows, including the corrupted text, are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.operators.feed import HEADER
from shelfcast.sources.inputs import INPUT_TABLES

Rows = Iterable[Mapping | Sequence]

LAST_DAY = date(2025, 12, 31)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet, using an empty table for any that are omitted."""
    folder.mkdir(exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table.schema, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_sale(
    day: str = "2025-01-06",
    sku_id: str | None = "A",
    quantity: float | None = 1.0,
    **fields,
) -> dict:
    """Build a sale record with valid defaults and optional field overrides."""
    defaults = {
        "receipt_id": "r1",
        "store_id": "s1",
        "customer_id": "c1",
        "unit_price": 10.0,
        "total_value": 10.0,
    }
    return {
        "date": datetime.fromisoformat(day),
        "sku_id": sku_id,
        "quantity": quantity,
        **defaults,
        **fields,
    }


def make_sales_df(spark: SparkSession, sales: Rows) -> DataFrame:
    return make_df(spark, schemas.SALES_TRANSACTIONS, sales)


def till_line(fields: Mapping) -> str:
    """Serialize a sale as a CSV line in the point-of-sale feed format."""

    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    return ",".join(format_csv_field(fields.get(name)) for name in schemas.SALE_FIELDS)


def make_feed_rows(
    lines: Iterable[str | None], delivery_date: str = "2026-01-10", first_id: int = 1
) -> list[tuple]:
    """Build the sales feed rows for one delivered point-of-sale file."""
    delivered_at = datetime.fromisoformat(delivery_date)
    return [
        (line_id, f"tills_{delivery_date}.csv", delivered_at, line)
        for line_id, line in enumerate(lines, first_id)
    ]


def make_edge_case_tables(first_day: date) -> dict[str, list]:
    """Build a small retail dataset covering every allowed input edge case, with sales starting on ``first_day``."""
    rng = random.Random(7)
    choice = rng.choice
    skus = [
        "A",
        "A",
        "A",
        "A",
        "a",
        "A ",
        "",
        "NA",
        'two\nlines, "quoted"',
        "é",
        "e\u0301",
        "🌿",
        "Ｚ",
        "twin",
        "ghost",
    ]
    store_ids = ["s1", "s1", "s2", "s3", "S1", "", None]

    def random_timestamp(start: date, end: date) -> datetime:
        day = start + timedelta(rng.randint(0, (end - start).days))
        return datetime.combine(day, choice([time(), time(23, 59, 59)]))

    def random_sale(start: date, end: date) -> dict:
        sold_at = random_timestamp(start, end)
        return {
            "date": choice([sold_at] * 30 + [None]),
            "receipt_id": choice(["r1", "r2", "r3", "", None]),
            "store_id": choice(store_ids),
            "sku_id": choice([*skus, None]),
            "customer_id": choice(["c1", "c2", "C1", "", None]),
            "quantity": choice(
                [1.0, 2.0, 0.25, 7.5, 12.0] * 3 + [0.0, -1.0, math.nan, None]
            ),
            "unit_price": choice([10.0, 12.5, -0.0, 0.0, math.nan, None]),
            "total_value": choice(
                [10.0, 99.99, 1e6] * 4 + [0.0, -0.0, -5.0, math.nan, None]
            ),
            "discount_pct": choice([0.0, -0.0, 25.0, math.nan, None]),
            "promo_id": choice(["p1", "p9", "", None, None, None]),
            "loaded_on": choice(
                [sold_at.date() + timedelta(days) for days in (1, 1, 7, 8, 200)]
                + [None]
            ),
            "remark": choice([None, None, 'said "hi",\nleft']),
        }

    def random_amount() -> float | None:
        return choice([0.0, 1.0, 3.0, 8.0, 20.0, 40.0] * 2 + [-2.0, math.nan, None])

    sales = [random_sale(first_day, LAST_DAY) for _ in range(900)]
    sales += [
        make_sale(first_day.isoformat(), "ended"),
        make_sale(LAST_DAY.isoformat(), "ghost"),
    ]
    sales += [row | {"loaded_on": date(2026, 1, 1)} for row in sales[:60]] + sales[
        60:90
    ] * 3
    sales += [
        row | {"discount_pct": discount}
        for row in sales[90:110]
        for discount in (None, math.nan, 0.0, -0.0)
    ]

    new_sales = [random_sale(date(2026, 1, 1), date(2026, 3, 1)) for _ in range(150)]
    late_sales = [random_sale(first_day - timedelta(30), LAST_DAY) for _ in range(40)]
    late_sales.append(make_sale((first_day - timedelta(30)).isoformat()))
    lines = [
        *map(till_line, new_sales + late_sales + sales[:40] + new_sales[:40]),
        None,
        "",
        "a,b",
        'x"y' + "," * 9,
        "," * 9,
    ]
    rng.shuffle(lines)
    feed = make_feed_rows([HEADER], "2026-01-02")
    for i, delivery_date in enumerate(
        ["2026-01-10", "2026-01-31", "2026-02-01", "2026-03-02"]
    ):
        feed += make_feed_rows([HEADER, *lines[i::4]], delivery_date, len(feed) + 1)

    categories = ["Snacks", "snacks", "All", "", None, "Décor", "De\u0301cor"]
    products = [
        (
            sku_id,
            choice(["Tea", 'Big, "red"\\\nbox ', "", None]),
            categories[i % 7],
            random_amount(),
            random_amount(),
        )
        for i, sku_id in enumerate(sorted({*skus, "ended", "unsold"} - {"ghost"}))
    ]
    products += [
        *products[:4],
        ("twin", "Other", "Only here", 1.0, 1.0),
        (None, "No id", "Snacks", 1.0, 1.0),
    ]
    products += [
        ("blank", None, None, math.nan, None),
        ("blank", None, None, None, math.nan),
    ]

    inventory_skus = [*skus, "ended", "unsold", None]
    snapshot = [
        (
            choice(store_ids),
            choice(inventory_skus),
            random_amount(),
            random_amount(),
            random_amount(),
        )
        for _ in range(70)
    ]
    flag_names = [
        "SLOW_MOVER",
        "SLOW_MOVER",
        "STOCKOUT_RISK",
        "slow_mover",
        "SLOW_MOVER ",
        "DAMAGED",
        None,
    ]
    notes = [None, "", "NA", ' a "b",\r\nc ']
    flags = [
        (
            choice(inventory_skus),
            choice(flag_names),
            choice([LAST_DAY, None]),
            choice(notes),
        )
        for _ in range(30)
    ]
    recount_times = [datetime(2026, 1, day) for day in (2, 3, 4)] * 3 + [None]
    recounts = [
        (
            n,
            choice(store_ids),
            choice(inventory_skus),
            random_amount(),
            random_amount(),
            random_amount(),
            choice(recount_times),
        )
        for n in range(120)
    ]
    requests = [
        (n, random_timestamp(date(2025, 12, 1), date(2026, 3, 1)), choice(skus))
        for n in range(40)
    ]
    stores = [
        ("s1", "One", None),
        ("s1", "One", "X"),
        ("s2", "Two", ""),
        ("", None, None),
        (None, "?", "Y"),
    ]
    customers = [
        ("c1", "Member", None, None),
        ("c1", "member", "X", None),
        ("c2", None, None, LAST_DAY),
    ]

    return {
        "sales_transactions": sales,
        "sales_feed": feed,
        "sku_master": products,
        "inventory_snapshot": snapshot + snapshot[:10],
        "sku_inventory_flags": flags + flags[:5],
        "inventory_recounts": recounts + recounts[:15],
        "score_requests": requests + requests[:8],
        "store_master": stores,
        "customer_master": customers * 2,
        "promotions": [
            ("p1", "Days", None, LAST_DAY, None, discount)
            for discount in (math.nan, None, 5.0)
        ],
    }
