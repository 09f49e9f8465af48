"""Build small raw shop tables from Python rows, written as a data folder.

Rows are made up for the tests. Missing columns get plain defaults, so each
test states only what it is about.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.tables import SCHEMAS

DEFAULTS = {
    "shop_orders": {"customer_id": 1, "order_datetime": "2024-03-01 10:00:00", "channel": "web",
                    "status": "delivered"},
    "order_lines": {"product_id": 100, "quantity": 1, "unit_price": Decimal("1000.00"), "discount": Decimal("0.00")},
    "shop_products": {"product_name": "Thing", "category": "books", "price": "1000", "cost": Decimal("500.00")},
    "shop_customers": {"name": "Test Person", "gender": "F", "birth_date": dt.date(1990, 6, 15),
                       "signup_date": dt.date(2023, 1, 1), "city": "Testville", "email": None},
    "web_logs": {"customer_id": 1, "event_time": dt.datetime(2024, 3, 1, 10, 0), "event_type": "view",
                 "product_id": 100, "session_id": 1},
}


def _rows(name: str, rows: list[dict]) -> list[tuple]:
    fields = SCHEMAS[name].fieldNames()
    out = []
    for row in rows:
        full = {**DEFAULTS.get(name, {}), **row}
        out.append(tuple(full.get(f) for f in fields))
    return out


def write_shop(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write the given tables (empty ones for the rest) as Parquet into ``folder``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(_rows(name, rows), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def order(order_id: int, when: str | None = "2024-03-01 10:00:00", **kw) -> dict:
    return {"order_id": order_id, "order_datetime": when, **kw}


def line(item_id: int, order_id: int, **kw) -> dict:
    for key in ("unit_price", "discount"):
        if key in kw and kw[key] is not None and not isinstance(kw[key], Decimal):
            kw[key] = Decimal(str(kw[key]))
    return {"order_item_id": item_id, "order_id": order_id, **kw}


def event(log_id: int, when: str, **kw) -> dict:
    return {"log_id": log_id, "event_time": dt.datetime.fromisoformat(when), **kw}
