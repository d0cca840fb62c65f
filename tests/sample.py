"""A small shop sample built in the tests: 5 customers, 6 orders, 3 products, 7 lines, 6 payments.

All rows are made up for the tests.  Times are day offsets from a fixed load
time T, and every row was loaded at T.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import RAW_SCHEMAS

T = dt.datetime(2025, 6, 30, 12, 0, 0)


def day(offset: int) -> dt.datetime:
    return T + dt.timedelta(days=offset)


def customers() -> list[tuple]:
    # Made-up people at a reserved example domain.
    rows = [
        (11, "Hoa", "Pham", "Hoa@Example.NET", "vn", -410, -33),
        (12, "Somchai", "Dee", "somchai.d@example.net", "TH", -75, -12),
        (13, "Wei", "Lim", "lim88@example.net", "SG", -61, -6),
        (14, "Quynh", "Vo", "quynh@example.net", "VN", -44, -4),
        (15, "Arun", "Chai", "arun.chai@example.net", "TH", -3, -3),
    ]
    return [(i, f, la, e, c, day(cr), day(up), T) for i, f, la, e, c, cr, up in rows]


def orders() -> list[tuple]:
    rows = [
        (201, 11, "shipped", -40, -35),
        (202, 12, "paid", -12, -11),
        (203, 11, "completed", -9, -4),
        (204, 13, "placed", -6, -6),
        (205, 14, "completed", -4, -2),
        (206, 13, "cancelled", -2, -1),
    ]
    return [(i, c, s, day(d).date(), day(d), day(u), T) for i, c, s, d, u in rows]


def order_items() -> list[tuple]:
    rows = [
        (801, 201, 31, 1, 3990),
        (802, 202, 32, 6, 450),
        (803, 203, 33, 2, 1890),
        (804, 203, 32, 1, 450),
        (805, 204, 33, 1, 1890),
        (806, 205, 31, 2, 3890),
        (807, 206, 32, 3, 450),
    ]
    return [(*r, T) for r in rows]


def products() -> list[tuple]:
    rows = [
        (31, "Desk Lamp", "Lighting", 1750, -600, -90),
        (32, "Notebook A5", "Paper", 220, -365, -31),
        (33, "Steel Bottle", "Kitchen", 990, -120, -8),
    ]
    return [(i, n, c, cost, day(cr), day(up), T) for i, n, c, cost, cr, up in rows]


def payments() -> list[tuple]:
    rows = [
        (61, 201, "card", "succeeded", 3990, -40),
        (62, 202, "wallet", "failed", 2700, -12),
        (63, 202, "cod", "succeeded", 2700, -11),
        (64, 203, "card", "succeeded", 4230, -9),
        (65, 205, "bank_transfer", "succeeded", 7780, -4),
        (66, 205, "bank_transfer", "refunded", 1280, -2),
    ]
    return [(i, o, m, s, a, day(p), T) for i, o, m, s, a, p in rows]


def frames(spark: SparkSession, **overrides: list[tuple]) -> dict[str, DataFrame]:
    """The sample as raw DataFrames; ``overrides`` replaces a table's rows."""
    rows = {
        "shop_customers": customers(),
        "shop_orders": orders(),
        "shop_order_items": order_items(),
        "shop_products": products(),
        "shop_payments": payments(),
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def write(spark: SparkSession, folder: str, **overrides: list[tuple]) -> str:
    """Write the sample as a folder of raw Parquet tables; returns the folder."""
    for name, df in frames(spark, **overrides).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
