"""Check the raw extracts before any analysis uses them.

Each table's distinct rows get the names of their problems and how many further
copies they had. The copies are counted by an aggregate over all columns, which
Spark combines before it moves rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import parse_order_time, ts_literal
from tillroll.operators.ledger import PERIOD_END, PERIOD_START, in_period
from tillroll.operators.products import price_class

# The problems that the rows of each table can have, besides being a copy.
PROBLEMS = {
    "shop_products": ["bad_price"],
    "shop_customers": ["conflict"],
    "shop_orders": ["bad_time"],
    "order_lines": ["no_order", "no_product", "no_price"],
    "web_logs": ["bad_time", "no_product"],
}


def _checked(rows: DataFrame, columns: list[str], problems: dict[str, Column]) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(F.coalesce(found, F.lit(False)), name) for name, found in problems.items()]))
    outcome = F.when(F.size(names) == 0, "accepted").otherwise("quarantine")
    return rows.select(*columns, "copies", names.alias("problems"), outcome.alias("outcome"))


def check_extracts(products: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame, web_logs: DataFrame,
                   start: str = PERIOD_START, end: str = PERIOD_END) -> dict[str, DataFrame]:
    """The distinct rows of every table with ``copies``, ``problems`` and ``outcome`` (accepted or quarantine).

    Keys are looked up in the tables as received, rows with problems included.
    """
    def distinct(table: DataFrame) -> DataFrame:
        return table.groupBy(*table.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))

    def known(rows: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
        keys = table.select(F.col(key).alias(f"_{name}")).distinct()
        return rows.join(keys, F.col(key) == F.col(f"_{name}"), "left")

    people = distinct(customers)
    several = people.groupBy(F.col("customer_id").alias("_several")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    people = people.join(several, F.col("customer_id") == F.col("_several"), "left")
    priced = known(known(distinct(lines), orders, "order_id", "order"), products, "product_id", "product")
    logged = known(distinct(web_logs), products, "product_id", "product")
    timely = in_period(parse_order_time(F.col("order_datetime")), start, end)
    return {
        "shop_products": _checked(distinct(products), products.columns, {"bad_price": price_class(F.col("price")) != "ok"}),
        "shop_customers": _checked(people, customers.columns, {"conflict": F.col("_several").isNotNull()}),
        "shop_orders": _checked(distinct(orders), orders.columns, {"bad_time": ~F.coalesce(timely, F.lit(False))}),
        "order_lines": _checked(priced, lines.columns, {
            "no_order": F.col("_order").isNull(), "no_product": F.col("_product").isNull(), "no_price": F.col("unit_price").isNull()}),
        "web_logs": _checked(logged, web_logs.columns, {
            "bad_time": F.col("event_time") < ts_literal(start),
            "no_product": F.col("product_id").isNotNull() & F.col("_product").isNull()}),
    }


def problem_counts(checked: dict[str, DataFrame]) -> DataFrame:
    """(table_name, problem, affected_rows) for every problem that a table can have, also when no row has it."""
    parts = []
    for table, rows in checked.items():
        counts = {"copy": F.sum("copies")} | {name: F.count_if(F.array_contains("problems", name)) for name in PROBLEMS[table]}
        row = rows.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in counts.items()])
        pairs = F.array(*[F.struct(F.lit(name).alias("problem"), F.col(name).alias("affected_rows")) for name in counts])
        parts.append(row.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)
