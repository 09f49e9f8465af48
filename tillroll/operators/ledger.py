"""The revenue ledger and its audits: cleaning, joining and rolling up orders.

Nearly every analysis starts from the ledger: one priced row per order line of
an in-period order, with the line amount and whether the order counts as net
sales. Copies of rows are removed before the join; order times are parsed from
text; lines without a price drop out.

Partitioning: copies are removed with a whole-row ``dropDuplicates``, which
Spark combines map-side before its shuffle, so even a group of copies holding
a large share of a table collapses before it moves. The order/line join then
shuffles on ``order_id``; adaptive execution splits the partition of an order
with very many lines (or broadcasts the order headers when they are small).
Period and price filters run below the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import month_start, parse_order_time, ts_literal

PERIOD_START = "2024-01-01 00:00:00"
PERIOD_END = "2024-07-01 00:00:00"

# Order statuses that do not count as net sales (exact match; null is net).
NON_NET_STATUSES = ("canceled", "returned")

LEDGER_COLUMNS = [
    "order_id", "customer_id", "order_datetime", "channel", "status", "order_item_id",
    "product_id", "quantity", "unit_price", "discount", "line_amount", "is_net",
]

AMOUNT = "decimal(38,4)"


def is_net_status(status):
    """True unless the status is exactly 'canceled' or 'returned'."""
    return F.coalesce(~status.isin(*NON_NET_STATUSES), F.lit(True))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Order header rows with exact copies removed."""
    return orders.dropDuplicates()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order line rows with exact copies removed."""
    return lines.dropDuplicates()


def timed_orders(orders: DataFrame) -> DataFrame:
    """Distinct order headers with the order time parsed (null when unusable)."""
    return (distinct_orders(orders)
            .withColumnRenamed("order_datetime", "order_time_text")
            .withColumn("order_datetime", parse_order_time(F.col("order_time_text"))))


def in_period(ts, start: str = PERIOD_START, end: str = PERIOD_END):
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def period_orders(orders: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Distinct orders whose parsed time lies in ``[start, end)``."""
    return (timed_orders(orders)
            .where(in_period(F.col("order_datetime"), start, end))
            .select("order_id", "customer_id", "order_datetime", "channel", "status"))


def build_ledger(orders: DataFrame, lines: DataFrame, start: str = PERIOD_START,
                 end: str = PERIOD_END) -> DataFrame:
    """Priced lines of in-period orders with ``line_amount`` and ``is_net``.

    line_amount = quantity x unit_price x (1 - discount), exact in decimals.
    """
    kept = period_orders(orders, start, end)
    priced = distinct_lines(lines).where(F.col("unit_price").isNotNull())
    joined = kept.join(priced, "order_id", "inner")
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
              * (F.lit(1).cast("decimal(1,0)") - F.col("discount")))
    return joined.select(
        "order_id", "customer_id", "order_datetime", "channel", "status", "order_item_id",
        "product_id", "quantity", "unit_price", "discount",
        amount.cast(AMOUNT).alias("line_amount"),
        is_net_status(F.col("status")).alias("is_net"),
    )


def net_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger lines that count as net sales."""
    return ledger.where(F.col("is_net"))


def ledger_audit(orders: DataFrame, lines: DataFrame, start: str = PERIOD_START,
                 end: str = PERIOD_END) -> DataFrame:
    """Rows removed by each cleaning stage of the ledger build, as (stage, removed_rows).

    Each raw table is read once: its rows are counted per distinct row, then per
    order, and both tables meet with one row per order.
    """
    def copies(table: DataFrame) -> DataFrame:
        return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_rows"))

    time = parse_order_time(F.col("order_datetime"))
    inside = F.coalesce(in_period(time, start, end), F.lit(False))
    per_order = copies(orders).groupBy("order_id").agg(
        F.sum("_rows").alias("order_rows"), F.count(F.lit(1)).alias("distinct_order_rows"),
        F.count_if(time.isNull()).alias("orders_without_time"), F.count_if(~inside).alias("orders_outside_period"),
        F.count_if(time.isNotNull() & ~inside).alias("orders_with_time_outside_period"), F.bool_or(inside).alias("_kept"))
    per_line = copies(lines).groupBy("order_id").agg(
        F.sum("_rows").alias("line_rows"), F.count(F.lit(1)).alias("distinct_line_rows"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price_lines"))
    both = per_order.join(per_line, "order_id", "full").withColumn("null_price_lines", F.when(F.col("_kept"), F.col("null_price_lines")))
    one = both.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in both.columns if name not in ("order_id", "_kept")])
    stages = [
        ("duplicate_orders", F.col("order_rows") - F.col("distinct_order_rows")),
        ("duplicate_lines", F.col("line_rows") - F.col("distinct_line_rows")),
        ("orders_without_time", F.col("orders_without_time")),
        ("orders_outside_period", F.col("orders_outside_period")),
        ("orders_with_time_outside_period", F.col("orders_with_time_outside_period")),
        ("null_price_lines", F.col("null_price_lines")),
    ]
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), value.cast("bigint").alias("removed_rows"))
        for name, value in stages])).alias("s")).select("s.*")


def valid_orders(orders: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """In-period order headers that count as purchases, with or without lines."""
    return period_orders(orders, start, end).where(is_net_status(F.col("status")))


def order_facts(ledger: DataFrame) -> DataFrame:
    """One row per ledger order: header columns, total amount and line count.

    Header columns are constant within an order, so they are grouping keys and
    the roll-up is a single partial/final aggregation.
    """
    return (ledger.groupBy("order_id", "customer_id", "order_datetime", "channel", "status", "is_net")
            .agg(F.sum("line_amount").cast(AMOUNT).alias("order_amount"),
                 F.count(F.lit(1)).alias("line_count")))


def monthly_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per month: gross, net and excluded revenue and distinct net orders."""
    zero = F.lit(0).cast(AMOUNT)
    return (ledger.groupBy(month_start(F.col("order_datetime")).alias("month"))
            .agg(F.sum("line_amount").alias("gross"),
                 F.coalesce(F.sum(F.when(F.col("is_net"), F.col("line_amount"))), zero).alias("net"),
                 F.count_distinct(F.when(F.col("is_net"), F.col("order_id"))).alias("valid_orders"))
            .select("month", F.col("gross").cast(AMOUNT).alias("gross_revenue"),
                    F.col("net").cast(AMOUNT).alias("net_revenue"),
                    (F.col("gross") - F.col("net")).cast(AMOUNT).alias("excluded_revenue"),
                    F.col("valid_orders").cast("bigint")))


def growth_decomposition(net: DataFrame) -> DataFrame:
    """Monthly net revenue split into buyers x orders per buyer x order value."""
    monthly = (net.groupBy(month_start(F.col("order_datetime")).alias("month"))
               .agg(F.count_distinct("customer_id").alias("buyers"),
                    F.count_distinct("order_id").alias("orders"),
                    F.sum("line_amount").cast("double").alias("revenue")))
    opb = F.try_divide(F.col("orders").cast("double"), F.col("buyers").cast("double"))
    aov = F.try_divide(F.col("revenue"), F.col("orders").cast("double"))
    return (monthly.select("month", "buyers", "orders", opb.alias("orders_per_buyer"),
                           aov.alias("aov"), "revenue")
            .withColumn("factor_product",
                        F.col("buyers").cast("double") * F.col("orders_per_buyer") * F.col("aov"))
            .withColumn("residual", F.col("revenue") - F.col("factor_product")))


def growth_drivers(decomposition: DataFrame) -> DataFrame:
    """First-to-last-month growth of each factor and of revenue, with log shares.

    ``decomposition`` has one row per month, so gathering the two end months
    is a global aggregate over a table bounded by the calendar.
    """
    measures = ["buyers", "orders_per_buyer", "aov", "revenue"]
    ends = decomposition.agg(*[
        F.struct(F.min_by(F.col(m).cast("double"), "month").alias("first_value"),
                 F.max_by(F.col(m).cast("double"), "month").alias("last_value")).alias(m)
        for m in measures])
    rows = ends.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(m).alias("measure"),
                 F.col(f"{m}.first_value").alias("first_value"),
                 F.col(f"{m}.last_value").alias("last_value"))
        for i, m in enumerate(measures)])).alias("r")).select("r.*")
    rows = rows.withColumn("growth", F.try_divide(F.col("last_value"), F.col("first_value")) - 1)
    factor = F.col("measure") != "revenue"
    log_g = F.when(factor, F.ln(1 + F.col("growth")))
    total = F.sum(log_g).over(_whole())
    best = F.max(F.when(factor, F.struct(F.col("growth"), -F.col("idx")))).over(_whole())
    return (rows.select(
        "idx", "measure", "first_value", "last_value", "growth",
        F.when(factor & (total != 0), log_g / total).alias("log_share"),
        F.coalesce(factor & (F.struct(F.col("growth"), -F.col("idx")) == best), F.lit(False))
        .alias("is_driver"))
        .orderBy("idx").drop("idx"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
