"""Jobs of the ledger build and the revenue briefing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ledger as L
from tillroll.plans.common import RunOutput
from tillroll.sources import ShopData
from tillroll.sources.tables import table_path, typed_logs as load_typed_logs


def ledger_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the priced line ledger from the raw tables and store it as table ``ledger_lines`` in ``output_dir``."""
    return RunOutput(spark, "ledger", output_dir).publish(ShopData(spark, data_dir).ledger, "ledger_lines")


def net_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopData(spark, data_dir).net


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return L.ledger_audit(shop.orders, shop.lines, shop.period_start, shop.period_end)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopData(spark, data_dir).order_facts


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopData(spark, data_dir).valid_orders


def typed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_typed_logs(spark, table_path(data_dir, "web_logs"))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.monthly_reconciliation(ShopData(spark, data_dir).ledger)


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.growth_decomposition(ShopData(spark, data_dir).net)


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.growth_drivers(L.growth_decomposition(ShopData(spark, data_dir).net))


def revenue_briefing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end briefing: audited ledger, monthly reconciliation and growth factors.

    Writes ledger_lines, ledger_audit and growth_drivers to the run folder and
    returns one row per month combining reconciliation and decomposition.
    """
    from pyspark.sql import functions as F

    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "revenue_briefing", output_dir)
    ledger = out.write_many({
        "ledger_lines": shop.ledger,
        "ledger_audit": L.ledger_audit(shop.orders, shop.lines, shop.period_start, shop.period_end),
    })["ledger_lines"]
    net = L.net_ledger(ledger)
    out.write(L.growth_drivers(L.growth_decomposition(net)), "growth_drivers")
    recon = L.monthly_reconciliation(ledger)
    buyers = (net.groupBy(F.trunc(F.to_date("order_datetime"), "month").alias("month"))
              .agg(F.count_distinct("customer_id").alias("buyers")))
    joined = recon.join(buyers, "month", "left").withColumn(
        "buyers", F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint"))
    return joined.select(
        "month",
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        F.col("excluded_revenue").cast("double").alias("excluded_revenue"),
        "valid_orders", "buyers",
        F.try_divide(F.col("valid_orders").cast("double"), F.col("buyers").cast("double"))
        .alias("orders_per_buyer"),
        F.try_divide(F.col("net_revenue").cast("double"), F.col("valid_orders").cast("double"))
        .alias("aov"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. The tests compare each job with it.

LEDGER_CTE = r"""
orders_d AS (SELECT DISTINCT * FROM shop_orders),
orders_t AS (
  SELECT order_id, customer_id, channel, status,
         CASE WHEN regexp_full_match(order_datetime,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(order_datetime AS TIMESTAMP) END AS order_datetime
  FROM orders_d),
orders_p AS (
  SELECT * FROM orders_t
  WHERE order_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND order_datetime < TIMESTAMP '2024-07-01 00:00:00'),
lines_d AS (SELECT DISTINCT * FROM order_lines),
ledger AS (
  SELECT o.order_id, o.customer_id, o.order_datetime, o.channel, o.status,
         l.order_item_id, l.product_id, l.quantity, l.unit_price, l.discount,
         CAST(l.quantity * l.unit_price * (1 - l.discount) AS DECIMAL(38,4)) AS line_amount,
         coalesce(o.status NOT IN ('canceled', 'returned'), true) AS is_net
  FROM orders_p o JOIN lines_d l ON o.order_id = l.order_id
  WHERE l.unit_price IS NOT NULL),
net AS (SELECT * FROM ledger WHERE is_net)
"""

LEDGER_LINES_SQL = "WITH " + LEDGER_CTE + "SELECT * FROM ledger"

NET_LEDGER_SQL = "WITH " + LEDGER_CTE + "SELECT * FROM net"

LEDGER_AUDIT_SQL = "WITH " + LEDGER_CTE + r""",
counts AS (
  SELECT (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM orders_d) AS duplicate_orders,
         (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM lines_d) AS duplicate_lines,
         (SELECT count(*) FROM orders_t WHERE order_datetime IS NULL) AS orders_without_time,
         (SELECT count(*) FROM orders_t) - (SELECT count(*) FROM orders_p) AS orders_outside_period,
         (SELECT count(*) FROM orders_t WHERE order_datetime IS NOT NULL) - (SELECT count(*) FROM orders_p)
           AS orders_with_time_outside_period,
         (SELECT count(*) FROM lines_d l WHERE l.unit_price IS NULL
            AND l.order_id IN (SELECT order_id FROM orders_p)) AS null_price_lines)
SELECT stage, CAST(removed_rows AS BIGINT) AS removed_rows FROM counts
UNPIVOT (removed_rows FOR stage IN (duplicate_orders, duplicate_lines, orders_without_time,
  orders_outside_period, orders_with_time_outside_period, null_price_lines))
"""

ORDER_FACTS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT order_id, customer_id, order_datetime, channel, status, is_net,
       CAST(sum(line_amount) AS DECIMAL(38,4)) AS order_amount, count(*) AS line_count
FROM ledger GROUP BY ALL
"""

VALID_ORDERS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT order_id, customer_id, order_datetime, channel, status FROM orders_p
WHERE coalesce(status NOT IN ('canceled', 'returned'), true)
"""

TYPED_LOGS_SQL = "SELECT customer_id, event_time, event_type, product_id, session_id FROM web_logs"

MONTHLY_RECONCILIATION_SQL = "WITH " + LEDGER_CTE + r"""
SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
       CAST(sum(line_amount) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(coalesce(sum(line_amount) FILTER (WHERE is_net), 0) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(line_amount) - coalesce(sum(line_amount) FILTER (WHERE is_net), 0) AS DECIMAL(38,4))
         AS excluded_revenue,
       count(DISTINCT order_id) FILTER (WHERE is_net) AS valid_orders
FROM ledger GROUP BY 1
"""

GROWTH_CTE = r""",
gd AS (
  SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
         count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
         CAST(sum(line_amount) AS DOUBLE) AS revenue
  FROM net GROUP BY 1),
gd2 AS (
  SELECT month, buyers, orders, orders / buyers AS orders_per_buyer, revenue / orders AS aov, revenue
  FROM gd)
"""

GROWTH_DECOMPOSITION_SQL = "WITH " + LEDGER_CTE + GROWTH_CTE + r"""
SELECT month, buyers, orders, orders_per_buyer, aov, revenue,
       buyers * orders_per_buyer * aov AS factor_product,
       revenue - buyers * orders_per_buyer * aov AS residual
FROM gd2
"""

GROWTH_DRIVERS_SQL = "WITH " + LEDGER_CTE + GROWTH_CTE + r""",
ends AS (SELECT min(month) AS m0, max(month) AS m1 FROM gd2),
v AS (
  SELECT idx, measure,
         max(val) FILTER (WHERE month = m0) AS first_value,
         max(val) FILTER (WHERE month = m1) AS last_value
  FROM (SELECT month, 0 AS idx, 'buyers' AS measure, CAST(buyers AS DOUBLE) AS val FROM gd2
        UNION ALL SELECT month, 1, 'orders_per_buyer', orders_per_buyer FROM gd2
        UNION ALL SELECT month, 2, 'aov', aov FROM gd2
        UNION ALL SELECT month, 3, 'revenue', revenue FROM gd2), ends
  GROUP BY idx, measure),
g AS (SELECT *, last_value / first_value - 1 AS growth FROM v),
t AS (SELECT sum(ln(1 + growth)) AS total FROM g WHERE measure <> 'revenue'),
b AS (SELECT idx AS best FROM g WHERE measure <> 'revenue' ORDER BY growth DESC, idx LIMIT 1)
SELECT measure, first_value, last_value, growth,
       CASE WHEN measure <> 'revenue' AND total <> 0 THEN ln(1 + growth) / total END AS log_share,
       idx = best AS is_driver
FROM g, t, b ORDER BY idx
"""

REVENUE_BRIEFING_SQL = "WITH " + LEDGER_CTE + r""",
r AS (
  SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
         CAST(sum(line_amount) AS DOUBLE) AS gross_revenue,
         CAST(coalesce(sum(line_amount) FILTER (WHERE is_net), 0) AS DOUBLE) AS net_revenue,
         CAST(sum(line_amount) - coalesce(sum(line_amount) FILTER (WHERE is_net), 0) AS DOUBLE)
           AS excluded_revenue,
         count(DISTINCT order_id) FILTER (WHERE is_net) AS valid_orders,
         count(DISTINCT customer_id) FILTER (WHERE is_net) AS buyers
  FROM ledger GROUP BY 1)
SELECT month, gross_revenue, net_revenue, excluded_revenue, valid_orders, buyers,
       CASE WHEN buyers <> 0 THEN valid_orders / buyers END AS orders_per_buyer,
       CASE WHEN valid_orders <> 0 THEN net_revenue / valid_orders END AS aov
FROM r
"""
