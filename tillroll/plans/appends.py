"""Jobs that treat the period's data as monthly extracts appended into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import month_list, parse_order_time
from tillroll.operators import appends as A
from tillroll.plans.common import RunOutput
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData

FIRST_MONTH, LAST_MONTH = "2024-01", "2024-06"
HEAD_ROWS = 3


def _months(first: str, last: str) -> list[str]:
    return [m[:7] for m in month_list(first, last)]


def monthly_slice_heads(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH,
                        rows: int = HEAD_ROWS) -> DataFrame:
    """Label the net ledger's lines with their monthly slice and show the first
    lines (lowest order_item_id) of each slice, to eyeball every extract.

    The slices are the month groups of one table, so the ledger is read once
    rather than once per slice.
    """
    net = ShopData(spark, data_dir).net.select(
        "order_item_id", "order_id", "customer_id", "order_datetime", "channel", "line_amount")
    labeled = (net.withColumn("source", F.date_format("order_datetime", "yyyy-MM"))
               .where(F.col("source").isin(*_months(first, last))))
    heads = A.head_per_group(labeled, "source", [F.col("order_item_id")], rows)
    return heads.select("source", "position", "order_item_id", "order_id", "customer_id", "order_datetime",
                        "channel", "line_amount")


def monthly_slice_audit(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH,
                        last: str = LAST_MONTH) -> DataFrame:
    """Reconcile appending the raw order rows of each month as separate extracts:
    rows per slice, UNION ALL rows (their sum) and UNION DISTINCT rows (copies
    removed), computed in one pass over the order table."""
    orders = ShopData(spark, data_dir).orders
    labeled = orders.withColumn("source", F.date_format(parse_order_time(F.col("order_datetime")), "yyyy-MM"))
    return A.labeled_audit(labeled, "source", _months(first, last))


def customer_activity_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order headers and web events in one table, to follow customers across shop and site.

    Every distinct row of both is in it, with null in the columns that only the
    other has. A second table, ``common_activity``, has only the columns both
    have. Returns the stored full table.
    """
    shop = ShopData(spark, data_dir)
    orders = shop.orders.dropDuplicates().select(
        "customer_id", parse_order_time(F.col("order_datetime")).alias("activity_time"), "order_id", "channel", "status")
    events = shop.web_logs.dropDuplicates().select(
        "customer_id", F.col("event_time").alias("activity_time"), "log_id", "event_type", "product_id", "session_id")
    parts, out = [("order", orders), ("web", events)], RunOutput(spark, "customer_activity", output_dir)
    full = A.append_tables(parts)
    stored = out.write(full.select("source", *[c for c in full.columns if c != "source"]), "customer_activity")
    shared = A.append_tables(parts, columns="common").columns
    out.write(stored.select(*[c for c in stored.columns if c in shared]), "common_activity")
    return stored


# Reference SQL (DuckDB dialect).

CUSTOMER_ACTIVITY_LOG_SQL = r"""
SELECT 'order' AS source, customer_id,
       CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN try_cast(order_datetime AS TIMESTAMP) END AS activity_time,
       order_id, channel, status, NULL AS log_id, NULL AS event_type, NULL AS product_id, NULL AS session_id
FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'web', customer_id, event_time, NULL, NULL, NULL, log_id, event_type, product_id, session_id
FROM (SELECT DISTINCT * FROM web_logs)
"""

MONTHLY_SLICE_HEADS_SQL = "WITH " + LEDGER_CTE + r""",
s AS (SELECT strftime(order_datetime, '%Y-%m') AS source, order_item_id, order_id, customer_id, order_datetime,
             channel, line_amount FROM net
      WHERE order_datetime >= TIMESTAMP '2024-01-01' AND order_datetime < TIMESTAMP '2024-07-01')
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY order_item_id) AS INT) AS position,
       order_item_id, order_id, customer_id, order_datetime, channel, line_amount
FROM s QUALIFY position <= 3
"""

MONTHLY_SLICE_AUDIT_SQL = r"""
WITH t AS (
  SELECT o.*, CASE WHEN regexp_full_match(order_datetime,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(order_datetime AS TIMESTAMP) END AS ts
  FROM shop_orders o),
s AS (SELECT strftime(ts, '%Y-%m') AS source, order_id, customer_id, order_datetime, channel, status FROM t
      WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-07-01'),
m AS (SELECT * FROM (VALUES ('2024-01'), ('2024-02'), ('2024-03'), ('2024-04'), ('2024-05'), ('2024-06')) v(source))
SELECT m.source, CAST(count(s.order_id) AS BIGINT) AS slice_rows,
       (SELECT count(*) FROM s) AS union_all_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_datetime, channel, status FROM s))
         AS union_distinct_rows
FROM m LEFT JOIN s USING (source) GROUP BY m.source
"""
