"""The job that checks raw extracts before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import intake as I
from tillroll.plans.common import RunOutput
from tillroll.sources import ShopData


def raw_intake_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sort the rows of all five extracts into accepted and quarantine, and count copies and problems.

    Writes one table per extract, in the folders ``outcome=accepted`` and
    ``outcome=quarantine``; rows carry the names of their ``problems``.
    """
    shop = ShopData(spark, data_dir)
    checked = I.check_extracts(shop.products, shop.customers, shop.orders, shop.lines, shop.web_logs,
                               shop.period_start, shop.period_end)
    return I.problem_counts(RunOutput(spark, "raw_intake", output_dir).write_many(checked, partition_by="outcome"))


# Reference SQL (DuckDB dialect).

RAW_INTAKE_JOB_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM shop_products), c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
w AS (SELECT DISTINCT * FROM web_logs),
price AS (SELECT trim(regexp_replace(price, '[,원]', '', 'g'), E' \t\n\r ') AS t FROM p),
ot AS (SELECT CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN try_cast(order_datetime AS TIMESTAMP) END AS t FROM o)
SELECT 'shop_products' AS table_name, 'copy' AS problem,
       (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM p) AS affected_rows
UNION ALL SELECT 'shop_customers', 'copy', (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM c)
UNION ALL SELECT 'shop_orders', 'copy', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o)
UNION ALL SELECT 'order_lines', 'copy', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM l)
UNION ALL SELECT 'web_logs', 'copy', (SELECT count(*) FROM web_logs) - (SELECT count(*) FROM w)
UNION ALL SELECT 'shop_products', 'bad_price', count(*) FROM price
  WHERE t IS NULL OR NOT regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') OR CAST(t AS DECIMAL(12,2)) <= 0
UNION ALL SELECT 'shop_customers', 'conflict', count(*) FROM c
  WHERE customer_id IN (SELECT customer_id FROM c GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shop_orders', 'bad_time', count(*) FROM ot
  WHERE t IS NULL OR t < TIMESTAMP '2024-01-01' OR t >= TIMESTAMP '2024-07-01'
UNION ALL SELECT 'order_lines', 'no_order', count(*) FROM l ANTI JOIN shop_orders USING (order_id)
UNION ALL SELECT 'order_lines', 'no_product', count(*) FROM l ANTI JOIN shop_products USING (product_id)
UNION ALL SELECT 'order_lines', 'no_price', count(*) FROM l WHERE unit_price IS NULL
UNION ALL SELECT 'web_logs', 'bad_time', count(*) FROM w WHERE event_time < TIMESTAMP '2024-01-01'
UNION ALL SELECT 'web_logs', 'no_product', count(*) FROM (SELECT * FROM w WHERE product_id IS NOT NULL) x
  ANTI JOIN shop_products USING (product_id)
"""
