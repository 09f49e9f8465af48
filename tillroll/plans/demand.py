"""The job that forecasts demand for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import demand as D
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def product_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's units of every product, and how good such forecasts were in the latest four weeks."""
    shop = ShopData(spark, data_dir)
    return D.demand_forecast(shop.net, shop.clean_products, shop.period_start, shop.period_end)


# Reference SQL (DuckDB dialect).

PRODUCT_DEMAND_JOB_SQL = "WITH RECURSIVE " + LEDGER_CTE + CATALOGUE_CTE + r""",
sold AS (SELECT product_id, date_diff('day', DATE '2024-01-01', CAST(order_datetime AS DATE)) // 7 + 1 AS week,
                CAST(sum(quantity) AS DOUBLE) AS units FROM net GROUP BY 1, 2),
weekly AS (SELECT product_id, week, coalesce(units, 0) AS units
           FROM (SELECT DISTINCT product_id FROM net) CROSS JOIN range(1, 27) r(week) LEFT JOIN sold USING (product_id, week)),
steps AS (
  SELECT product_id, k / 10 AS weight, week, units AS level, CAST(NULL AS DOUBLE) AS error
  FROM weekly CROSS JOIN range(1, 10) w(k) WHERE week = 1
  UNION ALL
  SELECT s.product_id, s.weight, n.week, s.weight * n.units + (1 - s.weight) * s.level, n.units - s.level
  FROM steps s JOIN weekly n ON n.product_id = s.product_id AND n.week = s.week + 1),
fit AS (SELECT product_id, weight, max(level) FILTER (WHERE week = 26) AS forecast,
               avg(abs(error)) FILTER (WHERE week > 22) AS error,
               round(avg(error * error) FILTER (WHERE week BETWEEN 2 AND 22), 6) AS loss FROM steps GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loss, weight) = 1),
naive AS (SELECT product_id, avg(abs(units - before)) AS naive_error
          FROM (SELECT *, lag(units) OVER (PARTITION BY product_id ORDER BY week) AS before FROM weekly) x
          WHERE week > 22 GROUP BY 1),
c AS (SELECT DISTINCT ON (product_id) product_id, product_name, category FROM catalogue)
SELECT f.product_id, product_name, category, weight, forecast, error, naive_error
FROM fit f JOIN naive USING (product_id) LEFT JOIN c ON c.product_id = f.product_id
"""
