"""Jobs of the merchandising views: basket sizes, product returns, city mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import merchandising as X
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.basket_size_distribution(ShopData(spark, data_dir).net)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return X.product_return_rates(shop.ledger, shop.clean_products)


def cohort_discount_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.cohort_discount_retention(ShopData(spark, data_dir).net)


def city_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return X.city_revenue_mix(shop.net, shop.customers)


# Reference SQL (DuckDB dialect).

BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + LEDGER_CTE + r""",
b AS (SELECT order_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month, channel, count(*) AS lines,
             count(DISTINCT product_id) AS products, sum(quantity) AS units
      FROM net GROUP BY 1, 2, 3)
SELECT month, channel, count(*) AS orders, avg(lines) AS mean_lines, avg(products) AS mean_distinct_products,
       avg(units) AS mean_units, CAST(max(units) AS BIGINT) AS max_units
FROM b GROUP BY 1, 2
"""

PRODUCT_RETURN_RATES_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
k AS (SELECT * FROM ledger WHERE coalesce(status <> 'canceled', true)),
pp AS (SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE status = 'returned') AS returned_orders
       FROM (SELECT DISTINCT product_id, order_id, status FROM k) GROUP BY 1),
lk AS (SELECT product_id, min(product_name) AS product_name, min(category) AS category FROM catalogue GROUP BY 1),
pc AS (SELECT category, count(*) FILTER (WHERE status = 'returned') / count(*) AS category_return_rate
       FROM (SELECT DISTINCT lk.category, k.order_id, k.status FROM k JOIN lk USING (product_id)
             WHERE lk.category IS NOT NULL) GROUP BY 1)
SELECT pp.product_id, lk.product_name, lk.category, pp.orders, pp.returned_orders,
       CASE WHEN pp.orders <> 0 THEN pp.returned_orders / pp.orders END AS return_rate, pc.category_return_rate
FROM pp LEFT JOIN lk USING (product_id) LEFT JOIN pc ON pc.category = lk.category
"""

CITY_REVENUE_MIX_SQL = "WITH " + LEDGER_CTE + r""",
c AS (SELECT customer_id, max(city) AS city FROM shop_customers GROUP BY 1),
pc AS (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(line_amount) AS revenue FROM net GROUP BY 1),
pcity AS (SELECT city, count(*) AS buyers, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
          FROM pc LEFT JOIN c USING (customer_id) GROUP BY 1)
SELECT city, buyers, orders, revenue, revenue / orders AS aov, revenue / sum(revenue) OVER () AS revenue_share
FROM pcity
"""

COHORT_DISCOUNT_RETENTION_SQL = "WITH " + LEDGER_CTE + r""",
o AS (SELECT customer_id, order_id, order_datetime, bool_or(discount > 0) AS discounted FROM net GROUP BY 1, 2, 3),
f AS (SELECT customer_id, CAST(date_trunc('month', arg_min(order_datetime, (order_datetime, order_id))) AS DATE)
               AS cohort_month,
             arg_min(discounted, (order_datetime, order_id)) AS first_order_discounted
      FROM o GROUP BY 1),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM net),
r AS (SELECT f.*, EXISTS (SELECT 1 FROM a WHERE a.customer_id = f.customer_id
                          AND a.month = f.cohort_month + INTERVAL 1 MONTH) AS kept FROM f)
SELECT cohort_month, first_order_discounted, count(*) AS cohort_size, count(*) FILTER (WHERE kept) AS retained,
       CASE WHEN cohort_month + INTERVAL 1 MONTH <= DATE '2024-06-01'
            THEN count(*) FILTER (WHERE kept) / count(*) END AS m1_retention
FROM r GROUP BY 1, 2
"""
