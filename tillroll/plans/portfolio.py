"""Jobs of the category and product review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import products as P
from tillroll.plans.common import RunOutput, report
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


def clean_products(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the catalogue and store it as table ``clean_products`` in ``output_dir``."""
    return RunOutput(spark, "catalogue", output_dir).publish(ShopData(spark, data_dir).clean_products, "clean_products")


def ledger_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines with category, cost and margin; logs the null-margin line count."""
    margins = ShopData(spark, data_dir).ledger_margin
    report("null margin lines", P.null_margin_lines(margins))
    return margins


def category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_matrix(ShopData(spark, data_dir).ledger_margin)


def category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return P.category_lift(shop.net, shop.clean_products)


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return P.product_bundles(shop.net, shop.clean_products)


def price_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return P.price_diagnosis(shop.products, shop.ledger)


def price_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_anomaly_counts(price_diagnosis(spark, data_dir))


def margin_basis_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return P.margin_basis_compare(shop.ledger, shop.clean_products)


def price_fix_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_fix_priority(price_diagnosis(spark, data_dir))


def product_portfolio_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end review: cleans the catalogue, writes lift, bundles and price
    diagnosis tables, and returns the category matrix."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "product_portfolio", output_dir)
    base = out.write_many({"clean_products": shop.clean_products, "ledger_lines": shop.ledger})
    catalogue, ledger = base["clean_products"], base["ledger_lines"]
    net = ledger.where("is_net")
    stored = out.write_many({
        "category_lift": P.category_lift(net, catalogue),
        "product_bundles": P.product_bundles(net, catalogue),
        "price_diagnosis": P.price_diagnosis(shop.products, ledger),
        "margin_basis_compare": P.margin_basis_compare(ledger, catalogue),
    })
    diagnosis = stored["price_diagnosis"]
    out.write_many({"price_anomaly_counts": P.price_anomaly_counts(diagnosis),
                    "price_fix_priority": P.price_fix_priority(diagnosis)})
    return P.category_matrix(P.ledger_margin(ledger, catalogue))


# Reference SQL (DuckDB dialect).

CATALOGUE_CTE = r""",
products_d AS (SELECT DISTINCT * FROM shop_products),
catalogue AS (
  SELECT product_id, product_name,
         regexp_replace(category, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g')
           AS category,
         CASE WHEN regexp_full_match(trim(regexp_replace(price, '[,원]', '', 'g'), E' \t\n\r '),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(regexp_replace(price, '[,원]', '', 'g'), E' \t\n\r ') AS DECIMAL(12,2))
         END AS price,
         price AS raw_price, cost
  FROM products_d),
margins AS (
  SELECT l.*, c.category, c.cost,
         CAST(l.quantity * (l.unit_price * (1 - l.discount) - c.cost) AS DECIMAL(38,4)) AS margin
  FROM ledger l LEFT JOIN catalogue c USING (product_id))
"""

CLEAN_PRODUCTS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r"""
SELECT product_id, product_name, category, price, cost FROM catalogue
"""

LEDGER_MARGIN_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r"""
SELECT order_item_id, order_id, customer_id, order_datetime, channel, status, product_id, quantity,
       unit_price, discount, line_amount, is_net, category, cost, margin
FROM margins
"""

CATEGORY_MATRIX_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
lines AS (SELECT * FROM margins WHERE category IS NOT NULL),
money AS (
  SELECT category, sum(line_amount) AS net_revenue, coalesce(sum(margin), 0) AS margin
  FROM lines WHERE is_net GROUP BY 1),
ret AS (
  SELECT category, count(*) FILTER (WHERE status = 'returned') AS returned,
         count(*) FILTER (WHERE coalesce(status <> 'canceled', true)) AS kept
  FROM (SELECT DISTINCT category, order_id, status FROM lines) GROUP BY 1),
base AS (
  SELECT r.category, CAST(coalesce(m.net_revenue, 0) AS DOUBLE) AS net_revenue,
         CAST(coalesce(m.margin, 0) AS DOUBLE) AS margin,
         CASE WHEN kept <> 0 THEN returned / kept END AS return_rate
  FROM ret r LEFT JOIN money m USING (category)),
b2 AS (SELECT *, CASE WHEN net_revenue <> 0 THEN margin / net_revenue END AS margin_rate FROM base),
ranked AS (
  SELECT *,
    CAST(rank() OVER (ORDER BY net_revenue) + (count(*) OVER (PARTITION BY net_revenue) - 1) / 2.0 AS DOUBLE)
      AS rank_revenue,
    CAST(rank() OVER (ORDER BY margin_rate) + (count(*) OVER (PARTITION BY margin_rate) - 1) / 2.0 AS DOUBLE)
      AS rank_margin_rate,
    CAST(rank() OVER (ORDER BY return_rate DESC) + (count(*) OVER (PARTITION BY return_rate) - 1) / 2.0 AS DOUBLE)
      AS rank_return_rate
  FROM b2),
scored AS (SELECT *, 0.3 * rank_revenue + 0.4 * rank_margin_rate + 0.3 * rank_return_rate AS score FROM ranked),
edges AS (
  SELECT quantile_cont(rank_revenue, 1/3) AS r1, quantile_cont(rank_revenue, 2/3) AS r2,
         quantile_cont(score, 1/3) AS s1, quantile_cont(score, 2/3) AS s2 FROM scored),
tiered AS (
  SELECT s.*,
    ['shrink', 'hold', 'expand'][1 + (r1 < rank_revenue)::INT + (r2 < rank_revenue)::INT] AS revenue_tier,
    ['shrink', 'hold', 'expand'][1 + (s1 < score)::INT + (s2 < score)::INT] AS score_tier
  FROM scored s, edges)
SELECT category, net_revenue, margin, margin_rate, return_rate, rank_revenue, rank_margin_rate,
       rank_return_rate, score, revenue_tier, score_tier, revenue_tier <> score_tier AS tier_changed
FROM tiered
"""

CATEGORY_LIFT_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
oc AS (SELECT DISTINCT n.order_id, c.category FROM net n JOIN catalogue c USING (product_id)
       WHERE c.category IS NOT NULL),
tot AS (SELECT count(DISTINCT order_id) AS n FROM net),
single AS (SELECT category, count(*) AS k FROM oc GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS together
          FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2),
scored AS (
  SELECT category_a, category_b, together, together / tot.n AS support,
         CAST(sa.k AS DOUBLE) * sb.k / tot.n AS expected
  FROM pairs JOIN single sa ON sa.category = category_a JOIN single sb ON sb.category = category_b, tot)
SELECT CAST(row_number() OVER (ORDER BY together / expected DESC, category_a, category_b) AS INT) AS rank,
       category_a, category_b, together, support, expected, together / expected AS lift
FROM scored ORDER BY rank LIMIT 10
"""

PRODUCT_BUNDLES_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
op AS (SELECT DISTINCT order_id, product_id FROM net),
pairs AS (SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS together
          FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY together DESC, product_id_a, product_id_b) AS INT) AS rank
        FROM pairs ORDER BY rank LIMIT 3),
names AS (SELECT product_id, min(product_name) AS product_name FROM catalogue GROUP BY 1)
SELECT rank, product_id_a, product_id_b, together, na.product_name AS product_name_a,
       nb.product_name AS product_name_b
FROM top LEFT JOIN names na ON na.product_id = product_id_a LEFT JOIN names nb ON nb.product_id = product_id_b
"""

DIAGNOSIS_CTE = r""",
med AS (SELECT product_id, median(CAST(unit_price AS DOUBLE)) AS median_unit_price FROM ledger GROUP BY 1),
diag AS (
  SELECT c.product_id, c.product_name, c.cost, c.price,
         CASE WHEN raw_price IS NULL THEN 'missing' WHEN price IS NULL THEN 'bad_format'
              WHEN price = 0 THEN 'zero' WHEN price < 0 THEN 'negative' ELSE 'ok' END AS price_class,
         m.median_unit_price,
         coalesce(m.median_unit_price < CAST(c.cost AS DOUBLE), false) AS below_cost
  FROM catalogue c LEFT JOIN med m USING (product_id))
"""

PRICE_DIAGNOSIS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + DIAGNOSIS_CTE + "SELECT * FROM diag"

PRICE_ANOMALY_COUNTS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + DIAGNOSIS_CTE + r"""
SELECT price_class, count(*) AS products FROM diag GROUP BY 1
"""

MARGIN_BASIS_COMPARE_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r"""
SELECT (SELECT CAST(sum(quantity * (unit_price - cost)) AS DOUBLE) FROM margins WHERE cost IS NOT NULL)
         AS transaction_margin,
       (SELECT CAST(sum(price - cost) AS DOUBLE) FROM catalogue WHERE price IS NOT NULL AND cost IS NOT NULL)
         AS catalogue_margin
"""

PRICE_FIX_PRIORITY_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + DIAGNOSIS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY cost DESC NULLS LAST, product_id) AS INT) AS rank,
       product_id, product_name, cost, price_class, median_unit_price, below_cost
FROM diag WHERE price_class <> 'ok' ORDER BY rank LIMIT 10
"""

PRODUCT_PORTFOLIO_JOB_SQL = CATEGORY_MATRIX_SQL
