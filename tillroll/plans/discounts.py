"""Jobs of the discount review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import discounts as D
from tillroll.plans.common import RunOutput
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.discount_bands(ShopData(spark, data_dir).net_margin)


def discount_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return D.discount_dependency(shop.net, shop.clean_products)


def discount_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.discount_scenarios(ShopData(spark, data_dir).net_margin)


def discount_breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.discount_breakeven(ShopData(spark, data_dir).net_margin)


def discount_effect_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end discount review: writes dependency and what-if tables, returns the bands."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "discount_effect", output_dir)
    base = out.write_many({"clean_products": shop.clean_products, "net_ledger_margin": shop.net_margin})
    catalogue, net_margin = base["clean_products"], base["net_ledger_margin"]
    out.write_many({
        "discount_dependency": D.discount_dependency(net_margin, catalogue),
        "discount_scenarios": D.discount_scenarios(net_margin),
        "discount_breakeven": D.discount_breakeven(net_margin),
    })
    return D.discount_bands(net_margin)


# Reference SQL (DuckDB dialect).

NET_MARGIN_CTE = r""",
nm AS (SELECT * FROM margins WHERE is_net)
"""

DISCOUNT_BANDS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + NET_MARGIN_CTE + r""",
b AS (SELECT *, CASE WHEN discount = 0 THEN 1 WHEN discount > 0 AND discount <= 0.10 THEN 2
                     WHEN discount > 0.10 AND discount <= 0.20 THEN 3 WHEN discount > 0.20 AND discount <= 1 THEN 4 END AS o
      FROM nm),
per AS (SELECT o, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_amount) AS DOUBLE) AS revenue,
               CAST(coalesce(sum(margin), 0) AS DOUBLE) AS margin,
               avg(CAST(unit_price * (1 - discount) AS DOUBLE)) AS mean_sale_price
        FROM b WHERE o IS NOT NULL GROUP BY 1),
p2 AS (SELECT *, CASE WHEN revenue <> 0 THEN margin / revenue END AS margin_rate FROM per),
low AS (SELECT arg_min(o, (margin_rate, o)) AS lo FROM p2)
SELECT ['full_price', '0-10', '10-20', 'over_20'][o] AS band, units, revenue, margin, margin_rate, mean_sale_price,
       o = lo AS is_lowest_margin
FROM p2, low
"""

DISCOUNT_EFFECT_JOB_SQL = DISCOUNT_BANDS_SQL

DISCOUNT_DEPENDENCY_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
per AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units,
               CAST(coalesce(sum(quantity) FILTER (WHERE discount > 0), 0) AS BIGINT) AS discounted_units,
               CAST(coalesce(sum(quantity) FILTER (WHERE NOT discount > 0), 0) AS BIGINT) AS full_price_units,
               CAST(sum(discount * quantity) AS DOUBLE) / sum(quantity) AS weighted_discount
        FROM net GROUP BY 1),
p2 AS (SELECT *, discounted_units / total_units AS discounted_share FROM per)
SELECT p2.product_id, total_units, discounted_units, full_price_units, weighted_discount, discounted_share,
       full_price_units >= 5 AS comparable, c.product_name, c.category
FROM p2 LEFT JOIN catalogue c USING (product_id)
WHERE total_units >= 50 AND discounted_share >= 0.8
"""

DISCOUNT_SCENARIOS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + NET_MARGIN_CTE + r""",
s AS (SELECT
  coalesce(sum(quantity * unit_price * (1 - discount)) FILTER (WHERE discount > 0), 0) AS d_rev,
  coalesce(sum(quantity * (unit_price * (1 - discount) - cost)) FILTER (WHERE discount > 0 AND cost IS NOT NULL), 0) AS d_mar,
  coalesce(sum(quantity * unit_price * (1 - discount)) FILTER (WHERE NOT discount > 0), 0) AS f_rev,
  coalesce(sum(quantity * (unit_price * (1 - discount) - cost)) FILTER (WHERE NOT discount > 0 AND cost IS NOT NULL), 0) AS f_mar,
  coalesce(sum(line_amount), 0) AS a_rev, coalesce(sum(margin), 0) AS a_mar,
  coalesce(sum(quantity * unit_price), 0) AS l_rev,
  coalesce(sum(quantity * (unit_price - cost)) FILTER (WHERE cost IS NOT NULL), 0) AS l_mar
  FROM nm)
SELECT 'keep_100' AS scenario, CAST(d_rev * 1.0 + f_rev AS DOUBLE) AS revenue, CAST(d_mar * 1.0 + f_mar AS DOUBLE) AS margin FROM s
UNION ALL SELECT 'keep_80', CAST(d_rev * 0.8 + f_rev AS DOUBLE), CAST(d_mar * 0.8 + f_mar AS DOUBLE) FROM s
UNION ALL SELECT 'keep_50', CAST(d_rev * 0.5 + f_rev AS DOUBLE), CAST(d_mar * 0.5 + f_mar AS DOUBLE) FROM s
UNION ALL SELECT 'actual', CAST(a_rev AS DOUBLE), CAST(a_mar AS DOUBLE) FROM s
UNION ALL SELECT 'list_price', CAST(l_rev AS DOUBLE), CAST(l_mar AS DOUBLE) FROM s
"""

DISCOUNT_BREAKEVEN_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + NET_MARGIN_CTE + r""",
s AS (SELECT CAST(sum(quantity * unit_price) - sum(line_amount) AS DOUBLE) AS forgone_revenue,
             CAST(sum(quantity * (unit_price * (1 - discount) - cost)) FILTER (WHERE discount > 0 AND cost IS NOT NULL)
                  AS DOUBLE) AS discounted_margin,
             CAST(sum(quantity * (unit_price - cost)) FILTER (WHERE discount > 0 AND cost IS NOT NULL) AS DOUBLE)
               AS list_margin
      FROM nm)
SELECT *, CASE WHEN list_margin <> 0 THEN discounted_margin / list_margin END AS breakeven_ratio FROM s
"""
