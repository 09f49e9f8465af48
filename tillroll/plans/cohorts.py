"""Jobs of the cohort study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts as K
from tillroll.plans.common import RunOutput, report
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.retention_matrix(ShopData(spark, data_dir).net)


def second_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-purchase facts of new customers; logs how many late starters were left out."""
    shop = ShopData(spark, data_dir)
    net = RunOutput(spark, "second_purchase").write(shop.net, "net_ledger")
    report("customers excluded for a first order on or after the cutoff", K.late_starters(net))
    return K.second_purchase_facts(net, shop.clean_products)


def second_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return K.second_purchase_rates(K.second_purchase_facts(shop.net, shop.clean_products))


def cohort_quality_fixed(spark: SparkSession, data_dir: str,
                         cohorts: dict[str, tuple[str, str]] = K.COHORTS) -> DataFrame:
    """Compare cohorts A and B, given by the range of their first purchase times, over equal time."""
    return K.cohort_quality_fixed(ShopData(spark, data_dir).net, cohorts=cohorts)


def cohort_quality_unbounded(spark: SparkSession, data_dir: str,
                             cohorts: dict[str, tuple[str, str]] = K.COHORTS) -> DataFrame:
    return K.cohort_quality_unbounded(ShopData(spark, data_dir).net, cohorts)


def cohort_channel_strata(spark: SparkSession, data_dir: str,
                          cohorts: dict[str, tuple[str, str]] = K.COHORTS) -> DataFrame:
    return K.cohort_channel_strata(ShopData(spark, data_dir).net, cohorts=cohorts)


def cohort_retention_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end cohort study: writes second-purchase rates and the cohort
    comparisons, returns the retention matrix."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "cohort_retention", output_dir)
    base = out.write_many({"net_ledger": shop.net, "clean_products": shop.clean_products})
    net = base["net_ledger"]
    stored = out.write_many({
        "second_purchase_facts": K.second_purchase_facts(net, base["clean_products"]),
        "cohort_quality_fixed": K.cohort_quality_fixed(net),
        "cohort_quality_unbounded": K.cohort_quality_unbounded(net),
        "cohort_channel_strata": K.cohort_channel_strata(net),
    })
    out.write(K.second_purchase_rates(stored["second_purchase_facts"]), "second_purchase_rates")
    return K.retention_matrix(net)


# Reference SQL (DuckDB dialect).

RETENTION_MATRIX_SQL = "WITH " + LEDGER_CTE + r""",
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM net),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS month_offset, count(*) AS a
  FROM act JOIN coh USING (customer_id) GROUP BY 1, 2),
grid AS (SELECT s.*, CAST(o AS INT) AS month_offset FROM sizes s, range(6) t(o))
SELECT g.cohort_month, g.month_offset, g.cohort_size,
       g.cohort_month + to_months(g.month_offset) <= DATE '2024-06-01' AS observable,
       CASE WHEN g.cohort_month + to_months(g.month_offset) <= DATE '2024-06-01'
            THEN CAST(coalesce(c.a, 0) AS BIGINT) END AS active_customers,
       CASE WHEN g.cohort_month + to_months(g.month_offset) <= DATE '2024-06-01'
            THEN coalesce(c.a, 0) / g.cohort_size END AS retention
FROM grid g LEFT JOIN cells c USING (cohort_month, month_offset)
"""

COHORT_RETENTION_JOB_SQL = RETENTION_MATRIX_SQL

SECOND_PURCHASE_CTE = r""",
ords AS (SELECT DISTINCT customer_id, order_id, order_datetime, channel FROM net),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime, order_id) AS k FROM ords),
f AS (SELECT customer_id, order_id AS first_order_id, order_datetime AS first_order_time,
             channel AS first_channel FROM ranked WHERE k = 1),
s AS (SELECT customer_id, order_datetime AS second_time FROM ranked WHERE k = 2),
fl AS (SELECT n.* FROM net n WHERE n.order_id IN (SELECT first_order_id FROM f)),
disc AS (SELECT order_id, bool_or(discount > 0) AS d FROM fl GROUP BY 1),
pc AS (SELECT order_id, c.category, count(*) AS n FROM fl JOIN catalogue c USING (product_id)
       WHERE c.category IS NOT NULL GROUP BY 1, 2),
modal AS (SELECT order_id, arg_min(category, (-n, category)) AS cat FROM pc GROUP BY 1),
facts AS (
  SELECT f.customer_id, f.first_order_id, f.first_order_time,
         CAST(floor(date_diff('microsecond', f.first_order_time, s.second_time) / 86400000000) AS INT) AS gap_days,
         coalesce(floor(date_diff('microsecond', f.first_order_time, s.second_time) / 86400000000) <= 30, false)
           AS converted,
         f.first_channel, m.cat AS first_category, coalesce(d.d, false) AS first_order_discounted
  FROM f LEFT JOIN s USING (customer_id) LEFT JOIN disc d ON d.order_id = f.first_order_id
       LEFT JOIN modal m ON m.order_id = f.first_order_id
  WHERE f.first_order_time < TIMESTAMP '2024-06-01')
"""

SECOND_PURCHASE_FACTS_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + SECOND_PURCHASE_CTE + "SELECT * FROM facts"

SECOND_PURCHASE_RATES_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + SECOND_PURCHASE_CTE + r""",
dims AS (
  SELECT 'first_channel' AS dimension, first_channel AS value, converted FROM facts
  UNION ALL SELECT 'first_category', first_category, converted FROM facts
  UNION ALL SELECT 'first_order_discounted', CASE WHEN first_order_discounted THEN 'true' ELSE 'false' END,
                   converted FROM facts),
r AS (SELECT dimension, value, count(*) AS customers, count(*) FILTER (WHERE converted) AS converted_customers,
             count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
      FROM dims WHERE value IS NOT NULL GROUP BY 1, 2),
w AS (SELECT arg_min(value, (conversion_rate, value)) AS worst FROM r WHERE dimension = 'first_channel')
SELECT r.*, coalesce(dimension = 'first_channel' AND value = worst, false) AS is_worst_channel FROM r, w
"""

COHORT_CTE = r""",
co AS (SELECT customer_id, order_id, order_datetime, channel, sum(line_amount) AS amt FROM net GROUP BY ALL),
ft AS (SELECT customer_id, min(order_datetime) AS first_time FROM co GROUP BY 1),
fc AS (SELECT *, CASE WHEN first_time >= TIMESTAMP '2024-01-01' AND first_time < TIMESTAMP '2024-03-01' THEN 'A'
                      WHEN first_time >= TIMESTAMP '2024-04-01' AND first_time < TIMESTAMP '2024-06-01' THEN 'B'
                 END AS cohort FROM ft),
cw AS (SELECT co.*, fc.cohort,
              floor(date_diff('microsecond', fc.first_time, co.order_datetime) / 86400000000) AS days
       FROM co JOIN fc USING (customer_id) WHERE fc.cohort IS NOT NULL)
"""

COHORT_QUALITY_FIXED_SQL = "WITH " + LEDGER_CTE + COHORT_CTE + r""",
win AS (SELECT * FROM cw WHERE days BETWEEN 0 AND 30),
pc AS (SELECT cohort, customer_id, count(*) AS n, sum(amt) AS rev FROM win GROUP BY 1, 2),
per AS (
  SELECT cohort, count(*) AS customers, CAST(sum(rev) AS DOUBLE) AS revenue,
         CAST(sum(rev) AS DOUBLE) / count(*) AS revenue_per_customer,
         avg(CASE WHEN n >= 2 THEN 1.0 ELSE 0.0 END) AS repeat_share,
         (SELECT avg(CAST(amt AS DOUBLE)) FROM win w WHERE w.cohort = pc.cohort) AS aov
  FROM pc GROUP BY 1),
rel AS (SELECT max(revenue_per_customer) FILTER (WHERE cohort = 'B')
               / max(revenue_per_customer) FILTER (WHERE cohort = 'A') - 1 AS relative_change FROM per)
SELECT per.*, relative_change,
       CASE WHEN relative_change IS NULL THEN NULL WHEN abs(relative_change) < 0.10 THEN 'unchanged'
            WHEN relative_change > 0 THEN 'improved' ELSE 'worse' END AS verdict
FROM per, rel
"""

COHORT_QUALITY_UNBOUNDED_SQL = "WITH " + LEDGER_CTE + COHORT_CTE + r"""
SELECT cohort, count(DISTINCT customer_id) AS customers, CAST(sum(amt) AS DOUBLE) AS revenue,
       CAST(sum(amt) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
FROM cw GROUP BY 1
"""

COHORT_CHANNEL_STRATA_SQL = "WITH " + LEDGER_CTE + COHORT_CTE + r"""
SELECT channel, cohort, count(*) AS orders, avg(CAST(amt AS DOUBLE)) AS mean_order_amount
FROM cw WHERE days BETWEEN 0 AND 30 GROUP BY 1, 2
"""
