"""Jobs of the customer segmentation and membership review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers as C
from tillroll.plans.common import RunOutput
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return C.rfm_values(shop.net, shop.customers)


def _stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM values as a stored table, as scoring reads them several times."""
    return RunOutput(spark, "rfm").write(rfm_values(spark, data_dir), "rfm_values")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rfm_segments(_stored_values(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rfm_segment_summary(rfm_segments(spark, data_dir))


def membership_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.membership_tiers(_stored_values(spark, data_dir))


def membership_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.membership_budget(membership_tiers(spark, data_dir))


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return C.customer_coverage(shop.net, shop.customers)


def rfm_segmentation_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end segmentation: builds the net ledger, writes segments, summary,
    tier plans and budgets, and returns the stored segment table."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "rfm_segmentation", output_dir)
    values = out.write(C.rfm_values(shop.net, shop.customers), "rfm_values")
    stored = out.write_many({"rfm_segments": lambda: C.rfm_segments(values),
                             "membership_tiers": lambda: C.membership_tiers(values)})
    out.write_many({"rfm_segment_summary": C.rfm_segment_summary(stored["rfm_segments"]),
                    "membership_budget": C.membership_budget(stored["membership_tiers"])})
    return stored["rfm_segments"]


# Reference SQL (DuckDB dialect).

RFM_CTE = r""",
buyers AS (
  SELECT customer_id, max(order_datetime) AS last_purchase,
         CAST(floor(date_diff('microsecond', max(order_datetime), TIMESTAMP '2024-07-01') / 86400000000) AS INT)
           AS recency,
         count(DISTINCT order_id) AS frequency, CAST(sum(line_amount) AS DECIMAL(38,4)) AS monetary
  FROM net GROUP BY 1),
rfm AS (
  SELECT m.customer_id, b.last_purchase, b.recency, b.frequency, b.monetary
  FROM (SELECT DISTINCT customer_id FROM shop_customers) m LEFT JOIN buyers b USING (customer_id)),
bq AS (
  SELECT count(*) AS n,
         quantile_cont(CAST(monetary AS DOUBLE), 0.2) AS q20, quantile_cont(CAST(monetary AS DOUBLE), 0.4) AS q40,
         quantile_cont(CAST(monetary AS DOUBLE), 0.6) AS q60, quantile_cont(CAST(monetary AS DOUBLE), 0.8) AS q80,
         quantile_cont(CAST(monetary AS DOUBLE), 0.95) AS q95
  FROM rfm WHERE frequency IS NOT NULL),
pos AS (
  SELECT r.*, bq.*,
         row_number() OVER (ORDER BY recency, customer_id) - 1 AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) - 1 AS pf
  FROM rfm r, bq WHERE frequency IS NOT NULL),
sc AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(pr * 5 / (n - 1)) AS INT)) END AS INT) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(pf * 5 / (n - 1)) AS INT)) END AS INT) AS f_score,
         CAST(1 + (q20 < monetary)::INT + (q40 < monetary)::INT + (q60 < monetary)::INT
              + (q80 < monetary)::INT AS INT) AS m_score
  FROM pos),
seg AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
                 WHEN f_score >= 4 AND m_score >= 3 THEN 'loyal'
                 WHEN r_score >= 4 AND f_score <= 2 THEN 'potential_loyal'
                 WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
                 WHEN r_score <= 2 AND f_score <= 2 THEN 'dormant' ELSE 'regular' END AS segment
  FROM sc
  UNION ALL
  SELECT customer_id, recency, frequency, monetary, NULL, NULL, NULL, 'no_purchase'
  FROM rfm WHERE frequency IS NULL),
tiers AS (
  SELECT plan, tier, count(*) AS customers, CAST(sum(monetary) AS DOUBLE) AS revenue,
         CAST(sum(monetary) AS DOUBLE) / (SELECT CAST(sum(monetary) AS DOUBLE) FROM rfm) AS revenue_coverage
  FROM (SELECT 'A' AS plan, monetary,
               CASE WHEN monetary <= q80 THEN 'silver' WHEN monetary <= q95 THEN 'gold' ELSE 'vip' END AS tier
        FROM rfm, bq WHERE monetary IS NOT NULL
        UNION ALL
        SELECT 'B', monetary,
               CASE WHEN monetary <= 300000 THEN 'silver' WHEN monetary <= 1000000 THEN 'gold' ELSE 'vip' END
        FROM rfm WHERE monetary IS NOT NULL)
  GROUP BY 1, 2)
"""

RFM_VALUES_SQL = "WITH " + LEDGER_CTE + RFM_CTE + "SELECT * FROM rfm"

RFM_SEGMENTS_SQL = "WITH " + LEDGER_CTE + RFM_CTE + "SELECT * FROM seg"

RFM_SEGMENTATION_JOB_SQL = RFM_SEGMENTS_SQL

RFM_SEGMENT_SUMMARY_SQL = "WITH " + LEDGER_CTE + RFM_CTE + r""",
per AS (SELECT segment, count(*) AS customers, CAST(coalesce(sum(monetary), 0) AS DOUBLE) AS revenue
        FROM seg GROUP BY 1)
SELECT segment, customers, revenue, revenue / sum(revenue) OVER () AS revenue_share FROM per
"""

MEMBERSHIP_TIERS_SQL = "WITH " + LEDGER_CTE + RFM_CTE + "SELECT * FROM tiers"

MEMBERSHIP_BUDGET_SQL = "WITH " + LEDGER_CTE + RFM_CTE + r""",
per AS (
  SELECT p.plan,
         sum(revenue * CASE tier WHEN 'silver' THEN 0.01 WHEN 'gold' THEN 0.03 WHEN 'vip' THEN 0.05 END) AS budget,
         CAST(coalesce(sum(customers) FILTER (WHERE tier = 'vip'), 0) AS BIGINT) AS vip_customers
  FROM (VALUES ('A'), ('B')) p(plan) LEFT JOIN tiers t USING (plan) GROUP BY 1)
SELECT plan, budget, vip_customers,
       CAST(max(vip_customers) OVER () - min(vip_customers) OVER () AS BIGINT) AS vip_gap
FROM per
"""

CUSTOMER_COVERAGE_SQL = "WITH " + LEDGER_CTE + r""",
b AS (SELECT DISTINCT customer_id FROM net),
m AS (SELECT DISTINCT customer_id FROM shop_customers)
SELECT (SELECT count(*) FROM b) AS buyers, (SELECT count(*) FROM m) AS master_customers,
       (SELECT count(*) FROM b WHERE customer_id NOT IN (SELECT customer_id FROM m)) AS buyers_not_in_master,
       (SELECT count(*) FROM m WHERE customer_id NOT IN (SELECT customer_id FROM b)) AS master_never_bought
"""
