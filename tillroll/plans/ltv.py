"""Jobs of the lifetime value and churn review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ltv as V
from tillroll.plans.common import RunOutput, report
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_ltv(ShopData(spark, data_dir).net_margin)


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.ltv_distribution(RunOutput(spark, "ltv").write(customer_ltv(spark, data_dir), "customer_ltv"))


def ltv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.ltv_concentration(customer_ltv(spark, data_dir))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.cohort_ltv_curve(ShopData(spark, data_dir).net_margin)


def acquisition_cost_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.acquisition_cost_cap(ShopData(spark, data_dir).net_margin)


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.repurchase_gaps(ShopData(spark, data_dir).net)


def churn_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    net = ShopData(spark, data_dir).net
    return V.churn_sensitivity(net, V.repurchase_gaps(net))


def churn_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.churn_calendar(ShopData(spark, data_dir).valid_orders)


def churn_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return V.churn_scorecard(shop.net, shop.web_logs)


def churn_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk, high-value customers; reports the customers of each risk and value combination."""
    card = RunOutput(spark, "churn").write(churn_scorecard(spark, data_dir), "churn_scorecard")
    report("customers by risk and value", V.risk_value_counts(card))
    return V.churn_priority(card)


def ltv_churn_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end value and churn review: writes LTV, cohort curves, churn
    thresholds and the priority list; returns the stored risk scorecard."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "ltv_churn", output_dir)
    net_margin = out.write(shop.net_margin, "net_ledger_margin")
    ltv = out.write(V.customer_ltv(net_margin), "customer_ltv")
    stored = out.write_many({
        "ltv_distribution": lambda: V.ltv_distribution(ltv),
        "ltv_concentration": lambda: V.ltv_concentration(ltv),
        "cohort_ltv_curve": V.cohort_ltv_curve(net_margin),
        "acquisition_cost_cap": V.acquisition_cost_cap(net_margin),
        "repurchase_gaps": lambda: V.repurchase_gaps(net_margin),
        "churn_scorecard": lambda: V.churn_scorecard(net_margin, shop.web_logs),
    })
    card = stored["churn_scorecard"]
    out.write_many({
        "churn_sensitivity": V.churn_sensitivity(net_margin, stored["repurchase_gaps"]),
        "churn_priority": lambda: V.churn_priority(card),
        "risk_value_counts": V.risk_value_counts(card),
    })
    return card


# Reference SQL (DuckDB dialect).

LTV_CTE = r""",
ltv AS (SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue_ltv,
               CAST(coalesce(sum(margin), 0) AS DECIMAL(38,4)) AS margin_ltv
        FROM margins WHERE is_net GROUP BY 1)
"""

CUSTOMER_LTV_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + LTV_CTE + "SELECT * FROM ltv"

LTV_DISTRIBUTION_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + LTV_CTE + r""",
d AS (
  SELECT 'revenue' AS measure, avg(CAST(revenue_ltv AS DOUBLE)) AS mean,
         quantile_cont(CAST(revenue_ltv AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(revenue_ltv AS DOUBLE), 0.9) AS p90,
         quantile_cont(CAST(revenue_ltv AS DOUBLE), 0.99) AS p99 FROM ltv
  UNION ALL
  SELECT 'margin', avg(CAST(margin_ltv AS DOUBLE)), quantile_cont(CAST(margin_ltv AS DOUBLE), 0.5),
         quantile_cont(CAST(margin_ltv AS DOUBLE), 0.9), quantile_cont(CAST(margin_ltv AS DOUBLE), 0.99) FROM ltv)
SELECT *, CASE WHEN median <> 0 THEN mean / median - 1 END AS mean_over_median FROM d
"""

LTV_CONCENTRATION_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + LTV_CTE + r""",
r AS (SELECT revenue_ltv, row_number() OVER (ORDER BY revenue_ltv DESC, customer_id) - 1 AS p FROM ltv),
n AS (SELECT count(*) AS customers, CAST(floor(count(*) * 0.1) AS BIGINT) AS k, sum(revenue_ltv) AS total FROM ltv)
SELECT customers, k AS top_customers,
       CASE WHEN k = 0 THEN 0.0
            ELSE CAST((SELECT sum(revenue_ltv) FROM r WHERE p < k) AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM n
"""

COHORT_LTV_CURVE_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
nm AS (SELECT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month, line_amount, margin
       FROM margins WHERE is_net),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM nm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
cells AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS month_offset,
                 sum(line_amount) AS rev, coalesce(sum(margin), 0) AS mar
          FROM nm JOIN coh USING (customer_id) GROUP BY 1, 2),
per AS (SELECT cohort_month, month_offset, cohort_size, CAST(rev AS DOUBLE) / cohort_size AS revenue_per_member,
               CAST(mar AS DOUBLE) / cohort_size AS margin_per_member FROM cells JOIN sz USING (cohort_month))
SELECT *, sum(revenue_per_member) OVER w AS cum_revenue_per_member,
       sum(margin_per_member) OVER w AS cum_margin_per_member
FROM per WINDOW w AS (PARTITION BY cohort_month ORDER BY month_offset ROWS UNBOUNDED PRECEDING)
"""

ACQUISITION_COST_CAP_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
nm AS (SELECT * FROM margins WHERE is_net),
f AS (SELECT customer_id, min(order_datetime) AS first_time FROM nm GROUP BY 1),
e AS (SELECT *, first_time + INTERVAL 90 DAY <= TIMESTAMP '2024-06-30 00:00:00' AS eligible FROM f),
m AS (SELECT customer_id, coalesce(sum(margin), 0) AS m90 FROM nm JOIN e USING (customer_id)
      WHERE eligible AND floor(date_diff('microsecond', first_time, order_datetime) / 86400000000) <= 90 GROUP BY 1)
SELECT avg(CAST(coalesce(m90, 0) AS DOUBLE)) FILTER (WHERE eligible) AS mean_margin_90d,
       count(*) FILTER (WHERE eligible) AS eligible_customers,
       count(*) FILTER (WHERE NOT eligible) AS excluded_customers
FROM e LEFT JOIN m USING (customer_id)
"""

GAPS_CTE = r""",
no AS (SELECT DISTINCT customer_id, order_id, order_datetime FROM net),
g AS (SELECT customer_id,
             floor(date_diff('microsecond', lag(order_datetime) OVER (PARTITION BY customer_id
                   ORDER BY order_datetime, order_id), order_datetime) / 86400000000) AS gap FROM no),
rg AS (SELECT count(gap) AS gaps, quantile_cont(gap, 0.75) AS p75_gap, quantile_cont(gap, 0.9) AS p90_gap,
              (SELECT count(*) FROM (SELECT customer_id FROM no GROUP BY 1 HAVING count(*) = 1))
                AS single_order_customers
       FROM g)
"""

REPURCHASE_GAPS_SQL = "WITH " + LEDGER_CTE + GAPS_CTE + "SELECT * FROM rg"

CHURN_SENSITIVITY_SQL = "WITH " + LEDGER_CTE + GAPS_CTE + r""",
rec AS (SELECT customer_id,
               floor(date_diff('microsecond', max(order_datetime), TIMESTAMP '2024-07-01') / 86400000000) AS recency
        FROM net GROUP BY 1),
th AS (SELECT DISTINCT t FROM (SELECT unnest([60, 90, 120, CAST(floor(p75_gap) AS INT), CAST(floor(p90_gap) AS INT)]) AS t
                               FROM rg) WHERE t IS NOT NULL)
SELECT CAST(t AS INT) AS threshold_days, count(*) FILTER (WHERE recency > t) AS churned_customers,
       count(*) FILTER (WHERE recency > t) / count(*) AS churned_share
FROM th, rec GROUP BY t
"""

CHURN_CALENDAR_SQL = "WITH " + LEDGER_CTE + r""",
vo AS (SELECT DISTINCT customer_id, order_id, order_datetime FROM orders_p
       WHERE coalesce(status NOT IN ('canceled', 'returned'), true)),
g AS (SELECT floor(date_diff('microsecond', lag(order_datetime) OVER (PARTITION BY customer_id
             ORDER BY order_datetime, order_id), order_datetime) / 86400000000) AS v FROM vo),
r AS (SELECT date_diff('day', CAST(max(order_datetime) AS DATE), DATE '2024-07-01') AS v FROM vo GROUP BY customer_id)
SELECT 'gap_days' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, CAST(min(v) AS DOUBLE) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       CAST(max(v) AS DOUBLE) AS max, CAST(round_even(quantile_cont(v, 0.75), -1) AS BIGINT) AS alert_line,
       CAST(NULL AS BIGINT) AS censored_customers
FROM g
UNION ALL
SELECT 'recency_days', count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25), quantile_cont(v, 0.5),
       quantile_cont(v, 0.75), max(v), NULL, count(*) FILTER (WHERE v <= 30)
FROM r
"""

SCORECARD_CTE = r""",
o AS (SELECT customer_id, order_id, max(order_datetime) AS t, sum(line_amount) AS amt FROM net GROUP BY 1, 2),
b AS (SELECT customer_id, count(*) AS frequency, CAST(sum(amt) AS DECIMAL(38,4)) AS value,
             CAST(floor(date_diff('microsecond', max(t), TIMESTAMP '2024-07-01') / 86400000000) AS INT) AS recency
      FROM o GROUP BY 1),
q AS (SELECT quantile_cont(frequency, 0.33) AS q33, quantile_cont(frequency, 0.66) AS q66,
             quantile_cont(CAST(value AS DOUBLE), 0.5) AS med FROM b),
vis AS (SELECT DISTINCT customer_id FROM web_logs WHERE event_time >= TIMESTAMP '2024-06-01' AND customer_id IS NOT NULL),
sc AS (
  SELECT b.customer_id, recency, frequency, value,
         CAST(CASE WHEN recency <= 22.5 THEN 2 WHEN recency <= 45 THEN 1 ELSE 0 END AS INT) AS recency_points,
         CAST(CASE WHEN frequency >= q66 THEN 2 WHEN frequency >= q33 THEN 1 ELSE 0 END AS INT) AS frequency_points,
         CAST(CASE WHEN vis.customer_id IS NOT NULL THEN 2 ELSE 0 END AS INT) AS visit_points,
         CAST(value AS DOUBLE) >= med AS high_value
  FROM b CROSS JOIN q LEFT JOIN vis ON vis.customer_id = b.customer_id),
card AS (
  SELECT customer_id, recency, frequency, value, recency_points, frequency_points, visit_points,
         CAST(6 - recency_points - frequency_points - visit_points AS INT) AS risk_score,
         6 - recency_points - frequency_points - visit_points >= 4 AS high_risk, high_value
  FROM sc)
"""

CHURN_SCORECARD_SQL = "WITH " + LEDGER_CTE + SCORECARD_CTE + "SELECT * FROM card"

LTV_CHURN_JOB_SQL = CHURN_SCORECARD_SQL

CHURN_PRIORITY_SQL = "WITH " + LEDGER_CTE + SCORECARD_CTE + r""",
ch AS (SELECT * FROM card WHERE high_risk AND high_value)
SELECT CAST(row_number() OVER (ORDER BY value DESC, customer_id) AS INT) AS rank, customer_id, value, risk_score,
       CAST(2 * (SELECT coalesce(sum(value), 0) FROM ch) AS DECIMAL(38,4)) AS annualized_loss
FROM ch
"""
