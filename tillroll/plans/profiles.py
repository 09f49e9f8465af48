"""Jobs that describe each customer for campaigns and follow them between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers as C
from tillroll.operators import ltv as V
from tillroll.operators import profiles as P
from tillroll.operators.ledger import in_period
from tillroll.plans.common import RunOutput
from tillroll.plans.customers import RFM_CTE
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.ltv import SCORECARD_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData

# Two consecutive quarters, as (start, end); recency runs to the end.
QUARTERS = (("2024-01-01 00:00:00", "2024-04-01 00:00:00"), ("2024-04-01 00:00:00", "2024-07-01 00:00:00"))


def customer_profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the profile of every known customer: master data, purchases, segment, churn risk, site use."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "customer_profile", output_dir)
    net = out.write(shop.net, "net_ledger")
    values = out.write(C.rfm_values(net, shop.customers), "rfm_values")
    parts = out.write_many({"segments": lambda: C.rfm_segments(values),
                            "scorecard": lambda: V.churn_scorecard(net, shop.web_logs)})
    profiles = P.customer_profiles(shop.customers, net, shop.clean_products, shop.web_logs, parts["segments"], parts["scorecard"])
    return out.write(profiles, "customer_profiles")


def segment_migration_job(spark: SparkSession, data_dir: str, before: tuple[str, str] = QUARTERS[0],
                          after: tuple[str, str] = QUARTERS[1], output_dir: str | None = None) -> DataFrame:
    """Segment the master customers in two periods and count who moved from which segment to which."""
    shop = ShopData(spark, data_dir, period_start=min(before[0], after[0]), period_end=max(before[1], after[1]))
    out = RunOutput(spark, "segment_migration", output_dir)
    orders = out.write(shop.net.groupBy("customer_id", "order_id", "order_datetime").agg(F.sum("line_amount").alias("line_amount")), "orders")

    def segments(name: str, start: str, end: str) -> DataFrame:
        within = orders.where(in_period(F.col("order_datetime"), start, end))
        return C.rfm_segments(out.write(C.rfm_values(within, shop.customers, end), f"values_{name}"))

    parts = out.write_many({"before": lambda: segments("before", *before), "after": lambda: segments("after", *after)})
    return P.segment_migration(parts["before"], parts["after"])


# Reference SQL (DuckDB dialect).

SCORES_CTE = f", scores AS (WITH {LEDGER_CTE}{SCORECARD_CTE} SELECT customer_id, risk_score FROM card)"

CUSTOMER_PROFILE_JOB_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + RFM_CTE + SCORES_CTE + r""",
m AS (
  SELECT customer_id, max(CASE WHEN gender IN ('여', 'F') THEN '여' WHEN gender IN ('남', 'M') THEN '남' END) AS gender,
         CAST(2024 - year(max(birth_date)) AS INT) AS age, max(city) AS city,
         max(lower(regexp_replace(email, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g')))
           AS email
  FROM shop_customers GROUP BY 1),
b AS (SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue,
             max(order_datetime) AS last_order FROM net GROUP BY 1),
ch AS (SELECT customer_id, channel AS main_channel FROM net GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, channel) = 1),
ca AS (SELECT customer_id, category AS main_category FROM net JOIN catalogue USING (product_id)
       WHERE category IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1),
v AS (SELECT customer_id, count(DISTINCT session_id) AS visits FROM web_logs GROUP BY 1),
ids AS (SELECT customer_id FROM shop_customers UNION SELECT customer_id FROM net UNION SELECT customer_id FROM web_logs)
SELECT customer_id, customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS in_master,
       m.gender, m.age, m.city, m.email, coalesce(b.orders, 0) AS orders,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS revenue, b.last_order, main_channel, main_category,
       seg.segment, scores.risk_score, coalesce(v.visits, 0) AS visits
FROM ids LEFT JOIN m USING (customer_id) LEFT JOIN b USING (customer_id) LEFT JOIN ch USING (customer_id)
LEFT JOIN ca USING (customer_id) LEFT JOIN v USING (customer_id) LEFT JOIN seg USING (customer_id)
LEFT JOIN scores USING (customer_id)
WHERE customer_id IS NOT NULL
"""


def _segments_sql(start: str, end: str) -> str:
    """The segment table of one period: the whole period's SQL with other dates."""
    ledger = LEDGER_CTE.replace("TIMESTAMP '2024-01-01 00:00:00'", f"TIMESTAMP '{start}'").replace(
        "TIMESTAMP '2024-07-01 00:00:00'", f"TIMESTAMP '{end}'")
    return f"(WITH {ledger}{RFM_CTE.replace("TIMESTAMP '2024-07-01'", f"TIMESTAMP '{end}'")} SELECT * FROM seg)"


SEGMENT_MIGRATION_JOB_SQL = f"""
WITH b AS {_segments_sql(*QUARTERS[0])}, a AS {_segments_sql(*QUARTERS[1])}
SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY b.segment) AS share,
       CAST(sum(coalesce(a.monetary, 0)) - sum(coalesce(b.monetary, 0)) AS DECIMAL(38,4)) AS revenue_change
FROM b JOIN a USING (customer_id) GROUP BY 1, 2
"""
