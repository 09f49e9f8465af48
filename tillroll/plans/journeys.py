"""Jobs that follow customers from the site to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import journeys as J
from tillroll.plans.common import RunOutput, report
from tillroll.plans.customers import RFM_CTE, rfm_segments
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def order_journeys(spark: SparkSession, data_dir: str, days: int = J.JOURNEY_DAYS) -> DataFrame:
    """Each web order with the visits, views and carts of the week before it, to see how long buyers look."""
    shop = ShopData(spark, data_dir)
    return J.order_journeys(shop.net, shop.web_logs, days)


def session_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session length and events per session by the buyer's first order channel, to time retargeting."""
    shop = ShopData(spark, data_dir)
    return J.session_duration_profile(shop.net, shop.web_logs)


def cart_reminders(spark: SparkSession, data_dir: str, hours: int = J.REMINDER_HOURS) -> DataFrame:
    """Who should be reminded of which product left in the cart, and when."""
    shop = ShopData(spark, data_dir)
    return J.cart_reminders(shop.net, shop.web_logs, shop.clean_products, shop.period_start, shop.period_end, hours)


def reminder_test_groups(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the customers due a cart reminder into a reminded and a control group, to measure what reminders do."""
    return J.reminder_test_groups(cart_reminders(spark, data_dir), rfm_segments(spark, data_dir), seed)


def visitor_identity_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the web log with the visitors named that other events of their session name, for all later analyses."""
    named = J.named_visitors(ShopData(spark, data_dir).web_logs)
    stored = RunOutput(spark, "visitor_identity", output_dir).write(named, "named_web_logs")
    report("share of anonymous events", J.anonymous_shares(stored))
    return stored


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who viewed a product ordered it within a week, to find what is looked at but not sold."""
    shop = ShopData(spark, data_dir)
    return J.view_conversion(shop.net, shop.web_logs, shop.clean_products, shop.period_start)


# Reference SQL (DuckDB dialect).

EVENTS_CTE = ", events AS (SELECT DISTINCT ON (log_id) * FROM web_logs)"

ORDER_JOURNEYS_SQL = "WITH " + LEDGER_CTE + EVENTS_CTE + r""",
web AS (SELECT order_id, customer_id, order_datetime, CAST(sum(line_amount) AS DECIMAL(38,4)) AS order_amount
        FROM net WHERE channel = 'web' GROUP BY ALL)
SELECT w.order_id, w.customer_id, w.order_datetime, w.order_amount, count(DISTINCT e.session_id) AS visits,
       count(*) FILTER (WHERE e.event_type = 'view') AS views, count(*) FILTER (WHERE e.event_type = 'cart') AS carts,
       min(e.event_time) AS first_touch, max(e.event_time) AS last_touch,
       arg_max(e.session_id, (e.event_time, e.log_id)) AS last_session_id
FROM web w LEFT JOIN events e ON e.customer_id = w.customer_id
  AND e.event_time BETWEEN w.order_datetime - INTERVAL 7 DAY AND w.order_datetime
GROUP BY ALL
"""

SESSION_DURATION_PROFILE_SQL = "WITH " + LEDGER_CTE + EVENTS_CTE + r""",
s AS (SELECT session_id, count(*) AS events, min(customer_id) AS customer_id,
             date_diff('microsecond', min(event_time) FILTER (WHERE event_time >= TIMESTAMP '2024-01-01'),
                       max(event_time) FILTER (WHERE event_time >= TIMESTAMP '2024-01-01')) / 60e6 AS minutes
      FROM events GROUP BY 1),
f AS (SELECT customer_id, arg_min(channel, (order_datetime, order_id)) AS channel FROM net GROUP BY 1)
SELECT f.channel, count(*) AS sessions, avg(events) AS mean_events, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM s LEFT JOIN f USING (customer_id) GROUP BY 1
"""

REMINDERS_CTE = CATALOGUE_CTE + r""",
carts AS (SELECT customer_id, product_id, max(event_time) AS carted_at FROM web_logs
          WHERE event_type = 'cart' AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-07-01' GROUP BY 1, 2),
reminders AS (
  SELECT c.customer_id, c.product_id, carted_at, carted_at + INTERVAL 24 HOUR AS remind_at, p.product_name, p.category
  FROM carts c LEFT JOIN catalogue p USING (product_id)
  WHERE NOT EXISTS (SELECT 1 FROM net n WHERE n.customer_id = c.customer_id AND n.product_id = c.product_id
                      AND n.order_datetime BETWEEN carted_at AND carted_at + INTERVAL 24 HOUR))
"""

CART_REMINDERS_SQL = "WITH " + LEDGER_CTE + REMINDERS_CTE + "SELECT * FROM reminders"

REMINDER_TEST_GROUPS_SQL = "WITH " + LEDGER_CTE + REMINDERS_CTE + RFM_CTE + r""",
due AS (SELECT customer_id, coalesce(any_value(segment), 'unknown') AS segment, count(*) AS products
        FROM reminders LEFT JOIN seg USING (customer_id) GROUP BY 1)
SELECT customer_id, segment, products,
       CASE WHEN row_number() OVER (PARTITION BY segment ORDER BY md5('42:' || customer_id), customer_id) % 2 = 1
            THEN 'remind' ELSE 'control' END AS test_group
FROM due
"""

VISITOR_IDENTITY_JOB_SQL = "WITH " + EVENTS_CTE.lstrip(", ") + r""",
s AS (SELECT session_id, min(customer_id) AS name FROM events GROUP BY 1 HAVING count(DISTINCT customer_id) = 1)
SELECT log_id, coalesce(customer_id, name) AS customer_id, customer_id IS NULL AND name IS NOT NULL AS recovered,
       event_time, event_type, product_id, session_id
FROM events LEFT JOIN s USING (session_id)
"""

PRODUCT_VIEW_CONVERSION_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + EVENTS_CTE + r""",
v AS (SELECT * FROM events WHERE event_type = 'view' AND product_id IS NOT NULL
        AND event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-06-24'),
b AS (SELECT DISTINCT v.customer_id, v.product_id FROM v JOIN net n ON n.customer_id = v.customer_id
        AND n.product_id = v.product_id AND n.order_datetime BETWEEN v.event_time AND v.event_time + INTERVAL 7 DAY),
p AS (SELECT v.product_id, count(DISTINCT v.customer_id) AS viewers, count(DISTINCT b.customer_id) AS buyers,
             count(*) FILTER (WHERE v.customer_id IS NULL) AS anonymous_views
      FROM v LEFT JOIN b ON b.customer_id = v.customer_id AND b.product_id = v.product_id GROUP BY 1),
c AS (SELECT DISTINCT ON (product_id) product_id, product_name, category FROM catalogue)
SELECT p.product_id, product_name, category, viewers, buyers,
       CASE WHEN viewers > 0 THEN buyers / viewers END AS conversion,
       CASE WHEN category IS NOT NULL AND sum(viewers) OVER (PARTITION BY category) > 0
            THEN sum(buyers) OVER (PARTITION BY category) / sum(viewers) OVER (PARTITION BY category) END AS category_conversion,
       anonymous_views
FROM p LEFT JOIN c ON c.product_id = p.product_id
"""
