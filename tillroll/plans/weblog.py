"""Jobs of the web funnel study, daily active users and product interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import weblog as W
from tillroll.plans.common import RunOutput
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


class CheckFailed(RuntimeError):
    """A self-check of a job's result did not hold."""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.session_funnel(ShopData(spark, data_dir).logs)


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.hourly_conversion(ShopData(spark, data_dir).logs)


def weekday_hour_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.weekday_hour_conversion(ShopData(spark, data_dir).logs)


def log_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return W.log_order_totals(shop.web_logs, shop.net)


def log_order_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return W.log_order_monthly(shop.web_logs, shop.net)


def log_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return W.log_order_match(shop.web_logs, shop.net)


def daily_active_users(spark: SparkSession, data_dir: str, verify: bool = True) -> DataFrame:
    """Daily active users over the whole log, checked against a second count."""
    logs = ShopData(spark, data_dir).logs
    dau = RunOutput(spark, "daily_active_users").write(W.daily_active_users(logs), "daily_active_users")
    if verify:
        bad = W.daily_active_users_mismatch(dau, logs).limit(5).collect()
        if bad:
            raise CheckFailed(f"daily active users disagree with the one-pass count on {bad}")
    return dau


def product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return W.top_interest(W.interest_scores(shop.web_logs), shop.products)


def funnel_conversion_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end funnel study: loads the log through the typed loader, writes
    time-of-day conversion and the order reconciliation tables, returns the
    session funnel."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "funnel_conversion", output_dir)
    # One pass over the log for the per-session flags; the three session
    # analyses then read that much smaller table.
    base = out.write_many({"session_flags": W.session_flags(shop.logs), "net_ledger": shop.net,
                           "logged_purchases": W.logged_purchases(shop.web_logs)})
    sessions, net, purchases = base["session_flags"], base["net_ledger"], base["logged_purchases"]
    out.write_many({
        "hourly_conversion": W.hourly_conversion_of_sessions(sessions),
        "weekday_hour_conversion": W.weekday_hour_conversion_of_sessions(sessions),
        "log_order_totals": W.log_order_totals(shop.web_logs, net, purchases),
        "log_order_monthly": W.log_order_monthly(shop.web_logs, net, purchases),
        "log_order_match": W.log_order_match(shop.web_logs, net, purchases),
    })
    return W.funnel_of_sessions(sessions)


# Reference SQL (DuckDB dialect).

SESSION_CTE = r"""
sess AS (
  SELECT session_id, min(event_time) AS start,
         coalesce(bool_or(event_type = 'view'), false) AS v,
         coalesce(bool_or(event_type = 'cart'), false) AS c,
         coalesce(bool_or(event_type = 'purchase'), false) AS p
  FROM web_logs GROUP BY 1)
"""

SESSION_FUNNEL_SQL = "WITH " + SESSION_CTE + r""",
t AS (SELECT count(*) AS sessions, count(*) FILTER (WHERE v) AS view_sessions,
             count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE p) AS purchase_sessions,
             count(*) FILTER (WHERE p AND NOT c) AS purchase_without_cart FROM sess)
SELECT sessions, view_sessions, cart_sessions, purchase_sessions,
       CASE WHEN view_sessions <> 0 THEN cart_sessions / view_sessions END AS cart_over_view,
       CASE WHEN cart_sessions <> 0 THEN purchase_sessions / cart_sessions END AS purchase_over_cart,
       CASE WHEN view_sessions <> 0 THEN purchase_sessions / view_sessions END AS purchase_over_view,
       purchase_without_cart
FROM t
"""

FUNNEL_CONVERSION_JOB_SQL = SESSION_FUNNEL_SQL

HOURLY_CONVERSION_SQL = "WITH " + SESSION_CTE + r""",
h AS (SELECT CAST(hour(start) AS INT) AS start_hour, count(*) AS sessions,
             count(*) FILTER (WHERE p) AS converted_sessions FROM sess GROUP BY 1),
h2 AS (SELECT *, converted_sessions / sessions AS conversion_rate FROM h),
b AS (SELECT arg_max(start_hour, (sessions, -start_hour)) AS busy,
             arg_max(start_hour, (conversion_rate, -start_hour)) AS best FROM h2)
SELECT start_hour, sessions, converted_sessions, conversion_rate, start_hour = busy AS is_busiest,
       start_hour = best AS is_best_converting
FROM h2, b
"""

WEEKDAY_HOUR_CONVERSION_SQL = "WITH " + SESSION_CTE + r""",
c AS (SELECT CAST(isodow(start) - 1 AS INT) AS weekday, CAST(hour(start) AS INT) AS start_hour,
             count(*) AS n, count(*) FILTER (WHERE p) AS conv FROM sess GROUP BY 1, 2),
g AS (SELECT CAST(w AS INT) AS weekday, CAST(h AS INT) AS start_hour FROM range(7) a(w), range(24) b(h))
SELECT g.weekday, g.start_hour, CAST(coalesce(n, 0) AS BIGINT) AS sessions,
       CASE WHEN coalesce(n, 0) >= 30 THEN conv / n END AS conversion_rate
FROM g LEFT JOIN c USING (weekday, start_hour)
"""

DAILY_ACTIVE_USERS_SQL = r"""
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT customer_id) AS active_customers
FROM web_logs WHERE customer_id IS NOT NULL GROUP BY 1
"""

PRODUCT_INTEREST_SQL = r"""
WITH ev AS (
  SELECT DISTINCT log_id, product_id,
         CASE event_type WHEN 'view' THEN 1.0 WHEN 'cart' THEN 3.0 WHEN 'purchase' THEN 5.0 ELSE 0.0 END
         * CASE WHEN year(event_time) = 2024 AND month(event_time) = 6 THEN 1.5 ELSE 1.0 END AS pts
  FROM web_logs WHERE product_id IS NOT NULL),
s AS (SELECT product_id, CAST(sum(pts) AS DOUBLE) AS interest_score FROM ev GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY interest_score DESC, product_id) AS INT) AS rank, *
        FROM s ORDER BY rank LIMIT 20),
cat AS (SELECT DISTINCT product_id, product_name,
               regexp_replace(category, '^[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g')
                 AS category, price
        FROM shop_products)
SELECT rank, product_id, interest_score, product_name, category, price FROM top LEFT JOIN cat USING (product_id)
"""

LOG_CTE = r""",
pe AS (SELECT DISTINCT log_id, customer_id, event_time FROM web_logs
       WHERE event_type = 'purchase' AND customer_id IS NOT NULL),
wo AS (SELECT DISTINCT order_id, customer_id, order_datetime FROM net WHERE channel = 'web')
"""

LOG_ORDER_TOTALS_SQL = "WITH " + LEDGER_CTE + LOG_CTE + r"""
SELECT (SELECT count(*) FROM pe) AS purchase_events, (SELECT count(DISTINCT customer_id) FROM pe) AS purchase_customers,
       (SELECT count(*) FROM wo) AS web_orders, (SELECT count(DISTINCT customer_id) FROM wo) AS web_order_customers,
       (SELECT count(DISTINCT log_id) FROM web_logs WHERE customer_id IS NULL) AS anonymous_events
"""

LOG_ORDER_MONTHLY_SQL = "WITH " + LEDGER_CTE + LOG_CTE + r""",
od AS (SELECT CAST(order_datetime AS DATE) AS d, count(*) AS o, count(DISTINCT customer_id) AS oc FROM wo GROUP BY 1),
ld AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS l, count(DISTINCT customer_id) AS lc FROM pe GROUP BY 1),
om AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, sum(o) AS o, sum(oc) AS oc FROM od GROUP BY 1),
lm AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, sum(l) AS l, sum(lc) AS lc FROM ld GROUP BY 1),
r AS (SELECT (SELECT min(month) FROM om) AS o_lo, (SELECT max(month) FROM om) AS o_hi,
             (SELECT min(month) FROM lm) AS l_lo, (SELECT max(month) FROM lm) AS l_hi),
spine AS (SELECT CAST(unnest(generate_series(least(o_lo, l_lo), greatest(o_hi, l_hi), INTERVAL 1 MONTH)) AS DATE)
            AS month, r.* FROM r)
SELECT s.month,
       CAST(CASE WHEN s.month BETWEEN o_lo AND o_hi THEN coalesce(om.o, 0) END AS BIGINT) AS web_orders,
       CAST(CASE WHEN s.month BETWEEN o_lo AND o_hi THEN coalesce(om.oc, 0) END AS BIGINT) AS order_customer_days,
       CAST(CASE WHEN s.month BETWEEN l_lo AND l_hi THEN coalesce(lm.l, 0) END AS BIGINT) AS purchase_events,
       CAST(CASE WHEN s.month BETWEEN l_lo AND l_hi THEN coalesce(lm.lc, 0) END AS BIGINT) AS log_customer_days
FROM spine s LEFT JOIN om USING (month) LEFT JOIN lm USING (month)
"""

LOG_ORDER_MATCH_SQL = "WITH " + LEDGER_CTE + LOG_CTE + r""",
o AS (SELECT DISTINCT customer_id, CAST(order_datetime AS DATE) AS d FROM wo),
l AS (SELECT DISTINCT customer_id, CAST(event_time AS DATE) AS d FROM pe),
j AS (SELECT o.customer_id IS NOT NULL AS has_o, l.customer_id IS NOT NULL AS has_l
      FROM o FULL JOIN l ON o.customer_id = l.customer_id AND o.d = l.d),
c AS (SELECT count(*) FILTER (WHERE has_o AND NOT has_l) AS orders_only,
             count(*) FILTER (WHERE has_l AND NOT has_o) AS logs_only,
             count(*) FILTER (WHERE has_o AND has_l) AS "both" FROM j)
SELECT orders_only, logs_only, "both",
       CASE WHEN "both" + orders_only <> 0 THEN "both" / ("both" + orders_only) END AS match_rate FROM c
"""
