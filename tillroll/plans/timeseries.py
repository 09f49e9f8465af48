"""Jobs of the sales rhythm review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import timeseries as T
from tillroll.plans.common import RunOutput
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_revenue(ShopData(spark, data_dir).net)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_trend(daily_revenue(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_demand(ShopData(spark, data_dir).net)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.peak_hours(ShopData(spark, data_dir).net)


def channel_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.channel_peak_hours(ShopData(spark, data_dir).net)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.revenue_forecast(daily_revenue(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.forecast_backtest(daily_revenue(spark, data_dir))


def sales_time_series_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end sales rhythm review: writes daily revenue, hourly demand, peak
    hours and forecasts; returns the weekly trend."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "sales_time_series", output_dir)
    net = out.write(shop.net, "net_ledger")
    daily = out.write(T.daily_revenue(net), "daily_revenue")
    out.write_many({
        "hourly_demand": T.hourly_demand(net),
        "peak_hours": T.peak_hours(net),
        "channel_peak_hours": T.channel_peak_hours(net),
        "revenue_forecast": T.revenue_forecast(daily),
        "forecast_backtest": T.forecast_backtest(daily),
    })
    return T.weekly_trend(daily)


# Reference SQL (DuckDB dialect).

DAILY_CTE = r""",
dr0 AS (SELECT CAST(order_datetime AS DATE) AS d, sum(line_amount) AS rev FROM net GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS order_date FROM dr0),
daily AS (SELECT order_date, CAST(coalesce(rev, 0) AS DECIMAL(38,4)) AS revenue
          FROM spine LEFT JOIN dr0 ON dr0.d = spine.order_date)
"""

DAILY_REVENUE_SQL = "WITH " + LEDGER_CTE + DAILY_CTE + "SELECT * FROM daily"

WEEKLY_TREND_SQL = "WITH " + LEDGER_CTE + DAILY_CTE + r""",
wk AS (SELECT CAST(order_date + to_days(CAST((7 - isodow(order_date)) % 7 AS INT)) AS DATE) AS week_ending,
              CAST(sum(revenue) AS DOUBLE) AS revenue FROM daily GROUP BY 1),
ma AS (SELECT *, CASE WHEN count(*) OVER w = 4 THEN avg(revenue) OVER w END AS ma4
       FROM wk WINDOW w AS (ORDER BY week_ending ROWS 3 PRECEDING)),
g AS (SELECT arg_max(ma4, week_ending) / arg_min(ma4, week_ending) - 1 AS growth FROM ma WHERE ma4 IS NOT NULL)
SELECT week_ending, revenue, ma4, growth FROM ma, g
"""

SALES_TIME_SERIES_JOB_SQL = WEEKLY_TREND_SQL

NET_ORDERS_CTE = r""",
no AS (SELECT DISTINCT order_id, order_datetime, channel FROM net)
"""

HOURLY_DEMAND_SQL = "WITH " + LEDGER_CTE + NET_ORDERS_CTE + r""",
o AS (SELECT CAST(hour(order_datetime) AS INT) AS hour, CAST(order_datetime AS DATE) AS d,
             isodow(order_datetime) >= 6 AS weekend FROM no),
days AS (SELECT count(DISTINCT d) FILTER (WHERE NOT weekend) AS wdd, count(DISTINCT d) FILTER (WHERE weekend) AS wed FROM o),
per AS (SELECT hour, count(*) FILTER (WHERE NOT weekend) AS wd, count(*) FILTER (WHERE weekend) AS we FROM o GROUP BY 1)
SELECT hour, CASE WHEN wd > 0 THEN wd / wdd END AS weekday_avg_orders,
       CASE WHEN we > 0 THEN we / wed END AS weekend_avg_orders
FROM per, days
"""

PEAK_HOURS_SQL = "WITH " + LEDGER_CTE + NET_ORDERS_CTE + r""",
per AS (SELECT CAST(hour(order_datetime) AS INT) AS hour, count(*) AS orders FROM no GROUP BY 1),
t AS (SELECT quantile_cont(orders, 0.75) AS threshold FROM per)
SELECT hour, orders, threshold FROM per, t WHERE orders >= threshold
"""

CHANNEL_PEAK_HOURS_SQL = "WITH " + LEDGER_CTE + NET_ORDERS_CTE + r""",
cells AS (SELECT channel, CAST(hour(order_datetime) AS INT) AS hour, count(*) AS orders FROM no GROUP BY 1, 2),
grid AS (SELECT c.channel, h.hour FROM (SELECT DISTINCT channel FROM cells) c, (SELECT DISTINCT hour FROM cells) h),
full_ AS (SELECT g.channel, g.hour, CAST(coalesce(orders, 0) AS BIGINT) AS orders
          FROM grid g LEFT JOIN cells USING (channel, hour)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY orders DESC, hour) AS INT) AS rank FROM full_)
SELECT channel, rank, hour, orders FROM r WHERE rank <= 3
"""

FORECAST_CTE = r""",
hist AS (SELECT * FROM daily WHERE order_date < {cutoff}),
mon AS (SELECT date_trunc('month', order_date) AS m, sum(CAST(revenue AS DOUBLE)) AS r FROM hist GROUP BY 1),
l3 AS (SELECT *, row_number() OVER (ORDER BY m DESC) AS k, lead(r) OVER (ORDER BY m DESC) AS prev FROM mon
       QUALIFY k <= 3),
l3b AS (SELECT *, lead(r) OVER (ORDER BY m DESC) AS prev3 FROM l3),
fa AS (SELECT max(r) FILTER (WHERE k = 1) * (1 + avg(r / prev3 - 1) FILTER (WHERE k <= 2)) AS forecast_a FROM l3b),
wdm AS (SELECT isodow(order_date) AS wd, avg(CAST(revenue AS DOUBLE)) AS mean_day FROM hist GROUP BY 1),
cal AS (SELECT isodow(CAST(unnest(generate_series({target}, {target} + INTERVAL 1 MONTH - INTERVAL 1 DAY,
                                                  INTERVAL 1 DAY)) AS DATE)) AS wd),
fb AS (SELECT sum(mean_day) AS forecast_b FROM cal LEFT JOIN wdm USING (wd))
"""

REVENUE_FORECAST_SQL = ("WITH " + LEDGER_CTE + DAILY_CTE
                        + FORECAST_CTE.format(cutoff="DATE '9999-01-01'", target="DATE '2024-07-01'") + r"""
SELECT DATE '2024-07-01' AS target_month, forecast_a, forecast_b, 0.9 * least(forecast_a, forecast_b) AS low,
       1.1 * greatest(forecast_a, forecast_b) AS high
FROM fa, fb
""")

FORECAST_BACKTEST_SQL = ("WITH " + LEDGER_CTE + DAILY_CTE
                         + FORECAST_CTE.format(cutoff="DATE '2024-06-01'", target="DATE '2024-06-01'") + r""",
act AS (SELECT coalesce(sum(CAST(revenue AS DOUBLE)), 0) AS actual FROM daily
        WHERE order_date >= DATE '2024-06-01' AND order_date < DATE '2024-07-01'),
e AS (SELECT forecast_a, forecast_b, actual,
             CASE WHEN actual <> 0 THEN abs(forecast_a - actual) / actual END AS error_a,
             CASE WHEN actual <> 0 THEN abs(forecast_b - actual) / actual END AS error_b FROM fa, fb, act)
SELECT *, CASE WHEN coalesce(error_a < error_b, false) THEN 'A' ELSE 'B' END AS winner FROM e
""")
