"""Jobs of the monthly KPI report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpis as M
from tillroll.plans.common import RunOutput, log
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


def _parts(spark: SparkSession, data_dir: str, first: str, last: str, net: DataFrame | None = None):
    shop = ShopData(spark, data_dir)
    months = M.report_months(spark, first, last)
    net = shop.net if net is None else net
    return (M.kpi_net_revenue(net, months), M.kpi_channel_aov(net, months), M.kpi_new_customer_share(net, months),
            M.kpi_m1_retention(net, months), M.kpi_funnel_conversion(shop.logs, months, first, last))


def kpi_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return M.kpi_net_revenue(shop.net, M.report_months(spark))


def kpi_channel_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return M.kpi_channel_aov(shop.net, M.report_months(spark))


def kpi_new_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return M.kpi_new_customer_share(shop.net, M.report_months(spark))


def kpi_m1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return M.kpi_m1_retention(shop.net, M.report_months(spark))


def kpi_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return M.kpi_funnel_conversion(shop.logs, M.report_months(spark))


def kpi_checks(spark: SparkSession, data_dir: str, strict: bool = False,
               first: str = M.REPORT_FIRST, last: str = M.REPORT_LAST) -> DataFrame:
    """KPI invariant checks per month; in strict mode raise naming the failures."""
    checks = M.kpi_checks(*_parts(spark, data_dir, first, last))
    if strict:
        failed = M.failed_checks(checks)
        if failed:
            raise M.KpiCheckFailed("KPI checks failed: " + ", ".join(failed))
    return checks


def monthly_kpi_report(spark: SparkSession, data_dir: str, strict: bool = True, output_dir: str | None = None,
                       first: str = M.REPORT_FIRST, last: str = M.REPORT_LAST) -> DataFrame:
    """The monthly marketing report, checked and filed.

    The ledger is rebuilt from the raw tables. Every month's checks run before
    anything is written; in strict mode a failure stops the run without
    writing. Otherwise one CSV per month is filed (replacing that month's
    earlier file) and the report rows are returned.
    """
    # The net ledger is rebuilt once and kept as a checkpoint (a lineage cut,
    # not an output); nothing is written before every check has run.
    net = ShopData(spark, data_dir).net.checkpoint()
    parts = _parts(spark, data_dir, first, last, net)
    failed = M.failed_checks(M.kpi_checks(*parts))
    if failed:
        if strict:
            raise M.KpiCheckFailed("KPI checks failed, report not filed: " + ", ".join(failed))
        log.warning("KPI checks failed: %s", failed)
    out = RunOutput(spark, "monthly_kpi_report", output_dir)
    report = out.write(M.monthly_report(*parts), "monthly_report")
    M.write_monthly_csv(report, out.path("monthly_report_csv"))
    return report


# Reference SQL (DuckDB dialect).

KPI_CTE = r""",
months AS (SELECT CAST(m AS DATE) AS month FROM (VALUES ('2024-01-01'), ('2024-02-01'), ('2024-03-01'),
           ('2024-04-01'), ('2024-05-01'), ('2024-06-01')) t(m)),
nl AS (SELECT *, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM net),
fm AS (SELECT customer_id, min(month) AS first_month FROM nl GROUP BY 1),
rev AS (SELECT m.month, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38,4)) AS net_revenue
        FROM months m LEFT JOIN nl USING (month) GROUP BY 1),
aov AS (SELECT month, channel, count(*) AS orders, avg(CAST(t AS DOUBLE)) AS aov
        FROM (SELECT month, channel, order_id, sum(line_amount) AS t FROM nl
              WHERE month IN (SELECT month FROM months) GROUP BY 1, 2, 3) GROUP BY 1, 2),
shr AS (SELECT m.month, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38,4)) AS month_revenue,
               CAST(coalesce(sum(line_amount) FILTER (WHERE fm.first_month = m.month), 0) AS DECIMAL(38,4)) AS new_revenue
        FROM months m LEFT JOIN nl USING (month) LEFT JOIN fm USING (customer_id) GROUP BY 1),
share AS (SELECT *, CASE WHEN month_revenue <> 0 THEN CAST(new_revenue AS DOUBLE) / CAST(month_revenue AS DOUBLE) END
            AS new_customer_share FROM shr),
ret0 AS (SELECT m.month,
                (SELECT count(*) FROM fm WHERE fm.first_month + INTERVAL 1 MONTH = m.month) AS cohort_size,
                (SELECT count(DISTINCT nl.customer_id) FROM nl JOIN fm USING (customer_id)
                 WHERE nl.month = m.month AND fm.first_month + INTERVAL 1 MONTH = m.month) AS retained
         FROM months m),
ret AS (SELECT month, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(retained AS BIGINT) AS retained,
               CASE WHEN cohort_size > 0 THEN retained / cohort_size END AS m1_retention FROM ret0),
fs AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, session_id,
              bool_or(event_type = 'view') AS v, bool_or(event_type = 'purchase') AS p
       FROM web_logs GROUP BY 1, 2),
fun0 AS (SELECT m.month, CAST(count(*) FILTER (WHERE v) AS BIGINT) AS view_sessions,
                CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchase_sessions
         FROM months m LEFT JOIN fs USING (month) GROUP BY 1),
fun AS (SELECT *, CASE WHEN view_sessions > 0 AND purchase_sessions > 0 THEN purchase_sessions / view_sessions END
          AS funnel_conversion FROM fun0)
"""

KPI_NET_REVENUE_SQL = "WITH " + LEDGER_CTE + KPI_CTE + "SELECT * FROM rev"

KPI_CHANNEL_AOV_SQL = "WITH " + LEDGER_CTE + KPI_CTE + "SELECT * FROM aov"

KPI_NEW_CUSTOMER_SHARE_SQL = "WITH " + LEDGER_CTE + KPI_CTE + "SELECT * FROM share"

KPI_M1_RETENTION_SQL = "WITH " + LEDGER_CTE + KPI_CTE + "SELECT * FROM ret"

KPI_FUNNEL_CONVERSION_SQL = "WITH " + LEDGER_CTE + KPI_CTE + "SELECT * FROM fun"

KPI_CHECKS_SQL = "WITH " + LEDGER_CTE + KPI_CTE + r""",
w AS (SELECT r.month, r.net_revenue, s.new_customer_share, t.m1_retention, f.funnel_conversion,
             (SELECT bool_or(aov IS NULL) FROM aov a WHERE a.month = r.month) AS any_null
      FROM rev r JOIN share s USING (month) JOIN ret t USING (month) JOIN fun f USING (month))
SELECT month, 'net_revenue_non_negative' AS check_name, CAST(net_revenue AS DOUBLE) AS value,
       net_revenue >= 0 AS passed FROM w
UNION ALL SELECT month, 'channel_aov_not_null', NULL, NOT coalesce(any_null, false) FROM w
UNION ALL SELECT month, 'new_customer_share_in_range', new_customer_share,
                 coalesce(new_customer_share BETWEEN 0 AND 1, false) FROM w
UNION ALL SELECT month, 'm1_retention_in_range', m1_retention, coalesce(m1_retention BETWEEN 0 AND 1, true) FROM w
UNION ALL SELECT month, 'funnel_conversion_in_range', funnel_conversion,
                 coalesce(funnel_conversion BETWEEN 0 AND 1, true) FROM w
"""

MONTHLY_KPI_REPORT_SQL = "WITH " + LEDGER_CTE + KPI_CTE + r""",
am AS (SELECT month, map_from_entries(list((channel, aov))) AS channel_aov FROM aov GROUP BY 1)
SELECT r.month, CAST(r.net_revenue AS DOUBLE) AS net_revenue,
       coalesce(am.channel_aov, MAP {}::MAP(VARCHAR, DOUBLE)) AS channel_aov,
       s.new_customer_share, t.m1_retention, f.funnel_conversion
FROM rev r LEFT JOIN am USING (month) JOIN share s USING (month) JOIN ret t USING (month) JOIN fun f USING (month)
"""
