"""Jobs of the adjusted comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import comparisons as Q
from tillroll.operators.ledger import order_facts
from tillroll.plans.common import RunOutput, report
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.sources import ShopData


def channel_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.channel_compare(ShopData(spark, data_dir).net_order_facts)


def channel_age_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band mix of app and web orders; logs the orders dropped for lack of a band."""
    shop = ShopData(spark, data_dir)
    report("orders without an age band", Q.unbanded_orders(shop.net_order_facts, shop.customers))
    return Q.channel_age_strata(shop.net_order_facts, shop.customers)


def channel_adjusted_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    orders = shop.net_order_facts
    return Q.channel_adjusted_aov(Q.channel_compare(orders), Q.channel_age_strata(orders, shop.customers))


def return_study_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.return_study_groups(ShopData(spark, data_dir).order_facts)


def return_repurchase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = ShopData(spark, data_dir).order_facts
    return Q.return_repurchase_effect(Q.return_study_groups(orders), orders)


def first_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.first_discount_effect(ShopData(spark, data_dir).ledger)


def comparative_analysis_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end adjusted comparisons: writes channel, return-study and first
    discount tables; returns the age-adjusted app order value."""
    shop = ShopData(spark, data_dir)
    out = RunOutput(spark, "comparative_analysis", output_dir)
    ledger = out.write(shop.ledger, "ledger_lines")
    facts = out.write(order_facts(ledger), "order_facts")
    net_orders = facts.where("is_net")
    stored = out.write_many({
        "channel_compare": Q.channel_compare(net_orders),
        "channel_age_strata": Q.channel_age_strata(net_orders, shop.customers),
        "return_study_groups": lambda: Q.return_study_groups(facts),
        "first_discount_effect": Q.first_discount_effect(ledger),
    })
    out.write(Q.return_repurchase_effect(stored["return_study_groups"], facts), "return_repurchase_effect")
    return Q.channel_adjusted_aov(stored["channel_compare"], stored["channel_age_strata"])


# Reference SQL (DuckDB dialect).

FACTS_CTE = r""",
facts AS (SELECT order_id, customer_id, order_datetime, channel, status, is_net, sum(line_amount) AS order_amount
          FROM ledger GROUP BY ALL),
nfa AS (SELECT * FROM facts WHERE is_net AND channel IN ('app', 'web'))
"""

CHANNEL_COMPARE_CTE = r""",
cmp AS (
  SELECT channel, avg(CAST(order_amount AS DOUBLE)) AS aov, count(*) AS orders,
         (SELECT avg(n) FROM (SELECT count(*) AS n FROM nfa x WHERE x.channel = nfa.channel GROUP BY customer_id))
           AS orders_per_customer
  FROM nfa GROUP BY channel)
"""

STRATA_CTE = r""",
ages AS (SELECT customer_id, 2024 - year(max(birth_date)) AS age FROM shop_customers GROUP BY 1),
bo AS (SELECT nfa.*, CASE WHEN age > 0 AND age <= 19 THEN '0-19' WHEN age > 19 AND age <= 29 THEN '20-29'
                          WHEN age > 29 AND age <= 39 THEN '30-39' WHEN age > 39 AND age <= 49 THEN '40-49'
                          WHEN age > 49 AND age <= 59 THEN '50-59' WHEN age > 59 AND age <= 200 THEN '60+' END AS age_band
       FROM nfa LEFT JOIN ages USING (customer_id)),
cells AS (SELECT channel, age_band, count(*) AS orders, avg(CAST(order_amount AS DOUBLE)) AS aov
          FROM bo WHERE age_band IS NOT NULL GROUP BY 1, 2),
strata AS (SELECT channel, age_band, orders, orders / sum(orders) OVER (PARTITION BY channel) AS share, aov FROM cells)
"""

CHANNEL_COMPARE_SQL = "WITH " + LEDGER_CTE + FACTS_CTE + CHANNEL_COMPARE_CTE + "SELECT * FROM cmp"

CHANNEL_AGE_STRATA_SQL = "WITH " + LEDGER_CTE + FACTS_CTE + STRATA_CTE + "SELECT * FROM strata"

CHANNEL_ADJUSTED_AOV_SQL = "WITH " + LEDGER_CTE + FACTS_CTE + CHANNEL_COMPARE_CTE + STRATA_CTE + r""",
raw AS (SELECT max(aov) FILTER (WHERE channel = 'app') AS raw_app_aov,
               max(aov) FILTER (WHERE channel = 'web') AS web_aov FROM cmp),
adj AS (SELECT coalesce(sum(a.aov * w.share), 0.0) AS adjusted_app_aov,
               coalesce(sum(w.share) FILTER (WHERE a.aov IS NOT NULL), 0.0) AS covered_weight
        FROM (SELECT * FROM strata WHERE channel = 'web') w
        LEFT JOIN (SELECT * FROM strata WHERE channel = 'app') a USING (age_band))
SELECT raw_app_aov, web_aov, adjusted_app_aov, covered_weight,
       (raw_app_aov - web_aov > 0) <> (adjusted_app_aov - web_aov > 0) AS reversal
FROM raw, adj
"""

COMPARATIVE_ANALYSIS_JOB_SQL = CHANNEL_ADJUSTED_AOV_SQL

STUDY_CTE = r""",
win AS (SELECT * FROM facts WHERE order_datetime >= TIMESTAMP '2024-01-01' AND order_datetime < TIMESTAMP '2024-05-01'),
ex AS (SELECT customer_id, min(order_datetime) AS index_time, 'exposed' AS study_group
       FROM win WHERE status = 'returned' GROUP BY 1),
ct AS (SELECT customer_id, arg_min(order_datetime, md5('42:' || CAST(order_id AS VARCHAR))) AS index_time,
              'control' AS study_group
       FROM win WHERE status = 'delivered' AND customer_id NOT IN (SELECT customer_id FROM ex) GROUP BY 1),
grp AS (SELECT * FROM ex UNION ALL SELECT * FROM ct),
gp AS (SELECT g.*, (SELECT count(*) FROM facts f WHERE f.customer_id = g.customer_id
                    AND f.order_datetime < g.index_time) AS prior_orders FROM grp g),
gpos AS (SELECT *, row_number() OVER (ORDER BY prior_orders, customer_id) - 1 AS p, count(*) OVER () AS n FROM gp),
groups AS (SELECT customer_id, study_group, index_time, CAST(prior_orders AS BIGINT) AS prior_orders,
                  ['low', 'mid', 'high'][CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(p * 3 / (n - 1)) AS INT)) END]
                    AS stratum FROM gpos)
"""

RETURN_STUDY_GROUPS_SQL = "WITH " + LEDGER_CTE + FACTS_CTE + STUDY_CTE + "SELECT * FROM groups"

RETURN_REPURCHASE_EFFECT_SQL = "WITH " + LEDGER_CTE + FACTS_CTE + STUDY_CTE + r""",
rep AS (SELECT g.*, EXISTS (SELECT 1 FROM facts f WHERE f.customer_id = g.customer_id
          AND floor(date_diff('microsecond', g.index_time, f.order_datetime) / 86400000000) BETWEEN 1 AND 60) AS r
        FROM groups g),
allx AS (SELECT stratum, study_group, r FROM rep UNION ALL SELECT 'all', study_group, r FROM rep)
SELECT stratum, study_group, count(*) AS customers, count(*) FILTER (WHERE r) AS repurchasers,
       count(*) FILTER (WHERE r) / count(*) AS repurchase_rate
FROM allx GROUP BY 1, 2
"""

FIRST_DISCOUNT_EFFECT_SQL = "WITH " + LEDGER_CTE + r""",
po AS (SELECT customer_id, order_id, order_datetime, sum(discount * quantity) AS dq, sum(quantity) AS q,
              avg(discount) AS plain, bool_or(discount > 0) AS anyd FROM ledger GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime, order_id) AS k FROM po),
f AS (SELECT customer_id, order_id AS first_id, order_datetime AS first_time,
             CASE WHEN (CASE WHEN q > 0 THEN dq = 0 ELSE plain = 0 END) THEN 'none'
                  WHEN (CASE WHEN q > 0 THEN dq <= 0.10 * q ELSE plain <= 0.10 END) THEN 'low' ELSE 'high' END AS band
      FROM rk WHERE k = 1 AND order_datetime >= TIMESTAMP '2024-01-01' AND order_datetime < TIMESTAMP '2024-04-01'),
lt AS (SELECT f.customer_id,
              bool_or(floor(date_diff('microsecond', f.first_time, r.order_datetime) / 86400000000) BETWEEN 1 AND 90)
                AS rep,
              avg(CASE WHEN r.anyd THEN 1.0 ELSE 0.0 END) AS use
       FROM f JOIN rk r ON r.customer_id = f.customer_id AND r.k > 1 GROUP BY 1),
per AS (SELECT f.band, coalesce(lt.rep, false) AS rep, lt.use FROM f LEFT JOIN lt USING (customer_id))
SELECT band, count(*) AS customers, avg(CASE WHEN rep THEN 1.0 ELSE 0.0 END) AS repurchase_rate,
       avg(use) FILTER (WHERE rep) AS mean_discount_use
FROM per GROUP BY 1
"""
