"""Jobs of the order summaries, pivots, demographics and join audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import demographics as G
from tillroll.operators import summaries as S
from tillroll.plans.common import report
from tillroll.plans.ledger import LEDGER_CTE
from tillroll.plans.portfolio import CATALOGUE_CTE
from tillroll.sources import ShopData


def channel_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.channel_status_counts(ShopData(spark, data_dir).period_orders)


def channel_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.channel_cancel_rates(ShopData(spark, data_dir).period_orders)


def category_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    margins = ShopData(spark, data_dir).ledger_margin
    return S.pivot_with_totals(margins.where("category IS NOT NULL"), "category", "channel")


def top_channel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_channel_by_category(ShopData(spark, data_dir).ledger_margin)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.age_bands(ShopData(spark, data_dir).customers)


def age_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.age_gender_crosstab(ShopData(spark, data_dir).customers)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines of master customers with category, gender and age; reports
    the row counts before and after attaching the master."""
    shop = ShopData(spark, data_dir)
    report("ledger lines before and after attaching the master", G.enrichment_counts(shop.ledger, shop.customers))
    return G.enriched_lines(shop.ledger, shop.clean_products, shop.customers)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return S.join_loss_audit(shop.ledger, shop.customers)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return S.join_fanout_audit(shop.ledger, shop.customers)


def category_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    return G.category_age_mix(G.enriched_lines(shop.ledger, shop.clean_products, shop.customers))


def gender_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopData(spark, data_dir)
    enriched = G.enriched_lines(shop.ledger, shop.clean_products, shop.customers)
    return S.pivot_with_totals(enriched.where("gender IS NOT NULL"), "gender", "channel")


def monthly_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_line_summary(ShopData(spark, data_dir).ledger)


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.order_value_histogram(ShopData(spark, data_dir).net_order_facts)


def channel_status_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.channel_status_sales(ShopData(spark, data_dir).ledger)


def month_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.month_channel_pivot(ShopData(spark, data_dir).net)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_customers(ShopData(spark, data_dir).net)


def repeat_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.repeat_rate_by_channel(ShopData(spark, data_dir).net)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.channel_summary(ShopData(spark, data_dir).net)


def customer_age_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.customer_age_position(ShopData(spark, data_dir).customers)


def age_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.age_extremes(ShopData(spark, data_dir).customers)


# Reference SQL (DuckDB dialect).

CHANNEL_STATUS_COUNTS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT channel, status, count(*) AS orders FROM orders_p GROUP BY 1, 2
"""

CHANNEL_CANCEL_RATES_SQL = "WITH " + LEDGER_CTE + r""",
p AS (SELECT channel, count(*) FILTER (WHERE status = 'delivered') AS delivered,
             count(*) FILTER (WHERE status = 'shipped') AS shipped, count(*) FILTER (WHERE status = 'pending') AS pending,
             count(*) FILTER (WHERE status = 'canceled') AS canceled,
             count(*) FILTER (WHERE status = 'returned') AS returned, count(*) AS total
      FROM orders_p GROUP BY 1),
r AS (SELECT *, canceled / total AS cancel_rate, returned / total AS return_rate FROM p),
t AS (SELECT arg_min(channel, (-cancel_rate, channel)) AS top FROM r)
SELECT channel, delivered, shipped, pending, canceled, returned, total, cancel_rate, return_rate,
       channel = top AS highest_cancel FROM r, t
"""

PIVOT_TEMPLATE = r""",
src AS ({source}),
cells AS (SELECT {row}, {col}, sum(line_amount) AS v FROM src GROUP BY 1, 2),
grid AS (SELECT r.{row}, c.{col} FROM (SELECT DISTINCT {row} FROM cells) r, (SELECT DISTINCT {col} FROM cells) c),
full_ AS (SELECT g.{row}, g.{col}, coalesce(v, 0) AS v FROM grid g LEFT JOIN cells USING ({row}, {col}))
SELECT {row}, {col}, CAST(sum(v) AS DECIMAL(38,4)) AS revenue FROM full_ GROUP BY CUBE ({row}, {col})
"""

CATEGORY_CHANNEL_PIVOT_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + PIVOT_TEMPLATE.format(
    source="SELECT * FROM margins WHERE category IS NOT NULL", row="category", col="channel")

TOP_CHANNEL_BY_CATEGORY_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + r""",
cells AS (SELECT category, channel, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue
          FROM margins WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT category, arg_min(channel, (-revenue, channel)) AS top_channel, max(revenue) AS revenue FROM cells GROUP BY 1
"""

PROFILE_CTE = r""",
prof AS (SELECT customer_id, max(gender) AS gender, CAST(2024 - year(max(birth_date)) AS INT) AS age
         FROM shop_customers GROUP BY 1),
bands AS (SELECT * FROM (VALUES (1, '0-29'), (2, '30-49'), (3, '50-100')) t(band_order, age_band)),
bp AS (SELECT p.*, CASE WHEN age > 0 AND age <= 29 THEN 1 WHEN age > 29 AND age <= 49 THEN 2
                        WHEN age > 49 AND age <= 100 THEN 3 END AS band_order FROM prof p),
bp2 AS (SELECT bp.customer_id, bp.gender, bp.age, bp.band_order, b.age_band FROM bp LEFT JOIN bands b USING (band_order))
"""

AGE_BANDS_SQL = "WITH " + PROFILE_CTE.lstrip(",") + r"""
SELECT b.band_order, b.age_band, CAST(count(bp2.customer_id) AS BIGINT) AS customers
FROM bands b LEFT JOIN bp2 USING (band_order) GROUP BY 1, 2
"""

AGE_GENDER_CROSSTAB_SQL = "WITH " + PROFILE_CTE.lstrip(",") + r""",
ppl AS (SELECT * FROM bp2 WHERE age_band IS NOT NULL AND gender IS NOT NULL),
cells AS (SELECT age_band, gender, count(*) AS n FROM ppl GROUP BY 1, 2),
grid AS (SELECT b.age_band, g.gender FROM bands b, (SELECT DISTINCT gender FROM cells) g),
f AS (SELECT g.age_band, g.gender, CAST(coalesce(n, 0) AS BIGINT) AS customers FROM grid g LEFT JOIN cells USING (age_band, gender))
SELECT age_band, gender, customers,
       round_even(CASE WHEN sum(customers) OVER (PARTITION BY gender) <> 0
                  THEN customers / sum(customers) OVER (PARTITION BY gender) END, 3) AS share_of_gender,
       round_even(CASE WHEN sum(customers) OVER (PARTITION BY age_band) <> 0
                  THEN customers / sum(customers) OVER (PARTITION BY age_band) END, 3) AS share_of_band
FROM f
"""

ENRICHED_CTE = PROFILE_CTE + r""",
enr AS (SELECT l.order_item_id, l.order_id, l.customer_id, l.order_datetime, l.channel, l.status, l.line_amount,
               l.is_net, c.category, p.gender, p.age
        FROM ledger l JOIN prof p USING (customer_id) LEFT JOIN catalogue c USING (product_id))
"""

ENRICHED_LINES_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + ENRICHED_CTE + "SELECT * FROM enr"

JOIN_LOSS_AUDIT_SQL = "WITH " + LEDGER_CTE + r""",
mr AS (SELECT customer_id, count(*) AS k FROM shop_customers GROUP BY 1),
x AS (SELECT count(*) AS lines, CAST(coalesce(sum(k), 0) AS BIGINT) AS inner_rows,
             count(*) FILTER (WHERE k IS NULL) AS unmatched_lines
      FROM ledger LEFT JOIN mr USING (customer_id))
SELECT lines, inner_rows, inner_rows + unmatched_lines AS left_rows, unmatched_lines,
       unmatched_lines / lines AS unmatched_share FROM x
"""

JOIN_FANOUT_AUDIT_SQL = "WITH " + LEDGER_CTE + r""",
mr AS (SELECT customer_id, count(*) AS k FROM shop_customers GROUP BY 1),
m AS (SELECT CAST(sum(k) AS BIGINT) AS master_rows, count(*) AS ids, count(*) FILTER (WHERE k >= 2) AS keys_with_repeats
      FROM mr),
j AS (SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS inflated_rows, count(*) AS deduplicated_rows
      FROM ledger JOIN mr USING (customer_id))
SELECT master_rows, master_rows - ids AS repeated_keys, keys_with_repeats, inflated_rows, deduplicated_rows,
       inflated_rows - deduplicated_rows AS extra_rows FROM m, j
"""

CATEGORY_AGE_MIX_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + ENRICHED_CTE + r""",
cl AS (SELECT category, CASE WHEN age > 0 AND age <= 29 THEN '0-29' WHEN age > 29 AND age <= 49 THEN '30-49'
                             WHEN age > 49 AND age <= 100 THEN '50-100' END AS age_band
       FROM enr WHERE category IS NOT NULL),
c AS (SELECT category, age_band, count(*) AS lines FROM cl WHERE age_band IS NOT NULL GROUP BY 1, 2)
SELECT category, age_band, lines, lines / sum(lines) OVER (PARTITION BY category) AS share FROM c
"""

GENDER_CHANNEL_PIVOT_SQL = "WITH " + LEDGER_CTE + CATALOGUE_CTE + ENRICHED_CTE + PIVOT_TEMPLATE.format(
    source="SELECT * FROM enr WHERE gender IS NOT NULL", row="gender", col="channel")

MONTHLY_LINE_SUMMARY_SQL = "WITH " + LEDGER_CTE + r"""
SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month,
       CAST(round_even(sum(line_amount), 0) AS DECIMAL(38,0)) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(round_even(sum(line_amount) / count(*), 0) AS DECIMAL(38,0)) AS mean_line_amount
FROM ledger GROUP BY 1
"""

ORDER_VALUE_HISTOGRAM_SQL = "WITH " + LEDGER_CTE + r""",
fo AS (SELECT order_id, sum(line_amount) AS amt FROM net GROUP BY 1),
b AS (SELECT CASE WHEN amt > 0 AND amt <= 50000 THEN 1 WHEN amt > 50000 AND amt <= 100000 THEN 2
                  WHEN amt > 100000 AND amt <= 200000 THEN 3 WHEN amt > 200000 THEN 4 END AS bin_order FROM fo),
bins AS (SELECT * FROM (VALUES (1, '(0, 50000]'), (2, '(50000, 100000]'), (3, '(100000, 200000]'),
                               (4, 'over 200000')) t(bin_order, bin_label)),
c AS (SELECT bins.bin_order, bin_label, CAST(count(b.bin_order) AS BIGINT) AS orders
      FROM bins LEFT JOIN b USING (bin_order) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(orders) OVER () <> 0 THEN 100.0 * orders / sum(orders) OVER () END AS percent FROM c
"""

CHANNEL_STATUS_SALES_SQL = "WITH " + LEDGER_CTE + r"""
SELECT channel, status, count(*) AS lines, CAST(round_even(sum(line_amount), 0) AS DECIMAL(38,0)) AS total_amount,
       CAST(round_even(sum(line_amount) / count(*), 0) AS DECIMAL(38,0)) AS mean_amount
FROM ledger GROUP BY 1, 2
"""

MONTH_CHANNEL_PIVOT_SQL = "WITH " + LEDGER_CTE + r""",
cells AS (SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, channel, sum(line_amount) AS v
          FROM net GROUP BY 1, 2),
grid AS (SELECT m.month, c.channel FROM (SELECT DISTINCT month FROM cells) m,
         (VALUES ('store'), ('web'), ('app')) c(channel))
SELECT g.month, g.channel, CAST(coalesce(v, 0) AS DECIMAL(38,4)) AS revenue FROM grid g LEFT JOIN cells USING (month, channel)
"""

TOP_CUSTOMERS_SQL = "WITH " + LEDGER_CTE + r""",
per AS (SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,4)) AS revenue, count(DISTINCT order_id) AS orders
        FROM net GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INT) AS rank, customer_id, revenue, orders,
       (SELECT avg(CAST(revenue AS DOUBLE)) FROM per) AS mean_revenue
FROM per ORDER BY rank LIMIT 10
"""

REPEAT_RATE_BY_CHANNEL_SQL = "WITH " + LEDGER_CTE + r""",
o AS (SELECT DISTINCT customer_id, order_id, order_datetime, channel FROM net),
per AS (SELECT customer_id, arg_min(channel, (order_datetime, order_id)) AS first_channel, count(*) AS n FROM o GROUP BY 1)
SELECT first_channel, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM per GROUP BY 1
"""

CHANNEL_SUMMARY_SQL = "WITH " + LEDGER_CTE + r""",
per AS (SELECT channel, count(DISTINCT order_id) AS orders, CAST(sum(line_amount) AS DOUBLE) AS revenue,
               count(DISTINCT customer_id) AS buyers FROM net GROUP BY 1),
b AS (SELECT arg_min(channel, (-revenue, channel)) AS best FROM per)
SELECT channel, orders, revenue, revenue / orders AS aov, buyers, revenue / sum(revenue) OVER () AS revenue_share,
       channel = best AS is_best
FROM per, b
"""

CUSTOMER_AGE_POSITION_SQL = "WITH " + PROFILE_CTE.lstrip(",") + r"""
SELECT customer_id, age, band_order, age_band,
       row_number() OVER (ORDER BY band_order ASC NULLS LAST, age DESC NULLS LAST, customer_id) - 1 AS position
FROM bp2
"""

AGE_EXTREMES_SQL = "WITH " + PROFILE_CTE.lstrip(",") + r""",
a AS (SELECT customer_id, age FROM prof WHERE age IS NOT NULL),
y AS (SELECT 'youngest' AS direction, CAST(row_number() OVER (ORDER BY age, customer_id) AS INT) AS rank, customer_id, age
      FROM a QUALIFY rank <= 5),
o AS (SELECT 'oldest' AS direction, CAST(row_number() OVER (ORDER BY age DESC, customer_id) AS INT) AS rank, customer_id, age
      FROM a QUALIFY rank <= 5)
SELECT * FROM y UNION ALL SELECT * FROM o
"""
