"""Customer lifetime value, cohort value curves, churn thresholds and a churn
risk scorecard.

Distribution statistics of money (LTV, spend) use exact quantiles by global
position, because the number of distinct values grows with the number of
customers. Day counts and order counts have small domains and use Spark's
exact ``percentile`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.facts import stored_facts
from tillroll.functions.positions import exact_quantiles, small_percentiles, with_position
from tillroll.functions.sequence import with_previous_time
from tillroll.functions.time import (
    date_literal, elapsed_days, month_start, months_between_starts, ts_literal,
)
from tillroll.operators.ledger import AMOUNT

REFERENCE_TIME = "2024-07-01 00:00:00"
ACQUISITION_DAYS = 90
ACQUISITION_CUTOFF = "2024-06-30 00:00:00"
FIXED_THRESHOLDS = (60, 90, 120)
RECENCY_CUTOFF = 45.0
VISIT_SINCE = "2024-06-01 00:00:00"
TOP_SHARE = 0.1


def customer_ltv(net_margin: DataFrame) -> DataFrame:
    """Realised revenue and margin per buyer (unknown costs count as 0 margin)."""
    return (net_margin.groupBy("customer_id")
            .agg(F.sum("line_amount").cast(AMOUNT).alias("revenue_ltv"),
                 F.coalesce(F.sum("margin"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("margin_ltv")))


def _distribution(ltv: DataFrame, column: str, measure: str) -> DataFrame:
    q = exact_quantiles(ltv, column, {"median": 0.5, "p90": 0.9, "p99": 0.99})
    mean = ltv.agg(F.avg(F.col(column).cast("double")).alias("mean"))
    return (mean.crossJoin(q)
            .select(F.lit(measure).alias("measure"), "mean", "median", "p90", "p99",
                    F.when(F.col("median") != 0, F.col("mean") / F.col("median") - 1).alias("mean_over_median")))


def ltv_distribution(ltv: DataFrame) -> DataFrame:
    """Mean, median, P90, P99 of revenue and margin LTV over all buyers."""
    return _distribution(ltv, "revenue_ltv", "revenue").unionByName(_distribution(ltv, "margin_ltv", "margin"))


def ltv_concentration(ltv: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Revenue share of the top ``floor(share x n)`` buyers."""
    n = ltv.agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue_ltv").alias("_total"))
    ranked = with_position(ltv.select("customer_id", "revenue_ltv"),
                           [F.col("revenue_ltv").desc(), F.col("customer_id").asc()], "_p")
    k = F.floor(F.col("customers") * F.lit(share)).cast("bigint")
    top = (ranked.crossJoin(F.broadcast(n)).where(F.col("_p") < k)
           .agg(F.sum("revenue_ltv").alias("_top")))
    return (n.crossJoin(top)
            .select("customers", k.alias("top_customers"),
                    F.when(k == 0, F.lit(0.0))
                    .otherwise(F.try_divide(F.col("_top").cast("double"), F.col("_total").cast("double")))
                    .alias("top_share")))


def cohort_ltv_curve(net_margin: DataFrame) -> DataFrame:
    """Revenue and margin per cohort member by month offset, with running sums."""
    monthly = (net_margin.groupBy("customer_id", month_start(F.col("order_datetime")).alias("month"))
               .agg(F.sum("line_amount").alias("rev"), F.sum("margin").alias("mar")))
    cohort = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (monthly.join(cohort, "customer_id")
             .groupBy("cohort_month",
                      months_between_starts(F.col("month"), F.col("cohort_month")).alias("month_offset"))
             .agg(F.sum("rev").alias("rev"), F.coalesce(F.sum("mar"), F.lit(0)).alias("mar")))
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    per = (cells.join(sizes, "cohort_month")
           .select("cohort_month", "month_offset", "cohort_size",
                   (F.col("rev").cast("double") / F.col("cohort_size")).alias("revenue_per_member"),
                   (F.col("mar").cast("double") / F.col("cohort_size")).alias("margin_per_member")))
    return (per.withColumn("cum_revenue_per_member", F.sum("revenue_per_member").over(w))
            .withColumn("cum_margin_per_member", F.sum("margin_per_member").over(w)))


def acquisition_cost_cap(net_margin: DataFrame, days: int = ACQUISITION_DAYS,
                         cutoff: str = ACQUISITION_CUTOFF) -> DataFrame:
    """Mean margin of a new customer's first ``days`` days, over eligible customers."""
    first = net_margin.groupBy("customer_id").agg(F.min("order_datetime").alias("first_time"))
    eligible = (first.withColumn("eligible", (F.col("first_time") + F.expr(f"INTERVAL {days} DAYS"))
                                 <= ts_literal(cutoff)))
    eligible = stored_facts(eligible, "new_customers")
    window = (net_margin.join(eligible.where("eligible"), "customer_id")
              .where(elapsed_days(F.col("first_time"), F.col("order_datetime")) <= days)
              .groupBy("customer_id").agg(F.coalesce(F.sum("margin"), F.lit(0)).alias("m90")))
    per = eligible.join(window, "customer_id", "left")
    return per.agg(
        F.avg(F.when(F.col("eligible"), F.coalesce(F.col("m90"), F.lit(0)).cast("double")))
        .alias("mean_margin_90d"),
        F.count_if("eligible").alias("eligible_customers"),
        F.count_if(~F.col("eligible")).alias("excluded_customers"))


def order_gaps(orders: DataFrame) -> DataFrame:
    """Per order after a customer's first: whole days since the previous order.

    ``orders`` holds distinct (customer_id, order_id, order_datetime).
    """
    prev = with_previous_time(orders, "customer_id", "order_datetime", "order_id", "_prev")
    return (prev.where(F.col("_prev").isNotNull())
            .select("customer_id", "order_id", elapsed_days(F.col("_prev"), F.col("order_datetime")).alias("gap")))


def net_orders(net: DataFrame) -> DataFrame:
    return net.select("customer_id", "order_id", "order_datetime").distinct()


def repurchase_gaps(net: DataFrame) -> DataFrame:
    """Pooled gaps between consecutive net orders: count, P75, P90; one-order customers."""
    orders = net_orders(net)
    gaps = order_gaps(orders)
    stats = gaps.agg(F.count(F.lit(1)).alias("gaps"))
    q = small_percentiles(gaps, "gap", {"p75_gap": 0.75, "p90_gap": 0.9})
    singles = (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") == 1).alias("single_order_customers")))
    return stats.crossJoin(q).crossJoin(singles)


def buyer_recency(net: DataFrame, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Per buyer: whole days from the last net order to the reference time."""
    return (net.groupBy("customer_id").agg(F.max("order_datetime").alias("last"))
            .select("customer_id", elapsed_days(F.col("last"), ts_literal(reference_time)).alias("recency")))


def churn_sensitivity(net: DataFrame, gaps: DataFrame, fixed: tuple[int, ...] = FIXED_THRESHOLDS,
                      reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Share of buyers whose recency exceeds each candidate threshold.

    ``gaps`` is the one-row result of ``repurchase_gaps``; its P75 and P90
    (integer parts) join the fixed thresholds.
    """
    candidates = gaps.select(F.explode(F.array(
        *[F.lit(t) for t in fixed],
        F.floor("p75_gap").cast("int"), F.floor("p90_gap").cast("int"))).alias("threshold_days"))
    thresholds = candidates.where(F.col("threshold_days").isNotNull()).distinct()
    histogram = buyer_recency(net, reference_time).groupBy("recency").agg(F.count(F.lit(1)).alias("n"))
    total = histogram.agg(F.sum("n").alias("_buyers"))
    return (histogram.crossJoin(F.broadcast(thresholds))
            .groupBy("threshold_days")
            .agg(F.sum(F.when(F.col("recency") > F.col("threshold_days"), F.col("n")).otherwise(0))
                 .cast("bigint").alias("churned_customers"))
            .crossJoin(F.broadcast(total))
            .select(F.col("threshold_days").cast("int"), "churned_customers",
                    F.try_divide(F.col("churned_customers").cast("double"), F.col("_buyers").cast("double"))
                    .alias("churned_share")))


def _summary(values: DataFrame, column: str, measure: str) -> DataFrame:
    v = F.col(column).cast("double")
    return values.agg(
        F.lit(measure).alias("measure"), F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"), F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"), F.max(v).alias("max"))


def churn_calendar(valid_orders: DataFrame, reference_date: str = "2024-07-01") -> DataFrame:
    """Gap and calendar-day recency summaries on order headers, with an alert line."""
    orders = valid_orders.select("customer_id", "order_id", "order_datetime").distinct()
    gaps = order_gaps(orders)
    recency = (orders.groupBy("customer_id").agg(F.max("order_datetime").alias("last"))
               .select(F.datediff(date_literal(reference_date), F.to_date("last")).alias("recency_days")))
    gap_row = (_summary(gaps, "gap", "gap_days")
               .withColumn("alert_line", F.bround(F.col("p75"), -1).cast("bigint"))
               .withColumn("censored_customers", F.lit(None).cast("bigint")))
    censored = recency.agg(F.count_if(F.col("recency_days") <= 30).alias("censored_customers"))
    rec_row = (_summary(recency, "recency_days", "recency_days").crossJoin(censored)
               .select("measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                       F.lit(None).cast("bigint").alias("alert_line"), "censored_customers"))
    return gap_row.unionByName(rec_row)


def churn_scorecard(net: DataFrame, web_logs: DataFrame, reference_time: str = REFERENCE_TIME,
                    recency_cutoff: float = RECENCY_CUTOFF, visit_since: str = VISIT_SINCE) -> DataFrame:
    """Churn risk of every buyer from recency, frequency and recent visits."""
    orders = (net.groupBy("customer_id", "order_id", "order_datetime")
              .agg(F.sum("line_amount").alias("amt")))
    buyers = (orders.groupBy("customer_id")
              .agg(F.max("order_datetime").alias("last"), F.count(F.lit(1)).alias("frequency"),
                   F.sum("amt").cast(AMOUNT).alias("value"))
              .withColumn("recency", elapsed_days(F.col("last"), ts_literal(reference_time))))
    fq = small_percentiles(buyers, "frequency", {"_q33": 0.33, "_q66": 0.66})
    med = exact_quantiles(buyers, "value", {"_median": 0.5})
    visitors = (web_logs.where((F.col("event_time") >= ts_literal(visit_since)) & F.col("customer_id").isNotNull())
                .select("customer_id").distinct().withColumn("_visited", F.lit(True)))
    r_pts = (F.when(F.col("recency") <= recency_cutoff / 2, 2)
             .when(F.col("recency") <= recency_cutoff, 1).otherwise(0))
    f_pts = F.when(F.col("frequency") >= F.col("_q66"), 2).when(F.col("frequency") >= F.col("_q33"), 1).otherwise(0)
    v_pts = F.when(F.col("_visited"), 2).otherwise(0)
    scored = (buyers.crossJoin(F.broadcast(fq)).crossJoin(F.broadcast(med))
              .join(visitors, "customer_id", "left")
              .select("customer_id", "recency", "frequency", "value",
                      r_pts.cast("int").alias("recency_points"), f_pts.cast("int").alias("frequency_points"),
                      v_pts.cast("int").alias("visit_points"),
                      (F.col("value").cast("double") >= F.col("_median")).alias("high_value")))
    risk = (6 - F.col("recency_points") - F.col("frequency_points") - F.col("visit_points")).cast("int")
    return (scored.withColumn("risk_score", risk)
            .select("customer_id", "recency", "frequency", "value", "recency_points", "frequency_points",
                    "visit_points", "risk_score", (F.col("risk_score") >= 4).alias("high_risk"),
                    F.coalesce(F.col("high_value"), F.lit(False)).alias("high_value")))


def risk_value_counts(scorecard: DataFrame) -> DataFrame:
    """One row with the customers of every combination of high_risk and high_value."""
    return scorecard.agg(*[F.count_if((F.col("high_risk") == risk) & (F.col("high_value") == value)).alias(name) for name, risk, value in (
        ("high_risk_high_value", True, True), ("high_risk_low_value", True, False),
        ("low_risk_high_value", False, True), ("low_risk_low_value", False, False))])


def churn_priority(scorecard: DataFrame) -> DataFrame:
    """High-risk, high-value customers ranked by value, with the annualised loss."""
    chosen = scorecard.where(F.col("high_risk") & F.col("high_value")).select("customer_id", "value", "risk_score")
    loss = chosen.agg((F.coalesce(F.sum("value"), F.lit(0)) * 2).cast(AMOUNT).alias("annualized_loss"))
    ranked = with_position(chosen, [F.col("value").desc(), F.col("customer_id").asc()], "_p")
    return (ranked.crossJoin(F.broadcast(loss))
            .select((F.col("_p") + 1).cast("int").alias("rank"), "customer_id", "value", "risk_score",
                    "annualized_loss"))

