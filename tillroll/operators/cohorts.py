"""Cohort retention, 30-day second-purchase conversion and cohort comparisons.

A customer's first purchase is found with an aggregate (``min`` / ``min_by``),
which Spark combines map-side, rather than a window partitioned by customer,
so one very active account never lands whole in one task. Orders are joined back
to it as a stored table, which lets Spark split an account that dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.facts import stored_facts
from tillroll.functions.time import (
    elapsed_days, month_list, month_start, months_between_starts, ts_literal,
)

LAST_MONTH = "2024-06"
FIRST_MONTH = "2024-01"
SECOND_PURCHASE_CUTOFF = "2024-06-01 00:00:00"
CONVERSION_DAYS = 30
# Cohort name -> [start, end) of the first purchase time.
COHORTS = {
    "A": ("2024-01-01 00:00:00", "2024-03-01 00:00:00"),
    "B": ("2024-04-01 00:00:00", "2024-06-01 00:00:00"),
}
WINDOW_DAYS = 30


def retention_matrix(net: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Share of each first-purchase-month cohort active n months later.

    Cells past ``last_month`` are not observable and stay null; observable
    cells with no buyers are 0.
    """
    spark = net.sparkSession
    active = net.select("customer_id", month_start(F.col("order_datetime")).alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offsets = len(month_list(first_month, last_month))
    last = F.lit(f"{last_month}-01").cast("date")
    cells = (active.join(cohort, "customer_id")
             .withColumn("month_offset", months_between_starts(F.col("month"), F.col("cohort_month")))
             .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.crossJoin(F.broadcast(spark.range(offsets).select(F.col("id").cast("int").alias("month_offset"))))
    observable = F.add_months(F.col("cohort_month"), F.col("month_offset")) <= last
    return (grid.join(cells, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", "month_offset", "cohort_size", observable.alias("observable"),
                    F.when(observable, F.coalesce(F.col("active"), F.lit(0))).cast("bigint")
                    .alias("active_customers"))
            .withColumn("retention", F.when(F.col("observable"),
                                             F.col("active_customers") / F.col("cohort_size"))))


def first_and_second_orders(net: DataFrame) -> DataFrame:
    """Per customer: first order (id, time, channel) and the second order time.

    Orders are ordered by time, ties by order_id.
    """
    orders = net.select("customer_id", "order_id", "order_datetime", "channel").distinct()
    key = F.struct("order_datetime", "order_id")
    first = (orders.groupBy("customer_id")
             .agg(F.min_by(F.struct("order_id", "order_datetime", "channel"), key).alias("f"))
             .select("customer_id", F.col("f.order_id").alias("first_order_id"),
                     F.col("f.order_datetime").alias("first_order_time"),
                     F.col("f.channel").alias("first_channel")))
    first = stored_facts(first, "first_orders")
    later = (orders.join(first, "customer_id")
             .where(F.struct("order_datetime", "order_id")
                    > F.struct(F.col("first_order_time"), F.col("first_order_id")))
             .groupBy("customer_id").agg(F.min("order_datetime").alias("second_order_time")))
    return first.join(later, "customer_id", "left")


def second_purchase_facts(net: DataFrame, catalogue: DataFrame,
                          cutoff: str = SECOND_PURCHASE_CUTOFF, days: int = CONVERSION_DAYS) -> DataFrame:
    """New customers (first order before ``cutoff``): converted within ``days``?

    Adds the first order's channel, its modal category (most lines, ties to
    the smallest category; unknown products ignored) and discount use.
    """
    firsts = first_and_second_orders(net).where(F.col("first_order_time") < ts_literal(cutoff))
    first_lines = net.join(firsts.select(F.col("first_order_id").alias("order_id")), "order_id", "left_semi")
    discounted = first_lines.groupBy("order_id").agg(
        F.max(F.col("discount") > 0).alias("first_order_discounted"))
    per_cat = (first_lines.join(catalogue.select("product_id", "category"), "product_id", "inner")
               .where(F.col("category").isNotNull())
               .groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("n")))
    modal = per_cat.groupBy("order_id").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("first_category"))
    gap = elapsed_days(F.col("first_order_time"), F.col("second_order_time"))
    return (firsts.withColumn("gap_days", gap)
            .join(discounted.withColumnRenamed("order_id", "first_order_id"), "first_order_id", "left")
            .join(modal.withColumnRenamed("order_id", "first_order_id"), "first_order_id", "left")
            .select("customer_id", "first_order_id", "first_order_time", "gap_days",
                    F.coalesce(F.col("gap_days") <= days, F.lit(False)).alias("converted"),
                    "first_channel", "first_category",
                    F.coalesce(F.col("first_order_discounted"), F.lit(False)).alias("first_order_discounted")))


def late_starters(net: DataFrame, cutoff: str = SECOND_PURCHASE_CUTOFF) -> DataFrame:
    """Number of customers left out because their first order is on or after ``cutoff``."""
    first = net.groupBy("customer_id").agg(F.min("order_datetime").alias("t"))
    return first.agg(F.count_if(F.col("t") >= ts_literal(cutoff)).alias("excluded_customers"))


def second_purchase_rates(facts: DataFrame) -> DataFrame:
    """Conversion by first channel, first category and first-order discount."""
    dims = F.explode(F.array(
        F.struct(F.lit("first_channel").alias("dimension"), F.col("first_channel").alias("value")),
        F.struct(F.lit("first_category").alias("dimension"), F.col("first_category").alias("value")),
        F.struct(F.lit("first_order_discounted").alias("dimension"),
                 F.when(F.col("first_order_discounted"), "true").otherwise("false").alias("value")),
    ))
    rates = (facts.select("converted", dims.alias("d")).where(F.col("d.value").isNotNull())
             .groupBy("d.dimension", "d.value")
             .agg(F.count(F.lit(1)).alias("customers"), F.count_if("converted").alias("converted_customers"))
             .withColumn("conversion_rate", F.col("converted_customers") / F.col("customers")))
    worst = (rates.where(F.col("dimension") == "first_channel")
             .agg(F.min_by("value", F.struct("conversion_rate", "value")).alias("_worst")))
    return (rates.crossJoin(F.broadcast(worst))
            .select("dimension", "value", "customers", "converted_customers", "conversion_rate",
                    F.coalesce((F.col("dimension") == "first_channel") & (F.col("value") == F.col("_worst")),
                               F.lit(False)).alias("is_worst_channel")))


def _cohort_of(first_time: Column, cohorts: dict[str, tuple[str, str]]) -> Column:
    expr = None
    for name, (start, end) in cohorts.items():
        cond = (first_time >= ts_literal(start)) & (first_time < ts_literal(end))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def cohort_orders(net: DataFrame, cohorts: dict[str, tuple[str, str]] = COHORTS) -> DataFrame:
    """Net orders of customers in the comparison cohorts, with days since first purchase.

    ``cohorts`` has the range of first purchase times of cohorts A and B.
    """
    orders = (net.groupBy("customer_id", "order_id", "order_datetime", "channel")
              .agg(F.sum("line_amount").alias("order_amount")))
    first = (orders.groupBy("customer_id").agg(F.min("order_datetime").alias("first_time"))
             .withColumn("cohort", _cohort_of(F.col("first_time"), cohorts)).where(F.col("cohort").isNotNull()))
    return (orders.join(stored_facts(first, "cohorts"), "customer_id")
            .withColumn("days", elapsed_days(F.col("first_time"), F.col("order_datetime"))))


def _in_window(days: int = WINDOW_DAYS):
    return (F.col("days") >= 0) & (F.col("days") <= days)


def _relative(per_cohort: DataFrame, measure: str) -> DataFrame:
    ratio = per_cohort.agg(
        (F.try_divide(F.max(F.when(F.col("cohort") == "B", F.col(measure))),
                      F.max(F.when(F.col("cohort") == "A", F.col(measure)))) - 1).alias("relative_change"))
    return ratio.withColumn(
        "verdict",
        F.when(F.col("relative_change").isNull(), F.lit(None))
        .when(F.abs("relative_change") < 0.10, "unchanged")
        .when(F.col("relative_change") > 0, "improved").otherwise("worse"))


def cohort_quality_fixed(net: DataFrame, days: int = WINDOW_DAYS,
                         cohorts: dict[str, tuple[str, str]] = COHORTS) -> DataFrame:
    """Cohorts A and B compared over the same first ``days`` days after first purchase."""
    window = cohort_orders(net, cohorts).where(_in_window(days))
    per_customer = (window.groupBy("cohort", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("rev")))
    customers = per_customer.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("rev").cast("double").alias("revenue"),
        F.avg((F.col("n") >= 2).cast("double")).alias("repeat_share"))
    aov = window.groupBy("cohort").agg(F.avg(F.col("order_amount").cast("double")).alias("aov"))
    per = (customers.join(aov, "cohort")
           .withColumn("revenue_per_customer", F.col("revenue") / F.col("customers")))
    return (per.crossJoin(F.broadcast(_relative(per, "revenue_per_customer")))
            .select("cohort", "customers", "revenue", "revenue_per_customer", "repeat_share", "aov",
                    "relative_change", "verdict"))


def cohort_quality_unbounded(net: DataFrame, cohorts: dict[str, tuple[str, str]] = COHORTS) -> DataFrame:
    """The same cohorts over all observed time."""
    per_customer = (cohort_orders(net, cohorts).groupBy("cohort", "customer_id")
                    .agg(F.sum("order_amount").alias("rev")))
    return (per_customer.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("rev").cast("double").alias("revenue"))
            .withColumn("revenue_per_customer", F.col("revenue") / F.col("customers")))


def cohort_channel_strata(net: DataFrame, days: int = WINDOW_DAYS,
                          cohorts: dict[str, tuple[str, str]] = COHORTS) -> DataFrame:
    """Mean window order amount per order channel and cohort."""
    return (cohort_orders(net, cohorts).where(_in_window(days))
            .groupBy("channel", "cohort")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("order_amount").cast("double")).alias("mean_order_amount")))

