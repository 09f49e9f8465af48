"""Monthly marketing KPIs, their invariant checks and the filed report.

All KPIs of all reporting months are computed in one plan per KPI (grouped by
month) instead of one run per month, and the log is filtered on event time so
that Parquet statistics skip row groups outside the reporting months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import month_list, month_start, ts_literal
from tillroll.operators.ledger import AMOUNT

REPORT_FIRST, REPORT_LAST = "2024-01", "2024-06"
CHECK_NAMES = ["net_revenue_non_negative", "channel_aov_not_null", "new_customer_share_in_range",
               "m1_retention_in_range", "funnel_conversion_in_range"]


class KpiCheckFailed(RuntimeError):
    """A KPI invariant failed in strict mode."""


def report_months(spark: SparkSession, first: str = REPORT_FIRST, last: str = REPORT_LAST) -> DataFrame:
    """The reporting months as first-of-month dates (a calendar-sized table)."""
    return spark.createDataFrame([(m,) for m in month_list(first, last)], "m string").select(
        F.col("m").cast("date").alias("month"))


def _month(ts: str = "order_datetime") -> Column:
    return month_start(F.col(ts))


def kpi_net_revenue(net: DataFrame, months: DataFrame) -> DataFrame:
    per = net.groupBy(_month().alias("month")).agg(F.sum("line_amount").alias("rev"))
    return (F.broadcast(months).join(per, "month", "left")
            .select("month", F.coalesce(F.col("rev"), F.lit(0)).cast(AMOUNT).alias("net_revenue")))


def kpi_channel_aov(net: DataFrame, months: DataFrame) -> DataFrame:
    orders = (net.groupBy(_month().alias("month"), "channel", "order_id")
              .agg(F.sum("line_amount").alias("total")))
    return (orders.join(F.broadcast(months), "month", "left_semi")
            .groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(F.col("total").cast("double")).alias("aov")))


def _first_months(net: DataFrame) -> DataFrame:
    return net.groupBy("customer_id").agg(F.min(_month()).alias("first_month"))


def kpi_new_customer_share(net: DataFrame, months: DataFrame) -> DataFrame:
    per = (net.groupBy("customer_id", _month().alias("month")).agg(F.sum("line_amount").alias("rev"))
           .join(_first_months(net), "customer_id")
           .groupBy("month")
           .agg(F.sum("rev").alias("month_revenue"),
                F.sum(F.when(F.col("first_month") == F.col("month"), F.col("rev"))).alias("new_revenue")))
    zero = F.lit(0).cast(AMOUNT)
    joined = F.broadcast(months).join(per, "month", "left").select(
        "month", F.coalesce(F.col("month_revenue"), zero).cast(AMOUNT).alias("month_revenue"),
        F.coalesce(F.col("new_revenue"), zero).cast(AMOUNT).alias("new_revenue"))
    return joined.withColumn("new_customer_share", F.when(
        F.col("month_revenue") != 0, F.col("new_revenue").cast("double") / F.col("month_revenue").cast("double")))


def kpi_m1_retention(net: DataFrame, months: DataFrame) -> DataFrame:
    active = net.select("customer_id", _month().alias("month")).distinct()
    firsts = _first_months(net)
    cohort = firsts.groupBy(F.add_months("first_month", 1).alias("month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (active.join(firsts, "customer_id")
                .where(F.add_months("first_month", 1) == F.col("month"))
                .groupBy("month").agg(F.count(F.lit(1)).alias("retained")))
    out = (F.broadcast(months).join(cohort, "month", "left").join(retained, "month", "left")
           .select("month", F.coalesce(F.col("cohort_size"), F.lit(0)).cast("bigint").alias("cohort_size"),
                   F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained")))
    return out.withColumn("m1_retention", F.when(F.col("cohort_size") > 0, F.col("retained") / F.col("cohort_size")))


def kpi_funnel_conversion(logs: DataFrame, months: DataFrame, first: str = REPORT_FIRST,
                          last: str = REPORT_LAST) -> DataFrame:
    """Per month: sessions with a purchase over sessions with a view, among that month's events."""
    start = ts_literal(f"{first}-01 00:00:00")
    end = F.add_months(F.lit(f"{last}-01").cast("date"), 1).cast("timestamp_ntz")
    events = logs.where((F.col("event_time") >= start) & (F.col("event_time") < end)
                        & F.col("event_type").isin("view", "purchase"))
    per_session = (events.groupBy(_month("event_time").alias("month"), "session_id")
                   .agg(F.bool_or(F.col("event_type") == "view").alias("v"),
                        F.bool_or(F.col("event_type") == "purchase").alias("p")))
    per = per_session.groupBy("month").agg(F.count_if("v").alias("view_sessions"),
                                           F.count_if("p").alias("purchase_sessions"))
    out = (F.broadcast(months).join(per, "month", "left")
           .select("month", F.coalesce(F.col("view_sessions"), F.lit(0)).cast("bigint").alias("view_sessions"),
                   F.coalesce(F.col("purchase_sessions"), F.lit(0)).cast("bigint").alias("purchase_sessions")))
    return out.withColumn("funnel_conversion", F.when(
        (F.col("view_sessions") > 0) & (F.col("purchase_sessions") > 0),
        F.col("purchase_sessions") / F.col("view_sessions")))


def kpi_checks(revenue: DataFrame, aov: DataFrame, share: DataFrame, retention: DataFrame,
               funnel: DataFrame) -> DataFrame:
    """One row per month and check: the checked value and whether it passed."""
    null_aov = aov.groupBy("month").agg(F.bool_or(F.col("aov").isNull()).alias("_any_null"))
    wide = (revenue.join(null_aov, "month", "left")
            .join(share.select("month", "new_customer_share"), "month", "left")
            .join(retention.select("month", "m1_retention"), "month", "left")
            .join(funnel.select("month", "funnel_conversion"), "month", "left"))

    def in_unit(c: Column) -> Column:
        return (c >= 0) & (c <= 1)

    share_c, ret_c, fun_c = F.col("new_customer_share"), F.col("m1_retention"), F.col("funnel_conversion")
    checks = [
        ("net_revenue_non_negative", F.col("net_revenue").cast("double"), F.col("net_revenue") >= 0),
        ("channel_aov_not_null", F.lit(None).cast("double"), ~F.coalesce(F.col("_any_null"), F.lit(False))),
        ("new_customer_share_in_range", share_c, F.coalesce(in_unit(share_c), F.lit(False))),
        ("m1_retention_in_range", ret_c, F.coalesce(in_unit(ret_c), F.lit(True))),
        ("funnel_conversion_in_range", fun_c, F.coalesce(in_unit(fun_c), F.lit(True))),
    ]
    return wide.select("month", F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.cast("double").alias("value"), ok.alias("passed"))
        for name, value, ok in checks])).alias("c")).select("month", "c.*")


def failed_checks(checks: DataFrame) -> list[str]:
    """Names and months of failed checks (a calendar-sized list)."""
    return [f"{r['month']}:{r['check_name']}" for r in checks.where(~F.col("passed")).collect()]


def monthly_report(revenue: DataFrame, aov: DataFrame, share: DataFrame, retention: DataFrame,
                   funnel: DataFrame) -> DataFrame:
    """One row per reporting month with the five KPIs; channel AOV as a map."""
    aov_map = aov.groupBy("month").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "aov"))).alias("channel_aov"))
    empty = F.create_map().cast("map<string,double>")
    return (revenue.join(aov_map, "month", "left")
            .join(share.select("month", "new_customer_share"), "month", "left")
            .join(retention.select("month", "m1_retention"), "month", "left")
            .join(funnel.select("month", "funnel_conversion"), "month", "left")
            .select("month", F.col("net_revenue").cast("double").alias("net_revenue"),
                    F.coalesce(F.col("channel_aov"), empty).alias("channel_aov"),
                    "new_customer_share", "m1_retention", "funnel_conversion"))


def write_monthly_csv(report: DataFrame, folder: str) -> None:
    """One CSV file with a header per month (no channel map), replacing that month's earlier file."""
    (report.drop("channel_aov")
     .withColumn("report_month", F.date_format("month", "yyyy-MM"))
     .repartition("report_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy("report_month").csv(folder))
