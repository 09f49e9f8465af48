"""Sales rhythm: daily and weekly revenue, hourly demand, peak hours and two
simple next-month forecasts with a backtest.

Everything after the first aggregation works on calendar-sized tables (days,
weeks, months, hours), so windows without a partition here are bounded by
the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.time import date_literal, week_ending_sunday
from tillroll.operators.ledger import AMOUNT

TARGET_MONTH = "2024-07-01"
BACKTEST_CUTOFF = "2024-06-01"
PEAK_QUANTILE = 0.75
TOP_HOURS = 3


def daily_revenue(net: DataFrame) -> DataFrame:
    """Net revenue per date from the first to the last sale date; empty days 0."""
    daily = (net.groupBy(F.to_date("order_datetime").alias("order_date"))
             .agg(F.sum("line_amount").alias("rev")))
    spine = (daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
             .select(F.explode(F.sequence("lo", "hi")).alias("order_date")))
    return (spine.join(daily, "order_date", "left")
            .select("order_date", F.coalesce(F.col("rev"), F.lit(0)).cast(AMOUNT).alias("revenue")))


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks labelled by Sunday, trailing 4-week mean and its growth."""
    weeks = (daily.groupBy(week_ending_sunday(F.col("order_date")).alias("week_ending"))
             .agg(F.sum("revenue").cast("double").alias("revenue")))
    w = Window.orderBy("week_ending")
    trail = w.rowsBetween(-3, 0)
    with_ma = weeks.withColumn(
        "ma4", F.when(F.count(F.lit(1)).over(trail) == 4, F.avg("revenue").over(trail)))
    ends = with_ma.where(F.col("ma4").isNotNull()).agg(
        (F.try_divide(F.max_by("ma4", "week_ending"), F.min_by("ma4", "week_ending")) - 1).alias("growth"))
    return with_ma.crossJoin(F.broadcast(ends)).select("week_ending", "revenue", "ma4", "growth")


def _net_orders(net: DataFrame) -> DataFrame:
    return net.select("order_id", "order_datetime", "channel").distinct()


def hourly_demand(net: DataFrame) -> DataFrame:
    """Mean net orders per hour of day, separately over weekday and weekend dates."""
    orders = _net_orders(net).select(
        F.hour("order_datetime").alias("hour"), F.to_date("order_datetime").alias("d"),
        (F.weekday("order_datetime") >= 5).alias("weekend"))
    days = orders.agg(F.count_distinct(F.when(~F.col("weekend"), F.col("d"))).alias("wd_days"),
                      F.count_distinct(F.when(F.col("weekend"), F.col("d"))).alias("we_days"))
    per = orders.groupBy("hour").agg(F.count_if(~F.col("weekend")).alias("wd"),
                                     F.count_if("weekend").alias("we"))
    return (per.crossJoin(F.broadcast(days))
            .select(F.col("hour").cast("int"),
                    F.when(F.col("wd") > 0, F.col("wd") / F.col("wd_days")).alias("weekday_avg_orders"),
                    F.when(F.col("we") > 0, F.col("we") / F.col("we_days")).alias("weekend_avg_orders")))


def peak_hours(net: DataFrame, quantile: float = PEAK_QUANTILE) -> DataFrame:
    """Hours whose net order count reaches the given percentile of hourly counts."""
    per = _net_orders(net).groupBy(F.hour("order_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    threshold = per.agg(F.percentile(F.col("orders").cast("double"), quantile).alias("threshold"))
    return (per.crossJoin(F.broadcast(threshold)).where(F.col("orders") >= F.col("threshold"))
            .select(F.col("hour").cast("int"), "orders", "threshold"))


def channel_peak_hours(net: DataFrame, top: int = TOP_HOURS) -> DataFrame:
    """Per channel, the busiest hours on a zero-filled channel x hour grid."""
    cells = (_net_orders(net).groupBy("channel", F.hour("order_datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("orders")))
    grid = cells.select("channel").distinct().crossJoin(F.broadcast(cells.select("hour").distinct()))
    full = grid.join(cells, ["channel", "hour"], "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint"))
    rank = F.row_number().over(Window.partitionBy("channel").orderBy(F.col("orders").desc(), F.col("hour")))
    return (full.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("channel", "rank", F.col("hour").cast("int"), "orders"))


def _forecasts(daily: DataFrame, target_month: Column) -> DataFrame:
    """Forecasts A (recent monthly growth) and B (weekday means) of one target month."""
    spark = daily.sparkSession
    rev = F.col("revenue").cast("double")
    monthly = daily.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.sum(rev).alias("r"))
    w = Window.orderBy(F.col("m").desc())
    last3 = (monthly.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= 3)
             .withColumn("_prev", F.lead("r").over(Window.orderBy(F.col("m").desc()))))
    a = last3.agg(
        (F.max(F.when(F.col("_k") == 1, F.col("r")))
         * (1 + F.avg(F.when(F.col("_k") <= 2, F.try_divide(F.col("r"), F.col("_prev")) - 1))))
        .alias("forecast_a"))
    by_weekday = daily.groupBy(F.weekday("order_date").alias("wd")).agg(F.avg(rev).alias("mean_day"))
    calendar = (spark.range(1).select(target_month.alias("t"))
                .select(F.explode(F.sequence(F.col("t"), F.date_sub(F.add_months(F.col("t"), 1), 1))).alias("d"))
                .select(F.weekday("d").alias("wd")))
    b = calendar.join(by_weekday, "wd", "left").agg(F.sum("mean_day").alias("forecast_b"))
    return a.crossJoin(b)


def revenue_forecast(daily: DataFrame, target_month: str = TARGET_MONTH) -> DataFrame:
    """Two forecasts of the target month's net revenue and the range they span."""
    f = _forecasts(daily, date_literal(target_month))
    return f.select(date_literal(target_month).alias("target_month"), "forecast_a", "forecast_b",
                    (0.9 * F.least("forecast_a", "forecast_b")).alias("low"),
                    (1.1 * F.greatest("forecast_a", "forecast_b")).alias("high"))


def forecast_backtest(daily: DataFrame, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Refit both forecasts on days before ``cutoff`` and score them on its month."""
    start = date_literal(cutoff)
    history = daily.where(F.col("order_date") < start)
    f = _forecasts(history, start)
    actual = (daily.where((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 1)))
              .agg(F.coalesce(F.sum(F.col("revenue").cast("double")), F.lit(0.0)).alias("actual")))

    def error(c: str) -> Column:
        return F.when(F.col("actual") != 0, F.abs(F.col(c) - F.col("actual")) / F.col("actual"))

    return (f.crossJoin(actual)
            .select("forecast_a", "forecast_b", "actual", error("forecast_a").alias("error_a"),
                    error("forecast_b").alias("error_b"))
            .withColumn("winner", F.when(F.coalesce(F.col("error_a") < F.col("error_b"), F.lit(False)), "A")
                        .otherwise("B")))
