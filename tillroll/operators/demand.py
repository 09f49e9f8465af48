"""Weekly demand of every product: exponential smoothing with a weight fitted per product.

A product's history is one short array of weekly units, so all weights are tried
in the same row, without a join or a Python function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import elapsed_days, ts_literal
from tillroll.operators.ledger import PERIOD_END, PERIOD_START, in_period

TEST_WEEKS = 4


def weekly_units(net: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """(product_id, units): units sold in each whole week from ``start`` to ``end``, 0 in weeks without sales."""
    weeks = (dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)).days // 7
    week = F.floor(elapsed_days(ts_literal(start), F.col("order_datetime")) / 7).cast("int") + 1
    sold = (net.where(in_period(F.col("order_datetime"), start, end)).groupBy("product_id", week.alias("week"))
            .agg(F.sum("quantity").alias("units")).groupBy("product_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold")))  # an entry per week
    units = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda k: F.coalesce(F.try_element_at("sold", k), F.lit(0)).cast("double"))
    return sold.select("product_id", units.alias("units"))


def demand_forecast(net: DataFrame, catalogue: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END,
                    test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Next week's units of every product, with the mean error of the latest weeks beside a naive forecast's.

    A level starts at the first week's units and moves by ``weight`` towards each
    later week's; it is the forecast for the week after. The weight with the
    smallest squared error before the ``test_weeks`` is taken.
    """
    def levels(weight: Column) -> Column:
        first = F.slice("units", 1, 1)
        return F.aggregate(F.slice("units", F.lit(2), F.size("units") - 1), first, lambda seen, now: F.concat(
            seen, F.array(weight * now + (1 - weight) * F.element_at(seen, -1))))

    def mean_error(forecast: Column, first: Column, count: Column, of) -> Column:
        """Mean of ``of(error)`` for ``count`` weeks from week ``first``; ``forecast`` holds each week's forecast for the next."""
        errors = F.zip_with(F.slice("units", first, count), F.slice(forecast, first - 1, count), lambda now, before: of(now - before))
        return F.aggregate(errors, F.lit(0.0), lambda total, x: total + x) / count

    fitted = F.size("units") - 1 - test_weeks
    tried = F.transform(F.array(*[F.lit(k / 10) for k in range(1, 10)]), lambda w: F.struct(
        F.round(mean_error(levels(w), F.lit(2), fitted, lambda x: x * x), 6).alias("loss"), w.alias("weight")))
    best = weekly_units(net, start, end).withColumn("weight", F.array_min(tried)["weight"])
    best = best.withColumn("levels", levels(F.col("weight")))
    last = F.size("units") - test_weeks + 1
    names = catalogue.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    return best.join(names, "product_id", "left").select(
        "product_id", "product_name", "category", "weight", F.element_at("levels", -1).alias("forecast"),
        mean_error(F.col("levels"), last, F.lit(test_weeks), F.abs).alias("error"),
        mean_error(F.col("units"), last, F.lit(test_weeks), F.abs).alias("naive_error"))
