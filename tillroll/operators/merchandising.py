"""Merchandising views: basket sizes, product return rates and the city mix of
master customers.

Each starts from one aggregation per order, product or customer (combined
map-side) before the small per-group summaries, so hot orders, products or
customers never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import month_start


def basket_size_distribution(net: DataFrame) -> DataFrame:
    """Per month and channel: net orders and their mean lines, distinct products and units."""
    baskets = (net.groupBy("order_id", month_start(F.col("order_datetime")).alias("month"), "channel")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"),
                    F.sum("quantity").alias("units")))
    return (baskets.groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("lines").alias("mean_lines"),
                 F.avg("products").alias("mean_distinct_products"),
                 F.avg("units").alias("mean_units"),
                 F.max("units").cast("bigint").alias("max_units")))


def product_return_rates(ledger: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product: non-canceled orders holding it, returned ones, the return rate
    and the same rate for the product's whole category."""
    lookup = catalogue.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    kept = ledger.where(F.coalesce(F.col("status") != "canceled", F.lit(True)))
    per_product = (kept.select("product_id", "order_id", "status").distinct()
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.count_if(F.col("status") == "returned").alias("returned_orders")))
    per_category = (kept.join(lookup.select("product_id", "category"), "product_id")
                    .where(F.col("category").isNotNull())
                    .select("category", "order_id", "status").distinct()
                    .groupBy("category")
                    .agg(F.try_divide(F.count_if(F.col("status") == "returned").cast("double"),
                                      F.count(F.lit(1)).cast("double")).alias("category_return_rate")))
    return (per_product.join(lookup, "product_id", "left").join(per_category, "category", "left")
            .select("product_id", "product_name", "category", "orders", "returned_orders",
                    F.try_divide(F.col("returned_orders").cast("double"), F.col("orders").cast("double"))
                    .alias("return_rate"),
                    "category_return_rate"))


def cohort_discount_retention(net: DataFrame, last_month: str = "2024-06") -> DataFrame:
    """Month-one retention of each first-purchase month, split by whether the
    customer's first net order (earliest time, ties by order_id) had a discounted line.

    retained = customers of the cohort with a net line in the following month;
    the rate is null when that month lies after ``last_month``.
    """
    orders = (net.groupBy("customer_id", "order_id", "order_datetime")
              .agg(F.max(F.col("discount") > 0).alias("discounted")))
    first = (orders.groupBy("customer_id")
             .agg(F.min_by(F.struct("order_datetime", "discounted"), F.struct("order_datetime", "order_id"))
                  .alias("f"))
             .select("customer_id", month_start(F.col("f.order_datetime")).alias("cohort_month"),
                     F.col("f.discounted").alias("first_order_discounted")))
    active = net.select("customer_id", month_start(F.col("order_datetime")).alias("month")).distinct()
    retained = (active.join(first, "customer_id")
                .where(F.col("month") == F.add_months("cohort_month", 1))
                .select("customer_id").withColumn("_kept", F.lit(True)))
    observable = F.add_months("cohort_month", 1) <= F.lit(f"{last_month}-01").cast("date")
    return (first.join(retained, "customer_id", "left")
            .groupBy("cohort_month", "first_order_discounted")
            .agg(F.count(F.lit(1)).alias("cohort_size"), F.count_if("_kept").alias("retained"))
            .select("cohort_month", "first_order_discounted", "cohort_size", "retained",
                    F.when(observable, F.col("retained") / F.col("cohort_size")).alias("m1_retention")))


def city_revenue_mix(net: DataFrame, customers: DataFrame) -> DataFrame:
    """Net buyers, orders, revenue and order value by the master city of the buyer.

    A customer whose master rows disagree on the city counts under the largest
    city name. Buyers without a master row, or without a city there, form the row
    with a null city, so buyers and revenue add up to the net ledger.
    """
    cities = customers.groupBy("customer_id").agg(F.max("city").alias("city"))
    per_customer = (net.groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("orders"), F.sum("line_amount").alias("revenue")))
    per_city = (per_customer.join(cities, "customer_id", "left")
                .groupBy("city")
                .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").cast("bigint").alias("orders"),
                     F.sum("revenue").cast("double").alias("revenue")))
    total = per_city.agg(F.sum("revenue").alias("_total"))
    return (per_city.crossJoin(F.broadcast(total))
            .select("city", "buyers", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("aov"),
                    F.try_divide(F.col("revenue"), F.col("_total")).alias("revenue_share")))
