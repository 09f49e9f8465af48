"""One row per customer from the master, the orders and the site, and how customers move between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.demographics import master_profile
from tillroll.operators.ledger import AMOUNT
from tillroll.operators.products import strip_text


def _most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent non-null ``value`` of each key, ties to the smallest; counted before rows move."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_n"), value)).alias(f"main_{value}"))


def master_facts(customers: DataFrame) -> DataFrame:
    """Gender, age, city and email of every master customer; the largest text where rows disagree."""
    gender = F.when(F.col("gender").isin("여", "F"), "여").when(F.col("gender").isin("남", "M"), "남")
    texts = customers.groupBy("customer_id").agg(
        F.max(gender).alias("gender"), F.max("city").alias("city"), F.max(F.lower(strip_text(F.col("email")))).alias("email"))
    return texts.join(master_profile(customers).select("customer_id", "age"), "customer_id").withColumn("in_master", F.lit(True))


def purchase_facts(net: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Orders, revenue, last order, main channel and main category of every buyer."""
    orders = net.groupBy("customer_id", "order_id", "order_datetime", "channel").agg(F.sum("line_amount").alias("amount"))
    totals = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(AMOUNT).alias("revenue"), F.max("order_datetime").alias("last_order"))
    named = net.select("customer_id", "product_id").join(
        catalogue.select("product_id", "category").dropDuplicates(["product_id"]), "product_id")
    return (totals.join(_most_frequent(orders, "customer_id", "channel"), "customer_id", "left")
            .join(_most_frequent(named, "customer_id", "category"), "customer_id", "left"))


def customer_profiles(customers: DataFrame, net: DataFrame, catalogue: DataFrame, web_logs: DataFrame,
                      segments: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Everything known about each customer of the master, the net ledger or the web log, one row each.

    Every source is brought down to a row per customer before they are joined.
    """
    visits = (web_logs.where("customer_id is not null").select("customer_id", "session_id").distinct()
              .groupBy("customer_id").agg(F.count("session_id").alias("visits")))
    parts = [master_facts(customers), purchase_facts(net, catalogue), visits, segments.select("customer_id", "segment"),
             scorecard.select("customer_id", "risk_score")]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.join(part, "customer_id", "full")
    return merged.where("customer_id is not null").select(
        "customer_id", F.coalesce("in_master", F.lit(False)).alias("in_master"), "gender", "age", "city", "email",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"),
        "last_order", "main_channel", "main_category", "segment", "risk_score", F.coalesce("visits", F.lit(0)).alias("visits"))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers and change of spending for every pair of segments, from the segment tables of two periods."""
    moved = before.select("customer_id", F.col("segment").alias("segment_before"), F.col("monetary").alias("_before")).join(
        after.select("customer_id", F.col("segment").alias("segment_after"), F.col("monetary").alias("_after")), "customer_id")
    zero = F.lit(0).cast(AMOUNT)
    change = F.sum(F.coalesce("_after", zero)) - F.sum(F.coalesce("_before", zero))
    cells = moved.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"), change.cast(AMOUNT).alias("revenue_change"))
    totals = cells.groupBy("segment_before").agg(F.sum("customers").alias("_all"))
    return cells.join(totals, "segment_before").select(
        "segment_before", "segment_after", "customers", (F.col("customers") / F.col("_all")).alias("share"), "revenue_change")
