"""Adjusted comparisons: app against web by age mix (Simpson's check), the
effect of a returned order on repurchase, and of a discounted first order on
retention.

Customer ages come from the master, de-duplicated to one row per id with an
aggregate. Study groups use aggregates (``min_by``) to pick index orders and a
distributed global position for the activity strata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.facts import stored_facts
from tillroll.functions.positions import rank_bucket, with_position
from tillroll.functions.time import elapsed_days, ts_literal

AGE_YEAR = 2024
# Age bands for the channel comparison, right-closed: (label, lower exclusive, upper inclusive).
CHANNEL_AGE_BANDS = [
    ("0-19", 0, 19), ("20-29", 19, 29), ("30-39", 29, 39), ("40-49", 39, 49), ("50-59", 49, 59), ("60+", 59, 200),
]
STUDY_START, STUDY_END = "2024-01-01 00:00:00", "2024-05-01 00:00:00"
STUDY_SEED = 42
REPURCHASE_DAYS = 60
FIRST_ORDER_START, FIRST_ORDER_END = "2024-01-01 00:00:00", "2024-04-01 00:00:00"
FIRST_ORDER_DAYS = 90
STRATA = ["low", "mid", "high"]


def customer_ages(customers: DataFrame, year: int = AGE_YEAR) -> DataFrame:
    """One row per master id: age = year minus birth year of the latest birth date."""
    return (customers.groupBy("customer_id").agg(F.max("birth_date").alias("birth_date"))
            .select("customer_id", (F.lit(year) - F.year("birth_date")).cast("int").alias("age")))


def band_of(age: Column, bands) -> Column:
    expr = None
    for label, low, high in bands:
        cond = (age > low) & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def app_web_orders(net_orders: DataFrame) -> DataFrame:
    return net_orders.where(F.col("channel").isin("app", "web"))


def channel_compare(net_orders: DataFrame) -> DataFrame:
    """App and web: mean order value, orders and orders per customer."""
    orders = app_web_orders(net_orders)
    per_customer = orders.groupBy("channel", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    opc = per_customer.groupBy("channel").agg(F.avg("n").alias("orders_per_customer"))
    base = orders.groupBy("channel").agg(F.avg(F.col("order_amount").cast("double")).alias("aov"),
                                         F.count(F.lit(1)).alias("orders"))
    return base.join(opc, "channel").select("channel", "aov", "orders", "orders_per_customer")


def banded_orders(net_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """App and web orders and their amount per customer, with the age band (null when unknown)."""
    ages = customer_ages(customers)
    bought = app_web_orders(net_orders).groupBy("channel", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount"))
    return (bought.join(ages, "customer_id", "left")
            .withColumn("age_band", band_of(F.col("age"), CHANNEL_AGE_BANDS)))


def unbanded_orders(net_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of app and web orders dropped for lack of an age band."""
    return banded_orders(net_orders, customers).agg(
        F.coalesce(F.sum(F.when(F.col("age_band").isNull(), F.col("orders"))), F.lit(0)).alias("orders_without_band"))


def channel_age_strata(net_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per channel and age band: orders, share of the channel's banded orders, AOV."""
    cells = (banded_orders(net_orders, customers).where(F.col("age_band").isNotNull())
             .groupBy("channel", "age_band")
             .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("double").alias("_amount"))
             .withColumn("aov", F.col("_amount") / F.col("orders")))
    totals = cells.groupBy("channel").agg(F.sum("orders").alias("_t"))
    return (cells.join(totals, "channel")
            .select("channel", "age_band", "orders", (F.col("orders") / F.col("_t")).alias("share"), "aov"))


def channel_adjusted_aov(compare: DataFrame, strata: DataFrame) -> DataFrame:
    """App AOV re-weighted to the web age mix, and whether the gap to web flips sign."""
    raw = compare.agg(F.max(F.when(F.col("channel") == "app", F.col("aov"))).alias("raw_app_aov"),
                      F.max(F.when(F.col("channel") == "web", F.col("aov"))).alias("web_aov"))
    app = strata.where(F.col("channel") == "app").select("age_band", F.col("aov").alias("app_aov"))
    web = strata.where(F.col("channel") == "web").select("age_band", F.col("share").alias("web_share"))
    adj = (web.join(app, "age_band", "left")
           .agg(F.coalesce(F.sum(F.col("app_aov") * F.col("web_share")), F.lit(0.0)).alias("adjusted_app_aov"),
                F.coalesce(F.sum(F.when(F.col("app_aov").isNotNull(), F.col("web_share"))), F.lit(0.0))
                .alias("covered_weight")))
    return (raw.crossJoin(adj)
            .select("raw_app_aov", "web_aov", "adjusted_app_aov", "covered_weight",
                    ((F.col("raw_app_aov") - F.col("web_aov") > 0)
                     != (F.col("adjusted_app_aov") - F.col("web_aov") > 0)).alias("reversal")))


def seeded_hash(seed: int, key: Column) -> Column:
    """Lower-case hex md5 of '<seed>:<key>': a stable per-row random draw."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def return_study_groups(orders: DataFrame, start: str = STUDY_START, end: str = STUDY_END,
                        seed: int = STUDY_SEED) -> DataFrame:
    """Exposed (returned an order) and control customers with index time and strata.

    ``orders`` has one row per order: customer_id, order_id, order_datetime, status.
    """
    window = orders.where((F.col("order_datetime") >= ts_literal(start)) & (F.col("order_datetime") < ts_literal(end)))
    exposed = (window.where(F.col("status") == "returned").groupBy("customer_id")
               .agg(F.min("order_datetime").alias("index_time"))
               .withColumn("study_group", F.lit("exposed")))
    exposed = stored_facts(exposed, "exposed")
    control = (window.where(F.col("status") == "delivered")
               .join(exposed.select("customer_id"), "customer_id", "left_anti")
               .groupBy("customer_id")
               .agg(F.min_by("order_datetime", seeded_hash(seed, F.col("order_id"))).alias("index_time"))
               .withColumn("study_group", F.lit("control")))
    groups = stored_facts(exposed.unionByName(control), "study_groups")
    prior = (orders.select("customer_id", "order_datetime").join(groups.select("customer_id", "index_time"), "customer_id")
             .groupBy("customer_id")
             .agg(F.count_if(F.col("order_datetime") < F.col("index_time")).alias("prior_orders")))
    with_prior = groups.join(prior, "customer_id", "left").withColumn(
        "prior_orders", F.coalesce(F.col("prior_orders"), F.lit(0)).cast("bigint"))
    n = with_prior.agg(F.count(F.lit(1)).alias("_n"))
    positioned = with_position(with_prior.crossJoin(F.broadcast(n)),
                               [F.col("prior_orders").asc(), F.col("customer_id").asc()], "_p")
    stratum = F.element_at(F.array(*[F.lit(s) for s in STRATA]), rank_bucket(F.col("_p"), F.col("_n"), 3))
    return positioned.select("customer_id", "study_group", "index_time", "prior_orders", stratum.alias("stratum"))


def return_repurchase_effect(groups: DataFrame, orders: DataFrame, days: int = REPURCHASE_DAYS) -> DataFrame:
    """Repurchase within 1..days whole days after the index, by stratum and group."""
    groups = stored_facts(groups, "study_groups")
    gap = elapsed_days(F.col("index_time"), F.col("order_datetime"))
    hits = (orders.select("customer_id", "order_datetime").join(groups.select("customer_id", "index_time"), "customer_id")
            .where((gap >= 1) & (gap <= days)).select("customer_id").distinct()
            .withColumn("_rep", F.lit(True)))
    flagged = groups.join(hits, "customer_id", "left").withColumn("_rep", F.coalesce(F.col("_rep"), F.lit(False)))
    exploded = flagged.select("study_group", "_rep",
                              F.explode(F.array(F.lit("all"), F.col("stratum"))).alias("stratum"))
    return (exploded.groupBy("stratum", "study_group")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_rep").alias("repurchasers"))
            .withColumn("repurchase_rate", F.col("repurchasers") / F.col("customers"))
            .select("stratum", "study_group", "customers", "repurchasers", "repurchase_rate"))


def first_discount_effect(ledger: DataFrame, start: str = FIRST_ORDER_START, end: str = FIRST_ORDER_END,
                          days: int = FIRST_ORDER_DAYS) -> DataFrame:
    """Repurchase and later discount use by the discount band of the first order."""
    per_order = (ledger.groupBy("customer_id", "order_id", "order_datetime")
                 .agg(F.sum(F.col("discount") * F.col("quantity")).alias("dq"),
                      F.sum("quantity").alias("q"),
                      F.avg("discount").alias("plain"),
                      F.max(F.col("discount") > 0).alias("any_discount")))
    first = (per_order.groupBy("customer_id")
             .agg(F.min_by(F.struct("order_id", "order_datetime", "dq", "q", "plain"),
                           F.struct("order_datetime", "order_id")).alias("f"))
             .select("customer_id", F.col("f.order_id").alias("first_id"), F.col("f.order_datetime").alias("first_time"),
                     "f.dq", "f.q", "f.plain")
             .where((F.col("first_time") >= ts_literal(start)) & (F.col("first_time") < ts_literal(end))))
    tenth = F.lit("0.10").cast("decimal(4,2)")
    # Intensity compared with the band edges exactly: dq / q <= 0.10  <=>  dq <= 0.10 * q for q > 0.
    positive_units = F.col("q") > 0
    zero = F.when(positive_units, F.col("dq") == 0).otherwise(F.col("plain") == 0)
    low = F.when(positive_units, F.col("dq") <= tenth * F.col("q")).otherwise(F.col("plain") <= tenth)
    band = F.when(zero, "none").when(low, "low").otherwise("high")
    first = stored_facts(first.withColumn("band", band), "first_orders")
    later = (per_order.join(first.select("customer_id", "first_id", "first_time"), "customer_id")
             .where(F.struct("order_datetime", "order_id") > F.struct("first_time", "first_id"))
             .withColumn("_gap", elapsed_days(F.col("first_time"), F.col("order_datetime")))
             .groupBy("customer_id")
             .agg(F.bool_or((F.col("_gap") >= 1) & (F.col("_gap") <= days)).alias("repurchased"),
                  F.avg(F.col("any_discount").cast("double")).alias("discount_use")))
    per = first.join(later, "customer_id", "left").withColumn(
        "repurchased", F.coalesce(F.col("repurchased"), F.lit(False)))
    return (per.groupBy("band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(F.col("repurchased").cast("double")).alias("repurchase_rate"),
                 F.avg(F.when(F.col("repurchased"), F.col("discount_use"))).alias("mean_discount_use")))
