"""RFM values and segments, membership tier plans and buyer/master coverage.

Per-customer figures are computed from per-order facts, so the hot business
account (a few percent of all orders) is folded by map-side partial
aggregation instead of landing whole in one task. Scores that depend on a
customer's position among all buyers use distributed global positions
(``tillroll.functions.positions``), never a window without a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.positions import exact_quantiles, rank_bucket, with_position
from tillroll.functions.time import elapsed_days, ts_literal
from tillroll.operators.ledger import AMOUNT

REFERENCE_TIME = "2024-07-01 00:00:00"

# Segment rules, first match wins: (name, condition on r, f and m scores).
SEGMENT_RULES = [
    ("champion", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("loyal", lambda r, f, m: (f >= 4) & (m >= 3)),
    ("potential_loyal", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("at_risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("dormant", lambda r, f, m: (r <= 2) & (f <= 2)),
]

# Plan B spend cuts (right-closed) and reward accrual rate per tier.
FIXED_TIER_CUTS = (300_000, 1_000_000)
ACCRUAL_RATES = {"silver": 0.01, "gold": 0.03, "vip": 0.05}


def orders_of(net: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_id, order_datetime) with the order total."""
    return (net.groupBy("customer_id", "order_id", "order_datetime")
            .agg(F.sum("line_amount").alias("order_amount")))


def buyer_summary(net: DataFrame, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Per buyer: last purchase, recency in whole days, distinct orders, spend."""
    return (orders_of(net).groupBy("customer_id")
            .agg(F.max("order_datetime").alias("last_purchase"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("order_amount").cast(AMOUNT).alias("monetary"))
            .withColumn("recency", elapsed_days(F.col("last_purchase"), ts_literal(reference_time)))
            .select("customer_id", "last_purchase", "recency", "frequency", "monetary"))


def master_ids(customers: DataFrame) -> DataFrame:
    """Distinct customer ids of the master, however many rows each has."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def rfm_values(net: DataFrame, customers: DataFrame, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Recency, frequency and monetary value for every master customer."""
    return master_ids(customers).join(buyer_summary(net, reference_time), "customer_id", "left")


def _score_by_position(buyers: DataFrame, value: str, name: str, count: Column) -> DataFrame:
    positioned = with_position(buyers, [F.col(value).asc(), F.col("customer_id").asc()], "_p")
    return positioned.withColumn(name, rank_bucket(F.col("_p"), count, 5)).drop("_p")


def segment_of(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for label, rule in SEGMENT_RULES:
        expr = F.when(rule(r, f, m), label) if expr is None else expr.when(rule(r, f, m), label)
    return expr.otherwise("regular")


def rfm_segments(values: DataFrame) -> DataFrame:
    """Score buyers 1..5 on recency, frequency and spend and name their segment.

    R and F come from the buyer's position in a total order (ties by id), M
    from the 20/40/60/80% quantiles of spend. Non-buyers are no_purchase.
    """
    buyers = values.where(F.col("frequency").isNotNull())
    n = buyers.agg(F.count(F.lit(1)).alias("_n"))
    cuts = exact_quantiles(buyers, "monetary", {"_m20": 0.2, "_m40": 0.4, "_m60": 0.6, "_m80": 0.8})
    scored = buyers.crossJoin(F.broadcast(n))
    scored = _score_by_position(scored, "recency", "_rb", F.col("_n"))
    scored = _score_by_position(scored, "frequency", "f_score", F.col("_n"))
    money = F.col("monetary").cast("double")
    m_score = 1 + sum(F.when(F.col(c) < money, 1).otherwise(0) for c in ["_m20", "_m40", "_m60", "_m80"])
    scored = (scored.crossJoin(F.broadcast(cuts))
              .withColumn("r_score", (6 - F.col("_rb")).cast("int"))
              .withColumn("m_score", m_score.cast("int")))
    scored = scored.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    cols = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"]
    non_buyers = values.where(F.col("frequency").isNull()).select(
        "customer_id", "recency", "frequency", "monetary",
        *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        F.lit("no_purchase").alias("segment"))
    return scored.select(*cols).unionByName(non_buyers)


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share per segment (small result)."""
    per = (segments.groupBy("segment")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.coalesce(F.sum("monetary"), F.lit(0).cast(AMOUNT)).cast("double").alias("revenue")))
    total = per.agg(F.sum("revenue").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("segment", "customers", "revenue",
                    F.try_divide(F.col("revenue"), F.col("_total")).alias("revenue_share")))


def _tier(money: Column, low: Column, high: Column) -> Column:
    return F.when(money <= low, "silver").when(money <= high, "gold").otherwise("vip")


def membership_tiers(values: DataFrame, fixed_cuts: tuple[float, float] = FIXED_TIER_CUTS) -> DataFrame:
    """Buyers tiered by plan A (spend P80/P95) and plan B (fixed cuts)."""
    buyers = values.where(F.col("monetary").isNotNull()).select("customer_id", "monetary")
    cuts = exact_quantiles(buyers, "monetary", {"_p80": 0.8, "_p95": 0.95})
    money = F.col("monetary").cast("double")
    tiered = buyers.crossJoin(F.broadcast(cuts)).select(
        "monetary",
        F.explode(F.array(
            F.struct(F.lit("A").alias("plan"), _tier(money, F.col("_p80"), F.col("_p95")).alias("tier")),
            F.struct(F.lit("B").alias("plan"),
                     _tier(money, F.lit(float(fixed_cuts[0])), F.lit(float(fixed_cuts[1]))).alias("tier")),
        )).alias("t"))
    per = (tiered.groupBy("t.plan", "t.tier")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue")))
    total = buyers.agg(F.sum("monetary").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("plan", "tier", "customers", F.col("revenue").cast("double").alias("revenue"),
                    F.try_divide(F.col("revenue").cast("double"), F.col("_total").cast("double"))
                    .alias("revenue_coverage")))


def membership_budget(tiers: DataFrame, rates: dict[str, float] = ACCRUAL_RATES) -> DataFrame:
    """Reward budget per plan and the VIP count gap between the plans."""
    rate = F.coalesce(*[F.when(F.col("tier") == t, F.lit(r)) for t, r in rates.items()], F.lit(0.0))
    plans = tiers.sparkSession.createDataFrame([("A",), ("B",)], "plan string")
    per = (tiers.groupBy("plan")
           .agg(F.sum(F.col("revenue") * rate).alias("budget"),
                F.coalesce(F.sum(F.when(F.col("tier") == "vip", F.col("customers"))), F.lit(0))
                .cast("bigint").alias("vip_customers")))
    full = plans.join(per, "plan", "left").select(
        "plan", F.col("budget"), F.coalesce(F.col("vip_customers"), F.lit(0)).cast("bigint").alias("vip_customers"))
    gap = full.agg((F.max("vip_customers") - F.min("vip_customers")).alias("vip_gap"))
    return full.crossJoin(F.broadcast(gap)).select("plan", "budget", "vip_customers", "vip_gap")


def customer_coverage(net: DataFrame, customers: DataFrame) -> DataFrame:
    """Overlap of buyers and master customers, in one full outer join of id sets."""
    buyers = net.select("customer_id").distinct().withColumn("_b", F.lit(True))
    master = master_ids(customers).withColumn("_m", F.lit(True))
    both = buyers.join(master, "customer_id", "full")
    return both.agg(
        F.count_if(F.col("_b")).alias("buyers"),
        F.count_if(F.col("_m")).alias("master_customers"),
        F.count_if(F.col("_b") & F.col("_m").isNull()).alias("buyers_not_in_master"),
        F.count_if(F.col("_m") & F.col("_b").isNull()).alias("master_never_bought"))
