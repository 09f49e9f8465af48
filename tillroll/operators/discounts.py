"""Discount profitability: bands, discount-dependent products and what-ifs.

All money stays in decimals until the final cast to double, so band edges and
scenario sums compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Discount bands, right-closed: (order, name, lower bound exclusive, upper bound inclusive).
DISCOUNT_BANDS = [
    (1, "full_price", None, "0"),
    (2, "0-10", "0", "0.10"),
    (3, "10-20", "0.10", "0.20"),
    (4, "over_20", "0.20", "1"),
]
# Share of units kept on discounted lines in each volume what-if.
KEEP_SCENARIOS = [("keep_100", "1.0"), ("keep_80", "0.8"), ("keep_50", "0.5")]
MIN_UNITS = 50
MIN_DISCOUNTED_SHARE = 0.8
MIN_FULL_PRICE_UNITS = 5



def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(4,2)")


def discount_band(discount: Column) -> Column:
    """(order, name) of the band holding ``discount``; null outside all bands."""
    expr = None
    for order, name, low, high in DISCOUNT_BANDS:
        cond = (discount == _dec(high)) if low is None else (discount > _dec(low)) & (discount <= _dec(high))
        value = F.struct(F.lit(order).alias("o"), F.lit(name).alias("band"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def sale_price(unit_price: Column, discount: Column) -> Column:
    return unit_price * (F.lit(1).cast("decimal(1,0)") - discount)


def discount_bands(net_margin: DataFrame) -> DataFrame:
    """Units, revenue, margin and mean sale price per discount band."""
    lines = net_margin.withColumn("_b", discount_band(F.col("discount"))).where(F.col("_b").isNotNull())
    per = (lines.groupBy(F.col("_b.o").alias("o"), F.col("_b.band").alias("band"))
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                F.sum("line_amount").alias("_rev"),
                F.coalesce(F.sum("margin"), F.lit(0)).alias("_mar"),
                F.avg(sale_price(F.col("unit_price"), F.col("discount")).cast("double")).alias("mean_sale_price")))
    per = per.select("o", "band", "units", F.col("_rev").cast("double").alias("revenue"),
                     F.col("_mar").cast("double").alias("margin"),
                     F.try_divide(F.col("_mar").cast("double"), F.col("_rev").cast("double")).alias("margin_rate"),
                     "mean_sale_price")
    lowest = per.agg(F.min_by("o", F.struct("margin_rate", "o")).alias("_low"))
    return (per.crossJoin(F.broadcast(lowest))
            .select("band", "units", "revenue", "margin", "margin_rate", "mean_sale_price",
                    (F.col("o") == F.col("_low")).alias("is_lowest_margin")))


def discount_dependency(net: DataFrame, catalogue: DataFrame, min_units: int = MIN_UNITS,
                        min_share: float = MIN_DISCOUNTED_SHARE,
                        min_full_price: int = MIN_FULL_PRICE_UNITS) -> DataFrame:
    """Products sold almost only at a discount, with enough volume to matter."""
    discounted = F.col("discount") > 0
    per = (net.groupBy("product_id")
           .agg(F.sum("quantity").cast("bigint").alias("total_units"),
                F.coalesce(F.sum(F.when(discounted, F.col("quantity"))), F.lit(0)).cast("bigint")
                .alias("discounted_units"),
                F.coalesce(F.sum(F.when(~discounted, F.col("quantity"))), F.lit(0)).cast("bigint")
                .alias("full_price_units"),
                F.sum(F.col("discount") * F.col("quantity")).alias("_dq")))
    per = per.select("product_id", "total_units", "discounted_units", "full_price_units",
                     (F.col("_dq").cast("double") / F.col("total_units")).alias("weighted_discount"),
                     (F.col("discounted_units") / F.col("total_units")).alias("discounted_share"))
    kept = per.where((F.col("total_units") >= min_units) & (F.col("discounted_share") >= min_share))
    names = catalogue.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    return (kept.join(names, "product_id", "left")
            .select("product_id", "total_units", "discounted_units", "full_price_units", "weighted_discount",
                    "discounted_share", (F.col("full_price_units") >= min_full_price).alias("comparable"),
                    "product_name", "category"))


def discount_scenarios(net_margin: DataFrame) -> DataFrame:
    """Revenue and margin if discounted lines kept 100/80/50% of units, vs actual and list price."""
    disc = F.col("discount") > 0
    price = sale_price(F.col("unit_price"), F.col("discount"))
    qty = F.col("quantity").cast("decimal(10,0)")
    has_cost = F.col("cost").isNotNull()
    sums = [
        F.sum(F.when(disc, qty * price)).alias("d_rev"),
        F.sum(F.when(disc & has_cost, qty * (price - F.col("cost")))).alias("d_mar"),
        F.sum(F.when(~disc, qty * price)).alias("f_rev"),
        F.sum(F.when(~disc & has_cost, qty * (price - F.col("cost")))).alias("f_mar"),
        F.sum("line_amount").alias("a_rev"),
        F.sum("margin").alias("a_mar"),
        F.sum(qty * F.col("unit_price")).alias("l_rev"),
        F.sum(F.when(has_cost, qty * (F.col("unit_price") - F.col("cost")))).alias("l_mar"),
    ]
    s = net_margin.agg(*sums)
    z = F.lit(0)

    def part(c: str) -> Column:
        return F.coalesce(F.col(c), z)

    rows = [F.struct(F.lit(name).alias("scenario"),
                     (part("d_rev") * F.lit(keep).cast("decimal(2,1)") + part("f_rev")).cast("double").alias("revenue"),
                     (part("d_mar") * F.lit(keep).cast("decimal(2,1)") + part("f_mar")).cast("double").alias("margin"))
            for name, keep in KEEP_SCENARIOS]
    rows.append(F.struct(F.lit("actual").alias("scenario"), part("a_rev").cast("double").alias("revenue"),
                         part("a_mar").cast("double").alias("margin")))
    rows.append(F.struct(F.lit("list_price").alias("scenario"), part("l_rev").cast("double").alias("revenue"),
                         part("l_mar").cast("double").alias("margin")))
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def discount_breakeven(net_margin: DataFrame) -> DataFrame:
    """Revenue given away by discounts and the discounted/list margin ratio."""
    qty = F.col("quantity").cast("decimal(10,0)")
    on = (F.col("discount") > 0) & F.col("cost").isNotNull()
    s = net_margin.agg(
        (F.sum(qty * F.col("unit_price")) - F.sum("line_amount")).cast("double").alias("forgone_revenue"),
        F.sum(F.when(on, qty * (sale_price(F.col("unit_price"), F.col("discount")) - F.col("cost"))))
        .cast("double").alias("discounted_margin"),
        F.sum(F.when(on, qty * (F.col("unit_price") - F.col("cost")))).cast("double").alias("list_margin"))
    return s.withColumn("breakeven_ratio", F.try_divide(F.col("discounted_margin"), F.col("list_margin")))
