"""Product catalogue cleaning, line margins and the product portfolio review.

The catalogue is one fixed list of products for the whole data set, so joins
against it are left to Spark's size-based broadcast choice (static estimate
from the Parquet size, re-checked at runtime by adaptive execution); the large
ledger side is never shuffled for them when the catalogue fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ledger import AMOUNT

# Leading and trailing white space, Unicode spaces (no-break space U+00A0) and tabs included.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# What a price must look like once ',' and '원' are removed and the edges trimmed.
PRICE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; inner text unchanged."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def price_text(raw: Column) -> Column:
    """Price text with every ',' and '원' removed and the edges trimmed."""
    return strip_text(F.regexp_replace(raw, "[,원]", ""))


def parse_price(raw: Column) -> Column:
    """Price text to decimal(12,2); anything that is not a plain number is null."""
    text = price_text(raw)
    return F.when(text.rlike(PRICE_NUMBER), text.try_cast("decimal(12,2)"))


def clean_products(products: DataFrame) -> DataFrame:
    """Distinct catalogue rows with trimmed category and parsed price."""
    return (products.dropDuplicates()
            .select("product_id", "product_name", strip_text(F.col("category")).alias("category"),
                    parse_price(F.col("price")).alias("price"), "cost"))


def ledger_margin(ledger: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every ledger line with category, cost and margin (null when cost is unknown).

    margin = quantity x (unit_price x (1 - discount) - cost), exact.
    """
    lookup = catalogue.select("product_id", "category", "cost")
    sale = F.col("unit_price") * (F.lit(1).cast("decimal(1,0)") - F.col("discount"))
    margin = F.col("quantity").cast("decimal(10,0)") * (sale - F.col("cost"))
    return (ledger.join(lookup, "product_id", "left")
            .select("order_item_id", "order_id", "customer_id", "order_datetime", "channel", "status",
                    "product_id", "quantity", "unit_price", "discount", "line_amount", "is_net",
                    "category", "cost", margin.cast(AMOUNT).alias("margin")))


def null_margin_lines(margins: DataFrame) -> DataFrame:
    """Number of ledger lines whose margin is null (product or cost unknown)."""
    return margins.agg(F.count_if(F.col("margin").isNull()).alias("null_margin_lines"))


def price_class(raw: Column) -> Column:
    """How usable a catalogue price text is: ok, missing, bad_format, zero or negative."""
    price = parse_price(raw)
    return (F.when(raw.isNull(), "missing").when(price.isNull(), "bad_format").when(price == 0, "zero")
            .when(price < 0, "negative").otherwise("ok"))


def price_diagnosis(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Price class of each catalogue product and its median real selling price."""
    cleaned = (products.dropDuplicates()
               .select("product_id", "product_name", "cost", price_class(F.col("price")).alias("price_class"),
                       parse_price(F.col("price")).alias("price")))
    medians = (ledger.groupBy("product_id")
               .agg(F.median(F.col("unit_price").cast("double")).alias("median_unit_price")))
    return (cleaned.join(medians, "product_id", "left")
            .select("product_id", "product_name", "cost", "price", "price_class",
                    "median_unit_price",
                    F.coalesce(F.col("median_unit_price") < F.col("cost").cast("double"), F.lit(False))
                    .alias("below_cost")))


def price_anomaly_counts(diagnosis: DataFrame) -> DataFrame:
    return diagnosis.groupBy("price_class").agg(F.count(F.lit(1)).alias("products"))


def margin_basis_compare(ledger: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Transaction margin (real prices, no discounts) against naive catalogue margin."""
    cost = catalogue.select("product_id", "cost")
    txn = (ledger.join(cost, "product_id", "inner").where(F.col("cost").isNotNull())
           .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * (F.col("unit_price") - F.col("cost")))
                .cast("double").alias("transaction_margin")))
    cat = (catalogue.where(F.col("price").isNotNull() & F.col("cost").isNotNull())
           .agg(F.sum(F.col("price") - F.col("cost")).cast("double").alias("catalogue_margin")))
    return txn.crossJoin(cat)


def price_fix_priority(diagnosis: DataFrame, top: int = 10) -> DataFrame:
    """The anomalous-price products with the highest cost, ranked."""
    order = [F.col("cost").desc_nulls_last(), F.col("product_id").asc()]
    top_rows = diagnosis.where(F.col("price_class") != "ok").orderBy(*order).limit(top)
    return (top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "product_id", "product_name", "cost", "price_class",
                    "median_unit_price", "below_cost"))


def average_rank(value: Column, ascending: bool = True) -> Column:
    """Rank with ties sharing the mean of their positions (1-based).

    For small tables (one row per category): a global window is bounded by the
    number of categories.
    """
    order = value.asc() if ascending else value.desc()
    w = Window.orderBy(order)
    ties = Window.partitionBy(value)
    return (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double")


def _tier(x: str) -> Column:
    idx = (1 + F.when(F.col(f"_{x}_q1") < F.col(x), 1).otherwise(0)
           + F.when(F.col(f"_{x}_q2") < F.col(x), 1).otherwise(0))
    return F.element_at(F.array(F.lit("shrink"), F.lit("hold"), F.lit("expand")), idx)


def category_matrix(margins: DataFrame) -> DataFrame:
    """Categories ranked on revenue, margin rate and return rate, with tiers."""
    lines = margins.where(F.col("category").isNotNull())
    money = (lines.where("is_net").groupBy("category")
             .agg(F.sum("line_amount").alias("net_revenue"),
                  F.coalesce(F.sum("margin"), F.lit(0).cast(AMOUNT)).alias("margin")))
    returns = (lines.select("category", "order_id", "status").distinct().groupBy("category")
               .agg(F.count_if(F.col("status") == "returned").alias("returned"),
                    F.count_if(F.coalesce(F.col("status") != "canceled", F.lit(True))).alias("kept")))
    base = (returns.join(money, "category", "left")
            .select("category",
                    F.coalesce(F.col("net_revenue"), F.lit(0).cast(AMOUNT)).cast("double").alias("net_revenue"),
                    F.coalesce(F.col("margin"), F.lit(0).cast(AMOUNT)).cast("double").alias("margin"),
                    F.try_divide(F.col("returned").cast("double"), F.col("kept").cast("double"))
                    .alias("return_rate")))
    base = base.withColumn("margin_rate", F.try_divide(F.col("margin"), F.col("net_revenue")))
    ranked = (base.withColumn("rank_revenue", average_rank(F.col("net_revenue")))
              .withColumn("rank_margin_rate", average_rank(F.col("margin_rate")))
              .withColumn("rank_return_rate", average_rank(F.col("return_rate"), ascending=False))
              .withColumn("score", 0.3 * F.col("rank_revenue") + 0.4 * F.col("rank_margin_rate")
                          + 0.3 * F.col("rank_return_rate")))
    edges = ranked.agg(
        F.percentile("rank_revenue", 1 / 3).alias("_rank_revenue_q1"),
        F.percentile("rank_revenue", 2 / 3).alias("_rank_revenue_q2"),
        F.percentile("score", 1 / 3).alias("_score_q1"),
        F.percentile("score", 2 / 3).alias("_score_q2"))
    tiered = (ranked.crossJoin(F.broadcast(edges))
              .withColumn("revenue_tier", _tier("rank_revenue"))
              .withColumn("score_tier", _tier("score")))
    return tiered.select(
        "category", "net_revenue", "margin", "margin_rate", "return_rate", "rank_revenue",
        "rank_margin_rate", "rank_return_rate", "score", "revenue_tier", "score_tier",
        (F.col("revenue_tier") != F.col("score_tier")).alias("tier_changed"))


def _pairs(items: DataFrame, item: str) -> DataFrame:
    """Distinct (order, a, b) with a < b, from distinct (order_id, item) rows.

    A self-join on order_id: each order yields one row per item pair it
    holds. Pair counts are combined map-side by the caller's aggregation, so
    the shuffle carries at most one row per distinct pair per task.
    """
    a = items.select("order_id", F.col(item).alias("a"))
    b = items.select("order_id", F.col(item).alias("b"))
    return a.join(b, "order_id").where(F.col("a") < F.col("b"))


def category_lift(net: DataFrame, catalogue: DataFrame, top: int = 10) -> DataFrame:
    """Category pairs bought together: support, expected count and lift; top by lift.

    The ledger is read once. Each order becomes one row with its set of
    categories, which yields a null pair for the order, a pair (a, a) per
    category and the pairs a < b. Their counts are a table bounded by the
    number of categories, so windows without partitions are safe there.
    """
    held = (net.join(catalogue.select("product_id", "category"), "product_id", "left")
            .groupBy("order_id").agg(F.collect_set("category").alias("held")))
    pairs = (held.select("held", F.explode(F.concat(F.array(F.lit(None).cast("string")), "held")).alias("a"))
             .select("a", F.explode_outer(F.filter("held", lambda b: b >= F.col("a"))).alias("b")))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    single = F.when(F.col("a") == F.col("b"), F.col("together"))
    counts = (counts.withColumn("n_orders", F.max(F.when(F.col("a").isNull(), F.col("together"))).over(Window.partitionBy()))
              .withColumn("n_a", F.max(single).over(Window.partitionBy("a")))
              .withColumn("n_b", F.max(single).over(Window.partitionBy("b"))))
    scored = (counts.where(F.col("a") < F.col("b"))
              .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "together",
                      (F.col("together") / F.col("n_orders")).alias("support"),
                      (F.col("n_a").cast("double") * F.col("n_b") / F.col("n_orders")).alias("expected")))
    scored = scored.withColumn("lift", F.col("together") / F.col("expected"))
    order = [F.col("lift").desc(), F.col("category_a"), F.col("category_b")]
    best = scored.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "category_a", "category_b", "together", "support", "expected", "lift")


def top_pairs(held: DataFrame, item: str, top: int, best_sellers: int = 30) -> DataFrame:
    """The ``top`` item pairs (a < b) sharing the most orders, exactly, as (a, b, together).

    ``held`` holds distinct (order_id, item) rows. The pairs among the
    ``best_sellers`` give a lower bound of what a pair needs to reach the
    answer. A pair cannot share more orders than its rarer item has, so only
    items in at least that many orders are paired. How many best sellers are
    tried first changes the cost, never the result.
    """
    orders = held.groupBy(item).agg(F.count(F.lit(1)).alias("_orders"))
    leaders = orders.orderBy(F.col("_orders").desc(), item).limit(best_sellers).select(item)
    reached = _shared_orders(held.join(F.broadcast(leaders), item, "left_semi"), item)
    bound = (reached.orderBy(F.col("together").desc()).limit(top)
             .agg(F.when(F.count(F.lit(1)) == top, F.min("together")).otherwise(F.lit(1)).alias("_bound")))
    frequent = orders.crossJoin(F.broadcast(bound)).where(F.col("_orders") >= F.col("_bound")).select(item)
    together = _shared_orders(held.join(frequent, item, "left_semi"), item)
    return together.orderBy(F.col("together").desc(), "a", "b").limit(top)


def _shared_orders(held: DataFrame, item: str) -> DataFrame:
    """How many orders each pair of items shares."""
    return _pairs(held, item).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def product_bundles(net: DataFrame, catalogue: DataFrame, top: int = 3) -> DataFrame:
    """The product pairs that share the most net orders, with names."""
    held = net.select("order_id", "product_id").distinct()
    best = top_pairs(held, "product_id", top)
    order = [F.col("together").desc(), F.col("a"), F.col("b")]
    names = catalogue.select("product_id", "product_name").dropDuplicates(["product_id"])
    na = names.select(F.col("product_id").alias("a"), F.col("product_name").alias("product_name_a"))
    nb = names.select(F.col("product_id").alias("b"), F.col("product_name").alias("product_name_b"))
    return (best.join(na, "a", "left").join(nb, "b", "left")
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                    F.col("a").alias("product_id_a"), F.col("b").alias("product_id_b"),
                    "together", "product_name_a", "product_name_b"))
