"""Customer master demographics: age bands, gender crosstabs, age positions
and extremes, and ledger lines enriched with them.

The master may hold several rows per customer id (exact copies and re-sent
rows with a changed city or email). Every operator here first reduces it to
one row per id with an aggregate: the latest birth date and the largest
gender value, so repeated ids never multiply lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.facts import stored_facts
from tillroll.functions.positions import with_position

AGE_YEAR = 2024
# Ordered master age bands, right-closed: (order, label, lower exclusive, upper inclusive).
AGE_BANDS = [(1, "0-29", 0, 29), (2, "30-49", 29, 49), (3, "50-100", 49, 100)]
EXTREME_COUNT = 5


def master_profile(customers: DataFrame, year: int = AGE_YEAR) -> DataFrame:
    """One row per customer id: gender (largest stored value) and age (null without birth date)."""
    return (customers.groupBy("customer_id")
            .agg(F.max("gender").alias("gender"), F.max("birth_date").alias("birth_date"))
            .select("customer_id", "gender", (F.lit(year) - F.year("birth_date")).cast("int").alias("age")))


def age_band(age: Column) -> Column:
    """Struct (band_order, age_band) of the ordered bands; null outside them."""
    expr = None
    for order, label, low, high in AGE_BANDS:
        cond = (age > low) & (age <= high)
        value = F.struct(F.lit(order).alias("band_order"), F.lit(label).alias("age_band"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def band_table(spark) -> DataFrame:
    return spark.createDataFrame([(o, label) for o, label, _, _ in AGE_BANDS], "band_order int, age_band string")


def banded_profile(customers: DataFrame) -> DataFrame:
    return (master_profile(customers).withColumn("_b", age_band(F.col("age")))
            .select("customer_id", "gender", "age", F.col("_b.band_order").alias("band_order"),
                    F.col("_b.age_band").alias("age_band")))


def age_bands(customers: DataFrame) -> DataFrame:
    """Customers per ordered age band; all bands present."""
    counts = banded_profile(customers).groupBy("band_order").agg(F.count(F.lit(1)).alias("customers"))
    return (F.broadcast(band_table(customers.sparkSession)).join(counts, "band_order", "left")
            .select("band_order", "age_band", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))


def age_gender_crosstab(customers: DataFrame) -> DataFrame:
    """Band x gender counts with column (gender) and row (band) shares, 3 decimals."""
    people = banded_profile(customers).where(F.col("age_band").isNotNull() & F.col("gender").isNotNull())
    cells = people.groupBy("age_band", "gender").agg(F.count(F.lit(1)).alias("n"))
    genders = cells.select("gender").distinct()
    grid = band_table(customers.sparkSession).select("age_band").crossJoin(genders)
    full = grid.join(cells, ["age_band", "gender"], "left").withColumn(
        "customers", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    by_gender = full.groupBy("gender").agg(F.sum("customers").alias("_g"))
    by_band = full.groupBy("age_band").agg(F.sum("customers").alias("_b"))
    return (full.join(by_gender, "gender").join(by_band, "age_band")
            .select("age_band", "gender", "customers",
                    F.bround(F.try_divide(F.col("customers").cast("double"), F.col("_g").cast("double")), 3)
                    .alias("share_of_gender"),
                    F.bround(F.try_divide(F.col("customers").cast("double"), F.col("_b").cast("double")), 3)
                    .alias("share_of_band")))


def customer_age_position(customers: DataFrame) -> DataFrame:
    """Zero-based position by band (nulls last), age descending (nulls last), id."""
    profile = banded_profile(customers)
    order = [F.col("band_order").asc_nulls_last(), F.col("age").desc_nulls_last(), F.col("customer_id").asc()]
    return (with_position(profile, order, "position")
            .select("customer_id", "age", F.col("band_order").cast("int"), "age_band", "position"))


def age_extremes(customers: DataFrame, count: int = EXTREME_COUNT) -> DataFrame:
    """The youngest and the oldest customers with a known age."""
    aged = master_profile(customers).where(F.col("age").isNotNull()).select("customer_id", "age")
    parts = []
    for direction, order in (("youngest", [F.col("age").asc(), F.col("customer_id").asc()]),
                             ("oldest", [F.col("age").desc(), F.col("customer_id").asc()])):
        top = aged.orderBy(*order).limit(count)
        parts.append(top.select(F.lit(direction).alias("direction"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "customer_id", "age"))
    return parts[0].unionByName(parts[1])


def enriched_lines(ledger: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    """Ledger lines of master customers with category, gender and age."""
    profile = stored_facts(master_profile(customers), "profiles")
    return (ledger.join(profile, "customer_id", "inner")
            .join(catalogue.select("product_id", "category"), "product_id", "left")
            .select("order_item_id", "order_id", "customer_id", "order_datetime", "channel", "status",
                    "line_amount", "is_net", "category", "gender", "age"))


def enrichment_counts(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Ledger lines before attaching the master and lines kept after, in one pass."""
    ids = customers.select("customer_id").distinct().withColumn("_in_master", F.lit(True))
    return (ledger.groupBy("customer_id").count().join(ids, "customer_id", "left")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("lines_before"),
                 F.coalesce(F.sum(F.when(F.col("_in_master"), F.col("count"))), F.lit(0)).alias("lines_after")))


def category_age_mix(enriched: DataFrame) -> DataFrame:
    """Age-band shares of gross lines within each category."""
    cells = (enriched.where(F.col("category").isNotNull())
             .withColumn("_b", age_band(F.col("age"))).where(F.col("_b").isNotNull())
             .groupBy("category", F.col("_b.age_band").alias("age_band")).agg(F.count(F.lit(1)).alias("lines")))
    totals = cells.groupBy("category").agg(F.sum("lines").alias("_t"))
    return (cells.join(totals, "category")
            .select("category", "age_band", "lines", (F.col("lines") / F.col("_t")).alias("share")))
