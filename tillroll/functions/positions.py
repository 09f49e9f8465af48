"""Distributed global positions, rank buckets and exact quantiles.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. These helpers number rows in a total order without that bottleneck:

1. range-partition on the sort key (Spark samples the key, so one hot value is
   split across partitions by the unique tie-breaker that ends the key),
2. sort within each partition and take each row's index inside its partition,
3. save the result once with ``checkpoint()`` so the sampled partition bounds
   stay fixed for the next steps,
4. count rows per partition (one row per partition, a proven size bound),
   turn the counts into offsets and broadcast them back.

Exact quantiles with linear interpolation then only need the rows at the two
positions around ``(n - 1) * q``: no single buffer holds all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_PART = "_tr_part"
_LOCAL = "_tr_local"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order_by: list[Column], position: str = "position",
                  num_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add a zero-based ``position`` of every row in the total order ``order_by``.

    ``order_by`` must end with a unique key so the order is total. With
    ``total``, a column of that name carries the number of rows. The result is
    backed by a checkpoint in the shared work folder.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_tr_rows"))
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_tr_rows").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_tr_offset"),
        F.sum("_tr_rows").over(Window.partitionBy()).alias("_tr_total"))
    out = (ranged.join(F.broadcast(offsets), _PART)
           .withColumn(position, F.col("_tr_offset") + F.col(_LOCAL)))
    if total:
        out = out.withColumn(total, F.col("_tr_total"))
    return out.drop(_PART, _LOCAL, "_tr_offset", "_tr_total")


def rank_bucket(position0: Column, count: Column, buckets: int) -> Column:
    """Bucket 1..k of a zero-based position among ``count`` rows.

    b = max(1, ceil(p0 * k / (n - 1))), and 1 when n = 1; exact integer
    arithmetic, so equal splits never depend on floating point.
    """
    k = F.lit(buckets).cast("long")
    span = (count - 1).cast("long")
    ceil_div = F.floor((position0 * k + span - 1) / F.when(span > 0, span))
    return F.when(count <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ceil_div.cast("int"))).cast("int")


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float],
                    num_partitions: int | None = None) -> DataFrame:
    """One row with a column per named quantile of ``value`` (nulls ignored).

    Linear interpolation between the two nearest ranks, as in the usual
    "type 7" definition; null on empty input. Works by global positions: only
    the rows at the two ranks around ``(n - 1) * q`` reach the final
    aggregate, so no task ever holds all values.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # The value itself does not make the order total; a row id does.
    vals = vals.withColumn("_id", F.monotonically_increasing_id())
    positioned = with_position(vals, [F.col("_v"), F.col("_id")], "_pos", num_partitions, total="_n")
    pos = F.col("_pos")
    wanted = F.lit(False)
    picks = []
    for name, q in quantiles.items():
        h = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(h), F.ceil(h)
        wanted = wanted | (pos == lo) | (pos == hi)
        v_lo = F.max(F.when(pos == lo, F.col("_v")))
        v_hi = F.max(F.when(pos == hi, F.col("_v")))
        picks.append((v_lo + F.max(h - lo) * (v_hi - v_lo)).alias(name))
    return positioned.where(wanted).agg(*picks)


def small_percentiles(df: DataFrame, value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row of exact percentiles for a column with few distinct values.

    Spark's ``percentile`` keeps one counter per distinct value, so this suits
    day counts and order counts, whose domains stay small at any scale.
    """
    return df.agg(*[F.percentile(F.col(value).cast("double"), q).alias(name)
                    for name, q in quantiles.items()])


def exact_quantiles_by(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Like ``exact_quantiles``, one row for every ``group`` (null included) that has a value.

    All groups share one global order, so a large group is spread over many tasks.
    """
    vals = (df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
            .withColumn("_id", F.monotonically_increasing_id()))
    positioned = with_position(vals, [F.col("_g"), F.col("_v"), F.col("_id")], "_pos")
    bounds = positioned.groupBy(F.col("_g").alias("_group")).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    placed = positioned.join(bounds, F.col("_g").eqNullSafe(F.col("_group"))).withColumn("_pos", F.col("_pos") - F.col("_first"))
    wanted, picks = F.lit(False), []
    for name, q in quantiles.items():
        at = (F.col("_n") - 1) * F.lit(float(q))
        low, high = F.floor(at), F.ceil(at)
        wanted = wanted | (F.col("_pos") == low) | (F.col("_pos") == high)
        v_low, v_high = (F.max(F.when(F.col("_pos") == x, F.col("_v"))) for x in (low, high))
        picks.append((v_low + F.max(at - low) * (v_high - v_low)).alias(name))
    return placed.where(wanted).groupBy(F.col("_g").alias(group)).agg(*picks)
