"""Appending extracts that arrive in slices (one per month, per source, ...).

``append_tables`` is UNION ALL by column name with a source label; slices whose
schemas drifted are aligned either by null-filling missing columns or by
keeping only the columns all slices share. ``append_audit`` reconciles row
counts (each slice, UNION ALL, UNION DISTINCT). ``head_per_group`` keeps the
first rows of each source without sending a whole source to one task: rows are
salted into buckets, the head of every (source, bucket) is taken first, and
only those few candidates per source are ranked again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def append_tables(parts: list[tuple[str, DataFrame]], label: str | None = "source",
                  columns: str = "fill") -> DataFrame:
    """UNION ALL of ``(source, frame)`` slices by column name.

    ``columns="fill"`` keeps every column and fills the ones a slice lacks with
    null; ``columns="common"`` keeps only the columns of every slice. With a
    ``label``, each row records its slice.
    """
    if columns not in ("fill", "common"):
        raise ValueError("columns must be 'fill' or 'common'")
    frames = [df for _, df in parts]
    if columns == "common":
        shared = [c for c in frames[0].columns if all(c in df.columns for df in frames[1:])]
        frames = [df.select(*shared) for df in frames]
    if label:
        frames = [df.withColumn(label, F.lit(name)) for (name, _), df in zip(parts, frames)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=(columns == "fill")), frames)


def append_audit(parts: list[tuple[str, DataFrame]], label: str = "source") -> DataFrame:
    """Per slice: its rows; on every row the UNION ALL and UNION DISTINCT row counts.

    UNION ALL rows always equal the sum of the slices; the distinct count
    shows how many rows are exact copies within or across slices.
    """
    union_all = append_tables(parts, label=None)
    totals = union_all.agg(F.count(F.lit(1)).alias("union_all_rows")).crossJoin(
        union_all.distinct().agg(F.count(F.lit(1)).alias("union_distinct_rows")))
    per = append_tables(parts, label=label).groupBy(label).agg(F.count(F.lit(1)).alias("slice_rows"))
    names = union_all.sparkSession.createDataFrame([(name,) for name, _ in parts], f"{label} string")
    return (names.join(per, label, "left")
            .select(label, F.coalesce(F.col("slice_rows"), F.lit(0)).cast("bigint").alias("slice_rows"))
            .crossJoin(F.broadcast(totals)))


def labeled_audit(table: DataFrame, label: str, sources: list[str]) -> DataFrame:
    """``append_audit`` for slices that are the ``label`` groups of one table.

    One pass instead of one scan per slice: rows per listed source (0 if
    empty), UNION ALL rows of those sources and their UNION DISTINCT rows
    (the label itself not compared).
    """
    kept = table.where(F.col(label).isin(*sources))
    payload = [c for c in kept.columns if c != label]
    totals = kept.agg(F.count(F.lit(1)).alias("union_all_rows")).crossJoin(
        kept.select(*payload).distinct().agg(F.count(F.lit(1)).alias("union_distinct_rows")))
    per = kept.groupBy(label).agg(F.count(F.lit(1)).alias("slice_rows"))
    names = table.sparkSession.createDataFrame([(s,) for s in sources], f"{label} string")
    return (names.join(per, label, "left")
            .select(label, F.coalesce(F.col("slice_rows"), F.lit(0)).cast("bigint").alias("slice_rows"))
            .crossJoin(F.broadcast(totals)))


def head_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                   position: str = "position", buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each ``group`` in ``order`` (which must be total), numbered 1..n."""
    salted = df.withColumn("_tr_salt", F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(buckets)))
    local = (salted.withColumn("_tr_rn", F.row_number().over(Window.partitionBy(group, "_tr_salt").orderBy(*order)))
             .where(F.col("_tr_rn") <= n).drop("_tr_rn", "_tr_salt"))
    return (local.withColumn(position, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
            .where(F.col(position) <= n))
