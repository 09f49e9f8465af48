"""Running totals over one global order, without one task per key.

A window partitioned by customer puts every row of a customer into one task.
Here the whole table is sorted by range over all tasks, each task takes its own
running values, and what the tasks before (or after) it hold is carried over
from a table with one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_PART = "_tr_part"


def with_running(df: DataFrame, order: list[str], totals: dict[str, Column], latest: dict[str, Column],
                 coming: dict[str, Column]) -> DataFrame:
    """Add running values in the order of the columns ``order``, the row itself included.

    ``totals`` are sums of all rows so far, ``latest`` the last non-null value so
    far and ``coming`` the next non-null value. The sorted table is backed by a
    checkpoint in the shared work folder.
    """
    checkpoint_dir(df.sparkSession)
    values = {**totals, **latest, **coming}
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumns({f"_tr_{name}": value for name, value in values.items()})
              .repartitionByRange(parts, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))
    place = F.struct(*order)

    def window(by: Window, columns: list[Column], last: int) -> Window:
        return by.orderBy(*columns).rowsBetween(Window.unboundedPreceding, last)

    def carried(kind: dict[str, Column], pick) -> list[Column]:
        return [pick(F.col(f"_tr_{name}"), F.when(F.col(f"_tr_{name}").isNotNull(), place)).alias(f"_tr_{name}") for name in kind]

    held = ranged.groupBy(_PART).agg(*[F.sum(f"_tr_{name}").alias(f"_tr_{name}") for name in totals],
                                     *carried(latest, F.max_by), *carried(coming, F.min_by))
    whole = Window.partitionBy()
    before, after = window(whole, [F.asc(_PART)], -1), window(whole, [F.desc(_PART)], -1)
    outside = held.select(
        _PART, *[F.sum(f"_tr_{name}").over(before).alias(f"_tr_out_{name}") for name in totals],
        *[F.last(f"_tr_{name}", ignorenulls=True).over(before).alias(f"_tr_out_{name}") for name in latest],
        *[F.last(f"_tr_{name}", ignorenulls=True).over(after).alias(f"_tr_out_{name}") for name in coming])
    inside = Window.partitionBy(_PART)
    ahead, back = window(inside, [F.asc(x) for x in order], 0), window(inside, [F.desc(x) for x in order], 0)
    found = {name: F.coalesce(F.sum(f"_tr_{name}").over(ahead), F.lit(0)) for name in totals}
    found |= {name: F.last(f"_tr_{name}", ignorenulls=True).over(ahead) for name in latest}
    found |= {name: F.last(f"_tr_{name}", ignorenulls=True).over(back) for name in coming}
    local = ranged.select(*df.columns, _PART, *[value.alias(f"_tr_{name}") for name, value in found.items()])
    joined = local.join(F.broadcast(outside), _PART)
    return joined.select(
        *df.columns, *[(F.col(f"_tr_{name}") + F.coalesce(f"_tr_out_{name}", F.lit(0))).alias(name) for name in totals],
        *[F.coalesce(f"_tr_{name}", f"_tr_out_{name}").alias(name) for name in [*latest, *coming]])
