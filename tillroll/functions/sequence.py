"""Previous event of the same key, without one task per key.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task;
a single account holding a large share of all orders would then be sorted by
one executor. ``with_previous_time`` instead numbers all rows in the total
order (key, time, tie) with distributed global positions (range partitioning
splits a hot key across tasks) and pairs each row with the row one position
earlier through an equi-join on the position, whose keys are unique and so
spread evenly. The row before belongs to the same key unless it is the key's
first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.positions import with_position


def with_previous_time(df: DataFrame, key: str, time: str, tie: str, previous: str = "previous_time") -> DataFrame:
    """Add ``previous`` = ``time`` of the row before, per ``key``, in (time, tie) order.

    Null for the first row of a key. ``(key, tie)`` must be unique.
    """
    positioned = with_position(df, [F.col(key), F.col(time), F.col(tie)], "_tr_p")
    before = positioned.select((F.col("_tr_p") + 1).alias("_tr_p"), F.col(key).alias("_tr_key"),
                               F.col(time).alias("_tr_time"))
    return (positioned.join(before, "_tr_p", "left")
            .withColumn(previous, F.when(F.col("_tr_key") == F.col(key), F.col("_tr_time")))
            .drop("_tr_p", "_tr_key", "_tr_time"))
