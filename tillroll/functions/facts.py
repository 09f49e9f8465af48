"""One row of facts per key, stored before many rows per key are joined with it.

Spark splits a hot key's partition of a join only if both sides are shuffled for
that join. Facts that were just aggregated by the key are not: they stay where
the aggregate left them, and a customer with a third of all orders would fill one
task. Read from a stored table they are shuffled again or, if small, broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import run_folder


def stored_facts(facts: DataFrame, name: str) -> DataFrame:
    """Write ``facts`` to the shared work folder and return the stored table.

    Also allows Spark to split a hot key where that costs another shuffle after
    the join (``spark.sql.adaptive.forceOptimizeSkewedJoin``).
    """
    spark = facts.sparkSession
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    path = run_folder(spark, name)
    facts.write.parquet(path)
    return spark.read.schema(facts.schema).parquet(path)
