"""Intermediate tables of a run, kept in the shared work folder.

A stored table cuts the lineage: later steps read files that every executor
can reach, so a lost executor costs only the tasks that were running on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_folder


class WorkTables:
    """Parquet tables in a fresh folder of one run below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._count = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self.folder}/{self._count:02d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_side(self, df: DataFrame, name: str, most: int = 1_000_000) -> DataFrame:
        """Store a narrow table that documents are to be joined with.

        Up to ``most`` rows of a few numbers fit into every executor and are
        broadcast, so the texts stay where they are; a larger table is left to
        a shuffle join.
        """
        stored = self.store(df, name)
        return F.broadcast(stored) if stored.count() <= most else stored
