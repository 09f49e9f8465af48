"""Shared plumbing of the jobs: run folders, table output and reports."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_folder

log = logging.getLogger("tillroll")


class RunOutput:
    """Where one run of a job writes its tables (a fresh folder per run)."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` and return the stored table.

        Reading the stored table back cuts the lineage: later steps start from
        the files instead of recomputing the plan.
        """
        df.write.mode("overwrite").parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """``write``, and tell on standard error where the table is."""
        stored = self.write(df, name)
        print(f"{name}: stored in {self.path(name)}", file=sys.stderr)
        return stored

    def write_many(self, tables: dict[str, DataFrame | Callable[[], DataFrame]],
                   parallel: int = 4, partition_by: str | None = None) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored tables.

        Each write is its own Spark job; submitting them from several threads
        lets the scheduler run their stages side by side instead of leaving
        executors idle between small jobs. A value may be a function building
        the frame, for frames whose construction itself runs Spark jobs (global
        positions); it is then built in the worker thread too. The first
        failure is raised.
        """
        def build_and_write(name: str, table) -> DataFrame:
            return self.write(table() if callable(table) else table, name, partition_by)

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(build_and_write, name, table) for name, table in tables.items()}
            return {name: future.result() for name, future in futures.items()}


def report(name: str, df: DataFrame) -> dict:
    """Compute a small one-row report (counts), show it on standard error, log it and return it."""
    row = df.first()
    values = row.asDict() if row is not None else {}
    print(f"{name}: {values}", file=sys.stderr)
    log.info("%s: %s", name, values)
    return values
