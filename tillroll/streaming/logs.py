"""Incremental log pipelines with Structured Streaming.

Both pipelines read the web log as a stream of Parquet files in bounded
batches, keep their running state in Spark's state
store and republish a small result table after every batch. Progress and
state live in a checkpoint folder, so a stopped pipeline restarted with the
same folder resumes where it stopped without losing or double-counting events.

No watermark is set: log rows arrive up to days late and every late event must
still update its own date, so no state is ever evicted. The state therefore
grows with the distinct (date, customer) pairs, or log ids, seen. It is kept in
RocksDB, on local disk rather than in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.weblog import interest_points, top_interest
from tillroll.sources.tables import WEB_LOGS, check_schema

BYTES_PER_BATCH = 64 << 30
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamRun:
    """Where a streaming pipeline keeps its progress and publishes its table."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder.rstrip('/')}/checkpoint"

    @property
    def published(self) -> str:
        return f"{self.folder.rstrip('/')}/published"

    def publish(self, table: DataFrame, batch_id: int) -> None:
        """Write the whole current table as one file, in a folder of its own for each batch.

        Earlier tables stay, so readers always find one, and a batch that is
        replayed after a failure replaces only its own. Only the finished rows
        meet in one task; every part of the state is updated in its own.
        """
        table.repartition(1).write.mode("overwrite").parquet(f"{self.published}/batch={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The table as last published."""
        tables = spark.read.parquet(self.published)
        newest = tables.agg(F.max("batch")).first()[0]
        return (tables if newest is None else tables.where(F.col("batch") == newest)).drop("batch")


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The log as a file stream with the declared schema, about 64 GB or ``files_per_batch`` files per batch.

    ``source`` is a folder of Parquet files or a glob pattern (a glob also
    accepts a single Parquet file). Files that appear later are picked up by
    the next batch. State that the stream keeps goes to RocksDB, so that it may
    outgrow the executors' memory; this sets the session's state store provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    check_schema(spark.read.parquet(source).schema, WEB_LOGS, source)
    return (spark.readStream.schema(WEB_LOGS)
            .option(*size)
            .parquet(source))


def daily_active_users_stream(spark: SparkSession, source: str, run: StreamRun, files_per_batch: int | None = None,
                              until_caught_up: bool = True):
    """Start (or resume) the incremental daily-active-users pipeline.

    Each batch adds its new (date, customer) pairs to the state and the
    per-date counts are republished. With ``until_caught_up`` the query
    processes all files present and stops; otherwise it keeps running.
    """
    events = log_stream(spark, source, files_per_batch)
    counts = (events.where(F.col("customer_id").isNotNull())
              .select(F.to_date("event_time").alias("event_date"), "customer_id")
              .dropDuplicates(["event_date", "customer_id"])
              .groupBy("event_date").agg(F.count(F.lit(1)).alias("active_customers")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", run.checkpoint)
              .foreachBatch(run.publish))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def product_interest_stream(spark: SparkSession, source: str, products: DataFrame, run: StreamRun,
                            top: int = 20, files_per_batch: int | None = None, until_caught_up: bool = True, **score_args):
    """Start (or resume) the incremental product interest pipeline.

    Per-product score sums are additive counters in the state store; events
    with an already seen log_id are dropped first, however late they arrive.
    After each batch the top products, with catalogue details, are republished.
    """
    events = log_stream(spark, source, files_per_batch)
    scores = (events.where(F.col("product_id").isNotNull())
              .select("log_id", "product_id", interest_points(events, **score_args).alias("points"))
              .dropDuplicates(["log_id"])
              .groupBy("product_id").agg(F.sum("points").alias("interest_score")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        run.publish(top_interest(batch, products, top), batch_id)

    writer = (scores.writeStream.outputMode("complete")
              .option("checkpointLocation", run.checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()
