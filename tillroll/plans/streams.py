"""Jobs that run the incremental log pipelines until they have caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.weblog import DAILY_ACTIVE_USERS_SQL, PRODUCT_INTEREST_SQL
from tillroll.session import run_folder
from tillroll.sources import ShopData
from tillroll.sources.tables import table_path
from tillroll.streaming.logs import StreamRun
from tillroll.streaming.logs import daily_active_users_stream as start_dau
from tillroll.streaming.logs import product_interest_stream as start_interest


def log_source(data_dir: str) -> str:
    """Glob of the web log in a data folder. The trailing wildcard makes the path
    a glob, which the file stream source accepts whether the log is stored as
    one Parquet file or as a folder of Parquet files."""
    return table_path(data_dir, "web_logs") + "*"


def daily_active_users_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the streaming daily-active-users pipeline over the log files present
    and return the published per-date table. Reusing ``folder`` resumes."""
    run = StreamRun(folder or run_folder(spark, "daily_active_users_stream"))
    start_dau(spark, log_source(data_dir), run).awaitTermination()
    return run.latest(spark)


def product_interest_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the streaming product interest pipeline over the log files present
    and return the published top products. Reusing ``folder`` resumes."""
    shop = ShopData(spark, data_dir)
    run = StreamRun(folder or run_folder(spark, "product_interest_stream"))
    start_interest(spark, log_source(data_dir), shop.products, run).awaitTermination()
    return run.latest(spark)


# Reference SQL (DuckDB dialect): after catching up, the streams equal the batch jobs.

DAILY_ACTIVE_USERS_STREAM_SQL = DAILY_ACTIVE_USERS_SQL

PRODUCT_INTEREST_STREAM_SQL = PRODUCT_INTEREST_SQL
