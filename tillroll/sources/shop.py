"""One folder of raw shop tables and the derived tables most analyses share.

``ShopData`` only builds lazy DataFrames; nothing is read until an action runs.
Parameters of the ledger (the analysis period) are fixed per instance so every
analysis of one run sees the same ledger.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import ledger as L
from tillroll.operators import products as P
from tillroll.sources.tables import LOG_COLUMNS, read_named, table_path, typed_logs


class ShopData:
    """Raw and derived shop tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 period_start: str = L.PERIOD_START, period_end: str = L.PERIOD_END, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.period_start = period_start
        self.period_end = period_end

    # Raw tables, read with declared schemas.
    @cached_property
    def orders(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, "shop_orders", self.fmt)

    @cached_property
    def lines(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, "order_lines", self.fmt)

    @cached_property
    def products(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, "shop_products", self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, "shop_customers", self.fmt)

    @cached_property
    def web_logs(self) -> DataFrame:
        return read_named(self.spark, self.data_dir, "web_logs", self.fmt)

    @property
    def web_logs_path(self) -> str:
        return table_path(self.data_dir, "web_logs")

    @cached_property
    def logs(self) -> DataFrame:
        """The five analysis columns of the log, every stored row."""
        if self.fmt == "csv":
            return self.web_logs.select(*LOG_COLUMNS)
        return typed_logs(self.spark, self.web_logs_path)

    # Derived tables.
    @cached_property
    def ledger(self) -> DataFrame:
        return L.build_ledger(self.orders, self.lines, self.period_start, self.period_end)

    @cached_property
    def net(self) -> DataFrame:
        return L.net_ledger(self.ledger)

    @cached_property
    def clean_products(self) -> DataFrame:
        return P.clean_products(self.products)

    @cached_property
    def ledger_margin(self) -> DataFrame:
        return P.ledger_margin(self.ledger, self.clean_products)

    @cached_property
    def net_margin(self) -> DataFrame:
        return self.ledger_margin.where("is_net")

    @cached_property
    def order_facts(self) -> DataFrame:
        return L.order_facts(self.ledger)

    @cached_property
    def net_order_facts(self) -> DataFrame:
        return L.order_facts(self.net)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return L.valid_orders(self.orders, self.period_start, self.period_end)

    @cached_property
    def period_orders(self) -> DataFrame:
        return L.period_orders(self.orders, self.period_start, self.period_end)
