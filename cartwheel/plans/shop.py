"""Access to one folder of shop tables: raw rows and current rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.current import current
from cartwheel.schema import ALL_TABLES
from cartwheel.session import apply_runtime_conf, size_shuffles, stored_size
from cartwheel.sources.tables import POS, bind_columns, read_raw, table_path


class Shop:
    """Lazily read tables of a folder holding ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        apply_runtime_conf(spark)
        paths = [table_path(root, name, ext) for name in ALL_TABLES for ext in ("parquet", "csv")]
        size_shuffles(spark, sum(stored_size(spark, path) for path in paths))
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """All stored rows, repeats included, with their position ``_pos``."""
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.root, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        """One row per key, the row stored last; without ``_pos``."""
        if name not in self._current:
            self._current[name] = current(bind_columns(self.raw(name), name), name).drop(POS)
        return self._current[name]

    @cached_property
    def users(self) -> DataFrame:
        return self.current("users")

    @cached_property
    def products(self) -> DataFrame:
        return self.current("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.current("customer_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.current("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.current("payments")
