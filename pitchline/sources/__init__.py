"""Input tables: declared schemas, readers, writers and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.sources.schemas import SCHEMAS
from pitchline.sources.tables import read_table


class Tables:
    """The input tables under one folder, each read on first use with its schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


__all__ = ["SCHEMAS", "Tables", "read_table"]
