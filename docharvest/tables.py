"""Access to the input tables of a harvest, each read with its explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docharvest.schemas import TABLE_SCHEMAS


class Tables:
    """Reads ``<root>/<name>.parquet`` for the harvest's input tables.

    Reading with a fixed schema makes the job independent of what the files
    declare and lets Spark push filters and column pruning into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
