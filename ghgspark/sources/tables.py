"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ghgspark.sources.schemas import TABLE_SCHEMAS

FORMATS = ("parquet", "csv", "json")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.<fmt>`` (a file or a folder of parts)."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table, read with its declared schema (never inferred).

    ``fmt`` is ``parquet`` (default), ``csv`` (with a header row; empty
    cells are null) or ``json`` (one object per line).
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    reader = spark.read.schema(TABLE_SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(table_path(root, name, fmt))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).inventory_facts``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)
