"""Read CSV members of ZIP archives (one archive per reporting entity, say) as rows.

Spark's CSV reader does not open archives, so each archive is read as one
binary file row and decoded inside a task: ``mapInPandas`` streams every CSV
member in chunks and yields its cells as strings, byte for byte.  Types are
then applied on the JVM side with the declared schema (``try_cast``), so a
malformed number becomes null instead of failing the load.  One archive is
held in memory at a time (the binary file source reads whole files, up to
2 GB each).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgspark.sources.inventory import clean_facts, rejection_reason
from ghgspark.sources.schemas import FACT_COLUMNS, INVENTORY_FACTS

CHUNK_ROWS = 100_000


def _member_rows(columns: list[str]):
    """Task-side decoder: archive rows in, string rows of every CSV member out."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if not member.lower().endswith(".csv"):
                            continue
                        with archive.open(member) as handle:
                            chunks = pd.read_csv(
                                handle, dtype=str, keep_default_na=False, chunksize=CHUNK_ROWS
                            )
                            for chunk in chunks:
                                out = pd.DataFrame({c: chunk[c] if c in chunk.columns else None for c in columns})
                                out.insert(0, "member", member)
                                out.insert(0, "archive", path)
                                yield out

    return decode


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.zip") -> DataFrame:
    """Rows of every CSV member of the archives under ``path``, typed by ``schema``.

    Columns are matched by name (a member lacking a column yields nulls in
    it); empty cells are null; ``archive`` and ``member`` name the source.
    """
    names = schema.fieldNames()
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    text_schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )
    text = raw.mapInPandas(_member_rows(names), text_schema)
    typed = []
    for field in schema.fields:
        cell = F.nullif(F.col(field.name), F.lit(""))
        typed.append((cell if field.dataType == T.StringType() else cell.try_cast(field.dataType)).alias(field.name))
    return text.select("archive", "member", *typed)


def ingest_inventory_archives(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load every inventory archive under ``path`` into ``<out>/facts`` and ``<out>/quarantine``.

    Rows are kept in partitions by archive and reporting entity.  Each run
    rewrites those it loads, so a rerun after a stop yields the same table and
    rows from other archives stay.
    """
    read = read_zipped_csv(spark, path, INVENTORY_FACTS)
    cleaned = clean_facts(read, F.md5("archive").alias("archive"))
    checked = cleaned.withColumn("reason", rejection_reason()).persist()
    try:
        (
            checked.where(F.col("reason").isNull())
            .drop("reason")
            .hint("rebalance", "archive", "reporting_entity")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive", "reporting_entity")
            .parquet(f"{out}/facts")
        )
        (
            checked.where(F.col("reason").isNotNull())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive")
            .parquet(f"{out}/quarantine")
        )
    finally:
        checked.unpersist()
    fields = [f for f in INVENTORY_FACTS.fields if f.name in FACT_COLUMNS]
    facts = spark.read.schema(T.StructType(fields)).parquet(f"{out}/facts").select(*FACT_COLUMNS)
    with_reason = T.StructType([*fields, T.StructField("reason", T.StringType())])
    quarantine = spark.read.schema(with_reason).parquet(f"{out}/quarantine").select(*FACT_COLUMNS, "reason")
    return facts, quarantine
