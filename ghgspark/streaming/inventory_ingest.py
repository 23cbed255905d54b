"""Ingest inventory files as they arrive, exactly once per file.

Two file-sink queries share the source: valid rows go to the facts table
(partitioned by reporting entity) and rejected rows to the quarantine.  The
file source records every file it has read in its checkpoint and the file
sink commits output through its own log, so a stopped and restarted run
neither skips nor repeats a file.  Run once with ``availableNow`` for a
bulk load, or with a processing-time trigger to keep the table current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ghgspark.sources.inventory import quarantined_rows, valid_rows, with_reason
from ghgspark.sources.schemas import FACT_COLUMNS, INVENTORY_FACTS


def read_inventory_stream(
    spark: SparkSession, source: str, glob: str | None = None, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """Inventory files anywhere under ``source`` (nested folders included) as a stream, with the declared schema."""
    reader = spark.readStream.schema(INVENTORY_FACTS).format(fmt).option("recursiveFileLookup", True)
    if fmt == "csv":
        reader = reader.option("header", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def start_inventory_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Start the facts and quarantine queries; returns both handles.

    ``<out>/facts`` is partitioned by ``reporting_entity``;
    ``<out>/quarantine`` keeps the rejected rows with their reason.
    """
    checked = with_reason(read_inventory_stream(spark, source, glob, fmt, max_files))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    facts = (
        valid_rows(checked)
        .writeStream.format("parquet")
        .partitionBy("reporting_entity")
        .option("path", os.path.join(out, "facts"))
        .option("checkpointLocation", os.path.join(checkpoint, "facts"))
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        quarantined_rows(checked)
        .writeStream.format("parquet")
        .option("path", os.path.join(out, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
        .trigger(**trigger)
        .start()
    )
    return [facts, quarantine]


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The facts table (eight columns, declared order) and the quarantine."""
    fields = [f for f in INVENTORY_FACTS.fields if f.name in FACT_COLUMNS]
    facts = spark.read.schema(T.StructType(fields)).parquet(os.path.join(out, "facts")).select(*FACT_COLUMNS)
    with_reason_schema = T.StructType([*fields, T.StructField("reason", T.StringType())])
    quarantine = spark.read.schema(with_reason_schema).parquet(os.path.join(out, "quarantine"))
    quarantine = quarantine.select(*FACT_COLUMNS, "reason")
    return facts, quarantine


def ingest_inventories(
    spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Bulk-load every file not loaded yet, then return the facts and the quarantine."""
    for q in start_inventory_ingest(spark, source, out, checkpoint, glob, fmt, available_now=True):
        q.awaitTermination()
    return read_ingested(spark, out)
