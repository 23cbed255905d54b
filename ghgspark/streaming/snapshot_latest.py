"""Keep, per gas, the newest snapshot release as release files arrive.

Every micro-batch lands in a release table partitioned by gas, release and
batch id; writing a batch overwrites only its own partitions, so a batch
replayed after a restart replaces itself instead of adding rows twice.
Readers see, per gas, only the greatest release present -- a newer release
replaces the older one even when the older one arrives later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ghgspark.sources.schemas import SECTOR_SNAPSHOT
from ghgspark.sources.snapshot import nan_to_null


def read_snapshot_stream(
    spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SECTOR_SNAPSHOT).format("parquet").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def start_snapshot_latest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files: int | None = None,
) -> StreamingQuery:
    """Start landing release rows in ``table``; see :func:`latest_releases` to read it."""
    rows = read_snapshot_stream(spark, source, glob, max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        (
            nan_to_null(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("gas", "snapshot", "batch_id")
            .parquet(table)
        )

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def latest_releases(spark: SparkSession, table: str) -> DataFrame:
    """Per gas, every row of its greatest release present in ``table``."""
    schema = T.StructType([*SECTOR_SNAPSHOT.fields, T.StructField("batch_id", T.LongType())])
    landed = spark.read.schema(schema).parquet(table)
    newest = landed.groupBy("gas").agg(F.max("snapshot").alias("snapshot"))
    return landed.join(newest, on=["gas", "snapshot"], how="left_semi").select(
        *SECTOR_SNAPSHOT.fieldNames()
    )
