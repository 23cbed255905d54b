"""Roll a daily inventory feed into annual totals as rows arrive.

A stateful streaming aggregation keyed by (entity, country, label, gas,
year) keeps one state row per key with no watermark, so rows arriving long
after their day -- or out of order -- still update their year.  State per
key is bounded: one sum, one latest day and the set of reported days (at
most 366).  Each micro-batch writes only the totals that it changed, to
partitions of its own, and readers take the newest total of every key.  A batch
that is repeated after a failure replaces its own partitions and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ghgspark.functions import finite_or_null
from ghgspark.streaming.inventory_ingest import read_inventory_stream

KEYS = ["reporting_entity", "iso3_country", "original_inventory_sector", "gas"]
TOTALS = T.StructType(
    [
        *[T.StructField(key, T.StringType()) for key in KEYS],
        T.StructField("year", T.IntegerType()),
        T.StructField("emissions_quantity", T.DoubleType()),
        T.StructField("days_reported", T.IntegerType()),
        T.StructField("last_day", T.TimestampNTZType()),
    ]
)


def daily_totals_state(rows: DataFrame) -> DataFrame:
    """The running aggregation over daily rows (streaming or batch)."""
    v = finite_or_null("emissions_quantity")
    reported = v.isNotNull()
    return (
        rows.where(F.col("temporal_granularity") == "day")
        .groupBy(*KEYS, F.year("start_time").alias("year"))
        .agg(
            F.sum(v).alias("emissions_quantity"),
            F.collect_set(F.when(reported, F.to_date("start_time"))).alias("days"),
            F.max(F.when(reported, F.col("start_time"))).alias("last_day"),
        )
    )


def finish_totals(state: DataFrame) -> DataFrame:
    """Turn the state rows into the totals table."""
    return state.select(
        *KEYS, "year", "emissions_quantity", F.size("days").cast("int").alias("days_reported"), "last_day"
    )


def start_daily_totals(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the roll-up into ``out``, which belongs to this ``checkpoint``; :func:`read_daily_totals` reads it."""
    state = daily_totals_state(read_inventory_stream(spark, source, glob, fmt=fmt, max_files=max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = finish_totals(batch).withColumn("batch_id", F.lit(batch_id))
        writer = changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("year", "batch_id").parquet(out)

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current total of every key."""
    written = spark.read.schema(T.StructType([*TOTALS.fields, T.StructField("batch_id", T.LongType())])).parquet(out)
    values = F.struct("emissions_quantity", "days_reported", "last_day")
    newest = written.groupBy(*KEYS, "year").agg(F.max_by(values, "batch_id").alias("total"))
    return newest.select(*KEYS, "year", "total.*")
