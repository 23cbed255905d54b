"""Report sinks: partitioned Parquet tables and CSV downloads.

Writes go to a caller-given location or, by default, to a new folder under
the session's shared checkpoint root, so that every executor can reach them.
Each writer returns the table as read back from where it was written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir


def write_partitioned(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    out: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_by``; return it read back.

    Rows are rebalanced by the partition columns before the write: each task
    writes few files per partition value, and AQE splits a partition value
    that holds too many rows over several tasks instead of one.  Rows that are
    dealt out that way already need no further shuffle (``rebalance=False``).
    """
    path = out or new_work_dir(spark, name)
    writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv_report(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    out: str | None = None,
    sort_by: Sequence = (),
) -> str:
    """Write a CSV download with a header, one folder per partition value.

    With ``sort_by`` the rows are range-partitioned and sorted, so the part
    files read in order.  Strings are written byte for byte (Spark's CSV
    writer would otherwise trim their leading and trailing spaces).
    Returns the folder written.
    """
    path = out or new_work_dir(spark, name)
    data = df.orderBy(*sort_by) if sort_by else df
    writer = (
        data.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV report written by :func:`write_csv_report`."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_changed_releases(
    source: DataFrame, build: Callable[[DataFrame], DataFrame], path: str, keys: Sequence[str] = ("gas", "snapshot")
) -> DataFrame:
    """Keep the table ``build(source)`` under ``path`` current, release by release; return it read back.

    ``<path>/releases`` lists the releases that the table holds, each with its
    number of rows and a checksum of them.  Only new and changed releases are
    built, and only their partitions are written; without any, nothing is.  A
    release is listed once its rows are written, so a run that breaks off is
    made up for by the next.  ``build`` must keep ``keys`` and treat every
    release by itself.
    """
    spark, listed, rows = source.sparkSession, f"{path}/releases", f"{path}/rows"
    checksum = F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)"))
    releases = source.groupBy(*keys).agg(F.count("*").alias("n_rows"), checksum.cast("string").alias("checksum"))
    releases.limit(0).write.mode("append").partitionBy(*keys).parquet(listed)  # makes the list if there is none
    known = spark.read.schema(releases.schema).parquet(listed)
    # One row per release, a few hundred at most.
    changed = releases.join(known, [*keys, "n_rows", "checksum"], "left_anti").toArrow()
    table = build(source)
    if changed.num_rows:
        fresh = spark.createDataFrame(changed, releases.schema)
        built = build(source.join(F.broadcast(fresh), list(keys), "left_semi"))
        for part, target in ((built.hint("rebalance", *keys), rows), (fresh, listed)):
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(target)
    elif known.isEmpty():
        return table
    return spark.read.schema(table.schema).parquet(rows).select(*table.columns)
