"""Ingest jobs: inventory facts (bulk and streamed), snapshot releases and daily roll-ups.

Each job reads the files of a folder as its incoming files, keeps its
checkpoints and output under a new folder of the session's checkpoint root,
and returns the resulting table as read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ghgspark.session import new_work_dir
from ghgspark.sources import snapshot as snap
from ghgspark.streaming import daily_totals, snapshot_latest
from ghgspark.streaming.inventory_ingest import ingest_inventories, read_ingested, start_inventory_ingest

# Each table is one file or a folder of part files; as patterns, which streams need to read a single file.
FACTS_TABLE = "inventory_facts[.]parquet"
SNAPSHOT_TABLE = "sector_snapshot[.]parquet"
RELEASE_GAS = "co2e_100yr"


def ingest_inventories_job(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load the inventory files into the typed facts table (valid rows)."""
    work = new_work_dir(spark, "inventory_ingest")
    facts, _ = ingest_inventories(
        spark, os.path.join(root, FACTS_TABLE), os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )
    return facts


def stream_inventory_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the inventory files one per micro-batch into the facts table.

    Runs on a processing-time trigger until every present file is in, then
    stops; the table is the same as the bulk load's.
    """
    work = new_work_dir(spark, "inventory_stream")
    out, ck = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    queries = start_inventory_ingest(
        spark, os.path.join(root, FACTS_TABLE), out, ck, available_now=False, processing_time="1 second", max_files=1
    )
    for q in queries:
        q.processAllAvailable()
        q.stop()
    facts, _ = read_ingested(spark, out)
    return facts


def stream_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual totals of the daily feed, rolled up as a stream."""
    work = new_work_dir(spark, "daily_totals")
    out = os.path.join(work, "totals")
    source = os.path.join(root, FACTS_TABLE)
    daily_totals.start_daily_totals(spark, source, out, os.path.join(work, "checkpoint")).awaitTermination()
    return daily_totals.read_daily_totals(spark, out)


def load_release_files(spark: SparkSession, path: str, gas: str = RELEASE_GAS, release: str | None = None) -> DataFrame:
    """Land the release files under ``path`` in a table partitioned by gas and release; load one release of ``gas``.

    The newest release is loaded unless ``release`` names one; an unknown gas or release is an error.
    """
    work = new_work_dir(spark, "snapshot_table")
    snap.write_snapshot_table(snap.read_release_files(spark, path), work)
    return snap.load_release(snap.read_snapshot_table(spark, work), gas, release)


def stream_snapshot_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Per gas, the newest release's rows, kept current as release files stream in."""
    work = new_work_dir(spark, "snapshot_stream")
    table = os.path.join(work, "releases")
    snapshot_latest.start_snapshot_latest(
        spark, os.path.join(root, SNAPSHOT_TABLE), table, os.path.join(work, "checkpoint")
    ).awaitTermination()
    return snapshot_latest.latest_releases(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

INGEST_INVENTORIES_SQL = """
WITH c AS (
  SELECT nullif(reporting_entity, '') AS reporting_entity, nullif(iso3_country, '') AS iso3_country,
         nullif(original_inventory_sector, '') AS original_inventory_sector, nullif(gas, '') AS gas,
         CASE WHEN isnan(emissions_quantity) OR isinf(emissions_quantity) THEN NULL ELSE emissions_quantity END
           AS emissions_quantity,
         nullif(emissions_quantity_units, '') AS emissions_quantity_units, start_time, end_time
  FROM inventory_facts
)
SELECT * FROM c
WHERE reporting_entity IS NOT NULL AND iso3_country IS NOT NULL AND original_inventory_sector IS NOT NULL
  AND gas IS NOT NULL AND start_time IS NOT NULL AND NOT coalesce(end_time < start_time, false)
"""

STREAM_INVENTORY_INGEST_SQL = INGEST_INVENTORIES_SQL

STREAM_DAILY_TOTALS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN isnan(emissions_quantity) OR isinf(emissions_quantity) THEN NULL ELSE emissions_quantity END AS v
  FROM inventory_facts WHERE temporal_granularity = 'day'
)
SELECT reporting_entity, iso3_country, original_inventory_sector, gas, CAST(year(start_time) AS INTEGER) AS year,
       sum(v) AS emissions_quantity,
       CAST(count(DISTINCT CAST(start_time AS DATE)) FILTER (WHERE v IS NOT NULL) AS INTEGER) AS days_reported,
       max(start_time) FILTER (WHERE v IS NOT NULL) AS last_day
FROM d GROUP BY ALL
"""

SNAPSHOT_COLUMNS = """snapshot, gas, year, continent_ct, iso3_country, country, sector, subsector, asset_type,
  CASE WHEN isnan(emissions_quantity) THEN NULL ELSE emissions_quantity END AS emissions_quantity,
  CASE WHEN isnan(activity) THEN NULL ELSE activity END AS activity,
  CASE WHEN isnan(capacity) THEN NULL ELSE capacity END AS capacity,
  CASE WHEN isnan(emissions_factor) THEN NULL ELSE emissions_factor END AS emissions_factor, count"""

STREAM_SNAPSHOT_LATEST_SQL = f"""
SELECT {SNAPSHOT_COLUMNS} FROM sector_snapshot s
WHERE snapshot = (SELECT max(snapshot) FROM sector_snapshot t WHERE t.gas = s.gas)
"""
