"""Jobs that check published data over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgspark.operators import audits
from ghgspark.sources.tables import Tables

GAS = "co2e_100yr"


def current_inventory_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The current revision of every reported inventory value."""
    return audits.current_revisions(Tables(spark, root).inventory_facts)


def asset_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each country's subsector emissions the individual assets explain."""
    tables = Tables(spark, root)
    return audits.asset_coverage(tables.sector_snapshot, tables.asset_emissions, GAS)


def release_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Why asset emissions changed between the two newest releases."""
    return audits.release_revisions(Tables(spark, root).asset_emissions, GAS)
