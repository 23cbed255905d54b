"""Inventory ingest: typed, validated facts from each reporting entity's files.

Rows are read with the declared schema (never inferred), appended by column
name (a file lacking a column yields nulls in it), cleaned (NaN, infinities
and empty strings become null) and split into valid rows and a quarantine
that records why each rejected row was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgspark.functions import finite_or_null
from ghgspark.sources.schemas import FACT_COLUMNS, INVENTORY_FACTS

STRING_FACT_COLUMNS = [f.name for f in INVENTORY_FACTS.fields if f.name in FACT_COLUMNS and f.dataType.typeName() == "string"]

# Validity rules in the order they are checked; the first failing one is the reason.
REQUIRED_COLUMNS = ["reporting_entity", "iso3_country", "original_inventory_sector", "gas", "start_time"]


def clean_facts(df: DataFrame, *keep: Column) -> DataFrame:
    """The eight fact columns with non-finite quantities and empty strings as null, and the columns ``keep``."""
    cols = []
    for name in FACT_COLUMNS:
        if name == "emissions_quantity":
            cols.append(finite_or_null(name).alias(name))
        elif name in STRING_FACT_COLUMNS:
            cols.append(F.nullif(F.col(name), F.lit("")).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols, *keep)


def rejection_reason() -> Column:
    """Why a cleaned fact row is invalid, or null when it is valid."""
    reason = F.when(
        F.col("end_time").isNotNull() & (F.col("end_time") < F.col("start_time")),
        F.lit("end_time before start_time"),
    )
    for name in reversed(REQUIRED_COLUMNS):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing {name}")).otherwise(reason)
    return reason


def with_reason(df: DataFrame) -> DataFrame:
    """Cleaned fact rows with a ``reason`` column (null for valid rows)."""
    return clean_facts(df).withColumn("reason", rejection_reason())


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*FACT_COLUMNS)


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*FACT_COLUMNS, "reason")
