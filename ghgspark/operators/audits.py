"""Checks of published data: current revisions, totals against assets, and changes between releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgspark.functions import finite_or_null, finite_or_zero
from ghgspark.operators.assets import enough_partitions

REPORTED_VALUE = [
    "reporting_entity",
    "iso3_country",
    "original_inventory_sector",
    "gas",
    "emissions_quantity_units",
    "temporal_granularity",
    "start_time",
    "end_time",
]
PLACE = ["iso3_country", "sector", "subsector", "year"]


def current_revisions(facts: DataFrame) -> DataFrame:
    """One row per reported value, with the quantity of its latest revision.

    A row was revised when it was modified, else when it was created.  Rows of
    the same latest time that disagree give the mean of their distinct
    quantities; a latest revision without a quantity gives null.
    """
    revised = F.coalesce("modified_date", "created_date")
    by_time = facts.groupBy(*REPORTED_VALUE, revised.alias("revised_at")).agg(
        F.collect_set(finite_or_null("emissions_quantity")).alias("quantities"), F.count("*").alias("n")
    )
    latest = by_time.groupBy(*REPORTED_VALUE).agg(
        F.max_by("quantities", "revised_at").alias("quantities"), F.max("revised_at").alias("revised_at"), F.sum("n").alias("n_rows")
    )
    total = F.aggregate(F.array_sort("quantities"), F.lit(0.0), lambda a, q: a + q)
    mean = F.when(F.size("quantities") > 0, total / F.size("quantities"))
    return latest.select(*REPORTED_VALUE, mean.alias("emissions_quantity"), "revised_at", "n_rows")


def asset_coverage(snapshot: DataFrame, assets: DataFrame, gas: str) -> DataFrame:
    """How much of each published total the single assets explain, in the newest release that both tables have."""
    snapshot, assets = snapshot.where(F.col("gas") == gas), assets.where(F.col("gas") == gas)
    both = snapshot.select("snapshot").distinct().join(assets.select("snapshot").distinct(), "snapshot", "left_semi")
    newest = both.agg(F.max("snapshot").alias("snapshot"))
    quantity = finite_or_zero("emissions_quantity")
    published = snapshot.join(newest, "snapshot", "left_semi").distinct().groupBy(*PLACE).agg(
        F.sum(quantity).alias("published_total"),
        F.sum(F.when(F.col("asset_type") == "assets", quantity)).alias("published_assets"),
    )
    single = assets.join(newest, "snapshot", "left_semi").distinct().groupBy(*PLACE).agg(
        F.sum(quantity).alias("asset_total"), F.countDistinct("asset_id").alias("n_assets")
    )
    total = F.col("published_total")
    return published.join(single, PLACE, "full").select(
        *PLACE,
        "published_total",
        "published_assets",
        "asset_total",
        "n_assets",
        (total - F.col("asset_total")).alias("unexplained"),
        F.when(total != 0, F.col("asset_total") / total).alias("coverage"),
    )


def release_revisions(assets: DataFrame, gas: str) -> DataFrame:
    """Why totals differ between the two newest releases: assets added, removed or revised."""
    assets = assets.where(F.col("gas") == gas)
    # One row per release, with its years.
    releases = assets.groupBy("snapshot").agg(F.collect_set("year").alias("years")).orderBy(F.desc("snapshot")).limit(2).collect()
    new, old = (*(r.snapshot for r in releases), None, None)[:2]
    years = set.intersection(*(set(r.years) for r in releases)) if old is not None else set()
    is_new = F.col("snapshot") == F.lit(new)
    rows = assets.where((is_new | (F.col("snapshot") == F.lit(old))) & F.col("year").isin(years))
    # All rows of an asset and year meet in one task, for both steps that follow.
    together = rows.repartition(*enough_partitions(rows), "asset_id", "year")
    once = together.dropDuplicates(["asset_id", "snapshot", "year"])
    quantity = finite_or_zero("emissions_quantity")
    each = once.groupBy(*PLACE, "asset_id").agg(F.sum(F.when(is_new, quantity)).alias("new"), F.sum(F.when(~is_new, quantity)).alias("old"))
    added, removed, revised = F.col("old").isNull(), F.col("new").isNull(), F.col("new") - F.col("old")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return each.groupBy(*PLACE).agg(
        total(F.col("old")).alias("old_total"),
        total(F.col("new")).alias("new_total"),
        total(F.when(added, F.col("new"))).alias("added"),
        total(F.when(removed, -F.col("old"))).alias("removed"),
        total(revised).alias("revised"),
        F.count_if(added).alias("n_added"),
        F.count_if(removed).alias("n_removed"),
        F.count_if(revised != 0).alias("n_revised"),
    )
