"""City tables: keys joined to their gas measures, city downloads and the city page trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import sum_or_zero
from ghgspark.operators.dashboard import FORESTRY
from ghgspark.sources.schemas import CITY_GAS_COLUMNS

CITY_KEY_COLUMNS = ["row_id", "city_id", "continent_ct", "country", "iso3_country", "name", "sector", "asset_type", "year"]


def _v() -> Column:
    return F.col("emissions_quantity")


def load_city_facts(keys: DataFrame, gases: DataFrame) -> DataFrame:
    """One row per city key and gas; a key without measures gets nulls, never 0.

    Both sides grow with the data and are unique on ``row_id``: a left
    equi-join (AQE picks the strategy; bucketing both on ``row_id`` would
    remove the shuffle), then ``unpivot`` keeps null measures as rows.
    """
    joined = keys.join(gases, on="row_id", how="left")
    return joined.unpivot(CITY_KEY_COLUMNS, CITY_GAS_COLUMNS, "gas", "emissions_quantity")


def city_gas_rows(keys: DataFrame, gases: DataFrame, gas: str = "co2e_100yr") -> DataFrame:
    """The rows of :func:`load_city_facts` for one gas, without unfolding the other three.

    Only that gas column is read from the measures and no row is expanded,
    so a one-gas city table reads a quarter of the measures and a quarter
    of the rows.
    """
    if gas not in CITY_GAS_COLUMNS:
        raise ValueError(f"gas must be one of {CITY_GAS_COLUMNS}, not {gas!r}")
    measures = gases.select("row_id", F.col(gas).alias("emissions_quantity"))
    return keys.join(measures, on="row_id", how="left").select(
        *CITY_KEY_COLUMNS, F.lit(gas).alias("gas"), "emissions_quantity"
    )


def city_table(facts: DataFrame, year: int, gas: str = "co2e_100yr", by_sector: bool = False) -> DataFrame:
    """Yearly emissions per city (or city and sector) up to ``year``, with a sort value.

    Cities are told apart by ``city_id``; ``sort_value`` is the group's value
    in ``year`` (null if none), and the table reads by it, descending.  One
    shuffle by ``city_id`` serves both the yearly sums and the window.
    """
    keys = ["city_id", "name", "iso3_country"] + (["sector"] if by_sector else [])
    agg = (
        facts.where((F.col("gas") == gas) & (F.col("year") <= year))
        .repartition("city_id")
        .groupBy(*keys, "year")
        .agg(sum_or_zero(_v()).alias("emissions_quantity"))
    )
    if not by_sector:
        agg = agg.withColumn("sector", F.lit(None).cast("string"))
    sort_value = F.max(F.when(F.col("year") == year, _v())).over(Window.partitionBy(*keys))
    return agg.select(
        "city_id", "name", "iso3_country", "sector", "year", "emissions_quantity", sort_value.alias("sort_value")
    )


def city_sector_trend(
    facts: DataFrame, name: str, iso3_country: str, year: int, gas: str = "co2e_100yr", ex_forestry: bool = False
) -> DataFrame:
    """Emissions per year and sector for the cities of one name in one country, with net and gross."""
    rows = facts.where(
        (F.col("gas") == gas)
        & (F.col("name") == name)
        & (F.col("iso3_country") == iso3_country)
        & (F.col("year") <= year)
    )
    return sector_trend_with_totals(rows, ex_forestry)


def sector_trend_with_totals(rows: DataFrame, ex_forestry: bool = False) -> DataFrame:
    """Per (year, sector) sums with the year's net and gross (positive) totals."""
    if ex_forestry:
        rows = rows.where(F.col("sector") != FORESTRY)
    agg = rows.groupBy("year", "sector").agg(sum_or_zero(_v()).alias("emissions_quantity"))
    w = Window.partitionBy("year")
    return agg.select(
        "year",
        "sector",
        "emissions_quantity",
        F.sum(_v()).over(w).alias("year_net"),
        F.coalesce(F.sum(F.when(_v() > 0, _v())).over(w), F.lit(0.0)).alias("year_gross"),
    )
