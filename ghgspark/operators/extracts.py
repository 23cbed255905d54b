"""Precomputed dashboard extracts for every gas, release, place, sector and year.

Instead of recomputing a panel per click, one grouping-sets aggregation
produces the sums behind every selection: place at world, continent or
country level, sector at all-sectors, sector or subsector level, with or
without the asset-type split, for each gas, release and year.  Panels then
read a handful of rows.  A second table ranks the countries of every selection
and sets each beside its year before, for the leader tables and the map.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import finite_or_zero, sum_or_zero, truncate_long
from ghgspark.operators.assets import ASSET_KEY
from ghgspark.operators.dashboard import parse_point
from ghgspark.sources.schemas import SNAPSHOT_NUMERIC

PLACE_LEVELS = {"world": [], "continent": ["continent_ct"], "country": ["continent_ct", "iso3_country", "country"]}
SECTOR_LEVELS = {"all": [], "sector": ["sector"], "subsector": ["sector", "subsector"]}
SPLITS = {False: [], True: ["asset_type"]}
ASSET_MEASURES = ["emissions_quantity", "emissions_quantity_diff"]
# Rows of the asset extract that one task sorts and writes.
ROWS_PER_FILE = 1_000_000

CUBE_COLUMNS = [
    "gas",
    "snapshot",
    "year",
    "place_level",
    "continent_ct",
    "iso3_country",
    "country",
    "sector_level",
    "sector",
    "subsector",
    "by_asset_type",
    "asset_type",
    "emissions_quantity",
    "activity",
    "capacity",
    "n_rows",
]


def panel_cube(snapshot: DataFrame) -> DataFrame:
    """Sums for every (gas, release, year) x place level x sector level x asset split.

    NaN is read as missing.  Expand multiplies each row by the 18 grouping
    sets before the map-side partial aggregation, so the shuffle carries
    partial sums, not raw rows.
    """
    clean = snapshot.select(
        *[
            F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c in SNAPSHOT_NUMERIC else F.col(c)
            for c in snapshot.columns
        ]
    )
    always = ["gas", "snapshot", "year"]
    sets = [
        always + place + sector + split
        for place, sector, split in itertools.product(PLACE_LEVELS.values(), SECTOR_LEVELS.values(), SPLITS.values())
    ]
    dims = always + ["continent_ct", "iso3_country", "country", "sector", "subsector", "asset_type"]
    agg = clean.groupingSets(sets, *dims).agg(
        sum_or_zero("emissions_quantity").alias("emissions_quantity"),
        F.sum("activity").alias("activity"),
        F.sum("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping("continent_ct").alias("g_cont"),
        F.grouping("iso3_country").alias("g_ctry"),
        F.grouping("sector").alias("g_sec"),
        F.grouping("subsector").alias("g_sub"),
        F.grouping("asset_type").alias("g_at"),
    )
    place_level = F.when(F.col("g_cont") == 1, "world").when(F.col("g_ctry") == 1, "continent").otherwise("country")
    sector_level = F.when(F.col("g_sec") == 1, "all").when(F.col("g_sub") == 1, "sector").otherwise("subsector")
    return agg.withColumns(
        {
            "place_level": place_level,
            "sector_level": sector_level,
            "by_asset_type": F.col("g_at") == 0,
        }
    ).select(*CUBE_COLUMNS)


def country_extract(cube: DataFrame, points: DataFrame) -> DataFrame:
    """Per gas, release, year and sector selection: each country's rank, share, change and map point.

    ``share`` is the percentage of the selection's positive emissions and
    ``group_total`` its net sum.  ``previous`` is null where the country has no
    rows in the year before, and undefined ``growth`` is 0; countries without a
    point have null coordinates.
    """
    selection = ["gas", "snapshot", "sector_level", "sector", "subsector"]
    country = ["iso3_country", "country"]
    value = F.col("emissions_quantity")
    in_year = Window.partitionBy(*selection, "year")
    year_before = Window.partitionBy(*selection, *country).orderBy("year").rangeBetween(-1, -1)
    positive = F.sum(F.when(value > 0, value)).over(in_year)
    lon, lat = parse_point(F.col("geometry"))
    rows = cube.where((F.col("place_level") == "country") & ~F.col("by_asset_type"))
    ranked = rows.select(
        *selection,
        "year",
        *country,
        value,
        F.rank().over(in_year.orderBy(value.desc())).alias("rank"),
        F.when(positive != 0, F.bround(value / positive * 100, 2)).alias("share"),
        F.sum(value).over(in_year).alias("group_total"),
        F.first(value).over(year_before).alias("previous"),
    )
    located = ranked.join(points.select("iso3_country", lon.alias("lon"), lat.alias("lat")), "iso3_country", "left")
    change = value - F.col("previous")
    growth = F.when(F.col("previous") != 0, value / F.col("previous") - 1).otherwise(0.0)
    return located.select(*ranked.columns, change.alias("change"), growth.alias("growth"), "lon", "lat")


def hotspots_from_extract(countries: DataFrame, gas: str, snapshot: str, year: int) -> DataFrame:
    """The change per country against the year before, as the map's classes take it."""
    rows = countries.where(
        (F.col("gas") == gas) & (F.col("snapshot") == snapshot) & (F.col("year") == year) & (F.col("sector_level") == "all")
    )
    rows = rows.where(F.col("previous").isNotNull() & ~((F.col("emissions_quantity") == 0) & (F.col("previous") == 0)))
    return rows.select(
        "iso3_country", "country", F.col("emissions_quantity").alias("emissions_year"), F.col("previous").alias("emissions_prev"), "change"
    )


def asset_extract(assets: DataFrame) -> DataFrame:
    """Per gas, release, asset and year: the cleaned, truncated emissions and difference sums.

    The years of an asset are summed side by side, so both shuffles carry one
    row per asset with its names once.  Years are unfolded after the second,
    which puts each gas and release into as few tasks as its rows need: the
    table is ready to be written by gas and release.
    """
    key = ["gas", "snapshot", *ASSET_KEY]
    counts = assets.groupBy("year").count().collect()  # one row per year
    years = [F.lit(r.year).cast("int") for r in counts] or [F.lit(None).cast("int")]
    cleaned = assets.select(*key, "year", *[truncate_long(finite_or_zero(m)).alias(m) for m in ASSET_MEASURES])
    sums = [
        F.sum(F.when(F.col("year").eqNullSafe(year), F.col(m))).alias(f"{m}_{i}") for i, year in enumerate(years) for m in ASSET_MEASURES
    ]
    tasks = max(1, -(-sum(r["count"] for r in counts) // ROWS_PER_FILE))
    folded = cleaned.groupBy(*key).agg(*sums).repartitionByRange(tasks, "gas", "snapshot", "asset_id")
    by_year = [F.struct(year.alias("year"), *[F.col(f"{m}_{i}").alias(m) for m in ASSET_MEASURES]) for i, year in enumerate(years)]
    # A sum is null only where the asset has no row in that year.
    return folded.select(*key, F.inline(F.array(*by_year))).where(F.col("emissions_quantity").isNotNull())


def city_extract(city_facts: DataFrame) -> DataFrame:
    """Per gas, city and year, overall and per sector (sector null for the overall row)."""
    keys = ["gas", "city_id", "name", "iso3_country", "year"]
    return (
        city_facts.groupingSets([keys, [*keys, "sector"]], *keys, "sector")
        .agg(sum_or_zero("emissions_quantity").alias("emissions_quantity"))
        .select(*keys, "sector", "emissions_quantity")
    )


def trend_from_cube(
    cube: DataFrame,
    gas: str,
    snapshot: str,
    year: int,
    place_level: str = "world",
    place: str | None = None,
    sector: str | None = None,
) -> DataFrame:
    """The sector-trend panel read from the panel cube instead of the snapshot.

    ``place`` is a continent (``place_level='continent'``) or a country code
    (``'country'``); with ``sector`` the rows are its subsectors.  Reads only
    the cube partition of one gas and release.
    """
    rows = cube.where(
        (F.col("gas") == gas)
        & (F.col("snapshot") == snapshot)
        & (F.col("year") <= year)
        & (F.col("place_level") == place_level)
        & ~F.col("by_asset_type")
    )
    if place_level == "continent":
        rows = rows.where(F.col("continent_ct") == place)
    elif place_level == "country":
        rows = rows.where(F.col("iso3_country") == place)
    if sector is None:
        rows = rows.where(F.col("sector_level") == "sector")
        subsector = F.lit(None).cast("string")
    else:
        rows = rows.where((F.col("sector_level") == "subsector") & (F.col("sector") == sector))
        subsector = F.col("subsector")
    return rows.select("year", "sector", subsector.alias("subsector"), "emissions_quantity")
