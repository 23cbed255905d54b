"""Dashboard tables for every selection of sectors and every pair of years at once.

The snapshot is summed per selection, country and year, and the years of one
country are folded into a map.  Pairs of years are unfolded from that map, so no
two years are ever joined, and ranks and quantile edges are windows over the
countries of one selection and pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import finite_or_null, sum_or_zero, thousands
from ghgspark.operators.dashboard import (
    ALL_SECTORS,
    CHANGE_PROBABILITIES,
    DEFAULT_SIZE,
    FORESTRY,
    SIZE_PROBABILITIES,
    classify,
    parse_point,
)

RELEASE = ["gas", "snapshot"]
SELECTION = [*RELEASE, "ex_forestry", "sector", "subsector"]
COUNTRY = ["iso3_country", "country"]
PAIR = ["year", "prior_year"]
MEASURES = ["emissions_quantity", "activity"]


def selection_sums(snapshot: DataFrame) -> DataFrame:
    """Sums of the measures per selection, country and year; null, NaN and infinite values count as 0.

    Selections are all rows, all rows but forestry (``ex_forestry``), each sector
    and each subsector.  Rows are summed per subsector first, so only sums are
    multiplied by the selections they belong to.
    """
    clean = snapshot.select(*RELEASE, "sector", "subsector", *COUNTRY, "year", *[finite_or_null(m).alias(m) for m in MEASURES])
    sums = [sum_or_zero(m).alias(m) for m in MEASURES]
    parts = clean.groupBy(*RELEASE, "sector", "subsector", *COUNTRY, "year").agg(*sums)
    none = F.lit(None).cast("string")

    def selection(ex_forestry: bool, sector: Column, subsector: Column) -> Column:
        return F.struct(F.lit(ex_forestry).alias("ex_forestry"), sector.alias("sector"), subsector.alias("subsector"))

    everywhere = [selection(False, none, none), selection(False, F.col("sector"), none), selection(False, F.col("sector"), F.col("subsector"))]
    forestry = F.col("sector").eqNullSafe(FORESTRY)
    chosen = F.when(forestry, F.array(*everywhere)).otherwise(F.array(*everywhere, selection(True, none, none)))
    return (
        parts.select(*RELEASE, *COUNTRY, "year", *MEASURES, F.explode(chosen).alias("s"))
        .groupBy(*RELEASE, "s.ex_forestry", "s.sector", "s.subsector", *COUNTRY, "year")
        .agg(*sums)
    )


def pair_years(sums: DataFrame, keys: Sequence[str], axis: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """For each of ``keys`` and every two years of its ``axis``: the measures ``now`` and ``before``, null without rows.

    ``axis`` names the leading keys whose rows share one list of years; there is
    one such list per gas and release, so the lists are broadcast.
    """
    years = sums.groupBy(*axis).agg(F.array_sort(F.collect_set("year")).alias("years"))
    entry = F.struct("year", F.struct(*measures))
    folded = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("by_year"))

    def earlier(year: Column) -> Column:
        return F.transform(F.filter("years", lambda y: y < year), lambda y: F.struct(year.alias("year"), y.alias("prior_year")))

    pairs = folded.join(F.broadcast(years), list(axis)).select(
        *keys, "by_year", F.inline(F.flatten(F.transform("years", earlier)))
    )
    by_year = F.col("by_year")
    return pairs.select(*keys, *PAIR, by_year[F.col("year")].alias("now"), by_year[F.col("prior_year")].alias("before"))


def hotspot_extract(snapshot: DataFrame, points: DataFrame) -> DataFrame:
    """The hotspot map of every selection and pair of years, with classes from the selection's own countries.

    One row per country that reports in both years and has a point; countries
    with 0 in both years are left out before the classes are formed.
    """
    pairs = pair_years(selection_sums(snapshot), [*SELECTION, *COUNTRY], RELEASE, ["emissions_quantity"])
    now, before = F.col("now.emissions_quantity"), F.col("before.emissions_quantity")
    hot = pairs.where(now.isNotNull() & before.isNotNull() & ~((now == 0) & (before == 0))).select(
        *SELECTION, *PAIR, "iso3_country", now.alias("emissions_year"), (now - before).alias("change")
    )
    own = Window.partitionBy(*SELECTION, *PAIR)

    def edges(column: str, probabilities: Sequence[float]) -> Column:
        quantiles = F.percentile(column, F.array(*[F.lit(float(p)) for p in probabilities])).over(own)
        return F.array_distinct(quantiles.cast("array<double>"))

    with_edges = hot.withColumn(
        "_edges", F.struct(edges("change", CHANGE_PROBABILITIES).alias("c"), edges("emissions_year", SIZE_PROBABILITIES).alias("s"))
    )
    lon, lat = parse_point(F.col("geometry"))
    bins = classify(with_edges, [*SELECTION, *PAIR, "iso3_country"])
    return bins.join(F.broadcast(points), "iso3_country").select(
        *SELECTION,
        *PAIR,
        "iso3_country",
        lon.alias("lon"),
        lat.alias("lat"),
        "emissions_year",
        "change",
        "change_bin",
        "is_increase",
        F.coalesce("size_class", F.lit(DEFAULT_SIZE)).cast("int").alias("size"),
    )


def leaderboard_extract(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the ``k`` highest emissions, and the ``k`` highest and lowest changes and growth rates.

    Per sector and over all sectors, with and without forestry, for every year or
    pair of years; ties at the last rank all stay.  Growth without a value before,
    or from 0, is 0; such a country has no change.  Labels of changes are in
    thousands, or in millions if the largest change on the board reaches one.
    """
    group = [*RELEASE, "ex_forestry", "sector"]
    by_sector = selection_sums(snapshot).where("subsector IS NULL")
    # A sector stands on the boards without forestry as well.
    again = by_sector.where(F.col("sector").isNotNull() & (F.col("sector") != FORESTRY)).withColumn("ex_forestry", F.lit(True))
    sums = by_sector.unionByName(again).withColumn("sector", F.coalesce("sector", F.lit(ALL_SECTORS)))

    def board(name: str, value: Column, order: Column) -> Column:
        rank = F.rank().over(Window.partitionBy(*group, *PAIR).orderBy(order)).cast("int")
        return F.struct(F.lit(name).alias("board"), rank.alias("rank"), value.alias("value"))

    emissions = F.col("emissions_quantity")
    positive = F.sum(F.when(emissions > 0, emissions)).over(Window.partitionBy(*group, "year"))
    share = F.when(positive != 0, F.bround(emissions / positive * 100, 2))
    largest = sums.withColumn("prior_year", F.lit(None).cast("int")).select(
        *group, *COUNTRY, *PAIR, share.alias("share"), F.array(board("emissions_top", emissions, emissions.desc())).alias("boards")
    )
    pairs = pair_years(sums, [*group, *COUNTRY], [*RELEASE, "ex_forestry"], ["emissions_quantity"]).where("now IS NOT NULL")
    now, before = F.col("now.emissions_quantity"), F.col("before.emissions_quantity")
    pairs = pairs.withColumns({"change": now - before, "growth": F.when(before != 0, now / before - 1).otherwise(0.0)})
    both_ends = [
        board(f"{measure}_{end}", F.col(measure), order)
        for measure in ("change", "growth")
        for end, order in (("top", F.desc_nulls_last(measure)), ("bottom", F.asc_nulls_last(measure)))
    ]
    moved = pairs.select(*group, *COUNTRY, *PAIR, F.lit(None).cast("double").alias("share"), F.array(*both_ends).alias("boards"))
    shown = largest.unionByName(moved).select(*group, *COUNTRY, *PAIR, "share", F.inline("boards"))
    shown = shown.where((F.col("rank") <= k) & F.col("value").isNotNull())
    value = F.col("value")
    highest = F.max("value").over(Window.partitionBy(*RELEASE, "ex_forestry", "board", *PAIR))
    number = (
        F.when(F.col("board") == "emissions_top", F.concat(thousands("share", 0), F.lit("%")))
        .when(F.col("board").startswith("growth"), F.concat(thousands(value * 100, 1), F.lit("%")))
        .when(highest < 1e6, F.concat(thousands(value / 1e3, 1), F.lit("k")))
        .otherwise(F.concat(thousands(value / 1e6, 1), F.lit("M")))
    )
    label = F.concat("country", F.lit(" ("), number, F.lit(")"))
    return shown.select(
        *RELEASE, "ex_forestry", "board", *PAIR, "sector", *COUNTRY, "rank", "value", label.alias("label")
    )


def change_extract(snapshot: DataFrame) -> DataFrame:
    """Emissions and activity in both years of every pair, and their changes, per selection and place.

    Places are the world (null country) and each country; one row per place with
    rows in either year.  A year without rows is null, and so is the change then.
    """
    by_country = selection_sums(snapshot)
    world = F.struct(*[F.lit(None).cast("string").alias(c) for c in COUNTRY])
    places = by_country.select(*SELECTION, "year", *MEASURES, F.explode(F.array(F.struct(*COUNTRY), world)).alias("place"))
    sums = places.groupBy(*SELECTION, *[F.col(f"place.{c}").alias(c) for c in COUNTRY], "year").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    pairs = pair_years(sums, [*SELECTION, *COUNTRY], RELEASE, MEASURES).where("now IS NOT NULL OR before IS NOT NULL")
    columns = []
    for measure, name in zip(MEASURES, ("emissions", "activity"), strict=True):
        now, before = F.col(f"now.{measure}"), F.col(f"before.{measure}")
        columns += [now.alias(f"{name}_year"), before.alias(f"{name}_prior"), (now - before).alias(f"{name}_change")]
    return pairs.select(*SELECTION, *PAIR, *COUNTRY, *columns)
