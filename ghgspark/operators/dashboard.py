"""Emissions analytics over the country-sector snapshot: the tables behind each panel.

Every panel is an aggregation of the selected rows; rankings and shares are
windows over the already aggregated rows (one per country, sector or
subsector), never over raw facts, so their partitions stay small however
large or skewed the snapshot is.  Two years are compared with conditional
sums in one pass instead of a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import no_decimals, short_scale, sum_or_zero, thousands, truncate_long
from ghgspark.sources.schemas import SNAPSHOT_NUMERIC

DEFAULT_GAS = "co2e_100yr"
FORESTRY = "forestry-and-land-use"
ALL_SECTORS = "all sectors"
REST = "Rest"

# Probabilities of the hotspot map classes: change colours and emission sizes.
CHANGE_PROBABILITIES = [0, 0.001, 0.02, 0.1, 0.15, 0.5, 0.85, 0.95, 0.99, 0.999, 1]
SIZE_PROBABILITIES = [0, 0.3, 0.5, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.99, 1]
# Size class of the largest emitters; smaller bins count down from it.
TOP_SIZE_CLASS = 14
DEFAULT_SIZE = 5

POINT_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_PATTERN = rf"^POINT \(({POINT_NUMBER}) ({POINT_NUMBER})\)$"


def _v() -> Column:
    return F.col("emissions_quantity")


def latest_release(table: DataFrame, gas: str = DEFAULT_GAS, as_published: bool = False) -> DataFrame:
    """Rows of ``gas`` in the newest release (greatest snapshot string) for that gas.

    The release is found by a scalar subquery, so the whole selection stays
    one lazy plan; on a table partitioned by gas and snapshot both filters
    prune partitions.  NaN in numeric columns becomes null, unless the rows are
    wanted ``as_published``.
    """
    newest = table.where(F.col("gas") == gas).select(F.max("snapshot")).scalar()
    rows = table.where((F.col("gas") == gas) & (F.col("snapshot") == newest))
    if as_published:
        return rows
    numeric = [c for c in SNAPSHOT_NUMERIC + ["emissions_quantity_diff"] if c in rows.columns]
    return rows.select(*[finite_nan(c) if c in numeric else F.col(c) for c in rows.columns])


def finite_nan(c: str) -> Column:
    """NaN becomes null (infinities are kept: they are values, not gaps)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def scope(
    df: DataFrame,
    continent: str | None = None,
    iso3_country: str | None = None,
    sector: str | None = None,
    subsector: str | None = None,
    years: Sequence[int] | None = None,
    ex_forestry: bool = False,
) -> DataFrame:
    """Restrict the snapshot to a selection; a subsector overrides the sector."""
    out = df
    if continent is not None:
        out = out.where(F.col("continent_ct") == continent)
    if iso3_country is not None:
        out = out.where(F.col("iso3_country") == iso3_country)
    if subsector is not None:
        out = out.where(F.col("subsector") == subsector)
    elif sector is not None:
        out = out.where(F.col("sector") == sector)
    if years is not None:
        out = out.where(F.col("year").isin(*years))
    if ex_forestry:
        out = out.where(F.col("sector") != FORESTRY)
    return out


def _members(df: DataFrame, level: str, parent: Column, value: str) -> DataFrame:
    distinct = df.where(F.col(value).isNotNull()).select(parent.alias("parent"), F.col(value).alias("v")).distinct()
    return distinct.groupBy("parent").agg(F.array_sort(F.collect_list("v")).alias("members")).select(
        F.lit(level).alias("level"), "parent", "members"
    )


def dimension_members(df: DataFrame, city_keys: DataFrame) -> DataFrame:
    """Selectable members per hierarchy level, plus the default years.

    All levels come from one set of distinct dimension rows, a few thousand
    however large the snapshot is.  Default years: earliest, second and third latest.
    """
    none = F.lit(None).cast("string")
    # With a count Spark keeps the set; a plain distinct would be merged into each level's own.
    df = df.groupBy("continent_ct", "country", "sector", "subsector", "year").agg(F.count("*").alias("n")).where("n > 0")
    years_desc = df.select(F.sort_array(F.collect_set("year"), asc=False).alias("ys"))
    defaults = years_desc.select(
        F.lit("default_years").alias("level"),
        none.alias("parent"),
        F.array(
            F.array_min("ys").cast("string"), F.get("ys", 1).cast("string"), F.get("ys", 2).cast("string")
        ).alias("members"),
    )
    return (
        _members(df, "sector", none, "sector")
        .unionByName(_members(df, "subsector", F.col("sector"), "subsector"))
        .unionByName(_members(df, "continent", none, "continent_ct"))
        .unionByName(_members(df, "country", F.col("continent_ct"), "country"))
        .unionByName(_members(city_keys, "city", F.col("iso3_country"), "name"))
        .unionByName(defaults)
    )


def sector_trend(df: DataFrame, year: int, sector: str | None = None) -> DataFrame:
    """Emissions per year and sector up to ``year``; per subsector once a sector is chosen."""
    rows = df.where(F.col("year") <= year)
    if sector is None:
        return rows.groupBy("year", "sector").agg(sum_or_zero(_v()).alias("emissions_quantity")).select(
            "year", "sector", F.lit(None).cast("string").alias("subsector"), "emissions_quantity"
        )
    return (
        rows.where(F.col("sector") == sector)
        .groupBy("year", "subsector")
        .agg(sum_or_zero(_v()).alias("emissions_quantity"))
        .select("year", F.lit(sector).alias("sector"), "subsector", "emissions_quantity")
    )


def net_and_gross(parts: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Net total and gross total of positive parts, over already aggregated parts."""
    agg = parts.groupBy(*by).agg(
        F.sum(_v()).alias("net"), F.coalesce(F.sum(F.when(_v() > 0, _v())), F.lit(0.0)).alias("gross")
    )
    return agg.select(*by, "net", "gross", short_scale("net").alias("net_label"), short_scale("gross").alias("gross_label"))


def _two_years(df: DataFrame, keys: Sequence, year: int, prev: int, measures: Sequence[str] = ("emissions_quantity",)) -> DataFrame:
    """Per key: row counts and null-skipping sums of each measure in ``year`` and ``prev``.

    One pass with conditional aggregates; sums of years without rows are 0
    here, callers null them with the counts.
    """
    cur, pri = F.col("year") == year, F.col("year") == prev
    aggs = [F.count_if(cur).alias("n_cur"), F.count_if(pri).alias("n_prev")]
    for m in measures:
        aggs.append(F.coalesce(F.sum(F.when(cur, F.col(m))), F.lit(0.0)).alias(f"{m}_cur"))
        aggs.append(F.coalesce(F.sum(F.when(pri, F.col(m))), F.lit(0.0)).alias(f"{m}_prev"))
    return df.where(F.col("year").isin(year, prev)).groupBy(*keys).agg(*aggs)


def hotspots(df: DataFrame, year: int, prev: int) -> DataFrame:
    """Change per country between two years, for countries reporting in both."""
    agg = _two_years(df, ["iso3_country", "country"], year, prev)
    e_y, e_p = F.col("emissions_quantity_cur"), F.col("emissions_quantity_prev")
    return agg.where(
        (F.col("n_cur") > 0) & (F.col("n_prev") > 0) & ~((e_y == 0) & (e_p == 0))
    ).select(
        "iso3_country",
        "country",
        e_y.alias("emissions_year"),
        e_p.alias("emissions_prev"),
        (e_y - e_p).alias("change"),
    )


def _quantiles(column: str, probabilities: Sequence[float], approximate: bool) -> Column:
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = F.percentile_approx(column, probs, 10000) if approximate else F.percentile(column, probs)
    return F.array_distinct(q.cast("array<double>"))


def quantile_edges(df: DataFrame, column: str, probabilities: Sequence[float], approximate: bool) -> Column:
    """Bin edges of ``column`` as a scalar subquery: quantiles at ``probabilities``, duplicates merged."""
    return df.select(_quantiles(column, probabilities, approximate)).scalar()


def bin_index(value: Column, edges: Column) -> Column:
    """Right-closed bin index of ``value``: edges below it minus one, at least 0.

    ``edges`` must be a column (not a subquery): the count is a
    higher-order function over the row's edge array.
    """
    below = F.size(F.filter(edges, lambda e: e < value))
    return F.when(F.size(edges) >= 2, F.greatest(F.lit(0), below - 1))


def quantile_bins(hot: DataFrame, approximate: bool = False) -> DataFrame:
    """Colour and size classes of the hotspot map from quantiles of change and emissions.

    Edges are exact linearly interpolated quantiles (``approximate`` uses a
    bounded-error sketch instead), duplicates merged; bins are right-closed
    and the first also holds the minimum.  Both edge arrays come from one
    scalar subquery over the per-country rows, attached once as a column
    and read from there, so the subquery runs a single time.
    """
    both = hot.select(
        F.struct(
            _quantiles("change", CHANGE_PROBABILITIES, approximate).alias("c"),
            _quantiles("emissions_year", SIZE_PROBABILITIES, approximate).alias("s"),
        )
    ).scalar()
    return classify(hot.withColumn("_edges", both), ["iso3_country"])


def classify(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bins and classes of rows that carry their edges: ``_edges.c`` of change, ``_edges.s`` of emissions."""
    ce, se = F.col("_edges.c"), F.col("_edges.s")
    cbin = bin_index(F.col("change"), ce)
    sbin = bin_index(F.col("emissions_year"), se)
    top_index = F.size(se) - 2
    return hot.select(
        *keys,
        "change",
        cbin.cast("int").alias("change_bin"),
        F.get(ce, cbin).alias("change_lower"),
        F.get(ce, cbin + 1).alias("change_upper"),
        (F.get(ce, cbin + 1) > 0).alias("is_increase"),
        "emissions_year",
        (F.lit(TOP_SIZE_CLASS) - top_index + sbin).cast("int").alias("size_class"),
    )


def parse_point(geometry: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a ``POINT (lon lat)`` string; null for any other form."""
    ok = F.coalesce(geometry.rlike(POINT_PATTERN), F.lit(False))
    lon = F.when(ok, F.regexp_extract(geometry, POINT_PATTERN, 1).cast("double"))
    lat = F.when(ok, F.regexp_extract(geometry, POINT_PATTERN, 2).cast("double"))
    return lon, lat


def locate(bins: DataFrame, points: DataFrame) -> DataFrame:
    """Each binned country with its point coordinates; countries without a point drop out."""
    lon, lat = parse_point(F.col("geometry"))
    return bins.join(F.broadcast(points), on="iso3_country").select(
        "iso3_country",
        lon.alias("lon"),
        lat.alias("lat"),
        "change",
        "change_bin",
        "is_increase",
        F.coalesce(F.col("size_class"), F.lit(DEFAULT_SIZE)).cast("int").alias("size"),
    )


def sector_year_sums(df: DataFrame, year: int) -> DataFrame:
    """Sums per sector and year up to ``year`` plus one 'all sectors' row per year (one pass)."""
    agg = (
        df.where(F.col("year") <= year)
        .groupingSets([["sector", "year"], ["year"]], "sector", "year")
        .agg(sum_or_zero(_v()).alias("emissions_quantity"), F.grouping("sector").alias("g"))
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit(ALL_SECTORS)).otherwise(F.col("sector")).alias("sector"),
        "year",
        "emissions_quantity",
        F.when(F.col("g") == 1, 0).otherwise(1).alias("sort_order"),
    )


def sector_year_table(df: DataFrame, year: int) -> DataFrame:
    """Rounded (half to even) sums per sector and year, headed by 'all sectors'."""
    return sector_year_sums(df, year).withColumn("emissions_quantity", F.bround(_v(), 0))


def year_over_year(table: DataFrame, keys: Sequence[str] = ("sector",)) -> DataFrame:
    """Change and percent change against the previous year on the table's own axis.

    The axis (the table's sorted distinct years) is a scalar subquery; each
    key is densified on it, so a missing year shows as a gap, not as a
    longer step.
    """
    axis = table.select(F.array_sort(F.collect_set("year"))).scalar()
    per_key = table.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("year", _v()))).alias("m"))
    dense = per_key.select(*keys, F.explode(axis).alias("year"), "m").withColumn("v", F.col("m")[F.col("year")])
    prev = F.lag("v").over(Window.partitionBy(*keys).orderBy("year"))
    change = F.col("v") - prev
    return dense.select(
        *keys,
        "year",
        change.alias("change"),
        F.when(prev != 0, change / prev * 100).alias("pct_change"),
    )


def sector_by_asset_type(df: DataFrame, year: int) -> DataFrame:
    """Sums per sector and asset type in one year, numbered by sector size.

    The numbering window runs over the aggregated rows (sectors x asset
    types), a bounded set.
    """
    agg = df.where(F.col("year") == year).groupBy("sector", "asset_type").agg(sum_or_zero(_v()).alias("emissions_quantity"))
    agg = agg.withColumn("sector_total", F.sum(_v()).over(Window.partitionBy("sector")))
    order = Window.orderBy(F.desc("sector_total"), F.asc("sector"), F.desc("asset_type"))
    return agg.withColumn("row_order", F.row_number().over(order))


def top_countries(df: DataFrame, year: int, k: int = 20) -> DataFrame:
    """The ``k`` largest countries in one year with their full asset-type split.

    The top ``k`` is a distributed top-k (each partition keeps its best k);
    only those k rows are numbered and broadcast back.
    """
    per = df.where(F.col("year") == year).groupBy("iso3_country", "country", "asset_type").agg(
        sum_or_zero(_v()).alias("emissions_quantity")
    )
    totals = per.groupBy("iso3_country", "country").agg(F.sum(_v()).alias("country_total"))
    top = totals.orderBy(F.desc("country_total"), F.asc("iso3_country")).limit(k)
    ranked = top.withColumn(
        "country_rank", F.row_number().over(Window.orderBy(F.desc("country_total"), F.asc("iso3_country")))
    )
    return per.join(F.broadcast(ranked), on=["iso3_country", "country"]).select(
        "iso3_country", "country", "asset_type", "emissions_quantity", "country_total", "country_rank"
    )


def change_by(df: DataFrame, key: str, year: int, prev: int) -> DataFrame:
    """Change per sector or country, keyed on the current year; no prior gives null."""
    agg = _two_years(df, [key], year, prev)
    prior = F.when(F.col("n_prev") > 0, F.col("emissions_quantity_prev"))
    return agg.where(F.col("n_cur") > 0).select(
        F.col(key).cast("string").alias("key"),
        F.col("emissions_quantity_cur").alias("current"),
        prior.alias("prior"),
        (F.col("emissions_quantity_cur") - prior).alias("change"),
    )


def biggest_movers(change: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest increases and decreases; a null change sorts as 0.

    Both ends are distributed top-k selections; only 2k rows are numbered.
    """
    c0 = F.coalesce(F.col("change"), F.lit(0.0))
    top_order = [c0.desc(), F.col("key").asc()]
    bottom_order = [c0.asc(), F.col("key").desc()]
    top = change.orderBy(*top_order).limit(k)
    bottom = change.orderBy(*bottom_order).limit(k)
    return top.select(
        F.lit("top").alias("side"), F.row_number().over(Window.orderBy(*top_order)).alias("position"), "key", "change"
    ).unionByName(
        bottom.select(
            F.lit("bottom").alias("side"),
            F.row_number().over(Window.orderBy(*bottom_order)).alias("position"),
            "key",
            "change",
        )
    )


def top_n_with_rest(df: DataFrame, n: int, year: int) -> DataFrame:
    """Per year, the top ``n`` countries (ties kept) and everything else as 'Rest'."""
    per = df.where(F.col("year") <= year).groupBy("year", "iso3_country", "country").agg(sum_or_zero(_v()).alias("v"))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("v")))
    label = F.when(rank > n, F.lit(REST)).otherwise(F.col("country"))
    return per.select("year", label.alias("country"), "v").groupBy("year", "country").agg(
        F.sum("v").alias("emissions_quantity")
    )


HIERARCHY_PATHS = {"sector_subsector": ("sector", "subsector"), "subsector_country": ("subsector", "iso3_country")}


def hierarchy_shares(df: DataFrame, year: int, path: str = "sector_subsector") -> DataFrame:
    """Node totals with their share of the root and of the parent; forestry excluded."""
    first, second = HIERARCHY_PATHS[path]
    rows = df.where((F.col("year") == year) & (F.col("sector") != FORESTRY))
    root = rows.select(sum_or_zero(_v())).scalar()
    agg = rows.rollup(F.col(first).alias("node1"), F.col(second).alias("node2")).agg(
        sum_or_zero(_v()).alias("value"), F.grouping_id().alias("gid")
    )
    # The root comes from an ungrouped sum, so that an empty selection has one too.
    none = F.lit(None).cast("string")
    agg = agg.where("gid < 3").union(rows.select(none, none, sum_or_zero(_v()), F.lit(3).cast("long")))
    level = F.when(F.col("gid") == 3, 0).when(F.col("gid") == 1, 1).otherwise(2)
    agg = agg.withColumn("level", level).withColumn("_root", root)
    root = F.col("_root")
    parent_value = F.max(F.when(F.col("level") == 1, F.col("value"))).over(Window.partitionBy("node1"))
    parent = F.when(F.col("level") == 2, parent_value).otherwise(root)
    share_of_parent = F.when(F.col("level") == 0, F.lit(1.0)).otherwise(
        F.when(parent != 0, F.col("value") / parent)
    )
    return agg.select(
        "level",
        "node1",
        "node2",
        "value",
        F.when(root != 0, F.col("value") / root).alias("share_of_root"),
        share_of_parent.alias("share_of_parent"),
    )


def _leaders(agg: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    w = Window.partitionBy(*group)
    positive = F.sum(F.when(_v() > 0, _v())).over(w)
    ranked = agg.select(
        "*",
        F.rank().over(Window.partitionBy(*group).orderBy(F.desc("emissions_quantity"))).alias("rank"),
        F.when(positive != 0, F.bround(_v() / positive * 100, 2)).alias("share"),
        F.sum(_v()).over(w).alias("net"),
    )
    return ranked.where(F.col("rank") <= k).withColumn(
        "label", F.concat(F.col("country"), F.lit(" ("), thousands("share", 0), F.lit("%)"))
    )


def sector_leaders(df: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Top countries per sector and overall, with their share of positive emissions."""
    agg = (
        df.where(F.col("year") == year)
        .groupingSets([["sector", "iso3_country", "country"], ["iso3_country", "country"]], "sector", "iso3_country", "country")
        .agg(sum_or_zero(_v()).alias("emissions_quantity"), F.grouping("sector").alias("g"))
        .withColumn("sector", F.when(F.col("g") == 1, F.lit(ALL_SECTORS)).otherwise(F.col("sector")))
    )
    return _leaders(agg, ["sector"], k).select(
        "sector",
        F.col("rank").cast("int").alias("rank"),
        "iso3_country",
        "country",
        "emissions_quantity",
        "share",
        "label",
        truncate_long("net").alias("group_total"),
    )


def subsector_leaders(df: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Top countries per sector and subsector, with their share of positive emissions."""
    agg = (
        df.where(F.col("year") == year)
        .groupBy("sector", "subsector", "iso3_country", "country")
        .agg(sum_or_zero(_v()).alias("emissions_quantity"))
    )
    return _leaders(agg, ["sector", "subsector"], k).select(
        "sector",
        "subsector",
        F.col("rank").cast("int").alias("rank"),
        "iso3_country",
        "country",
        "emissions_quantity",
        "share",
        "label",
        F.col("net").alias("group_total"),
    )


def leaders_table(leaders: DataFrame, k: int, group: Sequence[str], total: str) -> DataFrame:
    """Wide leaders table: one row per group, one ``rank_<n>`` label column per rank 1..k.

    Tied countries share a rank; the wide form shows the one with the lowest
    country code there, and the rank after a tie stays empty (the long form
    keeps every tied row).  The explicit rank list spares Spark a job to
    find the pivot values.
    """
    wide = (
        leaders.groupBy(*group, total)
        .pivot("rank", list(range(1, k + 1)))
        .agg(F.min_by("label", "iso3_country"))
    )
    return wide.select(*group, total, *[F.col(str(r)).alias(f"rank_{r}") for r in range(1, k + 1)])


def country_sector_change(df: DataFrame, year: int, prev: int) -> DataFrame:
    """Change and growth per country and sector (and 'all sectors') between two years.

    Undefined growth is 0.  Sector change sums the shown rows' changes;
    sector growth compares the sector's full totals of both years.
    """
    cur, pri = F.col("year") == year, F.col("year") == prev
    agg = (
        df.where(F.col("year").isin(year, prev))
        .groupingSets([["sector", "iso3_country", "country"], ["iso3_country", "country"]], "sector", "iso3_country", "country")
        .agg(
            F.count_if(cur).alias("n_cur"),
            F.count_if(pri).alias("n_prev"),
            F.coalesce(F.sum(F.when(cur, _v())), F.lit(0.0)).alias("current"),
            F.coalesce(F.sum(F.when(pri, _v())), F.lit(0.0)).alias("prior_sum"),
            F.grouping("sector").alias("g"),
        )
        .withColumn("sector", F.when(F.col("g") == 1, F.lit(ALL_SECTORS)).otherwise(F.col("sector")))
    )
    prior = F.when(F.col("n_prev") > 0, F.col("prior_sum"))
    agg = agg.withColumn("prior", prior).withColumn("change", F.col("current") - F.col("prior"))
    growth = F.when(F.col("prior") != 0, F.col("current") / F.col("prior") - 1).otherwise(F.lit(0.0))
    w = Window.partitionBy("sector")
    sector_change = F.coalesce(F.sum(F.when(F.col("n_cur") > 0, F.col("change"))).over(w), F.lit(0.0))
    s_cur, s_prev = F.sum("current").over(w), F.sum("prior_sum").over(w)
    sector_growth = F.when(s_prev != 0, s_cur / s_prev - 1).otherwise(F.lit(0.0))
    out = agg.select(
        "*",
        growth.alias("growth"),
        truncate_long(sector_change).alias("sector_change"),
        sector_growth.alias("sector_growth"),
    )
    return out.where(F.col("n_cur") > 0).select(
        "sector", "iso3_country", "country", "current", "prior", "change", "growth", "sector_change", "sector_growth"
    )


def change_leaders(change: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """Top or bottom ``k`` countries per sector by absolute change, with k/M labels.

    The unit (k below 1e6, else M) follows the largest change among all
    output rows.
    """
    order = F.asc("change") if ascending else F.desc("change")
    ranked = change.where(F.col("change").isNotNull()).withColumn(
        "rank", F.rank().over(Window.partitionBy("sector").orderBy(order)).cast("int")
    )
    out = ranked.where(F.col("rank") <= k)
    biggest = F.max("change").over(Window.partitionBy())
    label = F.when(
        biggest < 1e6, F.concat(F.col("country"), F.lit(" ("), thousands(F.col("change") / 1e3, 1), F.lit("k)"))
    ).otherwise(F.concat(F.col("country"), F.lit(" ("), thousands(F.col("change") / 1e6, 1), F.lit("M)")))
    return out.select("sector", "rank", "iso3_country", "country", "change", "sector_change", label.alias("label"))


def growth_leaders(change: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """Top or bottom ``k`` countries per sector by growth, with the sector's growth."""
    order = F.asc("growth") if ascending else F.desc("growth")
    ranked = change.withColumn("rank", F.rank().over(Window.partitionBy("sector").orderBy(order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "sector",
        "rank",
        "iso3_country",
        "country",
        "growth",
        F.concat(F.col("country"), F.lit(" ("), thousands(F.col("growth") * 100, 1), F.lit("%)")).alias("label"),
        F.concat(no_decimals(F.col("sector_growth") * 100, 2), F.lit("%")).alias("sector_growth_label"),
    )


DETAIL_COLUMNS = [
    "continent_ct",
    "iso3_country",
    "country",
    "sector",
    "subsector",
    "asset_type",
    "emissions_quantity",
    "activity",
    "capacity",
]
DETAIL_ORDER = ["continent_ct", "iso3_country", "sector", "subsector", "asset_type"]


def detail_table(df: DataFrame, year: int) -> DataFrame:
    """The nine-column table of one year, sorted for reading."""
    return df.where(F.col("year") == year).select(*DETAIL_COLUMNS).orderBy(*DETAIL_ORDER)


def two_year_table(df: DataFrame, year: int, prev: int) -> DataFrame:
    """Emissions and activity per country in two years with differences, truncated."""
    agg = _two_years(df, ["iso3_country", "country"], year, prev, ("emissions_quantity", "activity"))
    has_y, has_p = F.col("n_cur") > 0, F.col("n_prev") > 0
    e_y = F.when(has_y, F.col("emissions_quantity_cur"))
    e_p = F.when(has_p, F.col("emissions_quantity_prev"))
    a_y = F.when(has_y, F.col("activity_cur"))
    a_p = F.when(has_p, F.col("activity_prev"))
    out = agg.select(
        "iso3_country",
        "country",
        truncate_long(e_y).alias("emissions_y"),
        truncate_long(e_p).alias("emissions_p"),
        truncate_long(e_y - e_p).alias("emissions_diff"),
        truncate_long(a_y).alias("activity_y"),
        truncate_long(a_p).alias("activity_p"),
        truncate_long(a_y - a_p).alias("activity_diff"),
    )
    order = Window.orderBy(F.desc_nulls_last("emissions_y"), F.asc("iso3_country"))
    return out.withColumn("row_order", F.row_number().over(order))
