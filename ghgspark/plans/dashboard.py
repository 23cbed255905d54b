"""Dashboard jobs: the tables behind every panel, for the standard selection.

Standard selection: gas 'co2e_100yr' in its newest release, current year
2023 against 2022.  The SQL constants state the same results for DuckDB
over the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgspark.operators import assets as A
from ghgspark.operators import cities as C
from ghgspark.operators import dashboard as D
from ghgspark.operators import extracts as X
from ghgspark.session import new_work_dir
from ghgspark.sources.tables import Tables
from ghgspark.sources.writers import read_csv_report, write_csv_report, write_partitioned

GAS = "co2e_100yr"
YEAR = 2023
PREV = 2022
TOP_K = 20
LEADERS_K = 10
MOVERS_K = 10
REST_N = 10
CHANGE_KEY = "iso3_country"
HIERARCHY_PATH = "sector_subsector"
ASSET_YEAR = 2024
ASSET_RANK_YEAR = 2023
TOP_ASSETS_K = 500
CITY_YEAR = 2023


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of the standard gas in its newest release."""
    return D.latest_release(Tables(spark, root).sector_snapshot, GAS)


def city_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.load_city_facts(t.city_keys, t.city_gases)


def city_rows(spark: SparkSession, root: str) -> DataFrame:
    """City rows of the standard gas only (no unpivot of the other gases)."""
    t = Tables(spark, root)
    return C.city_gas_rows(t.city_keys, t.city_gases, GAS)


def scope_job(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot selection without forestry and land use, as published."""
    return D.scope(D.latest_release(Tables(spark, root).sector_snapshot, GAS, as_published=True), ex_forestry=True)


def dimension_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Selectable members per hierarchy level and the default years."""
    return D.dimension_members(snapshot_rows(spark, root), Tables(spark, root).city_keys)


def sector_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """World emissions per year and sector up to the current year."""
    return D.sector_trend(snapshot_rows(spark, root), YEAR)


def net_and_gross_job(spark: SparkSession, root: str) -> DataFrame:
    """Per year, net and gross totals over the sector sums, with short-scale labels."""
    return D.net_and_gross(D.sector_trend(snapshot_rows(spark, root), YEAR))


def hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    """Change per country between the two years."""
    return D.hotspots(snapshot_rows(spark, root), YEAR, PREV)


def quantile_bins_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot map classes from exact quantiles."""
    return D.quantile_bins(D.hotspots(snapshot_rows(spark, root), YEAR, PREV))


def approx_quantile_bins_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot map classes from approximate quantiles (bounded rank error)."""
    return D.quantile_bins(D.hotspots(snapshot_rows(spark, root), YEAR, PREV), approximate=True)


def locate_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotspot map table with point coordinates."""
    bins = D.quantile_bins(D.hotspots(snapshot_rows(spark, root), YEAR, PREV))
    return D.locate(bins, Tables(spark, root).country_points)


def sector_year_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Rounded sums per sector and year, headed by all sectors."""
    return D.sector_year_table(snapshot_rows(spark, root), YEAR)


def year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Change against the previous year per sector (and all sectors)."""
    return D.year_over_year(D.sector_year_sums(snapshot_rows(spark, root), YEAR))


def sector_by_asset_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per sector and asset type in the current year."""
    return D.sector_by_asset_type(snapshot_rows(spark, root), YEAR)


def top_countries_job(spark: SparkSession, root: str) -> DataFrame:
    """The largest emitting countries with their asset-type split."""
    return D.top_countries(snapshot_rows(spark, root), YEAR, TOP_K)


def change_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Change per country between the two years."""
    return D.change_by(snapshot_rows(spark, root), CHANGE_KEY, YEAR, PREV)


def biggest_movers_job(spark: SparkSession, root: str) -> DataFrame:
    """The largest increases and decreases per country."""
    return D.biggest_movers(D.change_by(snapshot_rows(spark, root), CHANGE_KEY, YEAR, PREV), MOVERS_K)


def top_n_with_rest_job(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the top countries and the rest."""
    return D.top_n_with_rest(snapshot_rows(spark, root), REST_N, YEAR)


def hierarchy_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Sector and subsector totals with shares of root and parent."""
    return D.hierarchy_shares(snapshot_rows(spark, root), YEAR, HIERARCHY_PATH)


def subsector_country_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Subsector and country totals with shares of root and parent."""
    return D.hierarchy_shares(snapshot_rows(spark, root), YEAR, "subsector_country")


def sector_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """Top countries per sector and overall."""
    return D.sector_leaders(snapshot_rows(spark, root), YEAR, LEADERS_K)


def sector_leaders_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Top countries per sector as the wide table: one label column per rank."""
    leaders = D.sector_leaders(snapshot_rows(spark, root), YEAR, LEADERS_K)
    return D.leaders_table(leaders, LEADERS_K, ["sector"], "group_total")


def subsector_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """Top countries per sector and subsector."""
    return D.subsector_leaders(snapshot_rows(spark, root), YEAR, LEADERS_K)


def country_sector_change_job(spark: SparkSession, root: str) -> DataFrame:
    """Change and growth per country and sector."""
    return D.country_sector_change(snapshot_rows(spark, root), YEAR, PREV)


def change_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest absolute increases per sector."""
    return D.change_leaders(D.country_sector_change(snapshot_rows(spark, root), YEAR, PREV), LEADERS_K)


def growth_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    """Fastest growth per sector."""
    return D.growth_leaders(D.country_sector_change(snapshot_rows(spark, root), YEAR, PREV), LEADERS_K)


DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("emissions_quantity", "activity", "capacity") else T.StringType()) for c in D.DETAIL_COLUMNS]
)


def detail_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The detail table of the current year, written as a sorted CSV download."""
    path = write_csv_report(
        spark, D.detail_table(snapshot_rows(spark, root), YEAR), "detail_table", sort_by=D.DETAIL_ORDER
    )
    return read_csv_report(spark, path, DETAIL_SCHEMA)


def two_year_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Emissions and activity per country in both years."""
    return D.two_year_table(snapshot_rows(spark, root), YEAR, PREV)


def asset_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_release(Tables(spark, root).asset_emissions, GAS)


def asset_history_job(spark: SparkSession, root: str) -> DataFrame:
    """World asset history of emissions up to the current year."""
    return A.asset_history(asset_rows(spark, root), YEAR)


def asset_difference_history_job(spark: SparkSession, root: str) -> DataFrame:
    """World asset history of the published yearly difference up to the current year."""
    return A.asset_history(asset_rows(spark, root), YEAR, measure="emissions_quantity_diff")


def top_assets_job(spark: SparkSession, root: str) -> DataFrame:
    """The world's largest assets in the ranking year with their history."""
    return A.top_assets(asset_rows(spark, root), ASSET_YEAR, ASSET_RANK_YEAR, TOP_ASSETS_K)


def load_city_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """City keys with one row per gas measure."""
    return city_facts(spark, root)


CITY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("iso3_country", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("emissions_quantity", T.DoubleType()),
        T.StructField("sort_value", T.DoubleType()),
    ]
)


def city_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly emissions per city, written as a CSV download sorted by the current year."""
    table = C.city_table(city_rows(spark, root), CITY_YEAR, GAS)
    path = write_csv_report(
        spark, table, "city_table", sort_by=[F.desc_nulls_last("sort_value"), "city_id", "year"]
    )
    return read_csv_report(spark, path, CITY_TABLE_SCHEMA)


def city_sector_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly emissions per city and sector, written as the second city download."""
    table = C.city_table(city_rows(spark, root), CITY_YEAR, GAS, by_sector=True)
    path = write_csv_report(
        spark, table, "city_sector_table", sort_by=[F.desc_nulls_last("sort_value"), "city_id", "sector", "year"]
    )
    return read_csv_report(spark, path, CITY_TABLE_SCHEMA)


def busiest_city(facts: DataFrame) -> DataFrame:
    """The (name, country) with the most city rows; ties by name then country."""
    return (
        facts.where(F.col("gas") == GAS)
        .groupBy("name", "iso3_country")
        .count()
        .orderBy(F.desc("count"), "name", "iso3_country")
        .limit(1)
        .select("name", "iso3_country")
    )


def city_sector_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """The city page trend for the city with the most rows."""
    facts = city_rows(spark, root)
    rows = facts.where((F.col("gas") == GAS) & (F.col("year") <= CITY_YEAR)).join(
        F.broadcast(busiest_city(facts)), on=["name", "iso3_country"], how="left_semi"
    )
    return C.sector_trend_with_totals(rows)


def write_city_download(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Both city downloads (per city, per city and sector) as CSV with headers."""
    path = out or new_work_dir(spark, "city_download")
    facts = city_rows(spark, root)
    order = [F.desc_nulls_last("sort_value"), "city_id", "year"]
    write_csv_report(spark, C.city_table(facts, CITY_YEAR, GAS), "cities", out=os.path.join(path, "cities"), sort_by=order)
    write_csv_report(
        spark,
        C.city_table(facts, CITY_YEAR, GAS, by_sector=True),
        "city_sectors",
        out=os.path.join(path, "city_sectors"),
        sort_by=order,
    )
    return path


def dashboard_extracts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dashboard extracts (panel cube, countries, assets, cities); return the panel cube.

    ``<out>/panels``, ``<out>/countries`` and ``<out>/assets`` are partitioned by gas and release,
    ``<out>/cities`` by gas, so the dashboard reads one partition per selection.
    """
    path = out or new_work_dir(spark, "dashboard_extracts")
    t = Tables(spark, root)
    assets = X.asset_extract(t.asset_emissions)
    write_partitioned(spark, assets, "assets", ["gas", "snapshot"], os.path.join(path, "assets"), rebalance=False)
    write_partitioned(spark, X.city_extract(city_facts(spark, root)), "cities", ["gas"], os.path.join(path, "cities"))
    cube = write_partitioned(spark, X.panel_cube(t.sector_snapshot), "panels", ["gas", "snapshot"], os.path.join(path, "panels"))
    countries = X.country_extract(cube, t.country_points)
    write_partitioned(spark, countries, "countries", ["gas", "snapshot"], os.path.join(path, "countries"))
    return cube


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _release_sql(table: str, numeric: list[str]) -> str:
    cols = {
        "sector_snapshot": [
            "snapshot", "gas", "year", "continent_ct", "iso3_country", "country", "sector", "subsector",
            "asset_type", "emissions_quantity", "activity", "capacity", "emissions_factor", "count",
        ],
        "asset_emissions": [
            "asset_id", "asset_name", "iso3_country", "country", "sector", "subsector", "asset_type",
            "snapshot", "gas", "year", "emissions_quantity", "emissions_quantity_diff",
        ],
    }[table]
    sel = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in numeric else c for c in cols)
    return f"""SELECT {sel} FROM {table}
    WHERE gas = '{GAS}' AND snapshot = (SELECT max(snapshot) FROM {table} WHERE gas = '{GAS}')"""


SNAPSHOT_SQL = _release_sql("sector_snapshot", ["emissions_quantity", "activity", "capacity", "emissions_factor"])
ASSETS_SQL = _release_sql("asset_emissions", ["emissions_quantity", "emissions_quantity_diff"])


def _short_scale_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 1e9 THEN format('{{:,.1f}}', {v} / 1e9) || 'G' "
        f"WHEN {v} >= 1e6 THEN format('{{:,.1f}}', {v} / 1e6) || 'M' "
        f"WHEN {v} >= 1e3 THEN format('{{:,.0f}}', {v} / 1e3) || 'K' ELSE format('{{:.0f}}', {v}) END"
    )


SCOPE_SQL = f"WITH df AS ({_release_sql('sector_snapshot', [])}) SELECT * FROM df WHERE sector <> 'forestry-and-land-use'"

DIMENSION_MEMBERS_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}), ys AS (SELECT list_sort(list(DISTINCT year), 'DESC') AS ys FROM df)
SELECT 'sector' AS level, CAST(NULL AS VARCHAR) AS parent, list_sort(list(DISTINCT sector)) AS members
  FROM df WHERE sector IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'subsector', sector, list_sort(list(DISTINCT subsector)) FROM df WHERE subsector IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'continent', NULL, list_sort(list(DISTINCT continent_ct)) FROM df WHERE continent_ct IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'country', continent_ct, list_sort(list(DISTINCT country)) FROM df WHERE country IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', iso3_country, list_sort(list(DISTINCT name)) FROM city_keys WHERE name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'default_years', NULL,
  [CAST(list_min(ys) AS VARCHAR), CAST(ys[2] AS VARCHAR), CAST(ys[3] AS VARCHAR)] FROM ys
"""

SECTOR_TREND_SQL = f"""
WITH df AS ({SNAPSHOT_SQL})
SELECT year, sector, CAST(NULL AS VARCHAR) AS subsector, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
FROM df WHERE year <= {YEAR} GROUP BY ALL
"""

NET_AND_GROSS_SQL = f"""
WITH t AS ({SECTOR_TREND_SQL}),
a AS (SELECT year, sum(emissions_quantity) AS net,
             coalesce(sum(emissions_quantity) FILTER (WHERE emissions_quantity > 0), 0) AS gross
      FROM t GROUP BY year)
SELECT year, net, gross, {_short_scale_sql('net')} AS net_label, {_short_scale_sql('gross')} AS gross_label FROM a
"""

HOTSPOTS_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
a AS (
  SELECT iso3_country, country,
         count(*) FILTER (WHERE year = {YEAR}) AS ny, count(*) FILTER (WHERE year = {PREV}) AS np,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {YEAR}), 0) AS emissions_year,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {PREV}), 0) AS emissions_prev
  FROM df GROUP BY ALL
)
SELECT iso3_country, country, emissions_year, emissions_prev, emissions_year - emissions_prev AS change
FROM a WHERE ny > 0 AND np > 0 AND NOT (emissions_year = 0 AND emissions_prev = 0)
"""


def _bins_sql(change_edges: str, size_edges: str) -> str:
    return f"""
WITH hot AS ({HOTSPOTS_SQL}),
e AS (SELECT {change_edges} AS ce, {size_edges} AS se FROM hot),
b AS (
  SELECT hot.*, e.ce, e.se,
         CASE WHEN len(e.ce) >= 2 THEN greatest(0, len(list_filter(e.ce, lambda x: x < hot.change)) - 1) END AS cb,
         CASE WHEN len(e.se) >= 2 THEN greatest(0, len(list_filter(e.se, lambda x: x < hot.emissions_year)) - 1) END AS sb
  FROM hot, e
)
SELECT iso3_country, change, CAST(cb AS INTEGER) AS change_bin, ce[cb + 1] AS change_lower, ce[cb + 2] AS change_upper,
       ce[cb + 2] > 0 AS is_increase, emissions_year, CAST(16 - len(se) + sb AS INTEGER) AS size_class
FROM b
"""


_CP = "[" + ", ".join(str(p) for p in D.CHANGE_PROBABILITIES) + "]"
_SP = "[" + ", ".join(str(p) for p in D.SIZE_PROBABILITIES) + "]"

QUANTILE_BINS_SQL = _bins_sql(
    f"list_sort(list_distinct(quantile_cont(change, {_CP})))",
    f"list_sort(list_distinct(quantile_cont(emissions_year, {_SP})))",
)

_POINT = D.POINT_PATTERN

LOCATE_SQL = f"""
WITH bins AS ({QUANTILE_BINS_SQL})
SELECT b.iso3_country,
       CASE WHEN regexp_full_match(p.geometry, '{_POINT}') THEN CAST(regexp_extract(p.geometry, '{_POINT}', 1) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(p.geometry, '{_POINT}') THEN CAST(regexp_extract(p.geometry, '{_POINT}', 2) AS DOUBLE) END AS lat,
       b.change, b.change_bin, b.is_increase, CAST(coalesce(b.size_class, 5) AS INTEGER) AS size
FROM bins b JOIN country_points p USING (iso3_country)
"""

_SECTOR_YEAR_SUMS = f"""
  SELECT sector, year, coalesce(sum(emissions_quantity), 0) AS emissions_quantity, 1 AS sort_order
  FROM df WHERE year <= {YEAR} GROUP BY ALL
  UNION ALL
  SELECT 'all sectors', year, coalesce(sum(emissions_quantity), 0), 0 FROM df WHERE year <= {YEAR} GROUP BY ALL
"""

SECTOR_YEAR_TABLE_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}), s AS ({_SECTOR_YEAR_SUMS})
SELECT sector, year, round_even(emissions_quantity, 0) AS emissions_quantity, sort_order FROM s
"""

YEAR_OVER_YEAR_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}), s AS ({_SECTOR_YEAR_SUMS}),
axis AS (SELECT DISTINCT year FROM s), keys AS (SELECT DISTINCT sector FROM s),
dense AS (SELECT k.sector, a.year, s.emissions_quantity AS v FROM keys k CROSS JOIN axis a LEFT JOIN s USING (sector, year)),
l AS (SELECT *, lag(v) OVER (PARTITION BY sector ORDER BY year) AS p FROM dense)
SELECT sector, year, v - p AS change, CASE WHEN p <> 0 THEN (v - p) / p * 100 END AS pct_change FROM l
"""

SECTOR_BY_ASSET_TYPE_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
a AS (SELECT sector, asset_type, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
      FROM df WHERE year = {YEAR} GROUP BY ALL),
b AS (SELECT *, sum(emissions_quantity) OVER (PARTITION BY sector) AS sector_total FROM a)
SELECT *, CAST(row_number() OVER (ORDER BY sector_total DESC, sector ASC, asset_type DESC) AS INTEGER) AS row_order FROM b
"""

TOP_COUNTRIES_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
per AS (SELECT iso3_country, country, asset_type, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
        FROM df WHERE year = {YEAR} GROUP BY ALL),
tot AS (SELECT iso3_country, country, sum(emissions_quantity) AS country_total FROM per GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY country_total DESC, iso3_country ASC) AS INTEGER) AS country_rank FROM tot)
SELECT per.iso3_country, per.country, per.asset_type, per.emissions_quantity, rk.country_total, rk.country_rank
FROM per JOIN rk USING (iso3_country, country) WHERE rk.country_rank <= {TOP_K}
"""

CHANGE_BY_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
a AS (
  SELECT CAST({CHANGE_KEY} AS VARCHAR) AS key,
         count(*) FILTER (WHERE year = {YEAR}) AS ny, count(*) FILTER (WHERE year = {PREV}) AS np,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {YEAR}), 0) AS current,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {PREV}), 0) AS p
  FROM df GROUP BY ALL
)
SELECT key, current, CASE WHEN np > 0 THEN p END AS prior, current - CASE WHEN np > 0 THEN p END AS change
FROM a WHERE ny > 0
"""

BIGGEST_MOVERS_SQL = f"""
WITH c AS ({CHANGE_BY_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY coalesce(change, 0) DESC, key ASC) AS t,
                row_number() OVER (ORDER BY coalesce(change, 0) ASC, key DESC) AS b FROM c)
SELECT 'top' AS side, CAST(t AS INTEGER) AS position, key, change FROM o WHERE t <= {MOVERS_K}
UNION ALL
SELECT 'bottom', CAST(b AS INTEGER), key, change FROM o WHERE b <= {MOVERS_K}
"""

TOP_N_WITH_REST_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
per AS (SELECT year, iso3_country, country, coalesce(sum(emissions_quantity), 0) AS v
        FROM df WHERE year <= {YEAR} GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY v DESC) AS rk FROM per)
SELECT year, CASE WHEN rk > {REST_N} THEN 'Rest' ELSE country END AS country, sum(v) AS emissions_quantity
FROM r GROUP BY ALL
"""

_H1, _H2 = D.HIERARCHY_PATHS[HIERARCHY_PATH]

HIERARCHY_SHARES_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
rows AS (SELECT * FROM df WHERE year = {YEAR} AND sector <> 'forestry-and-land-use'),
root AS (SELECT coalesce(sum(emissions_quantity), 0) AS rv FROM rows),
l1 AS (SELECT {_H1} AS node1, coalesce(sum(emissions_quantity), 0) AS value FROM rows GROUP BY ALL),
l2 AS (SELECT {_H1} AS node1, {_H2} AS node2, coalesce(sum(emissions_quantity), 0) AS value FROM rows GROUP BY ALL),
nodes AS (
  SELECT 0 AS level, CAST(NULL AS VARCHAR) AS node1, CAST(NULL AS VARCHAR) AS node2, rv AS value, rv AS parent
  FROM root WHERE EXISTS (SELECT 1 FROM rows)
  UNION ALL SELECT 1, node1, NULL, value, (SELECT rv FROM root) FROM l1
  UNION ALL SELECT 2, l2.node1, l2.node2, l2.value, l1.value FROM l2 JOIN l1 USING (node1)
)
SELECT level, node1, node2, value,
       CASE WHEN (SELECT rv FROM root) <> 0 THEN value / (SELECT rv FROM root) END AS share_of_root,
       CASE WHEN level = 0 THEN 1.0 WHEN parent <> 0 THEN value / parent END AS share_of_parent
FROM nodes
"""


SUBSECTOR_COUNTRY_SHARES_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
rows AS (SELECT * FROM df WHERE year = {YEAR} AND sector <> 'forestry-and-land-use'),
root AS (SELECT coalesce(sum(emissions_quantity), 0) AS rv FROM rows),
l1 AS (SELECT subsector AS node1, coalesce(sum(emissions_quantity), 0) AS value FROM rows GROUP BY ALL),
l2 AS (SELECT subsector AS node1, iso3_country AS node2, coalesce(sum(emissions_quantity), 0) AS value FROM rows GROUP BY ALL),
nodes AS (
  SELECT 0 AS level, CAST(NULL AS VARCHAR) AS node1, CAST(NULL AS VARCHAR) AS node2, rv AS value, rv AS parent
  FROM root WHERE EXISTS (SELECT 1 FROM rows)
  UNION ALL SELECT 1, node1, NULL, value, (SELECT rv FROM root) FROM l1
  UNION ALL SELECT 2, l2.node1, l2.node2, l2.value, l1.value FROM l2 JOIN l1 USING (node1)
)
SELECT level, node1, node2, value,
       CASE WHEN (SELECT rv FROM root) <> 0 THEN value / (SELECT rv FROM root) END AS share_of_root,
       CASE WHEN level = 0 THEN 1.0 WHEN parent <> 0 THEN value / parent END AS share_of_parent
FROM nodes
"""


def _leaders_sql(groups: str, group_cols: str, total: str) -> str:
    return f"""
WITH df AS ({SNAPSHOT_SQL}),
per AS ({groups}),
r AS (
  SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY emissions_quantity DESC) AS rk,
         sum(emissions_quantity) FILTER (WHERE emissions_quantity > 0) OVER (PARTITION BY {group_cols}) AS pos,
         sum(emissions_quantity) OVER (PARTITION BY {group_cols}) AS net
  FROM per
), s AS (SELECT *, CASE WHEN pos <> 0 THEN round_even(emissions_quantity / pos * 100, 2) END AS share FROM r)
SELECT {group_cols}, CAST(rk AS INTEGER) AS rank, iso3_country, country, emissions_quantity, share,
       country || ' (' || format('{{:,.0f}}', share) || '%)' AS label, {total} AS group_total
FROM s WHERE rk <= {LEADERS_K}
"""


SECTOR_LEADERS_SQL = _leaders_sql(
    f"""SELECT sector, iso3_country, country, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
        FROM df WHERE year = {YEAR} GROUP BY ALL
        UNION ALL
        SELECT 'all sectors', iso3_country, country, coalesce(sum(emissions_quantity), 0)
        FROM df WHERE year = {YEAR} GROUP BY ALL""",
    "sector",
    "CAST(trunc(net) AS BIGINT)",
)

SECTOR_LEADERS_TABLE_SQL = f"""
WITH l AS ({SECTOR_LEADERS_SQL})
SELECT sector, group_total,
       {", ".join(f"arg_min(label, iso3_country) FILTER (WHERE rank = {r}) AS rank_{r}" for r in range(1, LEADERS_K + 1))}
FROM l GROUP BY sector, group_total
"""

SUBSECTOR_LEADERS_SQL = _leaders_sql(
    f"""SELECT sector, subsector, iso3_country, country, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
        FROM df WHERE year = {YEAR} GROUP BY ALL""",
    "sector, subsector",
    "net",
)

COUNTRY_SECTOR_CHANGE_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
g AS (
  SELECT sector, iso3_country, country, year, emissions_quantity FROM df WHERE year IN ({YEAR}, {PREV})
  UNION ALL
  SELECT 'all sectors', iso3_country, country, year, emissions_quantity FROM df WHERE year IN ({YEAR}, {PREV})
),
a AS (
  SELECT sector, iso3_country, country,
         count(*) FILTER (WHERE year = {YEAR}) AS ny, count(*) FILTER (WHERE year = {PREV}) AS np,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {YEAR}), 0) AS current,
         coalesce(sum(emissions_quantity) FILTER (WHERE year = {PREV}), 0) AS ps
  FROM g GROUP BY ALL
),
b AS (SELECT *, CASE WHEN np > 0 THEN ps END AS prior FROM a),
c AS (
  SELECT *, current - prior AS change,
         CASE WHEN prior <> 0 THEN current / prior - 1 ELSE 0 END AS growth,
         CAST(trunc(coalesce(sum(CASE WHEN ny > 0 THEN current - prior END) OVER (PARTITION BY sector), 0)) AS BIGINT) AS sector_change,
         CASE WHEN sum(ps) OVER (PARTITION BY sector) <> 0
              THEN sum(current) OVER (PARTITION BY sector) / sum(ps) OVER (PARTITION BY sector) - 1 ELSE 0 END AS sector_growth
  FROM b
)
SELECT sector, iso3_country, country, current, prior, change, CAST(growth AS DOUBLE) AS growth, sector_change,
       CAST(sector_growth AS DOUBLE) AS sector_growth
FROM c WHERE ny > 0
"""

CHANGE_LEADERS_SQL = f"""
WITH c AS ({COUNTRY_SECTOR_CHANGE_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY sector ORDER BY change DESC) AS rk FROM c WHERE change IS NOT NULL),
o AS (SELECT * FROM r WHERE rk <= {LEADERS_K})
SELECT sector, CAST(rk AS INTEGER) AS rank, iso3_country, country, change, sector_change,
       CASE WHEN (SELECT max(change) FROM o) < 1e6 THEN country || ' (' || format('{{:,.1f}}', change / 1e3) || 'k)'
            ELSE country || ' (' || format('{{:,.1f}}', change / 1e6) || 'M)' END AS label
FROM o
"""

GROWTH_LEADERS_SQL = f"""
WITH c AS ({COUNTRY_SECTOR_CHANGE_SQL}),
r AS (SELECT *, rank() OVER (PARTITION BY sector ORDER BY growth DESC) AS rk FROM c)
SELECT sector, CAST(rk AS INTEGER) AS rank, iso3_country, country, growth,
       country || ' (' || format('{{:,.1f}}', growth * 100) || '%)' AS label,
       format('{{:.2f}}', sector_growth * 100) || '%' AS sector_growth_label
FROM r WHERE rk <= {LEADERS_K}
"""

DETAIL_TABLE_SQL = f"""
WITH df AS ({SNAPSHOT_SQL})
SELECT continent_ct, iso3_country, country, sector, subsector, asset_type, emissions_quantity, activity, capacity
FROM df WHERE year = {YEAR}
"""

TWO_YEAR_TABLE_SQL = f"""
WITH df AS ({SNAPSHOT_SQL}),
a AS (
  SELECT iso3_country, country,
         CASE WHEN count(*) FILTER (WHERE year = {YEAR}) > 0
              THEN coalesce(sum(emissions_quantity) FILTER (WHERE year = {YEAR}), 0) END AS ey,
         CASE WHEN count(*) FILTER (WHERE year = {PREV}) > 0
              THEN coalesce(sum(emissions_quantity) FILTER (WHERE year = {PREV}), 0) END AS ep,
         CASE WHEN count(*) FILTER (WHERE year = {YEAR}) > 0
              THEN coalesce(sum(activity) FILTER (WHERE year = {YEAR}), 0) END AS ay,
         CASE WHEN count(*) FILTER (WHERE year = {PREV}) > 0
              THEN coalesce(sum(activity) FILTER (WHERE year = {PREV}), 0) END AS ap
  FROM df WHERE year IN ({YEAR}, {PREV}) GROUP BY ALL
),
t AS (
  SELECT iso3_country, country,
         CAST(trunc(ey) AS BIGINT) AS emissions_y, CAST(trunc(ep) AS BIGINT) AS emissions_p,
         CAST(trunc(ey - ep) AS BIGINT) AS emissions_diff,
         CAST(trunc(ay) AS BIGINT) AS activity_y, CAST(trunc(ap) AS BIGINT) AS activity_p,
         CAST(trunc(ay - ap) AS BIGINT) AS activity_diff
  FROM a
)
SELECT *, CAST(row_number() OVER (ORDER BY emissions_y DESC NULLS LAST, iso3_country ASC) AS INTEGER) AS row_order FROM t
"""

_CLEAN = "CAST(trunc(CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0 ELSE {v} END) AS BIGINT)"
_ASSET_KEY = "iso3_country, sector, subsector, asset_type, asset_name, asset_id"


def _asset_history_sql(measure: str) -> str:
    return f"""
WITH a AS ({ASSETS_SQL}),
rows AS (SELECT * FROM a WHERE year <= {YEAR} AND asset_name IS NOT NULL),
per AS (SELECT {_ASSET_KEY}, year, sum({_CLEAN.format(v=measure)}) AS value FROM rows GROUP BY ALL),
s AS (SELECT least({YEAR}, max(year)) AS shown FROM rows)
SELECT per.*, max(CASE WHEN year = (SELECT shown FROM s) THEN value END) OVER (PARTITION BY {_ASSET_KEY}) AS sort_value
FROM per
"""


ASSET_HISTORY_SQL = _asset_history_sql("emissions_quantity")

ASSET_DIFFERENCE_HISTORY_SQL = _asset_history_sql("emissions_quantity_diff")

TOP_ASSETS_SQL = f"""
WITH a AS ({ASSETS_SQL}),
per AS (SELECT {_ASSET_KEY}, year, sum({_CLEAN.format(v='emissions_quantity')}) AS value FROM a GROUP BY ALL),
pa AS (SELECT {_ASSET_KEY}, coalesce(sum(value) FILTER (WHERE year = {ASSET_RANK_YEAR}), 0) AS rv FROM per GROUP BY ALL),
top AS (SELECT *, row_number() OVER (ORDER BY rv DESC, asset_id ASC) AS rk FROM pa QUALIFY rk <= {TOP_ASSETS_K})
SELECT CAST(top.rk AS INTEGER) AS rank, per.iso3_country, per.sector, per.subsector, per.asset_type, per.asset_name,
       per.asset_id, per.year, per.value
FROM per JOIN top ON per.asset_id = top.asset_id AND per.iso3_country = top.iso3_country
  AND per.sector = top.sector AND per.subsector = top.subsector AND per.asset_type = top.asset_type
  AND per.asset_name IS NOT DISTINCT FROM top.asset_name
WHERE per.year <= {ASSET_YEAR}
"""

LOAD_CITY_FACTS_SQL = """
WITH j AS (SELECT k.*, g.co2e_100yr, g.co2, g.ch4, g.n2o FROM city_keys k LEFT JOIN city_gases g USING (row_id))
SELECT row_id, city_id, continent_ct, country, iso3_country, name, sector, asset_type, year, 'co2e_100yr' AS gas, co2e_100yr AS emissions_quantity FROM j
UNION ALL SELECT row_id, city_id, continent_ct, country, iso3_country, name, sector, asset_type, year, 'co2', co2 FROM j
UNION ALL SELECT row_id, city_id, continent_ct, country, iso3_country, name, sector, asset_type, year, 'ch4', ch4 FROM j
UNION ALL SELECT row_id, city_id, continent_ct, country, iso3_country, name, sector, asset_type, year, 'n2o', n2o FROM j
"""

CITY_TABLE_SQL = f"""
WITH cf AS ({LOAD_CITY_FACTS_SQL}),
a AS (SELECT city_id, name, iso3_country, year, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
      FROM cf WHERE gas = '{GAS}' AND year <= {CITY_YEAR} GROUP BY ALL)
SELECT city_id, name, iso3_country, CAST(NULL AS VARCHAR) AS sector, year, emissions_quantity,
       max(CASE WHEN year = {CITY_YEAR} THEN emissions_quantity END) OVER (PARTITION BY city_id, name, iso3_country) AS sort_value
FROM a
"""

CITY_SECTOR_TABLE_SQL = f"""
WITH cf AS ({LOAD_CITY_FACTS_SQL}),
a AS (SELECT city_id, name, iso3_country, sector, year, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
      FROM cf WHERE gas = '{GAS}' AND year <= {CITY_YEAR} GROUP BY ALL)
SELECT city_id, name, iso3_country, sector, year, emissions_quantity,
       max(CASE WHEN year = {CITY_YEAR} THEN emissions_quantity END)
         OVER (PARTITION BY city_id, name, iso3_country, sector) AS sort_value
FROM a
"""

CITY_SECTOR_TREND_SQL = f"""
WITH cf AS ({LOAD_CITY_FACTS_SQL}),
pick AS (SELECT name, iso3_country FROM cf WHERE gas = '{GAS}' GROUP BY ALL
         ORDER BY count(*) DESC, name, iso3_country LIMIT 1),
a AS (SELECT year, sector, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
      FROM cf JOIN pick USING (name, iso3_country) WHERE gas = '{GAS}' AND year <= {CITY_YEAR} GROUP BY ALL)
SELECT *, sum(emissions_quantity) OVER (PARTITION BY year) AS year_net,
       coalesce(sum(emissions_quantity) FILTER (WHERE emissions_quantity > 0) OVER (PARTITION BY year), 0) AS year_gross
FROM a
"""
