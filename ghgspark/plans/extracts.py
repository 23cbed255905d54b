"""Jobs that precompute dashboard tables for every selection and pair of years.

The SQL constants state the same results for DuckDB over the raw tables
(registered as views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgspark.operators import dashboard as D
from ghgspark.operators import year_pairs
from ghgspark.session import new_work_dir
from ghgspark.sources.tables import Tables
from ghgspark.sources.writers import write_changed_releases

LEADERS_K = 10


def hotspot_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The hotspot map for every gas, release, sector selection and pair of years."""
    tables = Tables(spark, root)
    return year_pairs.hotspot_extract(tables.sector_snapshot, tables.country_points)


def leaderboard_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Country leaderboards, top and bottom, for every gas, release and choice of years."""
    return year_pairs.leaderboard_extract(Tables(spark, root).sector_snapshot, LEADERS_K)


def change_extract_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Changes per place, sector selection and pair of years, kept current under ``out`` as releases are added."""
    path = out or new_work_dir(spark, "change-extract")
    return write_changed_releases(Tables(spark, root).sector_snapshot, year_pairs.change_extract, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


# Selections of the snapshot's rows: all, without forestry, by sector and by subsector.
_SELECTIONS = f"""
df AS (SELECT gas, snapshot, sector AS s, subsector AS u, iso3_country, country, year,
              {_finite('emissions_quantity')} AS e, {_finite('activity')} AS a FROM sector_snapshot),
sel AS (
  SELECT *, false AS ex_forestry, CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS subsector FROM df
  UNION ALL SELECT *, true, NULL, NULL FROM df WHERE s IS DISTINCT FROM '{D.FORESTRY}'
  UNION ALL SELECT *, false, s, NULL FROM df
  UNION ALL SELECT *, false, s, u FROM df
)"""
_KEYS = "gas, snapshot, ex_forestry, sector, subsector"
_CP = "[" + ", ".join(map(str, D.CHANGE_PROBABILITIES)) + "]"
_SP = "[" + ", ".join(map(str, D.SIZE_PROBABILITIES)) + "]"

HOTSPOT_EXTRACT_SQL = f"""
WITH {_SELECTIONS},
y AS (SELECT {_KEYS}, iso3_country, country, year, coalesce(sum(e), 0) AS e FROM sel GROUP BY ALL),
hot AS (
  SELECT n.gas, n.snapshot, n.ex_forestry, n.sector, n.subsector, n.year, p.year AS prior_year, n.iso3_country,
         n.e AS emissions_year, n.e - p.e AS change
  FROM y n JOIN y p ON n.gas = p.gas AND n.snapshot = p.snapshot AND n.ex_forestry = p.ex_forestry
    AND n.sector IS NOT DISTINCT FROM p.sector AND n.subsector IS NOT DISTINCT FROM p.subsector
    AND n.iso3_country = p.iso3_country AND n.country = p.country AND p.year < n.year
  WHERE NOT (n.e = 0 AND p.e = 0)
),
q AS (
  SELECT {_KEYS}, year, prior_year, list_sort(list_distinct(quantile_cont(change, {_CP}))) AS ce,
         list_sort(list_distinct(quantile_cont(emissions_year, {_SP}))) AS se
  FROM hot GROUP BY ALL
),
b AS (
  SELECT hot.*, q.ce, q.se,
         CASE WHEN len(q.ce) >= 2 THEN greatest(0, len(list_filter(q.ce, lambda x: x < hot.change)) - 1) END AS cb,
         CASE WHEN len(q.se) >= 2 THEN greatest(0, len(list_filter(q.se, lambda x: x < hot.emissions_year)) - 1) END AS sb
  FROM hot JOIN q ON hot.gas = q.gas AND hot.snapshot = q.snapshot AND hot.ex_forestry = q.ex_forestry
    AND hot.sector IS NOT DISTINCT FROM q.sector AND hot.subsector IS NOT DISTINCT FROM q.subsector
    AND hot.year = q.year AND hot.prior_year = q.prior_year
)
SELECT {_KEYS}, year, prior_year, b.iso3_country,
       CASE WHEN regexp_full_match(p.geometry, '{D.POINT_PATTERN}')
            THEN CAST(regexp_extract(p.geometry, '{D.POINT_PATTERN}', 1) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(p.geometry, '{D.POINT_PATTERN}')
            THEN CAST(regexp_extract(p.geometry, '{D.POINT_PATTERN}', 2) AS DOUBLE) END AS lat,
       emissions_year, change, CAST(cb AS INTEGER) AS change_bin, ce[cb + 2] > 0 AS is_increase,
       CAST(coalesce(16 - len(se) + sb, {D.DEFAULT_SIZE}) AS INTEGER) AS size
FROM b JOIN country_points p ON b.iso3_country = p.iso3_country
"""


def _board(name: str, value: str, label: str, order: str, table: str) -> str:
    return f"""
SELECT gas, snapshot, ex_forestry, '{name}' AS board, year, prior_year, sector, iso3_country, country,
       CAST(rank AS INTEGER) AS rank, value, country || ' (' || {label} || ')' AS label
FROM (
  SELECT *, max(value) OVER (PARTITION BY gas, snapshot, ex_forestry, year, prior_year) AS highest FROM (
    SELECT *, {value} AS value,
           rank() OVER (PARTITION BY gas, snapshot, ex_forestry, sector, year, prior_year ORDER BY {value} {order}) AS rank
    FROM {table} WHERE {value} IS NOT NULL
  ) WHERE rank <= {LEADERS_K}
)"""


_CHANGE_LABEL = (
    "CASE WHEN highest < 1e6 THEN format('{:,.1f}', value / 1e3) || 'k' ELSE format('{:,.1f}', value / 1e6) || 'M' END"
)
_GROWTH_LABEL = "format('{:,.1f}', value * 100) || '%'"
_BOARDS = [
    ("emissions_top", "e", "format('{:,.0f}', share) || '%'", "DESC", "largest"),
    ("change_top", "change", _CHANGE_LABEL, "DESC", "moved"),
    ("change_bottom", "change", _CHANGE_LABEL, "ASC", "moved"),
    ("growth_top", "growth", _GROWTH_LABEL, "DESC", "moved"),
    ("growth_bottom", "growth", _GROWTH_LABEL, "ASC", "moved"),
]

LEADERBOARD_EXTRACT_SQL = f"""
WITH df AS (SELECT * FROM sector_snapshot),
scoped AS (
  SELECT *, false AS ex_forestry FROM df
  UNION ALL SELECT *, true FROM df WHERE sector IS DISTINCT FROM '{D.FORESTRY}'
),
grouped AS (SELECT * FROM scoped UNION ALL SELECT * REPLACE ('{D.ALL_SECTORS}' AS sector) FROM scoped),
y AS (SELECT gas, snapshot, ex_forestry, sector, iso3_country, country, year, coalesce(sum({_finite('emissions_quantity')}), 0) AS e
      FROM grouped GROUP BY ALL),
positive AS (SELECT gas, snapshot, ex_forestry, sector, year, sum(e) FILTER (WHERE e > 0) AS p FROM y GROUP BY ALL),
largest AS (SELECT y.*, CAST(NULL AS INTEGER) AS prior_year, CASE WHEN p <> 0 THEN round_even(e / p * 100, 2) END AS share
            FROM y JOIN positive USING (gas, snapshot, ex_forestry, sector, year)),
years AS (SELECT DISTINCT gas, snapshot, ex_forestry, year AS prior_year FROM y),
moved AS (
  SELECT y.*, years.prior_year, y.e - b.e AS change, CASE WHEN b.e <> 0 THEN y.e / b.e - 1 ELSE 0 END AS growth
  FROM y JOIN years ON y.gas = years.gas AND y.snapshot = years.snapshot AND y.ex_forestry = years.ex_forestry
    AND years.prior_year < y.year
  LEFT JOIN y b ON b.gas = y.gas AND b.snapshot = y.snapshot AND b.ex_forestry = y.ex_forestry AND b.sector = y.sector
    AND b.iso3_country = y.iso3_country AND b.country = y.country AND b.year = years.prior_year
)
{" UNION ALL ".join(_board(*board) for board in _BOARDS)}
"""

CHANGE_EXTRACT_SQL = f"""
WITH {_SELECTIONS},
placed AS (SELECT * FROM sel UNION ALL SELECT * REPLACE (NULL AS iso3_country, NULL AS country) FROM sel),
years AS (SELECT DISTINCT gas, snapshot, year FROM df),
pairs AS (SELECT n.gas, n.snapshot, n.year AS y, p.year AS prior_year FROM years n
          JOIN years p ON n.gas = p.gas AND n.snapshot = p.snapshot AND p.year < n.year),
s AS (
  SELECT {_KEYS}, y AS year, prior_year, iso3_country, country,
         CASE WHEN count(*) FILTER (WHERE year = y) > 0 THEN coalesce(sum(e) FILTER (WHERE year = y), 0) END AS ey,
         CASE WHEN count(*) FILTER (WHERE year < y) > 0 THEN coalesce(sum(e) FILTER (WHERE year < y), 0) END AS ep,
         CASE WHEN count(*) FILTER (WHERE year = y) > 0 THEN coalesce(sum(a) FILTER (WHERE year = y), 0) END AS ay,
         CASE WHEN count(*) FILTER (WHERE year < y) > 0 THEN coalesce(sum(a) FILTER (WHERE year < y), 0) END AS ap
  FROM (SELECT placed.*, y, prior_year FROM placed JOIN pairs USING (gas, snapshot) WHERE year IN (y, prior_year))
  GROUP BY {_KEYS}, y, prior_year, iso3_country, country
)
SELECT {_KEYS}, year, prior_year, iso3_country, country, ey AS emissions_year, ep AS emissions_prior, ey - ep AS emissions_change,
       ay AS activity_year, ap AS activity_prior, ay - ap AS activity_change
FROM s
"""
