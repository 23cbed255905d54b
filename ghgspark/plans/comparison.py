"""Aggregate-up comparison jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns the finished DataFrame.  The SQL constants
below state the same results for DuckDB over the raw tables (registered as
views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgspark.operators import compare, crosswalk
from ghgspark.plans.normalization import restated_co2e_sql
from ghgspark.sources.tables import Tables
from ghgspark.sources.writers import write_partitioned

# Parameters of the standard comparison run.
COMPARE_YEAR = 2021
NATREP_OTHER_YEAR = 2019
TREND_YEARS = list(range(2015, 2024))
SUBSECTOR_OTHER = "histcomp"
GAS_SECTOR = "power"
TREND_INVENTORY = "gridsum"
LABELS_INVENTORY = "orbit_obs"
LABELS_SECTOR = "power"


def _harmonized(t: Tables, **kw) -> DataFrame:
    return compare.harmonize(t.inventory_facts, t.gas_gwp, crosswalk.crosswalk_pieces(t.sector_crosswalk), **kw)


def _baseline_rows(t: Tables, **kw) -> DataFrame:
    return compare.harmonize_baseline(t.inventory_facts, crosswalk.crosswalk_pieces(t.sector_crosswalk), **kw)


def explode_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk workbook rows as one mapping row per native label."""
    return crosswalk.explode_crosswalk(Tables(spark, root).sector_crosswalk)


def formula_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Signed formula terms, cleaned and made unique."""
    return crosswalk.formula_terms(Tables(spark, root).formula_sheet)


def comparison_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Inventories per common sector and subsector, with the facts each mapping reaches."""
    t = Tables(spark, root)
    return crosswalk.comparison_coverage(crosswalk.explode_crosswalk(t.sector_crosswalk), t.inventory_facts)


def inventory_sector_options_job(spark: SparkSession, root: str) -> DataFrame:
    """Common sectors and subsectors offered per scheme and inventory."""
    return crosswalk.inventory_sector_options(crosswalk.explode_crosswalk(Tables(spark, root).sector_crosswalk))


def map_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its year and common parent sector (shared scheme)."""
    t = Tables(spark, root)
    return crosswalk.map_sectors(t.inventory_facts, crosswalk.explode_crosswalk(t.sector_crosswalk))


def map_subsectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its year and common subsector (shared scheme, all parents)."""
    t = Tables(spark, root)
    return crosswalk.map_subsectors(t.inventory_facts, crosswalk.explode_crosswalk(t.sector_crosswalk))


def harmonize_job(spark: SparkSession, root: str) -> DataFrame:
    """All inventories on common parent sectors with recomputed CO2e."""
    return _harmonized(Tables(spark, root))


def compare_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Mapped 100-year CO2e per country and inventory for the comparison year."""
    return compare.compare_totals(_harmonized(Tables(spark, root)), COMPARE_YEAR, NATREP_OTHER_YEAR)


def compare_totals_latest_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Mapped CO2e per country and inventory, sparse national reports at their latest year."""
    t = Tables(spark, root)
    return compare.compare_totals_latest_report(_harmonized(t), t.inventory_facts, COMPARE_YEAR)


def compare_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Per country, each inventory's CO2e per common sector the baseline has."""
    t = Tables(spark, root)
    return compare.compare_sectors(_harmonized(t), COMPARE_YEAR, alt_year=NATREP_OTHER_YEAR, base=_baseline_rows(t))


def compare_sectors_latest_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per country and common sector, sparse national reports at their latest year."""
    t = Tables(spark, root)
    return compare.compare_sectors_latest_report(_harmonized(t), t.inventory_facts, COMPARE_YEAR, base=_baseline_rows(t))


def compare_subsectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline against one other inventory per common subsector (all parents)."""
    t = Tables(spark, root)
    return compare.compare_subsectors(
        t.inventory_facts,
        t.gas_gwp,
        crosswalk.crosswalk_pieces(t.sector_crosswalk),
        SUBSECTOR_OTHER,
        COMPARE_YEAR,
        alt_year=NATREP_OTHER_YEAR,
    )


def compare_gases_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-gas CO2e within one sector, baseline against each country's national report."""
    t = Tables(spark, root)
    return compare.compare_gases(
        t.inventory_facts,
        t.gas_gwp,
        crosswalk.crosswalk_pieces(t.sector_crosswalk),
        compare.NATIONAL_REPORT,
        COMPARE_YEAR,
        sector=GAS_SECTOR,
        alt_year=NATREP_OTHER_YEAR,
    )


def sectors_across_years_job(spark: SparkSession, root: str) -> DataFrame:
    """One inventory's CO2e per common sector and year."""
    return compare.sectors_across_years(_harmonized(Tables(spark, root)), TREND_INVENTORY, TREND_YEARS)


def labels_across_years_job(spark: SparkSession, root: str) -> DataFrame:
    """One inventory's CO2e per native label and year within one common sector."""
    h = _harmonized(Tables(spark, root), lulucf=True)
    return compare.labels_across_years(h, LABELS_INVENTORY, LABELS_SECTOR, TREND_YEARS)


def world_sector_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """World totals per inventory and common sector for the comparison year."""
    t = Tables(spark, root)
    return compare.world_sector_comparison(_harmonized(t), COMPARE_YEAR, base=_baseline_rows(t))


def baseline_range_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Where the baseline's sector estimates lie outside the range of all other annual inventories."""
    t = Tables(spark, root)
    pieces = crosswalk.crosswalk_pieces(t.sector_crosswalk)
    annual = compare.harmonize(t.annual_inventories, t.gas_gwp, pieces)
    base = compare.harmonize_baseline(t.annual_inventories, pieces)
    return compare.baseline_range_check(compare.sector_comparison_table(annual, base=base))


def sector_comparison_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The comparison table for every year of the baseline, written partitioned by year.

    Returns the table as read back from its written location.
    """
    t = Tables(spark, root)
    table = compare.sector_comparison_table(_harmonized(t), base=_baseline_rows(t))
    return write_partitioned(spark, table, "sector_comparison", ["year"], out=out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

CROSSWALK_PIECES_SQL = """
WITH pieces AS (
  SELECT scheme, reporting_entity, parent_sector, subsector, ord,
         unnest(string_split(labels, ', ')) AS label,
         generate_subscripts(string_split(labels, ', '), 1) AS pos
  FROM sector_crosswalk
)
SELECT scheme, reporting_entity, parent_sector, subsector, label, ord, pos
FROM pieces WHERE label <> ''
"""

EXPLODE_CROSSWALK_SQL = """
WITH latest AS (
  SELECT scheme, reporting_entity, parent_sector, subsector,
         arg_max(labels, ord) AS labels, max(ord) AS ord
  FROM sector_crosswalk
  GROUP BY scheme, reporting_entity, parent_sector, subsector
), pieces AS (
  SELECT scheme, reporting_entity, parent_sector, subsector, ord,
         unnest(string_split(labels, ', ')) AS label,
         generate_subscripts(string_split(labels, ', '), 1) AS pos
  FROM latest
)
SELECT scheme, reporting_entity, parent_sector, subsector, label, ord, pos
FROM pieces WHERE label <> ''
"""

FORMULA_TERMS_SQL = """
WITH ok AS (
  SELECT *, CASE WHEN is_annex1 THEN 'annex1' ELSE 'nonannex1' END AS regime
  FROM formula_sheet
  WHERE target_sector IS NOT NULL AND inventory IS NOT NULL AND source IS NOT NULL
    AND label IS NOT NULL AND value IS NOT NULL AND label <> 'NaN'
), top AS (
  SELECT regime, target_sector, inventory, source, label,
         arg_max(value, ord) AS value, max(ord) AS ord
  FROM ok GROUP BY ALL
)
SELECT regime, target_sector, inventory, source, label,
       CAST(trunc(value) AS INTEGER) AS coefficient, ord,
       list_aggregate(list_transform(string_split(replace(target_sector, '-', ' '), ' '),
           lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS sector_title,
       CASE WHEN trunc(value) > 0 THEN '+' ELSE '-' END AS sign
FROM top
"""

COMPARISON_COVERAGE_SQL = f"""
WITH xw AS ({EXPLODE_CROSSWALK_SQL}),
members AS (
  SELECT scheme, parent_sector, subsector,
         list_sort(list(DISTINCT reporting_entity)) AS inventories
  FROM xw GROUP BY ALL
), winners AS (
  SELECT scheme, subsector IS NULL AS sector_level, reporting_entity, label,
         arg_max(parent_sector, ord * 100000 + pos) AS parent_sector,
         arg_max(subsector, ord * 100000 + pos) AS subsector
  FROM xw GROUP BY ALL
), counts AS (
  SELECT reporting_entity, original_inventory_sector AS label, count(*) AS n
  FROM inventory_facts GROUP BY ALL
), reached AS (
  SELECT w.scheme, w.parent_sector, w.subsector, sum(c.n) AS fact_rows
  FROM winners w JOIN counts c USING (reporting_entity, label)
  GROUP BY ALL
)
SELECT m.scheme, m.parent_sector, m.subsector, m.inventories,
       list_contains(m.inventories, 'orbit_obs') AS has_baseline,
       list_contains(m.inventories, 'orbit_obs') AND len(m.inventories) > 1 AS has_comparison,
       CAST(coalesce(r.fact_rows, 0) AS BIGINT) AS fact_rows
FROM members m LEFT JOIN reached r
  ON m.scheme = r.scheme AND m.parent_sector = r.parent_sector
 AND m.subsector IS NOT DISTINCT FROM r.subsector
"""

INVENTORY_SECTOR_OPTIONS_SQL = f"""
WITH xw AS ({EXPLODE_CROSSWALK_SQL})
SELECT scheme, reporting_entity, list_sort(list(DISTINCT parent_sector)) AS sectors,
       coalesce(list_sort(list(DISTINCT subsector) FILTER (WHERE subsector IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS subsectors
FROM xw GROUP BY ALL
"""

MAP_SECTORS_SQL = f"""
WITH xw AS ({EXPLODE_CROSSWALK_SQL}),
lookup AS (
  SELECT reporting_entity, label, arg_max(parent_sector, ord * 100000 + pos) AS parent_sector
  FROM xw WHERE scheme = 'shared' AND subsector IS NULL GROUP BY ALL
)
SELECT f.reporting_entity, f.iso3_country, f.original_inventory_sector, f.gas, f.start_time,
       f.emissions_quantity, CAST(year(f.start_time) AS INTEGER) AS year, l.parent_sector
FROM inventory_facts f LEFT JOIN lookup l
  ON f.reporting_entity = l.reporting_entity AND f.original_inventory_sector = l.label
"""

MAP_SUBSECTORS_SQL = f"""
WITH xw AS ({EXPLODE_CROSSWALK_SQL}),
lookup AS (
  SELECT reporting_entity, label, arg_max(subsector, ord * 100000 + pos) AS subsector
  FROM xw WHERE scheme = 'shared' AND subsector IS NOT NULL GROUP BY ALL
)
SELECT f.reporting_entity, f.iso3_country, f.original_inventory_sector, f.gas, f.start_time,
       f.emissions_quantity, CAST(year(f.start_time) AS INTEGER) AS year, l.subsector
FROM inventory_facts f LEFT JOIN lookup l
  ON f.reporting_entity = l.reporting_entity AND f.original_inventory_sector = l.label
"""


def harmonized_sql(inventories: list[str] | None = None, lulucf: bool = False) -> str:
    """SQL CTE list ending in ``h``: the harmonized rows (baseline 'orbit_obs')."""
    sel = "TRUE" if inventories is None else "reporting_entity IN (" + ", ".join(f"'{i}'" for i in inventories) + ")"
    gridsum = inventories is None or "gridsum" in inventories
    lulucf_cond = "TRUE" if lulucf else "parent_sector IS DISTINCT FROM 'lulucf'"
    aviation = (
        "NOT (reporting_entity = 'orbit_obs' AND original_inventory_sector = 'international-aviation')"
        if gridsum
        else "TRUE"
    )
    return f"""
  xw AS ({EXPLODE_CROSSWALK_SQL}),
  xw_all AS ({CROSSWALK_PIECES_SQL}),
  annex1 AS (SELECT DISTINCT iso3_country FROM inventory_facts WHERE reporting_entity = 'natrep_annex1'),
  facts_own AS (
    SELECT * FROM inventory_facts
    WHERE NOT (reporting_entity = 'natrep_other' AND iso3_country IN (SELECT iso3_country FROM annex1))
      AND {sel}
  ),
  facts_others AS (SELECT * FROM facts_own WHERE reporting_entity <> 'orbit_obs'),
  {restated_co2e_sql('facts_others', "f.reporting_entity = 'gridsum'")},
  h_rows AS (
    SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, gas, emissions_quantity
    FROM restated
    UNION ALL
    SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, gas, emissions_quantity
    FROM facts_own WHERE reporting_entity = 'orbit_obs'
  ),
  h_lookup AS (
    SELECT reporting_entity, label, arg_max(parent_sector, ord * 100000 + pos) AS parent_sector
    FROM xw_all
    WHERE subsector IS NULL AND (
      (reporting_entity IN ('histcomp', 'carbud', 'dailymon') AND scheme = reporting_entity)
      OR (reporting_entity NOT IN ('histcomp', 'carbud', 'dailymon') AND scheme = 'shared'))
    GROUP BY ALL
  ),
  h_all AS (
    SELECT r.reporting_entity, r.iso3_country, r.original_inventory_sector, r.gas, r.start_time, r.end_time,
           CAST(year(r.start_time) AS INTEGER) AS year, r.emissions_quantity, l.parent_sector
    FROM h_rows r LEFT JOIN h_lookup l
      ON r.reporting_entity = l.reporting_entity AND r.original_inventory_sector = l.label
  ),
  h AS (SELECT * FROM h_all WHERE {lulucf_cond} AND {aviation})"""


HARMONIZE_SQL = f"WITH {harmonized_sql()} SELECT * FROM h"

_YEAR_RULE = (
    f"CASE WHEN reporting_entity = 'natrep_other' THEN year = {NATREP_OTHER_YEAR} ELSE year = {COMPARE_YEAR} END"
)

COMPARE_TOTALS_SQL = f"""
WITH {harmonized_sql()},
agg AS (
  SELECT iso3_country, reporting_entity AS inventory, coalesce(sum(emissions_quantity), 0) AS co2e_100yr
  FROM h WHERE gas = 'co2e_100yr' AND parent_sector IS NOT NULL AND {_YEAR_RULE}
  GROUP BY ALL
)
SELECT * FROM agg
WHERE iso3_country IN (SELECT iso3_country FROM agg WHERE inventory <> 'orbit_obs')
"""

COMPARE_TOTALS_LATEST_REPORT_SQL = f"""
WITH {harmonized_sql()},
latest AS (
  SELECT iso3_country, CAST(year(max(start_time)) AS INTEGER) AS report_year
  FROM inventory_facts WHERE reporting_entity = 'natrep_other'
    AND iso3_country NOT IN (SELECT iso3_country FROM inventory_facts WHERE reporting_entity = 'natrep_annex1')
  GROUP BY 1
),
agg AS (
  SELECT h.iso3_country, h.reporting_entity AS inventory, h.year AS compared_year,
         coalesce(sum(h.emissions_quantity), 0) AS co2e_100yr
  FROM h LEFT JOIN latest l USING (iso3_country)
  WHERE h.gas = 'co2e_100yr' AND h.parent_sector IS NOT NULL
    AND CASE WHEN h.reporting_entity = 'natrep_other' THEN h.year = l.report_year ELSE h.year = {COMPARE_YEAR} END
  GROUP BY ALL
)
SELECT * FROM agg WHERE iso3_country IN (SELECT iso3_country FROM agg WHERE inventory <> 'orbit_obs')
"""

COMPARE_SECTORS_SQL = f"""
WITH {harmonized_sql()},
bp AS (SELECT DISTINCT iso3_country, parent_sector FROM h
       WHERE reporting_entity = 'orbit_obs' AND parent_sector IS NOT NULL),
agg AS (
  SELECT iso3_country, reporting_entity AS inventory, parent_sector,
         coalesce(sum(emissions_quantity), 0) AS emissions_quantity
  FROM h WHERE gas = 'co2e_100yr' AND parent_sector IS NOT NULL AND {_YEAR_RULE}
  GROUP BY ALL
), kept AS (SELECT a.* FROM agg a JOIN bp USING (iso3_country, parent_sector))
SELECT *, round_even(sum(emissions_quantity) OVER (PARTITION BY iso3_country, inventory), 0) AS total
FROM kept
"""

COMPARE_SECTORS_LATEST_REPORT_SQL = f"""
WITH {harmonized_sql()},
latest AS (
  SELECT iso3_country, CAST(year(max(start_time)) AS INTEGER) AS report_year
  FROM inventory_facts WHERE reporting_entity = 'natrep_other'
    AND iso3_country NOT IN (SELECT iso3_country FROM inventory_facts WHERE reporting_entity = 'natrep_annex1')
  GROUP BY 1
),
bp AS (SELECT DISTINCT iso3_country, parent_sector FROM h
       WHERE reporting_entity = 'orbit_obs' AND parent_sector IS NOT NULL),
agg AS (
  SELECT h.iso3_country, h.reporting_entity AS inventory, h.parent_sector, h.year AS compared_year,
         coalesce(sum(h.emissions_quantity), 0) AS emissions_quantity
  FROM h LEFT JOIN latest l USING (iso3_country)
  WHERE h.gas = 'co2e_100yr' AND h.parent_sector IS NOT NULL
    AND CASE WHEN h.reporting_entity = 'natrep_other' THEN h.year = l.report_year ELSE h.year = {COMPARE_YEAR} END
  GROUP BY ALL
), kept AS (SELECT a.* FROM agg a JOIN bp USING (iso3_country, parent_sector))
SELECT iso3_country, inventory, parent_sector, compared_year, emissions_quantity,
       round_even(sum(emissions_quantity) OVER (PARTITION BY iso3_country, inventory), 0) AS total
FROM kept
"""

SECTOR_COMPARISON_REPORT_SQL = f"""
WITH {harmonized_sql()},
bp AS (SELECT DISTINCT iso3_country, parent_sector FROM h
       WHERE reporting_entity = 'orbit_obs' AND parent_sector IS NOT NULL),
by_ AS (SELECT DISTINCT year FROM h WHERE reporting_entity = 'orbit_obs'),
agg AS (
  SELECT year, iso3_country, reporting_entity AS inventory, parent_sector,
         coalesce(sum(emissions_quantity), 0) AS emissions_quantity
  FROM h WHERE gas = 'co2e_100yr' AND parent_sector IS NOT NULL AND year IN (SELECT year FROM by_)
  GROUP BY ALL
), kept AS (SELECT a.* FROM agg a JOIN bp USING (iso3_country, parent_sector))
SELECT *, round_even(sum(emissions_quantity) OVER (PARTITION BY year, iso3_country, inventory), 0) AS total
FROM kept
"""

BASELINE_RANGE_CHECK_SQL = f"""
WITH r AS ({SECTOR_COMPARISON_REPORT_SQL.replace("inventory_facts", "annual_inventories")}),
o AS (
  SELECT iso3_country, parent_sector, year, max(emissions_quantity) FILTER (WHERE inventory = 'orbit_obs') AS baseline,
         list_sort(list(emissions_quantity) FILTER (WHERE inventory <> 'orbit_obs')) AS others
  FROM r WHERE emissions_quantity <> 0 GROUP BY ALL
),
m AS (
  SELECT iso3_country, parent_sector, year, baseline, CAST(len(others) AS INTEGER) AS n_others, others[1] AS lowest,
         (others[(len(others) + 1) // 2] + others[(len(others) + 2) // 2]) / 2 AS median, others[len(others)] AS highest
  FROM o WHERE baseline IS NOT NULL AND len(others) > 0
)
SELECT *, CASE WHEN baseline < lowest THEN 'below' WHEN baseline > highest THEN 'above' ELSE 'within' END AS position,
       CASE WHEN baseline < lowest THEN baseline - lowest WHEN baseline > highest THEN baseline - highest ELSE 0 END AS gap
FROM m
"""

WORLD_SECTOR_COMPARISON_SQL = f"""
WITH {harmonized_sql()},
bp AS (SELECT DISTINCT parent_sector FROM h WHERE reporting_entity = 'orbit_obs' AND parent_sector IS NOT NULL),
agg AS (
  SELECT reporting_entity AS inventory, parent_sector, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
  FROM h WHERE gas = 'co2e_100yr' AND parent_sector IS NOT NULL AND year = {COMPARE_YEAR}
    AND parent_sector IN (SELECT parent_sector FROM bp)
  GROUP BY ALL
)
SELECT *, round_even(sum(emissions_quantity) OVER (PARTITION BY inventory), 0) AS total FROM agg
"""

COMPARE_SUBSECTORS_SQL = f"""
WITH {harmonized_sql(['orbit_obs', SUBSECTOR_OTHER])},
sub AS (
  SELECT reporting_entity, label, arg_max(subsector, ord * 100000 + pos) AS subsector
  FROM xw WHERE scheme = '{SUBSECTOR_OTHER if SUBSECTOR_OTHER in ('histcomp', 'carbud', 'dailymon') else 'shared'}'
    AND subsector IS NOT NULL GROUP BY ALL
)
SELECT h.iso3_country, h.reporting_entity AS inventory, s.subsector,
       coalesce(sum(h.emissions_quantity), 0) AS emissions_quantity
FROM h JOIN sub s ON h.reporting_entity = s.reporting_entity AND h.original_inventory_sector = s.label
WHERE h.gas = 'co2e_100yr' AND {_YEAR_RULE.replace('reporting_entity', 'h.reporting_entity').replace('year =', 'h.year =')}
GROUP BY ALL
"""

COMPARE_GASES_SQL = f"""
WITH {harmonized_sql(['orbit_obs', 'natrep_annex1', 'natrep_other'], lulucf=True)},
g AS (SELECT trim(gas) AS gas, min(gwp_100yr) AS g100 FROM gas_gwp GROUP BY 1)
SELECT h.iso3_country, h.reporting_entity AS inventory, h.gas,
       coalesce(sum(h.emissions_quantity * g.g100), 0) AS co2e_100yr
FROM h LEFT JOIN g ON h.gas = g.gas
WHERE h.gas IN ('co2', 'ch4', 'n2o') AND h.parent_sector = '{GAS_SECTOR}'
  AND {_YEAR_RULE.replace('reporting_entity', 'h.reporting_entity').replace('year =', 'h.year =')}
GROUP BY ALL
"""

_TREND_YEARS_SQL = ", ".join(str(y) for y in TREND_YEARS)

SECTORS_ACROSS_YEARS_SQL = f"""
WITH {harmonized_sql()}
SELECT iso3_country, parent_sector, year, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
FROM h WHERE reporting_entity = '{TREND_INVENTORY}' AND gas = 'co2e_100yr'
  AND parent_sector IS NOT NULL AND year IN ({_TREND_YEARS_SQL})
GROUP BY ALL
"""

LABELS_ACROSS_YEARS_SQL = f"""
WITH {harmonized_sql(lulucf=True)}
SELECT iso3_country, original_inventory_sector, year, coalesce(sum(emissions_quantity), 0) AS emissions_quantity
FROM h WHERE reporting_entity = '{LABELS_INVENTORY}' AND gas = 'co2e_100yr'
  AND parent_sector = '{LABELS_SECTOR}' AND year IN ({_TREND_YEARS_SQL})
GROUP BY ALL
"""
