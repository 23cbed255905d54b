"""Normalisation jobs: scans, annual series, the wide matrix, fills and labels.

Each job takes ``(spark, tables_dir)``; the SQL constants state the same
results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgspark.operators import normalize
from ghgspark.sources.tables import Tables

SCAN_INVENTORY = "orbit_obs"
MATRIX_YEARS = list(range(2015, 2024))
FILL_CAP = 2023


def scan_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """All of one inventory's facts, every country."""
    return normalize.scan_inventory(Tables(spark, root).inventory_facts, SCAN_INVENTORY)


def annualize_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual co2, ch4 and n2o tonnes per inventory, country and native label."""
    return normalize.annualize(Tables(spark, root).inventory_facts)


def pivot_years_job(spark: SparkSession, root: str) -> DataFrame:
    """The annual series as a wide matrix, one column per year 2015-2023."""
    return normalize.pivot_years(normalize.annualize(Tables(spark, root).inventory_facts), MATRIX_YEARS)


def add_co2e_job(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory restated densely per gas with recomputed CO2e (unknown gases dropped)."""
    t = Tables(spark, root)
    return normalize.add_co2e(t.inventory_facts, t.gas_gwp, on_unknown="drop")


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense annual series with gaps carried forward and fill flags."""
    facts = Tables(spark, root).inventory_facts
    return normalize.forward_fill(normalize.annualize(facts), FILL_CAP, normalize.reported_years(facts))


def latest_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported period per inventory and country."""
    return normalize.latest_period(Tables(spark, root).inventory_facts)


def assign_regime_job(spark: SparkSession, root: str) -> DataFrame:
    """Annex 1 or not per country under both comparison rules."""
    t = Tables(spark, root)
    return normalize.assign_regime(t.inventory_facts, t.countries)


def attach_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual series with country and gas display names."""
    t = Tables(spark, root)
    return normalize.attach_labels(normalize.annualize(t.inventory_facts), t.countries, t.gas_gwp)


def annual_co2e_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual 100-year CO2e per inventory, country and native label."""
    t = Tables(spark, root)
    return normalize.annual_co2e_matrix(t.inventory_facts, t.gas_gwp)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SCAN_INVENTORY_SQL = f"SELECT * FROM inventory_facts WHERE reporting_entity = '{SCAN_INVENTORY}'"

ANNUALIZE_SQL = """
SELECT reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units,
       CAST(year(start_time) AS INTEGER) AS year, sum(emissions_quantity) AS emissions_quantity
FROM inventory_facts WHERE gas IN ('co2', 'ch4', 'n2o')
GROUP BY ALL
"""

PIVOT_YEARS_SQL = f"""
WITH a AS ({ANNUALIZE_SQL})
SELECT reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units,
       {", ".join(f"max(emissions_quantity) FILTER (WHERE year = {y}) AS y{y}" for y in MATRIX_YEARS)}
FROM a GROUP BY ALL
"""

FORWARD_FILL_SQL = f"""
WITH a AS ({ANNUALIZE_SQL}),
axis AS (SELECT DISTINCT year FROM a),
series AS (
  SELECT reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units,
         max(year) FILTER (WHERE emissions_quantity IS NOT NULL) AS last_true_year
  FROM a GROUP BY ALL
),
dense AS (
  SELECT s.*, x.year, a.emissions_quantity AS own
  FROM series s CROSS JOIN axis x
  LEFT JOIN a USING (reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units, year)
),
filled AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (
      PARTITION BY reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units
      ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM dense
)
SELECT reporting_entity, iso3_country, original_inventory_sector, gas, emissions_quantity_units, year,
       v AS emissions_quantity, CAST(last_true_year AS INTEGER) AS last_true_year,
       coalesce(last_true_year < least(year, {FILL_CAP}), false) AS is_forward_filled,
       v IS NOT NULL AND own IS NULL AS is_imputed
FROM filled
"""


def restated_co2e_sql(source: str, drop_unknown: str) -> str:
    """SQL for the dense per-gas restatement of ``source`` rows with recomputed CO2e.

    ``drop_unknown`` is a SQL predicate on ``f`` naming rows whose unknown
    gases are dropped (others are kept and would fail the Spark job).
    """
    return f"""
  rs_gwp AS (SELECT trim(gas) AS gas, min(gwp_100yr) AS g100, min(gwp_20yr) AS g20 FROM gas_gwp GROUP BY 1),
  rs_base AS (
    SELECT f.*, g.g100, g.g20 FROM {source} f LEFT JOIN rs_gwp g ON f.gas = g.gas
    WHERE f.gas NOT IN ('co2e_100yr', 'co2e_20yr') AND (g.gas IS NOT NULL OR NOT ({drop_unknown}))
  ),
  rs_q AS (
    SELECT reporting_entity, iso3_country, start_time, end_time, original_inventory_sector, gas,
           avg(coalesce(emissions_quantity, 0)) AS q, any_value(g100) AS g100, any_value(g20) AS g20
    FROM rs_base GROUP BY reporting_entity, iso3_country, start_time, end_time, original_inventory_sector, gas
  ),
  rs_sets AS (SELECT DISTINCT reporting_entity, gas, g100, g20 FROM rs_q),
  rs_keys AS (SELECT DISTINCT reporting_entity, iso3_country, start_time, end_time, original_inventory_sector FROM rs_q),
  rs_dense AS (
    SELECT k.*, s.gas, coalesce(q.q, 0) AS q, s.g100, s.g20
    FROM rs_keys k JOIN rs_sets s USING (reporting_entity)
    LEFT JOIN rs_q q USING (reporting_entity, iso3_country, start_time, end_time, original_inventory_sector, gas)
  ),
  restated AS (
    SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, gas,
           q AS emissions_quantity FROM rs_dense
    UNION ALL
    SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, 'co2e_100yr',
           sum(q * g100) FROM rs_dense GROUP BY ALL
    UNION ALL
    SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, 'co2e_20yr',
           sum(q * g20) FROM rs_dense GROUP BY ALL
  )"""


ADD_CO2E_SQL = f"""
WITH {restated_co2e_sql('inventory_facts', 'true')}
SELECT reporting_entity, iso3_country, original_inventory_sector, start_time, end_time, gas,
       emissions_quantity, 'tonnes' AS emissions_quantity_units, 'annual' AS temporal_granularity
FROM restated
"""

ANNUAL_CO2E_MATRIX_SQL = f"""
WITH {restated_co2e_sql('inventory_facts', 'true')}
SELECT reporting_entity, iso3_country, original_inventory_sector,
       CAST(year(start_time) AS INTEGER) AS year, sum(emissions_quantity) AS co2e_100yr
FROM restated WHERE gas = 'co2e_100yr' GROUP BY ALL
"""


LATEST_PERIOD_SQL = """
WITH a1 AS (SELECT DISTINCT iso3_country FROM inventory_facts WHERE reporting_entity = 'natrep_annex1'),
kept AS (
  SELECT * FROM inventory_facts f
  WHERE NOT (reporting_entity = 'natrep_other' AND iso3_country IN (SELECT iso3_country FROM a1))
    AND NOT (reporting_entity = 'natrep_annex1' AND iso3_country NOT IN (SELECT iso3_country FROM a1))
)
SELECT reporting_entity, iso3_country, max(start_time) AS latest_start,
       CAST(year(max(start_time)) AS INTEGER) AS latest_year
FROM kept GROUP BY ALL
"""

ASSIGN_REGIME_SQL = """
WITH c AS (SELECT DISTINCT iso3_country FROM inventory_facts),
a1 AS (SELECT DISTINCT iso3_country FROM inventory_facts WHERE reporting_entity = 'natrep_annex1'),
s1 AS (SELECT DISTINCT iso3 FROM countries WHERE iso3 IS NOT NULL AND annex = 'annex1')
SELECT c.iso3_country,
       CASE WHEN c.iso3_country IN (SELECT iso3_country FROM a1) THEN 'annex1' ELSE 'nonannex1' END AS aggregate_regime,
       CASE WHEN c.iso3_country IN (SELECT iso3 FROM s1) THEN 'annex1' ELSE 'nonannex1' END AS subtract_regime
FROM c
"""

ATTACH_LABELS_SQL = f"""
WITH a AS ({ANNUALIZE_SQL}),
names AS (SELECT iso3, trim(arg_min(name, ord)) AS country_name FROM countries WHERE iso3 IS NOT NULL GROUP BY iso3),
titles AS (SELECT trim(gas) AS gas, min(name) AS gas_title FROM gas_gwp GROUP BY 1)
SELECT a.*, n.country_name, coalesce(t.gas_title, 'CO2e') AS gas_title
FROM a LEFT JOIN names n ON a.iso3_country = n.iso3 LEFT JOIN titles t ON a.gas = t.gas
"""
