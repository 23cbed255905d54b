"""Subtract-out reconciliation jobs over a folder of tables.

Standard run: baseline 'orbit_obs', report years 2015-2023, fill cap 2023.
The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ghgspark.operators import reconcile as rc
from ghgspark.plans.comparison import FORMULA_TERMS_SQL
from ghgspark.plans.normalization import FORWARD_FILL_SQL
from ghgspark.session import new_work_dir
from ghgspark.sources.tables import Tables
from ghgspark.sources.writers import read_csv_report, write_csv_report, write_partitioned

BASELINE = "orbit_obs"
YEARS = list(range(2015, 2024))
FILL_CAP = 2023
SECTOR_GAS = "ch4"


def _run(spark: SparkSession, root: str, reused: bool = True, table: str = "inventory_facts") -> rc.Reconciliation:
    """A run over one table of facts; ``reused`` if the result reads the filled series more than once."""
    t = Tables(spark, root)
    return rc.Reconciliation(
        getattr(t, table), t.formula_sheet, t.countries, BASELINE, YEARS, FILL_CAP, materialize=reused
    )


def sectors_with_gas_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline sectors with a non-zero world total of methane in some year."""
    return rc.sectors_with_gas(_run(spark, root, reused=False).filled, BASELINE, SECTOR_GAS)


def apply_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Every formula term's signed annual series per country."""
    return _run(spark, root, reused=False).applied()


def expand_horizons_job(spark: SparkSession, root: str) -> DataFrame:
    """Signed term rows in raw tonnes and in 100- and 20-year CO2e."""
    return _run(spark, root, reused=False).expanded()


def rollup_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Gas subtotals, term totals and grand totals per formula, horizon and year."""
    return _run(spark, root, reused=False).rolled()


def term_availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each country's formulas have all their terms."""
    return _run(spark, root, reused=False).availability()


def reconcile_sectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled sectors per country and inventory: 100-year gas subtotals and CO2e totals."""
    return rc.reconcile(_run(spark, root))


def reconciliation_gas_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled sectors of the annual inventories under every valid choice of gas and horizon."""
    return rc.reconcile_views(_run(spark, root, table="annual_inventories")).select(
        "gas_view",
        "horizon",
        "inventory",
        "iso3_country",
        "target_sector",
        "gas",
        "year",
        "data_available",
        "last_true_year",
        "is_forward_filled",
        "emissions_quantity",
    )


def _ratio_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("inventory", T.StringType()),
            T.StructField("iso3_country", T.StringType()),
            T.StructField("gas", T.StringType()),
            T.StructField("horizon", T.StringType()),
            T.StructField("data_available", T.StringType()),
            T.StructField("last_true_year", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("emissions_quantity", T.DoubleType()),
            T.StructField("ratio", T.DoubleType()),
            T.StructField("target_sector", T.StringType()),
        ]
    )


def _totals_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("inventory", T.StringType()),
            T.StructField("iso3_country", T.StringType()),
            T.StructField("gas", T.StringType()),
            T.StructField("data_available", T.StringType()),
            T.StructField("last_true_year", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("emissions_quantity", T.DoubleType()),
            T.StructField("target_sector", T.StringType()),
        ]
    )


def write_reconciliation_reports(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the ratio report and the country totals as CSV, one folder per target sector.

    Layout: ``<out>/ratios/target_sector=<s>/`` and ``<out>/totals/target_sector=<s>/``.
    The reconciled rows are computed once and written for both reports to read.
    """
    path = out or new_work_dir(spark, "reconciliation_reports")
    reconciled = write_partitioned(spark, rc.reconcile(_run(spark, root)), "reconciled")
    write_csv_report(spark, rc.ratio_to_baseline(reconciled, BASELINE), "ratios", ["target_sector"], os.path.join(path, "ratios"))
    write_csv_report(spark, rc.country_totals(reconciled), "totals", ["target_sector"], os.path.join(path, "totals"))
    return path


def ratio_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Each inventory's reconciled value over the baseline's; written as CSV per target sector."""
    path = write_reconciliation_reports(spark, root)
    back = read_csv_report(spark, os.path.join(path, "ratios"), _ratio_schema())
    return back.select(
        "inventory",
        "iso3_country",
        "target_sector",
        "gas",
        "horizon",
        "data_available",
        "last_true_year",
        "year",
        "emissions_quantity",
        "ratio",
    )


def country_totals_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled totals per target sector, inventory, country and gas; written as CSV."""
    path = new_work_dir(spark, "country_totals")
    totals = rc.country_totals(rc.reconcile(_run(spark, root)))
    write_csv_report(spark, totals, "totals", ["target_sector"], path)
    back = read_csv_report(spark, path, _totals_schema())
    return back.select(
        "target_sector",
        "inventory",
        "iso3_country",
        "gas",
        "data_available",
        "last_true_year",
        "year",
        "emissions_quantity",
    )


def presence_status_job(spark: SparkSession, root: str) -> DataFrame:
    """No data, zero or present per expected formula and country."""
    return rc.presence_status(_run(spark, root))


def comparable_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Country-sectors with enough inventories to be worth comparing."""
    return rc.comparable_groups(rc.presence_status(_run(spark, root)), BASELINE)


def term_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Per formula, each term's 100-year CO2e series and the total."""
    return rc.term_breakdown(_run(spark, root), "co2e", "100-year")


def methane_term_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Per formula, each term's methane series at 100 years and the methane subtotal."""
    return rc.term_breakdown(_run(spark, root), "ch4", "100-year")


def gas_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Per formula, gas subtotals and the CO2e total under both horizons."""
    return rc.gas_breakdown(_run(spark, root), "both")


def isolated_points_job(spark: SparkSession, root: str) -> DataFrame:
    """One-off reports among the gas-breakdown series."""
    series = rc.gas_breakdown(_run(spark, root), "both")
    return rc.isolated_points(series, [*rc.FORMULA, "horizon", "gas"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_Y0, _Y1 = YEARS[0], YEARS[-1]

RECONCILIATION_CTES = f"""
  ff AS ({FORWARD_FILL_SQL}),
  terms AS ({FORMULA_TERMS_SQL}),
  a1 AS (SELECT DISTINCT iso3 FROM countries WHERE iso3 IS NOT NULL AND annex = 'annex1'),
  ffr AS (
    SELECT ff.*, CASE WHEN iso3_country IN (SELECT iso3 FROM a1) THEN 'annex1' ELSE 'nonannex1' END AS regime
    FROM ff
  ),
  applied AS (
    SELECT f.iso3_country, t.target_sector, t.inventory, t.source, t.label, t.ord, f.gas,
           f.emissions_quantity_units, f.year, f.emissions_quantity * t.coefficient AS emissions_quantity,
           f.last_true_year, f.is_forward_filled
    FROM ffr f JOIN terms t
      ON f.reporting_entity = t.source AND f.original_inventory_sector = t.label AND f.regime = t.regime
  ),
  expanded AS (
    SELECT a.iso3_country, a.target_sector, a.inventory, a.source, a.label, a.ord, a.gas,
           a.emissions_quantity_units, a.year, h.horizon,
           a.emissions_quantity * CASE
             WHEN h.horizon = '100-year' AND a.gas = 'ch4' THEN 28
             WHEN h.horizon = '100-year' AND a.gas = 'n2o' THEN 265
             WHEN h.horizon = '20-year' AND a.gas = 'ch4' THEN 84
             WHEN h.horizon = '20-year' AND a.gas = 'n2o' THEN 264
             ELSE 1 END AS emissions_quantity,
           a.last_true_year, a.is_forward_filled
    FROM applied a CROSS JOIN (VALUES ('none'), ('100-year'), ('20-year')) h(horizon)
  ),
  src_empty AS (
    SELECT iso3_country, target_sector, inventory, year, source, count(emissions_quantity) = 0 AS empty
    FROM expanded GROUP BY ALL
  ),
  strictness AS (
    SELECT iso3_country, target_sector, inventory, year, bool_or(empty) AS strict FROM src_empty GROUP BY ALL
  ),
  ex AS (SELECT e.*, s.strict FROM expanded e JOIN strictness s USING (iso3_country, target_sector, inventory, year)),
  r AS (
    SELECT iso3_country, target_sector, inventory, horizon, year, gas, source, label,
           GROUPING(gas) AS g_gas, GROUPING(source) AS g_source,
           CASE WHEN bool_or(strict) AND count(*) > count(emissions_quantity) THEN NULL
                ELSE sum(emissions_quantity) END AS emissions_quantity,
           max(last_true_year) AS last_true_year, bool_or(is_forward_filled) AS is_forward_filled
    FROM ex
    GROUP BY GROUPING SETS (
      (iso3_country, target_sector, inventory, horizon, year, gas),
      (iso3_country, target_sector, inventory, horizon, year, source, label),
      (iso3_country, target_sector, inventory, horizon, year))
  ),
  rolled AS (
    SELECT iso3_country, target_sector, inventory,
           CASE WHEN g_gas = 0 THEN 'gas' WHEN g_source = 0 THEN 'term' ELSE 'total' END AS level,
           source, label, CASE WHEN g_gas = 0 THEN gas ELSE 'co2e' END AS gas, horizon, year,
           emissions_quantity, last_true_year, is_forward_filled
    FROM r WHERE g_gas = 0 OR horizon <> 'none'
  ),
  series AS (
    SELECT DISTINCT iso3_country, reporting_entity AS source, original_inventory_sector AS label FROM ff
  ),
  ctry AS (SELECT DISTINCT iso3_country, regime FROM ffr),
  expected AS (
    SELECT c.iso3_country, t.target_sector, t.inventory, t.source, t.label, t.ord, s.source IS NOT NULL AS has
    FROM ctry c JOIN terms t ON c.regime = t.regime
    LEFT JOIN series s ON s.iso3_country = c.iso3_country AND s.source = t.source AND s.label = t.label
  ),
  avail AS (
    SELECT iso3_country, target_sector, inventory,
           CASE WHEN count(*) FILTER (WHERE has) = count(*) THEN 'complete'
                ELSE 'missing ' || string_agg(label, ', ' ORDER BY ord) FILTER (WHERE NOT has) END AS data_available,
           CAST(count(*) AS INTEGER) AS n_terms, CAST(count(*) FILTER (WHERE has) AS INTEGER) AS n_available
    FROM expected GROUP BY ALL HAVING count(*) FILTER (WHERE has) > 0
  ),
  rec0 AS (
    SELECT * FROM rolled
    WHERE horizon = '100-year' AND level IN ('gas', 'total') AND year BETWEEN {_Y0} AND {_Y1}
  ),
  bk AS (SELECT DISTINCT iso3_country, target_sector FROM rec0 WHERE inventory = '{BASELINE}'),
  reconciled AS (
    SELECT r.inventory, r.iso3_country, r.target_sector, r.gas, r.horizon, a.data_available,
           r.last_true_year, r.is_forward_filled, r.year, r.emissions_quantity
    FROM rec0 r JOIN avail a USING (iso3_country, target_sector, inventory)
    JOIN bk USING (iso3_country, target_sector)
  ),
  own AS (
    SELECT iso3_country, target_sector, inventory, count(emissions_quantity) AS n, sum(emissions_quantity) AS s
    FROM expanded
    WHERE horizon = '100-year' AND source = inventory AND year BETWEEN {_Y0} AND {_Y1}
    GROUP BY ALL
  ),
  status AS (
    SELECT a.iso3_country, a.target_sector, a.inventory,
           CASE WHEN coalesce(o.n, 0) = 0 THEN 'no_data' WHEN o.s = 0 THEN 'zero' ELSE 'present' END AS status
    FROM avail a LEFT JOIN own o USING (iso3_country, target_sector, inventory)
  ),
  gb0 AS (
    SELECT iso3_country, target_sector, inventory, horizon, gas, year, nullif(emissions_quantity, 0) AS emissions_quantity
    FROM rolled
    WHERE level IN ('gas', 'total') AND horizon IN ('100-year', '20-year') AND year BETWEEN {_Y0} AND {_Y1}
  ),
  gb1 AS (
    SELECT * FROM gb0 WHERE (iso3_country, target_sector, inventory, horizon, gas) IN (
      SELECT (iso3_country, target_sector, inventory, horizon, gas) FROM gb0
      WHERE emissions_quantity IS NOT NULL)
  ),
  gas_breakdown AS (
    SELECT * FROM gb1 WHERE inventory <> '{BASELINE}' OR (iso3_country, target_sector, inventory) IN (
      SELECT (iso3_country, target_sector, inventory) FROM gb1 WHERE emissions_quantity IS NOT NULL)
  )"""

SECTORS_WITH_GAS_SQL = f"""
WITH {RECONCILIATION_CTES},
world AS (
  SELECT original_inventory_sector, year, sum(emissions_quantity) AS s FROM ff
  WHERE reporting_entity = '{BASELINE}' AND gas = '{SECTOR_GAS}' GROUP BY ALL
)
SELECT DISTINCT original_inventory_sector AS target_sector FROM world WHERE s IS NOT NULL AND s <> 0
"""

APPLY_TERMS_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM applied"

EXPAND_HORIZONS_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM expanded"

ROLLUP_TERMS_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM rolled"

TERM_AVAILABILITY_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM avail"

RECONCILE_SECTORS_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM reconciled"

RATIO_REPORT_SQL = f"""
WITH {RECONCILIATION_CTES},
b AS (SELECT target_sector, iso3_country, gas, year, emissions_quantity AS base
      FROM reconciled WHERE inventory = '{BASELINE}')
SELECT r.inventory, r.iso3_country, r.target_sector, r.gas, r.horizon, r.data_available, r.last_true_year,
       r.year, r.emissions_quantity,
       CASE WHEN b.base <> 0 THEN r.emissions_quantity / b.base END AS ratio
FROM reconciled r LEFT JOIN b USING (target_sector, iso3_country, gas, year)
"""

COUNTRY_TOTALS_REPORT_SQL = f"""
WITH {RECONCILIATION_CTES}
SELECT target_sector, inventory, iso3_country, gas, data_available, last_true_year, year,
       sum(emissions_quantity) AS emissions_quantity
FROM reconciled
WHERE target_sector IS NOT NULL AND inventory IS NOT NULL AND iso3_country IS NOT NULL AND gas IS NOT NULL
  AND data_available IS NOT NULL AND last_true_year IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
"""

PRESENCE_STATUS_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM status"

COMPARABLE_GROUPS_SQL = f"""
WITH {RECONCILIATION_CTES}
SELECT iso3_country, target_sector,
       count(*) FILTER (WHERE status <> 'no_data') AS n_with_data,
       count(*) FILTER (WHERE status = 'present') AS n_present
FROM status GROUP BY ALL
HAVING bool_or(inventory = '{BASELINE}' AND status <> 'no_data')
   AND count(*) FILTER (WHERE status <> 'no_data') >= 2
   AND count(*) FILTER (WHERE status = 'present') >= 2
"""

TERM_BREAKDOWN_SQL = f"""
WITH {RECONCILIATION_CTES},
t0 AS (
  SELECT iso3_country, target_sector, inventory, source, label, year,
         nullif(emissions_quantity, 0) AS emissions_quantity, last_true_year
  FROM rolled WHERE level = 'term' AND horizon = '100-year' AND year BETWEEN {_Y0} AND {_Y1}
),
t1 AS (
  SELECT *, CASE
      WHEN NOT bool_or(emissions_quantity IS NOT NULL) OVER (
          PARTITION BY iso3_country, target_sector, inventory, source, label) THEN 'empty'
      WHEN source = inventory THEN 'addition' ELSE 'subtraction' END AS role
  FROM t0
  UNION ALL
  SELECT iso3_country, target_sector, inventory, NULL, NULL, year, nullif(emissions_quantity, 0),
         last_true_year, 'total'
  FROM rolled WHERE level = 'total' AND horizon = '100-year' AND year BETWEEN {_Y0} AND {_Y1}
),
t2 AS (
  SELECT * FROM t1 WHERE inventory <> '{BASELINE}' OR (iso3_country, target_sector, inventory) IN (
    SELECT (iso3_country, target_sector, inventory) FROM t1 WHERE emissions_quantity IS NOT NULL)
)
SELECT iso3_country, target_sector, inventory, role, source, label, year, emissions_quantity,
       year > last_true_year AS is_filled
FROM t2
"""

METHANE_TERM_BREAKDOWN_SQL = f"""
WITH {RECONCILIATION_CTES},
t0 AS (
  SELECT iso3_country, target_sector, inventory, source, label, year,
         nullif(sum(emissions_quantity), 0) AS emissions_quantity, max(last_true_year) AS last_true_year
  FROM expanded WHERE gas = 'ch4' AND horizon = '100-year' AND year BETWEEN {_Y0} AND {_Y1}
  GROUP BY iso3_country, target_sector, inventory, source, label, year
),
t1 AS (
  SELECT *, CASE
      WHEN NOT bool_or(emissions_quantity IS NOT NULL) OVER (
          PARTITION BY iso3_country, target_sector, inventory, source, label) THEN 'empty'
      WHEN source = inventory THEN 'addition' ELSE 'subtraction' END AS role
  FROM t0
  UNION ALL
  SELECT iso3_country, target_sector, inventory, NULL, NULL, year, nullif(emissions_quantity, 0),
         last_true_year, 'total'
  FROM rolled WHERE level = 'gas' AND gas = 'ch4' AND horizon = '100-year' AND year BETWEEN {_Y0} AND {_Y1}
),
t2 AS (
  SELECT * FROM t1 WHERE inventory <> '{BASELINE}' OR (iso3_country, target_sector, inventory) IN (
    SELECT (iso3_country, target_sector, inventory) FROM t1 WHERE emissions_quantity IS NOT NULL)
)
SELECT iso3_country, target_sector, inventory, role, source, label, year, emissions_quantity,
       year > last_true_year AS is_filled
FROM t2
"""

GAS_BREAKDOWN_SQL = f"WITH {RECONCILIATION_CTES} SELECT * FROM gas_breakdown"

ISOLATED_POINTS_SQL = f"""
WITH {RECONCILIATION_CTES},
pts AS (SELECT * FROM gas_breakdown WHERE emissions_quantity IS NOT NULL)
SELECT p.iso3_country, p.target_sector, p.inventory, p.horizon, p.gas, p.year, p.emissions_quantity,
       NOT EXISTS (SELECT 1 FROM pts q WHERE q.iso3_country = p.iso3_country AND q.target_sector = p.target_sector
                   AND q.inventory = p.inventory AND q.horizon = p.horizon AND q.gas = p.gas AND q.year = p.year - 1)
   AND NOT EXISTS (SELECT 1 FROM pts q WHERE q.iso3_country = p.iso3_country AND q.target_sector = p.target_sector
                   AND q.inventory = p.inventory AND q.horizon = p.horizon AND q.gas = p.gas AND q.year = p.year + 1)
       AS is_isolated
FROM pts p
"""
