"""Declared schemas of every input table.

Schemas are never inferred: labels that look numeric ("3") must stay
strings, and a file that lacks a column must still produce it (as nulls).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAS_GWP = _struct(("gas", S), ("name", S), ("gwp_20yr", D), ("gwp_100yr", D), ("f_gas_category", S))

COUNTRIES = _struct(("iso3", S), ("name", S), ("annex", S), ("iso2", S), ("ord", I))

COUNTRY_POINTS = _struct(("iso3_country", S), ("geometry", S))

SECTOR_CROSSWALK = _struct(
    ("scheme", S), ("reporting_entity", S), ("parent_sector", S), ("subsector", S), ("labels", S), ("ord", I)
)

FORMULA_SHEET = _struct(
    ("is_annex1", B), ("target_sector", S), ("inventory", S), ("source", S), ("label", S), ("value", D), ("ord", I)
)

INVENTORY_FACTS = _struct(
    ("reporting_entity", S),
    ("iso3_country", S),
    ("original_inventory_sector", S),
    ("gas", S),
    ("emissions_quantity", D),
    ("emissions_quantity_units", S),
    ("start_time", TS),
    ("end_time", TS),
    ("temporal_granularity", S),
    ("created_date", TS),
    ("modified_date", TS),
)

# The eight columns the comparison jobs use, in ingest order.
FACT_COLUMNS = [
    "reporting_entity",
    "iso3_country",
    "original_inventory_sector",
    "gas",
    "emissions_quantity",
    "emissions_quantity_units",
    "start_time",
    "end_time",
]

SECTOR_SNAPSHOT = _struct(
    ("snapshot", S),
    ("gas", S),
    ("year", I),
    ("continent_ct", S),
    ("iso3_country", S),
    ("country", S),
    ("sector", S),
    ("subsector", S),
    ("asset_type", S),
    ("emissions_quantity", D),
    ("activity", D),
    ("capacity", D),
    ("emissions_factor", D),
    ("count", L),
)

SNAPSHOT_NUMERIC = ["emissions_quantity", "activity", "capacity", "emissions_factor"]

ASSET_EMISSIONS = _struct(
    ("asset_id", L),
    ("asset_name", S),
    ("iso3_country", S),
    ("country", S),
    ("sector", S),
    ("subsector", S),
    ("asset_type", S),
    ("snapshot", S),
    ("gas", S),
    ("year", I),
    ("emissions_quantity", D),
    ("emissions_quantity_diff", D),
)

CITY_KEYS = _struct(
    ("row_id", L),
    ("city_id", L),
    ("continent_ct", S),
    ("country", S),
    ("iso3_country", S),
    ("name", S),
    ("sector", S),
    ("asset_type", S),
    ("year", I),
)

# The gas measures of a city row, in file order.
CITY_GAS_COLUMNS = ["co2e_100yr", "co2", "ch4", "n2o"]

CITY_GASES = _struct(("row_id", L), *[(gas, D) for gas in CITY_GAS_COLUMNS])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gas_gwp": GAS_GWP,
    "countries": COUNTRIES,
    "country_points": COUNTRY_POINTS,
    "sector_crosswalk": SECTOR_CROSSWALK,
    "formula_sheet": FORMULA_SHEET,
    "inventory_facts": INVENTORY_FACTS,
    "annual_inventories": INVENTORY_FACTS,
    "sector_snapshot": SECTOR_SNAPSHOT,
    "asset_emissions": ASSET_EMISSIONS,
    "city_keys": CITY_KEYS,
    "city_gases": CITY_GASES,
}
