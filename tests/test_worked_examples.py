"""Operators on a few made-up rows, with every expected value worked out by hand."""

from __future__ import annotations

import pytest

from ghgspark.operators import cities, crosswalk, dashboard, normalize, reconcile
from tests.test_hand_cases import COUNTRY_SCHEMA, FORMULA_SCHEMA, facts
from tests.test_year_pairs import snapshot

FORESTRY = dashboard.FORESTRY
HARMONIZED = (
    "reporting_entity string, iso3_country string, original_inventory_sector string, gas string, "
    "year int, parent_sector string, emissions_quantity double"
)


def found(df, *columns: str) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture(scope="module")
def df(spark):
    """Two countries; A has assets and non-assets, and forestry that stores more than it emits."""
    values = [
        ("A", "power", "coal", "assets", 2022, 60.0),
        ("A", "power", "coal", "non-assets", 2022, 20.0),
        ("A", "power", "gas", "assets", 2022, 20.0),
        ("A", FORESTRY, "forest", "non-assets", 2022, -50.0),
        ("A", "power", "coal", "assets", 2021, 50.0),
        ("B", "power", "coal", "assets", 2022, 30.0),
        ("B", "waste", "landfill", "assets", 2022, None),
        ("B", "waste", "landfill", "assets", 2020, 7.0),
    ]
    names = ["iso3_country", "sector", "subsector", "asset_type", "year", "emissions_quantity"]
    rows = [dict(zip(names, v, strict=True)) for v in values]
    return snapshot(spark, [r | {"country": f"Land {r['iso3_country']}", "gas": "co2", "snapshot": "1"} for r in rows]).cache()


def test_one_column_per_year(spark):
    annual = normalize.annualize(facts(spark, [("a", "X", "s", "co2", 1.0, 2019), ("a", "X", "s", "co2", 2.0, 2021), ("a", "X", "t", "co2", 3.0, 2018)]))
    wide = normalize.pivot_years(annual, [2021, 2019, 2020])
    assert wide.columns[-3:] == ["y2021", "y2019", "y2020"]
    assert found(wide, "original_inventory_sector", "y2019", "y2020", "y2021") == {("s", 1.0, None, 2.0), ("t", None, None, None)}


def test_members_of_each_level(spark, df):
    keys = spark.createDataFrame([("A", "Ton"), ("A", "Burg"), ("A", "Ton"), ("B", None)], "iso3_country string, name string")
    members = {(r.level, r.parent): r.members for r in dashboard.dimension_members(df, keys).collect()}
    assert members == {
        ("sector", None): [FORESTRY, "power", "waste"],
        ("subsector", "power"): ["coal", "gas"],
        ("subsector", FORESTRY): ["forest"],
        ("subsector", "waste"): ["landfill"],
        ("continent", None): ["Z"],
        ("country", "Z"): ["Land A", "Land B"],
        ("city", "A"): ["Burg", "Ton"],
        ("default_years", None): ["2020", "2021", "2020"],
    }


def test_sectors_split_by_asset_type_largest_first(df):
    rows = dashboard.sector_by_asset_type(df, 2022).orderBy("row_order").select("sector", "asset_type", "emissions_quantity", "sector_total")
    assert [tuple(r) for r in rows.collect()] == [
        ("power", "non-assets", 20.0, 130.0),
        ("power", "assets", 110.0, 130.0),
        ("waste", "assets", 0.0, 0.0),
        (FORESTRY, "non-assets", -50.0, -50.0),
    ]


def test_top_countries_come_with_their_whole_split(df):
    top = dashboard.top_countries(df, 2022, k=1)
    columns = ["iso3_country", "asset_type", "emissions_quantity", "country_total", "country_rank"]
    assert found(top, *columns) == {("A", "assets", 80.0, 50.0, 1), ("A", "non-assets", -30.0, 50.0, 1)}


def test_shares_of_root_and_parent_leave_forestry_out(df):
    shares = dashboard.hierarchy_shares(df, 2022)
    assert found(shares.where("level = 0"), "value", "share_of_root", "share_of_parent") == {(130.0, 1.0, 1.0)}
    assert found(shares.where("level = 1"), "node1", "share_of_root") == {("power", 1.0), ("waste", 0.0)}
    assert found(shares.where("node1 = 'power' AND level = 2"), "node2", "value", "share_of_parent") == {
        ("coal", 110.0, 110 / 130),
        ("gas", 20.0, 20 / 130),
    }
    assert found(shares.where("node1 = 'waste' AND level = 2"), "node2", "share_of_parent") == {("landfill", None)}


def test_subsector_leaders_share_only_positive_emissions(df):
    leaders = dashboard.subsector_leaders(df, 2022, k=1)
    assert found(leaders, "subsector", "rank", "iso3_country", "share", "label", "group_total") == {
        ("coal", 1, "A", 72.73, "Land A (73%)", 110.0),
        ("gas", 1, "A", 100.0, "Land A (100%)", 20.0),
        ("forest", 1, "A", None, None, -50.0),
        ("landfill", 1, "B", None, None, 0.0),
    }


def test_growth_leaders_name_the_sectors_own_growth(df):
    changes = dashboard.country_sector_change(df, 2022, 2021)
    leaders = dashboard.growth_leaders(changes, k=1).where("sector = 'power'")
    assert found(leaders, "iso3_country", "growth", "label", "sector_growth_label") == {("A", 1.0, "Land A (100.0%)", "160.00%")}
    lowest = dashboard.growth_leaders(changes, k=1, ascending=True).where("sector = 'power'")
    assert found(lowest, "iso3_country", "growth") == {("B", 0.0)}
    assert found(dashboard.change_leaders(changes, k=2).where("sector = 'power'"), "iso3_country", "change", "label") == {("A", 50.0, "Land A (0.1k)")}


def test_detail_and_two_year_tables(df):
    detail = dashboard.detail_table(df, 2021).collect()
    assert [tuple(r) for r in detail] == [("Z", "A", "Land A", "power", "coal", "assets", 50.0, None, None)]
    columns = ["row_order", "iso3_country", "emissions_y", "emissions_p", "emissions_diff", "activity_y"]
    assert found(dashboard.two_year_table(df, 2022, 2021), *columns) == {(1, "A", 50, 50, 0, 0), (2, "B", 30, None, None, 0)}


def test_city_table_reads_by_the_chosen_year(spark):
    rows = [(1, "Ton", "s", 2021, 5.0), (1, "Ton", "t", 2021, 2.0), (1, "Ton", "s", 2022, None), (2, "Ton", "s", 2021, 9.0), (2, "Ton", "s", 2023, 1.0)]
    city_facts = spark.createDataFrame(
        [(i, name, "A", sector, year, "co2e_100yr", v) for i, name, sector, year, v in rows],
        "city_id long, name string, iso3_country string, sector string, year int, gas string, emissions_quantity double",
    )
    columns = ["city_id", "sector", "year", "emissions_quantity", "sort_value"]
    assert found(cities.city_table(city_facts, 2022), *columns) == {(1, None, 2021, 7.0, 0.0), (1, None, 2022, 0.0, 0.0), (2, None, 2021, 9.0, None)}
    by_sector = cities.city_table(city_facts, 2021, by_sector=True)
    assert found(by_sector, *columns) == {(1, "s", 2021, 5.0, 5.0), (1, "t", 2021, 2.0, 2.0), (2, "s", 2021, 9.0, 9.0)}


@pytest.fixture(scope="module")
def run(spark):
    """Sector t: the baseline B reports it as b; inventory O reports o, which also holds what B calls b2."""
    reported = facts(
        spark,
        [
            ("B", "X", "b", "co2", 10.0, 2020), ("B", "X", "b", "co2", 20.0, 2021), ("B", "X", "b", "ch4", 1.0, 2020),
            ("B", "X", "b2", "co2", 4.0, 2020), ("B", "X", "b2", "co2", 0.0, 2021),
            ("O", "X", "o", "co2", 30.0, 2020), ("O", "X", "o", "co2", 30.0, 2021),
            ("B", "Y", "b", "co2", 0.0, 2020), ("B", "Y", "b", "co2", 0.0, 2021), ("B", "Y", "b2", "co2", 5.0, 2021),
        ],
    )
    terms = [("B", "B", "b", 1.0), ("O", "O", "o", 1.0), ("O", "B", "b2", -1.0)]
    sheet = spark.createDataFrame([(False, "t", *term, i) for i, term in enumerate(terms)], FORMULA_SCHEMA)
    countries = spark.createDataFrame([(c, c, "nonannex1", c, i) for i, c in enumerate("XY")], COUNTRY_SCHEMA)
    return reconcile.Reconciliation(reported, sheet, countries, "B", [2020, 2021], 2021)


def test_sectors_that_have_a_gas(run):
    assert found(reconcile.sectors_with_gas(run.filled, "B", "ch4"), "target_sector") == {("b",)}
    assert found(reconcile.sectors_with_gas(run.filled, "B", "co2"), "target_sector") == {("b",), ("b2",)}
    assert found(reconcile.sectors_with_gas(run.filled, "B", "n2o"), "target_sector") == set()


def test_presence_and_comparable_groups(run):
    status = reconcile.presence_status(run)
    assert found(status, "iso3_country", "inventory", "status") == {
        ("X", "B", "present"), ("X", "O", "present"), ("Y", "B", "zero"), ("Y", "O", "no_data"),
    }
    assert found(reconcile.comparable_groups(status, "B"), "iso3_country", "n_with_data", "n_present") == {("X", 2, 2)}


def test_terms_keep_their_role_and_filled_points(run):
    terms = reconcile.term_breakdown(run).where("iso3_country = 'X' AND inventory = 'O'")
    assert found(terms, "role", "label", "year", "emissions_quantity") == {
        ("addition", "o", 2020, 30.0), ("addition", "o", 2021, 30.0),
        ("subtraction", "b2", 2020, -4.0), ("subtraction", "b2", 2021, None),
        ("total", None, 2020, 26.0), ("total", None, 2021, 30.0),
    }
    methane = reconcile.term_breakdown(run, "ch4").where("iso3_country = 'X' AND role = 'addition'")
    assert found(methane, "label", "year", "emissions_quantity", "is_filled") == {("b", 2020, 28.0, False), ("b", 2021, 28.0, True)}
    assert not reconcile.term_breakdown(run).where("iso3_country = 'Y' AND inventory = 'B'").count()


def test_gas_subtotals_beside_the_total(run):
    rows = reconcile.gas_breakdown(run, "20-year").where("iso3_country = 'X' AND inventory = 'B' AND year = 2020")
    assert found(rows, "gas", "emissions_quantity") == {("co2", 10.0), ("ch4", 84.0), ("co2e", 94.0)}


def test_country_totals_leave_out_rows_without_a_key(spark):
    columns = ["target_sector", "inventory", "iso3_country", "gas", "data_available", "last_true_year", "year", "emissions_quantity"]
    rows = [("t", "B", "X", "co2", "complete", 2020, 2020, v) for v in (1.0, None, 2.0)]
    rows += [("t", "B", "Y", "co2", "complete", 2020, 2020, None), ("t", "B", "Z", "co2", "complete", None, 2020, 5.0)]
    schema = ", ".join(f"{c} {'double' if c == 'emissions_quantity' else 'int' if 'year' in c else 'string'}" for c in columns)
    totals = reconcile.country_totals(spark.createDataFrame(rows, schema))
    assert found(totals, "iso3_country", "emissions_quantity") == {("X", 3.0), ("Y", None)}


def test_coverage_counts_the_facts_that_a_mapping_reaches(spark):
    sheet = spark.createDataFrame(
        [("shared", "a", "power", None, "x, y", 1), ("shared", "b", "power", None, "z", 2), ("shared", "a", "power", "coal", "x", 3)],
        "scheme string, reporting_entity string, parent_sector string, subsector string, labels string, ord int",
    )
    rows = facts(spark, [("a", "X", "x", "co2", 1.0, 2020), ("a", "X", "y", "co2", 1.0, 2020), ("a", "X", "w", "co2", 1.0, 2020)])
    coverage = crosswalk.comparison_coverage(crosswalk.explode_crosswalk(sheet), rows, baseline="b")
    columns = ["subsector", "has_baseline", "has_comparison", "fact_rows"]
    assert found(coverage, *columns) == {(None, True, True, 2), ("coal", False, False, 1)}
    assert {r.subsector: r.inventories for r in coverage.collect()} == {None: ["a", "b"], "coal": ["a"]}
