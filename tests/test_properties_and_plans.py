"""Properties on the sample tables and checks of the physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ghgspark.operators import cities, crosswalk, dashboard, normalize, reconcile
from ghgspark.plans import comparison, dashboard as dashboard_jobs, normalization, reconciliation
from ghgspark.sources.tables import Tables
from tests.conftest import data_dir, rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_mapping_never_changes_the_row_count(t):
    facts = t.inventory_facts
    xw = crosswalk.explode_crosswalk(t.sector_crosswalk)
    n = facts.count()
    assert crosswalk.map_sectors(facts, xw).count() == n
    assert crosswalk.map_subsectors(facts, xw, sector="power").count() == n


def test_city_facts_have_four_rows_per_key(t):
    assert cities.load_city_facts(t.city_keys, t.city_gases).count() == 4 * t.city_keys.count()


def test_forward_fill_is_idempotent_on_values(t):
    annual = normalize.annualize(t.inventory_facts)
    once = normalize.forward_fill(annual, 2023)
    twice = normalize.forward_fill(once.select(*annual.columns), 2023)
    key = [*normalize.SERIES_KEYS, "year", "emissions_quantity"]
    assert rows(once.select(*key).collect()) == rows(twice.select(*key).collect())


def test_gas_subtotals_add_up_to_the_total(spark):
    rec = reconciliation._run(spark, data_dir("sf0.01"))
    rolled = rec.rolled().where(F.col("horizon") == "100-year")
    keys = [*reconcile.FORMULA, "year"]
    gas = rolled.where(F.col("level") == "gas").groupBy(*keys).agg(
        F.sum("emissions_quantity").alias("g"), F.count_if(F.col("emissions_quantity").isNull()).alias("nulls")
    )
    total = rolled.where(F.col("level") == "total").select(*keys, F.col("emissions_quantity").alias("t"))
    both = gas.join(total, keys).where((F.col("nulls") == 0) & F.col("t").isNotNull())
    assert both.count() > 0
    assert both.where(F.abs(F.col("g") - F.col("t")) > 1e-6 * (F.abs("t") + 1)).count() == 0


def test_top_n_with_rest_conserves_each_year(spark):
    df = dashboard_jobs.snapshot_rows(spark, data_dir("sf0.1"))
    out = dashboard.top_n_with_rest(df, 2, 2023).groupBy("year").agg(F.sum("emissions_quantity").alias("o"))
    inp = df.where(F.col("year") <= 2023).groupBy("year").agg(F.sum(F.coalesce("emissions_quantity", F.lit(0.0))).alias("i"))
    assert out.join(inp, "year").where(F.abs(F.col("o") - F.col("i")) > 1e-6).count() == 0


@pytest.mark.parametrize(
    "job",
    [comparison.compare_sectors_job, reconciliation.reconcile_sectors_job, dashboard_jobs.top_countries_job],
)
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


BATCH_JOBS = [
    getattr(mod, name)
    for mod in (comparison, normalization, reconciliation, dashboard_jobs)
    for name in dir(mod)
    if name.endswith("_job")
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_mappings_are_broadcast(t):
    plan = plan_of(crosswalk.map_sectors(t.inventory_facts, crosswalk.explode_crosswalk(t.sector_crosswalk)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(t):
    plan = plan_of(normalize.scan_inventory(t.inventory_facts, "orbit_obs", "XXX"))
    assert "PushedFilters: [IsNotNull(reporting_entity), IsNotNull(iso3_country), EqualTo(reporting_entity,orbit_obs)" in plan
    trend = plan_of(dashboard.sector_trend(dashboard.latest_release(t.sector_snapshot), 2023))
    scans = [line for line in trend.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert scans and not any("capacity" in line for line in scans)


def test_top_k_is_a_distributed_top_k(spark):
    plan = plan_of(dashboard_jobs.top_countries_job(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_panel_cube_levels_agree_with_direct_sums(spark):
    from ghgspark.operators import extracts

    snap = Tables(spark, data_dir("sf0.1")).sector_snapshot
    cube = extracts.panel_cube(snap)
    clean = F.when(F.isnan("emissions_quantity"), None).otherwise(F.col("emissions_quantity"))
    direct = snap.groupBy("gas", "snapshot", "year", "sector").agg(F.coalesce(F.sum(clean), F.lit(0.0)).alias("d"))
    level = cube.where(
        (F.col("place_level") == "world") & (F.col("sector_level") == "sector") & ~F.col("by_asset_type")
    ).select("gas", "snapshot", "year", "sector", F.col("emissions_quantity").alias("c"))
    joined = direct.join(level, ["gas", "snapshot", "year", "sector"], "full")
    assert joined.where(F.col("c").isNull() | F.col("d").isNull() | (F.abs(F.col("c") - F.col("d")) > 1e-6)).count() == 0
    per_set = cube.groupBy("place_level", "sector_level", "by_asset_type").count()
    assert per_set.count() == 18


def test_trend_read_from_the_cube_equals_the_direct_panel(spark):
    from ghgspark.operators import extracts

    snap = Tables(spark, data_dir("sf0.1")).sector_snapshot
    newest = snap.where(F.col("gas") == "co2e_100yr").agg(F.max("snapshot")).first()[0]
    cube = extracts.panel_cube(snap)
    df = dashboard.latest_release(snap)
    direct = rows(dashboard.sector_trend(df, 2023).collect())
    assert rows(extracts.trend_from_cube(cube, "co2e_100yr", newest, 2023).collect()) == direct
    country = df.select("iso3_country").first()[0]
    sector = df.select("sector").first()[0]
    direct_c = rows(dashboard.sector_trend(dashboard.scope(df, iso3_country=country), 2023, sector).collect())
    from_cube = extracts.trend_from_cube(cube, "co2e_100yr", newest, 2023, "country", country, sector)
    assert rows(from_cube.collect()) == direct_c


def test_leaders_and_map_read_from_the_extract_equal_the_direct_panels(spark, tmp_path):
    from ghgspark.operators import extracts

    t = Tables(spark, data_dir("sf0.1"))
    dashboard_jobs.dashboard_extracts_job(spark, data_dir("sf0.1"), str(tmp_path))
    countries = spark.read.parquet(str(tmp_path / "countries"))
    df = dashboard.latest_release(t.sector_snapshot)
    newest = df.select("snapshot").first()[0]

    chosen = countries.where((F.col("gas") == "co2e_100yr") & (F.col("snapshot") == newest) & (F.col("year") == 2023))
    leaders = chosen.where("rank <= 10 AND sector_level = 'sector'")
    columns = ["sector", "rank", "iso3_country", "emissions_quantity", "share"]
    direct = dashboard.sector_leaders(df, 2023).where(F.col("sector") != dashboard.ALL_SECTORS)
    assert rows(leaders.select(columns).collect()) == rows(direct.select(columns).collect()) != []

    changes = chosen.where("sector_level = 'sector'").select("sector", "iso3_country", "previous", "change", "growth")
    direct = dashboard.country_sector_change(df, 2023, 2022).where(F.col("sector") != dashboard.ALL_SECTORS)
    assert rows(changes.collect()) == rows(direct.select("sector", "iso3_country", "prior", "change", "growth").collect())

    hotspots = extracts.hotspots_from_extract(countries, "co2e_100yr", newest, 2023)
    assert rows(hotspots.collect()) == rows(dashboard.hotspots(df, 2023, 2022).collect()) != []
    points = dashboard.locate(dashboard.quantile_bins(hotspots), t.country_points).select("iso3_country", "lon", "lat")
    assert points.join(chosen.where("sector_level = 'all'"), ["iso3_country", "lon", "lat"], "left_anti").where("lon IS NOT NULL").isEmpty()


def test_asset_extract_shuffles_one_row_per_asset_and_keeps_every_year(spark, monkeypatch):
    from ghgspark.operators import extracts

    monkeypatch.setattr(extracts, "ROWS_PER_FILE", 2)
    values = [
        (1, 2020, 1.9, None), (1, 2020, 1.9, -2.5), (1, 2021, float("nan"), 3.0), (1, None, 4.0, 5.0), (2, 2021, 7.0, float("inf")),
    ]
    table = spark.createDataFrame(values, "asset_id long, year int, emissions_quantity double, emissions_quantity_diff double")
    names = ["iso3_country", "sector", "subsector", "asset_type", "asset_name"]
    table = table.selectExpr("'co2' gas", "'20240101' snapshot", *[f"if(asset_id = 1, 'x', null) {c}" for c in names], "*")
    extract = extracts.asset_extract(table)
    plan = extract._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 2 and not any("year#" in line for line in exchanges)
    assert "rangepartitioning" in exchanges[0] and ", 3)" in exchanges[0]
    got = extract.select("asset_id", "year", "emissions_quantity", "emissions_quantity_diff").collect()
    assert rows(got) == rows([(1, 2020, 2, -2), (1, 2021, 0, 3), (1, None, 4, 5), (2, 2021, 7, 0)])
    assert extracts.asset_extract(table.limit(0)).count() == 0


def test_country_extract_ranks_ties_and_leaves_gaps_empty(spark):
    from ghgspark.operators import extracts

    sums = [("A", 2020, 5.0), ("A", 2021, 10.0), ("B", 2021, 10.0), ("C", 2019, 1.0), ("C", 2021, -4.0)]
    cube = spark.createDataFrame(sums, "iso3_country string, year int, emissions_quantity double").selectExpr(
        "'co2' gas", "'20240101' snapshot", "'all' sector_level", "string(null) sector", "string(null) subsector",
        "'country' place_level", "false by_asset_type", "iso3_country country", "*",
    )
    points = spark.createDataFrame([("A", "POINT (1.5 -2)"), ("B", "POINT EMPTY")], "iso3_country string, geometry string")
    got = extracts.country_extract(cube, points).where("year = 2021").orderBy("iso3_country")
    assert [tuple(r) for r in got.select("rank", "share", "group_total", "previous", "change", "growth", "lon", "lat").collect()] == [
        (1, 50.0, 16.0, 5.0, 5.0, 1.0, 1.5, -2.0),
        (1, 50.0, 16.0, None, None, 0.0, None, None),
        (3, -20.0, 16.0, None, None, 0.0, None, None),
    ]


@pytest.mark.parametrize("gas", ["co2e_100yr", "ch4"])
def test_one_gas_city_rows_equal_the_unpivoted_rows(t, gas):
    full = cities.load_city_facts(t.city_keys, t.city_gases).where(F.col("gas") == gas)
    one = cities.city_gas_rows(t.city_keys, t.city_gases, gas)
    assert one.columns == full.columns
    assert rows(one.collect()) == rows(full.collect())
    assert "Expand" not in plan_of(one)


def _bracket_groups(text):
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def _has_unpartitioned_window(plan: str) -> bool:
    """A window printed with no partition list: ``Window [exprs], [order]`` or ``Window [exprs]``."""
    for line in plan.split("\n"):
        idx = line.find("Window [")
        if idx < 0:
            continue
        groups = _bracket_groups(line[idx + len("Window ") :])
        if len(groups) == 1 or (len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])):
            return True
    return False


# Jobs that number or compare aggregated rows in one partition, each bounded by
# construction: k rows, a leaders list, sectors x asset types, or countries.
BOUNDED_GLOBAL_WINDOWS = {
    "biggest_movers_job",
    "change_leaders_job",
    "sector_by_asset_type_job",
    "top_assets_job",
    "top_countries_job",
    "two_year_table_job",
}


def test_unpartitioned_windows_only_over_bounded_rows(spark):
    found = {
        job.__name__
        for job in BATCH_JOBS
        if _has_unpartitioned_window(plan_of(job(spark, data_dir("sf0.001"))))
    }
    assert found == BOUNDED_GLOBAL_WINDOWS


def test_facts_are_averaged_before_they_are_shuffled_and_read_once(t):
    df = normalize.add_co2e(t.inventory_facts, t.gas_gwp, on_unknown="drop")
    assert re.search(r"Exchange hashpartitioning\(reporting_entity[^\n]*\n[^\n]*partial_avg", plan_of(df))
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_the_fill_sums_the_facts_once(t):
    annual = normalize.annualize(t.inventory_facts)
    once = normalize.forward_fill(annual, 2023, normalize.reported_years(t.inventory_facts))
    assert plan_of(once).count("partial_sum(emissions_quantity") == 1
    assert rows(once.collect()) == rows(normalize.forward_fill(annual, 2023).collect())


def test_all_views_equal_reconciling_each(spark):
    small = Tables(spark, data_dir("sf0.001"))
    run = reconcile.Reconciliation(small.annual_inventories, small.formula_sheet, small.countries, materialize=True)
    views = reconcile.reconcile_views(run).cache()
    for gas, horizon in (("all", "100-year"), ("co2", "none"), ("ch4", "20-year"), ("n2o", "none")):
        own = views.where((F.col("gas_view") == gas) & (F.col("horizon") == horizon)).drop("gas_view")
        assert rows(own.collect()) == rows(reconcile.reconcile(run, gas, horizon).collect())
        assert own.count() > 0
