"""Hand-computed cases for the operators' null, gap, tie and sign rules.

All rows are small and made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ghgspark.functions import short_scale
from ghgspark.operators import assets, crosswalk, dashboard, normalize, reconcile
from ghgspark.sources.schemas import INVENTORY_FACTS

def Y(year: int) -> dt.datetime:
    """Start of a calendar-year period."""
    return dt.datetime(year, 1, 1)


def E(year: int) -> dt.datetime:
    """End of a calendar-year period."""
    return dt.datetime(year, 12, 31)


def facts(spark, rows):
    """Inventory fact rows (entity, country, label, gas, value, year)."""
    full = [
        (e, c, lab, g, v, "tonnes", Y(y), E(y), "annual", Y(y), None) for (e, c, lab, g, v, y) in rows
    ]
    return spark.createDataFrame(full, INVENTORY_FACTS)


GWP_SCHEMA = "gas string, name string, gwp_20yr double, gwp_100yr double, f_gas_category string"


def test_annualize_keeps_all_null_groups_null(spark):
    df = facts(spark, [("a", "X", "s", "co2", None, 2020), ("a", "X", "s", "co2", None, 2020),
                       ("a", "X", "t", "co2", None, 2020), ("a", "X", "t", "co2", 3.0, 2020),
                       ("a", "X", "t", "co2e_100yr", 9.0, 2020)])
    got = {r.original_inventory_sector: r.emissions_quantity for r in normalize.annualize(df).collect()}
    assert got == {"s": None, "t": 3.0}


def test_add_co2e_averages_duplicates_and_weights_gases(spark):
    df = facts(spark, [("i", "X", "s", "co2", 10.0, 2020), ("i", "X", "s", "co2", None, 2020),
                       ("i", "X", "s", "ch4", 2.0, 2020), ("i", "X", "s", "co2e_100yr", 999.0, 2020)])
    gwp = spark.createDataFrame(
        [("co2", "c", 1.0, 1.0, None), ("ch4 ", "m", 81.2, 27.9, None)], GWP_SCHEMA
    )
    got = {r.gas: r.emissions_quantity for r in normalize.add_co2e(df, gwp).collect()}
    assert got["co2"] == 5.0 and got["ch4"] == 2.0
    assert got["co2e_100yr"] == pytest.approx(60.8)
    assert got["co2e_20yr"] == pytest.approx(167.4)


def test_add_co2e_is_dense_per_inventory_gas(spark):
    df = facts(spark, [("i", "X", "s", "co2", 1.0, 2020), ("i", "X", "t", "ch4", 1.0, 2020)])
    gwp = spark.createDataFrame([("co2", "c", 1.0, 1.0, None), ("ch4", "m", 80.0, 28.0, None)], GWP_SCHEMA)
    got = {(r.original_inventory_sector, r.gas): r.emissions_quantity for r in normalize.add_co2e(df, gwp).collect()}
    assert got[("s", "ch4")] == 0.0 and got[("t", "co2")] == 0.0
    assert got[("t", "co2e_100yr")] == 28.0


def test_add_co2e_unknown_gas_raises_or_drops(spark):
    df = facts(spark, [("i", "X", "s", "co2", 1.0, 2020), ("i", "X", "s", "zz-9", 1.0, 2020)])
    gwp = spark.createDataFrame([("co2", "c", 1.0, 1.0, None)], GWP_SCHEMA)
    dropped = normalize.add_co2e(df, gwp, on_unknown="drop")
    assert {r.gas for r in dropped.collect()} == {"co2", "co2e_100yr", "co2e_20yr"}
    with pytest.raises(Exception, match="GWP table"):
        normalize.add_co2e(df, gwp, on_unknown="raise").collect()


def _annual(spark, values):
    return spark.createDataFrame(
        [("a", "X", "s", "co2", "tonnes", y, v) for y, v in values],
        "reporting_entity string, iso3_country string, original_inventory_sector string, gas string, "
        "emissions_quantity_units string, year int, emissions_quantity double",
    )


def test_forward_fill_interior_and_trailing_gaps(spark):
    out = normalize.forward_fill(_annual(spark, [(2020, None), (2021, 4.0), (2022, None), (2023, 6.0), (2024, None)]), 2023)
    got = sorted((r.year, r.emissions_quantity, r.last_true_year, r.is_forward_filled, r.is_imputed) for r in out.collect())
    assert got == [
        (2020, None, 2023, False, False),
        (2021, 4.0, 2023, False, False),
        (2022, 4.0, 2023, False, True),
        (2023, 6.0, 2023, False, False),
        (2024, 6.0, 2023, False, True),
    ]


def test_forward_fill_flags_stopped_series_and_is_idempotent(spark):
    annual = _annual(spark, [(2020, 5.0), (2021, None), (2022, None)])
    out = normalize.forward_fill(annual, 2023)
    got = sorted((r.year, r.emissions_quantity, r.is_forward_filled) for r in out.collect())
    assert got == [(2020, 5.0, False), (2021, 5.0, True), (2022, 5.0, True)]
    again = normalize.forward_fill(out.select(*annual.columns), 2023)
    assert sorted((r.year, r.emissions_quantity) for r in again.collect()) == [(y, v) for y, v, _ in got]


def test_forward_fill_densifies_on_the_shared_year_axis(spark):
    annual = _annual(spark, [(2020, 1.0)]).unionByName(
        _annual(spark, [(2022, 2.0)]).withColumn("original_inventory_sector", F.lit("t"))
    )
    out = normalize.forward_fill(annual, None)
    got = sorted((r.original_inventory_sector, r.year, r.emissions_quantity) for r in out.collect())
    assert got == [("s", 2020, 1.0), ("s", 2022, 1.0), ("t", 2020, None), ("t", 2022, 2.0)]


XW_SCHEMA = "scheme string, reporting_entity string, parent_sector string, subsector string, labels string, ord int"


def test_explode_crosswalk_keeps_pieces_as_written(spark):
    sheet = spark.createDataFrame(
        [("shared", "a", "P", None, "x, y,, z  w", 1), ("shared", "a", "P", None, "x, 3", 2)], XW_SCHEMA
    )
    got = [(r.label, r.ord, r.pos) for r in crosswalk.explode_crosswalk(sheet).orderBy("pos").collect()]
    assert got == [("x", 2, 1), ("3", 2, 2)]
    sheet2 = spark.createDataFrame([("shared", "a", "P", None, "x, y,, z  w, ", 1)], XW_SCHEMA)
    got2 = [r.label for r in crosswalk.explode_crosswalk(sheet2).orderBy("pos").collect()]
    assert got2 == ["x", "y,", "z  w"]


def test_map_sectors_last_mapping_wins_and_unmapped_stay(spark):
    sheet = spark.createDataFrame(
        [("shared", "a", "P", None, "l", 1), ("shared", "a", "Q", None, "l", 2)], XW_SCHEMA
    )
    rows = facts(spark, [("a", "X", "l", "co2", 1.0, 2020), ("a", "X", "l", "co2", 1.0, 2020),
                         ("a", "X", "unmapped", "co2", 1.0, 2020)])
    out = crosswalk.map_sectors(rows, crosswalk.explode_crosswalk(sheet)).collect()
    assert len(out) == 3
    assert sorted((r.original_inventory_sector, r.parent_sector) for r in out) == [
        ("l", "Q"), ("l", "Q"), ("unmapped", None)
    ]


APPLIED = (
    "iso3_country string, target_sector string, inventory string, source string, label string, ord int, gas string, "
    "emissions_quantity_units string, year int, emissions_quantity double, last_true_year int, is_forward_filled boolean"
)


def test_expand_horizons_uses_fixed_factors(spark):
    applied = spark.createDataFrame([("X", "t", "i", "i", "l", 1, "ch4", "tonnes", 2020, 2.0, 2020, False)], APPLIED)
    got = {r.horizon: r.emissions_quantity for r in reconcile.expand_horizons(applied).collect()}
    assert got == {"none": 2.0, "100-year": 56.0, "20-year": 168.0}


def _total(spark, rows):
    applied = spark.createDataFrame(rows, APPLIED)
    rolled = reconcile.rollup_terms(reconcile.expand_horizons(applied))
    out = rolled.where((F.col("level") == "total") & (F.col("horizon") == "100-year")).collect()
    assert len(out) == 1
    return out[0].emissions_quantity


def test_rollup_strict_year_nulls_the_sum(spark):
    rows = [("X", "t", "A", "A", "a", 1, "co2", "tonnes", 2020, 100.0, 2020, False),
            ("X", "t", "A", "B", "b", 2, "co2", "tonnes", 2020, None, 2019, True)]
    assert _total(spark, rows) is None


def test_rollup_lenient_year_skips_nulls(spark):
    rows = [("X", "t", "A", "A", "a", 1, "co2", "tonnes", 2020, 100.0, 2020, False),
            ("X", "t", "A", "B", "b", 2, "co2", "tonnes", 2020, -30.0, 2020, False),
            ("X", "t", "A", "B", "c", 3, "co2", "tonnes", 2020, None, 2019, True)]
    assert _total(spark, rows) == 70.0


def test_rollup_gas_rows_add_up_to_the_total(spark):
    rows = [("X", "t", "A", "A", "a", 1, "co2", "tonnes", 2020, 10.0, 2020, False),
            ("X", "t", "A", "A", "a", 1, "ch4", "tonnes", 2020, 1.0, 2020, False),
            ("X", "t", "A", "B", "b", 2, "n2o", "tonnes", 2020, -1.0, 2020, False)]
    applied = spark.createDataFrame(rows, APPLIED)
    rolled = reconcile.rollup_terms(reconcile.expand_horizons(applied)).where(F.col("horizon") == "100-year")
    gas_sum = sum(r.emissions_quantity for r in rolled.where(F.col("level") == "gas").collect())
    total = rolled.where(F.col("level") == "total").collect()[0].emissions_quantity
    assert gas_sum == pytest.approx(total) == pytest.approx(10 + 28 - 265)


FORMULA_SCHEMA = "is_annex1 boolean, target_sector string, inventory string, source string, label string, value double, ord int"
COUNTRY_SCHEMA = "iso3 string, name string, annex string, iso2 string, ord int"


def test_missing_term_is_named_and_skipped(spark):
    sheet = spark.createDataFrame(
        [(False, "t", "A", "A", "a", 1.0, 1), (False, "t", "A", "A", "x", -1.0, 2),
         (False, "t", "A", "A", "NaN", 1.0, 3), (False, "t", "A", None, "n", 1.0, 4)],
        FORMULA_SCHEMA,
    )
    countries = spark.createDataFrame([("X", "Xland", "nonannex1", "XL", 1)], COUNTRY_SCHEMA)
    filled = normalize.forward_fill(
        spark.createDataFrame(
            [("A", "X", "a", "co2", "tonnes", 2020, 100.0)],
            "reporting_entity string, iso3_country string, original_inventory_sector string, gas string, "
            "emissions_quantity_units string, year int, emissions_quantity double",
        ),
        2023,
    )
    terms = crosswalk.formula_terms(sheet)
    avail = reconcile.term_availability(terms, filled, countries).collect()
    assert [(r.data_available, r.n_terms, r.n_available) for r in avail] == [("missing x", 2, 1)]
    applied = reconcile.apply_terms(filled, terms, countries)
    rolled = reconcile.rollup_terms(reconcile.expand_horizons(applied))
    total = rolled.where((F.col("level") == "total") & (F.col("horizon") == "100-year")).collect()
    assert [r.emissions_quantity for r in total] == [100.0]


def test_ratio_to_baseline(spark):
    rec = spark.createDataFrame(
        [("B", c, "t", "co2e", "100-year", "complete", 2020, False, 2020, b) for c, b in [("X", 35.0), ("Y", 0.0), ("Z", None)]]
        + [("O", c, "t", "co2e", "100-year", "complete", 2020, False, 2020, 70.0) for c in ("X", "Y", "Z")],
        "inventory string, iso3_country string, target_sector string, gas string, horizon string, "
        "data_available string, last_true_year int, is_forward_filled boolean, year int, emissions_quantity double",
    )
    got = {(r.inventory, r.iso3_country): r.ratio for r in reconcile.ratio_to_baseline(rec, "B").collect()}
    assert got == {("O", "X"): 2.0, ("O", "Y"): None, ("O", "Z"): None, ("B", "X"): 1.0, ("B", "Y"): None, ("B", "Z"): None}


def test_isolated_points(spark):
    vals = [1.0, None, 2.0, 3.0, None, 4.0]
    series = spark.createDataFrame([("s", 2015 + i, v) for i, v in enumerate(vals)], "k string, year int, emissions_quantity double")
    got = sorted((r.emissions_quantity, r.is_isolated) for r in reconcile.isolated_points(series, ["k"]).collect())
    assert got == [(1.0, True), (2.0, False), (3.0, False), (4.0, True)]


def test_invalid_view_combinations_raise():
    with pytest.raises(ValueError):
        reconcile.validate_view("all", "none")
    with pytest.raises(ValueError):
        reconcile.validate_view("co2", "100-year")
    with pytest.raises(ValueError):
        reconcile.validate_view("ch4", "100-year", "gas")
    reconcile.validate_view("co2", "none")
    reconcile.validate_view("all", "both", "gas")


SNAP = (
    "snapshot string, gas string, year int, continent_ct string, iso3_country string, country string, sector string, "
    "subsector string, asset_type string, emissions_quantity double, activity double, capacity double, "
    "emissions_factor double, count bigint"
)


def snap(spark, rows):
    """Snapshot rows (country, sector, year, value)."""
    return spark.createDataFrame(
        [("20250101", "co2e_100yr", y, "C", c, c.lower(), s, s + "-sub", "assets", v, 1.0, None, None, 1) for c, s, y, v in rows],
        SNAP,
    )


def test_net_and_gross_over_parts(spark):
    df = snap(spark, [("X", "a", 2020, 10.0), ("X", "b", 2020, 5.0), ("X", "c", 2020, -8.0)])
    r = dashboard.net_and_gross(dashboard.sector_trend(df, 2020)).collect()[0]
    assert (r.net, r.gross, r.net_label, r.gross_label) == (7.0, 15.0, "7", "15")


def test_short_scale_labels(spark):
    df = spark.createDataFrame([(v,) for v in [1_234_567_890.0, 2_500_000.0, 12_345.0, 999.0, -12_345.0]], "v double")
    got = [r[0] for r in df.select(short_scale("v")).collect()]
    assert got == ["1.2G", "2.5M", "12K", "999", "-12345"]


def test_hotspots_need_both_years(spark):
    df = snap(spark, [("A", "s", 2019, 0.0), ("A", "s", 2020, 0.0), ("B", "s", 2020, 4.0),
                      ("C", "s", 2019, 3.0), ("C", "s", 2020, 5.0)])
    got = [(r.iso3_country, r.change) for r in dashboard.hotspots(df, 2020, 2019).collect()]
    assert got == [("C", 2.0)]


def test_quantile_edges_and_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 1, 2, 10]], "v double")
    edges = dashboard.quantile_edges(df, "v", [0, 0.3, 0.5, 0.7, 1], approximate=False)
    out = df.select("v", edges.alias("e")).withColumn("b", dashboard.bin_index(F.col("v"), F.col("e"))).collect()
    assert out[0].e == [0.0, 0.5, 1.5, 10.0]
    assert [r.b for r in sorted(out, key=lambda r: r.v)] == [0, 0, 0, 1, 2, 2]


def test_constant_input_gives_null_bins(spark):
    hot = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.0)], "iso3_country string, change double, emissions_year double")
    got = dashboard.quantile_bins(hot).collect()
    assert all(r.change_bin is None and r.size_class is None for r in got)


def test_top_n_with_rest_keeps_ties_and_conserves_total(spark):
    df = snap(spark, [(c, "s", 2020, v) for c, v in zip("ABCDE", [9.0, 7.0, 7.0, 2.0, 1.0])])
    got = {r.country: r.emissions_quantity for r in dashboard.top_n_with_rest(df, 2, 2020).collect()}
    assert got == {"a": 9.0, "b": 7.0, "c": 7.0, "Rest": 3.0}


def test_sector_leaders_share_of_positive(spark):
    df = snap(spark, [("A", "s", 2020, 60.0), ("B", "s", 2020, 40.0), ("C", "s", 2020, -20.0)])
    got = {(r.sector, r.iso3_country): (r.share, r.group_total, r.label) for r in dashboard.sector_leaders(df, 2020).collect()}
    assert got[("s", "A")] == (60.0, 80, "a (60%)")
    assert got[("s", "C")] == (-20.0, 80, "c (-20%)")
    assert got[("all sectors", "B")] == (40.0, 80, "b (40%)")


def test_growth_from_zero(spark):
    df = snap(spark, [("A", "s", 2019, 0.0), ("A", "s", 2020, 5.0)])
    csc = {r.sector: r for r in dashboard.country_sector_change(df, 2020, 2019).collect()}
    assert (csc["s"].change, csc["s"].growth, csc["s"].sector_growth) == (5.0, 0.0, 0.0)
    yoy = {r.year: r for r in dashboard.year_over_year(dashboard.sector_year_sums(df, 2020)).collect() if r.sector == "s"}
    assert yoy[2020].change == 5.0 and yoy[2020].pct_change is None and yoy[2019].change is None


def test_change_by_keeps_current_keys_only(spark):
    df = snap(spark, [("A", "s", 2019, 1.0), ("B", "s", 2020, 2.0), ("B", "t", 2019, 1.0)])
    got = {r.key: (r.current, r.prior, r.change) for r in dashboard.change_by(df, "iso3_country", 2020, 2019).collect()}
    assert got == {"B": (2.0, 1.0, 1.0)}
    moves = dashboard.biggest_movers(dashboard.change_by(df, "iso3_country", 2020, 2019), 1).collect()
    assert sorted((r.side, r.position, r.key) for r in moves) == [("bottom", 1, "B"), ("top", 1, "B")]


ASSETS = (
    "asset_id bigint, asset_name string, iso3_country string, country string, sector string, subsector string, "
    "asset_type string, snapshot string, gas string, year int, emissions_quantity double, emissions_quantity_diff double"
)


def test_asset_values_are_cleaned_and_truncated_before_summing(spark):
    df = spark.createDataFrame(
        [(1, "n", "X", "x", "s", "ss", "assets", "1", "co2e_100yr", 2020, v, None) for v in [1.9, 1.9, float("inf")]]
        + [(2, None, "X", "x", "s", "ss", "assets", "1", "co2e_100yr", 2020, 5.0, None)],
        ASSETS,
    )
    hist = assets.asset_history(df, 2020).collect()
    assert [(r.asset_id, r.value, r.sort_value) for r in hist] == [(1, 2, 2)]
    top = assets.top_assets(df, 2020, 2020, k=5).collect()
    assert sorted((r.rank, r.asset_id, r.value) for r in top) == [(1, 2, 5), (2, 1, 2)]


@pytest.mark.parametrize("measure", ["emissions_quantity", "emissions_quantity_diff"])
def test_asset_history_uses_more_tasks_for_more_assets_and_stays_sorted(spark, monkeypatch, measure):
    monkeypatch.setattr(assets, "ROWS_PER_TASK", 10)
    values = [(i, "n", "X", "x", "s", "ss", "assets", "1", "co2e_100yr", 2020, float(i * 7 % 200), float(i * 7 % 200)) for i in range(200)]
    table = assets.asset_history(spark.createDataFrame(values, ASSETS), 2020, measure)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(asset_id#\d+L, 20\)", plan) and re.search(r"rangepartitioning\(.*, 20\)", plan)
    assert [r.sort_value for r in table.collect()] == list(range(199, -1, -1))


def test_locate_parses_points_and_keeps_bad_geometry(spark):
    bins = spark.createDataFrame(
        [("A", 1.0, 0, True, None), ("B", 2.0, 1, True, 9), ("C", 3.0, 1, True, 9)],
        "iso3_country string, change double, change_bin int, is_increase boolean, size_class int",
    )
    points = spark.createDataFrame([("A", "POINT (1.5 -2.25)"), ("B", "POINT EMPTY"), ("D", "POINT (0 0)")], "iso3_country string, geometry string")
    got = {r.iso3_country: (r.lon, r.lat, r.size) for r in dashboard.locate(bins, points).collect()}
    assert got == {"A": (1.5, -2.25, 5), "B": (None, None, 9)}


def test_assign_regime_rules(spark):
    df = facts(spark, [("natrep_annex1", "AAA", "s", "co2", 1.0, 2020), ("x", "BBB", "s", "co2", 1.0, 2020),
                       ("x", "CCC", "s", "co2", 1.0, 2020)])
    countries = spark.createDataFrame(
        [("BBB", "B", "nonannex1", "BB", 1), ("BBB", "B", "annex1", "BB", 2), (None, "Region", "annex1", None, 3)],
        COUNTRY_SCHEMA,
    )
    got = {r.iso3_country: (r.aggregate_regime, r.subtract_regime) for r in normalize.assign_regime(df, countries).collect()}
    assert got == {"AAA": ("annex1", "nonannex1"), "BBB": ("nonannex1", "annex1"), "CCC": ("nonannex1", "nonannex1")}


def test_attach_labels_first_name_wins_and_unknown_gas_is_co2e(spark):
    annual = _annual(spark, [(2020, 1.0)]).withColumn("gas", F.lit("mystery"))
    countries = spark.createDataFrame([("X", " First ", "annex1", "NA", 2), ("X", "Second", "annex1", "NA", 5)], COUNTRY_SCHEMA)
    gwp = spark.createDataFrame([("co2", "carbon dioxide", 1.0, 1.0, None)], GWP_SCHEMA)
    r = normalize.attach_labels(annual, countries, gwp).collect()[0]
    assert (r.country_name, r.gas_title) == ("First", "CO2e")


def test_formula_label_overrides_and_name_lookup(spark):
    sheet = spark.createDataFrame(
        [(False, "t", "A", "B", "old label", -1.0, 1), (False, "t", "A", "A", "a", 1.0, 2)], FORMULA_SCHEMA
    )
    overrides = spark.createDataFrame([("B", "old label", "new label")], "source string, label string, new_label string")
    got = sorted((r.source, r.label, r.coefficient, r.sign, r.sector_title) for r in crosswalk.formula_terms(sheet, overrides).collect())
    assert got == [("A", "a", 1, "+", "T"), ("B", "new label", -1, "-", "T")]
    countries = spark.createDataFrame([("XXA", " Xland ", "annex1", "XA", 1), ("XXB", "Xland", "annex1", "XB", 2)], COUNTRY_SCHEMA)
    assert [(r.country_name, r.iso3_country) for r in normalize.country_codes(countries).collect()] == [("Xland", "XXA")]


def test_national_report_choice(spark):
    rows = facts(spark, [("natrep_annex1", "AAA", "s", "co2", 1.0, 2020), ("natrep_other", "AAA", "s", "co2", 2.0, 2021),
                         ("natrep_other", "BBB", "s", "co2", 3.0, 2019), ("orbit_obs", "AAA", "s", "co2", 4.0, 2022)])
    kept = sorted(r.reporting_entity + r.iso3_country for r in normalize.keep_own_national_report(rows, rows).collect())
    assert kept == ["natrep_annex1AAA", "natrep_otherBBB", "orbit_obsAAA"]


def test_approximate_edges_stay_within_the_rank_band(spark):
    import random

    rng = random.Random(7)
    values = [float(rng.randint(-50_000, 50_000)) for _ in range(20_000)] + [0.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = dashboard.CHANGE_PROBABILITIES
    edges = df.select(dashboard.quantile_edges(df, "v", probs, approximate=True).alias("e")).first().e
    ordered = sorted(values)
    n = len(ordered)
    ranks = {}
    for i, v in enumerate(ordered, start=1):
        ranks.setdefault(v, []).append(i)
    for p in probs:
        target = p * n
        ok = [e for e in edges if any(abs(r - target) <= 0.001 * n for r in ranks.get(e, []))]
        assert ok, f"no edge within the rank band at p={p}"
    assert edges == sorted(set(edges))


def test_reports_are_written_per_target_sector_with_headers(spark, tmp_path):
    import glob
    import os

    from ghgspark.plans.reconciliation import write_reconciliation_reports
    from tests.conftest import data_dir

    out = write_reconciliation_reports(spark, data_dir("sf0.01"), str(tmp_path / "reports"))
    ratio_dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "ratios", "target_sector=*")))
    total_dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "totals", "target_sector=*")))
    assert ratio_dirs and ratio_dirs == total_dirs
    first = sorted(glob.glob(os.path.join(out, "ratios", ratio_dirs[0], "*.csv")))[0]
    with open(first) as fh:
        assert fh.readline().strip().startswith("inventory,iso3_country,gas,horizon,data_available")


def test_add_co2e_fills_each_inventorys_gases(spark):
    df = facts(spark, [("i", "X", "s", "co2", 1.0, 2020), ("i", "X", "t", "ch4", 1.0, 2020), ("j", "X", "s", "n2o", 2.0, 2021)])
    gwp = spark.createDataFrame(
        [("co2", "c", 1.0, 1.0, None), ("ch4", "m", 80.0, 28.0, None), ("n2o", "n", 270.0, 265.0, None)], GWP_SCHEMA
    )
    got = sorted((r.reporting_entity, r.original_inventory_sector, r.gas, r.emissions_quantity) for r in normalize.add_co2e(df, gwp).collect())
    assert ("j", "s", "co2e_100yr", 530.0) in got and ("i", "s", "ch4", 0.0) in got


def test_wide_leaders_show_the_lowest_code_on_a_tie(spark):
    df = snap(spark, [("B", "s", 2020, 60.0), ("A", "s", 2020, 60.0), ("C", "s", 2020, 40.0)])
    leaders = dashboard.sector_leaders(df, 2020, k=3)
    wide = {r.sector: r for r in dashboard.leaders_table(leaders, 3, ["sector"], "group_total").collect()}
    row = wide["s"]
    assert (row.group_total, row.rank_1, row.rank_2, row.rank_3) == (160, "a (38%)", None, "c (25%)")


def test_expand_horizons_takes_other_factors(spark):
    applied = spark.createDataFrame([("X", "t", "i", "i", "l", 1, "n2o", "tonnes", 2020, 2.0, 2020, False)], APPLIED)
    custom = {"none": {}, "100-year": {"n2o": 273.0}}
    got = {r.horizon: r.emissions_quantity for r in reconcile.expand_horizons(applied, custom).collect()}
    assert got == {"none": 2.0, "100-year": 546.0}


def test_copied_sheet_rows_yield_their_pieces_once(spark):
    sheet = spark.createDataFrame([("shared", "a", "P", None, "x, y", 1)] * 2, XW_SCHEMA)
    assert crosswalk.explode_crosswalk(sheet).count() == 2
    assert crosswalk.crosswalk_pieces(sheet).count() == 2
