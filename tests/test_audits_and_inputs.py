"""Data audits worked out by hand, and inputs that come as folders, empty cells or empty selections."""

from __future__ import annotations

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from tests.conftest import data_dir

from ghgspark.operators import assets as asset_tables
from ghgspark.operators import audits, crosswalk, dashboard
from ghgspark.operators.reconcile import HORIZON_FACTORS
from ghgspark.plans import ingest, reconciliation
from ghgspark.session import checkpoint_root
from ghgspark.sources.schemas import INVENTORY_FACTS
from ghgspark.sources.tables import read_table

PLACE = ("AAA", "power", "coal", 2020)
PLACE_SCHEMA = "iso3_country string, sector string, subsector string, year int, gas string, snapshot string"


def fact(quantity, created, modified=None):
    row = dict.fromkeys(INVENTORY_FACTS.fieldNames())
    row |= {"reporting_entity": "i", "iso3_country": "AAA", "gas": "co2", "start_time": datetime(2020, 1, 1)}
    return row | {"emissions_quantity": quantity, "created_date": created, "modified_date": modified}


def test_latest_revision_replaces_earlier_ones(spark):
    march, june = datetime(2021, 3, 1), datetime(2021, 6, 1)
    rows = [fact(10.0, march), fact(12.0, march, june), fact(12.0, march, june)]
    (found,) = audits.current_revisions(spark.createDataFrame(rows, INVENTORY_FACTS)).collect()
    assert (found.emissions_quantity, found.revised_at, found.n_rows) == (12.0, june, 3)
    (found,) = audits.current_revisions(spark.createDataFrame([*rows[:1], fact(None, june)], INVENTORY_FACTS)).collect()
    assert (found.emissions_quantity, found.n_rows) == (None, 2)
    (found,) = audits.current_revisions(spark.createDataFrame([fact(1.0, june), fact(4.0, june)], INVENTORY_FACTS)).collect()
    assert found.emissions_quantity == 2.5


def test_release_revisions_explain_the_difference(spark):
    values = [("1", 1, 5.0), ("1", 2, 3.0), ("2", 1, 6.0), ("2", 1, 6.0), ("2", 3, 2.0), ("0", 9, 99.0)]
    rows = [(*PLACE, "g", release, asset, value) for release, asset, value in values]
    assets = spark.createDataFrame(rows, f"{PLACE_SCHEMA}, asset_id long, emissions_quantity double")
    (found,) = audits.release_revisions(assets, "g").collect()
    assert tuple(found)[4:] == (8.0, 8.0, 2.0, -3.0, 1.0, 1, 1, 1)
    assert audits.release_revisions(assets.where("snapshot = '1'"), "g").count() == 0


def test_release_revisions_use_more_tasks_for_more_assets(spark, monkeypatch):
    monkeypatch.setattr(asset_tables, "ROWS_PER_TASK", 10)
    rows = [(*PLACE, "g", release, asset, 1.0) for release in "12" for asset in range(100)]
    assets = spark.createDataFrame(rows, f"{PLACE_SCHEMA}, asset_id long, emissions_quantity double")
    found = audits.release_revisions(assets, "g")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(asset_id#\d+L, year#\d+, 20\)", plan)
    assert [tuple(r)[4:] for r in found.collect()] == [(100.0, 100.0, 0.0, 0.0, 0.0, 0, 0, 0)]


def test_asset_coverage_uses_the_newest_common_release(spark):
    published = [("1", "assets", 8.0), ("1", "assets", 8.0), ("1", "non-assets", 2.0), ("2", "assets", 50.0)]
    published = spark.createDataFrame(
        [(*PLACE, "g", s, kind, v) for s, kind, v in published], f"{PLACE_SCHEMA}, asset_type string, emissions_quantity double"
    )
    single = [(*PLACE, "g", "1", 1, 4.0), (*PLACE, "g", "1", 2, None), ("BBB", *PLACE[1:], "g", "1", 3, 1.0)]
    single = spark.createDataFrame(single, f"{PLACE_SCHEMA}, asset_id long, emissions_quantity double")
    found = {r.iso3_country: tuple(r)[4:] for r in audits.asset_coverage(published, single, "g").collect()}
    assert found == {"AAA": (10.0, 8.0, 4.0, 2, 6.0, 0.4), "BBB": (None, None, 1.0, 1, None, None)}


def test_an_empty_latest_cell_replaces_the_older_list(spark):
    sheet = [("shared", "i", "power", None, "a, b", 1), ("shared", "i", "power", None, "", 2)]
    schema = "scheme string, reporting_entity string, parent_sector string, subsector string, labels string, ord int"
    assert crosswalk.explode_crosswalk(spark.createDataFrame(sheet, schema)).count() == 0


def test_shares_of_an_empty_selection_have_a_root(spark):
    row = [(2020, "forestry-and-land-use", "forest", "AAA", 5.0)]
    df = spark.createDataFrame(row, "year int, sector string, subsector string, iso3_country string, emissions_quantity double")
    (root,) = dashboard.hierarchy_shares(df, 2020).collect()
    assert (root.level, root.node1, root.value, root.share_of_root, root.share_of_parent) == (0, None, 0.0, None, 1.0)


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("inventory_facts", ingest.ingest_inventories_job),
        ("inventory_facts", ingest.stream_inventory_ingest_job),
        ("inventory_facts", ingest.stream_daily_totals_job),
        ("sector_snapshot", ingest.stream_snapshot_latest_job),
    ],
)
def test_a_folder_of_part_files_gives_the_rows_of_one_file(spark, tmp_path, table, job):
    root = data_dir("sf0.001")
    read_table(spark, root, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    whole, parts = job(spark, root), job(spark, str(tmp_path))
    keys = [c for c in whole.columns if c != "emissions_quantity"]  # sums may differ in their last digits
    assert whole.count() > 0
    assert sorted(map(repr, whole.select(keys).collect())) == sorted(map(repr, parts.select(keys).collect()))


def test_a_missing_checkpoint_folder_is_an_error():
    unset = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="local[2]", getConf=lambda: unset, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=unset, sparkContext=context))


def test_gas_views_restate_tonnes(spark):
    rows = reconciliation.reconciliation_gas_views_job(spark, data_dir("sf0.001")).collect()
    views = {(r.gas_view, r.horizon) for r in rows}
    assert views <= {("all", "100-year"), ("all", "20-year"), ("co2", "none")} | {(g, h) for g in ("ch4", "n2o") for h in HORIZON_FACTORS}
    assert {("all", "100-year"), ("all", "20-year"), ("co2", "none"), ("ch4", "none")} <= views
    by_key = {(r.gas_view, r.horizon, r.inventory, r.iso3_country, r.target_sector, r.gas, r.year): r.emissions_quantity for r in rows}
    assert len(by_key) == len(rows)
    for (view, horizon, *rest), value in by_key.items():
        if view in ("ch4", "n2o") and horizon != "none" and value is not None:
            assert value == pytest.approx(HORIZON_FACTORS[horizon][view] * by_key[(view, "none", *rest)])
