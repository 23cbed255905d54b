"""Ingest validation, release files and restartable streams.

Input files are written by the tests into fresh temporary folders; all rows
are made up for the tests (some deliberately invalid).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ghgspark.sources import snapshot as snap
from ghgspark.sources.inventory import quarantined_rows, valid_rows, with_reason
from ghgspark.sources.schemas import INVENTORY_FACTS, SECTOR_SNAPSHOT
from ghgspark.streaming import daily_totals, snapshot_latest
from ghgspark.streaming.inventory_ingest import ingest_inventories


def fact(entity, country="X", label="s", gas="co2", value=1.0, day=dt.datetime(2020, 1, 1), end=None, gran="annual"):
    end = end or day
    return (entity, country, label, gas, value, "tonnes", day, end, gran, day, None)


def write_facts(spark, path, rows):
    spark.createDataFrame(rows, INVENTORY_FACTS).coalesce(1).write.mode("overwrite").parquet(path)


def test_cleaning_and_quarantine_reasons(spark):
    rows = [
        fact("a", value=float("nan")),
        fact("a", value=float("inf")),
        fact("", label="s"),
        fact("a", country=None),
        fact("a", label="", gas=""),
        fact("a", day=dt.datetime(2020, 2, 1), end=dt.datetime(2020, 1, 1)),
        fact("a", label=" spaced  label "),
    ]
    checked = with_reason(spark.createDataFrame(rows, INVENTORY_FACTS))
    good = valid_rows(checked).collect()
    assert [r.emissions_quantity for r in good] == [None, None, 1.0]
    assert good[2].original_inventory_sector == " spaced  label "
    reasons = sorted(r.reason for r in quarantined_rows(checked).collect())
    assert reasons == [
        "end_time before start_time",
        "missing iso3_country",
        "missing original_inventory_sector",
        "missing reporting_entity",
    ]


def test_bulk_ingest_reruns_without_loss_or_double_load(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_facts(spark, os.path.join(src, "entity=a"), [fact("a"), fact("a"), fact("a", country=None)])
    facts, quarantine = ingest_inventories(spark, src, out, ck)
    assert (facts.count(), quarantine.count()) == (2, 1)
    write_facts(spark, os.path.join(src, "entity=b"), [fact("b", value=None)])
    facts, quarantine = ingest_inventories(spark, src, out, ck)
    assert (facts.count(), quarantine.count()) == (3, 1)
    facts, _ = ingest_inventories(spark, src, out, ck)
    assert facts.count() == 3
    assert sorted(r.reporting_entity for r in facts.collect()) == ["a", "a", "b"]


def test_daily_totals_restart_and_late_rows(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    d = dt.datetime
    write_facts(spark, os.path.join(src, "p1"), [fact("m", value=1.0, day=d(2021, 3, 1), gran="day"),
                                                  fact("m", value=2.0, day=d(2021, 3, 1), gran="day"),
                                                  fact("m", value=5.0, day=d(2021, 1, 1), gran="annual")])
    daily_totals.start_daily_totals(spark, src, out, ck).awaitTermination()
    # A late row for an old day and a null-valued day arrive in a later file.
    write_facts(spark, os.path.join(src, "p2"), [fact("m", value=4.0, day=d(2021, 1, 5), gran="day"),
                                                  fact("m", value=None, day=d(2021, 6, 5), gran="day")])
    daily_totals.start_daily_totals(spark, src, out, ck).awaitTermination()
    daily_totals.start_daily_totals(spark, src, out, ck).awaitTermination()
    r = daily_totals.read_daily_totals(spark, out).collect()
    assert len(r) == 1
    assert (r[0].year, r[0].emissions_quantity, r[0].days_reported, r[0].last_day) == (2021, 7.0, 2, d(2021, 3, 1))


def test_a_late_row_writes_only_its_own_year(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def files() -> set[str]:
        return {os.path.join(folder, f) for folder, _, names in os.walk(out) for f in names if f.endswith(".parquet")}

    days = [dt.datetime(year, 3, 1) for year in (2020, 2021)]
    write_facts(spark, os.path.join(src, "p1"), [fact(e, value=1.0, day=day, gran="day") for e in ("m", "n") for day in days])
    daily_totals.start_daily_totals(spark, src, out, ck).awaitTermination()
    before = files()
    write_facts(spark, os.path.join(src, "p2"), [fact("m", value=4.0, day=dt.datetime(2020, 1, 5), gran="day")])
    daily_totals.start_daily_totals(spark, src, out, ck).awaitTermination()
    assert before < files() and all("year=2020" in f for f in files() - before)
    got = {(r.reporting_entity, r.year): r.emissions_quantity for r in daily_totals.read_daily_totals(spark, out).collect()}
    assert got == {("m", 2020): 5.0, ("n", 2020): 1.0, ("m", 2021): 1.0, ("n", 2021): 1.0}


def snapshot_rows(spark, release, gas, value):
    row = (release, gas, 2020, "C", "X", "x", "s", "ss", "assets", value, float("nan"), None, None, 1)
    return spark.createDataFrame([row], SECTOR_SNAPSHOT)


def test_latest_release_stream_ignores_older_release_arriving_later(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    snapshot_rows(spark, "20250301", "co2", 2.0).write.parquet(os.path.join(src, "r1"))
    snapshot_latest.start_snapshot_latest(spark, src, table, ck).awaitTermination()
    snapshot_rows(spark, "20240101", "co2", 1.0).unionByName(snapshot_rows(spark, "20240101", "ch4", 3.0)).write.parquet(
        os.path.join(src, "r2")
    )
    snapshot_latest.start_snapshot_latest(spark, src, table, ck).awaitTermination()
    snapshot_latest.start_snapshot_latest(spark, src, table, ck).awaitTermination()
    got = sorted((r.gas, r.snapshot, r.emissions_quantity, r.activity) for r in snapshot_latest.latest_releases(spark, table).collect())
    assert got == [("ch4", "20240101", 3.0, None), ("co2", "20250301", 2.0, None)]


def test_release_files_take_gas_and_date_from_their_names(spark, tmp_path):
    folder = tmp_path / "releases"
    folder.mkdir()
    header = ",".join(snap.FILE_COLUMNS.fieldNames())
    for gas, date, value in [("co2", "20240412", "1.5"), ("co2", "20241103", "2.5"), ("ch4", "20240412", "NaN")]:
        (folder / f"country_sector_['{gas}']_{date}.csv").write_text(
            header + "\n" + f"2020,C,X,x,s,ss,assets,{value},,,,3\n"
        )
    rows = snap.read_release_files(spark, str(folder))
    table = str(tmp_path / "table")
    snap.write_snapshot_table(rows, table)
    t = snap.read_snapshot_table(spark, table)
    newest = snap.load_release(t, "co2").collect()
    assert [(r.snapshot, r.emissions_quantity) for r in newest] == [("20241103", 2.5)]
    older = snap.load_release(t, "co2", "20240412").collect()
    assert [r.emissions_quantity for r in older] == [1.5]
    assert [r.emissions_quantity for r in snap.load_release(t, "ch4").collect()] == [None]
    with pytest.raises(ValueError):
        snap.load_release(t, "sf6")
    with pytest.raises(ValueError):
        snap.load_release(t, "co2", "20991231")


def test_release_table_prunes_partitions(spark, tmp_path):
    table = str(tmp_path / "table")
    snap.write_snapshot_table(snapshot_rows(spark, "20250301", "co2", 2.0), table)
    plan = snap.load_release(snap.read_snapshot_table(spark, table), "co2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "co2" in plan
    assert snap.load_release(snap.read_snapshot_table(spark, table), "co2").where(F.col("gas") == "co2").count() == 1


def test_zipped_inventory_csv(spark, tmp_path):
    import zipfile

    from ghgspark.sources.archives import ingest_inventory_archives, read_zipped_csv

    header = "reporting_entity,iso3_country,original_inventory_sector,gas,emissions_quantity,emissions_quantity_units,start_time,end_time"
    # Made-up inventory rows: a string 'NA', a padded label, an empty value, a bad number, a missing column.
    first = header + "\n" + "\n".join(
        [
            "e1,NA, padded label ,co2,1.5,tonnes,2020-01-01 00:00:00,2020-12-31 00:00:00",
            "e1,AAA,x,co2,,tonnes,2020-01-01 00:00:00,2020-12-31 00:00:00",
            "e1,AAA,x,co2,oops,tonnes,2021-01-01 00:00:00,2021-12-31 00:00:00",
            "e1,,x,co2,2,tonnes,2021-01-01 00:00:00,2021-12-31 00:00:00",
        ]
    )
    second = "reporting_entity,iso3_country,original_inventory_sector,gas,start_time\ne2,BBB,y,ch4,2019-01-01 00:00:00\n"
    folder = tmp_path / "archives"
    folder.mkdir()
    with zipfile.ZipFile(folder / "e1.zip", "w") as z:
        z.writestr("e1.csv", first)
        z.writestr("readme.txt", "not data")
    with zipfile.ZipFile(folder / "e2.zip", "w") as z:
        z.writestr("nested/e2.csv", second)
    rows = read_zipped_csv(spark, str(folder), INVENTORY_FACTS).orderBy("reporting_entity", "start_time", "emissions_quantity").collect()
    assert len(rows) == 5
    got = {(r.reporting_entity, r.iso3_country, r.original_inventory_sector, r.emissions_quantity) for r in rows}
    assert ("e1", "NA", " padded label ", 1.5) in got
    assert ("e1", "AAA", "x", None) in got
    assert ("e2", "BBB", "y", None) in got
    out = str(tmp_path / "out")
    for _ in range(2):
        facts, quarantine = ingest_inventory_archives(spark, str(folder), out)
        assert (facts.count(), quarantine.count()) == (4, 1)
    assert [r.reason for r in quarantine.collect()] == ["missing iso3_country"]
    # A later archive of the same entity adds its rows.
    later = tmp_path / "later"
    later.mkdir()
    with zipfile.ZipFile(later / "e2.zip", "w") as z:
        z.writestr("e2.csv", second.replace("2019", "2020"))
    facts, quarantine = ingest_inventory_archives(spark, str(later), out)
    assert (facts.count(), quarantine.count()) == (5, 1)


def test_crosswalk_dictionaries_from_json(spark, tmp_path):
    import json

    from ghgspark.operators import crosswalk
    from ghgspark.sources.crosswalk_json import read_sector_dictionary, read_subsector_dictionary

    # Made-up mapping dictionaries in the nested shapes; "moved" is listed under two parents.
    sectors = {"power": {"inv": ["p1", "moved"], "base": ["b1"]}, "waste": {"inv": ["w1", "moved", ""]}}
    subsectors = {"shared": {"power": {"electricity": {"inv": ["p1"]}, "heat": {"inv": ["moved"]}}}}
    (tmp_path / "sectors.json").write_text(json.dumps(sectors, indent=2))
    (tmp_path / "subsectors.json").write_text(json.dumps(subsectors, indent=2))
    pieces = read_sector_dictionary(spark, str(tmp_path / "sectors.json"))
    got = sorted((r.reporting_entity, r.parent_sector, r.label, r.ord, r.pos) for r in pieces.collect())
    assert got == [("base", "power", "b1", 2, 1), ("inv", "power", "moved", 1, 2), ("inv", "power", "p1", 1, 1),
                   ("inv", "waste", "moved", 3, 2), ("inv", "waste", "w1", 3, 1)]
    rows = spark.createDataFrame(
        [("inv", "X", lab, "co2", 1.0, "tonnes", dt.datetime(2020, 1, 1), dt.datetime(2020, 12, 31), "annual", None, None)
         for lab in ("p1", "moved", "w1")],
        INVENTORY_FACTS,
    )
    mapped = {r.original_inventory_sector: r.parent_sector for r in crosswalk.map_sectors(rows, pieces).collect()}
    assert mapped == {"p1": "power", "moved": "waste", "w1": "waste"}
    subs = read_subsector_dictionary(spark, str(tmp_path / "subsectors.json"))
    sub_map = {r.original_inventory_sector: r.subsector for r in crosswalk.map_subsectors(rows, subs).collect()}
    assert sub_map == {"p1": "electricity", "moved": "heat", "w1": None}


def test_tables_read_from_csv_folders(spark, tmp_path):
    from ghgspark.operators import normalize
    from ghgspark.sources.tables import Tables
    from tests.conftest import data_dir

    parquet = Tables(spark, data_dir("sf0.001"))
    for name in ("inventory_facts", "gas_gwp"):
        getattr(parquet, name).write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    csv = Tables(spark, str(tmp_path), fmt="csv")
    assert csv.inventory_facts.schema == parquet.inventory_facts.schema
    from_csv = sorted(map(tuple, normalize.add_co2e(csv.inventory_facts, csv.gas_gwp).collect()))
    from_parquet = sorted(map(tuple, normalize.add_co2e(parquet.inventory_facts, parquet.gas_gwp).collect()))
    assert from_csv == from_parquet


def test_csv_reports_keep_spaces(spark, tmp_path):
    from ghgspark.sources.writers import read_csv_report, write_csv_report

    df = spark.createDataFrame([(" padded ", "a  b", None)], "x string, y string, z string")
    path = write_csv_report(spark, df, "spaces", out=str(tmp_path / "r"))
    back = read_csv_report(spark, path, df.schema).collect()
    assert [(r.x, r.y, r.z) for r in back] == [(" padded ", "a  b", None)]


def test_command_line_runner(spark, tmp_path, capsys):
    from ghgspark.__main__ import main
    from tests.conftest import data_dir

    assert main(["--list"]) == 0
    assert "compare_sectors" in capsys.readouterr().out.split()
    out = str(tmp_path / "hot")
    assert main(["hotspots", data_dir("sf0.01"), out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() >= 0


def test_running_stream_picks_up_new_files_and_restarts_cleanly(spark, tmp_path):
    from ghgspark.streaming.inventory_ingest import read_ingested, start_inventory_ingest

    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_facts(spark, os.path.join(src, "day1"), [fact("a"), fact("a", country=None)])
    queries = start_inventory_ingest(spark, src, out, ck, available_now=False, processing_time="1 second")
    for q in queries:
        q.processAllAvailable()
    write_facts(spark, os.path.join(src, "day2"), [fact("b"), fact("b")])
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    facts, quarantine = read_ingested(spark, out)
    assert (facts.count(), quarantine.count()) == (3, 1)
    queries = start_inventory_ingest(spark, src, out, ck, available_now=False, processing_time="1 second")
    for q in queries:
        q.processAllAvailable()
        q.stop()
    facts, quarantine = read_ingested(spark, out)
    assert (facts.count(), quarantine.count()) == (3, 1)


def test_written_tables_are_partitioned(spark, tmp_path):
    import glob

    from ghgspark.plans import comparison, dashboard
    from tests.conftest import data_dir

    out = str(tmp_path / "cmp")
    table = comparison.sector_comparison_report_job(spark, data_dir("sf0.01"), out)
    years = sorted(int(p.split("=")[1]) for p in glob.glob(os.path.join(out, "year=*")))
    assert years and years == sorted(r.year for r in table.select("year").distinct().collect())
    ext = str(tmp_path / "ext")
    cube = dashboard.dashboard_extracts_job(spark, data_dir("sf0.01"), ext)
    assert glob.glob(os.path.join(ext, "panels", "gas=*", "snapshot=*"))
    assert glob.glob(os.path.join(ext, "assets", "gas=*", "snapshot=*"))
    assert glob.glob(os.path.join(ext, "cities", "gas=*"))
    assert cube.where(F.col("place_level") == "world").count() > 0


def test_city_downloads_are_written_with_headers(spark, tmp_path):
    import glob

    from ghgspark.plans import dashboard
    from tests.conftest import data_dir

    out = dashboard.write_city_download(spark, data_dir("sf0.01"), str(tmp_path / "cities"))
    for part, first_columns in (("cities", "city_id,name,iso3_country,sector,year"), ("city_sectors", "city_id,name,iso3_country,sector,year")):
        files = sorted(glob.glob(os.path.join(out, part, "*.csv")))
        assert files
        with open(files[0]) as fh:
            assert fh.readline().startswith(first_columns)
    per_city = dashboard.read_csv_report(spark, os.path.join(out, "cities"), dashboard.CITY_TABLE_SCHEMA)
    assert per_city.where(F.col("sector").isNotNull()).count() == 0
    per_sector = dashboard.read_csv_report(spark, os.path.join(out, "city_sectors"), dashboard.CITY_TABLE_SCHEMA)
    assert per_sector.where(F.col("sector").isNull()).count() == 0
