"""Extracts for every selection and pair of years, against the single-selection operators and by hand.

All countries and values are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ghgspark.operators import dashboard, year_pairs
from ghgspark.sources.schemas import SECTOR_SNAPSHOT
from ghgspark.sources.writers import write_changed_releases
from tests.conftest import rows

SECTORS = {"power": ["electricity", "heat"], dashboard.FORESTRY: ["forest-land"], "waste": ["landfill"]}
DEFAULTS = {"continent_ct": "Z", "asset_type": "assets"}


def snapshot(spark, values: list[dict]):
    return spark.createDataFrame([tuple((DEFAULTS | v).get(f.name) for f in SECTOR_SNAPSHOT) for v in values], SECTOR_SNAPSHOT)


def made_up_rows(releases: list[str]) -> list[dict]:
    draw = random.Random(4)
    found = []
    for release in releases:
        for country in (f"C{i:02}" for i in range(25)):
            for sector, subsectors in SECTORS.items():
                for subsector in subsectors:
                    for year in (2019, 2021, 2022):
                        if draw.random() < 0.85:
                            value = draw.choice([None, 0.0, 5e5, draw.uniform(-1e6 if sector == dashboard.FORESTRY else 0, 4e6)])
                            place = {"iso3_country": country, "country": f"Land {country}", "sector": sector, "subsector": subsector}
                            found.append(place | {"gas": "co2", "snapshot": release, "year": year, "emissions_quantity": value})
    return found + found[:7]


@pytest.fixture(scope="module")
def df(spark):
    return snapshot(spark, made_up_rows(["20240101"])).cache()


SELECTIONS = [
    ({}, "sector IS NULL AND NOT ex_forestry"),
    ({"ex_forestry": True}, "ex_forestry"),
    ({"sector": "power"}, "sector = 'power' AND subsector IS NULL"),
    ({"subsector": "landfill"}, "subsector = 'landfill'"),
]


def test_hotspots_of_every_selection_equal_the_map_of_that_selection(spark, df):
    points = spark.createDataFrame([(f"C{i:02}", f"POINT ({i} 5)" if i % 5 else None) for i in range(23)], "iso3_country string, geometry string")
    extract = year_pairs.hotspot_extract(df, points).cache()
    columns = ["iso3_country", "lon", "lat", "change", "change_bin", "is_increase", "size"]
    for chosen, condition in SELECTIONS:
        for year, prior in ((2022, 2021), (2022, 2019)):
            alone = dashboard.locate(dashboard.quantile_bins(dashboard.hotspots(dashboard.scope(df, **chosen), year, prior)), points)
            own = extract.where(condition).where((F.col("year") == year) & (F.col("prior_year") == prior)).select(columns)
            assert rows(own.collect()) == rows(alone.select(columns).collect())
            assert own.count() > 10


@pytest.mark.parametrize("ex_forestry", [False, True])
def test_each_leaderboard_equals_its_own_query(df, ex_forestry):
    extract = year_pairs.leaderboard_extract(df, k=4).where(F.col("ex_forestry") == ex_forestry).cache()
    chosen = dashboard.scope(df, ex_forestry=ex_forestry)
    columns = ["sector", "rank", "iso3_country", "label"]
    changes = dashboard.country_sector_change(chosen, 2022, 2019)
    boards = {
        "emissions_top": dashboard.sector_leaders(chosen, 2022, 4),
        "change_top": dashboard.change_leaders(changes, 4),
        "change_bottom": dashboard.change_leaders(changes, 4, ascending=True),
        "growth_top": dashboard.growth_leaders(changes, 4),
        "growth_bottom": dashboard.growth_leaders(changes, 4, ascending=True),
    }
    for board, alone in boards.items():
        own = extract.where((F.col("board") == board) & (F.col("year") == 2022) & F.coalesce(F.col("prior_year") == 2019, F.lit(board == "emissions_top")))
        assert rows(own.select(columns).collect()) == rows(alone.select(columns).collect())


def test_ties_at_the_last_rank_stay_on_both_ends(spark):
    values = [("A", 5.0, 9.0), ("B", 5.0, 8.0), ("C", 5.0, 8.0), ("D", None, 7.0)]
    both = [
        {"gas": "co2", "snapshot": "1", "iso3_country": c, "country": c, "sector": "s", "subsector": "u", "year": year, "emissions_quantity": v}
        for c, before, now in values
        for year, v in ((2020, before), (2021, now))
        if v is not None
    ]
    found = year_pairs.leaderboard_extract(snapshot(spark, both), k=2).where("sector = 's' AND NOT ex_forestry").collect()

    def board(name: str) -> list[tuple]:
        return sorted((r["rank"], r.iso3_country, r.label) for r in found if r.board == name and r.year == 2021)

    assert board("change_top") == [(1, "A", "A (0.0k)"), (2, "B", "B (0.0k)"), (2, "C", "C (0.0k)")]
    assert board("change_bottom") == [(1, "B", "B (0.0k)"), (1, "C", "C (0.0k)")]
    assert board("growth_bottom") == [(1, "D", "D (0.0%)"), (2, "B", "B (60.0%)"), (2, "C", "C (60.0%)")]


def test_changes_with_one_sided_years(spark):
    def row(country: str, year: int, value: float | None, activity: float) -> dict:
        place = {"iso3_country": country, "country": country, "sector": "s", "subsector": "u"}
        return place | {"gas": "co2", "snapshot": "1", "year": year, "emissions_quantity": value, "activity": activity}

    df = snapshot(spark, [row("A", 2020, 3.0, math.nan), row("A", 2021, 5.0, 2.0), row("B", 2021, 4.0, math.inf), row("B", 2021, None, 1.0)])
    found = year_pairs.change_extract(df).where("sector IS NULL AND NOT ex_forestry").collect()
    assert {r.iso3_country: (r.emissions_change, r.activity_year, r.activity_prior, r.activity_change) for r in found} == {
        "A": (2.0, 2.0, 0.0, 2.0),
        "B": (None, 1.0, None, None),
        None: (6.0, 3.0, 0.0, 3.0),
    }


def files(path: str) -> dict[str, float]:
    found = (os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names)
    return {f: os.path.getmtime(f) for f in found if f.endswith(".parquet")}


def test_only_new_and_changed_releases_are_built(spark, tmp_path):
    path, build = str(tmp_path / "extract"), year_pairs.change_extract
    first = made_up_rows(["20240101", "20240201"])
    write_changed_releases(snapshot(spark, first), build, path)
    before = files(path)
    again = write_changed_releases(snapshot(spark, first[::-1]), build, path)
    assert files(path) == before
    assert rows(again.collect()) == rows(build(snapshot(spark, first)).collect())

    revised = [v | {"emissions_quantity": 1.0} if v["snapshot"] == "20240201" else v for v in first]
    more = [v | {"snapshot": "20240301"} for v in first if v["snapshot"] == "20240101"]
    latest = write_changed_releases(snapshot(spark, revised + more), build, path)
    kept = {f: t for f, t in before.items() if "snapshot=20240101" in f}
    assert kept and {f: t for f, t in files(path).items() if "snapshot=20240101" in f} == kept
    assert rows(latest.collect()) == rows(build(snapshot(spark, revised + more)).collect())
