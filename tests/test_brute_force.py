"""Operators against straightforward Python versions of their rules, on random small inputs.

All rows are generated by the tests (fixed seeds), with nulls, gaps and
repeated labels mixed in.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ghgspark.operators import dashboard, normalize, reconcile
from tests.test_hand_cases import APPLIED, SNAP

FACTORS = {"none": {}, "100-year": {"ch4": 28.0, "n2o": 265.0}, "20-year": {"ch4": 84.0, "n2o": 264.0}}


def random_terms(seed: int):
    rng = random.Random(seed)
    rows = []
    for country in ("AAA", "BBB"):
        for inv in ("I1", "I2"):
            for year in (2019, 2020, 2021):
                for source, label in (("I1", "a"), ("I1", "b"), ("S2", "c"), (inv, "d")):
                    for gas in rng.sample(["co2", "ch4", "n2o"], rng.randint(1, 3)):
                        value = None if rng.random() < 0.3 else float(rng.randint(-20, 50))
                        rows.append((country, "t", inv, source, label, 1, gas, "tonnes", year, value,
                                     rng.choice([None, 2018, 2020]), rng.random() < 0.5))
    return rows


def expected_rollup(rows):
    """The roll-up rules written out directly."""
    by_formula_year = defaultdict(list)
    for r in rows:
        by_formula_year[(r[0], r[1], r[2], r[8])].append(r)
    out = {}
    for (c, t, inv, year), group in by_formula_year.items():
        by_source = defaultdict(list)
        for r in group:
            by_source[r[3]].append(r[9])
        strict = any(all(v is None for v in vals) for vals in by_source.values())
        for horizon, factors in FACTORS.items():
            scaled = [(r, None if r[9] is None else r[9] * factors.get(r[6], 1.0)) for r in group]

            def total(items):
                vals = [v for _, v in items]
                if strict and any(v is None for v in vals):
                    return None
                present = [v for v in vals if v is not None]
                return sum(present) if present else None

            levels = defaultdict(list)
            for r, v in scaled:
                levels[("gas", None, None, r[6])].append((r, v))
                if horizon != "none":
                    levels[("term", r[3], r[4], "co2e")].append((r, v))
                    levels[("total", None, None, "co2e")].append((r, v))
            for (level, source, label, gas), items in levels.items():
                out[(c, t, inv, level, source, label, gas, horizon, year)] = (
                    total(items),
                    max((r[10] for r, _ in items if r[10] is not None), default=None),
                    any(r[11] for r, _ in items),
                )
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rollup_terms_matches_the_rules(spark, seed):
    rows = random_terms(seed)
    got_df = reconcile.rollup_terms(reconcile.expand_horizons(spark.createDataFrame(rows, APPLIED)))
    got = {
        (r.iso3_country, r.target_sector, r.inventory, r.level, r.source, r.label, r.gas, r.horizon, r.year): (
            r.emissions_quantity, r.last_true_year, r.is_forward_filled)
        for r in got_df.collect()
    }
    want = expected_rollup(rows)
    assert set(got) == set(want)
    for key, (value, last, filled) in want.items():
        g_value, g_last, g_filled = got[key]
        assert (g_last, g_filled) == (last, filled), key
        assert (g_value is None) == (value is None), key
        if value is not None:
            assert g_value == pytest.approx(value), key


def expected_fill(series, axis, cap):
    out = {}
    for key, values in series.items():
        present = [y for y, v in values.items() if v is not None]
        last_true = max(present) if present else None
        carried = None
        for year in axis:
            own = values.get(year)
            if own is not None:
                carried = own
            value = carried
            flagged = last_true is not None and last_true < min(year, cap)
            out[(key, year)] = (value, last_true, flagged, value is not None and own is None)
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_forward_fill_matches_the_rules(spark, seed):
    rng = random.Random(seed)
    series = {}
    rows = []
    for label in "abcdefgh":
        years = sorted(rng.sample(range(2014, 2026), rng.randint(1, 8)))
        series[label] = {}
        for y in years:
            v = None if rng.random() < 0.3 else float(rng.randint(0, 99))
            series[label][y] = v
            rows.append(("e", "X", label, "co2", "tonnes", y, v))
    annual = spark.createDataFrame(
        rows,
        "reporting_entity string, iso3_country string, original_inventory_sector string, gas string, "
        "emissions_quantity_units string, year int, emissions_quantity double",
    )
    axis = sorted({r[5] for r in rows})
    want = expected_fill(series, axis, 2023)
    got = {
        (r.original_inventory_sector, r.year): (r.emissions_quantity, r.last_true_year, r.is_forward_filled, r.is_imputed)
        for r in normalize.forward_fill(annual, 2023).collect()
    }
    assert got == want


def random_snapshot(spark, seed: int):
    """Random snapshot rows: few distinct values (ties), negatives, nulls, repeated rows."""
    rng = random.Random(seed)
    rows = []
    for country in ["AA", "BB", "CC", "DD", "EE", "FF"]:
        for sector in ["s1", "s2", "s3"]:
            for year in (2019, 2020):
                if rng.random() < 0.2:
                    continue
                for _ in range(rng.randint(1, 2)):
                    value = None if rng.random() < 0.1 else float(rng.choice([-5, 0, 3, 3, 7, 10, 10]))
                    rows.append(("1", "co2e_100yr", year, "C", country, country.lower(), sector, sector + "x",
                                 "assets", value, None, None, None, 1))
    return rows, spark.createDataFrame(rows, SNAP)


def sums(rows, key, year):
    out = defaultdict(list)
    for r in rows:
        if r[2] == year:
            out[key(r)].append(r[9])
    return {k: sum(v for v in vals if v is not None) for k, vals in out.items()}


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_top_n_with_rest_matches_the_rules(spark, seed):
    rows, df = random_snapshot(spark, seed)
    want = {}
    for year in (2019, 2020):
        per = sums(rows, lambda r: (r[4], r[5]), year)
        for (code, name), v in per.items():
            rank = 1 + sum(1 for w in per.values() if w > v)
            label = name if rank <= 2 else "Rest"
            want[(year, label)] = want.get((year, label), 0.0) + v
    got = {(r.year, r.country): r.emissions_quantity for r in dashboard.top_n_with_rest(df, 2, 2020).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


@pytest.mark.parametrize("seed", [21, 22])
def test_sector_leaders_match_the_rules(spark, seed):
    rows, df = random_snapshot(spark, seed)
    want = {}
    groups = {"all sectors": sums(rows, lambda r: (r[4], r[5]), 2020)}
    for sector in ("s1", "s2", "s3"):
        groups[sector] = sums([r for r in rows if r[6] == sector], lambda r: (r[4], r[5]), 2020)
    for group, per in groups.items():
        positive = sum(v for v in per.values() if v > 0)
        for (code, name), v in per.items():
            rank = 1 + sum(1 for w in per.values() if w > v)
            if rank <= 3:
                share = round(v / positive * 100, 2) if positive else None
                want[(group, code)] = (rank, v, share, int(sum(per.values())))
    got = {(r.sector, r.iso3_country): (r.rank, r.emissions_quantity, r.share, r.group_total)
           for r in dashboard.sector_leaders(df, 2020, k=3).collect()}
    assert got.keys() == want.keys()
    for k, (rank, v, share, total) in want.items():
        g_rank, g_v, g_share, g_total = got[k]
        assert (g_rank, g_total) == (rank, total)
        assert g_v == pytest.approx(v)
        assert (g_share is None) == (share is None) and (share is None or g_share == pytest.approx(share))


@pytest.mark.parametrize("seed", [31, 32])
def test_country_sector_change_matches_the_rules(spark, seed):
    rows, df = random_snapshot(spark, seed)
    want = {}
    for group in ("all sectors", "s1", "s2", "s3"):
        sel = rows if group == "all sectors" else [r for r in rows if r[6] == group]
        cur = sums(sel, lambda r: r[4], 2020)
        pri = sums(sel, lambda r: r[4], 2019)
        changes = {c: (cur[c] - pri[c]) if c in pri else None for c in cur}
        s_cur, s_pri = sum(cur.values()), sum(pri.values())
        sector_growth = s_cur / s_pri - 1 if s_pri != 0 else 0.0
        sector_change = int(sum(v for v in changes.values() if v is not None))
        for c in cur:
            p = pri.get(c)
            growth = cur[c] / p - 1 if p not in (None, 0) else 0.0
            want[(group, c)] = (cur[c], p, changes[c], growth, sector_change, sector_growth)
    got = {(r.sector, r.iso3_country): (r.current, r.prior, r.change, r.growth, r.sector_change, r.sector_growth)
           for r in dashboard.country_sector_change(df, 2020, 2019).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[4] == w[4]
        for a, b in zip(g[:4] + g[5:], w[:4] + w[5:]):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b))


@pytest.mark.parametrize("seed", [41, 42])
def test_biggest_movers_match_the_rules(spark, seed):
    rows, df = random_snapshot(spark, seed)
    change = dashboard.change_by(df, "iso3_country", 2020, 2019)
    items = [(r.key, r.change) for r in change.collect()]
    ordered = sorted(items, key=lambda kv: (-(kv[1] or 0.0), kv[0]))
    k = 2
    want = {("top", i + 1): ordered[i][0] for i in range(min(k, len(ordered)))}
    want.update({("bottom", i + 1): ordered[-1 - i][0] for i in range(min(k, len(ordered)))})
    got = {(r.side, r.position): r.key for r in dashboard.biggest_movers(change, k).collect()}
    assert got == want
