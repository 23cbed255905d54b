"""Subtract-out reconciliation: isolate one baseline sector in every inventory.

A formula for (target sector, compared inventory) is a list of signed terms,
each a native label of some source inventory ("A's energy minus B's
transport").  Per country the terms' annual series are fetched, signed,
stated in raw tonnes and CO2e, and rolled up into gas subtotals, per-term
totals and a grand total, then compared with the baseline's own formula.

Formula key ``F`` = (iso3_country, target_sector, inventory).  Rows per
``F`` are bounded by the formula (terms x gases x years x horizons), so
partitioning by ``F`` spreads the work evenly however skewed the facts are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import sum_or_null, sum_strict
from ghgspark.operators.crosswalk import formula_terms
from ghgspark.operators.normalize import DEFAULT_BASELINE, annualize, forward_fill, reported_years, with_subtract_regime
from ghgspark.sources.writers import write_partitioned

FORMULA = ["iso3_country", "target_sector", "inventory"]
DEFAULT_YEARS = list(range(2015, 2024))

# Fixed CO2e factors of the reconciliation views (ch4, n2o); other gases weigh 1.
HORIZON_FACTORS = {
    "none": {},
    "100-year": {"ch4": 28.0, "n2o": 265.0},
    "20-year": {"ch4": 84.0, "n2o": 264.0},
}
GASES = ("all", "co2", "ch4", "n2o")
RECONCILED = [
    "inventory",
    "iso3_country",
    "target_sector",
    "gas",
    "horizon",
    "data_available",
    "last_true_year",
    "is_forward_filled",
    "year",
    "emissions_quantity",
]
HORIZONS = ("none", "100-year", "20-year", "both")
VIEWS = ("sector", "gas")


def validate_view(gas: str = "all", horizon: str = "100-year", view: str = "sector") -> None:
    """Reject gas, horizon and view combinations that have no meaning.

    Raw tonnes cannot be totalled across gases; a gas split needs CO2e and
    all gases; co2 is its own CO2e, so it takes no horizon.
    """
    if gas not in GASES:
        raise ValueError(f"gas must be one of {GASES}, not {gas!r}")
    if horizon not in HORIZONS:
        raise ValueError(f"horizon must be one of {HORIZONS}, not {horizon!r}")
    if view not in VIEWS:
        raise ValueError(f"view must be one of {VIEWS}, not {view!r}")
    if gas == "all" and horizon == "none":
        raise ValueError("all gases cannot be summed without a CO2e horizon")
    if view == "gas" and (horizon == "none" or gas != "all"):
        raise ValueError("a gas breakdown needs all gases and a CO2e horizon")
    if gas == "co2" and horizon != "none":
        raise ValueError("co2 takes no CO2e horizon")


def sectors_with_gas(filled: DataFrame, baseline: str = DEFAULT_BASELINE, gas: str = "all") -> DataFrame:
    """Baseline sectors with a non-zero world total of ``gas`` in some year.

    Computed before any country filter; ``gas='all'`` keeps every sector.
    """
    base = filled.where(F.col("reporting_entity") == baseline)
    if gas == "all":
        return base.select(F.col("original_inventory_sector").alias("target_sector")).distinct()
    world = (
        base.where(F.col("gas") == gas)
        .groupBy("original_inventory_sector", "year")
        .agg(F.sum("emissions_quantity").alias("world"))
    )
    return (
        world.where(F.col("world").isNotNull() & (F.col("world") != 0))
        .select(F.col("original_inventory_sector").alias("target_sector"))
        .distinct()
    )


def apply_terms(filled: DataFrame, terms: DataFrame, countries: DataFrame) -> DataFrame:
    """Each formula term's series for every country under its regime, signed.

    The terms table is bounded by the formula sheet and broadcast; one series
    may feed many formulas, a term with no series yields no rows.
    """
    t = F.broadcast(
        terms.select("regime", "target_sector", "inventory", "source", "label", "coefficient", "ord")
    )
    f = with_subtract_regime(filled, countries)
    joined = f.join(
        t,
        (f["reporting_entity"] == t["source"])
        & (f["original_inventory_sector"] == t["label"])
        & (f["regime"] == t["regime"]),
    )
    return joined.select(
        "iso3_country",
        "target_sector",
        "inventory",
        "source",
        "label",
        "ord",
        "gas",
        "emissions_quantity_units",
        "year",
        (F.col("emissions_quantity") * F.col("coefficient")).alias("emissions_quantity"),
        "last_true_year",
        "is_forward_filled",
    )


def _factor(factors: Mapping[str, float]) -> Column:
    expr = F.lit(1.0)
    for gas, factor in factors.items():
        expr = F.when(F.col("gas") == gas, F.lit(float(factor))).otherwise(expr)
    return expr


def expand_horizons(applied: DataFrame, factors: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """One row per term row and horizon: raw tonnes, 100-year and 20-year CO2e.

    ``factors`` maps each horizon to its per-gas factors (gases not listed
    weigh 1); by default the fixed reconciliation factors.  Done with an
    in-row array and ``inline`` -- no join, no shuffle.
    """
    chosen = HORIZON_FACTORS if factors is None else factors
    versions = F.array(
        *[F.struct(F.lit(h).alias("horizon"), _factor(f).alias("factor")) for h, f in chosen.items()]
    )
    cols = [c for c in applied.columns if c != "emissions_quantity"]
    return applied.select(*cols, "emissions_quantity", F.inline(versions)).select(
        "iso3_country",
        "target_sector",
        "inventory",
        "source",
        "label",
        "ord",
        "gas",
        "emissions_quantity_units",
        "year",
        "horizon",
        (F.col("emissions_quantity") * F.col("factor")).alias("emissions_quantity"),
        "last_true_year",
        "is_forward_filled",
    )


def rollup_terms(expanded: DataFrame) -> DataFrame:
    """Gas subtotals, per-term totals and the grand total per formula, horizon and year.

    A year is strict for a formula when one of its sources has rows that
    year and all are null; then any null input nulls the sum, otherwise
    nulls are skipped.  The rows are shuffled once by formula; both
    strictness windows run inside that partitioning, and one grouping-sets
    aggregation produces all three levels.
    """
    v = F.col("emissions_quantity")
    x = expanded.repartition(*FORMULA)
    src_empty = F.count(v).over(Window.partitionBy(*FORMULA, "year", "source")) == 0
    x = x.withColumn("src_empty", src_empty)
    x = x.withColumn("strict", F.max("src_empty").over(Window.partitionBy(*FORMULA, "year")))
    rolled = x.groupingSets(
        [
            [*FORMULA, "horizon", "year", "gas"],
            [*FORMULA, "horizon", "year", "source", "label"],
            [*FORMULA, "horizon", "year"],
        ],
        *FORMULA,
        "horizon",
        "year",
        "gas",
        "source",
        "label",
    ).agg(
        sum_strict(v, "strict").alias("emissions_quantity"),
        F.max("last_true_year").alias("last_true_year"),
        F.bool_or("is_forward_filled").alias("is_forward_filled"),
        F.grouping("gas").alias("g_gas"),
        F.grouping("source").alias("g_source"),
    )
    level = F.when(F.col("g_gas") == 0, "gas").when(F.col("g_source") == 0, "term").otherwise("total")
    out = rolled.withColumn("level", level).where(
        (F.col("level") == "gas") | (F.col("horizon") != "none")
    )
    return out.select(
        *FORMULA,
        "level",
        "source",
        "label",
        F.when(F.col("level") == "gas", F.col("gas")).otherwise(F.lit("co2e")).alias("gas"),
        "horizon",
        "year",
        "emissions_quantity",
        "last_true_year",
        "is_forward_filled",
    )


def term_availability(terms: DataFrame, filled: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country and formula of its regime: 'complete' or 'missing <labels>'.

    A term is available when the country has any series for it, even an
    all-null one.  Series are reduced to distinct (country, source, label)
    keys before the join; the country-by-term expansion is an equi-join on
    the regime against the broadcast terms table.
    """
    series = (
        filled.select(
            "iso3_country",
            F.col("reporting_entity").alias("source"),
            F.col("original_inventory_sector").alias("label"),
        )
        .distinct()
        .withColumn("has", F.lit(True))
    )
    ctry = with_subtract_regime(filled.select("iso3_country").distinct(), countries)
    t = F.broadcast(terms.select("regime", "target_sector", "inventory", "source", "label", "ord"))
    expected = ctry.join(t, on="regime").join(series, on=["iso3_country", "source", "label"], how="left")
    missing = F.array_sort(F.collect_list(F.when(F.col("has").isNull(), F.struct("ord", "label"))))
    agg = expected.groupBy(*FORMULA).agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"),
        F.count("has").cast("int").alias("n_available"),
        missing.alias("missing"),
    )
    status = F.when(F.col("n_available") == F.col("n_terms"), F.lit("complete")).otherwise(
        F.concat(F.lit("missing "), F.array_join(F.transform("missing", lambda m: m["label"]), ", "))
    )
    return agg.where(F.col("n_available") > 0).select(
        *FORMULA, status.alias("data_available"), "n_terms", "n_available"
    )


class Reconciliation:
    """The stages of one reconciliation run, built from the raw tables.

    Every stage derives from the filled annual series.  ``materialize`` is for
    results that read the fill more than once: it is then computed once and
    written to the session's shared checkpoint folder, so that later stages
    don't aggregate the facts again.
    """

    def __init__(
        self,
        facts: DataFrame,
        formula_sheet: DataFrame,
        countries: DataFrame,
        baseline: str = DEFAULT_BASELINE,
        years: Sequence[int] = DEFAULT_YEARS,
        cap: int | None = 2023,
        materialize: bool = False,
    ):
        self.baseline = baseline
        self.years = list(years)
        filled = forward_fill(annualize(facts), cap, reported_years(facts))
        if materialize:
            filled = write_partitioned(facts.sparkSession, filled, "filled_series")
        self.filled = filled
        self.terms = formula_terms(formula_sheet)
        self.countries = countries

    def applied(self) -> DataFrame:
        return apply_terms(self.filled, self.terms, self.countries)

    def expanded(self, *horizons: str) -> DataFrame:
        """Signed term rows under the given horizons, or all."""
        return expand_horizons(self.applied(), {h: HORIZON_FACTORS[h] for h in horizons or HORIZON_FACTORS})

    def rolled(self, *horizons: str) -> DataFrame:
        return rollup_terms(self.expanded(*horizons))

    def availability(self) -> DataFrame:
        return term_availability(self.terms, self.filled, self.countries)

    def in_years(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("year").isin(*self.years))


def reconcile(rec: Reconciliation, gas: str = "all", horizon: str = "100-year") -> DataFrame:
    """Gas subtotals and CO2e totals per formula, with availability.

    The fill runs over all years; the year range applies afterwards.  A
    formula without availability, or whose country-sector has no baseline
    rows, is left out; countries never affect one another.  One ``gas`` gives
    its subtotals alone, for the sectors that have any of it; it is chosen
    after the roll-up, so all gases decide how a year's gaps are treated.
    ``horizon='both'`` gives the two CO2e horizons.
    """
    validate_view(gas, horizon)
    horizons = ("100-year", "20-year") if horizon == "both" else (horizon,)
    levels = ("gas", "total") if gas == "all" else ("gas",)
    out = _comparable(rec, horizons, levels)
    if gas != "all":
        out = out.where(F.col("gas") == gas)
        out = out.join(sectors_with_gas(rec.filled, rec.baseline, gas), "target_sector", "left_semi")
    return out.select(*RECONCILED)


def _comparable(rec: Reconciliation, horizons: Sequence[str], levels: Sequence[str]) -> DataFrame:
    """Rolled-up rows of the run's years, with availability, for country-sectors that have the baseline."""
    rolled = rec.in_years(rec.rolled(*horizons)).where(F.col("level").isin(*levels))
    has_base = F.max(F.col("inventory") == rec.baseline).over(Window.partitionBy("iso3_country", "target_sector"))
    return rolled.withColumn("_base", has_base).where("_base").join(rec.availability(), on=FORMULA)


def reconcile_views(rec: Reconciliation) -> DataFrame:
    """:func:`reconcile` for every valid gas and single horizon at once, told apart by ``gas_view`` and ``horizon``.

    The terms are rolled up once under all horizons; each row then goes to the
    one or two views that show it.
    """
    rows = _comparable(rec, list(HORIZON_FACTORS), ("gas", "total"))
    baseline = rec.filled.where(F.col("reporting_entity") == rec.baseline)
    world = baseline.groupBy(F.col("original_inventory_sector").alias("target_sector"), "gas", "year").agg(
        F.sum("emissions_quantity").alias("world")
    )
    with_gas = world.where("world <> 0").select("target_sector", "gas").distinct().withColumn("has_gas", F.lit(True))
    single = (F.col("level") == "gas") & F.col("has_gas") & ((F.col("gas") != "co2") | (F.col("horizon") == "none"))
    views = F.array_compact(F.array(F.when(F.col("horizon") != "none", F.lit("all")), F.when(single, F.col("gas"))))
    return rows.join(with_gas, ["target_sector", "gas"], "left").select(F.explode(views).alias("gas_view"), *RECONCILED)


def ratio_to_baseline(reconciled: DataFrame, baseline: str = DEFAULT_BASELINE) -> DataFrame:
    """Each value divided by the baseline's for the same sector, country, gas and year.

    One window replaces a lookup per row; a zero or missing baseline gives null.
    """
    w = Window.partitionBy("target_sector", "iso3_country", "gas", "year")
    base = F.max(F.when(F.col("inventory") == baseline, F.col("emissions_quantity"))).over(w)
    ratio = F.when(base != 0, F.col("emissions_quantity") / base)
    return reconciled.select(
        "inventory",
        "iso3_country",
        "target_sector",
        "gas",
        "horizon",
        "data_available",
        "last_true_year",
        "year",
        "emissions_quantity",
        ratio.alias("ratio"),
    )


def country_totals(reconciled: DataFrame) -> DataFrame:
    """Reconciled totals per sector, inventory, country, gas, availability and year.

    Rows with a null grouping value are left out; an all-null group stays null.
    """
    keys = ["target_sector", "inventory", "iso3_country", "gas", "data_available", "last_true_year", "year"]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        reconciled.where(not_null)
        .groupBy(*keys)
        .agg(sum_or_null("emissions_quantity").alias("emissions_quantity"))
    )


def presence_status(rec: Reconciliation) -> DataFrame:
    """'no_data', 'zero' or 'present' per expected formula, from its own terms at 100 years."""
    own = (
        rec.in_years(rec.expanded())
        .where((F.col("horizon") == "100-year") & (F.col("source") == F.col("inventory")))
        .groupBy(*FORMULA)
        .agg(F.count("emissions_quantity").alias("n"), F.sum("emissions_quantity").alias("s"))
    )
    status = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "no_data").when(F.col("s") == 0, "zero").otherwise("present")
    )
    return rec.availability().select(*FORMULA).join(own, on=FORMULA, how="left").select(
        *FORMULA, status.alias("status")
    )


def comparable_groups(status: DataFrame, baseline: str = DEFAULT_BASELINE) -> DataFrame:
    """Country-sectors with baseline data, two inventories with data and two non-zero."""
    agg = status.groupBy("iso3_country", "target_sector").agg(
        F.bool_or((F.col("inventory") == baseline) & (F.col("status") != "no_data")).alias("base_ok"),
        F.count_if(F.col("status") != "no_data").alias("n_with_data"),
        F.count_if(F.col("status") == "present").alias("n_present"),
    )
    return agg.where(F.col("base_ok") & (F.col("n_with_data") >= 2) & (F.col("n_present") >= 2)).select(
        "iso3_country", "target_sector", "n_with_data", "n_present"
    )


def _drop_empty_baseline(df: DataFrame, baseline: str) -> DataFrame:
    """Leave out baseline formulas whose values are all zero or null."""
    has_value = F.max(F.col("emissions_quantity").isNotNull()).over(Window.partitionBy(*FORMULA))
    return df.withColumn("_has", has_value).where(
        (F.col("inventory") != baseline) | F.col("_has")
    ).drop("_has")


def term_breakdown(rec: Reconciliation, gas: str = "co2e", horizon: str = "100-year") -> DataFrame:
    """Per formula, each term's series and the total, with role and filled points.

    Role follows the source, not the sign: the formula's own inventory adds,
    others subtract; a term series with no non-zero value is 'empty'.
    Zeros become null.
    """
    rolled = rec.in_years(rec.rolled(horizon))
    if gas == "co2e":
        term_rows = rolled.where(F.col("level") == "term")
        total_rows = rolled.where(F.col("level") == "total")
    else:
        term_rows = (
            rec.in_years(rec.expanded(horizon))
            .where(F.col("gas") == gas)
            .groupBy(*FORMULA, "source", "label", "year")
            .agg(sum_or_null("emissions_quantity").alias("emissions_quantity"), F.max("last_true_year").alias("last_true_year"))
        )
        total_rows = rolled.where((F.col("level") == "gas") & (F.col("gas") == gas))
    v0 = F.nullif(F.col("emissions_quantity"), F.lit(0.0))
    terms = term_rows.select(*FORMULA, "source", "label", "year", v0.alias("emissions_quantity"), "last_true_year")
    series_has = F.max(F.col("emissions_quantity").isNotNull()).over(
        Window.partitionBy(*FORMULA, "source", "label")
    )
    role = (
        F.when(~series_has, "empty")
        .when(F.col("source") == F.col("inventory"), "addition")
        .otherwise("subtraction")
    )
    terms = terms.withColumn("role", role)
    totals = total_rows.select(
        *FORMULA,
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("label"),
        "year",
        v0.alias("emissions_quantity"),
        "last_true_year",
        F.lit("total").alias("role"),
    )
    both = terms.unionByName(totals)
    both = _drop_empty_baseline(both, rec.baseline)
    return both.select(
        *FORMULA,
        "role",
        "source",
        "label",
        "year",
        "emissions_quantity",
        (F.col("year") > F.col("last_true_year")).alias("is_filled"),
    )


def gas_breakdown(rec: Reconciliation, horizons: str = "both") -> DataFrame:
    """Per formula, gas subtotal series and the CO2e total under one or both horizons.

    Zeros become null; a series left all null is dropped.
    """
    chosen = ["100-year", "20-year"] if horizons == "both" else [horizons]
    rows = rec.in_years(rec.rolled(*chosen)).where(F.col("level").isin("gas", "total"))
    rows = rows.select(
        *FORMULA, "horizon", "gas", "year", F.nullif(F.col("emissions_quantity"), F.lit(0.0)).alias("emissions_quantity")
    )
    series_has = F.max(F.col("emissions_quantity").isNotNull()).over(Window.partitionBy(*FORMULA, "horizon", "gas"))
    rows = rows.withColumn("_s", series_has).where("_s").drop("_s")
    return _drop_empty_baseline(rows, rec.baseline)


def isolated_points(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null points whose neighbouring years are both missing (one-off reports).

    Works on the non-null points only: a neighbour exists exactly when the
    previous (next) non-null point is the previous (next) calendar year.
    """
    pts = series.where(F.col("emissions_quantity").isNotNull())
    w = Window.partitionBy(*keys).orderBy("year")
    prev_ok = F.coalesce(F.lag("year").over(w) == F.col("year") - 1, F.lit(False))
    next_ok = F.coalesce(F.lead("year").over(w) == F.col("year") + 1, F.lit(False))
    return pts.select(*keys, "year", "emissions_quantity", (~prev_ok & ~next_ok).alias("is_isolated"))
