"""Normalise inventories to annual series per gas and to CO2-equivalent.

Everything stays long (one row per series and year); ``pivot_years`` makes
the wide matrix only for output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import sum_or_null

DEFAULT_BASELINE = "orbit_obs"
# National reports come in two variants, one per UNFCCC regime.
NATREP_ANNEX1 = "natrep_annex1"
NATREP_OTHER = "natrep_other"

SINGLE_GASES = ("co2", "ch4", "n2o")
CO2E_GASES = ("co2e_100yr", "co2e_20yr")

SERIES_KEYS = [
    "reporting_entity",
    "iso3_country",
    "original_inventory_sector",
    "gas",
    "emissions_quantity_units",
]
PERIOD_KEYS = ["reporting_entity", "iso3_country", "start_time", "end_time", "original_inventory_sector"]


def scan_inventory(facts: DataFrame, inventory: str, country: str | None = None) -> DataFrame:
    """One inventory's rows, optionally for one country; matching is exact.

    Both predicates are plain equalities, so they reach the Parquet scan (and
    prune ``reporting_entity`` partitions of an ingested facts table).
    """
    out = facts.where(F.col("reporting_entity") == F.lit(inventory))
    if country is not None:
        out = out.where(F.col("iso3_country") == F.lit(country))
    return out


def annualize(facts: DataFrame, gases: Sequence[str] = SINGLE_GASES) -> DataFrame:
    """Annual tonnes per series and calendar year of ``start_time``.

    Only the listed gases are kept (exact, case-sensitive).  Nothing is
    de-duplicated and periods are not prorated: a daily row counts wholly in
    the year it starts.  A group of only nulls stays null.
    """
    return (
        facts.where(F.col("gas").isin(*gases))
        .groupBy(*SERIES_KEYS, F.year("start_time").alias("year"))
        .agg(sum_or_null("emissions_quantity").alias("emissions_quantity"))
    )


def pivot_years(annual: DataFrame, years: Sequence[int], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Wide matrix: one ``yYYYY`` column per requested year, in list order.

    Every series of ``annual`` gets a row, even one with none of the years.
    The explicit value list spares Spark the job that would find the years.
    """
    wide = annual.groupBy(*keys).pivot("year", list(years)).agg(F.first("emissions_quantity"))
    return wide.select(*keys, *[F.col(str(y)).alias(f"y{y}") for y in years])


def _trimmed_gwp(gwp: DataFrame) -> DataFrame:
    """Gas table keyed by the trimmed designation (one row per key)."""
    return (
        gwp.select(F.trim("gas").alias("gas"), "gwp_100yr", "gwp_20yr")
        .groupBy("gas")
        .agg(F.min("gwp_100yr").alias("gwp_100yr"), F.min("gwp_20yr").alias("gwp_20yr"))
    )


def add_co2e(
    facts: DataFrame,
    gwp: DataFrame,
    inventories: Iterable[str] | None = None,
    on_unknown: str | Mapping[str, str] = "drop",
) -> DataFrame:
    """Restate inventories densely per gas and recompute their CO2-equivalent.

    Per period key K = (entity, country, start, end, label) and each gas the
    inventory reports anywhere: the mean of the K's rows with null read as 0
    (0 when K has none).  Supplied ``co2e_*`` rows are replaced by
    ``co2e_100yr`` and ``co2e_20yr`` = sum of mean x GWP.

    ``on_unknown`` is ``"drop"`` (rows of gases absent from ``gwp`` leave
    first) or ``"raise"`` (the job fails on such a gas), optionally per
    inventory as a mapping with a ``"*"`` default.

    Plan: rows are averaged per K and gas before they are shuffled, so a key
    with many repeats is one row per task.  The gas sets (one row per inventory)
    come from the same means, whose shuffle Spark runs once for both.  The gas
    table is reference data and always broadcast.
    """
    if isinstance(on_unknown, str):
        modes: Mapping[str, str] = {"*": on_unknown}
    else:
        modes = dict(on_unknown)
    for mode in modes.values():
        if mode not in ("drop", "raise"):
            raise ValueError(f"on_unknown must be 'drop' or 'raise', not {mode!r}")
    default_mode = modes.get("*", "raise")
    drop_entities = [e for e, m in modes.items() if e != "*" and m == "drop"]
    raise_entities = [e for e, m in modes.items() if e != "*" and m == "raise"]
    entity = F.col("reporting_entity")
    if default_mode == "drop":
        drops: Column = ~entity.isin(*raise_entities) if raise_entities else F.lit(True)
    else:
        drops = entity.isin(*drop_entities) if drop_entities else F.lit(False)

    base = facts.where(~F.col("gas").isin(*CO2E_GASES))
    if inventories is not None:
        base = base.where(entity.isin(*list(inventories)))
    means = base.groupBy(*PERIOD_KEYS, "gas").agg(F.avg(F.coalesce("emissions_quantity", F.lit(0.0))).alias("q"))
    means = means.join(F.broadcast(_trimmed_gwp(gwp)), on="gas", how="left")
    known = F.col("gwp_100yr").isNotNull()
    means = means.where(known | ~drops)
    checked = F.when(
        known, F.col("gwp_100yr")
    ).otherwise(F.raise_error(F.concat(F.lit("gas missing from the GWP table: "), F.col("gas"))).cast("double"))
    # A mean is never null; naming it keeps the shuffled rows equal to those of the other branch.
    reported = F.when(F.col("q").isNotNull(), F.col("gas"))
    gas_sets = means.groupBy("reporting_entity").agg(F.array_sort(F.collect_set(reported)).alias("gases"))
    per_key = means.withColumn("gwp_100yr", checked).groupBy(*PERIOD_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("gas", "q"))).alias("q_by_gas"),
        F.sum(F.col("q") * F.col("gwp_100yr")).alias("co2e_100yr"),
        F.sum(F.col("q") * F.col("gwp_20yr")).alias("co2e_20yr"),
    )
    rows = F.concat(
        F.transform(
            "gases",
            lambda g: F.struct(g.alias("gas"), F.coalesce(F.col("q_by_gas")[g], F.lit(0.0)).alias("emissions_quantity")),
        ),
        F.array(
            F.struct(F.lit("co2e_100yr").alias("gas"), F.col("co2e_100yr").alias("emissions_quantity")),
            F.struct(F.lit("co2e_20yr").alias("gas"), F.col("co2e_20yr").alias("emissions_quantity")),
        ),
    )
    return (
        per_key.join(gas_sets, on="reporting_entity")
        .select(*PERIOD_KEYS, F.inline(rows))
        .select(
            "reporting_entity",
            "iso3_country",
            "original_inventory_sector",
            "start_time",
            "end_time",
            "gas",
            "emissions_quantity",
            F.lit("tonnes").alias("emissions_quantity_units"),
            F.lit("annual").alias("temporal_granularity"),
        )
    )


def reported_years(facts: DataFrame, gases: Sequence[str] = SINGLE_GASES) -> DataFrame:
    """The ``year`` of every row that :func:`annualize` sums."""
    return facts.where(F.col("gas").isin(*gases)).select(F.year("start_time").alias("year"))


def forward_fill(annual: DataFrame, cap: int | None = 2023, years: DataFrame | None = None) -> DataFrame:
    """Dense annual series with interior and trailing gaps carried forward.

    The year axis is every year present anywhere in ``annual`` (a scalar
    subquery, so it is computed once and shipped to the tasks as a value).
    ``years`` has the same years, for an ``annual`` that is costly to compute
    twice: :func:`reported_years` reads them without summing anything.
    Leading gaps stay null.  ``last_true_year`` is the series' last year
    with a value; ``is_forward_filled`` marks series that stopped reporting
    before ``min(year, cap)``; ``is_imputed`` marks every filled cell.

    One shuffle: the series are grouped once, densified by exploding the
    axis, and filled by a window over the same partitioning.
    """
    axis = (annual if years is None else years).select(F.array_sort(F.collect_set("year"))).scalar()
    per_series = annual.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "emissions_quantity"))).alias("by_year"),
        F.max(F.when(F.col("emissions_quantity").isNotNull(), F.col("year"))).alias("last_true_year"),
    )
    dense = per_series.select(
        *SERIES_KEYS, "last_true_year", "by_year", F.explode(axis).alias("year")
    ).withColumn("own", F.col("by_year")[F.col("year")])
    w = Window.partitionBy(*SERIES_KEYS).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("own", ignorenulls=True).over(w)
    limit = F.col("year") if cap is None else F.least(F.col("year"), F.lit(cap))
    return dense.select(
        *SERIES_KEYS,
        "year",
        filled.alias("emissions_quantity"),
        "last_true_year",
        F.coalesce(F.col("last_true_year") < limit, F.lit(False)).alias("is_forward_filled"),
        (filled.isNotNull() & F.col("own").isNull()).alias("is_imputed"),
    )


def national_report_choice(facts: DataFrame) -> DataFrame:
    """Per country: whether its national report is the Annex 1 variant.

    A country is Annex 1 when the Annex 1 national report has any row for it.
    Returns ``(iso3_country, is_annex1)`` for the countries of that report.
    """
    return (
        facts.where(F.col("reporting_entity") == NATREP_ANNEX1)
        .select("iso3_country")
        .distinct()
        .withColumn("is_annex1", F.lit(True))
    )


def keep_own_national_report(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Drop the national-report variant that does not apply to each country.

    Annex 1 countries keep ``natrep_annex1`` and lose ``natrep_other``; the
    others keep ``natrep_other`` (they have no Annex 1 rows by definition).
    The set of Annex 1 countries has one row per country, from a scan pruned
    to one inventory, so adaptive execution broadcasts it.
    """
    is_other = F.col("reporting_entity").eqNullSafe(NATREP_OTHER)
    return (
        df.join(national_report_choice(facts), on="iso3_country", how="left")
        .where(~(is_other & F.coalesce("is_annex1", F.lit(False))))
        .drop("is_annex1")
    )


def latest_period(facts: DataFrame) -> DataFrame:
    """Latest period start per inventory and country, under the country's own national report."""
    latest = facts.groupBy("reporting_entity", "iso3_country").agg(F.max("start_time").alias("latest_start"))
    has_a1 = F.max(F.col("reporting_entity") == NATREP_ANNEX1).over(Window.partitionBy("iso3_country"))
    return (
        latest.withColumn("a1", has_a1)
        .where(
            ~(
                ((F.col("reporting_entity") == NATREP_OTHER) & F.col("a1"))
                | ((F.col("reporting_entity") == NATREP_ANNEX1) & ~F.col("a1"))
            )
        )
        .select("reporting_entity", "iso3_country", "latest_start", F.year("latest_start").alias("latest_year"))
    )


def subtract_regimes(countries: DataFrame) -> DataFrame:
    """Codes listed as Annex 1 in the country table: ``(iso3_country, regime)``.

    A code listed under both regimes counts as Annex 1; rows without a code
    match nothing.  Codes absent from the result are non-Annex 1.
    """
    return (
        countries.where(F.col("iso3").isNotNull() & (F.col("annex") == "annex1"))
        .select(F.col("iso3").alias("iso3_country"))
        .distinct()
        .withColumn("regime", F.lit("annex1"))
    )


def with_subtract_regime(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``regime`` ('annex1' / 'nonannex1') from the country table (broadcast)."""
    return df.join(F.broadcast(subtract_regimes(countries)), on="iso3_country", how="left").withColumn(
        "regime", F.coalesce("regime", F.lit("nonannex1"))
    )


def assign_regime(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Annex 1 or not per country of the facts, under both comparison rules.

    ``aggregate_regime``: the Annex 1 national report has a row for it.
    ``subtract_regime``: the country table lists the code as Annex 1.
    """
    per_country = facts.groupBy("iso3_country").agg(
        F.max(F.col("reporting_entity") == NATREP_ANNEX1).alias("a1")
    )
    out = with_subtract_regime(per_country, countries)
    return out.select(
        "iso3_country",
        F.when(F.col("a1"), "annex1").otherwise("nonannex1").alias("aggregate_regime"),
        F.col("regime").alias("subtract_regime"),
    )


def country_names(countries: DataFrame) -> DataFrame:
    """One trimmed display name per code: the first row in file order wins."""
    return (
        countries.where(F.col("iso3").isNotNull())
        .groupBy(F.col("iso3").alias("iso3_country"))
        .agg(F.trim(F.min_by("name", "ord")).alias("country_name"))
    )


def country_codes(countries: DataFrame) -> DataFrame:
    """Code per trimmed display name, the reverse lookup: the first row in file order wins."""
    return (
        countries.where(F.col("iso3").isNotNull() & F.col("name").isNotNull())
        .groupBy(F.trim("name").alias("country_name"))
        .agg(F.min_by("iso3", "ord").alias("iso3_country"))
    )


def gas_titles(gwp: DataFrame) -> DataFrame:
    """Display name per trimmed gas designation."""
    return gwp.groupBy(F.trim("gas").alias("gas")).agg(F.min("name").alias("gas_title"))


def attach_labels(annual: DataFrame, countries: DataFrame, gwp: DataFrame) -> DataFrame:
    """Add ``country_name`` and ``gas_title``; unknown gases read 'CO2e'.

    Both lookups are made unique before the (broadcast) join, so the row
    count never changes.
    """
    cols = annual.columns
    return (
        annual.join(F.broadcast(country_names(countries)), on="iso3_country", how="left")
        .join(F.broadcast(gas_titles(gwp)), on="gas", how="left")
        .select(*cols, "country_name", F.coalesce("gas_title", F.lit("CO2e")).alias("gas_title"))
    )


def annual_co2e_matrix(facts: DataFrame, gwp: DataFrame) -> DataFrame:
    """Annual 100-year CO2e per inventory, country and native label, from single gases."""
    co2e = add_co2e(facts, gwp, on_unknown="drop").where(F.col("gas") == "co2e_100yr")
    return co2e.groupBy(
        "reporting_entity", "iso3_country", "original_inventory_sector", F.year("start_time").alias("year")
    ).agg(F.sum("emissions_quantity").alias("co2e_100yr"))
