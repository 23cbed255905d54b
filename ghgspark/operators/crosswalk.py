"""Crosswalks: map each inventory's native labels onto common sectors.

Workbook cells hold lists of labels separated by ``", "``.  They become one
mapping row per label; a label listed twice resolves last-wins by sheet
order, so a join never double counts.  Mapping tables are reference data of
bounded size and are broadcast to the fact scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.operators.normalize import DEFAULT_BASELINE

LABEL_SEPARATOR = ", "
# Inventories whose sector mapping lives in a scheme of their own name.
OWN_SCHEME_INVENTORIES = ("histcomp", "carbud", "dailymon")

CROSSWALK_COLUMNS = ["scheme", "reporting_entity", "parent_sector", "subsector", "label", "ord", "pos"]


def crosswalk_pieces(sheet: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """Every sheet row split into one row per label piece (no row is dropped).

    Cells split on the exact separator; pieces are kept as written (no
    trimming, case kept, a stray trailing comma stays part of its piece) and
    empty pieces are dropped; ``pos`` is the piece's 1-based position in its
    cell.  Sector-level rows have a null subsector.  A sheet row listed twice
    (an exact copy) yields its pieces once.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    exploded = sheet.select(
        "scheme", "reporting_entity", "parent_sector", "subsector", "ord",
        F.posexplode(F.split("labels", pattern)).alias("p", "label"),
    )
    pieces = exploded.where(F.col("label") != "").withColumn("pos", F.col("p") + 1).select(*CROSSWALK_COLUMNS)
    return pieces.dropDuplicates()


def latest_per_node(pieces: DataFrame) -> DataFrame:
    """Keep, per (scheme, entity, parent, subsector), only the pieces of the row with the highest ``ord``.

    A node listed again later replaces its earlier list.  Idempotent, so it
    may be applied to rows that are already reduced.
    """
    node = Window.partitionBy("scheme", "reporting_entity", "parent_sector", "subsector")
    return pieces.withColumn("_top", F.max("ord").over(node)).where(F.col("ord") == F.col("_top")).drop("_top")


def explode_crosswalk(sheet: DataFrame, separator: str = LABEL_SEPARATOR) -> DataFrame:
    """One mapping row per label piece of the latest row of each node, at sector and subsector level.

    Of several sheet rows for the same (scheme, entity, parent, subsector)
    only the one with the highest ``ord`` is used, even if its cell is empty
    (see :func:`latest_per_node`).
    """
    return crosswalk_pieces(latest_per_node(sheet), separator)


def resolve_labels(rows: DataFrame, target: str) -> DataFrame:
    """Last-wins resolution: per (entity, label) the ``target`` of the highest (ord, pos)."""
    return rows.groupBy("reporting_entity", "label").agg(
        F.max_by(target, F.struct("ord", "pos")).alias(target)
    )


def sector_rows(crosswalk: DataFrame, scheme: str) -> DataFrame:
    """Latest sector-level pieces of one scheme."""
    return latest_per_node(crosswalk.where((F.col("scheme") == scheme) & F.col("subsector").isNull()))


def map_sectors(facts: DataFrame, crosswalk: DataFrame, scheme: str = "shared") -> DataFrame:
    """Add ``year`` and the common ``parent_sector`` through one scheme.

    ``crosswalk`` holds label pieces (:func:`explode_crosswalk` or
    :func:`crosswalk_pieces`); only each node's latest row counts.  Labels
    match exactly; unmapped rows keep a null parent; the row count never
    changes.
    """
    lookup = resolve_labels(sector_rows(crosswalk, scheme), "parent_sector").withColumnRenamed(
        "label", "original_inventory_sector"
    )
    return facts.join(
        F.broadcast(lookup), on=["reporting_entity", "original_inventory_sector"], how="left"
    ).select(
        "reporting_entity",
        "iso3_country",
        "original_inventory_sector",
        "gas",
        "start_time",
        "emissions_quantity",
        F.year("start_time").alias("year"),
        "parent_sector",
    )


def subsector_lookup(crosswalk: DataFrame, scheme: str = "shared", sector: str | None = None) -> DataFrame:
    """(entity, label) -> subsector; the parent filter comes before last-wins."""
    rows = latest_per_node(crosswalk.where((F.col("scheme") == scheme) & F.col("subsector").isNotNull()))
    if sector is not None:
        rows = rows.where(F.col("parent_sector") == sector)
    return resolve_labels(rows, "subsector").withColumnRenamed("label", "original_inventory_sector")


def map_subsectors(
    facts: DataFrame, crosswalk: DataFrame, scheme: str = "shared", sector: str | None = None
) -> DataFrame:
    """Add ``year`` and the common ``subsector``, from one parent's mappings or all."""
    lookup = subsector_lookup(crosswalk, scheme, sector)
    return facts.join(
        F.broadcast(lookup), on=["reporting_entity", "original_inventory_sector"], how="left"
    ).select(
        "reporting_entity",
        "iso3_country",
        "original_inventory_sector",
        "gas",
        "start_time",
        "emissions_quantity",
        F.year("start_time").alias("year"),
        "subsector",
    )


def harmonize_lookup(crosswalk: DataFrame) -> DataFrame:
    """(entity, label) -> parent sector, each entity under its own scheme.

    Inventories with a scheme of their own use it; all others use 'shared'.
    Every sheet row counts here (give :func:`crosswalk_pieces`): a label
    listed under two parents takes the one of its highest (ord, pos).
    """
    own = F.col("reporting_entity").isin(*OWN_SCHEME_INVENTORIES)
    rows = crosswalk.where(
        F.col("subsector").isNull()
        & ((own & (F.col("scheme") == F.col("reporting_entity"))) | (~own & (F.col("scheme") == "shared")))
    )
    return resolve_labels(rows, "parent_sector").withColumnRenamed("label", "original_inventory_sector")


def formula_terms(sheet: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Clean signed formula rows into unique terms.

    Incomplete rows and the label 'NaN' are dropped; a repeated
    (regime, target, inventory, source, label) keeps its highest ``ord``; the
    same label from two sources stays two terms.

    ``overrides`` (``source``, ``label``, ``new_label``) renames a source's
    label before terms are made unique -- for inventories whose formula
    sheet spells a label differently from their facts.  It is reference
    data and is broadcast.
    """
    if overrides is not None:
        renames = overrides.select("source", "label", "new_label").dropDuplicates(["source", "label"])
        sheet = (
            sheet.join(F.broadcast(renames), on=["source", "label"], how="left")
            .withColumn("label", F.coalesce("new_label", "label"))
            .drop("new_label")
        )
    complete = sheet.where(
        F.col("target_sector").isNotNull()
        & F.col("inventory").isNotNull()
        & F.col("source").isNotNull()
        & F.col("label").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("label") != "NaN")
    ).withColumn("regime", F.when(F.col("is_annex1"), "annex1").otherwise("nonannex1"))
    keys = ["regime", "target_sector", "inventory", "source", "label"]
    latest = complete.groupBy(*keys).agg(F.max_by("value", "ord").alias("value"), F.max("ord").alias("ord"))
    coefficient = F.col("value").cast("int")
    return latest.select(
        *keys,
        coefficient.alias("coefficient"),
        "ord",
        F.initcap(F.translate("target_sector", "-", " ")).alias("sector_title"),
        F.when(coefficient > 0, "+").otherwise("-").alias("sign"),
    )


def inventory_sector_options(crosswalk: DataFrame) -> DataFrame:
    """Per scheme and inventory: the common sectors and subsectors it can be compared on.

    Sorted distinct names from each node's latest row; the inverse view of
    :func:`comparison_coverage`.
    """
    rows = latest_per_node(crosswalk)
    return rows.groupBy("scheme", "reporting_entity").agg(
        F.array_sort(F.collect_set("parent_sector")).alias("sectors"),
        F.array_sort(F.collect_set("subsector")).alias("subsectors"),
    )


def comparison_coverage(
    crosswalk: DataFrame, facts: DataFrame, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """Which inventories each common sector and subsector can be compared on.

    Facts are first counted per (entity, label) -- a map-side aggregation
    that shrinks any fact table to one row per native label -- and only then
    joined to the resolved mappings.
    """
    node = ["scheme", "parent_sector", "subsector"]
    crosswalk = latest_per_node(crosswalk)
    members = crosswalk.groupBy(*node).agg(F.array_sort(F.collect_set("reporting_entity")).alias("inventories"))
    members = members.select(
        *node,
        "inventories",
        F.array_contains("inventories", baseline).alias("has_baseline"),
        (F.array_contains("inventories", baseline) & (F.size("inventories") > 1)).alias("has_comparison"),
    )
    level = F.when(F.col("subsector").isNull(), "sector").otherwise("subsector")
    winners = (
        crosswalk.withColumn("level", level)
        .groupBy("scheme", "level", "reporting_entity", "label")
        .agg(F.max_by(F.struct("parent_sector", "subsector"), F.struct("ord", "pos")).alias("node"))
        .select("scheme", "reporting_entity", "label", "node.parent_sector", "node.subsector")
    )
    counts = facts.groupBy("reporting_entity", F.col("original_inventory_sector").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    reached = (
        winners.join(counts, on=["reporting_entity", "label"])
        .groupBy(*node)
        .agg(F.sum("n").alias("fact_rows"))
    )
    cond = [members[c].eqNullSafe(reached[c]) for c in node]
    return members.join(reached, on=cond, how="left").select(
        *[members[c] for c in node],
        "inventories",
        "has_baseline",
        "has_comparison",
        F.coalesce(reached["fact_rows"], F.lit(0)).cast("long").alias("fact_rows"),
    )
