"""Asset tables: per-asset yearly history and the world's largest assets.

The asset table is the largest input (one country alone holds about a
tenth of it).  Values are cleaned and truncated before any aggregation;
the per-asset windows are partitioned by asset, which spreads a hot
country's assets over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.functions import finite_or_zero, truncate_long

ASSET_KEY = ["iso3_country", "sector", "subsector", "asset_type", "asset_name", "asset_id"]
# Asset rows that one task groups or sorts; what it holds in memory follows from them.
ROWS_PER_TASK = 250_000


def enough_partitions(rows: DataFrame) -> list[int]:
    """What ``repartition`` takes before the columns, so that no task gets many more than ``ROWS_PER_TASK`` rows.

    That is a number that grows with ``rows``, or nothing where the session's
    number of shuffle partitions is enough; adaptive execution may then merge small ones.
    """
    needed = -(-rows.count() // ROWS_PER_TASK)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def _yearly(rows: DataFrame, measure: str, partitions: list[int]) -> DataFrame:
    """Sum per asset and year of the measure, each row first cleaned (non-finite to 0) and truncated.

    Rows are hash-partitioned by ``asset_id`` once; the yearly sums and every
    later per-asset window or aggregate run inside that partitioning, so the
    asset table is shuffled a single time (repeats are too rare for a
    map-side partial sum to pay for a second shuffle).
    """
    return (
        rows.repartition(*partitions, "asset_id")
        .groupBy(*ASSET_KEY, "year")
        .agg(F.sum(truncate_long(finite_or_zero(measure))).alias("value"))
    )


def asset_history(
    assets: DataFrame, year: int, measure: str = "emissions_quantity", country: str | None = None
) -> DataFrame:
    """Asset x year table of emissions (or the published difference) up to ``year``.

    ``sort_value`` is the asset's value in the latest year shown (``year``
    or the last year present, whichever is earlier); the table reads by it,
    descending, nulls last.  Assets without a name are left out.
    """
    if measure not in ("emissions_quantity", "emissions_quantity_diff"):
        raise ValueError(f"unknown measure {measure!r}")
    rows = assets.where((F.col("year") <= year) & F.col("asset_name").isNotNull())
    if country is not None:
        rows = rows.where(F.col("iso3_country") == country)
    shown = F.least(F.lit(year), rows.select(F.max("year")).scalar())
    partitions = enough_partitions(rows)
    per = _yearly(rows, measure, partitions)
    sort_value = F.max(F.when(F.col("year") == shown, F.col("value"))).over(Window.partitionBy(*ASSET_KEY))
    order = [F.desc_nulls_last("sort_value"), *ASSET_KEY, "year"]
    table = per.withColumn("sort_value", sort_value)
    return table.repartitionByRange(*partitions, *order).sortWithinPartitions(*order)


def top_assets(assets: DataFrame, year: int, rank_year: int, k: int = 500) -> DataFrame:
    """The world's ``k`` largest assets in ``rank_year``, numbered 1..k, with history to ``year``.

    One shuffle (by asset) builds a row per asset carrying its ranking value
    and its yearly history (one entry per year, so bounded by the time
    span); a distributed top-k keeps the ``k`` best, which are numbered and
    unfolded into one row per year -- no join back to the asset table.
    An asset without a row in the ranking year counts 0 there.
    """
    if rank_year > year:
        raise ValueError("the ranking year must not be after the history year")
    per_asset = _yearly(assets, "emissions_quantity", enough_partitions(assets)).groupBy(*ASSET_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("year") == rank_year, F.col("value"))), F.lit(0)).alias("rank_value"),
        F.collect_list(F.struct("year", "value")).alias("history"),
    )
    order = [F.desc("rank_value"), F.asc("asset_id")]
    top = per_asset.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    shown = F.filter("history", lambda h: h["year"] <= year)
    return top.select(F.col("rank").cast("int").alias("rank"), *ASSET_KEY, F.inline(shown)).select(
        "rank", *ASSET_KEY, "year", "value"
    )
