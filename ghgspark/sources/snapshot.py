"""Country-sector snapshot releases: one file per gas and release date.

Release files, or folders of part files, are named like
``<prefix>['co2']_20241103.csv``; the gas and the release date come from the
name on ingest and become the partition columns of the snapshot table, so a
later selection of one gas and release prunes every other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgspark.sources.schemas import SECTOR_SNAPSHOT, SNAPSHOT_NUMERIC

# gas in ['...'], then an underscore and the release date YYYYMMDD; a part file may follow.
RELEASE_FILE_PATTERN = r"\['([^']+)'\]_([0-9]{8})\.[A-Za-z]+(/[^/]+)?$"

FILE_COLUMNS = T.StructType([f for f in SECTOR_SNAPSHOT.fields if f.name not in ("snapshot", "gas")])


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in the numeric snapshot columns becomes null; strings are unchanged."""
    return df.select(
        *[
            F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c in SNAPSHOT_NUMERIC else F.col(c)
            for c in df.columns
        ]
    )


def read_release_files(spark: SparkSession, path: str) -> DataFrame:
    """Read release CSV files, taking gas and release date from each file's name.

    A release may also be a folder of part files that has such a name.
    File names arrive URL-encoded (``%5B`` for ``[``) and are decoded first.
    Files whose names do not follow the pattern get null gas and snapshot
    and are rejected by :func:`load_release`.
    """
    raw = spark.read.schema(FILE_COLUMNS).csv(path, header=True, recursiveFileLookup=True)
    name = F.url_decode(F.col("_metadata.file_path"))
    with_names = raw.select(
        F.regexp_extract(name, RELEASE_FILE_PATTERN, 2).alias("snapshot"),
        F.regexp_extract(name, RELEASE_FILE_PATTERN, 1).alias("gas"),
        *FILE_COLUMNS.fieldNames(),
    )
    return nan_to_null(
        with_names.select(
            F.nullif("snapshot", F.lit("")).alias("snapshot"),
            F.nullif("gas", F.lit("")).alias("gas"),
            *FILE_COLUMNS.fieldNames(),
        )
    )


def write_snapshot_table(df: DataFrame, path: str) -> None:
    """Write snapshot rows as Parquet partitioned by gas and release."""
    df.hint("rebalance", "gas", "snapshot").write.mode("overwrite").partitionBy("gas", "snapshot").parquet(path)


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table in the declared column order."""
    return spark.read.schema(SECTOR_SNAPSHOT).parquet(path).select(*SECTOR_SNAPSHOT.fieldNames())


def resolve_release(table: DataFrame, gas: str, release: str | None = None) -> str:
    """The release to load for ``gas``: the given one if present, else the newest.

    An unknown gas, or a release absent for it, is an error.  The check is a
    one-row aggregate over the partition columns.
    """
    stats = table.where(F.col("gas") == gas).agg(
        F.max("snapshot").alias("newest"),
        F.max(F.col("snapshot") == F.lit(release)).alias("present") if release is not None else F.lit(None),
    ).first()
    if stats is None or stats["newest"] is None:
        raise ValueError(f"no snapshot release for gas {gas!r}")
    if release is None:
        return stats["newest"]
    if not stats["present"]:
        raise ValueError(f"release {release!r} is not available for gas {gas!r}")
    return release


def load_release(table: DataFrame, gas: str = "co2e_100yr", release: str | None = None) -> DataFrame:
    """Every row of one gas and one release (default: the newest for that gas)."""
    chosen = resolve_release(table, gas, release)
    rows = table.where((F.col("gas") == gas) & (F.col("snapshot") == chosen))
    return nan_to_null(rows.select(*SECTOR_SNAPSHOT.fieldNames()))
