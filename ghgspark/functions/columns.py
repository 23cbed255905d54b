"""Null rules, numeric clean-up and number labels as JVM-side column expressions.

Inventories disagree on what a missing value means, so three sums exist:

* ``sum_or_null``  – nulls skipped, a group of only nulls stays null (annual
  series, reconciled totals);
* ``sum_or_zero``  – nulls skipped, a group of only nulls gives 0 (comparison
  tables and dashboard panels);
* ``sum_strict``   – any null makes the sum null (strict reconciliation years).

All of them are plain aggregate expressions, so they take part in Spark's
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_null(c: ColumnOrName) -> Column:
    """Sum of the non-null values; null when every value is null."""
    return F.sum(_col(c))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum of the non-null values; 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def sum_strict(c: ColumnOrName, strict: ColumnOrName) -> Column:
    """Sum that turns null when ``strict`` holds and any input value is null.

    ``strict`` must be constant within the group (it is part of the key or
    computed per group).  Outside strict groups nulls are skipped.
    """
    v = _col(c)
    return F.when(F.max(_col(strict)) & (F.count(F.lit(1)) > F.count(v)), F.lit(None).cast("double")).otherwise(
        F.sum(v)
    )


def finite_or_null(c: ColumnOrName) -> Column:
    """NaN and the infinities become null; other values pass unchanged."""
    v = _col(c)
    return F.when(F.isnan(v) | v.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(v)


def finite_or_zero(c: ColumnOrName) -> Column:
    """Null, NaN and the infinities become 0."""
    return F.coalesce(finite_or_null(c), F.lit(0.0))


def truncate_long(c: ColumnOrName) -> Column:
    """Truncate toward zero to a 64-bit integer (null stays null)."""
    return _col(c).cast("long")


def thousands(c: ColumnOrName, decimals: int) -> Column:
    """Fixed decimals with ',' thousands separators, rounding half to even."""
    return F.format_number(_col(c), decimals)


def no_decimals(c: ColumnOrName, decimals: int) -> Column:
    """Fixed decimals without separators, rounding half to even."""
    return F.regexp_replace(F.format_number(_col(c), decimals), ",", "")


def short_scale(c: ColumnOrName) -> Column:
    """Short-scale label: 1.2G, 3.4M, 56K or 789.

    Values of at least 1e9 are shown in G and of at least 1e6 in M with one
    decimal, of at least 1e3 in K with none, all with ',' thousands separators.
    Smaller values, all negatives included, are shown whole without separators.
    """
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= 1e9, F.concat(F.format_number(v / 1e9, 1), F.lit("G")))
        .when(v >= 1e6, F.concat(F.format_number(v / 1e6, 1), F.lit("M")))
        .when(v >= 1e3, F.concat(F.format_number(v / 1e3, 0), F.lit("K")))
        .otherwise(no_decimals(v, 0))
    )
