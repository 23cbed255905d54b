"""Column expressions shared by the operators."""

from ghgspark.functions.columns import (
    finite_or_null,
    finite_or_zero,
    no_decimals,
    short_scale,
    sum_or_null,
    sum_or_zero,
    sum_strict,
    thousands,
    truncate_long,
)

__all__ = [
    "finite_or_null",
    "finite_or_zero",
    "no_decimals",
    "short_scale",
    "sum_or_null",
    "sum_or_zero",
    "sum_strict",
    "thousands",
    "truncate_long",
]
