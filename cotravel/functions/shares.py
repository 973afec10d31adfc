"""Ratio and count expressions that must be exact at threshold boundaries."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    """Return whether ``numerator / denominator >= min_ratio``, using integer arithmetic."""
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def count_possible_pairs(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` items."""
    return F.shiftright(size * (size - 1), 1)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``; 0 if no rows in the group match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )
