"""Numeric parsing and arithmetic helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.text import matches_pattern


def decimal_number(text: Column) -> Column:
    """Parse `7`, ` 7.5 ` or `-1e3` as a double; `N/A`, `7/10`, `6,5`, `NaN` and overflowing values return null."""
    is_simple_decimal = matches_pattern(text, r"[0-9]{1,18}+(?:\.[0-9]*+)?")
    is_numeric = matches_pattern(
        text, r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    )
    number = text.try_cast("double")
    return F.when(is_simple_decimal | (is_numeric & (F.abs(number) < math.inf)), number)


def whole_number(text: Column) -> Column:
    """Parse text as a long, truncating toward zero: `3.5` is 3 and `-1.5` is -1, but `3/5` and `B+` return null."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        matches_pattern(text, r"[+-]?[0-9]++(?:\.[0-9]*+)?"),
        integer_part.try_cast("long"),
    )


def ceil_to_multiple(number: Column, step: int) -> Column:
    """Round up to the nearest multiple of `step`."""
    return F.try_multiply(F.ceil(number / step), F.lit(step))


def share_of(condition: Column) -> Column:
    """Compute the fraction of rows in a group where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide the sums of two columns, returning null on division by zero. Used to merge pre-aggregated means."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))
