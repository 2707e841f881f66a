"""Parsers for movie durations such as `2h 22min`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.numbers import decimal_number
from reelmill.functions.text import WHITESPACE

_HOURS_OR_MINUTES = r"(?i)\A(?=.)(?:([0-9]{1,4})h)?(?:([0-9]{1,4})min)?\z"


def split_duration_strict(duration: Column) -> tuple[Column, Column]:
    """Extract hours (text before the first `h`) and minutes (second space-delimited token before the first `min`)."""
    return F.substring_index(duration, "h", 1), F.get(
        F.split(F.substring_index(duration, "min", 1), " "), 1
    )


def strict_minutes(duration: Column) -> Column:
    """Parse hours and minutes separated by one space into total minutes; `2h`, `45min` and `2h22min` return null."""
    hours, minutes = split_duration_strict(duration)
    return decimal_number(hours) * 60 + decimal_number(minutes)


def lenient_minutes(duration: Column) -> Column:
    """Parse hours, minutes or both into total minutes, ignoring case and whitespace."""
    normalized = F.translate(duration, WHITESPACE, "")
    hours, minutes = (
        F.coalesce(
            F.regexp_extract(normalized, _HOURS_OR_MINUTES, group).try_cast("int"),
            F.lit(0),
        )
        for group in (1, 2)
    )
    return F.when(normalized.rlike(_HOURS_OR_MINUTES), hours * 60 + minutes)
