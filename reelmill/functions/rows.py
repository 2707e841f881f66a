"""Row-level column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across `columns`. Empty strings are not counted, nor is NaN (unlike in `dropna`)."""
    return sum((F.col(name).isNull().cast("int") for name in columns), F.lit(0))


def nulls_as_empty(columns: Sequence[str]) -> list[Column]:
    """Replace nulls in string columns with empty strings, preserving the column names."""
    return [F.coalesce(name, F.lit("")).alias(name) for name in columns]


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256, so that comparing rows shuffles 32 bytes instead of the full text.

    Each value is length-prefixed to distinguish nulls from empty strings and keep column boundaries unambiguous.
    """
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines the expression into every filter, which repeats expensive parsing.
    Spark does not push these filters through a generator, so exploding a one-element array acts as a barrier.
    """
    return F.explode(F.array(expression))
