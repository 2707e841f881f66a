"""String trimming, pattern matching and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
_PADDING = r"[ \t\r\n]*+"


def strip(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.btrim(text, F.lit(WHITESPACE))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches a regular expression, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{_PADDING}(?:{pattern}){_PADDING}\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | matches_pattern(text, "")


def comma_list(text: Column) -> Column:
    """Split comma-separated text into an array of distinct, trimmed, non-empty values."""
    return F.array_distinct(
        F.array_remove(F.transform(F.split(text, ","), lambda entry: F.trim(entry)), "")
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (runs of Unicode letters), preserving their order.

    Lowercasing follows extraction because it can produce combining marks, which would otherwise split a word.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def word_pairs(tokens: Column) -> Column:
    """Build space-separated bigrams from an array of tokens."""
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
