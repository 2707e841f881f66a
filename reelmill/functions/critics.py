"""Column expressions for critic reviews: verdicts, the top-critic flag and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.text import matches_pattern, is_blank, strip

# Verdict and top-critic flag values, exactly as they appear in the source data.
FRESH, ROTTEN = "Fresh", "Rotten"
TOP, NOT_TOP = "True", "False"

# Letter grades from worst to best, mapped to evenly spaced scores from 0 to 1.
GRADES = ("F", "D-", "D", "D+", "C-", "C", "C+", "B-", "B", "B+", "A-", "A", "A+")

_NUMBER = r"[0-9]++(?:\.[0-9]++)?"


def is_fresh() -> Column:
    """Check whether the review is favorable."""
    return F.col("review_type") == FRESH


def is_rotten() -> Column:
    """Check whether the review is unfavorable."""
    return F.col("review_type") == ROTTEN


def has_verdict() -> Column:
    """Check whether the review has a Fresh or Rotten verdict."""
    return F.col("review_type").isin(FRESH, ROTTEN)


def is_top_critic() -> Column:
    """Check whether the review is flagged as written by a top critic."""
    return F.col("top_critic") == TOP


def unit_score(score: Column) -> Column:
    """Normalize a fraction (`3.5/5`) or letter grade (`B+`) to [0, 1]; return null for anything else."""
    return F.coalesce(_normalize_fraction(score), _normalize_grade(score))


def score_kind(score: Column) -> Column:
    """Classify a score as `missing`, `fraction`, `number` (whose scale is unknown), `grade` or `unreadable`."""
    return (
        F.when(is_blank(score), "missing")
        .when(_normalize_fraction(score).isNotNull(), "fraction")
        .when(matches_pattern(score, _NUMBER), "number")
        .when(_normalize_grade(score).isNotNull(), "grade")
        .otherwise("unreadable")
    )


def _normalize_fraction(score: Column) -> Column:
    points, scale = (
        F.substring_index(score, "/", index).try_cast("double") for index in (1, -1)
    )
    return F.when(
        matches_pattern(score, rf"{_NUMBER} */ *{_NUMBER}") & (points <= scale),
        F.try_divide(points, scale),
    )


def _normalize_grade(score: Column) -> Column:
    position = F.find_in_set(
        F.translate(strip(score), "abcdf", "ABCDF"), F.lit(",".join(GRADES))
    )
    return F.when(position > 0, (position - 1) / (len(GRADES) - 1))
