"""Ingest delivered JSON lines and CSV files, parsing them once and quarantining invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.functions.text import is_blank
from reelmill.operators.records import parse_csv_files, parse_json
from reelmill.schemas import CRITIC_REVIEWS
from reelmill.sources.tables import overwrite_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def parse_lines(
    lines: DataFrame, schema: StructType, undeclared: bool = False
) -> DataFrame:
    """Parse non-blank JSON lines, adding the fields of `schema` and a `broken` flag for malformed records."""
    text = F.col("line_text")
    # The first-byte check short-circuits for nearly every line, which avoids decoding the full text for the regex.
    return parse_json(
        lines.filter(text.startswith("{") | ~is_blank(text)),
        "line_text",
        schema,
        undeclared,
    )


def parse_critic_files(files: DataFrame) -> DataFrame:
    """Parse delivered CSV files into one row per record; `ragged` flags records with the wrong field count."""
    records = parse_csv_files(files, "file_text", CRITIC_REVIEWS)
    return records.withColumn("ragged", F.col("field_count") != len(CRITIC_REVIEWS))


def with_status(records: DataFrame, is_invalid: Column, original: str) -> DataFrame:
    """Mark each record as accepted or quarantined, and set the `original` column to null for accepted records."""
    status = F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED)
    return records.withColumns(
        {"status": status, original: F.when(is_invalid, F.col(original))}
    )


def write_with_quarantine(
    records: DataFrame, is_invalid: Column, original: str, path: str
) -> DataFrame:
    """Replace the folders `status=accepted` and `status=quarantined` in one pass, and return both as stored."""
    return overwrite_table(
        with_status(records, is_invalid, original), path, partition_by=["status"]
    )
