"""Serialize and deserialize critic review messages, in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.numbers import whole_number
from reelmill.functions.rows import nulls_as_empty
from reelmill.operators.records import parse_json
from reelmill.schemas import CRITIC_REVIEWS


def encode(critic_reviews: DataFrame) -> DataFrame:
    """Serialize each review's eight fields into a JSON `payload`, encoding nulls as empty strings to match CSV."""
    return critic_reviews.select(
        F.to_json(F.struct(nulls_as_empty(CRITIC_REVIEWS.names))).alias("payload")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON payload, adding its eight fields as strings and a `broken` flag for malformed messages."""
    return parse_json(messages, "payload", CRITIC_REVIEWS)


def decode(messages: DataFrame) -> DataFrame:
    """Replace the payload with its fields, parsing the score as an integer. Malformed messages get null fields."""
    return (
        parse_messages(messages)
        .withColumn("review_score", whole_number(F.col("review_score")))
        .drop("payload", "broken")
    )


def extract_valid_reviews(messages: DataFrame) -> DataFrame:
    """Return the partition, offset and string fields of valid messages.

    Nulls are normalized to empty strings because producers use either for a missing value.
    """
    valid_df = parse_messages(messages).filter(~F.col("broken"))
    return valid_df.select(
        "msg_partition", "msg_offset", *nulls_as_empty(CRITIC_REVIEWS.names)
    )


def recover_malformed_messages(messages: DataFrame) -> DataFrame:
    r"""Convert escapes like `\xa0` in malformed messages to JSON escapes, and return the records that then parse.

    These escapes come from producers that print a Python dict. Escaped backslashes are converted first, so that a
    following `x` is not mistaken for a hex escape. The message archive's quarantine can be passed in directly.
    """
    payload = F.replace(F.col("payload").cast("string"), F.lit(r"\\"), F.lit(r"\u005c"))
    repaired_payload = F.replace(payload, F.lit(r"\x"), F.lit(r"\u00"))
    reparsed_df = parse_messages(
        messages.filter(payload.contains(r"\x")).withColumn("payload", repaired_payload)
    )
    return reparsed_df.filter(~F.col("broken")).drop("payload", "broken")
