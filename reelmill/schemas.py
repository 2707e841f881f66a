"""Explicit schemas for all inputs, so that no job needs an extra scan for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given column types. Existing columns keep their order; new ones go last."""
    return _build_schema(**{field.name: field.dataType for field in schema} | columns)


REVIEWS = _build_schema(
    movie_id=_TEXT,
    user_id=_TEXT,
    rating=_TEXT,
    is_spoiler=BooleanType(),
    review_date=_TEXT,
    review_summary=_TEXT,
    review_text=_TEXT,
)
MOVIES = _build_schema(
    movie_id=_TEXT,
    genre=ArrayType(_TEXT),
    duration=_TEXT,
    rating=_TEXT,
    release_date=_TEXT,
    plot_summary=_TEXT,
)
MOVIE_CATALOG = _build_schema(
    rotten_tomatoes_link=_TEXT,
    movie_title=_TEXT,
    genres=_TEXT,
    directors=_TEXT,
    original_release_date=_TEXT,
    runtime=_TEXT,
    audience_rating=_TEXT,
)
CRITIC_REVIEWS = _build_schema(
    rotten_tomatoes_link=_TEXT,
    critic_name=_TEXT,
    top_critic=_TEXT,
    publisher_name=_TEXT,
    review_type=_TEXT,
    review_score=_TEXT,
    review_date=_TEXT,
    review_content=_TEXT,
)
MESSAGES = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    payload=BinaryType(),
)
DELIVERED_LINES = _build_schema(
    line_id=LongType(), delivery_date=DateType(), line_text=_TEXT
)
DELIVERED_FILES = _build_schema(
    file_id=LongType(), delivery_date=DateType(), file_text=_TEXT
)

CLEANED_REVIEWS = with_columns(REVIEWS, is_spoiler=IntegerType())
CLEANED_MOVIES = with_columns(MOVIES, rating=DoubleType())

TABLES = {
    "reviews": REVIEWS,
    "movies": MOVIES,
    "movie_catalog": MOVIE_CATALOG,
    "critic_reviews": CRITIC_REVIEWS,
    "critic_messages": MESSAGES,
    "review_lines": DELIVERED_LINES,
    "movie_lines": DELIVERED_LINES,
    "critic_files": DELIVERED_FILES,
}

# Join key that identifies a title in the catalog and in critic reviews.
LINK = "rotten_tomatoes_link"

# Rescued data column: maps each field outside the declared schema to its raw JSON or CSV text.
# Unlike extra columns, a map is case-sensitive (`Rating` vs. `rating`) and allows mixed types for one field.
UNDECLARED = "undeclared"


def with_undeclared(schema: StructType) -> StructType:
    """Return `schema` with the map column for undeclared fields appended."""
    return with_columns(schema, **{UNDECLARED: MapType(_TEXT, _TEXT)})
