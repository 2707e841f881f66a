"""Builders for small input tables. Rows use default values for any fields a test does not override."""

import csv
import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.lake.zones import SOURCE_FORMATS
from reelmill.schemas import LINK, TABLES

FEED_START_TIME = datetime.datetime(2024, 1, 1)


def feed_time(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp `seconds` after the start of the test feed."""
    return FEED_START_TIME + datetime.timedelta(seconds=seconds)


def make_review(
    movie_id="m1", user_id="u1", rating="7", is_spoiler=False, **fields
) -> dict:
    defaults = {
        "review_date": "7 March 2019",
        "review_summary": "Fine.",
        "review_text": "A fine film.",
    }
    return (
        {
            "movie_id": movie_id,
            "user_id": user_id,
            "rating": rating,
            "is_spoiler": is_spoiler,
        }
        | defaults
        | fields
    )


def make_movie(
    movie_id="m1",
    genre=("Drama",),
    duration="1h 30min",
    rating="7.0",
    release_date="2019-03-01",
    **fields,
):
    attributes = {
        "genre": genre,
        "duration": duration,
        "rating": rating,
        "release_date": release_date,
    }
    return (
        {"movie_id": movie_id}
        | attributes
        | {"plot_summary": "Things happen."}
        | fields
    )


def make_title(link="m/a", movie_title="Alpha", **fields) -> dict:
    defaults = {
        "genres": "Drama",
        "directors": "Ana",
        "original_release_date": "2019-03-01",
        "runtime": "90",
    }
    return (
        {LINK: link, "movie_title": movie_title}
        | defaults
        | {"audience_rating": "70"}
        | fields
    )


def make_critic_review(
    link="m/a", critic_name="c1", review_type="Fresh", **fields
) -> dict:
    metadata = {
        LINK: link,
        "critic_name": critic_name,
        "top_critic": "True",
        "publisher_name": "p1",
    }
    defaults = {
        "review_score": "4",
        "review_date": "2019-03-07",
        "review_content": "Good.",
    }
    return metadata | {"review_type": review_type} | defaults | fields


def make_messages(
    timed_payloads: Iterable[tuple], partition: int = 0, first_offset: int = 0
) -> list[dict]:
    """Build messages from (seconds, payload) pairs in arrival order. Only dict payloads are JSON-encoded."""
    return [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": feed_time(seconds),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, (seconds, payload) in enumerate(timed_payloads, first_offset)
    ]


def make_delivered_line(line_id: int, record: dict | str, day: int = 1) -> dict:
    text = record if isinstance(record, str) else json.dumps(record)
    return {
        "line_id": line_id,
        "delivery_date": datetime.date(2024, 1, day),
        "line_text": text,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory. Unspecified tables are written empty."""
    for name in TABLES:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_rows(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a table in the data directory as a new Parquet file."""
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def write_source_files(base_dir: Path, **tables: list[dict]) -> str:
    """Write the four source datasets to a new directory as JSON Lines and CSV files, without using Spark."""
    source_dir = base_dir / "source"
    source_dir.mkdir()
    for name, file_format in SOURCE_FORMATS.items():
        rows = tables.get(name, [])
        with open(
            source_dir / f"{name}.{file_format}", "w", encoding="utf-8", newline=""
        ) as file:
            if file_format == "json":
                file.writelines(json.dumps(row) + "\n" for row in rows)
            else:
                header = list(rows[0]) if rows else TABLES[name].names
                csv.writer(file, lineterminator="\n").writerows(
                    [header, *(row.values() for row in rows)]
                )
    return str(source_dir)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing and committing the last batch, for every stream under `output_dir`."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
