"""Lossless readers and writers for JSON Lines files and CSV files with headers."""

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reelmill.sources.folders import first_line_and_size, overwrite_writer
from reelmill.sources.tables import empty_table, stream_path

# RFC 4180 quoting: a quote is escaped by doubling it, and backslash and NUL are ordinary characters.
CSV_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Each CSV file is read by a single task, so cap the number of rows written per file.
CSV_ROWS_PER_FILE = 250_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `line_text` column, splitting lines on LF only."""
    return spark.read.text(path, lineSep="\n").toDF("line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite a text dataset with the values of `line_text`."""
    overwrite_writer(lines.select("line_text")).text(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `write_json_lines`. For external files, use `parse_lines`, which flags malformed lines."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines dataset."""
    overwrite_writer(rows).json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    own: bool = False,
) -> DataFrame:
    """Read CSV files with headers as strings, treating empty fields as null.

    Without a schema, column names come from each file's header. With one, a mismatched header raises an error
    rather than loading values into the wrong columns. Each file's line separator is detected from its header, which
    preserves line breaks in quoted fields. Set `own` for files written by `write_csv` to inspect only the first.

    `multi_line` allows quoted line breaks but makes files unsplittable, so rows are rebalanced across tasks right
    after a large file is read. Disable it for very large files that have no multiline fields.
    """

    def read_group(paths: list[str], header: bytes) -> DataFrame:
        reader = spark.read.options(**_csv_options(header, multi_line))
        if schema:
            return reader.csv(paths, schema=schema)
        column_names = next(csv.reader([header.decode("utf-8-sig", "replace")]))
        header_schema = StructType(
            [StructField(name, StringType()) for name in column_names]
        )
        return reader.csv(paths, schema=header_schema, enforceSchema=True)

    paths_by_header, max_file_size = _group_csv_files_by_header(
        spark, path, 1 if own else None
    )
    if not paths_by_header:
        return empty_table(spark, schema or StructType())
    dfs = [
        read_group([path] if own else paths, header)
        for header, paths in paths_by_header.items()
    ]
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.hint("rebalance")
        if multi_line and max_file_size > max_partition_bytes
        else df
    )


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with headers as a stream, picking up new files as they arrive.

    If all files present at startup use CRLF line endings, later files must too.
    """
    headers, _ = _group_csv_files_by_header(spark, path)
    is_crlf = bool(headers) and all(header.endswith(b"\r\n") for header in headers)
    options = _csv_options(b"\r\n" if is_crlf else b"", multi_line)
    return spark.readStream.options(**options).csv(
        stream_path(spark, path), schema=schema
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset with headers, preserving whitespace. Nulls and empty strings become empty fields."""
    overwrite_writer(rows).options(
        **CSV_QUOTING, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(
        path,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _group_csv_files_by_header(
    spark: SparkSession, path: str, limit: int | None = None
) -> tuple[dict[bytes, list[str]], int]:
    """Return file paths grouped by header line and the largest file size, inspecting at most `limit` files."""
    uris = sorted(spark.read.text(path).inputFiles())[:limit]
    paths_by_header = defaultdict(list)
    max_file_size = 0
    with ThreadPoolExecutor() as pool:
        for uri, (header, size) in zip(
            uris, pool.map(partial(first_line_and_size, spark), uris)
        ):
            if header:
                paths_by_header[header].append(
                    re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))
                )
            max_file_size = max(max_file_size, size)
    return paths_by_header, max_file_size


def _csv_options(header: bytes, multi_line: bool) -> dict:
    options = {
        **CSV_QUOTING,
        "header": True,
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    line_sep = header[len(header.rstrip(b"\r\n")) :].decode()
    return options | {"lineSep": line_sep} if multi_line and line_sep else options
