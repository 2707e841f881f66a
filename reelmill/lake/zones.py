"""Data lake zones: raw (a copy of the source files) and cleaned (the Parquet tables that reports read)."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from reelmill import schemas
from reelmill.functions.rows import named
from reelmill.ingest.cleaning import clean_movies, clean_reviews
from reelmill.ingest.intake import parse_lines
from reelmill.operators.combine import run_concurrently
from reelmill.operators.upserts import UpsertTable
from reelmill.schemas import UNDECLARED, with_undeclared
from reelmill.session import create_metrics_session
from reelmill.sources import files, folders
from reelmill.sources.tables import empty_table, overwrite_table

SOURCE_FORMATS = {
    "reviews": "json",
    "movies": "json",
    "movie_catalog": "csv",
    "critic_reviews": "csv",
}

CLEANED_SCHEMAS = {
    "reviews": schemas.CLEANED_REVIEWS,
    "movies": schemas.CLEANED_MOVIES,
    "movie_catalog": schemas.MOVIE_CATALOG,
}
DELIVERY_KEYS = {"reviews": ("movie_id", "user_id"), "movies": ("movie_id",)}


class UnfinishedDataset(RuntimeError):
    """Raised when a stage tries to read a missing or partially written dataset."""


def read_dataset(
    spark: SparkSession,
    name: str,
    path: str,
    keep_undeclared: bool = False,
    multi_line: bool = True,
    own: bool = False,
) -> DataFrame:
    """Read a dataset in its source format, returning the declared columns and optionally the `undeclared` column.

    JSON lines that are not exactly one object are dropped. `multi_line` and `own` are passed to `read_csv`.
    """
    declared_schema = schemas.TABLES[name]
    schema = with_undeclared(declared_schema) if keep_undeclared else declared_schema
    if SOURCE_FORMATS[name] == "json":
        records = parse_lines(
            files.read_lines(spark, path), declared_schema, keep_undeclared
        )
        return records.filter(~F.col("broken")).select(schema.names)
    df = files.read_csv(spark, path, multi_line=multi_line, own=own)
    if not df.columns:
        return empty_table(spark, schema)
    undeclared_cols = [
        column for column in df.columns if column not in declared_schema.names
    ]
    map_args = [
        expr for column in undeclared_cols for expr in (F.lit(column), named(column))
    ]
    undeclared_map = (
        F.create_map(*map_args)
        if undeclared_cols
        else F.lit(None).cast("map<string, string>")
    )
    return df.select(*declared_schema.names, undeclared_map.alias(UNDECLARED)).select(
        schema.names
    )


def write_dataset(df: DataFrame, name: str, path: str) -> None:
    """Overwrite a dataset's files in its source format."""
    write = (
        files.write_json_lines if SOURCE_FORMATS[name] == "json" else files.write_csv
    )
    write(df, path)


def source_paths(source_dir: str) -> dict[str, str]:
    """Map each dataset to its file or directory in `source_dir`, such as `reviews.json` or `movie_catalog.csv`."""
    return {
        name: f"{source_dir}/{name}.{extension}"
        for name, extension in SOURCE_FORMATS.items()
    }


@dataclass(frozen=True)
class _Zone:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a dataset's directory."""
        return f"{self.folder}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether a dataset has been fully written."""
        return folders.is_committed(self.spark, self.path(name))

    def _finished_path(self, name: str) -> str:
        if not self.holds(name):
            raise UnfinishedDataset(f"{self.path(name)} is missing or half written")
        return self.path(name)


@dataclass(frozen=True)
class RawZone(_Zone):
    """Landing zone with one directory per dataset, stored in its source format.

    Undeclared columns are always landed. Unless `declared_only` is set, they are also read and cleaned, and are
    included in the null checks. Disabling `multi_line` lets Spark split a large CSV source file across tasks, which
    is only safe if no quoted field contains a line break.
    """

    declared_only: bool = False
    multi_line: bool = True

    def land(self, sources: Mapping[str, str]) -> None:
        """Copy each dataset from its source path, overwriting the previous copy.

        JSON lines are copied verbatim, including malformed ones. CSV rows are written to files of bounded size.
        """
        folders.require_disjoint_paths(
            self.spark, sources.values(), map(self.path, sources)
        )

        def copy_dataset(name: str) -> None:
            if SOURCE_FORMATS[name] == "csv":
                df = files.read_csv(
                    self.spark, sources[name], multi_line=self.multi_line
                )
                files.write_csv(
                    df if df.columns else empty_table(self.spark, schemas.TABLES[name]),
                    self.path(name),
                )
            else:
                files.write_lines(
                    files.read_lines(self.spark, sources[name]), self.path(name)
                )
            if name == "reviews":
                self.undeclared_count(name)

        run_concurrently(self.spark, copy_dataset, sources)

    def read(self, name: str) -> DataFrame:
        """Read the records of a landed dataset."""
        return read_dataset(
            self.spark,
            name,
            self._finished_path(name),
            not self.declared_only,
            own=True,
        )

    def digest(self, name: str) -> str:
        """Return a fingerprint of this copy of a dataset, computed from its file listing without reading the data."""
        return folders.listing_digest(self.spark, self._finished_path(name))

    def broken_lines(self, name: str) -> DataFrame:
        """Return the `line_text` of a landed dataset's malformed JSON lines so they can be repaired."""
        lines = files.read_lines(self.spark, self._finished_path(name))
        return parse_lines(lines, StructType()).filter("broken").select("line_text")

    def undeclared_count(self, name: str) -> int:
        """Return the number of undeclared columns in a dataset, computed once and cached in a sidecar file."""
        if self.declared_only:
            return 0
        count_path = f"{self._finished_path(name)}/_undeclared_count"
        if not folders.read_metadata_file(self.spark, count_path):
            column_names = (
                self.read(name).select(F.explode(F.map_keys(UNDECLARED))).distinct()
            )
            folders.write_metadata_file(
                self.spark, count_path, str(column_names.count())
            )
        return int(folders.read_metadata_file(self.spark, count_path))


class CleanedZone(_Zone):
    """Zone with one Parquet table per dataset, so reports read only the columns they need."""

    def build(self, raw: RawZone, names: Collection[str] = CLEANED_SCHEMAS) -> None:
        """Rebuild cleaned tables from the raw zone, parsing the input and collecting its counts in a single pass."""
        folders.require_disjoint_paths(
            self.spark, map(raw.path, SOURCE_FORMATS), map(self.path, names)
        )
        raw = replace(raw, spark=create_metrics_session(self.spark))

        def build_table(name: str) -> None:
            observation = Observation()
            non_null_counts = (
                F.count(col).alias(col) for col in CLEANED_SCHEMAS[name].names
            )
            raw_digest = raw.digest(name)
            raw_df = raw.read(name).observe(
                observation, F.count("*").alias("rows"), *non_null_counts
            )
            self.load(
                name, raw_df, raw.undeclared_count(name) if name == "reviews" else 0
            )
            folders.write_metadata_file(
                self.spark,
                f"{self.path(name)}/_raw_counts",
                json.dumps(observation.get),
            )
            folders.write_metadata_file(
                self.spark, f"{self.path(name)}/_raw_files", raw_digest
            )

        run_concurrently(self.spark, build_table, names)

    def is_built_from(self, raw: RawZone, name: str) -> bool:
        """Return whether `build` created a table from the files currently in the raw zone."""
        return self.holds(name) and folders.read_metadata_file(
            self.spark, f"{self.path(name)}/_raw_files"
        ) == raw.digest(name)

    def raw_counts(self, name: str) -> dict[str, int]:
        """Return the input counts recorded by `build`: total `rows` and non-null values per declared column."""
        return json.loads(
            folders.read_metadata_file(
                self.spark, f"{self._finished_path(name)}/_raw_counts"
            )
        )

    def load(
        self, name: str, raw_df: DataFrame, undeclared_count: int = 0
    ) -> DataFrame:
        """Clean a dataset and overwrite its table, discarding any merged deliveries. Return the stored table."""
        cleaners = {
            "reviews": partial(clean_reviews, undeclared_count=undeclared_count),
            "movies": clean_movies,
        }
        return overwrite_table(
            cleaners[name](raw_df) if name in cleaners else raw_df, self.path(name)
        )

    def read(self, name: str, as_of: date | None = None) -> DataFrame:
        """Read a cleaned table, including `undeclared`, with all merged deliveries or only those through `as_of`."""
        schema = with_undeclared(CLEANED_SCHEMAS[name])
        if name in DELIVERY_KEYS:
            return (
                self.mergeable(name)
                .read(F.col("delivery_date") <= as_of if as_of else None)
                .select(schema.names)
            )
        return self.spark.read.schema(schema).parquet(self._finished_path(name))

    def mergeable(self, name: str) -> UpsertTable:
        """Open the reviews or movies table for upserts. For each key, the last line of the latest delivery wins."""
        version_cols = {"delivery_date": DateType(), "line_id": LongType()}
        schema = schemas.with_columns(
            with_undeclared(CLEANED_SCHEMAS[name]), **version_cols
        )
        return UpsertTable(
            self.spark,
            self._finished_path(name),
            schema,
            DELIVERY_KEYS[name],
            list(version_cols),
        )

    def fold_into(self, target: "CleanedZone") -> None:
        """Compact these tables and their merged deliveries into another zone. Run periodically to keep reads fast."""
        for name in CLEANED_SCHEMAS:
            if name in DELIVERY_KEYS:
                self.mergeable(name).fold_into(target.path(name))
            else:
                overwrite_table(self.read(name), target.path(name))
