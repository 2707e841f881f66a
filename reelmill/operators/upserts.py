"""A merge-on-read Parquet table whose upsert cost scales with the size of the change, not of the table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.operators.ranking import top_per_group
from reelmill.operators.skew import lookup_join
from reelmill.sources import folders
from reelmill.sources.tables import empty_table, overwrite_table


@dataclass(frozen=True)
class UpsertTable:
    """A bulk-loaded base table at `path`, with a change log in its `_upserts` subdirectory.

    For each key, the upserted row with the highest `version` is current and supersedes all base rows. Precedence
    depends only on row contents, so duplicate, out-of-order and partially written upserts are safe. Reloading the
    base table discards its upserts. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key unless those are newer."""
        if folders.exists(self.spark, self._part("folded")):
            version = F.struct(*self.version)
            base_versions = self._read_parts("folded").select(
                *self.key, version.alias("_folded")
            )
            joined = lookup_join(df, base_versions, self.key, "left")
            df = joined.filter(F.col("_folded").isNull() | (version > F.col("_folded")))
        df.select(*self.schema.names).write.parquet(
            self._part("changes"), mode="append"
        )

    def read(self, upsert_filter: Column | None = None) -> DataFrame:
        """Return the current snapshot, optionally applying only matching upserts.

        Rows that were never upserted have a null version.
        """
        upserts = self.upserted_rows(upsert_filter)
        latest_df = self._newest(upserts)
        if not folders.is_committed(self.spark, self.path):
            return latest_df
        base_df = self.spark.read.schema(self.schema).parquet(self.path)
        unchanged_df = lookup_join(
            base_df, upserts.select(*self.key).distinct(), self.key, "left_anti"
        )
        return latest_df.unionByName(unchanged_df)

    def upserted_rows(self, upsert_filter: Column | None = None) -> DataFrame:
        """Return the stored upserts, optionally filtered, including those superseded since the last compaction."""
        df = self._read_parts("changes", "spare")
        return df if upsert_filter is None else df.filter(upsert_filter)

    def compact(self, upsert_filter: Column | None = None) -> None:
        """Keep only the latest upsert per key, among those matching `upsert_filter` if given.

        Reads include the `spare` staging copy, so an interrupted compaction loses no data.
        """
        self._newest(self.upserted_rows(upsert_filter)).write.parquet(
            self._part("spare"), mode="append"
        )
        overwrite_table(self._read_parts("spare"), self._part("changes"))
        overwrite_table(empty_table(self.spark, self.schema), self._part("spare"))

    def fold_into(self, path: str) -> "UpsertTable":
        """Write the current snapshot to another path as a base table that can be read without a join.

        The new table records the row versions, so stale upserts that arrive late are still ignored.
        """
        folders.require_disjoint_paths(self.spark, [self.path], [path])
        target_table = replace(self, path=path)
        versioned_df = overwrite_table(self.read(), path).filter(
            F.col(self.version[0]).isNotNull()
        )
        overwrite_table(
            versioned_df.select(*self.key, *self.version), target_table._part("folded")
        )
        return target_table

    def _part(self, name: str) -> str:
        return f"{self.path}/_upserts/{name}"

    def _read_parts(self, *names: str) -> DataFrame:
        paths = [
            path for path in map(self._part, names) if folders.exists(self.spark, path)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_per_group(
            df, self.key, [F.desc(name) for name in self.version], 1, "_age"
        ).drop("_age")
