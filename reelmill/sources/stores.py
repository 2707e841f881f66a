"""Storage backends for report tables: a folder of Parquet tables or a dashboard's JDBC database."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.session import cached
from reelmill.sources import folders
from reelmill.sources.tables import BATCH_ID, empty_table, overwrite_table


class Store(ABC):
    """A collection of named tables that are either fully overwritten or appended to in numbered batches."""

    # Whether a table is read by multiple tasks in parallel.
    reads_in_parallel = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""

    @abstractmethod
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass `schema` to skip schema inference."""

    @abstractmethod
    def holds(self, name: str) -> bool:
        """Return whether a table written by `replace` exists and is fully committed."""

    @abstractmethod
    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, retire: int | None = None
    ) -> None:
        """Append rows tagged with `batch_id`. Rewriting a batch overwrites it, so replays are idempotent.

        `retire` is the ID of an older batch to supersede. Its rows are deleted only once the new ones are committed.
        """

    @abstractmethod
    def last_batch_id(self, name: str) -> int | None:
        """Return the ID of the latest committed batch, even if it is empty, or None if there are no batches."""

    def read_batch(
        self, name: str, batch_id: int, schema: StructType | None = None
    ) -> DataFrame:
        """Read one batch, without the batch ID column."""
        return self.read(name).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def read_last_batch(self, name: str, schema: StructType) -> DataFrame:
        """Read the latest batch. For a snapshot table, this is the current report."""
        batch_id = self.last_batch_id(name)
        return (
            empty_table(self.spark, schema)
            if batch_id is None
            else self.read_batch(name, batch_id, schema)
        )

    def read_all_batches(self, name: str, schema: StructType) -> DataFrame:
        """Read all batches, without the batch ID column."""
        if self.last_batch_id(name) is None:
            return empty_table(self.spark, schema)
        return self.read(name, schema).drop(BATCH_ID)


class FolderStore(Store):
    """Stores each table as a Parquet folder with one partition per batch."""

    reads_in_parallel = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{self.folder}/{name}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(
            f"{self.folder}/{name}", format="parquet", schema=schema
        )

    def holds(self, name: str) -> bool:
        return folders.is_committed(self.spark, f"{self.folder}/{name}")

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, retire: int | None = None
    ) -> None:
        if retire is not None and self.holds(f"{name}/{BATCH_ID}={batch_id}"):
            # This replay will overwrite the only snapshot, so back it up to the retired batch's partition first.
            self.append_batch(name, self.read_batch(name, batch_id), retire)
        folders.overwrite_writer(df).parquet(
            f"{self.folder}/{name}/{BATCH_ID}={batch_id}"
        )
        if retire is not None and self.holds(f"{name}/{BATCH_ID}={retire}"):
            self.append_batch(name, empty_table(self.spark, df.schema), retire)

    def read_batch(
        self, name: str, batch_id: int, schema: StructType | None = None
    ) -> DataFrame:
        return self.read(f"{name}/{BATCH_ID}={batch_id}", schema)

    def last_batch_id(self, name: str) -> int | None:
        path = f"{self.folder}/{name}"
        prefix = f"{BATCH_ID}="
        entries = folders.list_child_names(self.spark, path)
        batch_ids = sorted(
            (
                int(entry.removeprefix(prefix))
                for entry in entries
                if entry.startswith(prefix)
            ),
            reverse=True,
        )
        return next(
            (
                batch
                for batch in batch_ids
                if folders.is_committed(self.spark, f"{path}/{prefix}{batch}")
            ),
            None,
        )


class JdbcStore(Store):
    """Stores tables in PostgreSQL or another database that supports ANSI identifier quoting.

    `options` are Spark's JDBC options, including credentials. Executors write only to staging tables; once validated,
    the staged rows are copied to the target in one transaction. Batches for all tables are logged in `report_batches`.
    """

    BATCH_LOG = "report_batches"
    DEFAULT_OPTIONS = {
        "numPartitions": "16",
        "batchsize": "10000",
        "fetchsize": "10000",
    }

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.url = url
        self.options = {**self.DEFAULT_OPTIONS, **(options or {})}
        # Creating the batch log up front also fails fast on bad connection settings, before any long job runs.
        empty_log_df = spark.range(0).select(
            F.lit("").alias("report"), F.col("id").alias(BATCH_ID)
        )
        self._write(
            self.BATCH_LOG,
            empty_log_df,
            "append",
            createTableColumnTypes="report VARCHAR(256)",
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        table = self._table(name)
        staged_df = self._load_exactly(f"{table}_staging", df)
        create_sql = (
            f"CREATE TABLE {table} AS SELECT * FROM {table}_staging WITH NO DATA"
        )
        if not self.holds(name):
            setup_statements = [create_sql]
        elif self._read(table).dtypes == staged_df.dtypes:
            setup_statements = [f"DELETE FROM {table}"]
        else:
            setup_statements = [f"DROP TABLE {table}", create_sql]
        self._run_transaction(
            *setup_statements, f"INSERT INTO {table} SELECT * FROM {table}_staging"
        )
        return self._read(table)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self._read(self._table(name))

    def holds(self, name: str) -> bool:
        try:
            self.read(name)
        except (AnalysisException, Py4JJavaError):
            return False
        return True

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, retire: int | None = None
    ) -> None:
        table = self._table(name)
        batch_df = df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        staged_df = self._load_exactly(f"{table}_staging", batch_df)
        self._write(table, empty_table(self.spark, staged_df.schema), "append")
        self._run_transaction(
            f'DELETE FROM {table} WHERE "{BATCH_ID}" IN ({batch_id:d}, {batch_id if retire is None else retire:d})',
            f"INSERT INTO {table} SELECT * FROM {table}_staging",
            f"""DELETE FROM {self.BATCH_LOG} WHERE "report" = '{table}' AND "{BATCH_ID}" = {batch_id:d}""",
            f"INSERT INTO {self.BATCH_LOG} VALUES ('{table}', {batch_id:d})",
        )

    def last_batch_id(self, name: str) -> int | None:
        return (
            self._read(self.BATCH_LOG)
            .filter(F.col("report") == self._table(name))
            .agg(F.max(BATCH_ID))
            .first()[0]
        )

    @staticmethod
    def _table(name: str) -> str:
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"Not a plain table name: {name!r}")
        return name

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.options)

    def _write(self, table: str, df: DataFrame, mode: str, **options: str) -> None:
        df.write.jdbc(self.url, table, mode=mode, properties=self.options | options)

    def _load_exactly(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and validate its row count, since a task retried after committing inserts duplicates.

        The DataFrame is cached first so that the JDBC connection limit does not reduce upstream parallelism.
        """
        with cached(df) as cached_df:
            expected_count = cached_df.count()
            self._write(table, cached_df, "overwrite")
        actual_count = self._read(
            f"(SELECT count(*) AS n FROM {table}) counted"
        ).first()[0]
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} received {actual_count} rows instead of {expected_count}; run the job again."
            )
        return self._read(table)

    def _run_transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


class RenamingStore(Store):
    """Wraps another store, mapping table and column names to those that existing dashboards expect.

    `tables` maps report names to table names, and `columns` maps report names to column renames. Unmapped names
    are unchanged. Jobs read and write using their original names.
    """

    def __init__(
        self,
        target: Store,
        tables: Mapping[str, str],
        columns: Mapping[str, Mapping[str, str]],
    ):
        super().__init__(target.spark)
        self.target = target
        self.tables = tables
        self.columns = columns
        self.reads_in_parallel = target.reads_in_parallel

    def table(self, name: str) -> str:
        """Return a report's table name in the target store."""
        return self.tables.get(name, name)

    def stored_schema(self, name: str, schema: StructType | None) -> StructType | None:
        """Return a report's schema with the target store's column names."""
        return schema and self._forth(name, empty_table(self.spark, schema)).schema

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self._back(
            name, self.target.replace(self.table(name), self._forth(name, df))
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self._back(
            name, self.target.read(self.table(name), self.stored_schema(name, schema))
        )

    def read_batch(
        self, name: str, batch_id: int, schema: StructType | None = None
    ) -> DataFrame:
        return self._back(
            name,
            self.target.read_batch(
                self.table(name), batch_id, self.stored_schema(name, schema)
            ),
        )

    def holds(self, name: str) -> bool:
        return self.target.holds(self.table(name))

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, retire: int | None = None
    ) -> None:
        self.target.append_batch(
            self.table(name), self._forth(name, df), batch_id, retire
        )

    def last_batch_id(self, name: str) -> int | None:
        return self.target.last_batch_id(self.table(name))

    def _forth(self, name: str, df: DataFrame) -> DataFrame:
        return df.toDF(
            *(self.columns.get(name, {}).get(column, column) for column in df.columns)
        )

    def _back(self, name: str, df: DataFrame) -> DataFrame:
        reverse_mapping = {
            stored_name: column
            for column, stored_name in self.columns.get(name, {}).items()
        }
        return df.toDF(*(reverse_mapping.get(column, column) for column in df.columns))


def open_store(
    spark: SparkSession, target: str | None, options: Mapping[str, str] | None = None
) -> Store:
    """Open the store at a `jdbc:` URL or folder path, defaulting to a scratch folder."""
    if target and target.startswith("jdbc:"):
        return JdbcStore(spark, target, options)
    return FolderStore(spark, folders.resolve_output_folder(spark, target))
