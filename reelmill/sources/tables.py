"""Parquet table I/O. Each input table is a file or folder named `<name>.parquet` in the data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.functions.rows import named
from reelmill.schemas import TABLES
from reelmill.sources import folders

# Column identifying the streaming or incremental batch that wrote a row.
BATCH_ID = "batch_id"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    return spark.readStream.schema(TABLES[name]).parquet(
        stream_path(spark, f"{data_dir}/{name}.parquet")
    )


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, since file streams require a folder or glob."""
    if not folders.is_file(spark, path):
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table at the path and return a DataFrame that reads it back."""
    folders.overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def overwrite_batch(
    df: DataFrame, path: str, partition_col: str, batch_id: int
) -> None:
    """Write a batch to a partitioned table, subpartitioned by batch ID. A replay overwrites only its own partitions."""
    writer = df.withColumn(BATCH_ID, F.lit(batch_id)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=[partition_col, BATCH_ID])


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable[int],
) -> DataFrame:
    """Read the given partitions without listing the rest of the table. Missing partitions are skipped."""
    paths = [
        folder
        for value in values
        if folders.exists(spark, folder := f"{path}/{partition_col}={value}")
    ]
    return (
        spark.read.schema(schema).option("basePath", path).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, as a placeholder for output that has not been written yet."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
