"""Utilities for Hadoop-compatible file systems, and scratch folders shared by all executors."""

import hashlib
import itertools
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reelmill.session import is_local, setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class OverlappingPaths(ValueError):
    """Raised when a job would overwrite its own input."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites a whole folder and writes a `_SUCCESS` marker, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to the folder completed successfully."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is inside an input path. Spark would clear it before reading."""
    path_lists = (
        [f"{qualify_path(spark, path)}/" for path in paths]
        for paths in (inputs, outputs)
    )
    for input_path, output_path in itertools.product(*path_lists):
        if input_path.startswith(output_path) or output_path.startswith(input_path):
            raise OverlappingPaths(
                f"{output_path} cannot be replaced while {input_path} is read from"
            )


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small metadata file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line_and_size(
    spark: SparkSession, uri: str, max_bytes: int = 65_536
) -> tuple[bytes, int]:
    """Return the first line (with its line ending) and the size of a file listed by `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    stream = file_system.open(hadoop_path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    try:
        if codec := codecs.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        head = bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()
    return (
        b"".join(head.lstrip(b"\r\n").splitlines(keepends=True)[:1]),
        file_system.getFileStatus(hadoop_path).getLen(),
    )


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small metadata file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def listing_digest(spark: SparkSession, folder: str) -> str:
    """Hash the path, size and modification time of each folder entry to detect additions, deletions and updates."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    entries = sorted(
        (entry.getPath().toString(), entry.getLen(), entry.getModificationTime())
        for entry in statuses
    )
    return hashlib.sha256(repr(entries).encode()).hexdigest()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder (`spark.checkpoint.dir`). Only local sessions default to a temp folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder under the checkpoint root. It is deleted when the application exits."""
    folder = f"{get_checkpoint_root(spark).rstrip('/')}/reelmill-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark)


def materialize(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write a DataFrame to a shared scratch table to truncate lineage and avoid recomputation after executor loss.

    The table is read back with the DataFrame's schema, or with `schema`, which must have the same physical layout.
    It is kept until the application exits, so use `Scratch` for intermediate tables.
    """
    return _write_and_read_back(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", schema
    )


def _write_and_read_back(
    df: DataFrame, path: str, schema: StructType | None
) -> DataFrame:
    spark = df.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(schema or df.schema).parquet(path)


class Scratch:
    """Context manager that stores intermediate tables in a new shared folder and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Like `materialize`, but the result can only be read inside the `with` block."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        table = _write_and_read_back(df, path, schema)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables before the block exits to free space. Tables not returned by `store` are ignored."""
        for table in tables:
            if table in self._paths:
                file_system, hadoop_path = _resolve_hadoop_path(
                    self._spark, self._paths.pop(table)
                )
                file_system.delete(hadoop_path, True)
