"""Control totals computed from stored data, to verify that a stage neither lost data nor added spurious data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    NumericType,
    StructField,
    StructType,
)

from reelmill.functions.rows import named
from reelmill.lake.publishing import REPORTS
from reelmill.lake.zones import CLEANED_SCHEMAS, SOURCE_FORMATS, CleanedZone, RawZone
from reelmill.operators.combine import union_all
from reelmill.operators.records import json_numbers
from reelmill.schemas import UNDECLARED
from reelmill.sources.stores import Store
from reelmill.sources.tables import create_local_table


def column_totals(dataset: str, df: DataFrame, sizes: bool = True) -> DataFrame:
    """Compute `row_count`, `filled_count` (non-null values) and `total_size` in a single pass, one row per column.

    Spark computes string lengths even if `total_size` is dropped later. Pass `sizes=False` to skip that work and
    leave it null.
    """
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_count"),
            (
                F.coalesce(F.sum(_value_size(field)), F.lit(0))
                if sizes
                else F.lit(None).cast("long")
            ).alias("total_size"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(dataset).alias("dataset"), F.inline("columns")
    )


def _value_size(field: StructField) -> Column:
    """Return the element count for an array, 1 or 0 for a boolean, or the string length in code points."""
    if isinstance(field.dataType, ArrayType):
        return F.array_size(field.name)
    if isinstance(field.dataType, BooleanType):
        return F.col(field.name).cast("int")
    return F.length(field.name)


def audit_landing(raw_zone: RawZone) -> DataFrame:
    """Compute control totals for the declared columns of every dataset in the raw zone."""
    return union_all(
        column_totals(dataset, raw_zone.read(dataset).drop(UNDECLARED))
        for dataset in SOURCE_FORMATS
    )


def audit_cleaning(
    cleaned_zone: CleanedZone, datasets: Iterable[str] = CLEANED_SCHEMAS
) -> DataFrame:
    """Return row and non-null counts for each declared column, before and after cleaning."""

    def audit_dataset(dataset: str) -> DataFrame:
        raw_counts = cleaned_zone.raw_counts(dataset)
        raw_count_map = F.map_from_arrays(
            F.lit(list(raw_counts)),
            F.lit(list(raw_counts.values())).cast("array<long>"),
        )
        return column_totals(
            dataset, cleaned_zone.read(dataset).drop(UNDECLARED), sizes=False
        ).select(
            "dataset",
            "column_name",
            raw_count_map["rows"].alias("raw_rows"),
            F.col("row_count").alias("clean_rows"),
            raw_count_map[F.col("column_name")].alias("raw_filled"),
            F.col("filled_count").alias("clean_filled"),
        )

    return union_all(map(audit_dataset, datasets))


def audit_undeclared_columns(
    raw_zone: RawZone, cleaned_zone: CleanedZone, dataset: str
) -> DataFrame:
    """Return `audit_cleaning` counts for a JSON dataset's undeclared columns, plus numeric sums after cleaning."""
    raw_df = raw_zone.read(dataset).select(
        F.explode(UNDECLARED).alias("column_name", "raw")
    )
    cleaned_df = cleaned_zone.read(dataset).select(
        F.explode(UNDECLARED).alias("column_name", "clean")
    )
    numeric_sum = F.aggregate(
        json_numbers(F.col("clean")), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        union_all([raw_df, cleaned_df])
        .groupBy(F.lit(dataset).alias("dataset"), "column_name")
        .agg(
            F.lit(cleaned_zone.raw_counts(dataset)["rows"])
            .cast("long")
            .alias("raw_rows"),
            F.lit(cleaned_zone.read(dataset).count()).cast("long").alias("clean_rows"),
            F.count("raw").alias("raw_filled"),
            F.count("clean").alias("clean_filled"),
            F.coalesce(F.sum(numeric_sum), F.lit(0.0)).alias("number_sum"),
        )
    )


def audit_report_columns(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and sum (if numeric) for every column of the stored reports."""

    def build_column_stats(field: StructField) -> Column:
        column = named(field.name)
        numeric_values = (
            column if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_count"),
            F.sum(numeric_values.cast("double")).alias("value_sum"),
        )

    report_stats = {
        name: df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns"))
        for name, df in reports.items()
    }
    stat_columns = F.inline("columns")
    return union_all(
        df.select(F.lit(name).alias("report_name"), stat_columns)
        for name, df in report_stats.items()
    )


def audit_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stored report's row count and the sum of its primary metric."""
    return union_all(
        df.agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(F.col(REPORTS[name].figure).cast("double")).alias("value_sum"),
        )
        for name, df in reports.items()
    )


def audit_zones(
    raw_zone: RawZone, cleaned_zone: CleanedZone, report_store: Store
) -> DataFrame:
    """Count the rows of every dataset in every zone, reusing counts from cleaning to avoid reparsing raw files."""

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("row_count"))

    def count_raw_rows(dataset: str) -> DataFrame:
        if cleaned_zone.is_built_from(raw_zone, dataset):
            return create_local_table(
                raw_zone.spark,
                [(cleaned_zone.raw_counts(dataset)["rows"],)],
                "row_count long not null",
            )
        return count_rows(raw_zone.read(dataset))

    counts_by_zone = {
        "raw": {dataset: count_raw_rows(dataset) for dataset in SOURCE_FORMATS},
        "cleaned": {
            dataset: count_rows(cleaned_zone.read(dataset))
            for dataset in CLEANED_SCHEMAS
        },
        # A row count needs no columns, so pass an empty schema to avoid a schema inference job.
        "reports": {
            report: count_rows(report_store.read(report, StructType()))
            for report in REPORTS
        },
    }
    return union_all(
        count_df.select(
            F.lit(zone).alias("zone"), F.lit(dataset).alias("dataset"), "row_count"
        )
        for zone, counts in counts_by_zone.items()
        for dataset, count_df in counts.items()
    )
