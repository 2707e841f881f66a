"""Daily job that merges each day's deliveries and publishes a complete, dated version of all reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from reelmill.lake.deliveries import merge_deliveries
from reelmill.lake.publishing import REPORTS
from reelmill.lake.zones import DELIVERY_KEYS, CleanedZone
from reelmill.operators.combine import run_concurrently, union_all
from reelmill.schemas import UNDECLARED
from reelmill.sources.folders import Scratch
from reelmill.sources.stores import Store
from reelmill.sources.tables import BATCH_ID, create_local_table

# No report reads these columns, so they are dropped before a daily snapshot is materialized.
_NON_REPORT_COLUMNS = (
    "review_date",
    "review_summary",
    "review_text",
    "plot_summary",
    UNDECLARED,
)


class ReportVersions:
    """Daily report versions, stored as batches of the `<report>_versions` tables with IDs such as 20240131.

    A date is committed to the `report_versions` table only after all its reports are written. Readers resolve
    versions through that table, so they see the previous version until the commit.
    """

    DAYS = "report_versions"
    _DAYS_SCHEMA = StructType().add("delivery_date", DateType())

    def __init__(self, store: Store):
        self.store = store

    def days(self) -> list[date]:
        """Return the dates that have a committed version, in ascending order."""
        if (last_batch_id := self.store.last_batch_id(self.DAYS)) is None:
            return []
        return sorted(
            day
            for (day,) in self.store.read_batch(
                self.DAYS, last_batch_id, self._DAYS_SCHEMA
            ).collect()
        )

    def read(self, report_name: str, day: date | None = None) -> DataFrame:
        """Read a report's version for the given delivery date, or its latest committed version by default."""
        days = [
            committed_day
            for committed_day in self.days()
            if day in (None, committed_day)
        ]
        if not days:
            raise LookupError(f"There is no complete version of {day or 'any day'}.")
        return self.store.read_batch(
            f"{report_name}_versions", _date_to_version(days[-1])
        )

    def run(
        self,
        cleaned: CleanedZone,
        deliveries: Mapping[str, DataFrame],
        stop_after_merge: bool = False,
    ) -> list[date]:
        """Merge and publish each delivery date that has no version yet, in order, and return the published dates.

        `deliveries` holds the lines for `reviews` and `movies`. A late-arriving date also republishes all later
        versions. With `stop_after_merge`, the job exits before publishing anything and the next run resumes from there.
        """
        date_rows = (
            union_all(lines.select("delivery_date") for lines in deliveries.values())
            .distinct()
            .collect()
        )
        committed_days = self.days()
        new_days = sorted({day for (day,) in date_rows} - set(committed_days))
        for day in new_days:
            daily_lines = {
                name: lines.filter(F.col("delivery_date") == day)
                for name, lines in deliveries.items()
            }
            run_concurrently(
                cleaned.spark,
                lambda item: merge_deliveries(cleaned, *item),
                daily_lines.items(),
            )
            if stop_after_merge:
                return []
            committed_days = sorted([*committed_days, day])
            for affected_day in committed_days[committed_days.index(day) :]:
                self._publish(cleaned, affected_day)
            manifest = create_local_table(
                cleaned.spark, list(zip(committed_days)), self._DAYS_SCHEMA
            ).coalesce(1)
            self.store.append_batch(self.DAYS, manifest, len(committed_days))
        return new_days

    def account(self) -> DataFrame:
        """Return the row count and primary metric sum for each committed `delivery_date` and `report_name`."""
        versions = [
            (day, name, _date_to_version(day))
            for day in self.days()
            for name in REPORTS
        ]
        schema = f"delivery_date date, report_name string, {BATCH_ID} long, row_count long, value_sum double"
        summary_dfs = [
            create_local_table(
                self.store.spark, [(*version, 0, None) for version in versions], schema
            )
        ]
        for name, report in REPORTS.items() if versions else ():
            metrics = F.count("*").alias("row_count"), F.sum(
                F.col(report.figure).cast("double")
            ).alias("value_sum")
            report_df = self.store.read(f"{name}_versions")
            summary_dfs.append(
                report_df.groupBy(F.lit(name).alias("report_name"), BATCH_ID).agg(
                    *metrics
                )
            )
        sums = (F.sum(column).alias(column) for column in ("row_count", "value_sum"))
        day = F.max("delivery_date").alias("delivery_date")
        totals = union_all(summary_dfs).groupBy("report_name", BATCH_ID).agg(day, *sums)
        return totals.dropna(subset="delivery_date").select(
            "delivery_date", "report_name", "row_count", "value_sum"
        )

    def _publish(self, cleaned: CleanedZone, day: date) -> None:
        def publish_report(name: str) -> None:
            report_df = REPORTS[name].compute(*map(tables.get, REPORTS[name].inputs))
            self.store.append_batch(
                f"{name}_versions", report_df, _date_to_version(day)
            )

        with Scratch(cleaned.spark) as scratch:
            tables = {
                name: scratch.store(cleaned.read(name, day).drop(*_NON_REPORT_COLUMNS))
                for name in DELIVERY_KEYS
            }
            run_concurrently(cleaned.spark, publish_report, REPORTS)


def _date_to_version(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day
