"""Publish the dashboard reports from the cleaned zone."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.analytics import dashboard
from reelmill.lake.zones import CleanedZone
from reelmill.operators.combine import run_concurrently
from reelmill.operators.ranking import salted_sort
from reelmill.sources.stores import RenamingStore, Store
from reelmill.streaming.outlet import Outlet, await_all
from reelmill.streaming.reports import LIVE_REPORTS, start_dashboard


@dataclass(frozen=True)
class Report:
    """A dashboard report definition: its query, cleaned input tables, primary metric and sort order."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    figure: str
    sort_by: str | None = None
    descending: bool = True

    @property
    def name(self) -> str:
        """The report name, also used as its table name."""
        return self.compute.__name__

    def publish(
        self,
        read_cleaned: Callable[[str], DataFrame],
        store: Store,
        **precomputed: DataFrame | None
    ) -> DataFrame:
        """Overwrite the report's table and return the stored result. Tables are unordered, so no sort is applied.

        `precomputed` passes existing intermediate results to the query for reuse.
        """
        return store.replace(
            self.name, self.compute(*map(read_cleaned, self.inputs), **precomputed)
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the stored report for display."""
        if self.sort_by is None:
            return df
        return salted_sort(
            df, [F.desc(self.sort_by) if self.descending else F.asc(self.sort_by)]
        )


REPORTS = {
    report.name: report
    for report in (
        Report(dashboard.spoiler_share, ["reviews"], "spoiler_share"),
        Report(dashboard.rating_by_spoiler, ["reviews"], "avg_rating"),
        Report(
            dashboard.user_activity, ["reviews"], "user_count", sort_by="user_count"
        ),
        Report(
            dashboard.rating_extremes,
            ["reviews"],
            "worst_rating",
            sort_by="best_rating",
        ),
        Report(
            dashboard.reviews_per_movie,
            ["reviews"],
            "avg_rating",
            sort_by="comment_count",
        ),
        Report(
            dashboard.rating_by_year,
            ["movies"],
            "avg_rating",
            sort_by="year",
            descending=False,
        ),
        Report(
            dashboard.rating_by_duration,
            ["movies"],
            "avg_rating",
            sort_by="duration_group",
        ),
        Report(dashboard.rating_by_genre, ["movies"], "avg_rating"),
        Report(
            dashboard.review_vs_listed_rating,
            ["reviews", "movies"],
            "avg_review_rating",
        ),
    )
}


def publish_reports(cleaned: CleanedZone, store: Store) -> dict[str, DataFrame]:
    """Overwrite all report tables and return the stored results.

    The listed-rating comparison runs last and reuses the averages from the stored per-movie report, unless that
    report would have to be read by a single task.
    """
    tables = {name: cleaned.read(name) for name in ("reviews", "movies")}
    comparison = REPORTS["review_vs_listed_rating"]
    other_names = [name for name in REPORTS if name != comparison.name]
    published = run_concurrently(
        cleaned.spark,
        lambda name: REPORTS[name].publish(tables.get, store),
        other_names,
    )
    per_movie = published["reviews_per_movie"] if store.reads_in_parallel else None
    return published | {
        comparison.name: comparison.publish(tables.get, store, per_movie=per_movie)
    }


def publish_dashboard(
    cleaned: CleanedZone,
    messages: DataFrame,
    catalog: DataFrame,
    store: RenamingStore,
    checkpoint_dir: str,
) -> dict[str, DataFrame]:
    """Publish the batch reports, then the streaming reports over all available messages. Return the stored results."""
    publish_reports(cleaned, store)
    streams = start_dashboard(
        messages, Outlet(cleaned.spark, checkpoint_dir, store), catalog
    )
    await_all(streams.values())
    published = {name: store.target.read(store.table(name)) for name in REPORTS}
    for stream_key, name in LIVE_REPORTS.items():
        schema = store.stored_schema(name, streams[stream_key].read().schema)
        published[name] = store.target.read_last_batch(store.table(name), schema)
    return published
