"""Registry mapping job names to functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmill.plans import (
    audience,
    critics,
    dashboard,
    deliveries,
    quality,
    steps,
    streams,
)
from reelmill.streaming import reports, scores, scoring, tracking, verdicts, windows
from reelmill.streaming.outlet import LiveTable

TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (dashboard, streams, deliveries, quality, audience, critics, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS: dict[str, Callable[..., LiveTable]] = {
    job.__name__: job
    for job in (
        reports.top_critic_reviews_by_publisher,
        reports.top_critic_reviews_by_critic,
        reports.critic_reviews_per_title,
        reports.critic_text_per_title,
        reports.newest_fresh_windows,
        reports.fresh_reviews_per_window,
        windows.sliding_counts,
        windows.closed_windows,
        windows.active_critics,
        windows.fresh_share_by_genre,
        windows.trending_titles,
        windows.publisher_history,
        windows.publisher_sessions,
        tracking.decoded_reviews,
        tracking.archive_messages,
        tracking.distinct_reviews,
        verdicts.latest_verdicts,
        verdicts.verdict_changes,
        scoring.verdict_scores,
        scores.title_scores,
    )
}
