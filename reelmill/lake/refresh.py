"""Resumable full refresh that runs the landing, cleaning and reporting stages in order."""

from collections.abc import Mapping

from reelmill.lake.publishing import REPORTS, publish_reports
from reelmill.lake.zones import CLEANED_SCHEMAS, CleanedZone, RawZone
from reelmill.sources import folders
from reelmill.sources.stores import Store

STAGES = ("raw", "cleaned", "reports")


def refresh(
    sources: Mapping[str, str],
    raw: RawZone,
    cleaned: CleanedZone,
    report_store: Store,
    run_id: str,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Run the stages that `run_id` has not completed yet and return their names.

    A journal in the raw zone tracks the run's completed stages. A stage is recorded only after all its output is
    written, and its entry is removed before that output is rewritten, so partial output is never treated as complete.
    A new `run_id`, such as the date of the source files, restarts from the first stage.
    """
    actions = {
        "raw": lambda: raw.land(sources),
        "cleaned": lambda: cleaned.build(raw),
        "reports": lambda: publish_reports(cleaned, report_store),
    }
    outputs = {
        "raw": (raw, sources),
        "cleaned": (cleaned, CLEANED_SCHEMAS),
        "reports": (report_store, REPORTS),
    }
    outputs_exist = {
        stage: all(map(target.holds, names))
        for stage, (target, names) in outputs.items()
    }
    spark = raw.spark
    journal_path = f"{raw.folder}/_refresh_journal"
    entries = [f"{stage} finished by {run_id}\n" for stage in STAGES]
    recorded_entries = (
        folders.read_metadata_file(spark, journal_path) or ""
    ).splitlines(keepends=True)

    executed = []
    for index, stage in enumerate(STAGES[: STAGES.index(stop_after) + 1]):
        if not executed and entries[index] in recorded_entries and outputs_exist[stage]:
            continue
        folders.write_metadata_file(spark, journal_path, "".join(entries[:index]))
        actions[stage]()
        folders.write_metadata_file(spark, journal_path, "".join(entries[: index + 1]))
        executed.append(stage)
    return executed
