"""`python -m reelmill.llm JOB --data FOLDER --output FOLDER` runs one corpus job and writes its result as Parquet."""

import argparse

from reelmill.llm import queries
from reelmill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.quality_scores,
        queries.url_verdicts,
        queries.document_licenses,
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.benchmark_contamination,
        queries.packed_pieces,
        queries.token_record_digests,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_help = "\n".join(f"  {name:25}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="reelmill.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(JOBS), metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder; the result goes to a new folder JOB in it",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    extra_args = (
        [f"{args.output}/token_records"] if job is queries.token_record_digests else []
    )
    job(build_session(), args.data, *extra_args).write.parquet(
        f"{args.output}/{args.job}"
    )


if __name__ == "__main__":
    main()
