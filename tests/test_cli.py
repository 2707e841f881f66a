"""End-to-end CLI tests, from source files to report tables."""

import pytest

from reelmill.cli import main
from tests.building import (
    make_critic_review,
    make_delivered_line,
    make_movie,
    make_review,
    make_title,
    write_source_files,
    write_tables,
)
from tests.comparing import assert_same_rows


def command(command_line: str) -> None:
    main(command_line.split())


def test_builds_batch_and_streaming_reports_from_source_files(
    spark, tmp_path, database_url, capsys
):
    source_dir = write_source_files(
        tmp_path,
        reviews=[make_review()],
        movies=[make_movie()],
        movie_catalog=[make_title()],
        critic_reviews=[make_critic_review()] * 2,
    )
    data_dir = write_tables(
        tmp_path / "data", movie_lines=[make_delivered_line(1, make_movie(rating="9"))]
    )
    raw_args = f"--raw {tmp_path}/raw"
    cleaned_args = f"--cleaned {tmp_path}/cleaned"

    command(f"land --source {source_dir} {raw_args}")
    command(f"clean {raw_args} {cleaned_args}")
    command(
        f"merge --dataset movies --lines {data_dir}/movie_lines.parquet {cleaned_args}"
    )
    command(f"fold {cleaned_args} --into {tmp_path}/folded")
    command(
        f"report --cleaned {tmp_path}/folded --target {database_url} --table rating_by_genre=genres"
    )
    assert_same_rows(spark.read.jdbc(database_url, "genres"), [("Drama", 9.0)])

    feed_args = f"--feed {tmp_path}/feed --output {tmp_path}/live"
    command(f"publish --csv {source_dir}/critic_reviews.csv {feed_args}")
    command(f"stream {feed_args} {cleaned_args}")
    command(f"stream distinct_reviews {feed_args}")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/live/critic_reviews_per_title"),
        [(2, "m/a", "Alpha", 0)],
    )
    assert spark.read.parquet(f"{tmp_path}/live/distinct_reviews").count() == 1

    command(
        f"refresh --source {source_dir} {raw_args} {cleaned_args} --target {tmp_path}/out --run-id 1 --stop-after raw"
    )
    assert "Stages run: raw\n" in capsys.readouterr().out


def test_run_writes_job_result_to_target(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", reviews=[make_review()])
    command(f"run most_reviewed_movies --data {data_dir} --target {tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/most_reviewed_movies"), [(1, "m1", 7.0, 1)]
    )


def test_list_prints_job_descriptions(capsys):
    command("list")
    assert "The mean listed rating by genre." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("clean --raw {0}/nowhere --cleaned {0}/cleaned", "missing or half written"),
        (
            "land --source {0} --raw {0}/raw --file ratings=x.json",
            "unknown datasets: ratings",
        ),
        ("stream nonsense --feed {0} --output {0}/out", "unknown streaming jobs"),
        ("stream --feed {0} --output {0}/out", "--cleaned is needed"),
        ("run feed_lateness_audit --data {0} --output {0}/out", "use --target"),
        (
            "report --cleaned {0} --target jdbc:none --password-env NOT_SET_ANYWHERE",
            "is not set",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        command(arguments.format(tmp_path))
    assert complaint in capsys.readouterr().err
