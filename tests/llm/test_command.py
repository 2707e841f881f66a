"""Tests for the corpus job CLI."""

from reelmill.llm.__main__ import main
from tests.comparing import assert_same_rows
from tests.llm.samples import make_documents


def test_cli_writes_job_output(spark, tmp_path):
    make_documents(spark, ["Released under the MIT License."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_licenses", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/document_licenses"),
        [(0, "MIT", 1.0, "MIT")],
    )
