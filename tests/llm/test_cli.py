"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from furlong.llm import cli
from tests.llm.corpus import documents


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    documents(spark, [(1, "Released under MIT.", "aa", "web")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "licences")
    argv = ["scan-licences", "--data", str(tmp_path), "--output", output_path]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert spark.read.parquet(output_path).select("doc_id", "licences").collect() == [
        (1, ["MIT"])
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
