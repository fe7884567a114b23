"""Tests for the corpus report CLI."""

import pytest

from tests.support import sample_data_dir
from tillhouse.llm.__main__ import main


def test_report_is_written(spark, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report = spark.read.parquet(f"{tmp_path}/report")
    assert (report.columns, report.count()) == (["doc_id", "fingerprint"], 200)


def test_help_lists_the_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
