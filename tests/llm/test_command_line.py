"""Tests for the corpus report CLI."""

from statustide.llm.__main__ import REPORTS, main
from tests.comparison import rows
from tests.llm.corpus import documents


def test_writes_report_to_output_path(spark, directory):
    documents(spark, ["too short"]).write.parquet(f"{directory}/documents.parquet")
    main(["quality_verdicts", "--data", directory, "--output", f"{directory}/verdicts"])
    assert rows(spark.read.parquet(f"{directory}/verdicts"), "n_words", "kept") == [
        (2, False)
    ]
    assert len(REPORTS) == 10
