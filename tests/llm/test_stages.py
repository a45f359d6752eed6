"""An interrupted pipeline resumes after its completed stages and never reuses results from different input."""

import pytest
from pyspark.sql import functions as F

from storelens.llm.stages import INPUT, resume_stages, build_stage_report
from storelens.sources.tables import table_path
from tests.llm.corpora import documents, sort_rows

STEPS = {
    "filled": lambda docs: docs.filter("text != ''"),
    "trimmed": lambda docs: docs.withColumn("text", F.trim("text")),
    "emptied": lambda docs: docs.limit(0),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs the given stages and returns (names of computed stages, all results)."""
    documents(spark, [(1, " é "), (2, None), (3, "")]).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    def run_stages(*names):
        computed = []
        stages = [
            (
                name,
                lambda _, docs, __, name=name: computed.append(name)
                or STEPS[name](docs),
            )
            for name in names
        ]
        return computed, resume_stages(
            spark, stages, str(tmp_path), str(tmp_path / "stages")
        )

    return run_stages


def test_reruns_only_incomplete_stages(run, tmp_path):
    assert run("filled", "trimmed")[0] == ["filled", "trimmed"]
    next(tmp_path.glob("stages/trimmed-*/*/_SUCCESS")).unlink()
    computed, results = run("filled", "trimmed")
    assert computed == ["trimmed"] and sort_rows(
        results["trimmed"]["doc_id", "text"]
    ) == [(1, "é")]
    assert run("filled", "trimmed")[0] == []


def test_changed_input_or_stage_order_invalidates_checkpoints(spark, run, tmp_path):
    run("filled", "trimmed")
    assert run("trimmed", "filled")[0] == ["trimmed", "filled"]
    documents(spark, [(4, "late")]).write.parquet(
        table_path(str(tmp_path), "documents"), mode="append"
    )
    assert run("filled", "trimmed")[1]["trimmed"].count() == 2


def test_stage_report_counts_rows_and_bytes(run):
    assert build_stage_report(run(*STEPS)[1]).collect() == [
        (INPUT, 3, 4, 0, 0),
        ("filled", 1, 4, 2, 0),
        ("trimmed", 1, 2, 0, 2),
        ("emptied", 0, 0, 1, 2),
    ]
