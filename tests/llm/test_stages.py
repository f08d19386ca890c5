import pytest
from pyspark.sql import functions as F

from arbortally.filesystem import Location
from arbortally.llm.stages import StagedRun
from arbortally.scratch import materialize
from tests.llm.support import make_numbered_documents
from tests.support import stopped_at_commit, collect_tuples


@pytest.fixture
def data_dir(spark, tmp_path):
    make_numbered_documents(spark, ["a", None, "b"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_interrupted_run_resumes_after_last_completed_stage(spark, data_dir):
    calls, scratch_files = [], []

    def drop_nulls(spark, docs, data_dir):
        calls.append("drop")
        non_null_df = materialize(docs.dropna()).frame
        scratch_files.extend(non_null_df.inputFiles())
        return non_null_df

    def uppercase_text(spark, docs, data_dir):
        calls.append("upper")
        return docs.withColumn("text", F.upper("text"))

    stages = [("drop-nulls", drop_nulls), ("upper", uppercase_text)]
    run_dir = f"{data_dir}/run"
    with stopped_at_commit(2):
        StagedRun(spark, run_dir).complete(stages, data_dir)
    for _ in range(2):
        result_df = StagedRun(spark, run_dir).complete(stages, data_dir)
        assert sorted(collect_tuples(result_df)) == [(0, "A"), (2, "B")]
    assert calls == ["drop", "upper", "upper"]
    assert StagedRun(spark, run_dir).row_counts() == {"drop-nulls": 2, "upper": 2}
    assert scratch_files and not any(
        Location(spark, path).exists() for path in scratch_files
    )


def test_rejects_run_directory_from_different_pipeline(spark, data_dir):
    def passthrough(spark, docs, data_dir):
        return docs

    run = StagedRun(spark, f"{data_dir}/run")
    run.complete([("first", passthrough)], data_dir)
    with pytest.raises(ValueError, match="other stages: first"):
        run.complete([("second", passthrough)], data_dir)
