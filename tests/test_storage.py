from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foldwright import cli
from foldwright.operators.ordering import running_totals
from foldwright.plans import evaluation, external, features
from foldwright.sources.schemas import SchemaMismatch, check_schemas
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_tables,
    new_run_folder,
)
from tests.awkward import timestamp_at
from tests.support import get_executed_plan, read_latest_table, read_table_rows


def test_rejects_input_with_mismatched_schema(spark):
    with pytest.raises(
        SchemaMismatch,
        match="image_id should be string but is bigint; target should be double",
    ):
        check_schemas(submission_template=spark.range(1).toDF("image_id"))


def test_jobs_prune_unused_columns(spark, tiny):
    assert "model_filename" not in get_executed_plan(
        evaluation.log_loss_by_fold(spark, tiny)
    )
    plan = get_executed_plan(features.composite_features(spark, tiny))
    assert "Exchange" not in plan
    assert "patient_id" not in plan


def test_rerun_supersedes_table_and_failed_run_leaves_it_intact(spark, tiny, tmp_path):
    output_dir = str(tmp_path / "with space")
    row_count = external.external_training_union(spark, tiny, output_dir).count()
    external.external_training_union(spark, tiny, output_dir)
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "interrupted").isNull()
    )
    with pytest.raises(Exception, match="interrupted"):
        failing_df.write.parquet(f"{new_run_folder(spark, output_dir)}/training_list")
    assert read_latest_table(spark, output_dir, "training_list").count() == row_count
    run_names = [
        Path(path).parent.name
        for path in list_completed_tables(spark, output_dir, "training_list")
    ]
    assert [name[:10] for name in run_names] == ["run-000001", "run-000002"]


def test_run_cannot_resume_with_different_settings(spark, out):
    Path(new_run_folder(spark, out, settings=(1, (2, 3)))).mkdir(parents=True)
    Path(new_run_folder(spark, out)).mkdir()
    new_run_folder(spark, out, settings=(1, (2, 3)))
    with pytest.raises(ValueError, match="other settings"):
        new_run_folder(spark, out, settings=(2, (2, 3)))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    numbered_df = running_totals(spark.range(3), ["id"])
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert numbered_df.count() == 3
    assert Path(new_run_folder(spark, None)).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_and_writes_result(spark, tiny, out):
    argv = [
        "balance_with_soft_labels",
        tiny,
        "--output-dir",
        out,
        "--positive-copies",
        "3",
        "--exclusive",
    ]
    cli.run_job(spark, cli.build_parser().parse_args(argv))
    result = read_latest_table(spark, out, "result")
    assert result.count() == len(read_table_rows(tiny, "train_metadata"))
    assert {row.copies for row in result.collect() if row.stratum == "positive"} == {3}
