"""Jobs on tables without rows, and on inputs whose tasks fail and are retried."""

import inspect
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from foldwright.operators.ordering import running_totals
from foldwright.plans import training_sets, trees


def random_positions(lesions):
    return running_totals(lesions, [F.xxhash64("image_id"), "image_id"])


def exact_sample(lesions):
    return training_sets.mark_stratified_sample(lesions, "target", {0: 0.3})


@pytest.mark.parametrize(
    "step",
    [
        training_sets.snake_folds,
        training_sets.greedy_folds,
        training_sets.shuffled_folds,
        training_sets.class_weighted_draws,
        random_positions,
        exact_sample,
    ],
    ids=lambda step: step.__name__,
)
def test_retried_tasks_change_nothing_even_if_their_rows_come_in_another_order(
    spark, step
):
    def unreliable(batches):
        task = TaskContext.get()
        for batch in batches:
            yield batch[::-1] if task.attemptNumber() else batch
            if (
                task.attemptNumber() == 0
                and (task.stageId() + task.partitionId()) % 3 == 0
            ):
                raise ConnectionError("this task is lost halfway")

    lesions = spark.range(900, numPartitions=3).select(
        F.col("id").cast("string").alias("image_id"),
        F.concat(F.lit("P"), F.col("id") % 90).alias("patient_id"),
        (F.col("id") % 11 == 0).cast("int").alias("target"),
    )
    assert sorted(
        step(lesions.mapInArrow(unreliable, lesions.schema)).collect()
    ) == sorted(step(lesions).collect())
