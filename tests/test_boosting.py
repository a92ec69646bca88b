from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from foldwright.plans import trees
from foldwright.plans.trees import TreeSettings
from tests.support import create_local_df

NO_SUBSAMPLING_SETTINGS = TreeSettings(
    trees=4,
    learning_rate=0.3,
    max_depth=4,
    min_leaf_rows=25,
    feature_share=1.0,
    row_share=1.0,
)


@pytest.fixture(scope="module")
def data(spark):
    """Build a synthetic lesion training set with numeric (one nullable), categorical and constant features."""
    rng = np.random.default_rng(0)
    first = rng.normal(size=3000)
    second = rng.normal(size=3000)
    code = rng.integers(6, size=3000)
    target = first * second + (code == 2) + rng.normal(size=3000) > 1
    rows = [
        (
            str(n),
            int(target[n]),
            n % 3,
            float(first[n]),
            float(second[n]) if n % 11 else None,
            float(code[n]),
            1.0,
        )
        for n in range(3000)
    ]
    schema = "image_id string, target int, fold int, first double, second double, code double, constant double"
    df = create_local_df(spark, rows, schema)
    return trees.assemble_training_set(df.withColumn("level", F.round(df["first"] * 3)))


def collect_scores(dataset, model) -> dict:
    return dict(
        trees.score_rows(dataset.rows, [model]).select("image_id", "score").collect()
    )


def test_large_table_is_repartitioned_by_id_once_and_only_for_mllib_estimators(
    spark, monkeypatch
):
    repartition_calls = []
    monkeypatch.setattr(trees, "SHARED_PASS_ROWS", 600)
    monkeypatch.setattr(
        trees, "fitting_tasks", lambda rows, fits: repartition_calls.append(rows) or 3
    )
    rows = [
        (str(n), int(n * n % 11 < 3), n % 2, float(n % 11), float(n % 17))
        for n in range(600)
    ]
    df = create_local_df(
        spark,
        rows,
        "image_id string, target int, fold int, first double, second double",
    )
    dataset = trees.assemble_training_set(df)
    settings = replace(NO_SUBSAMPLING_SETTINGS, trees=2, max_depth=2, row_share=0.7)
    baseline_scores = collect_scores(
        dataset, trees.fit_fold_models(dataset, [0], settings)[0]
    )
    assert repartition_calls == []

    train_df = trees.get_training_rows(trees.drop_features(dataset, ["first"]), 0, 1.0)
    partitions = train_df.rdd.glom().collect()
    assert len(partitions) == 3 and all(
        part == sorted(part, key=lambda row: row.image_id) for part in partitions
    )
    assert {
        row.image_id: list(row.features) for part in partitions for row in part
    } == {str(n): [n % 17] for n in range(1, 600, 2)}
    repartitioned = dataset._replace(rows=dataset.placed())
    assert repartition_calls == [600]
    assert (
        collect_scores(
            repartitioned, trees.fit_fold_models(repartitioned, [0], settings)[0]
        )
        == baseline_scores
    )
