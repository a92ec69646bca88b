"""Model quality tests for the training jobs, using default settings and the largest sample. Run with ``-m slow``."""

import pytest

from foldwright.plans import scoring, trees
from tests.support import auc_from_rows, index_by_id, read_latest_table, read_table_rows

pytestmark = pytest.mark.slow


def test_best_tuning_trial_exceeds_min_pauc(spark, large, record_property):
    record_property(
        "paucs",
        paucs := [
            row.mean_pauc for row in trees.tune_boosted_trees(spark, large).collect()
        ],
    )
    assert max(paucs) > 0.07


def test_saved_model_meets_min_auc_on_unseen_lesions(spark, large, record_property):
    train_by_id = index_by_id(read_table_rows(large, "train_metadata"))
    rows = [
        row
        for row in scoring.score_delivered_lesions(spark, large).collect()
        if row.image_id not in train_by_id
    ]
    record_property("score", auc := auc_from_rows(rows))
    assert auc >= 0.7


def test_features_are_dropped_by_importance_and_not_by_name(
    spark, large, out, record_property
):
    record_property(
        "paucs",
        paucs := [
            row.pauc for row in trees.drop_weakest_features(spark, large, out).collect()
        ],
    )
    assert min(paucs) > 0.06
    ranked_features = (
        read_latest_table(spark, out, "importances").orderBy("position").collect()
    )
    for round_no in range(3):
        importance = {
            row.feature: row.importance
            for row in ranked_features
            if row.round_no == round_no
        }
        record_property(
            f"weakest_{round_no}", least_important := list(importance.items())[:2]
        )
        assert least_important[0][1] < least_important[1][1]
        assert importance["tbp_lv_deltaa"] > importance.get("tile_type_code", 0)
