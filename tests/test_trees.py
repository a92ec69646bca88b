from dataclasses import replace
from statistics import fmean

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.tuning import CrossValidator

from foldwright.operators.metrics import PartialAucEvaluator
from foldwright.plans import features, trees
from foldwright.plans.features_sql import TREE_FEATURE_TABLE
from foldwright.plans.trees import TrainingSet, TreeSettings
from foldwright.session import overridden
from foldwright.sources.storage import list_completed_tables
from tests.support import (
    assert_no_patient_leakage,
    auc_from_rows,
    index_by_id,
    create_local_df,
    pauc_from_rows,
    run_sql,
    read_latest_table,
    read_table_rows,
    write_tables,
)

SMALL_ENSEMBLE_SETTINGS = TreeSettings(
    trees=6, learning_rate=0.5, max_depth=3, min_leaf_rows=40
)
STUMP_SETTINGS = replace(SMALL_ENSEMBLE_SETTINGS, trees=2, max_depth=1, min_leaf_rows=5)


def test_cross_validation_scores_every_lesion_out_of_fold(spark, small, tmp_path, out):
    rows = trees.train_boosted_trees_cv(
        spark, small, out, settings=SMALL_ENSEMBLE_SETTINGS
    ).collect()
    lesions = read_table_rows(small, "train_metadata")
    assert index_by_id(rows).keys() == index_by_id(lesions).keys()
    assert_no_patient_leakage(rows, small)
    assert all(0 <= row.score <= 1 for row in rows)
    assert auc_from_rows(rows) >= 0.7
    for fold in range(5):
        fold_rows = [row for row in rows if row.fold == fold]
        (metrics,) = {(row.fold_pauc, row.pooled_pauc) for row in fold_rows}
        assert metrics == pytest.approx(
            (pauc_from_rows(fold_rows), pauc_from_rows(rows))
        )
    assert read_latest_table(spark, out, "importances").count() == 79

    # Reuse some training lesions as test data: the saved models, medians and encodings must reproduce their scores.
    template = [*lesions[:300], {"image_id": "unknown", "target": 0}]
    input_dir = write_tables(
        tmp_path / "in", test_metadata=lesions[:400], submission_template=template
    )
    submission_by_id = index_by_id(
        trees.boosted_trees_submission(spark, input_dir, model_dir=out).collect()
    )
    assert submission_by_id.pop("unknown") == ("unknown", False, None, None)
    assert len(submission_by_id) == 300
    for row in (row for row in rows if row.image_id in submission_by_id):
        entry = submission_by_id[row.image_id]
        assert (entry.fold_scores[row.fold], entry.target) == pytest.approx(
            (row.score, fmean(entry.fold_scores))
        )


def test_resumed_run_fits_only_missing_fold_and_scores_edge_case_rows(
    spark, awkward, out, monkeypatch
):
    def save_failing_on_fold2(model, path, original=GBTClassificationModel.save):
        if path.endswith("models/fold2"):
            raise InterruptedError
        original(model, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GBTClassificationModel, "save", save_failing_on_fold2)
        trees.boosted_trees_submission(
            spark, awkward, out, folds=3, settings=STUMP_SETTINGS
        )
    rows = trees.boosted_trees_submission(
        spark, awkward, out, folds=3, settings=STUMP_SETTINGS
    ).collect()
    assert [
        len(list_completed_tables(spark, f"{out}/training", f"models/fold{fold}/data"))
        for fold in range(3)
    ] == [1] * 3
    assert [row.image_id for row in rows if not row.scored] == ["extra"]


def test_debug_run_downsamples_negatives(spark, tiny):
    rows = trees.train_boosted_trees_cv(
        spark, tiny, folds=2, settings=STUMP_SETTINGS, debug_share=0.2
    ).collect()
    targets = [row["target"] for row in read_table_rows(tiny, "train_metadata")]
    assert len(rows) == targets.count(1) + round(0.2 * targets.count(0))


def make_separable_training_set(spark, assign_fold) -> TrainingSet:
    """Build a training set where a lesion is positive if and only if its single feature is null."""
    rows = [
        (str(n), int(n % 7 == 0), assign_fold(n), n % 7 or None) for n in range(420)
    ]
    return trees.assemble_training_set(
        create_local_df(
            spark, rows, "image_id string, target int, fold int, gap double"
        )
    )


def test_fold_has_no_model_when_training_folds_lack_a_class(spark):
    dataset = make_separable_training_set(spark, lambda n: n % 2 if n % 7 else 0)
    rows = trees.score_out_of_fold(
        dataset, trees.fit_fold_models(dataset, dataset.folds, STUMP_SETTINGS)
    ).collect()
    assert {(row.fold, row.scores[0] is None) for row in rows} == {
        (0, True),
        (1, False),
    }


def test_seeded_training_is_deterministic_across_core_counts(spark, monkeypatch):
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 100)
    rows = [
        (str(n), int(n * n % 11 < 3), n % 2, float(n % 11), float(n % 17))
        for n in range(600)
    ]
    df = create_local_df(
        spark,
        rows,
        "image_id string, target int, fold int, first double, second double",
    )
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        dataset = trees.assemble_training_set(df.repartition(cores))
        models = trees.fit_fold_models(
            dataset, dataset.folds, replace(STUMP_SETTINGS, row_share=0.5)
        )
        scores.append(
            dict(
                trees.score_out_of_fold(dataset, models)
                .select("image_id", "score")
                .collect()
            )
        )
        assert dataset.rows.rdd.getNumPartitions() == 7
    assert scores[0] == pytest.approx(scores[1])


def test_tasks_per_fit_decrease_with_concurrency():
    assert [trees.fitting_tasks(240_000, num_fits) for num_fits in (5, 20, 35)] == [
        8,
        2,
        2,
    ]
    assert trees.fitting_tasks(100, 35) == 1


def test_histogram_shuffle_uses_few_tasks_of_bounded_size():
    assert [
        trees.fitting_tasks(num_rows) for num_rows in (240_000, 2_400_000, 14_400_000)
    ] == [8, 8, 8]
    assert trees.fitting_tasks(10**9, 35) * trees.MAX_ROWS_PER_TASK == 10**9


def test_fits_run_sequentially_when_combined_rows_exceed_cache_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(
        trees, "CACHED_ROWS_PER_CORE", 1 / spark.sparkContext.defaultParallelism
    )
    active_fits, concurrency_levels = [], []

    def fit_spy(estimator, df, original=GBTClassifier.fit):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        model = original(estimator, df)
        active_fits.pop()
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    dataset = make_separable_training_set(spark, lambda n: n % 3)
    assert all(
        trees.fit_fold_models(dataset, dataset.folds, STUMP_SETTINGS).values()
    ) and concurrency_levels == [1, 1, 1]


def test_evaluator_works_with_cross_validator_and_trees_split_on_missing_values(spark):
    estimator = GBTClassifier(labelCol="target", maxIter=2, stepSize=0.5)
    param_grid = [{estimator.maxDepth: depth} for depth in (0, 1)]
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_grid,
        evaluator=PartialAucEvaluator(),
        foldCol="fold",
    )
    assert validator.fit(
        make_separable_training_set(spark, lambda n: n % 3).rows
    ).avgMetrics == pytest.approx([0.02, 0.2])


def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, awkward):
    rows = trees.tree_feature_importance(
        spark, awkward, folds=3, settings=STUMP_SETTINGS
    ).collect()
    assert sorted(row.feature for row in rows) == sorted(
        run_sql(awkward, TREE_FEATURE_TABLE).column_names[3:]
    )
    assert [
        row.position
        for row in sorted(rows, key=lambda row: (row.importance, row.feature))
    ] == list(range(1, 80))
    assert [
        sum(importances) for importances in zip(*(row.fold_importances for row in rows))
    ] == pytest.approx([1, 1, 1])
    assert {
        row.importance for row in rows if row.feature in ("tile_type_code", "tbp_lv_c")
    } == {0}


def test_feature_elimination_drops_least_important_feature_of_previous_round(
    spark, awkward, out
):
    rows = trees.drop_weakest_features(
        spark, awkward, out, drops=2, folds=2, settings=STUMP_SETTINGS
    ).collect()
    least_important = {
        row.round_no: row.feature
        for row in read_latest_table(spark, out, "importances").collect()
        if row.position == 1
    }
    assert [row[:3] for row in rows] == [
        (0, 79, None),
        (1, 78, least_important[0]),
        (2, 77, least_important[1]),
    ]
    assert (
        read_latest_table(spark, out, "best_features").count()
        == max(rows, key=lambda row: row.pauc).n_features
    )


def test_seed_ensemble_averages_scores_of_distinct_members(spark, small, out):
    rows = trees.seed_vote_trees(
        spark, small, out, members=3, folds=3, settings=SMALL_ENSEMBLE_SETTINGS
    ).collect()
    assert all(row.score == pytest.approx(fmean(row.member_scores)) for row in rows)
    assert len(set(zip(*(row.member_scores for row in rows)))) == 3
    assert auc_from_rows(rows) >= 0.7
    pauc_by_voter = dict(
        read_latest_table(spark, out, "pauc").select("voter", "pauc").collect()
    )
    assert sorted(pauc_by_voter) == ["seed_0", "seed_1", "seed_2", "vote"]
    assert pauc_by_voter["vote"] == pytest.approx(pauc_from_rows(rows))


def test_tuning_resumes_with_additional_trials_and_saves_best_settings(
    spark, awkward, out
):
    initial_rows = trees.tune_boosted_trees(
        spark, awkward, out, trials=2, folds=2, settings=STUMP_SETTINGS
    ).collect()
    rows = trees.tune_boosted_trees(
        spark, awkward, out, trials=3, folds=2, settings=STUMP_SETTINGS
    ).collect()
    assert [row[:-1] for row in rows[:2]] == [row[:-1] for row in initial_rows]
    assert len(list_completed_tables(spark, out, "trials/0")) == 1
    assert len({row[1:5] for row in rows}) == 3
    assert all(row.mean_pauc == pytest.approx(fmean(row.fold_paucs)) for row in rows)
    (best_trial,) = (row for row in rows if row.is_best)
    assert best_trial == max(rows, key=lambda row: row.mean_pauc)
    settings = TreeSettings(
        **read_latest_table(spark, out, "best_settings").first().asDict()
    )
    assert (
        2**settings.max_depth,
        settings.feature_share,
        settings.row_share,
        settings.min_leaf_rows,
    ) == best_trial[1:5]


def test_hyperparameter_search_approaches_optimum_within_bounds():
    def objective(settings: TreeSettings) -> float:
        return -abs(settings.max_depth - 8) / 7 - abs(settings.row_share - 0.4) / 0.6

    candidates = []
    for start in (0, 7, 14):
        best_settings = max(candidates, key=objective, default=None)
        candidates += [
            trees.propose_settings(SMALL_ENSEMBLE_SETTINGS, trial, best_settings)
            for trial in range(start, start + 7)
        ]
    first_mean, second_mean, third_mean = (
        fmean(map(objective, candidates[start : start + 7])) for start in (0, 7, 14)
    )
    assert first_mean < second_mean < third_mean
    for name, (low, high) in trees.SEARCH_RANGES.items():
        assert all(low <= getattr(settings, name) <= high for settings in candidates)


def test_higher_positive_class_weight_increases_scores(spark):
    dataset = make_separable_training_set(spark, lambda n: n % 2)
    unweighted_score, weighted_score = (
        trees.score_out_of_fold(
            dataset, trees.fit_fold_models(dataset, dataset.folds, settings)
        )
        .first()
        .score
        for settings in (
            replace(STUMP_SETTINGS, max_depth=0, row_share=1.0, positive_weight=weight)
            for weight in (1.0, 6.0)
        )
    )
    assert unweighted_score < 0.2 and weighted_score == pytest.approx(0.5)


def test_tuned_trees_select_best_step_and_refit_from_saved_artifacts(
    spark, awkward, tmp_path, out
):
    rows = trees.train_tuned_trees(
        spark, awkward, out, trials=2, drops=2, folds=2, settings=STUMP_SETTINGS
    ).collect()
    assert (
        index_by_id(rows).keys()
        == index_by_id(read_table_rows(awkward, "train_metadata")).keys()
    )
    (best_trial,) = (
        trial
        for trial in read_latest_table(spark, out, "search").collect()
        if trial.is_best
    )
    assert all(rows[0][name] == best_trial[name] for name in rows[0].__fields__[4:10])
    steps = sorted(read_latest_table(spark, out, "steps").collect())
    best_step = max(steps, key=lambda step: round(step.pauc, 12))
    assert rows[0].dropped_features == [
        step.dropped_feature for step in steps[1 : best_step.round_no + 1]
    ]
    assert (rows[0].all_features_pauc, rows[0].pooled_pauc) == pytest.approx(
        (steps[0].pauc, best_step.pauc)
    )
    assert rows[0].pooled_pauc == pytest.approx(pauc_from_rows(rows))

    features_dir = str(tmp_path / "features")
    refit_dir = str(tmp_path / "again")
    features.tree_feature_table(spark, awkward, features_dir)
    refit_rows = trees.train_tuned_trees(
        spark, awkward, refit_dir, out, out, folds=2, features_dir=features_dir
    ).collect()
    assert sorted(row[:11] for row in refit_rows) == sorted(row[:11] for row in rows)
    assert (
        list_completed_tables(spark, refit_dir, "search")
        == list_completed_tables(spark, refit_dir, "steps")
        == []
    )
    assert (
        sum(
            row.scored
            for row in trees.boosted_trees_submission(
                spark, awkward, model_dir=out
            ).collect()
        )
        == 30
    )


def test_feature_assembly_limits_codegen_method_size_for_jit(spark, monkeypatch):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []

    def with_feature_vector_spy(df, features, original=trees.with_feature_vector):
        observed_limits.append(spark.conf.get(conf_key))
        return original(df, features)

    monkeypatch.setattr(trees, "with_feature_vector", with_feature_vector_spy)
    with overridden(spark, {conf_key: "65535"}):
        make_separable_training_set(spark, lambda n: n % 3)
        assert observed_limits == ["8000"] and spark.conf.get(conf_key) == "65535"
