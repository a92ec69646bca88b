"""Check hand-computed results on small synthetic tables with nulls, ties, zero divisors and late-arriving updates."""

import hashlib
from math import atan, log, pi, sqrt

import numpy as np
import pytest

from foldwright.plans import evaluation, external, features, profiling, training_sets
from foldwright.sources.schemas import MEASURES
from foldwright.streaming import jobs as streaming
from tests.awkward import NAN, timestamp_at
from tests.support import encode_bmp, close, write_tables

IMAGE = encode_bmp(np.zeros((4, 4, 3)))
SHAPE_MEASURES = {
    "minoraxismm": 2,
    "areamm2": 9,
    "perimetermm": 6,
    "norm_border": 3,
    "symm_2axis": 0.5,
    "eccentricity": 0.25,
}
COLOUR_MEASURES = {
    "h": 50,
    "hext": 40,
    "l": 30,
    "lext": 6,
    "a": 5,
    "aext": 7,
    "b": 1,
    "bext": 4,
    "stdl": 2,
    "stdlext": 4,
}
CONTRAST_MEASURES = {
    "deltaa": 2,
    "deltab": -3,
    "deltal": 6,
    "deltalbnorm": 10,
    "norm_color": 5,
    "color_std_mean": 2,
}
OTHER_MEASURES = {
    "radial_color_std_max": 8,
    "area_perim_ratio": 2.5,
    "x": 3,
    "y": 4,
    "z": 12,
    "nevi_confidence": 90,
}


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a job runner for the tables below that filters output rows by a prefix, strips it and sorts the rows."""
    lesions = rows(
        "image_id patient_id target sex anatom_site_general tbp_lv_location lesion_id iddx_2 iddx_full measures",
        ("A", "P", 1, "male", "arm", "L", None, None, "mole", 1),
        ("B", "P", 0, "Male", None, "", "tag", None, "Mole", 0),
        ("C", None, 0, None, "arm", "L", None, "biopsied", None, NAN),
        ("D", "Q", 1, "female", "arm", "", None, None, "mole", 1),
        ("T1", "P", None, "other", "ear", "L", None, None, None, None),
        ("T2", None, None, "male", None, None, None, None, None, 100),
    )
    lesions = [{**row, **dict.fromkeys(MEASURES, row["measures"])} for row in lesions]
    lesions[0].update(
        {
            f"tbp_lv_{name}": value
            for name, value in (
                SHAPE_MEASURES | COLOUR_MEASURES | CONTRAST_MEASURES | OTHER_MEASURES
            ).items()
        }
    )
    lesions[0].update(age_approx=45, clin_size_long_diam_mm=4)
    lesions[3].update(age_approx=None, tbp_lv_areamm2=-1)
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        train_metadata=lesions[:4],
        test_metadata=lesions[4:],
        train_images=rows(
            "image_id content", ("A", IMAGE), ("B", IMAGE[:-1]), ("orphan", None)
        ),
        test_images=rows("image_id content", ("B", IMAGE), ("C", IMAGE), ("T1", IMAGE)),
        submission_template=rows("image_id target", ("T1", 0), ("T2", 0), ("X", 0)),
        oof_scores=rows(
            "model image_id patient_id fold target oof_preds written_at",
            *[("net_a", "A", "P", 0, 1, 0.9, timestamp_at(60))] * 2,
            ("net_a", "A", "P", 0, 1, 0.1, timestamp_at(59)),
            ("net_a", "B", "P", 1, 0, 0.5, timestamp_at(0)),
            ("net_a", "C", None, 0, 0, 0.0, timestamp_at(0)),
            ("net_a", "D", "Q", 1, 1, 0.5, timestamp_at(0)),
            ("net_b", "A", "P", 0, 1, 0.55, timestamp_at(0)),
            ("net_b", "B", "P", 0, 0, 0.35, timestamp_at(0)),
            ("net_b", "C", None, 1, 0, 0.1, timestamp_at(0)),
            ("net_b", "D", "Q", 1, 1, NAN, timestamp_at(60)),
            ("net_b", "D", "Q", 1, 1, 0.9, timestamp_at(0)),
            ("net_c", "A", "P", 0, 1, 0.5, timestamp_at(0)),
            ("net_c", "B", "P", 0, 0, 0.5, timestamp_at(0)),
        ),
        test_scores=rows(
            "model image_id fold score written_at",
            *(
                ("net_a", "T1", fold, score, timestamp_at(1))
                for fold, score in enumerate([0.85, 0.15, 0.5, 0.5, 0.5])
            ),
            ("net_a", "T1", 0, 0.1, timestamp_at(0)),
            ("net_b", "T1", 0, 0.2, timestamp_at(0)),
            ("net_a", "T2", 0, 1.5, timestamp_at(1)),
            ("net_a", "T2", 0, 0.9, timestamp_at(0)),
        ),
        epoch_history=rows(
            "run_id model fold epoch valid_pauc valid_loss logged_at",
            *(
                (1, "m", 0, epoch, pauc, epoch, timestamp_at(1))
                for epoch, pauc in enumerate([0.1, NAN, 0.1, 0.05], start=1)
            ),
            (1, "m", 0, 2, 0.19, 2, timestamp_at(0)),
            (1, "m", 1, 1, 0.2, NAN, timestamp_at(0)),
            (2, "m", 0, 1, 0.15, 1, timestamp_at(0)),
            (3, "m", 0, 1, None, 1, timestamp_at(0)),
            (4, "m", 0, 1, 0.1, 1, timestamp_at(0)),
        ),
        prior_cohorts=rows(
            "image_name cohort patient_id tfrecord target age_approx",
            ("A", "older", None, None, 0, NAN),
            ("Z", "older", "Q", -1, 1, 30),
        ),
        archive_metadata=rows(
            "image_id patient_id lesion_id benign_malignant age_approx",
            ("X2", "P", "L", "benign", NAN),
            ("X1", "P", "L", "benign", None),
            *[("X3", None, None, None, 50)] * 2,
            ("X4", None, None, None, 50),
            ("T2", None, None, "Malignant", 50),
        ),
    )

    def run_job(job, *prefix, columns: str = "*") -> list[list]:
        output_rows = [
            list(row.values())
            for row in job(spark, input_dir)
            .select(*columns.split())
            .toArrow()
            .to_pylist()
        ]
        return sorted(
            (
                row[len(prefix) :]
                for row in output_rows
                if tuple(row[: len(prefix)]) == prefix
            ),
            key=str,
        )

    return run_job


def test_derived_features(result):
    shape = result(features.shape_features)
    colour = result(features.color_features)
    composite = result(features.composite_features)
    position = result(features.position_age_features)
    assert close(
        shape[0],
        ["A", 0.5, 0.25, 3.5, 2 / 3, 1.5, 1.5, 3 / 7, 3.75, log(10), 3.0, 1 / sqrt(pi)],
    )
    assert shape[1] == ["B", None, None, 0, None, None, 0, None, None, 0, 0, None]
    assert shape[3] == ["D", 1, -1, 2, -1, -1, 1, 0.5, 1, None, 1, None]
    assert close(colour[0][:9], ["A", 10.0, 24.0, 7.0, 0.25, 15.0, 1 / 3, 1.5, 100.0])
    assert close(colour[0][9:], [15.0, 45.0, 7 / sqrt(3), 5 / 3, 0.5, 29.0])
    assert colour[1] == ["B", 0, 0, 0, None, 0, None, None, 0, 0, 0, 0, 0, None, 0]
    assert close(composite[0], ["A", 2.75, 5 / 3, 2.0625, 15.0, 0.4, 4.0, 0.5])
    assert composite[1] == ["B", 0, 0, 0, 0, None, 0, 0]
    assert close(
        position[0],
        ["A", 13.0, atan(4 / 3), 117.0, 180.0, 4 / 45, 2.0, 90.0, 202.5, "arm_L"],
    )
    assert position[1] == ["B", 0, 0, 0, 0, None, None, 0, 0, None]
    assert {*shape[2], *colour[2], *composite[2], *position[2]} == {"C", None, "arm_L"}


def test_imputation_uses_training_medians_and_applies_to_tree_features(result):
    imputed_rows = result(
        features.median_imputation, columns="image_id age_approx tbp_lv_areamm2"
    )
    assert imputed_rows == [
        ["A", 45, 9],
        ["B", 0, 0],
        ["C", 22.5, 0],
        ["D", 22.5, -1],
        ["T1", 22.5, 0],
        ["T2", 100, 100],
    ]
    columns = "image_id size_age_interaction border_length_ratio sex_code"
    assert result(features.tree_feature_table, "T1", columns=columns) == [
        [22.5, None, -2]
    ]


def test_ordinal_and_one_hot_encoding(result):
    assert result(features.ordinal_encoding)[:4] == [
        ["test", "T1", -2, -1, 1, -1, -2],
        ["test", "T2", 2, -1, -1, -1, -1],
        ["train", "A", 2, -1, 1, -1, 1],
        ["train", "B", 0, -1, 0, -1, -1],
    ]
    t1_row, t2_row = result(features.one_hot_encoding, "test")
    assert t1_row[2] == [
        "site_ear",
        "tile_type_nan",
        "lv_location_L",
        "lv_location_simple_nan",
    ]
    assert (t1_row[1], t2_row[1]) == (
        [0, 1, 0, 1, 0, 1, 0, 1],
        [0, 0, 1, 1, 0, 0, 1, 1],
    )


def test_metadata_vectors_and_missing_features(result):
    vectors = dict(result(features.meta_feature_vectors, "train"))
    assert vectors["A"][:5] == pytest.approx([0.5, 1, log(3), log(5), 5])
    assert vectors["C"] == [0, -1, *[None] * 34, 1, 0, 0, 1, 0, 1, 0, 1]
    assert (vectors["B"][1], vectors["D"][1], vectors["D"][14]) == (-1, 0, None)
    missing_by_id = {
        row[1]: row[2:] for row in result(features.rows_with_missing_features)
    }
    assert {image_id: count for image_id, (count, _) in missing_by_id.items()} == {
        "C": 34,
        "D": 1,
        "T1": 33,
        "T2": 1,
    }
    assert (missing_by_id["D"][1], missing_by_id["T2"][1]) == (
        "tbp_lv_areamm2",
        "n_images",
    )
    image_counts = result(
        features.patient_image_counts, columns="image_id patient_images"
    )
    assert image_counts == [
        ["A", 2],
        ["B", 2],
        ["C", None],
        ["D", 1],
        ["T1", 1],
        ["T2", None],
    ]


def test_profiling_reports(result):
    assert result(profiling.class_balance) == [[4, 2, 2, 0.5, 0.5, 2, 0.5, 0.5, 0]]
    assert result(profiling.profile_external_sources, "archive") == [
        [6, 0, 2, 0, 1 / 3, 1, 4, 1]
    ]
    assert result(profiling.missing_value_report, "train_metadata", "age_approx") == [
        [4, 2, 0.5]
    ]
    frequencies = result(profiling.diagnosis_frequencies, "train_metadata", "iddx_full")
    assert frequencies == [["Mole", 1, 2, 3], ["mole", 2, 1, 3], [None, 1, None, 3]]


def test_external_datasets(result):
    cohort_rows = result(external.external_training_union, "cohort_older")
    assert cohort_rows == [["A", None, None, None, None, None, 0, "older/A.jpg"]]
    deduplicated_rows = result(
        external.archive_deduplication, columns="image_id age_approx copies"
    )
    assert deduplicated_rows == [
        ["T2", 50, 1],
        ["X1", None, 2],
        ["X3", 50, 2],
        ["X4", 50, 1],
    ]
    labels = result(external.archive_label_codes, columns="label class_code")
    assert labels == [["Malignant", 0], *[["benign", 1]] * 2, *[["unknown", 2]] * 3]
    assert result(external.external_overlap_audit) == [
        ["archive", "T2", False, True, False, False],
        ["archive", "X1", False, False, True, True],
        ["archive", "X2", False, False, True, True],
        ["cohort_older", "A", True, False, False, False],
        ["cohort_older", "Z", False, False, True, False],
    ]


def test_training_sets_and_fold_leakage(result):
    assert result(training_sets.fold_leak_audit, "net_a") == [
        [0, 2, 1, 1, 1, 1],
        [1, 2, 1, 2, 1, 1],
    ]
    assert result(training_sets.downsample_negatives) == [
        ["A", "P", 1],
        ["B", "P", 0],
        ["C", None, 0],
        ["D", "Q", 1],
    ]
    assert result(training_sets.pseudo_label_pool, "pseudo") == [
        ["T1", "P", 0.85, "positive"]
    ]


def test_roc_pauc_and_log_loss(result):
    assert result(evaluation.roc_points, "net_a") == [
        [0, 0, 1, 0, 0.5],
        [0.5, 1, 1, 0.5, 1],
        [0.9, 1, 0, 1, 1],
    ]
    assert close(
        result(evaluation.pauc_by_fold, "net_a"),
        [[0, 2, 1, 0.2, 0.11, 0.12], [1, 2, 1, 0.02, 0.11, 0.12]],
    )
    total_loss = 2 * log(2) - log(0.9)
    expected_losses = [
        [0, 2, -log(0.9) / 2, total_loss / 4],
        [1, 2, log(2), total_loss / 4],
    ]
    assert close(result(evaluation.log_loss_by_fold, "net_a"), expected_losses)
    assert close(
        result(evaluation.soft_label_metrics, "net_a"),
        [[4, (total_loss + 0.2 * 100) / 4, 0.12]],
    )
    pauc_by_fold = result(evaluation.feature_pauc_by_fold, "tbp_lv_deltaa")
    assert close(
        pauc_by_fold,
        [[0, 2, 1, 0.2], [1, 1, 1, None], *([fold, 0, 0, None] for fold in (2, 3, 4))],
    )


def test_training_logs(result):
    assert result(evaluation.epoch_improvement_log, 1, 0) == [
        [1, 0.1, None, True, False],
        [2, None, 0.1, False, False],
        [3, 0.1, 0.1, True, True],
        [4, 0.05, 0.1, False, False],
    ]
    leaderboard = result(evaluation.run_leaderboard)
    assert leaderboard[:2] == [[1, 5, 2, 0.15, 0.1, 1], [2, 1, 1, 0.15, 0.15, 1]]
    assert leaderboard[2:] == [[3, 1, 0, None, None, None], [4, 1, 1, 0.1, 0.1, 3]]
    curve = result(evaluation.learning_curves, columns="epoch trainings valid_pauc")
    assert close(curve[:2], [[1, 5, 0.1375], [2, 1, None]])


def test_streaming_jobs(result):
    assert result(streaming.stream_oof_upsert, "net_b", "D") == [
        [1, 1, None, None, timestamp_at(60)]
    ]
    expected_losses = [
        [timestamp_at(0), 4, 0, -log(0.55 * 0.65 * 0.9 * 0.9) / 4],
        [timestamp_at(60), 1, 1, None],
    ]
    assert close(result(streaming.stream_hourly_log_loss, "net_b"), expected_losses)
    assert close(
        result(streaming.stream_fold_ensemble, "net_a"),
        [["T1", 5, 0.5, True], ["T2", 0, None, False]],
    )
    assert result(streaming.stream_best_epoch, 1) == [
        [0, 4, 3, 0.1, 3],
        [1, 1, 1, 0.2, None],
    ]
