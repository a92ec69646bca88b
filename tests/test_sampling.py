import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foldwright.operators import joins
from foldwright.plans import training_sets
from foldwright.plans.training_sets import BalanceSettings
from foldwright.plans.training_sets_sql import PSEUDO_LABEL_POOL
from foldwright.sources.schemas import TABLES
from tests.support import (
    index_by_id,
    create_local_df,
    run_sql,
    read_latest_table,
    read_table_rows,
)

SOFT_LABELS = {
    "positive": 1.0,
    "untagged": 0.0,
    "tagged": 0.02,
    "indeterminate": 0.1,
    "biopsied": 0.2,
}


def expected_strata(lesion: dict) -> list[str]:
    if lesion["target"] == 1:
        return ["positive"]
    untagged = ["untagged"] if lesion["lesion_id"] is None else []
    if lesion["iddx_2"] is None:
        return untagged or ["tagged"]
    return [
        *untagged,
        "indeterminate" if lesion["iddx_1"] == "Indeterminate" else "biopsied",
    ]


def make_numbered_lesions(spark, num_rows: int, num_positives: int):
    return create_local_df(
        spark,
        [(f"{n:06d}", int(n < num_positives)) for n in range(num_rows)],
        "image_id string, target int",
    )


def test_balancing_samples_exact_fractions_and_writes_all_copies(spark, data_dir, out):
    plan = training_sets.balance_with_soft_labels(spark, data_dir, out).collect()
    expected = [
        (row["image_id"], stratum)
        for row in read_table_rows(data_dir, "train_metadata")
        for stratum in expected_strata(row)
    ]
    assert sorted((row.image_id, row.stratum) for row in plan) == sorted(expected)
    assert all(row.soft_target == SOFT_LABELS[row.stratum] for row in plan)

    stratum_sizes = Counter(stratum for _, stratum in expected)
    sampling_rates = {
        "positive": 20,
        "untagged": Fraction(15, 100),
        "tagged": Fraction(30, 100),
    }
    for stratum, size in stratum_sizes.items():
        assert sum(row.copies for row in plan if row.stratum == stratum) == round(
            size * sampling_rates.get(stratum, 1)
        )
    balanced_df = read_latest_table(spark, out, "balanced")
    assert set(TABLES["train_metadata"].names) < set(balanced_df.columns)
    copy_counts = Counter(
        map(tuple, balanced_df.select("image_id", "stratum", "target").collect())
    )
    assert copy_counts == {
        (row.image_id, row.stratum, row.soft_target): row.copies
        for row in plan
        if row.copies
    }


def test_exclusive_mode_assigns_each_lesion_to_one_stratum(spark, awkward):
    lesions = spark.read.parquet(f"{awkward}/train_metadata.parquet")
    settings = BalanceSettings(
        untagged_share=1, tagged_share=0, positive_copies=3, exclusive=True
    )
    plan = training_sets.build_resampling_plan(lesions, settings).collect()
    assert len(index_by_id(plan)) == lesions.count()
    assert {
        (row.stratum, row.copies)
        for row in plan
        if row.stratum in ("untagged", "tagged", "positive")
    } == {
        ("untagged", 1),
        ("tagged", 0),
        ("positive", 3),
    }


def test_sample_sizes_are_rounded_half_to_even(spark):
    rows = [
        (f"{size}_{n}", size, "kind")
        for size in (3, 10, 30, 50, 70)
        for n in range(size)
    ]
    df = create_local_df(spark, rows, "image_id string, size int, stratum string")
    marked_df = training_sets.mark_stratified_sample(
        df, "stratum", {"kind": 0.15}, by=["size"]
    )
    assert Counter(
        row.size for row in marked_df.filter(F.col("sampled")).collect()
    ) == {10: 2, 30: 4, 50: 8, 70: 10}


def test_sample_is_uniform_and_depends_only_on_seed(spark, monkeypatch):
    def get_sampled_ids(lesions, seed: int = 42) -> set[str]:
        marked_df = training_sets.mark_stratified_sample(
            lesions, "target", {0: 0.25}, seed
        )
        return {row.image_id for row in marked_df.collect() if row.sampled}

    lesions = make_numbered_lesions(spark, 20_000, 0)
    sampled_ids = get_sampled_ids(lesions)
    assert len(sampled_ids) == 5000
    assert all(
        400 < count < 600
        for count in Counter(int(image_id) // 2000 for image_id in sampled_ids).values()
    )
    assert len(sampled_ids & get_sampled_ids(lesions, seed=1)) < 1500
    monkeypatch.setattr(training_sets, "BUCKETS_PER_PARTITION", 1)
    assert get_sampled_ids(lesions.repartition(5)) == sampled_ids


def test_fold_sets_do_not_leak_patients_or_oversampled_rows_into_validation(
    spark, awkward, out
):
    report = training_sets.balanced_fold_sets(spark, awkward, out).collect()
    training, validation = (
        read_latest_table(spark, out, name).collect()
        for name in ("training", "validation")
    )
    written_counts = Counter((row.held_out, row.stratum) for row in training)
    written_counts.update((row.fold, "validation") for row in validation)
    assert written_counts == Counter(
        {(row.fold, row.stratum): row.set_rows for row in report}
    )
    assert all(row.target == SOFT_LABELS[row.stratum] for row in training)
    assert {row.target for row in validation} == {0, 1}
    assert not {(row.held_out, row.group_key) for row in training} & {
        (row.fold, row.group_key) for row in validation
    }


@pytest.mark.parametrize(
    "positives, ratio, kept",
    [(0, 20, 0), (3, 2, 9), (3, 0, 3), (30, 20, 100), (100, 20, 100)],
)
def test_undersampling_keeps_first_negatives(spark, positives, ratio, kept):
    undersampled_df = training_sets.undersample_negatives(
        make_numbered_lesions(spark, 100, positives), ratio
    )
    assert sorted(int(row.image_id) for row in undersampled_df.collect()) == list(
        range(kept)
    )


def test_debug_subsample_has_exact_class_counts_and_is_shuffled(spark, data_dir, out):
    lesions = read_table_rows(data_dir, "train_metadata")
    rows = sorted(training_sets.debug_subsample(spark, data_dir, out).collect())
    class_counts = Counter(row["target"] for row in lesions)
    assert Counter(row.target for row in index_by_id(rows).values()) == {
        1: class_counts[1],
        0: round(Fraction(class_counts[0], 10)),
    }
    assert [row.position for row in rows] == list(range(len(rows)))
    assert (
        0.3
        < sum(a.image_id < b.image_id for a, b in zip(rows, rows[1:])) / len(rows)
        < 0.7
    )
    assert len(read_latest_table(spark, out, "subsample").columns) == 56


def test_weighted_sampling_balances_classes(spark, data_dir):
    targets = {
        row["image_id"]: row["target"]
        for row in read_table_rows(data_dir, "train_metadata")
    }
    draws = training_sets.class_weighted_draw(spark, data_dir).collect()
    class_counts = Counter(targets.values())
    assert sorted(row.draw_no for row in draws) == list(range(len(targets)))
    assert all(
        row.target == targets[row.image_id]
        and row.weight == 1 / class_counts[row.target]
        for row in draws
    )
    for target, size in class_counts.items():
        sampled_ids = [row.image_id for row in draws if row.target == target]
        assert len(sampled_ids) == pytest.approx(
            len(targets) / 2, abs=2.5 * math.sqrt(len(targets))
        )
        assert len(set(sampled_ids)) == pytest.approx(
            size * (1 - (1 - 1 / size) ** len(sampled_ids)), abs=2 * math.sqrt(size)
        )


def test_weighted_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    lesions = make_numbered_lesions(spark, 3000, 1)
    broadcast_result = sorted(training_sets.class_weighted_draws(lesions).collect())
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    assert (
        sorted(training_sets.class_weighted_draws(lesions.repartition(7)).collect())
        == broadcast_result
    )


def test_pseudo_label_epoch_cycles_through_both_pools(spark, data_dir):
    members = run_sql(
        data_dir, f"{PSEUDO_LABEL_POOL} ORDER BY origin, image_id"
    ).to_pylist()
    pools = {
        name: [row for row in members if row["pool"] == name]
        for name in ("positive", "negative")
    }
    draws = training_sets.balanced_pseudo_epoch(spark, data_dir).collect()
    num_positives = len(pools["positive"])
    assert sorted(row.draw_no for row in draws) == list(range(2 * num_positives))
    assert sum(row.pool == "positive" for row in draws) == pytest.approx(
        num_positives, abs=4 * math.sqrt(num_positives)
    )
    for row in draws:
        expected = pools[row.pool][row.draw_no % len(pools[row.pool])]
        assert (row.origin, row.image_id, row.label) == (
            expected["origin"],
            expected["image_id"],
            expected["label"],
        )


@pytest.mark.parametrize("positives", [0, 5])
def test_balanced_sampling_returns_no_rows_if_either_pool_is_empty(spark, positives):
    lesions = make_numbered_lesions(spark, 5, positives)
    members = lesions.select(
        F.lit("labelled").alias("origin"), "image_id", F.col("target").alias("label")
    )
    assert training_sets.sample_balanced_pools(members).collect() == []
