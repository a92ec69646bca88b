import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.operators import joins, ordering
from foldwright.operators.ordering import exact_quantiles, running_totals
from foldwright.plans.profiling import profile_metadata
from tests.awkward import timestamp_at
from tests.support import (
    create_local_df,
    get_executed_plan,
    read_latest_table,
    write_tables,
)


def test_rows_are_numbered_per_group_in_key_order(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(9), f"{rng.choice('zZé')}{n}")
        for n in range(3000)
    ]
    df = create_local_df(spark, rows, "kind string, size int, name string")
    actual = defaultdict(list)
    for row in (
        running_totals(df, [F.desc("size"), "name"], by=["kind"])
        .orderBy("rows_before")
        .collect()
    ):
        assert row.rows_before == len(actual[row.kind])
        actual[row.kind].append(row.name)
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert actual == {
        kind: [name for row_kind, _, name in sorted_rows if row_kind == kind]
        for kind in ("a", "b", None)
    }


@pytest.mark.parametrize("rows", [0, 1, 2, 5000])
def test_global_row_numbering_avoids_single_partition(spark, rows):
    numbered_df = running_totals(spark.range(rows), [F.desc("id")])
    assert sorted(numbered_df.collect()) == [
        (n, rows - 1 - n, rows) for n in range(rows)
    ]
    assert rows < 100 or "SinglePartition" not in get_executed_plan(numbered_df)


def test_null_and_nan_keys_follow_spark_sort_order(spark):
    keys = [None, float("-inf"), -1.0, 0.0, *range(1, 200), float("inf"), float("nan")]
    df = create_local_df(
        spark, list(enumerate(keys)), "expected bigint, key double"
    ).repartition(3)
    assert all(
        row.rows_before == row.expected for row in running_totals(df, ["key"]).collect()
    )


def test_running_totals_return_exclusive_prefix_sum_and_group_total(spark):
    totals = running_totals(spark.range(1000), ["id"], {"sum": F.col("id")}).collect()
    assert all(
        row.sum_before == row.id * (row.id - 1) // 2 and row.sum_total == 499_500
        for row in totals
    )


def test_partitions_stay_balanced_for_narrow_key_range(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(200_000).select(
        (0.5 + F.col("id") * F.col("id") * 1e-15).alias("key")
    )
    partition_sizes = Counter(
        row[0]
        for row in running_totals(skewed_df, ["key"])
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 2 * 200_000 / len(partition_sizes)


def test_profiles_single_value_and_all_null_columns(spark, tmp_path, out):
    lesions = [
        {"image_id": "b", "tbp_lv_a": 4.0},
        {"image_id": "a", "tbp_lv_a": float("nan")},
    ]
    data_dir = write_tables(tmp_path / "in", train_metadata=lesions, test_metadata=[])
    profile = {
        row[:2]: row[2:]
        for row in profile_metadata(spark, data_dir, out, preview_rows=1).collect()
    }
    assert profile["train", "tbp_lv_a"] == (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)
    assert profile["train", "tbp_lv_b"] == (0, *[None] * 7)
    assert [
        row.image_id for row in read_latest_table(spark, out, "train_preview").collect()
    ] == ["a"]


def test_quantiles_are_exact_at_and_around_heavily_repeated_value(spark):
    values = sorted([*range(2001), *[700] * 1000])
    df = create_local_df(
        spark, [("only", value) for value in values], "name string, value double"
    ).repartition(5)
    ranks = [0, 699, 700, 1200, 1700, 1701, 3000]
    actual = exact_quantiles(
        df, {f"at_{rank}": rank / 3000 for rank in ranks}, by=["name"]
    ).first()
    assert [actual[f"at_{rank}"] for rank in ranks] == pytest.approx(
        [values[rank] for rank in ranks]
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.lognormal(size=30_001),
        "lumpy": rng.choice([0, 1, 7.5], 30_001, p=[0.5, 0.4, 0.1]),
        "halves": np.repeat([1.0, 9.0], 2000),
        **{f"short_{size}": rng.normal(size=size) for size in (1, 2, 1999, 2000, 2001)},
    }
    rows = [
        (name, value)
        for name, values in columns.items()
        for value in [*values.tolist(), None, float("nan")]
    ]
    df = create_local_df(
        spark, [*rows, ("none", None)], "name string, value double"
    ).repartition(7)
    probabilities = {"least": 0.0, "odd": 0.12345, "median": 0.5, "most": 1.0}
    actual = exact_quantiles(df, probabilities, by=["name"]).collect()
    assert {row.name for row in actual} == set(columns)
    for row in actual:
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(columns[row.name], list(probabilities.values()))
        )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_distributes_hot_key_and_preserves_all_rows(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        (F.col("id") % 999).cast("string")
    )
    skewed_df = session.range(60_000).withColumn("key", join_key)
    lookup_df = (
        skewed_df.select("key")
        .distinct()
        .dropna()
        .withColumn("fact", F.concat("key", F.lit("!")))
    )
    joined = (
        joins.skew_safe_join(skewed_df, lookup_df, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined) == list(range(60_000))
    assert all(row.fact == (row.key and f"{row.key}!") for row in joined)
    assert max(Counter(row.task for row in joined).values()) < 0.2 * len(joined)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    many_small_rows = spark.range(100).withColumn("text", F.lit("x"))
    few_large_rows = spark.range(2).withColumn("text", F.lit("x" * 9000))
    assert "SortMergeJoin" not in get_executed_plan(
        joins.skew_safe_join(spark.range(9), many_small_rows, ["id"], ["id"])
    )
    assert "SortMergeJoin" in get_executed_plan(
        joins.skew_safe_join(spark.range(9), few_large_rows, ["id"], ["id"])
    )


@pytest.mark.parametrize("margin, sketches", [(0.2, 0), (0.0, 1)])
def test_large_table_medians_are_exact_and_use_full_sketch_only_outside_sampled_bounds(
    spark, monkeypatch, margin, sketches
):
    rng, calls = np.random.default_rng(0), []
    values = {"spread": rng.normal(size=4000), "tied": rng.integers(3, size=4000) * 1.0}
    values["gaps"] = np.where(np.arange(4000) % 401, np.nan, values["spread"])
    rows = [(*map(float, row), None) for row in zip(*values.values())]
    df = create_local_df(
        spark, rows, "spread double, tied double, gaps double, nothing double"
    )
    monkeypatch.setattr(ordering, "SCOUTED_ROWS", 400)
    monkeypatch.setattr(ordering, "SCOUTING_MARGIN", margin)
    monkeypatch.setattr(
        ordering,
        "exact_quantiles",
        lambda *args: calls.append(args) or exact_quantiles(*args),
    )
    actual = dict(ordering.exact_medians(df, df.columns).collect())
    assert actual == {
        index: np.nanmedian(column) for index, column in enumerate(values.values())
    }
    assert len(calls) == sketches
