"""Training set construction: patient-grouped folds, class rebalancing and pseudo-labelling.

All of a patient's lesions are assigned to the same fold; a lesion with no patient ID forms its own group. Randomness
comes from hashing the seed and the row key. Unlike ``rand()``, this is independent of partitioning and row order, so
results are deterministic across task retries and reruns on other clusters.
"""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.operators.joins import skew_safe_join
from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    new_run_folder,
    scratch_folder,
)

SEED = 42
FOLDS = 5
NEGATIVES_PER_POSITIVE = 20
PSEUDO_THRESHOLD = 0.85
STRATA = ("positive", "untagged", "tagged", "indeterminate", "biopsied")

COST_TOLERANCE = 1e-12
GROUPS_PER_SLICE = 250_000
NUM_BUCKETS = 4_096
BUCKETS_PER_PARTITION = 16


def snake_folds(lesions: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``group_key`` and ``fold``, assigning groups in snake order by descending positive count, then row count."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    keyed_df = lesions.withColumn("group_key", F.coalesce("patient_id", "image_id"))
    groups_df = keyed_df.groupBy("group_key").agg(
        F.sum("target").alias("positives"), F.count("*").alias("lesions")
    )
    ranked_df = running_totals(
        groups_df, [F.desc("positives"), F.desc("lesions"), "group_key"]
    )
    cycle_pos = F.col("rows_before") % (2 * folds)
    assignment_df = ranked_df.select(
        "group_key",
        F.least(cycle_pos, 2 * folds - 1 - cycle_pos).cast("int").alias("fold"),
    )
    return skew_safe_join(
        keyed_df, assignment_df, ["group_key"], spread_by=["image_id"]
    )


def patient_folds_snake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Assign patients to folds in snake order, largest first. Writes ``lesions``, partitioned by fold."""
    run_dir = new_run_folder(spark, output_dir)
    assigned_df = snake_folds(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), folds
    )
    assigned_df.write.partitionBy("fold").parquet(f"{run_dir}/lesions")
    return (
        spark.read.schema(assigned_df.schema)
        .parquet(f"{run_dir}/lesions")
        .select("image_id", "group_key", "fold")
    )


def _assign_group_to_fold(
    fold_counts: list[list[int]], group: Sequence[int], class_totals: Sequence[int]
) -> int:
    """Assign a group to the fold that keeps each class most evenly distributed, and return that fold.

    Adds the per-class row counts in ``group`` to ``fold_counts[class][fold]`` in place. Ties go to the smallest fold.
    """
    folds = len(fold_counts[0])
    class_stats = [
        (counts, n_rows, total)
        for counts, n_rows, total in zip(fold_counts, group, class_totals)
        if total
    ]
    costs = [0.0] * folds
    for counts, n_rows, total in class_stats:
        # Scale the variance by folds squared to stay in integer arithmetic, so equal costs compare equal.
        scaled_variance = (
            folds * (sum(n * n for n in counts) + n_rows * n_rows)
            - (sum(counts) + n_rows) ** 2
        )
        for fold, n in enumerate(counts):
            costs[fold] += math.sqrt(scaled_variance + 2 * folds * n_rows * n) / (
                folds * total * len(class_stats)
            )
    cost_threshold = min(costs) + COST_TOLERANCE
    _, best_fold = min(
        (sum(counts), fold)
        for fold, counts in enumerate(zip(*fold_counts))
        if costs[fold] <= cost_threshold
    )
    for counts, n_rows in zip(fold_counts, group):
        counts[best_fold] += n_rows
    return best_fold


def greedy_folds(lesions: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``group_key`` and ``fold``, assigning groups greedily in descending order of class imbalance.

    Each assignment depends on all previous ones, so the groups (not the lesions) are split into bounded slices that
    executors process sequentially. Only the per-fold class counts carry over between slices. Runtime grows with the
    number of groups: for hundreds of millions, prefer ``snake_folds`` or ``shuffled_folds``.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    spark = lesions.sparkSession
    keyed_df = lesions.withColumn("group_key", F.coalesce("patient_id", "image_id"))
    groups_df = (
        keyed_df.groupBy("group_key")
        .agg(
            F.sum("target").alias("positives"),
            F.sum(1 - F.col("target")).alias("negatives"),
        )
        .checkpoint()
    )
    n_groups, *class_totals = groups_df.agg(
        F.count("*"), F.sum("positives"), F.sum("negatives")
    ).first()

    ranked_df = running_totals(
        groups_df, [F.abs(F.col("positives") - F.col("negatives")).desc(), "group_key"]
    )
    ranked_df = ranked_df.withColumn(
        "slice", F.floor(F.col("rows_before") / GROUPS_PER_SLICE)
    )

    def assign_folds(
        initial_counts: list[list[int]], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        local_counts = [list(counts) for counts in initial_counts]
        for batch in batches:
            group_counts = zip(
                batch["positives"].to_pylist(), batch["negatives"].to_pylist()
            )
            fold_ids = [
                _assign_group_to_fold(local_counts, group, class_totals)
                for group in group_counts
            ]
            yield batch.append_column("fold", pa.array(fold_ids, pa.int32()))

    fold_counts = [[0] * folds, [0] * folds]
    with scratch_folder(spark) as scratch_dir:
        ranked_df.write.partitionBy("slice").parquet(f"{scratch_dir}/queue")
        ranked_df = spark.read.schema(ranked_df.schema).parquet(f"{scratch_dir}/queue")
        for slice_id in range(n_groups // GROUPS_PER_SLICE + 1):
            path = f"{scratch_dir}/placed/slice={slice_id}"
            (
                ranked_df.filter(F.col("slice") == slice_id)
                .coalesce(1)
                .sortWithinPartitions("rows_before")
                .select("group_key", "positives", "negatives")
                .mapInArrow(
                    partial(assign_folds, fold_counts),
                    "group_key string, positives bigint, negatives bigint, fold int",
                )
                .write.parquet(path)
            )
            slice_counts_df = (
                spark.read.parquet(path).groupBy("fold").sum("positives", "negatives")
            )
            for fold, n_positives, n_negatives in slice_counts_df.collect():
                fold_counts[0][fold] += n_positives
                fold_counts[1][fold] += n_negatives
        assignment_df = spark.read.parquet(f"{scratch_dir}/placed").select(
            "group_key", "fold"
        )
        # The join checkpoints the assignment, so the result stays valid after the scratch directory is deleted.
        return skew_safe_join(
            keyed_df, assignment_df, ["group_key"], spread_by=["image_id"]
        )


def patient_folds_greedy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Assign patients to folds greedily, balancing both classes across folds at each step. Writes ``folds``."""
    run_dir = new_run_folder(spark, output_dir)
    assigned_df = greedy_folds(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), folds
    )
    assigned_df.select("image_id", "group_key", "fold").write.parquet(
        f"{run_dir}/folds"
    )
    return spark.read.parquet(f"{run_dir}/folds")


def shuffled_folds(
    lesions: DataFrame, folds: int = FOLDS, seed: int = SEED, group: str = "patient_id"
) -> DataFrame:
    """Add ``group_key`` and ``fold`` using a random stratified split, without sorting or shuffling the lesions.

    A seeded hash maps any number of groups to at most ``NUM_BUCKETS`` buckets. The buckets are assigned to folds
    greedily, roughly largest first, and the assignment is broadcast-joined to the lesions. Lesions with the same value
    in the ``group`` column are assigned to the same fold.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    keyed_df = lesions.withColumn("group_key", F.coalesce(group, "image_id"))
    for attempt in count():
        group_hash = F.xxhash64(F.lit(f"{seed}:bundle {attempt}"), "group_key")
        bucketed_df = keyed_df.withColumn(
            "bundle", F.shiftrightunsigned(group_hash, 1) % NUM_BUCKETS
        )
        bucket_stats_df = bucketed_df.groupBy("bundle").agg(
            F.sum("target").alias("positives"),
            F.sum(1 - F.col("target")).alias("negatives"),
            (F.min(group_hash) != F.max(group_hash)).alias("shared"),
        )
        buckets = sorted(bucket_stats_df.collect())
        # With very few groups, a bucket collision could leave a fold empty. Rehash in that case.
        if len(buckets) >= min(folds, NUM_BUCKETS) or not any(
            bucket.shared for bucket in buckets
        ):
            break

    class_totals = [
        sum(bucket.positives for bucket in buckets),
        sum(bucket.negatives for bucket in buckets),
    ]
    rng = random.Random(seed)

    def compute_priority(bucket: Row) -> float:
        max_class_share = max(
            bucket.positives / max(class_totals[0], 1),
            bucket.negatives / max(class_totals[1], 1),
        )
        return max_class_share * rng.uniform(0.5, 1.0)

    fold_ids = rng.sample(range(folds), folds)
    fold_counts = [[0] * folds, [0] * folds]
    bucket_to_fold = [0] * NUM_BUCKETS
    for bucket_id, n_positives, n_negatives, _ in sorted(
        buckets, key=compute_priority, reverse=True
    ):
        bucket_to_fold[bucket_id] = fold_ids[
            _assign_group_to_fold(fold_counts, (n_positives, n_negatives), class_totals)
        ]
    assignment_df = lesions.sparkSession.createDataFrame(
        pa.table(
            {"bundle": range(NUM_BUCKETS), "fold": pa.array(bucket_to_fold, pa.int32())}
        )
    )
    return bucketed_df.join(F.broadcast(assignment_df), "bundle").drop("bundle")


def patient_folds_shuffled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign patients to random stratified folds; vary the seed for repeated cross-validation.

    Writes ``folds``.
    """
    run_dir = new_run_folder(spark, output_dir)
    assigned_df = shuffled_folds(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), folds, seed
    )
    assigned_df.select("image_id", "target", "group_key", "fold").write.parquet(
        f"{run_dir}/folds"
    )
    return spark.read.parquet(f"{run_dir}/folds")


def fold_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fold sizes and patient leakage across folds for each model's out-of-fold scores."""
    patient_counts_df = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            *(
                F.max_by(name, "written_at").alias(name)
                for name in ("fold", "patient_id", "target")
            )
        )
        .groupBy("model", "fold", "patient_id")
        .agg(
            F.count("*").alias("lesions"),
            F.count_if(F.col("target") == 1).alias("positives"),
        )
    )
    # Each window partition has one row per fold, regardless of lesion count. Null patient IDs are not counted.
    is_leaked = (
        F.count("patient_id").over(Window.partitionBy("model", "patient_id")) > 1
    )
    return (
        patient_counts_df.withColumn("leaked", is_leaked)
        .groupBy("model", "fold")
        .agg(
            F.sum("lesions").alias("lesions"),
            F.sum("positives").alias("positives"),
            F.count("patient_id").alias("patients"),
            F.count_if("leaked").alias("leaked_patients"),
            F.sum(F.when(F.col("leaked"), F.col("lesions")).otherwise(0)).alias(
                "leaked_lesions"
            ),
        )
    )


def undersample_negatives(
    lesions: DataFrame, ratio: int = NEGATIVES_PER_POSITIVE
) -> DataFrame:
    """Return all P positives and the first ``ratio * P`` negatives ordered by ``image_id``.

    Only the IDs are ranked, to find the cutoff. The result is a simple filter that is pushed down to the scan.
    """
    if ratio < 0:
        raise ValueError(f"the ratio must not be negative, but is {ratio}")
    is_positive = F.col("target") == 1
    max_negatives = ratio * lesions.filter(is_positive).count()
    ranked_df = running_totals(
        lesions.filter(~is_positive).select("image_id"), ["image_id"]
    )
    (cutoff_id,) = (
        ranked_df.filter(F.col("rows_before") < max_negatives)
        .agg(F.max("image_id"))
        .first()
    )
    return lesions.filter(is_positive | (F.col("image_id") <= cutoff_id))


def downsample_negatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: int = NEGATIVES_PER_POSITIVE,
) -> DataFrame:
    """Keep all positives and ``ratio`` negatives per positive, selected in ID order. Writes ``thinned``."""
    run_dir = new_run_folder(spark, output_dir)
    sampled_df = undersample_negatives(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), ratio
    )
    sampled_df.write.parquet(f"{run_dir}/thinned")
    return spark.read.parquet(f"{run_dir}/thinned").select(
        "image_id", "patient_id", "target"
    )


def mark_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    fractions: Mapping,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``sampled`` flag for an exact fraction of each stratum, with sample sizes rounded half to even.

    Strata not listed in ``fractions`` are kept in full. Each group defined by the ``by`` columns, such as a held-out
    fold, is sampled independently. The broadcast tables have one row per group and listed stratum.

    The rows with the lowest hashes are selected. Hashes are uniform, so their high bits split a stratum into evenly
    sized buckets, each much smaller than a shuffle partition. The bucket counts identify which bucket contains the
    cutoff, and only that bucket is sorted.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"shares must lie in [0, 1]: {dict(fractions)}")
    ensure_checkpoint_dir(df.sparkSession)
    # Use decimals so that a product such as 30 * 0.15 is exactly 4.5 before rounding.
    fraction = F.coalesce(
        *(
            F.when(F.col(stratum_col) == name, Decimal(f"{value:.15f}"))
            for name, value in fractions.items()
        )
    )
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:sample"), "image_id"), 1)
    keys = [*by, stratum_col]
    n_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.shiftright(row_hash, 63 - n_buckets.bit_length())
    candidates_df = df.filter(fraction.isNotNull()).select(
        *keys, bucket.alias("bucket"), row_hash.alias("draw"), "image_id"
    )

    stratum_window = Window.partitionBy(*keys)
    sample_size = F.bround(F.sum("count").over(stratum_window) * fraction).cast(
        "bigint"
    )
    rows_in_lower_buckets = F.sum("count").over(
        stratum_window.orderBy("bucket")
    ) - F.col("count")
    cutoff_buckets_df = (
        candidates_df.groupBy(*keys, "bucket")
        .count()
        .withColumn("places_left", sample_size - rows_in_lower_buckets)
        .filter(F.col("places_left").between(1, F.col("count")))
    )
    cutoffs_df = (
        candidates_df.join(F.broadcast(cutoff_buckets_df), [*keys, "bucket"])
        .withColumn(
            "place", F.row_number().over(stratum_window.orderBy("draw", "image_id"))
        )
        .filter(F.col("place") == F.col("places_left"))
        .select(
            *keys, F.col("draw").alias("last_draw"), F.col("image_id").alias("last_id")
        )
        .checkpoint()
    )
    is_within_cutoff = (row_hash < F.col("last_draw")) | (
        (row_hash == F.col("last_draw")) & (F.col("image_id") <= F.col("last_id"))
    )
    is_sampled = F.coalesce(is_within_cutoff, fraction.isNull()).alias("sampled")
    return df.join(F.broadcast(cutoffs_df), keys, "left").select(
        *df.drop("sampled").columns, is_sampled
    )


def debug_subsample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Build a small, randomly ordered sample for debugging: all positives and exactly ``share`` of the negatives.

    Writes ``subsample``.
    """
    run_dir = new_run_folder(spark, output_dir)
    lesions_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    sampled_df = mark_stratified_sample(lesions_df, "target", {0: share}, seed).filter(
        F.col("sampled")
    )
    shuffled_df = running_totals(
        sampled_df, [F.xxhash64(F.lit(f"{seed}:position"), "image_id"), "image_id"]
    )
    shuffled_df.select(
        F.col("rows_before").alias("position"), *lesions_df.columns
    ).write.parquet(f"{run_dir}/subsample")
    return spark.read.parquet(f"{run_dir}/subsample").select(
        "position", "image_id", "target"
    )


@dataclass(frozen=True)
class BalanceSettings:
    """Settings for undersampling ordinary negatives, soft-labelling suspicious ones and oversampling positives.

    A negative is *untagged* if no doctor tagged it, *tagged* if it was tagged but not biopsied, and *indeterminate* or
    *biopsied* after a biopsy. An untagged lesion with a biopsy belongs to two strata unless ``exclusive`` is set.
    """

    untagged_share: float = 0.15
    tagged_share: float = 0.3
    tagged_label: float = 0.02
    indeterminate_label: float = 0.1
    biopsied_label: float = 0.2
    positive_copies: int = 20
    exclusive: bool = False


def soft_label(balance: BalanceSettings) -> Column:
    """Return a single soft label per lesion, taken from the most suspicious stratum it belongs to."""
    has_biopsy = F.col("iddx_2").isNotNull()
    return (
        F.when(F.col("target") == 1, 1.0)
        .when(
            has_biopsy & (F.col("iddx_1") == "Indeterminate"),
            balance.indeterminate_label,
        )
        .when(has_biopsy, balance.biopsied_label)
        .when(F.col("lesion_id").isNotNull(), balance.tagged_label)
        .otherwise(0.0)
    )


def build_resampling_plan(
    lesions: DataFrame,
    balance: BalanceSettings,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per lesion and matching ``stratum``, with its ``soft_target`` and number of ``copies``."""
    is_negative = F.col("target") == 0
    is_tagged = F.col("lesion_id").isNotNull()
    has_biopsy = F.col("iddx_2").isNotNull()
    is_indeterminate = F.col("iddx_1").eqNullSafe("Indeterminate")
    strata = [
        ("positive", ~is_negative, 1),
        (
            "biopsied",
            is_negative & has_biopsy & ~is_indeterminate,
            balance.biopsied_label,
        ),
        (
            "indeterminate",
            is_negative & has_biopsy & is_indeterminate,
            balance.indeterminate_label,
        ),
        ("tagged", is_negative & is_tagged & ~has_biopsy, balance.tagged_label),
        ("untagged", is_negative & ~is_tagged & ~(has_biopsy & balance.exclusive), 0),
    ]
    stratum_structs = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("stratum"), F.lit(float(label)).alias("soft_target")
            ),
        )
        for name, condition, label in strata
    ]
    stratified_df = lesions.select("*", F.inline(F.array(*stratum_structs))).filter(
        F.col("stratum").isNotNull()
    )
    fractions = {"untagged": balance.untagged_share, "tagged": balance.tagged_share}
    copies = F.when(F.col("stratum") == "positive", balance.positive_copies).otherwise(
        F.col("sampled").cast("int")
    )
    return (
        mark_stratified_sample(stratified_df, "stratum", fractions, seed, by)
        .withColumn("copies", copies)
        .drop("sampled")
    )


def balance_with_soft_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    balance: BalanceSettings = BalanceSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Undersample ordinary negatives, assign soft labels to suspicious negatives and oversample positives.

    Writes ``balanced``, with one row per copy and the soft label as the target. Returns the number of copies per
    lesion and stratum.
    """
    run_dir = new_run_folder(spark, output_dir)
    plan_df = build_resampling_plan(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), balance, seed
    )
    (
        plan_df.filter(F.col("copies") > 0)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("target", F.col("soft_target"))
        .drop("soft_target", "copies")
        .write.parquet(f"{run_dir}/balanced")
    )
    return plan_df.select("image_id", "stratum", "soft_target", "copies")


def balanced_fold_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    balance: BalanceSettings = BalanceSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Write a rebalanced training set and an unmodified validation set per fold, and return row counts by stratum.

    Each training set is built only from the other folds, so oversampled rows cannot leak into validation. Writes
    ``training``, partitioned by ``held_out``, and ``validation``, partitioned by ``fold``. Raises ``RuntimeError`` if
    a patient appears in both sets of a fold.
    """
    run_dir = new_run_folder(spark, output_dir)
    validation_df = snake_folds(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), folds
    )
    validation_df.write.partitionBy("fold").parquet(f"{run_dir}/validation")
    validation_df = spark.read.schema(validation_df.schema).parquet(
        f"{run_dir}/validation"
    )

    exploded_df = validation_df.withColumn(
        "held_out", F.explode(F.lit(list(range(folds))))
    )
    plan_df = build_resampling_plan(
        exploded_df.filter(F.col("fold") != F.col("held_out")),
        balance,
        seed,
        by=["held_out"],
    )
    train_df = (
        plan_df.filter(F.col("copies") > 0)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("target", F.col("soft_target"))
        .drop("soft_target", "copies")
    )
    train_df.write.partitionBy("held_out").parquet(f"{run_dir}/training")
    train_df = spark.read.schema(train_df.schema).parquet(f"{run_dir}/training")

    held_out_fold = F.col("held_out").alias("fold")
    train_groups_df = train_df.select(held_out_fold, "group_key").distinct()
    leak = train_groups_df.join(
        validation_df.select("fold", "group_key").distinct(), ["fold", "group_key"]
    ).first()
    if leak:
        raise RuntimeError(
            f"{leak.group_key} is in the training and the validation set of fold {leak.fold}"
        )

    validation_strata_df = validation_df.select(
        "fold", F.lit("validation").alias("stratum")
    )
    source_groups = (
        plan_df.select(held_out_fold, "stratum")
        .unionByName(validation_strata_df)
        .groupBy("fold", "stratum")
    )
    output_groups = (
        train_df.select(held_out_fold, "stratum")
        .unionByName(validation_strata_df)
        .groupBy("fold", "stratum")
    )
    return (
        spark.range(folds)
        .select(
            F.col("id").cast("int").alias("fold"),
            F.explode(F.lit([*STRATA, "validation"])).alias("stratum"),
        )
        .join(
            source_groups.agg(F.count("*").alias("source_rows")),
            ["fold", "stratum"],
            "left",
        )
        .join(
            output_groups.agg(F.count("*").alias("set_rows")),
            ["fold", "stratum"],
            "left",
        )
        .fillna(0)
    )


def class_weighted_draws(lesions: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample as many rows as the input has, with replacement, weighting each lesion by its inverse class size.

    This is equivalent to choosing a class uniformly and then one of its lesions uniformly, which avoids computing
    cumulative weights.
    """
    n_positives, n_negatives = lesions.agg(
        F.count_if(F.col("target") == 1), F.count_if(F.col("target") == 0)
    ).first()
    indexed_df = running_totals(
        lesions.select("image_id", "target"), ["image_id"], by=["target"]
    ).select("image_id", "target", F.col("rows_before").alias("position"))

    random_bit = F.xxhash64(F.lit(f"{seed}:class"), "draw_no") >= 0
    is_positive_draw = (
        random_bit if n_positives and n_negatives else F.lit(n_positives > 0)
    )
    class_size = F.when(is_positive_draw, n_positives).otherwise(n_negatives)
    draws_df = (
        lesions.sparkSession.range(n_positives + n_negatives)
        .toDF("draw_no")
        .withColumn("target", is_positive_draw.cast("int"))
        .withColumn(
            "position",
            F.pmod(F.xxhash64(F.lit(f"{seed}:member"), "draw_no"), class_size),
        )
        .withColumn("weight", F.try_divide(F.lit(1), class_size))
    )
    sampled_df = skew_safe_join(
        draws_df, indexed_df, ["target", "position"], spread_by=["draw_no"]
    )
    return sampled_df.select("draw_no", "image_id", "target", "weight")


def class_weighted_draw(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample one epoch of lesions with replacement, weighted so that both classes are equally likely."""
    lesions_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    return class_weighted_draws(lesions_df, seed)


def pseudo_label_pool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "net_a",
    fold: int = 0,
    threshold: float = PSEUDO_THRESHOLD,
) -> DataFrame:
    """Pseudo-label the test lesions with one model checkpoint's scores and union them with the labelled lesions.

    Scores are kept as soft labels; the threshold only determines the pool. Writes ``pools``.
    """
    run_dir = new_run_folder(spark, output_dir)
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    test_df = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    predictions_df = (
        spark.read.parquet(f"{data_dir}/test_scores.parquet")
        .filter((F.col("model") == model) & (F.col("fold") == fold))
        .groupBy("image_id")
        .agg(F.max_by("score", "written_at").alias("label"))
        .filter(F.col("label").between(0, 1))
    )

    labelled_df = train_df.withColumns(
        {"origin": F.lit("labelled"), "label": F.col("target").cast("double")}
    )
    pseudo_labelled_df = test_df.join(predictions_df, "image_id").withColumn(
        "origin", F.lit("pseudo")
    )
    is_positive = F.coalesce(F.col("target") == 1, F.col("label") >= threshold)
    pools_df = labelled_df.unionByName(pseudo_labelled_df, allowMissingColumns=True)
    pools_df.withColumn(
        "pool", F.when(is_positive, "positive").otherwise("negative")
    ).write.parquet(f"{run_dir}/pools")
    return spark.read.parquet(f"{run_dir}/pools").select(
        "origin", "image_id", "patient_id", "label", "pool"
    )


def sample_balanced_pools(
    members: DataFrame,
    threshold: float = PSEUDO_THRESHOLD,
    seed: int = SEED,
    in_turn: bool = False,
) -> DataFrame:
    """Split ``members`` (origin, image_id, label) into positive and negative pools and sample with replacement.

    The sample is twice the size of the positive pool. Each draw selects a pool with equal probability, and a second
    hash selects a row within it. With ``in_turn``, the row index is instead ``draw_no`` modulo the pool size, with
    labelled rows first, so only the start of a large pool is sampled. Returns no rows if either pool is empty.
    """
    ensure_checkpoint_dir(members.sparkSession)
    is_positive = F.col("label") >= F.when(
        F.col("origin") == "labelled", 1.0
    ).otherwise(threshold)
    pools_df = members.withColumn(
        "pool", F.when(is_positive, "positive").otherwise("negative")
    ).checkpoint()
    n_positives, n_negatives = pools_df.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    indexed_df = running_totals(pools_df, ["origin", "image_id"], by=["pool"]).select(
        "pool", F.col("rows_before").alias("position"), "origin", "image_id", "label"
    )

    is_positive_draw = F.xxhash64(F.lit(f"{seed}:pool"), "draw_no") >= 0
    raw_index = (
        F.col("draw_no") if in_turn else F.xxhash64(F.lit(f"{seed}:member"), "draw_no")
    )
    draws_df = (
        members.sparkSession.range(2 * n_positives if n_negatives else 0)
        .toDF("draw_no")
        .withColumn("pool", F.when(is_positive_draw, "positive").otherwise("negative"))
        .withColumn(
            "position",
            F.pmod(
                raw_index, F.when(is_positive_draw, n_positives).otherwise(n_negatives)
            ),
        )
    )
    return skew_safe_join(
        draws_df, indexed_df, ["pool", "position"], spread_by=["draw_no"]
    ).drop("position")


def balanced_pseudo_epoch(
    spark: SparkSession,
    data_dir: str,
    model: str = "net_a",
    fold: int = 0,
    threshold: float = PSEUDO_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Build one self-training epoch by sampling the positive and negative pools with equal probability."""
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    test_df = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    pseudo_labelled_df = (
        spark.read.parquet(f"{data_dir}/test_scores.parquet")
        .filter((F.col("model") == model) & (F.col("fold") == fold))
        .groupBy("image_id")
        .agg(F.max_by("score", "written_at").alias("label"))
        .filter(F.col("label").between(0, 1))
        .join(test_df, "image_id", "left_semi")
        .withColumn("origin", F.lit("pseudo"))
    )
    labelled_df = train_df.select(
        "image_id", F.col("target").alias("label"), F.lit("labelled").alias("origin")
    )
    return sample_balanced_pools(
        labelled_df.unionByName(pseudo_labelled_df), threshold, seed, in_turn=True
    )
