"""Gradient-boosted trees on the tabular features: cross-validation, submission, tuning and experiments.

Models are trained with Spark ML, which runs a short Spark job for every level of every tree. Independent fits are
therefore submitted concurrently from threads to use idle cores. Each fit caches its own copy of the rows, so
concurrency is limited on large tables, where ``foldwright.operators.boosting`` trains all folds in shared passes.

Every job accepts the output directory of ``tree_feature_table`` as ``features_dir``, and then reads the precomputed
features instead of recomputing them.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, reduce
from statistics import fmean
from threading import Lock, Semaphore
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.operators.boosting import MAX_DEPTH, boost_fold_models
from foldwright.operators.metrics import partial_auc
from foldwright.plans.features import (
    encode_tree_features,
    fit_category_codes,
    fit_medians,
)
from foldwright.plans.images import backbone_image_embeddings
from foldwright.plans.training_sets import (
    FOLDS,
    SEED,
    mark_stratified_sample,
    shuffled_folds,
)
from foldwright.session import CODEGEN_METHOD_LIMIT_CONF, overridden, run_concurrently
from foldwright.sources.schemas import check_schemas
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_tables,
    find_latest_run,
    new_run_folder,
)

# Non-feature columns of a training table.
KEY_COLUMNS = ["image_id", "target", "fold"]
GROUP_COLUMNS = ["patient_id", "group_key"]

# Spark ML trees do not accept nulls. A sentinel below all real values lets a single split isolate missing values.
MISSING_SENTINEL = -1e30

# Used when a score is required but no model could be fitted because the training folds lack a class.
FALLBACK_SCORE = 0.5

MAX_FOLDS = 1_000

# Partition sizing: add a task per MIN_ROWS_PER_TASK rows up to FEW_TASKS, then grow tasks up to MAX_ROWS_PER_TASK.
FEW_TASKS = 8
MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 2_000_000

# Task budget shared by concurrent fits, unless their row counts require more.
SHARED_TASKS = 40

# Per-core budget of cached rows across all running fits, at about 450 bytes per row.
CACHED_ROWS_PER_CORE = 2_000_000

# At or above this row count, a scan costs more than transferring the rows to Python, so folds train in shared passes.
SHARED_PASS_ROWS = 100_000

SEARCH_RANGES = {
    "max_depth": (1, 8),
    "min_leaf_rows": (5, 100),
    "feature_share": (0.4, 1.0),
    "row_share": (0.4, 1.0),
}
EXTENDED_SEARCH_RANGES = {
    **SEARCH_RANGES,
    "learning_rate": (0.02, 0.5),
    "positive_weight": (1.0, 4.0),
}
TRIALS_PER_WAVE = 7

# Search radius around the best trial in the second wave, as a fraction of each range. Halves with every later wave.
INITIAL_SEARCH_RADIUS = 0.25


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Positive lesions have sample weight ``positive_weight``; negatives have weight 1."""

    trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 7
    min_leaf_rows: int = 89
    feature_share: float = 0.84
    row_share: float = 0.94
    positive_weight: float = 1.0
    seed: int = SEED


# For experiments that fit dozens of models: a fifth as many trees, with five times the learning rate.
EXPLORATORY_SETTINGS = TreeSettings(trees=40, learning_rate=0.25)

# For hyperparameter searches, which fit over a hundred models. Ten trees reach nearly the partial AUC of forty.
TUNING_SETTINGS = replace(EXPLORATORY_SETTINGS, trees=10)

# Maps each held-out fold to the model fitted on the other folds, or to None if those lack a class.
FoldModels = dict[int, GBTClassificationModel | None]


class TrainingSet(NamedTuple):
    """Checkpointed rows (``KEY_COLUMNS`` and ``features``), feature names, and row counts per fold and class.

    The ``turns`` semaphore limits concurrent fits. ``placed()`` returns the same rows, partitioned and sorted by id.
    """

    rows: DataFrame
    features: list[str]
    folds: list[int]
    sizes: dict[tuple[int, int], int]
    turns: Semaphore
    placed: Callable[[], DataFrame]


class EliminationStep(NamedTuple):
    """One feature elimination step: the features dropped so far, in order, and the results on the remaining ones."""

    dropped: list[str]
    data: TrainingSet
    models: FoldModels
    pauc: float | None


def load_training_features(
    train_df: DataFrame, features_run: str | None, save_in: str | None = None
) -> DataFrame:
    """Return each training lesion's id, patient, target and 79 features, read from ``features_run`` or recomputed.

    The ``medians`` and ``category_codes`` used for encoding are written to the run directory ``save_in``, if given.
    """
    spark = train_df.sparkSession
    if features_run:
        medians = spark.read.parquet(f"{features_run}/medians")
        codes = spark.read.parquet(f"{features_run}/category_codes")
        features_df = (
            spark.read.parquet(f"{features_run}/tree_features")
            .filter(F.col("split") == "train")
            .drop("split")
        )
    else:
        medians = fit_medians(train_df)
        codes = fit_category_codes(train_df)
        features_df = encode_tree_features(
            train_df, ["image_id", "patient_id", "target"], medians, codes
        )
    if save_in:
        medians.write.parquet(f"{save_in}/medians")
        codes.write.parquet(f"{save_in}/category_codes")
    return features_df


def fitting_tasks(rows: int, concurrent_fits: int = FOLDS) -> int:
    """Return the partition count for training. Each of thousands of jobs scans every partition.

    Partitioning affects row sampling, so the count depends only on ``rows`` and ``concurrent_fits``, and a seed gives
    the same model on any cluster. It is kept low because a task shuffles the same histograms per tree regardless of
    its row count.
    """
    target_tasks = min(
        rows // MIN_ROWS_PER_TASK + 1,
        FEW_TASKS,
        math.ceil(SHARED_TASKS / max(concurrent_fits, 1)),
    )
    return max(math.ceil(rows / MAX_ROWS_PER_TASK), target_tasks)


def with_feature_vector(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing doubles with ``MISSING_SENTINEL`` and add the ``features`` vector column."""
    filled_df = table.fillna(
        MISSING_SENTINEL, [name for name, dtype in table.dtypes if dtype == "double"]
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        filled_df
    )


def assemble_training_set(
    table: DataFrame, concurrent_fits: int = FOLDS
) -> TrainingSet:
    """Assemble all columns except ``KEY_COLUMNS`` and ``GROUP_COLUMNS`` into a feature vector, once for all fits.

    ``concurrent_fits`` is the approximate number of fits that run at once. Partitioning and sorting by id makes Spark
    ML's row sampling, and thus the model, reproducible. Shared passes need no such ordering, so a table large enough
    for them is shuffled, sorted and checkpointed again lazily, when a Spark ML estimator first needs it.
    """
    ensure_checkpoint_dir(table.sparkSession)
    features = [
        name for name in table.columns if name not in KEY_COLUMNS + GROUP_COLUMNS
    ]
    with overridden(table.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
        df = (
            with_feature_vector(table, features)
            .select(*KEY_COLUMNS, "features")
            .checkpoint()
        )
    counts = df.groupBy("fold", "target").count().take(2 * MAX_FOLDS + 1)
    if len(counts) > 2 * MAX_FOLDS:
        raise ValueError(f"expected at most {MAX_FOLDS} folds")
    sizes = {(fold, target): count for fold, target, count in counts}

    total = sum(sizes.values())
    cores = table.sparkSession.sparkContext.defaultParallelism
    semaphore = Semaphore(math.ceil(cores * CACHED_ROWS_PER_CORE / max(total, 1)))
    partition_lock = Lock()
    folds = sorted({fold for fold, _ in sizes})

    @cache
    def partition_by_id() -> DataFrame:
        return (
            df.repartition(fitting_tasks(total, concurrent_fits), "image_id")
            .sortWithinPartitions("image_id")
            .checkpoint()
        )

    def get_sorted() -> DataFrame:
        with partition_lock:
            return partition_by_id()

    return TrainingSet(
        df if total >= SHARED_PASS_ROWS else get_sorted(),
        features,
        folds,
        sizes,
        semaphore,
        get_sorted,
    )


def drop_features(data: TrainingSet, dropped: Sequence[str]) -> TrainingSet:
    """Remove the ``dropped`` features from the feature vectors, reusing the checkpointed rows."""
    keep_indices = [i for i, name in enumerate(data.features) if name not in dropped]

    def slice_features(rows: DataFrame) -> DataFrame:
        slicer = VectorSlicer(
            inputCol="features", outputCol="kept", indices=keep_indices
        )
        return slicer.transform(rows).select(
            *KEY_COLUMNS, F.col("kept").alias("features")
        )

    features = [data.features[i] for i in keep_indices]
    return data._replace(
        rows=slice_features(data.rows),
        features=features,
        placed=lambda: slice_features(data.placed()),
    )


def build_gbt_classifier(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        labelCol="target",
        weightCol="weight",
        predictionCol="",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        seed=settings.seed,
    ).setRawPredictionCol("")


def _can_fit(data: TrainingSet, held_out: int) -> bool:
    return len({target for fold, target in data.sizes if fold != held_out}) > 1


def get_training_rows(
    data: TrainingSet, held_out: int, positive_weight: float
) -> DataFrame | None:
    """Return the rows outside the held-out fold with a ``weight`` column, or None if they lack a class."""
    if not _can_fit(data, held_out):
        return None
    weight = F.when(F.col("target") == 1, positive_weight).otherwise(1.0)
    return data.placed().filter(F.col("fold") != held_out).withColumn("weight", weight)


def _can_fit_jointly(data: TrainingSet, settings: TreeSettings) -> bool:
    """Return whether to use ``boost_fold_models``. Labels other than 0 and 1 are left for Spark to reject."""
    is_binary = {target for _, target in data.sizes} == {0, 1}
    settings_supported = settings.trees > 0 and 1 <= settings.max_depth <= MAX_DEPTH
    return (
        is_binary
        and settings_supported
        and sum(data.sizes.values()) >= SHARED_PASS_ROWS
    )


def fit_fold_models(
    data: TrainingSet,
    folds: Sequence[int],
    settings: TreeSettings,
    save_in: str | None = None,
    resume_from: str | None = None,
) -> FoldModels:
    """Fit one model per held-out fold.

    Each model is saved to the run directory ``save_in`` as soon as it is fitted. Models already saved by a run in the
    output directory ``resume_from`` are loaded instead.
    """
    spark = data.rows.sparkSession
    # Spark writes a model's "data" subdirectory last, so it indicates a complete save.
    saved_paths = {
        fold: list_completed_tables(spark, resume_from, f"models/fold{fold}/data")
        for fold in folds
    }
    pending, joint_models = [
        fold for fold in folds if not saved_paths[fold] and _can_fit(data, fold)
    ], {}
    if pending and _can_fit_jointly(data, settings):
        with data.turns:
            joint_models = boost_fold_models(
                data.rows,
                pending,
                build_gbt_classifier(settings),
                settings.positive_weight,
            )

    def load_or_fit(held_out: int) -> GBTClassificationModel | None:
        if saved_paths[held_out]:
            return GBTClassificationModel.load(
                saved_paths[held_out][-1].removesuffix("/data")
            )
        if not _can_fit(data, held_out):
            return None
        if (model := joint_models.get(held_out)) is None:
            with data.turns:
                model = build_gbt_classifier(settings).fit(
                    get_training_rows(data, held_out, settings.positive_weight)
                )
        if save_in:
            model.save(f"{save_in}/models/fold{held_out}")
        return model

    return run_concurrently(spark, load_or_fit, folds)


def score_rows(
    rows: DataFrame,
    models: Sequence[Transformer | None],
    undecided: float | None = None,
) -> DataFrame:
    """Replace ``features`` with ``scores`` (each model's positive-class probability) and their mean, ``score``."""
    rows = rows.withColumn("scores", F.array().cast("array<double>"))
    columns = rows.columns
    for model in models:
        score = F.lit(undecided).cast("double")
        if model is not None:
            rows, score = model.transform(rows), vector_to_array("probability")[1]
        rows = rows.withColumn("scores", F.array_append("scores", score)).select(
            *columns
        )
    total = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    return rows.withColumn("score", F.try_divide(total, F.lit(len(models)))).drop(
        "features"
    )


def score_out_of_fold(
    data: TrainingSet, *ensembles: FoldModels, undecided: float | None = None
) -> DataFrame:
    """Score each row with every ensemble's out-of-fold model, falling back to ``undecided`` if there is none."""
    fold_dfs = [
        score_rows(
            data.rows.filter(F.col("fold") == fold),
            [models[fold] for models in ensembles],
            undecided,
        )
        for fold in data.folds
    ]
    return (
        reduce(DataFrame.union, fold_dfs)
        if fold_dfs
        else score_rows(data.rows, [None] * len(ensembles), undecided)
    )


def store_out_of_fold(scores_df: DataFrame, run: str) -> DataFrame:
    """Write the output of ``score_out_of_fold`` to ``oof`` and return it.

    Also writes ``pauc``, the partial AUC per fold, with the pooled value under a null fold.
    """
    scores_df.drop("scores").write.parquet(f"{run}/oof")
    oof_df = scores_df.sparkSession.read.parquet(f"{run}/oof")
    eval_df = oof_df.dropna(subset="score").withColumn(
        "fold", F.explode(F.array("fold", F.lit(None)))
    )
    partial_auc(eval_df, by=["fold"]).write.parquet(f"{run}/pauc")
    return oof_df


def score_with_stored_trees(
    lesions_df: DataFrame,
    model_dir: str,
    extra_features: Sequence[str] = (),
    undecided: float | None = None,
) -> DataFrame:
    """Apply a completed training run's encoding and fold models to new lesions, adding ``scores`` and mean ``score``.

    ``extra_features`` are the columns that followed the tabular features in training; they are kept in the output.
    A fold without a model scores ``undecided``, or is skipped if that is None.
    """
    spark = lesions_df.sparkSession
    # A training run writes its settings only after all folds have been fitted.
    model_run = find_latest_run(spark, model_dir, "settings")
    medians = spark.read.parquet(f"{model_run}/medians")
    codes = spark.read.parquet(f"{model_run}/category_codes")
    folds, features = (
        spark.read.parquet(f"{model_run}/settings").select("folds", "features").first()
    )
    models = []
    for fold in folds:
        if saved_paths := list_completed_tables(
            spark, model_dir, f"models/fold{fold}/data"
        ):
            models.append(
                GBTClassificationModel.load(saved_paths[-1].removesuffix("/data"))
            )
        elif undecided is not None:
            models.append(None)

    features_df = encode_tree_features(
        lesions_df, ["image_id", *extra_features], medians, codes
    )
    features_df = features_df.withColumn("given", F.struct("image_id", *extra_features))
    assembled_df = with_feature_vector(features_df, features)
    return score_rows(assembled_df.select("given.*", "features"), models, undecided)


def store_settings(
    data: TrainingSet, folds: Sequence[int], settings: TreeSettings, run: str
) -> None:
    """Write the model metadata that ``score_with_stored_trees`` needs, marking the training run as complete."""
    metadata = pa.Table.from_pylist([{"features": data.features, **asdict(settings)}])
    metadata = metadata.append_column(
        "folds", pa.array([list(folds)], pa.list_(pa.int32()))
    )
    data.rows.sparkSession.createDataFrame(metadata).write.parquet(f"{run}/settings")


def rank_features(features: Sequence[str], models: FoldModels) -> list[dict]:
    """Return each feature's per-fold gain importance, mean importance and 1-based rank, least important first."""
    zeros = [0.0] * len(features)
    importances = [
        model.featureImportances.toArray().tolist() if model else zeros
        for model in models.values()
    ]
    ranked = sorted(
        (sum(values) / len(values), name, list(values))
        for name, values in zip(features, zip(*importances))
    )
    return [
        {
            "feature": name,
            "fold_importances": values,
            "importance": mean,
            "position": position,
        }
        for position, (mean, name, values) in enumerate(ranked, start=1)
    ]


def train_boosted_trees_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    settings: TreeSettings = TreeSettings(),
    debug_share: float | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Cross-validate boosted trees on patient-grouped folds and return each lesion's out-of-fold score.

    ``debug_share`` downsamples the negatives to that fraction for debug runs. Writes ``medians``, ``category_codes``,
    ``models``, ``settings``, ``oof``, ``pauc`` and ``importances``. A rerun with the same ``output_dir`` and input
    files fits only the missing folds.
    """
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    check_schemas(train_metadata=train_df)
    features_run = features_dir and find_latest_run(
        spark, features_dir, "tree_features"
    )
    run = new_run_folder(
        spark,
        output_dir,
        ("trees", folds, settings, debug_share, features_run),
        inputs=[train_df],
    )

    df = load_training_features(train_df, features_run, save_in=run)
    if debug_share is not None:
        df = mark_stratified_sample(
            df, "target", {0: debug_share}, settings.seed
        ).filter(F.col("sampled"))
    data = assemble_training_set(
        shuffled_folds(df.drop("sampled"), folds, settings.seed)
    )

    models = fit_fold_models(
        data, range(folds), settings, save_in=run, resume_from=output_dir
    )
    store_settings(data, range(folds), settings, run)
    importances_df = spark.createDataFrame(
        pa.Table.from_pylist(rank_features(data.features, models))
    )
    importances_df.write.parquet(f"{run}/importances")

    oof_df = store_out_of_fold(
        score_out_of_fold(data, models, undecided=FALLBACK_SCORE), run
    )
    pauc_by_fold = dict(
        spark.read.parquet(f"{run}/pauc").select("fold", "pauc").collect()
    )
    fold_pauc = F.lit([pauc_by_fold.get(fold) for fold in range(folds)]).cast(
        "array<double>"
    )[F.col("fold")]
    return oof_df.withColumns(
        {
            "fold_pauc": fold_pauc,
            "pooled_pauc": F.lit(pauc_by_fold.get(None)).cast("double"),
        }
    )


def boosted_trees_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    folds: int = FOLDS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score the test lesions by averaging the saved fold models. Writes ``submission`` and ``unscored``.

    ``model_dir`` is the output directory of ``train_tuned_trees`` or ``train_boosted_trees_cv``. If omitted, the
    latter runs first with ``folds`` and ``settings``, writing to the ``training`` subdirectory.
    """
    run = new_run_folder(spark, output_dir)
    test_df = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    template_df = spark.read.parquet(f"{data_dir}/submission_template.parquet")
    check_schemas(test_metadata=test_df, submission_template=template_df)
    if model_dir is None:
        model_dir = f"{output_dir or run}/training"
        train_boosted_trees_cv(spark, data_dir, model_dir, folds, settings)

    submission_df = (
        template_df.join(
            score_with_stored_trees(test_df, model_dir, undecided=FALLBACK_SCORE),
            "image_id",
            "left",
        )
        .select(
            "image_id",
            F.col("score").isNotNull().alias("scored"),
            F.col("scores").alias("fold_scores"),
            F.col("score").alias("target"),
        )
        .checkpoint()
    )
    submission_df.filter(~F.col("scored")).select("image_id").write.parquet(
        f"{run}/unscored"
    )
    submission_df.select("image_id", "target").write.csv(
        f"{run}/submission", header=True
    )
    return submission_df


def train_embedding_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embeddings_dir: str | None = None,
    folds: int = FOLDS,
    settings: TreeSettings = EXPLORATORY_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Cross-validate boosted trees on the tabular features combined with each lesion's image embedding.

    ``embeddings_dir`` is the output directory of ``backbone_image_embeddings``. If omitted, that job runs first,
    writing to the ``vectors`` subdirectory. Lesions without an embedding are still trained on and scored, and are
    listed in ``without_vector``. Writes ``models``, ``oof`` and ``pauc``, and resumes like ``train_boosted_trees_cv``.
    """
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    check_schemas(train_metadata=train_df)
    features_run = features_dir and find_latest_run(
        spark, features_dir, "tree_features"
    )
    embeddings_run = embeddings_dir and find_latest_run(
        spark, embeddings_dir, "embeddings"
    )
    inputs = (
        [train_df]
        if embeddings_run
        else [train_df, spark.read.parquet(f"{data_dir}/train_images.parquet")]
    )
    run = new_run_folder(
        spark,
        output_dir,
        ("embedding trees", folds, settings, features_run, embeddings_run),
        inputs,
    )
    if not embeddings_run:
        embeddings_dir = f"{output_dir or run}/vectors"
        if not list_completed_tables(spark, embeddings_dir, "embeddings"):
            backbone_image_embeddings(spark, data_dir, embeddings_dir, stores=["train"])
        embeddings_run = find_latest_run(spark, embeddings_dir, "embeddings")

    embeddings_df = spark.read.parquet(f"{embeddings_run}/embeddings").filter(
        F.col("store") == "train"
    )
    train_df.select("image_id").join(
        embeddings_df, "image_id", "left_anti"
    ).write.parquet(f"{run}/without_vector")
    embedding_dim = embeddings_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    embedding_cols = [
        F.get("embedding", i).cast("double").alias(f"embedding_{i}")
        for i in range(embedding_dim)
    ]
    df = shuffled_folds(
        load_training_features(train_df, features_run, save_in=run),
        folds,
        settings.seed,
    )
    data = assemble_training_set(
        df.join(embeddings_df, "image_id", "left").select(*df.columns, *embedding_cols)
    )

    models = fit_fold_models(
        data, range(folds), settings, save_in=run, resume_from=output_dir
    )
    store_settings(data, range(folds), settings, run)
    return (
        store_out_of_fold(score_out_of_fold(data, models), run)
        .join(
            embeddings_df.select("image_id", F.lit(True).alias("has_vector")),
            "image_id",
            "left",
        )
        .fillna({"has_vector": False})
        .select(
            *KEY_COLUMNS,
            "has_vector",
            F.lit(len(data.features)).alias("n_features"),
            "score",
        )
    )


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    settings: TreeSettings = EXPLORATORY_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the tabular features by mean gain importance across the fold models, least important first."""
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    df = load_training_features(
        train_df, features_dir and find_latest_run(spark, features_dir, "tree_features")
    )
    data = assemble_training_set(shuffled_folds(df, folds, settings.seed))

    ranked = rank_features(data.features, fit_fold_models(data, range(folds), settings))
    return spark.createDataFrame(pa.Table.from_pylist(ranked)).withColumn(
        "position", F.col("position").cast("int")
    )


def eliminate_features(
    data: TrainingSet, folds: int, settings: TreeSettings, drops: int, run: str
) -> EliminationStep:
    """Drop the least important feature and refit ``drops`` times, and return the best step (the earliest on ties).

    Writes per-step metrics to ``steps``, feature importances to ``importances``, and the best step's feature list to
    ``best_features``.
    """
    spark = data.rows.sparkSession
    steps, importances, dropped = [], [], []
    for round_no in range(drops + 1):
        reduced_data = drop_features(data, dropped)
        models = fit_fold_models(reduced_data, range(folds), settings)
        pauc = (
            partial_auc(
                score_out_of_fold(reduced_data, models)
                .checkpoint()
                .dropna(subset="score")
            )
            .first()
            .pauc
        )
        steps.append(EliminationStep(dropped, reduced_data, models, pauc))

        ranked = rank_features(reduced_data.features, models)
        importances += [{"round_no": round_no, **entry} for entry in ranked]
        dropped = [*dropped, ranked[0]["feature"]]

    best_step = max(steps, key=lambda step: round(step.pauc or 0.0, 12))
    metrics = [
        (i, len(step.data.features), step.dropped[-1] if i else None, step.pauc)
        for i, step in enumerate(steps)
    ]
    report_df = spark.createDataFrame(
        metrics, "round_no int, n_features int, dropped_feature string, pauc double"
    )
    report_df.coalesce(1).write.parquet(f"{run}/steps")
    spark.createDataFrame(pa.Table.from_pylist(importances)).write.parquet(
        f"{run}/importances"
    )
    spark.createDataFrame(pa.table({"feature": best_step.data.features})).write.parquet(
        f"{run}/best_features"
    )
    return best_step


def drop_weakest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drops: int = 3,
    folds: int = FOLDS,
    settings: TreeSettings = EXPLORATORY_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Run ``drops`` rounds of recursive feature elimination and return each round's cross-validation metrics.

    Writes the ``importances`` of every fit, and the highest-scoring feature list as ``best_features``.
    """
    run = new_run_folder(spark, output_dir)
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    df = load_training_features(
        train_df, features_dir and find_latest_run(spark, features_dir, "tree_features")
    )
    data = assemble_training_set(shuffled_folds(df, folds, settings.seed))

    eliminate_features(data, folds, settings, drops, run)
    return spark.read.parquet(f"{run}/steps")


def seed_vote_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: int = 7,
    folds: int = FOLDS,
    settings: TreeSettings = EXPLORATORY_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Reduce variance by averaging, per fold, models that differ only in their row and feature sampling seed.

    Writes ``oof``, and the partial AUC of the ensemble and of each member as ``pauc``.
    """
    run = new_run_folder(spark, output_dir)
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    df = load_training_features(
        train_df, features_dir and find_latest_run(spark, features_dir, "tree_features")
    )
    data = assemble_training_set(
        shuffled_folds(df, folds, settings.seed), members * folds
    )

    models = run_concurrently(
        spark,
        lambda i: fit_fold_models(data, data.folds, replace(settings, seed=i)),
        range(members),
    )
    scores_df = score_out_of_fold(data, *models.values(), undecided=FALLBACK_SCORE)
    scores_df.withColumnRenamed("scores", "member_scores").write.parquet(f"{run}/oof")
    oof_df = spark.read.parquet(f"{run}/oof")

    score_cols = {
        "vote": F.col("score"),
        **{f"seed_{i}": F.col("member_scores")[i] for i in range(members)},
    }
    unpivoted_df = oof_df.withColumns(score_cols).unpivot(
        "target", list(score_cols), "voter", "ballot"
    )
    partial_auc(unpivoted_df, score="ballot", by=["voter"]).write.parquet(f"{run}/pauc")
    return oof_df


def propose_settings(
    base: TreeSettings,
    trial: int,
    best_settings: TreeSettings | None,
    ranges: Mapping[str, tuple] = SEARCH_RANGES,
) -> TreeSettings:
    """Sample a trial's hyperparameters from the full ``ranges``, or within a shrinking radius of ``best_settings``."""
    rng = random.Random(f"{base.seed}:{trial}")
    params = {}
    for name, (low, high) in ranges.items():
        is_integer = isinstance(low, int)
        if best_settings:
            radius = (
                (high - low)
                * INITIAL_SEARCH_RADIUS
                / 2 ** (trial // TRIALS_PER_WAVE - 1)
            )
            low = max(low, getattr(best_settings, name) - radius)
            high = min(high, getattr(best_settings, name) + radius)
        params[name] = (
            rng.randint(round(low), round(high))
            if is_integer
            else rng.uniform(low, high)
        )
    return replace(base, **params)


def search_settings(
    data: TrainingSet,
    folds: int,
    base: TreeSettings,
    ranges: Mapping[str, tuple],
    trials: int,
    run: str,
    resume_from: str | None,
) -> TreeSettings:
    """Return the settings with the highest mean partial AUC across folds, or the first tried if none has a score.

    Trials run in waves: the first samples the full ranges, and each later one narrows in on the best trial so far. All
    fits in a wave run concurrently and are evaluated in one pass. Writes each wave's results under ``trials``, the
    combined results as ``search``, and ``best_settings``. Trials already evaluated by a run in the output directory
    ``resume_from`` are skipped.
    """
    spark, pauc_by_trial = data.rows.sparkSession, {}

    def load_results(path: str) -> None:
        for trial, fold, pauc in (
            spark.read.parquet(path).select("trial", "fold", "pauc").collect()
        ):
            pauc_by_trial.setdefault(trial, {})[fold] = pauc

    def cross_validate(configs: Mapping[int, TreeSettings]) -> None:
        models = run_concurrently(
            spark,
            lambda trial: fit_fold_models(data, data.folds, configs[trial]),
            configs,
        )
        trial_scores = F.explode(
            F.map_from_arrays(F.lit(list(configs)), "scores")
        ).alias("trial", "score")
        oof_df = (
            score_out_of_fold(data, *models.values())
            .checkpoint()
            .select("fold", "target", trial_scores)
        )
        partial_auc(oof_df.dropna(subset="score"), by=["trial", "fold"]).write.parquet(
            f"{run}/trials/{min(configs)}"
        )
        load_results(f"{run}/trials/{min(configs)}")

    for path in list_completed_tables(spark, resume_from, "trials/*"):
        load_results(path)

    # Candidates are deterministic given the seed and earlier results, so a resumed search proposes the same ones.
    candidates, fold_paucs, mean_paucs, best_trial = {}, {}, {}, None
    for start in range(0, trials, TRIALS_PER_WAVE):
        wave = range(start, min(start + TRIALS_PER_WAVE, trials))
        candidates.update(
            {
                trial: propose_settings(base, trial, candidates.get(best_trial), ranges)
                for trial in wave
            }
        )
        if pending := {
            trial: candidates[trial] for trial in wave if trial not in pauc_by_trial
        }:
            cross_validate(pending)
        for trial in wave:
            fold_paucs[trial] = [
                pauc_by_trial.get(trial, {}).get(fold) for fold in range(folds)
            ]
            if valid_paucs := [pauc for pauc in fold_paucs[trial] if pauc is not None]:
                mean_paucs[trial] = fmean(valid_paucs)
        best_trial = max(mean_paucs, key=mean_paucs.get, default=None)

    rows = [
        {
            "trial": trial,
            "max_leaves": 2**candidate.max_depth,
            **asdict(candidate),
            "fold_paucs": fold_paucs[trial],
            "mean_pauc": mean_paucs.get(trial),
            "is_best": trial == best_trial,
        }
        for trial, candidate in candidates.items()
    ]
    spark.createDataFrame(
        rows,
        "trial int, max_leaves int, feature_share double, row_share double, min_leaf_rows int, resample_every int, "
        "l1 double, l2 double, fold_paucs array<double>, mean_pauc double, is_best boolean, "
        "learning_rate double, positive_weight double",
    ).coalesce(1).write.parquet(f"{run}/search")
    best_settings = candidates.get(best_trial or 0, base)
    spark.createDataFrame(pa.Table.from_pylist([asdict(best_settings)])).write.parquet(
        f"{run}/best_settings"
    )
    return best_settings


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 21,
    folds: int = FOLDS,
    settings: TreeSettings = TUNING_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Tune depth, leaf size and subsampling rates to maximize the mean partial AUC across folds.

    Spark ML trees have no L1 or L2 penalty and resample for every tree, so ``l1``, ``l2`` and ``resample_every`` are
    null. Writes ``best_settings`` and each completed trial; a rerun with the same ``output_dir`` skips those trials.
    """
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    features_run = features_dir and find_latest_run(
        spark, features_dir, "tree_features"
    )
    run = new_run_folder(
        spark, output_dir, ("tuning", folds, settings, features_run), inputs=[train_df]
    )
    df = load_training_features(train_df, features_run)
    data = assemble_training_set(
        shuffled_folds(df, folds, settings.seed), TRIALS_PER_WAVE * folds
    )

    search_settings(
        data, folds, settings, SEARCH_RANGES, trials, run, resume_from=output_dir
    )
    return spark.read.parquet(f"{run}/search").drop("learning_rate", "positive_weight")


def train_tuned_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_dir: str | None = None,
    feature_list_dir: str | None = None,
    trials: int = 21,
    drops: int = 3,
    folds: int = FOLDS,
    settings: TreeSettings = TUNING_SETTINGS,
    features_dir: str | None = None,
) -> DataFrame:
    """Tune hyperparameters (including learning rate and positive weight), select features and save the best models.

    Pass an earlier output directory containing ``best_settings`` as ``settings_dir`` to skip tuning, or one containing
    ``best_features`` as ``feature_list_dir`` to skip feature elimination. In the latter case, ``all_features_pauc`` is
    null unless the list includes every feature. Writes the outputs of those two steps, plus ``medians``,
    ``category_codes``, ``models``, ``oof`` and ``pauc``.
    """
    train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    check_schemas(train_metadata=train_df)
    features_run = features_dir and find_latest_run(
        spark, features_dir, "tree_features"
    )
    settings_run = settings_dir and find_latest_run(
        spark, settings_dir, "best_settings"
    )
    feature_list_run = feature_list_dir and find_latest_run(
        spark, feature_list_dir, "best_features"
    )
    run_config = (
        "tuned trees",
        trials,
        drops,
        folds,
        settings,
        features_run,
        settings_run,
        feature_list_run,
    )
    run = new_run_folder(spark, output_dir, run_config, inputs=[train_df])
    if settings_run:
        settings = TreeSettings(
            **spark.read.parquet(f"{settings_run}/best_settings").first().asDict()
        )
    df = load_training_features(train_df, features_run, save_in=run)
    data = assemble_training_set(
        shuffled_folds(df, folds, settings.seed), TRIALS_PER_WAVE * folds
    )

    if not settings_run:
        settings = search_settings(
            data,
            folds,
            settings,
            EXTENDED_SEARCH_RANGES,
            trials,
            run,
            resume_from=output_dir,
        )
    if feature_list_run:
        selected_features = [
            row.feature
            for row in spark.read.parquet(f"{feature_list_run}/best_features").collect()
        ]
        steps = sorted(spark.read.parquet(f"{feature_list_run}/steps").collect())
        dropped = [
            step.dropped_feature
            for step in steps[1:]
            if step.dropped_feature not in selected_features
        ]
        data = drop_features(data, dropped)
        all_features_pauc = None
        models = fit_fold_models(
            data, range(folds), settings, save_in=run, resume_from=output_dir
        )
    else:
        dropped, data, models, _ = eliminate_features(data, folds, settings, drops, run)
        all_features_pauc = min(spark.read.parquet(f"{run}/steps").collect()).pauc
        for fold, model in models.items():
            if model is not None:
                model.save(f"{run}/models/fold{fold}")
    store_settings(data, range(folds), settings, run)

    oof_df = store_out_of_fold(score_out_of_fold(data, models), run)
    pooled_pauc = dict(
        spark.read.parquet(f"{run}/pauc").select("fold", "pauc").collect()
    ).get(None)
    return oof_df.withColumns(
        {
            "learning_rate": F.lit(settings.learning_rate),
            "positive_weight": F.lit(settings.positive_weight),
            "max_leaves": F.lit(2**settings.max_depth),
            "feature_share": F.lit(settings.feature_share),
            "row_share": F.lit(settings.row_share),
            "min_leaf_rows": F.lit(settings.min_leaf_rows),
            "dropped_features": F.lit(dropped).cast("array<string>"),
            "all_features_pauc": F.lit(
                all_features_pauc if dropped else pooled_pauc
            ).cast("double"),
            "pooled_pauc": F.lit(pooled_pauc).cast("double"),
        }
    )
