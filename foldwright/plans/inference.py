"""Run inference on the test lesions with saved models and populate the submission template.

The models in ``model_files`` are logistic regressions: a bias plus weights keyed by pooled colour and metadata feature
names. Images are reduced to one logit per model map-side, so joins never shuffle image bytes. Scores are joined by id.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.images import POOL_CELLS, image_status, average_pool
from foldwright.operators.images import to_arrow_lists, map_images
from foldwright.plans.features import (
    INDICATOR_PREFIXES,
    SCALED_FEATURES,
    encode_metadata,
    find_missing_features,
    indicator_names,
)
from foldwright.plans.training_sets import FOLDS
from foldwright.sources.schemas import check_schemas
from foldwright.sources.storage import new_run_folder

POOL_FEATURES = [f"pool_{index}" for index in range(3 * POOL_CELLS**2)]

# Example: fold2_pAUC0.1311_Loss0.4020_epoch6.bin. The end is not anchored, so backup copies also match.
FOLD_CHECKPOINT_PATTERN = (
    r"\Afold(\d{1,9})_pAUC(\d+(?:\.\d+)?)_Loss(\d+(?:\.\d+)?)_epoch(\d{1,9})\.bin"
)


class LinearModel(NamedTuple):
    """A bias and weights keyed by feature name. Features absent from the model have weight 0."""

    bias: float
    weights: Counter


def select_best_checkpoints(model_files: DataFrame, folds: int) -> DataFrame:
    """Return the best checkpoint's name and metrics, and the ``candidates`` count, per ``model_dir`` and fold.

    Ranks by highest partial AUC, then latest epoch, then lowest ``file_name``. The name and metrics are null for a
    fold with no checkpoint.
    """
    parsed = model_files.select(
        "model_dir",
        "file_name",
        F.regexp_extract("file_name", FOLD_CHECKPOINT_PATTERN, 1)
        .try_cast("int")
        .alias("named_fold"),
        F.regexp_extract("file_name", FOLD_CHECKPOINT_PATTERN, 2)
        .try_cast("double")
        .alias("pauc"),
        F.regexp_extract("file_name", FOLD_CHECKPOINT_PATTERN, 3)
        .try_cast("double")
        .alias("loss"),
        F.regexp_extract("file_name", FOLD_CHECKPOINT_PATTERN, 4)
        .try_cast("int")
        .alias("epoch"),
    )
    sort_key = F.struct(
        -F.col("pauc"), -F.col("epoch"), "file_name", "pauc", "loss", "epoch"
    )
    candidate = F.when(F.col("named_fold") == F.col("fold"), sort_key)
    # Pair every file with every fold so that a directory with no checkpoints still gets a row per fold.
    return (
        parsed.withColumn("fold", F.explode(F.lit(list(range(folds)))))
        .groupBy("model_dir", "fold")
        .agg(F.count(candidate).alias("candidates"), F.min(candidate).alias("best"))
        .select(
            "model_dir",
            "fold",
            "candidates",
            "best.file_name",
            "best.pauc",
            "best.loss",
            "best.epoch",
        )
    )


def checkpoint_catalogue(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """List the best checkpoint per model directory and fold, based on file names. Includes folds with no checkpoint."""
    model_files = spark.read.parquet(f"{data_dir}/model_files.parquet")
    return select_best_checkpoints(model_files, folds)


def load_models(
    model_files: DataFrame, model_dir: str, file_names: list[str]
) -> list[LinearModel]:
    """Load models from the given files in ``model_dir``, skipping missing files and those with no bias and no weights.

    A null or NaN bias or weight is treated as 0. Duplicate weights for a feature are summed.
    """
    selected_files = (
        model_files.filter(
            (F.col("model_dir") == model_dir) & F.col("file_name").isin(file_names)
        )
        .dropna(how="all", subset=["bias", "weights"])
        .fillna({"bias": 0.0})
    )
    models = []
    for row in sorted(selected_files.collect(), key=lambda row: row.file_name):
        weights = Counter()
        for feature, weight in filter(None, row.weights or ()):
            if feature is not None and weight is not None and not math.isnan(weight):
                weights[feature] += weight
        models.append(LinearModel(row.bias, weights))
    return models


def compute_image_logits(images: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return each image's ``status`` and, if readable, per-model ``logits`` (bias plus weighted pooled colours)."""
    biases = np.array([model.bias for model in models], float)
    weights = np.array(
        [[model.weights[name] for model in models] for name in POOL_FEATURES], float
    )

    def compute_batch_logits(image_batch: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        return to_arrow_lists(
            average_pool(image_batch).reshape(len(image_batch), -1) @ weights + biases
        )

    with_logits = map_images(
        images.withColumn("status", image_status()),
        compute_batch_logits,
        "logits array<double>",
    )
    return with_logits.select("image_id", "status", "logits")


def score_template(
    template: DataFrame,
    lesions: DataFrame,
    images: DataFrame,
    models: Sequence[LinearModel],
    fusion: bool,
) -> DataFrame:
    """Return the mean predicted probability as ``target`` for each template id, or the ``reason`` it is unscored.

    If ``fusion`` is set, metadata features are used in addition to the image.
    """
    logits = [F.col("logits")[index] for index in range(len(models))]
    if fusion:
        # Only one-hot encode categories that have a weight in at least one model.
        model_features = sorted({name for model in models for name in model.weights})
        vocabulary = {
            category: [
                name.removeprefix(prefix)
                for name in model_features
                if name.startswith(prefix)
            ]
            for category, prefix in INDICATOR_PREFIXES.items()
        }
        features = [*SCALED_FEATURES, *indicator_names(vocabulary)]
        lesions = encode_metadata(lesions, ["image_id"], vocabulary)
        for index, model in enumerate(models):
            weights = F.lit(np.array([model.weights[name] for name in features], float))
            terms = F.zip_with("meta", weights, lambda value, weight: value * weight)
            logits[index] += F.aggregate(
                terms, F.lit(0.0), lambda acc, term: acc + term
            )

    probability_sum = sum((1 / (1 + F.exp(-logit)) for logit in logits), F.lit(0.0))
    reason = (
        F.when(F.col("listed").isNull(), "no_metadata")
        .when(F.col("status").isNull(), "no_image")
        .when(F.col("status") != "ok", F.col("status"))
        .otherwise(None if models else "no_model")
    )
    scored = lesions.withColumn("listed", F.lit(True)).join(
        compute_image_logits(images, models), "image_id", "left"
    )
    return (
        template.select("image_id")
        .join(scored, "image_id", "left")
        .select(
            "image_id",
            F.try_divide(probability_sum, F.lit(len(models))).alias("target"),
            reason.alias("reason"),
        )
    )


def infer_image_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint: str = "image_only/best.bin",
) -> DataFrame:
    """Score every test lesion's image with a single saved model.

    Writes ``submission`` and ``unscored``, which lists the template ids that have no score and the reason.
    """
    run_dir = new_run_folder(spark, output_dir)
    template = spark.read.parquet(f"{data_dir}/submission_template.parquet")
    lesions = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    images = spark.read.parquet(f"{data_dir}/test_images.parquet")
    model_files = spark.read.parquet(f"{data_dir}/model_files.parquet")
    check_schemas(
        submission_template=template,
        test_metadata=lesions,
        test_images=images,
        model_files=model_files,
    )

    model_dir, _, file_name = checkpoint.rpartition("/")
    models = load_models(model_files, model_dir, [file_name])
    predictions = score_template(
        template, lesions, images, models, fusion=False
    ).checkpoint()

    predictions.filter(F.col("reason").isNotNull()).drop("target").write.parquet(
        f"{run_dir}/unscored"
    )
    submission = predictions.select("image_id", "target")
    submission.write.csv(f"{run_dir}/submission", header=True)
    return submission


def infer_fusion_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint: str = "fusion/best.bin",
) -> DataFrame:
    """Score every test lesion's image and metadata with a single saved model. Missing features are treated as 0.

    Writes ``submission``, ``unscored`` and ``missing_features``.
    """
    run_dir = new_run_folder(spark, output_dir)
    template = spark.read.parquet(f"{data_dir}/submission_template.parquet")
    lesions = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    images = spark.read.parquet(f"{data_dir}/test_images.parquet")
    model_files = spark.read.parquet(f"{data_dir}/model_files.parquet")
    check_schemas(
        submission_template=template,
        test_metadata=lesions,
        test_images=images,
        model_files=model_files,
    )

    model_dir, _, file_name = checkpoint.rpartition("/")
    models = load_models(model_files, model_dir, [file_name])
    predictions = score_template(
        template, lesions, images, models, fusion=True
    ).checkpoint()

    find_missing_features(lesions, ["image_id"]).write.parquet(
        f"{run_dir}/missing_features"
    )
    predictions.filter(F.col("reason").isNotNull()).drop("target").write.parquet(
        f"{run_dir}/unscored"
    )
    submission = predictions.select("image_id", "target")
    submission.write.csv(f"{run_dir}/submission", header=True)
    return submission


def infer_fold_ensemble_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "fusion_cv",
    folds: int = FOLDS,
) -> DataFrame:
    """Score every test lesion by averaging the predictions of each fold's best checkpoint in ``model_dir``.

    Writes ``submission``, ``unscored``, ``missing_features`` and ``checkpoints``, which lists the file selected for
    each fold (null if the fold has no checkpoint).
    """
    run_dir = new_run_folder(spark, output_dir)
    template = spark.read.parquet(f"{data_dir}/submission_template.parquet")
    lesions = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    images = spark.read.parquet(f"{data_dir}/test_images.parquet")
    model_files = spark.read.parquet(f"{data_dir}/model_files.parquet")
    check_schemas(
        submission_template=template,
        test_metadata=lesions,
        test_images=images,
        model_files=model_files,
    )

    best_checkpoints = select_best_checkpoints(
        model_files.filter(F.col("model_dir") == model_dir), folds
    )
    file_name_by_fold = dict(best_checkpoints.select("fold", "file_name").collect())
    file_names = [file_name_by_fold.get(fold) for fold in range(folds)]
    report = pa.table(
        {"fold": range(folds), "file_name": pa.array(file_names, pa.string())}
    )
    spark.createDataFrame(report).write.parquet(f"{run_dir}/checkpoints")

    models = load_models(model_files, model_dir, [name for name in file_names if name])
    predictions = score_template(
        template, lesions, images, models, fusion=True
    ).checkpoint()

    find_missing_features(lesions, ["image_id"]).write.parquet(
        f"{run_dir}/missing_features"
    )
    predictions.filter(F.col("reason").isNotNull()).drop("target").write.parquet(
        f"{run_dir}/unscored"
    )
    submission = predictions.select("image_id", "target")
    submission.write.csv(f"{run_dir}/submission", header=True)
    return submission.withColumn(
        "n_models", F.when(F.col("target").isNull(), 0).otherwise(len(models))
    )
