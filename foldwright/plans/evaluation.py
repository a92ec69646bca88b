"""Evaluate models from their out-of-fold scores, and training runs from their logs.

Scores and epochs may be rewritten, and deduplication keeps the latest record even if it is invalid. It uses
``max_by`` rather than a window, because partial aggregation reduces a hot key before the shuffle. A valid score
lies in [0, 1]; Spark orders NaN above every number, so the range check excludes it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwright.operators.joins import skew_safe_join
from foldwright.operators.metrics import (
    MIN_TPR,
    cross_entropy,
    max_miss_rate,
    partial_auc,
    bootstrap_partial_auc,
)
from foldwright.operators.ordering import running_totals
from foldwright.plans.training_sets import (
    FOLDS,
    SEED,
    BalanceSettings,
    snake_folds,
    soft_label,
)
from foldwright.sources.schemas import MEASURES
from foldwright.sources.storage import ensure_checkpoint_dir


def pauc_by_model(
    spark: SparkSession, data_dir: str, min_tpr: float = MIN_TPR
) -> DataFrame:
    """Compute each model's partial AUC above ``min_tpr`` (the primary metric) and its full AUC.

    ``dropped`` counts lesions whose latest score is not a valid probability. ``scaled_pauc`` is on the scale of the
    full AUC, where chance is 0.5 and a perfect ranking is 1 (McClish, 1989).
    """
    max_pauc = max_miss_rate(min_tpr)
    chance_pauc = max_pauc * max_pauc / 2
    ensure_checkpoint_dir(spark)
    scores = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            F.max_by("target", "written_at").alias("target"),
            F.max_by("oof_preds", "written_at").alias("score"),
        )
        .drop("image_id")
        .checkpoint()
    )
    aucs = partial_auc(
        scores.filter(F.col("score").between(0, 1)), by=["model"], min_tpr=min_tpr
    )
    return (
        scores.groupBy("model")
        .agg(F.count("*").alias("lesions"))
        .join(aucs, "model", "left")
        .fillna({"n": 0, "positives": 0})
        .withColumn("dropped", F.col("lesions") - F.col("n"))
        .withColumn(
            "scaled_pauc",
            0.5 + 0.5 * (F.col("pauc") - chance_pauc) / (max_pauc - chance_pauc),
        )
        .select("model", "n", "positives", "dropped", "pauc", "auc", "scaled_pauc")
    )


def pauc_by_fold(
    spark: SparkSession, data_dir: str, min_tpr: float = MIN_TPR
) -> DataFrame:
    """Compute each model's partial AUC per fold, averaged over folds and pooled across folds, to assess stability."""
    ensure_checkpoint_dir(spark)
    scores = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            *(
                F.max_by(name, "written_at").alias(name)
                for name in ("fold", "target", "oof_preds")
            )
        )
        .filter(F.col("oof_preds").between(0, 1))
        .drop("image_id")
        .checkpoint()
    )
    # Emit each score twice: once for its own fold, and once with a null fold for the pooled metric.
    exploded = scores.withColumn("fold", F.explode(F.array("fold", F.lit(None))))
    model_window = Window.partitionBy("model")
    is_pooled = F.col("fold").isNull()
    return (
        partial_auc(exploded, score="oof_preds", by=["model", "fold"], min_tpr=min_tpr)
        .withColumn(
            "mean_fold_pauc",
            F.avg(F.when(~is_pooled, F.col("pauc"))).over(model_window),
        )
        .withColumn(
            "pooled_pauc", F.max(F.when(is_pooled, F.col("pauc"))).over(model_window)
        )
        .filter(~is_pooled)
        .drop("auc")
    )


def pauc_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
    min_tpr: float = MIN_TPR,
) -> DataFrame:
    """Estimate the standard error and confidence interval of each model's partial AUC by bootstrapping patients.

    A patient's lesions are correlated, so they are resampled together; a lesion without a patient forms its own group.
    Resamples that lack a class are excluded.
    """
    if resamples < 2 or not 0 < confidence < 1:
        raise ValueError("need at least two resamples and a confidence between 0 and 1")
    ensure_checkpoint_dir(spark)
    scores = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            *(
                F.max_by(name, "written_at").alias(name)
                for name in ("patient_id", "target", "oof_preds")
            )
        )
        .select(
            "model",
            F.coalesce("patient_id", "image_id").alias("group"),
            "target",
            "oof_preds",
        )
        .withColumnRenamed("oof_preds", "score")
        .checkpoint()
    )
    valid = F.col("score").between(0, 1)
    tail = (1 - confidence) / 2
    intervals = (
        bootstrap_partial_auc(scores.filter(valid), ["model"], resamples, seed, min_tpr)
        .dropna(subset="pauc")
        .groupBy("model")
        .agg(
            F.round(F.coalesce(F.stddev("pauc"), F.lit(0.0)), 12).alias("std_error"),
            F.percentile("pauc", tail).alias("pauc_low"),
            F.least(F.percentile("pauc", 1 - tail), F.max("pauc")).alias("pauc_high"),
        )
    )
    return (
        scores.groupBy("model")
        .agg(F.count_distinct(F.when(valid, F.col("group"))).alias("n_groups"))
        .join(
            partial_auc(scores.filter(valid), by=["model"], min_tpr=min_tpr).select(
                "model", "pauc"
            ),
            "model",
            "left",
        )
        .join(intervals, "model", "left")
    )


def approx_pauc(
    spark: SparkSession, data_dir: str, min_tpr: float = MIN_TPR, error: float = 0.001
) -> DataFrame:
    """Estimate each model's partial AUC to within ``error``, without ranking the scores."""
    ensure_checkpoint_dir(spark)
    scores = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            F.max_by("target", "written_at").alias("target"),
            F.max_by("oof_preds", "written_at").alias("score"),
        )
        .filter(F.col("score").between(0, 1))
        .drop("image_id")
        .checkpoint()
    )
    aucs = partial_auc(scores, by=["model"], min_tpr=min_tpr, error=error)
    return aucs.select("model", "n", "positives", F.col("pauc").alias("pauc_estimate"))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve as specificity versus miss rate, the form used to compute the partial AUC.

    There is one point per distinct score, with the fractions of positives and of negatives at or below that score.
    """
    counts = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            F.max_by("target", "written_at").alias("target"),
            F.max_by("oof_preds", "written_at").alias("score"),
        )
        .filter(F.col("score").between(0, 1))
        .groupBy("model", "score")
        .agg(
            F.count_if(F.col("target") == 1).alias("positives"),
            F.count_if(F.col("target") == 0).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    steps = running_totals(
        counts,
        ["score"],
        {"positives": positives, "negatives": negatives},
        by=["model"],
    )
    return steps.select(
        "model",
        "score",
        positives,
        negatives,
        F.try_divide(F.col("positives_before") + positives, "positives_total").alias(
            "miss_rate"
        ),
        F.try_divide(F.col("negatives_before") + negatives, "negatives_total").alias(
            "specificity"
        ),
    )


def tpr_at_fpr(spark: SparkSession, data_dir: str, max_fpr: float = 0.2) -> DataFrame:
    """Compute each model's true positive rate for malignant lesions at a false positive rate of ``max_fpr``.

    The value is interpolated on the ROC curve. Where the curve is vertical, the highest TPR is used.
    """
    if not 0 <= max_fpr <= 1:
        raise ValueError(f"the false positive rate must lie in [0, 1], not {max_fpr}")
    counts = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            F.max_by("target", "written_at").alias("target"),
            F.max_by("oof_preds", "written_at").alias("score"),
        )
        .filter(F.col("score").between(0, 1))
        .groupBy("model", "score")
        .agg(
            F.count_if(F.col("target") == 1).alias("positives"),
            F.count_if(F.col("target") == 0).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    steps = running_totals(
        counts,
        [F.desc("score")],
        {"positives": positives, "negatives": negatives},
        by=["model"],
    )

    # Use decimal arithmetic so that a point exactly at max_fpr is included.
    fp_budget = F.col("negatives_total") * F.lit(max_fpr).cast(
        "decimal(13, 12)"
    ) - F.col("negatives_before")
    step_fraction = F.least(
        F.try_divide(fp_budget.cast("double"), negatives), F.lit(1.0)
    )
    tpr = F.try_divide(
        F.col("positives_before") + positives * step_fraction, "positives_total"
    )
    return steps.groupBy("model").agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.max(F.when((fp_budget >= 0) & (F.col("negatives_total") > 0), tpr)).alias(
            "tpr"
        ),
    )


def log_loss_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean binary cross-entropy per fold and over all its lesions."""
    fold_losses = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(
            *(
                F.max_by(name, "written_at").alias(name)
                for name in ("fold", "target", "oof_preds")
            )
        )
        .filter(F.col("oof_preds").between(0, 1))
        .groupBy("model", "fold")
        .agg(
            F.count("*").alias("n"),
            F.avg(cross_entropy(F.col("target"), F.col("oof_preds"))).alias("log_loss"),
        )
    )
    model_window = Window.partitionBy("model")
    model_loss = F.sum(F.col("log_loss") * F.col("n")).over(model_window) / F.sum(
        "n"
    ).over(model_window)
    return fold_losses.withColumn("model_log_loss", model_loss)


def soft_label_metrics(
    spark: SparkSession, data_dir: str, balance: BalanceSettings = BalanceSettings()
) -> DataFrame:
    """Evaluate each model against the soft training labels, which are slightly positive for suspicious benign cases."""
    ensure_checkpoint_dir(spark)
    lesions = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    labels = lesions.select("image_id", soft_label(balance).alias("label"))
    scores = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(F.max_by("oof_preds", "written_at").alias("score"))
        .filter(F.col("score").between(0, 1))
        .join(labels, "image_id")
        .drop("image_id")
        .checkpoint()
    )
    losses = scores.groupBy("model").agg(
        F.avg(cross_entropy(F.col("label"), F.col("score"))).alias("soft_log_loss")
    )
    aucs = partial_auc(scores, label="label", by=["model"])
    return aucs.join(losses, "model").select("model", "n", "soft_log_loss", "pauc")


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's scores as a submission: they must be probabilities covering exactly the labelled lesions.

    The partial AUC is null unless the submission passes every check.
    """
    ensure_checkpoint_dir(spark)
    labels = spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", "target"
    )
    predictions = spark.read.parquet(f"{data_dir}/oof_scores.parquet")
    prediction_type = predictions.schema["oof_preds"].dataType
    if not isinstance(prediction_type, NumericType):
        raise TypeError(
            f"oof_preds must be numeric, not {prediction_type.simpleString()}"
        )

    joined = (
        predictions.groupBy("model", "image_id")
        .agg(F.max_by("oof_preds", "written_at").alias("score"))
        .join(labels, "image_id", "left")
        .drop("image_id")
        .checkpoint()
    )
    has_label = F.col("target").isNotNull()
    has_valid_score = F.col("score").between(0, 1)
    checks = joined.groupBy("model").agg(
        F.count("*").alias("n_rows"),
        (labels.count() - F.count_if(has_label)).alias("missing_ids"),
        F.count_if(~has_label).alias("unknown_ids"),
        (F.count("*") - F.count_if(has_valid_score)).alias("bad_scores"),
    )
    aucs = partial_auc(joined.filter(has_label & has_valid_score), by=["model"]).select(
        "model", "pauc"
    )
    return (
        checks.withColumn(
            "valid", F.greatest("missing_ids", "unknown_ids", "bad_scores") == 0
        )
        .join(aucs, "model", "left")
        .withColumn("pauc", F.when(F.col("valid"), F.col("pauc")))
    )


def feature_pauc_by_fold(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Compute the per-fold partial AUC of each measure and of shape complexity, for univariate feature screening."""
    lesions = snake_folds(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet"), folds
    )

    features = [*MEASURES, "shape_complexity_index"]
    compactness = F.try_divide("tbp_lv_areamm2", F.col("tbp_lv_perimetermm") ** 2)
    feature_values = (
        lesions.withColumn(
            features[-1],
            F.col("tbp_lv_norm_border") + F.col("tbp_lv_symm_2axis") + compactness,
        )
        .select(
            "fold",
            "target",
            F.posexplode(F.array(*features)).alias("feature_no", "score"),
        )
        .dropna(subset="score")
    )
    return (
        spark.createDataFrame(
            pa.table({"feature_no": range(len(features)), "feature": features})
        )
        .withColumn("fold", F.explode(F.lit(list(range(folds)))))
        .join(
            partial_auc(feature_values, by=["feature_no", "fold"]),
            ["feature_no", "fold"],
            "left",
        )
        .fillna({"n": 0, "positives": 0})
        .select("feature", "fold", "n", "positives", "pauc")
    )


def epoch_improvement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each logged epoch that improved the validation partial AUC, and the best epoch, whose model was saved.

    A tie counts as an improvement, and the last improvement is the best epoch.
    """
    epochs = (
        spark.read.parquet(f"{data_dir}/epoch_history.parquet")
        .groupBy("run_id", "fold", "epoch")
        .agg(
            F.max_by(F.nanvl("valid_pauc", F.lit(None)), "logged_at").alias(
                "valid_pauc"
            )
        )
    )
    # Each window partition holds only the distinct epochs of one run and fold, however often they were logged.
    fold_window = Window.partitionBy("run_id", "fold")
    preceding_window = fold_window.orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pauc = F.col("valid_pauc")
    last_improved = F.max(F.when(F.col("improved"), F.col("epoch"))).over(fold_window)
    return (
        epochs.withColumn("best_before", F.max(pauc).over(preceding_window))
        .withColumn(
            "improved",
            pauc.isNotNull()
            & (F.col("best_before").isNull() | (pauc >= F.col("best_before"))),
        )
        .withColumn("is_best", F.col("epoch").eqNullSafe(last_improved))
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training runs by their best validation partial AUC, averaged over folds. Tied runs share a rank."""
    ensure_checkpoint_dir(spark)
    runs = (
        spark.read.parquet(f"{data_dir}/epoch_history.parquet")
        .groupBy("run_id", "fold", "epoch")
        .agg(
            F.max_by(F.nanvl("valid_pauc", F.lit(None)), "logged_at").alias(
                "valid_pauc"
            )
        )
        .groupBy("run_id", "fold")
        .agg(F.count("*").alias("epochs"), F.max("valid_pauc").alias("best"))
        .groupBy("run_id")
        .agg(
            F.sum("epochs").alias("epochs_logged"),
            F.count("best").cast("int").alias("folds_scored"),
            F.round(F.avg("best"), 9).alias("cv_pauc"),
            F.min("best").alias("worst_fold_pauc"),
        )
        .checkpoint()
    )
    score_counts = runs.filter(F.col("cv_pauc").isNotNull()).groupBy("cv_pauc").count()
    ranks = running_totals(
        score_counts, [F.desc("cv_pauc")], {"runs": F.col("count")}
    ).select("cv_pauc", (F.col("runs_before") + 1).alias("place"))
    return skew_safe_join(runs, ranks, ["cv_pauc"], spread_by=["run_id"])


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean loss, partial AUC and learning rate by epoch, to show where it starts to overfit."""
    metric_cols = ["train_loss", "valid_loss", "train_pauc", "valid_pauc", "lr"]
    return (
        spark.read.parquet(f"{data_dir}/epoch_history.parquet")
        .replace(float("nan"), None, subset=metric_cols)
        .groupBy("run_id", "fold", "epoch")
        .agg(
            *(
                F.max_by(name, "logged_at").alias(name)
                for name in ("model", *metric_cols)
            )
        )
        .groupBy("model", "epoch")
        .agg(
            F.count("*").alias("trainings"),
            *(F.avg(name).alias(name) for name in metric_cols),
        )
    )
