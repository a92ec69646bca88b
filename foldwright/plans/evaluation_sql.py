"""Reference SQL queries for the evaluation jobs."""

from foldwright.plans.common_sql import (
    LATEST_EPOCHS,
    LATEST_OOF,
    SNAKE_FOLDS,
    IS_VALID_SCORE,
    VALID_OOF_SCORES,
    auc_metrics,
    finite_or_null,
    roc_steps,
    union_all,
)
from foldwright.sources.schemas import MEASURES

LOG_LOSS = """-(
    target * CASE WHEN score > 0 THEN greatest(ln(score), -100) ELSE -100 END
    + (1 - target) * CASE WHEN score < 1 THEN greatest(ln(1 - score), -100) ELSE -100 END
)"""

PAUC_BY_MODEL = f"""
SELECT model, coalesce(n, 0) AS n, coalesce(positives, 0) AS positives, written - coalesce(n, 0) AS dropped,
    pauc, auc, 0.5 + 0.5 * (pauc - 0.02) / 0.18 AS scaled_pauc
FROM (SELECT model, count(*) AS written FROM {LATEST_OOF} GROUP BY model)
LEFT JOIN {auc_metrics(VALID_OOF_SCORES, "model")} USING (model)
"""

PAUC_BY_FOLD = f"""
SELECT model, fold, folds.n, folds.positives, folds.pauc,
    avg(folds.pauc) OVER (PARTITION BY model) AS mean_fold_pauc, pooled.pauc AS pooled_pauc
FROM {auc_metrics(VALID_OOF_SCORES, "model, fold")} folds JOIN {auc_metrics(VALID_OOF_SCORES, "model")} pooled USING (model)
"""

ROC_POINTS = f"""
SELECT model, score, p AS positives, q AS negatives,
    (p_below + p) / nullif(p_all, 0) AS miss_rate, (q_below + q) / nullif(q_all, 0) AS specificity
FROM {roc_steps(VALID_OOF_SCORES, "model")}
"""

TPR_AT_FPR = f"""
SELECT model, sum(p)::BIGINT AS positives, sum(q)::BIGINT AS negatives,
    max(CASE
        WHEN p_all = 0 OR q_all = 0 THEN NULL
        WHEN 5 * (q_all - q_below) <= q_all THEN (p_all - p_below) / p_all
        WHEN 5 * (q_all - q_below - q) <= q_all THEN (p_all - p_below - p * (q_all - q_below - q_all / 5) / q) / p_all
    END) AS tpr
FROM {roc_steps(VALID_OOF_SCORES, "model")} GROUP BY model
"""

LOG_LOSS_BY_FOLD = f"""
SELECT model, fold, count(*) AS n, avg(loss) AS log_loss, any_value(overall) AS model_log_loss
FROM (SELECT model, fold, {LOG_LOSS} AS loss, avg({LOG_LOSS}) OVER (PARTITION BY model) AS overall FROM {VALID_OOF_SCORES})
GROUP BY model, fold
"""

SOFT_LABEL_METRICS = f"""
WITH softened AS (
    SELECT model, score, CASE
        WHEN lesions.target = 1 THEN 1
        WHEN iddx_2 IS NOT NULL THEN CASE WHEN iddx_1 = 'Indeterminate' THEN 0.1 ELSE 0.2 END
        WHEN lesion_id IS NOT NULL THEN 0.02
        ELSE 0
    END::DOUBLE AS target
    FROM {VALID_OOF_SCORES} JOIN train_metadata lesions USING (image_id)
)
SELECT model, n, soft_log_loss, pauc
FROM {auc_metrics("softened", "model")}
JOIN (SELECT model, avg({LOG_LOSS}) AS soft_log_loss FROM softened GROUP BY model) USING (model)
"""

SCORE_SUBMISSION = f"""
WITH matched AS (
    SELECT model, oof_preds AS score, truth.target FROM {LATEST_OOF} LEFT JOIN train_metadata truth USING (image_id)
), checks AS (
    SELECT model, count(*) AS n_rows, (SELECT count(*) FROM train_metadata) - count(target) AS missing_ids,
        count(*) - count(target) AS unknown_ids, count(*) - count(*) FILTER ({IS_VALID_SCORE}) AS bad_scores
    FROM matched GROUP BY model
)
SELECT checks.*, missing_ids + unknown_ids + bad_scores = 0 AS valid, CASE WHEN valid THEN scored.pauc END AS pauc
FROM checks JOIN {auc_metrics("matched", "model")} scored USING (model)
"""

_SCREENED_FEATURES = {
    **{name: name for name in MEASURES},
    "shape_complexity_index": (
        "tbp_lv_norm_border + tbp_lv_symm_2axis + tbp_lv_areamm2 / nullif(pow(tbp_lv_perimetermm, 2), 0)"
    ),
}
_FEATURE_VALUES = union_all(
    f"SELECT '{name}' AS feature, fold, target, {expr} AS score FROM folded WHERE isfinite({expr})"
    for name, expr in _SCREENED_FEATURES.items()
)

FEATURE_PAUC_BY_FOLD = f"""
WITH folded AS {SNAKE_FOLDS}
SELECT feature, fold, coalesce(n, 0) AS n, coalesce(positives, 0) AS positives, pauc
FROM (SELECT feature, unnest([0, 1, 2, 3, 4]) AS fold FROM (SELECT unnest({list(_SCREENED_FEATURES)}) AS feature))
LEFT JOIN {auc_metrics(_FEATURE_VALUES, "feature, fold")} USING (feature, fold)
"""

EPOCH_IMPROVEMENT_LOG = f"""
SELECT run_id, fold, epoch, valid_pauc, best_before,
    coalesce(valid_pauc >= coalesce(best_before, valid_pauc), false) AS improved,
    valid_pauc IS NOT NULL
        AND row_number() OVER (PARTITION BY run_id, fold ORDER BY valid_pauc DESC NULLS LAST, epoch DESC) = 1 AS is_best
FROM (
    SELECT *, max(valid_pauc) OVER (
        PARTITION BY run_id, fold ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS best_before
    FROM {LATEST_EPOCHS}
)
"""

RUN_LEADERBOARD = f"""
SELECT *, CASE WHEN cv_pauc IS NOT NULL THEN rank() OVER (ORDER BY cv_pauc DESC NULLS LAST) END AS place
FROM (
    SELECT run_id, sum(epochs)::BIGINT AS epochs_logged, count(best)::INT AS folds_scored,
        round(avg(best), 9) AS cv_pauc, min(best) AS worst_fold_pauc
    FROM (SELECT run_id, fold, count(*) AS epochs, max(valid_pauc) AS best FROM {LATEST_EPOCHS} GROUP BY ALL)
    GROUP BY run_id
)
"""

_MEAN_METRICS = ", ".join(
    f"avg({finite_or_null(name)}) AS {name}"
    for name in ("train_loss", "valid_loss", "train_pauc", "valid_pauc", "lr")
)

LEARNING_CURVES = f"SELECT model, epoch, count(*) AS trainings, {_MEAN_METRICS} FROM {LATEST_EPOCHS} GROUP BY ALL"
