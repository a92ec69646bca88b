"""Reference SQL for the expected output of the streaming jobs once all input has been processed."""

from foldwright.plans.common_sql import (
    LATEST_EPOCHS,
    LATEST_OOF,
    LATEST_TEST,
    IS_VALID_SCORE,
    finite_or_null,
)
from foldwright.plans.evaluation_sql import LOG_LOSS

CURRENT_OOF_SCORES = f"""
SELECT model, image_id, fold, target, {finite_or_null("oof_preds")} AS oof_preds, model_filename, written_at FROM {LATEST_OOF}
"""

HOURLY_LOG_LOSS = f"""
SELECT model, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, count(*) AS n,
    count(*) - count(*) FILTER ({IS_VALID_SCORE}) AS bad_scores,
    avg({LOG_LOSS}) FILTER ({IS_VALID_SCORE}) AS log_loss
FROM (SELECT DISTINCT model, image_id, written_at, target, oof_preds AS score FROM oof_scores)
GROUP BY ALL
"""

FOLD_ENSEMBLE = f"""
SELECT model, image_id, count(usable)::INT AS n_folds, avg(usable) AS mean_score,
    count(usable) FILTER (fold BETWEEN 0 AND 4) = 5 AS complete
FROM (SELECT *, CASE WHEN {IS_VALID_SCORE} THEN score END AS usable FROM {LATEST_TEST})
GROUP BY model, image_id
"""

BEST_EPOCHS = f"""
SELECT run_id, fold, epochs, epoch AS best_epoch, valid_pauc AS best_pauc, {finite_or_null("valid_loss")} AS best_loss
FROM (SELECT run_id, fold, count(DISTINCT epoch)::INT AS epochs FROM epoch_history GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM {LATEST_EPOCHS} WHERE valid_pauc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY valid_pauc DESC, epoch DESC) = 1
) USING (run_id, fold)
"""
