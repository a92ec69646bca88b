"""Plain SQL equivalent of the out-of-fold score merge."""

from foldwright.plans.common_sql import LATEST_OOF, finite_or_null

OOF_WRITE_BACK = f"""
SELECT model, image_id, listed.target, fold, {finite_or_null("oof_preds")} AS oof_preds, model_filename,
    coalesce(writes, 0) AS writes
FROM (
    SELECT image_id, target, unnest((SELECT list(DISTINCT model) FROM oof_scores)) AS model FROM train_metadata
) listed
LEFT JOIN {LATEST_OOF} USING (model, image_id)
LEFT JOIN (
    SELECT model, image_id, count(DISTINCT written_at) AS writes FROM oof_scores GROUP BY ALL
) USING (model, image_id)
"""
