"""Reference SQL queries for the blending and stacking jobs."""

from foldwright.plans.common_sql import (
    LESIONS,
    VALID_OOF_SCORES,
    VALID_TEST_SCORES,
    auc_metrics,
)

_FOLD_MEANS = f"(SELECT model, image_id, count(*) AS n_folds, avg(score) AS score FROM {VALID_TEST_SCORES} GROUP BY ALL)"
_PIVOTED_SCORES = ", ".join(
    f"avg(score) FILTER (model = 'net_{suffix}') AS score_{suffix}" for suffix in "abc"
)

FOLD_MEAN_SUBMISSION = f"""
SELECT model, image_id, coalesce(n_folds, 0)::INT AS n_folds, score AS target
FROM (SELECT image_id, unnest((SELECT list(DISTINCT model) FROM test_scores)) AS model FROM submission_template)
LEFT JOIN {_FOLD_MEANS} USING (model, image_id)
"""

WEIGHTED_BLEND_SUBMISSION = f"""
SELECT image_id, count(score)::INT AS n_models, sum(weight * score) / sum(weight) AS target, avg(score) AS equal_blend
FROM (SELECT image_id FROM submission_template) LEFT JOIN (
    SELECT * FROM {_FOLD_MEANS}
    JOIN (VALUES ('net_a', 0.4), ('net_b', 0.31), ('net_c', 0.29)) weights(model, weight) USING (model)
) USING (image_id)
GROUP BY image_id
"""

RANK_BLEND = f"""
SELECT image_id, count(*)::INT AS n_scores, avg(CASE WHEN n = 1 THEN 0.5 ELSE (mean_rank - 1) / (n - 1) END) AS blend
FROM (
    SELECT image_id, count(*) OVER (PARTITION BY model, fold) AS n,
        rank() OVER (PARTITION BY model, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2 AS mean_rank
    FROM {VALID_TEST_SCORES}
)
GROUP BY image_id
"""

MODEL_SCORE_CORRELATION = f"""
WITH usable AS {VALID_OOF_SCORES}
SELECT x.model AS model_1, y.model AS model_2, count(*) AS n,
    CASE WHEN count(DISTINCT x.score) > 1 AND count(DISTINCT y.score) > 1 THEN corr(x.score, y.score) END AS correlation
FROM usable x JOIN usable y ON x.image_id = y.image_id AND x.model < y.model
GROUP BY x.model, y.model
"""

BLEND_WEIGHT_GRID = f"""
WITH grid AS (
    SELECT tenths_a::INT AS tenths_a, unnest(range(11 - tenths_a))::INT AS tenths_b FROM range(11) steps(tenths_a)
), panel AS (
    SELECT max(target) FILTER (model = 'net_a') AS target, {_PIVOTED_SCORES} FROM {VALID_OOF_SCORES} GROUP BY image_id
), blended AS (
    SELECT tenths_a, tenths_b, target,
        round((tenths_a * score_a + tenths_b * score_b + (10 - tenths_a - tenths_b) * score_c) / 10, 9) AS score
    FROM (SELECT *, unnest((SELECT list(grid) FROM grid), recursive := true) FROM panel)
    WHERE score IS NOT NULL
)
SELECT tenths_a, tenths_b, 10 - tenths_a - tenths_b AS tenths_c, coalesce(n, 0) AS n, pauc,
    pauc IS NOT NULL AND row_number() OVER (ORDER BY round(pauc, 9) DESC, tenths_a DESC, tenths_b DESC) = 1 AS is_best
FROM grid LEFT JOIN {auc_metrics("blended", "tenths_a, tenths_b")} USING (tenths_a, tenths_b)
"""

STACKING_FEATURE_TABLE = f"""
SELECT split, image_id, target, fold, score_a, score_b, score_c
FROM {LESIONS} LEFT JOIN (
    SELECT 'train' AS split, image_id, max(fold) FILTER (model = 'net_a') AS fold, {_PIVOTED_SCORES}
    FROM {VALID_OOF_SCORES} GROUP BY image_id
    UNION ALL SELECT 'test', image_id, NULL, {_PIVOTED_SCORES} FROM {VALID_TEST_SCORES} GROUP BY image_id
) USING (split, image_id)
"""
