"""SQL equivalents of the fold assignment and rebalancing jobs whose results do not depend on randomness."""

from foldwright.plans.common_sql import (
    LATEST_OOF,
    SNAKE_FOLDS,
    VALID_TEST_SCORES,
    union_all,
)

PATIENT_FOLDS_SNAKE = f"SELECT image_id, group_key, fold FROM {SNAKE_FOLDS}"

FOLD_LEAK_AUDIT = f"""
SELECT model, fold, count(*) AS lesions, count(*) FILTER (target = 1) AS positives,
    count(DISTINCT patient_id) AS patients, count(DISTINCT patient_id) FILTER (leaked) AS leaked_patients,
    count(*) FILTER (leaked) AS leaked_lesions
FROM (
    SELECT *, patient_id IS NOT NULL AND min(fold) OVER patient < max(fold) OVER patient AS leaked
    FROM {LATEST_OOF} WINDOW patient AS (PARTITION BY model, patient_id)
)
GROUP BY model, fold
"""

DOWNSAMPLE_NEGATIVES = """
SELECT image_id, patient_id, target FROM train_metadata
QUALIFY target = 1 OR row_number() OVER (PARTITION BY target ORDER BY image_id) <= 20 * sum(target) OVER ()
"""

_STRATA = (
    ("validation", "fold = held_out", "source_rows"),
    ("positive", "fold != held_out AND target = 1", "source_rows * 20"),
    (
        "untagged",
        "negative AND lesion_id IS NULL",
        "round_even(source_rows * 15 / 100, 0)",
    ),
    (
        "tagged",
        "negative AND lesion_id IS NOT NULL AND iddx_2 IS NULL",
        "round_even(source_rows * 30 / 100, 0)",
    ),
    (
        "indeterminate",
        "negative AND iddx_2 IS NOT NULL AND iddx_1 = 'Indeterminate'",
        "source_rows",
    ),
    (
        "biopsied",
        "negative AND iddx_2 IS NOT NULL AND iddx_1 IS DISTINCT FROM 'Indeterminate'",
        "source_rows",
    ),
)

BALANCED_FOLD_SETS = f"""
WITH paired AS (
    SELECT *, fold != held_out AND target = 0 AS negative
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out FROM {SNAKE_FOLDS})
)
SELECT * FROM """ + union_all(
    f"""
    SELECT held_out AS fold, '{stratum}' AS stratum, source_rows, ({row_count_expr})::BIGINT AS set_rows
    FROM (SELECT held_out, count(*) FILTER ({condition}) AS source_rows FROM paired GROUP BY held_out)
    """ for stratum, condition, row_count_expr in _STRATA
)

PSEUDO_LABEL_POOL = f"""
SELECT *, CASE WHEN label >= 0.85 THEN 'positive' ELSE 'negative' END AS pool FROM (
    SELECT 'labelled' AS origin, image_id, patient_id, target::DOUBLE AS label FROM train_metadata
    UNION ALL
    SELECT 'pseudo', image_id, patient_id, score
    FROM test_metadata JOIN {VALID_TEST_SCORES} USING (image_id) WHERE model = 'net_a' AND fold = 0
)
"""
