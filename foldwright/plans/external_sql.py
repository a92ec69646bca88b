"""Reference SQL queries for the external data jobs."""

from foldwright.plans.common_sql import finite_or_null

_PATIENT_COLUMNS = f"patient_id, sex, {finite_or_null('age_approx')} AS age_approx, anatom_site_general"

EXTERNAL_TRAINING_UNION = f"""
SELECT 'current' AS source, image_id, {_PATIENT_COLUMNS}, iddx_full AS diagnosis, target, NULL::VARCHAR AS filepath
FROM train_metadata
UNION ALL
SELECT 'cohort_' || cohort, image_name, {_PATIENT_COLUMNS}, diagnosis, target, cohort || '/' || image_name || '.jpg'
FROM prior_cohorts WHERE tfrecord IS DISTINCT FROM -1
"""

_RECORD_COLUMNS = """
    patient_id, sex, age_approx, anatom_site_general, diagnosis, benign_malignant, lesion_id, image_type, attribution
"""

ARCHIVE_DEDUPLICATION = f"""
WITH archive AS (SELECT * REPLACE ({finite_or_null("age_approx")} AS age_approx) FROM archive_metadata)
SELECT image_id, {_RECORD_COLUMNS}, count(*) AS copies FROM archive WHERE lesion_id IS NULL GROUP BY ALL
UNION ALL
SELECT min(image_id), {_RECORD_COLUMNS}, count(*) FROM archive WHERE lesion_id IS NOT NULL GROUP BY ALL
"""

ARCHIVE_LABEL_CODES = """
SELECT image_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS class_code
FROM (SELECT image_id, coalesce(benign_malignant, 'unknown') AS label FROM archive_metadata)
"""

_OVERLAP_FLAGS = ", ".join(
    f"coalesce(bool_or({entity}_id IN (SELECT {entity}_id FROM {split}_metadata)), false) AS {entity}_in_{split}"
    for entity in ("image", "patient")
    for split in ("train", "test")
)

EXTERNAL_OVERLAP_AUDIT = f"""
SELECT * FROM (
    SELECT source, image_id, {_OVERLAP_FLAGS}
    FROM (
        SELECT 'archive' AS source, image_id, patient_id FROM archive_metadata
        UNION ALL SELECT 'cohort_' || cohort, image_name, patient_id FROM prior_cohorts
    )
    GROUP BY source, image_id
)
WHERE image_in_train OR image_in_test OR patient_in_train OR patient_in_test
"""
