"""Plain SQL equivalents of the exact profiling jobs."""

from foldwright.plans.common_sql import finite_or_null, union_all
from foldwright.sources.schemas import INT, REAL, TABLES

PROFILE_METADATA = "SELECT * FROM " + union_all(
    f"""
    SELECT '{split}' AS split, '{field.name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {finite_or_null(field.name + "::DOUBLE")} AS x FROM {split}_metadata)
    """
    for split in ("train", "test")
    for field in TABLES[f"{split}_metadata"]
    if field.dataType in (REAL, INT)
)

_SOURCE_ROWS = union_all(
    f"""
    SELECT {source} AS source, patient_id, {target} AS label, row_number() OVER (PARTITION BY whole_row) > 1 AS copy
    FROM {table} whole_row
    """
    for table, source, target in (
        ("train_metadata", "'current'", "target"),
        ("prior_cohorts", "'cohort_' || cohort", "target"),
        (
            "archive_metadata",
            "'archive'",
            "CASE benign_malignant WHEN 'malignant' THEN 1 WHEN 'benign' THEN 0 END",
        ),
    )
)

PROFILE_EXTERNAL_SOURCES = f"""
SELECT source, count(*) AS n_rows, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    positives / n_rows AS positive_share, negatives / n_rows AS negative_share, count(DISTINCT patient_id) AS patients,
    count(*) - count(patient_id) AS null_patient_rows, count(*) FILTER (copy) AS duplicate_rows
FROM {_SOURCE_ROWS} GROUP BY source
"""

CLASS_BALANCE = """
SELECT count(*) AS n_rows, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    positives / nullif(n_rows, 0) AS positive_share, negatives / nullif(n_rows, 0) AS negative_share,
    count(DISTINCT patient_id) AS patients,
    1 / nullif(positives, 0) AS positive_weight, 1 / nullif(negatives, 0) AS negative_weight,
    n_rows * 4 * 8 // 32 // 5 AS training_steps
FROM train_metadata
"""

MISSING_VALUE_REPORT = "SELECT *, missing / nullif(n_rows, 0) AS missing_share FROM " + union_all(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
        count(*) - count({finite_or_null(field.name) if field.dataType == REAL else field.name}) AS missing
    FROM {table}
    """
    for table in (
        "train_metadata",
        "test_metadata",
        "prior_cohorts",
        "archive_metadata",
    )
    for field in TABLES[table]
)

DIAGNOSIS_FREQUENCIES = "SELECT * FROM " + union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, value, n_rows,
        CASE WHEN value IS NOT NULL THEN row_number() OVER (ORDER BY value IS NULL, n_rows DESC, value) END AS position,
        count(*) OVER () AS distinct_values
    FROM (SELECT {column} AS value, count(*) AS n_rows FROM {table} GROUP BY ALL)
    """
    for table, column in (
        ("train_metadata", "iddx_full"),
        ("prior_cohorts", "diagnosis"),
        ("archive_metadata", "diagnosis"),
        ("archive_metadata", "benign_malignant"),
    )
)
