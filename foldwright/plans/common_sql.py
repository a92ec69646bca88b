"""SQL fragments shared by the reference queries of several jobs."""


def latest_per_key(table: str, keys: str, order_col: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_col} DESC) = 1)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def union_all(queries) -> str:
    return "(" + " UNION ALL BY NAME ".join(f"({query})" for query in queries) + ")"


def roc_steps(scored: str, by: str) -> str:
    """Build a query counting positives (p) and negatives (q) at each distinct ``score``, below it and in total."""
    return f"""(
        SELECT *,
            sum(p) OVER rising - p AS p_below, sum(p) OVER (PARTITION BY {by}) AS p_all,
            sum(q) OVER rising - q AS q_below, sum(q) OVER (PARTITION BY {by}) AS q_all
        FROM (
            SELECT {by}, score, count(*) FILTER (target = 1) AS p, count(*) FILTER (target < 1) AS q
            FROM {scored} GROUP BY ALL
        )
        WINDOW rising AS (PARTITION BY {by} ORDER BY score)
    )"""


def auc_metrics(scored: str, by: str) -> str:
    """Build a query for ``n``, ``positives``, ``pauc`` and ``auc``, using the trapezoidal rule."""

    def area_sql(limit: float) -> str:
        width = f"greatest(least(p, {limit}::DOUBLE * p_all - p_below), 0)"
        return f"sum({width} * (q_below + q * {width} / nullif(p, 0) / 2) / nullif(p_all * q_all, 0))"

    return f"""(
        SELECT {by}, sum(p + q)::BIGINT AS n, sum(p)::BIGINT AS positives, {area_sql(0.2)} AS pauc, {area_sql(1.0)} AS auc
        FROM {roc_steps(scored, by)} GROUP BY ALL
    )"""


# The range check alone is not enough: DuckDB may evaluate it from a file's min/max statistics, which exclude NaN.
IS_VALID_SCORE = "isfinite(score) AND score BETWEEN 0 AND 1"

LATEST_OOF = latest_per_key("oof_scores", "model, image_id", "written_at")
VALID_OOF_SCORES = (
    f"(SELECT *, oof_preds AS score FROM {LATEST_OOF} WHERE {IS_VALID_SCORE})"
)
LATEST_TEST = latest_per_key("test_scores", "model, fold, image_id", "written_at")
VALID_TEST_SCORES = f"(SELECT * FROM {LATEST_TEST} WHERE {IS_VALID_SCORE})"
LATEST_EPOCHS = f"""(
    SELECT * REPLACE ({finite_or_null("valid_pauc")} AS valid_pauc)
    FROM {latest_per_key("epoch_history", "run_id, fold, epoch", "logged_at")}
)"""

LESIONS = union_all(
    f"SELECT '{split}' AS split, * FROM {split}_metadata" for split in ("train", "test")
)

SNAKE_FOLDS = """(
    WITH keyed AS (SELECT *, coalesce(patient_id, image_id) AS group_key FROM train_metadata),
    turns AS (
        SELECT group_key, (row_number() OVER (ORDER BY sum(target) DESC, count(*) DESC, group_key) - 1) % 10 AS turn
        FROM keyed GROUP BY group_key
    )
    SELECT keyed.*, least(turn, 9 - turn)::INT AS fold FROM keyed JOIN turns USING (group_key)
)"""
