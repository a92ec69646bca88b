"""Row numbers, running totals and exact quantiles over groups that are too large to sort in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.sources.storage import ensure_checkpoint_dir

SKETCH_ACCURACY = 1_000

# Sample size for estimating a median, and the relative rank error that such a sample rarely exceeds.
SCOUTED_ROWS, SCOUTING_MARGIN = 200_000, 0.006


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the group's preceding rows) and ``<name>_total`` for each named amount.

    Without ``amounts`` the rows are counted, so ``rows_before`` is the zero-based row number. ``order`` must be unique
    within a group; aggregate duplicate keys first.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned about evenly, the
    per-partition sums give each partition's offset, and windows run only within a partition. The checkpoint pins each
    row's partition, so that a retried task cannot count it in another one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    amounts = amounts or {"rows": F.lit(1)}
    # Struct comparison is null-safe, like groupBy, so null group keys still match in the join below.
    partitioned = (
        df.repartitionByRange(*by, *order)
        .withColumns({"_group": F.struct(*by), "_range": F.spark_partition_id()})
        .checkpoint()
    )

    offsets = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(amount).alias(f"_{name}_inside") for name, amount in amounts.items())
    )
    group_window = Window.partitionBy("_group")
    for name in amounts:
        partition_sum = F.col(f"_{name}_inside")
        offsets = offsets.withColumns(
            {
                f"{name}_before": F.sum(partition_sum).over(
                    group_window.orderBy("_range")
                )
                - partition_sum,
                f"{name}_total": F.sum(partition_sum).over(group_window),
            }
        ).drop(f"_{name}_inside")

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(amount).over(running_window)
        - amount
        for name, amount in amounts.items()
    }
    # Co-partition both sides by range ID. Hash partitioning would give some tasks several ranges and leave others idle.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(partitions, "_range")
        .join(
            offsets.repartitionById(partitions, "_range"), ["_group", "_range"], "left"
        )
        .withColumns(prefix_sums)
        .drop("_group", "_range")
    )


def exact_quantiles(
    df: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named, linearly interpolated quantiles of ``value`` for each source column identified by ``by``.

    Null and NaN are ignored, and a column with no values produces no row. The aggregates in ``also`` are returned too,
    without an extra pass over the data.

    Spark's ``percentile`` collects every distinct value of a column in one task. Instead, a sketch first finds a narrow
    interval guaranteed to contain each quantile. Values outside the intervals are clamped to an interval bound, which
    preserves the ranks inside, so only about 1% of the values remain to be counted and sorted.
    """
    value, edges = F.col("value"), F.col("edges")
    df = df.filter(value.isNotNull() & ~F.isnan(value))
    margin = 3 / SKETCH_ACCURACY
    edge_probs = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for sign in (-1, 1)
    ]
    bounds = df.groupBy(*by).agg(
        F.count("*").alias("values"),
        F.percentile_approx(value, edge_probs, SKETCH_ACCURACY).alias("edges"),
        *also,
    )
    if also:
        ensure_checkpoint_dir(df.sparkSession)
        bounds = bounds.checkpoint()
    clamped = F.greatest(
        edges[0],
        *(
            F.when(value >= edges[i], F.least(value, edges[i + 1]))
            for i in range(0, len(edge_probs), 2)
        ),
    )
    # Skip clamping for small groups, where an interval may be narrower than the gap between a quantile's neighbours.
    adjusted = F.when(F.col("values") < 2 * SKETCH_ACCURACY, value).otherwise(clamped)
    # Safe to broadcast: the bounds have one row per source column, regardless of the table's row count.
    counts = (
        df.join(F.broadcast(bounds), list(by))
        .groupBy(*by, adjusted.alias("value"))
        .count()
    )
    quantiles = _quantiles_from_counts(counts, probabilities, by)
    return (
        quantiles.join(F.broadcast(bounds.drop("values", "edges")), list(by))
        if also
        else quantiles
    )


def _quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    value = F.col("value")
    ranked = running_totals(counts, ["value"], {"rows": F.col("count")}, by)
    quantiles = []
    for name, probability in probabilities.items():
        rank = (F.col("rows_total") - 1) * probability
        low = F.max(F.when(F.col("rows_before") <= F.floor(rank), value))
        high = F.max(F.when(F.col("rows_before") <= F.ceil(rank), value))
        weight = rank - F.floor(rank)
        quantiles.append(
            F.when(low == high, low)
            .otherwise(low * (1 - weight) + high * weight)
            .alias(name)
        )
    return ranked.groupBy(*by, "rows_total").agg(*quantiles).drop("rows_total")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``median`` of each non-empty column, keyed by ``column_no``. Results match ``exact_quantiles``.

    Sketching every value dominates that function's cost, so on a large table the bounds are estimated from a sample.
    All values are then counted, with out-of-bounds values mapped to infinity. A finite median therefore confirms its
    bounds; if any median is not finite, this falls back to ``exact_quantiles``.
    """
    value = F.col("value")
    edges = F.col("edges")
    by = ["column_no"]
    probabilities = {"median": 0.5}

    def unpivot(wide_df: DataFrame) -> DataFrame:
        long_df = wide_df.select(F.posexplode(F.array(*columns)).alias(*by, "value"))
        return long_df.filter(value.isNotNull() & ~F.isnan(value))

    if (n_rows := df.count()) > 2 * SCOUTED_ROWS:
        approx_edges = F.percentile_approx(
            value, [0.5 - SCOUTING_MARGIN, 0.5 + SCOUTING_MARGIN], SKETCH_ACCURACY
        )
        # A column with many missing values gets no bounds, so all its values are sorted.
        edges_expr = F.when(F.count("*") >= SCOUTED_ROWS / 2, approx_edges).alias(
            "edges"
        )
        bounds = (
            unpivot(df.sample(SCOUTED_ROWS / n_rows, seed=0))
            .groupBy(*by)
            .agg(edges_expr)
        )
        adjusted = (
            F.when(value < edges[0], -math.inf)
            .when(value > edges[1], math.inf)
            .otherwise(value)
        )
        counts = (
            unpivot(df)
            .join(F.broadcast(bounds), by, "left")
            .groupBy(*by, adjusted.alias("value"))
            .count()
        )
        medians = _quantiles_from_counts(counts, probabilities, by).checkpoint()
        if all(math.isfinite(row.median) for row in medians.collect()):
            return medians
    return exact_quantiles(unpivot(df), probabilities, by)
