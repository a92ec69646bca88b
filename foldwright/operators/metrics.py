"""Partial AUC above a minimum true positive rate (TPR), and log loss.

A row is positive if its label is 1; soft labels below 1 count as negative. Tied scores form one linear segment of
the ROC curve. A missing label or score fails the job, so filter such rows first. The input is read more than once
and should be a table scan or a checkpoint.

The area is summed over negatives: each one's contribution depends only on how many positives score below it and how
many tie with it. Positives are rare, so as long as they fit in a broadcast, each negative is ranked by binary search
and the rows are never shuffled. Otherwise, the ranks come from running totals over the distinct scores.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from foldwright.operators.images import to_arrow_lists
from foldwright.operators.joins import skew_safe_join
from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import ensure_checkpoint_dir

MIN_TPR = 0.8
BROADCAST_POSITIVES = 4_000_000
BROADCAST_GROUPS = 100_000
DRAWS_PER_TASK = 200_000_000

# Bootstrap draws aggregated per ROC segment, and draws generated per chunk (sized to fit in the CPU cache).
DRAWS_PER_STRETCH = 10_000_000
DRAWS_AT_ONCE = 32_000

# XXH64 primes 1, 2, 3 and 5.
XXH64_PRIMES = np.uint64(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]
)

# Lower bound of each logarithm in the cross-entropy; it keeps the loss of a score of 0 or 1 finite.
LOG_FLOOR = -100.0

# CDF of the Poisson(1) distribution at 0, 1, 2 and so on.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def cross_entropy(label: Column, score: Column) -> Column:
    """Return the per-row binary cross-entropy. The label may be soft; a score outside [0, 1] gives null."""
    # The logarithm of 0 is null, which greatest() skips.
    log_pos = F.greatest(F.log(score), F.lit(LOG_FLOOR))
    log_neg = F.greatest(F.log(1 - score), F.lit(LOG_FLOOR))
    return F.when(score.between(0, 1), 0 - label * log_pos - (1 - label) * log_neg)


def max_miss_rate(min_tpr: float) -> float:
    """Return the maximum false negative rate, ``1 - min_tpr``, which is also the best possible partial AUC."""
    if not 0 <= min_tpr < 1:
        raise ValueError(f"the sensitivity floor must lie in [0, 1), not {min_tpr}")
    return float(1 - Fraction(str(min_tpr)))


def _rank_by_sorting(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct score, along with the positives below that score."""
    score_counts = labelled.groupBy(*by, "score").agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    )
    return _rank_score_counts(score_counts, by)


def _rank_score_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(
        score_counts, ["score"], {"positives": F.col("positives")}, by
    ).withColumns(
        {
            "below": F.col("positives_before"),
            "through": F.col("positives_before") + F.col("positives"),
            "listed": F.col("positives_total"),
        }
    )


def _rank_by_search(
    labelled: DataFrame, by: Sequence[str], sorted_positives: Column, max_length: int
) -> DataFrame:
    """Rank each negative by binary search in ``sorted_positives``, a per-group aggregate of ascending scores."""
    positive, score, below, through = (
        F.col(name) for name in ("positive", "score", "below", "through")
    )
    lookup = (
        labelled.filter(positive)
        .groupBy(
            *(F.col(name).alias(f"ladder_{name}") for name in by),
            (~positive).alias("ladder_positive"),
        )
        .agg(sorted_positives.alias("ladder"))
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"ladder_{name}")) for name in (*by, "positive")
    ]
    ranked = labelled.join(F.broadcast(lookup), join_condition, "left")

    # Two binary searches, unrolled to stay within whole-stage codegen. Each iteration determines one bit of a count.
    ranked = ranked.withColumns({"below": F.lit(0), "through": F.lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        step = 2**bit
        is_below = F.get("ladder", below.bitwiseOR(step - 1)) < score
        is_at_or_below = F.get("ladder", through.bitwiseOR(step - 1)) <= score
        ranked = ranked.withColumns(
            {
                "below": F.when(is_below, below.bitwiseOR(step)).otherwise(below),
                "through": F.when(is_at_or_below, through.bitwiseOR(step)).otherwise(
                    through
                ),
            }
        )
    return ranked.withColumns(
        {
            "listed": F.array_size("ladder"),
            "positives": positive.cast("int"),
            "negatives": (~positive).cast("int"),
        }
    )


@cache
def _roc_area(limit: float, lead: str | None = None) -> Column:
    """Build an aggregate over ranked negatives that integrates specificity over miss rates from 0 to ``limit``.

    Of the ``listed`` positives, ``below`` score lower than a negative and ``through`` score lower or equal. The
    negative adds a trapezoid if the whole tie lies within the limit, and a triangle if the tie straddles the limit.
    Only integer values are summed, so the result does not depend on row order.

    A row may also represent a segment of scores that does not straddle the limit. Its ``lead`` column then holds the
    number of concordant pairs (the positive scores higher) minus the number of discordant pairs within the segment.
    """
    below, through, negatives = (
        F.col(name).cast("double") for name in ("below", "through", "negatives")
    )
    cutoff = F.col("listed") * limit
    negatives_in_range = F.when(through <= cutoff, negatives).otherwise(0.0)
    missed = negatives_in_range * (below + through)
    if lead:
        missed -= F.when(through <= cutoff, F.col(lead)).otherwise(0)
    trapezoids = F.max(cutoff) * F.sum(negatives_in_range) - F.sum(missed) / 2
    straddles = (below < cutoff) & (through > cutoff)
    triangle = F.when(
        straddles, (cutoff - below) ** 2 / (through - below) / 2
    ).otherwise(0.0)
    triangles = F.sum(F.when(straddles, negatives).otherwise(0.0)) * F.max(triangle)
    return F.round(
        F.try_divide(trapezoids + triangles, F.max("listed") * F.sum(negatives)), 15
    )


def partial_auc(
    scored: DataFrame,
    label: str = "target",
    score: str = "score",
    by: Sequence[str] = (),
    min_tpr: float = MIN_TPR,
    error: float = 0.0,
) -> DataFrame:
    """Compute ``n``, ``positives``, the ``pauc`` above ``min_tpr`` and the full ``auc`` for each group.

    Both areas are null unless the group has both classes. They are exact unless an ``error`` is allowed, in which
    case evenly spaced quantiles from a sketch approximate any number of positives. Both the rank error and the area
    error stay below ``error``, regardless of how the scores cluster or tie.
    """
    limit = max_miss_rate(min_tpr)
    validated = {}
    for name in (label, score):
        if not isinstance(scored.schema[name].dataType, NumericType):
            raise TypeError(
                f"{name} must be numeric, not {scored.schema[name].dataType.simpleString()}"
            )
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        validated[name] = F.coalesce(
            value, F.raise_error(f"{name} has a missing value")
        )
    labelled = scored.select(
        *by, (validated[label] >= 1).alias("positive"), validated[score].alias("score")
    )

    sizes = labelled.filter(F.col("positive")).groupBy(*by).count()
    n_groups, n_scores, max_length = (
        n or 0 for n in sizes.agg(F.count("*"), F.sum("count"), F.max("count")).first()
    )
    sorted_scores = F.sort_array(F.collect_list("score"))
    if error and max_length > 2 / error:
        max_length = int(2 / error)
        n_scores = n_groups * max_length
        sorted_scores = F.percentile_approx(
            "score", [(i + 0.5) / max_length for i in range(max_length)], 4 * max_length
        )

    # Without whole-stage codegen, Spark would copy a group's score array into each of its rows.
    codegen_enabled = (
        scored.sparkSession.conf.get("spark.sql.codegen.wholeStage").lower() == "true"
    )
    if (
        codegen_enabled
        and n_scores <= BROADCAST_POSITIVES
        and n_groups <= BROADCAST_GROUPS
    ):
        ranked = _rank_by_search(labelled, by, sorted_scores, max_length)
    else:
        ranked = _rank_by_sorting(labelled, by)
    return ranked.groupBy(*by).agg(
        F.coalesce(F.sum("positives") + F.sum("negatives"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
        _roc_area(limit).alias("pauc"),
        _roc_area(1.0).alias("auc"),
    )


def bootstrap_weight(group: Column, resample: Column) -> Column:
    """Return a group's Poisson(1) weight in a resample, derived from a hash of the group and the resample."""
    uniform = F.shiftrightunsigned(F.xxhash64(group, resample), 11) / 2**53
    weight = F.lit(len(POISSON_CDF))
    for count, bound in reversed(list(enumerate(POISSON_CDF))):
        weight = F.when(uniform < bound, count).otherwise(weight)
    return weight


@cache
def _build_weight_lookup() -> np.ndarray:
    """Map the top 16 bits of a hash to its bootstrap weight, or to -1 where the weight depends on the lower bits."""
    weights = np.searchsorted(POISSON_CDF, np.arange(2**16 + 1) / 2**16, "right")
    return np.where(weights[:-1] == weights[1:], weights[:-1], -1.0)


def _iter_bootstrap_weights(
    hashes: np.ndarray, resamples: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``bootstrap_weight`` for resamples 1..n in chunks of groups. ``hashes`` holds each group's ``xxhash64``."""
    prime1, prime2, prime3, prime5 = XXH64_PRIMES
    parts = (
        hashes.view(np.uint64) + prime5 + np.uint64(4),
        np.arange(1, resamples + 1, dtype=np.uint64) * prime1,
    )
    group_terms, resample_terms = (part << 23 | part >> 41 for part in parts)
    chunk_size = max(DRAWS_AT_ONCE // resamples, 1)
    for start in range(0, len(group_terms), chunk_size):
        mixed = group_terms[start : start + chunk_size, None] ^ resample_terms
        mixed *= prime2
        mixed += prime3
        for shift, prime in ((33, prime2), (29, prime3)):
            mixed ^= mixed >> shift
            mixed *= prime
        weights = _build_weight_lookup().take((mixed >> 48).view(np.int64))
        unresolved = np.flatnonzero(weights < 0)
        full_hashes = mixed.take(unresolved)
        weights.put(
            unresolved,
            np.searchsorted(
                POISSON_CDF, ((full_hashes ^ full_hashes >> 32) >> 11) / 2**53, "right"
            ),
        )
        yield slice(start, start + chunk_size), weights


def _sum_segments(
    batch: pa.RecordBatch, by: Sequence[str], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows sorted by step into segments spanning steps ``score`` to ``last``, with sums per resample.

    The first and last steps may continue in other batches, so each gets its own segment.
    """
    steps, step_indices = np.unique(batch["step"].to_numpy(), return_inverse=True)
    bins = 2 * step_indices + batch["positive"].to_numpy(zero_copy_only=False)
    counts = batch["count"].to_numpy()
    totals = np.zeros((2 * len(steps), resamples))
    for chunk, weights in _iter_bootstrap_weights(batch["hash"].to_numpy(), resamples):
        chunk_bins = np.unique(bins[chunk])
        totals[chunk_bins] += (
            (bins[chunk] == chunk_bins[:, None]) * counts[chunk]
        ).astype(np.float64) @ weights

    for start, end in pairwise(sorted({0, 1, len(steps) - 1, len(steps)})):
        negatives, positives = (
            totals[2 * start + label : 2 * end : 2].astype(np.int64) for label in (0, 1)
        )
        net_concordant = negatives * (
            positives.sum(0) - 2 * positives.cumsum(0) + positives
        )
        sums = [
            to_arrow_lists(stat.sum(0)[None])
            for stat in (positives, negatives, net_concordant)
        ]
        keys = [
            *(batch[name][:1] for name in by),
            pa.array([steps[start]]),
            pa.array([steps[end - 1]]),
        ]
        yield pa.record_batch(
            [*keys, *sums], [*by, "score", "last", "positives", "negatives", "lead"]
        )


def _aggregate_segments(
    df: DataFrame, by: Sequence[str], resamples: int, partitions: int
) -> DataFrame:
    """Sum weighted ``positives``, ``negatives`` and net concordant pairs (``lead``) per resample and ROC segment."""
    max_rows = max(DRAWS_PER_STRETCH // resamples, 1)
    stats = ["positives", "negatives", "lead"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in by
            )
            boundaries = (np.flatnonzero(np.diff(codes)) + 1 for codes in key_codes)
            for start, end in pairwise(
                sorted({len(batch)}.union(range(0, len(batch), max_rows), *boundaries))
            ):
                yield from _sum_segments(batch[start:end], by, resamples)

    fields = StructType.fromDDL(
        ", ".join(
            ["score bigint, last bigint", *(f"{name} array<bigint>" for name in stats)]
        )
    )
    return (
        df.repartitionByRange(partitions, *by, "step", "group")
        .sortWithinPartitions(*by, "step")
        .select(*by, "step", "positive", "count", F.xxhash64("group").alias("hash"))
        .mapInArrow(aggregate_batches, StructType([*df.select(*by).schema, *fields]))
        .select(
            *by,
            "score",
            "last",
            F.posexplode(F.arrays_zip(*stats)).alias("place", "sums"),
        )
        .groupBy(*by, (F.col("place") + 1).alias("resample"), "score", "last")
        .agg(*(F.sum(f"sums.{name}").alias(name) for name in stats))
        .filter(F.col("positives") + F.col("negatives") > 0)
    )


def _rank_segment_steps(
    df: DataFrame, segments: DataFrame, by: Sequence[str], partitions: int
) -> DataFrame:
    """Expand ranked segments, at most one per resample, into individual steps and rank those."""
    positive = F.col("positive")
    weighted_count = F.col("drawn")
    keys = [*by, "resample"]
    segment_resamples = segments.groupBy(*by, "score", "last").agg(
        F.collect_list("resample").alias("resamples")
    )
    running_window = Window.partitionBy(*keys).orderBy("step")
    return (
        skew_safe_join(df, segment_resamples, list(by), spread_by=["group"])
        .filter(F.col("step").between(F.col("score"), F.col("last")))
        .repartition(partitions, *by, "step")
        .withColumn("resample", F.explode("resamples"))
        .withColumn(
            "drawn",
            F.col("count") * bootstrap_weight(F.col("group"), F.col("resample")),
        )
        .groupBy(*keys, "step")
        .agg(
            F.sum(F.when(positive, weighted_count).otherwise(0)).alias("positives"),
            F.sum(F.when(positive, 0).otherwise(weighted_count)).alias("negatives"),
        )
        .join(segments.select(*keys, "below", "listed"), keys)
        .withColumn("through", F.col("below") + F.sum("positives").over(running_window))
        .withColumns({"below": F.col("through") - F.col("positives"), "lead": F.lit(0)})
    )


def bootstrap_partial_auc(
    scored: DataFrame,
    by: Sequence[str],
    resamples: int,
    seed: int,
    min_tpr: float = MIN_TPR,
) -> DataFrame:
    """Compute the exact ``pauc`` per ``by`` key and ``resample``, sampling whole groups with replacement.

    ``scored`` must be checkpointed and have ``target``, ``score`` and ``group`` columns. Each group is weighted by
    ``bootstrap_weight``, which needs no coordination between tasks (the Poisson bootstrap). Negatives between the same
    two positives are interchangeable, so the rows are sorted once into these ROC steps. Each task aggregates thousands
    of rows into one ROC segment, for all resamples at once, and only these sums are shuffled. Three statistics
    determine a segment's area, except for the one segment per resample that straddles ``min_tpr``, which is recomputed
    per step.
    """
    limit = max_miss_rate(min_tpr)
    keys = [*by, "resample"]
    group = F.xxhash64(F.lit(f"{seed}:resample"), "group").alias("group")
    counts = (
        scored.groupBy(*by, "score", group, (F.col("target") >= 1).alias("positive"))
        .count()
        .checkpoint()
    )
    steps = _rank_by_sorting(counts, by).select(
        *by, "score", (F.col("below") + F.col("through")).alias("step")
    )
    step_counts = skew_safe_join(
        counts, steps, [*by, "score"], spread_by=["group"]
    ).drop("score")
    step_counts = step_counts.fillna({"step": -1, "positive": False}).checkpoint()

    partitions = max(
        scored.sparkSession.sparkContext.defaultParallelism,
        counts.count() * resamples // DRAWS_PER_TASK,
    )
    segments = _rank_score_counts(
        _aggregate_segments(step_counts, by, resamples, partitions), keys
    ).checkpoint()
    cutoff = F.col("listed") * limit
    straddles = (
        (F.col("below") <= cutoff)
        & (F.col("through") > cutoff)
        & (F.col("score") < F.col("last"))
    )
    columns = [*keys, "below", "through", "listed", "negatives", "lead"]
    boundary_steps = _rank_segment_steps(
        step_counts, segments.filter(straddles), by, partitions
    )
    ranked = (
        segments.filter(~straddles)
        .select(*columns)
        .union(boundary_steps.select(*columns))
    )
    return ranked.groupBy(*keys).agg(_roc_area(limit, "lead").alias("pauc"))


class PartialAucEvaluator(Evaluator):
    """Partial AUC evaluator for Spark ML tuning. ``score`` holds numbers or probability vectors; nulls are dropped.

    A tuner reports only means, and uses 0 for a fold that lacks a class. The evaluator therefore also records each
    result, or None, in ``measured``, keyed by the ``by`` columns, which must be constant across the evaluated rows.
    """

    def __init__(
        self,
        label: str = "target",
        score: str = "probability",
        min_tpr: float = MIN_TPR,
        by: Sequence[str] = (),
    ):
        super().__init__()
        self.label = label
        self.score = score
        self.min_tpr = min_tpr
        self.by = by
        self.measured: dict[tuple, float | None] = {}

    def _evaluate(self, dataset: DataFrame) -> float:
        ensure_checkpoint_dir(dataset.sparkSession)
        score = F.col(self.score)
        if not isinstance(dataset.schema[self.score].dataType, NumericType):
            score = vector_to_array(score)[1]
        scored = dataset.select(*self.by, self.label, score.alias("score")).checkpoint()
        pauc = (
            partial_auc(scored.dropna(subset="score"), self.label, min_tpr=self.min_tpr)
            .first()
            .pauc
        )
        self.measured[tuple(scored.select(*self.by).first() or ())] = pauc
        return pauc or 0.0
