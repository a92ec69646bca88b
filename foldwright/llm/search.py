"""Exact top-k inner-product search over an impact-ordered index.

Vectors are sorted by descending norm and split into bounded-size shards, each indexed once. Queries are broadcast in
bounded-size blocks, so searching never shuffles the index. The first few shards seed each query's threshold with a
k-th best score, which is used to skip the remaining shards or terminate their scans early without affecting results.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

# Impacts range from 1 to this value. Components within half a quantization step of 0 get no posting.
MAX_IMPACT = 31
# Number of batches in which a query reads its segments, checking for early termination after each.
INSTALMENTS = 6
# Terminate early once the score bounds leave at most this many candidates per requested result.
CANDIDATES_PER_RESULT = 8
# One in this many shards is searched first to seed the score thresholds for the rest.
SHARDS_PER_SEED = 16
BLOCK_COMPONENTS = 2**21
LONG_MAX = 2**63 - 1
# Bounds are computed in doubles, so they are widened by this fraction of the maximum possible score.
EPSILON = 1e-9

INDEX_SCHEMA = (
    "shard int, vec_ids array<bigint>, vectors array<array<bigint>>, step double, longest double, "
    "segments array<struct<impact: int, dimension: int, sign: int>>, postings array<array<int>>"
)
RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)

TOP_INNER_PRODUCTS = """
    WITH usable AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5
"""


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by ID,
    keeping the lexicographically greatest vector. Other columns are ignored. Empty input gives empty output, both
    here and in the search.
    """

    def is_finite(component: Column) -> Column:
        return (
            component.isNotNull() & ~F.isnan(component) & (F.abs(component) < math.inf)
        )

    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
                "vector"
            ),
        )
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (by default, the largest dimension count)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def build_index(vectors: DataFrame, shard_rows: int = 4_096) -> DataFrame:
    """Build an inverted index from the output of ``quantize_embeddings``, with one row per shard.

    Each shard holds at most ``shard_rows`` vectors and their postings. A component's impact is its magnitude,
    quantized relative to the shard's largest. A segment lists the vectors with the same impact and sign in one
    dimension, and segments are stored by descending impact. ``longest`` is the shard's maximum norm, which never
    increases from one shard to the next.
    """

    def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vec_ids = rows["vec_id"].combine_chunks()
        shard_vectors = rows["vector"].combine_chunks()
        matrix = _to_padded_matrix(shard_vectors).astype(np.float64)
        step = max(1.0, np.abs(matrix).max() / MAX_IMPACT)
        levels = np.rint(matrix / step).astype(np.int8)
        dimension, row_idx = np.nonzero(levels.T)
        level = levels[row_idx, dimension]
        order = np.lexsort((level, -np.abs(level)))
        dimension = dimension[order]
        row_idx = row_idx[order]
        level = level[order]
        starts = np.flatnonzero(
            (np.diff(dimension, prepend=-1) != 0) | (np.diff(level, prepend=0) != 0)
        )
        fields = {
            "impact": np.abs(level[starts]),
            "dimension": dimension[starts],
            "sign": np.sign(level[starts]),
        }
        arrays = {
            "vec_ids": vec_ids,
            "vectors": shard_vectors,
            "segments": pa.StructArray.from_arrays(
                [field.astype(np.int32) for field in fields.values()], list(fields)
            ),
            "postings": pa.ListArray.from_arrays(
                np.append(starts, len(row_idx)), row_idx.astype(np.int32)
            ),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        stats = {"step": [step], "longest": [np.linalg.norm(matrix, axis=1).max()]}
        return pa.table(
            {"shard": pa.array([key[0].as_py()], pa.int32()), **stats, **list_columns}
        )

    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    ranked = running_totals(
        vectors.select("vec_id", "vector", sq_norm.alias("squares")),
        [F.desc("squares"), "vec_id"],
    )
    sharded = ranked.select(
        F.floor(F.col("rows_before") / shard_rows).cast("int").alias("shard"),
        "vec_id",
        "vector",
    )
    return sharded.groupBy("shard").applyInArrow(index_shard, INDEX_SCHEMA)


class IndexShard:
    """A searchable view of one index row. ``postings_read`` counts the postings scanned across all queries."""

    def __init__(self, row: pa.RecordBatch):
        self.vec_ids = row["vec_ids"][0].values.to_numpy()
        self.matrix = _to_padded_matrix(row["vectors"][0].values)
        self.step = row["step"][0].as_py()
        self.longest = row["longest"][0].as_py()
        impacts, self.dimensions, signs = (
            field.to_numpy() for field in row["segments"][0].values.flatten()
        )
        self.values = impacts * signs * self.step
        postings = row["postings"][0].values
        self.members = postings.values.to_numpy()
        self.offsets = postings.offsets.to_numpy()
        self.postings_read = 0

    @cached_property
    def rounding(self) -> np.ndarray:
        """The norm of each vector's quantization error, plus a floating-point tolerance."""
        residuals = self.matrix - np.rint(self.matrix / self.step) * self.step
        return np.linalg.norm(residuals, axis=1) + EPSILON * self.longest

    def exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        dtype = (
            object if self.longest * np.linalg.norm(query) > LONG_MAX / 2 else np.int64
        )
        return (
            (self.matrix[rows].astype(dtype) @ query.astype(dtype))
            .clip(-LONG_MAX, LONG_MAX)
            .astype(np.int64)
        )

    def possible_members(
        self, query: np.ndarray, k: int, threshold: float
    ) -> np.ndarray:
        """Return the indices of candidate rows that may be in the shard's top ``k`` and score at least ``threshold``.

        Segments are accumulated by descending magnitude of impact times query weight. A vector has at most one
        posting per dimension, so each dimension in which it has not been seen can add no more than that dimension's
        largest unread contribution. A vector is pruned when this upper bound is below the threshold. The threshold
        is raised whenever the exact scores of the current top ``k`` vectors allow.
        """
        n_rows, n_dims = self.matrix.shape
        contributions = self.values * query[self.dimensions]
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        contributions = contributions[order]
        dimensions = self.dimensions[order]
        lengths = np.diff(self.offsets)[order]
        segment_starts = np.cumsum(lengths) - lengths
        batch_bounds = np.searchsorted(
            segment_starts, np.linspace(0, lengths.sum(), INSTALMENTS + 1)
        ).tolist()

        scores = np.linalg.norm(query) * self.rounding
        n_unseen = np.full(n_rows, n_dims)
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            sizes = lengths[start:end]
            base_offsets = np.repeat(
                self.offsets[order[start:end]] - (np.cumsum(sizes) - sizes), sizes
            )
            rows = self.members[base_offsets + np.arange(len(base_offsets))].astype(
                np.intp
            )
            scores += np.bincount(
                rows, np.repeat(contributions[start:end], sizes), n_rows
            )
            n_unseen -= np.bincount(rows, minlength=n_rows)
            self.postings_read += len(rows)

            max_unread = np.zeros(n_dims)
            np.maximum.at(max_unread, dimensions[end:], contributions[end:])
            upper_bounds = np.maximum(
                scores + np.append(0, np.cumsum(np.sort(max_unread)[::-1]))[n_unseen],
                -LONG_MAX,
            )
            if np.count_nonzero(scores > threshold) >= k:
                threshold = max(
                    threshold,
                    self.exact_scores(query, np.argpartition(scores, -k)[-k:]).min(),
                )
            candidates = np.flatnonzero(upper_bounds >= threshold)
            if len(candidates) <= CANDIDATES_PER_RESULT * k:
                break
        return candidates


def _search_shards(
    index: DataFrame, block: Broadcast, floors: np.ndarray, k: int
) -> DataFrame:
    """Return each partition's top ``k`` matches per query in ``block``, using ``floors`` as pruning thresholds."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = block.value["vec_id"].to_pylist()
        vectors = block.value["vector"].combine_chunks()
        thresholds = floors.copy()
        top_k = [[] for _ in query_ids]
        for shard in (
            IndexShard(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            queries = _to_padded_matrix(vectors, shard.matrix.shape[1])
            can_reach_threshold = (
                np.linalg.norm(queries, axis=1) * shard.longest * (1 + EPSILON)
                >= thresholds
            )
            for i in np.flatnonzero(can_reach_threshold):
                # Request one extra result, since the query may match itself.
                rows = shard.possible_members(queries[i], k + 1, thresholds[i])
                rows = rows[shard.vec_ids[rows] != query_ids[i]]
                neg_scores = -shard.exact_scores(queries[i], rows)
                top = np.argsort(neg_scores, kind="stable")[:k]
                top_k[i] = sorted(
                    [
                        *top_k[i],
                        *zip(
                            neg_scores[top].tolist(), shard.vec_ids[rows[top]].tolist()
                        ),
                    ]
                )[:k]
                if len(top_k[i]) == k:
                    thresholds[i] = max(thresholds[i], -top_k[i][-1][0])
        matches = [
            (qid, vec_id, -neg_score)
            for qid, hits in zip(query_ids, top_k)
            for neg_score, vec_id in hits
        ]
        yield pa.record_batch(
            list(np.array(matches, np.int64).reshape(-1, 3).T), RESULT_SCHEMA
        )

    return index.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, block_size: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``index`` should be materialized, since it is scanned once per block of about ``block_size`` query components.
    Only one block is broadcast at a time. ``queries`` must also come from ``quantize_embeddings``. Self-matches are
    excluded by ID, and ties are broken by the smaller ID. Shorter vectors are zero-padded, and scores that overflow
    64 bits are clamped.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ensure_checkpoint_dir(index.sparkSession)
    queries = queries.select("vec_id", "vector").checkpoint()
    n_blocks = math.ceil(
        (queries.agg(F.sum(F.size("vector") + k)).first()[0] or 0) / block_size
    )
    is_seed = (
        F.col("shard") <= (index.agg(F.max("shard")).first()[0] or 0) // SHARDS_PER_SEED
    )

    results = [
        _select_top_k(
            queries.limit(0).select(
                *(F.col("vec_id").alias(name) for name in RESULT_SCHEMA.names)
            ),
            k,
        )
    ]
    for block_id in range(n_blocks):
        batch = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        if batch.num_rows == 0:
            continue
        block = index.sparkSession.sparkContext.broadcast(batch)
        seed_hits = _select_top_k(
            _search_shards(
                index.filter(is_seed), block, np.full(len(batch), -math.inf), k
            ),
            k,
        ).checkpoint()
        kth_score = dict(
            seed_hits.filter(F.col("rank") == k).select("query_id", "score").collect()
        )
        thresholds = np.array(
            [
                kth_score.get(query_id, -math.inf)
                for query_id in batch["vec_id"].to_pylist()
            ],
            float,
        )

        # Prune shards whose maximum norm is too small for any query to reach its threshold.
        norms = np.linalg.norm(
            _to_padded_matrix(batch["vector"].combine_chunks()), axis=1
        )
        meets_min_norm = F.col("longest") >= float(
            (thresholds / np.maximum(norms, 1)).min() * (1 - EPSILON)
        )
        remaining_hits = _search_shards(
            index.filter(~is_seed & meets_min_norm), block, thresholds, k
        )
        results.append(
            _select_top_k(
                remaining_hits.unionByName(seed_hits.drop("rank")), k
            ).checkpoint()
        )
        block.destroy()
    return reduce(DataFrame.union, results)


def top_inner_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    query_every: int = 50,
) -> DataFrame:
    """Index all embeddings and return the top ``k`` matches for each one whose ID is divisible by ``query_every``.

    The index is written as ``index`` so that ``search_index`` can reuse it.
    """
    path = f"{new_run_folder(spark, output_dir)}/index"
    vectors = quantize_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    build_index(vectors).write.parquet(path)
    return search_index(
        spark.read.parquet(path), vectors.filter(F.col("vec_id") % query_every == 0), k
    )
