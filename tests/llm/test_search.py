import math
import random

import duckdb
import numpy as np
import pytest

from foldwright.llm import search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, vector string"


def test_top_inner_products_match_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/embeddings.parquet").create_view("embeddings")
        expected = connection.sql(search.TOP_INNER_PRODUCTS).fetchall()
    assert sorted(
        map(tuple, search.top_inner_products(spark, small).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("k", [5, 1_000])
def test_search_across_shards_and_blocks_matches_brute_force(spark, k):
    rng = random.Random(k)
    valid_vectors = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(400)]
    valid_vectors += [valid_vectors[0]] * 200 + [
        [0.0] * 12,
        [],
        [0.5],
        [-0.001] * 20,
        [1e7] * 12,
        [-1e7] * 12,
    ]
    rows = [(n - 50, vector, "old") for n, vector in enumerate(valid_vectors)]
    invalid_vectors = [None, [0.1, None], [math.nan], [math.inf], [-math.inf]]
    edge_cases = [
        *rows[:20],
        (None, [1.0], None),
        *((1_000 + n, vector, None) for n, vector in enumerate(invalid_vectors)),
    ]
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    query_ids = [vec_id for vec_id in quantized if vec_id % 25 == 0 or vec_id >= 550]

    expected = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
            for vec_id, vector in quantized.items()
        }
        clamped = {
            vec_id: max(1 - 2**63, min(2**63 - 1, score))
            for vec_id, score in scores.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(clamped, key=lambda vec_id: (-clamped[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, clamped[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]

    vectors_df = search.quantize_embeddings(
        spark.createDataFrame(rows + edge_cases, EMBEDDINGS_SCHEMA)
    )
    queries_df = vectors_df.filter(
        vectors_df.vec_id.isin(query_ids) | (vectors_df.vec_id >= 1_000)
    )
    result_df = search.search_index(
        search.build_index(vectors_df, shard_rows=150).checkpoint(),
        queries_df,
        k,
        10 * (12 + k),
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def build_vectors_and_index(spark, matrix, shard_rows):
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )
    return vectors_df, search.build_index(vectors_df, shard_rows)


def test_score_bounds_stop_early_and_prune_most_vectors_without_losing_top_k(spark):
    matrix = np.random.default_rng(1).normal(0, 32, (3_000, 64)).astype(np.int64)
    (batch,) = build_vectors_and_index(spark, matrix, 4_096)[1].toArrow().to_batches()
    impacts = [segment["impact"] for segment in batch["segments"][0].as_py()]
    assert impacts == sorted(impacts, reverse=True)
    shard = search.IndexShard(batch)
    for query in matrix[:50]:
        candidates = shard.possible_members(query, 5, -math.inf)
        assert set(np.argsort(-(matrix @ query))[:5]) <= set(candidates)
        assert len(candidates) < 150
    assert shard.postings_read < 0.9 * 50 * len(shard.members)


def test_search_prunes_low_norm_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(0, 32, (4_000, 8)) * rng.lognormal(0, 1, (4_000, 1))).astype(
        np.int64
    )
    vectors_df, index_df = build_vectors_and_index(spark, matrix, 100)
    scanned_shard_counts = []
    original_search_shards = search._search_shards

    def spy_search_shards(shards_df, *args):
        scanned_shard_counts.append(shards_df.count())
        return original_search_shards(shards_df, *args)

    monkeypatch.setattr(search, "_search_shards", spy_search_shards)
    actual = search.search_index(
        index_df.checkpoint(), vectors_df.filter("vec_id < 30"), k=3
    ).collect()
    scores = matrix[:30] @ matrix.T - np.eye(30, 4_000, dtype=np.int64) * 2**60
    assert [row.vec_id for row in sorted(actual)] == np.argsort(-scores, kind="stable")[
        :, :3
    ].ravel().tolist()
    assert sum(scanned_shard_counts) <= 8


def test_empty_and_single_vector_tables_return_no_rows(spark):
    for rows in ([], [(0, [0.0, 0.0], None)]):
        vectors_df = search.quantize_embeddings(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        )
        assert (
            search.search_index(search.build_index(vectors_df), vectors_df).collect()
            == []
        )
