import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from foldwright.llm import duplicates
from tests.support import get_executed_plan


def reference_simhash(text):
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    ).tolist()


def test_near_duplicate_groups_match_brute_force(spark, small, corpus, odd_texts):
    texts = [
        *pq.read_table(f"{small}/documents.parquet")["text"].to_pylist(),
        *odd_texts,
    ]
    words = max(texts[:50], key=len).split()[:400]
    texts += [
        " ".join([*words[:position], "changed", *words[position + 1 :]])
        for position in range(400)
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = reference_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 2)
    )
    group_sizes = Counter(expected.values())

    result_df = duplicates.group_near_duplicates(spark, corpus(enumerate(texts)))
    assert sorted(map(tuple, result_df.collect())) == [
        (n, f"{value:016x}", expected[n], group_sizes[expected[n]])
        for n, value in enumerate(fingerprints)
    ]
    assert len(group_sizes) < len(set(fingerprints))


@pytest.mark.parametrize(
    "distance, max_bucket, parts",
    [(0, 64, 1), (1, 2, 2), (2, 3, 3), (2, 8, 2), (3, 5, 4)],
)
def test_links_fingerprints_within_hamming_distance_for_any_bucket_size(
    spark, monkeypatch, distance, max_bucket, parts
):
    original_partition_bits = duplicates.partition_bits
    monkeypatch.setattr(
        duplicates,
        "partition_bits",
        lambda df, count, _: original_partition_bits(df, count, parts),
    )
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(6):
        center, noise_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 24)]
        for _ in range(120):
            fingerprints.add(
                (
                    center
                    ^ sum(1 << bit for bit in rng.sample(noise_bits, rng.randrange(6)))
                )
                - 2**63
            )
    fingerprints = sorted(fingerprints)

    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, *fingerprints[:5], None]],
        "fingerprint long",
    )
    edges = duplicates.link_similar_fingerprints(df, distance, max_bucket).collect()
    assert all(
        high > low and ((high ^ low) % 2**64).bit_count() <= distance
        for high, low in edges
    )
    all_edges = [
        (fingerprints[i], fingerprints[j])
        for i, j in find_pairs_within_distance(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = (
        np.random.default_rng(1)
        .integers(0, 50, (200, 3, 4))
        .cumsum(axis=2)
        .astype(float)
    )
    thresholds, totals = duplicates.allocate_thresholds(costs)
    feasible = [
        units for units in itertools.product(range(4), repeat=3) if sum(units) == 3
    ]
    for query_costs, chosen, total in zip(costs, thresholds + 1, totals):
        assert tuple(chosen) in feasible
        assert (
            total
            == query_costs[range(3), chosen].sum()
            == min(query_costs[range(3), units].sum() for units in feasible)
        )


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(2)
    correlated_bits = [3, 17, 40, 62]
    mask = sum(1 << bit for bit in correlated_bits)
    rows = [
        ((rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1)) - 2**63,)
        for _ in range(2_000)
    ]
    partitions = duplicates.partition_bits(
        spark.createDataFrame(rows, "fingerprint long"), len(rows), 3
    )
    assert sorted(itertools.chain(*partitions)) == list(range(64))
    assert any(set(correlated_bits) <= set(bits) for bits in partitions)


def test_connected_components_maps_chains_and_hubs_to_smallest_node(spark):
    rng = random.Random(3)
    edges = {(node + 1, node) for node in range(40)} | {
        (500, node) for node in range(100, 200)
    }
    edges |= {
        tuple(sorted(rng.sample(range(1_000, 1_300), 2), reverse=True))
        for _ in range(220)
    }
    actual = duplicates.connected_components(
        spark.createDataFrame(sorted(edges), "high long, low long")
    ).collect()
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (7, "the same words here", "a", "b"),
        (7, "the same words here", "a", "b"),
        (None, "The SAME words here", "c", "d"),
        (9, "the same\twords here", None, None),
        (7, "another text under a used id", "e", "f"),
        (None, "no id at all", "g", "h"),
        (2, None, "i", "j"),
        (3, " ", "k", "l"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, key string, row string"
    )
    assert Counter(
        map(tuple, duplicates.drop_near_duplicates(docs_df).collect())
    ) == Counter([rows[0], *rows[4:7]])


def test_deduplication_shuffles_text_once(spark, tiny):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(
        duplicates.drop_near_duplicates(
            session.read.parquet(f"{tiny}/documents.parquet")
        )
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_empty_table_has_no_groups_or_signatures(spark, corpus):
    assert duplicates.group_near_duplicates(spark, corpus([])).collect() == []
    assert duplicates.fingerprint_documents(spark, corpus([])).collect() == []


def reference_order_minhash(text, k, tuple_size, num_hashes):
    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    occurrences, hashed_kmers = Counter(), []
    for position in range(max(1, len(text) - k + 1)):
        kmer = 0
        for character in text[position : position + k]:
            kmer = (kmer + ord(character) + 1) * 0x9E3779B97F4A7C15 % 2**64
        hashed_kmers.append(
            (position, kmer, mix64((kmer + occurrences[kmer]) % 2**64) % 2**32)
        )
        occurrences[kmer] += 1

    signature = ""
    for hash_index in range(1, num_hashes + 1):
        value = multiplier = mix64(hash_index + 2**32) % 2**32 | 1
        for _, kmer, _ in sorted(
            sorted(hashed_kmers, key=lambda item: item[2] * multiplier % 2**32)[
                :tuple_size
            ]
        ):
            value = mix64((value + kmer) % 2**64)
        signature += f"{value % 2**32:08x}"
    return signature


def test_order_minhash_signatures_match_reference(spark, corpus, odd_texts):
    result_df = duplicates.fingerprint_documents(
        spark, corpus(enumerate(odd_texts)), k=4, tuple_size=3, hashes=3
    )
    assert dict(result_df.collect()) == {
        n: reference_order_minhash(text or "", 4, 3, 3)
        for n, text in enumerate(odd_texts)
    }


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefghij ", k=500)) for _ in range(10)]
    text = "".join(passages)

    def mutate(rate):
        return "".join("#" if rng.random() < rate else character for character in text)

    variants = [
        text,
        mutate(0.002),
        mutate(0.02),
        mutate(0.5),
        "".join(reversed(passages)),
        text * 3,
        None,
    ]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants], "text string, other string"
    ).coalesce(1)
    ordered, unordered = (
        duplicates.signature_similarity(
            *(
                duplicates.order_minhash(F.col(name), 8, size, 256)
                for name in pairs_df.columns
            )
        )
        for size in (2, 1)
    )
    same, light_edit, heavy_edit, corrupted, reordered, repeated, empty = (
        pairs_df.select(ordered, unordered).collect()
    )
    assert 1 == same[0] > light_edit[0] > heavy_edit[0] > corrupted[0] == empty[0] == 0
    assert reordered[0] < 0.25 and reordered[1] > 0.9
    assert repeated[1] == pytest.approx(1 / 3, abs=0.1)
