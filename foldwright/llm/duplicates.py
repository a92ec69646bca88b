"""Document fingerprinting: SimHash for near-duplicate detection and Order MinHash for approximating edit distance."""

import math
import operator
from collections.abc import Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwright.llm import limit_arrow_batch_size
from foldwright.operators.components import connected_components
from foldwright.operators.joins import skew_safe_join
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

BITS = 64
SHINGLE_SEED = 42
MAX_DISTANCE = 4

# Maximum number of candidates per probe. Edges in larger buckets are found by meet-in-the-middle search.
MAX_BUCKET = 64
# The cost model uses exact sizes for this many of the largest buckets and assumes the average size for the rest.
TRACKED_BUCKETS = 100_000
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 4

# Long texts are processed in chunks of this many shingles or k-mers.
SLICE = 4_096


def _bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _bitmask(positions: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in positions)


def _bit_flip_masks(positions: Sequence[int], radius: int) -> list[int]:
    """Return all masks with at most ``radius`` of the given bits set, in ascending order of bit count."""
    return [
        _bitmask(subset)
        for count in range(radius + 1)
        for subset in combinations(positions, count)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), BITS), bool)
        for row, content in enumerate(texts):
            words = (content.as_py() or b"").lower().split()
            width = max(1, min(shingle_words, len(words)))
            shingles = map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bit_counts = np.zeros(BITS, np.int64)
            for start in range(0, len(hashes), SLICE):
                bit_counts += _bits(hashes[start : start + SLICE]).sum(
                    axis=0, dtype=np.uint16
                )
            majority_bits[row] = 2 * bit_counts > len(hashes)
        return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))

    return compute_fingerprints(text.cast("binary"))


def partition_bits(fingerprints: DataFrame, count: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` partitions of near-equal width, grouping correlated bits together.

    This isolates skew: a fingerprint whose key is common in one partition tends to have a rare key in another, which
    it can probe instead. Correlations are computed over all ``count`` fingerprints; each task emits a 64 x 64
    co-occurrence matrix.
    """

    def count_bit_pairs(batches):
        pair_counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float64)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {
                "bit": np.arange(BITS),
                **{f"with_{bit}": pair_counts[bit] for bit in range(BITS)},
            }
        )

    count_cols = [f"with_{bit}" for bit in range(BITS)]
    counts_df = fingerprints.mapInArrow(
        count_bit_pairs, ", ".join(["bit bigint", *(f"{c} double" for c in count_cols)])
    )
    frequencies = (
        np.array(sorted(counts_df.groupBy("bit").sum(*count_cols).collect()))[:, 1:]
        / count
    )
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Constant bits cannot distinguish fingerprints, so group them together as well.
    is_constant = covariance.diagonal() == 0
    correlation = (
        np.abs(covariance) / np.maximum(std_products, 1e-300)
        + np.outer(is_constant, is_constant)
        - np.eye(BITS)
    )

    unassigned, partitions = list(range(BITS)), []
    for remaining_parts in range(parts, 0, -1):
        width = len(unassigned) // remaining_parts
        partition = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(partition) < width:
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(partition, unassigned)].sum(axis=0).argmax()
                )
            )
        partitions.append(sorted(partition))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost thresholds and their cost, given ``costs[query, partition, threshold + 1]``.

    By the general pigeonhole principle (Qin et al., 2018), two fingerprints within distance d are within some
    partition's threshold whenever ``sum(threshold + 1)`` equals a budget of d + 1. Threshold -1 skips a partition.
    The dynamic programming table ``min_costs`` holds the minimum cost of each budget over the partitions seen so far.
    """
    num_queries, parts, num_choices = costs.shape
    min_costs = costs[:, 0]
    allocations = np.zeros((parts, num_queries, num_choices), np.int32)
    allocations[0] = np.arange(num_choices)
    for part in range(1, parts):
        candidate_costs = np.full((num_queries, num_choices, num_choices), np.inf)
        for units in range(num_choices):
            candidate_costs[:, units:, units] = (
                min_costs[:, : num_choices - units] + costs[:, part, [units]]
            )
        min_costs, allocations[part] = candidate_costs.min(
            axis=2
        ), candidate_costs.argmin(axis=2)

    thresholds = np.empty((num_queries, parts), np.int32)
    remaining_budget = np.full(num_queries, num_choices - 1)
    for part in reversed(range(parts)):
        thresholds[:, part] = (
            allocations[part, np.arange(num_queries), remaining_budget] - 1
        )
        remaining_budget -= thresholds[:, part] + 1
    return thresholds, min_costs[:, -1]


def _estimate_uniform_costs(
    widths: Sequence[int], count: int, max_distance: int
) -> np.ndarray:
    """Estimate the cost of each partition and threshold, assuming ``count`` uniformly distributed fingerprints."""
    costs = np.full((len(widths), max_distance + 2), np.inf)
    for part, width in enumerate(widths):
        # Thresholds above 2 need thousands of probes, so their cost is left infinite.
        for threshold in range(-1, min(max_distance, 2) + 1):
            costs[part, threshold + 1] = _hamming_ball_size(width, threshold) * (
                PROBE_COST + count / 2**width
            )
    return costs


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges ``(high, low)`` connecting all distinct fingerprints within Hamming distance ``max_distance``.

    Each ``fingerprint`` is indexed by its bits in every partition. It is then assigned its own thresholds from
    estimated candidate counts, buckets within those thresholds are probed, and the candidates are verified. The
    estimates affect only performance.

    A large group of near duplicates would make the join quadratic in the bucket size. Fingerprints that probe a
    bucket larger than ``max_bucket`` therefore use a meet-in-the-middle search and link to one representative per
    midpoint. This gives the same connected components with a bounded number of rows per fingerprint.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    ensure_checkpoint_dir(fingerprints.sparkSession)
    query = F.col("fingerprint")
    candidate = F.col("other")
    fingerprints = fingerprints.select(query).dropna().distinct().checkpoint()
    count = fingerprints.count()
    if count == 0:
        return fingerprints.select(query.alias("high"), query.alias("low"))

    # Wider partitions need more probes but have smaller buckets, which pays off at hundreds of millions of fingerprints.
    parts = min(
        range(1, max_distance + 2),
        key=lambda n: allocate_thresholds(
            _estimate_uniform_costs([BITS // n] * n, count, max_distance)[None]
        )[1][0],
    )
    partitions = partition_bits(fingerprints, count, parts)
    partition_masks = [_bitmask(bits) for bits in partitions]
    flip_masks = [
        np.array(_bit_flip_masks(bits, min(max_distance, 2))) for bits in partitions
    ]
    uniform_costs = _estimate_uniform_costs(
        [len(bits) for bits in partitions], count, max_distance
    )
    baseline_thresholds, baseline_cost = allocate_thresholds(uniform_costs[None])
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2

    bucket_keys = F.array(*(query.bitwiseAND(mask) for mask in partition_masks))
    index_df = fingerprints.select(
        query.alias("other"), F.posexplode(bucket_keys).alias("part", "key")
    )
    buckets_df = (
        index_df.groupBy("part", "key")
        .agg(
            F.count("*").alias("size"),
            F.bit_and(candidate).alias("in_all"),
            F.bit_or(candidate).alias("in_any"),
        )
        .filter(F.col("size") > min(PROBE_COST, max_bucket))
        .checkpoint()
    )
    largest_df = (
        buckets_df.orderBy(F.desc("size"), "part", "key")
        .limit(TRACKED_BUCKETS)
        .select("part", "key", "size")
    )
    tracked_buckets = np.array(sorted(largest_df.collect()), np.int64).reshape(-1, 3)

    @F.arrow_udf("array<int>")
    def choose_thresholds(values: pa.Array) -> pa.Array:
        costs = np.tile(uniform_costs, (len(values), 1, 1))
        for part in np.unique(tracked_buckets[:, 0]):
            _, tracked_keys, sizes = tracked_buckets[
                tracked_buckets[:, 0] == part
            ].T.copy()
            query_keys = values.to_numpy() & partition_masks[part]
            for flip_mask, distance in zip(
                flip_masks[part], _bits(flip_masks[part]).sum(axis=1).tolist()
            ):
                indices = np.searchsorted(tracked_keys[:-1], query_keys ^ flip_mask)
                hits = np.flatnonzero(tracked_keys[indices] == query_keys ^ flip_mask)
                costs[hits, part, distance + 1 :] += sizes[indices[hits], None]
        thresholds, cost = allocate_thresholds(costs)
        # If no thresholds avoid the hot buckets, extra probes do not help: meet-in-the-middle is cheaper than the join.
        thresholds[
            cost > baseline_cost + PROBE_COST * _hamming_ball_size(BITS, outer_radius)
        ] = baseline_thresholds
        return pa.array(thresholds.tolist(), pa.list_(pa.int32()))

    probe_masks = [
        F.slice(
            F.lit(flip_masks[part]),
            1,
            F.lit([_hamming_ball_size(len(bits), t) for t in range(-1, 3)])[
                F.col("t")[part] + 1
            ],
        )
        for part, bits in enumerate(partitions)
    ]
    probes_df = (
        fingerprints.withColumn("t", choose_thresholds(query))
        .select(query, F.posexplode(F.array(*probe_masks)).alias("part", "flips"))
        .select(query, "part", F.explode("flips").alias("flip"))
        .select(
            query,
            "part",
            bucket_keys[F.col("part")].bitwiseXOR(F.col("flip")).alias("key"),
        )
    )
    entries_df = skew_safe_join(
        probes_df.unionByName(index_df, allowMissingColumns=True),
        buckets_df.filter(F.col("size") > max_bucket),
        on=["part", "key"],
        spread_by=["fingerprint", "other"],
    ).checkpoint()

    small_buckets_df = entries_df.filter(F.col("size").isNull())
    verified_pairs_df = (
        small_buckets_df.filter(query.isNotNull())
        .select("part", "key", query)
        .join(
            small_buckets_df.filter(candidate.isNotNull()).select(
                "part", "key", candidate
            ),
            ["part", "key"],
        )
        .filter(F.bit_count(query.bitwiseXOR(candidate)) <= max_distance)
    )

    # If the join missed a pair, each fingerprint probed an oversized bucket containing the other, so they differ only
    # in bits set in both "open" masks. A midpoint lies within `inner_radius` of one and `outer_radius` of the other.
    differing_bits = query.bitwiseXOR(F.col("in_all")).bitwiseOR(
        query.bitwiseXOR(F.col("in_any"))
    )
    midpoint_masks = F.filter(
        F.lit(np.array(_bit_flip_masks(range(BITS), outer_radius))),
        lambda mask: mask.bitwiseAND(F.col("open")) == mask,
    )
    midpoint_pairs_df = (
        entries_df.filter(query.isNotNull() & F.col("size").isNotNull())
        .groupBy(query)
        .agg(F.bit_or(differing_bits).alias("open"))
        .select(query, F.explode(midpoint_masks).alias("step"))
        .groupBy(query.bitwiseXOR(F.col("step")))
        .agg(
            F.collect_list(query).alias("met"),
            F.min(F.when(F.bit_count("step") <= inner_radius, query)).alias("other"),
        )
        .select(F.explode("met").alias("fingerprint"), candidate)
    )
    return (
        verified_pairs_df.select(query, candidate)
        .unionByName(midpoint_pairs_df)
        .filter(query != candidate)
        .select(
            F.greatest(query, candidate).alias("high"),
            F.least(query, candidate).alias("low"),
        )
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints at most ``max_distance`` bits apart.

    Reads only ``doc_id`` and ``text`` from ``docs`` and returns one row per input row: ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's smallest id), ``group_size``, ``group_key`` (its smallest fingerprint) and
    ``text_hash``. Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows count as
    duplicates. Rows with a null id are still grouped by text; ``component_id`` is null only if every id in the group
    is null. Empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed_df = docs.select(
        "doc_id",
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
        F.xxhash64("text").alias("text_hash"),
    )
    # Salt the joins below by row id to distribute even identical rows. The checkpoint keeps ids stable across retries.
    hashed_df = hashed_df.withColumn(
        "row", F.monotonically_increasing_id()
    ).checkpoint()
    components_df = connected_components(
        link_similar_fingerprints(hashed_df, max_distance, max_bucket)
    )

    members_df = skew_safe_join(
        hashed_df,
        components_df.withColumnRenamed("high", "fingerprint"),
        on=["fingerprint"],
        spread_by=["row"],
    ).withColumn("group_key", F.coalesce("low", "fingerprint"))
    groups_df = members_df.groupBy("group_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("members")
    )
    return skew_safe_join(
        members_df,
        groups_df.filter(F.col("members") > 1),
        on=["group_key"],
        spread_by=["row"],
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        "group_key",
        "text_hash",
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return each ``key`` with the full ``row`` whose non-text columns sort first as JSON.

    The key must identify the text, because the tie-breaker excludes it.
    """
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    keyed_df = keyed_df.withColumn("others", F.to_json(F.col("row").dropFields("text")))
    return keyed_df.groupBy("key").agg(F.min_by("row", "others").alias("row"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties between rows with the same id and text are broken by ``deduplicate_by_key``.
    """
    doc_id = F.col("doc_id")
    # Struct fields use null-safe equality, so rows with a null id still match in the join.
    representatives_df = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(doc_id.eqNullSafe(F.col("component_id")))
        .groupBy("group_key")
        .agg(
            F.struct(
                F.min(doc_id).alias("doc_id"), F.min("text_hash").alias("text_hash")
            ).alias("key")
        )
    )
    # Match the join key types exactly, including nullability, so that the texts are shuffled only once.
    join_key = F.struct(doc_id, F.xxhash64("text")).cast(
        representatives_df.schema["key"].dataType
    )
    return (
        deduplicate_by_key(docs, join_key)
        .join(representatives_df, "key")
        .select("row.*")
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each document's hex SimHash fingerprint, with the smallest id and the size of its near-duplicate group.

    If ``output_dir`` is set, the result is also written there as ``groups``.
    """
    limit_arrow_batch_size(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/groups"
        groups_df.write.parquet(path)
        return spark.read.parquet(path)
    return groups_df


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_kmers(text: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each k-mer and a 32-bit hash of each (k-mer, occurrence index) pair, both in text order."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
    kmers = np.zeros(max(1, len(code_points) - k + 1), np.uint64)
    for offset in range(min(k, len(code_points))):
        kmers += code_points[offset : offset + len(kmers)]
        kmers *= np.uint64(0x9E3779B97F4A7C15)

    # Pack the position into the low bits so that a single sort groups each k-mer's occurrences in text order.
    positions = np.arange(len(kmers), dtype=np.uint64)
    shift = np.uint64(len(kmers).bit_length())
    sorted_keys = np.sort(kmers >> shift << shift | positions)
    kmer_ids = sorted_keys >> shift
    run_starts = np.maximum.accumulate(
        positions * np.append(True, kmer_ids[1:] != kmer_ids[:-1])
    )
    occurrence_indices = np.empty_like(positions)
    occurrence_indices[(sorted_keys - (kmer_ids << shift)).view(np.int64)] = (
        positions - run_starts
    )
    return kmers, _splitmix64(kmers + occurrence_indices).astype(np.uint32)


def order_minhash(
    text: Column, k: int = 8, tuple_size: int = 2, hashes: int = 64, seed: int = 1
) -> Column:
    """Compute the Order MinHash signature of a full text (Marcais et al., 2019), as eight hex digits per hash function.

    Each k-mer of ``k`` code points is tagged with its occurrence index, so that repeats count. Every hash function
    selects its ``tuple_size`` smallest tagged k-mers, which are then hashed in text order. Two signatures match at a
    position only if the texts share those k-mers in the same order. Unlike with plain MinHash, reordering passages
    therefore lowers the similarity just as edits do.

    A text shorter than ``k`` is a single k-mer, and null is treated as empty. Invalid UTF-8 bytes are replaced with
    U+FFFD. This is a column expression, so empty input returns no rows.
    """
    if min(k, tuple_size, hashes) < 1:
        raise ValueError("k, tuple_size and hashes must be positive")
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        _splitmix64(
            np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(seed << 32)
        ).astype(np.uint32)
        | 1
    )
    hash_indices = np.arange(hashes)

    def compute_signature(content: str) -> str:
        kmers, occurrence_hashes = _hash_kmers(content, k)
        candidates = []
        for start in range(0, len(kmers), SLICE):
            ranks = multipliers[:, None] * occurrence_hashes[start : start + SLICE]
            for _ in range(min(tuple_size, ranks.shape[1])):
                positions = ranks.argmin(axis=1)
                candidates.append(
                    ranks[hash_indices, positions].astype(np.int64) << 31
                    | (positions + start)
                )
                ranks[hash_indices, positions] = 2**32 - 1
        selected_positions = np.sort(candidates, axis=0)[:tuple_size] & (2**31 - 1)
        tuple_hashes = multipliers.astype(np.uint64)
        for positions in np.sort(selected_positions, axis=0):
            tuple_hashes = _splitmix64(tuple_hashes + kmers[positions])
        return tuple_hashes.astype(">u4").tobytes().hex()

    @F.arrow_udf("string")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_signature(content.as_py() or "") for content in texts], pa.string()
        )

    return compute_signatures(F.make_valid_utf8(text))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes in two ``order_minhash`` signatures: 1 if equal, null if either is null."""
    matches = F.zip_with(
        *(F.regexp_extract_all(side, F.lit(".{8}"), 0) for side in (left, right)),
        operator.eq,
    )
    return F.try_divide(
        F.array_size(F.array_remove(matches, False)), F.array_size(matches)
    )


def fingerprint_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 8,
    tuple_size: int = 2,
    hashes: int = 64,
) -> DataFrame:
    """Compute each document's Order MinHash signature, for comparing versions of a text by edit distance.

    If ``output_dir`` is set, the result is also written there as ``signatures``.
    """
    limit_arrow_batch_size(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    signatures_df = docs.select(
        "doc_id",
        order_minhash(F.col("text"), k, tuple_size, hashes).alias("fingerprint"),
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/signatures"
        signatures_df.write.parquet(path)
        return spark.read.parquet(path)
    return signatures_df
