"""Lookup joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.sources.storage import ensure_checkpoint_dir

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 2_000
HOT_KEY_SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 50_000
BLOOM_FILTER_WORDS = 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a table of scalars and numeric arrays fits ``BROADCAST_BYTES``. Runs a job, so materialize it first."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array<"):
            row_bytes += 16 + 8 * F.coalesce(F.array_size(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def apply_bloom_filter(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``members``, plus false positives, without shuffling ``rows``.

    Broadcasts a Bloom filter of at most ``BLOOM_FILTER_WORDS`` words. The false positive rate is below 20% for up to
    15 million members and rises beyond that. Use it to prefilter large rows before an exact join.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        F.xxhash64(key, F.lit(seed)).bitwiseAND(63).cast("int") for seed in range(2)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = members.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], spread_by: list[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which has scalar columns and at most a few rows per join key, while avoiding skew.

    The lookup table is broadcast if its estimated size is small enough. Otherwise hot keys, including null, are
    detected by sampling, which affects only the partitioning and never the result. Rows with a hot key are salted by
    a hash of ``spread_by``, and the matching lookup rows are replicated for each salt.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    lookup_df = lookup_df.checkpoint()
    output_cols = [
        *rows.columns,
        *(name for name in lookup_df.columns if name not in on),
    ]
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, "left").select(*output_cols)

    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    hot_keys_df = (
        rows.select(key_hash.alias("_key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .agg(
            F.ceil(F.count("*") / (HOT_KEY_SAMPLE_FRACTION * ROWS_PER_SALT)).alias(
                "_salts"
            )
        )
        .orderBy(F.desc("_salts"))
        .limit(HOT_KEYS)
        .checkpoint()
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        rows.withColumn("_key", key_hash)
        .join(F.broadcast(hot_keys_df), "_key", "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    )
    replicated_lookup_df = (
        lookup_df.withColumn("_key", key_hash)
        .join(F.broadcast(hot_keys_df), "_key", "left")
        .select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*on, "_salt"], "left"
    ).select(*output_cols)
