"""Prepare a corpus for training by mixing its sources to target weights and partitioning it into shards.

Both steps use only built-in DataFrame functions and plan on ids and sizes, so text is shuffled once, at the end.
"""

import heapq
import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.llm.duplicates import deduplicate_by_key
from foldwright.operators.joins import fits_broadcast, skew_safe_join
from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_tables,
    find_latest_run,
    new_run_folder,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACED_WORD_PATTERN = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"

# Sort columns that restore the row order of a mix.
MIX_ORDER = ("mix_slot", "mix_offset")

# Weights are scaled to integer millionths so that their sums do not depend on how the sources are partitioned.
WEIGHT_SCALE = 10**6

VIRTUAL_SLOTS = 4_096
MAX_VIRTUAL_SLOTS = 2**18
SLOT_MAP_ROWS_SCHEMA = "array<struct<version: int, virtual_slot: int, shard: int, bytes: bigint, split_keys: array<bigint>>>"
SLOT_LOCATIONS_SCHEMA = "virtual_slot int, shard int, digest decimal(38, 0), run string"


def compute_source_targets(
    sizes_df: DataFrame, weights: Sequence[float], volume: float, max_repeats: int
) -> DataFrame:
    """Return one row per ``source`` with its ``source_no``, ``source_size`` and ``target`` word count.

    Sources are numbered in code point order, nulls last, and assigned ``weights`` round-robin. A budget of ``volume``
    times the total word count is allocated by weight. Each source is capped at ``max_repeats`` times its size, and
    the excess is redistributed to the others. Supports any number of sources, such as one per host.
    """
    scaled_weights = [round(value * WEIGHT_SCALE) for value in weights]
    if min(scaled_weights, default=0) <= 0 or volume < 0 or max_repeats < 1:
        raise ValueError(
            "weights and max_repeats must be positive, and volume must not be negative"
        )
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    source_no = F.col("rows_before")
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = running_totals(sources_df, [F.asc_nulls_last("source")]).select(
        "source",
        "source_size",
        source_no.alias("source_no"),
        F.lit(scaled_weights)
        .cast("array<bigint>")[source_no % len(weights)]
        .alias("weight"),
    )

    # Order sources by when they reach their caps. For each, compute the words per unit of weight assuming all earlier
    # sources are capped. A wrong assumption always underestimates this rate, so the maximum is the correct value.
    totals_df = running_totals(
        weighted_df, [cap / weight, "source_no"], {"cap": cap, "weight": weight}
    ).checkpoint()
    remaining_words = F.col("cap_total") / max_repeats * volume - F.col("cap_before")
    (words_per_weight,) = totals_df.agg(
        F.max(remaining_words / (F.col("weight_total") - F.col("weight_before")))
    ).first()
    target = F.least(cap.cast("double"), weight * (words_per_weight or 0.0))
    return totals_df.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def interleave_sources(block_counts_df: DataFrame) -> DataFrame:
    """Return the ``source_no`` and ``block`` for each ``slot``, given the number of ``blocks`` per ``source_no``.

    Each source is assigned a range of the unit interval proportional to its block count. Step i goes to the source
    whose range contains the i-th van der Corput point (i with its bits reversed). Consecutive points are nearly
    uniform, so every part of the schedule matches the source proportions to within a few blocks. The step count is
    rounded up to a power of two and the unused range is skipped, so each source gets exactly its block count.
    """
    total_blocks, num_sources = block_counts_df.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    num_bits = max(1, (total_blocks - 1).bit_length())
    cell_width = total_blocks // max(1, num_sources) + 1
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")

    def count_earlier_points_below(bound: Column) -> Column:
        # Each set bit of the point represents a batch of earlier steps whose points are evenly spaced. Counting
        # them by division ranks the slots without a window function, regardless of how many a source has.
        batch_counts = (
            F.getbit(point, F.lit(bit))
            * F.shiftright(bound - point % 2**bit + (2 ** (bit + 1) - 1), bit + 1)
            for bit in range(num_bits)
        )
        return reduce(operator.add, batch_counts)

    # Binning into about one cell per source turns the range join into an equi-join. All cells contain the same
    # number of points, so the join is not skewed even when the ranges table is too large to broadcast.
    ranges_df = (
        running_totals(
            block_counts_df.filter(F.col("blocks") > 0),
            ["source_no"],
            {"blocks": F.col("blocks")},
        )
        .withColumnRenamed("blocks_before", "low")
        .select("source_no", low, (low + F.col("blocks")).alias("high"))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(F.floor(low / cell_width), F.floor(high / cell_width))
            ),
        )
        .checkpoint()
    )
    reversed_bits = (
        F.getbit("id", F.lit(bit)).cast("bigint") * 2 ** (num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return (
        block_counts_df.sparkSession.range(2**num_bits)
        .select(reduce(operator.add, reversed_bits).alias("point"))
        .withColumn("cell", F.floor(point / cell_width))
        .join(
            F.broadcast(ranges_df) if fits_broadcast(ranges_df) else ranges_df, "cell"
        )
        .filter((point >= low) & (point < high))
        .select(
            count_earlier_points_below(F.lit(total_blocks)).alias("slot"),
            "source_no",
            (count_earlier_points_below(high) - count_earlier_points_below(low)).alias(
                "block"
            ),
        )
    )


def plan_source_mix(
    docs_df: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    volume: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 2_048,
    seed: int = 1,
) -> DataFrame:
    """Plan a training stream that meets each source's ``compute_source_targets`` target, rounded to whole words.

    A source's documents are reshuffled for each ``epoch``, concatenated, and split into blocks of ``block_words``;
    only its last block may be shorter. The blocks fill the slots that ``interleave_sources`` assigns to the source.
    Each row maps a span of ``words`` words of a document, starting at ``first_word``, to an ``offset`` in a ``slot``,
    and includes the document's ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size`` and ``target``.

    A document excluded from the mix has one row with 0 words and a null slot. This includes null and empty texts,
    whose size is 0. Null is a valid source and id. Rows are deduplicated by id, source and text. Other columns are
    ignored, and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    size = F.col("size")
    quota = F.col("quota")
    start = F.col("words_before")
    key_cols = ["doc_id", "source", "text_hash", "size"]
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sizes_df = (
        docs_df.select("doc_id", "source", F.xxhash64("text"), word_count)
        .toDF(*key_cols)
        .distinct()
        .checkpoint()
    )
    targets_df = compute_source_targets(
        sizes_df, weights, volume, max_repeats
    ).withColumn("quota", F.round("target").cast("bigint"))
    schedule_df = interleave_sources(
        targets_df.select("source_no", F.ceil(quota / block_words).alias("blocks"))
    )

    num_epochs = F.greatest(F.ceil(F.try_divide(quota, "source_size")), F.lit(1)).cast(
        "int"
    )
    # Map the null source to an empty string, since a null join key never matches.
    join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed_targets_df = targets_df.withColumn("name", join_key).drop("source")
    doc_epochs_df = (
        skew_safe_join(
            sizes_df.withColumn("name", join_key),
            keyed_targets_df,
            on=["name"],
            spread_by=["doc_id", "text_hash"],
        )
        .drop("name")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
    )
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    stream_df = running_totals(
        doc_epochs_df, sort_keys, {"words": size}, by=["source_no"]
    )

    end = F.least(start + size, quota)
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    included_df = (
        stream_df.filter(end > start)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(start / block_words), F.floor((end - 1) / block_words)
                )
            ),
        )
        .join(schedule_df, ["source_no", "block"])
        .select(
            *key_cols,
            "source_size",
            "target",
            (F.least(end, block_start + block_words) - span_start).alias("words"),
            "epoch",
            (span_start - start).alias("first_word"),
            "slot",
            (span_start - block_start).alias("offset"),
        )
    )
    excluded_df = stream_df.filter((end <= start) & (F.col("epoch") == 0)).select(
        *key_cols, "source_size", "target", F.lit(0).alias("words")
    )
    return included_df.unionByName(excluded_df, allowMissingColumns=True)


def apply_mix_plan(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each row of ``docs_df``, with all its columns, once per epoch in which ``plan_df`` includes it.

    Files and partitions do not preserve order, so the ``MIX_ORDER`` columns are added or replaced with each copy's
    starting slot and offset. The copy that reaches a source's target is truncated after the last included word, and
    its ``n_chars`` is updated. Rows with the same id, source and text are resolved by ``deduplicate_by_key``.
    """
    # Struct equality is null-safe, so rows with a null id or source still match.
    doc_epochs_df = (
        plan_df.filter(F.col("words") > 0)
        .groupBy(
            F.struct("doc_id", "source", "text_hash").alias("key"), "epoch", "size"
        )
        .agg(
            F.sum("words").alias("words"),
            F.min("slot").alias("slot"),
            F.min_by("offset", "slot").alias("offset"),
        )
    )
    # Match the key types exactly, including nullability, so the join reuses the single shuffle of the text.
    join_key = F.struct("doc_id", "source", F.xxhash64("text")).cast(
        doc_epochs_df.schema["key"].dataType
    )

    word_count, row = F.col("words"), F.col("row")
    truncated_text = F.array_join(
        F.slice(
            F.regexp_extract_all("row.text", F.lit(SPACED_WORD_PATTERN), 0),
            1,
            word_count.cast("int"),
        ),
        "",
    )
    updates = {
        "text": F.coalesce("cut", "row.text"),
        **dict(zip(MIX_ORDER, map(F.col, ("slot", "offset")))),
    }
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = F.coalesce(
            F.length("cut").cast(docs_df.schema["n_chars"].dataType), "row.n_chars"
        )
    for name, value in updates.items():
        row = row.withField(name, value)
    joined_df = (
        deduplicate_by_key(docs_df, join_key)
        .join(doc_epochs_df, "key")
        .withColumn("cut", F.when(word_count < F.col("size"), truncated_text))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = (3, 1, 2),
    volume: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Mix all document sources by weight and report the number of words included from each document.

    If ``output_dir`` is set, the stream plan is written there as ``mix``.
    """
    plan_df = plan_source_mix(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        weights,
        volume,
        max_repeats,
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/mix"
        plan_df.write.parquet(path)
        plan_df = spark.read.parquet(path)
    return (
        plan_df.groupBy(
            "doc_id", "source", "text_hash", "size", "source_size", "target"
        )
        .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )
    )


def _record_size() -> Column:
    """Return a record's size in a shard: its text bytes plus 16 bytes for the id and length."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16


def _virtual_slot(key: Column, split_keys: Sequence[int], slots: int) -> Column:
    """Map a record's key to a virtual slot, salting keys in ``split_keys`` with ``doc_id``."""
    return F.pmod(
        F.when(key.isin(*split_keys), F.xxhash64(key, "doc_id")).otherwise(key),
        F.lit(slots),
    ).cast("int")


def reassign_slots(
    assignments: Sequence[int | None],
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return each slot's shard after rebalancing, given its previous shard or None, greedily minimizing moves.

    Unassigned slots go to the least loaded shard, largest first. Then, while two shards differ by more than
    ``tolerance`` times the mean load, the most loaded shard with an eligible slot transfers one to the least loaded
    shard, choosing the slot closest in size to half their gap.
    """
    # Add one byte per slot so that empty slots, which future records will fill, are distributed too.
    slot_weights = [size + 1 for size in slot_bytes]
    slots_by_shard: list[list[int]] = [[] for _ in range(shards)]
    unassigned = []
    for slot, prev_shard in enumerate(assignments):
        (
            unassigned
            if prev_shard is None or prev_shard >= shards
            else slots_by_shard[prev_shard]
        ).append(slot)
    loads = [sum(slot_weights[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted(zip(loads, range(shards)))
    for slot in sorted(unassigned, key=lambda slot: -slot_weights[slot]):
        shard = load_heap[0][1]
        slots_by_shard[shard].append(slot)
        loads[shard] += slot_weights[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    allowed_gap = tolerance * sum(loads) / shards
    while True:
        target_shard, *other_shards = sorted(range(shards), key=loads.__getitem__)
        for source_shard in reversed(other_shards):
            gap = loads[source_shard] - loads[target_shard]
            candidates = (
                [
                    slot
                    for slot in slots_by_shard[source_shard]
                    if 1 < slot_weights[slot] < gap
                ]
                if gap > allowed_gap
                else []
            )
            if candidates:
                break
        else:
            return [
                shard
                for _, shard in sorted(
                    (slot, shard)
                    for shard in range(shards)
                    for slot in slots_by_shard[shard]
                )
            ]
        slot = min(candidates, key=lambda slot: abs(2 * slot_weights[slot] - gap))
        slots_by_shard[source_shard].remove(slot)
        slots_by_shard[target_shard].append(slot)
        loads[source_shard] -= slot_weights[slot]
        loads[target_shard] += slot_weights[slot]


def rebalance_slot_map(
    docs_df: DataFrame,
    map_dir: str | None,
    shards: int = 40,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Write the next version of the slot map to ``map_dir`` and return it, with one row per virtual slot.

    Records are hashed by text into a fixed number of slots. Only the slot-to-shard mapping is updated, starting from
    the latest stored version. A change in the data or shard count therefore moves a few whole slots and does not
    affect readers of earlier versions.

    Identical texts share a slot unless their total size exceeds the mean shard size. Such a group is salted by
    ``doc_id``, and its key is recorded in ``split_keys``. Each version splits fewer groups than it has shards. A
    group stays split as long as it has any records, which keeps their slots stable. Null is treated like any other
    text. Empty input produces a map of empty slots.
    """
    if not 0 < shards <= slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(f"need 0 < shards <= slots <= {MAX_VIRTUAL_SLOTS}")
    spark = docs_df.sparkSession
    path = (
        f"{new_run_folder(spark, map_dir, settings=('virtual slots', slots))}/slot_map"
    )
    version, assignments, prev_split_keys = 1, [None] * slots, []
    if map_paths := list_completed_tables(spark, map_dir, "slot_map"):
        latest_rows = sorted(
            spark.read.parquet(map_paths[-1]).collect(),
            key=operator.attrgetter("virtual_slot"),
        )
        prev_split_keys = [key for row in latest_rows for key in row.split_keys]
        version, assignments = latest_rows[0].version + 1, [
            row.shard for row in latest_rows
        ]

    records_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("key"), _record_size().alias("size")
    ).checkpoint()
    mean_shard_bytes = (records_df.agg(F.sum("size")).first()[0] or 0) / shards
    key_sizes_df = records_df.groupBy("key").agg(F.sum("size").alias("bytes"))
    split_keys_df = key_sizes_df.filter(
        (F.col("bytes") > mean_shard_bytes) | F.col("key").isin(prev_split_keys)
    )
    split_keys = sorted(row.key for row in split_keys_df.collect())
    bytes_by_slot = dict(
        records_df.groupBy(_virtual_slot(F.col("key"), split_keys, slots))
        .agg(F.sum("size"))
        .collect()
    )

    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    rows = [
        {
            "version": version,
            "virtual_slot": slot,
            "shard": shard,
            "bytes": slot_bytes[slot],
            "split_keys": [],
        }
        for slot, shard in enumerate(
            reassign_slots(assignments, slot_bytes, shards, tolerance)
        )
    ]
    for key in split_keys:
        rows[key % slots]["split_keys"].append(key)
    inline_rows = F.inline(F.from_json(F.lit(json.dumps(rows)), SLOT_MAP_ROWS_SCHEMA))
    spark.range(1, numPartitions=1).select(inline_rows).write.parquet(path)
    return spark.read.parquet(path)


def assign_shards(docs_df: DataFrame, slot_map_df: DataFrame) -> DataFrame:
    """Add or replace ``virtual_slot``, ``group_split`` and ``shard`` using one slot map version, without a shuffle.

    Every row is assigned a shard, including rows not used to build the map. Duplicate rows get the same shard.
    """
    slots, split_keys = slot_map_df.agg(
        F.count("*"), F.flatten(F.collect_list("split_keys"))
    ).first()
    if not 0 < slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(f"a slot map has between 1 and {MAX_VIRTUAL_SLOTS} rows")
    key = F.xxhash64("text")
    slot_cols = {
        "virtual_slot": _virtual_slot(key, split_keys, slots),
        "group_split": key.isin(split_keys),
    }
    with_slots_df = docs_df.drop("shard").withColumns(slot_cols)
    return with_slots_df.join(
        F.broadcast(slot_map_df.select("virtual_slot", "shard")), "virtual_slot", "left"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output incrementally, skipping slots whose shard and rows match the last run.

    Rows are written to ``shards``, partitioned by shard and sorted by slot and id. ``slot_homes`` has one row per
    slot and records which run contains its data.
    """
    spark = sharded_df.sparkSession
    run_dir = new_run_folder(sharded_df.sparkSession, output_dir)
    run_name = run_dir.rpartition("/")[2]
    prev_paths = list_completed_tables(spark, output_dir, "slot_homes")[-1:]
    locations_df = (
        sharded_df.select(
            "virtual_slot",
            "shard",
            F.xxhash64(F.to_json(F.struct("*"))).alias("digest"),
        )
        .groupBy("virtual_slot", "shard")
        .agg(F.sum(F.col("digest").cast("decimal(38, 0)")).alias("digest"))
        .join(
            spark.read.schema(SLOT_LOCATIONS_SCHEMA).parquet(*prev_paths),
            ["virtual_slot", "shard", "digest"],
            "left",
        )
        .fillna({"run": run_name})
        .checkpoint()
    )
    changed_df = sharded_df.join(
        F.broadcast(locations_df.filter(F.col("run") == run_name)),
        "virtual_slot",
        "left_semi",
    )
    changed_df.orderBy("shard", "virtual_slot", "doc_id").write.partitionBy(
        "shard"
    ).parquet(f"{run_dir}/shards")
    locations_df.write.parquet(f"{run_dir}/slot_homes")


def read_shards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest ``write_shards`` snapshot across its runs. Filtering on ``shard`` prunes partitions."""
    locations_df = spark.read.parquet(
        f"{find_latest_run(spark, output_dir, 'slot_homes')}/slot_homes"
    )
    run_dfs = []
    for (run_name,) in locations_df.select("run").distinct().collect():
        active_slots_df = F.broadcast(locations_df.filter(F.col("run") == run_name))
        run_dfs.append(
            spark.read.parquet(f"{output_dir}/{run_name}/shards").join(
                active_slots_df, "virtual_slot", "left_semi"
            )
        )
    return (
        reduce(DataFrame.unionByName, run_dfs)
        if run_dfs
        else locations_df.select("virtual_slot", "shard")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Partition documents into shards balanced by bytes, and return each one's shard and position in it (``slot``).

    ``group_split`` flags groups of identical texts that are too large for one shard. If ``output_dir`` is set, the
    slot map from its last run is rebalanced and ``write_shards`` writes the changes. Null text is treated as empty,
    so its checksum is 0.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_df = assign_shards(docs_df, rebalance_slot_map(docs_df, output_dir, shards))
    if output_dir:
        write_shards(sharded_df, output_dir)

    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    metadata_df = sharded_df.select(
        "doc_id",
        _record_size().alias("size"),
        checksum,
        "shard",
        "virtual_slot",
        "group_split",
    )
    # The row id breaks ties between duplicate rows. Checkpointing keeps it stable across retries.
    metadata_df = metadata_df.withColumn(
        "row", F.monotonically_increasing_id()
    ).checkpoint()
    return running_totals(
        metadata_df, ["virtual_slot", "doc_id", "text_crc32", "row"], by=["shard"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("rows_before").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "group_split",
    )
