import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwright.llm import layout
from foldwright.operators import joins
from foldwright.sources.storage import list_completed_tables
from tests.support import read_latest_table


def reference_capped_targets(sizes):
    """Cap each source's target at twice its size, redistributing the excess until no target exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture
def documents(tiny, odd_texts):
    sample = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], None, row["source"]) for row in sample]
    sources = itertools.cycle(["only empty", None, "", "\uffff", "🙂", "Z"])
    return rows + [
        (-1 - n, text, None, next(sources)) for n, text in enumerate(odd_texts[:-2])
    ]


@pytest.mark.parametrize("hosts", [0, 500])
def test_mix_meets_source_targets_and_samples_documents_at_most_twice(
    spark, corpus, documents, monkeypatch, hosts
):
    # With one source per host, the per-source tables exceed this broadcast threshold and use a shuffle join.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    documents += [
        (2_000 + n, "word " * (n * n % 997), None, f"{n}.org") for n in range(hosts)
    ]
    documents += [(1_000 + n, "word " * 300, None, "hot") for n in range(150)]
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _, _ in documents
    }
    source_sizes = Counter()
    for doc_id, _, _, source in documents:
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_capped_targets(source_sizes)

    rows = layout.mix_documents(spark, corpus(documents + documents[:9])).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(doc_sizes.items())
    sampled_words = Counter()
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sources_are_interleaved_in_bit_reversal_order(spark):
    block_counts = [333, 0, 1, 90, 7, 201]
    sources = [
        source for source, count in enumerate(block_counts) for _ in range(count)
    ]
    points = [
        point
        for step in range(1_024)
        if (point := int(f"{step:010b}"[::-1], 2)) < len(sources)
    ]
    expected, seen = [], Counter()
    for slot, point in enumerate(points):
        expected.append((slot, sources[point], seen[sources[point]]))
        seen[sources[point]] += 1
        assert all(
            abs(seen[source] - (slot + 1) * count / len(sources)) < 4
            for source, count in enumerate(block_counts)
        )

    block_counts_df = spark.createDataFrame(
        list(enumerate(block_counts)), "source_no int, blocks long"
    )
    assert (
        sorted(map(tuple, layout.interleave_sources(block_counts_df).collect()))
        == expected
    )


def test_mix_plan_fills_blocks_and_orders_documents_regardless_of_partitioning(
    spark, documents
):
    documents.append((None, "no id " * 50, "x", None))
    docs_df = spark.createDataFrame(
        documents, "doc_id long, text string, slot string, source string"
    )
    plan_df = layout.plan_source_mix(docs_df, block_words=100)
    rows = plan_df.collect()
    assert Counter(rows) == Counter(
        layout.plan_source_mix(docs_df.repartition(3), block_words=100).collect()
    )

    chunks = sorted(
        (row for row in rows if row.words), key=lambda row: (row.slot, row.offset)
    )
    block_sizes = Counter()
    words_read = Counter()
    partial_blocks = Counter()
    for chunk in chunks:
        assert (chunk.offset, chunk.first_word) == (
            block_sizes[chunk.slot, chunk.source],
            words_read[chunk.doc_id, chunk.epoch],
        )
        block_sizes[chunk.slot, chunk.source] += chunk.words
        words_read[chunk.doc_id, chunk.epoch] += chunk.words
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    partial_blocks.update(
        source for (_, source), word_count in block_sizes.items() if word_count != 100
    )
    assert max(partial_blocks.values()) == 1

    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    expected = []
    for chunk in (chunk for chunk in chunks if chunk.first_word == 0):
        doc_id, text, *other_fields = docs_by_id[chunk.doc_id]
        if (word_count := words_read[doc_id, chunk.epoch]) < chunk.size:
            text = text[
                : list(re.finditer(layout.WORD_PATTERN, text))[word_count - 1].end()
            ]
        expected.append((doc_id, text, *other_fields, chunk.slot, chunk.offset))
    mixed_df = layout.apply_mix_plan(docs_df.union(docs_df), plan_df)
    assert sorted(mixed_df.collect(), key=lambda row: row[-2:]) == expected


def test_mix_truncates_text_to_meet_word_targets_for_small_sources(spark):
    rows = [(n, " word" * (40 + n * n % 97), f"{n}.org", 0) for n in range(120)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long"
    )
    sampled_words, truncation_flags = Counter(), set()
    for row in layout.apply_mix_plan(
        docs_df, layout.plan_source_mix(docs_df)
    ).collect():
        sampled_words[row.source] += len(row.text.split())
        truncation_flags.add(
            (row.text != rows[row.doc_id][1], row.n_chars == len(row.text))
        )
    targets = reference_capped_targets(
        {source: len(text.split()) for _, text, source, _ in rows}
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert truncation_flags == {(False, False), (True, True)}


def test_mixing_and_sharding_handle_empty_input(spark, corpus):
    assert layout.mix_documents(spark, corpus([])).collect() == []
    assert layout.mix_documents(spark, corpus([(1, None)])).collect() == [
        (1, 0, 0, 0.0, 0, None, None)
    ]
    assert layout.shard_documents(spark, corpus([])).collect() == []


def test_shards_are_balanced_and_contiguous_and_split_only_oversized_groups(
    spark, small, corpus, odd_texts, out
):
    texts = pq.read_table(f"{small}/documents.parquet")["text"].to_pylist()
    texts += [*odd_texts[:-2], None, *["copy " * 300] * 700]
    documents = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    rows = layout.shard_documents(spark, corpus(documents), out).collect()
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == Counter(
        (doc_id, len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
        for doc_id, text in documents
    )

    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    text_by_id = dict(documents)
    for row in sorted(rows, key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
        shards_by_text[text_by_id[row.doc_id]].add(row.shard)
    shard_sizes = [sum(row.size for row in rows_by_shard[shard]) for shard in range(40)]
    assert len(rows_by_shard) == 40 and max(shard_sizes) <= 1.02 * min(shard_sizes)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["copy " * 300]
    assert all(
        row.group_split == (text_by_id[row.doc_id] == "copy " * 300) for row in rows
    )
    (table_path,) = list_completed_tables(spark, out, "shards")
    for shard, shard_rows in rows_by_shard.items():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        written = pq.read_table(f"{table_path.removeprefix('file:')}/shard={shard}")
        assert written["doc_id"].to_pylist() == [row.doc_id for row in shard_rows]


def test_shards_match_sequential_hashing_and_greedy_slot_assignment(spark, corpus):
    texts = {
        doc_id: f"{doc_id % 2_900} " * (doc_id % 2_900 % 7 + 1)
        for doc_id in range(3_000)
    }
    slot_by_id = {
        doc_id: xxh64_intdigest(text.encode(), 42) % 4_096
        for doc_id, text in texts.items()
    }
    slot_weights = [1] * 4_096
    shard_sizes = [0] * 5
    shard_by_slot = {}
    for doc_id, slot in slot_by_id.items():
        slot_weights[slot] += len(texts[doc_id]) + 16
    for slot in sorted(range(4_096), key=lambda slot: -slot_weights[slot]):
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += slot_weights[slot]

    expected = []
    position_counters = defaultdict(itertools.count)
    for slot, doc_id in sorted(zip(slot_by_id.values(), slot_by_id)):
        expected.append(
            (
                doc_id,
                slot,
                shard_by_slot[slot],
                next(position_counters[shard_by_slot[slot]]),
            )
        )
    result_df = layout.shard_documents(spark, corpus(texts.items()), shards=5)
    assert sorted(
        result_df.select("doc_id", "virtual_slot", "shard", "slot").collect()
    ) == sorted(expected)


def test_resharding_preserves_group_splits_and_rewrites_only_changed_slots(
    spark, corpus, out
):
    documents = [(n, f"text {n}") for n in range(2_000)] + [
        (-n, "the same again") for n in range(1, 800)
    ]
    initial = {
        row.doc_id: row
        for row in layout.shard_documents(
            spark, corpus(documents), out, shards=4
        ).collect()
    }
    rows = layout.shard_documents(
        spark, corpus(documents[:2_500]), out, shards=4
    ).collect()
    assert (
        sum(row.size for row in rows if row.doc_id < 0)
        < sum(row.size for row in rows) / 4
    )
    assert all(
        (row.virtual_slot, row.group_split)
        == (initial[row.doc_id].virtual_slot, row.doc_id < 0)
        for row in rows
    )

    shrunk_slots = {initial[doc_id].virtual_slot for doc_id, _ in documents[2_500:]}
    changed_ids = {
        row.doc_id
        for row in rows
        if row.shard != initial[row.doc_id].shard or row.virtual_slot in shrunk_slots
    }
    assert {
        row.doc_id for row in read_latest_table(spark, out, "shards").collect()
    } == changed_ids and len(changed_ids) < 500
    current = layout.read_shards(spark, out).select("doc_id", "shard").collect()
    assert sorted(current) == sorted((row.doc_id, row.shard) for row in rows)


def test_rebalancing_stores_a_new_version_and_moves_few_records(spark, out):
    columns = {
        "doc_id": F.col("id"),
        "text": F.col("id").cast("string"),
        "shard": F.lit("old"),
        "key": F.lit(0),
    }
    docs_df = spark.range(5_000).withColumns(columns)
    slot_maps = [
        layout.rebalance_slot_map(docs_df, out, num_shards)
        for num_shards in (10, 10, 11)
    ]
    assert [slot_map.first().version for slot_map in slot_maps] == [1, 2, 3]
    initial, rerun, resized = (
        dict(
            layout.assign_shards(docs_df, slot_map).select("doc_id", "shard").collect()
        )
        for slot_map in slot_maps
    )
    assert initial == rerun
    moved_ids = [doc_id for doc_id in initial if initial[doc_id] != resized[doc_id]]
    assert {resized[doc_id] for doc_id in moved_ids} == {10}
    assert len(moved_ids) == pytest.approx(5_000 / 11, rel=0.05)
    with pytest.raises(ValueError, match="other settings"):
        layout.rebalance_slot_map(docs_df, out, slots=2_048)


def test_removing_a_shard_reassigns_only_its_slots():
    rng = random.Random(1)
    slot_sizes = [rng.randrange(1_000) * rng.randrange(2) for _ in range(2_000)]
    before = layout.reassign_slots([None] * len(slot_sizes), slot_sizes, 8, 0.02)
    after = layout.reassign_slots(before, slot_sizes, 7, 0.02)
    assert all(old == new for old, new in zip(before, after) if old != 7)
    shard_sizes = [
        sum(size for size, owner in zip(slot_sizes, after) if owner == shard)
        for shard in range(7)
    ]
    assert sum(shard_sizes) == sum(slot_sizes) and max(shard_sizes) <= 1.02 * min(
        shard_sizes
    )
