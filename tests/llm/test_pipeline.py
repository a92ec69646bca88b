import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from foldwright.llm import layout
from foldwright.sources.storage import list_completed_tables
from tests.llm.test_duplicates import (
    find_pairs_within_distance,
    reference_connected_components,
    reference_simhash,
)
from tests.support import get_executed_plan


def test_each_stage_consumes_previous_stage_output(spark, small, tokenizer_path, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = corpus_pipeline.run_pipeline(session, small, out)
    tokenized = result_df.collect()
    documents = spark.read.parquet(f"{small}/documents.parquet").collect()
    filtered, deduped, mixed = (
        spark.read.parquet(*list_completed_tables(spark, out, name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(deduped) < set(filtered) < set(documents)

    filtered.sort()
    retained_ids = {row.doc_id for row in filtered}
    labels = pq.read_table(f"{small}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in labels
    )
    assert (
        confusion_matrix[1, True] <= 0.1 * confusion_matrix[1, False]
        and confusion_matrix[0, False] == 0
    )

    components = reference_connected_components(
        range(len(filtered)),
        find_pairs_within_distance(
            [reference_simhash(row.text) for row in filtered], 2
        ),
    )
    assert sorted(deduped) == [
        filtered[root] for root in sorted(set(components.values()))
    ]

    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * sum(len(row.text.split()) for row in deduped), abs=10
    )
    docs_by_id = {row.doc_id: row for row in deduped}
    truncated = [row for row in mixed if row[:5] != docs_by_id[row.doc_id]]
    assert len(truncated) == len({row.source for row in truncated})
    assert all(docs_by_id[row.doc_id].text.startswith(row.text) for row in truncated)

    # The output spans multiple files; sorting by mix_slot and mix_offset is enough to restore the planned order.
    plan_df = layout.plan_source_mix(
        spark.read.parquet(*list_completed_tables(spark, out, "near_dedup"))
    ).filter("first_word = 0")
    planned_ids = [row.doc_id for row in plan_df.orderBy("slot", "offset").collect()]
    tokenized, mixed = (
        sorted(rows, key=lambda row: (row.mix_slot, row.mix_offset))
        for rows in (tokenized, mixed)
    )
    assert (
        len(result_df.inputFiles()) > 1
        and [row.doc_id for row in tokenized] == planned_ids
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for row, mixed_row in zip(tokenized, mixed, strict=True):
        assert (
            row.token_ids
            == reference_tokenizer.encode(mixed_row.text, add_special_tokens=False).ids
        )
        assert row.decoded_sha256 == hashlib.sha256(mixed_row.text.encode()).hexdigest()


def test_stages_handle_edge_cases_and_preserve_columns_with_conflicting_names(
    spark, corpus, odd_texts
):
    data_dir = corpus(
        [*enumerate(odd_texts), (3, odd_texts[3]), (None, "no id here")],
        [(0, 0), (3, 0), (4, None)],
    )
    conflicting = (
        "row",
        "key",
        "toxic",
        "toxicity",
        "fingerprint",
        "component_id",
        "size",
        "slot",
        "token_ids",
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {name: F.lit(name) for name in conflicting}
    )
    input_rows = set(docs_df.collect())
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies):
        docs_df = stage(spark, docs_df, data_dir).checkpoint()
        assert set(docs_df.collect()) <= input_rows
    docs_df = corpus_pipeline.mix(spark, docs_df, data_dir).checkpoint()
    # There is only one source and its word target is reached mid-document, so exactly one row is truncated.
    (truncated,) = set(docs_df.drop(*layout.MIX_ORDER).collect()) - input_rows
    assert odd_texts[truncated.doc_id].startswith(truncated.text) and truncated[4:] == (
        len(truncated.text),
        *conflicting,
    )
    assert corpus_pipeline.tokenize(spark, docs_df, data_dir).count() == docs_df.count()
    assert {row.doc_id for row in docs_df.collect()} == {
        None,
        3,
        4,
        *range(6, len(odd_texts)),
    }


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.mix])
def test_duplicate_tie_breaking_is_independent_of_input_order(spark, corpus, stage):
    rows = [(1, "the same text", lang, "source", 13) for lang in ("fr", "de", "en")]
    for data_dir in (corpus(rows), corpus(rows[::-1])):
        result_df = stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
        assert get_executed_plan(result_df).count("Exchange hashpartitioning(key") <= 2
        assert {row.lang for row in result_df.collect()} == {"de"}


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run_pipeline(spark, corpus([])).collect() == []
