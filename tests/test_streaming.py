"""However rows are cut into batches, and wherever a job stops, the stored result is that of a single batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foldwright.streaming import jobs
from foldwright.streaming.jobs import KeyedTable
from tests.support import (
    as_arrow,
    assert_same_rows,
    create_local_df,
    count_scanned_files,
    get_executed_plan,
    read_table_rows,
    write_tables,
)

SOURCES = {
    jobs.stream_oof_upsert: "oof_scores",
    jobs.stream_hourly_log_loss: "oof_scores",
    jobs.stream_fold_ensemble: "test_scores",
    jobs.stream_best_epoch: "epoch_history",
    jobs.stream_metadata_ingest: "metadata_lines",
    jobs.stream_image_scoring: "test_images",
}


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_batches_and_a_crash_leave_no_trace(
    spark, awkward, tmp_path, out, monkeypatch, job
):
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 2)
    table = SOURCES[job]
    rows = read_table_rows(awkward, SOURCES[job])
    standing = {
        name: read_table_rows(awkward, name)
        for name in ("test_metadata", "model_files")
    }
    arriving = write_tables(tmp_path / "in", **standing)
    inbox = tmp_path / "in" / f"{table}.parquet"
    inbox.mkdir()

    def arrive(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                as_arrow(table, rows[part::4]), inbox / f"part-{part}.parquet"
            )

    arrive(0, 1)
    job(spark, arriving, out, files_per_batch=1)
    # Without its commit, batch 1 looks as if the job had stopped right after writing it, and is run again.
    (commit,) = Path(out).glob("progress/*/commits/1")
    commit.unlink()
    commit.with_name(".1.crc").unlink(missing_ok=True)
    arrive(2, 3)
    resumed = job(spark, arriving, out, files_per_batch=1)
    assert_same_rows(resumed.toArrow(), job(spark, awkward).toArrow())


def test_a_stream_keeps_its_state_in_rocksdb_and_leaves_the_session_as_it_was(
    spark, awkward, out
):
    session = spark.newSession()
    before = session.conf.getAll
    jobs.stream_best_epoch(session, awkward, out)
    assert session.conf.getAll == before
    assert jobs.ROCKSDB in Path(out, "progress/best_epochs/offsets/0").read_text()


def test_a_batch_of_images_reads_only_its_buckets_of_patients(
    spark, awkward, tmp_path, out, monkeypatch
):
    plans = []

    def upsert(table, changes, batch_no, original=KeyedTable.upsert):
        plans.append((get_executed_plan(changes), count_scanned_files(changes)))
        original(table, changes, batch_no)

    monkeypatch.setattr(KeyedTable, "upsert", upsert)
    standing = {
        name: read_table_rows(awkward, name)
        for name in ("test_metadata", "model_files")
    }
    arriving = write_tables(
        tmp_path / "in", test_images=[{"image_id": "T12", "content": b""}], **standing
    )
    assert jobs.stream_image_scoring(spark, arriving, out).collect() == [
        ("T12", "P_test_only", None)
    ]
    assert "EqualTo(image_id,T12)" in plans[-1][0] and plans[-1][1] == 1
    assert spark.read.parquet(f"{out}/quarantine/*/batch-*").drop(
        "batch_no"
    ).collect() == [("T12", "no_content")]


def test_copies_of_a_row_are_thinned_before_the_shuffle(spark):
    distinct = [
        ("hot", None),
        ("hot", 0.5),
        ("", 0.5),
        *((f"I{n}", n / 7) for n in range(200)),
    ]
    rows = create_local_df(
        spark, distinct + distinct[:1] * 25_000, "image_id string, loss double"
    ).coalesce(1)
    thinned = rows.mapInArrow(jobs.distinct_per_batch, rows.schema).collect()
    assert set(thinned) == set(distinct)
    assert len(thinned) <= len(distinct) + 2


def test_a_keyed_table_writes_changes_and_now_and_then_a_snapshot(
    spark, out, monkeypatch
):
    monkeypatch.setattr(jobs, "BATCHES_PER_SNAPSHOT", 3)
    schema = "key string, value int"
    table = KeyedTable(spark, out, ["key"], create_local_df(spark, [], schema).schema)
    assert table.read().collect() == []
    for batch_no, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("c", None)], [("b", 5)]]
    ):
        table.upsert(create_local_df(spark, rows, schema), batch_no)
    assert dict(table.read().collect()) == {"a": 2, "b": 5, "c": None}
    assert [
        pq.read_table(path).num_rows for path in sorted(Path(out).glob("*/batch-*"))
    ] == [2, 1, 1, 3, 1]
    assert {Path(path).parent.name[:15] for path in table.read().inputFiles()} == {
        "batch-000000003",
        "batch-000000004",
    }
