"""Structured Streaming jobs.

Each job reads a table's Parquet files as they arrive and can be restarted with the same ``output_dir``, which holds
its output tables and streaming checkpoints. By default a job processes all available files and exits. Set ``every``
to a trigger interval, such as '1 minute', to keep it running. Source paths are globs so that a table can be either
a single file or a directory.

Corrections can arrive days late and must never be dropped, so there are no watermarks and state retains one small
row per key indefinitely. The jobs therefore use the RocksDB state store instead of keeping state on the heap.
"""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from foldwright.operators.metrics import cross_entropy
from foldwright.plans.inference import load_models, compute_image_logits
from foldwright.plans.ingestion import validate_csv_lines
from foldwright.plans.training_sets import FOLDS
from foldwright.session import overridden
from foldwright.sources.keyed import MergedTable, commit, narrowed
from foldwright.sources.schemas import TABLES
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    file_fingerprint,
    glob_paths,
    new_run_folder,
)

BATCHES_PER_SNAPSHOT = 100
PARTS_PER_BLOCK = 10
FILES_PER_BATCH = 10_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyedTable:
    """A Parquet table that upserts micro-batches by key with exactly-once semantics.

    Each batch writes only its changed rows to a separate directory, so write cost is independent of table size. Every
    ``BATCHES_PER_SNAPSHOT``-th batch writes a full snapshot instead and starts a new series of directories; reads list
    only the latest series. Replays are idempotent: a batch retried after a restart produces the same rows under the
    same batch ID, and only one completed attempt per ID is read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema

    def read(self) -> DataFrame:
        # The latest series has no completed batch until its snapshot is written, so fall back to the previous one.
        recent_series = glob_paths(self.spark, self.folder, "series-*")[:-3:-1]
        listings = (
            glob_paths(self.spark, series_dir, "batch-*/_SUCCESS")
            for series_dir in recent_series
        )
        markers = next(filter(None, listings), [])
        batches = {
            int(re.findall(r"/batch-(\d+)-", path)[-1]): path.removesuffix("/_SUCCESS")
            for path in markers
        }
        paths = list(batches.values())
        log_df = self.spark.read.schema(
            StructType([*self.schema, StructField("batch_no", LongType())])
        ).parquet(*paths)
        if len(paths) > 1:
            value_cols = [name for name in self.schema.names if name not in self.keys]
            log_df = log_df.groupBy(*self.keys).agg(
                *(F.max_by(name, "batch_no").alias(name) for name in value_cols)
            )
        return log_df.select(*self.schema.names)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        series_dir = f"{self.folder}/series-{batch_id // BATCHES_PER_SNAPSHOT:07d}"
        attempt_id = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            # Materialize the changes: they are used twice, but a stateful micro-batch must be evaluated only once.
            changes.write.parquet(f"{series_dir}/changes-{attempt_id}")
            changes = self.spark.read.parquet(f"{series_dir}/changes-{attempt_id}")
            changes = (
                self.read().join(changes, self.keys, "left_anti").unionByName(changes)
            )
        changes.withColumn("batch_no", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{series_dir}/batch-{attempt_id}"
        )


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, progress: str, every: str | None
) -> None:
    """Run a query with the RocksDB state store, restoring the session config once the query has copied it at start."""
    with overridden(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        configured_writer = writer.trigger(
            processingTime=every, availableNow=None if every else True
        )
        query = configured_writer.start(checkpointLocation=progress)
    query.awaitTermination()


def stream_oof_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest out-of-fold score for each model and lesion into ``current_scores``."""
    output_dir = output_dir or new_run_folder(spark, None)
    value_cols = ["fold", "target", "oof_preds", "model_filename", "written_at"]
    latest_scores = (
        spark.readStream.schema(TABLES["oof_scores"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{oof_scores.parquet}}")
        .replace(float("nan"), None, subset=["oof_preds"])
        .groupBy("model", "image_id")
        .agg(*(F.max_by(name, "written_at").alias(name) for name in value_cols))
    )

    table = KeyedTable(
        spark,
        f"{output_dir}/current_scores",
        ["model", "image_id"],
        latest_scores.schema,
    )
    writer = latest_scores.writeStream.outputMode("update").foreachBatch(table.upsert)
    _run_stream(spark, writer, f"{output_dir}/progress/current_scores", every)
    return table.read()


def distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows within each Arrow batch, for use with ``mapInArrow``.

    Streaming ``dropDuplicates`` shuffles every row without partial aggregation, so a heavily duplicated row would
    skew a single task. This step limits the shuffle to one copy of each row per Arrow batch.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def stream_hourly_log_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``hourly``: total and invalid score counts and mean log loss of valid scores, per model and UTC hour."""
    output_dir = output_dir or new_run_folder(spark, None)
    losses = (
        spark.readStream.schema(TABLES["oof_scores"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{oof_scores.parquet}}")
        .select(
            "model",
            "image_id",
            "written_at",
            cross_entropy(F.col("target"), F.col("oof_preds")).alias("loss"),
        )
    )
    hourly_metrics = (
        losses.mapInArrow(distinct_per_batch, losses.schema)
        .dropDuplicates(["model", "image_id", "written_at"])
        .groupBy("model", F.window("written_at", "1 hour"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.isnull("loss")).alias("bad_scores"),
            F.avg("loss").alias("log_loss"),
        )
        .select(
            "model",
            F.col("window.start").alias("hour_start"),
            "n",
            "bad_scores",
            "log_loss",
        )
    )

    table = KeyedTable(
        spark, f"{output_dir}/hourly", ["model", "hour_start"], hourly_metrics.schema
    )
    writer = hourly_metrics.writeStream.outputMode("update").foreachBatch(table.upsert)
    _run_stream(spark, writer, f"{output_dir}/progress/hourly", every)
    return table.read()


def _latest_parts(
    df: DataFrame,
    keys: Sequence[str],
    part_col: str,
    ts_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collect the latest row per part (fold or epoch) into ``parts``, by key and ``block`` of ten consecutive parts.

    Update mode allows only one streaming aggregation, so selecting the latest row per part and summarizing the parts
    must share it. One slot per part keeps the state for a key small regardless of how often it is updated, and
    grouping into blocks supports arbitrary part numbers. Almost all keys have a single block.
    """
    row = F.struct(part_col, *value_cols)
    slots = [
        F.max_by(row, F.when(F.pmod(part_col, PARTS_PER_BLOCK) == n, F.col(ts_col)))
        for n in range(PARTS_PER_BLOCK)
    ]
    block = F.floor(F.col(part_col) / PARTS_PER_BLOCK).alias("block")
    return df.groupBy(*keys, block).agg(F.array_compact(F.array(*slots)).alias("parts"))


def stream_fold_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``fold_means``: the mean test score per model and lesion, and whether every fold has a valid score."""
    output_dir = output_dir or new_run_folder(spark, None)
    scores = (
        spark.readStream.schema(TABLES["test_scores"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{test_scores.parquet}}")
    )
    score_sum = F.aggregate("usable.score", F.lit(0.0), lambda acc, score: acc + score)
    fold_means = (
        _latest_parts(scores, ["model", "image_id"], "fold", "written_at", ["score"])
        .withColumn("usable", F.filter("parts", lambda part: part.score.between(0, 1)))
        .select(
            "model",
            "image_id",
            "block",
            F.size("usable").alias("n_folds"),
            F.try_divide(score_sum, F.size("usable")).alias("mean_score"),
            F.size(
                F.filter("usable.fold", lambda fold: fold.between(0, folds - 1))
            ).alias("expected_folds"),
        )
    )

    table = KeyedTable(
        spark,
        f"{output_dir}/fold_means",
        ["model", "image_id", "block"],
        fold_means.schema,
    )
    writer = fold_means.writeStream.outputMode("update").foreachBatch(table.upsert)
    _run_stream(spark, writer, f"{output_dir}/progress/fold_means", every)
    return (
        table.read()
        .groupBy("model", "image_id")
        .agg(
            F.sum("n_folds").cast("int").alias("n_folds"),
            F.try_divide(
                F.sum(F.col("mean_score") * F.col("n_folds")), F.sum("n_folds")
            ).alias("mean_score"),
            (F.sum("expected_folds") == folds).alias("complete"),
        )
    )


def stream_best_epoch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``best_epochs``: the best epoch per run and fold. Re-logged metrics can demote the current best."""
    output_dir = output_dir or new_run_folder(spark, None)
    history = (
        spark.readStream.schema(TABLES["epoch_history"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{epoch_history.parquet}}")
        .replace(float("nan"), None, subset=["valid_pauc", "valid_loss"])
    )
    scored_epochs = F.filter("parts", lambda part: part.valid_pauc.isNotNull())
    # Structs compare field by field, so the maximum has the highest partial AUC, with ties broken by latest epoch.
    candidates = F.transform(
        scored_epochs,
        lambda part: F.struct(
            part.valid_pauc.alias("best_pauc"),
            part.epoch.alias("best_epoch"),
            part.valid_loss.alias("best_loss"),
        ),
    )
    best_epochs = _latest_parts(
        history, ["run_id", "fold"], "epoch", "logged_at", ["valid_pauc", "valid_loss"]
    ).select(
        "run_id",
        "fold",
        "block",
        F.size("parts").alias("epochs"),
        F.array_max(candidates).alias("best"),
    )

    table = KeyedTable(
        spark,
        f"{output_dir}/best_epochs",
        ["run_id", "fold", "block"],
        best_epochs.schema,
    )
    writer = best_epochs.writeStream.outputMode("update").foreachBatch(table.upsert)
    _run_stream(spark, writer, f"{output_dir}/progress/best_epochs", every)
    return (
        table.read()
        .groupBy("run_id", "fold")
        .agg(F.sum("epochs").cast("int").alias("epochs"), F.max("best").alias("best"))
        .select(
            "run_id",
            "fold",
            "epochs",
            "best.best_epoch",
            "best.best_pauc",
            "best.best_loss",
        )
    )


def stream_metadata_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate and validate incoming CSV lines, append them to ``lines``, and return line counts per file.

    The ``verdict=accepted`` partition holds the typed records, and ``verdict=quarantine`` holds the rejected lines
    with their ``reason``. Both belong to the same table, so each micro-batch commits them together.
    """
    output_dir = output_dir or new_run_folder(spark, None)
    lines = (
        spark.readStream.schema(TABLES["metadata_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{metadata_lines.parquet}}")
        .mapInArrow(distinct_per_batch, TABLES["metadata_lines"])
    )
    validated_lines = validate_csv_lines(lines)

    writer = (
        validated_lines.writeStream.partitionBy("verdict")
        .format("parquet")
        .option("path", f"{output_dir}/lines")
    )
    _run_stream(spark, writer, f"{output_dir}/progress/lines", every)
    return (
        spark.read.schema(validated_lines.schema)
        .parquet(f"{output_dir}/lines")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("verdict") == "accepted").alias("accepted"),
            F.count_if(F.col("verdict") == "quarantine").alias("rejected"),
            F.count_if(F.col("target") == 1).alias("positives"),
        )
    )


def stream_image_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint: str = "image_only/best.bin",
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming test images with a saved model and upsert the results, with patient IDs, into ``scores``.

    Unreadable images get a null score and are written to ``quarantine`` with the failure reason in ``status``. The
    patient lookup table is bucketed by join key once per metadata version. Each micro-batch is shuffled to match
    those buckets, and small batches read only the row groups that contain their IDs.
    """
    output_dir = output_dir or new_run_folder(spark, None)
    ensure_checkpoint_dir(spark)
    model_dir, _, file_name = checkpoint.rpartition("/")
    models = load_models(
        spark.read.parquet(f"{data_dir}/model_files.parquet"), model_dir, [file_name]
    )
    lesions = spark.read.parquet(f"{data_dir}/test_metadata.parquet")
    images = (
        spark.readStream.schema(TABLES["test_images"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{test_images.parquet}}")
    )
    scores = (
        compute_image_logits(images, models)
        .withColumn("score", 1 / (1 + F.exp(-F.get("logits", 0))))
        .drop("logits")
    )

    patients = lesions.select("image_id", "patient_id")
    lookup_dir = f"{output_dir}/patients-{file_fingerprint(lesions)}"
    lookup = MergedTable(spark, lookup_dir, "patients", patients.schema, ["image_id"])
    if not lookup.layers:
        run_dir = new_run_folder(spark, lookup_dir)
        lookup.load(patients, patients.count(), f"{run_dir}/patients")
        commit(run_dir, lookup)
    patients = lookup.read()

    scored_schema = StructType([*patients.schema, scores.schema["score"]])
    table = KeyedTable(spark, f"{output_dir}/scores", ["image_id"], scored_schema)
    quarantine = KeyedTable(
        spark, f"{output_dir}/quarantine", ["image_id"], scores.drop("score").schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.checkpoint()
        pruned_patients = narrowed(patients, batch_df, ["image_id"])
        quarantine.upsert(
            batch_df.filter(F.col("status") != "ok").drop("score"), batch_id
        )
        table.upsert(
            batch_df.join(pruned_patients, "image_id", "left").select(
                *scored_schema.names
            ),
            batch_id,
        )

    _run_stream(
        spark,
        scores.writeStream.foreachBatch(write_batch),
        f"{output_dir}/progress/scores",
        every,
    )
    return table.read()
