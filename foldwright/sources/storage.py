"""Storage helpers for checkpoints and job outputs that must outlive an executor or a run.

Each job run writes to its own directory, such as ``<output_dir>/run-000002-1f0c9a3e``, and tables are never
overwritten or deleted. A table is complete once Spark writes its ``_SUCCESS`` marker. As a result, reruns cannot
duplicate rows, an interrupted run leaves earlier tables readable, and the next run can resume from completed tables.
"""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` and return it. Only a local session may lack one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwright-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not current_dir or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def qualified_path(spark: SparkSession, path: str):
    """Resolve ``path`` to the fully qualified Hadoop path that Spark's readers would use."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        hadoop_path
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob, on any file system Spark supports."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(base_dir)}/{pattern}")
    statuses = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(status.getPath().toString() for status in statuses or ())


def file_fingerprint(table: DataFrame) -> str:
    """Return a hash of the names, sizes and modification times of a table's source files."""
    files = table.select(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0] or "0"


def new_run_folder(
    spark: SparkSession,
    output_dir: str | None,
    settings: tuple | None = None,
    inputs: Sequence[DataFrame] = (),
) -> str:
    """Return a unique run path that sorts after the previous runs in ``output_dir``.

    If ``output_dir`` is None, return a random path under the checkpoint directory instead.

    Resumable jobs pass the ``settings`` and untransformed ``inputs`` that their results depend on. A hash of these is
    added to the directory name. ``ValueError`` is raised if ``output_dir`` contains a run with different settings or
    input files, because a model reused from that run might have been trained on the current holdout data.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    if output_dir is None:
        return f"{checkpoint_dir}/run-{uuid.uuid4().hex}"

    run_listing = "\n".join(glob_paths(spark, output_dir, "run-*"))
    previous_runs = re.findall(r"/run-(\d+)-\w+(-\w+)?$", run_listing, re.MULTILINE)
    run_signature = repr((settings, *map(file_fingerprint, inputs)))
    digest = (
        ""
        if settings is None
        else f"-{hashlib.sha256(run_signature.encode()).hexdigest()[:12]}"
    )
    if digest and any(
        previous_digest not in ("", digest) for _, previous_digest in previous_runs
    ):
        raise ValueError(
            f"{output_dir} holds a run with other settings or input files; choose a new output folder"
        )
    run_number = max((int(number) for number, _ in previous_runs), default=0) + 1
    return (
        f"{output_dir.rstrip('/')}/run-{run_number:06d}-{uuid.uuid4().hex[:8]}{digest}"
    )


def list_completed_tables(
    spark: SparkSession, output_dir: str | None, table: str
) -> list[str]:
    """Return the completed paths of ``table`` (a name or glob) across the runs in ``output_dir``, oldest first."""
    if output_dir is None:
        return []
    markers = glob_paths(spark, output_dir, f"run-*/{table}/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def find_latest_run(spark: SparkSession, output_dir: str, table: str) -> str:
    """Return an upstream job's latest run directory with a completed ``table``, or raise ``FileNotFoundError``."""
    completed_paths = list_completed_tables(spark, output_dir, table)
    if not completed_paths:
        raise FileNotFoundError(f"no run in {output_dir} has finished writing {table}")
    return completed_paths[-1].removesuffix(f"/{table}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create and yield a randomly named temporary directory shared by all executors, and delete it on exit."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)
