"""Convert between an image table (``image_id``, ``content``) and a directory with one file per image."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.images import encode_bitmap
from foldwright.session import overridden
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    escape_glob,
    glob_paths,
    qualified_path,
    scratch_folder,
)

FILES_PER_FOLDER = 10_000
BYTES_PER_BATCH = 32 * 2**20
PHOTOS_PER_LISTING = 200_000

# Spark's default file open cost of 4 MB would create one task, and one output file, for every 32 small photos.
SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": str(64 * 2**10)}

_FILE_STEM_PATTERN = r"([^/]+)[.][^./]+$"
# Matches paths that Spark's readers neither skip as hidden nor interpret as a glob.
_SAFE_PATH_PATTERN = r"\A(?:[A-Za-z0-9][\w.-]*+/?)++\z"


def _arrow_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory's URI for the Arrow filesystems that tasks use, mapping Hadoop's ``s3a`` to ``s3``."""
    return re.sub(
        "^s3a:", "s3:", qualified_path(spark, directory).toUri().toASCIIString()
    )


def write_image_folder(
    images_df: DataFrame, output_dir: str, extension: str = "bmp"
) -> int:
    """Write each non-empty image as ``<image_id>.<extension>`` and return the number of files written.

    Executors write the files directly, hash-partitioned by id into subdirectories of about ``FILES_PER_FOLDER`` files.
    Task retries are idempotent. ``output_dir`` must be new or empty.
    """
    if glob_paths(images_df.sparkSession, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = _arrow_uri(images_df.sparkSession, output_dir)
    num_subdirs = images_df.count() // FILES_PER_FOLDER + 1
    safe_id = F.when(F.col("image_id").rlike(r"\A[\w-]+\z"), F.col("image_id"))
    stem = F.coalesce(
        safe_id,
        F.raise_error(F.concat(F.lit("not usable as a file name: "), "image_id")),
    )
    path = F.concat(
        F.pmod(F.xxhash64("image_id"), num_subdirs).cast("string"),
        F.lit("/"),
        stem,
        F.lit(f".{extension}"),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for relative_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                subdir = posixpath.dirname(f"{root}/{relative_path}")
                if subdir not in created_dirs:
                    fs.create_dir(subdir)
                    created_dirs.add(subdir)
                # Write to a temp file and rename it, so a killed duplicate task attempt cannot leave a truncated file.
                temp_path = f"{subdir}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{relative_path}")
            yield batch.select(["path"])

    files_df = images_df.filter(F.octet_length("content") > 0).select(
        path.alias("path"), "content"
    )
    return files_df.mapInArrow(write_files, "path string").count()


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the file paths under ``uri``, listing each directory level in parallel tasks."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            children = fs.get_file_info(FileSelector(directory))
            paths = pa.array([child.path for child in children], pa.string())
            is_dir = pa.array(
                [child.type == FileType.Directory for child in children], pa.bool_()
            )
            yield pa.record_batch({"path": paths, "is_folder": is_dir})

    ensure_checkpoint_dir(spark)
    dirs_df = spark.createDataFrame(pa.table({"path": [FileSystem.from_uri(uri)[1]]}))
    files_df, num_pending = dirs_df.limit(0), 1
    while num_pending:
        partitioned_df = dirs_df.repartition(
            min(num_pending, spark.sparkContext.defaultParallelism), "path"
        )
        children_df = partitioned_df.mapInArrow(
            list_children, "path string, is_folder boolean"
        ).checkpoint()
        files_df = files_df.union(
            children_df.filter(~F.col("is_folder")).select("path")
        )
        dirs_df = children_df.filter(F.col("is_folder")).select("path")
        num_pending = dirs_df.count()
    return files_df


def read_image_folder(
    spark: SparkSession, input_dir: str, extensions: Sequence[str] = ("bmp",)
) -> DataFrame:
    """Recursively read the files with the given extensions as rows of ``file``, ``image_id`` and ``content``.

    ``file`` is the path relative to ``input_dir``, and ``image_id`` is the file name without its extension.

    Listing is distributed too, because Spark's ``binaryFile`` source would hold the whole listing on the driver and
    silently skip names that begin with an underscore.
    """
    uri = _arrow_uri(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or num_read == len(batch):
                    metadata = batch.select(["file", "image_id"])[
                        num_read - len(contents) : num_read
                    ]
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    paths_df = _list_files(spark, uri).filter(
        F.lower(F.substring_index("path", ".", -1)).isin(*extensions)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, paths_df.count() // FILES_PER_FOLDER
    )
    relative_path = F.substr(
        "path", F.lit(len(FileSystem.from_uri(uri)[1].rstrip("/")) + 2)
    )
    metadata_cols = {
        "file": relative_path,
        "image_id": F.regexp_extract("path", _FILE_STEM_PATTERN, 1),
    }
    files_df = paths_df.repartition(num_partitions, "path").withColumns(metadata_cols)
    return files_df.mapInArrow(
        read_files, "file string, image_id string, content binary"
    )


def _decode_files(
    spark: SparkSession, input_dir: str, files: Sequence[str]
) -> DataFrame:
    """Decode the given files or subdirectories of ``input_dir`` to bitmaps. ``content`` is null if decoding fails."""

    def to_bitmap(photo: dict) -> bytes | None:
        if photo["height"] < 1:
            return None
        pixels = np.frombuffer(photo["data"], np.uint8).reshape(
            photo["height"], photo["width"], -1
        )
        return encode_bitmap(
            pixels[..., :3] if pixels.shape[2] > 1 else pixels.repeat(3, axis=2)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = pa.array(map(to_bitmap, batch.to_pylist()), pa.binary())
            yield pa.record_batch({"image_id": batch["image_id"], "content": bitmaps})

    # Cap file listing parallelism; otherwise Spark launches one task per path.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with overridden(spark, listing_conf):
        photos_df = spark.read.format("image").load(
            [f"{escape_glob(input_dir)}/{file}" for file in files]
        )
    image_id = F.regexp_extract("image.origin", _FILE_STEM_PATTERN, 1).alias("image_id")
    pixels_df = photos_df.select(image_id, "image.height", "image.width", "image.data")
    return pixels_df.mapInArrow(encode_batches, "image_id string, content binary")


def write_decoded_photos(
    photos_df: DataFrame, input_dir: str, path: str, keep_failed: bool = False
) -> None:
    """Decode the JPEG, PNG or GIF files in persisted ``read_image_folder`` output to an image table at ``path``.

    Spark's ``image`` source decodes the files directly from ``input_dir``, and the pixels go straight to the table.
    That source holds its file listing on the driver, so files are loaded in bounded batches. Only files whose names it
    would skip or misinterpret, such as those with a leading underscore, are copied first. Photos that fail to decode
    are dropped, or written with null content if ``keep_failed`` is set.
    """
    spark = photos_df.sparkSession
    is_safe_path = F.col("file").rlike(_SAFE_PATH_PATTERN)
    safe_df = photos_df.filter(is_safe_path).select("file").checkpoint()
    num_batches = -(-safe_df.count() // PHOTOS_PER_LISTING)

    def append_images(decoded_df: DataFrame) -> None:
        writer = (decoded_df if keep_failed else decoded_df.dropna()).write.mode(
            "append"
        )
        with overridden(spark, SMALL_FILE_READ_CONF):
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(path)

    for batch_id in range(num_batches):
        files = (
            safe_df.filter(F.pmod(F.xxhash64("file"), F.lit(num_batches)) == batch_id)
            .toArrow()["file"]
            .to_pylist()
        )
        if files:
            append_images(_decode_files(spark, input_dir, files))

    unsafe_df = photos_df.filter(~is_safe_path).withColumn("copy", F.sha2("file", 256))
    dirs_per_batch = PHOTOS_PER_LISTING // FILES_PER_FOLDER
    with scratch_folder(spark) as staging_dir:
        write_image_folder(
            unsafe_df.select(F.col("copy").alias("image_id"), "content"),
            staging_dir,
            "photo",
        )
        subdirs = [
            posixpath.basename(subdir) for subdir in glob_paths(spark, staging_dir, "*")
        ]
        for start in range(0, len(subdirs), dirs_per_batch):
            copies_df = _decode_files(
                spark, staging_dir, subdirs[start : start + dirs_per_batch]
            )
            append_images(
                unsafe_df.select("copy", "image_id")
                .join(copies_df.toDF("copy", "content"), "copy")
                .drop("copy")
            )

    # Spark's readers skip empty files, so handle them here. This final write also creates the _SUCCESS marker.
    empty_files_df = photos_df.filter(
        F.lit(keep_failed) & (F.octet_length("content") == 0)
    )
    empty_files_df.select(
        "image_id", F.lit(None).cast("binary").alias("content")
    ).write.parquet(path, mode="append")
