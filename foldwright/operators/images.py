"""Vectorized image decoding on executors, using NumPy over Arrow record batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foldwright.functions.images import decode_bitmaps, header_dimensions

SIDE = 32
PIXELS_PER_STACK = 2**19


def to_arrow_lists(values: np.ndarray) -> pa.Array:
    """Convert an array to one flattened Arrow list per entry along its first axis."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[:1].size
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_pixel_bytes(stack: np.ndarray) -> pa.Array:
    """Serialize each image as interleaved RGB bytes in row-major order, starting at the top left."""
    data = pa.py_buffer(stack.transpose(0, 2, 3, 1).tobytes())
    return pa.Array.from_buffers(
        pa.binary(stack[0].size), len(stack), [None, data]
    ).cast(pa.binary())


def _iter_stacks(
    batch: pa.RecordBatch, group_cols: Sequence[str], side: int
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited sub-batches grouped by ``group_cols``, which must start with height and width."""
    sorted_batch = batch.sort_by([(name, "ascending") for name in group_cols])
    keys = np.column_stack(
        [sorted_batch[name].to_numpy(zero_copy_only=False) for name in group_cols]
    ).astype(int)
    group_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    for start, end in zip(group_starts, [*group_starts[1:], len(keys)]):
        stack_size = max(
            PIXELS_PER_STACK // max(keys[start, 0] * keys[start, 1], side * side), 1
        )
        yield from (
            sorted_batch.slice(offset, min(stack_size, end - offset))
            for offset in range(start, end, stack_size)
        )


def map_images(
    images_df: DataFrame,
    batch_fn: Callable[[np.ndarray, pa.RecordBatch], pa.Array],
    result_ddl: str,
    stack_by: Sequence[str] = (),
    side: int = 0,
    input_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace ``content`` with ``height``, ``width`` and the single result column declared in ``result_ddl``.

    ``images_df`` is a scan, checkpoint or stream with ``image_id`` and the ``status`` from ``image_status``. All three
    new columns are null unless the status is 'ok'. Images of the same size are decoded into a stack so that
    ``batch_fn(stack, rows)`` processes many per NumPy call. ``stack_by`` lists additional grouping columns, and
    ``side`` is the side length after resizing, used to limit the stack size. ``input_only_cols`` are available to
    ``batch_fn`` but dropped from the output. Row order is not preserved.
    """
    # Resizing is CPU-heavy relative to input size, so repartition inputs that have fewer partitions than cores.
    num_cores = images_df.sparkSession.sparkContext.defaultParallelism
    if (
        side
        and not images_df.isStreaming
        and images_df.rdd.getNumPartitions() < num_cores
    ):
        images_df = images_df.repartition(num_cores, "image_id")
    with_dimensions_df = images_df.withColumns(
        {
            name: F.when(F.col("status") == "ok", size)
            for name, size in header_dimensions().items()
        }
    )
    (result_field,) = StructType.fromDDL(result_ddl)
    group_cols = ["height", "width", *stack_by]
    result_type = to_arrow_type(result_field.dataType)
    drop_cols = ["content", *input_only_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            invalid_rows = batch.drop_columns(drop_cols).filter(
                batch["height"].is_null()
            )
            if len(invalid_rows):
                yield invalid_rows.append_column(
                    result_field.name, pa.nulls(len(invalid_rows), result_type)
                )
            for rows in _iter_stacks(
                batch.filter(batch["height"].is_valid()), group_cols, side
            ):
                encoded_images = rows["content"].to_numpy(zero_copy_only=False)
                stack = decode_bitmaps(
                    encoded_images, rows["height"][0].as_py(), rows["width"][0].as_py()
                )
                yield rows.drop_columns(drop_cols).append_column(
                    result_field.name, batch_fn(stack, rows)
                )

    return with_dimensions_df.mapInArrow(
        process_batches,
        StructType([*with_dimensions_df.drop(*drop_cols).schema, result_field]),
    )
