"""Image encoding, decoding and transforms. Images are stored as uncompressed 24-bit BMP in the ``content`` column.

Headers are parsed with column expressions, without decoding the image. Pixels are processed in batches of same-sized
images: arrays of shape (images, 3, height, width), with RGB channel order and rows from top to bottom.
"""

import struct
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 54

# Offsets of the little-endian header fields, 1-based to match substring().
WIDTH_AT = 19
HEIGHT_AT = 23
BITS_PER_PIXEL_AT = 29

# The ImageNet channel statistics that pretrained networks expect their input to be normalised with.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

POOL_CELLS = 4


def header_dimensions() -> dict[str, Column]:
    """Parse ``height`` and ``width`` in pixels from the header. Only meaningful for valid BMP files."""
    dimensions = {}
    for name, start in (("height", HEIGHT_AT), ("width", WIDTH_AT)):
        big_endian = F.concat(
            *(F.substring("content", start + offset, 1) for offset in (3, 2, 1, 0))
        )
        dimensions[name] = F.conv(F.hex(big_endian), 16, 10).try_cast("int")
    return dimensions


def image_status() -> Column:
    """Return 'ok' if ``content`` is a complete BMP file, otherwise 'no_content', 'not_a_bitmap' or 'cut_short'."""
    length = F.octet_length("content")
    dimensions = header_dimensions()
    pixel_bytes = 4.0 * F.ceil(dimensions["width"] * 0.75) * dimensions["height"]
    is_true_colour = F.substring("content", BITS_PER_PIXEL_AT, 2) == bytes([24, 0])
    return (
        F.when(length.isNull() | (length == 0), "no_content")
        .when(F.substring("content", 1, 2) != b"BM", "not_a_bitmap")
        .when(length < HEADER_BYTES, "cut_short")
        .when(
            ~is_true_colour | (F.coalesce(pixel_bytes, F.lit(0)) == 0), "not_a_bitmap"
        )
        .when(length < HEADER_BYTES + pixel_bytes, "cut_short")
        .otherwise("ok")
    )


def _row_stride(width: int) -> int:
    return (3 * width + 3) // 4 * 4


def decode_bitmaps(files: Sequence[bytes], height: int, width: int) -> np.ndarray:
    """Decode same-sized BMP files into an RGB batch. BMP stores padded rows bottom-up, in BGR order."""
    end = HEADER_BYTES + height * _row_stride(width)
    rows = np.frombuffer(
        b"".join([file[HEADER_BYTES:end] for file in files]), np.uint8
    ).reshape(len(files), height, -1)
    return (
        rows[:, ::-1, : 3 * width]
        .reshape(len(files), height, width, 3)
        .transpose(0, 3, 1, 2)[:, ::-1]
    )


def encode_bitmap(bgr_image: np.ndarray) -> bytes:
    """Encode a BGR image of shape (height, width, 3) as a BMP file."""
    height, width, _ = bgr_image.shape
    rows = np.zeros((height, _row_stride(width)), np.uint8)
    rows[:, : 3 * width] = bgr_image[::-1].reshape(height, -1)
    header = struct.pack(
        "<2sI4xIIiiHH24x",
        b"BM",
        HEADER_BYTES + rows.size,
        HEADER_BYTES,
        40,
        width,
        height,
        1,
        24,
    )
    return header + rows.tobytes()


@lru_cache
def blend_weights(size: int, side: int) -> np.ndarray:
    """Return the (side, size) matrix of bilinear weights, scaled by ``2 * side`` to make them integers."""
    positions = np.clip(
        (2 * np.arange(side) + 1) * size - side, 0, 2 * side * (size - 1)
    )
    return np.maximum(
        2 * side - np.abs(positions[:, None] - 2 * side * np.arange(size)), 0
    )


def _apply_separable_weights(
    batch: np.ndarray, y_weights: np.ndarray, x_weights: np.ndarray, dtype: type
) -> np.ndarray:
    """Apply ``x_weights`` along the width axis, then ``y_weights`` along the height axis."""
    horizontal_pass = batch.astype(dtype, order="C").reshape(
        -1, batch.shape[3]
    ) @ x_weights.T.astype(dtype)
    return y_weights.astype(dtype) @ horizontal_pass.reshape(*batch.shape[:3], -1)


def resize_bilinear(batch: np.ndarray, side: int) -> np.ndarray:
    """Resize to a square with bilinear interpolation, rounding half up. Integer weights make the rounding exact."""
    scale = 4 * side * side
    dtype = np.float32 if 512 * scale <= 2**24 else np.float64
    weighted = _apply_separable_weights(
        batch,
        blend_weights(batch.shape[2], side),
        blend_weights(batch.shape[3], side),
        dtype,
    )
    weighted += scale // 2
    weighted /= scale
    return weighted.astype(np.uint8)


def resize_area(batch: np.ndarray, side: int) -> np.ndarray:
    """Resize like ``resize_bilinear``, but use area averaging on downsampled axes so that every pixel contributes."""

    def compute_weights(size: int) -> np.ndarray:
        coverage = np.clip(
            np.arange(side + 1)[:, None] * size - np.arange(size) * side, 0, side
        )
        return np.diff(coverage, axis=0) if size > side else blend_weights(size, side)

    if batch.shape[2:] == (side, side) and batch.dtype == np.uint8:
        return batch
    if max(batch.shape[2:]) <= side:
        return resize_bilinear(batch, side)
    y_weights, x_weights = map(compute_weights, batch.shape[2:])
    return (
        _apply_separable_weights(batch, y_weights, x_weights, np.float64)
        / (y_weights[0].sum() * x_weights[0].sum())
        + 0.5
    ).astype(np.uint8)


def normalise(batch: np.ndarray) -> np.ndarray:
    lookups = [
        (np.arange(256) / 255 - mean) / std
        for mean, std in zip(CHANNEL_MEANS, CHANNEL_STDS)
    ]
    return np.stack(
        [
            np.float32(lookup).take(batch[:, channel])
            for channel, lookup in enumerate(lookups)
        ],
        axis=1,
    )


def delta_encode(batch: np.ndarray) -> np.ndarray:
    """Subtract green from red and blue, then delta-encode vertically and horizontally, all modulo 256.

    The encoding is lossless. Most residuals are near 0, so they compress far better than raw pixels.
    """
    decorrelated = batch.copy()
    decorrelated[:, ::2] -= batch[:, 1:2]
    return np.diff(
        np.diff(decorrelated, axis=2, prepend=np.uint8(0)), axis=3, prepend=np.uint8(0)
    )


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    batch = deltas.cumsum(3, np.uint8).cumsum(2, np.uint8)
    batch[:, ::2] += batch[:, 1:2]
    return batch


def average_pool(batch: np.ndarray) -> np.ndarray:
    """Average-pool each channel to a 4 x 4 grid, scaled to [0, 1]."""
    y_masks, x_masks = (
        np.arange(size) * POOL_CELLS // size == np.arange(POOL_CELLS)[:, None]
        for size in batch.shape[2:]
    )
    cell_sizes = np.maximum(np.outer(y_masks.sum(1), x_masks.sum(1)), 1)
    return _apply_separable_weights(batch, y_masks, x_masks, np.float64) / (
        255 * cell_sizes
    )
