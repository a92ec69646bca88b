"""Comparison helpers and simple, unoptimized reference implementations of the library's algorithms."""

import math
import struct
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.sources.schemas import TABLES
from foldwright.sources.storage import list_completed_tables


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(as_arrow(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_local_df(spark, rows, ddl: str):
    """Create a DataFrame backed by a local relation, which unlike a parallelized list starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def read_latest_table(spark, output_dir: str, table_name: str):
    """Read a table from the most recent run that finished writing it."""
    return spark.read.parquet(list_completed_tables(spark, output_dir, table_name)[-1])


def index_by_id(rows) -> dict:
    rows_by_id = {row["image_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def close(found, expected) -> bool:
    """Compare values recursively, using a relative tolerance of 1e-9 for floats."""
    if isinstance(found, dict) and isinstance(expected, dict):
        return found.keys() == expected.keys() and all(
            close(found[key], expected[key]) for key in found
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected and type(found) is type(expected)


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""

    def sort_rows(table: pa.Table) -> list[list]:
        rows = [list(row.values()) for row in table.to_pylist()]
        return sorted(
            rows,
            key=lambda row: (
                str([str(v) for v in row if not isinstance(v, float | list)]),
                str(row),
            ),
        )

    assert found.column_names == expected.column_names
    assert found.num_rows == expected.num_rows
    for row, expected_row in zip(sort_rows(found), sort_rows(expected)):
        assert close(row, expected_row), f"{row} != {expected_row}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df) -> int:
    """Count the files assigned to the input partitions of the plan's Parquet scans."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    partitions = (
        part
        for scan in scans
        if "parquet" in scan.nodeName()
        for part in scan.inputRDD().partitions()
    )
    return sum(len(part.files()) for part in partitions)


def reference_pauc(labels, scores, min_tpr: float = 0.8) -> float | None:
    """Compute the partial ROC AUC above ``min_tpr`` using the trapezoidal rule over ascending score thresholds."""
    labels = np.asarray(labels) >= 1
    scores = np.asarray(scores)
    if labels.all() or not labels.any():
        return None
    max_fnr, area, x0, y0 = 1 - min_tpr, 0.0, 0.0, 0.0
    for threshold in np.unique(scores):
        x = (scores[labels] <= threshold).mean()
        y = (scores[~labels] <= threshold).mean()
        if x > max_fnr:
            return area + (max_fnr - x0) * (
                y0 + (y - y0) * (max_fnr - x0) / (x - x0) / 2
            )
        area = area + (x - x0) * (y + y0) / 2
        x0 = x
        y0 = y
    return area


def pauc_from_rows(
    rows, score_col: str = "score", min_tpr: float = 0.8
) -> float | None:
    scored = [
        row for row in rows if row[score_col] is not None and row["target"] is not None
    ]
    return reference_pauc(
        [row["target"] for row in scored], [row[score_col] for row in scored], min_tpr
    )


def auc_from_rows(rows, score_col: str = "score") -> float | None:
    return pauc_from_rows(rows, score_col, min_tpr=0)


def assert_no_patient_leakage(rows, data_dir: str) -> None:
    patient_by_image = {
        row["image_id"]: row["patient_id"] or row["image_id"]
        for row in read_table_rows(data_dir, "train_metadata")
    }
    fold_assignments = {
        (patient_by_image[row["image_id"]], row["fold"]) for row in rows
    }
    assert len(fold_assignments) == len({patient for patient, _ in fold_assignments})


def encode_bmp(image: np.ndarray) -> bytes:
    """Encode a (height, width, 3) RGB array as a BMP, with sentinel padding bytes that decoders must skip."""
    height, width, _ = image.shape
    body = b"".join(
        bytes(row[:, ::-1].astype(np.uint8).ravel()) + b"\xee" * (-3 * width % 4)
        for row in image[::-1]
    )
    return (
        b"BM"
        + struct.pack("<IIIIiiHH", 54 + len(body), 0, 54, 40, width, height, 1, 24)
        + bytes(24)
        + body
    )


def reference_decode(content: bytes | None) -> np.ndarray | None:
    if not content or content[:2] != b"BM" or len(content) < 54:
        return None
    width, height = struct.unpack_from("<ii", content, 18)
    stride = math.ceil(3 * width / 4) * 4
    if len(content) < 54 + height * stride:
        return None
    offsets = [
        [54 + (height - 1 - row) * stride + 3 * column for column in range(width)]
        for row in range(height)
    ]
    return np.array(
        [
            [list(content[offset : offset + 3])[::-1] for offset in row]
            for row in offsets
        ]
    )


def load_decodable_images(data_dir: str, table_name: str) -> dict[str, np.ndarray]:
    decoded = {
        row["image_id"]: reference_decode(row["content"])
        for row in read_table_rows(data_dir, table_name)
    }
    return {image_id: image for image_id, image in decoded.items() if image is not None}


def reference_rescale(image: np.ndarray, out_size: int) -> np.ndarray:
    return reference_resize(image, out_size, shrink_by_area=True)


def reference_resize(
    image: np.ndarray, out_size: int, shrink_by_area: bool = False
) -> np.ndarray:
    """Resize an image by bilinear interpolation in exact rational arithmetic, optionally area-averaging to downscale."""

    def resample_rows(values: np.ndarray) -> np.ndarray:
        in_size, rows = len(values), []
        if shrink_by_area and in_size > out_size:
            return values.repeat(out_size, axis=0).reshape(
                out_size, in_size, *values.shape[1:]
            ).sum(1) * Fraction(1, in_size)
        for index in range(out_size):
            coord = min(
                max(
                    Fraction(2 * index + 1, 2) * in_size / out_size - Fraction(1, 2), 0
                ),
                in_size - 1,
            )
            rows.append(
                values[math.floor(coord)] * (1 - coord % 1)
                + values[math.ceil(coord)] * (coord % 1)
            )
        return np.array(rows)

    resized = resample_rows(
        resample_rows(image.astype(object)).swapaxes(0, 1)
    ).swapaxes(0, 1)
    return ((resized + Fraction(1, 2)) // 1).astype(int)


def reference_average_pool(image: np.ndarray) -> list[float]:
    height, width, _ = image.shape
    row_bins = 4 * np.arange(height) // height
    col_bins = 4 * np.arange(width) // width
    return [
        image[row_bins == i][:, col_bins == j, c].mean() / 255
        for c in range(3)
        for i in range(4)
        for j in range(4)
    ]
