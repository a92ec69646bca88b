"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Numeric lesion measurements, in column order.
MEASURES = (
    "age_approx",
    "clin_size_long_diam_mm",
    "tbp_lv_a",
    "tbp_lv_aext",
    "tbp_lv_b",
    "tbp_lv_bext",
    "tbp_lv_c",
    "tbp_lv_cext",
    "tbp_lv_h",
    "tbp_lv_hext",
    "tbp_lv_l",
    "tbp_lv_lext",
    "tbp_lv_areamm2",
    "tbp_lv_area_perim_ratio",
    "tbp_lv_color_std_mean",
    "tbp_lv_deltaa",
    "tbp_lv_deltab",
    "tbp_lv_deltal",
    "tbp_lv_deltalb",
    "tbp_lv_deltalbnorm",
    "tbp_lv_eccentricity",
    "tbp_lv_minoraxismm",
    "tbp_lv_nevi_confidence",
    "tbp_lv_norm_border",
    "tbp_lv_norm_color",
    "tbp_lv_perimetermm",
    "tbp_lv_radial_color_std_max",
    "tbp_lv_stdl",
    "tbp_lv_stdlext",
    "tbp_lv_symm_2axis",
    "tbp_lv_symm_2axis_angle",
    "tbp_lv_x",
    "tbp_lv_y",
    "tbp_lv_z",
)

# Right-skewed measurements, which are log-transformed for neural network input.
SKEWED_MEASURES = (
    "clin_size_long_diam_mm",
    "tbp_lv_areamm2",
    "tbp_lv_area_perim_ratio",
    "tbp_lv_color_std_mean",
    "tbp_lv_deltalb",
    "tbp_lv_deltalbnorm",
    "tbp_lv_eccentricity",
    "tbp_lv_minoraxismm",
    "tbp_lv_nevi_confidence",
    "tbp_lv_norm_border",
    "tbp_lv_norm_color",
    "tbp_lv_perimetermm",
    "tbp_lv_radial_color_std_max",
    "tbp_lv_stdl",
    "tbp_lv_symm_2axis",
    "tbp_lv_symm_2axis_angle",
)

TEXT = StringType()
REAL = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OBSERVATION_COLUMNS = {
    "image_id": TEXT,
    "patient_id": TEXT,
    "sex": TEXT,
    "anatom_site_general": TEXT,
    "tbp_tile_type": TEXT,
    "tbp_lv_location": TEXT,
    "tbp_lv_location_simple": TEXT,
    **dict.fromkeys(MEASURES, REAL),
    "image_type": TEXT,
    "attribution": TEXT,
    "copyright_license": TEXT,
}

# Only available after diagnosis, so never used as model features.
_DIAGNOSIS_COLUMNS = {
    "target": INT,
    "lesion_id": TEXT,
    "iddx_full": TEXT,
    **{f"iddx_{level}": TEXT for level in range(1, 6)},
    "mel_mitotic_index": TEXT,
    "mel_thick_mm": REAL,
    "tbp_lv_dnn_lesion_confidence": REAL,
}

_EXTERNAL_COLUMNS = {
    "patient_id": TEXT,
    "sex": TEXT,
    "age_approx": REAL,
    "anatom_site_general": TEXT,
    "diagnosis": TEXT,
}

TABLES = {
    "train_metadata": _build_schema(**_OBSERVATION_COLUMNS, **_DIAGNOSIS_COLUMNS),
    "test_metadata": _build_schema(**_OBSERVATION_COLUMNS),
    "train_images": _build_schema(image_id=TEXT, content=BinaryType()),
    "test_images": _build_schema(image_id=TEXT, content=BinaryType()),
    "metadata_lines": _build_schema(
        file_name=TEXT, line_no=LONG, line=TEXT, delivered_at=TIME
    ),
    "submission_template": _build_schema(image_id=TEXT, target=REAL),
    "oof_scores": _build_schema(
        image_id=TEXT,
        patient_id=TEXT,
        model=TEXT,
        fold=INT,
        target=REAL,
        oof_preds=REAL,
        model_filename=TEXT,
        written_at=TIME,
    ),
    "test_scores": _build_schema(
        image_id=TEXT, model=TEXT, fold=INT, score=REAL, written_at=TIME
    ),
    "epoch_history": _build_schema(
        run_id=LONG,
        model=TEXT,
        fold=INT,
        epoch=INT,
        train_loss=REAL,
        valid_loss=REAL,
        train_pauc=REAL,
        valid_pauc=REAL,
        lr=REAL,
        logged_at=TIME,
    ),
    "model_files": _build_schema(
        model_dir=TEXT,
        file_name=TEXT,
        bias=REAL,
        weights=ArrayType(_build_schema(feature=TEXT, weight=REAL)),
    ),
    "prior_cohorts": _build_schema(
        image_name=TEXT, cohort=TEXT, **_EXTERNAL_COLUMNS, target=INT, tfrecord=INT
    ),
    "archive_metadata": _build_schema(
        image_id=TEXT,
        **_EXTERNAL_COLUMNS,
        benign_malignant=TEXT,
        lesion_id=TEXT,
        image_type=TEXT,
        attribution=TEXT,
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def check_schemas(**tables: DataFrame) -> None:
    """Raise ``SchemaMismatch`` listing a table's missing or mistyped columns. Extra columns are allowed."""
    for table_name, df in tables.items():
        actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
        errors = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
            for field in TABLES[table_name]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if errors:
            raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
