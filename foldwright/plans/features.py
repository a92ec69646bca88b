"""Feature engineering and encoding for tree models and neural networks.

Fitted state (medians, category codes, the vocabulary) is persisted so that new lesions can be encoded consistently.
"""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.operators.joins import fits_broadcast, skew_safe_join
from foldwright.operators.ordering import exact_medians, running_totals
from foldwright.sources.schemas import MEASURES, SKEWED_MEASURES
from foldwright.sources.storage import new_run_folder

# Categorical columns that are ordinal-encoded for tree models, mapped to their output column names.
CODE_COLUMNS = {
    "sex": "sex_code",
    "tbp_tile_type": "tile_type_code",
    "tbp_lv_location": "location_code",
    "tbp_lv_location_simple": "location_simple_code",
    "combined_anatomical_site": "combined_site_code",
}
MISSING_CODE, UNSEEN_CODE = -1, -2

# Categorical columns that are one-hot encoded for neural networks, mapped to their indicator name prefixes.
INDICATOR_PREFIXES = {
    "anatom_site_general": "site_",
    "tbp_tile_type": "tile_type_",
    "tbp_lv_location": "lv_location_",
    "tbp_lv_location_simple": "lv_location_simple_",
}
NULL_NAME = "nan"
MAX_INDICATORS = 100_000

# The numeric features of a network's metadata vector, in order. The one-hot indicators follow them.
IMAGE_MEASURES = [name for name in MEASURES if name != "age_approx"]
SCALED_FEATURES = ["age_approx", "sex", "n_images", *IMAGE_MEASURES]

# Maps each categorical column to its values in code point order. Null always gets an extra, final indicator.
Vocabulary = dict[str, list[str]]


def _finite_columns(exprs: dict[str, Column]) -> list[Column]:
    """Alias each expression, yielding null rather than NaN or infinity for missing or out-of-range inputs."""
    return [
        F.when(F.abs(expr) < float("inf"), expr).alias(name)
        for name, expr in exprs.items()
    ]


def _shape_columns() -> list[Column]:
    area = F.col("tbp_lv_areamm2")
    perimeter = F.col("tbp_lv_perimetermm")
    border = F.col("tbp_lv_norm_border")
    symmetry = F.col("tbp_lv_symm_2axis")
    compactness = F.try_divide(area, perimeter * perimeter)
    return _finite_columns(
        {
            "lesion_size_ratio": F.try_divide(
                "tbp_lv_minoraxismm", "clin_size_long_diam_mm"
            ),
            "lesion_shape_index": compactness,
            "border_complexity": border + symmetry,
            "perimeter_to_area_ratio": F.try_divide(perimeter, area),
            "area_to_perimeter_ratio": F.try_divide(area, perimeter),
            "symmetry_border_consistency": symmetry * border,
            "consistency_symmetry_border": F.try_divide(
                symmetry * border, border + symmetry
            ),
            "shape_complexity_index": border + symmetry + compactness,
            "log_lesion_area": F.log(area + 1),
            "symmetry_perimeter_interaction": symmetry * perimeter,
            "border_length_ratio": F.try_divide(
                perimeter, 2 * F.pi() * F.sqrt(area / F.pi())
            ),
        }
    )


def shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training lesion's size, border and symmetry features from its raw measures."""
    return spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", *_shape_columns()
    )


def _color_columns() -> list[Column]:
    hue = F.col("tbp_lv_h")
    skin_hue = F.col("tbp_lv_hext")
    skin_lightness = F.col("tbp_lv_lext")
    color_std = F.col("tbp_lv_color_std_mean")
    lightness_std = F.col("tbp_lv_stdl")
    delta_a = F.col("tbp_lv_deltaa")
    delta_b = F.col("tbp_lv_deltab")
    delta_l = F.col("tbp_lv_deltal")
    contrast = delta_a + delta_b + delta_l
    squared_contrast = delta_a * delta_a + delta_b * delta_b + delta_l * delta_l
    skin_diff = {
        channel: F.abs(F.col(f"tbp_lv_{channel}") - F.col(f"tbp_lv_{channel}ext"))
        for channel in "hlab"
    }
    return _finite_columns(
        {
            "hue_contrast": skin_diff["h"],
            "luminance_contrast": skin_diff["l"],
            "lesion_color_difference": F.sqrt(squared_contrast),
            "color_uniformity": F.try_divide(color_std, "tbp_lv_radial_color_std_max"),
            "lesion_visibility_score": F.col("tbp_lv_deltalbnorm")
            + F.col("tbp_lv_norm_color"),
            "color_consistency": F.try_divide(lightness_std, skin_lightness),
            "consistency_color": F.try_divide(
                lightness_std * skin_lightness, lightness_std + skin_lightness
            ),
            "hue_color_std_interaction": hue * color_std,
            "color_contrast_index": contrast + F.col("tbp_lv_deltalbnorm"),
            "mean_hue_difference": (hue + skin_hue) / 2,
            "std_dev_contrast": F.sqrt(squared_contrast / 3),
            "overall_color_difference": contrast / 3,
            "color_variance_ratio": F.try_divide(color_std, "tbp_lv_stdlext"),
            "color_range": skin_diff["l"] + skin_diff["a"] + skin_diff["b"],
        }
    )


def color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training lesion's color features and its contrast to the surrounding skin."""
    return spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", *_color_columns()
    )


def _composite_columns() -> list[Column]:
    border = F.col("tbp_lv_norm_border")
    symmetry = F.col("tbp_lv_symm_2axis")
    color = F.col("tbp_lv_norm_color")
    color_std = F.col("tbp_lv_color_std_mean")
    eccentricity = F.col("tbp_lv_eccentricity")
    area_perim_ratio = F.col("tbp_lv_area_perim_ratio")
    return _finite_columns(
        {
            "lesion_severity_index": (border + color + eccentricity) / 3,
            "color_shape_composite_index": (color_std + area_perim_ratio + symmetry)
            / 3,
            "comprehensive_lesion_index": (
                area_perim_ratio + eccentricity + color + symmetry
            )
            / 4,
            "border_color_interaction": border * color,
            "size_color_contrast_ratio": F.try_divide(
                "clin_size_long_diam_mm", "tbp_lv_deltalbnorm"
            ),
            "color_asymmetry_index": F.col("tbp_lv_radial_color_std_max") * symmetry,
            "shape_color_consistency": eccentricity * color_std,
        }
    )


def composite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the indices that combine a training lesion's color with its shape and size."""
    return spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", *_composite_columns()
    )


def _position_age_columns() -> list[Column]:
    x = F.col("tbp_lv_x")
    y = F.col("tbp_lv_y")
    z = F.col("tbp_lv_z")
    age = F.col("age_approx")
    diameter = F.col("clin_size_long_diam_mm")
    area = F.col("tbp_lv_areamm2")
    symmetry = F.col("tbp_lv_symm_2axis")
    distance = F.sqrt(x * x + y * y + z * z)
    return _finite_columns(
        {
            "position_distance_3d": distance,
            "lesion_orientation_3d": F.atan2(y, x),
            "volume_approximation_3d": area * distance,
            "size_age_interaction": diameter * age,
            "normalized_lesion_size": F.try_divide(diameter, age),
            "age_normalized_nevi_confidence": F.try_divide(
                "tbp_lv_nevi_confidence", age
            ),
            "age_size_symmetry_index": age * diameter * symmetry,
            "index_age_size_symmetry": age * area * symmetry,
        }
    )


def with_combined_site(lesions: DataFrame) -> DataFrame:
    combined_site = F.concat("anatom_site_general", F.lit("_"), "tbp_lv_location")
    return lesions.withColumn("combined_anatomical_site", combined_site)


def position_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training lesion's body position and age features, and its combined anatomical site."""
    lesions = with_combined_site(
        spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    )
    return lesions.select(
        "image_id", *_position_age_columns(), "combined_anatomical_site"
    )


def derived_features() -> list[Column]:
    """Return the 40 derived numeric features that tree models use alongside the measures, in order."""
    return [
        *_shape_columns(),
        *_color_columns(),
        *_composite_columns(),
        *_position_age_columns(),
    ]


def fit_medians(train: DataFrame) -> DataFrame:
    """Compute the exact ``median`` of each ``measure``, omitting measures whose values are all missing."""
    medians = exact_medians(train, MEASURES)
    return medians.select(
        F.get(F.lit(list(MEASURES)), "column_no").alias("measure"), "median"
    ).checkpoint()


def impute_measures(lesions: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    imputed_cols = {
        name: F.coalesce(F.nanvl(name, F.lit(None)), F.lit(medians.get(name)))
        for name in MEASURES
    }
    return lesions.withColumns(imputed_cols)


def median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measures in the training and test data with the exact training medians. Writes ``medians``."""
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )

    medians = fit_medians(train)
    medians.write.parquet(f"{run_dir}/medians")
    lesions = train.unionByName(test, allowMissingColumns=True)
    return impute_measures(lesions, dict(medians.collect())).select(
        "split", "image_id", *MEASURES
    )


def fit_category_codes(train: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct ``value`` per ``column_name``, in code point order."""
    values = (
        with_combined_site(train)
        .unpivot([], list(CODE_COLUMNS), "column_name", "value")
        .dropna()
        .distinct()
    )
    indexed = running_totals(values, ["value"], by=["column_name"])
    return indexed.select(
        "column_name", "value", F.col("rows_before").cast("int").alias("code")
    ).checkpoint()


def encode_categories(lesions: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each categorical column with its ordinal code: -1 for null, -2 for a value not in ``codes``."""
    encoded = with_combined_site(lesions)
    can_broadcast = fits_broadcast(codes)
    for category, code_col in CODE_COLUMNS.items():
        lookup = (
            codes.filter(F.col("column_name") == category)
            .select("value", "code")
            .toDF(category, code_col)
        )
        fallback = F.when(F.col(category).isNull(), MISSING_CODE).otherwise(UNSEEN_CODE)
        if can_broadcast:
            encoded = encoded.join(F.broadcast(lookup), category, "left")
        else:
            encoded = skew_safe_join(
                encoded, lookup, [category], spread_by=["image_id"]
            )
        encoded = encoded.withColumn(code_col, F.coalesce(code_col, fallback)).drop(
            category
        )
    return encoded


def ordinal_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode five categorical columns, fitting on training data; missing values get -1 and unseen ones -2.

    Writes ``category_codes``.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )

    codes = fit_category_codes(train)
    codes.write.parquet(f"{run_dir}/category_codes")
    lesions = train.unionByName(test, allowMissingColumns=True).select(
        "split", "image_id", "sex", *INDICATOR_PREFIXES
    )
    return encode_categories(lesions, codes).select(
        "split", "image_id", *CODE_COLUMNS.values()
    )


def encode_tree_features(
    lesions: DataFrame, keys: Sequence[str], medians: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return ``keys`` and the tree model inputs: median-imputed measures, their derived features and category codes."""
    imputed = impute_measures(
        encode_categories(lesions, codes), dict(medians.collect())
    )
    return imputed.select(*keys, *MEASURES, *derived_features(), *CODE_COLUMNS.values())


def tree_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 79 inputs of the boosted trees: 34 imputed measures, 40 features derived from them and 5 codes.

    Writes ``tree_features`` (including ``patient_id``), ``medians`` and ``category_codes``. The last two are fitted on
    training rows only. Pass the output directory to the tree jobs as ``features_dir`` to avoid recomputing them.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )

    medians = fit_medians(train)
    codes = fit_category_codes(train)
    medians.write.parquet(f"{run_dir}/medians")
    codes.write.parquet(f"{run_dir}/category_codes")
    lesions = train.unionByName(test, allowMissingColumns=True)
    features = encode_tree_features(
        lesions, ["split", "image_id", "patient_id", "target"], medians, codes
    )
    features.write.parquet(f"{run_dir}/tree_features")
    return spark.read.parquet(f"{run_dir}/tree_features").drop("patient_id")


def patient_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each lesion its patient's image count within the same split, both raw and log-scaled."""
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )

    lesions = train.unionByName(test, allowMissingColumns=True).select(
        "split", "image_id", "patient_id"
    )
    counts = lesions.groupBy("split", "patient_id").agg(
        F.count("*").alias("patient_images")
    )
    with_counts = skew_safe_join(
        lesions, counts, ["split", "patient_id"], spread_by=["image_id"]
    )
    return with_counts.withColumn("n_images", F.log1p("patient_images"))


def fit_vocabulary(lesions: DataFrame) -> Vocabulary:
    """Collect the distinct values to one-hot encode. Raise ``ValueError`` if there are too many for a dense vector."""
    values = (
        lesions.unpivot([], list(INDICATOR_PREFIXES), "category", "value")
        .dropna()
        .distinct()
    )
    rows = values.take(MAX_INDICATORS + 1)
    if len(rows) > MAX_INDICATORS:
        raise ValueError(
            f"the categories have more than {MAX_INDICATORS} values, too many for dense indicators"
        )
    return {
        name: sorted(row.value for row in rows if row.category == name)
        for name in INDICATOR_PREFIXES
    }


def indicator_names(vocabulary: Vocabulary) -> list[str]:
    """Return the indicator names in vector order."""
    return [
        prefix + value
        for name, prefix in INDICATOR_PREFIXES.items()
        for value in (*vocabulary[name], NULL_NAME)
    ]


def _one_hot_flags(vocabulary: Vocabulary) -> Column:
    """Concatenate a boolean one-hot block per categorical column. An out-of-vocabulary value is all false."""
    blocks = []
    for name in INDICATOR_PREFIXES:
        # Pass the values as JSON so they form a single literal in the query plan, however many there are.
        values = F.from_json(F.lit(json.dumps(vocabulary[name])), "array<string>")
        size = len(vocabulary[name]) + 1
        position = F.coalesce(
            F.array_position(values, F.col(name)).cast("int"), F.lit(size)
        )
        # Slice the template so its only true lands at the 1-based position. Position 0 (not found) gives all false.
        template = F.array_insert(F.array_repeat(F.lit(False), 2 * size), size, True)
        blocks.append(F.slice(template, size + 1 - position, size))
    return F.concat(*blocks)


def one_hot_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode four categorical columns using a shared train/test vocabulary. Writes ``vocabulary``."""
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )
    lesions = train.unionByName(test, allowMissingColumns=True)

    vocabulary = fit_vocabulary(lesions)
    names = indicator_names(vocabulary)
    spark.createDataFrame(
        pa.table({"position": range(len(names)), "name": names})
    ).write.parquet(f"{run_dir}/vocabulary")
    active_names = [
        F.concat(F.lit(prefix), F.coalesce(name, F.lit(NULL_NAME)))
        for name, prefix in INDICATOR_PREFIXES.items()
    ]
    return lesions.select(
        "split",
        "image_id",
        _one_hot_flags(vocabulary).cast("array<int>").alias("indicators"),
        F.array(*active_names).alias("active"),
    )


def fit_indicator_positions(lesions: DataFrame) -> DataFrame:
    """Build the indicator lookup table, with no cardinality limit: ``category``, ``value``, ``name``, ``position``."""
    block = F.col("block")
    categories = list(INDICATOR_PREFIXES)
    null_rows = lesions.sparkSession.range(len(categories), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None)
    )
    values = (
        lesions.select(F.posexplode(F.array(*categories)).alias("block", "value"))
        .union(null_rows)
        .distinct()
    )
    return running_totals(values, [block, F.asc_nulls_last("value")]).select(
        F.lit(categories)[block].alias("category"),
        "value",
        F.concat(
            F.lit(list(INDICATOR_PREFIXES.values()))[block],
            F.coalesce("value", F.lit(NULL_NAME)),
        ).alias("name"),
        F.col("rows_before").cast("int").alias("position"),
    )


def with_indicator_positions(lesions: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``positions``, the ascending indices of the active indicators. Values not in the lookup table are skipped."""
    null_positions = dict(
        positions.filter(F.isnull("value")).select("category", "position").collect()
    )
    input_cols, indices = lesions.columns, []
    for category in INDICATOR_PREFIXES:
        lookup = positions.filter(F.col("category") == category).select(
            "value", "position"
        )
        lesions = skew_safe_join(
            lesions,
            lookup.toDF(category, f"{category}_at"),
            [category],
            spread_by=["image_id"],
        )
        indices.append(
            F.when(F.isnull(category), null_positions[category]).otherwise(
                F.col(f"{category}_at")
            )
        )
    return lesions.select(
        *input_cols, F.array_compact(F.array(*indices)).alias("positions")
    )


def sparse_vector(
    size: int, positions: Column, dense_values: Column | None = None
) -> Column:
    """Build a sparse Spark ML vector of ``size``: ``dense_values``, then 1s at ``positions`` offset by their length.

    Spark's built-in encoders attach a name for every position to the plan, which does not scale to millions, and no
    SQL function constructs a sparse vector. ``from_json`` can build one from its fields without leaving the JVM.
    """
    dense_values = (
        F.array().cast("array<double>") if dense_values is None else dense_values
    )
    shifted_positions = F.transform(
        positions, lambda position: position + F.size(dense_values)
    )
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.concat(
            F.transform(dense_values, lambda _, index: index), shifted_positions
        ).alias("indices"),
        F.concat(dense_values, F.array_repeat(F.lit(1.0), F.size(positions))).alias(
            "values"
        ),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def sparse_indicator_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the four ``one_hot_encoding`` columns as active indicator positions, with no cardinality limit.

    Writes the vocabulary as ``indicator_positions``, and ``vectors`` with a sparse Spark ML vector per lesion.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )
    lesions = train.unionByName(test, allowMissingColumns=True).select(
        "split", "image_id", *INDICATOR_PREFIXES
    )

    fit_indicator_positions(lesions).write.parquet(f"{run_dir}/indicator_positions")
    positions = spark.read.parquet(f"{run_dir}/indicator_positions")
    size = positions.count()
    encoded = with_indicator_positions(lesions, positions).select(
        "split", "image_id", "positions"
    )
    encoded.withColumn(
        "indicators", sparse_vector(size, F.col("positions"))
    ).write.parquet(f"{run_dir}/vectors")
    return spark.read.parquet(f"{run_dir}/vectors").select(
        "split", "image_id", F.lit(size).alias("size"), "positions"
    )


def with_scaled_numbers(
    lesions: DataFrame, missing: float | None = 0.0, by_split: bool = False
) -> DataFrame:
    """Add ``numbers``, an array of the ``SCALED_FEATURES`` with nulls and NaNs replaced by ``missing``.

    Patient image counts are computed per split if ``by_split`` is set.
    """
    patient_keys = ["split", "patient_id"] if by_split else ["patient_id"]
    counts = lesions.groupBy(*patient_keys).agg(F.count("*").alias("patient_images"))
    scaled = F.array(
        F.coalesce(F.nanvl("age_approx", F.lit(None)) / 90, F.lit(0.0)),
        F.when(F.col("sex") == "male", 1.0)
        .when(F.col("sex") == "female", 0.0)
        .otherwise(-1.0),
        F.log1p("patient_images"),
        # log1p returns null for values <= -1, so failure codes are treated as missing.
        *(
            F.log1p(name) if name in SKEWED_MEASURES else name
            for name in IMAGE_MEASURES
        ),
    )
    imputed = F.transform(
        scaled, lambda value: F.coalesce(F.nanvl(value, F.lit(None)), F.lit(missing))
    )
    with_counts = skew_safe_join(lesions, counts, patient_keys, spread_by=["image_id"])
    return with_counts.select(*lesions.columns, imputed.alias("numbers"))


def encode_metadata(
    lesions: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    missing: float | None = 0.0,
) -> DataFrame:
    """Return ``keys`` and the ``meta`` vector: ``SCALED_FEATURES`` imputed with ``missing``, then the indicators.

    Patient image counts are computed per ``split`` if that is one of the keys.
    """
    meta = F.concat("numbers", _one_hot_flags(vocabulary).cast("array<double>"))
    return with_scaled_numbers(lesions, missing, by_split="split" in keys).select(
        *keys, meta.alias("meta")
    )


def meta_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the metadata vector for image-plus-metadata networks: scaled numeric features, then one-hot indicators.

    Writes ``vectors`` and their ``feature_names``.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )
    lesions = train.unionByName(test, allowMissingColumns=True)

    vocabulary = fit_vocabulary(lesions)
    names = [*SCALED_FEATURES, *indicator_names(vocabulary)]
    feature_names = spark.createDataFrame(
        pa.table({"position": range(len(names)), "name": names})
    )
    feature_names.write.parquet(f"{run_dir}/feature_names")

    encoded = encode_metadata(lesions, ["split", "image_id"], vocabulary, missing=None)
    vectors = encoded.select(
        "split", "image_id", F.col("meta").cast("array<float>").alias("features")
    )
    vectors.write.parquet(f"{run_dir}/vectors")
    return spark.read.parquet(f"{run_dir}/vectors")


def find_missing_features(lesions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return lesions with missing metadata features: ``keys``, ``n_faulty`` and the affected ``features``."""
    is_valid = {"n_images": F.col("patient_id").isNotNull()}
    for name in IMAGE_MEASURES:
        value = F.nanvl(name, F.lit(None))
        is_valid[name] = value > -1 if name in SKEWED_MEASURES else value.isNotNull()
    missing_names = F.concat_ws(
        ",",
        *(F.when(is_valid[name], None).otherwise(name) for name in sorted(is_valid)),
    )
    return (
        lesions.select(*keys, missing_names.alias("faults"))
        # Drop rows with explode: a filter over dozens of computed columns makes Spark's constraint inference OOM.
        .select(
            *keys,
            F.explode(F.when(F.col("faults") != "", F.array("faults"))).alias(
                "features"
            ),
        ).select(*keys, F.size(F.split("features", ",")).alias("n_faulty"), "features")
    )


def rows_with_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lesions whose metadata would feed a missing value into a network, and the affected features."""
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "split", F.lit("train")
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "split", F.lit("test")
    )
    return find_missing_features(
        train.unionByName(test, allowMissingColumns=True), ["split", "image_id"]
    )
