"""Jobs for external data: the prior yearly cohorts and the public archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.operators.joins import skew_safe_join
from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import new_run_folder

# Sentinel ``tfrecord`` shard that marks a cohort's known duplicates.
DUPLICATE_SHARD = -1


def external_training_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the current training lesions with prior cohort images, excluding those flagged as duplicates.

    Writes ``training_list``.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    cohorts = spark.read.parquet(f"{data_dir}/prior_cohorts.parquet")

    patient_cols = ["patient_id", "sex", "age_approx", "anatom_site_general"]
    current = train.select(
        F.lit("current").alias("source"),
        "image_id",
        *patient_cols,
        F.col("iddx_full").alias("diagnosis"),
        "target",
    )
    prior = cohorts.filter(~F.col("tfrecord").eqNullSafe(DUPLICATE_SHARD)).select(
        F.concat(F.lit("cohort_"), "cohort").alias("source"),
        F.col("image_name").alias("image_id"),
        *patient_cols,
        "diagnosis",
        "target",
        F.concat("cohort", F.lit("/"), "image_name", F.lit(".jpg")).alias("filepath"),
    )
    combined = current.unionByName(prior, allowMissingColumns=True).replace(
        float("nan"), None, subset=["age_approx"]
    )
    combined.write.parquet(f"{run_dir}/training_list")
    return spark.read.parquet(f"{run_dir}/training_list")


def archive_deduplication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate exact copies and same-lesion records that differ only by image id in the archive.

    Each duplicate group keeps its lowest image id, with its row count in ``copies``. Writes ``archive``.
    """
    run_dir = new_run_folder(spark, output_dir)
    archive = spark.read.parquet(f"{data_dir}/archive_metadata.parquet")

    record_cols = [name for name in archive.columns if name != "image_id"]
    # Without a lesion id, identical records may be different lesions, so also group those by image id.
    fallback_key = F.when(F.col("lesion_id").isNull(), F.col("image_id"))
    deduplicated = (
        archive.replace(float("nan"), None, subset=["age_approx"])
        .groupBy(*record_cols, fallback_key)
        .agg(F.min("image_id").alias("image_id"), F.count("*").alias("copies"))
        .select("image_id", *record_cols, "copies")
    )
    deduplicated.write.parquet(f"{run_dir}/archive")
    return spark.read.parquet(f"{run_dir}/archive")


def archive_label_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the archive's ``benign_malignant`` values in sorted order for multi-class training.

    Null labels map to the class 'unknown'. Writes ``label_codes``.
    """
    run_dir = new_run_folder(spark, output_dir)
    labelled = spark.read.parquet(f"{data_dir}/archive_metadata.parquet").select(
        "image_id", F.coalesce("benign_malignant", F.lit("unknown")).alias("label")
    )
    codes = running_totals(labelled.select("label").distinct(), ["label"]).select(
        "label", F.col("rows_before").cast("int").alias("class_code")
    )
    codes.write.parquet(f"{run_dir}/label_codes")
    return skew_safe_join(
        labelled,
        spark.read.parquet(f"{run_dir}/label_codes"),
        ["label"],
        spread_by=["image_id"],
    )


def external_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external images that share an image or patient id with the current data and would leak into validation."""
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet").withColumn(
        "in_train", F.lit(True)
    )
    test = spark.read.parquet(f"{data_dir}/test_metadata.parquet").withColumn(
        "in_train", F.lit(False)
    )
    archive = spark.read.parquet(f"{data_dir}/archive_metadata.parquet").select(
        F.lit("archive").alias("source"), "image_id", "patient_id"
    )
    cohorts = spark.read.parquet(f"{data_dir}/prior_cohorts.parquet").select(
        F.concat(F.lit("cohort_"), "cohort").alias("source"),
        F.col("image_name").alias("image_id"),
        "patient_id",
    )

    current = train.unionByName(test, allowMissingColumns=True)
    in_train = F.bool_or("in_train")
    in_test = F.bool_or(~F.col("in_train"))
    images = current.groupBy("image_id").agg(
        in_train.alias("image_in_train"), in_test.alias("image_in_test")
    )
    patients = current.groupBy("patient_id").agg(
        in_train.alias("patient_in_train"), in_test.alias("patient_in_test")
    )

    flag_cols = [
        "image_in_train",
        "image_in_test",
        "patient_in_train",
        "patient_in_test",
    ]
    external = archive.unionByName(cohorts).distinct()
    return (
        skew_safe_join(external, patients, ["patient_id"], spread_by=["image_id"])
        .groupBy("source", "image_id")
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("patient_in_train", "patient_in_test")
            )
        )
        .join(images, "image_id", "left")
        .fillna(False, subset=flag_cols)
        .filter(F.greatest(*flag_cols))
        .select("source", "image_id", *flag_cols)
    )
