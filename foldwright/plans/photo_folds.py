"""Prevent and audit data leakage caused by duplicate photos across validation folds.

Grouping folds by patient is not enough when the same photo appears under two patients: a model can be validated on an
image it was trained on. Both jobs accept the output directory of ``group_stored_images`` as ``groups_dir``, in which
case no images are read. Otherwise they first compute the duplicate groups from the training images.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.functions.images import image_status
from foldwright.operators.components import connected_components
from foldwright.operators.joins import skew_safe_join
from foldwright.operators.picture_hash import group_pictures
from foldwright.plans.training_sets import FOLDS, SEED, shuffled_folds
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    find_latest_run,
    new_run_folder,
)


def load_duplicate_photos(
    spark: SparkSession, groups_dir: str | None, data_dir: str
) -> DataFrame:
    """Return the ``image_id`` and duplicate group key (``photo``) of each training image that has a duplicate."""
    if groups_dir:
        groups = spark.read.parquet(
            f"{find_latest_run(spark, groups_dir, 'groups')}/groups"
        )
        groups = groups.filter(F.col("store") == "train")
    else:
        images = spark.read.parquet(f"{data_dir}/train_images.parquet").select(
            "image_id", "content"
        )
        keyed_images = images.withColumns(
            {"status": image_status(), "picture_key": F.col("image_id")}
        )
        groups = group_pictures(keyed_images.filter(F.col("status") == "ok"))
    return groups.filter(F.col("group_size") > 1).select(
        "image_id", F.col("group_key").alias("photo")
    )


def group_patients_by_shared_photos(
    lesions: DataFrame, duplicate_photos: DataFrame
) -> DataFrame:
    """Add ``group_key``, the minimum patient id in each connected component of patients linked by shared photos.

    A lesion with no patient uses its image id instead. Each owner of a photo is linked only to the photo's minimum
    owner, so even a photo shared by a third of all lesions produces at most one edge per patient.
    """
    ensure_checkpoint_dir(lesions.sparkSession)
    owner = F.col("owner")
    with_owner = lesions.withColumn("owner", F.coalesce("patient_id", "image_id"))
    photo_owners = (
        with_owner.join(duplicate_photos, "image_id")
        .select("photo", owner)
        .distinct()
        .checkpoint()
    )
    shared_photos = (
        photo_owners.groupBy("photo")
        .agg(F.min(owner).alias("low"), F.count("*").alias("owners"))
        .filter(F.col("owners") > 1)
    )
    edges = skew_safe_join(
        photo_owners, shared_photos, ["photo"], spread_by=["owner"]
    ).filter(owner != F.col("low"))
    components = connected_components(
        edges.select(owner.alias("high"), "low").distinct()
    )
    grouped = skew_safe_join(
        with_owner,
        components.toDF("owner", "group_key"),
        ["owner"],
        spread_by=["image_id"],
    )
    return grouped.withColumn("group_key", F.coalesce("group_key", owner)).drop("owner")


def patient_folds_by_photo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups_dir: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign random stratified folds, keeping each patient and each set of duplicate photos within one fold.

    Patients who share a photo, directly or transitively, form one group. Writes ``folds`` and ``linked``, which holds
    the size of each multi-patient group. Check ``linked`` for oversized groups caused by a placeholder image.
    """
    run_dir = new_run_folder(spark, output_dir)
    lesions = spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", "patient_id", "target"
    )
    grouped = group_patients_by_shared_photos(
        lesions, load_duplicate_photos(spark, groups_dir, data_dir)
    ).checkpoint()
    shuffled_folds(grouped, folds, seed, group="group_key").write.parquet(
        f"{run_dir}/folds"
    )

    fold_assignments = spark.read.parquet(f"{run_dir}/folds")
    (
        fold_assignments.groupBy("group_key", "fold")
        .agg(
            F.count_distinct(F.coalesce("patient_id", "image_id")).alias("patients"),
            F.count("*").alias("lesions"),
        )
        .filter(F.col("patients") > 1)
        .write.parquet(f"{run_dir}/linked")
    )
    return fold_assignments


def photo_leak_audit(
    spark: SparkSession, data_dir: str, groups_dir: str | None = None
) -> DataFrame:
    """Audit each model's out-of-fold scores for photos that appear in more than one fold.

    An affected fold's model was trained on a duplicate of a validation image. Uses the latest score per model and
    lesion. Lesions without a readable image are treated as having no duplicates.
    """
    photo_counts = (
        spark.read.parquet(f"{data_dir}/oof_scores.parquet")
        .groupBy("model", "image_id")
        .agg(*(F.max_by(name, "written_at").alias(name) for name in ("fold", "target")))
        .join(load_duplicate_photos(spark, groups_dir, data_dir), "image_id", "left")
        .groupBy("model", "fold", "photo")
        .agg(
            F.count("*").alias("lesions"),
            F.count_if(F.col("target") == 1).alias("positives"),
        )
    )
    # Each window partition has at most one row per fold, regardless of the number of duplicates. Images without a
    # duplicate have a null photo, so their count is 0.
    is_leaked = F.col("leaked")
    return (
        photo_counts.withColumn(
            "leaked", F.count("photo").over(Window.partitionBy("model", "photo")) > 1
        )
        .groupBy("model", "fold")
        .agg(
            F.sum("lesions").alias("lesions"),
            F.count_if(is_leaked).alias("leaked_photos"),
            F.sum(F.when(is_leaked, F.col("lesions")).otherwise(0)).alias(
                "leaked_lesions"
            ),
            F.sum(F.when(is_leaked, F.col("positives")).otherwise(0)).alias(
                "leaked_positives"
            ),
        )
    )
