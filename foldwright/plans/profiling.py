"""Data profiling jobs: distributions, class balance, missing values and diagnosis frequencies."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.operators.ordering import exact_quantiles, running_totals
from foldwright.sources.schemas import MEASURES
from foldwright.sources.storage import new_run_folder

METADATA_TABLES = (
    "train_metadata",
    "test_metadata",
    "prior_cohorts",
    "archive_metadata",
)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_BITS = 14


def profile_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric training and test metadata column.

    Writes ``profile``, plus each table's first rows by id as ``train_preview`` and ``test_preview``.
    """
    run_dir = new_run_folder(spark, output_dir)
    column_info, unpivoted = [], []
    for split in ("train", "test"):
        table = spark.read.parquet(f"{data_dir}/{split}_metadata.parquet")
        table.orderBy("image_id").limit(preview_rows).write.parquet(
            f"{run_dir}/{split}_preview"
        )
        numeric_columns = [
            name for name, dtype in table.dtypes if dtype in ("double", "int")
        ]
        column_info += [
            {"split": split, "column_no": i, "column_name": name}
            for i, name in enumerate(numeric_columns)
        ]
        exploded_values = F.posexplode(F.array(*numeric_columns)).alias(
            "column_no", "value"
        )
        unpivoted.append(table.select(F.lit(split).alias("split"), exploded_values))
    values = reduce(DataFrame.unionByName, unpivoted)

    group_keys = ["split", "column_no"]
    aggregations = [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    stats = exact_quantiles(
        values, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, group_keys, also=aggregations
    )
    profile = (
        spark.createDataFrame(pa.Table.from_pylist(column_info))
        .join(stats, group_keys, "left")
        .fillna({"n": 0})
        .select(
            "split",
            "column_name",
            "n",
            "mean",
            "std",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        )
    )
    profile.write.parquet(f"{run_dir}/profile")
    return spark.read.parquet(f"{run_dir}/profile")


def profile_external_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare class balance, patient counts and duplicate rows across the training data, prior cohorts and archive.

    Writes ``sources``.
    """
    run_dir = new_run_folder(spark, output_dir)
    train = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
    cohorts = spark.read.parquet(f"{data_dir}/prior_cohorts.parquet")
    archive = spark.read.parquet(f"{data_dir}/archive_metadata.parquet")

    # One row per distinct record. The first two tables have a unique key, so only the archive needs deduplicating.
    single_copy = F.lit(1).alias("copies")
    current = train.select(
        F.lit("current").alias("source"), "patient_id", "target", single_copy
    )
    prior = cohorts.select(
        F.concat(F.lit("cohort_"), "cohort").alias("source"),
        "patient_id",
        "target",
        single_copy,
    )
    label = F.col("benign_malignant")
    archived = (
        archive.groupBy(*archive.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "target", F.when(label == "malignant", 1).when(label == "benign", 0)
        )
        .select(F.lit("archive").alias("source"), "patient_id", "target", "copies")
    )

    copies = F.col("copies")
    positives = F.sum(F.when(F.col("target") == 1, copies).otherwise(0))
    negatives = F.sum(F.when(F.col("target") == 0, copies).otherwise(0))
    report = (
        current.unionByName(prior)
        .unionByName(archived)
        .groupBy("source")
        .agg(
            F.sum(copies).alias("n_rows"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            (positives / F.sum(copies)).alias("positive_share"),
            (negatives / F.sum(copies)).alias("negative_share"),
            F.count_distinct("patient_id").alias("patients"),
            F.sum(F.when(F.col("patient_id").isNull(), copies).otherwise(0)).alias(
                "null_patient_rows"
            ),
            F.sum(copies - 1).alias("duplicate_rows"),
        )
    )
    report.write.parquet(f"{run_dir}/sources")
    return spark.read.parquet(f"{run_dir}/sources")


def class_balance(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    epochs: int = 8,
    batch_rows: int = 32,
) -> DataFrame:
    """Return the training set's class proportions, patient count, inverse-frequency weights and steps per fold."""
    counts = spark.read.parquet(f"{data_dir}/train_metadata.parquet").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
        F.count_distinct("patient_id").alias("patients"),
    )
    return counts.select(
        "n_rows",
        "positives",
        "negatives",
        F.try_divide("positives", "n_rows").alias("positive_share"),
        F.try_divide("negatives", "n_rows").alias("negative_share"),
        "patients",
        F.try_divide(F.lit(1), "positives").alias("positive_weight"),
        F.try_divide(F.lit(1), "negatives").alias("negative_weight"),
        F.floor(F.col("n_rows") * (folds - 1) * epochs / (batch_rows * folds)).alias(
            "training_steps"
        ),
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of every metadata table, in one pass per table."""
    reports = []
    for table_name in METADATA_TABLES:
        table = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        double_columns = [name for name, dtype in table.dtypes if dtype == "double"]
        reports.append(
            table.replace(float("nan"), None, subset=double_columns)
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count(name).alias(name) for name in table.columns),
            )
            .unpivot("n_rows", None, "column_name", "present")
            .withColumn("table_name", F.lit(table_name))
        )
    return (
        reduce(DataFrame.unionByName, reports)
        .select(
            "table_name",
            "column_name",
            "n_rows",
            (F.col("n_rows") - F.col("present")).alias("missing"),
        )
        .withColumn("missing_share", F.try_divide("missing", "n_rows"))
    )


def diagnosis_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the diagnoses and benign/malignant labels in the training data, prior cohorts and archive.

    ``position`` is the 1-based rank by descending frequency, with ties broken by value. Nulls are counted but unranked.
    """
    columns_by_table = {
        "train_metadata": ["iddx_full"],
        "prior_cohorts": ["diagnosis"],
        "archive_metadata": ["diagnosis", "benign_malignant"],
    }
    unpivoted = [
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        .unpivot([], columns, "column_name", "value")
        .withColumn("table_name", F.lit(table_name))
        for table_name, columns in columns_by_table.items()
    ]
    group_keys = ["table_name", "column_name"]
    counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = running_totals(
        counts, [F.col("value").isNull(), F.desc("n_rows"), "value"], by=group_keys
    )
    return ranked.select(
        *group_keys,
        "value",
        "n_rows",
        F.when(F.col("value").isNotNull(), F.col("rows_before") + 1).alias("position"),
        F.col("rows_total").alias("distinct_values"),
    )


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of every measure in a single pass, for tables too large to profile exactly each time."""
    quartiles = (
        spark.read.parquet(f"{data_dir}/train_metadata.parquet")
        .select(F.posexplode(F.array(*MEASURES)).alias("measure_no", "value"))
        .filter(~F.isnan("value"))
        .groupBy("measure_no")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], int(2 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    return (
        spark.createDataFrame(
            pa.table({"measure_no": range(len(MEASURES)), "measure": MEASURES})
        )
        .join(quartiles, "measure_no", "left")
        .fillna({"n": 0})
        .select("*", F.posexplode(F.lit([25, 50, 75])).alias("place", "percent"))
        .select(
            "measure", "percent", "n", F.get("estimates", "place").alias("estimate")
        )
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and image counts per metadata table, and overall by merging the HLL sketches."""
    # Hash ids first because the sketch ignores empty strings.
    patient_hash = F.when(F.col("patient_id").isNotNull(), F.xxhash64("patient_id"))
    sketches = [
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        .withColumnRenamed("image_name", "image_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(patient_hash, HLL_BITS).alias("patients"),
            F.hll_sketch_agg(F.xxhash64("image_id"), HLL_BITS).alias("images"),
        )
        .withColumn("source", F.explode(F.lit([table_name, "all"])))
        for table_name in METADATA_TABLES
    ]
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("source")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"),
            F.hll_sketch_estimate(F.hll_union_agg("images")).alias("images"),
        )
    )
