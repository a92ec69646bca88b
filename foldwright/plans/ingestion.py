"""Ingestion jobs for CSV tables, metadata deliveries and out-of-fold scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foldwright.operators.joins import skew_safe_join
from foldwright.operators.ordering import running_totals
from foldwright.plans.ensembles import model_names
from foldwright.sources.keyed import MergedTable, commit, narrowed
from foldwright.sources.schemas import (
    LONG,
    REAL,
    TABLES,
    TEXT,
    SchemaMismatch,
    check_schemas,
)
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

METADATA_SCHEMA = TABLES["train_metadata"]
NUMERIC_COLUMNS = [field.name for field in METADATA_SCHEMA if field.dataType == REAL]

# CSV field values that are parsed as null.
NULL_MARKERS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

# Columns that identify a record's source. Order matters: they also form the sort key for picking the latest record.
PROVENANCE_COLUMNS = ["delivered_at", "file_name", "line_no"]

# Schemas of the tables maintained by the merge jobs.
MERGED_METADATA_SCHEMA = StructType(
    [
        *METADATA_SCHEMA,
        *(TABLES["metadata_lines"][name] for name in PROVENANCE_COLUMNS),
        StructField("action", TEXT),
    ]
)
OOF_VALUE_COLUMNS = ["oof_preds", "model_filename", "written_at", "fold"]
OOF_WRITES_SCHEMA = StructType(
    [TABLES["oof_scores"][name] for name in ("model", "image_id", *OOF_VALUE_COLUMNS)]
)
MERGED_OOF_SCHEMA = StructType([StructField("writes", LONG), *OOF_WRITES_SCHEMA])

# Matches a comma and the next field. Possessive quantifiers keep matching linear and avoid a stack overflow on long
# fields.
CSV_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|[^",]*+)'
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def load_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "train_metadata",
    id_header: str = "image_id",
    multiline: bool = False,
) -> DataFrame:
    """Convert the trusted file or directory ``<table>.csv`` to the Parquet table read by downstream jobs.

    Columns are matched by header, ignoring order and case; ``id_header`` names the image id column. The job fails if
    a value cannot be cast to its declared type. With ``multiline``, quoted fields may contain line breaks, but each
    file is read by a single task. Writes ``<table>.parquet``.
    """
    run = new_run_folder(spark, output_dir)
    raw = spark.read.csv(
        f"{data_dir}/{table}.csv",
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    raw = raw.toDF(*(name.lower() for name in raw.columns)).withColumnRenamed(
        id_header.lower(), "image_id"
    )
    missing_columns = [name for name in TABLES[table].names if name not in raw.columns]
    if missing_columns:
        raise SchemaMismatch(
            f"{table}.csv: the header lacks {', '.join(missing_columns)}"
        )

    typed = raw.replace(NULL_MARKERS, None).select(
        *(F.col(field.name).cast(field.dataType) for field in TABLES[table])
    )
    typed.write.parquet(f"{run}/{table}.parquet")
    return spark.read.parquet(f"{run}/{table}.parquet")


def read_numbered_csv_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a directory of CSV files as numbered lines with the ``metadata_lines`` schema.

    ``delivered_at`` is the file's modification time. Large files are read in parallel splits. Raises
    ``SchemaMismatch`` if a header does not list the declared columns in order.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.text(csv_dir).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    numbered = (
        running_totals(lines.checkpoint(), ["block", "read_order"], by=["file_name"])
        .select(
            "file_name",
            (F.col("rows_before") + 1).alias("line_no"),
            "line",
            "delivered_at",
        )
        .checkpoint()
    )
    header = F.lower(F.translate("line", '"\ufeff', ""))
    mismatch = numbered.filter(
        (F.col("line_no") == 1) & (header != ",".join(METADATA_SCHEMA.names))
    ).first()
    if mismatch:
        raise SchemaMismatch(
            f"{mismatch.file_name}: the header does not name the {len(METADATA_SCHEMA)} declared columns"
        )
    return numbered


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-header lines, deduplicated by file and line number. Supports streaming DataFrames.

    Adds ``status``, which is 'ok' or the first failed check ('bad_shape', 'bad_id', 'bad_target', 'bad_number'), and a
    typed ``record`` for valid lines. Fields are split with a regex because ``from_csv`` does not detect a wrong
    field count or an unclosed quote, and truncates lines at certain characters.
    """

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        value = F.when(field.startswith('"'), unquoted).otherwise(field)
        return F.when(~value.isin(NULL_MARKERS), value)

    values = F.col("texts")
    value_by_column = {
        name: F.get(values, index) for index, name in enumerate(METADATA_SCHEMA.names)
    }
    has_invalid_number = F.exists(
        F.array(*(value_by_column[name] for name in NUMERIC_COLUMNS)),
        lambda value: ~value.rlike(DECIMAL_NUMBER)
        | (F.abs(value.try_cast("double")) == float("inf")),
    )
    status = (
        F.when(
            (F.size("fields") != len(METADATA_SCHEMA))
            | (F.array_join("fields", ",") != F.col("line")),
            "bad_shape",
        )
        .when(value_by_column["image_id"].isNull(), "bad_id")
        .when(
            value_by_column["target"].isNull()
            | ~value_by_column["target"].isin("0", "1"),
            "bad_target",
        )
        .when(has_invalid_number, "bad_number")
        .otherwise("ok")
    )
    record = F.when(
        F.col("status") == "ok",
        F.struct(*value_by_column.values()).cast(METADATA_SCHEMA),
    )
    return (
        lines.filter(F.col("line_no") != 1)
        .dropDuplicates(["file_name", "line_no"])
        .withColumn(
            "fields",
            F.regexp_extract_all(
                F.concat(F.lit(","), "line"), F.lit(CSV_FIELD_PATTERN)
            ),
        )
        .withColumn("texts", F.transform("fields", parse_field))
        # The explode blocks predicate pushdown. A pushed-down status filter would re-split the line for every field.
        .withColumn("status", F.explode(F.array(status)))
        .select(*PROVENANCE_COLUMNS, "line", "status", record.alias("record"))
    )


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``verdict``, with the typed record if 'accepted', otherwise the raw line and a ``reason``."""
    is_valid = F.col("status") == "ok"
    return parse_csv_lines(lines).select(
        "record.*",
        *PROVENANCE_COLUMNS,
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(~is_valid, F.col("status")).alias("reason"),
        F.when(is_valid, "accepted").otherwise("quarantine").alias("verdict"),
    )


def ingest_metadata_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load delivered CSV lines into a typed table and quarantine invalid lines.

    Reads the CSV files in ``csv_dir`` if given, otherwise ``metadata_lines``. Writes ``lines``, partitioned into
    ``verdict=accepted`` and ``verdict=quarantine``. Returns each line's status and, for accepted lines, selected
    fields and the null count.
    """
    run = new_run_folder(spark, output_dir)
    if csv_dir:
        lines = read_numbered_csv_lines(spark, csv_dir)
    else:
        lines = spark.read.parquet(f"{data_dir}/metadata_lines.parquet")
    validated = validate_csv_lines(lines)
    validated.write.partitionBy("verdict").parquet(f"{run}/lines")

    stored = spark.read.schema(validated.schema).parquet(f"{run}/lines")
    is_valid = F.col("verdict") == "accepted"
    null_flags = F.array(*map(F.isnull, METADATA_SCHEMA.names))
    return stored.select(
        "file_name",
        "line_no",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        "image_id",
        "patient_id",
        "target",
        "age_approx",
        "tbp_lv_stdl",
        "attribution",
        F.when(is_valid, F.size(F.array_remove(null_flags, False))).alias(
            "null_fields"
        ),
    )


def load_valid_records(
    spark: SparkSession, csv_dir: str | None, data_dir: str, run: str
) -> DataFrame:
    """Return valid records from ``csv_dir`` (default: ``metadata_lines``) and write invalid lines to ``quarantine``."""
    if csv_dir:
        lines = read_numbered_csv_lines(spark, csv_dir)
    else:
        lines = spark.read.parquet(f"{data_dir}/metadata_lines.parquet")
    parsed = parse_csv_lines(lines).checkpoint()
    is_valid = F.col("status") == "ok"
    rejected = parsed.filter(~is_valid).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )
    rejected.write.parquet(f"{run}/quarantine")
    return parsed.filter(is_valid).select(*PROVENANCE_COLUMNS, "record")


def get_merged_metadata_table(
    spark: SparkSession, output_dir: str | None
) -> MergedTable:
    """Return the table that ``merge_metadata_deliveries`` maintains in ``output_dir``."""
    return MergedTable(
        spark, output_dir, "metadata", MERGED_METADATA_SCHEMA, ["image_id"]
    )


def get_merged_scores_table(spark: SparkSession, output_dir: str | None) -> MergedTable:
    """Return the table that ``oof_write_back`` maintains in ``output_dir``, partitioned by fold and sorted by model."""
    return MergedTable(
        spark, output_dir, "oof", MERGED_OOF_SCHEMA, ["model", "image_id"], by=["fold"]
    )


def merge_metadata_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest valid delivered record for each image into a stored copy of the training metadata.

    Writes ``quarantine`` and the table returned by ``get_merged_metadata_table``. Rerun with the same ``output_dir``
    to merge new deliveries incrementally; only changed rows are written. Each row tracks its source delivery and is
    only overwritten by a later one, so deliveries can be replayed or arrive out of order. ``action`` describes each
    row relative to the original table: 'kept', 'updated' or 'inserted'.
    """
    run = new_run_folder(spark, output_dir)
    delivery = F.struct(*PROVENANCE_COLUMNS)
    latest = (
        load_valid_records(spark, csv_dir, data_dir, run)
        .groupBy("record.image_id")
        .agg(
            F.max_by("record", delivery).alias("record"),
            F.max(delivery).alias("delivery"),
        )
    )

    table = get_merged_metadata_table(spark, output_dir)
    if not table.layers:
        original = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
        check_schemas(train_metadata=original)
        initial_rows = (
            original.select(*METADATA_SCHEMA.names)
            .replace(float("nan"), None, subset=NUMERIC_COLUMNS)
            .withColumns(
                {
                    name: F.lit(None).cast(MERGED_METADATA_SCHEMA[name].dataType)
                    for name in PROVENANCE_COLUMNS
                }
            )
            .withColumn("action", F.lit("kept"))
        )
        table.load(initial_rows, original.count(), f"{run}/original")

    existing = narrowed(table.read(), latest, ["image_id"])
    changes = (
        latest.join(
            existing.select("image_id", delivery.alias("stored_delivery"), "action"),
            "image_id",
            "left",
        )
        .filter(
            F.col("action").isNull() | (F.col("delivery") > F.col("stored_delivery"))
        )
        .withColumn(
            "action",
            F.when(F.col("action").isin("kept", "updated"), "updated").otherwise(
                "inserted"
            ),
        )
        .select("record.*", "delivery.*", "action")
    )
    table.upsert(changes, run)
    commit(run, table)
    return table.read().select(
        "image_id",
        "action",
        "patient_id",
        "target",
        "clin_size_long_diam_mm",
        "file_name",
    )


def oof_write_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert per-fold scores into one out-of-fold table and return a row for every training lesion and model.

    Writes the table returned by ``get_merged_scores_table``; scores with no matching metadata go to ``quarantine``.
    Rerun with the same ``output_dir`` to merge more folds incrementally; only changed rows are written.
    Ingested writes are logged in ``oof_writes`` so that replayed writes are not double-counted.
    """
    run = new_run_folder(spark, output_dir)
    scores = spark.read.parquet(f"{data_dir}/oof_scores.parquet")
    lesions = spark.read.parquet(f"{data_dir}/train_metadata.parquet").select(
        "image_id", "target"
    )

    writes = (
        scores.select(*OOF_WRITES_SCHEMA.names)
        .replace(float("nan"), None, subset=["oof_preds"])
        .distinct()
    )
    scored_ids = scores.select("image_id").distinct()
    unmatched_ids = scored_ids.join(lesions, "image_id", "left_anti").withColumn(
        "unknown", F.lit(True)
    )
    flagged_writes = skew_safe_join(
        writes, unmatched_ids, ["image_id"], spread_by=["model", "written_at"]
    ).checkpoint()
    flagged_writes.filter(F.col("unknown")).drop("unknown").write.parquet(
        f"{run}/quarantine"
    )
    valid_writes = flagged_writes.filter(F.col("unknown").isNull()).drop("unknown")

    table = get_merged_scores_table(spark, output_dir)
    log = MergedTable(
        spark, output_dir, "oof_writes", OOF_WRITES_SCHEMA, [*table.keys, "written_at"]
    )
    new_writes = valid_writes.join(
        narrowed(log.read(), valid_writes, ["model"]), log.keys, "left_anti"
    ).checkpoint()
    existing = narrowed(table.read(), new_writes, ["model"]).join(
        new_writes.select(*table.keys).distinct(), table.keys
    )
    changes = (
        existing.unionByName(new_writes.withColumn("writes", F.lit(1)))
        .groupBy(*table.keys)
        .agg(
            *(F.max_by(name, "written_at").alias(name) for name in OOF_VALUE_COLUMNS),
            F.sum("writes").alias("writes"),
        )
    )
    log.upsert(new_writes, run)
    table.upsert(changes, run)
    commit(run, log, table)

    merged_scores = table.read()
    models = model_names(scores.select("model").union(merged_scores.select("model")))
    return (
        lesions.withColumn("model", F.explode(F.lit(models).cast("array<string>")))
        .join(merged_scores, ["model", "image_id"], "left")
        .fillna({"writes": 0})
        .select(
            "model",
            "image_id",
            "target",
            "fold",
            "oof_preds",
            "model_filename",
            "writes",
        )
    )
