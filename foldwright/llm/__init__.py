"""Jobs that prepare a text corpus for training a language model. Nothing else in the package depends on them."""

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit. Spark's default is 64 MB.

    A worker uses several times the batch size in memory. This is the only setting that jobs do not restore, because
    it must still apply when the caller materializes the result. It does not affect the output.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH_BYTES)
