"""Build a training stream from raw documents: toxicity filtering, near-deduplication, source mixing and tokenization.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. Mixing adds ``mix_slot`` and ``mix_offset``; sort the final table by them to get the
training stream. See each operator for how it handles null, empty and duplicate rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.cli import SETTINGS
from foldwright.llm import (
    duplicates,
    layout,
    limit_arrow_batch_size,
    tokenization,
    toxicity,
)
from foldwright.sources.storage import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the span tagger on the labelled documents in ``sf_dir`` and drop toxic rows. Empty texts are kept."""
    limit_arrow_batch_size(spark)
    training_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tagger = toxicity.train_tagger(
        training_docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    tagged_df = toxicity.tag_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), tagger
    )
    return tagged_df.filter(
        F.col("toxicity.score") < toxicity.TOXICITY_THRESHOLD
    ).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. All null and empty texts share one group."""
    limit_arrow_batch_size(spark)
    return duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per position in the source mix. Documents appear once or twice; empty ones are dropped."""
    return layout.apply_mix_plan(
        docs, layout.plan_source_mix(docs, weights=(3, 1, 2), volume=1.5, max_repeats=2)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as BPE token ids, with digests of the ids and of the decoded text."""
    limit_arrow_batch_size(spark)
    return tokenization.bpe_round_trip(
        docs, carry=[name for name in layout.MIX_ORDER if name in docs.columns]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``. Each output is written under its stage name and read back by the next stage."""
    run_dir = new_run_folder(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    with SparkSession.builder.appName("corpus pipeline").config(
        map=SETTINGS
    ).getOrCreate() as session:
        run_pipeline(session, *sys.argv[1:]).drop("token_ids").show()
