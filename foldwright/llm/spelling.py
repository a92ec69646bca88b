"""Group rare spelling variants under a frequent word at edit distance 1.

Two distinct words are at edit distance 1 if and only if a common prefix and suffix cover all but one code point of one
word and all but at most one of the other. A trie of the words assigns an integer node ID to every prefix, and a trie
of the reversed words does the same for every suffix (Amir et al., 2000). Neighbouring words therefore share a pair of
node IDs as a grouping key. Matching needs no string comparison, string hashing or candidate verification.
"""

from collections.abc import Iterator
from itertools import chain, count, islice, pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from foldwright.operators.joins import skew_safe_join
from foldwright.session import SHUFFLE_CLEANUP_CONF, overridden
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 7, 2, 10.0

# Number of trie node IDs reserved for each range partition of the sorted words.
NODES_PER_RANGE = 2**40

# Gap between a word's prefix and suffix nodes: empty, one code point, or one that repeats the preceding code point.
NOTHING, SKIPPED, DOUBLED = range(3)


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` Latin-1 letters, lowercasing only A-Z.

    Null or empty text yields no words. Duplicate rows are not deduplicated.
    """
    token = F.col("run")
    tokens = F.explode(
        F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    ).alias("run")
    word = F.when(
        token.rlike("[A-Z]"), F.translate(token, ascii_uppercase, ascii_lowercase)
    ).otherwise(token)
    return docs.select("doc_id", tokens).select("doc_id", word.alias("word"))


def _common_prefix_length(left: str, right: str) -> int:
    for length, (left_char, right_char) in enumerate(zip(left, right)):
        if left_char != right_char:
            return length
    return min(len(left), len(right))


def number_trie_nodes(words: DataFrame, spelling: Column, name: str) -> DataFrame:
    """Add column ``name`` with the trie node IDs along each row's unique ``spelling``, starting at the root.

    Each path ends at the last node shared with another word, since deeper nodes cannot match. Sorted words traverse
    the trie depth-first, so each range partition is numbered in a single scan. Any node shared across partitions lies
    on the path of some partition's first word, so these boundary words, one per shuffle partition, are numbered first.
    """
    partitioned = (
        words.withColumn("spelling", spelling)
        .repartitionByRange("spelling")
        .sortWithinPartitions("spelling")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    boundaries = {}
    node_ids = count(1)
    word = ""
    path = [0]
    for range_id, first_word in sorted(
        partitioned.groupBy("range").agg(F.min("spelling")).collect()
    ):
        prefix_length = _common_prefix_length(word, first_word)
        word = first_word
        path = [
            *path[: prefix_length + 1],
            *islice(node_ids, len(first_word) - prefix_length),
        ]
        boundaries[range_id] = word, path
    next_boundaries = dict(zip(boundaries, [*list(boundaries.values())[1:], ("", [0])]))

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_ids = None
        for batch, next_batch in pairwise(chain(batches, [None])):
            if local_ids is None:
                partition_id = batch["range"][0].as_py()
                (_, shared_path), (boundary, boundary_path) = (
                    boundaries[partition_id],
                    next_boundaries[partition_id],
                )
                local_ids = count((partition_id + 1) * NODES_PER_RANGE)
            lookahead = (
                boundary if next_batch is None else next_batch["spelling"][0].as_py()
            )
            paths = []
            for current_word, next_word in pairwise(
                [*batch["spelling"].to_pylist(), lookahead]
            ):
                n_shared = _common_prefix_length(current_word, next_word) + 1
                nodes = max(
                    shared_path,
                    boundary_path[: _common_prefix_length(current_word, boundary) + 1],
                    key=len,
                )
                paths.append(
                    [*nodes, *islice(local_ids, max(n_shared - len(nodes), 0))]
                )
                shared_path = paths[-1][:n_shared]
            yield batch.drop_columns(["spelling", "range"]).append_column(
                name, pa.array(paths, pa.list_(pa.int64()))
            )

    return partitioned.mapInArrow(
        assign_node_ids,
        StructType([*words.schema, StructField(name, ArrayType(LongType()))]),
    )


def _build_node_pair_index(words: DataFrame) -> DataFrame:
    """Index each word's ``word_no`` and ``n`` by every ``prefix`` and ``suffix`` node pair that may match."""
    with_prefixes = number_trie_nodes(words, F.col("word"), "prefixes").checkpoint()
    with_affixes = number_trie_nodes(with_prefixes, F.reverse("word"), "suffixes")
    letters = F.col("letters")
    position = F.col("place")
    skip = F.col("skip")
    is_doubled = F.get(letters, position) == F.get(letters, position - 1)
    return (
        with_affixes.withColumn("letters", F.split("word", ""))
        .select(
            "word_no",
            "n",
            letters,
            "suffixes",
            F.posexplode("prefixes").alias("place", "prefix"),
        )
        .withColumn("skip", F.explode(F.lit([0, 1])))
        .select(
            "prefix",
            F.get("suffixes", F.size(letters) - position - skip).alias("suffix"),
            F.when(skip == 0, NOTHING)
            .when(is_doubled, DOUBLED)
            .otherwise(SKIPPED)
            .alias("between"),
            "word_no",
            "n",
        )
        .filter(F.col("suffix").isNotNull())
    )


def find_similar_words(words: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and best match (``best_no``, ``best_n``) per ``word_no`` with neighbours.

    The best match is the most frequent of the word and its neighbours, with ties broken by lowest ``word_no``. Words
    that share a node pair are all at edit distance 1, and each group has at most the alphabet size plus one members.
    Neighbours are counted per group without generating pairs. Deleting either of two adjacent equal letters gives the
    same word, so only the first deletion is counted.
    """
    gap_type = F.col("between")
    pair_window = Window.partitionBy("prefix", "suffix")
    group_size = F.col("members")
    n_shorter = F.count_if(gap_type == NOTHING).over(pair_window)
    n_neighbours = (
        F.when(gap_type == NOTHING, F.count_if(gap_type == SKIPPED).over(pair_window))
        .when(gap_type == SKIPPED, group_size - 1)
        .otherwise(group_size - 1 - n_shorter)
    )
    best_match = F.min(F.struct((-F.col("n")).alias("rarity"), "word_no")).over(
        pair_window
    )
    return (
        _build_node_pair_index(words)
        .withColumn("members", F.count("*").over(pair_window))
        .filter(group_size > 1)
        .select("word_no", n_neighbours.alias("near"), best_match.alias("best"))
        .groupBy("word_no")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
        .select(
            "word_no",
            "n_near",
            F.col("best.word_no").alias("best_no"),
            (-F.col("best.rarity")).alias("best_n"),
        )
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``word``'s ``form`` chain by pointer jumping, doubling the hops on each iteration."""
    chains = forms.withColumn("root", F.col("form")).checkpoint()
    while True:
        pointers = chains.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        next_hops = pointers.join(
            chains.select("root").distinct(), "root", "left_semi"
        ).checkpoint()
        if next_hops.isEmpty():
            return chains
        joined = skew_safe_join(chains, next_hops, ["root"], spread_by=["word"])
        chains = (
            joined.withColumn("root", F.coalesce("further", "root"))
            .drop("further")
            .checkpoint()
        )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` counts its neighbours: words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbour (ties broken by code point order), provided it is
    at least ``ratio`` times as frequent, and ``form_n`` is its frequency. ``root`` is the end of the ``form`` chain,
    or the word itself if it has no form. There is no maximum word length. Null words and other columns are ignored,
    and empty input gives empty output.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "ratio must exceed 1, so that forms make no cycle, and min_length must be positive"
        )
    spark = occurrences.sparkSession
    ensure_checkpoint_dir(spark)
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        # IDs increase in word order. Checkpoint to keep them stable across retries.
        words = (
            occurrences.groupBy(F.make_valid_utf8("word").alias("word"))
            .agg(F.count("*").alias("n"))
            .filter((F.col("n") >= min_count) & (F.length("word") >= min_length))
            .orderBy("word")
            .withColumn("word_no", F.monotonically_increasing_id())
            .checkpoint()
        )
        stats = (
            words.join(find_similar_words(words), "word_no", "left")
            .fillna({"n_near": 0})
            .checkpoint()
        )

        has_form = (F.col("best_n") >= ratio * F.col("n")).eqNullSafe(True)
        frequent = words.filter(F.col("n") >= ratio * min_count).select(
            "word_no", "word", "n"
        )
        corrected = _resolve_root_forms(
            stats.filter(has_form).join(
                frequent.toDF("best_no", "form", "form_n"), "best_no"
            )
        )
    uncorrected = stats.filter(~has_form).withColumn("root", F.col("word"))
    grouped = corrected.unionByName(uncorrected, allowMissingColumns=True)
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")


def find_spelling_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
) -> DataFrame:
    """Return the corpus vocabulary, mapping each word to a much more frequent spelling at edit distance 1, if any.

    If ``output_dir`` is set, the result is written there as ``spellings``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    spellings = group_spellings(
        extract_words(documents, min_length), min_length, min_count, ratio
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/spellings"
        spellings.write.parquet(path)
        return spark.read.parquet(path)
    return spellings
