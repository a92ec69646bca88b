"""Detect toxic spans and score documents with a word-level linear-chain conditional random field (CRF).

The CRF has two tags, clean and toxic, and is trained on labelled tokens. When only document-level labels exist,
``label_tokens`` first infers token labels from them. Training uses bounded samples; scoring reads every word of every
document and never shuffles.
"""

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm import limit_arrow_batch_size
from foldwright.operators.joins import skew_safe_join
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

TOXICITY_THRESHOLD = 0.7
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A cue (word or stem) is offensive if its log-likelihood ratio against the base rate exceeds CUE_EVIDENCE.
# CUE_PRECISION is the assumed probability that an occurrence of an offensive cue is in a toxic document.
CUE_PRECISION = 0.95
CUE_EVIDENCE = math.log(2_000)
CUE_STEM_LENGTHS = (4, 5, 6)

# Token features are hashes of the word, its prefixes of these lengths, its three-letter suffix and its two neighbours.
FEATURE_PREFIX_LENGTHS = (3, 4, 5, 6)
FEATURE_BITS = 20
WINDOW_TOKENS = 32
WINDOWS_PER_STEP = 256
EPOCHS, MIN_STEPS = 3, 400
# Texts are tagged in slices of about this many bytes. A single text is never split across slices.
SLICE_BYTES = 2**18

TOXICITY_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("peaks", pa.list_(pa.float64())),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [
                        ("start", pa.int32()),
                        ("end", pa.int32()),
                        ("probability", pa.float64()),
                    ]
                )
            ),
        ),
    ]
)


@dataclass(frozen=True)
class TrainingLimits:
    """Sample size limits for training. They do not affect scoring, which covers every document in full."""

    max_documents: int = 20_000
    """Maximum number of labelled documents, sampled by a hash of their id."""
    max_windows: int = 20_000
    """Approximate maximum number of token windows per class (with and without a toxic token)."""


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF, plus the logistic regression weights that map a document's top marginals to its score."""

    emission: np.ndarray
    """Weight of each hashed feature for the toxic tag."""
    transition: np.ndarray
    """Transition weights from clean, toxic and start-of-text (rows) to clean and toxic (columns)."""
    peak_weights: Sequence[float] = (8.0, 0.0, 0.0)
    bias: float = -4.0


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts: text index, code point offsets, first-token flag and hashed features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    opens_text: np.ndarray
    features: np.ndarray


def _tokenize(texts: Sequence[str]) -> TokenBatch:
    """Split texts into lowercase alphanumeric tokens and hash their features without allocating per-token strings."""
    code_points = np.frombuffer(
        f"{' '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lowercase_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    chars = lowercase_table[code_points]
    start, end = np.flatnonzero(np.diff(chars > 0, prepend=False)).reshape(-1, 2).T
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_index = np.searchsorted(text_offsets, start, side="right") - 1
    is_first_token = np.diff(text_index, prepend=-1) > 0

    # Prefix sums of char * base ** position give the polynomial hash of any substring with one subtraction.
    base = 0x9E3779B97F4A7C15
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(chars * np.cumprod(np.full(len(chars), base, np.uint64))),
    )
    inverse_powers = np.cumprod(np.full(len(chars), pow(base, -1, 2**64), np.uint64))
    spans = [(start, end), (np.maximum(start, end - 3), end)]
    spans += [
        (start, np.minimum(end, start + length)) for length in FEATURE_PREFIX_LENGTHS
    ]
    hashes = [
        (prefix_sums[high] - prefix_sums[low]) * inverse_powers[low]
        for low, high in spans
    ]
    hashes += [
        np.roll(hashes[0], 1) * ~is_first_token,
        np.roll(hashes[0] * ~is_first_token, -1),
    ]
    features = [
        values * np.uint64(pow(0xBF58476D1CE4E5B9, feature_index + 1, 2**64))
        >> np.uint64(64 - FEATURE_BITS)
        for feature_index, values in enumerate(hashes)
    ]
    return TokenBatch(
        text_index,
        start - text_offsets[text_index],
        end - text_offsets[text_index],
        is_first_token,
        np.array(features).view(np.int64),
    )


def _pass_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised message after each 2 x 2 matrix ``potentials[:, :, i]``, starting from a uniform message.

    Uses a parallel prefix scan: multiply adjacent matrices in pairs, then recurse on the half-length chain. This is
    equivalent to the sequential recurrence but needs only a few vectorised operations, even for long texts.
    """
    messages = np.empty(potentials.shape[1:])
    messages[:, :1] = potentials[:, :, :1].sum(axis=0)
    if potentials.shape[2] > 1:
        left = potentials[:, :, :-1:2]
        right = potentials[:, :, 1::2]
        rest = potentials[:, :, 2::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        messages[:, 1::2] = pair_messages = _pass_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        messages[:, 2::2] = (
            pair_messages[0, : rest.shape[2]] * rest[0]
            + pair_messages[1, : rest.shape[2]] * rest[1]
        )
    return messages / messages.sum(axis=0)


def forward_backward(
    emission_scores: np.ndarray, is_first_token: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Compute marginals ``[previous tag, tag, token]`` for concatenated sequences from toxic-tag emission scores."""
    # Both rows of the potential are equal at a text's first token, so messages do not leak between texts.
    potentials = np.where(
        is_first_token, np.exp(transition[2:, :, None]), np.exp(transition[:2, :, None])
    )
    potentials[:, 1] *= np.exp(emission_scores.clip(-50, 50))
    forward, backward = np.ones((2, 2, len(emission_scores)))
    forward[:, 1:] = _pass_messages(potentials[:, :, :-1])
    backward[:, :-1] = _pass_messages(potentials[:, :, :0:-1].swapaxes(0, 1))[:, ::-1]
    marginals = forward[:, None] * potentials * backward
    return marginals / marginals.sum(axis=(0, 1))


def label_tokens(labelled_df: DataFrame) -> DataFrame:
    """Derive ``tokens`` and boolean ``tags`` from documents with ``text`` and a boolean ``toxic`` label.

    A token is tagged if its document is toxic and its word or stem is an offensive cue. Evidence for a cue is based
    on its number of distinct left or right neighbours in toxic documents, whichever is smaller, so near-duplicate
    documents do not cause harmless words to be flagged. Every occurrence in a clean document is negative evidence.
    Cues stay in a DataFrame, so their number is not limited. Rows with a null text or label are dropped.
    """

    def extract_cues(word: Column) -> list[Column]:
        return [
            F.concat(word, F.lit(" ")),
            *(F.when(F.length(word) > n, word.substr(1, n)) for n in CUE_STEM_LENGTHS),
        ]

    ensure_checkpoint_dir(labelled_df.sparkSession)
    is_toxic, tokens = F.col("toxic"), F.col("tokens")
    tokenized_df = labelled_df.filter(
        is_toxic.isNotNull() & F.col("text").isNotNull()
    ).select(
        is_toxic,
        F.xxhash64("text").alias("key"),
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("tokens"),
    )
    toxic_bytes = F.sum(F.octet_length("text") * is_toxic.cast("int"))
    base_rate = (
        labelled_df.agg(
            F.try_divide(toxic_bytes, F.sum(F.octet_length("text")))
        ).first()[0]
        or 0
    )
    base_rate = min(max(base_rate, 0.01), 0.9)

    neighbours = [F.hash(F.get(tokens, F.col("place") + offset)) for offset in (-1, 1)]
    positive_evidence_df = (
        tokenized_df.filter(is_toxic)
        .select(tokens, F.posexplode_outer(tokens).alias("place", "word"))
        .groupBy("word")
        .agg(
            (
                F.least(*map(F.count_distinct, neighbours))
                * math.log(CUE_PRECISION / base_rate)
            ).alias("evidence")
        )
        .checkpoint()
    )
    negative_evidence_df = (
        tokenized_df.filter(~is_toxic)
        .select(F.explode_outer(tokens).alias("word"))
        .groupBy("word")
        .agg(
            (F.count("*") * math.log((1 - CUE_PRECISION) / (1 - base_rate))).alias(
                "evidence"
            )
        )
    )
    exploded_cues = F.explode(
        F.array_compact(F.array(*extract_cues(F.col("word"))))
    ).alias("cue")
    offensive_cues_df = (
        positive_evidence_df.unionByName(negative_evidence_df)
        .select(exploded_cues, "evidence")
        .groupBy("cue")
        .agg((F.sum("evidence") > CUE_EVIDENCE).alias("offensive"))
        .filter(F.col("offensive"))
    )
    word_cues_df = skew_safe_join(
        positive_evidence_df.select("word", exploded_cues),
        offensive_cues_df,
        ["cue"],
        spread_by=["word"],
    )
    offensive_words_df = word_cues_df.filter(F.col("offensive")).drop("cue").distinct()

    doc_words_df = tokenized_df.filter(is_toxic).select(
        "key", F.explode_outer(F.array_distinct(tokens)).alias("word")
    )
    doc_offensive_words_df = (
        skew_safe_join(doc_words_df, offensive_words_df, ["word"], spread_by=["key"])
        .filter(F.col("offensive"))
        .groupBy("key")
        .agg(F.collect_set("word").alias("culprits"))
    )
    tags = F.transform(
        tokens, lambda word: F.array_contains("culprits", word).eqNullSafe(True)
    )
    tagged_df = (
        tokenized_df.filter(is_toxic)
        .join(doc_offensive_words_df, "key", "left")
        .select(tokens, tags.alias("tags"))
        .checkpoint()
    )
    return tagged_df.union(
        tokenized_df.filter(~is_toxic).select(
            tokens, F.array_repeat(F.lit(False), F.size(tokens))
        )
    )


def fit_crf(
    tagged: DataFrame,
    max_windows: int = TrainingLimits.max_windows,
    epochs: int = EPOCHS,
    min_steps: int = MIN_STEPS,
    learning_rate: float = 0.3,
    weight_decay: float = 0.02,
) -> Tagger:
    """Fit the CRF on rows of ``tokens`` and boolean ``tags``, using Adagrad on the conditional log-likelihood.

    Rows are split into windows of ``WINDOW_TOKENS``. About ``max_windows`` distinct windows per class (with and
    without a toxic token) are sampled by hash and put in pseudorandom order. At most ``2 * max_windows`` windows are
    collected to the driver. Each epoch covers the whole sample, and extra full epochs run if needed to reach
    ``min_steps``. Null tokens are treated as empty and null tags as clean.
    """
    window_start = F.col("window") * WINDOW_TOKENS + 1
    windows_df = (
        tagged.withColumn(
            "window",
            F.explode_outer(
                F.sequence(F.lit(0), F.floor(F.size("tokens") / WINDOW_TOKENS))
            ),
        )
        .select(
            *(
                F.slice(name, window_start.cast("int"), WINDOW_TOKENS).alias(name)
                for name in ("tokens", "tags")
            )
        )
        .withColumns(
            {
                "draw": F.xxhash64("tokens", "tags"),
                "toxic": F.array_max("tags").eqNullSafe(True),
            }
        )
    )
    # Count windows by the hash's top bits to find a cutoff bucket per class, so unsampled windows are never shuffled.
    bucket = F.shiftright("draw", 52)
    is_toxic = F.col("toxic")
    cutoff_buckets = {True: 0, False: 0}
    sample_counts = {True: 0, False: 0}
    for bucket_id, label, count in sorted(
        windows_df.groupBy(bucket, is_toxic).agg(F.count_distinct("draw")).collect()
    ):
        if sample_counts[label] < max_windows:
            cutoff_buckets[label], sample_counts[label] = (
                bucket_id,
                sample_counts[label] + count,
            )
    sampled_windows = (
        windows_df.filter(
            bucket
            <= F.when(is_toxic, cutoff_buckets[True]).otherwise(cutoff_buckets[False])
        )
        .dropDuplicates(["draw"])
        .orderBy(F.xxhash64("draw"))
        .limit(2 * max_windows)
        .dropna()
        .toArrow()
    )

    batches = []
    for offset in range(0, sampled_windows.num_rows, WINDOWS_PER_STEP):
        rows = sampled_windows.slice(offset, WINDOWS_PER_STEP).to_pylist()
        windows = [
            [(word or "", bool(tag)) for word, tag in zip(row["tokens"], row["tags"])]
            for row in rows
        ]
        windows = [window for window in windows if window]
        texts = [" ".join(word for word, _ in window) for window in windows]
        tokens = _tokenize(texts)
        word_tags = [pair for window in windows for pair in window]
        char_tags = np.repeat(
            [tag for _, tag in word_tags], [len(word) + 1 for word, _ in word_tags]
        ).astype(np.int8)
        tags = char_tags[
            np.cumsum([0, *(len(text) + 1 for text in texts)])[tokens.text]
            + tokens.start
        ]
        feature_ids, feature_indices = np.unique(tokens.features, return_inverse=True)
        batches.append(
            (
                feature_ids,
                feature_indices.reshape(tokens.features.shape).astype(np.int32),
                tokens.opens_text,
                tags,
            )
        )

    emission = np.zeros(2**FEATURE_BITS)
    transition = np.array([[0.0, -6.0]] * 3)
    emission_grad_sq = np.full_like(emission, 1e-2)
    transition_grad_sq = np.full_like(transition, 1e-2)
    for feature_ids, feature_indices, is_first_token, tags in batches * max(
        epochs, math.ceil(min_steps / max(len(batches), 1))
    ):
        marginals = forward_backward(
            emission[feature_ids][feature_indices].sum(axis=0),
            is_first_token,
            transition,
        )

        errors = np.tile(marginals[:, 1].sum(axis=0) - tags, len(feature_indices))
        gradient = (
            np.bincount(feature_indices.ravel(), errors, len(feature_ids))
            + weight_decay * emission[feature_ids]
        )
        emission_grad_sq[feature_ids] += gradient**2
        emission[feature_ids] -= (
            learning_rate * gradient / np.sqrt(emission_grad_sq[feature_ids])
        )

        expected = np.vstack(
            [
                marginals[:, :, ~is_first_token].sum(axis=2),
                marginals[:, :, is_first_token].sum(axis=(0, 2)),
            ]
        )
        observed = np.bincount(
            2 * np.where(is_first_token, 2, np.roll(tags, 1)) + tags, minlength=6
        ).reshape(3, 2)
        transition_grad_sq += (expected - observed) ** 2
        transition -= (
            learning_rate * (expected - observed) / np.sqrt(transition_grad_sq)
        )
    return Tagger(emission.astype(np.float32), transition)


def tag_toxicity(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace the ``toxicity`` struct, computed from the full ``text``, preserving rows and other columns.

    ``spans`` are runs of words with a toxic probability above 0.5, as zero-based, end-exclusive code point offsets.
    ``peaks`` are the top marginals, and ``score`` is a logistic regression over them; summing over all words would
    inflate the score of long harmless texts. A null text, or one without words, has no spans and is scored with
    all-zero peaks, giving at most 0.5 with a trained tagger. Invalid UTF-8 is treated as U+FFFD. Empty input returns
    an empty DataFrame.
    """
    emission_bc = docs_df.sparkSession.sparkContext.broadcast(tagger.emission)
    transition = tagger.transition
    peak_weights = np.array(tagger.peak_weights)
    bias = tagger.bias

    def tag_slice(texts: list[str]) -> pa.Array:
        tokens = _tokenize(texts)
        emission_scores = emission_bc.value[tokens.features].sum(
            axis=0, dtype=np.float64
        )
        toxic_probs = (
            forward_backward(emission_scores, tokens.opens_text, transition)[:, 1]
            .sum(axis=0)
            .round(9)
        )

        spans = [[] for _ in texts]
        for i in np.flatnonzero(toxic_probs > 0.5):
            doc_spans = spans[tokens.text[i]]
            start, _, peak = (
                doc_spans.pop()
                if doc_spans and toxic_probs[i - 1] > 0.5
                else (tokens.start[i], 0, 0.0)
            )
            doc_spans.append((start, tokens.end[i], max(peak, toxic_probs[i])))

        peaks = np.zeros((len(texts), len(peak_weights)))
        for row, doc_probs in zip(
            peaks,
            np.split(
                toxic_probs, np.searchsorted(tokens.text, np.arange(1, len(texts)))
            ),
        ):
            row[: len(doc_probs)] = np.sort(doc_probs)[: -len(row) - 1 : -1]
        scores = 1 / (1 + np.exp(-bias - (peaks * peak_weights).sum(axis=1)))
        return pa.array(list(zip(scores, peaks, spans)), TOXICITY_TYPE)

    @F.arrow_udf(
        "score double, peaks array<double>, spans array<struct<start: int, end: int, probability: double>>"
    )
    def tag(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [
                tag_slice(texts[start:end].to_pylist())
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    return docs_df.withColumn(
        "toxicity", tag(F.coalesce(F.make_valid_utf8("text"), F.lit("")))
    )


def train_tagger(
    docs_df: DataFrame,
    labels_df: DataFrame,
    bounds: TrainingLimits = TrainingLimits(),
    epochs: int = EPOCHS,
) -> Tagger:
    """Train a tagger on the documents that have a ``toxic`` label of 1 or 0 in ``labels_df``.

    Uses a sample limited by ``bounds``, with text as the only model input. Null labels and labels without a matching
    document are ignored. Identical texts are deduplicated, and conflicting labels resolve to toxic. If there are no
    toxic documents, the tagger flags nothing.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    sampled_labels_df = (
        labels_df.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bounds.max_documents)
    )
    labelled_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .checkpoint()
    )
    tagger = fit_crf(label_tokens(labelled_df), bounds.max_windows, epochs)

    # Fit ridge logistic regression on the peaks with Newton's method. Collects only a few values per sampled document.
    rows = sorted(
        tag_toxicity(labelled_df, tagger).select("toxicity.peaks", "toxic").collect()
    )
    features = np.array([[*row.peaks, 1.0] for row in rows]).reshape(
        -1, len(tagger.peak_weights) + 1
    )
    weights = np.zeros(features.shape[1])
    targets = np.array([row.toxic for row in rows])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + 0.1 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + 0.1 * weights
        )
    # Cap the bias at 0 so text without offensive words is not classified as toxic, even if most labels are toxic.
    return replace(tagger, peak_weights=tuple(weights[:-1]), bias=min(weights[-1], 0.0))


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: TrainingLimits = TrainingLimits(),
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train on two thirds of the labels, then return the toxicity score and toxic spans of every document.

    ``held_out`` flags the third of the ids excluded from training, and is null when ``doc_id`` is null. If
    ``output_dir`` is set, the scores are written to a ``toxicity`` dataset under it.
    """
    limit_arrow_batch_size(spark)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    tagger = train_tagger(docs_df, labels_df.filter(~is_held_out), bounds, epochs)

    scores_df = tag_toxicity(docs_df, tagger).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/toxicity"
        scores_df.write.parquet(path)
        return spark.read.parquet(path)
    return scores_df
