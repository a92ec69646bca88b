"""Exact substring deduplication of a corpus, using suffix arrays built by Lyndon grouping.

A *window* is any ``length`` consecutive bytes of a text. A byte is removed if it lies in a window that occurs more
than once. A global suffix array would require shuffling every suffix, so the suffixes are first partitioned such that
identical windows are co-located:

1. A window's *anchor* is its minimizer: the short substring with the lowest hash, which depends only on the window.
   Consecutive windows with the same anchor form a *piece*, and all pieces with equal anchors form a *family*.
2. Single-piece families contain no duplicates and are dropped. For the rest, each distinct piece is fetched once,
   along with its occurrence count.
3. Whole families are packed into bounded-size blocks, and a suffix array per block finds the repeated windows.
   Oversized families are first split into smaller ones, without losing any matches.

Pieces are identified by 128 bits of their SHA-256 digest. All other hashes of pieces are used only for partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.operators.joins import skew_safe_join
from foldwright.session import SHUFFLE_CLEANUP_CONF, overridden
from foldwright.sources.storage import ensure_checkpoint_dir, new_run_folder

PASSAGE_BYTES = 400
SYMBOL_BYTES = 8
DIGEST_BYTES = 16

BLOCK_BYTES = 2**18
# Families with more distinct pieces are split recursively, dividing the cell width by CELL_SHRINK_FACTOR each time.
MAX_FAMILY = 1_024
CELL_SHRINK_FACTOR = 8

WINDOWS_PER_SLICE = 2**15
PIECES_PER_BATCH = 20_000

# A piece is `size` bytes at offset `start` in the text identified by `owner`. `anchor` is an offset within the piece.
PIECES_SCHEMA = "owner binary, start bigint, size bigint, anchor bigint, family bigint, digest binary"


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group by longest Lyndon prefix (Baier, 2016) and its previous smaller suffix.

    A group's ID is its first slot in the suffix array; the empty suffix is listed last and has slot 0. Groups are
    initialized by first symbol and processed in descending order. Each member then points to the nearest preceding
    suffix in a smaller group, or to -1. That suffix's prefix is extended by the member's, so it moves to the upper
    end of its own group, ranking higher the more members point to it.
    """
    _, ranks, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    group = [*(np.cumsum(counts) - counts + 1)[ranks].tolist(), 0]
    sizes = np.bincount(group, minlength=len(group)).tolist()
    prev_smaller = [-1] * len(group)
    members = defaultdict(list)
    for suffix, slot in enumerate(group):
        members[slot].append(suffix)

    for slot in range(len(symbols), 0, -1):
        if not sizes[slot]:
            continue
        pointer_counts = {}
        for suffix in members.pop(slot):
            # Skip stale entries for suffixes that have moved to another group.
            if group[suffix] == slot:
                smaller = suffix - 1
                while group[smaller] >= slot:
                    smaller = prev_smaller[smaller]
                prev_smaller[suffix] = smaller
                pointer_counts[smaller] = pointer_counts.get(smaller, 0) + 1
        pointer_counts.pop(-1, None)

        moves = {}
        for suffix, count in pointer_counts.items():
            moves.setdefault((-count, group[suffix]), []).append(suffix)
        for (_, old_group), moved in sorted(moves.items()):
            sizes[old_group] -= len(moved)
            new_group = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = len(moved), moved
            for suffix in moved:
                group[suffix] = new_group
    return group, prev_smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of ``symbols`` in lexicographic order.

    Members of a Lyndon group are ordered by the suffixes that follow their common prefix, so a single scan of the
    partially built array is enough: the prefixes that end just before the current suffix lie on one pointer chain,
    and each takes the next free slot of its group. No symbol renaming or recursion is needed.
    """
    group, prev_smaller = lyndon_groups(symbols)
    order = [len(symbols)] * len(group)
    next_free = list(range(len(group)))
    for next_suffix in order:
        suffix = next_suffix - 1
        while slot := group[suffix]:
            order[next_free[slot]], group[suffix] = suffix, 0
            next_free[slot] += 1
            suffix = prev_smaller[suffix]
    return np.array(order[1:], np.int64)


def _lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of each suffix in ``order`` and its predecessor (Kasai et al., 2001)."""
    predecessors = np.full(len(order), len(order))
    predecessors[order[1:]] = order[:-1]
    text = [*symbols.tolist(), None]
    lengths = []
    lcp = 0
    for suffix, predecessor in enumerate(predecessors.tolist()):
        while text[suffix + lcp] == text[predecessor + lcp]:
            lcp += 1
        lengths.append(lcp)
        lcp -= lcp > 0

    symbol_lcp = np.array(lengths)[order]
    padded = np.append(symbols, np.uint64(0))
    mismatch_bits = (
        padded[order + symbol_lcp] ^ padded[predecessors[order] + symbol_lcp]
    )
    return SYMBOL_BYTES * symbol_lcp + sum(
        mismatch_bits < 256**n_bytes for n_bytes in range(1, SYMBOL_BYTES)
    )


def find_repeated_windows(
    pieces: Sequence[bytes], anchors: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Return the spans covered by runs of repeated windows in a block, as three rows: piece index, start and end.

    Identical windows have the same anchor offset. Pieces are therefore padded to align every anchor to an eight-byte
    symbol, and only one suffix per symbol is sorted. A window then consists of the trailing bytes of one symbol and a
    prefix of the next suffix. Suffixes that share that prefix are adjacent in the suffix array, so only the trailing
    bytes remain to be compared.
    """
    sizes = np.array([len(piece) for piece in pieces])
    padding = -anchors % SYMBOL_BYTES
    padded_sizes = -(-(padding + sizes) // SYMBOL_BYTES) * SYMBOL_BYTES
    offsets = np.cumsum(padded_sizes) - padded_sizes + padding
    text = bytearray(padded_sizes.sum())
    weights = np.zeros(padded_sizes.sum() + SYMBOL_BYTES, np.int64)
    for piece, offset, count in zip(pieces, offsets.tolist(), copies.tolist()):
        text[offset : offset + len(piece)] = piece
        weights[offset : offset + len(piece) - length + 1] = count

    symbols = np.frombuffer(text, ">u8").astype(np.uint64)
    order = suffix_array(symbols)
    lcp = _lcp_array(symbols, order)
    is_repeated = np.zeros(len(weights), bool)
    for shift in range(SYMBOL_BYTES):
        slots = np.flatnonzero(weights[SYMBOL_BYTES * order - shift])
        starts = SYMBOL_BYTES * order[slots] - shift
        run_ids = np.cumsum(lcp < length - shift)[slots]
        _, prefix_ids = np.unique(
            symbols[order[slots] - 1] % np.uint64(256**shift), return_inverse=True
        )
        _, window_ids = np.unique(
            run_ids * len(slots) + prefix_ids, return_inverse=True
        )
        is_repeated[starts] = np.bincount(window_ids, weights[starts])[window_ids] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    piece = np.searchsorted(offsets, run_starts, side="right") - 1
    return np.array(
        [piece, run_starts - offsets[piece], run_ends + length - 1 - offsets[piece]]
    )


def _anchor_bytes(length: int) -> int:
    """Return the anchor size, a power of two near ``length / 5``.

    Longer anchors produce fewer chance matches, while shorter anchors produce fewer pieces.
    """
    return SYMBOL_BYTES << (length // 64).bit_length()


def split_anchored_pieces(text: bytes, length: int) -> Iterator[tuple]:
    """Split a text into ``PIECES_SCHEMA`` rows, without ``owner``, so that each window is in exactly one piece."""
    anchor_bytes = _anchor_bytes(length)
    n_candidates = length - anchor_bytes + 1
    offset_bits = np.uint64((WINDOWS_PER_SLICE + length).bit_length())
    for chunk_start in range(0, len(text) - length + 1, WINDOWS_PER_SLICE):
        chunk = text[chunk_start : chunk_start + WINDOWS_PER_SLICE + length - 1]
        hashes = np.ndarray(
            len(chunk) - SYMBOL_BYTES + 1, "<u8", chunk, strides=1
        ) * np.uint64(0x9E3779B97F4A7C15)
        width = SYMBOL_BYTES
        while width < anchor_bytes:
            hashes ^= hashes >> np.uint64(29)
            hashes = hashes[:-width] * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
            width = 2 * width

        # Pack the offset into the low bits so the sliding minimum carries its position and ties go to the leftmost.
        minima = hashes >> offset_bits << offset_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
        anchors = minima[starts] % (np.uint64(1) << offset_bits)
        families = hashes[anchors].view(np.int64).tolist()
        for start, end, anchor, family in zip(
            starts, [*starts[1:], len(minima)], anchors.tolist(), families
        ):
            piece = chunk[start : end + length - 1]
            yield chunk_start + start, len(piece), anchor - start, family, sha256(
                piece
            ).digest()[:DIGEST_BYTES]


def _split_texts(texts: DataFrame, length: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["owner"].to_pylist(), batch["content"])
            pieces = (
                (owner, *piece)
                for owner, text in rows
                for piece in split_anchored_pieces(text.as_py(), length)
            )
            while chunk := list(islice(pieces, PIECES_PER_BATCH)):
                yield pa.record_batch(
                    dict(
                        zip(
                            ("owner", "start", "size", "anchor", "family", "digest"),
                            zip(*chunk),
                        )
                    )
                )

    return texts.mapInArrow(split_batches, PIECES_SCHEMA).withColumn("copies", F.lit(1))


def _subdivide_pieces(pieces: DataFrame, length: int, cell_width: int) -> DataFrame:
    """Split fetched pieces by bucketing their windows into cells of ``cell_width`` anchor offsets.

    All windows in a cell cover the same ``length - cell_width + 1`` bytes around the anchor, which are hashed into the
    new family key. This separates a passage shared by many documents from its varying context. With a cell width of
    1, each family is a single distinct window.
    """
    anchor = F.col("anchor")
    content = F.col("content")
    cell_start = F.col("cell") * cell_width
    last_window = F.length(content) - length
    first = F.greatest(anchor - cell_start - cell_width + 1, F.lit(0))
    last = F.least(anchor - cell_start, last_window)
    size = last - first + length

    def slice_content(start: Column, n_bytes: Column) -> Column:
        return content.substr((start + 1).cast("int"), n_bytes.cast("int"))

    cells = F.sequence(
        F.floor((anchor - last_window) / cell_width), F.floor(anchor / cell_width)
    )
    return pieces.withColumn("cell", F.explode(cells)).select(
        "owner",
        first.alias("start"),
        size.alias("size"),
        (anchor - first).alias("anchor"),
        F.xxhash64(
            "family",
            "cell",
            slice_content(anchor - cell_start, F.lit(length - cell_width + 1)),
        ).alias("family"),
        F.unhex(
            F.sha2(slice_content(first, size), 256).substr(1, 2 * DIGEST_BYTES)
        ).alias("digest"),
        "copies",
    )


def _find_repeated_spans(
    texts: DataFrame, pieces: DataFrame, length: int, cell_width: int, max_family: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` of spans that together cover all repeated windows in ``pieces``."""
    # The row ID salts the joins below, even for identical pieces. Checkpoint to keep it stable across retries.
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    shared = (
        pieces.groupBy("family")
        .agg((F.sum("copies") > 1).alias("shared"))
        .filter(F.col("shared"))
    )
    candidates = (
        skew_safe_join(pieces, shared, ["family"], spread_by=["row"])
        .filter(F.col("shared"))
        .checkpoint()
    )

    deduped = (
        candidates.groupBy("family", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("owner", "start", "size", "anchor")).alias("first"),
        )
        .select("family", "digest", "copies", "first.*")
        .checkpoint()
    )
    oversized_families = (
        deduped.groupBy("family")
        .count()
        .filter((F.col("count") > max_family) & F.lit(cell_width > 0))
    )
    content = (
        F.col("content")
        .substr((F.col("start") + 1).cast("int"), F.col("size").cast("int"))
        .alias("content")
    )
    fetched = (
        texts.join(
            skew_safe_join(
                deduped, oversized_families, ["family"], spread_by=["digest"]
            ),
            "owner",
        )
        .select(
            F.col("digest").alias("owner"),
            content,
            "family",
            "anchor",
            "copies",
            F.isnull("count").alias("fits"),
        )
        .checkpoint()
    )
    total_bytes, all_fit = fetched.agg(
        F.sum(F.length("content")), F.bool_and("fits")
    ).first()

    def search_block(block: pa.Table) -> pa.Table:
        anchors = block["anchor"].to_numpy()
        copies = block["copies"].to_numpy()
        piece_idx, start, end = find_repeated_windows(
            block["content"].to_pylist(), anchors, copies, length
        )
        return pa.table(
            {"owner": block["owner"].take(piece_idx), "start": start, "end": end}
        )

    spans = (
        fetched.filter(F.col("fits"))
        .withColumn(
            "block",
            F.pmod(F.xxhash64("family"), F.lit((total_bytes or 0) // BLOCK_BYTES + 1)),
        )
        .groupBy("block")
        .applyInArrow(search_block, "owner binary, start bigint, end bigint")
    )
    if all_fit is False:
        oversized = fetched.filter(~F.col("fits"))
        subpieces = _subdivide_pieces(oversized, length, cell_width)
        piece_texts = oversized.select("owner", "content")
        spans = spans.union(
            _find_repeated_spans(
                piece_texts,
                subpieces,
                length,
                cell_width // CELL_SHRINK_FACTOR,
                max_family,
            )
        )

    start = F.col("start")
    return (
        skew_safe_join(
            candidates,
            spans.toDF("digest", "low", "high"),
            ["digest"],
            spread_by=["row"],
        )
        .filter(F.col("low").isNotNull())
        .select(
            "owner",
            (start + F.col("low")).alias("start"),
            (start + F.col("high")).alias("end"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per ``owner``."""
    owner_window = Window.partitionBy("owner").orderBy("start", "end")
    after_gap = F.col("start") > F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", after_gap)
        .withColumn("span_no", F.count_if("after_gap").over(owner_window))
        .groupBy("owner", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, max_family: int = MAX_FAMILY
) -> DataFrame:
    """Remove every ``length``-byte substring of ``text`` that occurs more than once, within or across documents.

    Adds or replaces two columns: ``removed``, the maximal spans as zero-based, end-exclusive UTF-8 byte offsets, and
    ``kept``, the remaining bytes, which may begin or end mid-character. All occurrences are removed, including the
    first. Null text is treated as empty, duplicate rows count as repeats, ``doc_id`` may be null or non-unique, and
    empty input gives empty output. All rows and other columns are preserved. ``max_family`` bounds task memory and
    does not affect the result.
    """
    if length < SYMBOL_BYTES or max_family < 1:
        raise ValueError(
            f"length must be at least {SYMBOL_BYTES} and max_family at least 1"
        )
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Rows with the same ID and text have the same spans removed, so they can share a join key.
    owner = F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text")))).alias(
        "owner"
    )
    content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
    texts = docs.filter(F.octet_length("text") >= length).select(owner, content)

    cell_width = 1
    while cell_width * CELL_SHRINK_FACTOR <= length - _anchor_bytes(length):
        cell_width *= CELL_SHRINK_FACTOR
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        pieces = _split_texts(texts, length)
        spans = _find_repeated_spans(
            texts.dropDuplicates(["owner"]), pieces, length, cell_width, max_family
        )
        merged_spans = _merge_spans(spans).checkpoint()

    @F.arrow_udf("binary")
    def remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
        cleaned = contents.to_pylist()
        for i, row_spans in enumerate(removed.to_pylist()):
            bounds = [
                0,
                *(offset for span in row_spans for offset in span.values()),
                None,
            ]
            cleaned[i] = b"".join(
                cleaned[i][start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        return pa.array(cleaned, pa.binary())

    return (
        docs.select(owner, F.struct("*").alias("row"))
        .join(merged_spans, "owner", "left")
        .select(
            F.col("row")
            .withField("removed", F.coalesce("removed", F.array()))
            .alias("row")
        )
        .select("row.*")
        .withColumn("kept", remove_spans(content, "removed"))
    )


def deduplicate_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = PASSAGE_BYTES,
) -> DataFrame:
    """Remove all repeated passages of at least ``length`` bytes and return per-document removal metrics.

    If ``output_dir`` is set, the documents are written there as ``documents``, with the cleaned text and the
    ``removed`` spans. Partially removed characters become U+FFFD in that text.
    """
    cleaned = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), length
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    metrics = {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - F.length("kept"),
        "n_spans": F.size("removed").cast("bigint"),
        "kept_sha256": F.sha2("kept", 256),
    }
    cleaned = cleaned.withColumns(metrics)
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/documents"
        text = F.make_valid_utf8(F.col("kept").cast("string"))
        cleaned.withColumns(
            {"text": text, "n_chars": F.length(text).cast("bigint")}
        ).drop("kept").write.parquet(path)
        cleaned = spark.read.parquet(path)
    return cleaned.select("doc_id", *metrics, "removed")
