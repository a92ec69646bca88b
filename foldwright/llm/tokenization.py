"""Tokenize documents and count tokens using automata compiled from a pretrained tokenizer's vocabulary.

Each automaton is compiled once and broadcast; its size depends only on the vocabulary. Documents are processed
within their input partitions, so these jobs never shuffle.
"""

import json
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm import limit_arrow_batch_size
from foldwright.sources.storage import new_run_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern for byte-level BPE. Merges never cross these word boundaries.
BPE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16.0. The tokenizers library treats them as symbols.
NEWER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = (
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in NEWER_LETTERS.split()
)
_NEWER_LETTER_PATTERN = f"[{''.join(_NEWER_RANGES)}]"
_UNICODE_16_WORD_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}",
    lambda match: f"[{match[0]}--{_NEWER_LETTER_PATTERN}]",
    BPE_WORD_PATTERN,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# WordPiece treats each Unicode punctuation mark and each ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORDPIECE_WORD_PATTERN = rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+"
CONTINUATION_PREFIX = "##"
WORD_START, WORD_INSIDE, NO_NODE = 0, 1, -1

CACHED_WORDS, LONGEST_CACHED_WORD = 2**18, 32


class _WordCache(dict):
    """Memoize ``compute``. To bound memory, only short words are cached and the cache is cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        result = self.compute(word)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = result
        return result


def read_bpe(
    tokenizer_path: str,
) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Read the token ids, ordered merges and special tokens from a byte-level BPE ``tokenizer.json``.

    Raises ``ValueError`` if the file sets an unsupported option that would change the ids, such as a normalizer.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_bytes = {
        name: bytes(map(BYTE_OF_SYMBOL.get, name))
        for name in model["vocab"]
        if name not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
    return (
        {token: model["vocab"][name] for name, token in token_bytes.items()},
        merges,
        special_tokens,
    )


def compile_merges(
    merges: Sequence[tuple[bytes, bytes]],
) -> dict[bytes, tuple[int, array]]:
    """Compile merges into a deterministic automaton that accepts exactly the token sequences BPE can produce.

    Starts from a single state with a self-loop for every byte, then applies each merge ``left + right`` (Berglund,
    Martens and van der Merwe, 2024): wherever ``left`` can be followed by ``right``, an arc is added for the merged
    token, and ``left`` is redirected to a copy of its target state without the ``right`` arc.

    All arcs for a token share one target state, so the result maps each token to its transition table column and
    that state. A state is a table row, stored as the sorted bounds of the column ranges that have *no* arc. A merged
    token's columns are allocated from its left token's range, so it gets an arc in exactly the states that have one
    for the left token, without updating any rows.
    """
    widths: dict[bytes, int] = {}
    for left, right in reversed(merges):
        widths[left] = widths.get(left, 1) + widths.get(left + right, 1)

    start_state = array("H" if len(merges) + 256 < 2**16 else "I")
    columns = {}
    range_ends = {}
    targets = {}
    next_column = 0
    for token in (bytes([byte]) for byte in range(256)):
        columns[token], targets[token] = next_column, start_state
        range_ends[token] = next_column = next_column + widths.get(token, 1)

    for left, right in merges:
        merged = left + right
        if merged in columns or left not in columns or right not in columns:
            raise ValueError(
                f"the merge of {left!r} and {right!r} repeats a token or precedes one of its parts"
            )
        low, high = columns[right], range_ends[right]
        range_ends[merged] = range_ends[left]
        columns[merged] = range_ends[left] = range_ends[left] - widths.get(merged, 1)
        # Earlier merges may have made this pair unreachable, in which case the merged token gets no arc.
        if (
            left in targets
            and right in targets
            and bisect_right(targets[left], low) % 2 == 0
        ):
            targets[merged], row = targets[right], targets[left]
            low_index, high_index = bisect_left(row, low), bisect_right(row, high)
            bounds = [
                bound
                for bound, index in ((low, low_index), (high, high_index))
                if index % 2 == 0
            ]
            targets[left] = (
                row[:low_index] + array(row.typecode, bounds) + row[high_index:]
            )
    return {token: (columns[token], state) for token, state in targets.items()}


def _arcs_by_prefix(
    automaton: dict[bytes, tuple[int, array]], ids: dict[bytes, int]
) -> dict[bytes, tuple]:
    """Map each token prefix to its longest matching arc: (id, length, column, target state, next shorter arc)."""
    arcs: dict[bytes, tuple] = {}
    for prefix in sorted(
        {token[:end] for token in automaton for end in range(1, len(token) + 1)}
    ):
        fallback = arcs.get(prefix[:-1])
        arcs[prefix] = (
            (ids[prefix], len(prefix), *automaton[prefix], fallback)
            if prefix in automaton
            else fallback
        )
    return arcs


def _encode_word(arcs: dict[bytes, tuple], word: str) -> bytes:
    """Encode ``word`` as packed 32-bit token ids by finding its unique path through the automaton.

    Tries the longest arc first and backtracks. Each prefix has only one path, so no position is reached twice and
    the search runs in linear time.
    """
    data = word.encode()
    path, pos, size = [], 0, len(data)
    while pos < size:
        end = pos + 1
        while end < size and data[pos : end + 1] in arcs:
            end += 1
        arc = arcs[data[pos:end]]
        while path and bisect_right(path[-1][3], arc[2]) % 2:
            while arc[4] is None:
                arc = path.pop()
                pos -= arc[1]
            arc = arc[4]
        path.append(arc)
        pos += arc[1]
    return array("i", [arc[0] for arc in path]).tobytes()


def _select_pretokenizer(texts: pa.Array) -> Callable[[str], list[str]]:
    """Return a Unicode 16.0 pre-tokenizer, using the faster default pattern if ``texts`` has no newer letters."""
    has_newer_letters = pc.any(
        pc.match_substring_regex(texts, _NEWER_LETTER_PATTERN)
    ).as_py()
    # Python workers are single-threaded, so releasing the GIL for every match would only add overhead.
    return partial(
        regex.compile(
            _UNICODE_16_WORD_PATTERN if has_newer_letters else BPE_WORD_PATTERN
        ).findall,
        concurrent=False,
    )


def _encode_texts(
    arcs: dict[bytes, tuple],
    special_tokens: dict[str, int],
    batches: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    """Yield the token ids for each batch of texts, splitting on special tokens first and then into words.

    Consecutive duplicate texts, such as the repeated documents in a data mix, are encoded only once.
    """
    special_pattern = (
        "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special_tokens = regex.compile(f"({special_pattern})").split
    encode_word = _WordCache(partial(_encode_word, arcs)).__getitem__
    for texts in batches:
        pretokenize, encoded = _select_pretokenizer(texts), []
        for text, duplicates in groupby(text.as_py() or "" for text in texts):
            packed_ids = (
                (
                    array("i", [special_tokens[part]])
                    if index % 2
                    else b"".join(map(encode_word, pretokenize(part)))
                )
                for index, part in enumerate(split_on_special_tokens(text))
            )
            ids = np.frombuffer(b"".join(packed_ids), np.int32)
            encoded += [ids for _ in duplicates]
        yield pa.array(encoded, pa.list_(pa.int32()))


def _arc_labels(ids: dict[bytes, int], special_tokens: dict[str, int]) -> pa.Array:
    """Build a lookup array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    labels_by_id = {token_id: token for token, token_id in ids.items()} | {
        i: name.encode() for name, i in special_tokens.items()
    }
    return pa.array(
        [labels_by_id.get(token_id, b"") for token_id in range(max(labels_by_id) + 2)]
    )


def _decode_token_ids(labels: pa.Array, token_ids: pa.Array) -> pa.Array:
    """Decode each list of token ids by concatenating the corresponding bytes from ``labels``."""
    unknown_id = len(labels) - 1
    flat_ids = token_ids.values.fill_null(unknown_id).to_numpy()
    token_bytes = labels.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(token_ids.offsets, token_bytes), b""
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)


def bpe_encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``token_ids`` with the BPE encoding of the full ``text``, preserving rows and other columns.

    Null or empty text yields an empty array, and invalid UTF-8 is treated as U+FFFD. Special tokens that appear in
    the text map to their ids, but none are inserted. Empty input returns an empty DataFrame.
    """
    ids, merges, special_tokens = read_bpe(tokenizer_path)
    arcs_bc = docs_df.sparkSession.sparkContext.broadcast(
        _arcs_by_prefix(compile_merges(merges), ids)
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_texts(arcs_bc.value, special_tokens, batches)

    return docs_df.withColumn("token_ids", encode(F.make_valid_utf8("text")))


def bpe_decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the UTF-8 text decoded from ``token_ids``.

    A null array decodes to null. Null and unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    ids, _, special_tokens = read_bpe(tokenizer_path)
    labels_bc = encoded_df.sparkSession.sparkContext.broadcast(
        _arc_labels(ids, special_tokens)
    )

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(labels_bc.value, token_ids)

    return encoded_df.withColumn(
        "decoded", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


def bpe_round_trip(
    docs_df: DataFrame, tokenizer_path: str | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Encode and decode each row's text, returning ``doc_id``, ``n_tokens``, two checksums and ``token_ids``.

    Equivalent to ``bpe_encode`` followed by ``bpe_decode``, but uses one Python worker per task instead of two.
    The checksums are SHA-256 digests of the comma-separated ids and of the decoded text. The tokenizer defaults to
    ``$TOKENIZER_DIR/byte_bpe_50k.json``. Columns listed in ``carry`` are passed through unchanged.
    """
    ids, merges, special_tokens = read_bpe(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    arcs_bc = docs_df.sparkSession.sparkContext.broadcast(
        _arcs_by_prefix(compile_merges(merges), ids)
    )
    labels_bc = docs_df.sparkSession.sparkContext.broadcast(
        _arc_labels(ids, special_tokens)
    )

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in _encode_texts(arcs_bc.value, special_tokens, batches):
            yield pa.StructArray.from_arrays(
                [token_ids, _decode_token_ids(labels_bc.value, token_ids)],
                ["token_ids", "decoded"],
            )

    return docs_df.select(
        "doc_id", *carry, encode_and_decode(F.make_valid_utf8("text")).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.concat_ws(",", F.col("trip.token_ids").cast("array<string>")), 256
        ).alias("ids_sha256"),
        F.sha2(F.make_valid_utf8(F.col("trip.decoded").cast("string")), 256).alias(
            "decoded_sha256"
        ),
        "trip.token_ids",
        *carry,
    )


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return checksums of the ids and decoded text.

    If ``output_dir`` is set, the token ids are written to a ``tokens`` dataset under it.
    """
    limit_arrow_batch_size(spark)
    tokens_df = bpe_round_trip(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/tokens"
        tokens_df.write.parquet(path)
        tokens_df = spark.read.parquet(path)
    return tokens_df.drop("token_ids")


def read_word_pieces(vocabulary_path: str) -> list[str]:
    """Read a WordPiece vocabulary from ``vocab.txt`` or ``tokenizer.json``. Continuation pieces start with ``##``.

    Byte-level BPE vocabularies are converted: tokens with a leading space become word-initial pieces, other tokens
    become continuation pieces, and single characters become both. Tokens containing a partial character are dropped.
    """
    content = Path(vocabulary_path).read_text(encoding="utf-8")
    if not vocabulary_path.endswith(".json"):
        return [line for line in content.split("\n") if line]
    model = json.loads(content)["model"]
    if model["type"] == "WordPiece":
        return list(model["vocab"])

    pieces = set()
    for token in read_bpe(vocabulary_path)[0]:
        piece = token.decode(errors="replace").removeprefix(" ")
        if "\ufffd" not in piece and regex.fullmatch(WORDPIECE_WORD_PATTERN, piece):
            if token.startswith(b" ") or len(piece) == 1:
                pieces.add(piece)
            if not token.startswith(b" ") or len(piece) == 1:
                pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces)


def compile_word_pieces(
    pieces: Iterable[str],
) -> tuple[list[dict[str, int]], list[int], list[int]]:
    """Build a WordPiece trie and return each node's edges, failure link and failure pop count.

    When no edge matches, greedy matching pops the longest pieces off the consumed input until the remaining suffix
    is a prefix of a continuation piece. The failure link points to that suffix's node (Song et al., 2021). Only the
    number of popped pieces is stored.
    """
    edges: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = WORD_INSIDE if is_continuation else WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in edges[node]:
                edges[node][character] = len(edges)
                edges.append({})
            node = edges[node][character]
        terminal_nodes.add(node)

    failure = [NO_NODE] * len(edges)
    pops = [0] * len(edges)
    bfs_queue = [WORD_START, WORD_INSIDE]
    for parent in bfs_queue:
        for character, node in edges[parent].items():
            bfs_queue.append(node)
            if node in terminal_nodes:
                failure[node], pops[node] = WORD_INSIDE, 1
                continue
            suffix_node = failure[parent]
            pop_count = pops[parent]
            while suffix_node != NO_NODE and character not in edges[suffix_node]:
                suffix_node, pop_count = (
                    failure[suffix_node],
                    pop_count + pops[suffix_node],
                )
            if suffix_node != NO_NODE:
                failure[node], pops[node] = edges[suffix_node][character], pop_count
    return edges, failure, pops


def _count_pieces(
    edges: list[dict[str, int]], failure: list[int], pops: list[int], word: str
) -> int:
    """Count the greedy longest-match pieces in ``word`` in a single pass. Return 0 if matching fails."""
    node, count = WORD_START, 0
    for character in word:
        while character not in edges[node]:
            node, count = failure[node], count + pops[node]
            if node == NO_NODE:
                return 0
        node = edges[node][character]
    while node != WORD_INSIDE:
        node, count = failure[node], count + pops[node]
        if node == NO_NODE:
            return 0
    return count


def count_word_pieces(docs_df: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown`` for the full ``text``, preserving all rows.

    Words are split on whitespace and punctuation, are case-sensitive and have no length limit. A word that greedy
    matching cannot tokenize counts as one unknown token. Null or empty text yields zero counts, and invalid UTF-8 is
    treated as U+FFFD. Empty input returns an empty DataFrame.
    """
    automaton_bc = docs_df.sparkSession.sparkContext.broadcast(
        compile_word_pieces(pieces)
    )

    @F.arrow_udf("array<bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = _WordCache(
            partial(_count_pieces, *automaton_bc.value)
        ).__getitem__
        pretokenize = regex.compile(WORDPIECE_WORD_PATTERN).findall
        for texts in batches:
            totals = []
            for text in texts:
                piece_counts = list(map(count_pieces, pretokenize(text.as_py() or "")))
                n_unknown = piece_counts.count(0)
                totals.append(
                    (len(piece_counts), sum(piece_counts) + n_unknown, n_unknown)
                )
            yield pa.array(totals, pa.list_(pa.int64()))

    counts = count(F.make_valid_utf8("text"))
    return docs_df.withColumns(
        {"n_words": counts[0], "n_tokens": counts[1], "n_unknown": counts[2]}
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in every document.

    The vocabulary defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. If ``output_dir`` is set, the counts are written
    to a ``token_counts`` dataset under it.
    """
    limit_arrow_batch_size(spark)
    pieces = read_word_pieces(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts_df = count_word_pieces(docs_df, pieces).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    if output_dir:
        path = f"{new_run_folder(spark, output_dir)}/token_counts"
        counts_df.write.parquet(path)
        return spark.read.parquet(path)
    return counts_df
