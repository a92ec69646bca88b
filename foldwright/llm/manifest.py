"""Merkle manifest for a corpus: a root digest covering all documents and a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the source subroots. A node is the SHA-256 of
the hex digests of ``arity`` consecutive child nodes; the last node of a level may have as few as one child.

Trees are stored in *blocks*, which are aligned subtrees of bounded height, so no source is too large for a task.
The roots of one *tier* of blocks are the leaves of the next. A block is a single array of digests in van Emde Boas
order (Prokop, 1999). It stores no pointers: ``veb_address`` computes node positions for both writes and reads.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.operators.ordering import running_totals
from foldwright.sources.storage import (
    ensure_checkpoint_dir,
    find_latest_run,
    new_run_folder,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BLOCK_HEIGHT = 7
MAX_BLOCK_LEAVES = 2**16
DIGEST_BYTES, DIGEST_DIGITS = 32, 64
NODE_DTYPE = np.dtype((np.void, DIGEST_BYTES))

# One entry per level, from the leaf up: the concatenated sibling digests to the left and right of the path.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row. Fields are length-prefixed, or '-' if null, so their boundaries are unambiguous."""
    string_cols = (F.col(name).cast("string") for name in fields)
    prefixed_cols = (
        F.concat(F.octet_length(column).cast("string"), F.lit(":"), column)
        for column in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(column, F.lit("-")) for column in prefixed_cols)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest root only if neither was altered."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def _tree_size(levels: int, arity: int) -> int:
    return (arity**levels - 1) // (arity - 1)


def veb_address(levels: int, depth: int, index: np.ndarray, arity: int) -> np.ndarray:
    """Return the van Emde Boas positions of the nodes at ``index`` and ``depth`` in a full tree of ``levels`` levels.

    The tree is split at half its height. The upper half is stored first, followed by each lower subtree, all laid out
    recursively. A path therefore touches few cache lines or pages, regardless of their size.
    """
    address = np.zeros_like(index)
    while levels > 1:
        upper_levels = levels // 2
        if depth < upper_levels:
            levels = upper_levels
        else:
            levels = levels - upper_levels
            depth = depth - upper_levels
            subtree, index = np.divmod(index, arity**depth)
            address += _tree_size(upper_levels, arity) + subtree * _tree_size(
                levels, arity
            )
    return address


def build_block(leaves: bytes, height: int, arity: int) -> bytes:
    """Build and serialize the subtree over the concatenated ``leaves``, root first. Missing nodes are zero-filled."""
    nodes = np.zeros(_tree_size(height + 1, arity), NODE_DTYPE)
    addresses = veb_address(
        height + 1, height, np.arange(len(leaves) // DIGEST_BYTES), arity
    )
    nodes[addresses] = np.frombuffer(leaves, NODE_DTYPE)
    for depth in reversed(range(height)):
        children_hex, stride = (
            nodes[addresses].tobytes().hex().encode(),
            arity * DIGEST_DIGITS,
        )
        parents = [
            sha256(children_hex[start : start + stride]).digest()
            for start in range(0, len(children_hex), stride)
        ]
        addresses = veb_address(height + 1, depth, np.arange(len(parents)), arity)
        nodes[addresses] = np.frombuffer(b"".join(parents), NODE_DTYPE)
    return nodes.tobytes()


def read_siblings(
    block: bytes, size: int, height: int, slots: np.ndarray, arity: int
) -> list[list[dict]]:
    """Return the ``PROOF_SCHEMA`` steps from each leaf in ``slots`` to the root of a block with ``size`` leaves."""
    nodes = np.frombuffer(block, NODE_DTYPE)
    paths = [[] for _ in slots]
    for depth in range(height, 0, -1):
        parents, child_indices = np.divmod(slots, arity)
        siblings_hex = (
            nodes[
                veb_address(
                    height + 1,
                    depth,
                    parents[:, None] * arity + np.arange(arity),
                    arity,
                )
            ]
            .tobytes()
            .hex()
        )
        group_starts = np.arange(len(slots)) * arity
        offsets = DIGEST_DIGITS * np.array(
            [
                group_starts,
                group_starts + child_indices,
                group_starts + np.minimum(size - parents * arity, arity),
            ]
        )
        for path, start, node_start, end in zip(paths, *offsets.tolist()):
            path.append(
                {
                    "before": siblings_hex[start:node_start],
                    "after": siblings_hex[node_start + DIGEST_DIGITS : end],
                }
            )
        slots, size = parents, -(-size // arity)
    return paths


def _block_key(capacity: int) -> Column:
    """Return the key of the block containing ``position`` in a ``source`` tree, as a struct for null-safe joins."""
    return F.struct(
        "source", F.expr(f"position div {capacity}").alias("position")
    ).alias("key")


def _write_trees(
    entries_df: DataFrame, folder: str, arity: int, height: int
) -> tuple[int, DataFrame]:
    """Write one tree per ``source``, tier by tier, from the ``digest`` at each ``position`` less than its ``width``.

    Returns the number of tiers and a DataFrame with one root entry per tree. A tree's top block has the minimum
    required height. A tree that completes before the others is carried through later tiers as a single node.
    """

    @F.arrow_udf("binary")
    def build_blocks(leaves: pa.Array, heights: pa.Array) -> pa.Array:
        blocks = zip(leaves.to_pylist(), heights.to_pylist())
        return pa.array([build_block(*block, arity) for block in blocks], pa.binary())

    capacity, width = arity**height, F.col("width")
    max_width = entries_df.agg(F.max(width)).first()[0] or 1
    num_tiers = 0
    while num_tiers == 0 or capacity**num_tiers < max_width:
        path = f"{folder}/tier_{num_tiers}"
        digests = F.col("digests")
        required_height = sum(
            (width > arity**level).cast("int") for level in range(height)
        )
        (
            entries_df.groupBy(_block_key(capacity), width)
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "digest")))
                .getField("digest")
                .alias("digests")
            )
            .withColumns({"size": F.size(digests), "height": required_height})
            .withColumn(
                "nodes", build_blocks(F.unhex(F.array_join(digests, "")), "height")
            )
            .drop("digests")
            .write.parquet(path)
        )
        entries_df = entries_df.sparkSession.read.parquet(path).select(
            "key.*",
            F.ceil(width / capacity).alias("width"),
            F.lower(F.hex(F.substring("nodes", 1, DIGEST_BYTES))).alias("digest"),
        )
        num_tiers += 1
    return num_tiers, entries_df


class Manifest:
    """A stored manifest, exposing its ``root`` (None if empty), ``leaves`` and ``sources``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.head = spark.read.parquet(f"{folder}/head").first()
        self.root = self.head.root
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        self.sources = spark.read.parquet(f"{folder}/sources")

    def prove(self, leaves_df: DataFrame) -> DataFrame:
        """Add or replace ``subroot`` and the inclusion ``proof`` for a duplicate-free subset of ``self.leaves``.

        Only blocks on the requested paths are decoded, and a shared path is read once for all leaves below it.
        """
        null_source = F.lit(None).cast("string").alias("source")
        root_position = F.lit(0).cast("bigint").alias("position")
        source_keys_df = leaves_df.select(
            F.struct("source", root_position).alias("key")
        ).distinct()
        sources_df = (
            self.sources.withColumn("key", F.struct("source", root_position))
            .join(source_keys_df, "key", "left_semi")
            .select(null_source, "position", F.struct("key", "subroot").alias("row"))
        )
        source_proofs_df = self._paths(
            "top_tree", range(self.head.top_tiers), sources_df
        ).select(F.col("row.key").alias("row"), "row.subroot", "proof")
        requests_df = leaves_df.drop("subroot", "proof").select(
            "source", "position", F.struct("*").alias("row")
        )
        proofs_df = self._paths(
            "source_trees", range(self.head.source_tiers), requests_df, source_proofs_df
        )
        return proofs_df.select("row.*", "subroot", "proof")

    def _paths(
        self,
        trees: str,
        tiers: range,
        requests_df: DataFrame,
        parent_proofs_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``row`` and proof for each requested ``source`` and ``position``, appending any parent proof."""
        arity = self.head.arity
        capacity = self.head.arity**self.head.block_height
        blocks_df = (
            requests_df.groupBy(_block_key(capacity))
            .agg(
                F.collect_list(
                    F.struct((F.col("position") % capacity).alias("slot"), "row")
                ).alias("requests")
            )
            .join(
                self.spark.read.parquet(f"{self.folder}/{trees}/tier_{tiers[0]}"), "key"
            )
        )
        if tiers[1:]:
            parent_requests_df = (
                requests_df.select(_block_key(capacity))
                .distinct()
                .select("key.*", F.col("key").alias("row"))
            )
            parent_proofs_df = self._paths(
                trees, tiers[1:], parent_requests_df, parent_proofs_df
            )
        if parent_proofs_df is None:
            blocks_df = blocks_df.withColumns(
                {
                    "subroot": F.lit(self.root).cast("string"),
                    "proof": F.array().cast(PROOF_SCHEMA),
                }
            )
        else:
            blocks_df = blocks_df.join(
                parent_proofs_df.withColumnRenamed("row", "key"), "key"
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for requests, block in zip(
                    batch["requests"], batch.drop_columns(["requests"]).to_pylist()
                ):
                    slots, rows = requests.values.flatten()
                    paths = read_siblings(
                        block["nodes"],
                        block["size"],
                        block["height"],
                        slots.to_numpy(),
                        arity,
                    )
                    proofs = pa.array(
                        [path + block["proof"] for path in paths], batch["proof"].type
                    )
                    yield pa.record_batch(
                        {
                            "row": rows,
                            "subroot": [block["subroot"]] * len(rows),
                            "proof": proofs,
                        }
                    )

        schema = StructType(
            [
                requests_df.schema["row"],
                *blocks_df.select("subroot", "proof").schema.toNullable(),
            ]
        )
        return blocks_df.mapInArrow(read_blocks, schema)


def write_manifest(
    rows: DataFrame, folder: str, arity: int = ARITY, block_height: int = BLOCK_HEIGHT
) -> Manifest:
    """Write a manifest for rows with ``source``, ``doc_id`` and ``leaf`` (their ``leaf_digest``) columns.

    Leaves within a source are sorted by id, nulls first, then by digest; each duplicate row gets its own leaf. Sources
    are sorted bytewise, nulls first. A single leaf is its own subroot, and a single subroot is the root. Empty input
    has no root. Rows are written with all their columns plus their ``position`` within the source, which replaces any
    existing column of that name. ``block_height`` affects only the storage layout, not the digests.
    """
    if arity < 2 or block_height < 1 or arity**block_height > MAX_BLOCK_LEAVES:
        raise ValueError(
            f"need arity >= 2, block_height >= 1 and at most {MAX_BLOCK_LEAVES} leaves per block"
        )
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # The serial number breaks ties between duplicate rows. Checkpointing keeps it stable across retries.
    packed_df = rows.select(
        "source",
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("serial"),
    )
    ranked_df = running_totals(
        packed_df.checkpoint(), ["row.doc_id", "row.leaf", "serial"], by=["source"]
    ).checkpoint()
    position = F.col("rows_before").alias("position")
    width = F.col("rows_total").alias("width")
    leaves_df = ranked_df.select(
        F.col("row").withField("position", position).alias("row")
    ).select("row.*")
    leaves_df.write.parquet(f"{folder}/leaves")

    entries_df = ranked_df.select(
        "source", position, width, F.col("row.leaf").alias("digest")
    )
    source_tiers, subroots_df = _write_trees(
        entries_df, f"{folder}/source_trees", arity, block_height
    )
    sources_df = running_totals(subroots_df, ["source"]).select(
        "source", position, width, F.col("digest").alias("subroot")
    )
    sources_df.write.parquet(f"{folder}/sources")

    entries_df = spark.read.parquet(f"{folder}/sources").withColumnRenamed(
        "subroot", "digest"
    )
    top_entries_df = entries_df.withColumn("source", F.lit(None).cast("string"))
    top_tiers, root_df = _write_trees(
        top_entries_df, f"{folder}/top_tree", arity, block_height
    )
    tree_metadata = {
        "arity": arity,
        "block_height": block_height,
        "source_tiers": source_tiers,
        "top_tiers": top_tiers,
    }
    head_df = root_df.agg(
        F.max("digest").alias("root"),
        *(F.lit(value).alias(name) for name, value in tree_metadata.items()),
    )
    head_df.write.parquet(f"{folder}/head")
    return Manifest(spark, folder)


def build_document_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arity: int = ARITY,
) -> DataFrame:
    """Write the Merkle manifest for all documents and return each source's subroot along with the root.

    Writes ``leaves``, ``source_trees``, ``sources``, ``top_tree`` and finally ``head``. No text is shuffled.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    leaves_df = docs_df.select("doc_id", "source", leaf_digest().alias("leaf"))
    manifest = write_manifest(leaves_df, new_run_folder(spark, output_dir), arity)
    return manifest.sources.select(
        "source", "subroot", F.lit(manifest.root).cast("string").alias("root")
    )


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """Verify documents against the ``build_document_manifest`` output in ``manifest_dir``, or a trusted ``root``.

    Returns one row per distinct document on either side, with its counts in the data (``found``) and the manifest
    (``listed``). Its ``status`` is 'unlisted' (new or modified), 'unproven' (its proof does not reproduce the root),
    'missing', 'miscounted' or 'verified'.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, find_latest_run(spark, manifest_dir, "head"))
    found_count = F.col("found")
    listed_count = F.col("listed")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "leaf", leaf_digest()
    )
    counts_df = (
        docs_df.select("doc_id", "source", "leaf")
        .unionByName(
            manifest.leaves.select("doc_id", "source", "leaf", "position"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "source", "leaf")
        .agg(
            F.count_if(F.isnull("position")).alias("found"),
            F.count("position").alias("listed"),
            F.min("position").alias("position"),
        )
        .checkpoint()
    )
    status = (
        F.when(listed_count == 0, "unlisted")
        .when(
            compute_root_from_proof(F.col("leaf"), F.col("proof"))
            != (root or manifest.root),
            "unproven",
        )
        .when(found_count == 0, "missing")
        .when(found_count != listed_count, "miscounted")
        .otherwise("verified")
    )
    proofs_df = manifest.prove(counts_df.filter(listed_count > 0)).unionByName(
        counts_df.filter(listed_count == 0), allowMissingColumns=True
    )
    return proofs_df.select(
        "doc_id", "source", "leaf", found_count, listed_count, status.alias("status")
    )
