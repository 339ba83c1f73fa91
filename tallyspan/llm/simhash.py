"""Group near-duplicate texts by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints form the leaves of a binary trie, which is self-joined: node pairs are
traversed together and pruned once their accumulated Hamming distance exceeds the threshold.
Spark distributes the subtries, and each task traverses them in batches.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.batches import group_starts, rebatch_by_key
from tallyspan.operators.components import components_by_stars, union_sets
from tallyspan.sources.folders import require_checkpoint_dir

N_SALTS = 256
FINGERPRINT_BITS = 64
BIT_VALUES = np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64))
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLES_PER_STEP = 16_384
LEAVES_PER_WALK = 16_384
NODE_PAIRS_PER_STEP = 65_536


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def self_join_tries(
    leaves: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Self-join each trie and return, for each leaf, the lowest index in its connected component.

    ``starts`` holds each trie's offset in ``leaves``. Each trie must be sorted as unsigned
    integers, so that a node is a contiguous range of leaves and its children split that range on
    the next bit.
    """
    prefix_sums = np.zeros((FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for bit in range(FINGERPRINT_BITS):
        prefix_sums[bit, 1:] = np.cumsum((leaves >> np.uint64(bit)) & np.uint64(1))

    roots = np.arange(len(leaves))
    ends = np.append(starts[1:], len(leaves))
    # Traverse depth-first and in chunks to bound the number of node pairs in memory.
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.array([starts, ends, starts, ends, 0 * starts], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs

        # If both nodes hold a single leaf, compute the Hamming distance without descending further.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a = a_start[is_leaf_pair]
        b = b_start[is_leaf_pair]
        is_match = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
        union_sets(roots, a[is_match], b[is_match])

        a_start, a_end, b_start, b_end, distances = pairs[:, ~is_leaf_pair]
        cum_ones = prefix_sums[bit]
        a_bounds = a_start, a_end - cum_ones[a_end] + cum_ones[a_start], a_end
        b_bounds = b_start, b_end - cum_ones[b_end] + cum_ones[b_start], b_end
        children = []
        for i, j in [(0, 0), (0, 1), (1, 0), (1, 1)]:
            child = np.array(
                [*a_bounds[i : i + 2], *b_bounds[j : j + 2], distances + (i != j)]
            )
            is_valid = (
                (child[0] < child[1]) & (child[2] < child[3]) & (child[0] <= child[2])
            )
            children.append(child[:, is_valid & (child[4] <= max_distance)])
        pairs = np.concatenate(children, axis=1)
        for offset in range(0, pairs.shape[1], NODE_PAIRS_PER_STEP):
            stack.append((bit - 1, pairs[:, offset : offset + NODE_PAIRS_PER_STEP]))
    return roots


def link_fingerprints(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Build edges ``(a, b)`` connecting the ``node`` values of similar, distinct fingerprints.

    By the pigeonhole principle, fingerprints within ``max_distance`` match exactly on at least one
    of ``max_distance + 1`` bit blocks. Each block therefore gets a trie with that block as its
    prefix, and only nodes with the same prefix are compared. Subtries larger than ``max_leaves``
    are split recursively on their remaining bits, which bounds group size without losing matches.
    """
    n_blocks = max_distance + 1
    masks = {0}
    pending = leaves.select("node", "fingerprint", F.lit(0).cast("long").alias("mask"))
    subtries = None
    while True:
        # The number of masks is bounded by the parameters alone: at most 1,024 with the defaults.
        mask_map_args = []
        for mask in masks:
            free_bits = BIT_VALUES[BIT_VALUES & mask == 0]
            child_masks = [
                mask + free_bits[block::n_blocks].sum() for block in range(n_blocks)
            ]
            mask_map_args += [F.lit(mask).cast("long"), F.lit(np.array(child_masks))]
        bucketed = pending.select(
            "node",
            "fingerprint",
            F.explode(F.create_map(mask_map_args)[F.col("mask")]).alias("mask"),
        ).withColumn("path", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized = (
            bucketed.groupBy("mask", "path")
            .count()
            .filter(F.col("count") > max_leaves)
            .checkpoint()
        )
        masks = {row.mask for row in oversized.select("mask").distinct().collect()}
        bounded = (
            bucketed.join(oversized, ["mask", "path"], "left_anti")
            if masks
            else bucketed
        )
        subtries = bounded if subtries is None else subtries.unionByName(bounded)
        if not masks:
            break
        pending = (
            bucketed.join(oversized, ["mask", "path"], "left_semi")
            .distinct()
            .checkpoint()
        )

    def join_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtrie", LEAVES_PER_WALK):
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            roots = self_join_tries(
                fingerprints, group_starts(batch["subtrie"]), max_distance
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            nodes = batch["node"].combine_chunks()
            yield pa.record_batch(
                {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
            )

    schema = leaves.select(F.col("node").alias("a"), F.col("node").alias("b")).schema
    return (
        subtries.select(
            F.concat_ws(":", "mask", "path").alias("subtrie"), "fingerprint", "node"
        )
        .repartition("subtrie")
        .distinct()
        .sortWithinPartitions("subtrie", F.col("fingerprint") < 0, "fingerprint")
        .mapInArrow(join_subtries, schema)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = 32_768,
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, kept`` for each row of ``docs``.

    The fingerprint covers all shingles of the text, with A-Z lowercased. Fingerprints match if
    their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags its row. Fingerprints are deduplicated before the join,
    so exact duplicates add little cost.

    A text shorter than ``shingle_words`` words is a single shingle. Null and blank texts get
    fingerprint 0 and are matched normally. Rows with a null id are matched too, but
    ``component_id`` is null only if all ids in the component are null. Rows that share an id are
    matched on their own texts, and duplicate rows get the same result. Texts are never truncated,
    and other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or max_distance < 0 or max_leaves < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and 1 <= 2 ** max_distance <= max_leaves"
        )
    require_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    hashed_docs = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash_udf(F.coalesce("text", F.lit("")).cast("binary")).alias(
                "fingerprint"
            ),
        )
        .checkpoint()
        .withColumn(
            "row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        )
        .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(N_SALTS)))
    )
    # Use each fingerprint's minimum row as its node id, so a component's root is the row to keep.
    leaves = (
        hashed_docs.groupBy("fingerprint")
        .agg(F.min("row").alias("node"), F.collect_set("salt").alias("salts"))
        .checkpoint()
    )
    components = components_by_stars(
        link_fingerprints(leaves, max_distance, max_leaves)
    )

    # Salt the join to spread heavily duplicated fingerprints across tasks.
    roots = leaves.join(components, "node", "left").select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.coalesce("root", "node").alias("root"),
    )
    return hashed_docs.join(roots, ["fingerprint", "salt"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("root.doc_id").alias("component_id"),
        (F.col("row") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    keys_to_keep = groups.filter(F.col("kept")).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        docs.select(join_key.alias("key"), F.struct("*").alias("doc"))
        .join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("doc.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = group_near_duplicates(docs)
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )
