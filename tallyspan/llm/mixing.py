"""Mix the sources of a corpus to target weights using only built-in Spark functions.

Each source is randomly ordered, repeated as needed and split into blocks of equal word count. The
mix is a sequence of slots. Each slot is assigned to the source whose cumulative weight interval
contains its van der Corput point, and a source's n-th slot holds its n-th block. These
low-discrepancy points are far more evenly distributed than random ones, so every contiguous range
of the mix, not just the mix as a whole, stays close to the target proportions.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm import WORD_PATTERN
from tallyspan.llm.offsets import with_offset
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.folders import require_checkpoint_dir

N_SALTS = 256


class MixPlan(NamedTuple):
    """The sampling plan returned by ``mix_sources``.

    ``documents`` has one row per input row: ``doc_id, source, size, source_size, target,
    taken``. ``pieces`` has one row per document segment within a block: ``slot, slot_offset,
    source, doc_id, content_hash, row_id, epoch, first_word, n_words``. Its first two columns are
    the sort key of the mix; slot numbers are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = docs.groupBy("source").count()
    ranked_sources = with_running_total(
        sources, [F.col("source").asc_nulls_last()], "count"
    )
    weight_idx = ((F.col("pos") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", F.lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def with_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count computed from ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources until no target exceeds its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * weight
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("capped_words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if not totals.open_weight:
            break
        next_words_per_weight = (
            total_share * totals.words - totals.capped_words
        ) / totals.open_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn("target", F.least(cap, words_per_weight * weight))


def schedule_slots(intervals: DataFrame) -> DataFrame:
    """Assign slots to sources and return ``(slot, source_no, block)``, with zero-based blocks.

    Each row of ``intervals`` maps the points from ``first_point`` to ``last_point`` to a
    ``source_no``, one point per block. The first 2^m van der Corput points, scaled by 2^m, are a
    permutation of the integers below 2^m, so each source gets exactly one slot per block. Slots
    whose point falls after the last interval are left unassigned.
    """
    n_points = intervals.agg(F.max("last_point") + 1).first()[0] or 0
    n_bits = max(n_points - 1, 1).bit_length()
    reversed_bits = [
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    ]
    points = intervals.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), sum(reversed_bits).alias("point")
    )

    # Use bins of 256 points to turn the range join into an equi-join without hot keys.
    bins = F.sequence(F.shiftright("first_point", 8), F.shiftright("last_point", 8))
    slots = (
        points.withColumn("cell", F.shiftright("point", 8))
        .join(
            intervals.withColumn("cell", F.explode(bins)).hint("shuffle_hash"), "cell"
        )
        .filter(F.col("point").between(F.col("first_point"), F.col("last_point")))
        .select("slot", "source_no")
    )
    return with_offset(
        slots, "block", F.lit(1), "slot", by=["source_no"], key_bits=n_bits
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id, source, text``) by ``weights`` (``source, weight``).

    Each source contributes its target, rounded to a whole word. All of its documents are sampled
    once before any is repeated, and at most one is truncated. The plan depends on the rows and the
    seed, not on partitioning or row order. The text column is read once and never shuffled.

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and multiple weights for a source are summed. Null and blank texts have size 0 and are never
    sampled. Every row is a document, even if its id is null or duplicated; only identical rows tie
    in the random order. A very long text spans multiple blocks. Other columns are ignored, and
    empty input produces an empty mix.
    """
    if total_share <= 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError("total_share, max_epochs and block_words must be positive")
    require_checkpoint_dir(docs.sparkSession)
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("source_key")
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        source_key,
        F.xxhash64("source", "text").alias("content_hash"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    ).checkpoint()
    # Salt the join key to avoid skew. A source's statistics are replicated to each of its salts.
    doc_sizes = doc_sizes.withColumn(
        "salt", F.pmod(F.xxhash64("row_id"), F.lit(N_SALTS))
    )

    weights = weights.groupBy(source_key).agg(F.sum("weight").alias("weight"))
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.collect_set("salt").alias("salts"))
        .join(weights, "source_key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .checkpoint()
    )
    quotas = (
        with_source_targets(sources, total_share, max_epochs)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
    )
    quotas = with_running_total(quotas, ["source_key"], "n_blocks")
    quotas = quotas.withColumnRenamed("pos", "source_no")
    slots = schedule_slots(
        quotas.filter(F.col("n_blocks") > 0).select(
            "source_no",
            (F.col("running_total") - F.col("n_blocks")).alias("first_point"),
            (F.col("running_total") - 1).alias("last_point"),
        )
    )

    # Concatenate each source's documents up to its quota, in a new random order for each epoch.
    salted_quotas = quotas.withColumn("salt", F.explode("salts")).drop("salts")
    docs_with_quotas = doc_sizes.join(salted_quotas, ["source_key", "salt"]).select(
        "*", "source_key.source"
    )
    doc_epochs = (
        docs_with_quotas.filter(F.col("size") > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
        )
        .filter(F.col("epoch") * F.col("source_size") < F.col("quota"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "content_hash"))
    )
    sampled_docs = (
        with_offset(
            doc_epochs,
            "start",
            F.col("size"),
            "draw",
            ["source_no"],
            tiers=["epoch"],
            ties=["row_id"],
        )
        .filter(F.col("start") < F.col("quota"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
    )

    start, end = F.col("start"), F.col("end")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    segments = (
        sampled_docs.withColumn("block", F.explode(blocks))
        .join(slots, ["source_no", "block"])
        .select(
            "slot",
            (segment_start - block_start).alias("slot_offset"),
            "source",
            "doc_id",
            "content_hash",
            "row_id",
            "epoch",
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )

    sampled_word_counts = segments.groupBy("row_id").agg(
        F.sum("n_words").alias("taken")
    )
    doc_stats = (
        docs_with_quotas.join(sampled_word_counts, "row_id", "left")
        .select("doc_id", "source", "size", "source_size", "target", "taken")
        .fillna(0, "taken")
    )
    return MixPlan(doc_stats, segments)


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` in ``plan`` order, once per epoch in which they are sampled.

    Each document is ordered by its first segment and keeps its id in every epoch. Partially
    sampled documents have their text truncated. Rows with the same id, source and text are all
    represented by one of them. Other columns pass through, and an empty plan produces no rows.
    """
    segments = plan.pieces.withColumn("key", F.struct("doc_id", "content_hash"))
    doc_epochs = segments.groupBy("key", "row_id", "epoch").agg(
        F.sum("n_words").alias("n_words"),
        F.min_by("slot", "first_word").alias("slot"),
        F.min_by("slot_offset", "first_word").alias("slot_offset"),
    )
    join_key = F.struct(
        "doc_id", F.xxhash64("source", "text").alias("content_hash")
    ).alias("key")
    # Repartition first so that deduplication and the join share one shuffle and one sort.
    unique_docs = (
        docs.select(join_key, F.struct("*").alias("doc"))
        .repartition("key")
        .dropDuplicates(["key"])
    )

    words_with_whitespace = F.regexp_extract_all(
        "doc.text", F.lit(WORD_PATTERN + r"\s*"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("n_words").cast("int")), ""
    )
    is_truncated = F.col("n_words") < F.regexp_count("doc.text", F.lit(WORD_PATTERN))
    text = F.when(is_truncated, truncated_text).otherwise(F.col("doc.text"))
    return (
        unique_docs.join(doc_epochs, "key")
        .orderBy("slot", "slot_offset")
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = mix_sources(docs, cyclic_weights(docs))
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
