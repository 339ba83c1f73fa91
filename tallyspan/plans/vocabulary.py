"""Vocabulary reports for a corpus and its source feeds.

Each job aggregates the text into counts first, so shuffle size scales with the vocabulary rather
than the corpus. A null feed is treated as a separate feed unless a job states otherwise.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.columns import utf16_length, words
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.folders import require_checkpoint_dir

# Approximate number of feeds per block on each side of the self-join on word.
FEEDS_PER_BLOCK = 256


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words in the multi-line ``documents`` by descending frequency, with cumulative share.

    LF, CR and CRLF terminate a line, and a trailing terminator does not add an empty line. Ranks
    come from a range-partitioned sort, so no single task processes the whole vocabulary.
    """
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("text")
    parallelism = spark.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() < parallelism:
        texts = texts.repartition(parallelism)

    lines = (
        texts.select(F.split("text", "\r\n?|\n").alias("pieces"))
        .withColumn("last_no", F.size("pieces") - 1)
        .select("last_no", F.posexplode_outer("pieces").alias("line_no", "line"))
        .filter((F.col("line_no") < F.col("last_no")) | (F.col("line") != ""))
    )
    counts = (
        lines.select(F.explode(words("line")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("cnt"))
        .withColumn("units", F.encode("word", "UTF-16BE"))
    )
    ranked = with_running_total(counts, [F.desc("cnt"), "units"], "cnt")
    cum_share = F.col("running_total") / F.col("grand_total")
    return ranked.select("word", "cnt", "pos", cum_share.alias("cum_share"))


def top_words_per_feed(
    spark: SparkSession, data_dir: str, n_words: int = 20
) -> DataFrame:
    """Return each feed's most frequent words and their share of its tokens.

    Spark applies the rank limit within each task before the shuffle, so large feeds do not skew
    the window stage.
    """
    counts = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .select("feed", F.explode(words("line")).alias("word"))
        .groupBy("feed", "word")
        .agg(F.count("*").alias("cnt"))
    )
    totals = counts.groupBy(F.col("feed").alias("total_of")).agg(
        F.sum("cnt").alias("n_tokens")
    )
    rank_window = Window.partitionBy("feed").orderBy(
        F.desc("cnt"), F.encode("word", "UTF-16BE")
    )
    return (
        counts.withColumn("pos", F.row_number().over(rank_window))
        .filter(F.col("pos") <= n_words)
        .join(totals, F.col("feed").eqNullSafe(F.col("total_of")))
        .select(
            "feed",
            F.col("pos").cast("long").alias("pos"),
            "word",
            "cnt",
            (F.col("cnt") / F.col("n_tokens")).alias("share"),
        )
    )


def feed_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus statistics per feed, with ``n_own_words`` counting words exclusive to it."""
    # Count each document once, at its first token or at the null placeholder if it has no tokens.
    is_doc_start = F.coalesce("pos", F.lit(0)) == 0
    counts = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .filter(F.col("line").isNotNull())
        .select("feed", F.posexplode_outer(words("line")).alias("pos", "word"))
        .groupBy("feed", "word")
        .agg(F.count("word").alias("cnt"), F.count_if(is_doc_start).alias("n_started"))
        .withColumn("n_feeds", F.count("word").over(Window.partitionBy("word")))
    )
    return (
        counts.groupBy("feed")
        .agg(
            F.sum("n_started").alias("n_docs"),
            F.sum("cnt").alias("n_tokens"),
            F.count("word").alias("n_words"),
            F.count_if(F.col("n_feeds") == 1).alias("n_own_words"),
            F.avg(utf16_length("word")).alias("avg_len_exact"),
        )
        .withColumn("avg_len", F.floor("avg_len_exact"))
    )


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total occurrences by word length in UTF-16 code units."""
    return (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .select(F.explode(words("line")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("cnt"))
        .groupBy(utf16_length("word").alias("word_len"))
        .agg(F.count("*").alias("n_words"), F.sum("cnt").alias("n_tokens"))
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily document, distinct word and new word counts, and cumulative vocabulary size.

    Documents are grouped by the date they were written, even if they arrived late. Documents with
    a null ``written_at`` are excluded.
    """
    # Count each document once, at its first token or at the null placeholder if it has no tokens.
    is_doc_start = F.coalesce("pos", F.lit(0)) == 0
    daily_words = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .filter(F.col("line").isNotNull() & F.col("written_at").isNotNull())
        .withColumn("written_on", F.to_date("written_at"))
        .select("written_on", F.posexplode_outer(words("line")).alias("pos", "word"))
        .groupBy("written_on", "word")
        .agg(F.count_if(is_doc_start).alias("n_started"))
        .withColumn("first_on", F.min("written_on").over(Window.partitionBy("word")))
    )
    is_new = F.col("word").isNotNull() & (F.col("written_on") == F.col("first_on"))
    daily_counts = daily_words.groupBy("written_on").agg(
        F.sum("n_started").alias("n_docs"),
        F.count("word").alias("n_words"),
        F.count_if(is_new).alias("n_new_words"),
    )
    # In both windows, a partition holds at most one row per day.
    cumulative_window = Window.orderBy("written_on")
    return daily_counts.withColumn(
        "vocabulary_size", F.sum("n_new_words").over(cumulative_window)
    )


def feed_word_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances between the relative word frequencies of non-null feeds.

    The vectors have one dimension per word and are never materialized. With counts ``a`` and ``b``
    and totals ``A`` and ``B``, the squared distance is ``a.a / A**2 + b.b / B**2 - 2 a.b / AB``,
    and only shared words contribute to the dot product.
    """
    require_checkpoint_dir(spark)
    counts = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .filter(F.col("feed").isNotNull())
        .select("feed", F.explode(words("line")).alias("word"))
        .groupBy("feed", "word")
        .agg(F.count("*").cast("decimal(18, 0)").alias("cnt"))
        .checkpoint()
    )
    feed_stats = counts.groupBy("feed").agg(
        F.sum("cnt").cast("double").alias("total"),
        F.sum(F.col("cnt") * F.col("cnt")).cast("double").alias("squares"),
    )

    # Add a space (never a real word) as a sentinel so that feeds with no shared words still join.
    entries = counts.union(feed_stats.select("feed", F.lit(" "), F.lit(0)))
    # Add feed blocks to the join key to avoid skew: a word in every feed would go to a single task.
    n_blocks = max(math.ceil(feed_stats.count() / FEEDS_PER_BLOCK), 1)
    feed_block = F.pmod(F.hash("feed"), n_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    entries = entries.withColumn("units", F.encode("feed", "UTF-16BE"))
    left = entries.select("*", feed_block.alias("block_a"), all_blocks.alias("block_b"))
    right = entries.select(
        "*", all_blocks.alias("block_a"), feed_block.alias("block_b")
    )
    pairs = (
        left.alias("a")
        .join(right.alias("b"), ["word", "block_a", "block_b"])
        .filter(F.col("a.units") < F.col("b.units"))
        .groupBy(F.col("a.feed").alias("feed_a"), F.col("b.feed").alias("feed_b"))
        .agg(
            (F.count("*") - 1).alias("n_shared_words"),
            F.sum(F.col("a.cnt") * F.col("b.cnt")).cast("double").alias("dot"),
        )
    )

    sq_dist = (
        F.col("squares_a") / (F.col("total_a") * F.col("total_a"))
        + F.col("squares_b") / (F.col("total_b") * F.col("total_b"))
        - 2 * F.col("dot") / (F.col("total_a") * F.col("total_b"))
    )
    return (
        pairs.join(feed_stats.toDF("feed_a", "total_a", "squares_a"), "feed_a")
        .join(feed_stats.toDF("feed_b", "total_b", "squares_b"), "feed_b")
        .withColumn("dist", F.sqrt(F.greatest(sq_dist, F.lit(0.0))))
        .select("feed_a", "feed_b", "n_shared_words", "dist")
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, sketch_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct words in each feed and in the whole corpus.

    Only HyperLogLog sketches are shuffled, and the corpus sketch is the union of the feed sketches.
    The standard error is ``1.04 / sqrt(2 ** sketch_bits)``, or 0.6% by default.
    """
    # HLL sketches ignore the empty string, which is a valid word here, so map it to a space.
    word = F.when(F.col("word") == "", " ").otherwise(F.col("word"))
    feed_sketches = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .filter(F.col("line").isNotNull())
        .select("feed", F.explode_outer(words("line")).alias("word"))
        .groupBy("feed")
        .agg(
            F.count("word").alias("n_tokens"),
            F.hll_sketch_agg(word, sketch_bits).alias("sketch"),
        )
    )
    corpus_sketch = feed_sketches.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        feed_sketches.withColumn("tier", F.lit("feed"))
        .unionByName(
            corpus_sketch.withColumn("tier", F.lit("all")), allowMissingColumns=True
        )
        .select(
            "tier",
            "feed",
            "n_tokens",
            F.hll_sketch_estimate("sketch").alias("approx_words"),
        )
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find words that make up at least ``share`` of the corpus without shuffling the vocabulary.

    Each task builds a frequent-items sketch, sized to keep the count error within 10% of the
    threshold. Filtering at 90% of the threshold therefore returns every word that reaches the
    threshold and none below 80% of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, got {share}")
    # The count error is at most 3.5 / sketch_size of the total token count.
    sketch_size = F.lit(math.ceil(35 / share))
    max_results = F.lit(math.ceil(1 / (0.8 * share)))
    n_merge_groups = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Merge the per-task sketches in two stages so that no single task receives all of them.
    partial_sketches = (
        spark.read.parquet(f"{data_dir}/doc_lines.parquet")
        .select((F.spark_partition_id() % n_merge_groups).alias("lane"), "line")
        .select("lane", F.explode(words("line")).alias("word"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("n_tokens"),
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), sketch_size
            ).alias("sketch"),
        )
    )
    corpus_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return corpus_sketch.select(
        F.inline(top_words).alias("word", "approx_cnt"), "n_tokens"
    ).filter(F.col("approx_cnt") >= 0.9 * share * F.col("n_tokens"))
