"""Word counts for a corpus with one document per line.

Null lines are ignored; blank and duplicate lines count as documents. Tokenization is defined by
``functions.columns.words``. Word frequencies can be heavily skewed, so every count uses partial
aggregation within each task before the shuffle. The operators accept any DataFrame with a ``line``
column, plus ``doc_id`` where document identity matters; the jobs apply them to ``doc_lines``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.columns import DEFAULT_SEED, utf16_length, words
from tallyspan.operators.blocks import with_partition_no
from tallyspan.sources.buckets import DEFAULT_BUCKETS, HashBuckets
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)


def build_word_report(lines: DataFrame, n_partitions: int) -> DataFrame:
    """Return a one-row corpus summary: ``n_docs``, vocabulary size ``n_words``, and ``avg_len``.

    ``avg_len`` is the mean length of the distinct words, rounded down. The input is repartitioned
    to ``n_partitions`` only if it has fewer partitions than that.
    """
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    docs = lines.select("line").filter(F.col("line").isNotNull())
    if docs.rdd.getNumPartitions() < n_partitions:
        docs = docs.repartition(n_partitions)

    # Count documents in the same pass, at their first token or at the null placeholder emitted
    # for a line that contains only spaces.
    is_doc_start = F.coalesce("pos", F.lit(0)) == 0
    vocabulary = (
        docs.select(F.posexplode_outer(words("line")).alias("pos", "word"))
        .groupBy("word")
        .agg(F.count_if(is_doc_start).alias("n_started"))
    )
    return vocabulary.agg(
        F.coalesce(F.sum("n_started"), F.lit(0)).alias("n_docs"),
        F.count("word").alias("n_words"),
        F.floor(F.try_divide(F.sum(utf16_length("word")), F.count("word"))).alias(
            "avg_len"
        ),
    )


def word_report_job(
    spark: SparkSession, data_dir: str, n_partitions: int = 7
) -> DataFrame:
    """Build the corpus report for ``doc_lines``; ``tallyspan words`` prints the same for files."""
    return build_word_report(
        spark.read.parquet(f"{data_dir}/doc_lines.parquet"), n_partitions
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, pos, word)`` row per token, with 1-based positions."""
    tokens = docs.select("doc_id", F.posexplode(words("line")).alias("offset", "word"))
    return tokens.select(
        "doc_id", (F.col("offset") + 1).cast("long").alias("pos"), "word"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of every document in ``doc_lines``, with 1-based positions."""
    return tokenize(spark.read.parquet(f"{data_dir}/doc_lines.parquet"))


def count_terms(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, word, cnt)`` for each document's distinct words, without a shuffle."""
    return docs.select("doc_id", F.inline(_term_counts(words("line"))))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word within each document."""
    return count_terms(spark.read.parquet(f"{data_dir}/doc_lines.parquet"))


def document_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, vocabulary size and top word, without a shuffle.

    Ties for the most frequent word go to the first in UTF-16 order.
    """
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet").filter(
        F.col("line").isNotNull()
    )
    doc_terms = (
        docs.select("doc_id", words("line").alias("tokens"))
        .withColumn("terms", _term_counts(F.col("tokens")))
        .withColumn("top_cnt", F.array_max("terms.cnt"))
    )
    top_terms = F.transform(
        F.filter("terms", lambda term: term["cnt"] == F.col("top_cnt")),
        lambda term: F.struct(
            F.encode(term["word"], "UTF-16BE"), term["word"].alias("word")
        ),
    )
    return doc_terms.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.size("terms").cast("long").alias("n_words"),
        F.array_min(top_terms)["word"].alias("top_word"),
        F.coalesce("top_cnt", F.lit(0)).alias("top_cnt"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each word's total count ``cnt`` and document frequency ``n_docs``.

    Each document's distinct words are appended to its tokens and counted separately. This yields
    both metrics from one shuffle of the vocabulary; a distinct count would shuffle every
    (document, word) pair.
    """
    docs = docs.select(words("line").alias("tokens"))
    exploded = docs.withColumn("n_tokens", F.size("tokens")).select(
        "n_tokens",
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "pos", "word"
        ),
    )
    return exploded.groupBy("word").agg(
        F.count_if(F.col("pos") < F.col("n_tokens")).alias("cnt"),
        F.count_if(F.col("pos") >= F.col("n_tokens")).alias("n_docs"),
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each word in ``doc_lines``."""
    return count_words(spark.read.parquet(f"{data_dir}/doc_lines.parquet"))


def count_words_in_buckets(
    docs: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count words with a two-stage salted aggregation, showing how hot keys are distributed.

    All occurrences of a word in a document go to one bucket. The bucket is a hash of ``doc_id`` and
    ``word``, so task retries are deterministic. ``max_partial`` is the word's largest bucket count.
    """
    if n_buckets < 1:
        raise ValueError(f"n_buckets must be at least 1, got {n_buckets}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "word"), n_buckets)
    return (
        docs.select("doc_id", F.explode(words("line")).alias("word"))
        .groupBy(bucket.alias("bucket"), "word")
        .agg(F.count("*").alias("partial"))
        .groupBy("word")
        .agg(
            F.sum("partial").alias("cnt"),
            F.count("*").alias("n_buckets"),
            F.max("partial").alias("max_partial"),
        )
    )


def word_counts_random_buckets(
    spark: SparkSession, data_dir: str, n_buckets: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the words in ``doc_lines`` with a two-stage salted aggregation."""
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet")
    return count_words_in_buckets(docs, n_buckets, seed)


def count_words_by_partition(
    docs: DataFrame, n_partitions: int, exactly: bool = False
) -> DataFrame:
    """Count words per partition, then sum the partial counts.

    Uses at least ``n_partitions`` partitions, or exactly that many if ``exactly`` is set. In the
    result, ``n_partitions`` is the number of partial counts shuffled for a word and ``max_partial``
    is the largest. Both depend on the partitioning; ``cnt`` does not.
    """
    return (
        with_partition_no(docs.select("line"), n_partitions, exactly)
        .select("partition_no", F.explode(words("line")).alias("word"))
        .groupBy("partition_no", "word")
        .agg(F.count("*").alias("partial"))
        .groupBy("word")
        .agg(
            F.sum("partial").alias("cnt"),
            F.count("*").alias("n_partitions"),
            F.max("partial").alias("max_partial"),
        )
    )


def word_counts_by_partition(
    spark: SparkSession, data_dir: str, n_partitions: int = 7, exactly: bool = False
) -> DataFrame:
    """Count words per partition, then globally, showing the savings from map-side aggregation."""
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet")
    return count_words_by_partition(docs, n_partitions, exactly)


def merge_word_counts(
    docs: DataFrame, output_dir: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge complete daily batches of documents into the stored counts and return the result.

    A batch is all documents with the same ``landed_on``. The ``deliveries`` table tracks merged
    batches and is committed atomically with ``counts``, so each batch is counted exactly once, even
    after replays or failed runs. The counts are hash-partitioned by word, and only partitions that
    contain words from a new batch are read and rewritten.
    """
    spark = docs.sparkSession
    require_checkpoint_dir(spark)
    output = VersionedFolder(spark, output_dir)
    buckets = HashBuckets(output, ["word"], n_buckets)

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("feed", "word").agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_landed_on").alias("first_landed_on"),
            F.max("last_landed_on").alias("last_landed_on"),
        )

    tokens = docs.select(
        "feed",
        F.explode(words("line")).alias("word"),
        F.lit(1).cast("long").alias("cnt"),
        F.col("landed_on").alias("first_landed_on"),
        F.col("landed_on").alias("last_landed_on"),
    )
    batch_dates = docs.select("landed_on").distinct()
    if previous_dir := output.current():
        merged_dates = spark.read.parquet(f"{previous_dir}/deliveries")
        # Collects one row per day. Filtering on these dates lets the scan skip old batches' files.
        unmerged_rows = batch_dates.subtract(merged_dates).collect()
        new_dates = [F.lit(str(row.landed_on)).cast("date") for row in unmerged_rows]
        if not new_dates:
            return buckets.read("counts", tokens)
        tokens = tokens.filter(F.col("first_landed_on").isin(new_dates))
        batch_dates = merged_dates.union(batch_dates).distinct()

    new_counts = aggregate_counts(tokens).checkpoint()
    changed_buckets = buckets.touched_by(new_counts)
    with output.new_version() as version_dir:
        counts = aggregate_counts(
            new_counts.union(buckets.read("counts", tokens, changed_buckets))
        )
        buckets.write(counts, "counts", version_dir)
        buckets.move_to(version_dir, changed_buckets)
        batch_dates.write.parquet(f"{version_dir}/deliveries")
    return buckets.read("counts", tokens)


def merge_daily_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_days: int = 7,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update the stored per-feed word counts from ``doc_lines``.

    Runs the three merges of a schedule: a backfill of older batches, a catch-up over the last
    ``lookback_days``, and the latest day. The runs overlap, which is safe as merges are idempotent.
    """
    output_dir = output_dir or create_output_dir(spark, "word-counts")
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet")
    latest_date = docs.agg(F.max("landed_on")).first()[0] or date.max
    is_recent = F.col("landed_on") > F.date_sub(F.lit(latest_date), lookback_days)

    merge_word_counts(docs.filter(~is_recent), output_dir, n_buckets)
    merge_word_counts(docs.filter(is_recent), output_dir)
    return merge_word_counts(docs.filter(F.col("landed_on") == latest_date), output_dir)


def _term_counts(tokens: Column) -> Column:
    """Return an array of ``(word, cnt)`` structs, one per distinct word in ``tokens``.

    The sorted array is run-length encoded within the row, so no shuffle is needed.
    """

    def run_length_encode(terms: Column) -> Column:
        size = F.size(terms)
        boundaries = F.filter(
            F.sequence(F.lit(0), size),
            lambda i: (i == 0) | (i == size) | (F.get(terms, i) != F.get(terms, i - 1)),
        )
        return F.transform(
            F.array(boundaries),
            lambda offsets: F.transform(
                F.slice(offsets, 1, F.size(offsets) - 1),
                lambda start, run_index: F.struct(
                    F.get(terms, start).alias("word"),
                    (F.get(offsets, run_index + 1) - start).cast("long").alias("cnt"),
                ),
            ),
        )[0]

    # Transforming a one-element array binds its value to a lambda variable. If inlined in the
    # inner lambdas, the sort and the boundaries would be recomputed for every word.
    return F.transform(F.array(F.sort_array(tokens)), run_length_encode)[0]
