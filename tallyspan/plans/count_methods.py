"""Cross-check several two-stage counting methods on the same keys and compare their load.

Every method aggregates within groups first and then globally. They differ in the number of partial
counts the first stage produces and in the size of its largest group. The input is repartitioned to
exactly K partitions regardless of its storage layout, so choose K to suit its size.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.columns import DEFAULT_SEED, words
from tallyspan.plans.words import count_terms
from tallyspan.sources.folders import require_checkpoint_dir
from tallyspan.sources.loaders import parse_class_lines


class CountMismatchError(RuntimeError):
    """Raised when two methods produce different counts for a key."""


class Comparison(NamedTuple):
    """The full ``(key, cnt)`` table and one row of load metrics for each method.

    ``load`` has the columns ``method``, ``n_keys`` (distinct keys), ``total`` (key occurrences),
    ``n_groups`` (non-empty groups), ``n_partials`` (key-group pairs) and ``max_group`` (occurrences
    in the largest group). All metrics are 0 when there are no keys.
    """

    counts: dict[str, DataFrame]
    load: DataFrame


def compare_word_methods(
    docs: DataFrame, n_partitions: int, text_col: str = "line", seed: int = DEFAULT_SEED
) -> Comparison:
    """Count the words in ``text_col`` by ``document``, ``random_bucket`` and ``partition``.

    Each row is a document, and rows with null text are skipped. All occurrences of a word within a
    document are assigned to the same one of ``n_partitions`` random buckets.
    """
    lines = docs.select(F.col(text_col).alias("line")).filter(F.size(words("line")) > 0)
    lines = _repartition_and_materialize(lines, n_partitions).withColumnRenamed(
        "row_no", "doc_id"
    )
    term_counts = count_terms(lines).withColumnRenamed("word", "key")
    tokens = lines.select(
        "doc_id", "partition_no", F.explode(words("line")).alias("key")
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "key"), n_partitions)
    return compare_partials(
        {
            "document": term_counts.withColumnRenamed("doc_id", "group"),
            "random_bucket": _count_by_group(tokens, bucket),
            "partition": _count_by_group(tokens, F.col("partition_no")),
        }
    )


def compare_class_methods(
    items: DataFrame,
    n_partitions: int,
    id_col: str = "item_id",
    label_col: str = "label",
) -> Comparison:
    """Count the labels in ``label_col`` by ``id_bucket`` (id modulo K) and by ``partition``.

    Null labels are skipped, and items with a null id share a separate bucket.
    """
    items = items.select(F.col(id_col).alias("id"), F.col(label_col).alias("key"))
    items = _repartition_and_materialize(
        items.filter(F.col("key").isNotNull()), n_partitions
    )
    bucket = F.coalesce(F.pmod("id", n_partitions), F.lit(-1))
    return compare_partials(
        {
            "id_bucket": _count_by_group(items, bucket),
            "partition": _count_by_group(items, F.col("partition_no")),
        }
    )


def compare_partials(partials: dict[str, DataFrame]) -> Comparison:
    """Aggregate each method's partial ``(group, key, cnt)`` rows and check the totals match."""
    counts, load_dfs = {}, []
    for method, partial_df in partials.items():
        # Grouping sets compute the per-key and per-group totals in a single aggregation.
        totals = (
            partial_df.groupingSets([["key"], ["group"]], "key", "group")
            .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_partials"))
            .checkpoint()
        )
        is_key_total = F.col("key").isNotNull()
        counts[method] = totals.filter(is_key_total).select("key", "cnt")
        metrics = totals.agg(
            F.count("key").alias("n_keys"),
            F.sum(F.when(is_key_total, F.col("cnt"))).alias("total"),
            F.count("group").alias("n_groups"),
            F.sum(F.when(is_key_total, F.col("n_partials"))).alias("n_partials"),
            F.max(F.when(~is_key_total, F.col("cnt"))).alias("max_group"),
        )
        load_dfs.append(metrics.fillna(0).select(F.lit(method).alias("method"), "*"))

    all_match = (F.count("*") == len(counts)) & (F.min("cnt") == F.max("cnt"))
    checks = (
        reduce(DataFrame.union, counts.values())
        .groupBy("key")
        .agg(all_match.alias("agree"))
    )
    if mismatch := checks.filter(~F.col("agree")).first():
        raise CountMismatchError(
            f"the methods disagree on the count of {mismatch.key!r:.200}"
        )
    return Comparison(counts, reduce(DataFrame.union, load_dfs))


def _repartition_and_materialize(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition round-robin and checkpoint so that every method sees the same partitions."""
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    require_checkpoint_dir(df.sparkSession)
    id_cols = {
        "partition_no": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    return df.repartition(n_partitions).withColumns(id_cols).checkpoint()


def _count_by_group(df: DataFrame, group_col: Column) -> DataFrame:
    return df.groupBy(group_col.alias("group"), "key").agg(F.count("*").alias("cnt"))


def count_method_comparison(
    spark: SparkSession, data_dir: str, n_partitions: int = 7
) -> DataFrame:
    """Compare three word count methods on ``doc_lines`` and two event type counts on ``events``."""
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet")
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    jobs = {
        "words": compare_word_methods(docs, n_partitions),
        "classes": compare_class_methods(
            events, n_partitions, "event_id", "event_type"
        ),
    }
    load_dfs = [
        result.load.select(F.lit(job).alias("job"), "*") for job, result in jobs.items()
    ]
    return reduce(DataFrame.union, load_dfs)


def compare_methods_on_files(
    spark: SparkSession,
    path: str,
    kind: str = "words",
    n_partitions: int = 7,
    strict: bool = False,
) -> DataFrame:
    """Compare the counting methods on a text file, directory or glob of ``words`` or ``classes``.

    Each line is a document or an ``<id> <class>`` record. Malformed class lines are skipped unless
    ``strict`` is set.
    """
    text = spark.read.text(str(path), recursiveFileLookup=True)
    lines = text.select(F.make_valid_utf8("value").alias("line"))
    if kind == "words":
        return compare_word_methods(lines, n_partitions).load
    if kind == "classes":
        return compare_class_methods(
            parse_class_lines(lines, strict), n_partitions
        ).load
    raise ValueError(f"kind must be 'words' or 'classes', got {kind!r}")
