"""Document quality filters: a learned score, and repetition rules within and across documents.

Both use only built-in Spark functions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm import WORD_PATTERN
from tallyspan.sources.folders import require_checkpoint_dir

N_STATISTICS = 8
RIDGE = 1e-6
N_LINE_SALTS = 256
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Salt the most duplicated pages; any other page has at most 1 / MAX_SPLIT_PAGES of the rows.
MAX_SPLIT_PAGES = 10_000
COPIES_PER_SALT = 64
N_COPY_SALTS = 4096


@dataclass(frozen=True)
class Gaussian:
    """Precomputed scoring parameters for one class of the discriminant."""

    mean: list[float]
    inverse_cholesky: list[list[float]]
    log_weight: float

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density), up to a constant shared by all classes."""
        centered = F.zip_with(features, F.lit(self.mean), lambda x, mean: x - mean)
        whitened = F.transform(
            F.lit(self.inverse_cholesky),
            lambda row: F.aggregate(
                F.zip_with(row, centered, lambda a, b: a * b),
                F.lit(0.0),
                lambda acc, x: acc + x,
            ),
        )
        mahalanobis_sq = F.aggregate(whitened, F.lit(0.0), lambda acc, z: acc + z * z)
        return self.log_weight - mahalanobis_sq / 2


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of eight roughly normal features of the full ``text``.

    Lengths are log-transformed and ratios use the arcsine square root transform, so very long texts
    are not outliers. Null or blank texts get all zeros. An existing column of that name is
    overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.drop("statistics").select(
        F.struct("*").alias("doc"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        # Strip ordinary letters first so the character class counts below scan a short string.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    counts = tokenized.select(
        "doc",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.size(F.filter("words", lambda word: F.length(word).between(2, 3))).alias(
            "n_short"
        ),
        F.length(F.concat_ws("", "words")).alias("n_chars"),
        F.regexp_count("marks", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("marks", F.lit(r"\p{N}")).alias("n_digits"),
        F.regexp_count("marks", F.lit(r"[.,;:?]")).alias("n_stops"),
        F.regexp_count("marks", F.lit(r"[^\p{L}\p{N}.,;:?]")).alias("n_symbols"),
    )
    n_words = F.greatest("n_words", F.lit(1))
    n_chars = F.greatest("n_chars", F.lit(1))
    ratios = [F.col(name) / n_words for name in ("n_distinct", "n_short")]
    ratios += [
        F.col(name) / n_chars
        for name in ("n_capitals", "n_digits", "n_stops", "n_symbols")
    ]
    features = F.array(
        F.log1p("n_words"),
        F.log1p(F.col("n_chars") / n_words),
        *[F.asin(F.sqrt(ratio)) for ratio in ratios],
    )
    # The generator blocks predicate pushdown, so a filter on the score does not recompute features.
    return counts.select("doc.*", F.explode(F.array(features)).alias("statistics"))


def fit_discriminant(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.1,
) -> tuple[Gaussian, Gaussian]:
    """Fit a regularised quadratic discriminant (Friedman, 1989) to all labelled documents.

    ``features_df`` has ``doc_id`` and ``statistics``; ``labels`` has ``doc_id`` and ``quality``.
    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of overall variances by ``shrinkage``. Moments are aggregated in Spark, so at most
    two rows are collected to the driver.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate labels
    count once, and a document with both labels counts for both classes. If a class has no examples,
    both get the same density and the score is the smoothed prior of class 1 (0.5 with no labels).
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    x = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = (
        features_df.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(a) for a in x]).alias("sums"),
            F.array(*[F.array(*[F.sum(a * b) for b in x]) for a in x]).alias(
                "products"
            ),
        )
        .collect()
    )

    class_counts = np.zeros(2)
    means = np.zeros((2, N_STATISTICS))
    covariances = np.zeros((2, N_STATISTICS, N_STATISTICS))
    for row in moments:
        class_counts[int(row.quality)] = row.n
        class_idx = int(row.quality) if len(moments) == 2 else slice(None)
        means[class_idx] = mean = np.array(row.sums) / row.n
        covariances[class_idx] = np.array(row.products) / row.n - np.outer(mean, mean)

    priors = (class_counts + 1) / (class_counts.sum() + 2)
    pooled = np.tensordot(priors, covariances, axes=1)
    variances = np.diag(pooled) + priors.prod() * (means[1] - means[0]) ** 2
    gaussians = []
    for prior, mean, covariance in zip(priors, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(shrinkage * variances + RIDGE)
        cholesky = np.linalg.cholesky(shrunk)
        log_weight = float(np.log(prior) - np.log(np.diag(cholesky)).sum())
        gaussians.append(
            Gaussian(mean.tolist(), np.linalg.inv(cholesky).tolist(), log_weight)
        )
    return gaussians[0], gaussians[1]


def score_quality(
    features_df: DataFrame, model: tuple[Gaussian, Gaussian]
) -> DataFrame:
    """Add ``score``, the probability of label 1 given ``statistics``, and ``predicted``, 0 or 1.

    Rows are scored independently, regardless of id, and a score of exactly 0.5 predicts 1. Existing
    columns with these names are overwritten. Empty input produces empty output.
    """
    negative, positive = model
    log_odds = positive.log_density(F.col("statistics")) - negative.log_density(
        F.col("statistics")
    )
    scored = features_df.withColumn("score", (1 + F.tanh(log_odds / 2)) / 2)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and score all documents; ``held_out`` flags the holdout."""
    require_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)

    features_df = with_statistics(docs).drop("text").checkpoint()
    model = fit_discriminant(features_df, labels.filter(~is_held_out))
    scored = score_quality(features_df, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def with_repetition_counts(docs: DataFrame) -> DataFrame:
    """Add per-document word, symbol and repetition counts; a null ``text`` gets all zeros.

    The columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram).
    ``base_failed`` flags texts with fewer than 50 words or with more than half of them repeated.
    Texts may be of any length, and existing columns with these names are overwritten. Empty input
    produces empty output.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.drop(*count_cols, "base_failed").select(
        F.struct("*").alias("doc"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )

    # Sorting makes duplicate trigrams adjacent without exploding to one row per word. Longs sort
    # much faster than strings, so each key packs the hash (high bits) and start index (low bits).
    words = F.col("words")
    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.shiftleft(
            F.hash(word, words[i + 1], words[i + 2]).cast("long"), 32
        )
        + i,
    )
    counts = tokenized.withColumns(
        {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "keys": F.sort_array(keys),
        }
    )

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        before, after = (
            F.shiftright(key.bitwiseXOR(F.get("keys", j)), 32) for j in (i - 1, i + 1)
        )
        return (before == 0) | (after == 0)

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    # Only trigrams with matching hashes are compared as strings, which rules out hash collisions.
    trigrams = F.sort_array(
        F.transform(F.filter("keys", has_duplicate_hash), decode_trigram)
    )
    repeated = F.filter(
        "windows",
        lambda trigram, i: (trigram["phrase"] == F.get("windows", i - 1)["phrase"])
        | (trigram["phrase"] == F.get("windows", i + 1)["phrase"]),
    )
    starts = F.col("starts")
    n_new_words = F.transform(
        starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(3))
    )
    counts = (
        counts.withColumn("windows", trigrams)
        .withColumn("starts", F.sort_array(repeated["start"]))
        .withColumn(
            "n_repeat_words", F.aggregate(n_new_words, F.lit(0), lambda acc, x: acc + x)
        )
        .select("doc.*", *[F.col(name).cast("long") for name in count_cols])
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = 0.002,
    min_limit: int = 3,
    max_limit: int = 1000,
    max_loss: float = 0.5,
) -> DataFrame:
    """Remove boilerplate (lines shared by many documents of the same host) from ``text``.

    Lines are normalised to lowercase letters, so templates match even if dates or counters differ.
    Lines without letters are always kept. A host's document frequency limit is ``max_share`` of its
    document count, clamped between ``min_limit`` and ``max_limit``. Lines above the limit are
    removed from all of that host's documents. Adds ``n_lines_removed``, ``lost_share`` (the
    fraction of letters removed) and ``depleted`` (true if that fraction exceeds ``max_loss``).

    Identical texts within a host count as one document, so duplicates do not turn a text into
    boilerplate. A null host forms its own group, ids are not used, and null or empty texts are
    unchanged. Long texts are processed in full, and existing columns with the new names are
    overwritten. Empty input produces empty output. Texts are shuffled only if the caller selects
    the cleaned ``text``.
    """
    if not 1 <= min_limit <= max_limit:
        raise ValueError("need 1 <= min_limit <= max_limit")
    require_checkpoint_dir(docs.sparkSession)
    page_key = F.struct(
        F.xxhash64(host_col, "text").alias("hash"), F.crc32("text").alias("crc")
    )
    lines = (
        docs.select(F.col(host_col).alias("host"), page_key.alias("page"), "text")
        .select(
            "host", "page", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("letters", F.lower(F.regexp_replace("line", r"\P{L}+", "")))
        .select(
            "host",
            "page",
            "line_no",
            F.xxhash64("host", "letters").alias("line_hash"),
            F.length("letters").alias("n_letters"),
        )
        .groupBy("host", "page", "line_no", "line_hash", "n_letters")
        .agg(F.count("*").alias("n_copies"))
        .checkpoint()
    )
    skewed_pages = F.broadcast(
        lines.filter((F.col("line_no") == 0) & (F.col("n_copies") > COPIES_PER_SALT))
        .orderBy(F.desc("n_copies"), "page")
        .limit(MAX_SPLIT_PAGES)
        .select(
            "page",
            F.least(F.ceil(F.col("n_copies") / COPIES_PER_SALT), F.lit(N_COPY_SALTS)),
        )
        .toDF("page", "n_salts")
    )
    lines = lines.filter(F.col("n_letters") > 0)
    lines = lines.withColumn("salt", F.pmod("page.hash", F.lit(N_LINE_SALTS)))

    # Only large hosts have a limit above min_limit. Replicate those limits across all line salts.
    host_limits = (
        lines.groupBy(F.struct("host").alias("host_key"))
        .agg(
            F.least(max_share * F.count_distinct("page"), F.lit(max_limit)).alias(
                "limit"
            )
        )
        .filter(F.col("limit") > min_limit)
        .withColumn(
            "line_salt", F.explode(F.sequence(F.lit(0), F.lit(N_LINE_SALTS - 1)))
        )
    )
    # Replicate each frequent line across the salts it occurs in to avoid a skewed join.
    frequent_lines = (
        lines.select("host", "line_hash", "page.hash", "salt")
        .distinct()
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"), F.collect_set("salt").alias("salts"))
        .filter(F.col("n_pages") > min_limit)
        .withColumn("host_key", F.struct("host"))
        .withColumn("line_salt", F.pmod("line_hash", F.lit(N_LINE_SALTS)))
        .join(host_limits, ["host_key", "line_salt"], "left")
        .filter(F.isnull("limit") | (F.col("n_pages") > F.col("limit")))
        .select(
            "line_hash", F.explode("salts").alias("salt"), F.lit(True).alias("frequent")
        )
    )
    n_letters_removed = F.sum(F.when(F.col("frequent"), F.col("n_letters")))
    page_removals = (
        lines.join(frequent_lines, ["line_hash", "salt"], "left")
        .groupBy("page")
        .agg(
            F.collect_list(F.when(F.col("frequent"), F.col("line_no"))).alias(
                "removed"
            ),
            (n_letters_removed / F.sum("n_letters")).alias("share"),
        )
        .filter(F.col("share").isNotNull())
        .join(skewed_pages, "page", "left")
        .fillna(1, "n_salts")
        .withColumn("copy_salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
    )

    # The one-element array makes Spark split the text once rather than once per retained line.
    kept_lines = F.transform(
        F.array(F.split("doc.text", "\n")),
        lambda parts: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed"),
            lambda i: parts[i],
        ),
    )[0]
    text = F.when(F.isnull("removed"), F.col("doc.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    lost_share = F.coalesce("share", F.lit(0.0))
    docs = docs.drop("n_lines_removed", "lost_share", "depleted")
    columns = {name: F.col("doc")[name] for name in docs.columns} | {"text": text}
    round_robin_idx = F.monotonically_increasing_id() + F.spark_partition_id()
    # Null texts have no lines and never match, so they can be salted freely.
    n_salts = F.coalesce("n_salts", F.when(F.col("is_null"), N_COPY_SALTS).otherwise(1))
    return (
        docs.select(F.struct("*"), page_key, F.isnull("text"))
        .toDF("doc", "page", "is_null")
        .join(skewed_pages, "page", "left")
        .select("doc", "page", (round_robin_idx % n_salts).alias("copy_salt"))
        .join(page_removals, ["page", "copy_salt"], "left")
        .select(
            *[column.alias(name) for name, column in columns.items()],
            F.coalesce(F.array_size("removed"), F.lit(0))
            .cast("long")
            .alias("n_lines_removed"),
            lost_share.alias("lost_share"),
            (lost_share > max_loss).alias("depleted"),
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the length, repetition and boilerplate rules; ``kept`` flags documents that pass."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "text"
    )
    rule_results = remove_frequent_lines(with_repetition_counts(docs))
    return rule_results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_lines_removed",
        "lost_share",
    )
