"""K-means clustering, and nearest-centroid and naive Bayes classifiers.

The classifiers hold out every row whose id is divisible by ``HOLDOUT_EVERY``. They write the model,
its ``predictions`` for all rows outside the training set, and its ``accuracy`` on the labeled
holdout rows.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyspan.functions.arrays import coordinates, nearest, to_vector_column
from tallyspan.functions.columns import DEFAULT_SEED, is_valid_vector, words
from tallyspan.operators.blocks import block_rows, map_with_targets
from tallyspan.operators.distances import with_nearest_center
from tallyspan.operators.traversal import farthest_first
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)

log = logging.getLogger(__name__)

HOLDOUT_EVERY = 7

# Number of training points a label needs for each k-means center.
POINTS_PER_CENTER = 40


def k_means(
    points: DataFrame,
    centers: DataFrame,
    dimension: int,
    n_rounds: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``n_rounds`` of Lloyd's algorithm, moving each center to the mean of its assigned points.

    Centers of empty clusters are unchanged. Tasks emit one partial sum per center, so the points
    are never shuffled. Returns the updated centers as ``(*by, id, vec)``.
    """
    require_checkpoint_dir(points.sparkSession)
    points = points.select(*by, "id", "vec")
    centers = centers.select(*by, "id", "vec")
    schema = (
        centers.schema.toNullable()
        .add("n", "long")
        .add("pull", ArrayType(DoubleType()))
    )

    def compute_partial_sums(batch: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        matrix = coordinates(batch)
        centroids = coordinates(targets)
        assignments, _ = nearest(matrix, centroids)
        # Sum offsets, not coordinates, so rounding cannot move a center off identical points.
        offsets = matrix - centroids[assignments]
        offset_sums = np.column_stack(
            [
                np.bincount(assignments, axis_offsets, len(centroids))
                for axis_offsets in offsets.T
            ]
        )
        partial = targets.append_column(
            "n", pa.array(np.bincount(assignments, minlength=len(centroids)))
        )
        yield partial.append_column("pull", to_vector_column(offset_sums))

    total_offset = F.array(*[F.sum(F.get("pull", axis)) for axis in range(dimension)])
    updated_vec = F.zip_with(
        "vec", "pull", lambda x, total: x + total / F.greatest("n", F.lit(1))
    )
    for _ in range(n_rounds):
        centers = (
            map_with_targets(
                points, centers, compute_partial_sums, schema, by, whole_sets=True
            )
            .groupBy(*by, "id", "vec")
            .agg(F.sum("n").alias("n"), total_offset.alias("pull"))
            .select(*by, "id", updated_vec.alias("vec"))
            .checkpoint()
        )
    return centers


def k_means_from_centers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 12,
    n_rounds: int = 10,
    dimension: int = 32,
) -> DataFrame:
    """Fit ``k`` centroids to the feature vectors and write them to the ``centers`` table.

    Farthest-first initialization gives well-separated centers on the boundary of the data. The
    k-means iterations then move them toward the dense regions.
    """
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "k-means")
    output = VersionedFolder(spark, output_dir)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
        .persist()
    )
    try:
        initial_centers = farthest_first(points, k).withColumnsRenamed(
            {"id": "start_id", "pick": "id"}
        )
        initial_centers = initial_centers.checkpoint()
        centroids = k_means(points, initial_centers, dimension, n_rounds)
        cluster_stats = (
            with_nearest_center(points, centroids)
            .groupBy(F.col("center_id").alias("id"))
            .agg(F.count("*").alias("n_points"), F.sum("sq_dist").alias("sum_sq_dist"))
        )
        centers = (
            initial_centers.select("id", "start_id")
            .join(centroids, "id")
            .join(cluster_stats, "id", "left")
            .fillna(0, ["n_points", "sum_sq_dist"])
            .withColumnRenamed("id", "pick")
        )
        with output.new_version() as version_dir:
            centers.write.parquet(f"{version_dir}/centers")
    finally:
        points.unpersist()
    return spark.read.parquet(f"{version_dir}/centers").drop("vec")


def vector_label_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_centers: int = 8,
    n_rounds: int = 4,
    dimension: int = 32,
) -> DataFrame:
    """Fit a few ``centers`` per label and classify the non-training vectors by nearest center.

    Each label is clustered with k-means. Mislabeled points can shift a center into another class,
    so centers with a purity of 50% or less are dropped. The cluster centers replace the per-label
    means only if they make significantly fewer errors on a 20% validation split of the training
    data, which is excluded from clustering.
    """
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "label-classifier")
    output = VersionedFolder(spark, output_dir)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select("label", F.col("vec_id").alias("id"), "vec")
    )
    is_training = F.col("label").isNotNull() & (F.col("id") % HOLDOUT_EVERY != 0)
    id_hash = F.xxhash64(F.lit(DEFAULT_SEED), "id")
    training = points.filter(is_training)
    fit_split = training.filter(id_hash % 5 != 0)
    validation_split = training.filter(id_hash % 5 == 0)

    def predict(df: DataFrame, centers: DataFrame) -> DataFrame:
        centers = centers.withColumnRenamed("label", "predicted_label")
        return with_nearest_center(df, centers, carry=["predicted_label"])

    mean_vec = F.array(*[F.avg(F.get("vec", axis)) for axis in range(dimension)])
    label_means = (
        training.groupBy("label")
        .agg(F.min("id").alias("id"), mean_vec.alias("vec"))
        .checkpoint()
    )

    # Initialize centers from every POINTS_PER_CENTER-th point of each label, in hash order.
    rank = F.row_number().over(Window.partitionBy("label").orderBy(id_hash))
    initial_centers = (
        fit_split.withColumn("rank", rank)
        .filter(F.col("rank") <= max_centers * POINTS_PER_CENTER)
        .filter(F.col("rank") % POINTS_PER_CENTER == 0)
    )
    cluster_centers = k_means(
        fit_split, initial_centers, dimension, n_rounds, by=["label"]
    )

    is_correct = F.col("label") == F.col("predicted_label")
    high_purity_centers = (
        predict(fit_split, cluster_centers)
        .groupBy(F.col("center_id").alias("id"))
        .agg(F.avg(is_correct.cast("int")).alias("purity"))
        .filter(F.col("purity") > 0.5)
    )
    cluster_centers = cluster_centers.join(high_purity_centers, "id", "left_semi")
    cluster_centers = cluster_centers.unionByName(
        label_means.join(cluster_centers, "label", "left_anti")
    ).checkpoint()

    baseline_errors = predict(validation_split, label_means).filter(~is_correct).count()
    cluster_errors = (
        predict(validation_split, cluster_centers).filter(~is_correct).count()
    )
    std_error = math.sqrt(baseline_errors + cluster_errors)
    centers = (
        cluster_centers
        if baseline_errors - cluster_errors > 2 * std_error
        else label_means
    )

    points_to_score = points.filter(~is_training)
    if label_means.isEmpty():
        predictions = points_to_score.withColumn(
            "predicted_label", F.lit(None).cast("string")
        )
    else:
        predictions = predict(points_to_score, centers)
    predictions = predictions.select(
        F.col("id").alias("vec_id"), "label", "predicted_label"
    )

    with output.new_version() as version_dir:
        centers.write.parquet(f"{version_dir}/centers")
        predictions.write.parquet(f"{version_dir}/predictions")
        predictions = spark.read.parquet(f"{version_dir}/predictions")
        accuracy = predictions.agg(
            F.count("label").alias("n_held_out"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
        accuracy.write.parquet(f"{version_dir}/accuracy")
    log.info("On %d held-out vectors, the accuracy is %s", *accuracy.first())
    return predictions


def document_feed_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a document's feed using multinomial naive Bayes with add-one smoothing.

    The model is stored in the ``word_counts`` and ``feed_counts`` tables. For a document with ``m``
    in-vocabulary tokens, each feed's score is
    ``log(prior) + sum(log(count + 1)) - m * log(n_tokens + vocab_size)``. Words unseen in a feed
    contribute zero to the sum, so the model stays sparse.
    """
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "feed-classifier")
    output = VersionedFolder(spark, output_dir)
    docs = spark.read.parquet(f"{data_dir}/doc_lines.parquet").filter(
        F.col("line").isNotNull()
    )
    is_training = F.col("feed").isNotNull() & (F.col("doc_id") % HOLDOUT_EVERY != 0)
    training = docs.filter(is_training)
    docs_to_score = docs.filter(~is_training)

    with output.new_version() as version_dir:
        tokens = training.select("feed", F.explode(words("line")).alias("word"))
        word_counts = tokens.groupBy("feed", "word").agg(F.count("*").alias("cnt"))
        word_counts.write.parquet(f"{version_dir}/word_counts")
        word_counts = spark.read.parquet(f"{version_dir}/word_counts")

        feed_counts = (
            training.groupBy("feed")
            .agg(F.count("*").alias("n_docs"))
            .join(
                word_counts.groupBy("feed").agg(F.sum("cnt").alias("n_tokens")),
                "feed",
                "left",
            )
            .fillna(0, ["n_tokens"])
        )
        feed_counts.write.parquet(f"{version_dir}/feed_counts")
        feed_counts = spark.read.parquet(f"{version_dir}/feed_counts")

        predicted_feeds = _predict_feeds(docs_to_score, word_counts, feed_counts)
        predictions = docs_to_score.select("doc_id", "feed").join(
            predicted_feeds, "doc_id", "left"
        )
        predictions.write.parquet(f"{version_dir}/predictions")
        predictions = spark.read.parquet(f"{version_dir}/predictions")

        is_correct = F.col("feed") == F.col("predicted_feed")
        accuracy = predictions.agg(
            F.count("feed").alias("n_held_out"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
        accuracy.write.parquet(f"{version_dir}/accuracy")
    log.info("On %d held-out documents, the accuracy is %s", *accuracy.first())
    return predictions


def _predict_feeds(
    docs: DataFrame, word_counts: DataFrame, feed_counts: DataFrame
) -> DataFrame:
    """Return naive Bayes ``(doc_id, best_score, predicted_feed)`` rows; none for an empty model."""
    spark = docs.sparkSession
    vocabulary = word_counts.groupBy("word").agg(F.sum("cnt").alias("cnt")).checkpoint()
    vocab_size = vocabulary.count()
    n_feeds, n_docs = feed_counts.agg(F.count("*"), F.sum("n_docs")).first()

    # Scores sum the weights of a document's tokens. A sentinel token (a space, never a real word)
    # is appended to each document to add the log priors. The null feed counts in-vocabulary tokens.
    weights = (
        word_counts.select("word", "feed", F.log1p("cnt").alias("weight"))
        .union(
            feed_counts.select(
                F.lit(" "), "feed", F.log(F.col("n_docs") / F.lit(n_docs or 1))
            )
        )
        .union(vocabulary.select("word", F.lit(None), F.lit(1.0)))
        .checkpoint()
    )
    tokens = docs.select(
        "doc_id", F.explode(F.array_append(words("line"), " ")).alias("word")
    )

    # The most frequent words would skew a shuffle join. Broadcast as many as fit in one block,
    # allowing one weight per feed, and shuffle only the remaining rare words.
    max_frequent_words = block_rows(spark) // (n_feeds + 1)
    frequent_words = (
        vocabulary.union(feed_counts.agg(F.lit(" "), F.sum("n_docs")))
        .orderBy(F.desc("cnt"), "word")
        .limit(max_frequent_words)
        .select("word")
        .checkpoint()
    )
    frequent_weights = weights.join(F.broadcast(frequent_words), "word", "left_semi")
    rare_tokens = tokens.join(F.broadcast(frequent_words), "word", "left_anti")
    weight_sums = (
        tokens.join(F.broadcast(frequent_weights), "word")
        .union(rare_tokens.join(weights, "word"))
        .groupBy("doc_id", "feed")
        .agg(F.sum("weight").alias("evidence"))
    )

    null_feed_evidence = F.when(F.col("feed").isNull(), F.col("evidence")).otherwise(
        0.0
    )
    n_known = F.sum(null_feed_evidence).over(Window.partitionBy("doc_id"))
    log_normalizer = F.log(F.greatest(F.col("n_tokens") + vocab_size, F.lit(1)))
    score = F.col("evidence") - F.col("n_known") * log_normalizer
    feeds = F.broadcast(feed_counts) if n_feeds <= block_rows(spark) else feed_counts
    return (
        weight_sums.withColumn("n_known", n_known)
        .join(feeds, "feed")
        .groupBy("doc_id")
        .agg(
            F.max(score).alias("best_score"),
            F.min_by("feed", F.struct(-score, "feed")).alias("predicted_feed"),
        )
    )
