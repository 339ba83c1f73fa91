"""Jobs on shortlists: large numbers of small feature vector sets, such as search results.

A list's points are its distinct members that have a valid vector. Members with a null or unknown id
or an invalid vector are ignored. Oversized lists are split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.columns import is_valid_vector
from tallyspan.operators.blocks import block_rows
from tallyspan.operators.distances import pair_distances, pair_statistics
from tallyspan.operators.matching import greedy_matching
from tallyspan.sources.folders import require_checkpoint_dir


def pairwise_distances(
    spark: SparkSession, data_dir: str, dimension: int = 32
) -> DataFrame:
    """Return the distance matrix of each list, with one row per unordered pair of points."""
    members = spark.read.parquet(f"{data_dir}/shortlists.parquet")
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    points = _join_member_vectors(
        members, vectors.filter(is_valid_vector("vec", dimension))
    )
    return pair_distances(points, by=["list_id"])


def shortlist_diversity_scores(
    spark: SparkSession, data_dir: str, dimension: int = 32
) -> DataFrame:
    """Score each list by its mean, minimum and maximum pairwise distance."""
    members = spark.read.parquet(f"{data_dir}/shortlists.parquet")
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    points = _join_member_vectors(
        members, vectors.filter(is_valid_vector("vec", dimension))
    )
    return (
        members.select("list_id")
        .distinct()
        .join(pair_statistics(points, by=["list_id"]), "list_id", "left")
        .fillna(0, ["n_points", "diameter"])
        .select("list_id", "n_points", "avg_dist", "min_dist", "diameter")
    )


def diversify_shortlists(
    spark: SparkSession, data_dir: str, k: int = 5, dimension: int = 32
) -> DataFrame:
    """Select ``k`` mutually distant members of each list by greedy matching."""
    members = spark.read.parquet(f"{data_dir}/shortlists.parquet")
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    points = _join_member_vectors(
        members, vectors.filter(is_valid_vector("vec", dimension))
    )
    selected = greedy_matching(points, k, by=["list_id"])
    return selected.select("list_id", "pick", F.col("id").alias("vec_id"))


def farthest_remaining_pair(
    spark: SparkSession, data_dir: str, dimension: int = 32
) -> DataFrame:
    """Return the farthest pair of vectors not on any shortlist, or no rows if there is no pair."""
    require_checkpoint_dir(spark)
    shortlisted_ids = (
        spark.read.parquet(f"{data_dir}/shortlists.parquet").select("vec_id").distinct()
    )
    candidates = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .join(shortlisted_ids, "vec_id", "left_anti")
        .select(F.col("vec_id").alias("id"), "vec")
        .checkpoint()
    )
    # With only two points, avg_dist is the distance between them.
    return (
        greedy_matching(candidates, 2)
        .agg(
            F.min("id").alias("id_a"),
            F.max("id").alias("id_b"),
            F.max("avg_dist").alias("dist"),
        )
        .filter(F.col("dist").isNotNull())
        .withColumn("n_candidates", F.lit(candidates.count()).cast("long"))
    )


def _join_member_vectors(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return checkpointed ``(list_id, id, vec)`` rows for the distinct members of each list.

    A vector that appears on most lists is a hot key that would skew a plain join. Its membership
    rows are therefore salted by ``list_id``, and the vector is replicated once per salt.
    """
    spark = members.sparkSession
    require_checkpoint_dir(spark)
    block_size = block_rows(spark)
    members = members.filter(F.col("vec_id").isNotNull()).select("list_id", "vec_id")
    hot_keys = F.broadcast(
        members.groupBy("vec_id")
        .agg(F.ceil(F.count("*") / block_size).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
        .orderBy(F.desc("n_salts"), "vec_id")
        .limit(block_size)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_members = (
        members.distinct()
        .join(hot_keys, "vec_id", "left")
        .select(
            "list_id", "vec_id", F.pmod(F.xxhash64("list_id"), n_salts).alias("salt")
        )
    )
    salted_vectors = vectors.join(hot_keys, "vec_id", "left").select(
        "vec_id", "vec", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    )
    return (
        salted_members.join(salted_vectors, ["vec_id", "salt"])
        .select("list_id", F.col("vec_id").alias("id"), "vec")
        .checkpoint()
    )
