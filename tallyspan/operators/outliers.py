"""Local outlier factor (LOF): score each point's density relative to that of its neighbors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.joins import join_lookup_table
from tallyspan.operators.neighbors import nearest_neighbors
from tallyspan.sources.folders import require_checkpoint_dir


def local_outlier_factors(points: DataFrame, k: int) -> DataFrame:
    """Return ``(id, k_dist, factor)``, each point's local outlier factor (Breunig et al., 2000).

    The reachability distance to a neighbor is the larger of the actual distance and that neighbor's
    ``k_dist``, the distance to its own ``k``-th nearest neighbor. The factor is the average ratio
    of a point's mean reachability distance to those of its ``k`` neighbors: about 1 inside a
    cluster of any density, and well above 1 for an outlier. This detects outliers near a dense
    cluster, which no single radius can distinguish from a sparse cluster.

    Duplicates would have zero reachability distance, so points are deduplicated by position,
    keeping the smallest id, and all points at a position share its result. Ties are broken by
    smallest id. With ``k`` or fewer positions, all others are neighbors; a single position gets
    nulls. Ids must be unique. The points are read twice, so persist them if costly to compute.
    """
    require_checkpoint_dir(points.sparkSession)
    positions = points.groupBy("vec").agg(F.min("id").alias("id")).checkpoint()
    neighbors = nearest_neighbors(positions, positions, k, among="other")
    # The edge table has many narrow rows, which are much faster to read from cache than checkpoint.
    edges = neighbors.select(
        "id", "neighbor_id", F.sqrt("sq_dist").alias("dist")
    ).persist()
    try:
        scores = (
            _compute_outlier_factors(edges)
            .join(positions, "id")
            .drop("id")
            .checkpoint()
        )
    finally:
        edges.unpersist()

    # Using a hash as the leading join key avoids nearly all array comparisons when sorting.
    join_inputs = points.select("id", "vec"), scores
    hashed = (df.withColumn("hash", F.xxhash64("vec")) for df in join_inputs)
    return join_lookup_table(*hashed, ["hash", "vec"], "left").drop("hash", "vec")


def _compute_outlier_factors(edges: DataFrame) -> DataFrame:
    """Compute ``(id, k_dist, factor)`` from the k-NN graph edges ``(id, neighbor_id, dist)``."""

    # Use lookup joins to handle skew: in high dimensions one point can be a neighbor of very many.
    def join_neighbor_values(values: DataFrame) -> DataFrame:
        return join_lookup_table(
            edges, values.toDF("neighbor_id", "theirs").checkpoint(), ["neighbor_id"]
        )

    reachability = (
        join_neighbor_values(edges.groupBy("id").agg(F.max("dist")))
        .groupBy("id")
        .agg(
            F.max("dist").alias("k_dist"),
            F.avg(F.greatest("dist", "theirs")).alias("spacing"),
        )
        .checkpoint()
    )
    return (
        join_neighbor_values(
            reachability.select("id", F.try_divide(F.lit(1.0), "spacing"))
        )
        .groupBy("id")
        .agg(F.avg("theirs").alias("density_around"))
        .join(reachability, "id")
        .select(
            "id", "k_dist", (F.col("spacing") * F.col("density_around")).alias("factor")
        )
    )
