"""Density peak clustering, which separates clusters even when their boundaries touch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.components import connected_components
from tallyspan.operators.joins import join_lookup_table
from tallyspan.operators.neighbors import nearest_neighbors
from tallyspan.operators.ranges import count_within
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.folders import require_checkpoint_dir


def density_peaks(points: DataFrame, radius: float, separation: float) -> DataFrame:
    """Assign each point to a peak and return ``(id, density, parent_id, parent_dist, peak_id)``.

    A point's density is the number of points within ``radius``, including itself. Its parent is the
    nearest denser point within ``separation``. A point without one is a peak and has null parent
    columns; every other point belongs to the peak at the root of its parent chain (Rodriguez and
    Laio, 2014). Peaks are therefore more than ``separation`` apart, and an outlier is a low-density
    peak. An infinite ``separation`` gives one peak, and the largest ``parent_dist`` values then
    indicate which separation to choose.

    Points are deduplicated by position, keeping the smallest id, so duplicates cause no hot keys.
    All points at a position share its result. Ties in density and in parent distance are broken in
    favor of the smaller id. Ids must be unique, and empty input returns no rows.
    """
    if not separation >= 0:
        raise ValueError(f"separation must not be negative, got {separation}")
    require_checkpoint_dir(points.sparkSession)
    points = points.select("id", "vec").checkpoint()
    positions = points.groupBy("vec").agg(F.min("id").alias("id")).checkpoint()
    counts = count_within(positions, points, [radius]).select("id", "n_within")

    # Ranking samples its input for range partitioning, so checkpoint to avoid recomputing counts.
    densities = positions.join(counts.toDF("id", "density"), "id").checkpoint()
    ranked = (
        with_running_total(densities, [F.desc("density"), "id"], "density")
        .select("id", "vec", "density", F.col("pos").alias("tag"))
        .checkpoint()
    )
    parent_edges = nearest_neighbors(
        ranked, ranked, 1, among="earlier", radius=separation
    ).checkpoint()

    # A parent ranks before its child, so the smallest rank in a component is its peak. This takes
    # only a few joins regardless of the length of the parent chains.
    roots = connected_components(
        parent_edges.select("tag", "neighbor_tag").toDF("a", "b")
    )
    parents = parent_edges.select("tag", "neighbor_id", F.sqrt("sq_dist"))
    assignments = (
        ranked.join(parents.toDF("tag", "parent_id", "parent_dist"), "tag", "left")
        .join(roots.toDF("tag", "root"), "tag", "left")
        .withColumn("root", F.coalesce("root", "tag"))
        .checkpoint()
    )
    peaks = assignments.filter(F.isnull("parent_id")).select(
        "root", F.col("id").alias("peak_id")
    )
    results = (
        join_lookup_table(assignments, peaks, ["root"])
        .select("vec", "density", "parent_id", "parent_dist", "peak_id")
        .checkpoint()
    )
    return join_lookup_table(points, results, ["vec"]).drop("vec")
