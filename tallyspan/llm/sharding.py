"""Partition a corpus into equally sized shards that co-locate linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only built-in Spark
functions. Linked documents start in random shards and move towards their neighbours until no move
reduces the edge cut. Outgoing documents free capacity for incoming ones, so full shards can still
exchange documents. Unlinked documents do not affect the cut and are assigned last to balance sizes.
"""

from collections import defaultdict
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.llm.offsets import with_offset
from tallyspan.sources.folders import checkpoint_and_count, require_checkpoint_dir

N_SHARDS = 24
ID_BYTES = 8
SALTS = 256
EDGES_PER_SALT = 128
MAX_HUB_SALTS = 65_536

# Approximate number of buckets for a round's candidate moves, with at least one per shard pair.
N_MOVE_BUCKETS = 65_536

# Release the slack in stages so that spare capacity remains when exchanges stall.
SLACK_SHARES = (0.75, 1.0)


def build_group_edges(df: DataFrame, group_col: str, star_bytes: float) -> DataFrame:
    """Build edges ``(a, b)`` connecting rows (``doc_id, size``) that share a ``group_col`` value.

    Each group forms a star graph centered on its smallest id, so there are fewer edges than rows. A
    group larger than ``star_bytes`` is split into up to 256 stars with connected centers, so it can
    span shards with a small edge cut.
    """
    members = df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        "size",
        F.col(group_col).alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    group_window = Window.partitionBy("group")
    n_stars = F.greatest(F.ceil(F.col("group_bytes") / star_bytes), F.lit(1))
    centers = (
        members.groupBy("group", "salt")
        .agg(
            F.count("*").alias("n"),
            F.sum("size").alias("bytes"),
            F.min("doc_id").alias("first"),
        )
        .withColumns(
            {
                "group_rows": F.sum("n").over(group_window),
                "group_bytes": F.sum("bytes").over(group_window),
                "group_center": F.min("first").over(group_window),
            }
        )
        .filter(F.col("group_rows") > 1)
        .withColumn("star", F.col("salt") % n_stars)
        .withColumn("center", F.min("first").over(Window.partitionBy("group", "star")))
    )
    is_center = F.col("doc_id") == F.col("center")
    parent_id = F.when(is_center, F.col("group_center")).otherwise(F.col("center"))
    return (
        members.join(centers, ["group", "salt"])
        .select(F.col("doc_id").alias("a"), parent_id.alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def salt_hub_edges(
    links: DataFrame, links_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Convert ``links`` (``a, b``) to salted edges that join on either endpoint without skew.

    Returns the edges ``(doc_id, doc_id_salt, neighbor, neighbor_salt)``, with every link in both
    directions, and the node degrees ``(doc_id, degree, n_salts)``. The edges of a hub (a document
    with degree above ``links_per_salt``) are spread over ``n_salts`` salts; all others use salt 0.
    """
    edges = (
        links.select(F.col("a").alias("doc_id"), F.col("b").alias("neighbor"))
        .union(links.select("b", "a"))
        .filter(F.col("doc_id") != F.col("neighbor"))
        .distinct()
        .checkpoint()
    )
    n_salts = F.least(F.ceil(F.col("degree") / links_per_salt), F.lit(MAX_HUB_SALTS))
    degrees = (
        edges.groupBy("doc_id")
        .agg(F.count("*").alias("degree"))
        .withColumn("n_salts", n_salts)
        .checkpoint()
    )
    hubs = degrees.filter(F.col("n_salts") > 1)
    if hubs.isEmpty():
        return (
            edges.withColumns({"doc_id_salt": F.lit(0), "neighbor_salt": F.lit(0)}),
            degrees,
        )

    # Hub edges are not identified until after this join, so it uses a fixed number of salts.
    hub_salts = hubs.select(
        "doc_id", "n_salts", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    for endpoint, other in [("doc_id", "neighbor"), ("neighbor", "doc_id")]:
        edges = (
            edges.withColumn("lane", F.pmod(F.xxhash64(other), F.lit(SALTS)))
            .join(
                hub_salts.toDF(endpoint, "n_salts", "lane"), [endpoint, "lane"], "left"
            )
            .withColumn(
                f"{endpoint}_salt",
                F.pmod(F.xxhash64(other), F.coalesce("n_salts", F.lit(1))),
            )
            .drop("lane", "n_salts")
        )
    return edges.checkpoint(), degrees


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacities: list[float],
    max_rounds: int | None,
) -> tuple[DataFrame, list[int]]:
    """Reassign ``nodes`` (``doc_id, size, n_salts, draw, shard``) to their neighbours' shards.

    ``edges`` come from ``salt_hub_edges``. For each of the increasing ``capacities``, shards
    exchange documents until no move is accepted; a final phase fills the remaining capacity. Every
    move reduces the edge cut, which guarantees termination, and none pushes a shard above the last
    capacity. Returns the nodes and the load of each shard.
    """
    phases = [(capacity, True) for capacity in capacities] + [(capacities[-1], False)]
    for round_no in count():
        load_by_shard = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
        loads = [load_by_shard.get(shard, 0) for shard in range(n_shards)]
        if not phases or round_no == max_rounds:
            return nodes, loads
        capacity, is_exchange = phases[0]
        headroom = F.lit([capacity - load for load in loads])[F.col("target")]

        moves = select_move_candidates(
            nodes, edges, n_shards, F.col("size") <= headroom, is_exchange, round_no
        )
        if moves.isEmpty():
            return nodes, loads
        accepted = (
            select_feasible_exchanges(moves, loads, capacity)
            if is_exchange
            else admit_moves_within_capacity(moves, headroom)
        )
        accepted, n_accepted = checkpoint_and_count(accepted.select("doc_id", "target"))
        if n_accepted:
            updated = nodes.join(accepted, "doc_id", "left")
            updated = updated.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
            nodes, _ = checkpoint_and_count(updated)
        else:
            phases.pop(0)


def select_move_candidates(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    fits: Column,
    is_exchange: bool,
    round_no: int,
) -> DataFrame:
    """Return the nodes whose move would reduce the edge cut, each with its ``target`` shard.

    Outside exchange phases, only shards where the node ``fits`` are considered. Conflicting moves
    are never returned together, so applying any subset reduces the cut.
    """
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    src_keys = ["doc_id", "doc_id_salt"]
    dst_keys = ["neighbor", "neighbor_salt"]
    neighbor_shards = nodes.select("doc_id", exploded_salt, "shard").toDF(
        *dst_keys, "target"
    )
    is_current_shard = F.col("target") == F.col("shard")
    external_votes = F.when(~is_current_shard & (fits | is_exchange), F.col("votes"))
    candidates = (
        edges.join(neighbor_shards, dst_keys)
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"))
        .join(nodes, "doc_id")
        .groupBy("doc_id", "size", "n_salts", "draw", "shard")
        .agg(
            F.max_by("target", external_votes * n_shards - F.col("target")).alias(
                "target"
            ),
            F.max(external_votes).alias("votes_away"),
            F.max(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
                "votes_home"
            ),
        )
        .withColumn("cut_change", F.col("votes_home") - F.col("votes_away"))
        .filter(F.col("cut_change") < 0)
        .checkpoint()
    )
    if candidates.isEmpty():
        return candidates

    # Two moves conflict if a document targets the shard its neighbour is leaving. Defer the move
    # that does not fit, or otherwise the one with the smaller cut reduction.
    tie_breaker = F.xxhash64("draw", F.lit(round_no))
    ranked_move = F.struct(
        ~fits, "cut_change", tie_breaker, "doc_id", "shard", "target"
    )
    src, dst = F.col("own"), F.col("rival")
    has_conflict = (src["target"] == dst["shard"]) | (dst["target"] == src["shard"])
    salted_candidates = candidates.select("doc_id", exploded_salt, ranked_move)
    deferred = (
        edges.join(salted_candidates.toDF(*dst_keys, "rival"), dst_keys)
        .join(salted_candidates.toDF(*src_keys, "own"), src_keys)
        .filter(has_conflict & (dst < src))
        .select("doc_id")
        .distinct()
    )
    return candidates.join(deferred, "doc_id", "left_anti").checkpoint()


def select_feasible_exchanges(
    moves: DataFrame, loads: list[int], capacity: float
) -> DataFrame:
    """Return moves that fit when applied together, counting capacity freed by outgoing moves.

    Moves are bucketed, and only bucket aggregates are collected to the driver. All buckets start as
    accepted. An overloaded shard then rejects incoming buckets, starting with those from the source
    shard with the most headroom.
    """
    keys = ["shard", "target", "lot"]
    moves = moves.withColumn(
        "lot", F.pmod("draw", F.lit(max(N_MOVE_BUCKETS // len(loads) ** 2, 1)))
    )
    buckets = moves.groupBy(keys).agg(
        F.sum("size").alias("bytes"), F.avg("cut_change").alias("cut")
    )

    headroom = [max(int(capacity) - load, 0) for load in loads]
    incoming: list[dict[int, list[Row]]] = [defaultdict(list) for _ in loads]
    for bucket in sorted(
        buckets.collect(), key=lambda bucket: (bucket.cut, bucket[:3])
    ):
        incoming[bucket.target][bucket.shard].append(bucket)
        headroom[bucket.target] -= bucket.bytes
        headroom[bucket.shard] += bucket.bytes
    while min(headroom) < 0:
        sources = incoming[headroom.index(min(headroom))]
        source = max(sources, key=lambda shard: (headroom[shard], shard))
        bucket = sources[source].pop()
        headroom[bucket.target] += bucket.bytes
        headroom[source] -= bucket.bytes
        if not sources[source]:
            del sources[source]

    accepted = [
        bucket[:3]
        for sources in incoming
        for group in sources.values()
        for bucket in group
    ]
    accepted = moves.sparkSession.createDataFrame(
        accepted, "shard int, target int, lot long"
    )
    return moves.join(F.broadcast(accepted), keys, "left_semi")


def admit_moves_within_capacity(moves: DataFrame, headroom: Column) -> DataFrame:
    """Accept moves into each shard, largest cut reduction first, up to its ``headroom``."""
    ranked_moves = with_offset(
        moves,
        "ahead",
        F.col("size"),
        "draw",
        ["target"],
        ["cut_change"],
        ties=["doc_id"],
    )
    return ranked_moves.filter(F.col("ahead") + F.col("size") <= headroom)


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    slack: float = 0.02,
    max_rounds: int | None = None,
    seed: int = 0,
    links_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index per shard) to ``doc_id, size`` rows.

    ``links`` (``a, b``) are pairs of ids to co-locate. A shard holds at most ``1 + slack`` times
    the mean shard size, plus one document. Iteration stops when no document can reduce the edge cut
    by moving to a shard with enough capacity, or after ``max_rounds`` if set. All columns of ``df``
    are shuffled, so drop the text first and join it back afterwards. A document's links are salted
    into groups of about ``links_per_salt``, which bounds task size without affecting the result.

    Duplicate links, self-loops and links to null or unknown ids are ignored. A null size counts as
    0. Rows with a null id are treated as unlinked. Linked rows with the same id move together, and
    every row gets its own slot. A document larger than a shard is not split. Existing ``shard`` and
    ``slot`` columns are overwritten. Ties go to the lower shard. Empty input produces empty output.
    """
    if n_shards < 1 or links_per_salt < 1 or slack < 0 or (max_rounds or 0) < 0:
        raise ValueError(
            "need n_shards >= 1, links_per_salt >= 1, slack >= 0 and max_rounds >= 0"
        )
    require_checkpoint_dir(df.sparkSession)
    docs = (
        df.drop("shard", "slot")
        .select(
            F.struct("*").alias("row"),
            "doc_id",
            F.coalesce("size", F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        .checkpoint()
        .withColumn("draw", F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row_id")))
    )
    total_bytes = docs.agg(F.sum("size")).first()[0] or 0

    edges, degrees = salt_hub_edges(links, links_per_salt)
    nodes = (
        docs.groupBy("doc_id")
        .agg(F.sum("size").alias("size"), F.min("draw").alias("draw"))
        .join(degrees, "doc_id")
        .checkpoint()
    )

    # Initial assignment: order linked documents randomly and split them into equally sized ranges.
    linked_bytes = nodes.agg(F.sum("size")).first()[0] or 0
    midpoint = F.col("ahead") + F.col("size") / 2
    nodes = (
        with_offset(nodes, "ahead", F.col("size"), "draw", ties=["doc_id"])
        .withColumn(
            "shard", F.floor(midpoint * n_shards / (linked_bytes + 1)).cast("int")
        )
        .drop("ahead")
        .checkpoint()
    )
    capacities = [
        (1 + fraction * slack) * total_bytes / n_shards for fraction in SLACK_SHARES
    ]
    nodes, loads = propagate_labels(nodes, edges, n_shards, capacities, max_rounds)

    # Water-filling: unlinked documents bring the least loaded shards up to a common target load.
    target_load = min(
        (total_bytes - linked_bytes + load) / n
        for n, load in enumerate(accumulate(sorted(loads)), 1)
    )
    ends = list(accumulate(max(target_load - load, 0.0) for load in loads))
    shard = F.least(
        F.size(F.filter(F.lit(ends), lambda end: end <= midpoint)), F.lit(n_shards - 1)
    )
    docs = docs.join(nodes.select("doc_id", "shard"), "doc_id", "left").checkpoint()
    unlinked = docs.filter(F.col("shard").isNull())
    assigned = (
        with_offset(unlinked, "ahead", F.col("size"), "draw", ties=["size", "row_id"])
        .withColumn("shard", shard)
        .drop("ahead")
        .unionByName(docs.filter(F.col("shard").isNotNull()))
        .checkpoint()
    )
    indexed = with_offset(
        assigned, "slot", F.lit(1), "draw", ["shard"], ties=["size", "row_id"]
    )
    return indexed.select("row.*", "shard", "slot")


def shard_layout(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    require_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    doc_metadata = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select(
            "doc_id",
            (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        )
        .checkpoint()
    )
    shard_bytes = (doc_metadata.agg(F.sum("size")).first()[0] or 1) / max(n_shards, 1)
    links = build_group_edges(doc_metadata, "digest", star_bytes=shard_bytes)
    return assign_shards(doc_metadata.drop("digest"), links, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(docs: DataFrame, layout: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, using a ``shard_layout`` result.

    Output is partitioned by shard, and each file holds a sorted range of ``slot``, so a large shard
    is written by multiple tasks. Rows with the same id and text are deduplicated, and the remaining
    row is written to each of their slots. Empty input produces a directory with no partitions.
    """
    text = F.coalesce("text", F.lit(""))
    join_key = F.struct(
        "doc_id",
        (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    slots = layout.select(
        F.struct("doc_id", "size", "text_crc32").alias("key"), "shard", "slot"
    )
    (
        docs.drop("shard", "slot")
        .select(join_key.alias("key"), F.struct("*").alias("doc"))
        .repartition("key")
        .dropDuplicates(["key"])
        .join(slots, "key")
        .orderBy("shard", "slot")
        .select("doc.*", "shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
