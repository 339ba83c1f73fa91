"""What the exact point jobs return with their default arguments, stated as DuckDB SQL.

The statements follow the definitions literally, with no pruning, and suit small tables only. They
read views that are named after the tables. Tests compare them with the jobs.
"""

from tallyspan.plans.counting_sql import utf16_order
from tallyspan.sources.sql import PARSED_POINT_LINES

SQ_DIST = "list_sum(list_transform(list_zip(a.vec, b.vec), lambda z: (z[1]-z[2]) * (z[1]-z[2])))"
PLANE_SQ_DIST = (
    "((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))"
)
SAME_GROUP = "a.grp IS NOT DISTINCT FROM b.grp"
SAMPLE_ORDER = "md5('1211142:' || id)"
IS_VALID_VECTOR = "len(vec) = 32 AND len(list_filter(vec, lambda x: isfinite(x))) = 32"
HAS_VALID_COORDINATES = "isfinite(lat) AND isfinite(lon)"

VECTORS = f"""
vectors AS (SELECT 0 AS grp, vec_id AS id, vec, label FROM feature_vectors WHERE {IS_VALID_VECTOR})"""

PICKUPS = f"""
rides AS (SELECT DISTINCT 0 AS grp, pickup_id AS id, [lat, lon] AS vec,
                 lat, lon, depot_id, picked_at
          FROM pickups WHERE {HAS_VALID_COORDINATES})"""

LINE_POINTS = f"""{PARSED_POINT_LINES},
points AS (SELECT 0 AS grp, line_id AS id, vec FROM parsed WHERE status = 'ok')"""

SHORTLIST_MEMBERS = f"""{VECTORS},
members AS (SELECT DISTINCT list_id AS grp, id, vec FROM shortlists JOIN vectors ON vec_id = id)"""


def bucket(n_buckets: int | str) -> str:
    """The id modulo a number, never negative."""
    return f"(id % {n_buckets} + {n_buckets}) % {n_buckets}"


def build_pairs_subquery(source: str) -> str:
    """A subquery ``(grp, id_a, id_b, sq_dist)`` of the unordered pairs within each set."""
    return f"""(SELECT a.grp, a.id AS id_a, b.id AS id_b, {SQ_DIST} AS sq_dist
                FROM {source} a JOIN {source} b ON {SAME_GROUP} AND a.id < b.id)"""


def build_traversal_ctes(
    name: str, source: str, go_on: str, grp: str = "grp", start: str = "NULL"
) -> str:
    """CTEs that end in ``name(grp, pick, id, vec, sq_dist)``, the farthest-first picks of each set.

    ``go_on`` is a condition on the latest pick ``b``, and ``start`` each point's squared distance
    to the centers that exist beforehand.
    """
    first = SAMPLE_ORDER if start == "NULL" else f"{start} DESC, id"
    return f"""
{name}_walk(grp, pick, id, vec, sq_dist, picked) AS (
  SELECT {grp}, 1::BIGINT, id, vec, {start}::DOUBLE,
         row_number() OVER (PARTITION BY {grp} ORDER BY {first}) = 1
  FROM {source}
  UNION ALL
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY nearest DESC, id) = 1
  FROM (SELECT a.grp, a.pick + 1, a.id, a.vec, least(a.sq_dist, {SQ_DIST}) AS nearest
        FROM {name}_walk a JOIN {name}_walk b ON {SAME_GROUP}
        WHERE b.picked AND NOT a.picked AND {go_on})),
{name} AS MATERIALIZED (SELECT grp, pick, id, vec, sq_dist FROM {name}_walk WHERE picked)"""


def matching(name: str, source: str, k: int | str) -> str:
    """CTEs that end in ``name(grp, pick, id, vec, sq_dist)``, the greedy matching of each set."""
    return f"""
{name}_pairs AS MATERIALIZED {build_pairs_subquery(source)},
{name}_walk(grp, ids, lengths) AS (
  SELECT grp, []::BIGINT[], []::DOUBLE[] FROM {source} GROUP BY grp HAVING count(*) > {k}
  UNION ALL
  SELECT a.grp, ids || first([id_a, id_b] ORDER BY sq_dist DESC, id_a, id_b),
         lengths || [max(sq_dist), max(sq_dist)]
  FROM (SELECT * FROM {name}_walk WHERE len(ids) + 2 <= {k}) a JOIN {name}_pairs b ON {SAME_GROUP}
  WHERE NOT list_contains(ids, id_a) AND NOT list_contains(ids, id_b)
  GROUP BY a.grp, ids, lengths),
{name}_paired AS (
  SELECT grp, generate_subscripts(ids, 1) AS turn, unnest(ids) AS id, unnest(lengths) AS sq_dist
  FROM {name}_walk WHERE len(ids) = {k} // 2 * 2),
{name} AS MATERIALIZED (
  SELECT * FROM (
    SELECT a.grp, row_number() OVER (PARTITION BY a.grp ORDER BY turn NULLS LAST, a.id) AS pick,
           a.id, a.vec, b.sq_dist
    FROM {source} a LEFT JOIN {name}_paired b ON {SAME_GROUP} AND a.id = b.id)
  WHERE pick <= {k})"""


DISTANCES_TO_PROBES = f"""
WITH {VECTORS}
SELECT a.id AS vec_id, probe_id, sqrt({SQ_DIST}) AS dist
FROM vectors a, (SELECT * FROM probe_vectors WHERE {IS_VALID_VECTOR}) b"""

PROBE_NEIGHBORS = f"""
SELECT probe_id, side,
       row_number() OVER (PARTITION BY probe_id, side
                          ORDER BY if(side = 'nearest', dist, -dist), vec_id) AS pos,
       vec_id, dist
FROM (SELECT *, unnest(['nearest', 'farthest']) AS side FROM ({DISTANCES_TO_PROBES}))
QUALIFY pos <= 10"""

AVERAGE_PAIRWISE_DISTANCE = f"""
WITH {VECTORS}
SELECT (SELECT count(*) FROM vectors) AS n_points, count(*) AS n_pairs,
       avg(sqrt(sq_dist)) AS avg_dist
FROM {build_pairs_subquery("vectors")}"""

NEAREST_DEPOT = f"""
WITH {PICKUPS}
SELECT a.id AS pickup_id, arg_min(b.depot_id, ({PLANE_SQ_DIST}, b.depot_id)) AS nearest_depot_id,
       sqrt(min({PLANE_SQ_DIST})) AS dist
FROM rides a, (SELECT * FROM depots WHERE {HAS_VALID_COORDINATES}) b GROUP BY a.id"""

DEPOT_CATCHMENTS = f"""
SELECT d.depot_id, count(pickup_id) AS n_points,
       count(*) FILTER (p.depot_id = d.depot_id) AS n_served,
       avg(dist) AS avg_dist, max(dist) AS radius
FROM (SELECT depot_id FROM depots WHERE {HAS_VALID_COORDINATES}) d
LEFT JOIN ({NEAREST_DEPOT}) ON nearest_depot_id = d.depot_id
LEFT JOIN (SELECT DISTINCT pickup_id, depot_id FROM pickups) p USING (pickup_id)
GROUP BY d.depot_id"""

FARTHEST_POINT_PER_PLAN = f"""
WITH {PICKUPS}
SELECT plan_name, n_sites, arg_min(id, (-nearest, id)) AS pickup_id, sqrt(max(nearest)) AS radius
FROM (SELECT plan_name, a.id, count(*) AS n_sites, min({PLANE_SQ_DIST}) AS nearest
      FROM rides a, (SELECT * FROM site_plans WHERE {HAS_VALID_COORDINATES}) b GROUP BY ALL)
GROUP BY ALL"""

ISOLATED_PICKUPS = f"""
WITH {PICKUPS}
SELECT a.id AS pickup_id, count(*) - 1 AS n_neighbors
FROM rides a JOIN rides b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
WHERE sqrt({PLANE_SQ_DIST}) <= 0.01005 GROUP BY a.id HAVING count(*) - 1 < 3"""

SHORTLIST_PAIR_DISTANCES = f"""
WITH {SHORTLIST_MEMBERS} SELECT grp AS list_id, id_a, id_b, sqrt(sq_dist) AS dist FROM {build_pairs_subquery("members")}"""

SHORTLIST_SCORES = f"""
WITH {SHORTLIST_MEMBERS}
SELECT list_id, (SELECT count(*) FROM members WHERE members.grp = list_id) AS n_points,
       avg(sqrt(sq_dist)) AS avg_dist, sqrt(min(sq_dist)) AS min_dist,
       coalesce(sqrt(max(sq_dist)), 0) AS diameter
FROM (SELECT DISTINCT list_id FROM shortlists) LEFT JOIN {build_pairs_subquery("members")} ON grp = list_id
GROUP BY list_id"""

DIVERSE_SHORTLISTS = f"""
WITH RECURSIVE {SHORTLIST_MEMBERS}, {matching("chosen", "members", 5)}
SELECT grp AS list_id, pick, id AS vec_id FROM chosen"""

FARTHEST_UNLISTED_PAIR = f"""
WITH {VECTORS}, unlisted AS (SELECT * FROM vectors ANTI JOIN shortlists ON vec_id = id)
SELECT id_a, id_b, sqrt(sq_dist) AS dist, (SELECT count(*) FROM unlisted) AS n_candidates
FROM {build_pairs_subquery("unlisted")} ORDER BY sq_dist DESC, id_a, id_b LIMIT 1"""

DIAMETER_REPORT = f"""
WITH RECURSIVE {LINE_POINTS}, {build_traversal_ctes("centers", "points", "b.pick < 8")},
flat AS MATERIALIZED (SELECT id, vec[1] AS w, vec[2] AS x, vec[3] AS y, vec[4] AS z FROM points),
methods(method, sq_dist) AS (
  SELECT 'exact', max((a.w - b.w) * (a.w - b.w) + (a.x - b.x) * (a.x - b.x)
                      + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))
  FROM flat a, flat b
  UNION ALL
  SELECT 'sampled', max({SQ_DIST})
  FROM points a, (SELECT * FROM points ORDER BY {SAMPLE_ORDER} LIMIT 8) b
  UNION ALL
  SELECT 'k_center', max(sq_dist) FROM {build_pairs_subquery("centers")})
SELECT method, (SELECT count(*) FROM points) AS n_points, coalesce(sqrt(sq_dist), 0) AS max_distance
FROM methods"""

PICKUP_DIAMETER = f"""
WITH {PICKUPS},
widest AS (SELECT a.id AS id_a, b.id AS id_b, {PLANE_SQ_DIST} AS sq_dist
           FROM rides a JOIN rides b ON a.id < b.id ORDER BY sq_dist DESC, id_a, id_b LIMIT 1)
SELECT (SELECT count(*) FROM rides) AS n_points, coalesce(sqrt(max(sq_dist)), 0) AS diameter,
       max(id_a) AS id_a, max(id_b) AS id_b
FROM widest"""

DIAMETER_PER_DEPOT = f"""
WITH {PICKUPS},
widest AS (
  SELECT a.depot_id, min({{'shortness': -{PLANE_SQ_DIST}, 'id_a': a.id, 'id_b': b.id}}) AS pair
  FROM rides a JOIN rides b ON a.depot_id IS NOT DISTINCT FROM b.depot_id AND a.id < b.id
  GROUP BY 1)
SELECT a.depot_id, n_points, coalesce(sqrt(-pair.shortness), 0) AS diameter, pair.id_a, pair.id_b
FROM (SELECT depot_id, count(*) AS n_points FROM rides GROUP BY 1) a
LEFT JOIN widest b ON a.depot_id IS NOT DISTINCT FROM b.depot_id"""

DIAMETER_BRACKET = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("centers", "vectors", "b.pick < 32")},
reach AS (SELECT min({SQ_DIST}) AS nearest FROM vectors a, centers b GROUP BY a.id)
SELECT *, center_diameter + 2 * radius AS upper_bound
FROM (SELECT (SELECT count(*) FROM centers) AS n_centers,
             (SELECT coalesce(sqrt(max(sq_dist)), 0) FROM {build_pairs_subquery("centers")}) AS center_diameter,
             (SELECT coalesce(sqrt(max(nearest)), 0) FROM reach) AS radius)"""

FARTHEST_NEIGHBORS = f"""
WITH {PICKUPS},
reach AS MATERIALIZED (
  SELECT a.id, a.lat, a.lon, max({PLANE_SQ_DIST}) AS sq_dist FROM rides a, rides b GROUP BY ALL),
farthest AS (SELECT a.id, min(b.id) AS farthest_id FROM reach a, rides b
             WHERE {PLANE_SQ_DIST} - a.sq_dist = 0 AND xor(a.id, b.id) <> 0 GROUP BY a.id)
SELECT id AS pickup_id, farthest_id, sqrt(sq_dist) AS dist
FROM reach LEFT JOIN farthest USING (id)"""

K_CENTER_TRAVERSAL = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("centers", "vectors", "b.pick < 50")}
SELECT pick, id AS vec_id, sqrt(sq_dist) AS dist FROM centers"""

K_CENTER_CLUSTERS = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("centers", "vectors", "b.pick < 20")},
assigned AS (SELECT a.id, label, arg_min(pick, ({SQ_DIST}, pick)) AS pick, min({SQ_DIST}) AS nearest
             FROM vectors a, centers b GROUP BY a.id, label),
counts AS (SELECT pick, label, count(*) AS cnt, max(nearest) AS widest FROM assigned GROUP BY ALL)
SELECT pick, id AS center_id, coalesce(sum(cnt), 0)::BIGINT AS n_points,
       coalesce(sqrt(max(widest)), 0) AS radius,
       first(label ORDER BY cnt DESC, {utf16_order("label")}) FILTER (label NOT NULL) AS top_label,
       coalesce(max(cnt) FILTER (label NOT NULL), 0) AS top_cnt
FROM centers LEFT JOIN counts USING (pick) GROUP BY pick, id"""

K_CENTER_PER_DEPOT = f"""
WITH RECURSIVE {PICKUPS}, {build_traversal_ctes("centers", "rides", "b.pick < 7", "depot_id")}
SELECT grp AS depot_id, pick, id AS pickup_id,
       sqrt(lead(sq_dist, 1, 0) OVER (PARTITION BY grp ORDER BY pick)) AS radius
FROM centers QUALIFY pick <= 6"""

CENTER_COUNT_CURVE = f"""
WITH RECURSIVE {PICKUPS}, {build_traversal_ctes("centers", "rides", "b.pick < 33")},
curve AS (SELECT pick AS k, sqrt(lead(sq_dist, 1, 0) OVER (ORDER BY pick)) AS radius FROM centers),
turns AS (SELECT grp, pick AS id, vec FROM centers)
SELECT k, radius, coalesce(sqrt(max(sq_dist)), 0) AS center_diameter, avg(sqrt(sq_dist)) AS avg_dist
FROM curve LEFT JOIN {build_pairs_subquery("turns")} ON id_b <= k WHERE k <= 32 GROUP BY k, radius"""

COVER_WITHIN_RADIUS = f"""
WITH RECURSIVE {PICKUPS}, {build_traversal_ctes("centers", "rides", "coalesce(sqrt(b.sq_dist) > 0.75, true)")}
SELECT pick, id AS pickup_id, sqrt(lead(sq_dist, 1, 0) OVER (ORDER BY pick)) AS radius
FROM centers QUALIFY coalesce(sqrt(sq_dist) > 0.75, true)"""

NEW_DEPOT_SITES = f"""
WITH RECURSIVE {PICKUPS},
served AS MATERIALIZED (
  SELECT *, (SELECT min({PLANE_SQ_DIST}) FROM (SELECT * FROM depots WHERE {HAS_VALID_COORDINATES}) b) AS gap
  FROM rides a),
{build_traversal_ctes("sites", "served", "b.pick < 10", start="gap")},
gains AS (
  SELECT pick, {SQ_DIST} < least(gap, 'inf'::DOUBLE, min({SQ_DIST}) OVER (
           PARTITION BY a.id ORDER BY pick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS won
  FROM served a, sites b)
SELECT pick, id AS pickup_id, sqrt(sq_dist) AS dist, count(*) FILTER (won) AS n_gained
FROM sites JOIN gains USING (pick) GROUP BY ALL"""

CORESET_BY_GROUP = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("centers", "vectors", "b.pick < 8", bucket(32))}
SELECT grp AS group_no, pick, id AS vec_id FROM centers"""

WEIGHTED_CORESET = f"""
WITH RECURSIVE {PICKUPS}, grouped AS (SELECT {bucket(64)} AS grp, id, vec FROM rides),
{build_traversal_ctes("centers", "grouped", "b.pick < 16")},
assigned AS (SELECT a.grp, arg_min(pick, ({SQ_DIST}, pick)) AS pick, min({SQ_DIST}) AS nearest
             FROM grouped a JOIN centers b USING (grp) GROUP BY a.grp, a.id)
SELECT grp AS group_no, pick, id AS pickup_id, count(nearest) AS weight,
       coalesce(sqrt(max(nearest)), 0) AS radius
FROM centers LEFT JOIN assigned USING (grp, pick) GROUP BY ALL"""

TIERED_CORESETS = f"""
WITH RECURSIVE {PICKUPS}, dated AS (SELECT * FROM rides WHERE picked_at IS NOT NULL),
{build_traversal_ctes("daily", "dated", "b.pick < 12", "picked_at::DATE")},
{build_traversal_ctes("weekly", "daily", "b.pick < 12", "date_trunc('week', grp)::DATE")},
{build_traversal_ctes("overall", "weekly", "b.pick < 12", "NULL::DATE")}
SELECT 'day' AS tier, grp AS starts_on, pick, id AS pickup_id FROM daily
UNION ALL SELECT 'week', grp, pick, id FROM weekly
UNION ALL SELECT 'all', grp, pick, id FROM overall"""

DIVERSITY_REPORT = f"""
WITH RECURSIVE {LINE_POINTS}, {build_traversal_ctes("centers", "points", "b.pick < 16", bucket(64))},
coreset AS (SELECT 0 AS grp, id, vec FROM centers), {matching("chosen", "coreset", 16)}
SELECT pick, id AS line_id, (SELECT count(*) FROM points) AS n_points,
       (SELECT avg(sqrt(sq_dist)) FROM {build_pairs_subquery("chosen")}) AS avg_dist
FROM chosen"""

DIVERSE_EMBEDDINGS = f"""
WITH RECURSIVE points AS (
  SELECT vec_id AS id, embedding::DOUBLE[] AS vec FROM embeddings
  WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
{build_traversal_ctes("centers", "points", "b.pick < 7", bucket(4))},
coreset AS (SELECT 0 AS grp, id, vec FROM centers), {matching("chosen", "coreset", 7)}
SELECT pick, id AS vec_id, (SELECT avg(sqrt(sq_dist)) FROM {build_pairs_subquery("chosen")}) AS avg_dist
FROM chosen"""

DIVERSE_PICKUPS = f"""
WITH RECURSIVE {PICKUPS}, {build_traversal_ctes("centers", "rides", "b.pick < 16", bucket(64))},
coreset AS (SELECT 0 AS grp, id, vec FROM centers), {matching("chosen", "coreset", 16)}
SELECT pick, id AS pickup_id, vec[1] AS lat, vec[2] AS lon,
       (SELECT avg(sqrt(sq_dist)) FROM {build_pairs_subquery("chosen")}) AS avg_dist
FROM chosen"""

GREEDY_MATCHING = f"""
WITH RECURSIVE {VECTORS}, {matching("chosen", "vectors", 7)}
SELECT pick, id AS vec_id, sqrt(sq_dist) AS pair_dist FROM chosen"""

DIVERSE_PER_LABEL = f"""
WITH RECURSIVE {VECTORS},
{build_traversal_ctes("centers", "vectors", "b.pick < 6", f"struct_pack(label, part := {bucket(8)})")},
coresets AS (SELECT grp.label AS grp, id, vec FROM centers), {matching("chosen", "coresets", 6)}
SELECT grp AS label, pick, id AS vec_id FROM chosen"""

DIVERSITY_SWEEP = f"""
WITH RECURSIVE {VECTORS},
grid AS (SELECT k, unnest([1, 8, 64])::BIGINT AS n FROM (SELECT unnest([4, 8, 16])::BIGINT AS k)),
runs AS (SELECT struct_pack(k, n, part := {bucket("n")}) AS grp, id, vec FROM vectors, grid),
{build_traversal_ctes("centers", "runs", "b.pick < b.grp.k")},
coresets AS (SELECT struct_pack(k := grp.k, n := grp.n) AS grp, id, vec FROM centers),
{matching("chosen", "coresets", "grp.k")}
SELECT k, n AS n_groups,
       (SELECT count(*) FROM coresets WHERE grp = struct_pack(k, n)) AS coreset_size,
       (SELECT avg(sqrt(sq_dist)) FROM {build_pairs_subquery("chosen")} WHERE grp = struct_pack(k, n)) AS avg_dist
FROM grid"""

DIVERSITY_BY_METHOD = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("centers", "vectors", "b.pick < 10")},
{matching("paired", "vectors", 10)},
chosen(grp, id, vec) AS (
  (SELECT 'random', id, vec FROM vectors ORDER BY {SAMPLE_ORDER} LIMIT 10)
  UNION ALL SELECT 'k_center', id, vec FROM centers
  UNION ALL SELECT 'matching', id, vec FROM paired)
SELECT method, avg(sqrt(sq_dist)) AS avg_dist, sqrt(min(sq_dist)) AS min_dist
FROM (SELECT unnest(['random', 'k_center', 'matching']) AS method)
LEFT JOIN {build_pairs_subquery("chosen")} ON grp = method GROUP BY method"""

K_MEANS_FIT = f"""
WITH RECURSIVE {VECTORS}, {build_traversal_ctes("starts", "vectors", "b.pick < 12")},
means(turn, pick, vec) AS (
  SELECT 0, pick, vec FROM starts
  UNION ALL
  SELECT turn + 1, pick, coalesce(moved.vec, means.vec)
  FROM means LEFT JOIN (
    SELECT pick, list(x ORDER BY axis) AS vec
    FROM (SELECT pick, axis, avg(x) AS x
          FROM (SELECT pick, generate_subscripts(vec, 1) AS axis, unnest(vec) AS x
                FROM (SELECT a.vec, arg_min(pick, ({SQ_DIST}, pick)) AS pick
                      FROM vectors a, means b GROUP BY a.id, a.vec))
          GROUP BY pick, axis)
    GROUP BY pick) moved USING (pick)
  WHERE turn < 10),
assigned AS (SELECT arg_min(pick, ({SQ_DIST}, pick)) AS pick, min({SQ_DIST}) AS nearest
             FROM vectors a, means b WHERE turn = 10 GROUP BY a.id)
SELECT pick, id AS start_id, count(nearest) AS n_points, coalesce(sum(nearest), 0) AS sum_sq_dist
FROM starts LEFT JOIN assigned USING (pick) GROUP BY pick, id"""

# The distance of two parsed lines, written out because every pair of a table is measured.
LINE_SQ_DIST = " + ".join(f"(a.x{i} - b.x{i}) * (a.x{i} - b.x{i})" for i in range(1, 5))

FLAT_LINE_POINTS = f"""{PARSED_POINT_LINES},
points AS MATERIALIZED (
  SELECT line_id AS id, landed_on, vec[1] AS x1, vec[2] AS x2, vec[3] AS x3, vec[4] AS x4
  FROM parsed JOIN (SELECT line_id, landed_on FROM point_lines) USING (line_id)
  WHERE status = 'ok')"""

NEAREST_NEIGHBOR_GRAPH = f"""
WITH {FLAT_LINE_POINTS},
reach AS (SELECT a.id, list_max(min({LINE_SQ_DIST}, 5)) AS sq_reach
          FROM points a JOIN points b ON a.id <> b.id GROUP BY a.id),
links AS MATERIALIZED (
  SELECT a.id AS line_id,
         row_number() OVER (PARTITION BY a.id ORDER BY {LINE_SQ_DIST}, b.id) AS pos,
         b.id AS neighbor_id, sqrt({LINE_SQ_DIST}) AS dist
  FROM (points JOIN reach USING (id)) a JOIN points b ON a.id <> b.id AND {LINE_SQ_DIST} <= sq_reach
  QUALIFY pos <= 5)
SELECT a.*, b.pos IS NOT NULL AS is_mutual
FROM links a LEFT JOIN links b ON a.line_id = b.neighbor_id AND a.neighbor_id = b.line_id"""

LOCAL_OUTLIER_FACTORS = f"""
WITH {FLAT_LINE_POINTS},
places AS MATERIALIZED (SELECT min(id) AS id, x1, x2, x3, x4 FROM points GROUP BY ALL),
reach AS MATERIALIZED (SELECT a.id, list_max(min({LINE_SQ_DIST}, 10)) AS sq_reach
                       FROM places a JOIN places b ON a.id <> b.id GROUP BY a.id),
links AS MATERIALIZED (
  SELECT a.id, b.id AS neighbor_id, sqrt({LINE_SQ_DIST}) AS dist
  FROM (places JOIN reach USING (id)) a JOIN places b ON a.id <> b.id AND {LINE_SQ_DIST} <= sq_reach
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY {LINE_SQ_DIST}, b.id) <= 10),
spacings AS (SELECT links.id, max(dist) AS k_dist, avg(greatest(dist, sqrt(sq_reach))) AS spacing
             FROM links JOIN reach ON neighbor_id = reach.id GROUP BY links.id),
scores AS (SELECT a.id, a.k_dist, a.spacing * avg(1 / nullif(b.spacing, 0)) AS factor
           FROM links JOIN spacings a USING (id) JOIN spacings b ON neighbor_id = b.id
           GROUP BY a.id, a.k_dist, a.spacing)
SELECT points.id AS line_id, k_dist, factor
FROM points JOIN places USING (x1, x2, x3, x4) LEFT JOIN scores ON places.id = scores.id"""

RADIUS_NEIGHBOR_COUNTS = f"""
WITH {PICKUPS},
pairs AS (SELECT a.id, sqrt({PLANE_SQ_DIST}) AS dist
          FROM rides a JOIN rides b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01)
SELECT id AS pickup_id, radius, count(*) - 1 AS n_neighbors
FROM pairs JOIN unnest([0.00055, 0.00205, 0.00505]::DOUBLE[]) radii(radius) ON dist <= radius
GROUP BY id, radius"""

PAIR_COUNT_CURVE = f"""
WITH {FLAT_LINE_POINTS},
pairs AS (SELECT a.id, sqrt({LINE_SQ_DIST}) AS dist
          FROM points a JOIN points b ON sqrt({LINE_SQ_DIST}) <= 2),
counts AS (
  SELECT radius, count(*) - 1 AS n
  FROM pairs JOIN unnest([0.25, 0.5, 1, 2]::DOUBLE[]) radii(radius) ON dist <= radius
  GROUP BY id, radius),
curve AS (SELECT radius, (sum(n) // 2)::BIGINT AS n_pairs, avg(n) AS avg_neighbors,
                 max(n) AS max_neighbors, count(*) FILTER (n = 0) AS n_isolated
          FROM counts GROUP BY radius)
SELECT *, ln(n_pairs / nullif(lag(n_pairs) OVER w, 0)) / ln(radius / lag(radius) OVER w) AS growth
FROM curve WINDOW w AS (ORDER BY radius)"""

DELIVERY_NOVELTY = f"""
WITH {FLAT_LINE_POINTS},
matches AS (
  SELECT a.id, a.landed_on, count(b.id) AS n_centers, sqrt(min({LINE_SQ_DIST})) AS gap,
         arg_min(b.id, ({LINE_SQ_DIST}, b.id)) AS match_id
  FROM points a LEFT JOIN points b ON b.landed_on < a.landed_on GROUP BY ALL)
SELECT landed_on, count(*) AS n_points, max(n_centers) AS n_centers,
       count(*) FILTER (gap = 0) AS n_known, avg(gap) AS avg_gap, max(gap) AS radius,
       arg_min(id, (-gap, id)) FILTER (gap IS NOT NULL) AS farthest_id,
       arg_min(match_id, (-gap, id)) AS match_id
FROM matches GROUP BY landed_on"""

DENSITY_PEAKS = f"""
WITH RECURSIVE {FLAT_LINE_POINTS},
positions AS (SELECT min(id) AS id, x1, x2, x3, x4 FROM points GROUP BY ALL),
crowds AS MATERIALIZED (
  SELECT a.*, count(*) AS density
  FROM positions a JOIN points b ON sqrt({LINE_SQ_DIST}) <= 2 GROUP BY ALL),
steps AS MATERIALIZED (
  SELECT a.id, arg_min(b.id, ({LINE_SQ_DIST}, b.id)) AS parent_id,
         sqrt(min({LINE_SQ_DIST})) AS parent_dist
  FROM crowds a JOIN crowds b
    ON sqrt({LINE_SQ_DIST}) <= 8
   AND (b.density > a.density OR b.density = a.density AND b.id < a.id)
  GROUP BY a.id),
trees AS (SELECT id, id AS peak_id FROM crowds ANTI JOIN steps USING (id)
          UNION ALL
          SELECT steps.id, peak_id FROM steps JOIN trees ON parent_id = trees.id),
results AS (FROM crowds JOIN trees USING (id) LEFT JOIN steps USING (id))
SELECT points.id AS line_id, density, parent_id, parent_dist, peak_id
FROM points JOIN results USING (x1, x2, x3, x4)"""

DEPOT_RELOCATIONS = f"""
WITH {PICKUPS},
sites AS (SELECT * FROM depots WHERE {HAS_VALID_COORDINATES}),
places AS (SELECT min(site_id) AS site_id, lat, lon FROM site_plans WHERE {HAS_VALID_COORDINATES}
           GROUP BY ALL),
ways AS MATERIALIZED (
  SELECT a.id, a.lat, a.lon, arg_min(b.depot_id, ({PLANE_SQ_DIST}, b.depot_id)) AS depot_id,
         sqrt(min({PLANE_SQ_DIST})) AS nearest,
         coalesce(sqrt(min({PLANE_SQ_DIST}, 2)[2]), 'infinity') AS second
  FROM rides a, sites b GROUP BY a.id, a.lat, a.lon),
offers AS (SELECT depot_id, site_id, nearest, second, sqrt({PLANE_SQ_DIST}) AS dist
           FROM ways a, places b),
openings AS (SELECT site_id, sum(least(dist, nearest) - nearest) AS change FROM offers GROUP BY 1),
detours AS (SELECT depot_id, site_id, sum(least(dist, second) - least(dist, nearest)) AS detour
            FROM offers GROUP BY ALL),
moves AS (SELECT depot_id, site_id, change + coalesce(detour, 0) AS moving_change
          FROM (FROM sites, openings) LEFT JOIN detours USING (depot_id, site_id)
          QUALIFY row_number() OVER (PARTITION BY depot_id ORDER BY moving_change, site_id) = 1),
closings AS (SELECT depot_id, sum(second - nearest) AS change FROM ways GROUP BY 1)
SELECT depot_id, coalesce(change, 0) AS closing_change, site_id, moving_change
FROM sites LEFT JOIN closings USING (depot_id) LEFT JOIN moves USING (depot_id)
WHERE EXISTS (FROM rides)"""
