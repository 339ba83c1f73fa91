"""DuckDB reference queries over views of the input tables, used in tests to verify the loaders."""

PARSED_CLASS_LINES = """
parsed AS (
  SELECT line_id, landed_on, status,
         CASE WHEN status = 'ok' THEN number END AS item_id,
         CASE WHEN status = 'ok' THEN fields[2] END AS label
  FROM (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
                THEN try_cast(fields[1] AS BIGINT) END AS number,
           CASE WHEN coalesce(rtrim(line, ' '), '') = '' THEN 'blank'
                WHEN number IS NULL THEN 'bad_id'
                WHEN len(fields) < 2 THEN 'no_class'
                ELSE 'ok' END AS status
    FROM class_lines))"""

PARSED_POINT_LINES = r"""
parsed AS (
  SELECT line_id, status, CASE WHEN status = 'ok' THEN try_cast(fields AS DOUBLE[]) END AS vec
  FROM (
    SELECT line_id, fields,
           CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'blank'
                WHEN len(list_filter(fields, lambda f:
                       regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND isfinite(try_cast(f AS DOUBLE)))) < len(fields) THEN 'bad_number'
                WHEN len(fields) <> 4 THEN 'wrong_dimension'
                ELSE 'ok' END AS status
    FROM (SELECT line_id, rtrim(line, ',') AS text, string_split(text, ',') AS fields
          FROM point_lines)))"""

CLASS_LINE_PARSE_RESULTS = f"""
WITH {PARSED_CLASS_LINES}
SELECT line_id, status, item_id, label FROM parsed"""

POINT_LINE_PARSE_RESULTS = f"""
WITH {PARSED_POINT_LINES}
SELECT line_id, status, vec[1] AS x1, vec[2] AS x2, vec[3] AS x3, vec[4] AS x4 FROM parsed"""

VECTOR_STATUS_PER_DAY = """
SELECT added_on,
       CASE WHEN vec IS NULL THEN 'missing'
            WHEN len(vec) <> 32 THEN 'wrong_dimension'
            WHEN list_count(vec) < 32 THEN 'null_coordinate'
            WHEN len(list_filter(vec, lambda x: isfinite(x))) < 32 THEN 'not_finite'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, min(vec_id) AS first_vec_id
FROM feature_vectors GROUP BY ALL"""

VECTOR_PROFILE = """
SELECT dim, count(*) AS n_points, min(x) AS min_x, max(x) AS max_x, avg(x) AS mean_x
FROM (SELECT generate_subscripts(vec, 1) AS dim, unnest(vec) AS x FROM feature_vectors
      WHERE len(vec) = 32 AND len(list_filter(vec, lambda x: isfinite(x))) = 32)
GROUP BY dim"""
