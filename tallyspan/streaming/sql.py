"""DuckDB reference queries used in tests to verify the final output of the exact streaming jobs."""

from tallyspan.plans.counting_sql import TOKENS, utf16_order
from tallyspan.plans.geometry_sql import NEAREST_DEPOT
from tallyspan.sources.sql import PARSED_CLASS_LINES

RUNNING_WORD_COUNTS = f"""
WITH {TOKENS}
SELECT word, count(*) AS cnt, max(written_at) AS last_written_at FROM tokens GROUP BY word"""

DAILY_CLASS_REPORT = f"""
WITH {PARSED_CLASS_LINES}
SELECT landed_on, sum(n_good)::BIGINT AS n_items, sum(n_lines - n_good)::BIGINT AS n_malformed,
       count(label) AS n_labels,
       first(label ORDER BY n_good DESC, {utf16_order("label")}) AS top_label,
       max(n_good) AS top_cnt
FROM (SELECT landed_on, label, count(*) AS n_lines, count(label) AS n_good FROM parsed GROUP BY ALL)
GROUP BY landed_on"""

HOURLY_SERVICE_COUNTS = """
SELECT date_trunc('hour', picked_at) AS hour_start, service, count(*) AS cnt,
       count(*) FILTER (received_at > picked_at + INTERVAL 10 MINUTES) AS n_late
FROM (SELECT DISTINCT pickup_id, service, picked_at, received_at FROM pickups)
WHERE picked_at IS NOT NULL GROUP BY ALL"""

COVERAGE_ALERTS = f"SELECT * FROM ({NEAREST_DEPOT}) WHERE dist > 0.15"
