"""DuckDB reference queries for the word and class jobs with their default arguments.

The queries read views named after the input tables. Tests compare their results with job output.
"""

from tallyspan.sources.sql import PARSED_CLASS_LINES


def utf16_order(expr: str) -> str:
    """Build a SQL sort key for UTF-16 order, where U+E000 to U+FFFF follow higher code points."""
    return rf"regexp_replace({expr}, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')"


WORD_LENGTH = r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))"

WORDS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                ELSE string_split(rtrim(line, ' '), ' ') END"""

TOKENS = f"""
docs AS (SELECT *, {WORDS} AS words FROM doc_lines WHERE line IS NOT NULL),
tokens AS (SELECT doc_id, feed, landed_on, written_at,
                  generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM docs)"""

ITEMS = f"{PARSED_CLASS_LINES}, items AS (SELECT * FROM parsed WHERE status = 'ok')"

WORD_REPORT = f"""
WITH {TOKENS}
SELECT (SELECT count(*) FROM docs) AS n_docs, count(*) AS n_words,
       (sum({WORD_LENGTH}) // count(*))::BIGINT AS avg_len
FROM (SELECT DISTINCT word FROM tokens)"""

WORD_POSITIONS = f"WITH {TOKENS} SELECT doc_id, pos, word FROM tokens"

DOCUMENT_TERM_COUNTS = f"""
WITH {TOKENS} SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY ALL"""

DOCUMENT_WORD_SUMMARY = f"""
WITH {TOKENS}, terms AS (SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY ALL)
SELECT doc_id, coalesce(sum(cnt), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       first(word ORDER BY cnt DESC, {utf16_order("word")}) AS top_word,
       coalesce(max(cnt), 0) AS top_cnt
FROM docs LEFT JOIN terms USING (doc_id) GROUP BY doc_id"""

WORD_COUNTS = f"""
WITH {TOKENS}
SELECT word, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word"""

FEED_WORD_COUNTS = f"""
WITH {TOKENS}
SELECT feed, word, count(*) AS cnt,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM tokens GROUP BY ALL"""

RANKED_VOCABULARY = rf"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n'))
         AS line
  FROM documents WHERE text <> ''),
counts AS (SELECT word, count(*) AS cnt FROM (SELECT unnest({WORDS}) AS word FROM lines) GROUP BY 1)
SELECT word, cnt, row_number() OVER ranking AS pos,
       sum(cnt) OVER ranking / sum(cnt) OVER () AS cum_share
FROM counts WINDOW ranking AS (ORDER BY cnt DESC, {utf16_order("word")})"""

TOP_WORDS_PER_FEED = f"""
WITH {TOKENS}
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY cnt DESC, {utf16_order("word")}) AS pos,
       word, cnt, cnt / sum(cnt) OVER (PARTITION BY feed) AS share
FROM (SELECT feed, word, count(*) AS cnt FROM tokens GROUP BY ALL) QUALIFY pos <= 20"""

FEED_VOCABULARY = f"""
WITH {TOKENS},
counts AS (SELECT feed, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_feeds
           FROM tokens GROUP BY feed, word),
feeds AS (SELECT feed, count(*) AS n_docs FROM docs GROUP BY feed)
SELECT f.feed, n_docs, coalesce(sum(cnt), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       count(*) FILTER (n_feeds = 1) AS n_own_words, avg({WORD_LENGTH}) AS avg_len_exact,
       floor(avg({WORD_LENGTH}))::BIGINT AS avg_len
FROM feeds f LEFT JOIN counts c ON f.feed IS NOT DISTINCT FROM c.feed GROUP BY f.feed, n_docs"""

WORD_LENGTH_HISTOGRAM = f"""
WITH {TOKENS}
SELECT {WORD_LENGTH} AS word_len, count(DISTINCT word) AS n_words, count(*) AS n_tokens
FROM tokens GROUP BY 1"""

VOCABULARY_GROWTH = f"""
WITH {TOKENS},
used AS (SELECT DISTINCT written_at::DATE AS used_on, word FROM tokens),
firsts AS (SELECT min(used_on) AS first_on FROM used GROUP BY word),
days AS (SELECT written_at::DATE AS written_on, count(*) AS n_docs FROM docs
         WHERE written_at IS NOT NULL GROUP BY 1)
SELECT written_on, n_docs,
       (SELECT count(*) FROM used WHERE used_on = written_on) AS n_words,
       (SELECT count(*) FROM firsts WHERE first_on = written_on) AS n_new_words,
       (SELECT count(*) FROM firsts WHERE first_on <= written_on) AS vocabulary_size
FROM days"""

FEED_WORD_DISTANCES = f"""
WITH {TOKENS},
shares AS (SELECT feed, word, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
           FROM tokens WHERE feed IS NOT NULL GROUP BY feed, word),
feeds AS (SELECT DISTINCT feed, {utf16_order("feed")} AS place FROM shares),
pairs AS (SELECT a.feed AS feed_a, b.feed AS feed_b FROM feeds a JOIN feeds b ON a.place < b.place),
gaps AS (SELECT feed_a, feed_b, word, count(*) AS n_users,
                sum(CASE WHEN feed = feed_a THEN share ELSE -share END) AS gap
         FROM pairs JOIN shares ON feed IN (feed_a, feed_b) GROUP BY ALL)
SELECT feed_a, feed_b, count(*) FILTER (n_users = 2) AS n_shared_words, sqrt(sum(gap * gap)) AS dist
FROM gaps GROUP BY ALL"""

CLASS_SHARES_WITHOUT_KEY = f"""
WITH {ITEMS}
SELECT label, count(*) AS cnt, count(*) / sum(count(*)) OVER () AS share
FROM items WHERE label <> 'Unsorted' GROUP BY label"""

CLASS_COUNTS_BY_ID_BUCKET = f"""
WITH {ITEMS}
SELECT *, sum(cnt) OVER (PARTITION BY bucket)::BIGINT AS bucket_size,
       sum(cnt) OVER (PARTITION BY label)::BIGINT AS label_total
FROM (SELECT (item_id % 16 + 16) % 16 AS bucket, label, count(*) AS cnt FROM items GROUP BY ALL)"""

CONFLICTING_ITEMS = f"""
WITH {ITEMS}
SELECT item_id, sum(cnt)::BIGINT AS n_lines, count(*) AS n_labels,
       first(label ORDER BY cnt DESC, {utf16_order("label")}) AS top_label, max(cnt) AS top_cnt
FROM (SELECT item_id, label, count(*) AS cnt FROM items GROUP BY ALL)
GROUP BY item_id HAVING count(*) > 1"""

TOP_SERVICE_PER_DEPOT_DAY = f"""
SELECT depot_id, picked_on,
       first(service ORDER BY cnt DESC, {utf16_order("service")}) AS top_service,
       max(cnt) AS top_cnt, sum(cnt)::BIGINT AS n_pickups, count(*) AS n_services
FROM (SELECT depot_id, picked_at::DATE AS picked_on, service, count(DISTINCT pickup_id) AS cnt
      FROM pickups WHERE service IS NOT NULL AND picked_at IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

CURRENT_CLASS_COUNTS = """
SELECT label, count(*) AS cnt, max(changed_at) AS last_changed_at
FROM (SELECT * FROM label_changes WHERE item_id IS NOT NULL AND changed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE label IS NOT NULL GROUP BY label"""

BUCKET_SKEW = """
WITH choices AS (
  SELECT key_name, unnest([4, 7, 64, 1000])::BIGINT AS n_buckets
  FROM (SELECT unnest(['pickup_id', 'depot_id']) AS key_name)),
keyed AS (SELECT 'pickup_id' AS key_name, pickup_id AS value FROM pickups
          UNION ALL SELECT 'depot_id', depot_id FROM pickups WHERE depot_id IS NOT NULL),
buckets AS (
  SELECT key_name, n_buckets, (value % n_buckets + n_buckets) % n_buckets AS bucket,
         count(value) AS size
  FROM choices LEFT JOIN keyed USING (key_name) GROUP BY ALL)
SELECT key_name, n_buckets, sum(size)::BIGINT AS n_rows, count(bucket) AS n_used,
       max(size) AS max_size, first(bucket ORDER BY size DESC, bucket) AS max_bucket,
       max(size) * n_buckets / nullif(sum(size), 0) AS skew
FROM buckets GROUP BY key_name, n_buckets"""
