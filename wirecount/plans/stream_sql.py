"""Reference SQL for the stream queries over the stored tables (DuckDB dialect).

Each statement gives the final result a stream query must reach once all
input is processed, whatever the grouping of files into triggers.
"""

from ..operators import keyword_sql, volume_sql

SOURCE_COUNTS_SQL = volume_sql.SOURCE_COUNTS_SQL
HOURLY_VOLUME_SQL = volume_sql.HOURLY_VOLUME_SQL
WORD_COUNTS_SQL = keyword_sql.WORD_COUNTS_SQL
HOURLY_KEYWORD_COUNTS_SQL = keyword_sql.HOURLY_KEYWORD_COUNTS_SQL

# Every archive row once, unchanged.
ARTICLE_SCAN_SQL = """
SELECT file_name, source, title, url, timezone('UTC', ts) AS ts FROM articles
"""

# Source, hour and keyword counts as one table marked by kind.
FANOUT_SQL = keyword_sql.KEYWORD_ROWS + """
SELECT 'source' AS kind, source AS name, CAST(NULL AS TIMESTAMP) AS hour, count(*) AS count
FROM articles GROUP BY source
UNION ALL
SELECT 'hour', NULL, date_trunc('hour', timezone('UTC', ts)), count(*)
FROM articles WHERE ts IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'word', word, NULL, count(*) FROM kw GROUP BY word
"""

# Windows closed by a 3-hour watermark when files are read one per trigger in
# file_name order; rows whose window had closed before their file are dropped.
HOURLY_FINAL_SQL = """
WITH f AS (SELECT file_name, max(ts) AS file_max FROM articles GROUP BY file_name),
w AS (SELECT file_name,
             max(file_max) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 3 HOUR AS wm
      FROM f),
r AS (SELECT date_trunc('hour', timezone('UTC', a.ts)) AS hour, timezone('UTC', w.wm) AS wm
      FROM articles a JOIN w USING (file_name) WHERE a.ts IS NOT NULL),
fin AS (SELECT timezone('UTC', max(ts)) - INTERVAL 3 HOUR AS fwm FROM articles)
SELECT {'start': hour, 'end': hour + INTERVAL 1 HOUR} AS window, count(*) AS count
FROM r, fin
WHERE (wm IS NULL OR hour + INTERVAL 1 HOUR > wm) AND hour + INTERVAL 1 HOUR <= fin.fwm
GROUP BY hour
"""


DURABLE_HOURLY_SQL = (
    'SELECT CAST(w."window".start AS DATE) AS day, w."window".start AS hour, w.count FROM ('
    + HOURLY_FINAL_SQL
    + ") w"
)

# The dashboard's ranked panels without the brief.
PANELS_SQL = keyword_sql.KEYWORD_ROWS + """
SELECT 'source' AS panel, CAST(row_number() OVER (ORDER BY count(*) DESC, source NULLS LAST) AS INTEGER) AS rank,
       source AS name, CAST(NULL AS TIMESTAMP) AS hour, count(*) AS count
FROM articles GROUP BY source
UNION ALL
SELECT 'hour', CAST(row_number() OVER (ORDER BY h) AS INTEGER), NULL, h, n
FROM (SELECT date_trunc('hour', timezone('UTC', ts)) AS h, count(*) AS n FROM articles WHERE ts IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'keyword', CAST(r AS INTEGER), word, NULL, n
FROM (SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS r FROM kw GROUP BY word) WHERE r <= 20
"""
