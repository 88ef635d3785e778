"""Reference SQL for the volume queries, over the view ``articles`` (DuckDB dialect).

Hours and days are taken in UTC wall-clock time.
"""

SOURCE_COUNTS_SQL = """
SELECT source, count(*) AS count FROM articles GROUP BY source
"""

SOURCE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS rank,
       source, count
FROM (SELECT source, count(*) AS count FROM articles GROUP BY source)
"""

HOURLY_VOLUME_SQL = """
SELECT {'start': hour, 'end': hour + INTERVAL 1 HOUR} AS window, count
FROM (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS count
      FROM articles WHERE ts IS NOT NULL GROUP BY 1)
"""

HOURLY_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hour) AS INTEGER) AS rank, hour, count
FROM (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS count
      FROM articles WHERE ts IS NOT NULL GROUP BY 1)
"""

SOURCE_HOURLY_VOLUME_SQL = """
SELECT source, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS count
FROM articles WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_SOURCE_VOLUME_SQL = """
SELECT day, source, count, count / sum(count) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, source, count(*) AS count
      FROM articles WHERE ts IS NOT NULL GROUP BY 1, 2)
"""

BUSIEST_HOURS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, hour) AS INTEGER) AS rank, hour, count
FROM (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS count
      FROM articles WHERE ts IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

HOURLY_SERIES_FILLED_SQL = """
WITH h AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS count
           FROM articles WHERE ts IS NOT NULL GROUP BY 1),
     g AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
           FROM h HAVING count(*) > 0)
SELECT g.hour, coalesce(h.count, 0) AS count FROM g LEFT JOIN h ON h.hour = g.hour
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT file_name, max(ts) AS file_max FROM articles GROUP BY file_name),
w AS (SELECT file_name,
             max(file_max) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 3 HOUR AS wm
      FROM f),
r AS (SELECT date_trunc('hour', timezone('UTC', a.ts)) AS hour,
             coalesce(timezone('UTC', date_trunc('hour', a.ts) + INTERVAL 1 HOUR) <= timezone('UTC', w.wm), false) AS late
      FROM articles a JOIN w USING (file_name) WHERE a.ts IS NOT NULL)
SELECT hour, count(*) FILTER (WHERE late) AS late, count(*) AS total
FROM r GROUP BY hour HAVING count(*) FILTER (WHERE late) > 0
"""
