"""Reference SQL for the archive reports, over views ``articles`` and ``landed_lines``.

DuckDB dialect. File time is the epoch milliseconds in ``feed-<ms>.jsonl``.
"""

ARCHIVE_QUALITY_SQL = r"""
WITH d AS (SELECT file_name, source, title, url, ts, count(*) AS n
           FROM articles GROUP BY ALL)
SELECT file_name, sum(n) AS rows,
       coalesce(sum(n) FILTER (WHERE source IS NULL AND title IS NULL AND url IS NULL AND ts IS NULL), 0) AS null_rows,
       coalesce(sum(n) FILTER (WHERE ts IS NULL), 0) AS null_ts,
       coalesce(sum(n) FILTER (WHERE title IS NOT NULL
                               AND regexp_replace(title, '^[\s\x1c-\x1f\x{3000}\xa0\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{1680}\x85]+', '') = ''), 0)
         AS blank_title,
       sum(n - 1) AS repeated,
       timezone('UTC', min(ts)) AS min_ts, timezone('UTC', max(ts)) AS max_ts
FROM d GROUP BY file_name
"""

SOURCE_STORY_COUNTS_SQL = """
WITH s AS (SELECT source, title, url, ts, count(*) AS n FROM articles
           WHERE source IS NOT NULL GROUP BY ALL)
SELECT source, sum(n) AS sightings, count(*) AS stories, sum(n) / count(*) AS ratio
FROM s GROUP BY source
"""

LANDING_LAG_SQL = r"""
WITH l AS (
  SELECT source,
         (TRY_CAST(regexp_extract(file_name, '^feed-(\d+)\.jsonl$', 1) AS BIGINT) * 1000 - epoch_us(ts)) / 1e6 AS lag
  FROM articles
  WHERE source IS NOT NULL AND ts IS NOT NULL
)
SELECT source, count(*) AS n, CAST(min(lag) AS DOUBLE) AS min_lag, CAST(max(lag) AS DOUBLE) AS max_lag,
       CAST(avg(lag) AS DOUBLE) AS avg_lag,
       CAST(quantile_disc(lag, 0.5) AS DOUBLE) AS median_lag,
       CAST(count(*) FILTER (WHERE lag > 10800) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY source
"""

STORY_SIGHTINGS_SQL = """
SELECT source, title, url, timezone('UTC', ts) AS ts, count(*) AS sightings, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM articles WHERE source IS NOT NULL OR title IS NOT NULL
GROUP BY source, title, url, ts
"""

COMPACT_ARCHIVE_SQL = """
SELECT file_name, source, title, url, timezone('UTC', ts) AS ts, CAST(timezone('UTC', ts) AS DATE) AS day
FROM articles
"""

LANDED_DUPLICATES_SQL = """
SELECT file_name, line_no, CAST(min(line_no) OVER (PARTITION BY file_name, line) AS INTEGER) AS first_line_no
FROM landed_lines WHERE line <> ''
QUALIFY line_no <> first_line_no
"""

# Unicode white space (Java's White_Space set) plus U+001C..U+001F.
_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

CROSS_SOURCE_STORIES_SQL = (
    r"""
WITH h AS (
  SELECT trim(regexp_replace(lower(replace(title, chr(304), 'i' || chr(775))), '"""
    + _WS
    + r"""+', ' ', 'g')) AS headline,
         source, ts
  FROM articles
  WHERE source IS NOT NULL AND title IS NOT NULL
    AND regexp_replace(title, '"""
    + _WS
    + r"""+', '', 'g') <> ''
)
SELECT headline, count(DISTINCT source) AS n_sources, count(*) AS sightings,
       timezone('UTC', min(ts)) AS first_ts, list_sort(list_distinct(list(source))) AS sources
FROM h GROUP BY headline HAVING count(DISTINCT source) >= 2
"""
)

SOURCE_LEAD_SQL = (
    r"""
WITH h AS (
  SELECT trim(regexp_replace(lower(replace(title, chr(304), 'i' || chr(775))), '"""
    + _WS
    + r"""+', ' ', 'g')) AS headline,
         source, ts
  FROM articles
  WHERE source IS NOT NULL AND title IS NOT NULL AND ts IS NOT NULL
    AND regexp_replace(title, '"""
    + _WS
    + r"""+', '', 'g') <> ''
),
ps AS (SELECT headline, source, min(ts) AS first_ts FROM h GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY headline ORDER BY first_ts, source) AS rn,
             count(*) OVER (PARTITION BY headline) AS n
      FROM ps),
shared AS (SELECT source, count(*) AS shared FROM r WHERE n >= 2 GROUP BY source),
led AS (SELECT a.source, count(*) AS led,
               avg((epoch_us(b.first_ts) - epoch_us(a.first_ts)) / 1e6) AS avg_lead_s
        FROM r a JOIN r b ON a.headline = b.headline AND a.rn = 1 AND b.rn = 2
        GROUP BY a.source)
SELECT s.source, s.shared, coalesce(l.led, 0) AS led,
       CAST(coalesce(l.led, 0) AS DOUBLE) / s.shared AS led_share,
       round(l.avg_lead_s, 3) AS avg_lead_s
FROM shared s LEFT JOIN led l USING (source)
"""
)

PUBLISHING_SESSIONS_SQL = """
WITH timed AS (
    SELECT source, title, url, ts,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY source ORDER BY ts) < INTERVAL 2 HOUR THEN 0 ELSE 1 END AS opens
    FROM articles WHERE source IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY source ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM timed
)
SELECT source, min(ts) AS session_start, max(ts) AS session_end,
       count(DISTINCT struct_pack(title := title, url := url)) AS stories, count(*) AS sightings
FROM numbered GROUP BY source, session
"""
