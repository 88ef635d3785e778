"""Reference SQL for the keyword queries, over views ``articles`` and ``stopwords``.

These statements state the results in plain SQL (DuckDB dialect) and serve
as independent checks of the DataFrame operators. Times are bucketed in UTC
wall-clock time. ``İ`` is lower-cased to ``i`` plus a combining dot, as in
full Unicode lower-casing.
"""

# Keyword occurrences: one row per a-z run of 4+ letters that is not a stopword.
KEYWORD_ROWS = """
WITH tok AS (
  SELECT a.file_name, a.source, a.ts, a.title,
         unnest(regexp_extract_all(lower(replace(a.title, chr(304), 'i' || chr(775))), '[a-z]{4,}')) AS word
  FROM articles a WHERE a.title IS NOT NULL
),
kw AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL))
"""

TOKENIZE_SQL = """
SELECT a.file_name, a.source, CAST(t.pos AS INTEGER) AS pos, t.word
FROM articles a,
     LATERAL (SELECT unnest(w) AS word, unnest(range(1, len(w) + 1)) AS pos
              FROM (SELECT regexp_extract_all(lower(replace(a.title, chr(304), 'i' || chr(775))), '[a-z]+') AS w)) t
WHERE a.title IS NOT NULL
"""

LONG_TOKENS_SQL = """
SELECT file_name, source,
       unnest(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[a-z]{4,}')) AS word
FROM articles WHERE title IS NOT NULL
"""

DROP_STOPWORDS_SQL = KEYWORD_ROWS + "SELECT file_name, source, word FROM kw"

STOPWORDS_REMOVED_SQL = """
WITH tok AS (
  SELECT unnest(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[a-z]{4,}')) AS word
  FROM articles WHERE title IS NOT NULL
)
SELECT word, count(*) AS removed FROM tok
WHERE word IN (SELECT word FROM stopwords) GROUP BY word
"""

WORD_COUNTS_SQL = KEYWORD_ROWS + "SELECT word, count(*) AS count FROM kw GROUP BY word"

TOP_KEYWORDS_SQL = KEYWORD_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM kw GROUP BY word)
QUALIFY rank <= 20
"""

TOP_KEYWORDS_PER_SOURCE_SQL = KEYWORD_ROWS + """
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM (SELECT source, word, count(*) AS count FROM kw WHERE source IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 20
"""

TOP_KEYWORDS_PER_DAY_SQL = KEYWORD_ROWS + """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word, count(*) AS count
      FROM kw WHERE ts IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 20
"""

HOURLY_KEYWORD_COUNTS_SQL = KEYWORD_ROWS + """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, word, count(*) AS count
FROM kw WHERE ts IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_TRENDS_SQL = KEYWORD_ROWS + """,
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word, count(*) AS today
      FROM kw WHERE ts IS NOT NULL GROUP BY 1, 2),
first_day AS (SELECT min(CAST(timezone('UTC', ts) AS DATE)) AS fd FROM articles WHERE ts IS NOT NULL),
r AS (SELECT d.day, d.word, d.today, coalesce(p.today, 0) AS yesterday, d.today - coalesce(p.today, 0) AS rise
      FROM d LEFT JOIN d p ON p.word = d.word AND p.day = d.day - 1, first_day
      WHERE d.day > first_day.fd)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank,
       word, today, yesterday, rise
FROM r WHERE rise > 0
QUALIFY rank <= 10
"""

KEYWORD_SPIKES_SQL = KEYWORD_ROWS + """,
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, word, count(*) AS count
      FROM kw WHERE ts IS NOT NULL GROUP BY 1, 2),
first_day AS (SELECT min(CAST(timezone('UTC', ts) AS DATE)) AS fd FROM articles WHERE ts IS NOT NULL),
b AS (SELECT d.day, d.word, d.count,
             coalesce((SELECT sum(p.count) FROM d p
                       WHERE p.word = d.word AND p.day BETWEEN d.day - 7 AND d.day - 1), 0) / 7.0 AS base
      FROM d, first_day WHERE d.day - 7 >= first_day.fd)
SELECT day, word, count, CAST(base AS DOUBLE) AS base,
       CASE WHEN base > 0 THEN count / base END AS ratio
FROM b WHERE count >= 10 AND count >= 3 * base
"""

KEYWORD_FIRST_SEEN_SQL = KEYWORD_ROWS + """
SELECT word, count(*) AS count, min(ts) AS first_ts,
       first(source ORDER BY ts, source NULLS LAST) FILTER (WHERE ts IS NOT NULL) AS first_source
FROM kw GROUP BY word
"""

KEYWORD_SOURCE_SPREAD_SQL = KEYWORD_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY n_sources DESC, count DESC, word) AS INTEGER) AS rank,
       word, n_sources, count
FROM (SELECT word, count(DISTINCT source) AS n_sources, count(*) AS count FROM kw GROUP BY word)
QUALIFY rank <= 50
"""

KEYWORD_COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, title FROM articles WHERE title IS NOT NULL),
tok AS (SELECT rid, unnest(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[a-z]{4,}')) AS word
        FROM r),
w AS (SELECT DISTINCT rid, word FROM tok WHERE word NOT IN (SELECT word FROM stopwords)),
p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS titles
      FROM w a JOIN w b ON a.rid = b.rid AND a.word < b.word GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY titles DESC, word_a, word_b) AS INTEGER) AS rank,
       word_a, word_b, titles
FROM p QUALIFY rank <= 100
"""

SOURCE_SIMILARITY_SQL = KEYWORD_ROWS + """,
v AS (SELECT DISTINCT source, word FROM kw WHERE source IS NOT NULL),
n AS (SELECT source, count(*) AS n FROM v GROUP BY source),
s AS (SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared
      FROM v a JOIN v b ON a.word = b.word AND a.source < b.source GROUP BY 1, 2)
SELECT s.source_a, s.source_b, s.shared, na.n + nb.n - s.shared AS union_size,
       s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.source = s.source_a JOIN n nb ON nb.source = s.source_b
"""

STORY_KEYWORD_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT source, title, url, ts FROM articles WHERE title IS NOT NULL),
tok AS (SELECT unnest(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[a-z]{4,}')) AS word
        FROM s)
SELECT word, count(*) AS count FROM tok
WHERE word NOT IN (SELECT word FROM stopwords) GROUP BY word
"""


# The sources that carried each spiking keyword on the day of its spike.
KEYWORD_BURST_SOURCES_SQL = f"""
WITH spikes AS ({KEYWORD_SPIKES_SQL}),
w AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, source, timezone('UTC', ts) AS ts,
         unnest(regexp_extract_all(lower(title), '[a-z]{{4,}}')) AS word
  FROM articles WHERE ts IS NOT NULL AND source IS NOT NULL
),
c AS (SELECT day, word, source, min(ts) AS first_ts, count(*) AS count FROM w GROUP BY ALL)
SELECT c.day, c.word, source, CAST(rank() OVER (PARTITION BY c.day, c.word ORDER BY first_ts) AS INTEGER) AS position,
       first_ts, c.count
FROM c JOIN spikes s ON c.day = s.day AND c.word = s.word
"""
