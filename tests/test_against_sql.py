"""Each query's result equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from wirecount.operators import archive_sql, keyword_sql, volume_sql
from wirecount.plans import archive_jobs, keyword_jobs, volume_jobs

CASES = {
    "tokenize": (keyword_jobs.tokenize, keyword_sql.TOKENIZE_SQL),
    "long_tokens": (keyword_jobs.long_tokens, keyword_sql.LONG_TOKENS_SQL),
    "drop_stopwords": (keyword_jobs.drop_stopwords, keyword_sql.DROP_STOPWORDS_SQL),
    "stopwords_removed": (keyword_jobs.stopwords_removed, keyword_sql.STOPWORDS_REMOVED_SQL),
    "word_counts": (keyword_jobs.word_counts, keyword_sql.WORD_COUNTS_SQL),
    "top_keywords": (keyword_jobs.top_keywords, keyword_sql.TOP_KEYWORDS_SQL),
    "top_keywords_per_source": (keyword_jobs.top_keywords_per_source, keyword_sql.TOP_KEYWORDS_PER_SOURCE_SQL),
    "top_keywords_per_day": (keyword_jobs.top_keywords_per_day, keyword_sql.TOP_KEYWORDS_PER_DAY_SQL),
    "hourly_keyword_counts": (keyword_jobs.hourly_keyword_counts, keyword_sql.HOURLY_KEYWORD_COUNTS_SQL),
    "keyword_trends": (keyword_jobs.keyword_trends, keyword_sql.KEYWORD_TRENDS_SQL),
    "keyword_spikes": (keyword_jobs.keyword_spikes, keyword_sql.KEYWORD_SPIKES_SQL),
    "keyword_first_seen": (keyword_jobs.keyword_first_seen, keyword_sql.KEYWORD_FIRST_SEEN_SQL),
    "keyword_source_spread": (keyword_jobs.keyword_source_spread, keyword_sql.KEYWORD_SOURCE_SPREAD_SQL),
    "keyword_cooccurrence": (keyword_jobs.keyword_cooccurrence, keyword_sql.KEYWORD_COOCCURRENCE_SQL),
    "source_similarity": (keyword_jobs.source_similarity, keyword_sql.SOURCE_SIMILARITY_SQL),
    "story_keyword_counts": (archive_jobs.story_keyword_counts, keyword_sql.STORY_KEYWORD_COUNTS_SQL),
    "source_counts": (volume_jobs.source_counts, volume_sql.SOURCE_COUNTS_SQL),
    "source_ranking": (volume_jobs.source_ranking, volume_sql.SOURCE_RANKING_SQL),
    "hourly_volume": (volume_jobs.hourly_volume, volume_sql.HOURLY_VOLUME_SQL),
    "hourly_series": (volume_jobs.hourly_series, volume_sql.HOURLY_SERIES_SQL),
    "hourly_series_filled": (volume_jobs.hourly_series_filled, volume_sql.HOURLY_SERIES_FILLED_SQL),
    "busiest_hours": (volume_jobs.busiest_hours, volume_sql.BUSIEST_HOURS_SQL),
    "source_hourly_volume": (volume_jobs.source_hourly_volume, volume_sql.SOURCE_HOURLY_VOLUME_SQL),
    "daily_source_volume": (volume_jobs.daily_source_volume, volume_sql.DAILY_SOURCE_VOLUME_SQL),
    "late_arrivals": (volume_jobs.late_arrivals, volume_sql.LATE_ARRIVALS_SQL),
    "archive_quality": (archive_jobs.archive_quality, archive_sql.ARCHIVE_QUALITY_SQL),
    "source_story_counts": (archive_jobs.source_story_counts, archive_sql.SOURCE_STORY_COUNTS_SQL),
    "landing_lag": (archive_jobs.landing_lag, archive_sql.LANDING_LAG_SQL),
    "story_sightings": (archive_jobs.story_sightings, archive_sql.STORY_SIGHTINGS_SQL),
    "compact_archive": (archive_jobs.compact_archive, archive_sql.COMPACT_ARCHIVE_SQL),
    "keyword_burst_sources": (keyword_jobs.keyword_burst_sources, keyword_sql.KEYWORD_BURST_SOURCES_SQL),
    "landed_duplicates": (archive_jobs.landed_duplicates, archive_sql.LANDED_DUPLICATES_SQL),
    "cross_source_stories": (archive_jobs.cross_source_stories, archive_sql.CROSS_SOURCE_STORIES_SQL),
    "source_lead": (archive_jobs.source_lead, archive_sql.SOURCE_LEAD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)
