"""Keyword jobs over a folder of stored tables.

Each job takes a session and the folder holding ``articles.parquet`` and
``stopwords.parquet`` and returns the result as a DataFrame; nothing is
collected. The session is set to UTC so hours and days print as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import bursts, headlines
from ..operators import keywords as kw
from ..session import configure, work_path
from ..sources import sinks, tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.articles(spark, folder), tables.stopwords(spark, folder)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return kw.tokenize(tables.articles(spark, folder)).select("file_name", "source", "pos", "word")


def long_tokens(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return kw.long_tokens(tables.articles(spark, folder))


def drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keywords(*_inputs(spark, folder))


def stopwords_removed(spark: SparkSession, folder: str) -> DataFrame:
    return kw.stopwords_removed(*_inputs(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return kw.word_counts(*_inputs(spark, folder))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.top_keywords(*_inputs(spark, folder))


def top_keywords_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return kw.top_keywords_per_source(*_inputs(spark, folder))


def top_keywords_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return kw.top_keywords_per_day(*_inputs(spark, folder))


def hourly_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return kw.hourly_keyword_counts(*_inputs(spark, folder))


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_trends(*_inputs(spark, folder))


def keyword_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_spikes(*_inputs(spark, folder))


def keyword_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_first_seen(*_inputs(spark, folder))


def keyword_source_spread(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_source_spread(*_inputs(spark, folder))


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_cooccurrence(*_inputs(spark, folder))


def source_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return kw.source_similarity(*_inputs(spark, folder))


def approx_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.approx_distinct_keywords(*_inputs(spark, folder))


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.approx_top_keywords(*_inputs(spark, folder))


def keyword_burst_sources(spark: SparkSession, folder: str) -> DataFrame:
    return kw.keyword_burst_sources(*_inputs(spark, folder))


def keyword_burst_periods(spark: SparkSession, folder: str) -> DataFrame:
    return bursts.keyword_burst_periods(*_inputs(spark, folder))


def keyword_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return headlines.keyword_headlines(*_inputs(spark, folder))


def keyword_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Names and terms of several words that many headlines share."""
    articles, stopwords = _inputs(spark, folder)
    root = work_path(spark, "keyword_phrases")
    return headlines.keyword_phrases(articles, stopwords, lambda rows, name: sinks.stored(rows, f"{root}/{name}"))
