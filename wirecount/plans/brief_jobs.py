"""Brief jobs: keyword lists, the readiness gate, prompts and offline briefs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import briefs
from ..session import configure
from ..sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.articles(spark, folder), tables.stopwords(spark, folder)


def dashboard_brief(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's global brief, offline since no generator is configured."""
    return briefs.dashboard_brief(*_inputs(spark, folder))


def briefs_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.briefs_per_source(*_inputs(spark, folder))


def briefs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.briefs_per_day(*_inputs(spark, folder))


def keyword_list(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.keyword_list(*_inputs(spark, folder))


def brief_gate(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.brief_gate(*_inputs(spark, folder))


def offline_brief(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.offline_brief_per_source(*_inputs(spark, folder))


def brief_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.brief_prompt(*_inputs(spark, folder))
