"""Article volume jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import volume
from ..session import configure
from ..sources import tables


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.articles(spark, folder)


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return volume.source_counts(_articles(spark, folder))


def source_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return volume.source_ranking(_articles(spark, folder))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return volume.hourly_volume(_articles(spark, folder))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return volume.hourly_series(_articles(spark, folder))


def hourly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    return volume.hourly_series_filled(_articles(spark, folder))


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    return volume.busiest_hours(_articles(spark, folder))


def source_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return volume.source_hourly_volume(_articles(spark, folder))


def daily_source_volume(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_source_volume(_articles(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return volume.late_arrivals(_articles(spark, folder)).select("hour", "late", "total")
