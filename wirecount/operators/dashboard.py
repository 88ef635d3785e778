"""The dashboard's panels, answered from counts that are already there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .briefs import LIST_SIZE, keyword_lists, offline_briefs
from .keywords import _by_count_then_word, top_k

COLUMNS = {
    "panel": "string", "rank": "int", "name": "string", "hour": "timestamp", "count": "bigint",
    "keywords": "array<string>", "brief": "string",
}


def _panel(rows: DataFrame, panel: str, /, **columns: str) -> DataFrame:
    """Rows in the panels' common columns; those not named are null."""
    given = {"panel": F.lit(panel), "rank": F.col("rank"), **{k: F.col(v) for k, v in columns.items()}}
    return rows.select(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()])


def panels(sources: DataFrame, hours: DataFrame, words: DataFrame, k: int = 20) -> DataFrame:
    """Source ranking, hourly series, ``k`` top keywords and a brief of them, in one table.

    Takes counts by ``source``, by ``window`` and by ``word``. Sources and hours are
    few, so each is ranked in one task; of the words only ``k`` leave their tasks.
    """
    by_count = Window.orderBy(F.col("count").desc(), F.col("source").asc_nulls_last())
    ranked = sources.withColumn("rank", F.row_number().over(by_count))
    series = hours.select(F.col("window.start").alias("start"), "count")
    series = series.where(F.col("start").isNotNull()).withColumn("rank", F.row_number().over(Window.orderBy("start")))
    top = top_k(words, k, _by_count_then_word())
    brief = offline_briefs(keyword_lists(top, [], LIST_SIZE)).withColumn("rank", F.lit(1))
    return (
        _panel(ranked, "source", name="source", count="count")
        .unionByName(_panel(series, "hour", hour="start", count="count"))
        .unionByName(_panel(top, "keyword", name="word", count="count"))
        .unionByName(_panel(brief, "brief", keywords="keywords", brief="brief"))
    )
