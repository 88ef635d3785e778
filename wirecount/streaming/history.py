"""The dashboard's counts as they stood at the end of any day.

A stream adds up articles by source and keywords by word for each day of landed files,
in a stored table whose size follows those counts, not the triggers. Panels of a day are
running totals over the days up to it, so no day is stored twice and none is recounted.
A file's day is the UTC date in its name. Files named otherwise count for the earliest
day of the others; while there is none, there are no panels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.timeparts import utc_day
from ..operators.archive import file_time_ms
from ..operators.keywords import keywords
from .results import ResultTable, totals

TOP_KEYWORDS = 20


class DailyCounts:
    def __init__(self, path: str, stopwords: DataFrame) -> None:
        self._stopwords = stopwords
        schema = StructType.fromDDL("day date, panel string, name string, count long")
        self._table = ResultTable(path, schema, totals(["day", "panel", "name"], "count"))

    def write_batch(self, articles: DataFrame, batch_id: int) -> None:
        dated = articles.withColumn("day", utc_day(F.timestamp_millis(file_time_ms(F.col("file_name")))))
        words = keywords(dated, self._stopwords, keep=("day",))
        named = [(dated, "source", "source"), (words, "keyword", "word")]
        counts = [
            rows.groupBy("day", F.lit(panel).alias("panel"), F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("count"))
            for rows, panel, name in named
        ]
        self._table.add(counts[0].union(counts[1]), batch_id)

    def start(self, articles: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = articles.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.write_batch)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def panels(self, spark: SparkSession, k: int = TOP_KEYWORDS) -> DataFrame:
        """All sources and the ``k`` top keywords at the end of each day that has files."""
        counts = self._table.read(spark)
        days = counts.where("day is not null").select("day").distinct()
        first, last = days.agg(F.min("day"), F.max("day")).first()
        dated = counts.withColumn("day", F.coalesce("day", F.lit(first).cast("date")))
        dated = dated.groupBy("day", "panel", "name").agg(F.sum("count").alias("count"))
        by_day = Window.partitionBy("panel", "name").orderBy("day")
        # A total holds until the day before the next one.
        until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date"))
        totals_from = dated.select("panel", "name", F.sum("count").over(by_day).alias("count"), "day", until.alias("until"))
        so_far = totals_from.withColumn("day", F.explode(F.sequence("day", "until"))).join(days, "day", "left_semi")
        order = Window.partitionBy("day", "panel").orderBy(F.col("count").desc(), F.col("name").asc_nulls_last())
        ranked = [so_far.where(F.col("panel") == p).withColumn("rank", F.row_number().over(order)) for p in ("source", "keyword")]
        return ranked[0].union(ranked[1].where(F.col("rank") <= k)).select("day", "panel", "rank", "name", "count")
