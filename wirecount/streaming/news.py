"""Streams that tell news from repeats: stories when they first land, and headlines that a second feed takes up.

Both append each finding once and remember what a later file may still repeat or
match, in a stored table that forgets the rest. Time is the time of the landed
files, read from their names, so results depend neither on how many files share a
trigger nor on when it runs. Files should arrive in the order of their times; those
named otherwise are left out.

A trigger first writes its findings, replacing those of an attempt that was cut off,
and then commits what it remembers. One found committed has been done already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.text import headline_key, strip_ws
from ..operators.archive import file_time_ms
from ..sources import sinks
from .results import ResultTable, newest

HOUR_MS = 3_600_000


def _headlined(articles: DataFrame) -> DataFrame:
    """Rows of landed files with a source and a title that is not blank, with ``landed``, their file's time in ms."""
    rows = articles.withColumn("landed", file_time_ms(F.col("file_name")))
    return rows.where(F.col("landed").isNotNull() & F.col("source").isNotNull() & (strip_ws(F.col("title")) != ""))


class _Findings:
    """Appends what ``find`` makes of each trigger, and remembers rows for later ones."""

    found: str  # columns of the findings

    def __init__(self, path: str, remembered: ResultTable) -> None:
        self._out, self._remembered = f"{path}/found", remembered

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= self._remembered.last_batch(spark):
            return
        rows = self._rows(batch)
        tagged = self._find(rows, self._remembered.read(spark)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.write_table(tagged, self._out, ["batch_id"])
        last = rows.agg(F.max("landed")).first()[0]
        self._remember(rows, batch_id, last or 0)

    def start(self, articles: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = articles.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.write_batch)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self, spark: SparkSession) -> DataFrame:
        return sinks.read_table(spark, self._out, f"{self.found}, batch_id long").drop("batch_id")


class NewStories(_Findings):
    """Each story (source, title, url) when it lands, unless a file of the ``days`` before held it too."""

    found = "file_name string, source string, title string, url string, ts timestamp"

    def __init__(self, path: str, days: int = 7) -> None:
        self._span = days * 24 * HOUR_MS
        schema = StructType.fromDDL("source string, title string, url string, landed long")
        super().__init__(path, ResultTable(f"{path}/seen", schema, newest(["source", "title", "url"], "landed")))

    def _rows(self, batch: DataFrame) -> DataFrame:
        return _headlined(batch)

    def _find(self, rows: DataFrame, seen: DataFrame) -> DataFrame:
        in_file = rows.groupBy("source", "title", "url", "landed", "file_name").agg(F.min("ts").alias("ts")).alias("r")
        story = F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.title") == F.col("s.title"))
        known = in_file.join(seen.alias("s"), story & F.col("r.url").eqNullSafe(F.col("s.url")), "left")
        known = known.select("r.*", F.col("s.landed").alias("seen"))
        before = F.lag("landed").over(Window.partitionBy("source", "title", "url").orderBy("landed"))
        last = known.withColumn("last", F.coalesce(before, "seen"))
        fresh = F.col("last").isNull() | (F.col("landed") - F.col("last") > self._span)
        return last.where(fresh).select("file_name", "source", "title", "url", "ts")

    def _remember(self, rows: DataFrame, batch_id: int, last: int) -> None:
        landed = rows.groupBy("source", "title", "url").agg(F.max("landed").alias("landed"))
        self._remembered.add(landed, batch_id, F.col("landed") >= last - self._span)


class WireCopies(_Findings):
    """Pairs of feeds that carried one headline within ``hours``; late rows don't count.

    An appearance is a headline's source and event time, however often it lands. A row
    is late from ``late_hours`` after its event time on. So an appearance is forgotten
    once no file in time can bring a match or repeat it.
    """

    found = "headline string, first_source string, first_ts timestamp, copy_source string, copy_ts timestamp"

    def __init__(self, path: str, hours: int = 6, late_hours: int = 3) -> None:
        self._span, self._late = hours * HOUR_MS * 1000, late_hours * HOUR_MS * 1000
        schema = StructType.fromDDL("headline string, source string, ts timestamp")
        super().__init__(path, ResultTable(f"{path}/recent", schema, lambda rows: rows.distinct()))

    def _rows(self, batch: DataFrame) -> DataFrame:
        in_time = F.unix_micros("ts") >= F.col("landed") * 1000 - self._late
        return _headlined(batch).where(in_time).select(headline_key(F.col("title")).alias("headline"), "source", "ts", "landed")

    def _find(self, rows: DataFrame, recent: DataFrame) -> DataFrame:
        keys = ["headline", "source", "ts"]
        known = recent.withColumn("fresh", F.lit(False)).unionByName(rows.select(*keys).distinct().withColumn("fresh", F.lit(True)))
        known = known.groupBy(*keys).agg(F.min("fresh").alias("fresh"))
        # Times are cut into spans, so that a headline seen for weeks is compared with its neighbours only.
        span = F.floor(F.unix_micros("ts") / F.lit(self._span))
        first = known.withColumn("span", span).alias("a")
        copy = known.withColumn("span", F.explode(F.array(span, span - 1))).alias("b")
        same = (F.col("a.headline") == F.col("b.headline")) & (F.col("a.span") == F.col("b.span"))
        later = F.struct("a.ts", "a.source") < F.struct("b.ts", "b.source")
        near = F.unix_micros("b.ts") - F.unix_micros("a.ts") <= self._span
        pairs = first.join(copy, same & later & near & (F.col("a.source") != F.col("b.source")) & (F.col("a.fresh") | F.col("b.fresh")))
        return pairs.select(
            "a.headline", F.col("a.source").alias("first_source"), F.col("a.ts").alias("first_ts"),
            F.col("b.source").alias("copy_source"), F.col("b.ts").alias("copy_ts"),
        )

    def _remember(self, rows: DataFrame, batch_id: int, last: int) -> None:
        matchable: Column = F.unix_micros("ts") >= last * 1000 - self._span - self._late
        self._remembered.add(rows.select("headline", "source", "ts").distinct(), batch_id, matchable)
