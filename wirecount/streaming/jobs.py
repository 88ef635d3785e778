"""Streaming jobs: running counts, closed hourly windows and durable result tables.

The counting operators are the batch ones; only the sinks differ. Every query
keeps a checkpoint under a caller-given folder, so a restart resumes from the
committed offsets and never counts a file twice.

Sinks, from the smallest result to the largest:

* ``publish``: the whole result, recomputed each trigger, in a named
  in-memory table on the driver. Only for small results (sources, hours).
* ``DurableLatest``: each trigger adds the rows whose counts changed to a stored
  table that merges itself, so it stays as small as the result (see ``results``).
  Nothing is held on the driver, and a trigger run again changes nothing.
* ``PublishedTable``: the same under a name, for results of any size (words).
* ``DurableClosedWindows``: windows closed by the watermark, appended once
  each into a table partitioned by trigger and day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.timeparts import utc_day
from ..operators import keywords as kw
from ..operators import volume
from .results import ResultTable, newest, totals

WATERMARK_DELAY = "3 hours"
WINDOW_WIDTH = "1 hour"


# --- counting -------------------------------------------------------------

def running_source_counts(stream: DataFrame) -> DataFrame:
    return volume.source_counts(stream)


def running_hourly_volume(stream: DataFrame, delay: str = WATERMARK_DELAY, width: str = WINDOW_WIDTH) -> DataFrame:
    """Counts per event-time window with a watermark on ``ts``.

    In complete output the watermark drops nothing. In append output a window is
    emitted once the watermark passes its end, and later rows for it are dropped.
    Update output drops them too.
    """
    return volume.hourly_volume(stream.withWatermark("ts", delay), width)


def running_keyword_counts(stream: DataFrame, stopwords: DataFrame) -> DataFrame:
    return kw.word_counts(stream, stopwords)


def running_hourly_keywords(stream: DataFrame, stopwords: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Keyword counts per event-time window, keyed by the window start ``hour``.

    Late rows count, however late: there is no watermark, which in update output
    would drop them. State therefore grows with the hours and words seen.
    """
    words = kw.keywords(stream.where(F.col("ts").isNotNull()), stopwords, keep=("ts",))
    return words.groupBy(F.window("ts", width).alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))


# --- running queries ---------------------------------------------------------

def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish(
    df: DataFrame, name: str, checkpoint: str, available_now: bool = False, output_mode: str = "complete"
) -> StreamingQuery:
    """Publish the whole result of an aggregate under ``name`` on every trigger."""
    writer = (
        df.writeStream.format("memory")
        .queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def read_published(spark: SparkSession, sql: str, empty_schema: str, names: tuple[str, ...] = ()) -> DataFrame:
    """Run ``sql`` over published tables; a table not published yet reads as empty.

    ``names`` are the published tables the statement reads; while any of
    them is missing the result is empty with ``empty_schema``. A missing
    table not listed is still treated the same way; every other error is
    raised.
    """
    if any(not spark.catalog.tableExists(name) for name in names):
        return spark.createDataFrame([], empty_schema)
    try:
        return spark.sql(sql)
    except AnalysisException as err:
        if err.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty_schema)


def append_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every row to Parquet files at ``path``; the file sink's log makes it exactly once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), available_now)


def _tagged(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", LongType())])


class DurableLatest:
    """Running counts in a table that keeps the latest row of each key.

    Runs the aggregate in update output mode: each trigger brings only the keys
    whose counts changed, with their new running totals.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path, keys
        self._table: ResultTable | None = None

    def _of(self, schema: StructType) -> ResultTable:
        if self._table is None:
            self._table = ResultTable(self.path, _tagged(schema), newest(self.keys, "batch_id"))
        return self._table

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._of(batch.schema).add(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    def start(self, df: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        return _start(writer, available_now)

    def latest(self, spark: SparkSession, schema: StructType, value_cols: list[str]) -> DataFrame:
        """The latest row per key, and the trigger that wrote it."""
        rows = self._of(schema).read(spark)
        return rows.select(*self.keys, *value_cols, F.col("batch_id").alias("last_batch"))


class PublishedTable(DurableLatest):
    """The whole result of an aggregate under a name that SQL readers can query, kept in files.

    After every trigger the name stands for the newest version of the table, so a
    reader sees one trigger's result, never a mixture.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, keys: list[str], schema: StructType):
        super().__init__(path, keys)
        self.spark, self.name, self.schema = spark, name, schema
        if self._of(schema).last_batch(spark) >= 0:  # a restart serves what was last published
            self._serve()

    def _serve(self) -> None:
        # Triggers run in a session of their own, whose names readers would not see.
        self._of(self.schema).read(self.spark).drop("batch_id").createOrReplaceTempView(self.name)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        self._serve()


def publish_table(df: DataFrame, name: str, path: str, keys: list[str], available_now: bool = False) -> StreamingQuery:
    """Publish an aggregate by ``keys`` under ``name``, with its files and checkpoint below ``path``."""
    table = PublishedTable(df.sparkSession, name, f"{path}/table", keys, df.schema)
    return table.start(df, f"{path}/checkpoint", available_now)


class DurableClosedWindows:
    """Closed event-time windows, appended once each, partitioned by trigger and day."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_day(F.col("window.start")).alias("day"),
            F.col("window.start").alias("hour"),
            "count",
        )
        # A trigger written again replaces all that it wrote before, also on days that it no longer has.
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/batch_id={batch_id}")

    def start(self, windows: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Start the append-mode query.

        Late rows are judged against the watermark in force for the current
        micro-batch (the largest event time of earlier micro-batches minus
        the delay). Spark's default for chains of stateful operators judges
        them against the watermark one micro-batch older; a single windowed
        count does not need that, so the session uses the single-watermark
        rule.
        """
        conf, setting = windows.sparkSession.conf, "spark.sql.streaming.statefulOperator.allowMultiple"
        before = conf.get(setting)
        conf.set(setting, "false")
        writer = (
            windows.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        try:
            return _start(writer, available_now)
        finally:  # a query keeps the settings it was started with
            conf.set(setting, before)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "hour timestamp, count bigint, day date, batch_id bigint"
        return spark.read.schema(schema).parquet(self.path).select("day", "hour", "count")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; raise the first failure after all end."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:  # a failed query must not stop the wait for the others
            errors.append(err)
    if errors:
        raise errors[0]


def start_fanout(
    stream_factory: Callable[[], DataFrame],
    stopwords: DataFrame,
    names: dict[str, str],
    checkpoint_root: str,
    available_now: bool = False,
) -> dict[str, StreamingQuery]:
    """Start source, hourly and keyword counts as three independent queries.

    Each query reads its own copy of the stream and keeps its own
    checkpoint, so one failing leaves the others running. Sources and hours
    are few and served from memory, words from files.
    """
    small = {"source": running_source_counts(stream_factory()), "hour": running_hourly_volume(stream_factory())}
    started = {
        kind: publish(counts, names[kind], f"{checkpoint_root}/{kind}", available_now) for kind, counts in small.items()
    }
    words = running_keyword_counts(stream_factory(), stopwords)
    return started | {"word": publish_table(words, names["word"], f"{checkpoint_root}/word", ["word"], available_now)}


class CountsInOnePass:
    """The same three counts in a stored table, from one query that reads its stream once.

    For streams that are costly to read, such as folders of many small files. A trigger
    adds its own counts, so nothing is kept between triggers but the table.
    """

    KINDS = {"source": "source", "hour": "window", "word": "word"}

    def __init__(self, path: str, stopwords: DataFrame) -> None:
        self._stopwords = stopwords
        schema = StructType.fromDDL(
            "kind string, source string, window struct<start: timestamp, end: timestamp>, word string, count long"
        )
        self._table = ResultTable(path, schema, totals(["kind", "source", "window", "word"], "count"))

    def write_batch(self, articles: DataFrame, batch_id: int) -> None:
        articles = articles.select("source", "title", "ts").persist()
        try:
            sources, hours = volume.source_counts(articles), volume.hourly_volume(articles, WINDOW_WIDTH)
            counts = {"source": sources, "hour": hours, "word": kw.word_counts(articles, self._stopwords)}
            rows = [
                found.select(
                    F.lit(kind).alias("kind"),
                    *[(F.col(key) if kind == of else F.lit(None)).cast(self._table.schema[key].dataType).alias(key)
                      for of, key in self.KINDS.items()],
                    "count",
                )
                for kind, found in counts.items()
            ]
            self._table.add(rows[0].union(rows[1]).union(rows[2]), batch_id)
        finally:
            articles.unpersist()

    def start(self, articles: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = articles.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.write_batch)
        return _start(writer, available_now)

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        """Counts by ``source``, by ``window`` (kind ``hour``) or by ``word``."""
        return self._table.read(spark).where(F.col("kind") == kind).select(self.KINDS[kind], "count")


def fanout_result(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """The three published tables as one (kind, name, hour, count) table."""
    src = spark.table(names["source"]).select(
        F.lit("source").alias("kind"), F.col("source").alias("name"), F.lit(None).cast("timestamp").alias("hour"), "count"
    )
    hrs = spark.table(names["hour"]).select(
        F.lit("hour").alias("kind"), F.lit(None).cast("string").alias("name"), F.col("window.start").alias("hour"), "count"
    )
    wds = spark.table(names["word"]).select(
        F.lit("word").alias("kind"), F.col("word").alias("name"), F.lit(None).cast("timestamp").alias("hour"), "count"
    )
    return src.unionByName(hrs).unionByName(wds)
