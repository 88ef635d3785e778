"""When feeds publish, and how many stories and how late they land over any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import utc_day
from .archive import file_time_ms

# Sizes of the stored sketches: the standard error of a count is about 0.8 %, that of a rank below 0.4 %.
STORIES_LOG_ENTRIES = 14
LAGS_K = 800


def publishing_sessions(articles: DataFrame, quiet_hours: float = 2) -> DataFrame:
    """Per feed: stretches of rows without a gap of ``quiet_hours`` or more, with their stories and sightings.

    Rows within half of that time belong together anyway, so each task reduces them to
    their first and last time. Only these few per feed are put in order, however many
    rows the busiest feed has.
    """
    gap = int(quiet_hours * 3_600_000_000)
    rows = articles.where("source is not null and ts is not null")
    rows = rows.withColumn("slot", F.floor(F.unix_micros("ts") / F.lit(gap // 2)))
    in_order = Window.partitionBy("source").orderBy("slot")
    slots = rows.groupBy("source", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = slots.withColumn("opens", F.when(quiet.isNull() | (quiet >= gap), F.col("first")))
    sessions = opens.select("source", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    told = rows.groupBy("source", "slot", "title", "url").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"))
    stories = told.join(sessions, ["source", "slot"]).groupBy("source", "session_start", "title", "url").agg(
        F.sum("n").alias("n"), F.max("ts").alias("ts")
    )
    return stories.groupBy("source", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("stories"), F.sum("n").alias("sightings")
    )


def daily_reach(articles: DataFrame) -> DataFrame:
    """One summary per source and day of landed files: sightings, and mergeable sketches of stories and landing lags."""
    landed = file_time_ms(F.col("file_name"))
    lag = (landed * 1000 - F.unix_micros("ts")) / F.lit(1e6)
    text = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    rows = articles.where(F.col("source").isNotNull() & landed.isNotNull())
    rows = rows.select("source", utc_day(F.timestamp_millis(landed)).alias("day"), F.concat(text("title"), text("url")).alias("story"), lag.alias("lag"))
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("sightings"), F.count("lag").alias("timed"),
        F.theta_sketch_agg("story", STORIES_LOG_ENTRIES).alias("stories"), F.kll_sketch_agg_double("lag", LAGS_K).alias("lags"),
    )


def reach_by_range(summaries: DataFrame, ranges: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Sightings, distinct stories and lag quantiles of the last ``ranges`` days, for each source and day with rows.

    Reads :func:`daily_reach` only: a story seen on several days counts once, since the
    sketches of these days are merged.
    """
    ending = F.explode(F.sequence("day", F.date_add("day", max(ranges) - 1))).alias("ending")
    days = summaries.select("source", F.col("day").alias("ending"))
    spread = summaries.select("*", ending).join(days, ["source", "ending"], "left_semi")
    columns = []
    for n in ranges:
        within = F.date_diff("ending", "day") < n
        columns += [
            F.sum(F.when(within, F.col("sightings"))).alias(f"sightings{n}"), F.sum(F.when(within, F.col("timed"))).alias(f"timed{n}"),
            F.theta_union_agg(F.when(within, F.col("stories")), STORIES_LOG_ENTRIES).alias(f"stories{n}"),
            F.kll_merge_agg_double(F.when(within & (F.col("timed") > 0), F.col("lags")), LAGS_K).alias(f"lags{n}"),
        ]
    merged = spread.groupBy("source", "ending").agg(*columns)
    quantile = lambda n, q: F.when(F.col(f"timed{n}") > 0, F.kll_sketch_get_quantile_double(f"lags{n}", F.lit(q)))
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(n).alias("days"), F.col(f"sightings{n}").alias("sightings"),
            F.theta_sketch_estimate(f"stories{n}").cast("long").alias("stories"),
            quantile(n, 0.5).alias("lag_p50"), quantile(n, 0.99).alias("lag_p99"),
        ) for n in ranges
    ])).alias("r")
    return merged.select("source", F.col("ending").alias("day"), rows).select("source", "day", "r.*")
