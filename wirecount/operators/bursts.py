"""When a keyword was in the news: a two-state burst model over each word's hours.

In every hour a word is off, with its usual share of all keywords, or on, with twice
that share. Each hour costs the negative logarithm of how likely its count is in that
state, and each switch to on costs more. The cheapest course of states gives the bursts.

Only the difference between the cheapest courses that end on and off matters. An hour
with the word can raise it, every other hour lowers it. Above zero the word is on, at or
below minus the price of a switch it is off, and between the two it is what the next
hour beyond either limit says. So a burst begins and ends with hours that have the word,
and one pass over these finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keywords import hourly_keyword_counts

_RUN = "struct<first_hour: timestamp, last_hour: timestamp, count: bigint, weight: double>"


def _runs(hours: Column, per_other: Column, switch: Column) -> Column:
    """Bursts of one word from its hours in order, structs of ``hour``, ``count``, ``all`` and ``until``.

    ``per_other`` is what each other keyword's occurrence costs more while the word is on.
    """

    def step(state: Column, x: Column) -> Column:
        between = per_other * (x["until"] - x["all"] - state["until"])
        gain = x["count"] * F.log(F.lit(2.0)) - per_other * (x["all"] - x["count"])
        before = F.least(state["lead"], F.lit(0.0)) - between
        anew = before <= -switch
        first = F.when(anew, x["hour"]).otherwise(state["first"])
        count = F.when(anew, F.lit(0)).otherwise(state["count"]) + x["count"]
        weight = F.when(anew, F.lit(0.0)).otherwise(state["weight"] - between) + gain
        lead = F.greatest(before, -switch) + gain
        run = F.struct(first.alias("first_hour"), x["hour"].alias("last_hour"), count.alias("count"), weight.alias("weight"))
        return F.struct(
            lead.alias("lead"), x["until"].alias("until"), first.alias("first"), count.alias("count"), weight.alias("weight"),
            F.when(lead > 0, run).when(~anew, state["run"]).alias("run"),
            F.when(anew & state["run"].isNotNull(), F.concat(state["runs"], F.array(state["run"]))).otherwise(state["runs"]).alias("runs"),
        )

    start = F.struct(
        F.lit(float("-inf")).alias("lead"), F.lit(0).cast("bigint").alias("until"), F.lit(None).cast("timestamp").alias("first"),
        F.lit(0).cast("bigint").alias("count"), F.lit(0.0).alias("weight"), F.lit(None).cast(_RUN).alias("run"),
        F.array().cast(f"array<{_RUN}>").alias("runs"),
    )
    return F.aggregate(hours, start, step, lambda end: F.filter(F.concat(end["runs"], F.array(end["run"])), lambda run: run.isNotNull()))


def keyword_burst_periods(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Bursts of each keyword: first and last hour, occurrences, and how much cheaper it is to call them a burst.

    Words that make up half of all occurrences or more have none. What is gathered for a
    word is one entry an hour, and the table of all hours has one row an hour, however
    many articles there are.
    """
    counts = hourly_keyword_counts(articles, stopwords)
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    hours = counts.groupBy("hour").agg(F.sum("count").alias("all")).select(
        "hour", "all", F.sum("all").over(so_far).alias("until"),
        F.count(F.lit(1)).over(everything).alias("n"), F.sum("all").over(everything).alias("total"),
    )
    words = counts.join(hours, "hour").groupBy("word").agg(
        (F.sum("count") / F.max("total")).alias("share"), F.log(F.max("n").cast("double")).alias("switch"),
        F.array_sort(F.collect_list(F.struct("hour", "count", "all", "until"))).alias("hours"),
    ).where(F.col("share") < 0.5)
    per_other = F.log1p(F.col("share") / (1 - 2 * F.col("share")))
    words = words.select("word", "hours", "switch", per_other.alias("per_other"))
    runs = _runs(F.col("hours"), F.col("per_other"), F.col("switch"))
    return words.select("word", F.explode(runs).alias("run")).select("word", "run.*")
