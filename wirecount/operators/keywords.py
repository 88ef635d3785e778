"""Headline keywords: tokenising, stopword removal, counts and rankings.

One token rule serves every query (see :mod:`wirecount.functions.text`).
Stopwords are removed with an anti join, for which Spark broadcasts the stopword
table as long as its size in bytes allows. Counting always runs as partial aggregation before the shuffle,
so a frequent word costs one partial row per task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import MIN_KEYWORD_LEN, letter_runs
from ..functions.timeparts import hour_start, utc_day


def tokenize(articles: DataFrame, keep: tuple[str, ...] = ("file_name", "source")) -> DataFrame:
    """One row per a-z run of each lower-cased title, with its 1-based position."""
    return articles.select(
        *keep, F.posexplode(letter_runs(F.col("title"))).alias("pos", "word")
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "word")


def long_tokens(
    articles: DataFrame, min_len: int = MIN_KEYWORD_LEN, keep: tuple[str, ...] = ("file_name", "source")
) -> DataFrame:
    """Token occurrences of at least ``min_len`` letters; the filter is fused into the regex."""
    return articles.select(*keep, F.explode(letter_runs(F.col("title"), min_len)).alias("word"))


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """Distinct stopwords."""
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove token rows whose word equals a stopword exactly."""
    return tokens.join(stopword_set(stopwords), "word", "left_anti")


def keywords(
    articles: DataFrame,
    stopwords: DataFrame,
    keep: tuple[str, ...] = ("file_name", "source"),
    min_len: int = MIN_KEYWORD_LEN,
) -> DataFrame:
    """Keyword occurrences: long tokens that are not stopwords, one row each."""
    return drop_stopwords(long_tokens(articles, min_len, keep), stopwords).select(*keep, "word")


def word_counts(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences per keyword; a word twice in a title counts twice."""
    return keywords(articles, stopwords, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stopwords_removed(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Stopwords that occurred as tokens, with how many occurrences were removed."""
    tokens = long_tokens(articles, keep=())
    hits = tokens.join(stopword_set(stopwords), "word", "left_semi")
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("removed"))


def _by_count_then_word() -> list[Column]:
    return [F.col("count").desc(), F.col("word").asc()]


def top_k(counts: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs as a top-k (TakeOrderedAndProject), so only k rows reach
    the single task that numbers them.
    """
    head = counts.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    counts: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with rank within the group.

    Groups are keyword counts per source or day, so a group holds at most the
    vocabulary, not the rows; Spark applies the row-number limit partially
    before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_keywords(articles: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(word_counts(articles, stopwords), k, _by_count_then_word())
    return ranked.select("rank", "word", "count")


def top_keywords_per_source(articles: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    kw = keywords(articles.where(F.col("source").isNotNull()), stopwords, keep=("source",))
    counts = kw.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, ["source"], k, _by_count_then_word()).select(
        "source", "rank", "word", "count"
    )


def with_day(articles: DataFrame) -> DataFrame:
    """Rows with a time, tagged with the UTC date of ``ts``."""
    return articles.where(F.col("ts").isNotNull()).withColumn("day", utc_day(F.col("ts")))


def earliest_day(articles: DataFrame) -> Column:
    """The earliest UTC day with a timed row, as a scalar subquery (null if none)."""
    return with_day(articles).agg(F.min("day")).scalar()


def daily_word_counts(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    kw = keywords(with_day(articles), stopwords, keep=("day",))
    return kw.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))


def top_keywords_per_day(articles: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    counts = daily_word_counts(articles, stopwords)
    return top_k_per_group(counts, ["day"], k, _by_count_then_word()).select(
        "day", "rank", "word", "count"
    )


def hourly_keyword_counts(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    timed = articles.where(F.col("ts").isNotNull()).withColumn("hour", hour_start(F.col("ts")))
    kw = keywords(timed, stopwords, keep=("hour",))
    return kw.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))


def keyword_trends(articles: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the keywords that rose most against the calendar day before.

    The previous day's count comes from a window over each word's days, so
    the day-over-day comparison needs one shuffle by word instead of a self
    join; a word's window holds one row per day it occurs.
    """
    first_day = earliest_day(articles)
    counts = daily_word_counts(articles, stopwords)
    w = Window.partitionBy("word").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_count = F.lag("count").over(w)
    rises = (
        counts.select(
            "day",
            "word",
            F.col("count").alias("today"),
            F.when(prev_day == F.date_sub(F.col("day"), 1), prev_count)
            .otherwise(F.lit(0))
            .cast("long")
            .alias("yesterday"),
        )
        .withColumn("rise", F.col("today") - F.col("yesterday"))
        .where(F.col("rise") > 0)
        .where(F.col("day") > first_day)
    )
    order = [F.col("rise").desc(), F.col("word").asc()]
    return top_k_per_group(rises, ["day"], k, order).select(
        "day", "rank", "word", "today", "yesterday", "rise"
    )


def keyword_spikes(
    articles: DataFrame, stopwords: DataFrame, min_count: int = 10, factor: float = 3.0, days: int = 7
) -> DataFrame:
    """Keyword-days whose count jumps to ``factor`` times the mean of the week before.

    The base is a range window over each word's day numbers (the ``days``
    calendar days before), with absent days counting zero.
    """
    first_day = earliest_day(articles)
    counts = daily_word_counts(articles, stopwords).withColumn(
        "day_no", F.unix_date(F.col("day"))
    )
    w = Window.partitionBy("word").orderBy("day_no").rangeBetween(-days, -1)
    base = (F.coalesce(F.sum("count").over(w), F.lit(0)) / F.lit(float(days))).alias("base")
    with_base = counts.select("day", "word", "count", base)
    spikes = (
        with_base.where(F.date_sub(F.col("day"), days) >= first_day)
        .where((F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("base")))
        .select(
            "day",
            "word",
            "count",
            F.col("base").cast("double").alias("base"),
            F.when(F.col("base") > 0, F.col("count") / F.col("base")).cast("double").alias("ratio"),
        )
    )
    return spikes


def keyword_first_seen(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count, earliest time and earliest source of every keyword.

    The earliest (ts, source) pair is a min over a struct, so it is a plain
    partial aggregate; rows without a time do not compete.
    """
    kw = keywords(articles, stopwords, keep=("ts", "source"))
    earliest = F.min(
        F.when(
            F.col("ts").isNotNull(),
            F.struct(F.col("ts"), F.col("source").isNull().alias("no_source"), F.col("source")),
        )
    )
    return kw.groupBy("word").agg(F.count(F.lit(1)).alias("count"), earliest.alias("first")).select(
        "word", "count", F.col("first.ts").alias("first_ts"), F.col("first.source").alias("first_source")
    )


def keyword_source_spread(articles: DataFrame, stopwords: DataFrame, k: int = 50) -> DataFrame:
    """Keywords carried by the most distinct sources, then by count."""
    kw = keywords(articles, stopwords, keep=("source",))
    per_source = kw.groupBy("word", "source").agg(F.count(F.lit(1)).alias("n"))
    spread = per_source.groupBy("word").agg(
        F.count("source").alias("n_sources"), F.sum("n").cast("long").alias("count")
    )
    order = [F.col("n_sources").desc(), F.col("count").desc(), F.col("word").asc()]
    return top_k(spread, k, order).select("rank", "word", "n_sources", "count")


def keyword_burst_sources(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For each keyword spike, the sources that carried the keyword that day, in the order they took it up.

    Sources that had it first at the same moment share a position. Each day, word
    and source is one counted row before spikes are joined to it.
    """
    dated = keywords(with_day(articles.where(F.col("source").isNotNull())), stopwords, keep=("day", "source", "ts"))
    carried = dated.groupBy("day", "word", "source").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("count"))
    spikes = keyword_spikes(articles, stopwords).select("day", "word")
    position = F.rank().over(Window.partitionBy("day", "word").orderBy("first_ts")).cast("int")
    return carried.join(spikes, ["day", "word"]).select("day", "word", "source", position.alias("position"), "first_ts", "count")


def keyword_sets(articles: DataFrame, stopwords: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct keywords of each row, as a sorted array column ``words``.

    Rows are told apart by an id assigned at the scan, so repeated rows keep
    their own sets.
    """
    ided = articles.select(*keep, "title").withColumn("row_id", F.monotonically_increasing_id())
    kw = keywords(ided, stopwords, keep=("row_id", *keep))
    return kw.groupBy("row_id", *keep).agg(F.array_sort(F.collect_set("word")).alias("words"))


def _pairs_of_sorted(words: Column) -> Column:
    """Every (a, b) with a before b from a sorted array of distinct words."""
    n = F.size(words)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.sequence(i + 1, F.greatest(n, i + 1)),
                lambda j: F.struct(F.element_at(words, i).alias("a"), F.element_at(words, j).alias("b")),
            ),
        )
    )


def _pair_counts(occurrences: DataFrame) -> DataFrame:
    """Rows per keyword pair, from (row_id, word) rows with distinct words per row."""
    sets = occurrences.groupBy("row_id").agg(F.array_sort(F.collect_list("word")).alias("words"))
    exploded = sets.where(F.size("words") >= 2).select(F.explode(_pairs_of_sorted(F.col("words"))).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def keyword_cooccurrence(
    articles: DataFrame, stopwords: DataFrame, k: int = 100, first_candidates: int = 1000
) -> DataFrame:
    """The keyword pairs found together in the most headlines, exactly.

    A pair cannot appear in more headlines than either of its words, so
    pairs are only formed among words whose headline count reaches a
    threshold ``t``. Once at least ``k`` such pairs reach ``t`` themselves,
    every pair left out (one word below ``t``) counts less than the k-th
    pair, and the top ``k`` is exact. ``t`` starts at the headline count of
    the ``first_candidates``-th most common keyword and drops by a factor of
    four until that holds (at ``t = 1`` every pair is formed). Long-tail
    words, the bulk of a large vocabulary, thus never enter a pair, and a
    long headline contributes pairs only among its frequent words.
    """
    ided = articles.where(F.col("title").isNotNull()).select(
        "title", F.monotonically_increasing_id().alias("row_id")
    )
    # Each round reads these two tables again, so they are written once to
    # the checkpoint folder; that also fixes the row ids for every round.
    # Repeats are dropped inside each title, where no shuffle is needed.
    words = F.explode(F.array_distinct(letter_runs(F.col("title"), MIN_KEYWORD_LEN))).alias("word")
    occurrences = drop_stopwords(ided.select("row_id", words), stopwords).checkpoint()
    doc_freq = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    start = doc_freq.orderBy(F.col("df").desc()).limit(first_candidates).agg(F.min("df")).first()[0]
    t = max(int(start or 1), 1)
    while True:
        heavy = doc_freq.where(F.col("df") >= t).select("word")
        counts = _pair_counts(occurrences.join(heavy, "word", "left_semi")).checkpoint()
        if t == 1 or counts.where(F.col("titles") >= t).limit(k).count() >= k:
            break
        t = max(1, t // 4)
    order = [F.col("titles").desc(), F.col("word_a").asc(), F.col("word_b").asc()]
    return top_k(counts, k, order).select("rank", "word_a", "word_b", "titles")


def source_similarity(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Shared keywords and Jaccard similarity of every pair of sources' vocabularies.

    Vocabularies are distinct (source, word) rows. Intersections come from a
    join on word with ``source_a < source_b``; a word joins with at most the
    number of feeds, which the registry bounds. Union sizes follow from the
    vocabulary sizes.
    """
    vocab = (
        keywords(articles.where(F.col("source").isNotNull()), stopwords, keep=("source",))
        .select("source", "word")
        .distinct()
    )
    sizes = vocab.groupBy("source").agg(F.count(F.lit(1)).alias("n_words"))
    a = vocab.select(F.col("source").alias("source_a"), "word")
    b = vocab.select(F.col("source").alias("source_b"), "word")
    shared = (
        a.join(b, "word")
        .where(F.col("source_a") < F.col("source_b"))
        .groupBy("source_a", "source_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(F.col("source").alias("source_a"), F.col("n_words").alias("n_a"))
    sb = sizes.select(F.col("source").alias("source_b"), F.col("n_words").alias("n_b"))
    out = shared.join(sa, "source_a").join(sb, "source_b")
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return out.select(
        "source_a",
        "source_b",
        "shared",
        union.cast("long").alias("union_size"),
        (F.col("shared") / union).cast("double").alias("jaccard"),
    )


def approx_distinct_keywords(articles: DataFrame, stopwords: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct keywords.

    The sketch is merged across tasks, so memory per day is fixed by ``rsd``
    (relative standard deviation) however large the vocabulary. Days whose
    rows hold no keyword report 0.
    """
    days = with_day(articles)
    rows = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    words = keywords(days, stopwords, keep=("day",)).groupBy("day").agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )
    return rows.join(words, "day", "left").select(
        "day", "n_rows", F.coalesce(F.col("distinct_words"), F.lit(0)).cast("long").alias("distinct_words")
    )


def approx_top_keywords(
    articles: DataFrame, stopwords: DataFrame, support: float = 0.001, tracked: int = 20_000
) -> DataFrame:
    """Keywords holding about ``support`` of all keyword occurrences or more, with approximate counts.

    A frequent-items sketch of ``tracked`` words is kept per task and merged, so
    memory is bounded however large the vocabulary. Its counts are off by less than
    4 / ``tracked`` of all occurrences. Words are listed from three quarters of
    ``support``: halfway between what must be listed and what must not.
    """
    heavy = F.expr(f"approx_top_k(word, {int(2 / support)}, {tracked})").alias("heavy")
    counted = keywords(articles, stopwords, keep=()).agg(heavy, F.count(F.lit(1)).alias("total"))
    listed = counted.select("total", F.inline("heavy"))
    return listed.where(F.col("count") >= 0.75 * support * F.col("total")).select(F.col("item").alias("word"), "count")
