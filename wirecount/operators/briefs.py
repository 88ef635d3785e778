"""Keyword briefs: ranked keyword lists, the readiness gate, prompts and paragraphs.

A brief is made per group (the whole archive, a source or a day) from the
group's most frequent keywords. Ranking and list building are JVM
expressions over the keyword counts; a group's list holds at most 15 words,
so collecting it is bounded whatever the input size.

With no text generator the brief is an offline digest naming the first eight
keywords. A generator is any Python callable taking a prompt and returning
text or a list of reply blocks; it runs in ``mapInPandas`` over the table of
prompts, one call per group, with failures and empty replies falling back to
the digest for that group only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .keywords import (
    _by_count_then_word,
    daily_word_counts,
    keywords,
    top_k,
    top_k_per_group,
    with_day,
    word_counts,
)

# Keywords passed to a brief, named in an offline digest, and needed for one.
LIST_SIZE = 15
NAMED_IN_DIGEST = 8
MIN_KEYWORDS = 3

PROMPT_TEMPLATE = (
    "These keywords lead today's headlines, most frequent first: %s. "
    "Write one plain paragraph of at most 80 words that names at least three "
    "distinct storylines they suggest."
)
OFFLINE_TEMPLATE = (
    "Keyword digest, made without a language model: the most frequent "
    "headline keywords are %s."
)
WAITING_TEXT = "No keywords yet: a brief appears once at least three headline keywords are counted."

Generator = Callable[[str], Any]


def keyword_lists(counts: DataFrame, group: list[str], n: int = LIST_SIZE) -> DataFrame:
    """Per group, the ``n`` most frequent words in rank order as ``keywords``.

    ``counts`` has the group columns, ``word`` and ``count``. Ties are
    broken by word. Empty words are never listed. With no group columns the
    result is one row, an empty list when there are no keywords.
    """
    nonempty = counts.where(F.col("word") != "")
    if group:
        ranked = top_k_per_group(nonempty, group, n, _by_count_then_word())
    else:
        ranked = top_k(nonempty, n, _by_count_then_word())
    listed = ranked.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("ranked")
    )
    return listed.select(*group, F.transform("ranked", lambda r: r["word"]).alias("keywords"))


def named_keywords(keywords: Column, n: int = NAMED_IN_DIGEST) -> Column:
    """The first ``n`` keywords joined with ``', '``."""
    return F.array_join(F.slice(keywords, 1, n), ", ")


def is_ready(keywords: Column, min_keywords: int = MIN_KEYWORDS) -> Column:
    return F.size(keywords) >= min_keywords


def prompt_text(keywords: Column) -> Column:
    """Generator prompt naming every keyword of the list, in rank order."""
    return F.format_string(PROMPT_TEMPLATE, F.array_join(keywords, ", "))


def offline_text(keywords: Column) -> Column:
    return F.format_string(OFFLINE_TEMPLATE, named_keywords(keywords))


def offline_briefs(lists: DataFrame, min_keywords: int = MIN_KEYWORDS) -> DataFrame:
    """Add status, named and brief to keyword lists without calling a generator."""
    ready = is_ready(F.col("keywords"), min_keywords)
    return lists.withColumns({
        "status": F.when(ready, F.lit("offline")).otherwise(F.lit("waiting")),
        "named": F.when(ready, named_keywords(F.col("keywords"))).otherwise(F.lit("")),
        "brief": F.when(ready, offline_text(F.col("keywords"))).otherwise(F.lit(WAITING_TEXT)),
    })


def reply_text(reply: Any) -> str | None:
    """Text of a generator reply: text blocks stripped, blanks dropped, joined by a space.

    A reply may be a string, or a list of blocks that are strings, mappings
    with ``type == 'text'`` and a ``text`` field, or objects with those
    attributes. Anything else is ignored. An empty result gives None.
    """
    blocks = reply if isinstance(reply, (list, tuple)) else [reply]
    texts = []
    for block in blocks:
        if isinstance(block, str):
            text = block
        elif isinstance(block, dict):
            text = block.get("text") if block.get("type", "text") == "text" else None
        else:
            text = getattr(block, "text", None) if getattr(block, "type", "text") == "text" else None
        if isinstance(text, str) and text.strip():
            texts.append(text.strip())
    return " ".join(texts) or None


def _generated(generator: Generator) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for prompt in batch["prompt"]:
                if prompt is None:
                    out.append(None)
                    continue
                try:
                    out.append(reply_text(generator(prompt)))
                except Exception:
                    out.append(None)
            yield batch.assign(generated=out)
    return run


def keyword_briefs(
    lists: DataFrame, generator: Generator | None = None, min_keywords: int = MIN_KEYWORDS
) -> DataFrame:
    """Briefs for a table of keyword lists: waiting, generated or offline per row.

    Only rows with enough keywords reach the generator; a row whose call
    raises or returns nothing but blanks gets the offline digest. Results
    should be stored before they are read twice, since a recomputation calls
    the generator again.
    """
    base = offline_briefs(lists, min_keywords)
    if generator is None:
        return base
    cols = base.columns
    with_prompt = base.withColumn("prompt", F.when(F.col("status") == "offline", prompt_text(F.col("keywords"))))
    schema = StructType([*with_prompt.schema.fields, StructField("generated", StringType())])
    called = with_prompt.mapInPandas(_generated(generator), schema)
    ok = F.col("generated").isNotNull()
    return called.withColumns({
        "status": F.when(ok, F.lit("generated")).otherwise(F.col("status")),
        "brief": F.when(ok, F.col("generated")).otherwise(F.col("brief")),
    }).select(*cols)


def top_keyword_list(articles: DataFrame, stopwords: DataFrame, pool: int = 20, n: int = LIST_SIZE) -> DataFrame:
    """One row: the first ``n`` of the ``pool`` most frequent keywords."""
    head = keyword_lists(word_counts(articles, stopwords), [], pool)
    return head.select(F.slice("keywords", 1, n).alias("keywords"))


def group_keyword_lists(groups: DataFrame, counts: DataFrame, group: list[str], n: int = LIST_SIZE) -> DataFrame:
    """Keyword lists for every row of ``groups``; a group without keywords gets ``[]``.

    ``groups`` holds the distinct group keys (sources, days); both sides hold
    one row per group, so the outer join is small next to the counting.
    """
    lists = keyword_lists(counts, group, n)
    return groups.join(lists, group, "left").select(
        *group, F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords")
    )


def source_keyword_counts(articles: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keyword counts per non-null source."""
    kw = keywords(articles.where(F.col("source").isNotNull()), stopwords, keep=("source",))
    return kw.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


def briefs_per_source(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """An offline brief for every non-null source from its own top keywords."""
    sources = articles.where(F.col("source").isNotNull()).select("source").distinct()
    lists = group_keyword_lists(sources, source_keyword_counts(articles, stopwords), ["source"], n)
    return offline_briefs(lists).select("source", "keywords", "status", "named", "brief")


def briefs_per_day(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """An offline brief for every UTC day with timed rows."""
    days = with_day(articles).select("day").distinct()
    lists = group_keyword_lists(days, daily_word_counts(articles, stopwords), ["day"], n)
    return offline_briefs(lists).select("day", "keywords", "status", "named", "brief")


def brief_gate(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """Per non-null source: distinct keywords (at most ``n``) and whether a brief can be made."""
    sources = articles.where(F.col("source").isNotNull()).select("source").distinct()
    distinct_words = (
        source_keyword_counts(articles, stopwords).groupBy("source").agg(F.count(F.lit(1)).alias("n_words"))
    )
    n_kw = F.least(F.coalesce(F.col("n_words"), F.lit(0)), F.lit(n)).cast("int")
    return sources.join(distinct_words, "source", "left").select(
        "source",
        n_kw.alias("n_keywords"),
        F.when(n_kw >= MIN_KEYWORDS, F.lit("ready")).otherwise(F.lit("waiting")).alias("status"),
    )


def offline_brief_per_source(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """The offline digest of each source that has at least one keyword."""
    lists = keyword_lists(source_keyword_counts(articles, stopwords), ["source"], n)
    return lists.select(
        "source",
        named_keywords(F.col("keywords")).alias("named"),
        offline_text(F.col("keywords")).alias("brief"),
    )


def brief_prompt(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """One row: the global top keywords as text and the generator prompt naming them."""
    lists = top_keyword_list(articles, stopwords, n, n)
    return lists.select(
        F.array_join("keywords", ", ").alias("keywords_text"), prompt_text(F.col("keywords")).alias("prompt")
    )


def keyword_list(articles: DataFrame, stopwords: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """One row: the ``n`` most frequent keywords in rank order and their number."""
    lists = top_keyword_list(articles, stopwords, n, n)
    return lists.select("keywords", F.size("keywords").cast("int").alias("n"))


def dashboard_brief(
    articles: DataFrame, stopwords: DataFrame, generator: Generator | None = None, pool: int = 20
) -> DataFrame:
    """The dashboard's brief: the first 15 of the 20 top keywords, then a brief for them."""
    lists = top_keyword_list(articles, stopwords, pool, LIST_SIZE)
    return keyword_briefs(lists, generator).select("keywords", "status", "named", "brief")
