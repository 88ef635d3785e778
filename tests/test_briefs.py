"""Keyword lists, briefs and merged articles of the stored tables, worked out in plain Python."""

import json
import os
import re
from collections import Counter, defaultdict

import pytest

from wirecount.plans import brief_jobs, ingest_jobs
from wirecount.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def counts(spark, folder):
    """Keyword counts overall (None), per source and per UTC day."""
    stop = {r.word for r in tables.stopwords(spark, folder).collect()}
    found = defaultdict(Counter)
    day = "date_format(ts, 'yyyy-MM-dd') AS day"
    for row in tables.articles(spark, folder).selectExpr("source", "title", day).collect():
        words = [w for w in re.findall("[a-z]{4,}", (row.title or "").lower()) if w not in stop]
        for group in (None, ("source", row.source), ("day", row.day)):
            found[group].update(words)
    return found


def top(counter, n):
    return [word for word, _ in sorted(counter.items(), key=lambda x: (-x[1], x[0]))[:n]]


def test_overall_list_prompt_and_brief(spark, folder, counts):
    words = top(counts[None], 15)
    assert [tuple(r) for r in brief_jobs.keyword_list(spark, folder).collect()] == [(words, 15)]
    (prompt,) = brief_jobs.brief_prompt(spark, folder).collect()
    assert prompt.keywords_text == ", ".join(words) and prompt.keywords_text in prompt.prompt
    (brief,) = brief_jobs.dashboard_brief(spark, folder).collect()
    assert brief.keywords == words and brief.named == ", ".join(words[:8]) and brief.named in brief.brief


def test_briefs_of_sources_and_days(spark, folder, counts):
    offline = {r.source: r for r in brief_jobs.offline_brief(spark, folder).collect()}
    assert set(offline) == {g[1] for g, c in counts.items() if g and g[0] == "source" and g[1] is not None and c}
    for source, row in offline.items():
        assert row.named == ", ".join(top(counts["source", source], 8)) and row.named in row.brief
    days = {str(r.day): r for r in brief_jobs.briefs_per_day(spark, folder).collect()}
    assert set(days) == {g[1] for g in counts if g and g[0] == "day" and g[1] is not None}
    for day, row in days.items():
        assert row.keywords == top(counts["day", day], 15)
        assert row.status == ("offline" if len(row.keywords) >= 3 else "waiting")


def test_merged_and_landed_articles(spark, folder):
    made = ingest_jobs.article_project(spark, folder).collect()
    stored = tables.articles(spark, folder).collect()
    merged = Counter((r.origin, r.source, r.title, r.url, r.ts) for r in ingest_jobs.merge_feeds(spark, folder).collect())
    assert merged == Counter(("payload", r.source, r.title, r.url, r.ts) for r in made) + Counter(
        ("archive", r.source, r.title, r.url, r.ts) for r in stored
    )
    polls = {r.payload_id: r.poll_id for r in tables.payloads(spark, folder).collect()}
    expected = defaultdict(list)
    for r in sorted(made, key=lambda r: (r.source, r.pos)):
        line = {"source": r.source, "title": r.title, "url": r.url, "ts": r.ts.strftime("%Y-%m-%dT%H:%M:%SZ")}
        expected[f"feed-{polls[r.payload_id]}.jsonl"].append(line)
    landed = defaultdict(list)
    for r in sorted(ingest_jobs.article_jsonl_sink(spark, folder).collect(), key=lambda r: (r.file_name, r.line_no)):
        assert r.line_no == len(landed[r.file_name]) + 1
        landed[r.file_name].append(json.loads(r.line))
    assert landed == expected
