"""Publishing sessions against SQL, and ranges of days against exact counts and ranks."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from compare import diff, duck, duck_rows, spark_rows

from wirecount.operators import archive_sql
from wirecount.plans import archive_jobs
from wirecount.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publishing_sessions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = spark_rows(archive_jobs.publishing_sessions(spark, path))
    want = duck_rows(duck(path), archive_sql.PUBLISHING_SESSIONS_SQL)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_by_range(spark, data_root, folder):
    by_day = defaultdict(list)
    for r in tables.articles(spark, f"{data_root}/{folder}").collect():
        name = re.fullmatch(r"feed-(\d+)\.jsonl", r.file_name)
        if name and r.source is not None:
            landed = datetime.fromtimestamp(int(name[1]) / 1000, timezone.utc)
            lag = (landed - r.ts.replace(tzinfo=timezone.utc)).total_seconds() if r.ts else None
            by_day[r.source, landed.date()].append((r.title, r.url, lag))
    rows = archive_jobs.reach_by_range(spark, f"{data_root}/{folder}").collect()
    assert {(r.source, r.day, r.days) for r in rows} == {(*k, n) for k in by_day for n in (1, 7, 30)} and len(rows) == 3 * len(by_day)
    for r in rows:
        found = [x for back in range(r.days) for x in by_day.get((r.source, r.day - timedelta(days=back)), [])]
        stories, lags = len({x[:2] for x in found}), sorted(x[2] for x in found if x[2] is not None)
        assert r.sightings == len(found) and abs(r.stories - stories) <= stories * 0.05 + 1
        assert (r.lag_p50 is None) == (not lags)
        for q, value in ((0.5, r.lag_p50), (0.99, r.lag_p99)) if lags else ():
            off = 0.01 * len(lags) + 1
            assert bisect_left(lags, value - 1e-3) - off <= q * len(lags) <= bisect_right(lags, value + 1e-3) + off
