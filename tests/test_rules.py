"""Rules checked on small rows built here, including odd ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wirecount.functions.dates import parse_feed_date
from wirecount.functions.text import strip_ws
from wirecount.operators import briefs, ingest, keywords
from wirecount.sources import landed, sinks
from wirecount.sources.feeds import feed_entries, fetch_status

UTC = dt.timezone.utc


def _articles(spark, titles, source="wire"):
    rows = [(f"feed-{i:03d}.jsonl", source, t, "", None) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "file_name string, source string, title string, url string, ts timestamp")


def _stopwords(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_tokenize_examples(spark):
    df = _articles(spark, ["São Paulo's", "Zürich", "İstanbul", None, ""])
    words = [r.word for r in keywords.tokenize(df).orderBy("file_name", "pos").collect()]
    assert words == ["s", "o", "paulo", "s", "z", "rich", "i", "stanbul"]


def test_long_tokens_and_stopwords(spark):
    df = _articles(spark, ["U.S. war: oil up", "COVID-19", "Talks after talks, says envoy"])
    long = [r.word for r in keywords.long_tokens(df).collect()]
    assert long == ["covid", "talks", "after", "talks", "says", "envoy"]
    stop = _stopwords(spark, ["after", "says", "says", "the"])
    kept = [r.word for r in keywords.keywords(df, stop).collect()]
    assert sorted(kept) == ["covid", "envoy", "talks", "talks"]


def test_top_keywords_break_ties_by_word(spark):
    df = _articles(spark, ["beta alpha", "gamma beta alpha", "delta"])
    rows = keywords.top_keywords(df, _stopwords(spark, []), k=3).orderBy("rank").collect()
    assert [(r.rank, r.word, r["count"]) for r in rows] == [(1, "alpha", 2), (2, "beta", 2), (3, "delta", 1)]


def test_strip_keeps_inner_space(spark):
    df = spark.createDataFrame([(" \t a  b　\n",), ("\x1c ",)], "t string")
    assert [r[0] for r in df.select(strip_ws(F.col("t"))).collect()] == ["a  b", ""]


def test_feed_dates(spark):
    texts = [
        "Tue, 05 May 2026 10:00:00 EST",
        "5 May 26 10:00 GMT",
        "05 May 2026 10:00:00 +0200",
        "2026-05-05T10:00:00.5+02:00",
        "2026-05-05T10:00:00Z",
        "2026-05-05T10:00:00",
        "31 Feb 2026 10:00:00 GMT",
        "10:00:00",
        "TBD",
        "unknown",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_date(F.col("t"))).collect()]
    want = [
        dt.datetime(2026, 5, 5, 15, 0),
        dt.datetime(2026, 5, 5, 10, 0),
        dt.datetime(2026, 5, 5, 8, 0),
        dt.datetime(2026, 5, 5, 8, 0, 0, 500000),
        dt.datetime(2026, 5, 5, 10, 0),
        None, None, None, None, None, None,
    ]
    assert got == want


def _payloads(spark, bodies):
    fetched = dt.datetime(2026, 3, 1, 12, 0, 0, 250000)
    rows = [(i + 1, 1, f"feed{i}", fetched, b, None if b is not None else "timeout") for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "payload_id long, poll_id long, source string, fetched_at timestamp, body string, error string"
    )


def _rss(items, tail=""):
    return "<rss><channel><title>x</title>" + "".join(items) + tail + "</channel></rss>"


def test_feed_parse_dialects_and_damage(spark):
    rss = _rss(
        [
            "<item><title><![CDATA[ Big <b>news</b> ]]></title><link>http://a.example/1</link>"
            "<pubDate>Sun, 01 Mar 2026 10:00:00 GMT</pubDate></item>",
            "<item><title>Caf&eacute; &amp; bar&nbsp;now</title></item>",
        ],
        tail="<item><title>cut off",
    )
    atom = (
        '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>Atom one</title>'
        '<link rel="self" href="http://a.example/self"/><link href="http://a.example/2"/>'
        "<updated>2026-03-01T09:00:00Z</updated></entry></feed>"
    )
    rdf = (
        '<rdf:RDF><item rdf:about="x"><title>Rdf one</title><link>http://a.example/3</link>'
        "<dc:date>2026-03-01T08:00:00+01:00</dc:date></item></rdf:RDF>"
    )
    html = "<html><body>Service unavailable</body></html>"
    df = _payloads(spark, [rss, atom, rdf, html, "", None])
    rows = feed_entries(df).orderBy("payload_id", "pos").collect()
    got = [(r.payload_id, r.pos, r.title, r.link, r.published, r.updated) for r in rows]
    assert got == [
        (1, 1, " Big <b>news</b> ", "http://a.example/1", "Sun, 01 Mar 2026 10:00:00 GMT", None),
        (1, 2, "Café & bar now", None, None, None),
        (2, 1, "Atom one", "http://a.example/2", None, "2026-03-01T09:00:00Z"),
        (3, 1, "Rdf one", "http://a.example/3", None, "2026-03-01T08:00:00+01:00"),
    ]
    status = {r.payload_id: (r.malformed, r.n_entries, r.status) for r in fetch_status(df).collect()}
    assert status[1] == (True, 2, "readable")
    assert status[2] == (False, 1, "readable")
    assert status[4] == (False, 0, "readable")
    assert status[5] == (True, 0, "unreadable")
    assert status[6] == (None, 0, "failed")


def test_cap_comes_before_blank_filter(spark):
    items = [f"<item><title>{'  ' if i == 3 else f'story {i}'}</title></item>" for i in range(25)]
    df = _payloads(spark, [_rss(items)])
    arts = ingest.ingest_articles(df).collect()
    assert len(arts) == 19
    assert all(a.url == "" for a in arts)
    # undated entries take the fetch time, floored to the second
    assert {a.ts for a in arts} == {dt.datetime(2026, 3, 1, 12, 0, 0)}


def test_landed_lines_round_trip(spark):
    items = ["<item><title> Zürich talks </title><link>http://a.example/z</link>"
             "<pubDate>01 Mar 2026 10:00 GMT</pubDate></item>"]
    arts = ingest.ingest_articles(_payloads(spark, [_rss(items)]))
    lines = sinks.poll_lines(arts).collect()
    assert lines[0].file_name == "feed-1.jsonl" and lines[0].line_no == 1
    assert "Zürich" in lines[0].line
    assert list(json.loads(lines[0].line).items()) == [
        ("source", "feed0"), ("title", "Zürich talks"), ("url", "http://a.example/z"), ("ts", "2026-03-01T10:00:00Z"),
    ]


def test_landed_decode_and_quarantine(spark):
    # made-up landed lines with the usual kinds of damage
    lines = [
        '{"source": "wire", "title": "Ok", "url": "u", "ts": "2026-03-01T10:00:00Z"}',
        '{"source": 7, "title": "Num", "ts": "2026-03-01 10:00:00.123+01:00"}',
        '{"source": "wire", "title": "Bad ts", "ts": "soon"}',
        '{"source": "wire", "title": "   ", "ts": "2026-03-01T10:00:00"}',
        '{"source": "wire", "title": "cut',
        "   ",
        '{"title": "x", "ts": "2026-03-01T10:00:00Z"}',
        '{"source": "wire", "title": "No ts"}',
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")
    decoded = {r.line_no: r for r in landed.decode_lines(df).collect()}
    assert 6 not in decoded
    assert decoded[2].source == "7" and decoded[2].ts == dt.datetime(2026, 3, 1, 9, 0, 0, 123000)
    assert decoded[3].title == "Bad ts" and decoded[3].ts is None
    assert all(decoded[5][c] is None for c in ("source", "title", "url", "ts"))
    reasons = {r.line_no: r.reason for r in landed.quarantine_lines(df).collect()}
    assert reasons == {2: "bad_source", 3: "bad_ts", 4: "no_title", 5: "not_json", 6: "empty", 7: "no_source", 8: "no_ts"}


def _lists(spark, lists):
    return spark.createDataFrame([(i, kw) for i, kw in enumerate(lists)], "g int, keywords array<string>")


def test_briefs_with_and_without_generator(spark):
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota"]
    lists = _lists(spark, [words, ["one", "two"]])
    offline = {r.g: r for r in briefs.keyword_briefs(lists).collect()}
    named = "alpha, beta, gamma, delta, epsilon, zeta, eta, theta"
    assert offline[0].status == "offline" and offline[0].named == named and named in offline[0].brief
    assert offline[1].status == "waiting" and offline[1].named == ""

    def working(prompt):
        return [{"type": "text", "text": "  A paragraph. "}, {"type": "tool_use"}, {"type": "text", "text": " "}]

    def failing(prompt):
        raise RuntimeError("generator down")

    made = {r.g: r for r in briefs.keyword_briefs(lists, working).collect()}
    assert made[0].status == "generated" and made[0].brief == "A paragraph."
    assert made[1].status == "waiting"
    fell = {r.g: r for r in briefs.keyword_briefs(lists, failing).collect()}
    assert fell[0].status == "offline" and named in fell[0].brief
    empty = {r.g: r for r in briefs.keyword_briefs(lists, lambda p: "   ").collect()}
    assert empty[0].status == "offline"
