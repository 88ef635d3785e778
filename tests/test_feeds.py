"""Feed documents and landed lines with made-up damage, and what feeds listed over time."""

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from wirecount.operators import feed_history, ingest
from wirecount.sources import landed, tables
from wirecount.sources.feeds import feed_entries, fetch_status, is_malformed, kept_entry_counts

NOON = dt.datetime(2026, 3, 1, 12)


def payloads(spark, bodies, source="s"):
    rows = [(k, k, source, NOON + dt.timedelta(hours=k), body, None) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.PAYLOADS_SCHEMA)


@pytest.mark.parametrize("body, expected", [
    ("<feed><entry><source><title>S</title><link href='s'/></source><title>E</title><link rel='self' href='x'/><link href='e'/>"
     "</entry></feed>", [("E", "e")]),
    ("<rss><item><description><![CDATA[<title>no</title></item>]]></description><title>yes</title></item></rss>", [("yes", None)]),
    ("<rss><!-- <item><title>old</title></item> --><item><title>new</title><link></link></item></rss>", [("new", "")]),
    ("<rss><item><title>&#0000000065;&#x00000042;&#9999999;</title></item></rss>", [("AB&#9999999;", None)]),
    ("<rss><item><title>done</title></item><item><title>cut", [("done", None)]),
    ("<rss><item><description>" + "<b>x</b>" * 20000 + "</description><title>long</title></item></rss>", [("long", None)]),
])
def test_entries_are_read_from_their_own_children(spark, body, expected):
    assert [(r.title, r.link) for r in feed_entries(payloads(spark, [body])).orderBy("pos").collect()] == expected


def test_what_follows_the_root_decides_whether_a_document_is_well_formed(spark):
    bodies = ["<rss></rss>garbage", "<rss></rss><x/>", "<?xml version='1.0'?>\n<rss><a/></rss>\n<!-- end --> ", "<rss/>", "<rss>"]
    rows = fetch_status(payloads(spark, bodies)).orderBy("payload_id").collect()
    assert [r.malformed for r in rows] == [True, True, False, False, True]


def test_empty_and_absent_links_are_counted(spark):
    body = "<rss><item><title>a</title><link></link></item><item><title>b</title></item><item><title>c</title><link>u</link></item></rss>"
    assert tuple(payloads(spark, [body]).select(*kept_entry_counts(F.col("body"))).first()) == (3, 2)


def test_well_formed_documents_agree_with_an_xml_parser(spark, data_root):
    """Titles of all stored documents that Python's parser accepts; it turns line ends into single line feeds."""
    stored = tables.payloads(spark, os.path.join(data_root, "sf0.001"))
    expected = {}
    for row in stored.where("body is not null").collect():
        try:
            root = ET.fromstring(row.body.encode())
        except ET.ParseError:
            continue
        entries = [x for x in root.iter() if isinstance(x.tag, str) and x.tag.split("}")[-1] in ("item", "entry")]
        expected[row.payload_id] = [
            next(("".join(c.itertext()) for c in x if c.tag.split("}")[-1] == "title"), None) for x in entries
        ]
    found = {k: [] for k in expected}
    for row in feed_entries(stored).orderBy("payload_id", "pos").collect():
        if row.payload_id in found:
            found[row.payload_id].append(row.title and row.title.replace("\r\n", "\n").replace("\r", "\n"))
    assert found == expected and len(expected) > 10


@pytest.mark.parametrize("line, reason, source", [
    ('{"source":"a","title":"t","ts":"2026-01-01T00:00:00Z"}', None, "a"),
    ('{"source":"a","x":1,"x":2,"title":"t","ts":"2026-01-01T00:00:00Z"}', None, "a"),
    ('{"source":"a"} junk', "not_json", None), ('{"source":"a"}{"b":1}', "not_json", None), ('{"source":"a"}]', "not_json", None),
    ('{"source":"a"},{"source":"b"}', "not_json", None), ("{'source':'a'}", "not_json", None), ("[1]", "not_json", None),
    ('"text"', "not_json", None), ('{"source":1e3}', "bad_source", "1e3"), ('{"source":1.10}', "bad_source", "1.10"),
    ('{"source":"1e3"}', "no_title", "1e3"), ("{}", "no_source", None),
])
def test_only_whole_objects_are_decoded(spark, line, reason, source):
    df = spark.createDataFrame([("f", 1, line)], tables.LANDED_LINES_SCHEMA)
    assert landed.decode_lines(df).first().source == source
    assert [r.reason for r in landed.quarantine_lines(df).collect()] == [reason] * (reason is not None)


def rss(*entries):
    return "<rss>" + "".join(f"<item><title>{t}</title><link>{u}</link></item>" for t, u in entries) + "</rss>"


def test_lifetimes_edits_and_gaps(spark):
    """Four polls of one feed: a reworded headline, one that leaves and returns, one beyond the limit, and a gap."""
    many = [(f"m{k}", f"m{k}") for k in range(20)]
    df = payloads(spark, [
        rss(("First", "1"), ("Old words", "2")), rss(("New words", "2"), ("First", "1")), None, rss(*many, ("Deep", "d")),
        rss(("Old words", "2"), ("m1", "m1")),
    ])
    df = df.union(payloads(spark, ["<html>"], "quiet"))
    at = lambda k: NOON + dt.timedelta(hours=k)
    lives = {(r.title, r.url): (r.first_seen, r.last_seen, r.polls) for r in feed_history.story_lifetime(df).collect()}
    assert lives["First", "1"] == (at(0), at(1), 2) and lives["Old words", "2"] == (at(0), at(4), 2)
    assert len(lives) == 3 + 21
    edits = [(r.payload_id, r.old_title, r.new_title) for r in feed_history.headline_edits(df).orderBy("payload_id").collect()]
    assert edits == [(1, "Old words", "New words"), (4, "New words", "Old words")]
    missed = {r.source: (r.documents, r.headlines, r.cut, r.gaps) for r in feed_history.missed_headlines(df).collect()}
    assert missed == {"s": (4, 24, 1, 1), "quiet": (0, 0, 0, 0)}


def test_new_items_and_latency_look_at_the_first_poll(spark):
    dated = "<rss><item><title>a</title><link>1</link><pubDate>01 Mar 2026 11:00 GMT</pubDate></item></rss>"
    df = payloads(spark, [rss(("a", "1"), ("a", "1")), dated, rss(("a", "1"), ("b", "2"))])
    rows = ingest.new_items_per_poll(df).orderBy("payload_id").collect()
    assert [(r.n_articles, r.n_new) for r in rows] == [(2, 1), (1, 0), (2, 1)]
    assert [(r["items"], r.min_delay_s) for r in ingest.poll_latency(df).collect()] == [(1, 3600.0)]


WELL_FORMED = {
    '<!DOCTYPE rss [<!ENTITY x "y">]><rss>a</rss>': True, '<!DOCTYPE rss [<!ENTITY x "y">]><rss>&x;</rss>': True,
    '<!DOCTYPE rss [<!ENTITY x "y">]><rss>&z;</rss>': False, "<rss><a/></rss></rss>": False, "<rss>1</rss><rss></rss>": False,
    "<rss>1</rss><rss/>": False, "<rss/>": True, "<rss/><rss/>": False, "<div><div>1</div><div/></div> <!-- </div> -->": True,
    "<rss>1</rss> text": False, "<rss><![CDATA[</rss>]]></rss>\n": True, "<rssx><rss></rss></rssx>": True, "<rss>": False, "": False,
}


def well_formed(body):
    try:
        ET.fromstring(body.lstrip() if body.lstrip().startswith("<") else body)
        return True
    except ET.ParseError:
        return False


def test_well_formed_documents_are_told_from_others(spark):
    bodies = list(WELL_FORMED)
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    found = {r.k: not r.m for r in df.select("k", is_malformed(F.col("body")).alias("m")).collect()}
    assert {b: found[k] for k, b in enumerate(bodies)} == WELL_FORMED == {b: well_formed(b) for b in bodies}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents_are_judged_as_by_an_xml_parser(spark, data_root, folder):
    payloads = spark.read.parquet(f"{data_root}/{folder}/payloads.parquet").where("body is not null")
    for r in payloads.select("body", is_malformed(F.col("body")).alias("malformed")).collect():
        assert r.malformed != well_formed(r.body), r.body[:300]


def test_fetches_are_dealt_to_many_tasks_however_few_parts_hold_them(spark):
    """One part with more fetches than a task should parse, as a large file without inner cuts."""
    rows = [(n, 1, "a", NOON, "<rss/>", None) for n in range(4000)]
    fetches = spark.createDataFrame(rows, tables.PAYLOADS_SCHEMA).coalesce(1).union(spark.createDataFrame([], tables.PAYLOADS_SCHEMA))
    parts = tables.spread(fetches).rdd.glom().map(len).collect()
    assert sum(parts) == 4000 and max(parts) < 4000 / 8


def test_missed_headlines_parse_each_document_once(spark, data_root, capsys):
    feed_history.missed_headlines(tables.payloads(spark, f"{data_root}/sf0.001")).explain()
    assert capsys.readouterr().out.count("Generate posexplode") == 1
