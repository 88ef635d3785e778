"""Stored feed fetches -> ordered feed entries, and the readability of each fetch.

A fetch row holds one feed document (RSS 2.0, RSS 1.0/RDF or Atom) as text.
Entries are the *complete* ``<item>`` and ``<entry>`` elements of the
document in document order, found by pattern on the JVM, so a document that
was cut off or made ill-formed by an undefined entity still gives every entry
it finished. Each payload is parsed on its own within its task: parsing is a
narrow, per-row projection with no shuffle, and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import once, strip_ws
from ..functions.xmltext import (
    atom_link,
    children,
    complete_elements,
    ends_after_root,
    first_text,
    without_declared_entities,
)

# Columns of a fetch that travel with each of its entries.
PAYLOAD_KEYS = ("payload_id", "poll_id", "source", "fetched_at")

# Entries kept per feed document and poll, in document order, before cleaning.
PER_FEED_LIMIT = 20


def entry_parts(element: Column) -> Column:
    """An item or entry taken apart once: whether it is an Atom entry, and its direct children."""
    return F.struct(element.startswith("<entry").alias("atom"), children(element).alias("parts"))


def entry_link(entry: Column) -> Column:
    """Text of the first ``<link>`` of an RSS or RDF item; an Atom entry's first plain or alternate ``href``."""
    return F.when(entry["atom"], atom_link(entry["parts"])).otherwise(first_text(entry["parts"], "link"))


def entry_fields(entry: Column) -> list[Column]:
    """Raw title, link and date texts of one item or entry, from its own children only.

    ``published`` is RSS ``pubDate`` or Atom ``published``; ``updated`` is
    Atom ``updated``, ``atom:updated`` or RDF ``dc:date``. Titles keep their
    surrounding white space; CDATA and entities are decoded.
    """

    def first_present(*tags: str) -> Column:
        return F.coalesce(*[first_text(entry["parts"], tag) for tag in tags])

    return [
        first_present("title").alias("title"),
        entry_link(entry).alias("link"),
        first_present("pubDate", "published").alias("published"),
        first_present("updated", "atom:updated", "dc:date").alias("updated"),
    ]


def feed_elements(body: Column, limit: int | None = None) -> Column:
    """Complete entry elements of a document, optionally only the first ``limit``."""
    elements = F.coalesce(complete_elements(body), F.array().cast("array<string>"))
    if limit is not None:
        elements = F.slice(elements, 1, limit)
    return elements


_ENTRY = "struct<title: string, link: string, published: string, updated: string>"

# A fetch with its status and its first entries: what an ingest stores before anything is derived from it.
PARSED_SCHEMA = (
    "payload_id bigint, poll_id bigint, source string, fetched_at timestamp, malformed boolean, n_entries int, "
    f"status string, entries array<{_ENTRY}>"
)


def parsed_entries(body: Column, limit: int | None = None) -> Column:
    """Array of the raw fields of a document's entries.

    The fields are extracted inside the array, before any explode, so each is
    computed once per element; later steps read plain struct fields and the
    optimizer has no large expression to copy into filters and date parsing.
    """
    return _fields_of(feed_elements(body, limit))


def _fields_of(elements: Column) -> Column:
    return F.transform(F.transform(elements, entry_parts), lambda e: F.struct(*entry_fields(e)))


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per element of ``entries``, with its 1-based position."""
    # A plain explode makes Spark drop empty arrays beforehand, for which it would parse every document twice.
    exploded = parsed.select(*PAYLOAD_KEYS, F.posexplode_outer("entries").alias("pos0", "entry")).where(F.col("pos0").isNotNull())
    return exploded.select(*PAYLOAD_KEYS, (F.col("pos0") + 1).cast("int").alias("pos"), "entry.*")


def feed_entries(payloads: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per entry of each fetched document, with its 1-based position.

    With ``limit`` only the first ``limit`` entries of each document are
    produced; the cap is applied to the element array before the explode, so
    it costs nothing and holds on streams. Null, empty, HTML-only and non-XML
    bodies give no rows.
    """
    return explode_entries(payloads.select(*PAYLOAD_KEYS, parsed_entries(F.col("body"), limit).alias("entries")))


def parse_fetches(payloads: DataFrame, limit: int = PER_FEED_LIMIT) -> DataFrame:
    """Status and first ``limit`` entries of every fetch, in one pass over its document."""
    found = once(
        feed_elements(F.col("body")),
        lambda elements: F.struct(F.size(elements).alias("n"), _fields_of(F.slice(elements, 1, limit)).alias("entries")),
    )
    parsed = payloads.withColumn("found", found)
    return _status(parsed, F.col("found.n"), F.col("found.entries").alias("entries"))


def is_malformed(body: Column) -> Column:
    """True when the body is not a well-formed XML document; null for a null body.

    The check runs Spark's XML reader over the whole body in permissive mode;
    a body it cannot read (cut off, undefined entity, not XML, empty) comes
    back as a corrupt record. The reader stops at the end of the root element,
    so what follows is checked on its own.
    """
    parsed = F.from_xml(
        without_declared_entities(body),
        F.lit("_corrupt_record string"),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    return F.when(body.isNotNull(), parsed["_corrupt_record"].isNotNull() | ~ends_after_root(body))


def fetch_status(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Classify each fetch as ``failed``, ``unreadable`` or ``readable``.

    ``failed``: an error was recorded or no body arrived. ``unreadable``: the
    body is malformed and has no complete entry. Everything else is readable,
    including a well-formed page without entries and a malformed document
    that still has complete entries.
    """
    return _status(payloads, F.size(feed_elements(F.col("body"))), *extra)


def _status(payloads: DataFrame, n_entries: Column, *extra: str | Column) -> DataFrame:
    # Found in a step of its own, so that the status does not search the document again.
    failed = F.col("error").isNotNull() | F.col("body").isNull()
    looked = payloads.select(
        *PAYLOAD_KEYS, is_malformed(F.col("body")).alias("malformed"), n_entries.cast("int").alias("n_entries"), failed.alias("failed"), *extra
    )
    status = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.col("malformed") & (F.col("n_entries") == 0), F.lit("unreadable"))
        .otherwise(F.lit("readable"))
    )
    kept = [c for c in looked.columns if c not in (*PAYLOAD_KEYS, "malformed", "n_entries", "failed")]
    return looked.select(*PAYLOAD_KEYS, "malformed", "n_entries", status.alias("status"), *kept)


def kept_entry_counts(body: Column, limit: int = PER_FEED_LIMIT) -> tuple[Column, Column]:
    """Articles a document yields under the ingest rules, and how many have no link or an empty one.

    Computed per row from the capped element array, with no explode and no
    shuffle, so per-feed and per-poll reports aggregate one row per fetch.
    """
    entries = F.transform(feed_elements(body, limit), entry_parts)
    # For each article whether it lacks a link; entries without a title that survives stripping are no articles.
    lacking = F.filter(
        F.transform(
            entries,
            lambda e: F.when(strip_ws(first_text(e["parts"], "title")) != "", F.coalesce(entry_link(e), F.lit("")) == ""),
        ),
        lambda x: x.isNotNull(),
    )
    return F.size(lacking).cast("long"), F.size(F.filter(lacking, lambda x: x)).cast("long")
