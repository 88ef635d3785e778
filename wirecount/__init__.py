"""wirecount: news-headline stream analytics on Spark.

Feed documents become article rows, article rows become counts by source,
event-time hour and keyword, and the counts become rankings and short briefs.
Every operator is a DataFrame -> DataFrame function, so the same code serves
batch backfills and Structured Streaming.

All times are UTC. Hour and day boundaries are computed from epoch
microseconds, so they do not depend on the session time zone; text rendering
of timestamps expects ``spark.sql.session.timeZone`` to be ``UTC``
(see :func:`wirecount.session.configure`).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
