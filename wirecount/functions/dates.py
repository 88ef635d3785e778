"""Date texts of feeds and landed lines, parsed to UTC instants on the JVM.

Two grammars are accepted:

* RFC 822, as in RSS ``pubDate``: optional weekday, day, month name, two- or
  four-digit year (two digits mean 20yy), hours and minutes with optional
  seconds, and a zone: ``GMT``, ``UT``, ``Z``, a US zone name at its fixed
  offset, or ``+hhmm``/``-hhmm``.
* ISO-8601 date and time with ``T`` or a space, optional seconds and
  fraction, and ``Z`` or an offset. Landed lines may also omit the zone,
  which then means UTC.

A text that does not match, or names no real calendar instant (31 February,
hour 24), gives null. Nothing depends on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import once, strip_ws

# RFC 822 zone names and their fixed offsets from UTC.
RFC822_ZONES = {
    "GMT": "+00:00", "UT": "+00:00", "Z": "+00:00",
    "EST": "-05:00", "EDT": "-04:00",
    "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00",
    "PST": "-08:00", "PDT": "-07:00",
}

# English month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_RFC822 = (
    r"^(?:[A-Za-z]{3},?\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4}|\d{2})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([A-Za-z]{1,3}|[+-]\d{4})$"
)
_ISO = (
    r"^(\d{4})-(\d{2})-(\d{2})[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?"
    r"\s*(Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)
_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _zone_map() -> Column:
    pairs = []
    for name, offset in RFC822_ZONES.items():
        pairs += [F.lit(name), F.lit(offset)]
    return F.create_map(*pairs)


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit("%02d" % i)]
    return F.create_map(*pairs)


def _instant(y, mo, d, h, mi, s, frac, offset) -> Column:
    text = F.concat(
        y, F.lit("-"), mo, F.lit("-"), d, F.lit(" "), h, F.lit(":"), mi, F.lit(":"), s,
        F.lit("."), frac, offset,
    )
    return F.try_to_timestamp(text, F.lit(_PARSE_FORMAT))


def _groups(text: Column, pattern: str, count: int) -> Column:
    """What the groups of ``pattern`` matched in ``text``, '' for those left out; null if it does not match.

    No group may hold a comma.
    """
    listed = F.regexp_replace(text, pattern, ",".join(f"${i}" for i in range(1, count + 1)))
    return F.when(text.rlike(pattern), F.split(listed, ","))


def _rfc822_instant(found: Column) -> Column:
    day, month, year, hour, minute, second, zone = [found[i] for i in range(7)]
    offset = F.when(
        zone.rlike(r"^[+-]\d{4}$"),
        F.concat(zone.substr(1, 3), F.lit(":"), zone.substr(4, 2)),
    ).otherwise(F.element_at(_zone_map(), F.upper(zone)))
    return _instant(
        F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year),
        F.element_at(_month_map(), F.lower(month)),
        F.lpad(day, 2, "0"), F.lpad(hour, 2, "0"), minute, F.when(second == "", F.lit("00")).otherwise(second),
        F.lit("000000"), offset,
    )


def parse_rfc822(text: Column) -> Column:
    """UTC instant of an RFC 822 date text, or null."""
    return once(strip_ws(text), lambda t: once(_groups(t, _RFC822, 7), _rfc822_instant))


def _iso_instant(found: Column, zone_required: bool) -> Column:
    year, month, day, hour, minute, second, fraction, zone = [found[i] for i in range(8)]
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    offset = (
        F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00"))
        .otherwise(
            F.concat(
                zone.substr(1, 1), digits.substr(1, 2), F.lit(":"),
                F.when(F.length(digits) == 4, digits.substr(3, 2)).otherwise(F.lit("00")),
            )
        )
    )
    seconds = F.when(second == "", F.lit("00")).otherwise(second)
    parsed = _instant(year, month, day, hour, minute, seconds, F.rpad(fraction, 6, "0").substr(1, 6), offset)
    return F.when(zone != "", parsed) if zone_required else parsed


def parse_iso8601(text: Column, zone_required: bool = True) -> Column:
    """UTC instant of an ISO-8601 date-time text, or null.

    With ``zone_required`` false a text without zone is read as UTC.
    Fractions beyond microseconds are truncated.
    """
    return once(strip_ws(text), lambda t: once(_groups(t, _ISO, 8), lambda found: _iso_instant(found, zone_required)))


def parse_feed_date(text: Column) -> Column:
    """Instant of a feed date text in either grammar, or null when missing or invalid."""
    return F.coalesce(parse_rfc822(text), parse_iso8601(text, zone_required=True))
