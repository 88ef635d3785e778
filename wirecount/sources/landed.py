"""Landed JSONL lines -> typed article rows, a quarantine list and repeat detection.

A landed line is meant to be one JSON object with string fields ``source``,
``title``, ``url`` and ``ts``. Decoding reads whole objects only, with
the fixed four-field schema, so a backfill over stored lines gives the same
rows as the stream reader over the landing folder: missing fields are null,
numbers are kept as their JSON text, and a line that is not a JSON object
becomes a row with every field null. Empty and white-space-only lines give
no row. ``ts`` is decoded on its own, so a bad time nulls only ``ts``.

Everything here is a per-line projection, except the repeat search, which
aggregates by (file, line text) and joins the lines back to their groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_iso8601
from ..functions.text import strip_ws

# Fields of a landed line, all read as text; ts is converted afterwards.
LINE_FIELDS = "source string, title string, url string, ts string"
_FIELDS = ("source", "title", "url", "ts")

# Only what JSON itself allows.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(line: Column) -> Column:
    """Whether a line is one complete JSON object and nothing else.

    JSON readers stop after the first value. Set in a list before a second value,
    and as a field of an object, only a single whole value leaves both intact.
    """
    in_list = F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>", _STRICT)
    in_field = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "v string", _STRICT)
    return F.coalesce((F.size(in_list) == 2) & in_field["v"].startswith("{") & line.rlike(r"^\s*\{"), F.lit(False))


def _type_of(line: Column, name: str) -> Column:
    """JSON type of a field. Lines that repeat a key have no variant; their text shows whether the field is a string."""
    parsed = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), f"$.{name}", "variant"))
    return F.coalesce(parsed, F.when(line.rlike(rf'"{name}"\s*:\s*"'), F.lit("STRING")), F.lit("OTHER"))


def _decoded(line: Column) -> Column:
    """The four fields as text; a number keeps the text it has in the line."""
    read = F.from_json(line, LINE_FIELDS, _STRICT)
    fields = []
    for name in _FIELDS:
        number = F.regexp_extract(line, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        as_written = read[name].rlike("^-?[0-9]") & (number != "") & (_type_of(line, name) != "STRING")
        fields.append(F.when(as_written, number).otherwise(read[name]).alias(name))
    return F.struct(*fields)


def is_blank(line: Column) -> Column:
    """True for a null, empty or white-space-only line."""
    return F.coalesce(strip_ws(line) == "", F.lit(True))


def landed_ts(text: Column) -> Column:
    """UTC instant of a landed ``ts`` text; a text without zone means UTC."""
    return parse_iso8601(text, zone_required=False)


def decode_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed article rows of the non-blank lines, columns ``keep`` then source, title, url, ts."""
    line = F.col("line")
    parsed = lines.where(~is_blank(line)).select(*keep, F.when(is_object(line), _decoded(line)).alias("j"))
    return parsed.select(*keep, "j.source", "j.title", "j.url", landed_ts(F.col("j.ts")).alias("ts"))


def quarantine_reason(line: Column) -> Column:
    """Why a line is not a usable article record, or null for a good line.

    The first reason that applies, in this order: empty, not_json,
    no_source, bad_source, no_title, no_ts, bad_ts. A good line is exactly
    one that :func:`decode_lines` turns into a row with non-null source,
    title and ts.
    """
    j = _decoded(line)
    return (
        F.when(is_blank(line), F.lit("empty"))
        .when(~is_object(line), F.lit("not_json"))
        .when(j["source"].isNull(), F.lit("no_source"))
        .when(_type_of(line, "source") != "STRING", F.lit("bad_source"))
        .when(j["title"].isNull() | (strip_ws(j["title"]) == ""), F.lit("no_title"))
        .when(j["ts"].isNull(), F.lit("no_ts"))
        .when(landed_ts(j["ts"]).isNull(), F.lit("bad_ts"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """One row per bad line with its reason."""
    return lines.select(
        "file_name", "line_no", quarantine_reason(F.col("line")).alias("reason")
    ).where(F.col("reason").isNotNull())


def landed_duplicates(lines: DataFrame) -> DataFrame:
    """Lines that repeat, byte for byte, an earlier line of the same file.

    The first occurrence of each (file, text) is a partial aggregate, so a
    line copied many times costs one partial row per task; the lines then
    meet their group's first line number in an equi join on (file, text
    hash, text), which adaptive execution can split if one group is hot.
    No line is ever compared with a line of other text.
    """
    nonempty = lines.where(F.col("line") != "").select(
        "file_name", "line_no", "line", F.xxhash64("line").alias("line_hash")
    )
    firsts = nonempty.groupBy("file_name", "line_hash", "line").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return (
        nonempty.join(firsts, ["file_name", "line_hash", "line"])
        .where(F.col("line_no") != F.col("first_line_no"))
        .select("file_name", "line_no", "first_line_no")
    )
