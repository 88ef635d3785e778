"""Text of XML elements, decoded on the JVM.

Feed documents are scanned with regular expressions for *complete* elements,
so a document cut off mid-item, or one made ill-formed by an undefined entity,
still yields every element that was finished. Element text is decoded piece by
piece: CDATA sections are taken literally, tags are dropped, and character
references and named entities are replaced. Named entities include the HTML
4 set, so ``&nbsp;`` gives U+00A0 even though XML leaves it undefined.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import once

# Named entities understood in element text: the XML apostrophe plus the HTML
# 4 entity table from the Python standard library.
_NAMED = {"apos": 39, **name2codepoint}

# A piece of element content: a CDATA section, a tag, a character reference,
# a named entity, a run of plain text, or a stray '<' or '&'.
_PIECES = (
    r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<[^>]*>|&#0*[0-9]{1,7};|&#[xX]0*[0-9a-fA-F]{1,6};"
    r"|&[A-Za-z][A-Za-z0-9]*;|[^<&]+|[<&]"
)


def _entity_map() -> Column:
    pairs = []
    for name, code in sorted(_NAMED.items()):
        pairs += [F.lit(name), F.lit(chr(code))]
    return F.create_map(*pairs)


def _char_from_hex(hex_digits: Column) -> Column:
    """Character for a hexadecimal code point; null for surrogates or out of range."""
    value = F.conv(hex_digits, 16, 10).cast("long")
    valid = (value > 0) & (value <= 0x10FFFF) & ~value.between(0xD800, 0xDFFF)
    as_utf32 = F.unhex(F.lpad(F.conv(value.cast("string"), 10, 16), 8, "0"))
    return F.when(valid, F.decode(as_utf32, "UTF-32"))


def _decode_piece(p: Column, entities: Column) -> Column:
    n = F.length(p)
    return (
        F.when(p.startswith("<![CDATA["), p.substr(F.lit(10), n - 12))
        .when(p.startswith("<") & (n > 1), F.lit(""))
        .when(
            p.startswith("&#x") | p.startswith("&#X"),
            F.coalesce(_char_from_hex(p.substr(F.lit(4), n - 4)), p),
        )
        .when(
            p.startswith("&#"),
            F.coalesce(
                _char_from_hex(F.conv(p.substr(F.lit(3), n - 3), 10, 16)), p
            ),
        )
        .when(
            p.startswith("&") & p.endswith(";") & (n > 2),
            F.coalesce(F.element_at(entities, p.substr(F.lit(2), n - 2)), p),
        )
        .otherwise(p)
    )


def xml_text(raw: Column) -> Column:
    """Decoded text of raw element content (CDATA, entities, nested tags).

    Plain content without markup passes through untouched; only content
    holding ``<`` or ``&`` is split into pieces.
    """
    entities = _entity_map()
    pieces = F.regexp_extract_all(raw, F.lit(_PIECES), 0)
    decoded = F.array_join(
        F.transform(pieces, lambda x: _decode_piece(x, entities)), ""
    )
    needs_work = F.instr(raw, "<") + F.instr(raw, "&") > 0
    return F.when(needs_work, decoded).otherwise(raw)


# A CDATA section or a comment: text in which tags mean nothing.
_OPAQUE = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->"


def _elements(text: Column, name: str) -> Column:
    """Complete elements whose tag matches ``name``, in order, not looking inside one another.

    Comments and CDATA sections are stepped over, so tags written in them neither
    start nor end an element. The repetition is possessive: long elements are read
    in one pass, without going back.
    """
    content = rf"(?:[^<]++|{_OPAQUE}|<(?!/\1\s*>|!\[CDATA\[|!--))*+"
    pattern = rf"(?s){_OPAQUE}|<({name})(?:\s[^>]*?)?(?:/>|>{content}</\1\s*>)"
    return F.filter(F.regexp_extract_all(text, F.lit(pattern), 0), lambda x: ~x.startswith("<!"))


def complete_elements(body: Column, names: tuple[str, ...] = ("item", "entry")) -> Column:
    """Array of complete ``<name ...>...</name>`` elements of a document, in order."""
    return _elements(body, "|".join(names))


def inner_xml(element: Column) -> Column:
    """What stands between the start and the end tag of an element; empty for ``<tag/>``."""
    return F.regexp_replace(element, r"(?s)^<[^>]*>|</[^<>]*>\z", "")


def children(element: Column) -> Column:
    """The elements directly inside an element, in order, each as its own text."""
    return _elements(inner_xml(element), r"[A-Za-z_][\w:.-]*")


def first_text(elements: Column, tag: str) -> Column:
    """Decoded text of the first of ``elements`` named ``tag``, or null if there is none."""
    return once(inner_xml(F.get(named(elements, tag), F.lit(0))), xml_text)


def named(elements: Column, tag: str) -> Column:
    return F.filter(elements, lambda x: x.startswith(f"<{tag}") & x.rlike(rf"^<{tag}[\s/>]"))


def _attr(tag_text: Column, name: str) -> Column:
    """Decoded value of attribute ``name`` in a start tag, or null if absent."""
    pat = rf"""^<[^>]*?\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    present = tag_text.rlike(rf"""^<[^>]*?\s{name}\s*=\s*["']""")
    value = F.concat(F.regexp_extract(tag_text, pat, 1), F.regexp_extract(tag_text, pat, 2))
    return F.when(present, once(value, xml_text))


def atom_link(elements: Column) -> Column:
    """``href`` of the first ``<link>`` whose ``rel`` is absent or ``alternate``."""
    candidates = F.filter(
        F.transform(named(elements, "link"), lambda l: F.struct(_attr(l, "rel").alias("rel"), _attr(l, "href").alias("href"))),
        lambda s: (s["rel"].isNull() | (s["rel"] == "alternate")) & s["href"].isNotNull(),
    )
    return F.get(candidates, F.lit(0))["href"]


# What may stand before the root element, and after it.
_ASIDE = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"
_BEFORE = r"(?:\s|\x{FEFF}|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*+"


def ends_after_root(body: Column) -> Column:
    """Whether only white space, comments and processing instructions follow the root element.

    Tags named like the root are counted: the first element that they close must be
    the last one.
    """
    root = F.regexp_extract(body, rf"(?s)\A{_BEFORE}<([A-Za-z_][\w:.-]*)", 1)
    tag = F.concat(F.lit(rf"(?s){_OPAQUE}|</?"), root, F.lit(r"(?=[\s/>])[^>]*>"))
    tags = F.filter(F.regexp_extract_all(body, tag, F.lit(0)), lambda x: ~x.startswith("<!"))

    def follow(depth: Column, x: Column) -> Column:
        """Elements open after a tag; -1 once the root is closed, -2 when more follows."""
        closed = F.when(depth <= 1, -1).otherwise(depth - 1)
        alone = F.when(depth == 0, -1).otherwise(depth)
        return F.when(depth < 0, -2).when(x.startswith("</"), closed).when(x.endswith("/>"), alone).otherwise(depth + 1)

    nothing_after = body.rlike(rf"(?s)\A{_BEFORE}<([A-Za-z_][\w:.-]*)(?:[^>]*/>|.*</\1\s*>){_ASIDE}\z")
    return nothing_after & (F.aggregate(tags, F.lit(0), follow) == -1)


def without_declared_entities(body: Column) -> Column:
    """The document without references to entities that its own DOCTYPE declares."""
    declared = F.regexp_extract_all(F.regexp_extract(body, r"(?s)<!DOCTYPE[^>\[]*\[(.*?)\]\s*>", 1), F.lit(r"<!ENTITY\s+([\w:.-]+)\s"), 1)
    references = F.concat(F.lit("&(?:"), F.array_join(declared, "|"), F.lit(");"))
    return F.when(body.contains("<!ENTITY") & (F.size(declared) > 0), F.regexp_replace(body, references, F.lit(""))).otherwise(body)
