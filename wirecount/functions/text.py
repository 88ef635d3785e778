"""Title and keyword expressions.

Keywords follow one rule everywhere: full Unicode lower-casing of the title
(``İ`` becomes ``i`` plus a combining dot), then every maximal run of the ASCII
letters ``a``-``z``. Keywords proper keep runs of ``min_len`` letters or more
that are not stopwords. So ``Zürich`` gives ``rich`` and ``war`` gives nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum keyword length used by every keyword count.
MIN_KEYWORD_LEN = 4

# White space stripped around titles: every Unicode White_Space character plus
# the information separators U+001C..U+001F, which Python's str.strip() also
# removes.
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+\z"
WS_RUN_PATTERN = rf"(?U){_WS_CLASS}+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_ws(col: Column) -> Column:
    """Strip Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def squash_ws(col: Column) -> Column:
    """Collapse each run of Unicode white space to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, WS_RUN_PATTERN, " "))


def letter_runs(title: Column, min_len: int = 1) -> Column:
    """Array of lower-case a-z runs of the title of at least ``min_len`` letters.

    The length filter is fused into the pattern, so no empty or short token is
    ever materialised. Null titles give null (no rows after explode).
    """
    if min_len <= 1:
        pattern = "[a-z]+"
    else:
        pattern = "[a-z]{%d,}" % min_len
    return F.regexp_extract_all(F.lower(title), F.lit(pattern), 0)


def headline_key(title: Column) -> Column:
    """Case- and spacing-insensitive form of a headline for matching copies."""
    return squash_ws(F.lower(title))
