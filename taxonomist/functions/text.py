"""Text keys: folding of ids and enums, and the two URL-safe slug rules.

All helpers return Column expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove spaces (and only spaces) at both ends."""
    return F.trim(_col(c))


def fold(c: ColumnLike) -> Column:
    """The folded form of an id or enum value: lower(trim(x)); null stays null."""
    return F.lower(F.trim(_col(c)))


def _symbol_words(c: Column) -> Column:
    # '++' and '#' carry meaning in skill names (C++, C#), so they become words
    # before the remaining punctuation collapses to '-'.
    return F.regexp_replace(F.regexp_replace(c, r"\+\+", "-plus-plus"), "#", "-sharp")


def slug_loader(c: ColumnLike) -> Column:
    """Slug used when issuing catalog skill ids.

    '++' -> '-plus-plus', '#' -> '-sharp', lowercase, every run of characters
    outside a-z and 0-9 -> '-', '-' trimmed at both ends, 'unnamed' when empty.
    Non-ASCII letters are dropped, not folded: 'Café' -> 'caf'.
    """
    s = F.regexp_replace(F.lower(_symbol_words(_col(c))), "[^a-z0-9]+", "-")
    s = F.btrim(s, F.lit("-"))
    return F.when(s == "", F.lit("unnamed")).otherwise(s)


def slug_sql(c: ColumnLike) -> Column:
    """Slug used to key staged tables by name.

    Same replacements as slug_loader, but runs outside a-z, A-Z and 0-9 become
    '-' before lowercasing, and an empty result stays ''.
    """
    s = F.regexp_replace(_symbol_words(_col(c)), "[^a-zA-Z0-9]+", "-")
    s = F.regexp_replace(s, "-+", "-")
    return F.lower(F.btrim(s, F.lit("-")))


def slug_family(c: ColumnLike) -> Column:
    """The slug without its trailing numeric suffixes: 'a-2-3' -> 'a'.

    Every candidate id tried for a slug (s, s-2, s-3, ...) has the same family, so
    id allocation in different families never interacts.
    """
    return F.regexp_replace(_col(c), "(-[0-9]+)+$", "")


def decimal_text(c: ColumnLike) -> Column:
    """An integer as plain decimal text."""
    return _col(c).cast("string")
