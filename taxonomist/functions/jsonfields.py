"""Reading the optional list fields of JSON documents.

Documents are parsed once into a VARIANT column. A list field yields its string
items; a missing field, a field that is not a list, and null or non-string items
yield nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(payload: Column | str) -> Column:
    """Parse JSON text into a VARIANT; text that is not JSON becomes null."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(col)


def is_json_object(payload: Column | str) -> Column:
    """True when the text parses as JSON and its top-level value is an object."""
    col = F.col(payload) if isinstance(payload, str) else payload
    kind = F.schema_of_variant(F.try_parse_json(col))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def string_items(doc: Column | str, field: str) -> Column:
    """The string items of list field `field` of a parsed document, in order.

    Returns null when the field is missing or not a list; null and non-string
    items are left out.
    """
    name = doc if isinstance(doc, str) else None
    if name is None:
        raise TypeError("string_items expects the name of the parsed document column")
    return F.expr(
        f"transform(filter(try_variant_get(`{name}`, '$.{field}', 'array<variant>'),"
        f" e -> schema_of_variant(e) = 'STRING'), e -> variant_get(e, '$', 'string'))"
    )
