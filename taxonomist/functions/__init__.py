"""Column expressions shared by the operators: folding, slugs and JSON list fields."""

from taxonomist.functions.text import (
    fold, trim_spaces, slug_loader, slug_sql, slug_family, decimal_text,
)
from taxonomist.functions.jsonfields import parse_document, is_json_object, string_items

__all__ = [
    "fold", "trim_spaces", "slug_loader", "slug_sql", "slug_family", "decimal_text",
    "parse_document", "is_json_object", "string_items",
]
