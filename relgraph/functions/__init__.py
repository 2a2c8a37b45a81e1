"""Column expressions: parsing of crawl lines, lenient casts and grouping keys."""

from relgraph.functions.text import (
    category_key,
    crawl_fields,
    field_at,
    pack_related_ids,
    related_list_length,
    related_tokens,
    split_fields,
    strip_outer,
)
from relgraph.functions.casts import to_float, to_integer

__all__ = [
    "category_key", "crawl_fields", "field_at", "pack_related_ids",
    "related_list_length", "related_tokens", "split_fields", "strip_outer",
    "to_float", "to_integer",
]
