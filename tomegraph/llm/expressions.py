"""Column expressions for tokenization and for embedding small lookup tables in the query plan."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, regexp_extract_all, translate

NON_WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"
LOWER_CASE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def all_matches(text: Column, pattern: str) -> Column:
    """Extract all matches of the regex ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: object, schema: str) -> Column:
    """Build a column from nested lists and dicts using a single JSON literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), schema)
