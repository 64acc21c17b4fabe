"""Column expressions shared by the checks."""

from tablecheck.functions.align import (
    common_type,
    fresh_name,
    resolve_columns,
)
from tablecheck.functions.nulls import is_null_like
from tablecheck.functions.text import as_text, comparable_text

__all__ = [
    "as_text",
    "common_type",
    "comparable_text",
    "fresh_name",
    "is_null_like",
    "resolve_columns",
]
