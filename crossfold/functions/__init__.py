"""Column-level helpers. Every function returns a ``pyspark.sql.Column`` built from
JVM-side expressions, so it stays inside whole-stage code generation."""

from crossfold.functions.text import (
    NUMBER_PATTERN,
    block_file_name,
    cell,
    empty_to_null,
    is_number,
    normalize_month,
    parenthesized_label,
    to_number,
)

__all__ = [
    "NUMBER_PATTERN",
    "block_file_name",
    "cell",
    "empty_to_null",
    "is_number",
    "normalize_month",
    "parenthesized_label",
    "to_number",
]
