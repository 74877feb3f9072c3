"""Text helpers for sheet cells and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' fraction, optional exponent.
# Locale forms such as '1.234,5' and placeholders such as 'n/d' or '-' are text.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def cell(index: int, cells: str | Column = "cells") -> Column:
    """The text of cell ``index`` (0 is column A); a cell beyond the row's end is ''."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.coalesce(F.get(cells, index), F.lit(""))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def parenthesized_label(c: Column) -> Column:
    """Text after the last '(' (the whole text when there is none), with every ')' removed
    from both ends and no other trimming: 'GLP TOTAL (t)' -> 't', 'a (b) (c)' -> 'c',
    'a (m3) x' -> 'm3) x'."""
    return F.btrim(F.substring_index(c, "(", -1), F.lit(")"))


def normalize_month(c: Column) -> Column:
    """Upper-case a month label, accents included ('Março' -> 'MARÇO'); no trimming."""
    return F.upper(c)


def is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column) -> Column:
    """The cell as a double when it is a plain number, else null."""
    return F.when(is_number(c), c.cast("double"))


def block_file_name(sheet_id: Column, anchor_idx: Column) -> Column:
    """'<last path segment of the sheet>_<anchor row>_tables'."""
    return F.format_string("%s_%d_tables", F.substring_index(sheet_id, "/", -1), anchor_idx)
