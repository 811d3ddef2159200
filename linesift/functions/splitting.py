"""Delimited-field splitting with the JVM ``String.split`` convention.

Log lines are split the way JVM code splits them: trailing empty fields are
dropped, inner empty fields are kept, an empty line gives one empty field and
a line made only of delimiters gives no field at all. Spark's ``split`` keeps
trailing empty fields, so the delimiters at the end are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_literal_pattern(delimiter: str) -> str:
    # A one-character delimiter, escaped only when it is a regex metacharacter,
    # keeps the JDK's non-regex fast path for split.
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    return re.escape(delimiter) if delimiter in ".$|()[]{}^?*+\\" else delimiter


def split_fields(value: Column | str, delimiter: str) -> Column:
    """Split ``value`` on a one-character delimiter, dropping trailing empty fields.

    ``''`` gives ``['']``; ``'||'`` gives ``[]``; ``'a||b|'`` gives ``['a', '', 'b']``.
    A NULL value gives NULL.
    """
    col = F.col(value) if isinstance(value, str) else value
    # Trimming plain spaces has a fast path; other delimiters name the character.
    trimmed = F.rtrim(col) if delimiter == " " else F.rtrim(col, F.lit(delimiter))
    only_delimiters = (trimmed == F.lit("")) & (col != F.lit(""))
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _java_literal_pattern(delimiter))
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of a split array, NULL when the line is too short."""
    return F.get(fields, index)


def field_count(fields: Column) -> Column:
    """Number of fields; a NULL line counts as zero fields."""
    return F.coalesce(F.size(fields), F.lit(0))


def has_fields(value: Column | str, delimiter: str, n: int) -> Column:
    """True when ``split_fields(value, delimiter)`` would have at least ``n`` fields.

    Trailing empty fields are dropped, so ``n`` fields exist when ``n - 1``
    delimiters are followed, somewhere later, by a non-delimiter character.
    One linear regex on the raw text tests that without trimming or building
    an array. NULL for a NULL line.
    """
    col = F.col(value) if isinstance(value, str) else value
    d = re.escape(delimiter)
    if n <= 0:
        return col.isNotNull()
    if n == 1:
        return (col == F.lit("")) | col.rlike(f"^{d}*[^{d}]")
    return col.rlike(f"^(?:[^{d}]*{d}){{{n - 1}}}{d}*[^{d}]")


def nth_field(value: Column | str, delimiter: str, index: int) -> Column:
    """Field ``index`` of ``split_fields(value, delimiter)``, read without building an array.

    Only meaningful where ``has_fields(value, delimiter, index + 1)`` holds;
    there the raw text's field ``index`` is the same field, since only empty
    fields after the last non-empty one are dropped.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.substring_index(F.substring_index(col, delimiter, index + 1), delimiter, -1)
