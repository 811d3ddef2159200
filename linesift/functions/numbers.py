"""Strict number parsing for text fields.

Spark's cast trims surrounding whitespace and accepts forms a strict reader
rejects, so a field is first matched against an explicit ASCII pattern and
only then cast; ``try_cast`` turns out-of-range values into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end; $ would also match before a final line break.
_INTEGER = r"^[+-]?[0-9]+\z"


def digits_only(col: Column, min_len: int, max_len: int) -> Column:
    """True when ``col`` is ``min_len`` to ``max_len`` ASCII digits and nothing else."""
    return F.coalesce(col.rlike(rf"^[0-9]{{{min_len},{max_len}}}\z"), F.lit(False))


def parse_integer(col: Column, type_name: str = "int") -> Column:
    """An optional sign and ASCII digits, cast to ``type_name``; NULL if malformed or out of range."""
    return F.when(col.rlike(_INTEGER), col.try_cast(type_name))
