"""Dotted IPv4 text to a number.

An address is one to four dot-separated parts of one to three ASCII digits,
with an optional trailing dot. Its number folds the parts left to right as
``n = (n << 8) | part``, so ``1.2.3`` is 66051 and ``1.2.3.256`` is 16909056:
parts are neither range-checked nor required to be four.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID = r"^[0-9]{1,3}(\.[0-9]{1,3}){0,3}\.?\z"
_VALID_MANY_DOTS = r"^[0-9]{1,3}(\.[0-9]{1,3}){0,3}\.*\z"

# The largest number the fold can produce: four parts of 999.
IP_NUM_MAX = 0
for _ in range(4):
    IP_NUM_MAX = (IP_NUM_MAX << 8) | 999


def ip_is_valid(ip: Column, many_dots: bool = False) -> Column:
    """True when ``ip`` has the shape described above; False for NULL. ``many_dots`` accepts any number of trailing dots."""
    return F.coalesce(ip.rlike(_VALID_MANY_DOTS if many_dots else _VALID), F.lit(False))


def _fold(ip: Column) -> Column:
    """The fold of a valid address; meaningless (possibly NULL) for an invalid one.

    Shifts distribute over OR, so the fold of k parts is
    ``p0 << 8(k-1) | ... | p(k-1)``. Part ``i`` is read straight from the text
    with ``substring_index``; only the branch for the actual part count runs.
    """
    text = F.rtrim(ip, F.lit("."))
    dots = F.length(text) - F.length(F.translate(text, ".", ""))
    parts = [F.substring_index(F.substring_index(text, ".", i + 1), ".", -1).cast("long") for i in range(4)]

    def fold(k: int) -> Column:
        acc = parts[0] if k == 1 else F.shiftleft(parts[0], 8 * (k - 1))
        for i in range(1, k):
            acc = acc.bitwiseOR(parts[i] if i == k - 1 else F.shiftleft(parts[i], 8 * (k - 1 - i)))
        return acc

    return F.when(dots == 0, fold(1)).when(dots == 1, fold(2)).when(dots == 2, fold(3)).otherwise(fold(4))


def ip_to_num(ip: Column, many_dots: bool = False) -> Column:
    """Fold an address into a BIGINT; NULL when the address is not valid."""
    return F.when(ip_is_valid(ip, many_dots), _fold(ip))


def valid_ip_to_num(ip: Column) -> Column:
    """The fold of an address already known to be valid, as a non-nullable BIGINT.

    Filter with ``ip_is_valid`` first. Being non-nullable, the result lets
    Catalyst drop the NOT NULL filters it would otherwise infer for join and
    grouping keys, which would repeat the whole parse inside the scan filter.
    """
    return F.coalesce(_fold(ip), F.lit(-1).cast("long"))
