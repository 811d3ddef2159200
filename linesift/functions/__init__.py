"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from linesift.functions.ipv4 import IP_NUM_MAX, ip_is_valid, ip_to_num, valid_ip_to_num
from linesift.functions.numbers import digits_only, parse_integer
from linesift.functions.splitting import field, field_count, has_fields, nth_field, split_fields

__all__ = [
    "IP_NUM_MAX",
    "digits_only",
    "field",
    "field_count",
    "has_fields",
    "ip_is_valid",
    "ip_to_num",
    "nth_field",
    "parse_integer",
    "split_fields",
    "valid_ip_to_num",
]
