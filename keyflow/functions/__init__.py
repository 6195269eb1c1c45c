"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from keyflow.functions.codec import csv_field, csv_join, decode_utf8
from keyflow.functions.numbers import parse_double_text, parse_long_text, trim_controls
from keyflow.functions.text import split_fields, tokens

__all__ = [
    "csv_field",
    "csv_join",
    "decode_utf8",
    "parse_double_text",
    "parse_long_text",
    "split_fields",
    "tokens",
    "trim_controls",
]
