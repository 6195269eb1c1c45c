"""Byte and CSV encodings used at the Kafka and file boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def csv_field(value: Column) -> Column:
    """One CSV field: empty for ``null``; quoted with doubled quotes when it
    holds a comma, double quote, carriage return or newline; blanks kept."""
    needs_quotes = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def csv_join(*values: Column) -> Column:
    """A CSV record of the given text columns, without a line ending."""
    return F.concat_ws(",", *[csv_field(v) for v in values])
