"""Number grammar of the ingested text layouts.

Epochs are an optional sign and ASCII digits that fit a signed 64-bit
integer, with no blanks.  Temperatures are trimmed of characters up to
U+0020 at both ends (as ``Double.parseDouble`` does) and must then be a
decimal number with optional sign, fraction and exponent, or ``NaN`` or
``Infinity`` with an optional sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?(?:NaN|Infinity|[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?)\z"
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_controls(text: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(text, _CONTROL_EDGES, "")


def parse_long_text(text: Column) -> Column:
    """``BIGINT`` value of an epoch field, ``null`` when it does not parse."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def parse_double_text(text: Column) -> Column:
    """``DOUBLE`` value of a temperature field, ``null`` when it does not parse.

    The pattern admits exactly the grammar above; Spark's cast then reads
    every admitted form, ``NaN`` and signed ``Infinity`` included.
    """
    trimmed = trim_controls(text)
    return F.when(trimmed.rlike(DOUBLE_PATTERN), trimmed.try_cast("double"))
