"""Field and token splitting with the semantics of ``String.split``.

Lines are split the way Java's ``String.split(sep)`` does: leading and
inner empty fields are kept, trailing empty fields are dropped, an empty
string gives one empty field and a string of separators only gives none.
Spark's ``split`` keeps trailing empty fields, so the expression below strips
trailing separators first.  Everything stays a built-in expression, so it is
code-generated and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_fields(value: Column | str, sep: str) -> Column:
    """Split ``value`` at every ``sep`` like ``String.split`` does.

    ``null`` stays ``null``; ``''`` gives ``['']``; separators only give ``[]``.
    Trailing separators are stripped before Spark's ``split``; a line made of
    separators only is recognised by a pattern that fails at the first other
    character.
    """
    value = F.col(value) if isinstance(value, str) else value
    pattern = _quoted(sep)
    stripped = F.regexp_replace(value, f"(?:{pattern})+\\z", "")
    return F.when(value.rlike(f"^(?:{pattern})+\\z"), F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1)
    )


def tokens(value: Column | str) -> Column:
    """Space-separated tokens of a line (tabs, newlines and punctuation stay inside)."""
    return split_fields(value, " ")
