"""Find, list and redact spans of text with built-in functions only.

A span is a struct of ``start`` and ``end`` (characters from 0, end
exclusive), ``rank`` and ``kind`` (the kind's place in its detector's list,
and its name) and ``found`` (the text itself).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def record(**fields: Column) -> Column:
    """A struct whose names hold inside nested functions too, where Spark drops
    aliases."""
    return F.named_struct(*(part for name, value in fields.items() for part in (F.lit(name), value)))


def matches(text: Column, pattern: str, rank: int, kind: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, without those whose
    text isn't ``valid``.

    Spark has no function for positions of matches, so they come from the
    lengths of the pieces between them.  That is done for texts with a valid
    match only, and adds up spans for valid matches only, so a long text full
    of numbers costs little.
    """
    nothing = F.array().cast(f"array<{SPAN}>")
    checked = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda hit: record(text=hit, valid=valid(hit) if valid else F.lit(True)),
    )

    def place(hits: Column) -> Column:
        pieces = F.split(text, pattern, -1)
        start = record(at=F.lit(0), spans=nothing)

        def add(state: Column, pair: Column) -> Column:
            found = pair["hit"]["text"]
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(found)
            span = record(start=begin, rank=F.lit(rank), end=end, kind=F.lit(kind), found=found)
            spans = F.when(pair["hit"]["valid"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return record(at=end, spans=spans)

        pairs = F.zip_with(hits, F.slice(pieces, 1, F.size(hits)), lambda hit, gap: record(hit=hit, gap=gap))
        return F.aggregate(pairs, start, add, lambda state: state["spans"])

    return let(checked, lambda hits: F.when(F.exists(hits, lambda hit: hit["valid"]), place(hits)).otherwise(nothing))


def outside(spans: Column, others: Column) -> Column:
    """Spans that share no character with any of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    )


def listing(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first is named and all are removed."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(kept, mark)).alias("parts"))

    def end(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, add, end)).otherwise(text)
