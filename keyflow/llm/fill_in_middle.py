"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units (runs of ASCII letters, and all other characters one by
one), two cuts divide it into prefix, middle and suffix, and the middle moves to
the end, behind markers.  All texts of a batch are handled at once as Arrow
arrays: their units lie in one flat array, each with its text and its place in
it, and are filtered by part and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.common import chunks, free_name

UNIT = r"([A-Za-z]+|[^A-Za-z])"
# A byte that no UTF-8 text has, so it can stand between units.
BETWEEN = b"\xff"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK_CHARS = 1_000_000
ADDED = {
    "fim_text": T.StringType(),
    "fim_form": T.StringType(),
    "n_units": T.LongType(),
    "prefix_chars": T.LongType(),
    "middle_chars": T.LongType(),
}


def _remainder(numbers: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, divisor), divisor))


def _join(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive ``values`` joined to one text for each of ``sizes``."""
    places = np.concatenate([[0], np.cumsum(sizes)])
    lists = pa.LargeListArray.from_arrays(pa.array(places, pa.int64()), values)
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())


def rearrange(texts: pa.Array, draws: list[pa.Array], plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    """The columns of ``ADDED`` for ``texts``; ``draws`` are four random
    numbers for each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    marked = pc.replace_substring_regex(texts, UNIT, rb"\1" + BETWEEN).cast(pa.large_binary())
    units = pc.split_pattern(marked, BETWEEN)
    # A separator follows every unit, so each list ends with an empty unit.
    n = pc.subtract(pc.list_value_length(units).cast(pa.int64()), 1)
    ends = [_remainder(draw, pc.add(n, 1)) for draw in draws[:2]]
    first, second = pc.min_element_wise(*ends), pc.max_element_wise(*ends)

    parents, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    begins = np.concatenate([[0], np.cumsum(n.to_numpy(zero_copy_only=False) + 1)])[:-1]
    place = pc.subtract(pa.array(np.arange(len(flat))), pa.array(begins).take(parents))
    after_first = pc.greater_equal(place, first.take(parents))
    after_second = pc.greater_equal(place, second.take(parents))
    prefix = _join(flat.filter(pc.invert(after_first)), first.to_numpy())
    middle = _join(flat.filter(pc.and_not(after_first, after_second)), pc.subtract(second, first).to_numpy())
    suffix = _join(flat.filter(after_second), pc.subtract(pc.add(n, 1), second).to_numpy())

    has_marker = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    hundred = pa.array(np.full(len(texts), 100))
    kept = pc.greater_equal(_remainder(draws[2], hundred), 100 - plain_percent)
    plain = pc.or_(pc.or_(pc.equal(n, 0), has_marker), kept)
    suffix_first = pc.less(_remainder(draws[3], hundred), suffix_first_percent)
    together = lambda *parts: pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")))
    psm = together(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    spm = together(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    unless_plain = lambda chars: pc.if_else(plain, pa.scalar(None, pa.int64()), chars.cast(pa.int64()))
    return [
        pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
        pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        n,
        unless_plain(pc.utf8_length(prefix)),
        unless_plain(pc.utf8_length(middle)),
    ]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Add the rearranged ``text`` of every row as ``fim_text``.

    ``fim_form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for the text as it is: ``plain_percent`` of all, empty texts and
    those that contain a marker.  ``n_units`` counts the units; the lengths of
    prefix and middle in characters are null for plain texts.  Null is the
    empty text.  All choices depend on ``seed`` and ``key`` alone, so repeated
    rows are treated alike, and rows without a key as if it were empty.
    Columns with the names of the new ones are replaced; others pass through.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    kept = [c for c in docs.columns if c not in ADDED]
    source, draws = free_name(docs, "source"), free_name(docs, "draws")
    numbers = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(*kept, F.col("text").alias(source), numbers.alias(draws))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            lengths = pc.fill_null(pc.binary_length(batch[source]), 0).to_pylist()
            for rows in chunks(lengths, int, CHUNK_CHARS):
                part = batch.slice(at, len(rows))
                at += len(rows)
                numbers = [pc.list_element(part[draws], k) for k in range(4)]
                columns = rearrange(part[source], numbers, plain_percent, suffix_first_percent)
                part = part.select(kept)
                for (name, kind), column in zip(ADDED.items(), columns):
                    part = part.append_column(name, column.cast(pa.string() if kind == T.StringType() else pa.int64()))
                yield part

    schema = T.StructType([*docs.select(*kept).schema, *(T.StructField(name, kind) for name, kind in ADDED.items())])
    return rows.mapInArrow(rearranged, schema)


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(text)
    )
