"""Find test passages in training text with a positional inverted index.

The index is a table with one row per segment of training documents.  A
segment lists its words and, for each word, the sorted positions at which it
occurs; documents of a segment follow each other with a gap wider than a
test window.  A segment is built and searched on its own, so neither step
shuffles, and a lost executor costs only the segments it was working on.

A search cuts each test item into windows of consecutive words and stores them
in blocks of bounded size, which then go through the index one at a time, so
memory doesn't grow with the test sets.  For a window
it starts from the positions of its rarest word, moved back to where the
window would begin, and keeps those at which the next rarest word is also in
place, and so on through all words.  Places where every word lies within
``slop`` words of its own place are proximity matches; those with all words
exactly in place are phrase matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import chunks, free_name, lowered_words, stored
from keyflow.llm.spans import record
from keyflow.session import new_output_dir

GAP = 64
SEGMENT_WORDS = 250_000
# Places that a task follows up at once.
OPEN_PLACES = 1_000_000
INDEX_SCHEMA = (
    "segment BIGINT, doc_ids ARRAY<BIGINT>, doc_starts ARRAY<BIGINT>, doc_words ARRAY<BIGINT>, "
    "terms ARRAY<BINARY>, term_starts BINARY, positions BINARY"
)
_LONGS = pa.list_(pa.int64())
INDEX_ARROW = pa.schema({
    "segment": pa.int64(), "doc_ids": _LONGS, "doc_starts": _LONGS, "doc_words": _LONGS,
    "terms": pa.list_(pa.binary()), "term_starts": pa.binary(), "positions": pa.binary(),
})
WINDOW_SCHEMA = "block BIGINT, terms ARRAY<BINARY>, width INT, words BINARY, window BINARY, items ARRAY<BIGINT>"
WINDOW_ARROW = pa.schema({
    "block": pa.int64(), "terms": pa.list_(pa.binary()), "width": pa.int32(), "words": pa.binary(), "window": pa.binary(), "items": _LONGS,
})
HIT_SCHEMA = "segment BIGINT, place INT, ranges ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, items ARRAY<BIGINT>, near_items ARRAY<BIGINT>"
HIT_ARROW = pa.schema({
    "segment": pa.int64(), "place": pa.int32(), "ranges": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "items": _LONGS, "near_items": _LONGS,
})


def _numbered(parts: Iterator) -> Iterator[tuple[int, object]]:
    """Parts of this task with numbers that no other task gives, the same
    when the task is repeated."""
    return enumerate(parts, TaskContext.get().partitionId() << 32)


def _segment(docs: list[tuple[object, list[bytes]]]) -> dict:
    """Postings of some documents."""
    numbers: dict[bytes, int] = {}
    ids, starts, at = [], [], 0
    for _, words in docs:
        starts.append(at)
        ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        at += len(words) + GAP
    lengths = [len(x) for x in ids]
    terms = np.concatenate(ids)
    places = np.concatenate([np.arange(s, s + n, dtype=np.int32) for s, n in zip(starts, lengths)])
    order = np.argsort(terms, kind="stable")
    return {
        "doc_ids": [d for d, _ in docs],
        "doc_starts": starts,
        "doc_words": lengths,
        "terms": list(numbers),
        "term_starts": np.searchsorted(terms[order], np.arange(len(numbers) + 1)).astype(np.int32).tobytes(),
        "positions": places[order].tobytes(),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of every word of ``docs`` (``doc_id``, ``text``)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((d.as_py(), lowered_words(t.as_py())) for b in batches for d, t in zip(b["doc_id"], b["text"]))
        for k, part in _numbered(chunks(rows, lambda row: len(row[1]) + GAP, SEGMENT_WORDS)):
            yield pa.RecordBatch.from_pylist([{"segment": k} | _segment(part)], INDEX_ARROW)

    return stored(docs.select("doc_id", "text").mapInArrow(segments, INDEX_SCHEMA), "word-index")


def cut_windows(items: list[tuple[int | None, str | None]], width: int) -> dict:
    """Distinct windows as rows of word numbers (-1 past a short item's end)
    and, in order of ``window``, the items that have each."""
    numbers: dict[bytes, int] = {}
    cut, owners = [np.zeros((0, width), np.int32)], []
    for item, text in items:
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in lowered_words(text)], np.int32)
        if len(ids):
            padded = np.pad(ids, (0, max(0, width - len(ids))), constant_values=-1)
            cut.append(np.lib.stride_tricks.sliding_window_view(padded, width))
            owners += [item] * len(cut[-1])
    words, window = np.unique(np.concatenate(cut), axis=0, return_inverse=True)
    order = np.argsort(window, kind="stable")
    return {
        "terms": list(numbers),
        "width": width,
        "words": words.astype(np.int32).tobytes(),
        "window": window[order].astype(np.int64).tobytes(),
        "items": [owners[k] for k in order],
    }


def window_blocks(items: DataFrame, width: int, block_chars: int) -> DataFrame:
    """The stored windows of all ``items`` (``item_id``, ``text``), a row for
    about every ``block_chars`` characters.  An item is never split."""
    items = items.select("item_id", "text")
    chars = items.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b["item_id"], b["text"]))
        for k, part in _numbered(chunks(rows, lambda row: len(row[1] or "") + 1, block_chars)):
            yield pa.RecordBatch.from_pylist([{"block": k} | cut_windows(part, width)], WINDOW_ARROW)

    return stored(items.repartition(min(10_000, 1 + chars // block_chars)).mapInArrow(cut, WINDOW_SCHEMA), "test-windows")


def find_windows(segment: dict, terms: list[bytes], words: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows occur in a segment: window number, start, exact or not."""
    positions = np.frombuffer(segment["positions"], np.int32)
    starts = np.frombuffer(segment["term_starts"], np.int32)
    here = {t: k for k, t in enumerate(segment["terms"])}
    local = np.array([here.get(t, -1) for t in terms] + [-2], np.int64)[words]
    rows = np.flatnonzero((local != -1).all(axis=1))
    none = np.zeros(0, np.int64)
    if not len(rows) or not len(positions):
        return none, none, none.astype(bool)
    # One sorted key for all postings: word number, then position.
    span = int(positions.max()) + 2 * GAP
    keys = np.repeat(np.arange(len(starts) - 1, dtype=np.int64), np.diff(starts)) * span + positions + slop
    local = local[rows]
    lists = np.where(local >= 0, np.diff(starts)[np.maximum(local, 0)], np.iinfo(np.int32).max)
    rarest = np.argsort(lists, axis=1, kind="stable")
    first = rarest[:, 0]
    counts = lists[np.arange(len(rows)), first]

    def follow(window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = counts[window]
        posting = np.repeat(starts[local[window, first[window]]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        window = np.repeat(window, n)
        begin = positions[posting].astype(np.int64) - first[window]
        fits = begin >= -slop
        window, begin = window[fits], begin[fits]
        exact = np.ones(len(window), bool)
        for k in range(1, rarest.shape[1]):
            offset = rarest[window, k]
            term = local[window, offset]
            wanted = term * span + begin + offset + slop
            at = np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)
            near = (keys[at] >= wanted - slop) & (keys[at] <= wanted + slop)
            same = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1) if slop else at
            ended = term < 0
            exact &= (keys[same] == wanted) | ended
            kept = near | ended
            window, begin, exact = window[kept], begin[kept], exact[kept]
        return rows[window], begin, exact

    parts = np.cumsum(counts) // OPEN_PLACES
    found = [follow(part) for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(parts)) + 1)]
    return tuple(np.concatenate(x) for x in zip(*found))


def _hits(segment: dict, block: dict, slop: int) -> Iterator[dict]:
    """The documents of a segment in which windows of a block occur: the words
    covered by phrase matches as disjoint ranges, and the items matched."""
    words = np.frombuffer(block["words"], np.int32).reshape(-1, block["width"])
    window, begin, exact = find_windows(segment, block["terms"], words, slop)
    doc = np.searchsorted(segment["doc_starts"], begin + slop, side="right") - 1
    owners = np.frombuffer(block["window"], np.int64)
    items: dict[bool, dict[int, set]] = {True: {}, False: {}}
    for d, w, same in set(zip(doc.tolist(), window.tolist(), exact.tolist())):
        lo, hi = np.searchsorted(owners, [w, w + 1])
        items[same].setdefault(d, set()).update(i for i in block["items"][lo:hi] if i is not None)
    end = begin + (words >= 0).sum(axis=1)[window]
    order = np.flatnonzero(exact)[np.argsort(begin[exact], kind="stable")]
    begin, end, doc = begin[order], np.maximum.accumulate(end[order]), doc[order]
    # A range starts where all earlier ones have ended.
    new = begin > np.append(-1, end)[: len(end)]
    last = np.append(new, True)[1:]
    ranges: dict[int, list] = {}
    for d, a, b in zip(doc[new].tolist(), begin[new].tolist(), end[last].tolist()):
        ranges.setdefault(d, []).append({"start": a, "end": b})
    for d in items[True].keys() | items[False].keys():
        yield {
            "segment": segment["segment"], "place": d, "ranges": ranges.get(d, []),
            "items": list(items[True].get(d, ())), "near_items": list(items[False].get(d, ())),
        }


def search(index: DataFrame, items: DataFrame, width: int = 13, slop: int = 2, one_in: int = 20,
           block_chars: int = 2_000_000) -> DataFrame:
    """Match every test item against every indexed document.

    ``items`` needs ``item_id`` and ``text``.  Their windows are stored in blocks
    of about ``block_chars`` characters.  One block at a time is sent to the tasks
    and searched for in the whole index, which bounds what the driver and a task
    hold.

    Returns one row per document: its words, the words inside a phrase match,
    the distinct items that match and the SHA-256 of their identifiers
    (sorted as strings, joined by commas), and ``contaminated`` where at least
    one word in ``one_in`` is hit.  ``near_items`` have proximity matches only.
    An item without words matches nothing; one shorter than ``width`` is a
    single window.  Matches of items without an identifier count as hit words
    but aren't listed.
    """
    spark = index.sparkSession
    blocks = window_blocks(items, width, block_chars)
    path = new_output_dir(spark, "test-matches")
    spark.createDataFrame([], HIT_SCHEMA).write.parquet(path)
    for [number] in blocks.select("block").collect():
        block = spark.sparkContext.broadcast(blocks.where(F.col("block") == number).first().asDict())

        def matches(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    [segment] = batch.slice(k, 1).to_pylist()
                    yield pa.RecordBatch.from_pylist(list(_hits(segment, block.value, slop)), HIT_ARROW)

        index.mapInArrow(matches, HIT_SCHEMA).write.mode("append").parquet(path)
        block.destroy()
    return _report(index, spark.read.schema(HIT_SCHEMA).parquet(path), one_in)


def _report(index: DataFrame, hits: DataFrame, one_in: int) -> DataFrame:
    """One row per indexed document, from what each block found in it."""
    def covered(ranges: Column) -> Column:
        """Words in at least one range; those of different blocks overlap."""
        return F.aggregate(
            F.array_sort(ranges),
            record(end=F.lit(0).cast("long"), n=F.lit(0).cast("long")),
            lambda s, r: record(end=F.greatest(s["end"], r["end"]), n=s["n"] + F.greatest(r["end"] - F.greatest(s["end"], r["start"]), F.lit(0))),
            lambda s: s["n"],
        )

    # Identifiers in the order of their digits as text.
    listed = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))).cast("array<string>"))
    found = hits.groupBy("segment", "place").agg(
        covered(F.flatten(F.collect_list("ranges"))).alias("n_hit"), listed("items").alias("items"), listed("near_items").alias("near_items")
    )
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("place", "doc"))
    n_words, n_hit = F.col("doc.doc_words"), F.coalesce("n_hit", F.lit(0).cast("long"))
    exact, near = (F.coalesce(c, F.array().cast("array<string>")) for c in ("items", "near_items"))
    return docs.join(found, ["segment", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(exact).cast("long").alias("n_items"),
        F.sha2(F.array_join(exact, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * one_in >= n_words)).alias("contaminated"),
        exact.cast("array<bigint>").alias("items"),
        F.array_except(near, exact).cast("array<bigint>").alias("near_items"),
    )


def contaminated_share(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Index ``docs`` and search them for ``items``; see :func:`search`."""
    return search(build_index(docs), items, **options)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs``, with all columns, without rows that :func:`search` finds
    contaminated."""
    row_key = free_name(docs, "row_key")
    keyed = docs.withColumn(row_key, F.xxhash64("doc_id", "text"))
    found = contaminated_share(keyed.select(F.col(row_key).alias("doc_id"), "text"), items, **options)
    bad = stored(found.where("contaminated").select(F.col("doc_id").alias(row_key)).distinct(), "contaminated")
    return keyed.join(bad, row_key, "left_anti").select(*docs.columns)
