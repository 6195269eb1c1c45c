"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models, one of a target corpus and one of the background, share one
vocabulary, so their losses can be compared token by token.  A document's score
is the mean of target loss minus background loss: the lower it is, the more the
document reads like the target.

Both models are counted on all of their documents and know every word that the
target has often enough.  Documents are packed into chunks of about a million
words, and words and bigrams are identified by 64-bit hashes.  Each chunk sends
its counts off by ranges of the hashes, one packed row per range; there they are
added up over all chunks, and the totals go back in the order in which they
came.  So no task and no driver ever holds a whole model, a frequent word or
bigram counts once per chunk, and the hashes travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import chunks, lowered_words, stored

CHUNK_CHARS = 8_000_000
BIGRAM_WEIGHT = 0.7
COUNTS = ("target", "background", "target_before", "background_before")
PACKED = (
    "chunk BIGINT, doc_ids ARRAY<BIGINT>, in_target ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, places BINARY, "
    "words BINARY, counts BINARY, n_target BIGINT, n_background BIGINT"
)
SENT = "chunk BIGINT, range BIGINT, codes BINARY, counts BINARY"
TOTALS = "chunk BIGINT, range BIGINT, totals BINARY, kept ARRAY<BIGINT>"
# Different words or bigrams that one task adds up, and target documents that are
# broadcast; more are joined by shuffling the texts.
RANGE_CODES = 2_000_000
BROADCAST_IDS = 5_000_000
# Bits of a bigram's hash that are sent within a range.  At RANGE_CODES in it, one
# bigram in 500,000 shares its count with another.
BIGRAM_BITS = 40
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _from_planes(data: bytes, kind: str = "<i8") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _table(counts: np.ndarray) -> bytes:
    """Several counts of each code, as one text of bytes."""
    return _to_planes(counts.astype("<i8").ravel())


def pack(marked: DataFrame) -> DataFrame:
    """Chunks of ``doc_id, text, target``.

    ``words`` has the hashes of a chunk's distinct words in order, as steps from
    one to the next, and ``places`` the index in it of each word of its
    documents.  ``counts`` has how often each word occurs in the target and in
    the background, and how often another word follows it there.
    """
    chars = CHUNK_CHARS

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows = (tuple(x.as_py() for x in row) for b in batches for row in zip(b["doc_id"], b["text"], b["target"]))
        for k, part in enumerate(chunks(rows, lambda row: len(row[1] or "") + 16, chars)):
            hashes = []
            for _, text, _ in part:
                words = lowered_words(text)
                hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
            lengths = np.array([len(h) for h in hashes], np.int64)
            words, places = np.unique(np.concatenate(hashes), return_inverse=True)
            wanted = np.repeat([row[2] for row in part], lengths).astype(bool)
            followed = np.ones(len(places), bool)
            followed[np.cumsum(lengths)[lengths > 0] - 1] = False
            sides = (wanted, ~wanted, wanted & followed, ~wanted & followed)
            row = {
                "chunk": first + k,
                "doc_ids": [row[0] for row in part],
                "in_target": [row[2] for row in part],
                "lengths": lengths,
                "places": _to_planes(places.astype("<u4")),
                "words": _to_planes(np.diff(words, prepend=np.uint64(0))),
                "counts": _table(np.stack([np.bincount(places[side], minlength=len(words)) for side in sides])),
                "n_target": int(wanted.sum()),
                "n_background": int((~wanted).sum()),
            }
            lists = {"doc_ids": pa.int64(), "in_target": pa.bool_(), "lengths": pa.int64()}
            binary = ("places", "words", "counts")
            kind = lambda c: pa.list_(lists[c]) if c in lists else pa.binary() if c in binary else pa.int64()
            yield pa.RecordBatch.from_pydict({c: pa.array([v], kind(c)) for c, v in row.items()})

    return marked.select("doc_id", "text", "target").mapInArrow(packed, PACKED)


def _parcels(chunk: int, codes: np.ndarray, counts: np.ndarray, code_bits: int, range_bits: int) -> dict:
    """Sorted codes with their counts, a row for each range of codes: those
    that share their first ``range_bits`` of ``code_bits``."""
    ranges, begins = np.unique(codes >> np.uint64(code_bits - range_bits), return_index=True)
    parts = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(codes)])]
    return {
        "chunk": pa.array(np.full(len(ranges), chunk, np.int64)),
        "range": pa.array(ranges.astype(np.int64)),
        "codes": pa.array([_to_planes(np.diff(codes[part], prepend=codes[part][0])) + codes[part][0].tobytes() for part in parts], pa.binary()),
        "counts": pa.array([_table(counts[:, part]) for part in parts], pa.binary()),
    }


def send_words(packed: DataFrame, range_bits: int) -> DataFrame:
    """The words of each chunk and their counts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.cumsum(_from_planes(row["words"], "<u8"), dtype=np.uint64)
                yield pa.RecordBatch.from_pydict(_parcels(row["chunk"], codes, _from_planes(row["counts"]).reshape(4, -1), 64, range_bits))

    return packed.select("chunk", "words", "counts").mapInArrow(send, SENT)


def add_up(sent: DataFrame, min_count: int, sides: int) -> DataFrame:
    """Totals over all chunks of what was sent, in the order in which it came and
    without the codes.

    They are 0 for codes whose first ``sides`` counts come to less than
    ``min_count``.  One row of each range also has the number of all others, and
    their totals.
    """

    def add(part: pa.Table) -> pa.Table:
        codes = [_from_planes(c[:-8], "<u8").cumsum(dtype=np.uint64) + np.frombuffer(c[-8:], "<u8") for c in part["codes"].to_pylist()]
        ends = np.cumsum([len(c) for c in codes])[:-1]
        _, place = np.unique(np.concatenate(codes), return_inverse=True)
        counts = np.concatenate([_from_planes(c).reshape(-1, len(own)) for c, own in zip(part["counts"].to_pylist(), codes)], axis=1)
        totals = np.stack([np.bincount(place, row) for row in counts]).astype(np.int64)
        often = totals[:sides].sum(0) >= min_count
        totals *= often
        return pa.table({
            "chunk": part["chunk"],
            "range": part["range"],
            "totals": pa.array([_table(t) for t in np.split(totals[:, place], ends, axis=1)], pa.binary()),
            "kept": pa.array([[int(often.sum()), *totals.sum(1).tolist()]] + [None] * len(ends), pa.list_(pa.int64())),
        })

    return sent.groupBy("range").applyInArrow(add, TOTALS)


def _in_order(totals: pa.Table, rows: int) -> np.ndarray:
    """The totals of a chunk's codes, all ranges one after the other."""
    parts = [_from_planes(t).reshape(rows, -1) for t in totals.sort_by("range")["totals"].to_pylist()]
    return np.concatenate([np.zeros((rows, 0), np.int64), *parts], axis=1)


def _bigrams(chunk: dict[str, pa.Scalar], known: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a chunk the index of the word before it, its own, and
    the first ``bits`` of the hash of both.  Words that aren't ``known``, and
    what comes before the first of a document, have the index after the last
    word and hash 0."""
    words = np.cumsum(_from_planes(chunk["words"].as_py(), "<u8"), dtype=np.uint64)
    lengths = chunk["lengths"].values.to_numpy()
    index = np.append(np.where(known, np.arange(len(words)), len(words)), len(words))
    hashes = np.append(words, np.uint64(0))
    own = index[_from_planes(chunk["places"].as_py(), "<u4")]
    before = np.concatenate([[len(words)], own[:-1]]) if len(own) else own
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = len(words)
    # Multiplied once more, since the first bits of a sum mix too little.
    codes = (hashes[before] * _ODD + hashes[own]) * _ODD
    return before, own, codes >> np.uint64(64 - bits)


def send_bigrams(packed: DataFrame, word_totals: DataFrame, range_bits: int) -> DataFrame:
    """The bigrams of each chunk and how often either side has them."""
    bits = BIGRAM_BITS + range_bits

    def send(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        row = {c: chunk[c][0] for c in chunk.column_names}
        _, _, found = _bigrams(row, _in_order(totals, 4)[0] > 0, bits)
        wanted = np.repeat(row["in_target"].values.to_numpy(zero_copy_only=False), row["lengths"].values.to_numpy())
        codes, place = np.unique(found, return_inverse=True)
        counts = np.stack([np.bincount(place[side], minlength=len(codes)) for side in (wanted, ~wanted)])
        return pa.table(_parcels(row["chunk"].as_py(), codes, counts, bits, range_bits))

    texts = packed.select("chunk", "in_target", "lengths", "places", "words")
    return texts.groupBy("chunk").cogroup(word_totals.select("chunk", "range", "totals").groupBy("chunk")).applyInArrow(send, SENT)


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, min_count: int = 2) -> DataFrame:
    """``doc_id, n_tokens, loss_difference`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; those whose identifier is in
    ``target_ids`` (``doc_id``) make up the target and all others the
    background.  The vocabulary is every word that the target has at least
    ``min_count`` times (1 or more); all others count as one unknown word.
    Probabilities mix bigram and add-one word estimates by ``BIGRAM_WEIGHT`` for
    both models.  Bigrams seen fewer than ``min_count`` times in all fall back to
    the word estimate.  Null texts and texts without words score 0.  Repeated
    rows count and are scored each time; rows without an identifier are
    background.
    """
    wanted = stored(target_ids.where("doc_id is not null").select("doc_id", F.lit(True).alias("target")).distinct(), "target-documents")
    few = wanted.count() <= BROADCAST_IDS
    marked = docs.select("doc_id", "text").join(wanted.hint("broadcast" if few else "merge"), "doc_id", "left")
    packed = stored(pack(marked.withColumn("target", F.coalesce("target", F.lit(False)))), "packed-documents")
    n_words = np.array([n or 0 for n in packed.agg(F.sum("n_target"), F.sum("n_background")).first()])
    range_bits = max(1, int(np.ceil(np.log2(max(1, n_words.sum() / RANGE_CODES)))))

    words = stored(add_up(send_words(packed, range_bits), min_count, sides=1), "word-totals")
    kept = words.agg(*[F.coalesce(F.sum(F.get("kept", F.lit(k))), F.lit(0)) for k in range(5)]).first()
    size, total = kept[0] + 1, n_words[:, None]
    # Every word has one before it, so both kinds of counts have the same total.
    unknown = np.tile(n_words, 2) - kept[1:]
    bigrams = add_up(send_bigrams(packed, words, range_bits), min_count, sides=2)
    model = words.select("chunk", "range", "totals", F.lit(True).alias("of_words")).union(
        bigrams.select("chunk", "range", "totals", F.lit(False))
    )
    bits = BIGRAM_BITS + range_bits

    def score(chunk: pa.Table, model: pa.Table) -> pa.Table:
        row = {c: chunk[c][0] for c in chunk.column_names}
        counts = _in_order(model.filter(model["of_words"]), 4)
        before, own, found = _bigrams(row, counts[0] > 0, bits)
        counts = np.column_stack([counts, unknown]).astype(float)
        chance = (counts[:2] + 1) / (total + size)
        loss = -np.log(chance)[:, own]
        pairs = _in_order(model.filter(pc.invert(model["of_words"])), 2)[:, np.unique(found, return_inverse=True)[1]]
        hit = np.flatnonzero(pairs.any(0))
        for k in range(2):
            share = pairs[k][hit] / np.maximum(counts[2 + k][before[hit]], 1)
            loss[k, hit] = -np.log(BIGRAM_WEIGHT * share + (1 - BIGRAM_WEIGHT) * chance[k][own[hit]])
        lengths = row["lengths"].values.to_numpy()
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), loss[0] - loss[1], len(lengths))
        return pa.table({"doc_id": row["doc_ids"].values, "n_tokens": lengths, "loss_difference": sums / np.maximum(lengths, 1)})

    texts = packed.select("chunk", "doc_ids", "lengths", "places", "words")
    return texts.groupBy("chunk").cogroup(model.groupBy("chunk")).applyInArrow(
        score, "doc_id BIGINT, n_tokens BIGINT, loss_difference DOUBLE"
    )
