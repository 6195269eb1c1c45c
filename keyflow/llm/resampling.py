"""Draw documents that resemble a target set, by importance weights.

Texts are seen as bags of hashed word sequences.  A sequence whose bucket is
more frequent in the target than in the corpus speaks for a document, and the
mean of these gains is the document's weight.  Random noise of the right shape
(Gumbel) added to the weights makes the highest scores a random draw without
replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.common import free_name, lowered_words, stored
from keyflow.operators.scan import running_scan

BUCKETS = 10_000
ADDED = ("n_words", "n_features", "weight")


def sequence_patterns(longest: int) -> list[str]:
    """One pattern for each number of words up to ``longest``, for words with
    single spaces between them.  Matches begin and end with whole words, so
    the overlapping ones are all sequences of that length."""
    return [rf"(?<![^ ])[^ ]++(?: [^ ]++){{{n}}}" for n in range(longest)]


def feature_hashes(text: str | None, patterns: Sequence[regex.Pattern]) -> tuple[int, np.ndarray]:
    """How many words a text has, and a hash of every sequence in it."""
    words = lowered_words(text)
    line = b" ".join(words)
    found = [crc32(match[0]) for pattern in patterns for match in pattern.finditer(line, overlapped=True)]
    return len(words), np.array(found, np.int64)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word sequences of all ``docs`` fall into each bucket.  Every
    task adds up its own, so only ``buckets`` numbers per task are sent."""
    expressions = [p.encode() for p in sequence_patterns(longest)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, total = [regex.compile(e) for e in expressions], np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, feature_hashes(text.as_py(), patterns)[1] % buckets, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(counted, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to
    that in the corpus, every bucket counted once more than it occurs."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: float(t + 1) * (all_corpus + size) / (float(s + 1) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Add to every row how much its ``text`` resembles those of ``target``.

    ``weight`` is the mean gain of the text's sequences of one to ``longest``
    words, ``n_features`` of them, rounded down; ``n_words`` counts the words.
    Null and empty texts have no words and weight 0, as have all texts if
    ``docs`` and ``target`` are empty.  Repeated rows count each time.
    Columns with these names are replaced; others pass through.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    expressions = [p.encode() for p in sequence_patterns(longest)]
    kept = docs.drop(*ADDED)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [regex.compile(e) for e in expressions]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, hashes = feature_hashes(text.as_py(), patterns)
                rows.append((n_words, len(hashes), int(gain[hashes % buckets].sum()) // max(1, len(hashes))))
            for name, column in zip(ADDED, zip(*rows) if rows else [()] * 3):
                batch = batch.append_column(name, pa.array(column, pa.int64()))
            yield batch

    return kept.mapInArrow(weighed, T.StructType([*kept.schema, *(T.StructField(n, T.LongType()) for n in ADDED)]))


def draw(
    weighed: DataFrame, percent: int = 10, key: str = "doc_id", seed: str = "2024", min_words: int = 20, block_rows: int = 100_000
) -> DataFrame:
    """Rank the documents drawn from ``weighed``, a result of :func:`importance`.

    ``score`` is the weight with noise that depends on ``seed`` and ``key``
    alone.  Of the rows with ``min_words`` words or more, the given percentage
    with the highest scores is drawn, and ``rank`` numbers it from 1 on; equal
    scores go by smaller key.  All other rows have a null rank.  Rows without a
    key have the noise of an empty one.  The rows are stored once, so drop long
    columns that aren't needed.  Columns ``score`` and ``rank`` are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weighed.drop("rank").withColumn("score", (F.col("weight") + noise).cast("long")), "scored-documents")
    in_draw = F.col("n_words") >= min_words
    drawn = scored.where(in_draw).count() * percent // 100
    all_rows, lowest = free_name(scored, "all_rows"), free_name(scored, "lowest")
    rows = scored.where(in_draw).withColumns({all_rows: F.lit(0), lowest: -F.col("score")})
    ranked = running_scan(rows, [all_rows], [lowest, key], {"rank": ("count", F.lit(1))}, block_rows=block_rows)
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    others = scored.where(~F.coalesce(in_draw, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank.alias("rank")).union(others)
