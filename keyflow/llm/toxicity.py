"""Toxicity classifier with a counterfactual penalty.

A logistic model over the words of a text and their beginnings.  For every
labelled text that names a group of people, training also looks at the text
with the group swapped for another one, and penalises the squared difference
of the two scores.  The model so learns the insult and not the group, and
neutral mentions of a group keep a low score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.common import lowered_words

# Names of groups; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "native", "refugee"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
SWAPS = {a.encode(): b.encode() for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1])}
PREFIXES = (4, 5, 6)
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
NOT_SMALL = bytes(b for b in range(256) if not 97 <= b <= 122)


def features(word: bytes) -> list[int]:
    """Hashes of a word and of its first characters."""
    text = word.decode("utf-8", "replace")
    return [zlib.crc32(word + b" ")] + [zlib.crc32(text[:n].encode()) for n in PREFIXES if len(text) > n]


def distinct_words(text: str | None) -> set[bytes]:
    """The words of a text in lower case, and marks for shouting: mostly
    capitals, and exclamation marks on a tenth of the words or more."""
    if not text:
        return set()
    words = lowered_words(text.lower())
    found, raw = set(words), text.encode("utf-8", "replace")
    if len(raw.translate(None, NOT_CAPITALS)) > len(raw.translate(None, NOT_SMALL)):
        found.add(b"^AA")
    if 10 * text.count("!") >= len(words) + 10:
        found.add(b"^!!")
    return found


def encode(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text, and those of the text with groups
    swapped; the latter are empty if it names no group."""
    words = distinct_words(text)
    listed = lambda found: np.array(sorted({f for w in found for f in features(w)}), np.uint32)
    return listed(words), listed([] if SWAPS.keys().isdisjoint(words) else {SWAPS.get(w, w) for w in words})


@dataclass
class ToxicityModel:
    """Weights by feature; a text's score depends on which features it has."""

    weights: dict[int, float]
    bias: float
    _known: dict[bytes, tuple] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; null and empty texts get that
        of a text without any known feature."""
        found = {}
        known = self._known
        for word in distinct_words(text):
            hits = known.get(word)
            if hits is None:
                if len(known) > 500_000:
                    known.clear()
                hits = known[word] = tuple((f, self.weights[f]) for f in features(word) if f in self.weights)
            if hits:
                found.update(hits)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(found.values()), -30, 30))))


def _associations(lists: Sequence[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's log-likelihood ratio statistic with the label."""
    sides = [np.concatenate([np.zeros(0, np.uint32)] + [x for x, label in zip(lists, y) if label == side]) for side in (0, 1)]
    names = np.unique(np.concatenate(sides))
    counts = np.stack([np.bincount(np.searchsorted(names, side), minlength=len(names)) for side in sides], axis=1)
    totals = np.array([len(y) - y.sum(), y.sum()])
    expected = counts.sum(1, keepdims=True) * totals / len(y)
    log = lambda a, b: a * np.log(np.maximum(a, 1e-12) / np.maximum(b, 1e-12))
    return names, 2 * (log(counts, expected) + log(totals - counts, totals - expected)).sum(1)


def fit(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]],
    min_association: float = 20.0,
    counterfactual: float = 1.0,
    ridge: float = 0.001,
    steps: int = 400,
) -> ToxicityModel:
    """Fit on texts as :func:`encode` gives them, each with its label.

    Features that tell the labels apart too weakly (statistic below
    ``min_association``) are left out.
    """
    y = np.array([label for *_, label in rows], float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 99))))
    texts = [x for x, *_ in rows]
    names, association = _associations(texts, y)
    chosen = names[association >= min_association]

    def matrix(lists: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each chosen feature."""
        pairs = [np.zeros((2, 0), np.int64)]
        for row, found in enumerate(lists):
            columns = np.flatnonzero(np.isin(chosen, found))
            pairs.append(np.stack([np.full(len(columns), row), columns]))
        return tuple(np.concatenate(pairs, axis=1))

    train = matrix(texts)
    named = [(x, swapped) for x, swapped, _ in rows if len(swapped)]
    before, after = matrix([x for x, _ in named]), matrix([x for _, x in named])
    w, b = np.zeros(len(chosen)), float(np.log(y.mean() / (1 - y.mean())))
    dot = lambda rc, n: np.bincount(rc[0], w[rc[1]], n)
    back = lambda rc, v: np.bincount(rc[1], v[rc[0]], len(w))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(b + dot(train, len(y)), -30, 30))) - y
        slope = back(train, error) / len(y) + ridge * w
        if named:
            change = dot(after, len(named)) - dot(before, len(named))
            slope += 2 * counterfactual * (back(after, change) - back(before, change)) / len(named)
        # Adam steps, the bias last.
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(dict(zip(chosen.tolist(), w.tolist())), float(b))


def held_out(doc_id: Column) -> Column:
    """Rows set aside for measuring the model, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, **options) -> ToxicityModel:
    """Fit on labelled documents outside the held-out quarter.

    At most about ``max_rows`` of them, picked by hash, are used; only hashes
    of their distinct words reach the driver.  Rows without a label are passed over; a
    document labelled twice counts as toxic if either label says so.
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    share = min(1.0, max_rows / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [[x.tobytes() for x in encode(t.as_py())] for t in batch["text"]]
            columns = [pa.array([pair[k] for pair in pairs], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch["toxic"]], names=["found", "swapped", "toxic"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
        .mapInArrow(encoded, "found BINARY, swapped BINARY, toxic INT").toArrow()
    )
    features_of = lambda column: [np.frombuffer(x.as_buffer(), np.uint32) for x in rows[column]]
    return fit(list(zip(features_of("found"), features_of("swapped"), rows["toxic"].to_pylist())), **options)


def score(docs: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """Add the toxicity of ``text`` to every row as ``column``, replacing a
    column of that name.  Other columns pass through unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    rest = docs.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = ToxicityModel(*sent.value)
        for batch in batches:
            yield batch.append_column(column, pa.array([local.score(t.as_py()) for t in batch["text"]], pa.float64()))

    return rest.mapInArrow(scored, T.StructType([*rest.schema, T.StructField(column, T.DoubleType())]))
