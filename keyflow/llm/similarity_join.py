"""Join texts whose word n-gram sets have a high Jaccard similarity.

1. Texts with equal n-gram sets form a class; everything below works on
   classes, so thousands of exact copies cost as much as one text.
2. MinHash signatures are cut into bands.  Bands and rows per band are chosen
   so that a pair at the threshold shares a band with the wanted recall.
   Classes that share a band are linked to the smallest one in it, which takes
   one row per member and not one per pair.
3. The texts of each connected group of such links are brought together in
   blocks of bounded size, and each pair of blocks is verified on the full
   n-gram sets, as a matrix product of n-gram incidence.  It reports how many
   documents each text links to and a spanning set of links, so a group of
   near copies never turns into a table of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name, lowered_words, stored
from keyflow.llm.components import components

BLOCK = 512
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the longest rows, so the fewest needless
    candidates, with which a pair at ``threshold`` shares a band with at least
    probability ``recall`` within ``max_hashes`` hash functions."""
    for rows in range(max_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.  A text of fewer
    words has one n-gram of all of them; one without words has that of its
    characters, so only equal ones match."""
    words = lowered_words(text)
    if not words:
        return np.array([xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "replace"), 1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = _mixed(total + hashes[k : k + len(total)] + _MIX[0])
    return np.unique(total)


def set_key(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * _MIX[0]) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(grams), 2048):
        part = grams[k : k + 2048]
        least = np.minimum(least, ((part[:, None] ^ seeds) * seeds).min(axis=0))
    band = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        band = _mixed(band + column + _MIX[0])
    return band.view(np.int64)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    owner, shared = owner[shared >= 0], shared[shared >= 0]
    order = np.argsort(shared, kind="stable")
    owner, shared = owner[order], shared[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(shared[-1]) + 1 if len(shared) else 0, width):
        a, b = np.searchsorted(shared, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], shared[a:b] - low] = 1
        total += has @ has.T
    return total


def verify(group: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    """Links between the texts of two blocks (or within one): per class, the
    number of documents it links to and one link that keeps its part of the
    graph connected."""
    texts: dict[int, tuple[np.ndarray, int, int]] = {}
    for row in group.itertuples(index=False):
        grams = ngrams(row.text, n)
        if set_key(grams) == row.key:
            texts[row.id] = (grams, row.copies, row.own)
    ids = np.array(list(texts), np.int64)
    none = pd.DataFrame({"id": ids[:0], "root": ids[:0], "links": ids[:0]})
    if len(ids) < 2:
        return none
    sets, copies, own = zip(*texts.values())
    sizes, copies, own = np.array([len(s) for s in sets]), np.array(copies, np.int64), np.array(own)
    both = _overlaps(list(sets))
    linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-3
    np.fill_diagonal(linked, False)
    if group["p"].iloc[0] != group["q"].iloc[0]:
        linked &= own[:, None] != own
    if not linked.any():
        return none
    root = np.arange(len(ids))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    out = pd.DataFrame({"id": ids, "root": ids[root], "links": linked @ copies})
    return out[linked.any(axis=1)]


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Every document with its group and number of links.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked if the
    Jaccard similarity of their sets of word ``n``-grams reaches ``threshold``.
    Returns one row per input row: ``doc_id``; ``class_id``, the smallest
    identifier among the documents connected by links (null if none of them
    has one); ``n_links``, the number of other documents it is linked to;
    ``group_key``, a number that connected documents share; and ``row_key``, a
    hash of identifier and text.  Null counts as the empty text,
    and texts without words are linked only to equal ones.
    """
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], []
            for text in batch["text"]:
                grams = ngrams(text.as_py(), n)
                keys.append(set_key(grams))
                hashes.append(signature(grams, bands, rows))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(keys, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["doc_id", "row_key", "key", "bands"],
            )

    signed_docs = stored(
        keyed.mapInArrow(signed, "doc_id BIGINT, row_key BIGINT, key BINARY, bands ARRAY<BIGINT>"), "signatures"
    )
    classes = stored(
        signed_docs.groupBy("key")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("doc_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        "classes",
    )
    placed = classes.select("id", F.explode("bands").alias("band"))
    buckets = placed.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = components(placed.join(buckets, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    candidates = stored(candidates, "candidates")

    # Blocks of a candidate group; every pair of blocks is verified once.
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        candidates.withColumnRenamed("node", "id")
        .join(sizes, "component")
        .join(classes.select("id", "key", "row_key", "copies"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    )
    # Repeated rows have the same key; one text for each member is enough.
    texts = members.join(keyed.select("row_key", "text"), "row_key").dropDuplicates(["id"]).withColumn("other", other)
    checked = stored(
        texts.withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")})
        .select("component", "p", "q", "own", "id", "key", "copies", "text")
        .groupBy("component", "p", "q")
        .applyInPandas(lambda group: verify(group, n, threshold), "id BIGINT, root BIGINT, links BIGINT"),
        "links",
    )
    groups = components(checked.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    links = checked.groupBy("id").agg(F.sum("links").alias("links"))
    joined = classes.drop("bands", "row_key").join(links, "id", "left").join(groups, "id", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "id")), "groups")
    named = joined.groupBy("component").agg(F.min("least_id").alias("class_id"))
    per_class = joined.join(named, "component").select(
        "key", "class_id", F.col("component").alias("group_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed_docs.drop("bands").join(per_class, "key").select("doc_id", "class_id", "n_links", "group_key", "row_key")


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of linked
    documents the one with the smallest identifier stays.  All columns are
    kept; of identical rows one stays."""
    found = similar_documents(docs, **options)
    chosen = found.groupBy("group_key").agg(F.min(F.struct("doc_id", "row_key")).alias("_best"))
    row_key = free_name(docs, "row_key")
    rows = docs.withColumn(row_key, F.xxhash64("doc_id", "text"))
    kept = rows.join(chosen.select(F.col("_best.row_key").alias(row_key)), row_key)
    return kept.dropDuplicates([row_key, "doc_id"]).select(*docs.columns)
