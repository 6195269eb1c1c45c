"""Tokens, fill-in-middle texts and resampling against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from keyflow.llm import byte_bpe, fill_in_middle, jobs, resampling

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None,
    "",
    " ",
    "\n\n  it's we'll they're 'rest ''s \t x  \n",
    "café 中文 \U0001f600́ ٣٤ 1234 ...!? \x00\x1c",
    "already has <S> in it " * 5,
    "One two three four five six seven eight nine ten " * 3,
    "z" * 30_000,
    "word, and 'more'; " * 20_000,
]
DDL = "doc_id BIGINT, text STRING, tokens STRING, weight STRING, fim_text STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", "y", "z", "s") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[6:7] + [(None, "no identifier here", None, None, None, None)], DDL)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_of_random_texts(ranks, library):
    pick = random.Random(7)
    parts = ["'", "'s", "'re", "'ll", "r", "e", "l", "v", "t", "A", "7", "٣", "é", "́", " ", " ", "\n", " ", ".", "\U0001f600", "中", "\x1c", "ᲊ"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(5_000)]
    tokens, sizes = byte_bpe.Encoder(ranks, *byte_bpe.character_classes(), {}).encode(texts)
    tokens = iter(tokens.tolist())
    for text, size in zip(texts, sizes.tolist()):
        assert [next(tokens) for _ in range(size)] == library.encode_ordinary(text), repr(text)


def test_tokens_and_back(docs, ranks, library):
    encoded = byte_bpe.encode(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "weight", "fim_text", "source", "tokens", "token_ends"]
    decoded = byte_bpe.decode(encoded.withColumn("copy", F.col("tokens")), ranks).collect()
    assert len(decoded) == docs.count()
    for row in decoded:
        text = row["text"] or ""
        assert row["copy"] == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    for row in encoded.where("length(text) < 1000").collect():
        data, starts = row["text"].encode(), [0, *row["token_ends"]]
        assert [ranks[data[a:b]] for a, b in zip(starts, row["token_ends"])] == row["tokens"]


def _rearranged(key, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draws = [int(sha(f"1:{'' if key is None else key}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    if draws[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_fill_in_middle(spark, docs):
    many = spark.createDataFrame([(k, f"text {k}: a<b, café <P\n", *"abcd") for k in range(100, 200)], DDL)
    found = fill_in_middle.fill_in_middle(docs.union(many))
    assert found.columns == ["doc_id", "text", "tokens", "weight", "source", *fill_in_middle.ADDED]
    rows = found.withColumn("back", fill_in_middle.restored(F.col("fim_text"), F.col("fim_form"))).collect()
    assert {row["fim_form"] for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row[c] for c in fill_in_middle.ADDED) == _rearranged(row["doc_id"], row["text"] or "")
        assert row["back"] == (row["text"] or "")


def _sequences(text: str | None, longest: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 50 for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_weights(spark, docs, longest):
    target = spark.createDataFrame([("Two three, four",), (None,), ("and more and more",)], "text STRING")
    corpus, wanted = [0] * 50, [0] * 50
    for counts, frame in ((corpus, docs), (wanted, target)):
        for row in frame.collect():
            for bucket in _sequences(row["text"], longest):
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 50) / ((s + 1) * (sum(wanted) + 50)))) for s, t in zip(corpus, wanted)]
    for row in resampling.importance(docs, target, longest, 50).collect():
        found = _sequences(row["text"], longest)
        assert row["n_words"] == len(_sequences(row["text"], 1))
        assert (row["n_features"], row["weight"]) == (len(found), sum(gain[b] for b in found) // len(found) if found else 0)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_draw(spark, block_rows):
    rows = [(k, 5 if k % 7 == 0 else 30, k % 3 * 1000) for k in range(500)] + [(3, 30, 0)] * 2 + [(None, 30, 0), (9, None, None)]
    weighed = spark.createDataFrame(rows, "doc_id BIGINT, n_words BIGINT, weight BIGINT")
    noise = lambda key: math.floor(-1000 * math.log(-math.log((int(sha(f"2024:{'' if key is None else key}")[:8], 16) + 0.5) / 2**32)))
    entered = sorted((-(weight + noise(key)), -1 if key is None else key) for key, words, weight in rows if words and words >= 20)
    found = resampling.draw(weighed, percent=25, block_rows=block_rows).collect()
    assert len(found) == len(rows)
    drawn = sorted((row["rank"], -row["score"], -1 if row["doc_id"] is None else row["doc_id"]) for row in found if row["rank"])
    assert drawn == [(k + 1, *entry) for k, entry in enumerate(entered[: len(entered) // 4])]


def test_empty_tables(docs, ranks):
    none = docs.where("false")
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).collect() == []
    assert fill_in_middle.fill_in_middle(none).collect() == []
    assert resampling.draw(resampling.importance(none, none)).collect() == []
    assert {row["weight"] for row in resampling.importance(docs.where("length(text) < 2"), none).collect()} == {0}


def test_whole_tables(spark, sf0001, library):
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in jobs.texts_to_fill_in(spark, sf0001).collect():
        output, form, n, prefix, middle = _rearranged(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (n, form, prefix, middle, sha(output), sha(texts[row["doc_id"]]))
    for row in jobs.document_tokens(spark, sf0001).collect():
        tokens = library.encode_ordinary(texts[row["doc_id"]])
        assert tuple(row)[1:] == (len(tokens), sha(" ".join(map(str, tokens))), sha(texts[row["doc_id"]]))
    drawn = jobs.target_resample(spark, sf0001)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert drawn.count() == len(texts)
    entered = sum(len(_sequences(text, 1)) >= 20 for text in texts.values())
    assert sorted(row["rank"] for row in drawn.where("rank is not null").collect()) == list(range(1, entered // 10 + 1))
