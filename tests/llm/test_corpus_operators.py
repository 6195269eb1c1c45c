"""Operators that compare documents with each other, and the archives.

Chat turns and damaged archive bytes are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import chat, domain_scoring, mixing, similarity_join, warc
from keyflow.llm.components import components

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    texts: list[str | None] = [None, "", "", "!!", "few words", "few words", "Few, words!"]
    for changes in (0, 1, 2, 4, 8):
        base = [word() for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def _linked(a: str | None, b: str | None) -> bool:
    x, y = (set(similarity_join.ngrams(t, 5).tolist()) for t in (a, b))
    return 5 * len(x & y) >= 4 * len(x | y)


def test_similar_documents_against_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id BIGINT, text STRING").withColumn("key", F.lit(1))
    links = [[i != j and _linked(a, b) for j, b in enumerate(texts)] for i, a in enumerate(texts)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i]] + [group[j] for j, same in enumerate(row) if same]) for i, row in enumerate(links)]
    for block in (512, 3):
        monkeypatch.setattr(similarity_join, "BLOCK", block)
        found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity_join.similar_documents(docs).collect()}
        assert found == {i: (group[i], sum(links[i])) for i in range(len(texts))}
    kept = similarity_join.one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_documents_without_identifier_stay_apart(spark):
    docs = spark.createDataFrame([(None, "alpha beta gamma"), (None, "delta epsilon"), (1, "alpha beta gamma")], "doc_id BIGINT, text STRING")
    assert similarity_join.one_of_each_group(docs).count() == 2
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9)):
        bands, rows = similarity_join.choose_bands(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 128


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}


def _sainte_lague(votes: dict, seats: int) -> Counter:
    won: Counter = Counter()
    for _ in range(seats):
        won[max(votes, key=lambda p: (Fraction(votes[p], 2 * won[p] + 1), -p))] += 1
    return won


def test_apportionment_by_highest_quotients(spark):
    draw = random.Random(3)
    rows, expected = [], {}
    for group in range(25):
        votes = {k: draw.choice([0, 1, draw.randrange(1, 10**draw.randrange(1, 7))]) for k in range(draw.randrange(1, 9))}
        votes[0] = 5
        seats = draw.randrange(0, 60)
        won = _sainte_lague(votes, seats)
        rows += [(group, k, v, seats) for k, v in votes.items()]
        expected |= {(group, k): won[k] for k in votes}
    table = spark.createDataFrame(rows, "g INT, k INT, votes BIGINT, seats BIGINT")
    found = mixing.apportion(table, ["g"], "votes", F.col("seats"), ["k"]).collect()
    assert {(r["g"], r["k"]): r["quota"] for r in found} == expected


def test_mix_follows_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(k, "w " * draw.randrange(0, 200), None, s, 0) for k in range(1500) for s in [draw.choice(["a", "a", "a", "b", "é", None])]]
    docs = spark.createDataFrame(rows + [(None, None, None, "b", None), rows[0]], DOCS).withColumn("size", F.lit("own"))
    mixed = mixing.mix(docs, shard_words=20_000).collect()
    assert len(mixed) == len(rows) + 2
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    left, weights, expected = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "é": 2, None: 3}, {}
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w > 2 * sizes[s]]
        if not full:
            expected |= {s: level * w for s, w in weights.items()}
            break
        for s in full:
            expected[s] = 2 * sizes[s]
            left -= expected[s]
            del weights[s]
    assert target == pytest.approx(expected)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 200
    again = mixing.mix(docs.repartition(7), shard_words=20_000).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def _loss_differences(rows: list[tuple], wanted: set[int]) -> list[tuple]:
    """The two bigram models in plain Python, with every word seen twice in the target."""
    split = [(k, k in wanted, re.findall("[a-z0-9]+", (t or "").lower())) for k, t in rows]
    often = Counter(w for _, side, words in split if side for w in words)
    split = [(k, side, [w if often[w] > 1 else None for w in words]) for k, side, words in split]
    one, before, two = ({True: Counter(), False: Counter()} for _ in range(3))
    for _, side, words in split:
        one[side].update(words)
        before[side].update([None, *words][: len(words)])
        two[side].update(zip([None, *words], words))
    size = sum(n > 1 for n in often.values()) + 1
    total = {side: one[side].total() for side in one}

    def loss(side: bool, h: str | None, w: str | None) -> float:
        chance = (one[side][w] + 1) / (total[side] + size)
        if two[True][h, w] + two[False][h, w] < 2:
            return -math.log(chance)
        return -math.log(0.7 * two[side][h, w] / max(1, before[side][h]) + 0.3 * chance)

    return [
        (k, len(words), sum(loss(True, *p) - loss(False, *p) for p in zip([None, *words], words)) / max(1, len(words)))
        for k, _, words in split
    ]


def test_mixed_texts_are_the_words_taken(spark):
    draw = random.Random(6)
    texts = [" " * (k % 3) + "".join(f"w{k}.{j}" + draw.choice([" ", "\n\n", "\t"]) for j in range(draw.randrange(0, 200))) for k in range(300)]
    rows = [(k, t, None, draw.choice(["a", "a", "a", "b", None]), 0) for k, t in enumerate(texts)]
    rows += [(None, "the same row " * 40, None, "b", 0)] * 30 + [(900, "long " * 30_000, None, "c", 0), (901, None, None, "c", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    known = {r[0]: r[1] for r in rows}
    words, repeats = Counter(), Counter()
    for r in mixing.mixed_texts(docs, shard_words=5_000).collect():
        assert r["text"].split() == known[r["doc_id"]].split()[r["first_word"] : r["end_word"]] != []
        assert known[r["doc_id"]].startswith(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
        repeats[r["doc_id"], r["repeat"]] += 1
    taken = Counter()
    for r in mixing.mix(docs, shard_words=5_000).collect():
        taken[r["doc_id"]] += r["taken"]
    assert words == +taken
    assert all(n == 1 for (k, _), n in repeats.items() if k is not None) and any(repeat for _, repeat in repeats)


def test_domain_scores_prefer_the_target_in_chunks_of_any_size(spark, monkeypatch):
    draw = random.Random(2)
    good, other = "the cat sat on a warm mat".split(), "the stock fell on a cold day".split()
    rows = [(k, " ".join(draw.choice(good if k % 2 else other) for _ in range(60))) for k in range(200)]
    rows += [(500, None), (500, ""), (None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    target = docs.where("doc_id % 2 = 1 and doc_id < 150").select("doc_id")
    key = lambda r: (r[0] or -1, r[1])
    expected = sorted(_loss_differences(rows, set(range(1, 150, 2))), key=key)
    for chars in (domain_scoring.CHUNK_CHARS, 2000):
        monkeypatch.setattr(domain_scoring, "CHUNK_CHARS", chars)
        table = domain_scoring.cross_entropy_difference(docs, target).collect()
        for a, b in zip(sorted(table, key=key), expected, strict=True):
            assert key(a) == key(b) and a["loss_difference"] == pytest.approx(b[2], abs=1e-6)
        unseen = {r["doc_id"]: r["loss_difference"] for r in table if r["doc_id"] is not None and r["doc_id"] >= 150}
        assert max(v for k, v in unseen.items() if k % 2) < min(v for k, v in unseen.items() if k % 2 == 0 and k < 500)
        assert unseen[500] == 0
    assert domain_scoring.cross_entropy_difference(docs.limit(0), target).count() == 0


def test_domain_scores_know_every_repeated_word_of_the_target(spark):
    rows = [(k, " ".join(f"w{(k * 400 + j) % 40_000}" for j in range(400))) for k in range(200)]
    rows += [(1000 + k, f"w{200 * k} once{k} other other") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = domain_scoring.cross_entropy_difference(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    expected = {k: v for k, _, v in _loss_differences(rows, set(range(200)))}
    assert {r["doc_id"]: r["loss_difference"] for r in found} == pytest.approx(expected)


def test_snapshots_collapse_to_the_longest(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(c, k, *turns[k]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for k in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "x"), (6, None, None, "y")]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").withColumn("k", F.lit(0))
    found = chat.collapse_snapshots(table).orderBy("conv_id", "turn").collect()
    assert Counter(r["conv_id"] for r in found) == {2: 4, 5: 2, 6: 1}
    assert found[0]["rendered"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert chat.collapse_snapshots(table.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "é\r\n\r\nWARC/1.1\r\n"), (None, "x", "same")]
    big = "".join(random.Random(4).choices("abcdefgh \n", k=100_000)) * 180
    table = spark.createDataFrame(pages + [(5, "http://e", big)], "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(table, str(tmp_path / "out"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        "urn:page:1": ("revisit", "urn:page:2"), "urn:page:2": ("response", None), "urn:page:3": ("response", None),
        "urn:page:4": ("response", None), "urn:page:5": ("response", None), "urn:page:": ("revisit", "urn:page:2"),
    }
    for page, _, html in pages[1:4] + [(5, None, big)]:
        r, payload = rows[f"urn:page:{page}"], (html or "").encode()
        assert (bytes(r["payload"]), r["payload_bytes"], r["payload_digest"]) == (payload, len(payload), warc.digest(payload))
    assert (rows["urn:page:1"]["payload_bytes"], bytes(rows["urn:page:1"]["payload"])) == (4, b"")
    for part in (tmp_path / "out").glob("part-*"):
        gzip.decompress(part.read_bytes())


@pytest.mark.parametrize("pack", [warc.members, bytes])
def test_salvage_reports_gaps_and_goes_on(pack):
    parts = [pack(warc.record(f"urn:page:{k}", "http://a", f"body {k}".encode() * 50, "2026-01-01T00:00:00Z")) for k in range(5)]
    broken = bytearray(parts[1])
    broken[-30] ^= 0xFF
    data = b"junk" + parts[0] + bytes(broken) + parts[2] + parts[3][: len(parts[3]) // 2] + parts[4] + b"\x1f\x8b\x08tail"
    found = list(warc.salvage(data))
    assert [r.header["warc-record-id"] for _, _, r in found if r] == [f"<urn:page:{k}>" for k in (0, 2, 4)]
    at = 0
    for start, end, _ in found:
        assert start == at
        at = end
    assert at == len(data) and sum(r is None for _, _, r in found) == 4
    assert list(warc.salvage(b"")) == []


def test_salvage_keeps_sound_records_of_a_damaged_member():
    draw = random.Random(8)
    parts = [warc.record(f"urn:page:{k}", "http://a", draw.randbytes(3000), "2026-01-01T00:00:00Z") for k in range(6)]
    names = lambda data: [r and r.header["warc-record-id"][10:-1] for _, _, r in warc.salvage(data)]
    bad = parts[2][:-100] + b"?" + parts[2][-99:]
    assert names(warc.members(b"".join([*parts[:2], bad, *parts[3:]]))) == ["0", "1", "3", "4", "5", None]
    whole = warc.members(b"".join(parts[:5]))
    assert names(whole[:-5000] + warc.members(parts[5])) == ["0", "1", "2", None, "5"]
    assert names(whole[:-8] + bytes(8)) == ["0", "1", "2", "3", "4", None]


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = corpus_pipeline.read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == DOCS.replace(" BIGINT", "").replace(" STRING", "").split(", ")
        assert docs.count() > 0.7 * before
    mixed = corpus_pipeline.run(spark, sf0001)
    counts = mixing.mix(docs).where("taken > 0")
    words = mixed.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("taken"))
    assert Counter(map(tuple, words.collect())) == Counter(map(tuple, counts.select("doc_id", "taken").collect()))


def _made_up_record(http: bytes, body: bytes, **digests: str) -> bytes:
    block = http + b"\r\n\r\n" + body
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in digests.items()]
    header = ["WARC/1.0", "WARC-Type: response", "Content-Type: application/http; msgtype=response", *lines, f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sound_records_of_other_writers_are_kept(spark, tmp_path):
    """Digests in hex, in lower case, of a decoded body and of the block, and a
    stated length that is wrong.  The records are made up for this test."""
    plain, sent = b"HTTP/1.1 200 OK\r\nContent-Length: 999", b"6\r\nhello \r\n5;x=1\r\nworld\r\n0\r\n\r\n"
    chunked, body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", b"hello world"
    whole = warc.digest(plain + b"\r\n\r\n" + body)
    records = [
        _made_up_record(plain, body, WARC_Payload_Digest="sha1:" + hashlib.sha1(body).hexdigest()),
        _made_up_record(plain, body, WARC_Payload_Digest="SHA1:" + warc.digest(body).lower()),
        _made_up_record(chunked, sent, WARC_Payload_Digest="sha1:" + warc.digest(body)),
        _made_up_record(plain, body, WARC_Payload_Digest="sha1:" + warc.digest(body), WARC_Block_Digest="sha1:" + whole),
        _made_up_record(plain, body, WARC_Payload_Digest="md5:abc"),
        _made_up_record(plain, b"damaged", WARC_Block_Digest="sha1:" + whole),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    rows = warc.read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [r["record_type"] for r in rows] == ["response"] * 5 + [None]
    assert [r["payload_bytes"] for r in rows[:5]] == [11, 11, len(sent), 11, 11]
    assert {r["payload_digest"] for r in rows[:5]} == {warc.digest(body)}
