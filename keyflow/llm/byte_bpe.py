"""Byte-level BPE: texts to token numbers and back.

A text is first cut into pieces: words, numbers and runs of marks, each with a
blank before it if there is one, endings such as ``'ll``, and white space.  No
pattern is matched for that.  Every character has a class, and a class is a
function from the state before it to the state after it.  Functions can be
composed in any grouping, so blocks of characters are composed side by side,
their results combined, and the state before every character follows.  State and
class tell whether a piece starts there.

The pieces are then merged by rank, each different one once per task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyflow.llm.common import chunks

TOKENS, ENDS = "tokens", "token_ends"
CHUNK_CHARS = 1_000_000
CACHED_PIECES = 500_000
SHORT_PIECE = 50
NO_RANK = 2**31

# Classes of characters.  STM and RV are the letters that can follow an
# apostrophe in an ending: 's 't 'm 'd, 're 've 'll.
TEXT_END, LETTER, STMD, RV, SMALL_L, SMALL_E, NUMBER, MARK, APOSTROPHE, BLANK, SPACE = range(11)
# States: after a space or the start of a text, after a blank, within a word, a
# number, marks; after an apostrophe that starts a piece, the same and r or v,
# the same and l; after an ending.
START, AFTER_BLANK, WORD, DIGITS, MARKS, QUOTE, QUOTE_RV, QUOTE_L, ENDING = range(9)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """By class and state: the next state, and whether a piece starts."""
    after, starts = np.zeros((11, 9), np.uint8), np.ones((11, 9), bool)
    after[LETTER : SMALL_E + 1] = WORD
    after[NUMBER], after[MARK], after[BLANK], after[SPACE] = DIGITS, MARKS, AFTER_BLANK, START
    starts[LETTER : APOSTROPHE + 1, AFTER_BLANK] = False
    starts[LETTER : SMALL_E + 1, [WORD, QUOTE_RV, QUOTE_L]] = False
    starts[NUMBER, DIGITS] = False
    starts[MARK : APOSTROPHE + 1, [MARKS, QUOTE]] = False
    # White space goes on; its last character is looked at in piece_starts().
    starts[BLANK : SPACE + 1, [START, AFTER_BLANK]] = False
    after[APOSTROPHE] = QUOTE
    after[APOSTROPHE, [AFTER_BLANK, MARKS, QUOTE]] = MARKS
    after[STMD, QUOTE], starts[STMD, QUOTE] = ENDING, False
    after[RV, QUOTE], after[SMALL_L, QUOTE] = QUOTE_RV, QUOTE_L
    after[SMALL_E, QUOTE_RV] = after[SMALL_L, QUOTE_L] = ENDING
    return after, starts


def character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Code points where the class changes, and the classes from there on.

    Letters, numbers and white space are those of the tiktoken library, whose
    Unicode version is newer than Python's.
    """
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), np.uint32)] = kind
    for kind, members in ((STMD, "stmd"), (RV, "rv"), (SMALL_L, "l"), (SMALL_E, "e"), (APOSTROPHE, "'"), (BLANK, " ")):
        classes[[ord(c) for c in members]] = kind
    changes = np.flatnonzero(np.diff(classes, prepend=255))
    return changes, classes[changes]


def states_before(classes: np.ndarray, after: np.ndarray, rows: int = 512) -> np.ndarray:
    """The state before each character, which is START for the first."""
    kinds = after.shape[1]
    columns = -(-len(classes) // rows)
    grid = np.zeros(rows * columns, np.intp)
    grid[: len(classes)] = classes
    # One block of consecutive characters per column.
    grid = np.ascontiguousarray(grid.reshape(columns, rows).T) * kinds
    after = after.ravel().astype(np.intp)
    block = np.tile(np.arange(kinds), (columns, 1))
    for row in grid:
        block = after[row[:, None] + block]
    # Each block's function, composed with those of all blocks before it.
    step = 1
    while step < columns:
        block[step:] = np.take_along_axis(block[step:], block[:-step], axis=1)
        step *= 2
    state = np.concatenate([[START], block[:-1, START]])
    before = np.empty((rows, columns), np.uint8)
    for k, row in enumerate(grid):
        before[k] = state
        state = after[row + state]
    return before.T.ravel()[: len(classes)]


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character.  ``classes`` holds texts one
    after the other, each followed by TEXT_END, which is a piece of its own."""
    after, starts = _automaton()
    before = states_before(classes, after)
    found = starts[classes, before]
    # An ending of two letters is only known at its second one.
    second = (classes == SMALL_E) & (before == QUOTE_RV) | (classes == SMALL_L) & (before == QUOTE_L)
    found[np.flatnonzero(second) - 1] = False
    # The last of several white-space characters before other text stands alone.
    space = classes >= BLANK
    found[:-1] |= space[:-1] & ~space[1:] & (classes[1:] != TEXT_END)
    found[1:] |= classes[:-1] == TEXT_END
    found[:1] = True
    return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Token numbers by bytes, from a file of base64 texts and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _merge_short(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """As :func:`merge`, looking through all pairs each time, which is faster
    than keeping them in order while there are few."""
    parts, none = [piece[k : k + 1] for k in range(len(piece))], NO_RANK
    pairs = [ranks.get(piece[k : k + 2], none) for k in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        k = pairs.index(lowest)
        parts[k] += parts.pop(k + 1)
        del pairs[k]
        if k:
            pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
        if k < len(pairs):
            pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
    return tuple([ranks[part] for part in parts])


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Tokens of a piece: of all neighbouring parts, those with the lowest rank
    are joined first, from the left, until no two make a token."""
    if piece in ranks:
        return (ranks[piece],)
    if len(piece) <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    size = len(piece)
    following, previous = list(range(1, size + 2)), list(range(-1, size))
    pairs = [(ranks[piece[k : k + 2]], k, k + 2) for k in range(size - 1) if piece[k : k + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, left, end = heappop(pairs)
        middle = following[left]
        if middle < 0 or middle >= size or following[middle] != end:
            continue  # one of the parts has been joined to another since
        following[left], following[middle] = end, -1
        if end < size:
            previous[end] = left
        for a, b in ((previous[left], end), (left, following[end] if end < size else size + 1)):
            if a >= 0 and b <= size and piece[a:b] in ranks:
                heappush(pairs, (ranks[piece[a:b]], a, b))
    tokens, at = [], 0
    while at < size:
        tokens.append(ranks[piece[at : following[at]]])
        at = following[at]
    return tuple(tokens)


class Encoder:
    """Tokens of texts.  ``known`` keeps those of pieces seen before; given the
    same dictionary, later encoders go on with it."""

    def __init__(self, ranks: Mapping[bytes, int], changes: np.ndarray, kinds: np.ndarray, known: dict[bytes, tuple]):
        self.ranks, self.known = ranks, known
        self.classes = np.repeat(kinds, np.diff(changes, append=0x110000))

    def learn(self, piece: bytes) -> tuple[int, ...]:
        tokens = merge(piece, self.ranks)
        if len(self.known) >= CACHED_PIECES:
            self.known.clear()
        if len(piece) <= SHORT_PIECE:
            self.known[piece] = tokens
        return tokens

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, one after the other, and how many each has."""
        joined = "".join(text + "\n" for text in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        classes = self.classes[codes]
        classes[ends] = TEXT_END
        starts = np.flatnonzero(piece_starts(classes))
        at = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64))
        data, known = joined.encode("utf-8", "replace"), self.known
        places = np.concatenate([[0], at])[starts].tolist() + [len(data)]
        found = [known.get(data[a:b]) or self.learn(data[a:b]) for a, b in pairwise(places)]
        for k in np.searchsorted(starts, ends).tolist():
            found[k] = ()
        tokens = np.fromiter(chain.from_iterable(found), np.int32)
        before = np.cumsum([0, *map(len, found)])
        return tokens, np.diff(before[np.searchsorted(starts, ends)], prepend=0)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values, pa.int32()))


def _with(df: DataFrame, names: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([*df.drop(*names).schema, *(T.StructField(n, t) for n, t in names.items())])


def encode(docs: DataFrame, ranks: Mapping[bytes, int], column: str = "text") -> DataFrame:
    """Add the tokens of ``column`` to every row, and where each token ends in
    the text's UTF-8 bytes.

    Both are lists of integers, ``tokens`` and ``token_ends``; columns of these
    names are replaced, all others pass through.  Null and empty texts have
    empty lists.  ``ranks`` must hold all single bytes.
    """
    changes, kinds = character_classes()
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    sent = docs.sparkSession.sparkContext.broadcast((dict(ranks), changes, kinds, {}, lengths))
    kept = [c for c in docs.columns if c not in (TOKENS, ENDS)]
    rows = docs.select("*", docs[column].alias("_bpe_text")) if column in (TOKENS, ENDS) else docs
    source = "_bpe_text" if column in (TOKENS, ENDS) else column

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps what was sent, and the pieces it has learnt, for its
        # later tasks.
        *parts, lengths = sent.value
        encoder = Encoder(*parts)
        for batch in batches:
            at = 0
            for texts in chunks((t.as_py() or "" for t in batch[source]), len, CHUNK_CHARS):
                tokens, sizes = encoder.encode(texts)
                total = np.cumsum(lengths[tokens], dtype=np.int64)
                # Bytes of the texts before each one.
                before = np.concatenate([[0], total])[np.cumsum(sizes) - sizes]
                part = batch.slice(at, len(texts)).select(kept)
                yield part.append_column(TOKENS, _lists(tokens, sizes)).append_column(ENDS, _lists(total - np.repeat(before, sizes), sizes))
                at += len(texts)

    lists = T.ArrayType(T.IntegerType())
    return rows.mapInArrow(encoded, _with(docs, {TOKENS: lists, ENDS: lists}))


def decode(encoded: DataFrame, ranks: Mapping[bytes, int], column: str = "decoded") -> DataFrame:
    """Put the bytes of ``tokens`` in place of the two lists, as ``column``.

    ``token_ends`` says how long each text is.  Tokens without a rank are an
    error.  A column of that name is replaced; null lists give null.
    """
    sent = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    kept = [c for c in encoded.columns if c not in (TOKENS, ENDS, column)]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = sent.value
        vocabulary = pa.array([by_rank.get(k) for k in range(max(by_rank) + 1)], pa.large_binary())
        for batch in batches:
            at = 0
            for rows in chunks(zip(batch[TOKENS], batch[ENDS]), lambda row: len(row[0] or ()), CHUNK_CHARS):
                part = batch.slice(at, len(rows))
                # Tokens taken in order lie next to each other in memory.
                pieces = vocabulary.take(part[TOKENS].flatten())
                if pieces.null_count:
                    raise ValueError("a token has no rank")
                sizes = [ends[-1].as_py() if ends.is_valid and len(ends) else 0 for _, ends in rows]
                places = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
                data = pieces.buffers()[2] or pa.py_buffer(b"")
                texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, places.buffers()[1], data])
                texts = pa.compute.if_else(part[TOKENS].is_valid(), texts, pa.scalar(None, pa.large_binary()))
                yield part.select(kept).append_column(column, texts.cast(pa.binary()))
                at += len(rows)

    return encoded.mapInArrow(decoded, _with(encoded.drop(TOKENS, ENDS), {column: T.BinaryType()}))
