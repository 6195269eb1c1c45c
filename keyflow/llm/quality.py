"""Quality rules as a short-circuit cascade.

Each rule rejects some texts at some cost.  On a sample, :func:`order_rules`
measures both and sorts the rules by rejections per second, so that most bad
texts are rejected by cheap rules and never reach the expensive ones.  The
order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import spaced_words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
REPORT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN"
)
REPORT_COLUMNS = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]


class Text:
    """A text and its statistics, each computed when first asked for.  Null
    counts as the empty text."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return spaced_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split("\n") if line.strip(SPACES))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that occur twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        count, covered = 0, 0
        for k, window in enumerate(windows):
            if times[window] > 1:
                count += k + 3 - max(k, covered)
                covered = k + 3
        return count


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[Text], bool]


TOO_SHORT = Rule("too_short", lambda t: t.n_words < 50)
REPETITIVE = Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words)
BASE_RULES = (TOO_SHORT, REPETITIVE)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("duplicate_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 40 * t.n_words),
)


def order_rules(rules: Sequence[Rule], texts: Sequence[str | None]) -> list[Rule]:
    """Sort rules by the share of ``texts`` they reject per second of work.
    Each rule is timed on fresh texts, as if it ran first."""
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Text(t)) for t in texts)
        gain[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def passes(text: Text, ordered: Sequence[Rule]) -> bool:
    """Whether no rule rejects the text; stops at the first that does."""
    return not any(rule.rejects(text) for rule in ordered)


def sample_texts(docs: DataFrame, rows: int, chars: int) -> list[str | None]:
    """At most ``rows`` texts of up to ``chars`` characters, to time rules on."""
    some = docs.where(F.length("text") <= chars).select("text").limit(rows)
    return [r["text"] for r in some.collect()]


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, sample_chars: int = 50_000) -> DataFrame:
    """Statistics and verdict of every document (``doc_id``, ``text``).

    ``base_failed`` marks documents that are too short or repetitive;
    ``kept`` those that pass all ``rules``.  A null or blank text has no words
    and fails.  The order of the rules comes from at most ``sample_rows``
    texts; the verdict covers the whole of every text.
    """
    ordered = order_rules(rules, sample_texts(docs, sample_rows, sample_chars))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw in batch["text"]:
                t = Text(raw.as_py())
                kept = passes(t, ordered)
                failed = not passes(t, BASE_RULES)
                kept = kept and not failed
                rows.append((t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept))
            columns = zip(*rows) if rows else [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            arrays = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=REPORT_COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(report, REPORT_SCHEMA)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, sample_chars: int = 50_000) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes all rules, with all columns.
    A text is only measured as far as the first rule that rejects it."""
    ordered = order_rules(rules, sample_texts(docs, sample_rows, sample_chars))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(Text(t.as_py()), ordered) for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)
