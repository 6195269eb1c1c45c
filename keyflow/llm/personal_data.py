"""Find personal data: known formats, and candidates judged by boosted trees.

Strict patterns with checks (Luhn digits, number ranges) find well-formed
emails, IP addresses, card and phone numbers.  Two broad generators propose
further spans that may overlap them and each other: numbers in groups, and
addresses with spelled-out signs such as "name (at) host".  Gradient-boosted
trees judge a candidate by its format and by the text around it.  What counts
as personal data they learn from the strict matches of the corpus, rewritten in
ways that the strict patterns miss (signs spelled out, no leading plus, digits
grouped anew) and left in their context; all other candidates are the
counterexamples.  A candidate is taken if its score is above the threshold at
which the wanted share of held-back examples is right.

The trees are applied as a column expression, so the search runs without
leaving the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import spans
from keyflow.llm.common import free_name, stored

KINDS = ("email", "ip", "card", "phone", "address", "number")
# Repeated groups are possessive: they match the same text and don't recurse,
# so digits by the thousand can't exhaust the stack.  A match can only start
# at the first character of a run, or where the last match ended.  Where most
# characters can't begin a match, a look at the next one comes first.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?=[0-9])(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

AT, DOT = r"(?:@|\x20?[(\[]at[)\]]\x20?)", r"(?:\.|\x20?[(\[]dot[)\]]\x20?)"
ADDRESS = rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)++"
NUMBER = r"(?=[0-9+(])(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){7,}+(?![A-Za-z0-9])"
CUES = r"(?i)phone|tel|call|fax|card|visa|iban|account|ssn|mail|contact|write|reach|address|\bip\b"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)


def _luhn(found: Column) -> Column:
    """14 to 19 digits whose Luhn sum ends in 0."""
    def total(digits: Column) -> Column:
        doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        values = F.transform(
            F.sequence(F.lit(1), F.length(digits)),
            lambda i: spans.let(F.substring(digits, i, 1).cast("int"), lambda d: F.when(i % 2 == 0, doubled(d)).otherwise(d)),
        )
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    return spans.let(
        F.reverse(_digits(found)), lambda d: F.when(F.length(d).between(14, 19), total(d) % 10 == 0).otherwise(False)
    )


def by_format(text: Column) -> Column:
    """Spans of the four strict formats."""
    none = F.array().cast(f"array<{spans.SPAN}>")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), spans.matches(text, EMAIL, 0, "email")).otherwise(none),
        spans.matches(text, IP, 1, "ip", _small_parts),
        spans.matches(text, CARD, 2, "card", _luhn),
        F.when(F.contains(text, F.lit("+")), spans.matches(text, PHONE, 3, "phone", lambda s: F.length(_digits(s)).between(10, 15))).otherwise(none),
    )


def candidates(text: Column) -> Column:
    """Everything the broad generators propose."""
    none = F.array().cast(f"array<{spans.SPAN}>")
    has_at = F.contains(text, F.lit("@")) | F.contains(text, F.lit("(at")) | F.contains(text, F.lit("[at"))
    return F.concat(F.when(has_at, spans.matches(text, ADDRESS, 4, "address")).otherwise(none), spans.matches(text, NUMBER, 5, "number"))


def disguises(span: Column) -> Column:
    """A strict match as people write it to escape such patterns."""
    found, digits = span["found"], _digits(span["found"])
    user, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    spelled = lambda at, dot: F.concat(user, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
    grouped = lambda n, by: F.regexp_replace(digits, rf"([0-9]{{{n}}})(?=[0-9]{{2}})", f"$1{by}")
    return (
        F.when(span["kind"] == "email", F.array(spelled(" (at) ", " (dot) "), spelled("[at]", "[dot]")))
        .when(span["kind"] == "phone", F.array(F.substring(found, 2, F.length(found)), F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]*", ""), grouped(3, "-")))
        .when(span["kind"] == "card", F.array(grouped(4, "."), grouped(4, " - ")))
        .otherwise(F.array().cast("array<string>"))
    )


def features(text: Column, span: Column, found: Column) -> Column:
    """Numbers that describe the format of ``found`` and the context of
    ``span``, the place where it stands."""
    before = F.least(span["start"], F.lit(24))
    n = lambda pattern: F.regexp_count(found, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    return F.array(
        F.length(found).cast("double"),
        n("[0-9]"),
        n("[0-9]+"),
        n("[A-Za-z]"),
        n(r"\."),
        n(r"\x20"),
        n("-"),
        n(r"[()\[\]]"),
        flag(F.rlike(F.substring(text, span["start"] - before + 1, before), F.lit(CUES))),
        flag(F.rlike(F.substring(text, span["start"], F.lit(1)), F.lit("[A-Za-z0-9=/_#]")) & (span["start"] > 0)),
        flag(F.rlike(F.substring(text, span["end"] + 1, F.lit(1)), F.lit("[A-Za-z0-9=/_%]"))),
    )


def tree_score(described: str) -> Callable[[Column], Column]:
    """The margin of boosted trees, from their printed form, as a function of
    an array of features."""
    lines = [line.strip() for line in described.splitlines()]

    def node(at: int) -> tuple[Callable[[Column], Column], int]:
        if lines[at].startswith("Predict:"):
            value = float(lines[at].split(":")[1])
            return (lambda x: F.lit(value)), at + 1
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[at]).groups()
        low, at = node(at + 1)
        high, at = node(at + 1)
        return (lambda x: F.when(x[int(feature)] <= float(limit), low(x)).otherwise(high(x))), at

    trees = []
    for at, line in enumerate(lines):
        if weight := re.match(r"Tree \d+ \(weight (\S+)\)", line):
            trees.append((float(weight[1]), node(at + 1)[0]))
    return lambda x: sum((weight * tree(x) for weight, tree in trees), F.lit(0.0))


class Judge:
    """Boosted trees and, for each kind of candidate, a threshold."""

    def __init__(self, margin: Callable[[Column], Column], thresholds: dict[str, float]):
        self.margin, self.thresholds = margin, thresholds

    def accepts(self, text: Column, span: Column) -> Column:
        limit = F.lit(math.inf)
        for kind, threshold in self.thresholds.items():
            limit = F.when(span["kind"] == kind, threshold).otherwise(limit)
        return spans.let(features(text, span, span["found"]), self.margin) >= limit


def train_judge(docs: DataFrame, sample_rows: int = 5000, precision: float = 0.9, trees: int = 12) -> Judge | None:
    """Fit the trees on about ``sample_rows`` disguised strict matches and as
    many other candidates, picked by hash from those of all documents.  A third
    of all is held back to set the thresholds.  None if the rest doesn't have
    both.

    Unknown personal data is among the counterexamples, so ``precision`` leaves
    room for it: of what the trees take, at most this remainder is not a
    disguised match."""
    text = F.coalesce("text", F.lit(""))

    def example(span: Column, found: Column, kind: Column, label: float) -> Column:
        return spans.record(
            kind=kind,
            x=features(text, span, found),
            label=F.lit(label),
            held_back=F.pmod(F.xxhash64(span["found"]), F.lit(3)) == 0,
            draw=F.pmod(F.xxhash64("doc_id", span["start"], found), F.lit(1_000_000_007)),
        )

    def described(known: Column) -> Column:
        kind = lambda span: F.when(span["kind"] == "email", "address").otherwise("number")
        return F.concat(
            F.flatten(F.transform(known, lambda s: F.transform(disguises(s), lambda found: example(s, found, kind(s), 1.0)))),
            F.transform(spans.outside(candidates(text), known), lambda s: example(s, s["found"], s["kind"], 0.0)),
        )

    rows = stored(docs.select(F.inline(spans.let(by_format(text), described))), "personal-data-candidates")
    to_fit = rows.where("not held_back")
    sizes = {r["label"]: r["count"] for r in to_fit.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    limit = F.when(F.col("label") == 1, sample_rows / sizes[1.0]).otherwise(sample_rows / sizes[0.0])
    fitted = to_fit.where(F.col("draw") < limit * 1_000_000_007)
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, cacheNodeIds=False).fit(
        fitted.select(array_to_vector("x").alias("features"), "label")
    )
    margin = tree_score(model.toDebugString)
    # Per kind and distinct score: how many held-back candidates are right.
    scored = rows.where("held_back").groupBy("kind", F.round(margin(F.col("x")), 3).alias("margin"))
    thresholds, seen = {}, {}
    for r in scored.agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect():
        right, n = seen.get(r["kind"], (0, 0))
        seen[r["kind"]] = right, n = right + r["right"], n + r["n"]
        if right >= precision * n:
            thresholds[r["kind"]] = r["margin"] - 0.0005
    return Judge(margin, thresholds)


def find_personal_data(docs: DataFrame, column: str = "personal_data", **options) -> DataFrame:
    """Add the personal data in ``text`` to every row as an array of spans.

    Strict matches come first in rank; ``address`` and ``number`` spans are
    accepted candidates that share no character with them.  The search covers
    all of every text; a null text has no spans.
    """
    judge = train_judge(docs, **options)
    text = F.coalesce("text", F.lit(""))
    if judge is None:
        return docs.withColumn(column, by_format(text))
    return docs.withColumn(
        column,
        spans.let(
            by_format(text),
            lambda known: F.concat(
                known, F.filter(spans.outside(candidates(text), known), lambda span: judge.accepts(text, span))
            ),
        ),
    )


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets."""
    column = free_name(docs, "personal_data")
    found = find_personal_data(docs, column, **options)
    return found.withColumn("text", spans.redact(F.col("text"), F.col(column))).select(*docs.columns)
