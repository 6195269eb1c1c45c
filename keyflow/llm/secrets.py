"""Find secrets by their format, and by how random their characters are.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are counted on labelled samples.  A long token is a
secret if its characters follow each other as in random strings: if the log of
the likelihood ratio, per character, is above a threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm import spans
from keyflow.llm.common import free_name, hash_sample

# An assignment to a name that holds secrets, an access key, a hex string.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# The group is possessive, so names of thousands of parts don't exhaust the stack.
ORDINARY = r"[A-Za-z]+(?:[_-][A-Za-z]+)*+"
CODES = 128


def by_format(text: Column) -> Column:
    """Spans of the three known formats."""
    return F.concat(
        spans.matches(text, ASSIGN, 0, "assign", lambda s: F.length(F.regexp_extract(s, ASSIGN, 1)) >= 12),
        spans.matches(text, ACCESS, 1, "access"),
        spans.matches(text, HEX, 2, "hex"),
    )


def labelled_samples(docs: DataFrame, rows: int) -> DataFrame:
    """``token, random``: values of known secrets, and ordinary words and
    names, of about ``rows`` documents."""
    text = F.coalesce("text", F.lit(""))
    some = hash_sample(docs.select("doc_id", "text"), "doc_id", rows)
    value = lambda s: F.coalesce(F.nullif(F.regexp_extract(s["found"], ASSIGN, 1), F.lit("")), s["found"])
    secret = some.select(F.explode(F.transform(by_format(text), value)).alias("token"), F.lit(True).alias("random"))
    ordinary = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))
    return secret.union(some.select(F.explode(ordinary), F.lit(False)))


def steps(token: Column) -> Column:
    """``128 * code + next code`` for each character but the last.  Characters
    are split off once, so the work is linear in the token's length."""
    return spans.let(
        F.transform(F.split(token, ""), F.ascii),
        lambda codes: F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * CODES + b),
    )


def log_ratios(samples: DataFrame, smoothing: float = 20.0) -> list[float]:
    """Log of P(next character | character) among random strings over that
    among ordinary ones, at place ``128 * code + next code``.

    Both models lean on a uniform choice of 64 characters, worth ``smoothing``
    observations per character, so characters never seen say nothing.
    """
    pairs = samples.where(F.length("token") > 1).select("random", F.explode(steps(F.col("token"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    def model(random: bool) -> list[float]:
        rows = [[counts.get((random, a * CODES + b), 0) for b in range(CODES)] for a in range(CODES)]
        return [math.log((n + smoothing / 64) / (sum(row) + smoothing)) for row in rows for n in row]

    return [r - o for r, o in zip(model(True), model(False))]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per step from one character to the next."""
    # A constant of text becomes a literal array once, when the plan is made.
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(steps(token), F.lit(0.0), lambda total, step: total + F.get(table, step))
    return total / (F.length(token) - 1)


def find_secrets(docs: DataFrame, column: str = "secrets", threshold: float = 0.5, sample_rows: int = 5000) -> DataFrame:
    """Add the secrets in ``text`` to every row as an array of spans.

    The spans of known formats come first in rank; ``random`` spans are other
    tokens of 20 characters and more whose characters favour the random model
    by ``threshold`` each, which at 0.5 is over 10,000 to 1 for the token.
    The models are counted on about ``sample_rows`` documents, picked by hash;
    the search covers all of every text.  A null text has no spans.
    """
    ratios = log_ratios(labelled_samples(docs, sample_rows))
    text = F.coalesce("text", F.lit(""))
    tokens = spans.matches(text, TOKEN, 3, "random", lambda t: randomness(t, ratios) > threshold)
    return docs.withColumn(column, spans.let(by_format(text), lambda known: F.concat(known, spans.outside(tokens, known))))


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets."""
    column = free_name(docs, "secrets")
    found = find_secrets(docs, column, **options)
    return found.withColumn("text", spans.redact(F.col("text"), F.col(column))).select(*docs.columns)
