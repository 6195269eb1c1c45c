"""Collapse cumulative conversation snapshots and render what remains.

Chat logs often hold a conversation once per reply, each time with all turns so
far.  A rolling hash of a conversation's first k turns is compared with the
hashes of whole conversations: one that another continues is dropped by an
anti-join, and of equal ones the first stays.

The rolling hash is a running sum over turn hashes, so a conversation with very
many turns is spread over tasks like any hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import stored
from keyflow.operators.scan import running_scan

CHATML = ("<|im_start|>{role}\n", "<|im_end|>\n")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, k, a, b``: for each distinct turn, how many turns its
    conversation has up to it and two hashes of them.

    A turn's hash covers its number, role and text.  Rows repeated within a
    conversation count once.
    """
    # Decimal sums stay exact for any number of turns.
    part = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "turn", "role", "text"), F.lit(2**61 - 1)).cast("decimal(20,0)")
    rows = turns.select("conv_id", "turn", part(1).alias("_a"), part(2).alias("_b")).distinct()
    sums = {"k": ("count", F.lit(1)), "a": ("sum", F.col("_a")), "b": ("sum", F.col("_b"))}
    return running_scan(rows, ["conv_id"], ["turn", "_a", "_b"], sums).select("conv_id", "k", "a", "b")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that no other one continues or repeats
    under a smaller identifier."""
    prefixes = stored(prefix_hashes(turns), "turn-prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("k", "a", "b")).alias("last")).select("conv_id", "last.*")
    firsts = whole.groupBy("k", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    lengths = whole.select("conv_id", F.col("k").alias("length"))
    continued = prefixes.join(lengths, "conv_id").where(F.col("k") < F.col("length")).select("k", "a", "b").distinct()
    return firsts.join(continued, ["k", "a", "b"], "left_anti").select("conv_id")


def render(role: Column, text: Column, template: tuple[str, str] = CHATML) -> Column:
    """A turn between the template's opening, which names the role, and its
    end; a missing role is written as "unknown"."""
    before, after = template[0].split("{role}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("unknown")), F.lit(after), F.coalesce(text, F.lit("")), F.lit(template[1]))


def collapse_snapshots(turns: DataFrame, template: tuple[str, str] = CHATML) -> DataFrame:
    """The turns of maximal conversations, each as rendered text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id, turn, rendered``, one row per distinct turn; joined by turn
    number they are the training text of the conversation, which may be too
    long for one row.  Turns without a conversation identifier are left out.
    """
    named = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    kept = named.join(maximal_conversations(named), "conv_id", "left_semi").distinct()
    return kept.select("conv_id", "turn", render(F.col("role"), F.col("text"), template).alias("rendered"))
