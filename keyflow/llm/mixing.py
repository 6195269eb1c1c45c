"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words.  Sources win blocks by the highest
quotients of their target (target / 1, / 3, / 5, ...), then each source's
blocks are apportioned to its shards in the same way, by shard size.  Within a
shard the documents lie in a seeded random order, and the shard gives its
first blocks in that order, starting again at the front when its quota is
more than it holds.

Only sizes and hashes are shuffled; texts are cut where they are read.  A shard holds about
``shard_words`` words, so a source with most of the corpus is spread over as
many tasks as it needs.  Texts without words take no part in this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import stored
from keyflow.llm.spans import record

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    split ``share`` times all words.  None gets over ``most`` times its own
    size; what it can't take goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(most)
    # Water filling: with sources sorted by limit per weight, a source reaches
    # its limit if the level at which it does is affordable for all.
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    rows = (
        totals.withColumns({"_weight": weight, "_limit": limit, "_all": F.sum("source_size").over(everything) * float(share)})
        .withColumn("_level", F.col("_limit") / F.col("_weight"))
        .withColumn("_full", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)) + F.col("_level") * F.sum("_weight").over(onward) <= F.col("_all"))
    )
    left = F.col("_all") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_weight") * left / open_weight)
    return rows.withColumn("target", target).select(*totals.columns, "target")


def apportion(parties: DataFrame, within: Sequence[str], votes: str, seats: Column, order: Sequence[str]) -> DataFrame:
    """Add ``quota``: the seats that each party wins by the highest quotients
    votes / (2k - 1); equal quotients go by ``order``.

    ``seats`` is the number to give out in each group of ``within``.  Seats
    won at a divisor safely above the final one are given outright, so only
    a few seats per party have their quotients ranked.
    """
    group = Window.partitionBy(*within)
    votes_each, n = F.col(votes).cast("double"), F.count(F.lit(1)).over(group)
    per_vote = lambda k: F.when(F.col("_votes") > 0, votes_each * F.greatest(k, F.lit(0)) / F.col("_votes")).otherwise(0.0)
    rows = parties.withColumns({"_votes": F.sum(votes_each).over(group), "_seats": seats.cast("long"), "_n": n})
    rows = rows.withColumns({
        "_sure": F.when(F.col("_seats") > F.col("_n"), F.floor(per_vote(F.col("_seats") - F.col("_n")) + 0.5)).otherwise(0),
        "_reach": F.floor(per_vote(F.col("_seats") + F.col("_n")) + 1.5),
    }).withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    ranked = rows.withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.greatest(F.col("_reach"), F.col("_sure") + 1))))
    best = Window.partitionBy(*within).orderBy((votes_each / (2 * F.col("_k") - 1)).desc(), *order)
    won = (F.row_number().over(best) <= F.col("_open")) & (votes_each > 0)
    return (
        ranked.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))
    )


def select_words(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 50,
    shard_words: int = 2_000_000,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """What the mix takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not
    read.  Returns ``doc_id, source, size, source_size, target, ranges`` and
    the columns to ``keep``, one row per input row.  ``ranges`` has a
    ``repeat`` (from 0), ``first_word`` and ``end_word`` (exclusive) for each
    time that the document is taken, at most ``most`` times over; null and
    empty texts have size 0 and give nothing.  Reruns with the same seed give
    the same mix, whatever the partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            size.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("_draw"),
            # Tells repeated rows apart.
            F.monotonically_increasing_id().alias("_row"),
            # A null source joins as the pair ('', true).
            F.coalesce("source", F.lit("")).alias("_name"),
            F.col("source").isNull().alias("_none"),
            *keep,
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source", "_name", "_none").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    # The quotas of sources and shards are stored, so that their size is known
    # and texts aren't shuffled to join them.
    quotas = stored(
        apportion(targets, [], "target", seats, ["_name", "_none"])
        .withColumn("_shards", F.ceil(F.col("source_size") / shard_words) + 1)
        .withColumnRenamed("quota", "_source_quota")
        .drop("source"),
        "mix-sources",
    )
    shard = ["_name", "_none", "_shard"]
    in_shards = sized.join(quotas, ["_name", "_none"]).withColumn("_shard", F.pmod("_draw", "_shards"))
    # Dealt anew by shard: the join's partitioning by source would also do for
    # the window, but would keep a source in one task.
    dealt = in_shards.where("size > 0").select(*shard, "_source_quota", "size", "_draw", "_row").repartition(*shard)
    shards = dealt.groupBy(*shard, "_source_quota").agg(F.sum("size").alias("_shard_size"))
    shards = apportion(shards, ["_name", "_none"], "_shard_size", F.col("_source_quota"), ["_shard"])
    words = F.least(F.col("quota") * block_words, F.floor(F.col("_shard_size") * float(most)))
    rounds = F.floor(F.col("_words") / F.greatest("_shard_size", F.lit(1)))
    shards = shards.withColumn("_words", words).withColumn("_rounds", rounds)
    place = Window.partitionBy(*shard).orderBy("_draw", "_row").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("_words") - F.col("_rounds") * F.col("_shard_size") - F.col("_start")
    # The last document of the round that a shard doesn't finish.
    last = F.when((F.col("size") > 0) & (rest > 0), F.struct("_draw", "_row", F.least("size", rest).alias("words")))
    cuts = stored(
        dealt.withColumn("_start", F.coalesce(F.sum("size").over(place), F.lit(0)))
        .join(shards.drop("_source_quota"), shard)
        .groupBy(*shard, "_rounds")
        .agg(F.max(last).alias("_last")),
        "mix-shards",
    )
    draw, row = F.col("_last._draw"), F.col("_last._row")
    is_last = (F.col("_draw") == draw) & (F.col("_row") == row)
    earlier = (F.col("_draw") < draw) | ((F.col("_draw") == draw) & (F.col("_row") < row))
    in_rest = F.when(is_last, F.col("_last.words")).when(earlier, F.col("size")).otherwise(0)
    times = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_rounds")),
        lambda k: record(repeat=k, first_word=F.lit(0).cast("long"), end_word=F.when(k < F.col("_rounds"), F.col("size")).otherwise(in_rest)),
    )
    ranges = F.coalesce(F.filter(times, lambda t: t["end_word"] > 0), F.array())
    return in_shards.join(cuts, shard, "left").select(
        "doc_id", "source", "size", "source_size", "target", ranges.alias("ranges"), *keep
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id, size,
    source_size, target, taken, source``, one row per input row.  ``options``
    are those of ``select_words``."""
    taken = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end_word"] - r["first_word"])
    return select_words(docs, **options).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``doc_id, source, repeat, first_word, end_word, text``,
    one row for each time that a document is taken.  ``text`` is the document's
    up to the end of the last word taken, or all of it.  ``options`` are those
    of ``select_words``."""
    taken = select_words(docs, keep=["text"], **options).select("doc_id", "source", "size", "text", F.inline("ranges"))
    # Possessive, so that thousands of words don't exhaust the stack.
    start = F.concat(F.lit(rf"^(?:[\x20\x09-\x0D]*+{WORD}+){{"), F.col("end_word").cast("string"), F.lit("}+"))
    text = F.when(F.col("end_word") == F.col("size"), F.col("text")).otherwise(F.call_function("regexp_extract", "text", start, F.lit(0)))
    return taken.select("doc_id", "source", "repeat", "first_word", "end_word", text.alias("text"))
