"""Mixing sources to target weights with equal blocks of words.

Every source gets a target share of all words. Sainte-Lague apportionment turns
the targets into whole blocks: blocks go one by one to the source with the
highest quotient ``target / (2 * blocks so far + 1)``. A source's blocks are then
spread over its shards in proportion to their words, and each shard fills its
quota in seeded order, so reruns agree and no task sees more than one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.llm.text import WORDS, broadcast_if_small, checkpointed, whole_text

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    all words. No target exceeds ``max_repeats`` times its source; the excess
    goes to the others by weight. That is one water level: a source gets
    ``level * weight``, or its limit where that is lower. In order of limit per
    weight, the level is set by the first source that stays under its limit.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (sources
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("cap", F.lit(max_repeats) * F.col("source_size")))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12), F.col("level"))
    return (levels.withColumn("level", F.max(fits).over(everyone))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def apportioned(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``: the whole blocks of each source by highest quotients.

    With ``n`` sources and ``t`` blocks, the last block's quotient lies within a
    factor ``1 +- n/t`` of one block, so only seats near that line are ranked:
    a few rows per source. All seats above the line are given without a look.
    """
    everyone = Window.partitionBy(F.lit(1))
    near = (targets.withColumn("share", F.col("target") / block_words)
            .withColumn("n", F.count(F.lit(1)).over(everyone))
            .withColumn("total", F.round(F.sum("share").over(everyone)))
            .withColumn("sure", F.floor(F.col("share") / (1 + F.col("n") / F.greatest("total", F.lit(1))) + 0.5))
            .withColumn("reach", F.when(F.col("total") >= 2 * F.col("n"),
                                        F.ceil(4 * F.col("share") * F.col("n") / F.col("total")) + 2)
                        .otherwise(F.ceil("share") + F.col("n")))
            .withColumn("open", F.col("total") - F.sum("sure").over(everyone)))
    seats = near.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("sure") + F.col("reach"))))
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    ranked = seats.withColumn("rank", F.row_number().over(
        Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "seat")))
    given = F.sum((F.col("rank") <= F.col("open")).cast("bigint"))
    return (ranked.groupBy("source", "source_size", "target", "sure").agg(given.alias("won"))
            .select("source", "source_size", "target", (F.col("sure") + F.col("won")).alias("blocks")))


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    match = F.lit(True)
    for name in names:
        match = match & left[name].eqNullSafe(right[name])
    return match


def source_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               block_words: int = 32, shard_words: int = 4_000_000, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id``, ``size``, ``source_size``, ``target`` and ``taken``; one row
    per input row. Null texts have size 0 and null sources form a source of their
    own. A shard whose quota exceeds its words is taken whole as often as that
    fits, then in seeded order up to the quota; the document at that border is
    taken in part. Rows repeated under one identifier share the border.
    """
    sized = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORDS)).cast("bigint").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = broadcast_if_small(checkpointed(apportioned(source_targets(totals), block_words)))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    placed = (sized.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), shards))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "id")))
    cuts = broadcast_if_small(checkpointed(_cuts(placed, block_words)))
    taken = (F.col("passes") * F.col("size")
             + F.when(F.col("place") < F.col("cut"), F.col("size"))
             .when(F.col("place") == F.col("cut"), F.floor(F.col("rest") * F.col("size") / F.col("at_cut")))
             .otherwise(0))
    return (placed.join(cuts.withColumnsRenamed({"source": "of", "shard": "in"}),
                        F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")))
            .select("id", "size", "source_size", "target", taken.cast("bigint").alias("taken")))


def _cuts(placed: DataFrame, block_words: int) -> DataFrame:
    """Per shard: whole passes over it, and where in seeded order the last pass ends.

    ``cut`` is the place of the document at the border, which gives ``rest`` of
    its ``at_cut`` words. Without a border the last pass takes nothing.
    """
    places = placed.groupBy("source", "shard", "place").agg(
        F.sum("size").alias("words"), F.first("blocks").alias("blocks"), F.first("source_size").alias("source_size"))
    shards = places.groupBy("source", "shard").agg(
        F.sum("words").alias("shard_size"), F.first("blocks").alias("blocks"), F.first("source_size").alias("source_size"))
    upto = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard"))
    due = lambda words: F.round(F.col("blocks") * words / F.greatest("source_size", F.lit(1)))
    quotas = shards.select(
        F.col("source").alias("of"), F.col("shard").alias("in"), "shard_size",
        F.least(F.lit(block_words) * (due(upto) - due(upto - F.col("shard_size"))),
                F.lit(MAX_REPEATS) * F.col("shard_size")).cast("bigint").alias("quota"))
    in_turn = Window.partitionBy("source", "shard").orderBy("place")
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rows = (places.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")))
            .withColumn("passes", passes)
            .withColumn("left", F.col("quota") - F.col("passes") * F.col("shard_size"))
            .withColumn("upto", F.sum("words").over(in_turn)))
    border = (F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left"))
    at = lambda value: F.max(F.when(border, value))
    return rows.groupBy("source", "shard").agg(
        F.first("passes").alias("passes"), at(F.col("place")).alias("cut"), at(F.col("words")).alias("at_cut"),
        at(F.col("left") - F.col("upto") + F.col("words")).alias("rest"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it.

    Documents stay whole: one that is taken in part appears if at least half of
    it is taken. Documents without words appear once.
    """
    mix = source_mix(docs, id_col, **options).dropDuplicates(["id"])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    wanted = mix.select("id", copies.alias("copies")).where(F.col("copies") > 0)
    row = docs.select(F.struct("*").alias("row"))
    return (row.join(wanted, F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
