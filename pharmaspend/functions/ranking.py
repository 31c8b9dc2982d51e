"""Distributed ranking: gapless positions, top-k with ranks and exact quantiles.

A global ``row_number()`` window moves every row into one task. The helpers here
instead range-partition the rows on the sort key, number rows inside each
partition, and add the sizes of the partitions before it. The only data that
meets in one place is one row per partition, so the work scales with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.session import checkpoint_dir

# Computed doubles are compared at this many decimals when ranking, so values that
# are equal in exact arithmetic tie, whatever order the partial sums were added in.
RANK_DECIMALS = 8


def rank_key(c: str | Column) -> Column:
    """A ranking key for a computed double: rounded so float noise cannot break ties."""
    return F.round(F.col(c) if isinstance(c, str) else c, RANK_DECIMALS)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n, the row's position in ``order`` over the whole frame.

    ``order`` should be total (end it with a unique key) when positions of tied
    rows matter. Range bounds come from a sample whose rows depend on shuffle
    arrival order, so the tagged rows are written once to the reliable
    checkpoint folder: partition sizes and row tags then come from the same
    copy, and a lost executor re-reads it instead of re-sampling. The offsets
    table has one row per partition, which bounds what is broadcast.
    """
    n = _partitions(df, partitions)
    checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rk_part", F.spark_partition_id())
              .withColumn("_rk_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_rk_part").agg(
        F.count(F.lit(1)).alias("_rk_size"), F.min("_rk_mono").alias("_rk_first"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rk_part", "_rk_first",
        F.coalesce(F.sum("_rk_size").over(before), F.lit(0)).alias("_rk_offset"))
    return (tagged.join(F.broadcast(offsets), "_rk_part")
            .withColumn(name, F.col("_rk_offset") + F.col("_rk_mono") - F.col("_rk_first") + 1)
            .drop("_rk_part", "_rk_mono", "_rk_first", "_rk_offset"))


def ranked(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Every row with an int rank 1..n in ``order`` (a total order)."""
    return with_positions(df, order, name).withColumn(name, F.col(name).cast("int"))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows, so
    only k rows per task are shuffled; the numbering window sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def exact_quantiles(df: DataFrame, values: dict[str, Column], q: float) -> DataFrame:
    """One row: the exact ``q``-quantile of each named value, with linear interpolation.

    Position ``q * (n - 1)`` in ascending order, as pandas and DuckDB's
    ``quantile_cont`` define it. All values are counted in one pass, and equal ones
    combine before they are shuffled, however many there are. The different values are
    then dealt out in order. Only the ranges that hold a wanted position are looked
    into; which ones those are follows from one row per range. Null without values.
    """
    checkpoint_dir(df.sparkSession)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), value.cast("double").alias("value"))
                               for name, value in values.items()]))
    counts = (df.select(each.alias("one")).select("one.*").where("value is not null")
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("times")))
    dealt = (counts.repartitionByRange(_partitions(df, None), "name", "value")
             .withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    by_name = Window.partitionBy("name")
    before = F.sum("size").over(by_name.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (dealt.groupBy("name", "range").agg(F.sum("times").alias("size"))
              .select("name", "range", "size", F.coalesce(before, F.lit(0)).alias("before"),
                      (F.lit(float(q)) * (F.sum("size").over(by_name) - 1)).alias("at")))
    holds = lambda first, last: (first <= F.ceil("at")) & (last > F.floor("at"))  # positions from 0
    wanted = F.broadcast(ranges.where(holds(F.col("before"), F.col("before") + F.col("size"))))
    upto = F.col("before") + F.sum("times").over(Window.partitionBy("name", "range").orderBy("value"))
    picked = (dealt.join(wanted, ["name", "range"]).withColumn("upto", upto)
              .where(holds(F.col("upto") - F.col("times"), F.col("upto")))
              .groupBy("name", "at").agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .withColumn("quantile", F.col("low") + (F.col("high") - F.col("low")) * (F.col("at") - F.floor("at"))))
    return picked.agg(*[F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in values])


def average_ranks(df: DataFrame, value: str, name: str = "avg_rank") -> DataFrame:
    """Rank rows by ``value`` ascending; tied rows share the mean of the ranks they span.

    This is pandas' ``rank(method='average')``: for values 1, 2, 2, 3 the ranks
    are 1, 2.5, 2.5, 4. Computed from gapless positions, then one aggregate per
    distinct value, so no window holds the whole frame.
    """
    keyed = df.withColumn("_ar_key", rank_key(value))
    numbered = with_positions(keyed.select("_ar_key"), [F.col("_ar_key").asc()], "_ar_pos")
    per_value = numbered.groupBy("_ar_key").agg(
        (F.min("_ar_pos") + (F.count(F.lit(1)) - 1) / 2.0).alias(name))
    return keyed.join(per_value, "_ar_key", "left").drop("_ar_key")
