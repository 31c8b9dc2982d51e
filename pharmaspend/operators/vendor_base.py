"""Choosing a small set of vendors that still gives every material enough sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.session import stored


def _needed(pairs: DataFrame, sources: int) -> DataFrame:
    """``material_name, need``: how many vendors each material must keep."""
    return pairs.groupBy("material_name").agg(F.least(F.count(F.lit(1)), F.lit(sources)).alias("need"))


def _greedy_vendors(pairs: DataFrame, sources: int) -> DataFrame:
    """The vendors that a greedy choice takes: again and again the one with the most materials still short.

    A vendor's count only falls when another vendor of one of its materials is taken.
    So every vendor that leads at all its short materials would be taken before any
    rival there, and one round can take all such vendors at once with the same result.
    """
    short = stored(pairs.join(_needed(pairs, sources), "material_name"))
    taken = None
    while not short.isEmpty():
        gains = short.groupBy("vendor_name").agg(F.count(F.lit(1)).alias("gain"))
        leads = (short.join(gains, "vendor_name").groupBy("material_name")
                 .agg(F.max(F.struct("gain", "vendor_name")).alias("first")).groupBy("first").count()
                 .where(F.col("count") == F.col("first.gain")).select("first.vendor_name"))
        leads = stored(leads)
        taken = leads if taken is None else taken.union(leads)
        served = short.join(leads, "vendor_name").groupBy("material_name").agg(F.count(F.lit(1)).alias("served"))
        short = stored(short.join(leads, "vendor_name", "left_anti").join(served, "material_name", "left")
                       .withColumn("need", F.col("need") - F.coalesce("served", F.lit(0))).where("need > 0").drop("served"))
    return pairs.select("vendor_name").limit(0) if taken is None else taken


def _without_spare(kept: DataFrame, need: DataFrame) -> DataFrame:
    """Vendor and material pairs after vendors that every material can do without have gone, some per round.

    A material gives up one vendor a round, so two spare vendors never leave it short together.
    """
    while True:
        sold = kept.groupBy("material_name").agg(F.count(F.lit(1)).alias("kept")).join(need, "material_name")
        spare = (kept.join(sold, "material_name").groupBy("vendor_name")
                 .agg(F.min(F.col("kept") > F.col("need")).alias("spare"), F.count(F.lit(1)).alias("materials")).where("spare"))
        leaving = stored(kept.join(spare, "vendor_name").groupBy("material_name")
                         .agg(F.min(F.struct("materials", "vendor_name")).alias("first")).groupBy("first").count()
                         .where(F.col("count") == F.col("first.materials")).select("first.vendor_name"))
        if leaving.isEmpty():
            return kept
        kept = stored(kept.join(leaving, "vendor_name", "left_anti"))


def vendor_sales(lines: DataFrame) -> DataFrame:
    """``vendor_name, material_name, lines`` of every pair that trades."""
    return (lines.dropna(subset=["vendor_name", "material_name"]).groupBy("vendor_name", "material_name")
            .agg(F.count(F.lit(1)).alias("lines")))


def kept_vendors(sales: DataFrame, sources: int = 2) -> DataFrame:
    """``vendor_name`` of a small set of vendors that leaves every material ``sources`` vendors, or all it has.

    The set is at most as large as the greedy one, and none of its vendors could go.
    ``sales`` is read many times; pass a stored table.
    """
    pairs = sales.select("vendor_name", "material_name")
    chosen = stored(pairs.join(_greedy_vendors(pairs, sources), "vendor_name", "left_semi"))
    return _without_spare(chosen, stored(_needed(pairs, sources))).select("vendor_name").distinct()


def vendor_base_plan(sales: DataFrame, kept: DataFrame) -> DataFrame:
    """Per material the kept vendors, the number of vendors so far, and the lines that would move to a kept one."""
    marked = sales.join(kept.withColumn("stays", F.lit(True)), "vendor_name", "left")
    return marked.groupBy("material_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("stays"), F.col("vendor_name")))).alias("kept_vendors"),
        F.count(F.lit(1)).alias("vendors_before"),
        F.sum(F.when(F.col("stays"), 0).otherwise(F.col("lines"))).alias("moved_lines"))


def surplus_vendors(sales: DataFrame, kept: DataFrame) -> DataFrame:
    """Vendors that the plan no longer needs, with the materials they sell and their lines."""
    return (sales.join(kept, "vendor_name", "left_anti").groupBy("vendor_name")
            .agg(F.count(F.lit(1)).alias("material_count"), F.sum("lines").alias("line_count")))
