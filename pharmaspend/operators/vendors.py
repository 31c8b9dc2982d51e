"""Vendor-level analyses: performance, rankings, ratings and portfolios.

All take purchase lines (see :func:`pharmaspend.sources.tables.purchase_lines`).
Per-vendor aggregates combine map-side, so a vendor holding a large share of the
lines costs one partial aggregate per task, not one hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.functions.columns import safe_pct
from pharmaspend.functions.ranking import average_ranks, rank_key, ranked, ranked_top_k
from pharmaspend.sources.tables import LINES_CTE_SQL


def _vendor_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("vendor_name").isNotNull())


def vendor_performance(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per vendor: lines, spend, mean amount and whole days since its latest priced line.

    ``days_since_last`` floors the elapsed time, so it is negative for a line
    priced after ``as_of``; it is null for a vendor with no dated line.
    """
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("po_amount").alias("total_spend"),
        F.avg("po_amount").alias("avg_amount"),
        F.max("price_ts").alias("_last_ts"))
    elapsed_us = F.timestamp_diff("MICROSECOND", F.col("_last_ts"), F.lit(as_of).cast("timestamp_ntz"))
    per_vendor = per_vendor.withColumn(
        "days_since_last", F.floor(elapsed_us / F.lit(86_400_000_000)).cast("bigint"))
    out = ranked(per_vendor, [rank_key("total_spend").desc(), F.asc("vendor_name")], "spend_rank")
    return out.select("vendor_name", "line_count", "total_spend", "avg_amount",
                      "days_since_last", "spend_rank")


VENDOR_PERFORMANCE_SQL = LINES_CTE_SQL + """
SELECT vendor_name, count(*) AS line_count, sum(po_amount) AS total_spend,
       avg(po_amount) AS avg_amount,
       floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(price_ts))) / 86400000000.0)::BIGINT AS days_since_last,
       row_number() OVER (ORDER BY round(sum(po_amount), 8) DESC, vendor_name)::INT AS spend_rank
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""


def top_vendors_by_price(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the highest mean unit price, ties by name."""
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.avg("unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("line_count"))
    return ranked_top_k(per_vendor, [rank_key("avg_unit_price").desc(), F.asc("vendor_name")], k,
                        "price_rank")


TOP_VENDORS_BY_PRICE_SQL = LINES_CTE_SQL + """
SELECT vendor_name, avg(unit_price) AS avg_unit_price, count(*) AS line_count,
       row_number() OVER (ORDER BY round(avg(unit_price), 8) DESC, vendor_name)::INT AS price_rank
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
ORDER BY price_rank LIMIT 10
"""


def top_vendors_by_spend(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the highest spend and their share of all spend.

    The share's denominator is the spend of every line, null vendors included.
    """
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("total_spend"))
    top = ranked_top_k(per_vendor, [rank_key("total_spend").desc(), F.asc("vendor_name")], k,
                       "spend_rank")
    total = lines.agg(F.sum("po_amount").alias("_all_spend"))
    return (top.crossJoin(F.broadcast(total))
            .withColumn("spend_share_pct", safe_pct(F.col("total_spend"), F.col("_all_spend")))
            .select("vendor_name", "line_count", "total_spend", "spend_rank", "spend_share_pct"))


TOP_VENDORS_BY_SPEND_SQL = LINES_CTE_SQL + """
, v AS (
  SELECT vendor_name, count(*) AS line_count, sum(po_amount) AS total_spend,
         row_number() OVER (ORDER BY round(sum(po_amount), 8) DESC, vendor_name)::INT AS spend_rank
  FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name)
SELECT vendor_name, line_count, total_spend, spend_rank,
       CASE WHEN (SELECT sum(po_amount) FROM lines) = 0 THEN NULL
            ELSE total_spend / (SELECT sum(po_amount) FROM lines) * 100 END AS spend_share_pct
FROM v WHERE spend_rank <= 10
"""


def top_vendors_by_orders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the most lines, ties by name."""
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"))
    return ranked_top_k(per_vendor, [F.desc("line_count"), F.asc("vendor_name")], k,
                        "order_rank")


TOP_VENDORS_BY_ORDERS_SQL = LINES_CTE_SQL + """
SELECT vendor_name, count(*) AS line_count,
       row_number() OVER (ORDER BY count(*) DESC, vendor_name)::INT AS order_rank
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
ORDER BY order_rank LIMIT 10
"""


def top_vendor_share(lines: DataFrame, k: int = 5) -> DataFrame:
    """Percentage of all spend going to the ``k`` largest vendors."""
    top = top_vendors_by_spend(lines, k).agg(F.sum("total_spend").alias("top_spend"))
    total = lines.agg(F.sum("po_amount").alias("total_spend"))
    return (top.crossJoin(total)
            .select(F.coalesce("top_spend", F.lit(0.0)).alias("top_spend"),
                    F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"))
            .withColumn("share_pct", safe_pct(F.col("top_spend"), F.col("total_spend"))))


TOP_VENDOR_SHARE_SQL = LINES_CTE_SQL + """
, v AS (
  SELECT vendor_name, sum(po_amount) AS s,
         row_number() OVER (ORDER BY round(sum(po_amount), 8) DESC, vendor_name) AS r
  FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name)
SELECT coalesce((SELECT sum(s) FROM v WHERE r <= 5), 0) AS top_spend,
       coalesce((SELECT sum(po_amount) FROM lines), 0) AS total_spend,
       CASE WHEN coalesce((SELECT sum(po_amount) FROM lines), 0) = 0 THEN NULL
            ELSE coalesce((SELECT sum(s) FROM v WHERE r <= 5), 0) / (SELECT sum(po_amount) FROM lines) * 100
       END AS share_pct
"""


def small_order_vendors(lines: DataFrame, q: float = 0.75) -> DataFrame:
    """Vendors with more than one line whose spend is strictly below the q-quantile of vendor spend.

    The quantile runs over one row per vendor, so the exact ``percentile``
    aggregate (linear interpolation at ``q * (n - 1)``) holds at most one value
    per vendor.
    """
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("total_spend"))
    threshold = per_vendor.agg(F.percentile("total_spend", q).alias("threshold"))
    return (per_vendor.crossJoin(F.broadcast(threshold))
            .where((F.col("line_count") > 1) & (F.col("total_spend") < F.col("threshold")))
            .select("vendor_name", "line_count", "total_spend", "threshold"))


SMALL_ORDER_VENDORS_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, count(*) AS line_count, sum(po_amount) AS total_spend
        FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name),
t AS (SELECT quantile_cont(total_spend, 0.75) AS threshold FROM v)
SELECT vendor_name, line_count, total_spend, threshold FROM v, t
WHERE line_count > 1 AND total_spend < threshold
"""


def vendor_material_matrix(lines: DataFrame) -> DataFrame:
    """Lines per (vendor, material) pair that trades, in long form; absent pairs mean 0.

    Long form scales with the pairs that occur; a pivot would need every
    material as a column and collects the column list on the driver.
    """
    return (lines.where(F.col("vendor_name").isNotNull() & F.col("material_name").isNotNull())
            .groupBy("vendor_name", "material_name")
            .agg(F.count(F.lit(1)).alias("line_count")))


VENDOR_MATERIAL_MATRIX_SQL = LINES_CTE_SQL + """
SELECT vendor_name, material_name, count(*) AS line_count FROM lines
WHERE vendor_name IS NOT NULL AND material_name IS NOT NULL
GROUP BY vendor_name, material_name
"""


def vendor_material_pivot(lines: DataFrame, materials: list[str]) -> DataFrame:
    """Wide cross-tab for a chosen, bounded list of materials; missing cells are 0."""
    return (vendor_material_matrix(lines)
            .groupBy("vendor_name").pivot("material_name", materials)
            .agg(F.first("line_count")).fillna(0))


def relationship_summary(lines: DataFrame) -> DataFrame:
    """Distinct vendors, materials and trading pairs."""
    pairs = vendor_material_matrix(lines)
    return pairs.agg(
        F.count_distinct("vendor_name").alias("vendor_count"),
        F.count_distinct("material_name").alias("material_count"),
        F.count(F.lit(1)).alias("pair_count"))


RELATIONSHIP_SUMMARY_SQL = LINES_CTE_SQL + """
SELECT count(DISTINCT vendor_name) AS vendor_count, count(DISTINCT material_name) AS material_count,
       count(DISTINCT (vendor_name, material_name)) AS pair_count
FROM lines WHERE vendor_name IS NOT NULL AND material_name IS NOT NULL
"""


def vendor_rating(lines: DataFrame) -> DataFrame:
    """Rate vendors 0-5 by the average-rank percentile of their mean line amount.

    ``vendor_rating = avg_rank / vendors * 5``; means 1, 2, 2, 3 rate 1.25,
    3.125, 3.125 and 5.
    """
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg("po_amount").alias("mean_amount"))
    n = per_vendor.agg(F.count(F.lit(1)).alias("_vendors"))
    return (average_ranks(per_vendor, "mean_amount", "avg_rank")
            .crossJoin(F.broadcast(n))
            .withColumn("vendor_rating", F.col("avg_rank") / F.col("_vendors") * 5.0)
            .select("vendor_name", "line_count", "mean_amount", "avg_rank", "vendor_rating"))


VENDOR_RATING_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, count(*) AS line_count, avg(po_amount) AS mean_amount
        FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name),
r AS (SELECT *, (rank() OVER (ORDER BY round(mean_amount, 8))
                 + (count(*) OVER (PARTITION BY round(mean_amount, 8)) - 1) / 2.0)::DOUBLE AS avg_rank FROM v)
SELECT vendor_name, line_count, mean_amount, avg_rank,
       avg_rank / (SELECT count(*) FROM v) * 5 AS vendor_rating FROM r
"""


def vendor_portfolio(lines: DataFrame) -> DataFrame:
    """Per vendor: distinct materials, lines and spend."""
    return _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count_distinct("material_name").alias("material_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("po_amount").alias("spend"))


VENDOR_PORTFOLIO_SQL = LINES_CTE_SQL + """
SELECT vendor_name, count(DISTINCT material_name) AS material_count, count(*) AS line_count,
       sum(po_amount) AS spend
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""


def consolidation_candidates(lines: DataFrame, q: float = 0.5) -> DataFrame:
    """Vendors with more than one line and spend strictly below the q-quantile of vendor spend."""
    portfolio = vendor_portfolio(lines)
    threshold = portfolio.agg(F.percentile("spend", q).alias("threshold"))
    kept = (portfolio.crossJoin(F.broadcast(threshold))
            .where((F.col("line_count") > 1) & (F.col("spend") < F.col("threshold"))))
    out = ranked(kept, [F.desc("line_count"), F.asc("vendor_name")], "line_rank")
    return out.select("vendor_name", "material_count", "line_count", "spend", "threshold",
                      "line_rank")


CONSOLIDATION_CANDIDATES_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, count(DISTINCT material_name) AS material_count, count(*) AS line_count,
               sum(po_amount) AS spend FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name),
t AS (SELECT quantile_cont(spend, 0.5) AS threshold FROM v)
SELECT vendor_name, material_count, line_count, spend, threshold,
       row_number() OVER (ORDER BY line_count DESC, vendor_name)::INT AS line_rank
FROM v, t WHERE line_count > 1 AND spend < threshold
"""


def vendor_deviation(lines: DataFrame) -> DataFrame:
    """Per vendor: mean signed and mean absolute deviation from benchmark."""
    per_vendor = _vendor_lines(lines).groupBy("vendor_name").agg(
        F.avg("price_deviation_pct").alias("avg_deviation_pct"),
        F.avg(F.abs("price_deviation_pct")).alias("avg_abs_deviation_pct"),
        F.count(F.lit(1)).alias("line_count"))
    return ranked(per_vendor, [rank_key("avg_abs_deviation_pct").desc(), F.asc("vendor_name")],
                  "abs_rank")


VENDOR_DEVIATION_SQL = LINES_CTE_SQL + """
SELECT vendor_name, avg(price_deviation_pct) AS avg_deviation_pct,
       avg(abs(price_deviation_pct)) AS avg_abs_deviation_pct, count(*) AS line_count,
       row_number() OVER (ORDER BY round(avg(abs(price_deviation_pct)), 8) DESC, vendor_name)::INT AS abs_rank
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""


def vendor_po_stats(lines: DataFrame) -> DataFrame:
    """Per vendor: mean and sample standard deviation of the line amount."""
    return _vendor_lines(lines).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("po_amount").alias("avg_amount"),
        F.stddev_samp("po_amount").alias("amount_std"))


VENDOR_PO_STATS_SQL = LINES_CTE_SQL + """
SELECT vendor_name, count(*) AS line_count, avg(po_amount) AS avg_amount,
       stddev_samp(po_amount) AS amount_std
FROM lines WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""


def cheapest_gmp_vendors(lines: DataFrame) -> DataFrame:
    """GMP-compliant vendors by mean unit price over their ``Yes`` lines, cheapest first."""
    per_vendor = (_vendor_lines(lines).where(F.col("gmp_compliance") == "Yes")
                  .groupBy("vendor_name").agg(F.avg("unit_price").alias("avg_unit_price"),
                                              F.count(F.lit(1)).alias("line_count")))
    return ranked(per_vendor, [rank_key("avg_unit_price").asc(), F.asc("vendor_name")], "price_rank")


CHEAPEST_GMP_VENDORS_SQL = LINES_CTE_SQL + """
SELECT vendor_name, avg(unit_price) AS avg_unit_price, count(*) AS line_count,
       row_number() OVER (ORDER BY round(avg(unit_price), 8), vendor_name)::INT AS price_rank
FROM lines WHERE vendor_name IS NOT NULL AND gmp_compliance = 'Yes' GROUP BY vendor_name
"""
