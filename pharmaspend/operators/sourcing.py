"""Material-level sourcing analyses: price trends, vendor comparison, alternatives and risk.

Work happens on aggregates: one row per (material, vendor) pair or per material
is computed map-side first, and every later join or window runs over those
pair rows, never over the purchase lines themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.functions.columns import month_text, safe_pct
from pharmaspend.functions.ranking import rank_key, ranked, ranked_top_k
from pharmaspend.sources.tables import LINES_CTE_SQL


def _pair_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("material_name").isNotNull() & F.col("vendor_name").isNotNull())


def _material_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("material_name").isNotNull())


def material_price_trend(lines: DataFrame) -> DataFrame:
    """Mean unit price per material and ``yyyy-MM`` month; months without lines are absent."""
    dated = _material_lines(lines).where(F.col("price_ts").isNotNull())
    return dated.groupBy("material_name", month_text("price_ts").alias("month")).agg(
        F.avg("unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("line_count"))


MATERIAL_PRICE_TREND_SQL = LINES_CTE_SQL + """
SELECT material_name, strftime(price_ts, '%Y-%m') AS month, avg(unit_price) AS avg_unit_price,
       count(*) AS line_count
FROM lines WHERE material_name IS NOT NULL AND price_ts IS NOT NULL GROUP BY 1, 2
"""


def pair_stats(lines: DataFrame) -> DataFrame:
    """One row per trading (material, vendor) pair with price, count, quantity and spend figures."""
    return _pair_lines(lines).groupBy("material_name", "vendor_name").agg(
        F.avg("unit_price").alias("avg_unit_price"),
        F.stddev_samp("unit_price").alias("price_std"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("po_amount").alias("spend"),
        F.sum("quantity_ordered").alias("total_quantity"),
        F.avg("quantity_ordered").alias("avg_quantity"))


def _rank_in_material(pairs: DataFrame, name: str) -> DataFrame:
    # One material's rows are its vendors: a window per material is bounded by the vendor count.
    w = Window.partitionBy("material_name").orderBy(rank_key("avg_unit_price").asc(), F.asc("vendor_name"))
    return pairs.withColumn(name, F.row_number().over(w))


def material_vendor_stats(lines: DataFrame) -> DataFrame:
    """Per pair: mean price, sample deviation, lines and spend; vendors ranked cheapest first."""
    return _rank_in_material(pair_stats(lines), "price_rank").select(
        "material_name", "vendor_name", "avg_unit_price", "price_std", "line_count", "spend",
        "price_rank")


MATERIAL_VENDOR_STATS_SQL = LINES_CTE_SQL + """
SELECT material_name, vendor_name, avg(unit_price) AS avg_unit_price,
       stddev_samp(unit_price) AS price_std, count(*) AS line_count, sum(po_amount) AS spend,
       row_number() OVER (PARTITION BY material_name ORDER BY round(avg(unit_price), 8), vendor_name)::INT AS price_rank
FROM lines WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2
"""


def pair_history_summary(lines: DataFrame) -> DataFrame:
    """Per pair: mean, lowest and highest unit price, lines and spend."""
    return pair_stats(lines).select("material_name", "vendor_name", "avg_unit_price",
                                    "min_unit_price", "max_unit_price", "line_count", "spend")


PAIR_HISTORY_SUMMARY_SQL = LINES_CTE_SQL + """
SELECT material_name, vendor_name, avg(unit_price) AS avg_unit_price, min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price, count(*) AS line_count, sum(po_amount) AS spend
FROM lines WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2
"""


def market_comparison(lines: DataFrame) -> DataFrame:
    """Per pair: mean unit price, lines and spend, to set a vendor beside its market."""
    return pair_stats(lines).select("material_name", "vendor_name", "avg_unit_price",
                                    "line_count", "spend")


MARKET_COMPARISON_SQL = LINES_CTE_SQL + """
SELECT material_name, vendor_name, avg(unit_price) AS avg_unit_price, count(*) AS line_count,
       sum(po_amount) AS spend
FROM lines WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2
"""


def vendor_current_price(lines: DataFrame) -> DataFrame:
    """A vendor's current price: its mean unit price over all its lines, whatever the material."""
    return lines.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(
        F.avg("unit_price").alias("current_price"))


def negotiation_targets(lines: DataFrame, cut: float = 0.10) -> DataFrame:
    """For each pair, the vendor's current price and a target ``cut`` below it."""
    pairs = _pair_lines(lines).select("material_name", "vendor_name").distinct()
    return (pairs.join(vendor_current_price(lines), "vendor_name")
            .select("material_name", "vendor_name", "current_price",
                    (F.col("current_price") * (1.0 - cut)).alias("target_price")))


NEGOTIATION_TARGETS_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, avg(unit_price) AS current_price FROM lines
        WHERE vendor_name IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT material_name, vendor_name FROM lines
      WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL)
SELECT material_name, vendor_name, current_price, current_price * (1 - 0.10) AS target_price
FROM p JOIN v USING (vendor_name)
"""


def alternative_vendors(lines: DataFrame) -> DataFrame:
    """For each pair, every other vendor of the same material, cheapest first.

    The output has one row per ordered pair of vendors sharing a material, so its
    size is the sum over materials of ``v * (v - 1)``. The rank of an alternative
    comes from its rank among all the material's vendors, minus one if the vendor
    itself ranks before it, so no window runs over the joined pairs.
    """
    ranked_pairs = _rank_in_material(pair_stats(lines), "_mat_rank").select(
        "material_name", "vendor_name", "avg_unit_price", "line_count", "spend", "_mat_rank")
    own = ranked_pairs.select("material_name", "vendor_name", F.col("_mat_rank").alias("_own_rank"))
    alt = ranked_pairs.select(
        "material_name", F.col("vendor_name").alias("alt_vendor"),
        F.col("avg_unit_price").alias("alt_avg_price"), F.col("line_count").alias("alt_line_count"),
        F.col("spend").alias("alt_spend"), F.col("_mat_rank").alias("_alt_rank"))
    joined = own.join(alt, "material_name").where(F.col("vendor_name") != F.col("alt_vendor"))
    rank = F.col("_alt_rank") - F.when(F.col("_own_rank") < F.col("_alt_rank"), 1).otherwise(0)
    return joined.select("material_name", "vendor_name", "alt_vendor", "alt_avg_price",
                         "alt_line_count", "alt_spend", rank.cast("int").alias("alt_rank"))


ALTERNATIVE_VENDORS_SQL = LINES_CTE_SQL + """
, p AS (SELECT material_name, vendor_name, avg(unit_price) AS avg_unit_price, count(*) AS line_count,
               sum(po_amount) AS spend FROM lines
        WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2)
SELECT a.material_name, a.vendor_name, b.vendor_name AS alt_vendor, b.avg_unit_price AS alt_avg_price,
       b.line_count AS alt_line_count, b.spend AS alt_spend,
       row_number() OVER (PARTITION BY a.material_name, a.vendor_name
                          ORDER BY round(b.avg_unit_price, 8), b.vendor_name)::INT AS alt_rank
FROM p a JOIN p b ON a.material_name = b.material_name AND a.vendor_name <> b.vendor_name
"""


def best_alternative(lines: DataFrame) -> DataFrame:
    """For each pair, the cheapest other vendor of the material and the saving per unit.

    Only the two cheapest vendors of each material are kept (a per-material top-2
    that Spark limits before the shuffle); the best alternative of any vendor is
    one of them. This avoids the all-pairs join.
    """
    pairs = _rank_in_material(pair_stats(lines), "_r")
    top2 = pairs.where(F.col("_r") <= 2).groupBy("material_name").agg(
        F.max(F.when(F.col("_r") == 1, F.col("vendor_name"))).alias("_v1"),
        F.max(F.when(F.col("_r") == 1, F.col("avg_unit_price"))).alias("_p1"),
        F.max(F.when(F.col("_r") == 2, F.col("vendor_name"))).alias("_v2"),
        F.max(F.when(F.col("_r") == 2, F.col("avg_unit_price"))).alias("_p2"))
    first_is_self = F.col("_v1") == F.col("vendor_name")
    out = (pairs.select("material_name", "vendor_name").join(top2, "material_name")
           .withColumn("best_vendor", F.when(first_is_self, F.col("_v2")).otherwise(F.col("_v1")))
           .withColumn("best_price", F.when(first_is_self, F.col("_p2")).otherwise(F.col("_p1")))
           .join(vendor_current_price(lines), "vendor_name"))
    saving = F.col("current_price") - F.col("best_price")
    return out.select("material_name", "vendor_name", "best_vendor", "best_price", "current_price",
                      F.when(saving > 0, saving).alias("saving_per_unit"))


BEST_ALTERNATIVE_SQL = LINES_CTE_SQL + """
, p AS (SELECT material_name, vendor_name, avg(unit_price) AS avg_unit_price FROM lines
        WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2),
v AS (SELECT vendor_name, avg(unit_price) AS current_price FROM lines
      WHERE vendor_name IS NOT NULL GROUP BY 1),
b AS (SELECT a.material_name, a.vendor_name, o.vendor_name AS best_vendor, o.avg_unit_price AS best_price,
             row_number() OVER (PARTITION BY a.material_name, a.vendor_name
                                ORDER BY round(o.avg_unit_price, 8), o.vendor_name) AS r
      FROM p a JOIN p o ON a.material_name = o.material_name AND a.vendor_name <> o.vendor_name)
SELECT p.material_name, p.vendor_name, b.best_vendor, b.best_price, v.current_price,
       CASE WHEN v.current_price - b.best_price > 0 THEN v.current_price - b.best_price END AS saving_per_unit
FROM p LEFT JOIN b ON p.material_name = b.material_name AND p.vendor_name = b.vendor_name AND b.r = 1
JOIN v ON p.vendor_name = v.vendor_name
"""


def benchmark_gaps(lines: DataFrame, k: int = 10) -> DataFrame:
    """Materials whose mean price sits furthest above their mean benchmark (ratio of means), top k."""
    per_material = _material_lines(lines).groupBy("material_name").agg(
        F.avg("unit_price").alias("avg_unit_price"),
        F.stddev_samp("unit_price").alias("price_std"),
        F.avg("benchmark_price").alias("avg_benchmark"),
        F.count_distinct("vendor_name").alias("vendor_count"),
        F.count(F.lit(1)).alias("line_count"))
    per_material = per_material.withColumn(
        "gap_pct", safe_pct(F.col("avg_unit_price") - F.col("avg_benchmark"), F.col("avg_benchmark")))
    return ranked_top_k(per_material, [rank_key("gap_pct").desc_nulls_last(), F.asc("material_name")], k,
                        "gap_rank")


BENCHMARK_GAPS_SQL = LINES_CTE_SQL + """
SELECT * FROM (
  SELECT material_name, avg(unit_price) AS avg_unit_price, stddev_samp(unit_price) AS price_std,
         avg(benchmark_price) AS avg_benchmark, count(DISTINCT vendor_name) AS vendor_count,
         count(*) AS line_count,
         CASE WHEN avg(benchmark_price) = 0 THEN NULL
              ELSE (avg(unit_price) - avg(benchmark_price)) / avg(benchmark_price) * 100 END AS gap_pct,
         row_number() OVER (ORDER BY CASE WHEN avg(benchmark_price) = 0 THEN NULL
              ELSE round((avg(unit_price) - avg(benchmark_price)) / avg(benchmark_price) * 100, 8) END DESC NULLS LAST,
              material_name)::INT AS gap_rank
  FROM lines WHERE material_name IS NOT NULL GROUP BY 1) WHERE gap_rank <= 10
"""


def supply_risk(lines: DataFrame) -> DataFrame:
    """Per material: distinct vendors (may be 0), lines and spend."""
    return _material_lines(lines).groupBy("material_name").agg(
        F.count_distinct("vendor_name").alias("vendor_count"),
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("spend"))


SUPPLY_RISK_SQL = LINES_CTE_SQL + """
SELECT material_name, count(DISTINCT vendor_name) AS vendor_count, count(*) AS line_count,
       sum(po_amount) AS spend FROM lines WHERE material_name IS NOT NULL GROUP BY 1
"""


def high_risk_materials(lines: DataFrame, max_vendors: int = 2) -> DataFrame:
    """Materials with at most ``max_vendors`` vendors and spend above the median material's."""
    risk = supply_risk(lines)
    median = risk.agg(F.percentile("spend", 0.5).alias("median_spend"))
    return (risk.crossJoin(F.broadcast(median))
            .where((F.col("vendor_count") <= max_vendors) & (F.col("spend") > F.col("median_spend")))
            .select("material_name", "vendor_count", "line_count", "spend", "median_spend"))


HIGH_RISK_MATERIALS_SQL = LINES_CTE_SQL + """
, r AS (SELECT material_name, count(DISTINCT vendor_name) AS vendor_count, count(*) AS line_count,
               sum(po_amount) AS spend FROM lines WHERE material_name IS NOT NULL GROUP BY 1),
m AS (SELECT quantile_cont(spend, 0.5) AS median_spend FROM r)
SELECT material_name, vendor_count, line_count, spend, median_spend FROM r, m
WHERE vendor_count <= 2 AND spend > median_spend
"""


def order_optimization(lines: DataFrame) -> DataFrame:
    """Per pair: quantities, prices, spend and the saving had every line cost the lowest price.

    ``savings = (avg - min) * total quantity``, never negative. Pairs with more
    than three lines are told to consolidate, the rest to negotiate.
    """
    pairs = pair_stats(lines)
    savings = F.greatest(F.lit(0.0), (F.col("avg_unit_price") - F.col("min_unit_price"))
                         * F.col("total_quantity"))
    rec = F.when(F.col("line_count") > 3, "Consolidate orders").otherwise("Negotiate better price")
    return pairs.select("material_name", "vendor_name", "total_quantity", "line_count",
                        "avg_quantity", "avg_unit_price", "min_unit_price", "spend",
                        savings.alias("savings"), rec.alias("recommendation"))


ORDER_OPTIMIZATION_SQL = LINES_CTE_SQL + """
SELECT material_name, vendor_name, sum(quantity_ordered) AS total_quantity, count(*) AS line_count,
       avg(quantity_ordered) AS avg_quantity, avg(unit_price) AS avg_unit_price,
       min(unit_price) AS min_unit_price, sum(po_amount) AS spend,
       greatest(0, (avg(unit_price) - min(unit_price)) * sum(quantity_ordered)) AS savings,
       CASE WHEN count(*) > 3 THEN 'Consolidate orders' ELSE 'Negotiate better price' END AS recommendation
FROM lines WHERE material_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2
"""


def top_savings(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest order-optimization savings."""
    return ranked_top_k(order_optimization(lines),
                        [rank_key("savings").desc(), F.asc("material_name"), F.asc("vendor_name")], k,
                        "savings_rank")


TOP_SAVINGS_SQL = "SELECT * FROM (SELECT *, row_number() OVER (ORDER BY round(savings, 8) DESC, material_name, vendor_name)::INT AS savings_rank FROM (" + ORDER_OPTIMIZATION_SQL + ")) WHERE savings_rank <= 10"


def recent_transactions(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest lines of every (material type, vendor).

    ``row_number() <= k`` over a partitioned window is planned with a partial
    window-group limit before the shuffle, so a hot vendor sends only k rows per
    task.
    """
    keyed = lines.where(F.col("material_type").isNotNull() & F.col("vendor_name").isNotNull())
    w = Window.partitionBy("material_type", "vendor_name").orderBy(
        F.desc_nulls_last("price_ts"), F.asc("record_id"))
    return (keyed.withColumn("recent_rank", F.row_number().over(w))
            .where(F.col("recent_rank") <= k)
            .select("material_type", "vendor_name", "record_id", "material_name", "unit_price",
                    "quantity_ordered", "price_ts", "price_deviation_pct", "recent_rank"))


RECENT_TRANSACTIONS_SQL = LINES_CTE_SQL + """
SELECT material_type, vendor_name, record_id, material_name, unit_price, quantity_ordered, price_ts,
       price_deviation_pct, recent_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY material_type, vendor_name
                               ORDER BY price_ts DESC NULLS LAST, record_id)::INT AS recent_rank
  FROM lines WHERE material_type IS NOT NULL AND vendor_name IS NOT NULL) WHERE recent_rank <= 5
"""


def price_history(lines: DataFrame, vendor: str, material: str) -> DataFrame:
    """One vendor's prices for one material in time order (undated lines last)."""
    kept = lines.where((F.col("vendor_name") == vendor) & (F.col("material_name") == material))
    out = ranked(kept.select("record_id", "price_ts", "unit_price", "quantity_ordered", "po_amount"),
                 [F.asc_nulls_last("price_ts"), F.asc("record_id")], "seq")
    return out


PRICE_HISTORY_SQL = LINES_CTE_SQL + """
SELECT record_id, price_ts, unit_price, quantity_ordered, po_amount,
       row_number() OVER (ORDER BY price_ts NULLS LAST, record_id)::INT AS seq
FROM lines WHERE vendor_name = '{vendor}' AND material_name = '{material}'
"""


def most_expensive_materials(lines: DataFrame, k: int = 10) -> DataFrame:
    """Materials by their highest unit price, with the vendor of that line (ties: lowest record_id)."""
    best = _material_lines(lines).groupBy("material_name").agg(F.min(F.struct(
        (-F.col("unit_price")).alias("neg"), F.col("record_id").alias("rid"),
        F.col("vendor_name").alias("v"))).alias("_b"))
    per_material = best.select("material_name", (-F.col("_b.neg")).alias("max_unit_price"),
                               F.col("_b.v").alias("vendor_name"))
    return ranked_top_k(per_material, [F.desc("max_unit_price"), F.asc("material_name")], k,
                        "price_rank")


MOST_EXPENSIVE_MATERIALS_SQL = LINES_CTE_SQL + """
SELECT material_name, max_unit_price, vendor_name, price_rank FROM (
  SELECT material_name, max(unit_price) AS max_unit_price, arg_min(vendor_name, (-unit_price, record_id)) AS vendor_name,
         row_number() OVER (ORDER BY max(unit_price) DESC, material_name)::INT AS price_rank
  FROM lines WHERE material_name IS NOT NULL GROUP BY 1) WHERE price_rank <= 10
"""


def price_increases(lines: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Per material, last minus first unit price within the ``months`` before ``as_of``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_ym_interval(months=F.lit(months))
    kept = _material_lines(lines).where((F.col("price_ts") >= start) & (F.col("price_ts") <= end))
    key = F.struct(F.col("price_ts").alias("t"), F.col("record_id").alias("r"),
                   F.col("unit_price").alias("p"))
    per_material = kept.groupBy("material_name").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("line_count"))
    out = per_material.select(
        "material_name", F.col("_first.p").alias("first_price"), F.col("_last.p").alias("last_price"),
        (F.col("_last.p") - F.col("_first.p")).alias("increase"), "line_count")
    return ranked(out, [rank_key("increase").desc(), F.asc("material_name")], "increase_rank")


PRICE_INCREASES_SQL = LINES_CTE_SQL + """
SELECT material_name, first_price, last_price, last_price - first_price AS increase, line_count,
       row_number() OVER (ORDER BY round(last_price - first_price, 8) DESC, material_name)::INT AS increase_rank
FROM (SELECT material_name, arg_min(unit_price, (price_ts, record_id)) AS first_price,
             arg_max(unit_price, (price_ts, record_id)) AS last_price, count(*) AS line_count
      FROM lines WHERE material_name IS NOT NULL
        AND price_ts >= TIMESTAMP '{as_of}' - INTERVAL {months} MONTH AND price_ts <= TIMESTAMP '{as_of}'
      GROUP BY 1)
"""


def share_above_benchmark(lines: DataFrame) -> DataFrame:
    """Percentage of lines, and of materials by their means, priced above benchmark."""
    by_line = lines.agg(F.count_if(F.col("unit_price") > F.col("benchmark_price")).alias("_above"),
                        F.count(F.lit(1)).alias("line_count"))
    per_material = _material_lines(lines).groupBy("material_name").agg(
        (F.avg("unit_price") > F.avg("benchmark_price")).alias("_is_above"))
    by_material = per_material.agg(F.count_if("_is_above").alias("_m_above"),
                                   F.count(F.lit(1)).alias("material_count"))
    return by_line.crossJoin(by_material).select(
        safe_pct(F.col("_above"), F.col("line_count")).alias("line_pct"),
        safe_pct(F.col("_m_above"), F.col("material_count")).alias("material_pct"),
        "line_count", "material_count")


SHARE_ABOVE_BENCHMARK_SQL = LINES_CTE_SQL + """
, m AS (SELECT material_name, avg(unit_price) > avg(benchmark_price) AS above FROM lines
        WHERE material_name IS NOT NULL GROUP BY 1)
SELECT CASE WHEN (SELECT count(*) FROM lines) = 0 THEN NULL ELSE
         (SELECT count(*) FILTER (WHERE unit_price > benchmark_price) FROM lines) * 100.0 / (SELECT count(*) FROM lines) END AS line_pct,
       CASE WHEN (SELECT count(*) FROM m) = 0 THEN NULL ELSE
         (SELECT count(*) FILTER (WHERE above) FROM m) * 100.0 / (SELECT count(*) FROM m) END AS material_pct,
       (SELECT count(*) FROM lines) AS line_count, (SELECT count(*) FROM m) AS material_count
"""


def vendor_form_trend(lines: DataFrame, vendor: str, form: str) -> DataFrame:
    """Monthly mean unit price of one vendor for one physical form."""
    kept = lines.where((F.col("vendor_name") == vendor) & (F.col("form") == form)
                       & F.col("price_ts").isNotNull())
    return kept.groupBy(month_text("price_ts").alias("month")).agg(
        F.avg("unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("line_count"))


VENDOR_FORM_TREND_SQL = LINES_CTE_SQL + """
SELECT strftime(price_ts, '%Y-%m') AS month, avg(unit_price) AS avg_unit_price, count(*) AS line_count
FROM lines WHERE vendor_name = '{vendor}' AND form = '{form}' AND price_ts IS NOT NULL GROUP BY 1
"""


def material_briefs(lines: DataFrame) -> DataFrame:
    """One evidence record per material: its monthly price trend and its vendors' price statistics.

    Each array holds one entry per month or per vendor of one material, so its
    size is bounded by calendar months and by the vendor count, not by lines.
    """
    trend = material_price_trend(lines).groupBy("material_name").agg(F.sort_array(F.collect_list(
        F.struct(F.col("month"), F.col("avg_unit_price").alias("avg_price"), "line_count"))).alias("monthly"))
    stats = pair_stats(lines).groupBy("material_name").agg(F.sort_array(F.collect_list(F.struct(
        F.col("avg_unit_price").alias("avg_price"), "vendor_name", "price_std", "line_count",
        "spend"))).alias("_v"))
    vendors = F.transform("_v", lambda s: F.struct(
        s["vendor_name"].alias("vendor_name"), s["avg_price"].alias("avg_price"),
        s["price_std"].alias("price_std"), s["line_count"].alias("line_count"),
        s["spend"].alias("spend")))
    materials = _material_lines(lines).select("material_name").distinct()
    empty_months = F.array().cast(
        "array<struct<month:string,avg_price:double,line_count:bigint>>")
    empty_vendors = F.array().cast(
        "array<struct<vendor_name:string,avg_price:double,price_std:double,line_count:bigint,spend:double>>")
    return (materials.join(trend, "material_name", "left").join(stats, "material_name", "left")
            .select("material_name", F.coalesce("monthly", empty_months).alias("monthly"),
                    F.coalesce(vendors, empty_vendors).alias("vendors")))
