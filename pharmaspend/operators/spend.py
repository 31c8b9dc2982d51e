"""Spend and price figures over time, currency and purchase-order creators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.functions.columns import month_end, safe_pct
from pharmaspend.sources.tables import LINES_CTE_SQL


def dashboard_kpis(lines: DataFrame) -> DataFrame:
    """Total spend, mean unit price, distinct vendors and materials, and line count.

    Amounts in different currencies are added as they are; nothing is converted.
    """
    return lines.agg(
        F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("total_spend"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.count_distinct("vendor_name").alias("vendor_count"),
        F.count_distinct("material_name").alias("material_count"),
        F.count(F.lit(1)).alias("line_count"))


DASHBOARD_KPIS_SQL = LINES_CTE_SQL + """
SELECT coalesce(sum(po_amount), 0) AS total_spend, avg(unit_price) AS avg_unit_price,
       count(DISTINCT vendor_name) AS vendor_count, count(DISTINCT material_name) AS material_count,
       count(*) AS line_count FROM lines
"""


def _month_spine(bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Every month end between ``_lo`` and ``_hi`` (month starts) for each key row."""
    months = F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH")))
    return (bounds.select(*keys, months.alias("_m"))
            .select(*keys, F.last_day("_m").alias("month_end")))


def monthly_price_trend(lines: DataFrame) -> DataFrame:
    """Mean unit price per calendar month, every month from first to last; gaps are null.

    The spine of months comes from a one-row min/max aggregate, so its size is the
    number of months, independent of the number of lines.
    """
    dated = lines.where(F.col("price_ts").isNotNull()).withColumn("month_end", month_end("price_ts"))
    per_month = dated.groupBy("month_end").agg(
        F.avg("unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("line_count"))
    bounds = per_month.agg(F.trunc(F.min("month_end"), "month").alias("_lo"),
                           F.trunc(F.max("month_end"), "month").alias("_hi"))
    spine = _month_spine(bounds.where(F.col("_lo").isNotNull()), [])
    return (spine.join(per_month, "month_end", "left")
            .select("month_end", "avg_unit_price",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


MONTHLY_PRICE_TREND_SQL = LINES_CTE_SQL + """
, m AS (SELECT last_day(price_ts::DATE) AS month_end, avg(unit_price) AS avg_unit_price,
               count(*) AS line_count FROM lines WHERE price_ts IS NOT NULL GROUP BY 1),
s AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                                             date_trunc('month', max(month_end)),
                                             INTERVAL 1 MONTH))::DATE) AS month_end FROM m)
SELECT s.month_end, m.avg_unit_price, coalesce(m.line_count, 0) AS line_count
FROM s LEFT JOIN m USING (month_end)
"""

SERIES_COLUMNS = {"vendor": "vendor_name", "material": "material_name"}


def monthly_spend(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Spend per calendar month for one series or per vendor or material; gaps are 0.

    Each series runs from its own first to its own last month. ``series_key`` is
    null for the overall series.
    """
    dated = lines.where(F.col("price_ts").isNotNull())
    if by is None:
        dated = dated.withColumn("series_key", F.lit(None).cast("string"))
    else:
        key = SERIES_COLUMNS[by]
        dated = dated.where(F.col(key).isNotNull()).withColumn("series_key", F.col(key))
    per_month = dated.withColumn("month_end", month_end("price_ts")).groupBy(
        "series_key", "month_end").agg(F.sum("po_amount").alias("spend"),
                                       F.count(F.lit(1)).alias("line_count"))
    bounds = per_month.groupBy("series_key").agg(
        F.trunc(F.min("month_end"), "month").alias("_lo"),
        F.trunc(F.max("month_end"), "month").alias("_hi"))
    spine = _month_spine(bounds, ["series_key"]).alias("s")
    per_month = per_month.alias("m")
    # The overall series has a null key, so the keys are compared null-safely.
    on = (F.col("s.series_key").eqNullSafe(F.col("m.series_key"))
          & (F.col("s.month_end") == F.col("m.month_end")))
    return (spine.join(per_month, on, "left")
            .select(F.col("s.series_key").alias("series_key"), F.col("s.month_end").alias("month_end"),
                    F.coalesce("spend", F.lit(0.0)).alias("spend"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


MONTHLY_SPEND_SQL = LINES_CTE_SQL + """
, m AS (SELECT NULL::VARCHAR AS series_key, last_day(price_ts::DATE) AS month_end,
               sum(po_amount) AS spend, count(*) AS line_count
        FROM lines WHERE price_ts IS NOT NULL GROUP BY 2),
s AS (SELECT NULL::VARCHAR AS series_key,
             last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                                             date_trunc('month', max(month_end)),
                                             INTERVAL 1 MONTH))::DATE) AS month_end FROM m)
SELECT s.series_key, s.month_end, coalesce(m.spend, 0) AS spend,
       coalesce(m.line_count, 0) AS line_count
FROM s LEFT JOIN m ON s.month_end = m.month_end
"""


def seasonal_spend(lines: DataFrame) -> DataFrame:
    """Spend by calendar month number, pooling years; only months that occur."""
    dated = lines.where(F.col("price_ts").isNotNull())
    return dated.groupBy(F.month("price_ts").alias("month_of_year")).agg(
        F.sum("po_amount").alias("spend"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.year("price_ts")).alias("year_count"))


SEASONAL_SPEND_SQL = LINES_CTE_SQL + """
SELECT month(price_ts)::INT AS month_of_year, sum(po_amount) AS spend, count(*) AS line_count,
       count(DISTINCT year(price_ts)) AS year_count
FROM lines WHERE price_ts IS NOT NULL GROUP BY 1
"""


def spend_by_currency(lines: DataFrame) -> DataFrame:
    """Per currency: lines, spend and mean amount, unconverted."""
    return lines.where(F.col("currency").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("spend"),
        F.avg("po_amount").alias("avg_amount"))


SPEND_BY_CURRENCY_SQL = LINES_CTE_SQL + """
SELECT currency, count(*) AS line_count, sum(po_amount) AS spend, avg(po_amount) AS avg_amount
FROM lines WHERE currency IS NOT NULL GROUP BY currency
"""


def currency_split(lines: DataFrame, local: str) -> DataFrame:
    """Lines in the local currency against all others (null included), with percentages."""
    counts = lines.agg(
        F.count_if(F.col("currency") == local).alias("local"),
        F.count_if(~F.coalesce(F.col("currency") == local, F.lit(False))).alias("foreign"),
        F.count(F.lit(1)).alias("_all"))
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("local").alias("scope"), F.col("local").alias("line_count"), F.col("_all")),
        F.struct(F.lit("foreign").alias("scope"), F.col("foreign").alias("line_count"), F.col("_all")))))
    return rows.select("scope", "line_count",
                       safe_pct(F.col("line_count"), F.col("_all")).alias("pct_of_lines"))


CURRENCY_SPLIT_SQL = LINES_CTE_SQL + """
SELECT 'local' AS scope, count(*) FILTER (WHERE currency = '{local}') AS line_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE currency = '{local}') * 100.0 / count(*) END AS pct_of_lines
FROM lines
UNION ALL
SELECT 'foreign', count(*) FILTER (WHERE currency IS DISTINCT FROM '{local}'),
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE currency IS DISTINCT FROM '{local}') * 100.0 / count(*) END
FROM lines
"""


def _created_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return lines.where((F.col("created_ts") >= lo) & (F.col("created_ts") < hi))


def spend_in_year(lines: DataFrame, year: int) -> DataFrame:
    """Spend, lines and purchase orders created in one calendar year.

    Expressed as a range on ``created_ts`` so the bounds reach the Parquet scan.
    """
    kept = _created_between(lines, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return kept.agg(
        F.lit(year).cast("int").alias("year"),
        F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("spend"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("po_number").alias("po_count"))


SPEND_IN_YEAR_SQL = LINES_CTE_SQL + """
SELECT {year}::INT AS year, coalesce(sum(po_amount), 0) AS spend, count(*) AS line_count,
       count(DISTINCT po_number) AS po_count
FROM lines WHERE created_ts >= TIMESTAMP '{year}-01-01' AND created_ts < TIMESTAMP '{next_year}-01-01'
"""


def orders_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Purchase orders, lines and spend created from ``start`` through the whole ``end`` day."""
    kept = _created_between(lines, start, end)
    return kept.agg(
        F.lit(start).cast("date").alias("start_date"), F.lit(end).cast("date").alias("end_date"),
        F.count_distinct("po_number").alias("po_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("spend"))


ORDERS_BETWEEN_SQL = LINES_CTE_SQL + """
SELECT DATE '{start}' AS start_date, DATE '{end}' AS end_date, count(DISTINCT po_number) AS po_count,
       count(*) AS line_count, coalesce(sum(po_amount), 0) AS spend
FROM lines WHERE created_ts >= TIMESTAMP '{start}' AND created_ts < TIMESTAMP '{end}' + INTERVAL 1 DAY
"""


def user_po_stats(lines: DataFrame) -> DataFrame:
    """Per creator as stored: total and mean line amount, lines and purchase orders."""
    return lines.where(F.col("created_by").isNotNull()).groupBy("created_by").agg(
        F.sum("po_amount").alias("total_amount"), F.avg("po_amount").alias("avg_amount"),
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("po_number").alias("po_count"))


USER_PO_STATS_SQL = LINES_CTE_SQL + """
SELECT created_by, sum(po_amount) AS total_amount, avg(po_amount) AS avg_amount,
       count(*) AS line_count, count(DISTINCT po_number) AS po_count
FROM lines WHERE created_by IS NOT NULL GROUP BY created_by
"""


def favourite_vendor(lines: DataFrame) -> DataFrame:
    """Each creator's most used vendor, ties by vendor name.

    Counts per (creator, vendor) first, then picks the best pair per creator with
    ``min`` over a (-count, vendor) struct: an aggregate, not a window, so a
    creator with many vendors is combined map-side.
    """
    pairs = (lines.where(F.col("created_by").isNotNull() & F.col("vendor_name").isNotNull())
             .groupBy("created_by", "vendor_name").agg(F.count(F.lit(1)).alias("line_count")))
    best = pairs.groupBy("created_by").agg(
        F.min(F.struct((-F.col("line_count")).alias("neg"), F.col("vendor_name").alias("v"))).alias("_b"),
        F.sum("line_count").alias("creator_lines"))
    return best.select("created_by", F.col("_b.v").alias("vendor_name"),
                       (-F.col("_b.neg")).alias("line_count"),
                       F.col("creator_lines").cast("bigint").alias("creator_lines"))


FAVOURITE_VENDOR_SQL = LINES_CTE_SQL + """
, p AS (SELECT created_by, vendor_name, count(*) AS line_count FROM lines
        WHERE created_by IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1, 2)
SELECT created_by, vendor_name, line_count, creator_lines FROM (
  SELECT *, sum(line_count) OVER (PARTITION BY created_by)::BIGINT AS creator_lines,
         row_number() OVER (PARTITION BY created_by ORDER BY line_count DESC, vendor_name) AS r
  FROM p) WHERE r = 1
"""


def po_lookup(lines: DataFrame, created_by: str, po_number: int) -> DataFrame:
    """Amount of one creator's purchase order; no row if nothing matches."""
    kept = lines.where((F.col("created_by") == created_by) & (F.col("po_number") == po_number))
    return kept.groupBy("created_by", "po_number").agg(
        F.sum("po_amount").alias("po_amount"), F.count(F.lit(1)).alias("line_count"))


PO_LOOKUP_SQL = LINES_CTE_SQL + """
SELECT created_by, po_number, sum(po_amount) AS po_amount, count(*) AS line_count FROM lines
WHERE created_by = '{created_by}' AND po_number = {po_number} GROUP BY 1, 2
"""


def large_orders(lines: DataFrame, amount: float = 10000.0) -> DataFrame:
    """Lines with an amount strictly above ``amount``, whatever the currency."""
    return lines.where(F.col("po_amount") > amount).select(
        "record_id", "po_number", "vendor_name", "material_name", "po_amount", "currency")


LARGE_ORDERS_SQL = LINES_CTE_SQL + """
SELECT record_id, po_number, vendor_name, material_name, po_amount, currency FROM lines
WHERE po_amount > 10000
"""


def spend_for_vendor(lines: DataFrame, vendor: str) -> DataFrame:
    """One vendor's spend (0 if it has no lines) and line count."""
    kept = lines.where(F.col("vendor_name") == vendor)
    return kept.agg(F.lit(vendor).alias("vendor_name"),
                    F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("spend"),
                    F.count(F.lit(1)).alias("line_count"))


SPEND_FOR_VENDOR_SQL = LINES_CTE_SQL + """
SELECT '{vendor}' AS vendor_name, coalesce(sum(po_amount), 0) AS spend, count(*) AS line_count
FROM lines WHERE vendor_name = '{vendor}'
"""


def avg_price_for_type(lines: DataFrame, material_type: str) -> DataFrame:
    """Mean unit price and line count of one material type."""
    kept = lines.where(F.col("material_type") == material_type)
    return kept.agg(F.lit(material_type).alias("material_type"),
                    F.avg("unit_price").alias("avg_unit_price"),
                    F.count(F.lit(1)).alias("line_count"))


AVG_PRICE_FOR_TYPE_SQL = LINES_CTE_SQL + """
SELECT '{material_type}' AS material_type, avg(unit_price) AS avg_unit_price, count(*) AS line_count
FROM lines WHERE material_type = '{material_type}'
"""
