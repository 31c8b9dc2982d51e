"""Purchase lines in US dollars, at the exchange rate of their price date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.functions.columns import missing_as_null, zero_if_missing

DOLLAR = "USD"


def daily_rates(rates: DataFrame, last_day: DataFrame) -> DataFrame:
    """``currency, day, rate_date, usd_per_unit``: the rate that holds on each day, up to ``last_day``.

    A rate holds until the next quoted day, over weekends too. Of several quotes for a
    day the one published last counts, then the one with the highest id; quotes
    without a value count as not given. One row per currency and day turns the search
    for the latest earlier rate into a plain join.
    """
    quoted = (rates.withColumn("usd_per_unit", missing_as_null("usd_per_unit")).where("usd_per_unit is not null")
              .groupBy("currency", "rate_date")
              .agg(F.max_by("usd_per_unit", F.struct("published_at", "rate_id")).alias("usd_per_unit")))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub("next_date", 1), F.greatest("last_day", "rate_date"))
    return (quoted.withColumn("next_date", following).crossJoin(F.broadcast(last_day.toDF("last_day")))
            .select("currency", F.explode(F.sequence("rate_date", until)).alias("day"), "rate_date", "usd_per_unit"))


def with_dollars(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with ``rate_date``, ``usd_per_unit`` and ``amount_usd`` added.

    Dollar lines have the rate 1 and no rate date. Lines without a price date, or
    older than the first rate of their currency, keep null in all three columns.
    """
    dated = lines.withColumn("day", F.to_date("price_ts"))
    daily = daily_rates(rates, dated.agg(F.max("day")))
    foreign = F.col("currency") != DOLLAR
    return (dated.join(daily, ["currency", "day"], "left").drop("day")
            .withColumn("usd_per_unit", F.when(foreign, F.col("usd_per_unit")).otherwise(1.0))
            .withColumn("rate_date", F.when(foreign, F.col("rate_date")))
            .withColumn("amount_usd", zero_if_missing("po_amount") * F.col("usd_per_unit")))


def spend_in_dollars(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line with the rate of its price date and its amount in dollars."""
    return with_dollars(lines, rates).select("record_id", "vendor_name", "currency", "rate_date", "usd_per_unit", "amount_usd")


SPEND_IN_DOLLARS_SQL = """
WITH l AS (SELECT DISTINCT ON (record_id) * FROM price_records),
r AS (SELECT currency, rate_date, usd_per_unit FROM exchange_rates
      WHERE usd_per_unit IS NOT NULL AND NOT isnan(usd_per_unit)
      QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC, rate_id DESC) = 1),
j AS (SELECT l.*, r.rate_date, CASE WHEN l.currency = 'USD' THEN 1 ELSE r.usd_per_unit END AS rate
      FROM l ASOF LEFT JOIN r ON l.currency = r.currency AND l.price_ts::DATE >= r.rate_date)
SELECT record_id, vendor_name, currency, CASE WHEN currency <> 'USD' THEN rate_date END AS rate_date,
       rate::DOUBLE AS usd_per_unit,
       coalesce(CASE WHEN isnan(po_amount) THEN 0 ELSE po_amount END, 0) * rate AS amount_usd
FROM j
"""


def dollar_totals(converted: DataFrame, by: str) -> DataFrame:
    """Dollar spend, lines, and lines without a rate, per vendor (``vendor_name``) or original ``currency``."""
    return converted.groupBy(by).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("spend_usd"), F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("usd_per_unit").isNull()).alias("lines_without_rate"))


def _bought() -> Column:
    """Lines that a price can be taken from: a material, a quantity and a dollar amount above 0."""
    return F.coalesce(F.col("material_name").isNotNull() & (F.col("quantity_ordered") > 0) & (F.col("amount_usd") > 0), F.lit(False))


def spend_change_drivers(converted: DataFrame, before: int | None = None, after: int | None = None) -> DataFrame:
    """Per material why dollar spend changed between two years: price, volume, or bought in one year only.

    By default ``after`` is the latest year with a line and ``before`` the year ahead of
    it. The three effects of a material add up to its change in spend.
    """
    year = F.year("price_ts")
    latest = converted.agg(F.max(year).alias("latest"))
    now = F.lit(after) if after is not None else F.col("latest")
    then = F.lit(before) if before is not None else now - 1
    summed = lambda value, when: F.coalesce(F.sum(F.when(year == when, F.col(value))), F.lit(0))
    sums = (converted.where(_bought()).crossJoin(F.broadcast(latest)).where((year == now) | (year == then))
            .groupBy("material_name").agg(
                summed("quantity_ordered", then).cast("bigint").alias("quantity_before"),
                summed("quantity_ordered", now).cast("bigint").alias("quantity_after"),
                summed("amount_usd", then).cast("double").alias("spend_before"), summed("amount_usd", now).cast("double").alias("spend_after")))
    both = (F.col("quantity_before") > 0) & (F.col("quantity_after") > 0)
    old, new = F.try_divide("spend_before", "quantity_before"), F.try_divide("spend_after", "quantity_after")
    return sums.select(
        "*", F.when(both, (new - old) * F.col("quantity_after")).otherwise(0.0).alias("price_effect"),
        F.when(both, (F.col("quantity_after") - F.col("quantity_before")) * old).otherwise(0.0).alias("volume_effect"),
        F.when(both, 0.0).otherwise(F.col("spend_after") - F.col("spend_before")).alias("range_effect"))


DOLLAR_LINES_SQL = """
WITH c AS (""" + SPEND_IN_DOLLARS_SQL + """),
b AS (SELECT l.*, c.amount_usd FROM (SELECT DISTINCT ON (record_id) * FROM price_records) l JOIN c USING (record_id))
"""

SPEND_CHANGE_DRIVERS_SQL = DOLLAR_LINES_SQL + """
, y AS (SELECT max(year(price_ts)) AS y FROM b),
s AS (SELECT material_name, coalesce(sum(quantity_ordered) FILTER (year(price_ts) = y - 1), 0)::BIGINT AS qb,
             coalesce(sum(quantity_ordered) FILTER (year(price_ts) = y), 0)::BIGINT AS qa,
             coalesce(sum(amount_usd) FILTER (year(price_ts) = y - 1), 0) AS sb,
             coalesce(sum(amount_usd) FILTER (year(price_ts) = y), 0) AS sa
      FROM b, y WHERE material_name IS NOT NULL AND quantity_ordered > 0 AND amount_usd > 0 AND year(price_ts) IN (y, y - 1)
      GROUP BY 1)
SELECT material_name, qb AS quantity_before, qa AS quantity_after, sb AS spend_before, sa AS spend_after,
       CASE WHEN qa > 0 AND qb > 0 THEN (sa / qa - sb / qb) * qa ELSE 0 END AS price_effect,
       CASE WHEN qa > 0 AND qb > 0 THEN (qa - qb) * (sb / qb) ELSE 0 END AS volume_effect,
       CASE WHEN qa > 0 AND qb > 0 THEN 0 ELSE sa - sb END AS range_effect
FROM s
"""


def _pairs_with_market(converted: DataFrame) -> DataFrame:
    """Quantity and dollars of each vendor and material, beside those of all vendors of the material."""
    pairs = (converted.where(_bought() & F.col("vendor_name").isNotNull()).groupBy("vendor_name", "material_name")
             .agg(F.sum("quantity_ordered").alias("quantity"), F.sum("amount_usd").alias("spend")))
    market = pairs.groupBy("material_name").agg(F.sum("quantity").alias("all_quantity"), F.sum("spend").alias("all_spend"),
                                                F.count(F.lit(1)).alias("vendors"))
    return pairs.join(market, "material_name")


def sole_sources(converted: DataFrame) -> DataFrame:
    """Materials that only one vendor sells, with that vendor and the dollars spent."""
    return _pairs_with_market(converted).where("vendors = 1").select("material_name", "vendor_name", F.col("spend").alias("spend_usd"))


def vendor_loss_impact(converted: DataFrame) -> DataFrame:
    """What losing each vendor would mean: materials nobody else sells, and the cost of the rest at the others' prices."""
    sole = F.col("vendors") == 1
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    elsewhere = F.col("quantity") * F.try_divide(F.col("all_spend") - F.col("spend"), F.col("all_quantity") - F.col("quantity"))
    return (_pairs_with_market(converted).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("material_count"), F.sum("spend").alias("spend_usd"), F.count_if(sole).alias("sole_materials"),
        total(F.when(sole, F.col("spend"))).alias("sole_spend_usd"), total(F.when(~sole, elsewhere)).alias("replacement_cost_usd"))
        .withColumn("extra_cost_usd", F.col("replacement_cost_usd") - (F.col("spend_usd") - F.col("sole_spend_usd"))))


VENDOR_LOSS_IMPACT_SQL = DOLLAR_LINES_SQL + """
, p AS (SELECT vendor_name, material_name, sum(quantity_ordered) AS q, sum(amount_usd) AS s FROM b
        WHERE vendor_name IS NOT NULL AND material_name IS NOT NULL AND quantity_ordered > 0 AND amount_usd > 0 GROUP BY 1, 2),
o AS (SELECT p.*, (SELECT sum(x.s) / sum(x.q) FROM p x WHERE x.material_name = p.material_name AND x.vendor_name <> p.vendor_name) AS price
      FROM p)
SELECT vendor_name, count(*) AS material_count, sum(s) AS spend_usd, count(*) FILTER (price IS NULL) AS sole_materials,
       coalesce(sum(s) FILTER (price IS NULL), 0) AS sole_spend_usd, coalesce(sum(q * price), 0) AS replacement_cost_usd,
       coalesce(sum(q * price), 0) - coalesce(sum(s) FILTER (price IS NOT NULL), 0) AS extra_cost_usd
FROM o GROUP BY 1
"""
