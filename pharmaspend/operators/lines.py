"""Line-level views: previews, filters, deviation lists and checks of derived fields."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.functions.columns import missing_as_null, round_half_up
from pharmaspend.functions.ranking import ranked
from pharmaspend.sources.tables import LINE_COLUMNS, LINES_CTE_SQL


def preview_lines(unique: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lines with the lowest ``record_id``, all columns, with ``pos`` 1..n."""
    top = unique.orderBy("record_id").limit(n)
    return top.select(*LINE_COLUMNS, F.row_number().over(Window.orderBy("record_id")).alias("pos"))


PREVIEW_LINES_SQL = """
SELECT *, row_number() OVER (ORDER BY record_id)::INT AS pos
FROM (SELECT DISTINCT ON (record_id) * FROM price_records) ORDER BY record_id LIMIT 10
"""

FILTER_FIELDS = ["material_type", "vendor_name", "material_name", "specification", "form",
                 "material_grade"]


def filter_domains(lines: DataFrame) -> DataFrame:
    """Search-filter domains: price and date ranges, then every distinct categorical value.

    The distinct values come from an unpivot followed by ``distinct``, which
    de-duplicates map-side before the shuffle.
    """
    bounds = lines.agg(F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi"),
                       F.min("price_ts").alias("tlo"), F.max("price_ts").alias("thi"))
    null_d, null_t = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    null_s = F.lit(None).cast("string")
    ranges = bounds.select(F.inline(F.array(
        F.struct(F.lit("unit_price").alias("field"), null_s.alias("value"), F.col("lo").alias("num_lo"),
                 F.col("hi").alias("num_hi"), null_t.alias("ts_lo"), null_t.alias("ts_hi")),
        F.struct(F.lit("price_ts").alias("field"), null_s.alias("value"), null_d.alias("num_lo"),
                 null_d.alias("num_hi"), F.col("tlo").alias("ts_lo"), F.col("thi").alias("ts_hi")))))
    values = (lines.select(*FILTER_FIELDS)
              .unpivot([], FILTER_FIELDS, "field", "value")
              .where(F.col("value").isNotNull()).distinct()
              .select("field", "value", null_d.alias("num_lo"), null_d.alias("num_hi"),
                      null_t.alias("ts_lo"), null_t.alias("ts_hi")))
    return ranges.unionByName(values)


FILTER_DOMAINS_SQL = LINES_CTE_SQL + """
SELECT 'unit_price' AS field, NULL::VARCHAR AS value, min(unit_price) AS num_lo, max(unit_price) AS num_hi,
       NULL::TIMESTAMP AS ts_lo, NULL::TIMESTAMP AS ts_hi FROM lines
UNION ALL SELECT 'price_ts', NULL, NULL, NULL, min(price_ts), max(price_ts) FROM lines
UNION ALL SELECT DISTINCT 'material_type', material_type, NULL, NULL, NULL, NULL FROM lines WHERE material_type IS NOT NULL
UNION ALL SELECT DISTINCT 'vendor_name', vendor_name, NULL, NULL, NULL, NULL FROM lines WHERE vendor_name IS NOT NULL
UNION ALL SELECT DISTINCT 'material_name', material_name, NULL, NULL, NULL, NULL FROM lines WHERE material_name IS NOT NULL
UNION ALL SELECT DISTINCT 'specification', specification, NULL, NULL, NULL, NULL FROM lines WHERE specification IS NOT NULL
UNION ALL SELECT DISTINCT 'form', form, NULL, NULL, NULL, NULL FROM lines WHERE form IS NOT NULL
UNION ALL SELECT DISTINCT 'material_grade', material_grade, NULL, NULL, NULL, NULL FROM lines WHERE material_grade IS NOT NULL
"""


def filter_lines(lines: DataFrame, lo: float | None = None, hi: float | None = None,
                 start: dt.date | None = None, end: dt.date | None = None,
                 types: Sequence[str] = (), vendors: Sequence[str] = ()) -> DataFrame:
    """Lines within inclusive price bounds, dates (whole end day) and chosen types and vendors.

    Any bound may be omitted; an empty list means no filter. All tests are plain
    predicates, so Catalyst pushes them into the Parquet scan.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("unit_price") >= lo)
    if hi is not None:
        cond = cond & (F.col("unit_price") <= hi)
    if start is not None:
        cond = cond & (F.col("price_ts") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        next_day = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col("price_ts") < F.lit(next_day).cast("timestamp_ntz"))
    if types:
        cond = cond & F.col("material_type").isin(list(types))
    if vendors:
        cond = cond & F.col("vendor_name").isin(list(vendors))
    return lines.where(cond)


def filtered_lines(lines: DataFrame, **bounds) -> DataFrame:
    """The columns a search result shows, for lines passing :func:`filter_lines`."""
    return filter_lines(lines, **bounds).select(
        "record_id", "material_name", "material_type", "vendor_name", "unit_price", "price_ts")


def filtered_lines_sql(lo, hi, start, end, types, vendors) -> str:
    """DuckDB text of :func:`filtered_lines` for given bounds."""
    conds = ["TRUE"]
    if lo is not None:
        conds.append(f"unit_price >= {lo}")
    if hi is not None:
        conds.append(f"unit_price <= {hi}")
    if start is not None:
        conds.append(f"price_ts >= TIMESTAMP '{start}'")
    if end is not None:
        conds.append(f"price_ts < TIMESTAMP '{end}' + INTERVAL 1 DAY")
    if types:
        conds.append("material_type IN (" + ", ".join(f"'{t}'" for t in types) + ")")
    if vendors:
        conds.append("vendor_name IN (" + ", ".join(f"'{v}'" for v in vendors) + ")")
    return LINES_CTE_SQL + (
        "SELECT record_id, material_name, material_type, vendor_name, unit_price, price_ts "
        "FROM lines WHERE " + " AND ".join(conds))


def first_per_material(lines: DataFrame, **bounds) -> DataFrame:
    """For each material, the filtered line with the lowest ``record_id`` (a search seed)."""
    kept = filter_lines(lines, **bounds).where(F.col("material_name").isNotNull())
    first = kept.groupBy("material_name").agg(F.min(F.struct(
        "record_id", "vendor_name", "unit_price", "price_ts")).alias("_f"))
    return first.select("material_name", "_f.record_id", "_f.vendor_name", "_f.unit_price",
                        "_f.price_ts")


def first_per_material_sql(lo, hi, start, end, types, vendors) -> str:
    inner = filtered_lines_sql(lo, hi, start, end, types, vendors).replace(
        "SELECT record_id, material_name, material_type, vendor_name, unit_price, price_ts",
        "SELECT *")
    return ("SELECT material_name, record_id, vendor_name, unit_price, price_ts FROM ("
            "SELECT *, row_number() OVER (PARTITION BY material_name ORDER BY record_id) AS r FROM ("
            + inner + ") WHERE material_name IS NOT NULL) WHERE r = 1")


def high_deviation_lines(lines: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Lines deviating from benchmark by more than ``threshold`` either way, by signed deviation."""
    flagged = lines.where(F.abs("price_deviation_pct") > threshold).select(
        "record_id", "material_name", "vendor_name", "price_deviation_pct", "po_amount")
    return ranked(flagged, [F.desc("price_deviation_pct"), F.asc("record_id")], "deviation_rank")


HIGH_DEVIATION_LINES_SQL = LINES_CTE_SQL + """
SELECT record_id, material_name, vendor_name, price_deviation_pct, po_amount,
       row_number() OVER (ORDER BY price_deviation_pct DESC, record_id)::INT AS deviation_rank
FROM lines WHERE abs(price_deviation_pct) > {threshold}
"""


def benchmark_savings(lines: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Count and share of lines beyond ``threshold`` and two estimates of their savings.

    ``savings_reference`` is the flagged spend times the summed deviation over 100,
    a product of sums kept for comparison with earlier reports;
    ``savings_rowwise`` sums each line's amount times its own deviation.
    """
    flag = F.abs("price_deviation_pct") > threshold
    agg = lines.agg(
        F.count_if(flag).alias("flagged_count"),
        F.count(F.lit(1)).alias("_all"),
        F.coalesce(F.sum(F.when(flag, F.col("po_amount"))), F.lit(0.0)).alias("flagged_spend"),
        F.coalesce(F.sum(F.when(flag, F.col("price_deviation_pct"))), F.lit(0.0)).alias("_dev_sum"),
        F.coalesce(F.sum(F.when(flag, F.col("po_amount") * F.col("price_deviation_pct") / 100.0)),
                   F.lit(0.0)).alias("savings_rowwise"))
    return agg.select(
        "flagged_count",
        (F.try_divide(F.col("flagged_count"), F.col("_all")) * 100.0).alias("flagged_share_pct"),
        "flagged_spend",
        (F.col("flagged_spend") * F.col("_dev_sum") / 100.0).alias("savings_reference"),
        "savings_rowwise")


BENCHMARK_SAVINGS_SQL = LINES_CTE_SQL + """
SELECT count(*) FILTER (WHERE abs(price_deviation_pct) > 10) AS flagged_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE abs(price_deviation_pct) > 10) * 100.0 / count(*) END AS flagged_share_pct,
       coalesce(sum(po_amount) FILTER (WHERE abs(price_deviation_pct) > 10), 0) AS flagged_spend,
       coalesce(sum(po_amount) FILTER (WHERE abs(price_deviation_pct) > 10), 0)
         * coalesce(sum(price_deviation_pct) FILTER (WHERE abs(price_deviation_pct) > 10), 0) / 100 AS savings_reference,
       coalesce(sum(po_amount * price_deviation_pct / 100) FILTER (WHERE abs(price_deviation_pct) > 10), 0) AS savings_rowwise
FROM lines
"""


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def portal_beats_contract(unique: DataFrame) -> DataFrame:
    """Lines whose portal quote is below the contract price, largest gap first."""
    kept = unique.where(_present("portal_price") & _present("contract_price")
                        & (F.col("portal_price") < F.col("contract_price")))
    out = kept.select("record_id", "material_name", "vendor_name", "portal_price", "contract_price",
                      (F.col("contract_price") - F.col("portal_price")).alias("gap"))
    return ranked(out, [F.desc("gap"), F.asc("record_id")], "gap_rank")


PORTAL_BEATS_CONTRACT_SQL = """
SELECT record_id, material_name, vendor_name, portal_price, contract_price,
       contract_price - portal_price AS gap,
       row_number() OVER (ORDER BY contract_price - portal_price DESC, record_id)::INT AS gap_rank
FROM (SELECT DISTINCT ON (record_id) * FROM price_records)
WHERE portal_price IS NOT NULL AND NOT isnan(portal_price) AND contract_price IS NOT NULL
  AND NOT isnan(contract_price) AND portal_price < contract_price
"""


def inventory_gaps(unique: DataFrame) -> DataFrame:
    """Lines by the absolute gap between latest and inventory price, largest first."""
    kept = unique.where(_present("inventory_deviation_pct"))
    out = kept.select("record_id", "material_name", "vendor_name", "unit_price", "inventory_price",
                      "inventory_deviation_pct", F.abs("inventory_deviation_pct").alias("abs_gap"))
    return ranked(out, [F.desc("abs_gap"), F.asc("record_id")], "gap_rank")


INVENTORY_GAPS_SQL = """
SELECT record_id, material_name, vendor_name, unit_price, inventory_price, inventory_deviation_pct,
       abs(inventory_deviation_pct) AS abs_gap,
       row_number() OVER (ORDER BY abs(inventory_deviation_pct) DESC, record_id)::INT AS gap_rank
FROM (SELECT DISTINCT ON (record_id) * FROM price_records)
WHERE inventory_deviation_pct IS NOT NULL AND NOT isnan(inventory_deviation_pct)
"""

# Delivered columns checked by derived_field_check, in table order, each with its calculation.
CHECKED_FIELDS = [
    ("price_deviation_pct", "calc_deviation_pct", "number"),
    ("price_tier", "calc_tier", "text"),
    ("po_amount", "calc_amount", "number"),
    ("portal_deviation_pct", "calc_portal_deviation_pct", "number"),
    ("portal_link", "calc_portal_link", "text"),
    ("inventory_deviation_pct", "calc_inventory_deviation_pct", "number"),
    ("contract_deviation_pct", "calc_contract_deviation_pct", "number"),
]


def derived_field_check(unique: DataFrame, domain: str = ".example") -> DataFrame:
    """Recompute deviations, tier, amount and portal link from inputs; list disagreeing columns.

    Inputs are used as stored: a null or NaN input, or a zero divisor, gives a
    null calculation, and a null calculation is never a mismatch. Numbers differ
    when they are more than 0.01 apart; text when it differs at all.
    """
    unit = missing_as_null("unit_price")

    def dev(base: str):
        b = missing_as_null(base)
        return round_half_up(F.try_divide(unit - b, b) * 100.0)

    calc_dev = dev("benchmark_price")
    tier = (F.when(calc_dev > 5, "High").when(calc_dev < -5, "Low")
            .when(calc_dev.isNotNull(), "Fair"))
    link = F.concat(F.lit("https://"), F.replace(F.lower("portal_name"), F.lit(" "), F.lit("")),
                    F.lit(domain), F.lit("/"), F.replace("material_name", F.lit(" "), F.lit("_")))
    calcs = unique.select(
        "*",
        calc_dev.alias("calc_deviation_pct"),
        tier.alias("calc_tier"),
        round_half_up(missing_as_null(F.col("quantity_ordered").cast("double")) * unit).alias("calc_amount"),
        dev("portal_price").alias("calc_portal_deviation_pct"),
        dev("inventory_price").alias("calc_inventory_deviation_pct"),
        dev("contract_price").alias("calc_contract_deviation_pct"),
        link.alias("calc_portal_link"))

    def differs(delivered: str, calc: str, kind: str):
        if kind == "number":
            value = missing_as_null(delivered)
            bad = value.isNull() | (F.abs(value - F.col(calc)) > 0.01)
        else:
            bad = F.col(delivered).isNull() | (F.col(delivered) != F.col(calc))
        return F.when(F.col(calc).isNotNull() & bad, F.lit(delivered))

    mismatches = F.filter(F.array(*[differs(d, c, k) for d, c, k in CHECKED_FIELDS]),
                          lambda x: x.isNotNull())
    return calcs.select(
        "record_id", "calc_deviation_pct", "calc_tier", "calc_amount", "calc_portal_deviation_pct",
        "calc_inventory_deviation_pct", "calc_contract_deviation_pct", "calc_portal_link",
        mismatches.alias("mismatches"))


def mismatch_counts(check: DataFrame) -> DataFrame:
    """Number of lines disagreeing per delivered column, from :func:`derived_field_check`."""
    return (check.select(F.explode("mismatches").alias("column"))
            .groupBy("column").agg(F.count(F.lit(1)).alias("mismatch_count")))


def verdict_attach(unique: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each line with its model recommendation and score, null when it has none."""
    v = verdicts.select("record_id", "recommendation", "score")
    return unique.select("record_id", "vendor_name").join(v, "record_id", "left")


VERDICT_ATTACH_SQL = """
SELECT l.record_id, l.vendor_name, v.recommendation, v.score
FROM (SELECT DISTINCT ON (record_id) * FROM price_records) l
LEFT JOIN record_verdicts v USING (record_id)
"""
