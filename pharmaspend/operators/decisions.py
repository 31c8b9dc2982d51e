"""Approval rules, exception tests, critical alerts and final decisions per purchase line."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.functions.ranking import exact_quantiles, with_positions
from pharmaspend.operators.vendors import top_vendors_by_orders, vendor_rating
from pharmaspend.sources.tables import LINES_CTE_SQL

APPROVED = "APPROVED"
PENDING = "PENDING_REVIEW"

DECISION_COLUMNS = ["record_id", "vendor_name", "material_name", "price_deviation_pct",
                    "quantity_ordered", "po_amount", "vendor_rating", "approval_status",
                    "approval_notes"]


def _with_evidence(lines: DataFrame, verdicts: DataFrame | None) -> DataFrame:
    """Lines with what the rules look at: ``_vendor_lines``, ``vendor_rating`` and ``_verdict``."""
    ratings = vendor_rating(lines).select("vendor_name", F.col("line_count").alias("_vendor_lines"),
                                          "vendor_rating")
    decided = lines.join(ratings, "vendor_name", "left")
    if verdicts is None:
        return decided.withColumn("_verdict", F.lit(None).cast("string"))
    return decided.join(verdicts.select("record_id", F.col("recommendation").alias("_verdict")), "record_id", "left")


def decide_lines(lines: DataFrame, verdicts: DataFrame | None = None,
                 max_deviation: float = 15.0, max_quantity: int = 1000, min_lines: int = 3,
                 min_rating: float = 3.5, flag_new: bool = True) -> DataFrame:
    """Every line with its vendor rating, approval status and notes (all line columns kept).

    Rules, in order, each adding its note and ``'; '``:

    1. ``abs(price_deviation_pct) > max_deviation``: High price deviation
    2. ``quantity_ordered > max_quantity``: Large quantity order
    3. the vendor has fewer than ``min_lines`` lines: New vendor
    4. the vendor's rating is below ``min_rating``: Low-rated vendor
    5. the line's model verdict is exactly ``Reject``: AI recommendation to reject

    Any rule firing means PENDING_REVIEW. Vendor figures come from one row per
    vendor joined back to the lines; adaptive execution broadcasts that table
    when its measured size allows, and splits the hot vendor's partition when not.
    """
    decided = _with_evidence(lines, verdicts)
    rules = [
        (F.abs("price_deviation_pct") > max_deviation, "High price deviation"),
        (F.col("quantity_ordered") > max_quantity, "Large quantity order"),
        (F.lit(flag_new) & (F.col("_vendor_lines") < min_lines), "New vendor"),
        (F.col("vendor_rating") < min_rating, "Low-rated vendor"),
        (F.col("_verdict") == "Reject", "AI recommendation to reject"),
    ]
    notes = F.concat(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(note + "; ")).otherwise(F.lit(""))
                       for cond, note in rules])
    return (decided.withColumn("approval_notes", notes)
            .withColumn("approval_status",
                        F.when(F.col("approval_notes") == "", APPROVED).otherwise(PENDING))
            .drop("_vendor_lines", "_verdict"))


def approval_decisions(lines: DataFrame, verdicts: DataFrame | None = None, **thresholds) -> DataFrame:
    """:func:`decide_lines` reduced to the decision columns."""
    return decide_lines(lines, verdicts, **thresholds).select(*DECISION_COLUMNS)


APPROVAL_DECISIONS_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, count(*) AS n, avg(po_amount) AS m FROM lines
        WHERE vendor_name IS NOT NULL GROUP BY 1),
r AS (SELECT vendor_name, n, (rank() OVER (ORDER BY round(m, 8)) + (count(*) OVER (PARTITION BY round(m, 8)) - 1) / 2.0)
             / (SELECT count(*) FROM v) * 5 AS vendor_rating FROM v),
d AS (SELECT l.*, r.vendor_rating,
        CASE WHEN abs(l.price_deviation_pct) > 15 THEN 'High price deviation; ' ELSE '' END
     || CASE WHEN l.quantity_ordered > 1000 THEN 'Large quantity order; ' ELSE '' END
     || CASE WHEN coalesce(r.n < 3, FALSE) THEN 'New vendor; ' ELSE '' END
     || CASE WHEN coalesce(r.vendor_rating < 3.5, FALSE) THEN 'Low-rated vendor; ' ELSE '' END
     || CASE WHEN coalesce(rv.recommendation = 'Reject', FALSE) THEN 'AI recommendation to reject; ' ELSE '' END
        AS approval_notes
      FROM lines l LEFT JOIN r USING (vendor_name) LEFT JOIN record_verdicts rv USING (record_id))
SELECT record_id, vendor_name, material_name, price_deviation_pct, quantity_ordered, po_amount,
       vendor_rating, CASE WHEN approval_notes = '' THEN 'APPROVED' ELSE 'PENDING_REVIEW' END AS approval_status,
       approval_notes FROM d
"""


def approval_rates(decided: DataFrame) -> DataFrame:
    """Exactly two rows, APPROVED and PENDING_REVIEW, with counts and percentage of lines."""
    counts = decided.agg(F.count_if(F.col("approval_status") == APPROVED).alias("a"),
                         F.count_if(F.col("approval_status") == PENDING).alias("p"),
                         F.count(F.lit(1)).alias("_all"))
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit(APPROVED).alias("approval_status"), F.col("a").alias("line_count"), F.col("_all")),
        F.struct(F.lit(PENDING).alias("approval_status"), F.col("p").alias("line_count"), F.col("_all")))))
    return rows.select("approval_status", "line_count",
                       (F.try_divide(F.col("line_count"), F.col("_all")) * 100.0).alias("pct_of_lines"))


APPROVAL_RATES_SQL = "WITH dec AS (" + APPROVAL_DECISIONS_SQL + """)
SELECT s.approval_status, count(d.record_id) AS line_count,
       CASE WHEN (SELECT count(*) FROM dec) = 0 THEN NULL
            ELSE count(d.record_id) * 100.0 / (SELECT count(*) FROM dec) END AS pct_of_lines
FROM (VALUES ('APPROVED'), ('PENDING_REVIEW')) s(approval_status)
LEFT JOIN dec d ON d.approval_status = s.approval_status GROUP BY 1
"""


def approval_what_if(lines: DataFrame, verdicts: DataFrame | None = None, max_deviation: Sequence[float] = (10, 15, 20),
                     max_quantity: Sequence[int] = (500, 1000, 2000), min_rating: Sequence[float] = (2.5, 3.5, 4.5),
                     flag_new: Sequence[bool] = (True, False), min_lines: int = 3) -> DataFrame:
    """Lines and spend that need review under every combination of the given thresholds.

    A line matters only by which of the listed thresholds it breaks. One pass over the
    lines counts them by that, which leaves a few hundred rows at most, and every
    combination is decided on those.
    """
    broken = lambda values, breaks: F.array_compact(F.array(*[F.when(breaks(v), F.lit(v)) for v in sorted(set(values))]))
    evidence = _with_evidence(lines, verdicts).select(
        F.array_max(broken(map(float, max_deviation), lambda v: F.abs("price_deviation_pct") > v)).alias("deviates"),
        F.array_max(broken(map(int, max_quantity), lambda v: F.col("quantity_ordered") > v)).alias("exceeds"),
        F.array_min(broken(map(float, min_rating), lambda v: F.col("vendor_rating") < v)).alias("rated_below"),
        F.coalesce(F.col("_vendor_lines") < min_lines, F.lit(False)).alias("is_new"),
        F.coalesce(F.col("_verdict") == "Reject", F.lit(False)).alias("rejected"), "po_amount")
    kinds = (evidence.groupBy("deviates", "exceeds", "rated_below", "is_new", "rejected")
             .agg(F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("amount")))
    choices = lines.sparkSession.range(1)
    for name, values, kind in [("max_deviation", max_deviation, "double"), ("max_quantity", max_quantity, "bigint"),
                               ("min_rating", min_rating, "double"), ("flag_new", flag_new, "boolean")]:
        choices = choices.withColumn(name, F.explode(F.array(*[F.lit(v).cast(kind) for v in sorted(set(values))])))
    pending = F.col("rejected") | (F.col("is_new") & F.col("flag_new"))
    for breaks in (F.col("deviates") >= F.col("max_deviation"), F.col("exceeds") >= F.col("max_quantity"),
                   F.col("rated_below") <= F.col("min_rating")):
        pending = pending | F.coalesce(breaks, F.lit(False))
    keys = ["max_deviation", "max_quantity", "min_rating", "flag_new"]
    # The lines are a few hundred rows by now, and the choices are the side that is always there.
    return (choices.join(F.broadcast(kinds), how="left").groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(pending, F.col("line_count"))), F.lit(0)).cast("bigint").alias("pending_lines"),
        F.coalesce(F.sum(F.when(pending, F.col("amount"))), F.lit(0.0)).alias("pending_amount"), F.sum("line_count").alias("_all"))
        .select(*keys, "pending_lines", "pending_amount", (F.try_divide("pending_lines", "_all") * 100.0).alias("pct_pending")))


APPROVAL_WHAT_IF_SQL = LINES_CTE_SQL + """
, v AS (SELECT vendor_name, count(*) AS n, avg(po_amount) AS m FROM lines WHERE vendor_name IS NOT NULL GROUP BY 1),
r AS (SELECT vendor_name, n, (rank() OVER (ORDER BY round(m, 8)) + (count(*) OVER (PARTITION BY round(m, 8)) - 1) / 2.0)
             / (SELECT count(*) FROM v) * 5 AS rating FROM v),
e AS (SELECT l.*, r.n, r.rating, rv.recommendation FROM lines l LEFT JOIN r USING (vendor_name)
      LEFT JOIN record_verdicts rv USING (record_id)),
c AS (SELECT d::DOUBLE AS max_deviation, q::BIGINT AS max_quantity, g::DOUBLE AS min_rating, f AS flag_new
      FROM (VALUES (10), (15), (20)) a(d), (VALUES (500), (1000), (2000)) b(q), (VALUES (2.5), (3.5), (4.5)) x(g),
           (VALUES (TRUE), (FALSE)) y(f)),
p AS (SELECT c.*, e.po_amount, abs(price_deviation_pct) > max_deviation OR quantity_ordered > max_quantity
             OR (flag_new AND coalesce(n < 3, FALSE)) OR coalesce(rating < min_rating, FALSE)
             OR coalesce(recommendation = 'Reject', FALSE) AS pending FROM c, e)
SELECT max_deviation, max_quantity, min_rating, flag_new, count(*) FILTER (pending) AS pending_lines,
       coalesce(sum(po_amount) FILTER (pending), 0) AS pending_amount,
       count(*) FILTER (pending) * 100.0 / count(*) AS pct_pending
FROM p GROUP BY ALL
"""


def approval_spend_rollup(decided: DataFrame) -> DataFrame:
    """Spend and lines by (status, vendor), by status, and in total, as one ``ROLLUP``.

    ``level`` is 0 for (status, vendor) rows with a vendor, 1 for status totals
    and 2 for the grand total.
    """
    rolled = decided.rollup("approval_status", "vendor_name").agg(
        F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("spend"),
        F.count(F.lit(1)).alias("line_count"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return (rolled.withColumn("level", level)
            .where((F.col("level") > 0) | F.col("vendor_name").isNotNull())
            .select("level", "approval_status", "vendor_name", "spend", "line_count"))


APPROVAL_SPEND_ROLLUP_SQL = "WITH dec AS (" + APPROVAL_DECISIONS_SQL + """)
SELECT 0 AS level, approval_status, vendor_name, coalesce(sum(po_amount), 0) AS spend, count(*) AS line_count
FROM dec WHERE vendor_name IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 1, approval_status, NULL, coalesce(sum(po_amount), 0), count(*) FROM dec GROUP BY 2
UNION ALL SELECT 2, NULL, NULL, coalesce(sum(po_amount), 0), count(*) FROM dec
"""


def exception_thresholds(lines: DataFrame, q: float = 0.9) -> DataFrame:
    """One row of exact q-quantiles of signed deviation, quantity and amount over all lines.

    All three come from one pass that counts equal values
    (see :func:`pharmaspend.functions.ranking.exact_quantiles`).
    """
    return exact_quantiles(lines, {"t_dev": F.col("price_deviation_pct"),
                                   "t_qty": F.col("quantity_ordered").cast("double"),
                                   "t_amt": F.col("po_amount")}, q)


def approx_exception_thresholds(lines: DataFrame, q: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """The same thresholds from one streaming-sketch pass (``percentile_approx``).

    The rank error is at most ``n / accuracy``; with the default that is a
    hundredth of what the exact version's users accept for very large tables.
    """
    return lines.agg(
        F.lit(float(q)).alias("q"),
        F.percentile_approx("price_deviation_pct", q, accuracy).alias("t_dev"),
        F.percentile_approx(F.col("quantity_ordered").cast("double"), q, accuracy).alias("t_qty"),
        F.percentile_approx("po_amount", q, accuracy).alias("t_amt"))


def flag_exceptions(lines: DataFrame, q: float = 0.9, thresholds: DataFrame | None = None) -> DataFrame:
    """Lines beyond the q-quantile of absolute deviation, quantity or amount, all columns kept.

    ``exception_type`` names the first test that holds. The deviation test
    compares the absolute deviation with the quantile of the signed deviation,
    as the original report does. The thresholds are one row, broadcast.
    """
    t = thresholds if thresholds is not None else exception_thresholds(lines, q)
    kind = (F.when(F.abs("price_deviation_pct") > F.col("t_dev"), "Price Exception")
            .when(F.col("quantity_ordered") > F.col("t_qty"), "Quantity Exception")
            .when(F.col("po_amount") > F.col("t_amt"), "Value Exception"))
    return (lines.crossJoin(F.broadcast(t.select("t_dev", "t_qty", "t_amt")))
            .withColumn("exception_type", kind)
            .where(F.col("exception_type").isNotNull())
            .drop("t_dev", "t_qty", "t_amt"))


def price_exceptions(lines: DataFrame, q: float = 0.9, thresholds: DataFrame | None = None) -> DataFrame:
    """:func:`flag_exceptions` reduced to the report columns."""
    return flag_exceptions(lines, q, thresholds).select(
        "record_id", "material_name", "vendor_name", "price_deviation_pct", "quantity_ordered",
        "po_amount", "exception_type")


PRICE_EXCEPTIONS_SQL = LINES_CTE_SQL + """
, t AS (SELECT quantile_cont(price_deviation_pct, 0.9) AS t_dev, quantile_cont(quantity_ordered, 0.9) AS t_qty,
               quantile_cont(po_amount, 0.9) AS t_amt FROM lines)
SELECT record_id, material_name, vendor_name, price_deviation_pct, quantity_ordered, po_amount,
       CASE WHEN abs(price_deviation_pct) > t_dev THEN 'Price Exception'
            WHEN quantity_ordered > t_qty THEN 'Quantity Exception' ELSE 'Value Exception' END AS exception_type
FROM lines, t
WHERE abs(price_deviation_pct) > t_dev OR quantity_ordered > t_qty OR po_amount > t_amt
"""


ALERT_COLUMNS = ["record_id", "material_name", "vendor_name", "quantity_ordered", "unit_price",
                 "po_amount", "price_deviation_pct", "approval_status", "approval_notes"]


def critical_alerts(decided: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Lines pending review whose absolute deviation exceeds ``threshold``."""
    return (decided.where((F.col("approval_status") == PENDING)
                          & (F.abs("price_deviation_pct") > threshold))
            .select(*ALERT_COLUMNS))


CRITICAL_ALERTS_SQL = "WITH dec AS (" + APPROVAL_DECISIONS_SQL.replace(
    "SELECT record_id, vendor_name, material_name, price_deviation_pct, quantity_ordered, po_amount,\n       vendor_rating,",
    "SELECT record_id, vendor_name, material_name, price_deviation_pct, quantity_ordered, po_amount,\n       unit_price, vendor_rating,") + """)
SELECT record_id, material_name, vendor_name, quantity_ordered, unit_price, po_amount, price_deviation_pct,
       approval_status, approval_notes
FROM dec WHERE approval_status = 'PENDING_REVIEW' AND abs(price_deviation_pct) > 15
"""


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Count, total amount (0 with no alerts) and mean amount of the alerts."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"),
                      F.coalesce(F.sum("po_amount"), F.lit(0.0)).alias("total_amount"),
                      F.avg("po_amount").alias("mean_amount"))


ALERT_SUMMARY_SQL = "WITH al AS (" + CRITICAL_ALERTS_SQL + """)
SELECT count(*) AS alert_count, coalesce(sum(po_amount), 0) AS total_amount, avg(po_amount) AS mean_amount FROM al
"""


def final_decisions(lines: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """Approve a line priced at most the overall median whose vendor is among the k most used.

    Ids ``DEC-00001`` onward follow ``record_id``; they are gapless because they
    are positions from :func:`pharmaspend.functions.ranking.with_positions`,
    not a single-partition window.
    """
    median = exact_quantiles(lines, {"_median": F.col("unit_price")}, 0.5)
    top = top_vendors_by_orders(lines, k).select("vendor_name", F.lit(True).alias("_top"))
    flagged = lines.join(F.broadcast(top), "vendor_name", "left").crossJoin(F.broadcast(median))
    status = F.when((F.col("unit_price") <= F.col("_median")) & F.coalesce("_top", F.lit(False)),
                    APPROVED).otherwise(PENDING)
    decided = flagged.select("record_id", "material_name", "vendor_name", "quantity_ordered",
                             "unit_price", "po_amount", status.alias("decision_status"),
                             F.lit(as_of).cast("date").alias("decision_date"))
    numbered = with_positions(decided, [F.asc("record_id")], "_pos")
    return numbered.withColumn("decision_id", F.format_string("DEC-%05d", F.col("_pos"))).drop("_pos")


FINAL_DECISIONS_SQL = LINES_CTE_SQL + """
, m AS (SELECT quantile_cont(unit_price, 0.5) AS med FROM lines),
t AS (SELECT vendor_name FROM lines WHERE vendor_name IS NOT NULL GROUP BY 1
      ORDER BY count(*) DESC, vendor_name LIMIT 10)
SELECT record_id, material_name, l.vendor_name, quantity_ordered, unit_price, po_amount,
       CASE WHEN unit_price <= med AND t.vendor_name IS NOT NULL THEN 'APPROVED' ELSE 'PENDING_REVIEW' END
         AS decision_status,
       DATE '{as_of}' AS decision_date,
       printf('DEC-%05d', row_number() OVER (ORDER BY record_id)) AS decision_id
FROM lines l LEFT JOIN t ON l.vendor_name = t.vendor_name, m
"""
