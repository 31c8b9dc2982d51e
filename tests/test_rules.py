"""Approval rules, ratings, exceptions and final decisions on hand-built lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pharmaspend.operators import decisions, vendors
from pharmaspend.sources.tables import purchase_lines
from tests.builders import lines_frame


def test_vendor_rating_average_rank(spark):
    rows = [{"vendor_name": v, "po_amount": a} for v, a in [("A", 1.0), ("B", 2.0), ("C", 2.0), ("D", 3.0)]]
    got = {r["vendor_name"]: r["vendor_rating"]
           for r in vendors.vendor_rating(purchase_lines(lines_frame(spark, rows))).collect()}
    assert got == {"A": 1.25, "B": 3.125, "C": 3.125, "D": 5.0}


def test_rules_boundaries_and_notes(spark):
    rows = (
        # Vendor H has three lines, vendor N two (new); amounts make H the top-rated vendor.
        [{"vendor_name": "H", "po_amount": 1000.0, "price_deviation_pct": d, "quantity_ordered": q}
         for d, q in [(15.0, 1000), (-15.01, 1001), (None, None)]]
        + [{"vendor_name": "N", "po_amount": 1.0}, {"vendor_name": "N", "po_amount": 1.0}]
        + [{"vendor_name": None, "po_amount": 5.0, "price_deviation_pct": float("nan")}]
    )
    verdicts = spark.createDataFrame([(1, "Reject"), (2, "reject "), (4, "Reject")],
                                     "record_id bigint, recommendation string")
    decided = {r["record_id"]: r for r in
               decisions.approval_decisions(purchase_lines(lines_frame(spark, rows)), verdicts).collect()}
    assert decided[1]["approval_notes"] == "AI recommendation to reject; "
    assert decided[2]["approval_notes"] == "High price deviation; Large quantity order; "
    assert decided[3]["approval_status"] == "APPROVED" and decided[3]["approval_notes"] == ""
    assert decided[4]["approval_notes"] == "New vendor; Low-rated vendor; AI recommendation to reject; "
    assert decided[5]["approval_notes"] == "New vendor; Low-rated vendor; "
    assert decided[6]["approval_status"] == "APPROVED" and decided[6]["vendor_rating"] is None


def test_exceptions_take_first_test(spark):
    rows = [{"price_deviation_pct": float(i % 7) - 3.0, "quantity_ordered": i, "po_amount": float(i)}
            for i in range(1, 21)] + [{"price_deviation_pct": 50.0, "quantity_ordered": 99, "po_amount": 999.0}]
    out = decisions.price_exceptions(purchase_lines(lines_frame(spark, rows))).collect()
    kinds = {r["record_id"]: r["exception_type"] for r in out}
    assert kinds[21] == "Price Exception"
    assert set(kinds.values()) <= {"Price Exception", "Quantity Exception", "Value Exception"}


def test_final_decision_ids_are_gapless(spark):
    rows = [{"record_id": 10 * i + 7, "vendor_name": f"V{i % 3}", "unit_price": float(i)} for i in range(1, 40)]
    out = decisions.final_decisions(purchase_lines(lines_frame(spark, rows)), dt.date(2026, 1, 1), k=2)
    got = sorted((r["record_id"], r["decision_id"]) for r in out.collect())
    assert [d for _, d in got] == [f"DEC-{i:05d}" for i in range(1, 40)]
    approved = out.where(F.col("decision_status") == "APPROVED").select("vendor_name").distinct().collect()
    assert {r["vendor_name"] for r in approved} <= {"V0", "V1", "V2"}
