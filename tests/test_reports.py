"""Digests, outbox, negotiation replies, derived-field checks and dated files."""

from __future__ import annotations

import datetime as dt
import glob

from pharmaspend.operators import decisions, lines
from pharmaspend.sources.tables import purchase_lines
from tests.builders import lines_frame

AS_OF = dt.datetime(2026, 1, 1)


def _decided(spark):
    rows = [{"vendor_name": "V", "price_deviation_pct": 20.0, "po_amount": float(a), "record_id": rid}
            for rid, a in [(5, 100.0), (3, 300.0), (9, 300.0), (1, 50.0)]]
    return decisions.decide_lines(purchase_lines(lines_frame(spark, rows)))


def test_derived_field_check(spark):
    rows = [
        {"unit_price": 110.0, "benchmark_price": 100.0, "price_deviation_pct": 10.0, "price_tier": "High",
         "quantity_ordered": 2, "po_amount": 220.0, "portal_name": "Lab Hub", "material_name": "Citric Acid",
         "portal_link": "https://labhub.example/Citric_Acid", "portal_price": 100.0, "portal_deviation_pct": 10.0},
        {"unit_price": 110.0, "benchmark_price": 0.0, "price_deviation_pct": 3.0, "price_tier": "Low",
         "quantity_ordered": 2, "po_amount": 999.0},
    ]
    out = {r["record_id"]: r for r in lines.derived_field_check(lines_frame(spark, rows)).collect()}
    assert out[1]["mismatches"] == [] and out[1]["calc_tier"] == "High"
    assert out[2]["calc_deviation_pct"] is None and out[2]["mismatches"] == ["po_amount"]
    counts = lines.mismatch_counts(lines.derived_field_check(lines_frame(spark, rows))).collect()
    assert [(r["column"], r["mismatch_count"]) for r in counts] == [("po_amount", 1)]
