"""Raw export lines: layouts, quoting, coercion, quarantine and idempotent writes."""

from __future__ import annotations

from pharmaspend.sources import feed

HEADER14 = ("Material_Name,Material_Type,Vendor_Name,GMP_Compliance,Specification,Form,Material_Grade,"
            "Unit_Price,Benchmark_Price,Price_Deviation (%),Price_Tier,Quantity_Ordered,PO_Amount,Currency")
HEADER21 = HEADER14 + (",Supplier_Portal_Name,Portal_Price,Portal_Currency,Price_Source_Timestamp,"
                       "Portal_vs_Unit_Deviation (%),Portal_Validation_Status,Portal_Link")


def _lines(spark):
    # Invented export lines: a quoted vendor with a comma, NaN and blank numbers, CRLF,
    # a truncated line, an empty last line, a bad date and a repeated line.
    rows = [
        ("a.csv", 1, HEADER14 + "\r"),
        ("a.csv", 2, 'Acid,Reagent,"Smith, Jones & Co",Yes,≥99%,Powder,AR,12.50,12.00,4.17,Fair,10,125.00,USD\r'),
        ("a.csv", 3, "Acid,Reagent,V2,No,USP,Powder,AR,NaN,,x,Fair,7.0,1e2,EUR\r"),
        ("a.csv", 4, "Acid,Reagent,V2,No\r"),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, "Acid,Reagent,V2,No,USP,Powder,AR,NaN,,x,Fair,7.0,1e2,EUR\r"),
        ("b.csv", 1, HEADER21),
        ("b.csv", 2, "Base,Solvent,V3,Yes,BP,Liquid,LR,1,2,3,Low,4,5,INR,P,6,INR,31/02/2024,7,Valid,L"),
        ("b.csv", 3, "Base,Solvent,V3,Yes,BP,Liquid,LR,1,2,3,Low,4,5,INR,P,6,INR,2024-02-29,7,Valid,L"),
        ("b.csv", 3, "Base,Solvent,V3,Yes,BP,Liquid,LR,1,2,3,Low,4,5,INR,P,6,INR,2024-02-29,7,Valid,L"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_layouts_and_coercion(spark):
    out = {(r["file_name"], r["line_no"]): r for r in feed.parse_feed_lines(_lines(spark)).collect()}
    assert set(out) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("b.csv", 2), ("b.csv", 3)}
    first = out[("a.csv", 2)]
    assert first["vendor_name"] == "Smith, Jones & Co" and first["specification"] == "≥99%"
    assert first["layout"] == 14 and first["portal_name"] is None and first["currency"] == "USD"
    bad = out[("a.csv", 3)]
    assert (bad["unit_price"], bad["benchmark_price"], bad["price_deviation_pct"]) == (0.0, 0.0, 0.0)
    assert bad["quantity_ordered"] == 7 and bad["po_amount"] == 100.0
    assert out[("b.csv", 2)]["price_ts"] is None and out[("b.csv", 2)]["price_year"] is None
    assert out[("b.csv", 3)]["price_ts"].isoformat() == "2024-02-29T00:00:00"
    assert out[("b.csv", 3)]["price_month"] == 2 and out[("b.csv", 3)]["layout"] == 21


def test_quarantine_field_count(spark):
    q = feed.feed_quarantine(_lines(spark)).collect()
    assert [(r["file_name"], r["line_no"]) for r in q] == [("a.csv", 4)]
    assert q[0]["reason"] == "expected 14 fields, found 4"


def test_rerun_adds_nothing(spark, scratch):
    lines = _lines(spark)
    first = feed.write_feed_table(lines, f"{scratch}/lines", f"{scratch}/quarantine")
    second = feed.write_feed_table(lines, f"{scratch}/lines", f"{scratch}/quarantine")
    assert first == (5, 1) and second == (0, 0)
    assert spark.read.parquet(f"{scratch}/lines").count() == 5
