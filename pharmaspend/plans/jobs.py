"""Runnable jobs: each reads the warehouse tables under ``data_dir`` and returns one DataFrame.

A job wires tables to operators with the report's standing parameters, which
are keyword arguments so a scheduler can override them. Nothing runs until the
caller acts on the returned DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pharmaspend.operators import anomaly as ano
from pharmaspend.operators import corrections as cor
from pharmaspend.operators import currency as cur
from pharmaspend.operators import decisions as dec
from pharmaspend.operators import features as fea
from pharmaspend.operators import forecast as fc
from pharmaspend.operators import graph as gr
from pharmaspend.operators import lines as ln
from pharmaspend.operators import negotiations as neg
from pharmaspend.operators import predict as pr
from pharmaspend.operators import reports as rep
from pharmaspend.operators import similarity as sim
from pharmaspend.operators import sourcing as src
from pharmaspend.operators import spend as sp
from pharmaspend.operators import split_orders as so
from pharmaspend.operators import vendor_base as vb
from pharmaspend.operators import vendors as ven
from pharmaspend.plans import pages
from pharmaspend.session import stored
from pharmaspend.sources import feed, fixes, sinks
from pharmaspend.sources.results import publish, results_dir, stored_result
from pharmaspend.sources.tables import load_lines, read_table, unique_lines

# Standing report parameters.
AS_OF = dt.datetime(2026, 1, 1)
FOCUS_VENDOR = "Norvell Fine Chemicals Ltd"
FOCUS_MATERIAL = "Ethylsuccinate"
FOCUS_FORM = "Powder"
FOCUS_TYPE = "Reagent"
FOCUS_CREATOR = "buyer_004"
FOCUS_PO = 4500004146
LOCAL_CURRENCY = "INR"
SEARCH_BOUNDS = dict(lo=10.0, hi=500.0, start=dt.date(2024, 1, 1), end=dt.date(2025, 6, 30),
                     types=("Solvent", "Reagent"), vendors=())


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_lines(read_table(spark, data_dir, "price_records"))


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_verdicts")


# Spend and price figures.

def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "po_amount")
    return sp.dashboard_kpis(lines)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.monthly_price_trend(load_lines(spark, data_dir, "price_ts", "unit_price"))


def monthly_spend(spark: SparkSession, data_dir: str, by: str | None = None) -> DataFrame:
    return sp.monthly_spend(
        load_lines(spark, data_dir, "price_ts", "po_amount", "vendor_name", "material_name"), by)


def seasonal_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.seasonal_spend(load_lines(spark, data_dir, "po_amount", "price_ts"))


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.spend_by_currency(load_lines(spark, data_dir, "po_amount", "currency"))


def currency_split(spark: SparkSession, data_dir: str, local: str = LOCAL_CURRENCY) -> DataFrame:
    return sp.currency_split(load_lines(spark, data_dir, "currency"), local)


def spend_in_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return sp.spend_in_year(load_lines(spark, data_dir, "po_number", "created_ts", "po_amount"), year)


def orders_between(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return sp.orders_between(load_lines(spark, data_dir, "po_number", "created_ts", "po_amount"), start, end)


def user_po_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.user_po_stats(load_lines(spark, data_dir, "po_number", "created_by", "po_amount"))


def favourite_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.favourite_vendor(load_lines(spark, data_dir, "created_by", "vendor_name"))


def po_lookup(spark: SparkSession, data_dir: str, created_by: str = FOCUS_CREATOR,
              po_number: int = FOCUS_PO) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "po_number", "created_by", "po_amount")
    return sp.po_lookup(lines, created_by, po_number)


def large_orders(spark: SparkSession, data_dir: str, amount: float = 10000.0) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "po_number", "material_name", "vendor_name", "po_amount", "currency")
    return sp.large_orders(lines, amount)


def _in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = unique_lines(read_table(spark, data_dir, "price_records"), "vendor_name", "currency", "price_ts", "po_amount")
    return cur.spend_in_dollars(lines, read_table(spark, data_dir, "exchange_rates"))


def spend_in_dollars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The converted lines, stored as a table."""
    return stored_result(_in_dollars(spark, data_dir), results_dir(spark, out_dir, "spend_in_dollars"))


def vendor_spend_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.dollar_totals(_in_dollars(spark, data_dir), "vendor_name")


def currency_spend_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.dollar_totals(_in_dollars(spark, data_dir), "currency")


def _bought_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = unique_lines(read_table(spark, data_dir, "price_records"), "vendor_name", "material_name", "currency", "price_ts",
                         "quantity_ordered", "po_amount")
    return cur.with_dollars(lines, read_table(spark, data_dir, "exchange_rates"))


def spend_change_drivers(spark: SparkSession, data_dir: str, before: int | None = None, after: int | None = None) -> DataFrame:
    return cur.spend_change_drivers(_bought_in_dollars(spark, data_dir), before, after)


def vendor_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.vendor_loss_impact(_bought_in_dollars(spark, data_dir))


def sole_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.sole_sources(_bought_in_dollars(spark, data_dir))


def spend_for_vendor(spark: SparkSession, data_dir: str, vendor: str = FOCUS_VENDOR) -> DataFrame:
    return sp.spend_for_vendor(load_lines(spark, data_dir, "vendor_name", "po_amount"), vendor)


def avg_price_for_type(spark: SparkSession, data_dir: str, material_type: str = FOCUS_TYPE) -> DataFrame:
    return sp.avg_price_for_type(load_lines(spark, data_dir, "material_type", "unit_price"), material_type)


# Vendors.

def vendor_performance(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ven.vendor_performance(load_lines(spark, data_dir, "vendor_name", "po_amount", "price_ts"), as_of)


def top_vendors_by_price(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ven.top_vendors_by_price(load_lines(spark, data_dir, "vendor_name", "unit_price"), k)


def top_vendors_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ven.top_vendors_by_spend(load_lines(spark, data_dir, "vendor_name", "po_amount"), k)


def top_vendors_by_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ven.top_vendors_by_orders(load_lines(spark, data_dir, "vendor_name"), k)


def top_vendor_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ven.top_vendor_share(load_lines(spark, data_dir), k)


def small_order_vendors(spark: SparkSession, data_dir: str, q: float = 0.75) -> DataFrame:
    return ven.small_order_vendors(load_lines(spark, data_dir, "vendor_name", "po_amount"), q)


def vendor_material_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.vendor_material_matrix(load_lines(spark, data_dir, "material_name", "vendor_name"))


def relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.relationship_summary(load_lines(spark, data_dir, "material_name", "vendor_name"))


def vendor_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.vendor_rating(load_lines(spark, data_dir, "vendor_name", "po_amount"))


def vendor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.vendor_portfolio(load_lines(spark, data_dir, "material_name", "vendor_name", "po_amount"))


def consolidation_candidates(spark: SparkSession, data_dir: str, q: float = 0.5) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "po_amount")
    return ven.consolidation_candidates(lines, q)


def vendor_base_plan(spark: SparkSession, data_dir: str, sources: int = 2, out_dir: str | None = None) -> DataFrame:
    """The vendors to keep per material; those no longer needed are stored beside it."""
    sales = stored(vb.vendor_sales(unique_lines(read_table(spark, data_dir, "price_records"), "vendor_name", "material_name")))
    kept = stored(vb.kept_vendors(sales, sources))
    publish(vb.surplus_vendors(sales, kept), results_dir(spark, out_dir, "surplus_vendors"))
    return vb.vendor_base_plan(sales, kept)


def vendor_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.vendor_deviation(load_lines(spark, data_dir, "vendor_name", "price_deviation_pct"))


def vendor_po_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ven.vendor_po_stats(load_lines(spark, data_dir, "vendor_name", "po_amount"))


def cheapest_gmp_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "vendor_name", "gmp_compliance", "unit_price")
    return ven.cheapest_gmp_vendors(lines)


# Materials and sourcing.

def material_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.material_price_trend(load_lines(spark, data_dir, "material_name", "unit_price", "price_ts"))


def material_vendor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.material_vendor_stats(load_lines(spark, data_dir))


def pair_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.pair_history_summary(load_lines(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.market_comparison(load_lines(spark, data_dir))


def negotiation_targets(spark: SparkSession, data_dir: str, cut: float = 0.10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price")
    return src.negotiation_targets(lines, cut)


def alternative_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.alternative_vendors(load_lines(spark, data_dir))


def best_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.best_alternative(load_lines(spark, data_dir))


def benchmark_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "benchmark_price")
    return src.benchmark_gaps(lines, k)


def supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.supply_risk(load_lines(spark, data_dir, "material_name", "vendor_name", "po_amount"))


def high_risk_materials(spark: SparkSession, data_dir: str, max_vendors: int = 2) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "po_amount")
    return src.high_risk_materials(lines, max_vendors)


def order_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "quantity_ordered", "po_amount")
    return src.order_optimization(lines)


def top_savings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "quantity_ordered", "po_amount")
    return src.top_savings(lines, k)


def recent_transactions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "material_type", "vendor_name", "unit_price", "price_deviation_pct",
        "quantity_ordered", "price_ts")
    return src.recent_transactions(lines, k)


def price_history(spark: SparkSession, data_dir: str, vendor: str = FOCUS_VENDOR,
                  material: str = FOCUS_MATERIAL) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "quantity_ordered", "po_amount", "price_ts")
    return src.price_history(lines, vendor, material)


def most_expensive_materials(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price")
    return src.most_expensive_materials(lines, k)


def price_increases(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    months: int = 6) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "unit_price", "price_ts")
    return src.price_increases(lines, as_of, months)


def share_above_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "unit_price", "benchmark_price", "material_name")
    return src.share_above_benchmark(lines)


def vendor_form_trend(spark: SparkSession, data_dir: str, vendor: str = FOCUS_VENDOR,
                      form: str = FOCUS_FORM) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "vendor_name", "form", "unit_price", "price_ts")
    return src.vendor_form_trend(lines, vendor, form)


def material_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.material_briefs(load_lines(spark, data_dir))


# Line-level views.

def preview_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ln.preview_lines(_unique(spark, data_dir), n)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "unit_price", "price_ts", "material_name", "material_type", "vendor_name", "specification",
        "form", "material_grade")
    return ln.filter_domains(lines)


def filtered_lines(spark: SparkSession, data_dir: str, **bounds) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "material_type", "vendor_name", "unit_price", "price_ts")
    return ln.filtered_lines(lines, **{**SEARCH_BOUNDS, **bounds})


def first_per_material(spark: SparkSession, data_dir: str, **bounds) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "material_type", "vendor_name", "unit_price", "price_ts")
    return ln.first_per_material(lines, **{**SEARCH_BOUNDS, **bounds})


def high_deviation_lines(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "price_deviation_pct", "po_amount")
    return ln.high_deviation_lines(lines, threshold)


def benchmark_savings(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    return ln.benchmark_savings(load_lines(spark, data_dir, "price_deviation_pct", "po_amount"), threshold)


def portal_beats_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.portal_beats_contract(_unique(spark, data_dir))


def inventory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.inventory_gaps(_unique(spark, data_dir))


def derived_field_check(spark: SparkSession, data_dir: str, domain: str = ".example") -> DataFrame:
    return ln.derived_field_check(_unique(spark, data_dir), domain)


def verdict_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.verdict_attach(_unique(spark, data_dir), _verdicts(spark, data_dir))


# Decisions, exceptions and alerts.

def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "price_deviation_pct", "quantity_ordered", "po_amount")
    return dec.decide_lines(lines, _verdicts(spark, data_dir))


def approval_decisions(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "price_deviation_pct", "quantity_ordered", "po_amount")
    return dec.approval_decisions(lines, _verdicts(spark, data_dir), **thresholds)


def approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.approval_rates(_decided(spark, data_dir))


def approval_what_if(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    lines = load_lines(spark, data_dir, "vendor_name", "price_deviation_pct", "quantity_ordered", "po_amount")
    return dec.approval_what_if(lines, _verdicts(spark, data_dir), **thresholds)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cor.correction_impact(read_table(spark, data_dir, "price_records"), read_table(spark, data_dir, "price_record_fixes"),
                                 _verdicts(spark, data_dir))


def month_close_changes(spark: SparkSession, data_dir: str, close_days: int = 5) -> DataFrame:
    return cor.month_close_changes(read_table(spark, data_dir, "price_records"),
                                   read_table(spark, data_dir, "price_record_fixes"), close_days)


def split_orders(spark: SparkSession, data_dir: str, max_quantity: int = 1000, days: int = 7) -> DataFrame:
    return so.split_orders(read_table(spark, data_dir, "price_records"), max_quantity, days)


def approval_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.approval_spend_rollup(_decided(spark, data_dir))


def price_exceptions(spark: SparkSession, data_dir: str, q: float = 0.9) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "price_deviation_pct", "quantity_ordered", "po_amount")
    return dec.price_exceptions(lines, q)


def approx_exception_thresholds(spark: SparkSession, data_dir: str, q: float = 0.9) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "price_deviation_pct", "quantity_ordered", "po_amount")
    return dec.approx_exception_thresholds(lines, q)


def critical_alerts(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    return dec.critical_alerts(_decided(spark, data_dir), threshold)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.alert_summary(dec.critical_alerts(_decided(spark, data_dir)))


def alert_digest(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, k: int = 10) -> DataFrame:
    return rep.alert_digest(dec.critical_alerts(_decided(spark, data_dir)), as_of, k)


def exception_digest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return rep.exception_digest(dec.flag_exceptions(load_lines(spark, data_dir)), k)


def approval_digest(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return rep.approval_digest(_decided(spark, data_dir), k)


def alert_outbox(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The outbox rows, stored for a mailer."""
    digest = rep.alert_digest(dec.critical_alerts(_decided(spark, data_dir)), as_of)
    outbox = rep.alert_outbox(read_table(spark, data_dir, "alert_lists"), digest)
    return sinks.write_outbox(outbox, results_dir(spark, out_dir, "alert_outbox"))


def final_decisions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF.date(),
                    k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The final decisions, also written as dated CSV files."""
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "quantity_ordered", "po_amount")
    decided = stored(dec.final_decisions(lines, as_of, k))
    sinks.write_dated_csv(decided, results_dir(spark, out_dir, "decisions"), "final_decisions", as_of)
    return decided


def flatten_negotiations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.flatten_negotiations(read_table(spark, data_dir, "negotiation_replies"))


# Features, search and models.

def negotiation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return neg.negotiation_savings(read_table(spark, data_dir, "negotiation_replies"), load_lines(
        spark, data_dir, "vendor_name", "material_name", "unit_price", "quantity_ordered"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_type", "vendor_name", "gmp_compliance", "specification", "form",
        "material_grade", "unit_price", "benchmark_price", "price_deviation_pct",
        "quantity_ordered", "po_amount", "price_ts")
    return fea.feature_table(lines)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_type", "vendor_name", "gmp_compliance", "specification", "form",
        "material_grade", "unit_price", "benchmark_price", "price_deviation_pct",
        "quantity_ordered", "po_amount", "price_ts")
    return fea.standardize(fea.feature_table(lines))


def pca_projection(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    # The scaled table feeds both the covariance pass and the projection.
    scaled = fea.standardize(fea.feature_table(load_lines(spark, data_dir)))
    return fea.pca_projection(scaled.persist(StorageLevel.MEMORY_AND_DISK), k)


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_type", "vendor_name", "gmp_compliance", "specification", "form",
        "material_grade", "unit_price", "benchmark_price", "price_deviation_pct",
        "quantity_ordered", "po_amount", "price_ts")
    return fea.feature_text(fea.feature_table(lines))


def record_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_type", "vendor_name", "gmp_compliance", "specification", "form",
        "material_grade", "unit_price", "benchmark_price", "price_deviation_pct",
        "quantity_ordered", "po_amount", "price_ts")
    return sim.record_embeddings(lines)


# What embedding, choosing seeds and comparing hits read of a line.
SEARCHED_COLUMNS = ["material_name", "material_type", "vendor_name", "gmp_compliance", "specification", "form", "material_grade",
                    "unit_price", "benchmark_price", "price_deviation_pct", "quantity_ordered", "po_amount", "price_ts"]


def _search_seeds(purchase: DataFrame) -> DataFrame:
    return ln.first_per_material(purchase, **SEARCH_BOUNDS).select("record_id")


def similar_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    purchase = load_lines(spark, data_dir, *SEARCHED_COLUMNS)
    vectors = stored(sim.record_embeddings(purchase))
    bounds = {key: SEARCH_BOUNDS[key] for key in ("lo", "hi", "start", "end")}
    return sim.similar_records(vectors, _search_seeds(purchase), k, **bounds)


def compare_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    purchase = load_lines(spark, data_dir, *SEARCHED_COLUMNS)
    return sim.compare_matches(similar_records(spark, data_dir, k), purchase)


def similar_price_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    purchase = load_lines(spark, data_dir, *SEARCHED_COLUMNS)
    bounds = {key: SEARCH_BOUNDS[key] for key in ("lo", "hi", "start", "end")}
    return pages.similar_price_search(purchase, _search_seeds(purchase), k, **bounds).main


def price_anomalies(spark: SparkSession, data_dir: str, contamination: float = 0.05) -> DataFrame:
    return ano.price_anomalies(load_lines(spark, data_dir), contamination)


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    purchase = load_lines(spark, data_dir)
    return pages.price_prediction(purchase, read_table(spark, data_dir, "price_requests")).main


def prediction_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    purchase = load_lines(spark, data_dir)
    page = pages.price_prediction(purchase, read_table(spark, data_dir, "price_requests"))
    return page.sides["prediction_vs_history"]


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    model = pr.fit_price_model(load_lines(spark, data_dir))
    return pr.feature_importance(model, spark, k)


def spend_forecast(spark: SparkSession, data_dir: str, by: str | None = "vendor") -> DataFrame:
    return fc.forecast_spend(load_lines(
        spark, data_dir, "vendor_name", "material_name", "price_ts", "po_amount"), by)


# Supplier graph.

def _edges(spark: SparkSession, data_dir: str, min_lines: int = 3) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name")
    return gr.supplier_edges(lines, min_lines).checkpoint(eager=True)


def supplier_edges(spark: SparkSession, data_dir: str, min_lines: int = 3) -> DataFrame:
    return gr.supplier_edges(load_lines(spark, data_dir, "material_name", "vendor_name"), min_lines)


def supplier_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    purchase = load_lines(spark, data_dir)
    return gr.supplier_nodes(purchase, gr.supplier_edges(purchase))


def strong_edges(spark: SparkSession, data_dir: str, min_weight: int = 10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name")
    return gr.strong_edges(gr.supplier_edges(lines), min_weight)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.graph_summary(gr.supplier_edges(load_lines(spark, data_dir, "material_name", "vendor_name")))


def degree_centrality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name")
    return gr.degree_centrality(gr.supplier_edges(lines), k)


def betweenness_centrality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return gr.betweenness_centrality(_edges(spark, data_dir), k)


def approx_betweenness(spark: SparkSession, data_dir: str, sample: int = 64) -> DataFrame:
    return gr.approx_betweenness(_edges(spark, data_dir), sample)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.components(_edges(spark, data_dir))


def network_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.diameter(_edges(spark, data_dir))


def supplier_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.communities(_edges(spark, data_dir))


def supplier_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.supplier_network(load_lines(spark, data_dir, "material_name", "vendor_name")).main


# Ingest and corrections.

def ingest_price_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed lines of the exports, stored as a table with the malformed lines beside it."""
    received = read_table(spark, data_dir, "feed_lines")
    publish(feed.feed_quarantine(received), results_dir(spark, out_dir, "feed_quarantine"))
    return stored_result(feed.parse_feed_lines(received), results_dir(spark, out_dir, "feed_table"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_quarantine(read_table(spark, data_dir, "feed_lines"))


def fix_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixes.fix_quarantine(read_table(spark, data_dir, "price_records"),
                                read_table(spark, data_dir, "price_record_fixes"))


def negotiation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.negotiation_quarantine(read_table(spark, data_dir, "negotiation_replies"))


def derived_field_mismatch_counts(spark: SparkSession, data_dir: str, domain: str = ".example") -> DataFrame:
    return ln.mismatch_counts(ln.derived_field_check(_unique(spark, data_dir), domain))


def price_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_type", "vendor_name", "gmp_compliance", "specification", "form",
        "material_grade", "unit_price", "quantity_ordered", "price_ts")
    return pr.holdout_errors(pr.model_lines(lines))


def spend_forecast_tail(spark: SparkSession, data_dir: str, by: str | None = "vendor") -> DataFrame:
    lines = load_lines(
        spark, data_dir, "vendor_name", "material_name", "price_ts", "po_amount")
    return fc.forecast_tail(fc.forecast_spend(lines, by))


def forecast_backtest(spark: SparkSession, data_dir: str, by: str | None = "vendor",
                      cutoffs: list[dt.date] | None = None) -> DataFrame:
    lines = load_lines(spark, data_dir, "vendor_name", "material_name", "price_ts", "po_amount")
    return fc.forecast_backtest(lines, by, cutoffs)


def forecast_accuracy(spark: SparkSession, data_dir: str, by: str | None = "vendor") -> DataFrame:
    return fc.backtest_summary(forecast_backtest(spark, data_dir, by))


def csv_export_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all purchase lines as CSV files, and load those files as a stored table."""
    files = feed.write_export_csv(_unique(spark, data_dir), results_dir(spark, out_dir, "line_export"))
    return stored_result(feed.read_export_csv(spark, files), results_dir(spark, out_dir, "imported_lines"))


def apply_record_fixes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrected lines, stored as a table with the corrections of unknown lines beside it."""
    records, changes = read_table(spark, data_dir, "price_records"), read_table(spark, data_dir, "price_record_fixes")
    publish(fixes.fix_quarantine(records, changes), results_dir(spark, out_dir, "fix_quarantine"))
    return stored_result(fixes.apply_record_fixes(records, changes), results_dir(spark, out_dir, "corrected_lines"))


# Pages.

def procurement_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.procurement_dashboard(load_lines(spark, data_dir)).main


def vendor_intelligence(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return pages.vendor_intelligence(load_lines(spark, data_dir), as_of).main


def spend_optimizer(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "price_deviation_pct", "po_amount")
    return pages.spend_optimizer(lines, threshold).main


def recommendation_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.recommendation_agent(load_lines(spark, data_dir),
                                      read_table(spark, data_dir, "negotiation_replies")).main


def decision_layer(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    lines = load_lines(
        spark, data_dir, "material_name", "vendor_name", "unit_price", "price_deviation_pct", "quantity_ordered", "po_amount")
    return pages.decision_layer(lines, _verdicts(spark, data_dir), read_table(spark, data_dir, "alert_lists"), as_of,
                                results_dir(spark, out_dir, "decisions")).main


# A standing question for the SQL assistant: spend and lines per vendor and currency.
ASSISTANT_QUESTION = """
SELECT vendor_name, currency, count(*) AS line_count, sum(po_amount) AS spend
FROM pharma_data WHERE vendor_name IS NOT NULL
GROUP BY vendor_name, currency
"""


def sql_assistant(spark: SparkSession, data_dir: str, query: str = ASSISTANT_QUESTION) -> DataFrame:
    return pages.sql_assistant(spark, load_lines(spark, data_dir), query)
