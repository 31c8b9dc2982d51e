"""Business pages: one main table per page plus the side tables the page shows.

Each page returns a :class:`Page`; nothing runs until a table is acted on, and
tables sharing inputs share their plan prefix, so Spark can reuse the exchanges
of a common aggregate within one action.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pharmaspend.operators import anomaly, decisions, graph, lines, predict, reports, similarity
from pharmaspend.operators import sourcing, spend, vendors
from pharmaspend.session import checkpoint_dir, stored
from pharmaspend.sources import sinks


@dataclass
class Page:
    main: DataFrame
    sides: dict[str, DataFrame] = field(default_factory=dict)


def procurement_dashboard(purchase: DataFrame, with_anomalies: bool = True) -> Page:
    """Headline KPIs, with the monthly price trend, top vendors by price and anomaly flags."""
    sides = {"monthly_price_trend": spend.monthly_price_trend(purchase),
             "top_vendors_by_price": vendors.top_vendors_by_price(purchase, 10)}
    if with_anomalies:
        sides["price_anomalies"] = anomaly.price_anomalies(purchase)
    return Page(spend.dashboard_kpis(purchase), sides)


def vendor_intelligence(purchase: DataFrame, as_of: dt.datetime) -> Page:
    """Vendor performance, with the vendor-material order matrix and relationship counts."""
    return Page(vendors.vendor_performance(purchase, as_of),
                {"vendor_material_matrix": vendors.vendor_material_matrix(purchase),
                 "relationship_summary": vendors.relationship_summary(purchase)})


def spend_optimizer(purchase: DataFrame, threshold: float = 10.0) -> Page:
    """Lines far from benchmark, with the savings estimate, top vendors and small-order vendors."""
    return Page(lines.high_deviation_lines(purchase, threshold),
                {"benchmark_savings": lines.benchmark_savings(purchase, threshold),
                 "top_vendors_by_spend": vendors.top_vendors_by_spend(purchase, 10),
                 "small_order_vendors": vendors.small_order_vendors(purchase, 0.75)})


def recommendation_agent(purchase: DataFrame, replies: DataFrame) -> Page:
    """Evidence per material plus negotiation, alternative, consolidation and risk tables.

    Written advice is left to a reader of the evidence; the page holds the data.
    """
    return Page(sourcing.material_briefs(purchase), {
        "negotiation_targets": sourcing.negotiation_targets(purchase),
        "alternative_vendors": sourcing.alternative_vendors(purchase),
        "best_alternative": sourcing.best_alternative(purchase),
        "consolidation_candidates": vendors.consolidation_candidates(purchase),
        "benchmark_gaps": sourcing.benchmark_gaps(purchase),
        "seasonal_spend": spend.seasonal_spend(purchase),
        "supply_risk": sourcing.supply_risk(purchase),
        "high_risk_materials": sourcing.high_risk_materials(purchase),
        "flatten_negotiations": reports.flatten_negotiations(replies),
        "negotiation_quarantine": reports.negotiation_quarantine(replies),
    })


def decision_layer(purchase: DataFrame, verdicts: DataFrame, alert_lists: DataFrame,
                   as_of: dt.datetime, out_dir: str | None = None) -> Page:
    """Approval decisions with rates, spend rollup, critical alerts, digest and outbox.

    With ``out_dir`` the decisions go to a dated CSV folder and the outbox rows
    to a Parquet table beside it.
    """
    decided = stored(decisions.decide_lines(purchase, verdicts))
    main = decided.select(*decisions.DECISION_COLUMNS)
    alerts = decisions.critical_alerts(decided)
    digest = reports.alert_digest(alerts, as_of)
    outbox = reports.alert_outbox(alert_lists, digest)
    if out_dir:
        sinks.write_dated_csv(main, out_dir, "decisions", as_of.date())
        outbox = sinks.write_outbox(outbox, f"{out_dir.rstrip('/')}/alert_outbox")
    return Page(main, {"approval_rates": decisions.approval_rates(decided),
                       "approval_spend_rollup": decisions.approval_spend_rollup(decided),
                       "critical_alerts": alerts,
                       "alert_summary": decisions.alert_summary(alerts),
                       "alert_digest": digest,
                       "alert_outbox": outbox})


def supplier_network(purchase: DataFrame, min_lines: int = 3) -> Page:
    """Per-node degree and betweenness, with edges, components, diameter and counts."""
    edges = graph.supplier_edges(purchase, min_lines)
    paths = graph.shortest_paths(edges)
    deps = graph.betweenness_table(edges, paths=paths)
    main = graph.degree_table(edges).join(deps, ["kind", "name"])
    return Page(main.select("kind", "name", "degree", "degree_centrality", "betweenness"), {
        "edges": edges,
        "nodes": graph.supplier_nodes(purchase, edges),
        "components": graph.components(edges),
        "diameter": graph.diameter(edges, paths),
        "graph_summary": graph.graph_summary(edges),
    })


def similar_price_search(purchase: DataFrame, seeds: DataFrame, k: int = 10,
                         vectors_path: str | None = None, **bounds) -> Page:
    """Embed every line, store the vectors (at ``vectors_path`` if given), search around the seeds, compare hits."""
    vectors = similarity.record_embeddings(purchase)
    if vectors_path:
        similarity.write_vectors(vectors, vectors_path)
        vectors = purchase.sparkSession.read.parquet(vectors_path)
    else:
        vectors = stored(vectors)
    matches = similarity.similar_records(vectors, seeds, k, **bounds)
    return Page(similarity.compare_matches(matches, purchase),
                {"vectors": vectors, "matches": matches})


def price_prediction(purchase: DataFrame, requests: DataFrame, model_dir: str | None = None) -> Page:
    """Fit, save, reload and score; with held-out error and split counts as side tables."""
    spark = purchase.sparkSession
    model_dir = model_dir or f"{checkpoint_dir(spark)}/models/price-{uuid.uuid4().hex}"
    purchase = predict.model_lines(purchase)
    predict.save_model(predict.fit_price_model(purchase), model_dir)
    model = predict.load_model(model_dir)
    predicted = predict.predict_prices(model, requests)
    return Page(predicted, {
        "prediction_vs_history": predict.prediction_vs_history(predicted, requests, purchase),
        "feature_importance": predict.feature_importance(model, spark),
        "holdout_errors": predict.holdout_errors(purchase),
    })


def sql_assistant(spark: SparkSession, purchase: DataFrame, query: str, args: dict | None = None,
                  view: str = "pharma_data") -> DataFrame:
    """Run SQL text over the purchase lines registered as ``view``."""
    sinks.register(purchase, view)
    return sinks.run_sql(spark, query, args)
