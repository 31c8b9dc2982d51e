"""Supplier-graph metrics against brute-force Python on known small graphs."""

from __future__ import annotations

from collections import deque
from itertools import combinations

import pytest

from pharmaspend.operators import graph
from tests.builders import lines_frame


def _brute(edges):
    """Degree, betweenness (normalised), components and diameter by direct enumeration."""
    adj = {}
    for v, m in edges:
        a, b = f"vendor:{v}", f"material:{m}"
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    nodes = sorted(adj)
    n = len(nodes)

    def bfs(s):
        dist, sigma, q = {s: 0}, {s: 1}, deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y], sigma[y] = dist[x] + 1, 0
                    q.append(y)
                if dist[y] == dist[x] + 1:
                    sigma[y] += sigma[x]
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    bc = {v: 0.0 for v in nodes}
    for s, t in combinations(nodes, 2):
        ds, ss = info[s]
        if t not in ds:
            continue
        dt_, st = info[t]
        for v in nodes:
            if v in (s, t) or v not in ds or v not in dt_:
                continue
            if ds[v] + dt_[v] == ds[t]:
                bc[v] += ss[v] * st[v] / ss[t]
    scale = 2.0 / ((n - 1) * (n - 2)) if n >= 3 else None
    comps = {}
    for v in nodes:
        comps[v] = min(info[v][0])
    connected = all(len(info[s][0]) == n for s in nodes)
    diam = max(max(info[s][0].values()) for s in nodes) if connected else None
    return adj, {v: (bc[v] * scale if scale else None) for v in nodes}, comps, connected, diam


SHAPES = {
    "path": [("A", "m1"), ("B", "m1"), ("B", "m2"), ("C", "m2")],
    "star": [(v, "hub") for v in "ABCDE"],
    "bridged": [(v, m) for v in "ABC" for m in ("x1", "x2")] + [(v, m) for v in "DEF" for m in ("y1", "y2")]
               + [("C", "y1")],
    "two_parts": [("A", "m1"), ("B", "m1"), ("C", "m2"), ("D", "m2"), ("D", "m3")],
    "same_name": [("Acid", "Acid"), ("B", "Acid"), ("B", "m2")],
}


def _edges_df(spark, pairs):
    # Three lines per pair, so every vendor passes the minimum of three lines.
    rows = [{"vendor_name": v, "material_name": m} for v, m in pairs for _ in range(3)]
    return graph.supplier_edges(lines_frame(spark, rows))


@pytest.mark.parametrize("shape", sorted(SHAPES))
def test_metrics_match_brute_force(spark, shape):
    pairs = SHAPES[shape]
    adj, bc, comps, connected, diam = _brute(pairs)
    edges = _edges_df(spark, pairs).checkpoint(eager=True)
    got_bc = {f"{r['kind']}:{r['name']}": r["betweenness"] for r in graph.betweenness_table(edges).collect()}
    assert got_bc.keys() == bc.keys()
    for v, b in bc.items():
        assert got_bc[v] == pytest.approx(b, abs=1e-12)
    deg = {f"{r['kind']}:{r['name']}": r["degree"] for r in graph.degree_table(edges).collect()}
    assert deg == {v: len(ns) for v, ns in adj.items()}
    got_comp = {f"{r['kind']}:{r['name']}": r for r in graph.components(edges).collect()}
    assert {v: r["component_id"] for v, r in got_comp.items()} == comps
    assert all(r["is_connected"] == connected for r in got_comp.values())
    d = graph.diameter(edges).first()
    assert d["is_connected"] == connected and d["diameter"] == diam


def test_sampled_betweenness_with_all_sources_is_exact(spark):
    edges = _edges_df(spark, SHAPES["bridged"]).checkpoint(eager=True)
    exact = {(r["kind"], r["name"]): r["betweenness"] for r in graph.betweenness_table(edges).collect()}
    approx = {(r["kind"], r["name"]): r["betweenness_estimate"]
              for r in graph.approx_betweenness(edges, sample=100).collect()}
    assert approx == pytest.approx(exact)


def test_communities_find_planted_clusters(spark):
    edges = _edges_df(spark, SHAPES["bridged"]).checkpoint(eager=True)
    out = graph.communities(edges).collect()
    groups = [set(r["members"]) for r in out]
    assert sum(len(g) for g in groups) == 10
    left = {"vendor:A", "vendor:B", "vendor:C", "material:x1", "material:x2"}
    assert any(left <= g or g <= left for g in groups)
    membership = spark.createDataFrame([(m, r["community"]) for r in out for m in r["members"]],
                                       "node string, community int")
    assert graph.modularity(edges, membership) > 0.3


def test_edges_need_enough_vendor_lines(spark):
    rows = ([{"vendor_name": "Big", "material_name": "m"}] * 3 + [{"vendor_name": "Small", "material_name": "m"}] * 2
            + [{"vendor_name": "Big", "material_name": None}])
    edges = graph.supplier_edges(lines_frame(spark, rows)).collect()
    assert [(r["vendor_name"], r["material_name"], r["weight"]) for r in edges] == [("Big", "m", 3)]
    summary = graph.graph_summary(graph.supplier_edges(lines_frame(spark, rows))).first()
    assert (summary["node_count"], summary["edge_count"], summary["total_weight"]) == (2, 1, 3)
