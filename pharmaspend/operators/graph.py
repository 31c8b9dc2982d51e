"""The vendor-material supplier graph and its metrics, computed with iterated joins.

Nodes are ``(kind, name)`` with kind ``vendor`` or ``material``, so a vendor and
a material that share a name stay distinct; inside the iterations a node is
the text ``kind:name``, whose order equals ``(kind, name)`` order. Edges join a
vendor to each material it sold, for vendors with enough lines; metrics treat
them as undirected and unweighted.

Every iteration is a join plus an aggregate, and its result is checkpointed to
the shared checkpoint folder, so lineage stays short and a lost executor
re-reads the last level instead of recomputing the whole traversal.

Exact betweenness and the diameter need a breadth-first search from every node,
whose state has one row per reachable pair: nodes squared. For graphs where
that is too large, :func:`approx_betweenness` runs the same search from a hashed
sample of sources and scales the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.functions.ranking import rank_key, ranked, ranked_top_k
from pharmaspend.session import checkpoint_dir, stored


def supplier_edges(lines: DataFrame, min_lines: int = 3) -> DataFrame:
    """``(vendor_name, material_name, weight)`` for vendors with at least ``min_lines`` lines."""
    vendors = (lines.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name")
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_lines)
               .select("vendor_name"))
    pairs = (lines.where(F.col("vendor_name").isNotNull() & F.col("material_name").isNotNull())
             .groupBy("vendor_name", "material_name").agg(F.count(F.lit(1)).alias("weight")))
    return pairs.join(vendors, "vendor_name", "left_semi")


def supplier_nodes(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Graph nodes with their line count in the whole table and display size ``min(count / 2, 25)``."""
    vendor_counts = (lines.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name")
                     .agg(F.count(F.lit(1)).alias("line_count"))
                     .join(edges.select("vendor_name").distinct(), "vendor_name", "left_semi")
                     .select(F.lit("vendor").alias("kind"), F.col("vendor_name").alias("name"), "line_count"))
    material_counts = (lines.where(F.col("material_name").isNotNull()).groupBy("material_name")
                       .agg(F.count(F.lit(1)).alias("line_count"))
                       .join(edges.select("material_name").distinct(), "material_name", "left_semi")
                       .select(F.lit("material").alias("kind"), F.col("material_name").alias("name"),
                               "line_count"))
    return (vendor_counts.unionByName(material_counts)
            .withColumn("size", F.least(F.col("line_count") / 2.0, F.lit(25.0))))


def strong_edges(edges: DataFrame, min_weight: int = 10) -> DataFrame:
    """Edges whose line count reaches ``min_weight``."""
    return edges.where(F.col("weight") >= min_weight)


def graph_summary(edges: DataFrame) -> DataFrame:
    """Vendor, material and total node counts, edge count and total weight."""
    return edges.agg(
        F.count_distinct("vendor_name").alias("vendor_nodes"),
        F.count_distinct("material_name").alias("material_nodes"),
        F.count(F.lit(1)).alias("edge_count"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"),
    ).select("vendor_nodes", "material_nodes",
             (F.col("vendor_nodes") + F.col("material_nodes")).alias("node_count"),
             "edge_count", "total_weight")


def _vkey(c: str):
    return F.concat(F.lit("vendor:"), F.col(c))


def _mkey(c: str):
    return F.concat(F.lit("material:"), F.col(c))


def node_keys(edges: DataFrame) -> DataFrame:
    """One row per node: ``node`` text key, ``kind`` and ``name``."""
    v = edges.select(_vkey("vendor_name").alias("node"), F.lit("vendor").alias("kind"),
                     F.col("vendor_name").alias("name"))
    m = edges.select(_mkey("material_name").alias("node"), F.lit("material").alias("kind"),
                     F.col("material_name").alias("name"))
    return v.union(m).distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(src, dst)``."""
    a = edges.select(_vkey("vendor_name").alias("src"), _mkey("material_name").alias("dst"))
    b = edges.select(_mkey("material_name").alias("src"), _vkey("vendor_name").alias("dst"))
    return a.union(b)


def _split_key(df: DataFrame, col: str = "node") -> DataFrame:
    kind = F.substring_index(F.col(col), ":", 1)
    name = F.expr(f"substring({col}, length(substring_index({col}, ':', 1)) + 2)")
    return df.withColumn("kind", kind).withColumn("name", name)


def degree_table(edges: DataFrame) -> DataFrame:
    """``kind, name, degree, degree_centrality`` for every node; centrality is ``degree / (n - 1)``."""
    deg = adjacency(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    n = node_keys(edges).agg(F.count(F.lit(1)).alias("_n"))
    out = deg.crossJoin(F.broadcast(n)).withColumn(
        "degree_centrality", F.when(F.col("_n") > 1, F.col("degree") / (F.col("_n") - 1)))
    return _split_key(out).select("kind", "name", "degree", "degree_centrality")


def degree_centrality(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes with the highest degree centrality, ties by kind then name."""
    return ranked_top_k(degree_table(edges),
                        [rank_key("degree_centrality").desc_nulls_last(), F.asc("kind"), F.asc("name")],
                        k, "rank")


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def components(edges: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation.

    Each round a node takes the smallest label among itself and its neighbours;
    rounds stop when no label changes, after at most the graph's diameter.
    One row per node: ``component_id`` (the smallest ``kind:name`` in it),
    ``component_size``, ``component_count`` and ``is_connected``.
    """
    adj = _checkpointed(adjacency(edges))
    labels = _checkpointed(node_keys(edges).select("node", F.col("node").alias("label")))
    while True:
        offered = adj.join(labels, adj["src"] == labels["node"]).select(
            F.col("dst").alias("node"), "label")
        new = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        new = _checkpointed(new)
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    count = sizes.agg(F.count(F.lit(1)).alias("component_count"))
    out = labels.join(sizes, "label").crossJoin(F.broadcast(count))
    return _split_key(out).select(
        "kind", "name", F.col("label").alias("component_id"), "component_size", "component_count",
        (F.col("component_count") == 1).alias("is_connected"))


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Breadth-first search from every source at once: ``(src, node, dist, sigma)``.

    ``sigma`` counts the shortest paths from ``src`` to ``node``. Each round
    expands the frontier by one edge and keeps pairs not reached before.
    ``sources`` (a ``node`` column) limits the search to some sources.
    """
    adj = _checkpointed(adjacency(edges))
    starts = sources if sources is not None else node_keys(edges).select("node")
    frontier = _checkpointed(starts.select(F.col("node").alias("src"), "node", F.lit(0).alias("dist"),
                                           F.lit(1.0).alias("sigma")))
    reached = frontier
    level = 0
    while True:
        level += 1
        step = (frontier.join(adj, frontier["node"] == adj["src"]).drop(adj["src"])
                .groupBy(frontier["src"], F.col("dst").alias("node"))
                .agg(F.sum("sigma").alias("sigma")))
        fresh = step.join(reached.select("src", "node"), ["src", "node"], "left_anti")
        fresh = _checkpointed(fresh.select("src", "node", F.lit(level).alias("dist"), "sigma"))
        if fresh.limit(1).count() == 0:
            break
        reached = _checkpointed(reached.unionByName(fresh))
        frontier = fresh
    return reached


def dependencies(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Brandes' dependency ``delta(src, node)``, accumulated from the farthest level inwards.

    ``delta(s, v) = sum over neighbours w one level further of
    sigma(s, v) / sigma(s, w) * (1 + delta(s, w))``.
    """
    adj = adjacency(edges)
    max_dist = paths.agg(F.max("dist")).first()[0] or 0
    outer = _checkpointed(paths.where(F.col("dist") == max_dist)
                          .select("src", "node", "sigma", F.lit(0.0).alias("delta")))
    done = outer
    for level in range(max_dist - 1, -1, -1):
        contrib = (outer.join(adj, outer["node"] == adj["src"]).drop(adj["src"])
                   .select(outer["src"], F.col("dst").alias("node"),
                           ((1.0 + F.col("delta")) / F.col("sigma")).alias("_c")))
        here = paths.where(F.col("dist") == level).select("src", "node", "sigma")
        summed = contrib.groupBy("src", "node").agg(F.sum("_c").alias("_c"))
        cur = (here.join(summed, ["src", "node"], "left")
               .select("src", "node", "sigma",
                       (F.col("sigma") * F.coalesce("_c", F.lit(0.0))).alias("delta")))
        outer = _checkpointed(cur)
        done = _checkpointed(done.unionByName(outer))
    return done


def betweenness_table(edges: DataFrame, sources: DataFrame | None = None, scale: float = 1.0,
                      paths: DataFrame | None = None) -> DataFrame:
    """Normalised shortest-path betweenness of every node.

    ``sum over sources s != v of delta(s, v)`` counts each unordered pair twice,
    so with the ``2 / ((n - 1)(n - 2))`` normalisation the sum is divided by
    ``(n - 1)(n - 2)``; null when ``n < 3``. ``scale`` multiplies the sum when
    only some sources were searched.
    """
    nodes = node_keys(edges)
    n = nodes.count()
    paths = paths if paths is not None else shortest_paths(edges, sources)
    deps = dependencies(paths, edges)
    total = (deps.where(F.col("src") != F.col("node")).groupBy("node")
             .agg(F.sum("delta").alias("_d")))
    norm = F.lit(float((n - 1) * (n - 2))) if n >= 3 else F.lit(None).cast("double")
    out = nodes.join(total, "node", "left").withColumn(
        "betweenness", F.coalesce("_d", F.lit(0.0)) * F.lit(scale) / norm)
    return out.select("kind", "name", "betweenness")


def betweenness_centrality(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes with the highest exact betweenness, ties by kind then name."""
    return ranked_top_k(betweenness_table(edges),
                        [rank_key("betweenness").desc_nulls_last(), F.asc("kind"), F.asc("name")],
                        k, "rank")


def approx_betweenness(edges: DataFrame, sample: int = 64, seed: int = 42) -> DataFrame:
    """Betweenness estimated from ``sample`` source nodes chosen by a hash of the node key.

    Dependencies from the sampled sources are scaled by ``n / sample``, an
    unbiased estimate of the full sum (Brandes and Pich, 2007). With ``sample``
    at least the node count this equals the exact value.
    """
    nodes = node_keys(edges)
    n = nodes.count()
    chosen = (nodes.withColumn("_h", F.xxhash64(F.lit(seed), "node"))
              .orderBy("_h", "node").limit(sample).select("node"))
    used = min(sample, n)
    table = betweenness_table(edges, chosen, scale=n / used if used else 1.0)
    return table.withColumn("sources_used", F.lit(used)).withColumnRenamed(
        "betweenness", "betweenness_estimate")


def diameter(edges: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Node count, connectivity and the longest shortest path (null unless connected)."""
    paths = paths if paths is not None else shortest_paths(edges)
    n = node_keys(edges).count()
    reach = paths.groupBy("src").agg(F.count(F.lit(1)).alias("_r"), F.max("dist").alias("_e"))
    stats = reach.agg(F.min("_r").alias("_min_reach"), F.max("_e").alias("_ecc"),
                      F.count(F.lit(1)).alias("_sources"))
    connected = (F.col("_min_reach") == n) & (F.col("_sources") == n) & F.lit(n > 0)
    return stats.select(F.lit(n).cast("bigint").alias("node_count"),
                        F.coalesce(connected, F.lit(False)).alias("is_connected"),
                        F.when(connected, F.col("_ecc")).cast("bigint").alias("diameter"))


def _proposed_moves(links: DataFrame, homes: DataFrame, total: float, turn: int) -> DataFrame:
    """``node, comm, k, inside, into``: where each node is, its links there, and where it had better go.

    Another hashed half of the nodes may move in each turn, and only to communities
    where a staying node links to them, so that two nodes don't swap places.
    """
    moves = lambda node: F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 0
    sizes = homes.groupBy("comm").agg(F.sum("k").alias("d"))
    other = F.col("src") != F.col("dst")
    near = (links.join(homes.select(F.col("node").alias("dst"), F.col("comm").alias("to")), "dst")
            .groupBy("src", "to").agg(F.sum("w").alias("linked"), F.coalesce(F.sum(F.when(other, F.col("w"))), F.lit(0.0)).alias("e"),
                                      F.max(other & ~moves("dst")).alias("firm")))
    # What a community is worth to a node: its links there, less those expected by chance.
    worth = F.col("e") - F.col("k") * (F.col("d") - F.when(F.col("to") == F.col("comm"), F.col("k")).otherwise(0.0)) / total
    at_home = F.col("to") == F.col("comm")
    weighed = (near.join(sizes.withColumnRenamed("comm", "to"), "to").join(homes.withColumnRenamed("node", "src"), "src")
               .withColumn("worth", worth).groupBy(F.col("src").alias("node"), "comm", "k").agg(
                   F.max(F.when(~at_home & F.col("firm") & moves("src"), F.struct(
                       rank_key("worth").alias("worth"), F.xxhash64("to").alias("tie"), "to"))).alias("best"),
                   F.max(F.when(at_home, F.col("worth"))).alias("own"),
                   F.coalesce(F.sum(F.when(at_home, F.col("linked"))), F.lit(0.0)).alias("inside")))
    alone = -F.col("k") * (F.col("d") - F.col("k")) / total
    better = F.col("best.worth") > F.coalesce("own", alone) + 1e-6
    return weighed.join(sizes, "comm").select(
        "node", "comm", "k", "inside", F.when(better, F.col("best.to")).otherwise(F.col("comm")).alias("into"))


def _settled(links: DataFrame, total: float, patience: int, least_gain: float) -> tuple[DataFrame, bool]:
    """``node, comm`` after single moves no longer raise the modularity, and whether any did."""
    homes = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k")).withColumn("comm", F.col("node"))
    best, reached, turn, since, idle = None, float("-inf"), 0, 0, 0
    while since < patience and idle < 2:
        step = stored(_proposed_moves(links, homes, total, turn))
        inside, moving = step.agg(F.sum("inside"), F.count_if(F.col("into") != F.col("comm"))).first()
        squares = step.groupBy("comm").agg(F.sum("k").alias("d")).agg(F.sum(F.col("d") * F.col("d"))).first()[0]
        now = inside / total - squares / total ** 2
        since = 0 if now > reached + least_gain else since + 1
        if now > reached + 1e-9:
            best, reached, raised = step.select("node", "comm"), now, turn > 0
        turn, idle = turn + 1, 0 if moving else idle + 1
        homes = step.select("node", F.col("into").alias("comm"), "k")
    return best, raised


def communities(edges: DataFrame, patience: int = 2, least_gain: float = 0.003) -> DataFrame:
    """Communities of high modularity, by moving nodes and merging what they form (Blondel and others, 2008).

    Nodes move, half of them at a time, to the neighbouring community that raises
    the modularity most. Together such moves can lower it, so the best state counts,
    and ``patience`` turns that gain less than ``least_gain`` end the level. Each community then
    becomes one node of a smaller graph, and the moves start again, until nothing
    gets better. Returns ``community``
    (1 = largest), ``size`` and sorted ``members`` as ``kind:name`` keys.
    """
    links = stored(adjacency(edges).withColumn("w", F.lit(1.0)))
    total = links.agg(F.sum("w")).first()[0]
    homes = node_keys(edges).select("node", F.col("node").alias("comm"))
    raised = total is not None
    while raised:
        level, raised = _settled(links, total, patience, least_gain)
        if raised:
            homes = stored(homes.join(level.toDF("comm", "into"), "comm").select("node", F.col("into").alias("comm")))
            links = stored(links.join(level.toDF("src", "a"), "src").join(level.toDF("dst", "b"), "dst")
                           .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")))
    grouped = homes.groupBy("comm").agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("node")).alias("members"))
    return ranked(grouped, [F.desc("size"), F.asc("comm")], "community").select("community", "size", "members")


def modularity(edges: DataFrame, membership: DataFrame) -> float:
    """Newman modularity of a node-to-community assignment (``node``, ``community``)."""
    adj = adjacency(edges)
    m = float(edges.count())
    if m == 0:
        return 0.0
    deg = adj.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    inside = (adj.join(membership.select(F.col("node").alias("src"), F.col("community").alias("a")), "src")
              .join(membership.select(F.col("node").alias("dst"), F.col("community").alias("b")), "dst")
              .where(F.col("a") == F.col("b")).count() / 2.0)
    dsum = deg.join(membership, "node").groupBy("community").agg(F.sum("deg").alias("d"))
    expected = dsum.agg(F.sum(F.col("d") * F.col("d"))).first()[0] or 0.0
    return inside / m - expected / (4.0 * m * m)
