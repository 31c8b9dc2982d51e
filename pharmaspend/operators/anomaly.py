"""Price anomalies by isolation forest on unit price and deviation.

Isolation forests (Liu, Ting and Zhou, 2008) are not in MLlib, so this builds
one from Spark parts:

1. Sampling: each tree draws about ``sample_size`` lines by a hash of
   ``(seed, tree, record_id)``, so the draw is reproducible and needs no shuffle
   of the lines; only the sampled rows (trees x sample size) move.
2. Fitting: ``groupBy(tree).applyInPandas`` grows one tree per task with numpy.
   A tree has at most ``2 ** (depth + 1)`` nodes, so the forest is small and
   bounded by its parameters, never by the data.
3. Scoring: the forest is broadcast and ``mapInPandas`` walks all trees for an
   Arrow batch of lines at once.
4. Cut: lines scoring above the ``1 - contamination`` quantile are flagged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left_child int, "
               "right_child int, size long")


def average_path(n: float) -> float:
    """Mean unsuccessful-search path length in a binary search tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(points: np.ndarray, depth_limit: int, rng: np.random.Generator) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, size)."""
    nodes: list[tuple] = []
    stack = [(0, np.arange(len(points)), 0)]
    next_id = 1
    pending: dict[int, tuple] = {}
    while stack:
        node, idx, depth = stack.pop()
        sub = points[idx]
        spread = sub.max(axis=0) - sub.min(axis=0) if len(idx) else np.zeros(points.shape[1])
        splittable = np.flatnonzero(spread > 0)
        if depth >= depth_limit or len(idx) <= 1 or len(splittable) == 0:
            pending[node] = (node, -1, 0.0, -1, -1, len(idx))
            continue
        feat = int(rng.choice(splittable))
        lo, hi = sub[:, feat].min(), sub[:, feat].max()
        thr = float(rng.uniform(lo, hi))
        left_idx, right_idx = idx[sub[:, feat] < thr], idx[sub[:, feat] >= thr]
        left, right = next_id, next_id + 1
        next_id += 2
        pending[node] = (node, feat, thr, left, right, len(idx))
        stack.append((right, right_idx, depth + 1))
        stack.append((left, left_idx, depth + 1))
    for node in sorted(pending):
        nodes.append(pending[node])
    return nodes


def fit_forest(lines: DataFrame, features: list[str], trees: int = 100, sample_size: int = 256,
               seed: int = 42) -> DataFrame:
    """Node table of an isolation forest fitted on ``features`` of ``lines``."""
    n = lines.count()
    rate = min(1.0, 2.0 * sample_size / max(n, 1))
    cut = int(rate * 2_147_483_647)
    chosen = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                      lambda t: F.pmod(F.hash(F.lit(seed), t, F.col("record_id")), F.lit(2_147_483_647)) < cut)
    sampled = (lines.select("record_id", *[F.col(c).cast("double").alias(c) for c in features],
                            F.explode(chosen).alias("tree"))
               .withColumn("_h", F.hash(F.lit(seed + 1), F.col("tree"), F.col("record_id"))))
    depth_limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "record_id"]).head(sample_size)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(pdf[features].to_numpy(dtype="float64"), depth_limit, rng)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left_child",
                                           "right_child", "size"])
        out.insert(0, "tree", tree)
        return out

    return sampled.groupBy("tree").applyInPandas(fit, NODE_SCHEMA)


def score_lines(lines: DataFrame, forest: DataFrame, features: list[str], sample_size: int = 256) -> DataFrame:
    """``anomaly_score`` in (0, 1] for every line; higher is more isolated.

    The node table is collected once (its size is bounded by trees x nodes per
    tree) and shipped to the scoring tasks with the function closure.
    """
    nodes = forest.toPandas().sort_values(["tree", "node"])
    tree_ids = sorted(nodes["tree"].unique().tolist())
    packed = []
    for t in tree_ids:
        tn = nodes[nodes["tree"] == t]
        size = int(tn["node"].max()) + 1
        arr = {c: np.zeros(size, dtype=dt) for c, dt in
               [("feature", "int64"), ("threshold", "float64"), ("left", "int64"),
                ("right", "int64"), ("size", "float64")]}
        arr["feature"][tn["node"]] = tn["feature"]
        arr["threshold"][tn["node"]] = tn["threshold"]
        arr["left"][tn["node"]] = tn["left_child"]
        arr["right"][tn["node"]] = tn["right_child"]
        arr["size"][tn["node"]] = tn["size"]
        # Expected remaining path below each leaf, precomputed once per node.
        arr["leaf_path"] = np.array([average_path(n) for n in arr["size"]], dtype="float64")
        packed.append(arr)
    norm = average_path(sample_size)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            total = np.zeros(len(pdf))
            for arr in packed:
                node = np.zeros(len(pdf), dtype="int64")
                depth = np.zeros(len(pdf))
                active = arr["feature"][node] >= 0
                while active.any():
                    f = arr["feature"][node[active]]
                    go_left = x[active, f] < arr["threshold"][node[active]]
                    node[active] = np.where(go_left, arr["left"][node[active]], arr["right"][node[active]])
                    depth[active] += 1
                    active = arr["feature"][node] >= 0
                total += depth + arr["leaf_path"][node]
            mean_path = total / max(len(packed), 1)
            out = pdf[["record_id"]].copy()
            out["anomaly_score"] = np.power(2.0, -mean_path / norm) if norm > 0 else 0.0
            yield out

    base = lines.select("record_id", *[F.col(c).cast("double").alias(c) for c in features])
    return base.mapInPandas(score, "record_id long, anomaly_score double")


def price_anomalies(lines: DataFrame, contamination: float = 0.05, trees: int = 100,
                    sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Flag about ``contamination`` of the lines as anomalies of unit price and deviation.

    Returns every line with its score and flag. Lines that all look alike score
    alike, and none of them is flagged.
    """
    features = ["unit_price", "price_deviation_pct"]
    base = lines.select("record_id", "unit_price", "price_deviation_pct")
    sample_size = max(2, min(sample_size, lines.count()))
    forest = fit_forest(lines, features, trees, sample_size, seed)
    # Scores feed both the cut and the flags; keep one copy rather than scoring twice.
    scored = score_lines(lines, forest, features, sample_size).persist(StorageLevel.MEMORY_AND_DISK)
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, 10000).alias("_cut"))
    return (base.join(scored, "record_id").crossJoin(F.broadcast(cut))
            .withColumn("is_anomaly", F.col("anomaly_score") > F.col("_cut")).drop("_cut"))
