"""Near-duplicate embeddings: a navigable graph per shard, exact cosines, connected links.

Vectors are compared within their label. Equal vectors of a label are one node with
a number of copies, so they can't crowd each other out of a graph. The nodes of
each label are split into shards of a bounded size, each shard gets one small-world
graph, and each node of the label searches every shard. Before its searches, a pair
of shards audits a sample of vectors against all of the shard and widens the beam
until enough of the true neighbours are found; if no beam finds them, all vectors of
the pair are compared. Every link is verified by its cosine in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.components import connected_components
from pharmaspend.llm.hnsw import NavigableGraph
from pharmaspend.llm.text import checkpointed

SLACK = 1e-5  # single-precision error of a search
AUDITED = 200
NEAREST = 5
WIDEST = 32  # a wider beam takes longer than comparing all vectors of a shard
BLOCK = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _graph_row(members: pd.DataFrame) -> pd.DataFrame:
    """One shard as one row: its identifiers, numbers of copies, unit vectors and graph."""
    members = members.sort_values("id")
    unit = _unit(np.stack(members["vector"].to_numpy()).astype(np.float64))
    order = np.random.default_rng(len(unit)).permutation(len(unit))
    ids, copies = (members[name].to_numpy()[order] for name in ("id", "copies"))
    packed = pickle.dumps((ids, copies, unit[order], NavigableGraph(unit[order])), protocol=5)
    first = members.iloc[0]
    return pd.DataFrame({"label": [first["label"]], "size": [first["size"]], "shard": [first["shard"]], "graph": [packed]})


def beam_width(graph: NavigableGraph, queries: np.ndarray, least: float, recall: float, own: bool) -> int | None:
    """The smallest tried beam that finds ``recall`` of the audited queries' links, and of their nearest vectors.

    The nearest vectors tell how well the graph is searched where links are rare.
    ``own`` says that the queries are the graph's vectors, which don't count as
    their own neighbours. None means that comparing all vectors is the better way:
    no beam finds enough, or there are more links than a beam holds.
    """
    audited = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
    sample = queries[audited].astype(np.float32)
    similar = sample @ graph.vectors.T
    if own:
        similar[np.arange(len(audited)), audited] = -np.inf
    links = similar >= least
    if links.sum() > WIDEST * len(audited):
        return None
    nearest = min(NEAREST, similar.shape[1])
    floors = np.minimum(np.partition(similar, -nearest, axis=1)[:, -nearest], least)
    near = (similar >= floors[:, None]) & (similar > -np.inf)
    width = 16
    while width <= WIDEST:
        found = [graph.within(query, max(floor, -1.0) - SLACK, width) for query, floor in zip(sample, floors, strict=True)]
        if all(sum(int(wanted[i, at].sum()) for i, at in enumerate(found)) >= recall * wanted.sum() for wanted in (links, near)):
            return width
        width *= 2
    return None


class _Forest:
    """Links that connect what all links connect."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def add(self, node: int, near: np.ndarray) -> None:
        roots = self.root[near]
        if (roots == self.root[node]).all():
            return
        others, at = np.unique(roots, return_index=True)
        at = at[others != self.root[node]]
        self.links += [(node, to) for to in near[at].tolist()]
        merged = np.zeros(len(self.root), bool)
        merged[others] = True
        self.root[merged[self.root]] = self.root[node]


def _pair_links(left: bytes, right: bytes | None, least: float, recall: float) -> tuple[list, list]:
    """Link counts of two shards' nodes, all copies counted, and links that connect what all links connect."""
    ids, copies, unit, graph = pickle.loads(left)
    names, to_unit, to_copies, first = ids, unit, copies, 0
    if right is not None:
        to_ids, to_copies, to_unit, graph = pickle.loads(right)
        names, first = np.concatenate([ids, to_ids]), len(ids)
    width = beam_width(graph, unit, least - SLACK, recall, right is None)
    forest, counts = _Forest(len(names)), np.zeros(len(names), np.int64)
    if width is None:
        for start in range(0, len(unit), BLOCK):
            linked = unit[start:start + BLOCK] @ to_unit.T >= least
            if right is None:
                linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
            else:
                counts[first:] += copies[start:start + BLOCK] @ linked
            counts[start:start + len(linked)] += linked @ to_copies
            for i in np.flatnonzero(linked.any(axis=1)).tolist():
                forest.add(start + i, first + np.flatnonzero(linked[i]))
    else:
        pairs = [np.zeros(0, np.int64)]
        for i, query in enumerate(unit.astype(np.float32)):
            near = graph.within(query, least - SLACK, width)
            near = first + near[to_unit[near] @ unit[i] >= least]
            near = near[near != i]
            if len(near):
                forest.add(i, near)
                pairs.append(np.minimum(near, i) * len(names) + np.maximum(near, i))
        low, high = np.divmod(np.unique(np.concatenate(pairs)), len(names))
        times = copies if right is None else np.concatenate([copies, to_copies])
        np.add.at(counts, low, times[high])
        np.add.at(counts, high, times[low])
    linked = np.flatnonzero(counts)
    return (list(zip(names[linked].tolist(), counts[linked].tolist(), strict=True)),
            [(int(names[a]), int(names[b])) for a, b in forest.links])


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least_cosine: float = 0.98, shard_rows: int = 20_000,
                    recall: float = 0.98) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts other vectors of the same label at ``least_cosine`` or
    more; ``component_id`` is the smallest identifier reachable over links, itself
    included. Rows without a label or identifier, and vectors that are null,
    empty, zero or hold a null or non-finite component, link with nothing; nor
    do vectors of different lengths. Rows repeated under one identifier and
    label count as one vector.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = (rows.where("id is not null and label is not null and size(vector) > 0")
             .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
             .withColumn("size", F.size("vector")))
    members = sound.groupBy("label", "size", "id").agg(F.min("vector").alias("vector"))
    nodes = checkpointed(members.groupBy("label", "size", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    shards = (nodes.groupBy("label", "size").count()
              .select("label", "size", F.ceil(F.col("count") / shard_rows).alias("shards")))
    kind = dict(rows.dtypes)["label"]
    graphs = checkpointed(
        nodes.join(shards, ["label", "size"])
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
        .select("label", "size", "shard", "id", "copies", "vector")
        .groupBy("label", "size", "shard").applyInPandas(
            _graph_row, f"label {kind}, size int, shard bigint, graph binary"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, size, left, right in zip(*batch.columns, strict=True):
                counts, tree = _pair_links(left.as_py(), right.as_py(), least_cosine, recall)
                found = [(a, n, None) for a, n in counts] + [(a, None, b) for a, b in tree]
                if found:
                    sides = [pa.array(side, pa.int64()) for side in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label.as_py()] * len(found), label.type), pa.array([size.as_py()] * len(found), size.type), *sides],
                        ["label", "size", "id", "n_links", "to"])

    other = graphs.select("label", "size", F.col("shard").alias("other"), F.col("graph").alias("right"))
    own = graphs.select("label", "size", F.col("graph").alias("left"), F.lit(None).cast("binary").alias("right"), "shard", F.col("shard").alias("other"))
    pairs = own.unionByName(
        graphs.withColumnRenamed("graph", "left").join(other, ["label", "size"]).where("shard < other")
        .select("label", "size", "left", "right", "shard", "other"))
    found = checkpointed(pairs.repartition("label", "shard", "other").select("label", "size", "left", "right")
                         .mapInArrow(searched, f"label {kind}, size int, id bigint, n_links bigint, to bigint"))
    outside = found.where("to is null").groupBy("label", "size", "id").agg(F.sum("n_links").alias("outside"))
    counted = (nodes.join(outside, ["label", "size", "id"], "left")
               .withColumn("n_links", F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).where("n_links > 0")
               .select("label", "size", "vector", F.col("id").alias("node"), "n_links"))
    linked = checkpointed(members.join(counted, ["label", "size", "vector"]).select("id", "node", "n_links"))
    groups = connected_components(
        found.where("to is not null").select("id", "to").union(linked.where("id <> node").select("id", "node")), "id", "to")
    counts = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = counts.join(groups, counts["id"] == groups["node"]).select(F.col("id").alias("linked_id"), "n_links", "component")
    return (rows.select("id").join(linked, F.col("id") == F.col("linked_id"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
