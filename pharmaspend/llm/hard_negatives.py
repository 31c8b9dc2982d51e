"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Anchors are compared with all rows, one block of anchors and one shard of rows at a
time. A shard is searched by a falling score threshold. The threshold decides which
dimensions of a row enter the inverted index: the last ones are left out as soon as
their norm can't lift any anchor to the threshold. Partial scores are summed over the
index, rows are dropped when even the norms of what is left can't make up for the
rest, and the remaining rows are scored exactly. The threshold falls until the anchor
has all the rows it asked for, so each shard gives its exact best rows, and the best of
all shards are the exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.llm.text import checkpointed

# Thresholds in turn, as shares of the largest score that norms allow; no score is below the last.
SHARES = (0.8, 0.6, 0.45, 0.3, 0.15, -1.0)
DIMENSIONS = 8  # summed at a time
QUERIES = 128  # searched at a time
SLACK = 1e-9  # rounding of norms


def _norms_from(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's dimensions from the i-th on; the last column is 0."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


class ShardIndex:
    """The vectors of one shard, dimensions with large values first."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = _norms_from(self.vectors)
        self.longest = self.rest[:, 0].max()

    def reaching(self, queries: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each query the rows that reach its threshold, their scores, and the threshold."""
        indexed = (self.rest[:, :-1] >= share * self.longest).sum(axis=1)
        # Rows with many indexed dimensions come first, so every posting list is a prefix.
        rows = np.argsort(-indexed, kind="stable")[:np.count_nonzero(indexed)]
        indexed, vectors = indexed[rows], self.vectors[rows]
        for start in range(0, len(queries), QUERIES):
            asked = queries[start:start + QUERIES][:, self.order]
            left = _norms_from(asked)
            sums = np.zeros((len(asked), len(rows)))
            for at in range(0, vectors.shape[1], DIMENSIONS):
                posted = np.count_nonzero(indexed > at)
                values = vectors[:posted, at:at + DIMENSIONS]
                listed = np.arange(at, at + values.shape[1]) < indexed[:posted, None]
                sums[:, :posted] += asked[:, at:at + DIMENSIONS] @ np.where(listed, values, 0.0).T
            most = sums + left[:, indexed] * self.rest[rows, indexed]
            floors = (share - SLACK) * left[:, 0] * self.longest
            for query, bound, floor in zip(asked, most, floors, strict=True):
                near = np.flatnonzero(bound >= floor)
                scores = vectors[near] @ query
                reached = scores >= floor
                yield rows[near[reached]], scores[reached], floor


def _search(index: ShardIndex, queries: np.ndarray, settled: Callable[..., bool]) -> None:
    """Lower the threshold until ``settled(query, rows, scores, threshold)`` holds for every query."""
    waiting = np.arange(len(queries))
    for share in SHARES:
        found = index.reaching(queries[waiting], share)
        waiting = np.array([at for at, (rows, scores, floor) in zip(waiting, found, strict=True)
                            if not settled(at, rows, scores, floor if share > -1 else -np.inf)], dtype=np.int64)
        if not len(waiting):
            return


def _vectors(side: pd.DataFrame) -> np.ndarray:
    return np.stack(side["vector"].to_numpy()).astype(np.float64)


def _best(rows: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The first ``most`` rows of each key, with ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(other))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   shard_rows: int = 16_384, anchor_rows: int = 4_096) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor. The positives of an anchor are its
    best ``positives`` other rows of the same label. Each of them gets the best
    ``negatives`` rows of other labels that score at most as high as the positive and
    at least ``least_percent`` hundredths of it. Equal scores go by smaller identifier.

    Rows without an identifier or a label take no part, nor do vectors that are null,
    empty or hold a null or non-finite component. Vectors of different lengths are never
    compared. Of rows that share an identifier, the smallest label and vector count.
    Anchors without a positive, or whose window is empty, have no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    sound = given.where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", finite))
    rows = checkpointed(sound.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("anchor").alias("anchor"))
                        .select("id", "row.*", "anchor", F.size("row.vector").alias("size")))
    anchors = rows.where("anchor").drop("anchor")
    shards = 1 + rows.count() // shard_rows
    blocks = 1 + anchors.count() // anchor_rows
    keys = ["size", "shard", "block"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = (rows.drop("anchor").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
              .withColumn("block", every(blocks)).groupBy(*keys))

    def compared(asked: DataFrame, search: Callable, schema: str) -> DataFrame:
        placed = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
                  .withColumn("shard", every(shards)))
        return placed.groupBy(*keys).cogroup(spread).applyInPandas(search, schema)

    def nearest(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own, kinds = asked["id"].to_numpy(), asked["label"].to_numpy()

            def settled(at: int, near: np.ndarray, scores: np.ndarray, floor: float) -> bool:
                same = (labels[near] == kinds[at]) & (ids[near] != own[at])
                if same.sum() < positives and floor > -np.inf:
                    return False
                near, scores = ids[near[same]], scores[same]
                first = np.lexsort((near, -scores))[:positives]
                out.extend((own[at], near[i], scores[i]) for i in first)
                return True

            _search(ShardIndex(_vectors(shard)), _vectors(asked), settled)
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    pairs = _best(compared(anchors, nearest, "anchor_id bigint, positive_id bigint, positive_score double"),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    lists = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    asked = checkpointed(anchors.join(lists, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", "size", F.col("pairs.positive_id").alias("positives"), F.col("pairs.positive_score").alias("reached")))

    def windows(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own, kinds = asked["id"].to_numpy(), asked["label"].to_numpy()
            wanted, tops = asked["positives"].to_numpy(), asked["reached"].to_numpy()

            def settled(at: int, near: np.ndarray, scores: np.ndarray, floor: float) -> bool:
                other = labels[near] != kinds[at]
                near, scores = ids[near[other]], scores[other]
                order = np.lexsort((near, -scores))
                near, scores, full = near[order], scores[order], []
                for positive, top in zip(wanted[at], tops[at], strict=True):
                    first = np.searchsorted(-scores, -top)
                    window = slice(first, first + negatives)
                    if len(scores[window]) < negatives and 100 * floor > least_percent * top:
                        return False
                    full += [(own[at], positive, top, row, score) for row, score in zip(near[window], scores[window], strict=True)
                             if 100 * score >= least_percent * top]
                out.extend(full)
                return True

            _search(ShardIndex(_vectors(shard)), _vectors(asked), settled)
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = compared(asked, windows, "anchor_id bigint, positive_id bigint, positive_score double, "
                                     "negative_id bigint, negative_score double")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
