"""Gradient-boosted regression trees for fields with very many categories.

MLlib's trees look for a categorical split in time that grows with the square of the
number of categories, which tens of thousands of vendors do not allow. Here a node
sorts its categories by their mean once, and takes the best cut of that order.

Lines are held as blocks of bin numbers, one small integer a feature, with the part of
the target that the trees so far leave unexplained. For each level of a tree, every
task adds up its lines by node, feature and bin, Spark brings the sums of one node and
feature together, and the best cut of each comes back. So the driver sees cuts, not lines.
Lines are dealt out by the feature with the most bins. So each of its bins is summed in one
task or few, and what the tasks send does not grow with their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pharmaspend.session import checkpoint_dir

LEARNING_RATE = 0.2  # share of the mean rest that each tree after the first explains
LEAST_GAIN = 1e-12  # smaller gains, relative to the node's mean square, are rounding
EQUAL_GAIN = 1e-9  # relative difference up to which two gains count as equal
BLOCK_LINES = 200_000
CHECKPOINT_TREES = 10  # after so many, the lines are written out, so that a lost executor costs little
TASK_LINES = 100_000  # fewer lines are not worth a task of their own
MOST_TASK_LINES = 2_000_000  # packed, they take about 50 MB

Block = tuple[list[np.ndarray], np.ndarray]  # the bins of every feature, and what is left of the target


class Cut(NamedTuple):
    """How one feature parts the lines of a node best."""

    node: int
    feature: int
    gain: float
    left: bytes
    left_mean: float
    right_mean: float
    mean: float


@dataclass
class Tree:
    """Nodes in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` is -1 at a leaf. ``left`` has one bit for each bin of a node's feature.
    """

    feature: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, max_depth: int, widest: int) -> Tree:
        inner = 2 ** max_depth - 1
        return cls(np.full(2 * inner + 1, -1, np.int32), np.zeros((inner, (widest + 7) // 8), np.uint8),
                   np.zeros(2 * inner + 1))

    def nodes(self, bins: list[np.ndarray]) -> np.ndarray:
        """The node where each line ends."""
        at = np.zeros(len(bins[0]), np.int32)
        for level in range(len(self.left).bit_length()):
            for node in range(2 ** level - 1, 2 ** (level + 1) - 1):
                if self.feature[node] >= 0:
                    here = np.flatnonzero(at == node) if node else slice(None)
                    left = np.unpackbits(self.left[node])[bins[self.feature[node]][here]]
                    at[here] = 2 * node + 2 - left.astype(np.int32)
        return at


@dataclass
class BoostedTrees:
    """The sum of its trees. ``cuts`` bounds the bins of each numeric feature; a category is its own bin."""

    widths: list[int]
    cuts: dict[int, np.ndarray]
    trees: list[Tree] = field(default_factory=list)

    def bins(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Each feature's bin numbers, in the smallest type that holds them."""
        return [(np.searchsorted(self.cuts[i], c) if i in self.cuts else c).astype(np.min_scalar_type(self.widths[i]))
                for i, c in enumerate(columns)]

    def predict(self, columns: list[np.ndarray]) -> np.ndarray:
        bins = self.bins(columns)
        return sum((tree.value[tree.nodes(bins)] for tree in self.trees), np.zeros(len(bins[0])))


def even_cuts(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Bounds between sorted distinct values: all of them, or those that part the lines most evenly."""
    between = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return between
    step = counts.sum() / bins
    target, chosen, seen = step, [], np.cumsum(counts)
    for i in range(len(between)):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(between[i])
            target += step
    return np.array(chosen)


def dealt_lines(rows: DataFrame, widest: str, tasks: int) -> DataFrame:
    """The lines in ``tasks`` even parts, each with its own range of the feature with the most bins."""
    # The line's number parts the lines of a frequent value.
    return (rows.withColumn("_line", F.monotonically_increasing_id())
            .repartitionByRange(tasks, widest, "_line").drop("_line"))


def _packed(rows: DataFrame, model: BoostedTrees) -> RDD:
    """Blocks of lines: the bins of every feature, and the target."""
    types = [*map(np.min_scalar_type, model.widths), np.dtype(float)]

    def block(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.concatenate(c).tobytes()], pa.binary()) for c in zip(*held, strict=True)],
                                          [f"c{i}" for i in range(len(types))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lines = [], 0
        for batch in batches:
            *columns, target = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append([*model.bins(columns), target])
            lines += len(target)
            if lines >= BLOCK_LINES:
                yield block(held)
                held, lines = [], 0
        if lines:
            yield block(held)

    def unpacked(row: Row) -> Block:
        *bins, target = (np.frombuffer(c, t) for c, t in zip(row, types, strict=True))
        return bins, target

    return rows.mapInArrow(blocks, ", ".join(f"c{i} binary" for i in range(len(types)))).rdd.map(unpacked)


def _explained(blocks: RDD, tree: Tree) -> RDD:
    """The same lines without the part of the target that ``tree`` explains."""
    return blocks.map(lambda block: (block[0], block[1] - tree.value[tree.nodes(block[0])]))


def _best_cuts(blocks: RDD, tree: Tree, level: int, widths: list[int], numeric: set[int]) -> list[Cut]:
    """The best cut of every node of a level by every feature."""
    first, nodes = 2 ** level - 1, 2 ** level

    def sums(part: Iterator[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        count, total = ([np.zeros(nodes * w) for w in widths] for _ in range(2))
        for bins, rest in part:
            at = tree.nodes(bins).astype(np.int64) - first
            if (at < 0).any():  # leaves of higher levels
                here = np.flatnonzero(at >= 0)
                at, rest, bins = at[here], rest[here], [b[here] for b in bins]
            for i, width in enumerate(widths):
                key = at * width + bins[i]
                if nodes * width < len(key):
                    count[i] += np.bincount(key, minlength=nodes * width)
                    total[i] += np.bincount(key, rest, nodes * width)
                else:
                    np.add.at(count[i], key, 1.0)
                    np.add.at(total[i], key, rest)
        for i, width in enumerate(widths):
            for node in range(nodes):
                own = slice(node * width, (node + 1) * width)
                seen = np.flatnonzero(count[i][own])
                if len(seen):
                    yield (node + first, i), (seen.astype(np.uint32), count[i][own][seen].astype(np.uint32), total[i][own][seen])

    def best(group: tuple[tuple[int, int], Iterable[tuple[np.ndarray, ...]]]) -> Cut:
        (node, feature), parts = group
        bins, count, total = map(np.concatenate, zip(*parts, strict=True))
        count, total = np.bincount(bins, count), np.bincount(bins, total)
        seen = np.flatnonzero(count)
        count, total = count[seen], total[seen]
        order = np.arange(len(seen)) if feature in numeric else np.argsort(total / count, kind="stable")
        n, s = np.cumsum(count[order]), np.cumsum(total[order])
        mean = float(s[-1] / n[-1])
        if len(seen) == 1:
            return Cut(node, feature, 0.0, b"", mean, mean, mean)
        other_n, other_s = n[-1] - n[:-1], s[-1] - s[:-1]
        gain = n[:-1] * other_n * (s[:-1] / n[:-1] - other_s / other_n) ** 2 / n[-1] ** 2
        cut = int(np.argmax(gain))
        left = np.zeros(widths[feature], np.uint8)
        left[seen[order[:cut + 1]]] = 1
        if feature in numeric:  # bins that no line of this node has go with their neighbours
            left[:seen[cut] + 1] = 1
        return Cut(node, feature, float(gain[cut]), np.packbits(left).tobytes(), float(s[cut] / n[cut]),
                   float(other_s[cut] / other_n[cut]), mean)

    return blocks.mapPartitions(sums).groupByKey(blocks.getNumPartitions()).map(best).collect()


def _fit_tree(blocks: RDD, model: BoostedTrees, max_depth: int, rate: float) -> Tree:
    tree = Tree.empty(max_depth, max(model.widths))
    for level in range(max_depth):
        cuts = defaultdict(list)
        for cut in _best_cuts(blocks, tree, level, model.widths, set(model.cuts)):
            cuts[cut.node].append(cut)
        for node, found in cuts.items():
            # Two features can part a node's lines alike. Their gains differ by rounding only; the first one is taken.
            enough = max(cut.gain for cut in found) * (1 - EQUAL_GAIN)
            cut = min((cut for cut in found if cut.gain >= enough), key=lambda cut: cut.feature)
            if not level:
                tree.value[0] = rate * cut.mean
            if cut.gain > LEAST_GAIN * max(cut.mean ** 2, LEAST_GAIN):
                bits = np.frombuffer(cut.left, np.uint8)
                tree.feature[node], tree.left[node, :len(bits)] = cut.feature, bits
                tree.value[2 * node + 1:2 * node + 3] = rate * cut.left_mean, rate * cut.right_mean
        if (tree.feature[2 ** level - 1:2 ** (level + 1) - 1] < 0).all():
            break
    return tree


def fit_boosted_trees(rows: DataFrame, features: list[str], target: str, categories: dict[str, int],
                      max_bins: int, max_iter: int, max_depth: int) -> BoostedTrees:
    """Trees for ``target``, each fitted to what those before it leave unexplained.

    ``categories`` holds the number of codes of each categorical feature. Numeric features
    get up to ``max_bins`` bins; their distinct values are counted for that.
    """
    numeric = [f for f in features if f not in categories]
    values = (rows.select(*[F.col(f).cast("double").alias(f) for f in numeric]).unpivot([], numeric, "feature", "value")
              .groupBy("feature", "value").count().toPandas().sort_values("value"))
    cuts = {}
    for name in numeric:
        own = values[values["feature"] == name]
        cuts[features.index(name)] = even_cuts(own["value"].to_numpy(), own["count"].to_numpy(), max_bins)
    widths = [len(cuts[i]) + 1 if i in cuts else categories[f] for i, f in enumerate(features)]
    model = BoostedTrees(widths, cuts)
    lines = int(values["count"].sum()) // len(numeric)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(lines // TASK_LINES + 1, max(cores, lines // MOST_TASK_LINES + 1))
    checkpoint_dir(rows.sparkSession)
    dealt = dealt_lines(rows.select(*features, target), features[int(np.argmax(widths))], tasks)
    blocks = _packed(dealt, model).persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    for number in range(max_iter):
        tree = _fit_tree(blocks, model, max_depth, LEARNING_RATE if number else 1.0)
        model.trees.append(tree)
        if before is not None:
            before.unpersist()
        before, blocks = blocks, _explained(blocks, tree).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % CHECKPOINT_TREES == 0:
            blocks.checkpoint()
    for kept in (before, blocks):
        if kept is not None:
            kept.unpersist()
    return model


def save_trees(model: BoostedTrees, spark: SparkSession, path: str) -> None:
    """One row a feature in ``<path>/features``, and one a tree in ``<path>/trees``."""
    features = [(i, w, model.cuts[i].tolist() if i in model.cuts else None) for i, w in enumerate(model.widths)]
    trees = [(i, t.feature.tolist(), t.left.tobytes(), t.value.tolist()) for i, t in enumerate(model.trees)]
    (spark.createDataFrame(features, "feature int, width int, cuts array<double>").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/features"))
    (spark.createDataFrame(trees, "tree int, feature array<int>, left binary, value array<double>")
     .write.mode("overwrite").parquet(f"{path}/trees"))


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    features = spark.read.parquet(f"{path}/features").orderBy("feature").collect()
    trees = [Tree(np.array(r["feature"], np.int32),
                  np.frombuffer(r["left"], np.uint8).reshape(len(r["feature"]) // 2, -1), np.array(r["value"]))
             for r in spark.read.parquet(f"{path}/trees").orderBy("tree").collect()]
    cuts = {r["feature"]: np.array(r["cuts"], float) for r in features if r["cuts"] is not None}
    return BoostedTrees([r["width"] for r in features], cuts, trees)
