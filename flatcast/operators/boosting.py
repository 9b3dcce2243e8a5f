"""Boosted regression trees over many rows: one pass over small binned blocks for each level of a tree.

Every feature is cut into at most 256 bins, so a row takes one byte a feature and its residual.  Tasks add up
residuals by node, feature and bin with numpy; Spark adds these sums, whose size depends on the nodes and bins
only.  Residuals are rounded to a step so fine that it doesn't matter and so coarse that sums of doubles are
exact.  So a fit doesn't depend on how rows are partitioned.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.session import checkpoint_root

BLOCK_ROWS = 1 << 16
#: Fewer rows are not worth a task of their own.
TASK_ROWS = 1 << 14
PIECE_ROWS = 1 << 15
#: Sums by several features at once have up to so many places, which stay near a core.
JOINT_PLACES = 1 << 13
#: Levels of up to so many nodes compare whole columns with each node's border.
FEW_NODES = 8
#: Up to so many tasks send their sums straight to the driver; more add them up among themselves first.
DIRECT_TASKS = 32
LEAF = 255  # No bin lies above it, so rows that reached a leaf go on to the left.

Block = tuple[np.ndarray, np.ndarray]  # bins, a row for each feature; residuals
Sums = tuple[np.ndarray, np.ndarray]  # of residuals, and of rows


class Level(NamedTuple):
    """The nodes of one level, by their path from the root: what they split on and what lies in them."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray


def bin_borders(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Borders between bins of about equal size; between all distinct values if they are few enough."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middle = (distinct[:-1] + distinct[1:]) / 2
    if len(middle) < max_bins:
        return middle
    stride, seen, kept = len(values) / max_bins, np.cumsum(counts), []
    for i in range(len(middle)):
        target = stride * (len(kept) + 1)
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            kept.append(middle[i])
    return np.array(kept[:max_bins - 1])


def pieces(blocks: Iterator[Block], rows: int) -> Iterator[Block]:
    """Cut blocks into pieces that stay near a core while they are worked on."""
    for bins, rest in blocks:
        for i in range(0, len(rest), rows):
            yield np.ascontiguousarray(bins[:, i:i + rows]), rest[i:i + rows]


def look_up(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The table's values at valid positions; wrapping around, which never happens, is the fastest check of them."""
    return table.take(at, mode="wrap")


def nodes_of(bins: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    n = bins.shape[1]
    node = np.zeros(n, np.uint8)
    for feature, cut in levels:
        if len(cut) <= FEW_NODES:
            # Faster than looking up each row's own column and border.
            right = np.zeros(n, bool)
            for i in np.flatnonzero(cut < LEAF).tolist():
                right |= (node == i) & (bins[feature[i]] > cut[i])
            node = 2 * node + right
        else:
            if node.dtype != np.intp:
                flat, row, node = bins.ravel(), np.arange(n), node.astype(np.intp)
            right = look_up(flat, look_up(feature * n, node) + row) > look_up(cut, node)
            node += node
            node += right
    return node.astype(np.intp, copy=False)


def bundles(widths: list[int], places: int) -> list[list[int]]:
    """Features put together as long as their bins have no more combinations than the given places."""
    found: list[tuple[int, list[int]]] = []
    for f in sorted(range(len(widths)), key=lambda f: -widths[f]):
        i = next((i for i, (size, _) in enumerate(found) if size * widths[f] <= places), len(found))
        size, members = found[i] if i < len(found) else (1, [])
        found[i:i + 1] = [(size * widths[f], [*members, f])]
    return [members for _, members in found]


def joint_bins(bins: np.ndarray, members: list[int], widths: list[int]) -> np.ndarray:
    """One number for each combination of the members' bins."""
    if len(members) == 1:
        return bins[members[0]]
    joint = bins[members[0]].astype(np.uint16)
    for f in members[1:]:
        joint *= np.uint16(widths[f])
        joint += bins[f]
    return joint


def sums_of(levels: list[tuple[np.ndarray, np.ndarray]], side: np.ndarray, factor: float, widths: list[int]) -> Callable[[Iterator[Block]], Iterator[Sums]]:
    """Adds up rounded residuals by feature, node and bin, over the child on the given side of each parent node.

    A row is added once for each bundle of features; the sums by single features follow from those.
    """
    together = bundles(widths, JOINT_PLACES // len(side))
    shapes = [(len(side), *(widths[f] for f in members)) for members in together]
    sizes = [int(np.prod(shape)) for shape in shapes]

    def by_feature(joint: list[np.ndarray]) -> np.ndarray:
        single = np.zeros((len(widths), len(side), max(widths)), joint[0].dtype)
        for members, shape, sums in zip(together, shapes, joint):
            for axis, f in enumerate(members, 1):
                others = tuple(i for i in range(1, len(shape)) if i != axis)
                single[f, :, :widths[f]] = sums.reshape(shape).sum(others)
        return single.reshape(len(widths), -1)

    def add_up(blocks: Iterator[Block]) -> Iterator[Sums]:
        total, rows = [np.zeros(size) for size in sizes], [np.zeros(size, np.int64) for size in sizes]
        empty = True
        for bins, rest in blocks:
            empty, weight = False, np.rint(rest * factor)
            if levels:
                node = nodes_of(bins, levels)
                parent = node >> 1
                taken = np.flatnonzero((node & 1) == look_up(side, parent))
                parent, weight = look_up(parent, taken), look_up(weight, taken)
            for i, members in enumerate(together):
                joint = joint_bins(bins, members, widths)
                at = parent * (sizes[i] // len(side)) + look_up(joint, taken) if levels else joint.astype(np.intp)
                total[i] += np.bincount(at, weight, sizes[i])
                rows[i] += np.bincount(at, minlength=sizes[i])
        if not empty:
            yield by_feature(total), by_feature(rows)
    return add_up


def best_splits(total: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """For sums by node, feature and bin: the best feature and cut of each node, its gain, and the left side's sums."""
    left, n_left = total.cumsum(2), rows.cumsum(2)
    n = n_left[:, :, -1:]
    right, n_right = left[:, :, -1:] - left, n - n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left * n_right - right * n_left) ** 2 / (n_left.astype(float) * n_right * n)
    gain = np.where((n_left > 0) & (n_right > 0), gain, 0).reshape(len(total), -1)
    best = gain.argmax(1)
    at = np.arange(len(total))
    feature, cut = np.divmod(best, total.shape[2])
    return feature, cut, gain[at, best], left[at, feature, cut], n_left[at, feature, cut]


def grow(add_up: Callable[..., Sums], depth: int, factor: float, width: int) -> list[Level]:
    """Grow one tree.  Only the smaller child of each pair is added up; the other one is the rest of its parent."""
    levels: list[Level] = []
    side, above = np.zeros(1, np.int64), None
    for level in range(depth + 1):
        if level == depth or level and not (levels[-1].cut < LEAF).any():
            levels.append(Level(np.zeros(len(value), np.int64), np.full(len(value), LEAF, np.uint8), np.zeros(len(value)), count, value))
            break
        found = [x.reshape(len(x), len(side), width).transpose(1, 0, 2) for x in add_up([(x.feature, x.cut) for x in levels], side)]
        if level:
            both = []
            for whole, part in zip(above, found):
                pair = np.zeros((len(side), 2, *part.shape[1:]), part.dtype)
                split = np.flatnonzero(side < 2)
                pair[split, side[split]] = part[split]
                pair[split, 1 - side[split]] = whole[split] - part[split]
                both.append(pair.reshape(-1, *part.shape[1:]))
            found = both
        else:
            count = found[1][:, 0].sum(1)
            value = found[0][:, 0].sum(1) / (count * factor)
        total, rows = above = found
        feature, cut, gain, left, n_left = best_splits(total, rows)
        split = gain > 0
        levels.append(Level(np.where(split, feature, 0), np.where(split, cut, LEAF).astype(np.uint8), gain / factor ** 2, count, value))
        n, whole = rows[:, 0].sum(1), total[:, 0].sum(1)
        # A leaf passes its value on to the left, with no rows of its own there.
        children = np.stack([np.where(split, n_left, 0), np.where(split, n - n_left, 0)], 1)
        means = np.stack([left, whole - left], 1) / (np.maximum(children, 1) * factor)
        side = np.where(split, (children[:, 1] < children[:, 0]).astype(np.int64), 2)
        value = np.where(split[:, None], means, value[:, None]).ravel()
        count = children.ravel()
    return levels


def node_table(trees: list[list[Level]], borders: list[np.ndarray]) -> pa.Table:
    """The trees' nodes as Spark's models of boosted trees are saved: children by number, each after its parent."""
    parts = []
    for t, levels in enumerate(trees):
        first = 0
        for level in levels:
            real = np.flatnonzero(level.rows > 0)
            split = level.cut[real] < LEAF
            after = first + len(real)
            child = np.where(split, after + 2 * (np.cumsum(split) - 1), -1)
            border = [[borders[f][c]] if s else [] for f, c, s in zip(level.feature[real], level.cut[real], split)]
            n, value = level.rows[real], level.value[real]
            parts.append((np.full(len(real), t), np.arange(first, after), value, n, np.where(split, level.gain[real] / n, -1.0), child,
                          np.where(split, child + 1, -1), np.where(split, level.feature[real], -1), border))
            first = after
    tree, number, value, n, gain, left, right, feature = (np.concatenate([p[i] for p in parts]) for i in range(8))
    whole = lambda x: pa.array(x.astype(np.int32))
    border = pa.array([b for p in parts for b in p[8]], pa.list_(pa.float64()))
    stats = pa.ListArray.from_arrays(np.arange(0, 3 * len(n) + 1, 3, np.int32), np.stack([n, n * value, n * value ** 2], 1).ravel())
    split = pa.StructArray.from_arrays([whole(feature), border, whole(np.full(len(n), -1))], ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    node = pa.StructArray.from_arrays(
        [whole(number), pa.array(value), pa.array(np.zeros(len(n))), stats, pa.array(n), pa.array(gain), whole(left), whole(right), split],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])
    return pa.table({"treeID": whole(tree), "nodeData": node})


class BoostedTrees(GBTRegressor):
    """Spark's estimator of boosted trees for squared errors, with a fit that takes many rows; its model is Spark's own."""

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        spark, max_bins, depth = dataset.sparkSession, min(self.getMaxBins(), LEAF + 1), self.getMaxDepth()
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).cast("double").alias("label"))
        n, squares = rows.agg(F.count("*"), F.sum(F.col("label") * F.col("label"))).first()
        if not n:
            raise ValueError("no rows to fit trees on")
        # Borders come from about as many rows as Spark's own trees take for them; the trees learn from all rows.
        wanted = max(max_bins ** 2, 10_000)
        draw = F.pmod(F.xxhash64("features", "label", F.lit(self.getSeed())), F.lit(1 << 40))
        sample = (rows if n <= wanted else rows.where(draw < int(wanted / n * (1 << 40)))).select("features")
        values = np.array([r[0] for r in sample.collect()])
        borders = [bin_borders(v, max_bins) for v in values.T]

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                if batch.num_rows:
                    found = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                    held.append((np.stack([np.searchsorted(b, v).astype(np.uint8) for b, v in zip(borders, found.T)]), batch.column("label").to_numpy()))
                    size += batch.num_rows
                if size >= BLOCK_ROWS:
                    yield block(held)
                    held, size = [], 0
            if held:
                yield block(held)

        def block(held: list[Block]) -> pa.RecordBatch:
            bins, label = np.concatenate([b for b, _ in held], 1), np.concatenate([y for _, y in held])
            return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "label": [label.tobytes()]})

        def arrays(row) -> Block:
            label = np.frombuffer(row["label"])
            return np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label

        # All sums stay below 2**53, up to which doubles hold whole numbers exactly.
        bound = 2 * float(np.sqrt(n * squares)) or 1.0
        factor = 2.0 ** np.floor(52 - np.log2(bound))
        blocks = rows.mapInArrow(to_blocks, "bins binary, label binary").rdd.map(arrays)
        blocks = blocks.coalesce(min(spark.sparkContext.defaultParallelism, -(-n // TASK_ROWS)))
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        passes = 1 if blocks.getNumPartitions() <= DIRECT_TASKS else 2
        trees, weights, widths = [], [], [len(b) + 1 for b in borders]
        for t in range(self.getMaxIter()):
            slope = 2.0 if t else 1.0  # The squared error's slope is twice the residual; the first tree learns the label itself.

            def add_up(levels: list, side: np.ndarray) -> Sums:
                return blocks.mapPartitions(sums_of(levels, side, factor * slope, widths)).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), passes)

            if t:
                earlier, blocks = blocks, blocks.map(less_tree(trees[-1], weights[-1])).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            trees.append(grow(add_up, depth, factor, max(widths)))
            weights.append(self.getStepSize() if t else 1.0)
            if t:
                earlier.unpersist()
        blocks.unpersist()
        return self._model(spark, node_table(trees, borders), weights, len(borders))

    def _model(self, spark: SparkSession, nodes: pa.Table, weights: list[float], features: int) -> GBTRegressionModel:
        folder = f"{checkpoint_root(spark)}/boosted-{uuid.uuid4().hex}"
        chosen = {p.name: value for p, value in self.extractParamMap().items()}
        about = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
        tree = {**about, "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {"maxDepth": self.getMaxDepth(), "impurity": self.getImpurity()}}
        whole = {**about, "class": "org.apache.spark.ml.regression.GBTRegressionModel", "uid": self.uid, "paramMap": chosen,
                 "numFeatures": features, "numTrees": len(weights)}
        spark.createDataFrame(nodes).write.parquet(f"{folder}/data")
        spark.createDataFrame([(i, json.dumps({**tree, "uid": f"{self.uid}_{i}"}), w) for i, w in enumerate(weights)],
                              "_1 int, _2 string, _3 double").write.parquet(f"{folder}/treesMetadata")
        spark.createDataFrame([(json.dumps(whole),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
        return GBTRegressionModel.load(folder)


def less_tree(levels: list[Level], weight: float) -> Callable[[Block], Block]:
    """Takes a tree's predictions off the residuals."""
    splits, value = [(x.feature, x.cut) for x in levels[:-1]], levels[-1].value * weight

    def subtract(block: Block) -> Block:
        return block[0], np.concatenate([r - value.take(nodes_of(b, splits)) for b, r in pieces(iter([block]), PIECE_ROWS)])
    return subtract
