"""Cross-validate thousands of settings of trees, forests and support vector machines with few fits.

A greedy tree that may grow deeper, or split smaller nodes, begins with the same splits. So one deep tree holds all
shallower ones and those with a larger least node to split, and the first trees of a forest are a smaller forest. Only
the impurity and the least leaf call for fits of their own. A held-out row is led through a forest once and gives the
predictions of all settings in it. Support vector machines are all fitted together (see ``machines``).
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import hard_auc
from cohortspark.operators.machines import SEED, Kernel, Machine, decisions, fit_machines
from cohortspark.session import ship_library

COUNTS = "setting string, tp long, fn long, tn long, fp long"
LEAST_PART, LARGEST_PART = 5_000, 100_000  # rows


def spread(rows: DataFrame, key: str = "patno") -> DataFrame:
    """The rows dealt over all cores, for fits that pass over them many times.

    A stored table of some megabytes is read by a single task, and so would be every pass. Few rows stay as they are.
    """
    n = rows.count()
    parts = max(min(rows.sparkSession.sparkContext.defaultParallelism, n // LEAST_PART), n // LARGEST_PART)
    return rows.repartition(parts, key, "label") if parts > 1 else rows


@dataclass(frozen=True)
class ForestSpace:
    """All combinations of these settings; a single tree is a forest that sees all rows and features."""

    impurity: list[str]
    max_depth: list[int]
    min_split: list[int]  # rows of a node that may be split
    min_leaf: list[int]
    least_share: list[float]  # of all training rows, in each leaf
    trees: list[int]
    single: bool = False

    def setting(self, impurity: str, leaf: int, share: float, trees: int, depth: int, split: int) -> str:
        size = f"least_share={share}" if self.single else f"trees={trees}"
        return f"impurity={impurity}, max_depth={depth}, min_split={split}, min_leaf={leaf}, {size}"


def _grown(nodes: list, least_split: int) -> tuple[np.ndarray, ...]:
    """A stored tree as arrays: tested feature, threshold, children and share of class 1. Nodes that may not be split lead to themselves."""
    feature, threshold, children, share = (np.zeros(len(nodes), t) for t in (int, float, "2int", float))
    for n in nodes:
        k, stats = n["id"], n["impurityStats"]
        share[k] = stats[1] / max(sum(stats), 1e-300)
        ends = n["leftChild"] < 0 or sum(stats) < least_split
        children[k] = (k, k) if ends else (n["leftChild"], n["rightChild"])
        if not ends:
            feature[k], threshold[k] = n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0]
    return feature, threshold, children, share


def forest_counts(rows: DataFrame, forest: list[list], depths: list[int], splits: list[int], sizes: list[int]) -> DataFrame:
    """Right and wrong predictions of the rows (x, label) by every smaller version of a forest: size, depth, split and counts.

    ``forest`` holds each tree's stored nodes.
    """
    versions = [[_grown(nodes, split) for nodes in forest] for split in splits]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(splits), len(depths), len(sizes), 4), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            sick = batch["label"].to_numpy() == 1
            for s, trees in enumerate(versions):
                shares = np.zeros((len(depths), len(trees), n))
                for t, (feature, threshold, children, share) in enumerate(trees):
                    node = np.zeros(n, int)
                    for depth in range(max(depths) + 1):
                        if depth in depths:
                            shares[depths.index(depth), t] = share[node]
                        node = children[node, (x[np.arange(n), feature[node]] > threshold[node]).astype(int)]
                for k, size in enumerate(sizes):
                    said = shares[:, :size].mean(axis=1) > 0.5
                    total[s, :, k] += np.stack([(said & sick).sum(1), (~said & sick).sum(1), (~said & ~sick).sum(1), (said & ~sick).sum(1)], axis=1)
        at = np.array(list(product(splits, depths, sizes)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*at.T, *total.reshape(-1, 4).T)], names=["split", "depth", "size", "tp", "fn", "tn", "fp"])

    schema = "split long, depth long, size long, tp long, fn long, tn long, fp long"
    found = rows.mapInArrow(counted, schema)
    return found.groupBy("split", "depth", "size").agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "tn", "fp")])


def tune_forests(folded: DataFrame, space: ForestSpace, hold: int, folder: str, seed: int = SEED, parallelism: int = 8) -> DataFrame:
    """Held-out counts of all settings of the space for one fold. Fitted forests are kept in ``folder``."""
    ship_library(folded.sparkSession)
    train = folded.where(F.col("fold") != hold).select("features", "label").persist()
    held = folded.where(F.col("fold") == hold).select(vector_to_array("features").alias("x"), F.col("label").cast("long").alias("label"))
    n = train.count()
    leaves: dict[int, list[tuple[int, float]]] = {}
    for leaf, share in product(space.min_leaf, space.least_share):
        leaves.setdefault(max(leaf, int(np.ceil(share * n)), 1), []).append((leaf, share))

    def tried(task: tuple[str, int]) -> list[tuple]:
        impurity, least = task
        path = f"{folder}/{'tree' if space.single else 'forest'}-{hold}-{impurity}-{least}"
        RandomForestClassifier(
            numTrees=max(space.trees), maxDepth=max(space.max_depth), minInstancesPerNode=least, impurity=impurity, maxBins=64, seed=seed,
            bootstrap=not space.single, featureSubsetStrategy="all" if space.single else "sqrt",
        ).fit(train).write().overwrite().save(path)
        forest: dict[int, list] = {}
        for row in folded.sparkSession.read.parquet(f"{path}/data").collect():  # the size of the model
            forest.setdefault(row["treeID"], []).append(row["nodeData"])
        counts = forest_counts(held, [forest[k] for k in sorted(forest)], space.max_depth, space.min_split, space.trees).collect()
        return [
            (space.setting(impurity, leaf, share, r["size"], r["depth"], r["split"]), r["tp"], r["fn"], r["tn"], r["fp"])
            for leaf, share in leaves[least]
            for r in counts
        ]

    with ThreadPoolExecutor(parallelism) as pool:
        found = [row for rows in pool.map(tried, product(space.impurity, leaves)) for row in rows]
    train.unpersist()
    return folded.sparkSession.createDataFrame(found, COUNTS)


def counts_of(scored: DataFrame, by: str) -> DataFrame:
    """Right and wrong predictions of each class."""
    y, p = F.col("label") == 1, F.col("prediction") == 1
    return scored.groupBy(by).agg(F.count_if(y & p).alias("tp"), F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"), F.count_if(~y & p).alias("fp"))


def tune_machines(folded: DataFrame, machines: dict[str, Machine], folds: int) -> DataFrame:
    """Held-out counts of named support vector machines, over all folds: setting, fold and counts."""
    tasks = [(name, Machine(m.kernel, m.C, m.nu, hold)) for name, m in machines.items() for hold in range(folds)]
    distinct = list(dict.fromkeys(m for _, m in tasks))  # equal machines are fitted once
    fits = fit_machines(folded, distinct)
    settings = F.array(*[F.struct(F.lit(name).alias("setting"), F.lit(m.held_out).alias("held"), F.lit(distinct.index(m)).alias("k")) for name, m in tasks])
    decided = folded.select("label", "fold", decisions(vector_to_array("features"), fits).alias("d"))
    scored = decided.select("label", "fold", "d", F.explode(F.filter(settings, lambda s: s["held"] == F.col("fold"))).alias("s"))
    scored = scored.select("label", F.struct("s.setting", "fold").alias("of"), (F.get("d", F.col("s.k")) > 0).cast("int").alias("prediction"))
    return counts_of(scored, "of").select("of.setting", "of.fold", "tp", "fn", "tn", "fp")


def tune_logistic(folded: DataFrame, limits: list[int], hold: int) -> DataFrame:
    """Held-out counts by the largest number of iterations. A fit that ends by itself serves all higher limits."""
    train, held = folded.where(F.col("fold") != hold).persist(), folded.where(F.col("fold") == hold)
    n, parts, model = max(train.count(), 1), [], None
    for limit in sorted(limits):
        if model is None or model.summary.totalIterations >= model.getMaxIter():
            model = LogisticRegression(regParam=1.0 / n, maxIter=limit, standardization=False).fit(train)
        parts.append(counts_of(model.transform(held).select("label", "prediction", F.lit(f"max_iter={limit}").alias("setting")), "setting"))
    found = reduce(DataFrame.unionAll, parts).collect()
    train.unpersist()
    return folded.sparkSession.createDataFrame(found, COUNTS)


def setting_scores(counts: DataFrame) -> DataFrame:
    """(family, setting, auc, spread): the mean AUC of hard predictions over folds, and twice its standard deviation."""
    by_fold = counts.select("family", "setting", hard_auc(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp")).alias("auc"))
    return by_fold.groupBy("family", "setting").agg(F.avg("auc").alias("auc"), (2 * F.stddev_pop("auc")).alias("spread"))


def best_settings(scores: DataFrame) -> DataFrame:
    """The best setting of each family; of equal ones the first by name. ``equals`` counts the settings that are as good."""
    top = F.max(F.coalesce("auc", F.lit(-1.0)))
    best = scores.groupBy("family").agg(top.alias("top"), F.count("*").alias("settings"))
    ranked = scores.join(best, "family").where(F.coalesce("auc", F.lit(-1.0)) == F.col("top"))
    return ranked.groupBy("family", "settings").agg(F.min(F.struct("setting", "auc", "spread")).alias("b"), F.count("*").alias("equals")).select(
        "family", "b.setting", "b.auc", "b.spread", "equals", "settings"
    )


def kernel_machines(kernels: list[str], gammas: list[float], C: float | None = None, nu: float | None = None) -> dict[str, Machine]:
    """A machine for each kernel and gamma, by name; gamma makes no difference to the linear kernel."""
    return {f"kernel={k}, gamma={g:.4g}": Machine(Kernel(k) if k == "linear" else Kernel(k, g), C, nu) for k in kernels for g in gammas}
