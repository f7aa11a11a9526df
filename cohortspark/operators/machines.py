"""Support vector machines with linear and non-linear kernels, many fitted by the same passes over the data.

A kernel is approximated by a Nyström map (Williams and Seeger, 2001): a row's kernel values with some landmark rows,
turned so that their products approximate the kernel. A machine is then a plane in the mapped space. Both kinds minimise
the hinge loss with a margin:

- ``C``: weight ½|w|² against C times the summed loss, with a margin of 1
- ``nu``: the margin is free and worth ``nu``, which bounds the share of rows inside it (Schölkopf et al., 2000). Where
  the classes overlap by more than ``nu``, the best plane has no weight and tells them apart by chance

The hinge is rounded off, less and less from step to step, so that Newton steps apply. In turn with these come steps that
bound the hinge by parabolas, for when no row lies on the rounded part. A step takes two passes for all
machines together. Its sums are as large as the landmarks' number squared, whatever the number of rows or features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.columns import keyed_uniform
from cohortspark.session import ship_library

SEED = 545510477
LANDMARKS = 100
ROUNDING = [0.5 ** (k // 3) for k in range(24)]  # of the hinge, against the spread of decision values
STEPS = 0.5 ** np.arange(8)


@dataclass(frozen=True)
class Kernel:
    """``linear`` x·z, ``poly`` (gamma x·z)³, ``rbf`` exp(-gamma |x-z|²) or ``sigmoid`` tanh(gamma x·z)."""

    name: str
    gamma: float = 1.0

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        products = a @ b.T
        if self.name == "linear":
            return products
        if self.name == "poly":
            scaled = self.gamma * products
            return scaled * scaled * scaled  # many times faster than a power
        if self.name == "sigmoid":
            return np.tanh(self.gamma * products)
        if self.name == "rbf":
            apart = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * products
            return np.exp(-self.gamma * np.maximum(apart, 0))
        raise ValueError(f"unknown kernel {self.name!r}")


@dataclass(frozen=True)
class Machine:
    """What to fit: the penalty ``C`` or the share ``nu``, on all rows but those of the fold ``held_out``."""

    kernel: Kernel
    C: float | None = None
    nu: float | None = None
    held_out: int = -1


@dataclass
class Fitted:
    """A machine's decision values are ``map(x) @ weights + offset``."""

    machine: Machine
    landmarks: np.ndarray
    turn: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    margin: float = 1.0

    def decide(self, x: np.ndarray) -> np.ndarray:
        return self.machine.kernel.between(x, self.landmarks) @ (self.turn @ self.weights) + self.offset


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(data: DataFrame, fits: list[Fitted], part: Callable[[int, np.ndarray, np.ndarray], np.ndarray], turned: bool = True) -> list[np.ndarray]:
    """For each machine the sum over its training rows of ``part`` (machine's number, mapped rows, labels as ±1).

    Without ``turned``, ``part`` gets the rows' kernel values with the landmarks instead of the mapped rows.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, fold = _matrix(batch), batch["y"].to_numpy(), batch["fold"].to_numpy()
            mapped: dict[Kernel, np.ndarray] = {}
            for k, fit in enumerate(fits):
                kernel = fit.machine.kernel
                if kernel not in mapped:
                    values = kernel.between(x, fit.landmarks)
                    mapped[kernel] = values @ fit.turn if turned else values
                mine = fold != fit.machine.held_out
                sums[k] = sums.get(k, 0) + part(k, mapped[kernel][mine], y[mine])
        yield pa.RecordBatch.from_pydict({"machine": pa.array(list(sums), pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["machine"].to_pylist(), batch["sums"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_pydict({"machine": pa.array(list(sums), pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "machine int, sums binary"
    totals = data.mapInArrow(partial, schema).repartition("machine").mapInArrow(added, schema).collect()
    return [np.frombuffer(r["sums"]) for r in sorted(totals, key=lambda r: r["machine"])]


def _rounded(t: np.ndarray, width: float) -> np.ndarray:
    """The hinge of t, rounded off between 0 and the width."""
    return np.where((t > 0) & (t < width), t * t / (2 * width), np.maximum(t - width / 2, 0))


def _curvature(t: np.ndarray, width: float, bounded: bool) -> np.ndarray:
    """The curvature of the rounded hinge, or of the parabola that bounds the hinge and touches it at t."""
    return 0.5 / np.maximum(np.abs(t), width) if bounded else ((t > 0) & (t < width)) / width


def fit_machines(train: DataFrame, machines: list[Machine], key: str = "patno", landmarks: int = LANDMARKS, seed: int = SEED) -> list[Fitted]:
    """Fit all machines to rows of ``key``, ``features``, ``label`` (0 or 1) and, where machines hold one out, ``fold``.

    The landmarks are the rows with the smallest keyed draws, so reruns agree.
    """
    ship_library(train.sparkSession)
    fold = F.col("fold").cast("int") if "fold" in train.columns else F.lit(0)
    data = train.select(vector_to_array("features").alias("x"), (F.col("label") * 2.0 - 1).alias("y"), fold.alias("fold"), keyed_uniform(seed, key).alias("u")).persist()
    marks = np.array([r["x"] for r in data.orderBy("u", "x").limit(landmarks).select("x").collect()])
    fits, turns = [], {}
    for machine in machines:
        if machine.kernel not in turns:
            values, vectors = np.linalg.eigh(machine.kernel.between(marks, marks))
            kept = values > 1e-9 * max(values.max(), 1e-300)  # a sigmoid kernel has negative ones
            turns[machine.kernel] = vectors[:, kept] / np.sqrt(values[kept])
        turn = turns[machine.kernel]
        fits.append(Fitted(machine, marks, turn, np.zeros(turn.shape[1]), 0.0, 1.0 if machine.nu is None else 0.0))
    free = [m.nu is not None for m in machines]
    stand = lambda k: np.concatenate([fits[k].weights, [fits[k].offset, fits[k].margin]])
    spread = [1.0] * len(fits)
    for step, rounding in enumerate(ROUNDING):
        now, widths = [stand(k) for k in range(len(fits))], [rounding * s for s in spread]

        def slopes(k: int, mapped: np.ndarray, y: np.ndarray) -> np.ndarray:
            towards = np.column_stack([-y[:, None] * mapped, -y, np.ones(len(y))])
            inside = towards @ now[k]
            curve = _curvature(inside, widths[k], step % 2 == 0)
            bent = towards[curve > 0] * np.sqrt(curve[curve > 0])[:, None]  # often few rows
            return np.concatenate([[len(y)], towards.T @ np.clip(inside / widths[k], 0, 1), (bent.T @ bent).ravel()])

        moves, weights = [], []
        for k, sums in enumerate(_summed(data, fits, slopes)):
            size, machine = len(now[k]), machines[k]
            weight = 1 / sums[0] if free[k] else machine.C
            ridge = np.ones(size)
            ridge[-2:] = 0
            slope = weight * sums[1 : size + 1] + ridge * now[k]
            curve = weight * sums[size + 1 :].reshape(size, size) + np.diag(ridge + 1e-9)
            if free[k]:
                slope[-1] -= machine.nu
            else:  # the margin stays at 1
                slope[-1], curve[-1], curve[:, -1], curve[-1, -1] = 0, 0, 0, 1
            moves.append(-np.linalg.lstsq(curve, slope, rcond=None)[0])
            weights.append(weight)

        def losses(k: int, values: np.ndarray, y: np.ndarray) -> np.ndarray:
            tried = now[k][:, None] + moves[k][:, None] * np.append(STEPS, 0)
            decided = values @ (fits[k].turn @ tried[:-2]) + tried[-2]
            return np.concatenate([_rounded(tried[-1] - y[:, None] * decided, widths[k]).sum(0), decided.sum(0), (decided**2).sum(0), [len(y)]])

        for k, sums in enumerate(_summed(data, fits, losses, turned=False)):
            n = len(STEPS) + 1
            tried = now[k][:, None] + moves[k][:, None] * np.append(STEPS, 0)
            value = (tried[:-2] ** 2).sum(0) / 2 + weights[k] * sums[:n] - (machines[k].nu * tried[-1] if free[k] else 0)
            best = int(np.argmin(value))
            fits[k].weights, fits[k].offset, fits[k].margin = tried[:-2, best], float(tried[-2, best]), float(tried[-1, best])
            if free[k]:
                spread[k] = max(float(np.sqrt(max(sums[2 * n + best] / sums[-1] - (sums[n + best] / sums[-1]) ** 2, 0))), 1e-12)
    _settle_margins(data, fits)
    data.unpersist()
    return fits


def _settle_margins(data: DataFrame, fits: list[Fitted]) -> None:
    """Put each free margin and its offset where they are best for the plane's direction.

    Half of ``nu`` is due to either class, so the margin lies at a quantile of each class's decision values.
    """
    chosen = [fit for fit in fits if fit.machine.nu is not None]
    if not chosen:
        return
    rows = data.groupBy("fold", "y").count().collect()
    values = data.select("y", "fold", decisions("x", chosen).alias("d"))
    asked = []
    for i, fit in enumerate(chosen):
        total = sum(r["count"] for r in rows if r["fold"] != fit.machine.held_out)
        for y in (1.0, -1.0):
            mine = sum(r["count"] for r in rows if r["fold"] != fit.machine.held_out and r["y"] == y)
            signed = F.when((F.col("fold") != fit.machine.held_out) & (F.col("y") == y), y * F.col("d")[i])
            asked.append(F.percentile_approx(signed, min(1.0, fit.machine.nu * total / 2 / max(mine, 1)), 100_000).alias(f"q{len(asked)}"))
    found = values.agg(*asked).head()
    for i, fit in enumerate(chosen):
        for_one, for_other = found[2 * i], found[2 * i + 1]
        if for_one is not None and for_other is not None:
            fit.offset, fit.margin = fit.offset + (for_other - for_one) / 2, (for_one + for_other) / 2


def decisions(x: Column | str, fits: list[Fitted]) -> Column:
    """The decision value of each machine for an array of features."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def decide(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.float64()))
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        out = np.column_stack([fit.decide(values) for fit in fits])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(fits)), pa.array(out.ravel()))

    return decide(x)
