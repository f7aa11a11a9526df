from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cohortspark.operators.machines import Kernel, Machine, decisions, fit_machines


@pytest.fixture(scope="module")
def overlapping(spark):
    """Two classes that overlap by much, inside and outside of a ring, so that only some kernels tell them apart."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3))
    label = (np.hypot(x[:, 0], x[:, 1]) + 0.5 * rng.normal(size=900) > 1.2).astype(int)
    rows = [(str(k), int(a), k % 3, [float(v) for v in row]) for k, (a, row) in enumerate(zip(label, x))]
    return spark.createDataFrame(rows, "patno string, label int, fold int, x array<double>").withColumn("features", array_to_vector("x")).persist()


@pytest.mark.parametrize("nu", [0.2, 0.5, 0.7])
def test_nu_bounds_the_rows_inside_the_margin(overlapping, nu):
    kernels = [Kernel("linear"), Kernel("poly", 1 / 3), Kernel("rbf", 1 / 3), Kernel("sigmoid", 1 / 3)]
    fits = fit_machines(overlapping, [Machine(k, nu=nu) for k in kernels])
    scored = overlapping.select("label", decisions("x", fits).alias("d")).collect()
    y = np.array([r["label"] * 2 - 1 for r in scored])
    d = np.array([r["d"] for r in scored])
    for k, fit in enumerate(fits):
        signed = y * d[:, k]
        assert (signed < fit.margin).mean() <= nu + 0.01 and (signed <= fit.margin).mean() >= nu - 0.01
    if nu == 0.5:
        right = ((d > 0) == (y > 0)[:, None]).mean(axis=0)
        assert right[2] > right[0] + 0.1  # no plane tells a ring from its inside, but the radial kernel can


def test_a_plane_is_as_good_as_any_found_by_descent(overlapping):
    x = np.array([r[0] for r in overlapping.select("x").collect()])
    y = np.array([r[0] * 2 - 1 for r in overlapping.select("label").collect()])
    objective = lambda w, b: w @ w / 2 + 0.1 * np.maximum(1 - y * (x @ w + b), 0).sum()
    fit = fit_machines(overlapping, [Machine(Kernel("linear"), C=0.1)])[0]
    w, b, best = np.zeros(3), 0.0, np.inf
    for step in range(1, 5001):  # subgradient descent
        active = y * (x @ w + b) < 1
        w, b = w - 0.02 / np.sqrt(step) * (w - 0.1 * (y * active) @ x), b + 0.002 / np.sqrt(step) * (y * active).sum()
        best = min(best, objective(w, b))
    assert objective(fit.decide(np.eye(3)) - fit.offset, fit.offset) <= 1.002 * best


def test_a_free_margin_gives_the_plane_of_the_fixed_margin_with_the_same_weight(overlapping):
    rows = overlapping.count()
    free = fit_machines(overlapping, [Machine(Kernel("rbf", 1 / 3), nu=0.5)])[0]
    fixed = fit_machines(overlapping, [Machine(Kernel("rbf", 1 / 3), C=1 / (rows * free.margin))])[0]
    x = np.array([r[0] for r in overlapping.select("x").collect()])
    assert free.margin > 0 and np.abs(free.decide(x) / free.margin - fixed.decide(x)).max() < 0.1


def test_a_held_out_fold_has_no_part_in_the_fit(overlapping):
    machine = lambda held: Machine(Kernel("linear"), C=1.0, held_out=held)
    one, rest = overlapping.where("fold != 1"), fit_machines(overlapping, [machine(1), machine(-1)])
    alone = fit_machines(one.unionByName(overlapping.where("fold = 1").withColumn("label", 1 - F.col("label"))), [machine(1)])[0]
    at = np.array([r[0] for r in one.limit(50).select(vector_to_array("features")).collect()])
    assert np.allclose(rest[0].decide(at), alone.decide(at)) and not np.allclose(rest[0].decide(at), rest[1].decide(at))
