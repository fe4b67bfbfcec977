import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.detectors import autoencoder as AE
from fleetscope.detectors import isolation_forest as IF
from fleetscope.detectors import one_class_svm as SVM
from fleetscope.detectors.common import score_with


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 correlated Gaussian rows, 10 planted outliers in distinct directions, one constant column."""
    rng = np.random.default_rng(0)
    cov = 0.5 * np.ones((8, 8)) + 0.5 * np.eye(8)
    x = rng.multivariate_normal(np.zeros(8), cov, size=2000)
    outliers = list(range(5, 2000, 200))
    signs = rng.permutation(256)[:len(outliers)]
    for j, i in enumerate(outliers):
        direction = np.array([1.0 if (signs[j] >> b) & 1 else -1.0 for b in range(8)])
        x[i] = 8 * direction
    x = np.hstack([x, np.ones((2000, 1))])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, features array<double>"), set(outliers)


def top(df, col, k):
    return {r.id for r in df.orderBy(F.col(col).desc()).limit(k).collect()}


def test_isolation_forest_ranks_outliers(spark, planted):
    df, outliers = planted
    nodes = IF.fit(df, ["id"], n_trees=100, max_samples=256, seed=42)
    scored = score_with(df, {"s": IF.kernel(nodes)})
    assert outliers <= top(scored, "s", 20)
    vals = [r.s for r in scored.select("s").collect()]
    assert all(-0.5 < v <= 0.5 for v in vals)
    again = score_with(df.repartition(3), {"s": IF.kernel(IF.fit(df.repartition(5), ["id"], 100, 256, 42))})
    a = {r.id: r.s for r in scored.collect()}
    b = {r.id: r.s for r in again.collect()}
    assert all(a[i] == pytest.approx(b[i]) for i in a)


def exact_boundary(x, gamma, nu):
    """Distance outside the boundary by the kernel itself: pairs of rows trade weight until none gains."""
    k = np.exp(-gamma * np.square(x[:, None] - x[None]).sum(2))
    weight = np.zeros(len(x))
    weight[:round(nu * len(x))] = 1.0
    inside = k @ weight
    while True:
        i, j = np.argmin(np.where(weight < 1, inside, np.inf)), np.argmax(np.where(weight > 0, inside, -np.inf))
        if inside[j] - inside[i] < 1e-4:
            return (inside[i] + inside[j]) / 2 - inside
        moved = min((inside[j] - inside[i]) / (2 - 2 * k[i, j]), 1 - weight[i], weight[j])
        weight[i] += moved
        weight[j] -= moved
        inside += moved * (k[i] - k[j])


def test_one_class_svm_finds_the_exact_boundary(spark, planted):
    df, outliers = planted
    model = SVM.fit(df, 9, nu=0.01, seed=42)
    scored = score_with(df, {"s": SVM.kernel(model)})
    assert outliers <= top(scored, "s", 20)
    rows = scored.orderBy("id").collect()
    assert all(rows[i].s > 0 for i in outliers)
    assert sum(r.s > 0 for r in rows) <= 0.03 * 2000
    # the kernel is met more closely with more Fourier features
    x = np.array([r.features for r in rows])
    finer = SVM.kernel(SVM.fit(df, 9, nu=0.01, seed=42, size=4096))(x)
    assert np.corrcoef(exact_boundary(x, model["gamma"], 0.01), finer)[0, 1] > 0.98


def test_one_class_svm_does_not_depend_on_partitions(spark, planted):
    df = planted[0]
    one, many = (SVM.kernel(SVM.fit(df.repartition(n), 9))(np.eye(9)) for n in (1, 7))
    assert one == pytest.approx(many, abs=2e-3)


def test_one_class_svm_without_rows_or_variance(spark, planted):
    assert SVM.kernel(SVM.fit(planted[0].limit(0), 9))(np.eye(9)).tolist() == [0.0] * 9
    same = spark.createDataFrame([([1.0, 1.0],)] * 5, "features array<double>")
    assert np.ptp(SVM.kernel(SVM.fit(same, 2))(np.ones((5, 2)))) < 1e-6


def test_autoencoder_gradient_and_training(spark, planted):
    widths = AE.layer_widths(5)
    rng = np.random.default_rng(1)
    # a generic point: zero biases put some pre-activations exactly on the ReLU kink
    p = AE.init_params(widths, 3) + rng.normal(scale=0.1, size=AE.n_params(widths))
    x = rng.normal(size=(7, 5))
    _, g = AE.loss_and_grad(p, widths, x)
    for i in rng.choice(len(p), 12, replace=False):
        e = np.zeros_like(p)
        e[i] = 1e-6
        num = (AE.loss_and_grad(p + e, widths, x)[0] - AE.loss_and_grad(p - e, widths, x)[0]) / 2e-6
        assert g[i] == pytest.approx(num, rel=1e-3, abs=1e-7)
    assert AE.n_params(AE.layer_widths(34)) == 3587
    df, outliers = planted
    model = AE.fit(df, 9, epochs=10, batch_size=64, seed=42, shard_rows=500, rounds=5)
    assert model["loss_history"][-1] < model["loss_history"][0]
    few = df.limit(300)
    other = AE.fit(df, 9, epochs=2, batch_size=64, seed=42, shard_rows=500, rounds=2, held_out=few)
    x = np.array([r.features for r in few.collect()])
    assert other["held_out_loss_history"][-1] == pytest.approx(AE.kernel(other)(x).mean()) and len(other["loss_history"]) == 2
    scored = score_with(df, {"s": AE.kernel(model)})
    assert len(outliers & top(scored, "s", 30)) >= 8


def test_trees_of_one_host_grow_together(planted, monkeypatch):
    x = np.array([r.features for r in planted[0].orderBy("id").collect()])
    depths, length = [], IF.average_path_length
    monkeypatch.setattr(IF, "average_path_length", lambda sizes: depths.append(1) or length(sizes))
    forest = IF.grow_forest(x, n_trees=100)
    # one step for each depth of all trees, not one for each node
    assert len(depths) <= 9 and len(forest) > 10_000
    assert planted[1] <= set(np.argsort(-IF.kernel(forest)(x))[:20])
    # every drawn row ends in a leaf, and no tree splits by the constant column
    assert forest.feature.max() < 8 and (forest.groupby("tree").feature.agg(lambda f: (f < 0).sum() - (f >= 0).sum()) == 1).all()
    same = IF.grow_forest(np.ones((5, 3)), n_trees=2)
    assert len(same) == 2 and np.ptp(IF.kernel(same)(np.ones((5, 3)))) == 0
