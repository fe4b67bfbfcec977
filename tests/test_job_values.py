"""Jobs over small tables made up for the test, compared with the same steps in pandas."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from fleetscope.operators.features import feature_names
from fleetscope.operators.tables import HOST_METRICS
from fleetscope.plans import detection_jobs, host_jobs, pod_jobs, run_jobs, sample_jobs

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
HOSTS = "node string, timestamp timestamp, cpu_usage double, memory_usage double, network_receive_bytes double, network_transmit_bytes double"
PODS = ("namespace string, pod string, container string, node string, cpu string, timestamp timestamp, pod_cpu_usage double, pod_memory_usage double, "
        "pod_network_receive_bytes double, pod_network_transmit_bytes double")
SAMPLES = "seq long, metric string, labels map<string,string>, ts timestamp, value_text string, ingest_ts timestamp"


def at(second):
    return START + dt.timedelta(seconds=second)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rnd = np.random.default_rng(12)
    hosts = [(n, at(15 * i), *[None if rnd.random() < 0.2 else float(x) for x in rnd.uniform(1, 9, 3)], 5.0 if n == "a" else None)
             for n in ("a", "b") for i in range(40) if (i + len(n)) % 7]
    hosts[3] = (*hosts[3][:2], float("nan"), float("inf"), 2.0, 5.0)
    pods = [("shop", f"cart-{p}", "c", n, None, at(15 * i), *[float(x) for x in rnd.uniform(0, 3, 2)], None, None)
            for n in ("a", "b") for p in range(2) for i in range(5, 30 + 5 * p) if i % 6]
    write(spark, folder, "node_metrics_wide", hosts + hosts[:4], HOSTS)
    write(spark, folder, "pod_metrics_wide", pods + pods[:4], PODS)
    return folder


@pytest.fixture(scope="module")
def hosts(spark, tables):
    rows = pd.DataFrame(spark.read.parquet(os.path.join(tables, "node_metrics_wide.parquet")).collect(), columns=["node", "timestamp", *HOST_METRICS])
    return rows.replace([np.inf], np.nan).drop_duplicates().set_index(["node", "timestamp"]).astype(float).sort_index()


def complete(frame):
    return frame.groupby(level="node", group_keys=False).apply(lambda g: g.interpolate().ffill().bfill().fillna(0.0))


def standard(frame):
    by = frame.groupby(level="node")
    return ((frame - by.transform("mean")) / by.transform(lambda c: c.std(ddof=0)).replace(0, np.nan)).fillna(0.0)


def result(df, keys=("node", "timestamp")):
    return pd.DataFrame(df.collect(), columns=df.columns).set_index(list(keys)).sort_index()


def same(got, expected):
    pd.testing.assert_frame_equal(got, expected[got.columns], check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def scored(hosts):
    z = standard(complete(hosts))[list(host_jobs.SCORED_METRICS)].abs()
    by = z.groupby(level="node")
    scaled = ((z - by.transform("min")) / (by.transform("max") - by.transform("min"))).fillna(0.0)
    out = pd.DataFrame({"score": scaled.mean(axis=1)})
    out["threshold"] = out.groupby(level="node")["score"].transform(lambda s: np.percentile(s, 95))
    out["is_anomaly"] = out["score"] > out["threshold"]
    return out


def test_vectors_and_their_changes(spark, tables, hosts):
    filled = complete(hosts)
    vectors = result(host_jobs.assemble_features(spark, tables))
    assert np.allclose(np.array(vectors["features"].tolist()), filled.to_numpy())
    change = standard(filled).groupby(level="node").diff().dropna()
    same(result(host_jobs.reconstruction_error(spark, tables)), pd.DataFrame({"error": (change ** 2).mean(axis=1)}))


def test_scores_thresholds_and_summary(spark, tables, scored):
    same(result(host_jobs.ensemble_score(spark, tables)), scored)
    same(result(host_jobs.score_timeline(spark, tables)), scored)
    limits = result(host_jobs.percentile_threshold(spark, tables), ["node"])
    by = scored.groupby(level="node")
    same(limits, pd.DataFrame({"n": by.size(), "threshold": by["threshold"].first()}))
    summary = {r.node: r for r in host_jobs.run_summary(spark, tables).collect()}
    for node, rows in by:
        r, times = summary[node], rows.index.get_level_values("timestamp")
        assert (r["rows"], r.first_ts, r.last_ts, r.anomalies) == (len(rows), times.min(), times.max(), rows["is_anomaly"].sum())
        assert r.threshold == pytest.approx(rows["threshold"].iloc[0])


def test_row_positions(spark, tables, hosts):
    positions = result(host_jobs.row_positions(spark, tables))
    for node, rows in positions.groupby(level="node"):
        times = rows.index.get_level_values("timestamp")
        assert list(rows["row_index"]) == list(range(len(rows)))
        assert list(rows["grid_index"]) == [int((t - times.min()).total_seconds()) // 15 for t in times]


@pytest.fixture(scope="module")
def joined(spark, tables, hosts):
    pods = pd.DataFrame(spark.read.parquet(os.path.join(tables, "pod_metrics_wide.parquet")).select("pod", "node", "timestamp", "pod_cpu_usage", "pod_memory_usage").collect(),
                        columns=["pod", "node", "timestamp", "aggregated_pod_cpu_usage", "aggregated_pod_memory_usage"]).drop_duplicates()
    return hosts.join(pods.drop(columns="pod").groupby(["node", "timestamp"]).sum(), how="outer")


def test_hosts_meet_their_pods(spark, tables, joined):
    same(result(pod_jobs.join_node_and_pods(spark, tables)), joined)


def test_pod_series_keep_to_their_lifetime(spark, tables):
    out = result(pod_jobs.reindex_per_series(spark, tables), ["node", "pod", "timestamp"])
    for (node, pod), rows in out.groupby(level=["node", "pod"]):
        steps = [int((t - START.replace(tzinfo=None)).total_seconds()) // 15 for t in rows.index.get_level_values("timestamp")]
        assert steps == list(range(5, 30 if pod == "cart-0" else 35))
        assert list(rows["pod_cpu_usage"].isna()) == [s % 6 == 0 for s in steps]


def test_feature_table(spark, tables, joined, scratch):
    base = list(pod_jobs.FEATURE_BASE)
    expected = []
    for node, rows in joined.groupby(level="node"):
        g = rows.droplevel("node")
        g = g.reindex(pd.date_range(g.index.min(), g.index.max(), freq="15s"))[base].interpolate().ffill().bfill().fillna(0.0)
        f = pd.concat([g, g.diff().add_suffix("_diff"), g.rolling(20, min_periods=1).mean().add_suffix("_rolling_mean"),
                       g.rolling(20, min_periods=1).std().add_suffix("_rolling_std"), g.shift().add_suffix("_lag1")], axis=1)
        f["agg_pod_cpu_to_node_cpu_ratio"] = g["aggregated_pod_cpu_usage"] / (g["cpu_usage"] + 1e-9)
        f["agg_pod_mem_to_node_mem_ratio"] = g["aggregated_pod_memory_usage"] / (g["memory_usage"] + 1e-9)
        f["node_net_rx_tx_ratio"] = g["network_receive_bytes"] / (g["network_transmit_bytes"] + 1e-9)
        f["hour_of_day"] = f.index.hour
        expected.append(f.bfill().set_index(pd.MultiIndex.from_product([[node], f.index], names=["node", "timestamp"])))
    got = result(pod_jobs.feature_table(spark, tables))
    assert list(got.columns) == feature_names(base)
    same(got, pd.concat(expected))
    spark.createDataFrame([], HOSTS).write.parquet(os.path.join(scratch, "node_metrics_wide.parquet"))
    with pytest.raises(ValueError):
        pod_jobs.feature_table(spark, scratch)


def test_a_planted_spike_is_flagged(spark, scratch):
    rnd = np.random.default_rng(3)
    calm = [("a", at(15 * i), *[float(x) for x in rnd.normal(50, 1, 4)]) for i in range(200)]
    calm[120] = (*calm[120][:2], 500.0, 500.0, 500.0, 1.0)
    write(spark, scratch, "node_metrics_wide", calm, HOSTS)
    write(spark, scratch, "pod_metrics_wide", [("s", "p", "c", "a", "total", at(15 * i), 1.0, 1.0, None, None) for i in range(200)], PODS)
    out = result(detection_jobs.detect_anomalies(spark, scratch, epochs=10))
    assert len(out) == 200 and out["score"].between(0, 1).all()
    assert (out["is_anomaly"] == (out["score"] > np.percentile(out["score"], 95))).all() and out["is_anomaly"].sum() == 10
    assert out["score"].idxmax()[1] - at(15 * 120).replace(tzinfo=None) in (dt.timedelta(0), dt.timedelta(seconds=15))


def made_up_samples(spark, folder, points):
    write(spark, folder, "metric_samples", [(i, m, labels, at(s), str(v), at(s)) for i, (m, labels, s, v) in enumerate(points)], SAMPLES)


def test_metrics_on_common_steps(spark, scratch):
    pod = lambda name, space="shop", **more: {"namespace": space, "pod": name, "container": "c", "node": "a", **more}
    made_up_samples(spark, scratch, [
        (sample_jobs.MEM_TOTAL, {"node": "a"}, 1, 10), (sample_jobs.MEM_TOTAL, {"node": "b"}, 14, 20), (sample_jobs.MEM_FREE, {"node": "a"}, 31, 4),
        (sample_jobs.LOAD1, {}, 2, 0.5),
        (sample_jobs.POD_MEM, pod("x"), 3, 100), (sample_jobs.POD_MEM, pod("x"), 9, 140), (sample_jobs.POD_MEM, pod("y"), 4, 20), (sample_jobs.POD_MEM, pod("z", ""), 5, 7),
        (sample_jobs.POD_CPU, pod("x", cpu="total"), 5, 3), (sample_jobs.POD_CPU, pod("y", cpu="total"), 20, 8)])
    read = lambda df: {tuple(r) for r in df.collect()}
    naive = lambda s: at(s).replace(tzinfo=None)
    assert read(sample_jobs.align_metrics(spark, scratch)) == {(naive(0), 15.0, None, 0.5), (naive(30), None, 4.0, None)}
    assert read(sample_jobs.mean_across_series(spark, scratch)) == {("shop", naive(0), 80.0, 2), ("", naive(0), 7.0, 1)}
    assert read(sample_jobs.merge_labelled_metrics(spark, scratch)) == {
        ("shop", "x", "c", "a", naive(0), 3.0, 140.0), ("shop", "y", "c", "a", naive(0), None, 20.0), ("shop", "y", "c", "a", naive(15), 8.0, None),
        (None, "z", "c", "a", naive(0), None, 7.0)}


def test_run_tables_resume_after_a_stop(spark, scratch):
    made_up_samples(spark, scratch, [(sample_jobs.NET_RX, {"node": "a", "device": "e"}, s, 100 + 3 * s) for s in range(0, 1201, 15)])
    runs = [(1, at(600), 120, 60, "completed", 1), (2, at(900), 60, 15, "completed", 1), (3, at(900), 60, 15, "failed", 1)]
    write(spark, scratch, "collection_runs", runs, "run_id long, window_end timestamp, window_seconds int, step_seconds int, status string, attempt int")
    out = os.path.join(scratch, "runs")
    assert run_jobs.build_run_tables(spark, scratch, out) == [1, 2]
    os.remove(os.path.join(run_jobs.run_folder(out, 2), "_SUCCESS"))
    assert run_jobs.build_run_tables(spark, scratch, out) == [2]
    assert run_jobs.build_run_tables(spark, scratch, out) == []
    got = run_jobs.collection_run_tables(spark, scratch, out).orderBy("run_id", "ts").collect()
    assert [(r.run_id, r.ts) for r in got] == [(1, at(s).replace(tzinfo=None)) for s in (480, 540, 600)] + [(2, at(s).replace(tzinfo=None)) for s in range(840, 901, 15)]
    assert all(r.network_receive_bytes == pytest.approx(3.0) and r.cpu_usage == 0 for r in got)
