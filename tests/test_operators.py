"""Operators checked against brute-force Python on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import random

from readmit.operators import metrics, ranking
from readmit.operators.dedup import dedup
from readmit.operators.history import prior_events
from readmit.operators.joins import attach


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    p_all = sum(1 for y, _ in rows if y == 1)
    if not p_all:
        return None
    total, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        recall = tp / p_all
        total += (recall - prev_recall) * (tp / (tp + fp))
        prev_recall = recall
    return total


def test_rank_metrics_match_brute_force(spark):
    rng = random.Random(7)
    for case in range(4):
        rows = [(rng.randint(0, 1), round(rng.random(), 1 if case % 2 else 3)) for _ in range(300)]
        df = spark.createDataFrame(rows, "actual int, score double")
        auc = ranking.roc_auc(df, buckets=8).first()[0]
        ap = ranking.average_precision(df, buckets=8).first()[0]
        assert abs(auc - brute_auc(rows)) < 1e-12
        assert abs(ap - brute_ap(rows)) < 1e-12
        both = ranking.rank_metrics(df, buckets=8).first()
        assert (both["roc_auc"], both["average_precision"]) == (auc, ap)
        binned = ranking.binned_roc_auc(df, bins=1000).first()
        assert abs(binned["roc_auc"] - auc) <= binned["max_error"] + 1e-12


def test_rank_metrics_single_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "actual int, score double")
    assert ranking.roc_auc(df).first()[0] is None
    assert ranking.average_precision(df).first()[0] == 1.0
    neg = spark.createDataFrame([(0, 0.3)], "actual int, score double")
    assert ranking.average_precision(neg).first()[0] is None


def test_published_confusion_counts_give_published_scores(spark):
    # Confusion counts whose scores are known to four places.
    rows = [(0, 0)] * 210 + [(0, 1)] * 20 + [(1, 0)] * 9 + [(1, 1)] * 761
    df = spark.createDataFrame(rows, "actual int, predicted int")
    m = metrics.binary_metrics(df, zero_division=0.0, extended=True).first()
    assert round(m["precision"], 4) == 0.9744
    assert round(m["recall"], 4) == 0.9883
    assert round(m["f1"], 4) == 0.9813
    assert round(m["specificity"], 4) == 0.9130
    assert round(m["balanced_accuracy"], 4) == 0.9507
    # Counts of the baseline rule on a larger table, with its rounded scores.
    rows = [(0, 0)] * 120 + [(0, 1)] * 1031 + [(1, 0)] * 54 + [(1, 1)] * 3795
    df = spark.createDataFrame(rows, "actual int, predicted int")
    m = metrics.binary_metrics(df, digits=4).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.7864, 0.986, 0.8749)


def test_metrics_on_empty_and_one_class(spark):
    empty = spark.createDataFrame([], "actual int, predicted int")
    m = metrics.binary_metrics(empty, digits=4, extended=True).first()
    assert (m["tp"], m["tn"], m["fp"], m["fn"]) == (0, 0, 0, 0)
    assert m["precision"] is None and m["balanced_accuracy"] is None
    ones = spark.createDataFrame([(1, 1), (1, 0)], "actual int, predicted int")
    m = metrics.binary_metrics(ones, zero_division=0.0, extended=True).first()
    assert m["specificity"] == 0.0 and m["balanced_accuracy"] == 0.5
    cm = [tuple(r) for r in metrics.confusion_matrix(ones).orderBy("actual").collect()]
    assert cm == [(0, 0, 0), (1, 1, 1)]


def test_dedup_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]),
             t0 + dt.timedelta(days=rng.randint(0, 3))) for _ in range(200)]
    df = spark.createDataFrame(rows, "k bigint, v string, loaded_at timestamp")
    a = sorted(map(tuple, dedup(df, ["k"]).collect()), key=str)
    b = sorted(map(tuple, dedup(df.repartition(7), ["k"]).collect()), key=str)
    assert a == b
    expected = {}
    for k, v, t in rows:
        best = expected.get(k)
        cand = (t, v)
        if best is None or (cand[0] > best[0]) or (cand[0] == best[0] and
                                                   (best[1] is None or (v is not None and v < best[1]))):
            expected[k] = cand
    assert sorted(a, key=str) == sorted(((k, v) for k, (t, v) in expected.items()), key=str)


def test_prior_events_match_brute_force(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    # Patient 1 is a hot key spread over many slices; several stays share a time.
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), t0 + dt.timedelta(minutes=rng.randint(0, 600)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, p bigint, ts timestamp")
    got = {r["id"]: (r["prior_count"], r["prev_ts_micros"])
           for r in prior_events(df, "p", "ts", slice_seconds=1800).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for i, p, ts in rows:
        earlier = [t for _, q, t in rows if q == p and t < ts]
        prev = max(earlier) if earlier else None
        prev_us = None if prev is None else (prev - epoch) // dt.timedelta(microseconds=1)
        assert got[i] == (len(earlier), prev_us)


def test_attach_with_hot_keys_equals_plain_join(spark):
    left = spark.createDataFrame([(i, [1, 1, 1, 2, None][i % 5]) for i in range(50)],
                                 "id bigint, k bigint")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, attach(left, right, "k", how).collect()), key=str)
        split = sorted(map(tuple, attach(left, right, "k", how, hot=[1]).collect()), key=str)
        assert plain == split


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,)], "s double")
    assert [r[0] for r in df.select(metrics.threshold_predict("s")).collect()] == [1, 0]


def test_latest_version_of_each_position_is_pivoted_with_one_shuffle(spark):
    from readmit.operators.reshape import pivot_latest, pivot_wide

    rng = random.Random(5)
    day = lambda: rng.choice([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(1960, 1, 1)])
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "", "a", "b", "c"]), day())
            for _ in range(150)]
    df = spark.createDataFrame(rows, "k bigint, p bigint, v string, loaded_at timestamp")
    once = pivot_latest(df, "k", "p", "v", "loaded_at")
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    want = pivot_wide(dedup(df, ["k", "p"]), "k", "p", "v")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
