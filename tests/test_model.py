"""The network: gradients, training, scoring, saving and loading, and the trainer's inputs."""

from __future__ import annotations

import os
import random
import statistics
import subprocess
import sys
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from readmit.operators.encoding import Preprocessor, category_slots, fit_categories, fit_medians
from readmit.plans import model
from readmit.session import stored
from readmit.sources import files


def _batch(rng, n=12, n_num=4, dim=10):
    num = rng.standard_normal((n, n_num)).astype(np.float32)
    cat = rng.integers(n_num, dim, size=(n, 2))
    cat[0, 1] = -1  # a value not seen in fitting: no one-hot slot
    y = rng.integers(0, 2, size=n).astype(np.float64)
    return num, cat, y


@pytest.fixture(scope="module")
def keyed(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        a, b = float(rng.normal()), int(rng.integers(0, 5))
        cat = ["x", "y", "z"][i % 3]
        y = int(a + 0.5 * b + (0.8 if cat == "x" else 0.0) + rng.normal(0, 0.3) > 1.2)
        rows.append((i, i // 3, y, a, b, cat))
    return spark.createDataFrame(rows, "encounter_id bigint, patient_nbr bigint, target bigint, "
                                       "a double, b bigint, c string")


def test_save_and_load_score_identically(spark, keyed, tmp_folder):
    run = model.fit_run(keyed, epochs=2, shard_rows=300)
    model.save_artifacts(run, tmp_folder)
    prep, net = model.load_model(spark, tmp_folder)
    assert model.same_rows(prep.to_frame(spark), run.prep.to_frame(spark))
    before = model.batch_score(keyed, run.prep, run.model).select(
        "encounter_id", F.col("probability").alias("p1"))
    after = model.batch_score(keyed.repartition(3), prep, net).select(
        "encounter_id", F.col("probability").alias("p2"))
    joined = before.join(after, "encounter_id")
    assert joined.count() == 600
    assert joined.filter(~F.col("p1").eqNullSafe(F.col("p2"))).count() == 0
    metrics = model.read_saved_metrics(spark, tmp_folder).first()
    assert metrics["roc_auc"] == pytest.approx(run.summary["roc_auc"])


def test_target_must_exist_and_be_binary(spark, keyed):
    with pytest.raises(ValueError):
        model.require_binary_target(keyed.drop("target"))
    with pytest.raises(ValueError):
        model.require_binary_target(keyed.withColumn("target", F.lit(2).cast("bigint")))


def test_encoder_fit(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (None, "a"), (3.0, "b"), (float("nan"), None), (5.0, "a")],
        "x double, c string")
    prep = Preprocessor.fit(df, ["x"], ["c"])
    assert prep.medians["x"] == 3.0 and prep.n_missing_numeric["x"] == 2
    filled = [1.0, 3.0, 3.0, 3.0, 5.0]
    mean = sum(filled) / 5
    std = (sum((v - mean) ** 2 for v in filled) / 5) ** 0.5
    assert prep.means["x"] == pytest.approx(mean) and prep.scales["x"] == pytest.approx(std)
    assert prep.modes["c"] == "a" and prep.widths == [2]
    assert sorted(map(tuple, prep.slots.collect())) == [("c", "a", 1, 3), ("c", "b", 2, 2)]
    out = prep.assemble(spark.createDataFrame([(1.0, "zz"), (None, "b")], "x double, c string"), [])
    vecs = [r["features"] for r in out.collect()]
    assert vecs[0][1:] == [0.0, 0.0] and vecs[1][1:] == [0.0, 1.0]


def test_pipeline_stages(spark, keyed):
    from pyspark.ml import Pipeline

    from readmit.operators.estimators import (
        ReadmissionEncoder,
        ReadmissionNetwork,
    )

    fitted = Pipeline(stages=[ReadmissionEncoder(layout="compact"),
                              ReadmissionNetwork(epochs=3, shard_rows=300)]).fit(keyed)
    scored = fitted.transform(keyed)
    assert set(scored.columns) >= {"encounter_id", "target", "probability", "prediction"}
    assert "num" not in scored.columns and scored.count() == 600
    dense = ReadmissionEncoder().fit(keyed).transform(keyed)
    widths = {len(r["features"]) for r in dense.select("features").collect()}
    assert widths == {2 + 3}


def test_saved_pipelines_score_identically_in_a_new_process(spark, keyed, tmp_folder):
    from pyspark.ml import Pipeline

    from readmit.operators.estimators import ReadmissionEncoder, ReadmissionNetwork

    pipeline = Pipeline(stages=[ReadmissionEncoder(layout="compact"), ReadmissionNetwork(epochs=2, shard_rows=300)])
    pipeline.save(f"{tmp_folder}/pipeline")
    fitted = Pipeline.load(f"{tmp_folder}/pipeline").fit(keyed)
    fitted.save(f"{tmp_folder}/fitted")
    keyed.write.parquet(f"{tmp_folder}/rows")
    script = f"""
from pyspark.ml import PipelineModel
from readmit.session import build_session
spark = build_session(master="local[2]")
PipelineModel.load({tmp_folder + "/fitted"!r}).transform(spark.read.parquet({tmp_folder + "/rows"!r})).write.parquet({tmp_folder + "/scored"!r})
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", script], check=True, cwd=root, timeout=300)
    assert model.same_rows(spark.read.parquet(f"{tmp_folder}/scored"), fitted.transform(keyed))


@pytest.mark.parametrize("y, want", [(1, 0.25), (0, 0.25)])
def test_balanced_accuracy_of_one_class_counts_the_other_as_zero(spark, y, want):
    scored = spark.createDataFrame([(y, 1, 0.9), (y, 0, 0.1)], "actual int, prediction int, probability double")
    assert model.evaluate(scored)["balanced_accuracy"] == want


def test_approximate_median_is_a_middle_value(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1002)], "x double")
    prep = Preprocessor.fit(df, ["x"], [], exact_median=False)
    assert 496.0 <= prep.medians["x"] <= 506.0
    assert Preprocessor.fit(df, ["x"], []).medians["x"] == 501.0


def test_training_from_an_exported_csv_without_ids(spark, keyed, tmp_folder):
    files.write_csv(keyed.drop("encounter_id", "patient_nbr"), f"{tmp_folder}/features")
    run = model.fit_run(files.read_csv(spark, f"{tmp_folder}/features"), epochs=1, shard_rows=300)
    assert (run.summary["n_train"], run.summary["n_test"]) == (480, 120)


def test_exact_medians(spark):
    rng = random.Random(6)
    columns = {
        "wide": [rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(1001)],
        "even": [float(rng.randint(0, 9)) for _ in range(1000)] + [None],
        "same": [2.5] * 1001,
        "gaps": [rng.choice([None, float("nan"), rng.random()]) for _ in range(1001)],
        "none": [None] * 1001,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(7)
    got = {r["feature"]: (r["median"], r["n_missing"]) for r in fit_medians(df, list(columns)).collect()}
    for name, values in columns.items():
        known = [v for v in values if v is not None and v == v]
        assert got[name] == (pytest.approx(statistics.median(known)) if known else None, 1001 - len(known))


def test_slots_number_categories_in_order(spark):
    words = sorted({f"{k * 7919 % 1000:x}" for k in range(900)} | {"\u00e9", "", "\U0001f600"}, key=lambda w: w.encode())
    df = spark.createDataFrame([(w, None) for w in words] + [(words[5], "x"), (None, "y"), (None, "y")], "c string, d string").repartition(5)
    got = {(r["feature"], r["category"]): (r["slot"], r["n"]) for r in category_slots(fit_categories(df, ["c", "d"])).collect()}
    assert got == {("c", w): (k, 4 if k == 6 else 1) for k, w in enumerate(words, 1)} | {("d", "x"): (1, 1), ("d", "y"): (2, len(words) + 2)}


def test_large_vocabularies_are_joined_without_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(k, f"w{k % 50}") for k in range(200)], "x int, c string")
    prep = Preprocessor.fit(df, ["x"], ["c"])
    small = sorted(prep.compact(df, ["c"]).collect())
    prep.slot_bytes = 1 << 40
    assert sorted(prep.compact(df, ["c"]).collect()) == small


def test_stored_rows_take_a_fraction_of_their_width(spark):
    df = spark.range(20_000).select("id", *(F.concat(F.lit("category "), F.col("id") % k).alias(f"c{k}") for k in range(2, 12)))
    kept = stored(df, "wide")
    files = [os.path.getsize(unquote(urlparse(f).path)) for f in kept.inputFiles()]
    assert sum(files) < 20_000 * 20 and kept.dtypes == df.dtypes and model.same_rows(kept, df)
