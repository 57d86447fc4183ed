"""Encoding, splitting, training and evaluating the readmission network.

``train_and_evaluate`` is the trainer: it checks the inputs, fits the
encoders (on all rows by default, or on the training rows only), makes an
exact stratified split, trains the network on the cluster, scores the held-out
rows and reports confusion counts and seven metrics. With a model folder it
also saves the weights, the fitted preprocessor, the confusion matrix as CSV
and the metrics as JSON, as one published version of that folder.

Only fitted statistics, weights and the final metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit import schemas
from readmit.operators import metrics, ranking
from readmit.operators.encoding import (
    Preprocessor,
    category_slots,
    fit_categories,
    fit_medians,
    fit_modes,
    fit_scaling,
)
from readmit.operators.mlp import TENSORS, MLPClassifier, MLPModel
from readmit.operators.split import stratified_split as split_rows
from readmit.operators.split import with_row_ids
from readmit.plans import features as feature_plan
from readmit.session import checkpoint_root, scratch_dir, stored
from readmit.sources.files import (
    read_metrics,
    write_confusion_matrix,
    write_metrics,
)
from readmit.sources.tables import (
    begin_version,
    commit_version,
    current_version,
    publish_table,
)

ID_COLUMNS = ("encounter_id", "patient_nbr")


# -- inputs -----------------------------------------------------------------------


def column_roles(df: DataFrame, target_col: str = "target",
                 id_cols=ID_COLUMNS) -> list[tuple[str, str, int]]:
    """``(column, role, position)`` for every column, roles target/id/categorical/numeric.

    Text columns are categorical and every other column numeric (flags
    included); the position is 1-based within the role.
    """
    seen: dict[str, int] = {}
    out = []
    for f in df.schema.fields:
        if f.name == target_col:
            role = "target"
        elif f.name in id_cols:
            role = "id"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        seen[role] = seen.get(role, 0) + 1
        out.append((f.name, role, seen[role]))
    return out


def require_binary_target(df: DataFrame, target_col: str = "target") -> None:
    """Raise ``ValueError`` unless ``target_col`` exists and holds only 0 and 1."""
    if target_col not in df.columns:
        raise ValueError(f"target column {target_col!r} not found")
    bad = df.filter(F.col(target_col).isNull() | ~F.col(target_col).isin(0, 1)).limit(1).count()
    if bad:
        raise ValueError(f"target column {target_col!r} holds values other than 0 and 1")


def feature_lists(df: DataFrame, target_col: str = "target",
                  id_cols=ID_COLUMNS) -> tuple[list[str], list[str]]:
    roles = column_roles(df, target_col, id_cols)
    return ([c for c, r, _ in roles if r == "numeric"],
            [c for c, r, _ in roles if r == "categorical"])


# -- one training run -------------------------------------------------------------


@dataclass
class TrainingRun:
    """Everything one run of the trainer produced."""

    prep: Preprocessor
    model: MLPModel
    split: DataFrame
    scored: DataFrame
    summary: dict
    model_dir: str | None = None


def fit_run(keyed: DataFrame, target_col: str = "target", test_size: float = 0.2,
            threshold: float = 0.5, fit_on: str = "all", seed: int = 42,
            **mlp_args) -> TrainingRun:
    """Split, fit encoders, train and score.

    Rows without an ``encounter_id``, such as those of the exported feature
    CSV, get one from their values (see :func:`with_row_ids`).
    """
    if target_col not in keyed.columns:
        raise ValueError(f"target column {target_col!r} not found")
    checkpoint_root(keyed.sparkSession)
    if "encounter_id" not in keyed.columns:
        keyed = with_row_ids(keyed)
    numeric, categorical = feature_lists(keyed, target_col)
    base = stored(keyed, "training-rows")
    require_binary_target(base, target_col)
    split = stored(split_rows(base, target_col, "encounter_id", test_size, seed), "training-split")
    fit_rows = split if fit_on == "all" else split.filter(~F.col("is_test"))
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    prep = Preprocessor.fit(fit_rows, numeric, categorical)
    compact = prep.compact(split, ["encounter_id", target_col, "is_test"])
    train = compact.filter(~F.col("is_test"))
    test = compact.filter(F.col("is_test"))
    trainer = MLPClassifier(seed=seed, threshold=threshold, **mlp_args)
    model = trainer.fit(train, target_col, "encounter_id", prep.dim, len(numeric))
    scored = model.probability(test, ["encounter_id", target_col]) \
        .withColumnRenamed(target_col, "actual").checkpoint(eager=True)
    summary = evaluate(scored)
    counts = split.groupBy("is_test").count().collect()
    by = {r["is_test"]: r["count"] for r in counts}
    summary = {"n_train": int(by.get(False, 0)), "n_test": int(by.get(True, 0)), **summary}
    return TrainingRun(prep, model, split, scored, summary)


def evaluate(scored: DataFrame, actual: str = "actual", predicted: str = "prediction",
             score: str = "probability") -> dict:
    """Confusion counts and the seven metrics of a scored table, as a dict.

    Count-based scores are unrounded and 0.0 on a zero denominator; the AUCs
    are NULL when a class is missing.
    """
    row = metrics.binary_metrics(scored, actual, predicted, zero_division=0.0,
                                 extended=True).first().asDict()
    ranks = ranking.rank_metrics(scored, actual, score).first()
    row["roc_auc"], row["pr_auc"] = ranks["roc_auc"], ranks["average_precision"]
    row["balanced_accuracy"] = (row["recall"] + row["specificity"]) / 2
    return row


RESULT_COLUMNS = ["n_train", "n_test", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
                  "specificity", "balanced_accuracy", "roc_auc", "pr_auc"]
RESULT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in RESULT_COLUMNS[:6]]
    + [T.StructField(c, T.DoubleType()) for c in RESULT_COLUMNS[6:]])


def save_artifacts(run: TrainingRun, model_dir: str) -> str:
    """Save weights, preprocessor, confusion CSV and metrics JSON as one new version."""
    spark = run.split.sparkSession
    version, path = begin_version(model_dir)
    run.model.weights_frame(spark).coalesce(1).write.parquet(f"{path}/weights")
    run.prep.to_frame(spark).write.parquet(f"{path}/preprocessor")
    s = run.summary
    write_confusion_matrix(spark, s, f"{path}/confusion_matrix.csv")
    write_metrics(spark, s, f"{path}/metrics.json")
    commit_version(spark, model_dir, version)
    return path


def load_model(spark: SparkSession, model_dir: str,
               threshold: float = 0.5) -> tuple[Preprocessor, MLPModel]:
    """The latest saved preprocessor and network under ``model_dir``."""
    path = current_version(spark, model_dir)
    if path is None:
        raise FileNotFoundError(f"no saved model under {model_dir}")
    prep = Preprocessor.from_frame(spark.read.parquet(f"{path}/preprocessor"))
    model = MLPModel.from_weights_frame(spark.read.parquet(f"{path}/weights"),
                                        len(prep.numeric), threshold)
    return prep, model


def train_and_evaluate(features: DataFrame, target_col: str = "target",
                       test_size: float = 0.2, threshold: float = 0.5,
                       model_dir: str | None = None, fit_on: str = "all",
                       seed: int = 42, **mlp_args) -> DataFrame:
    """Train and evaluate; one result row (see ``RESULT_COLUMNS``)."""
    run = fit_run(features, target_col, test_size, threshold, fit_on, seed, **mlp_args)
    if model_dir:
        run.model_dir = save_artifacts(run, model_dir)
    spark = features.sparkSession
    return spark.createDataFrame([tuple(run.summary[c] for c in RESULT_COLUMNS)], RESULT_SCHEMA)


# -- jobs over a raw folder -------------------------------------------------------


def model_inputs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The trainer's view of the keyed feature table: each column's role and position."""
    keyed = feature_plan.keyed_features(spark, raw_dir)
    require_binary_target(keyed)
    return spark.createDataFrame(column_roles(keyed),
                                 "column_name string, role string, position int")


def impute_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact median and missing count of each numeric feature."""
    return fit_medians(feature_plan.features(spark, raw_dir), schemas.NUMERIC_FEATURES)


def standard_scale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean and population standard deviation (1.0 if zero) of each median-filled feature."""
    f = feature_plan.features(spark, raw_dir)
    medians = {r["feature"]: r["median"]
               for r in fit_medians(f, schemas.NUMERIC_FEATURES).collect()}
    return fit_scaling(f, {c: medians[c] for c in schemas.NUMERIC_FEATURES})


def impute_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most frequent value (smallest on a tie) and missing count of each categorical feature."""
    counts = fit_categories(feature_plan.keyed_features(spark, raw_dir),
                            schemas.CATEGORICAL_FEATURES)
    missing = (counts.groupBy("feature")
               .agg(F.coalesce(F.sum(F.when(F.col("category").isNull(), F.col("n"))),
                               F.lit(0)).cast("bigint").alias("n_missing")))
    return missing.join(fit_modes(counts), "feature", "left").select("feature", "mode", "n_missing")


def one_hot_encode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category vocabulary of each categorical feature after mode filling, with slots."""
    checkpoint_root(spark)
    counts = fit_categories(feature_plan.keyed_features(spark, raw_dir),
                            schemas.CATEGORICAL_FEATURES)
    return category_slots(counts.checkpoint(eager=True))


def assemble_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every encounter as one vector: scaled numeric block, then one-hot blocks."""
    keyed = stored(feature_plan.keyed_features(spark, raw_dir), "keyed-features")
    prep = Preprocessor.fit(keyed, schemas.NUMERIC_FEATURES, schemas.CATEGORICAL_FEATURES)
    return prep.assemble(keyed, ["encounter_id"])


def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact 80/20 split per class by seeded hash of the encounter id."""
    keyed = feature_plan.keyed_features(spark, raw_dir)
    checkpoint_root(spark)
    keyed = keyed.select("encounter_id", "target").checkpoint(eager=True)
    return split_rows(keyed, "target", "encounter_id", 0.2, 42)


def _default_run(spark: SparkSession, raw_dir: str, fit_on: str = "all") -> TrainingRun:
    return fit_run(feature_plan.keyed_features(spark, raw_dir), fit_on=fit_on)


def mlp_train(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trained network weights, one row per tensor."""
    return _default_run(spark, raw_dir).model.weights_frame(spark)


def mlp_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out encounters with readmission probability and class at threshold 0.5."""
    return _default_run(spark, raw_dir).scored.select(
        "encounter_id", "actual", "probability", F.col("prediction").cast("int"))


def mlp_loss_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean training loss of each epoch."""
    history = _default_run(spark, raw_dir).model.loss_history
    return spark.createDataFrame(history, "epoch int, loss double")


def train_evaluate_readmission(spark: SparkSession, raw_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """Encoders fitted on all rows, 80/20 split, network, held-out report; artifacts saved."""
    return train_and_evaluate(feature_plan.keyed_features(spark, raw_dir),
                              model_dir=model_dir or scratch_dir(spark, "model"))


def train_evaluate_train_fitted(spark: SparkSession, raw_dir: str,
                                model_dir: str | None = None) -> DataFrame:
    """As the trainer, but encoders are fitted on the training rows only."""
    return train_and_evaluate(feature_plan.keyed_features(spark, raw_dir),
                              model_dir=model_dir or scratch_dir(spark, "model"),
                              fit_on="train")


def batch_score(keyed: DataFrame, prep: Preprocessor, model: MLPModel) -> DataFrame:
    """``encounter_id, probability, prediction`` for every row of a keyed feature table."""
    compact = prep.compact(keyed, ["encounter_id"])
    return model.probability(compact, ["encounter_id"]).select(
        "encounter_id", "probability", F.col("prediction").cast("int"))


def batch_score_encounters(spark: SparkSession, raw_dir: str, model_dir: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Score every encounter with a saved model and write the scored rows.

    Without ``model_dir``, a model is first trained with the defaults and
    saved to a new folder. Returns the scored rows as written.
    """
    if model_dir is None:
        model_dir = scratch_dir(spark, "model")
        train_evaluate_readmission(spark, raw_dir, model_dir)
    prep, model = load_model(spark, model_dir)
    scored = batch_score(feature_plan.keyed_features(spark, raw_dir), prep, model)
    target = output or scratch_dir(spark, "scores")
    publish_table(scored, target)
    from readmit.sources.tables import read_published
    return read_published(spark, target)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def model_save_load(spark: SparkSession, raw_dir: str,
                    model_dir: str | None = None) -> DataFrame:
    """Save a fitted preprocessor and network, load them back and compare.

    One row per tensor with its size, the largest absolute difference
    between saved and loaded values, and whether both models give identical
    probabilities on every encounter.
    """
    keyed = stored(feature_plan.keyed_features(spark, raw_dir), "keyed-features")
    run = fit_run(keyed, epochs=1)
    model_dir = model_dir or scratch_dir(spark, "model")
    save_artifacts(run, model_dir)
    prep2, model2 = load_model(spark, model_dir)
    before = batch_score(keyed, run.prep, run.model).select(
        "encounter_id", F.col("probability").alias("p1"))
    after = batch_score(keyed, prep2, model2).select(
        "encounter_id", F.col("probability").alias("p2"))
    same = (before.join(after, "encounter_id", "full")
            .agg(F.count_if(~F.col("p1").eqNullSafe(F.col("p2")))).first()[0] == 0)
    same = same and same_rows(prep2.to_frame(spark), run.prep.to_frame(spark))
    rows = []
    for k in TENSORS:
        a, b = run.model.params[k], model2.params[k]
        diff = float(np.max(np.abs(a.astype(np.float64) - b.astype(np.float64)))) \
            if a.shape == b.shape else float("inf")
        rows.append((k, int(a.size), diff, bool(same)))
    return spark.createDataFrame(
        rows, "tensor string, n_values bigint, max_abs_diff double, scores_equal boolean")


def read_saved_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    """The metrics JSON of the latest saved run under ``model_dir``."""
    return read_metrics(spark, f"{current_version(spark, model_dir)}/metrics.json")


# -- the fitted encoder statistics as DuckDB SQL, used by the tests --------------

_FEATURE_CTES = feature_plan.FEATURE_CTES


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


_MEDIANS = _union([
    f"SELECT '{c}' AS feature, "
    f"median(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS median, "
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE)))::BIGINT AS n_missing "
    f"FROM diabetes_features" for c in schemas.NUMERIC_FEATURES])

IMPUTE_MEDIAN_SQL = f"WITH {_FEATURE_CTES}\n{_MEDIANS}"

STANDARD_SCALE_SQL = f"""WITH {_FEATURE_CTES}, medians AS ({_MEDIANS}),
filled AS ({_union([
    f"SELECT '{c}' AS feature, coalesce(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) "
    f"THEN CAST({c} AS DOUBLE) END, (SELECT coalesce(median, 0.0) FROM medians "
    f"WHERE feature = '{c}')) AS value FROM diabetes_features" for c in schemas.NUMERIC_FEATURES])})
SELECT feature, avg(value) AS mean,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM filled GROUP BY feature"""

_CATEGORY_COUNTS = f"""counts AS ({_union([
    f"SELECT '{c}' AS feature, CAST(\"{c}\" AS VARCHAR) AS category, count(*)::BIGINT AS n "
    f"FROM features_keyed GROUP BY 2" for c in schemas.CATEGORICAL_FEATURES])}),
modes AS (
  SELECT f.feature, m.category AS mode,
         coalesce((SELECT n FROM counts c WHERE c.feature = f.feature AND c.category IS NULL),
                  0)::BIGINT AS n_missing
  FROM (SELECT DISTINCT feature FROM counts) f
  LEFT JOIN (SELECT feature, category, row_number() OVER (PARTITION BY feature
                    ORDER BY n DESC, category ASC) AS r
             FROM counts WHERE category IS NOT NULL) m ON m.feature = f.feature AND m.r = 1)"""

IMPUTE_MODE_SQL = f"WITH {_FEATURE_CTES}, {_CATEGORY_COUNTS}\nSELECT feature, mode, n_missing FROM modes"

ONE_HOT_ENCODE_SQL = f"""WITH {_FEATURE_CTES}, {_CATEGORY_COUNTS},
filled AS (
  SELECT c.feature, coalesce(c.category, m.mode) AS category, c.n
  FROM counts c JOIN modes m ON m.feature = c.feature
  WHERE coalesce(c.category, m.mode) IS NOT NULL),
vocab AS (SELECT feature, category, sum(n)::BIGINT AS n FROM filled GROUP BY feature, category)
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category))::INTEGER AS slot, n
FROM vocab"""
