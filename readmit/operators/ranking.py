"""Rank-based metrics of scored rows: exact ROC AUC, average precision, binned AUC.

Both exact metrics need, for every distinct score, how many positives and
negatives score strictly below it. A global sort would put every distinct
score through one task. Instead:

1. rows are reduced to one row per distinct score (partial aggregation);
2. approximate quantiles of the distinct scores cut them into ordered
   buckets of similar size (at most ``buckets`` boundaries reach the driver);
3. per-bucket totals (one row per bucket) give each bucket its offset;
4. a window partitioned by bucket adds the running count inside it.

Tied scores form one threshold, and counts are multiplied as doubles so that
large tables do not overflow.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readmit.session import checkpoint_root


def _labelled(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()
                     & ~F.isnan(F.col(score).cast("double")))


def score_table(df: DataFrame, label: str = "actual", score: str = "score",
                buckets: int = 1024) -> DataFrame:
    """One row per distinct score with ``pos, neg, pos_below, neg_below, P, N``."""
    s = F.col(score).cast("double")
    g = (_labelled(df, label, score)
         .groupBy(s.alias("_s"))
         .agg(F.count_if(F.col(label) == 1).cast("double").alias("pos"),
              F.count_if(F.col(label) == 0).cast("double").alias("neg")))
    checkpoint_root(df.sparkSession)
    g = g.checkpoint()  # read twice below; the rows behind it are computed once
    probs = [i / buckets for i in range(1, buckets)]
    cut = g.agg(F.percentile_approx("_s", probs, 10000).alias("q")).first()["q"]
    splits = [float("-inf")] + sorted(set(cut or [0.0])) + [float("inf")]
    g = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(g)
    totals = g.groupBy("_b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("bpos").over(before), F.lit(0.0)).alias("pos_off"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0.0)).alias("neg_off"),
        F.sum("bpos").over(everything).alias("P"),
        F.sum("bneg").over(everything).alias("N"),
    )
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    return (g.join(F.broadcast(offsets), "_b")
             .select(F.col("_s").alias("score"), "pos", "neg", "P", "N",
                     (F.col("pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0.0)))
                     .alias("pos_below"),
                     (F.col("neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0.0)))
                     .alias("neg_below")))


def roc_auc(df: DataFrame, label: str = "actual", score: str = "score",
            buckets: int = 1024) -> DataFrame:
    """One row ``roc_auc``: share of (positive, negative) pairs ranked right, ties half.

    NULL when either class has no rows.
    """
    t = score_table(df, label, score, buckets)
    area = F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg")))
    pairs = F.max(F.col("P")) * F.max(F.col("N"))
    return t.agg(F.when(pairs > 0, area / pairs).alias("roc_auc"))


def average_precision(df: DataFrame, label: str = "actual", score: str = "score",
                      buckets: int = 1024) -> DataFrame:
    """One row ``average_precision``: sum over distinct thresholds of recall gain x precision.

    With rows scoring at least ``t`` called positive, precision(t) is
    ``tp / (tp + fp)``; no interpolation. NULL when there is no positive row.
    """
    t = score_table(df, label, score, buckets)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    term = F.when(F.col("pos") > 0, F.col("pos") / F.col("P") * tp / (tp + fp))
    return t.agg(F.when(F.max("P") > 0, F.coalesce(F.sum(term), F.lit(0.0)))
                 .alias("average_precision"))


def rank_metrics(df: DataFrame, label: str = "actual", score: str = "score",
                 buckets: int = 1024) -> DataFrame:
    """One row ``roc_auc, average_precision`` from a single score table."""
    t = score_table(df, label, score, buckets)
    area = F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg")))
    pairs = F.max(F.col("P")) * F.max(F.col("N"))
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    term = F.when(F.col("pos") > 0, F.col("pos") / F.col("P") * tp / (tp + fp))
    return t.agg(F.when(pairs > 0, area / pairs).alias("roc_auc"),
                 F.when(F.max("P") > 0, F.coalesce(F.sum(term), F.lit(0.0)))
                 .alias("average_precision"))


def binned_roc_auc(df: DataFrame, label: str = "actual", score: str = "score",
                   bins: int = 10000, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """ROC AUC from a fixed histogram of scores in one aggregation pass.

    Scores are cut into ``bins`` equal-width bins over ``[low, high]`` (values
    outside are clipped to the end bins); pairs inside a bin count half. The
    result carries ``max_error``, the exact bound on the distance to the
    unbinned AUC: half the share of positive-negative pairs that share a bin.
    """
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor((s - F.lit(low)) / F.lit((high - low) / bins)),
                           F.lit(0)), F.lit(bins - 1))
    hist = (_labelled(df, label, score).groupBy(b.alias("bin"))
            .agg(F.count_if(F.col(label) == 1).cast("double").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("double").alias("neg")))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0.0)))
    pairs = F.sum("pos") * F.sum("neg")
    area = F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg")))
    tied = F.sum(F.col("pos") * F.col("neg"))
    return hist.agg(
        F.when(pairs > 0, area / pairs).alias("roc_auc"),
        F.lit(bins).alias("bins"),
        F.when(pairs > 0, F.lit(0.5) * tied / pairs).alias("max_error"),
    )
